"""The full report build, fused for scale and staged for inspection.

Fused plan:

1. Scan the flat table with only the eight columns the pivot reads; hits
   without a browser id are dropped at the scan (they can never form a
   session key).
2. Pivot parameter rows to hits: a grouped aggregate, combined map-side.
3. Drop hits without a session id, then scan each session in time slices
   for its anchor and attributes (see ``operators.attribution``).
4. Count per (session, date, page), then per report cell: two aggregates,
   both combined map-side, with sessions and clicks in the same pass.
5. Place the counts on the cell spine (dates seen in a one-column scan of
   the flat table, times the two dimension lists) and compute rates.

The staged plan composes the published operators one by one (anchored hits,
session flags, joins, separate session and click counts). It gives the same
rows and is kept for tests and for publishing intermediate views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import runtime
from landfall.operators import attribution, events, funnel, mart, sessions
from landfall.schemas import ANCHORED_COLUMNS
from landfall.spec import PRESET, AttributionSpec

#: A range of dates as a pair, a list of dates, or None for all dates.
Dates = tuple[dt.date, dt.date] | list[dt.date] | None
SESSION = ["upid", "ga_session_id"]
PIVOT_COLUMNS = ["upid", "event_date", "event_ts", "event_name", "device_category", "params_key", "string_value", "int_value"]


def in_dates(dates: Dates) -> Column:
    """Whether a row's date is one of ``dates``."""
    if dates is None:
        return F.lit(True)
    if isinstance(dates, list):
        return F.col("event_date").isin(dates)
    return F.col("event_date").between(F.lit(dates[0]), F.lit(dates[1]))


def hits_with_fields(flat: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Normalized hits with stripped URL, utm_source, session key and candidate."""
    return events.hit_fields(events.pivot_params(flat.select(*PIVOT_COLUMNS)), spec)


def anchored_events(flat: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    return attribution.attribute_to_anchor(hits_with_fields(flat, spec), spec)


def session_days(flat: DataFrame) -> DataFrame:
    """The dates on which each session has hits. Reads one parameter row per hit."""
    named = flat.where((F.col("params_key") == "ga_session_id") & F.col("upid").isNotNull() & F.col("int_value").isNotNull())
    return named.select("event_date", "upid", F.col("int_value").alias("ga_session_id")).distinct()


def keyed_hits(flat: DataFrame, spec: AttributionSpec = PRESET, dates: Dates = None) -> DataFrame:
    """Hits that have a session key; only these can reach the report.

    With ``dates``, only the whole sessions that have a hit on one of them. The
    index of session dates tells which days of the table have to be read.
    """
    scan = flat.select(*PIVOT_COLUMNS).where(F.col("upid").isNotNull())
    if dates is None:
        hits = events.pivot_params(scan).where(F.col("ga_session_id").isNotNull())
        return events.hit_fields(hits, spec)
    days = runtime.materialize(session_days(flat), "session-days")
    own = days.where(in_dates(dates)).select(*SESSION).distinct()
    needed = [r[0] for r in days.join(own, SESSION, "left_semi").select("event_date").distinct().collect()]
    scan = scan.where(in_dates(needed)).join(own.select("upid").distinct(), "upid", "left_semi")
    return events.hit_fields(events.pivot_params(scan).join(own, SESSION, "left_semi"), spec)


def flagged_events(
    flat: DataFrame, spec: AttributionSpec = PRESET, rules: str = "model", keyed_only: bool = True, dates: Dates = None
) -> DataFrame:
    """Anchored hits with their session attributes, in one sliced scan.
    ``dates`` limits keyed hits to sessions with a hit on one of them."""
    hits = keyed_hits(flat, spec, dates) if keyed_only else hits_with_fields(flat, spec)
    return attribution.anchor_scan(hits, spec, with_attributes=True, rules=rules, keyed_only=keyed_only).where(
        F.col("anchor_event_page").isNotNull()
    )


def spine(flat: DataFrame, source_master: DataFrame, device_master: DataFrame) -> DataFrame:
    return mart.dimension_spine(
        mart.observed_dates(flat), mart.source_dimension(source_master), mart.device_dimension(device_master)
    )


def report_counts(
    flat: DataFrame, spec: AttributionSpec = PRESET, rules: str = "model", flagged: DataFrame | None = None, dates: Dates = None
) -> DataFrame:
    """Counts per cell and page. ``flagged`` reuses anchored, flagged hits of
    ``flat`` computed with the same rules (hits without a key are dropped).
    Only hits in ``dates`` are counted; their anchors and session attributes
    still come from their whole sessions."""
    if flagged is None:
        flagged = flagged_events(flat, spec, rules, dates=dates)
    else:
        flagged = flagged.where(F.col(sessions.KEY).isNotNull())
    return funnel.report_counts(flagged.where(in_dates(dates)), spec)


def attribution_mart(
    flat: DataFrame,
    source_master: DataFrame,
    device_master: DataFrame,
    spec: AttributionSpec = PRESET,
    rules: str = "model",
    flagged: DataFrame | None = None,
    dates: Dates = None,
) -> DataFrame:
    """The 40-column report over all of ``flat``, or its rows on ``dates``. ``rules='script'`` reads entrance sources the script's way
    (utm_source values on any page)."""
    cells = spine(flat.where(in_dates(dates)), source_master, device_master)
    return mart.assemble(cells, report_counts(flat, spec, rules, flagged, dates), spec)


def attribution_mart_staged(
    flat: DataFrame,
    source_master: DataFrame,
    device_master: DataFrame,
    spec: AttributionSpec = PRESET,
    rules: str = "model",
) -> DataFrame:
    """Same rows as ``attribution_mart``, built from the separate operators."""
    hits = hits_with_fields(flat, spec)
    anchored = attribution.attribute_to_anchor(hits, spec)
    flags = sessions.session_flags(hits, spec, rules)
    flagged = funnel.events_with_flags(anchored, flags)
    dense = mart.densify(spine(flat, source_master, device_master), funnel.funnel_session_counts(flagged, spec))
    with_clicks = mart.attach_click_counts(dense, funnel.click_counts(flagged, spec))
    return mart.conform_schema(mart.with_rates(mart.zero_fill(with_clicks, spec), spec), spec)


def approx_distinct(col, lg_k: int = 16):
    """Distinct non-NULL values by a HyperLogLog sketch (relative standard
    error about 1.04 / 2**(lg_k / 2), 0.4% at the default).

    The sketch stays a short exact list or set while a group is small, so
    many small groups cost little memory; it only becomes the fixed-size
    register array for large groups. No values give exactly 0.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_report_counts(flat: DataFrame, spec: AttributionSpec = PRESET, lg_k: int = 16) -> DataFrame:
    """Report counts with sketched distinct sessions and exact clicks.

    One grouped aggregate over the anchored hits, with no per-session
    level: each session measure is a sketch of the keys of hits meeting the
    segment and step, merged map-side like any partial aggregate.
    """
    flagged = flagged_events(flat, spec)
    login, reg = F.col(funnel.LOGIN), F.col(funnel.REGISTERED)
    key = F.col(sessions.KEY)
    measures = []
    for g in spec.segments:
        member = sessions.segment_condition(g, login, reg)
        measures += [
            approx_distinct(F.when(member & funnel.step_condition(s), key), lg_k).cast("long").alias(spec.session_measure(g.name, s))
            for s in spec.steps
        ]
        measures += [
            F.count_if(member & funnel.click_condition(c)).cast("long").alias(spec.click_measure(g.name, c)) for c in spec.clicks
        ]
    return flagged.groupBy(
        "event_date",
        "entrance_source",
        F.col("anchor_event_page").alias("event_page_location"),
        F.col("session_device_category").alias("device_category"),
    ).agg(*measures)


def approx_attribution_mart(
    flat: DataFrame, source_master: DataFrame, device_master: DataFrame, spec: AttributionSpec = PRESET, lg_k: int = 16
) -> DataFrame:
    return mart.assemble(spine(flat, source_master, device_master), approx_report_counts(flat, spec, lg_k), spec)


def approx_daily_sessions(flat: DataFrame, spec: AttributionSpec = PRESET, lg_k: int = 16) -> DataFrame:
    """Approximate distinct anchored sessions per date and entrance source."""
    return (
        flagged_events(flat, spec)
        .groupBy("event_date", "entrance_source")
        .agg(approx_distinct(F.col(sessions.KEY), lg_k).cast("long").alias("sessions"))
    )


def publish_views(
    flat: DataFrame,
    source_master: DataFrame,
    device_master: DataFrame,
    spec: AttributionSpec = PRESET,
    prefix: str = "",
) -> dict[str, DataFrame]:
    """Registers the report's stages as temporary views, for SQL users.

    Each view has the name of its stage after ``prefix``. One anchor scan, which
    runs when the views are registered, serves the anchored hits and both counts;
    everything else is computed by the queries.
    """
    hits = hits_with_fields(flat, spec)
    scanned = attribution.anchor_scan(hits, spec, with_attributes=True)
    flagged = attribution.filter_anchored(scanned)
    views = {
        "pivot_params": events.pivot_params(flat),
        "attribute_to_anchor": scanned.select(*ANCHORED_COLUMNS),
        "observed_dates": mart.observed_dates(flat),
        "source_dimension": mart.source_dimension(source_master),
        "device_dimension": mart.device_dimension(device_master),
        "session_flags": sessions.session_flags(hits, spec),
        "funnel_session_counts": funnel.funnel_session_counts(flagged.where(F.col(sessions.KEY).isNotNull()), spec),
        "click_counts": funnel.click_counts(flagged, spec),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return views
