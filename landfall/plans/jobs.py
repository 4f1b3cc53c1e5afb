"""Jobs over a folder of tables.

Each function takes a Spark session and the folder holding the tables
(``export_events``, ``flat_params``, ``funnel_mart``, ``device_master``,
``source_master``, each ``<name>.parquet``) and returns a DataFrame. Jobs
that replace stored tables work on a copy in a fresh folder under the
session's checkpoint folder, so the given folder is only read.

Jobs with a refresh window take ``as_of``, the day the daily run happens.
When it is not given, it is the run that settles the newest loaded date:
two days after the newest date of the flat table (so the window ends on
that date).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import as_date, window_bounds
from landfall import runtime
from landfall.operators import attribution, events, funnel, journeys, mart, quality, sessions, trends, validation, visitors, volumes
from landfall.plans import build, diagnostics, reach, refresh, repair
from landfall.schemas import ANCHORED_COLUMNS, REPORT_KEYS
from landfall.sources.export import scan_date_shards
from landfall.sources import sinks
from landfall.sources.flat import scan_flat_range
from landfall.sources.tables import Tables
from landfall.spec import PRESET
from landfall.streaming import clicks as stream_clicks
from landfall.streaming import flatten as stream_flatten
from landfall.streaming import sessions as stream_sessions


def default_as_of(flat: DataFrame, spec=PRESET) -> dt.date:
    newest = flat.agg(F.max("event_date")).first()[0]
    if newest is None:
        raise ValueError("the flat table is empty; pass as_of")
    return newest + dt.timedelta(days=spec.refresh_to_days)


def _as_of(t: Tables, as_of) -> dt.date:
    return as_date(as_of) if as_of is not None else default_as_of(t.flat())


def _bounds(t: Tables, start, end) -> tuple[dt.date, dt.date]:
    """The given bounds; the refresh window's in place of an absent one."""
    if start is not None and end is not None:
        return as_date(start), as_date(end)
    lo, hi = window_bounds(_as_of(t, None))
    return (lo if start is None else as_date(start)), (hi if end is None else as_date(end))


# Export and flat table -----------------------------------------------------


def scan_date_shards_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Export shards of an inclusive range. Without bounds it is the refresh window; a lone start runs to the newest shard."""
    t = Tables(spark, root)
    if start is not None and end is None:
        newest = t.export().agg(F.max("shard_date")).first()[0]
        end = dt.datetime.strptime(newest, "%Y%m%d").date()
    return scan_date_shards(t.export(), *_bounds(t, start, end))


def project_event_fields(spark: SparkSession, root: str) -> DataFrame:
    return events.project_event_fields(Tables(spark, root).export())


def flatten_params(spark: SparkSession, root: str) -> DataFrame:
    return events.flatten_params(Tables(spark, root).export())


def scan_flat_range_job(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The flat table from start to end; an absent bound imposes nothing."""
    return scan_flat_range(Tables(spark, root).flat(), start, end)


def pivot_params(spark: SparkSession, root: str) -> DataFrame:
    return events.pivot_params(Tables(spark, root).flat())


def strip_url_query(spark: SparkSession, root: str) -> DataFrame:
    return events.strip_url_query(pivot_params(spark, root))


def extract_utm_source(spark: SparkSession, root: str) -> DataFrame:
    return events.extract_utm_source(pivot_params(spark, root))


def session_key(spark: SparkSession, root: str) -> DataFrame:
    return events.add_session_key(pivot_params(spark, root))


def mark_anchors(spark: SparkSession, root: str) -> DataFrame:
    return events.mark_anchors(pivot_params(spark, root))


# Anchored hits and sessions ------------------------------------------------


def _hits(spark: SparkSession, root: str) -> DataFrame:
    return build.hits_with_fields(Tables(spark, root).flat())


def attribute_to_anchor(spark: SparkSession, root: str) -> DataFrame:
    return attribution.attribute_to_anchor(_hits(spark, root))


def filter_anchored(spark: SparkSession, root: str) -> DataFrame:
    return attribution.filter_anchored(attribute_to_anchor(spark, root))


def classify_steps(spark: SparkSession, root: str) -> DataFrame:
    return funnel.classify_steps(attribute_to_anchor(spark, root))


def classify_clicks(spark: SparkSession, root: str) -> DataFrame:
    return funnel.classify_clicks(attribute_to_anchor(spark, root))


def distinct_visits(spark: SparkSession, root: str) -> DataFrame:
    return funnel.distinct_visits(attribute_to_anchor(spark, root))


def session_flags(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_flags(_hits(spark, root))


def session_flags_script(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_flags(_hits(spark, root), rules="script")


def session_device(spark: SparkSession, root: str) -> DataFrame:
    return sessions.session_device(session_flags(spark, root))


def flag_login_after_anchor(spark: SparkSession, root: str) -> DataFrame:
    return sessions.flag_login_after_anchor(session_flags(spark, root))


def flag_registered_after_anchor(spark: SparkSession, root: str) -> DataFrame:
    return sessions.flag_registered_after_anchor(session_flags(spark, root))


def entrance_source(spark: SparkSession, root: str) -> DataFrame:
    return sessions.entrance_source(session_flags(spark, root))


def entrance_source_any_page(spark: SparkSession, root: str) -> DataFrame:
    return sessions.entrance_source(session_flags_script(spark, root))


def assign_segments(spark: SparkSession, root: str) -> DataFrame:
    return sessions.assign_segments(session_flags(spark, root))


def source_rule_diff(spark: SparkSession, root: str) -> DataFrame:
    return sessions.source_rule_diff(_hits(spark, root))


def session_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Sessions and hits by session size, with the longest spans."""
    return sessions.session_length_profile(_hits(spark, root))


def source_mix_by_device(spark: SparkSession, root: str) -> DataFrame:
    """Share of each entrance source in the sessions of every date and device."""
    return sessions.source_mix_by_device(build.keyed_hits(Tables(spark, root).flat()))


def visits_with_flags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct anchored visits with session attributes, from one sliced scan."""
    return funnel.flagged_visits(build.flagged_events(Tables(spark, root).flat()))


def events_with_flags(spark: SparkSession, root: str) -> DataFrame:
    """Anchored hits with session attributes, from one sliced scan."""
    flagged = build.flagged_events(Tables(spark, root).flat(), keyed_only=False)
    return flagged.select(
        *ANCHORED_COLUMNS, "session_device_category", funnel.LOGIN, funnel.REGISTERED, "entrance_source"
    )


def funnel_session_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.funnel_session_counts(build.flagged_events(Tables(spark, root).flat()))


def click_counts(spark: SparkSession, root: str) -> DataFrame:
    return funnel.click_counts(build.flagged_events(Tables(spark, root).flat(), keyed_only=False))


# Journeys -----------------------------------------------------------------


def _credited_hits(spark: SparkSession, root: str, with_slices: bool = False) -> DataFrame:
    return attribution.anchor_scan(build.keyed_hits(Tables(spark, root).flat()), with_slices=with_slices, keyed_only=True)


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per landing page, how many sessions follow the funnel in order, step by step."""
    return journeys.ordered_funnel(_credited_hits(spark, root))


def attribution_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Every stretch of a session that one landing page is credited with."""
    return journeys.attribution_intervals(_credited_hits(spark, root, with_slices=True))


def landing_credit_models(spark: SparkSession, root: str) -> DataFrame:
    """Completed surveys per landing page under first, last and shared credit."""
    return journeys.landing_credit_models(_credited_hits(spark, root))


def visitor_retention(spark: SparkSession, root: str) -> DataFrame:
    """Weekly cohorts of new visitors by the source of their first visit, and how many come back each week."""
    return visitors.visitor_retention(build.keyed_hits(Tables(spark, root).flat()))


def related_events(spark: SparkSession, root: str) -> DataFrame:
    """For each event, the ten others that share most of its visitors."""
    return visitors.related_events(events.pivot_params(Tables(spark, root).flat()))


# Report -------------------------------------------------------------------


def _mart_inputs(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.flat(), t.source_master(), t.device_master()


def attribution_mart(spark: SparkSession, root: str) -> DataFrame:
    """The full report, stored by date and sorted by page and device in each date, as read back."""
    target = runtime.fresh_dir(spark, "mart")
    refresh.store_mart(build.attribution_mart(*_mart_inputs(spark, root)), target)
    return mart.conform_schema(refresh.read_mart(spark, target))


def attribution_mart_script_rules(spark: SparkSession, root: str) -> DataFrame:
    return build.attribution_mart(*_mart_inputs(spark, root), rules="script")


def landing_page_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly figures of each landing page over the stored report's last four weeks."""
    return trends.landing_page_trend(Tables(spark, root).mart())


def publish_views(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the report's stages as SQL views and counts the rows that SQL finds in each."""
    views = build.publish_views(*_mart_inputs(spark, root))
    return reduce(DataFrame.union, [spark.table(v).agg(F.lit(v).alias("view_name"), F.count("*").alias("row_count")) for v in views])


def mart_without_filler(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Window rows of the full build as the model's incremental filter returns them."""
    flat, sm, dm = _mart_inputs(spark, root)
    lo, hi = window_bounds(as_of if as_of is not None else default_as_of(flat))
    return build.attribution_mart(flat, sm, dm, dates=(lo, hi)).where(F.col("event_page_location").isNotNull())


def observed_dates(spark: SparkSession, root: str) -> DataFrame:
    return mart.observed_dates(Tables(spark, root).flat())


def source_dimension(spark: SparkSession, root: str) -> DataFrame:
    return mart.source_dimension(Tables(spark, root).source_master())


def device_dimension(spark: SparkSession, root: str) -> DataFrame:
    return mart.device_dimension(Tables(spark, root).device_master())


def dimension_spine(spark: SparkSession, root: str) -> DataFrame:
    return build.spine(*_mart_inputs(spark, root))


def densify(spark: SparkSession, root: str) -> DataFrame:
    flat, sm, dm = _mart_inputs(spark, root)
    return mart.densify(build.spine(flat, sm, dm), funnel.funnel_session_counts(build.flagged_events(flat)))


def attach_click_counts(spark: SparkSession, root: str) -> DataFrame:
    flat, sm, dm = _mart_inputs(spark, root)
    flagged = build.flagged_events(flat, keyed_only=False)
    dense = mart.densify(build.spine(flat, sm, dm), funnel.funnel_session_counts(flagged))
    return mart.attach_click_counts(dense, funnel.click_counts(flagged))


def zero_fill(spark: SparkSession, root: str) -> DataFrame:
    return mart.zero_fill(attach_click_counts(spark, root))


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    return mart.conform_schema(Tables(spark, root).mart())


def order_by_date(spark: SparkSession, root: str) -> DataFrame:
    return mart.order_by_date(Tables(spark, root).mart())


def participation_rate(spark: SparkSession, root: str) -> DataFrame:
    return mart.participation_rate(Tables(spark, root).mart())


def completion_rate(spark: SparkSession, root: str) -> DataFrame:
    return mart.completion_rate(Tables(spark, root).mart())


def landing_reach(spark: SparkSession, root: str, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Sessions per landing page over date ranges (by default the last 7, 28 and 90 days), from stored daily summaries."""
    flat = Tables(spark, root).flat()
    if ranges is None:
        newest = default_as_of(flat) - dt.timedelta(days=PRESET.refresh_to_days)
        ranges = [(newest - dt.timedelta(days=n - 1), newest) for n in (7, 28, 90)]
    target = runtime.fresh_dir(spark, "landing-reach")
    reach.store_summaries(flat, target, (min(a for a, _ in ranges), max(b for _, b in ranges)))
    return reach.landing_reach(reach.read_summaries(spark, target), ranges)


def approx_funnel_session_counts(spark: SparkSession, root: str) -> DataFrame:
    counts = build.approx_report_counts(Tables(spark, root).flat())
    return counts.select(*REPORT_KEYS, *PRESET.session_measures())


def approx_daily_sessions(spark: SparkSession, root: str) -> DataFrame:
    return build.approx_daily_sessions(Tables(spark, root).flat())


def approx_attribution_mart(spark: SparkSession, root: str) -> DataFrame:
    return build.approx_attribution_mart(*_mart_inputs(spark, root))


# Checks -------------------------------------------------------------------


def check_null_anchor(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_null_anchor(Tables(spark, root).mart())


def check_grain(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_grain(Tables(spark, root).mart())


def check_segment_totals(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_segment_totals(Tables(spark, root).mart())


def check_segment_sum(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_segment_sum(Tables(spark, root).mart())


def check_segment_containment(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_segment_containment(Tables(spark, root).mart())


def check_rate_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rate_bounds(Tables(spark, root).mart())


def check_rate_upper_bound(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_rate_upper_bound(Tables(spark, root).mart())


def _int_layer(flat: DataFrame) -> DataFrame:
    flagged = build.flagged_events(flat, keyed_only=False)
    return quality.int_layer_checks(*funnel.session_and_click_counts(flagged))


def int_layer_checks(spark: SparkSession, root: str) -> DataFrame:
    return _int_layer(Tables(spark, root).flat())


def mart_layer_checks(spark: SparkSession, root: str) -> DataFrame:
    return quality.mart_layer_checks(Tables(spark, root).mart())


def mart_check_suite(spark: SparkSession, root: str) -> DataFrame:
    """Intermediate and stored-report checks as one violation table."""
    t = Tables(spark, root)
    return quality.union_violations(_int_layer(t.flat()), quality.mart_layer_checks(t.mart()))


def union_violations(spark: SparkSession, root: str) -> DataFrame:
    return mart_check_suite(spark, root)


# Volumes ------------------------------------------------------------------


def daily_flat_volume(spark: SparkSession, root: str) -> DataFrame:
    return volumes.daily_flat_volume(Tables(spark, root).flat())


def daily_raw_volume(spark: SparkSession, root: str) -> DataFrame:
    return volumes.daily_raw_volume(Tables(spark, root).export())


def previous_day_volume(spark: SparkSession, root: str) -> DataFrame:
    return volumes.previous_day_volume(daily_flat_volume(spark, root))


def join_daily_volumes(spark: SparkSession, root: str) -> DataFrame:
    return volumes.join_daily_volumes(daily_flat_volume(spark, root), daily_raw_volume(spark, root))


def reconcile_raw_flat(spark: SparkSession, root: str) -> DataFrame:
    return volumes.reconcile_raw_flat(daily_flat_volume(spark, root), daily_raw_volume(spark, root))


def raw_flat_audit(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    t = Tables(spark, root)
    return volumes.raw_flat_audit(t.flat(), t.export(), _as_of(t, as_of))


# Export checks and schedule -----------------------------------------------


def validate_export_shards(spark: SparkSession, root: str) -> DataFrame:
    """Export rows the flatten or the report would drop or misread, by rule;
    written as a quarantine table in the working folder and read back."""
    target = runtime.fresh_dir(spark, "export-quarantine")
    validation.export_violations(Tables(spark, root).export()).write.parquet(target)
    return spark.read.parquet(target)


def late_hit_loss(spark: SparkSession, root: str) -> DataFrame:
    return validation.late_hit_loss(Tables(spark, root).export())


# Stored tables ------------------------------------------------------------
#
# The given folder is read-only, so each job below first copies the stored
# tables it changes into a fresh working folder, changes the copy and
# returns what it reads back.


def _stage_mart(t: Tables, work: str) -> str:
    target = f"{work}/funnel_mart"
    refresh.store_mart(mart.conform_schema(t.mart()), target)
    return target


def _stage_flat(t: Tables, work: str) -> str:
    target = f"{work}/flat_params"
    refresh.store_flat(t.flat(), target)
    return target


def write_clustered(spark: SparkSession, root: str) -> DataFrame:
    """Full report build written by date, sorted by page and device in each date."""
    target = runtime.fresh_dir(spark, "mart-clustered")
    refresh.store_mart(build.attribution_mart(*_mart_inputs(spark, root)), target)
    return refresh.read_mart(spark, target)


def overwrite_partitions(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Overwrite the stored report's dates present among the full build's
    rows of start..end (by default the refresh window)."""
    t = Tables(spark, root)
    start, end = _bounds(t, start, end)
    work = runtime.fresh_dir(spark, "overwrite-partitions")
    target = _stage_mart(t, work)
    new = build.attribution_mart(t.flat(), t.source_master(), t.device_master(), dates=(start, end))
    sinks.overwrite_partitions(new, target)
    return refresh.read_mart(spark, target)


def replace_date_range(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Replace the stored report's dates start..end with the full build's
    rows of those dates, emptying dates without rows."""
    t = Tables(spark, root)
    start, end = _bounds(t, start, end)
    work = runtime.fresh_dir(spark, "replace-range")
    target = _stage_mart(t, work)
    new = build.attribution_mart(t.flat(), t.source_master(), t.device_master(), dates=(start, end))
    sinks.replace_date_range(new, target, start, end, refresh.MART_SCHEMA)
    return refresh.read_mart(spark, target)


def upsert_mart_by_grain(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Merge the window's freshly built rows into the stored report on the four keys."""
    t = Tables(spark, root)
    day = _as_of(t, as_of)
    work = runtime.fresh_dir(spark, "upsert")
    target = _stage_mart(t, work)
    new = refresh.window_rows_incremental(t.flat(), t.source_master(), t.device_master(), day)
    sinks.upsert_by_grain(new, target, refresh.MART_SCHEMA)
    return refresh.read_mart(spark, target)


def refresh_flat(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """New content of the flat table after re-flattening the window's shards."""
    t = Tables(spark, root)
    day = _as_of(t, as_of)
    work = runtime.fresh_dir(spark, "refresh-flat")
    target = _stage_flat(t, work)
    refresh.refresh_flat(t.export(), target, day, quarantine=f"{work}/quarantine")
    return refresh.read_stored_flat(spark, target)


def refresh_mart_window(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """New content of the report after the script-style window refresh."""
    t = Tables(spark, root)
    day = _as_of(t, as_of)
    work = runtime.fresh_dir(spark, "refresh-mart-window")
    target = _stage_mart(t, work)
    refresh.refresh_mart_window(t.flat(), t.source_master(), t.device_master(), target, day)
    return refresh.read_mart(spark, target)


def refresh_mart_incremental(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """New content of the report after the model-style incremental refresh."""
    t = Tables(spark, root)
    day = _as_of(t, as_of)
    work = runtime.fresh_dir(spark, "refresh-mart-incremental")
    target = _stage_mart(t, work)
    refresh.refresh_mart_incremental(t.flat(), t.source_master(), t.device_master(), target, day)
    return refresh.read_mart(spark, target)


def daily_refresh_run(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The daily run on copies of the stored tables; returns the new report.

    The check suite's violations are written beside the tables; a
    non-empty result marks the run failed.
    """
    t = Tables(spark, root)
    day = _as_of(t, as_of)
    work = runtime.fresh_dir(spark, "daily-run")
    flat_target, mart_target = _stage_flat(t, work), _stage_mart(t, work)
    refresh.daily_refresh_run(
        t.export(), t.source_master(), t.device_master(), flat_target, mart_target, day, f"{work}/violations", f"{work}/quarantine"
    )
    return refresh.read_mart(spark, mart_target)


def backfill_refresh_range(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """Daily runs for each as_of from first to last on copies of the stored
    tables; by default the last two runs up to the default as_of."""
    t = Tables(spark, root)
    last = as_date(last) if last is not None else _as_of(t, None)
    first = as_date(first) if first is not None else last - dt.timedelta(days=1)
    work = runtime.fresh_dir(spark, "backfill")
    flat_target, mart_target = _stage_flat(t, work), _stage_mart(t, work)
    refresh.backfill_refresh_range(
        t.export(), t.source_master(), t.device_master(), flat_target, mart_target, first, last, f"{work}/progress", f"{work}/checks"
    )
    return refresh.read_mart(spark, mart_target)


def repair_flat_loads(spark: SparkSession, root: str) -> DataFrame:
    """New content of the flat table after reloading the dates whose row number differs from the export's."""
    t = Tables(spark, root)
    work = runtime.fresh_dir(spark, "repair-flat")
    target = _stage_flat(t, work)
    repair.repair_flat_loads(t.export(), target, f"{work}/journal")
    return refresh.read_stored_flat(spark, target)


def repair_report(spark: SparkSession, root: str) -> DataFrame:
    """New content of the report after repairing the flat table and rebuilding the dates that this changes."""
    t = Tables(spark, root)
    work = runtime.fresh_dir(spark, "repair-report")
    flat_target, mart_target = _stage_flat(t, work), _stage_mart(t, work)
    repair.repair_report(t.export(), t.source_master(), t.device_master(), flat_target, mart_target, f"{work}/journal")
    return refresh.read_mart(spark, mart_target)


def window_edge_loss(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Report counts lost by building the window from the window's rows only."""
    flat, sm, dm = _mart_inputs(spark, root)
    day = as_date(as_of) if as_of is not None else default_as_of(flat)
    lo, hi = refresh.window(day)
    full = build.attribution_mart(flat, sm, dm, rules="script", dates=(lo, hi))
    windowed = refresh.window_rows_script(flat, sm, dm, day)
    return diagnostics.measure_differences(full, windowed)


def incremental_vs_full_check(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Rows where the incremental refresh disagrees with the full build inside
    the window, or changed the stored report outside it; empty means pass."""
    t = Tables(spark, root)
    day = _as_of(t, as_of)
    lo, hi = refresh.window(day)
    refreshed = refresh_mart_incremental(spark, root, day)
    full = build.attribution_mart(t.flat(), t.source_master(), t.device_master(), dates=(lo, hi))
    return diagnostics.incremental_vs_full(refreshed, full, mart.conform_schema(t.mart()), lo, hi)


# Streams ------------------------------------------------------------------
#
# Each stream runs over everything available in the export, with its
# checkpoint and outputs in a fresh working folder, and returns the final
# content of its output.


def stream_flatten_params(spark: SparkSession, root: str) -> DataFrame:
    work = runtime.fresh_dir(spark, "stream-flatten")
    return stream_flatten.stream_flatten_params(
        spark, Tables(spark, root).path("export_events"), f"{work}/flat", f"{work}/quarantine", f"{work}/checkpoint"
    )


def stream_anchor_attribution(spark: SparkSession, root: str) -> DataFrame:
    work = runtime.fresh_dir(spark, "stream-anchors")
    return stream_sessions.stream_anchor_attribution(
        spark, Tables(spark, root).path("export_events"), f"{work}/hits", f"{work}/anchored", f"{work}/checkpoint"
    )


def stream_session_flags(spark: SparkSession, root: str) -> DataFrame:
    work = runtime.fresh_dir(spark, "stream-flags")
    return stream_sessions.stream_session_flags(
        spark, Tables(spark, root).path("export_events"), f"{work}/hits", f"{work}/flags", f"{work}/checkpoint"
    )


def stream_daily_click_counts(spark: SparkSession, root: str) -> DataFrame:
    work = runtime.fresh_dir(spark, "stream-clicks")
    return stream_clicks.stream_daily_click_counts(
        spark, Tables(spark, root).path("export_events"), f"{work}/clicks", f"{work}/checkpoint"
    )
