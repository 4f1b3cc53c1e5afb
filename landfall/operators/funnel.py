"""Funnel steps, tracked clicks and the counts of the report.

Session counts are exact distinct counts. Instead of one ``count(distinct)``
per segment and step, which Spark plans with an ``Expand`` that copies every
row once per distinct column, the counts take two grouped aggregates:

1. per (session, date, landing page): whether the session met each step
   there (``max``) and how many clicks of each kind it made (``sum``);
2. per report cell: per segment, the sessions that met a step and the clicks.

Both aggregates combine map-side. Level 1 has one row per session, date and
page, so level 2 counts each session once per cell, and the result is an
exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall import runtime
from landfall.functions.url import contains_all
from landfall.operators import sessions
from landfall.schemas import REPORT_KEYS
from landfall.spec import PRESET, AttributionSpec, Click, Step

KEY = sessions.KEY
LOGIN = "is_logged_in_at_official_events"
REGISTERED = "is_registered_at_official_events"


def step_condition(step: Step) -> Column:
    """Whether a hit meets the step; NULL URLs or anchors give false."""
    if step.kind == "anchor":
        return F.coalesce(F.col("splited_page_location") == F.col("anchor_event_page"), F.lit(False))
    return contains_all(F.col("page_location"), step.contains, step.matches)


def click_condition(click: Click) -> Column:
    cond = F.col("event_name") == F.lit(click.event_name)
    if click.class_contains:
        cond = cond & F.col("Click_Classes").contains(click.class_contains)
    return F.coalesce(cond, F.lit(False))


def classify_steps(anchored: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    return anchored.withColumns({f"is_{s.name}": step_condition(s) for s in spec.steps})


def classify_clicks(anchored: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    return anchored.withColumns({f"is_{c.name}": click_condition(c) for c in spec.clicks})


VISIT_COLUMNS = [
    "event_date",
    "device_category",
    KEY,
    "page_location",
    "anchor_event_page",
    "splited_page_location",
]


def distinct_visits(anchored: DataFrame) -> DataFrame:
    """Distinct page visits; NULLs compare equal, NULL anchors are kept."""
    return anchored.select(*VISIT_COLUMNS).distinct()


def _attributes(flags: DataFrame) -> DataFrame:
    return flags.select(
        KEY,
        F.col("device_category").alias("session_device_category"),
        LOGIN,
        REGISTERED,
        "entrance_source",
    )


def visits_with_flags(visits: DataFrame, flags: DataFrame) -> DataFrame:
    """Anchored visits with their session's attributes; NULL keys drop out.

    Many-to-one on the session key. Both sides grow with the data, so the
    join is left to the planner (a shuffled join, skew-split by AQE).
    """
    joined = visits.where(F.col("anchor_event_page").isNotNull()).join(_attributes(flags), KEY, "inner")
    return joined.select(*VISIT_COLUMNS, *[c for c in _attributes(flags).columns if c != KEY])


def flagged_visits(flagged: DataFrame) -> DataFrame:
    """As ``visits_with_flags``, from anchored hits that already carry their session's attributes."""
    keyed = flagged.where(F.col(KEY).isNotNull() & F.col("anchor_event_page").isNotNull())
    return keyed.select(*VISIT_COLUMNS, "session_device_category", LOGIN, REGISTERED, "entrance_source").distinct()


def events_with_flags(anchored: DataFrame, flags: DataFrame) -> DataFrame:
    """Anchored hits with their session's attributes, NULL for a NULL key."""
    joined = anchored.where(F.col("anchor_event_page").isNotNull()).join(_attributes(flags), KEY, "left")
    return joined.select(*anchored.columns, *[c for c in _attributes(flags).columns if c != KEY])


def report_counts(
    flagged: DataFrame,
    spec: AttributionSpec = PRESET,
    with_sessions: bool = True,
    with_clicks: bool = True,
) -> DataFrame:
    """Session and click counts per report cell and landing page.

    ``flagged``: anchored hits with the session attributes
    (``session_device_category``, login and registration flags,
    ``entrance_source``). Hits without a session key group together and
    count under segments that need no flag only.
    """
    per_visit = []
    if with_sessions:
        per_visit += [F.max(step_condition(s).cast("int")).alias(f"_st{i}") for i, s in enumerate(spec.steps)]
    if with_clicks:
        per_visit += [F.sum(click_condition(c).cast("long")).alias(f"_cl{i}") for i, c in enumerate(spec.clicks)]
    level1 = flagged.groupBy(
        KEY, "event_date", "anchor_event_page", "session_device_category", "entrance_source", LOGIN, REGISTERED
    ).agg(*per_visit)

    login, reg = F.col(LOGIN), F.col(REGISTERED)
    measures = []
    for g in spec.segments:
        member = sessions.segment_condition(g, login, reg)
        if with_sessions:
            measures += [
                F.sum(F.when(member & (F.col(f"_st{i}") == 1), F.lit(1)).otherwise(F.lit(0))).cast("long").alias(spec.session_measure(g.name, s))
                for i, s in enumerate(spec.steps)
            ]
        if with_clicks:
            measures += [
                F.sum(F.when(member, F.col(f"_cl{i}")).otherwise(F.lit(0))).cast("long").alias(spec.click_measure(g.name, c))
                for i, c in enumerate(spec.clicks)
            ]
    return level1.groupBy(
        "event_date",
        "entrance_source",
        F.col("anchor_event_page").alias("event_page_location"),
        F.col("session_device_category").alias("device_category"),
    ).agg(*measures)


def _ordered(df: DataFrame, spec: AttributionSpec, with_sessions: bool, with_clicks: bool) -> DataFrame:
    cols = list(REPORT_KEYS)
    if with_sessions:
        cols += spec.session_measures()
    if with_clicks:
        cols += spec.click_measures()
    return df.select(*cols)


def funnel_session_counts(flagged: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Exact distinct sessions per step and segment, by date, session device,
    entrance source and landing page. Only hits with a session key count."""
    keyed = flagged.where(F.col(KEY).isNotNull() & F.col("anchor_event_page").isNotNull())
    return _ordered(report_counts(keyed, spec, with_clicks=False), spec, True, False)


def click_counts(flagged: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Click hits per kind and segment at the report grain; repeats count.
    Hits without a session key count under ``All`` with NULL device and source."""
    anchored = flagged.where(F.col("anchor_event_page").isNotNull())
    return _ordered(report_counts(anchored, spec, with_sessions=False), spec, False, True)


def session_and_click_counts(flagged: DataFrame, spec: AttributionSpec = PRESET) -> tuple[DataFrame, DataFrame]:
    """Both intermediate count tables from one pass over the anchored hits.

    Hits with a session key always carry an entrance source and hits
    without one never do, so the groups of keyed hits are exactly the rows
    with a source: those rows are the session counts, and all rows are the
    click counts. The combined counts (one row per group) are written once
    and both tables read them.
    """
    anchored = flagged.where(F.col("anchor_event_page").isNotNull())
    combined = runtime.materialize(report_counts(anchored, spec), "intermediate-counts")
    keyed = combined.where(F.col("entrance_source").isNotNull())
    return _ordered(keyed, spec, True, False), _ordered(combined, spec, False, True)
