"""What visitors do under each landing page: how far they follow the funnel in
order, which stretches of a session each page is credited with, and how credit for
completed surveys is shared between the pages seen before.

All three follow the hits of a session in order. A session can be of any length (a
crawler, a client that never changes its session id), so none of them gathers one:
each time slice is reduced to a small result, and these are combined in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall import runtime
from landfall.operators.attribution import SLICE_KEYS, slice_window
from landfall.operators.funnel import click_condition, step_condition
from landfall.operators.sessions import KEY
from landfall.spec import PRESET, AttributionSpec

PAGE = "anchor_event_page"


def condition(name: str, spec: AttributionSpec) -> Column:
    """Whether a hit meets the step or tracked click of this name."""
    for click in spec.clicks:
        if click.name == name:
            return click_condition(click)
    return step_condition(spec.step(name))


def credited(anchored: DataFrame) -> DataFrame:
    """Hits of identified sessions that are credited to a landing page."""
    return anchored.where(F.col(KEY).isNotNull() & F.col(PAGE).isNotNull())


# Funnel in order ------------------------------------------------------------


def furthest_steps(anchored: DataFrame, spec: AttributionSpec = PRESET, slice_micros: int | None = None) -> DataFrame:
    """Per session and landing page, how many steps of ``spec.path`` were taken in order.

    A step counts if it is no earlier than the one before it; hits at the same
    time may serve several steps in any order. A slice becomes a small table: the
    step reached at its end, for each step reached before it. These tables are
    followed through the session from the start. Hits without a time are left out.
    """
    steps = len(spec.path)
    met = sum((condition(name, spec).cast("int") * (1 << k) for k, name in enumerate(spec.path)), F.lit(0))
    time = F.unix_micros("event_ts")
    hits = credited(anchored).where(F.col("event_ts").isNotNull()).select(
        KEY, PAGE, time.alias("time"), F.floor(time / (slice_micros or spec.slice_micros)).alias("slice"), met.alias("met")
    )

    def advance(reached: Column, met: Column) -> Column:
        # From step k on, all steps that the mask holds without a gap.
        for k in range(steps):
            reached = F.when((reached == k) & (F.shiftright(met, k) % 2 == 1), k + 1).otherwise(reached)
        return reached

    # Hits at one time count together, and hits that meet no step only name the page.
    moments = hits.groupBy(KEY, PAGE, "slice", "time").agg(F.bit_or("met").alias("met"))
    listed = F.sort_array(F.collect_list(F.when(F.col("met") > 0, F.struct("time", "met"))))
    slices = moments.groupBy(KEY, PAGE, "slice").agg(listed.alias("moments"))
    exits = F.transform(F.sequence(F.lit(0), F.lit(steps)), lambda k: F.aggregate("moments", k, lambda at, m: advance(at, m["met"])))
    followed = slices.withColumn("exits", exits).groupBy(KEY, PAGE).agg(F.sort_array(F.collect_list(F.struct("slice", "exits"))).alias("slices"))
    return followed.select(KEY, PAGE, F.aggregate("slices", F.lit(0), lambda at, s: F.get(s["exits"], at)).alias("steps"))


def ordered_funnel(anchored: DataFrame, spec: AttributionSpec = PRESET, slice_micros: int | None = None) -> DataFrame:
    """Per landing page and step, the sessions that got there in order, and their share of those one step before."""
    reached = [F.count_if(F.col("steps") > k).alias(f"_{k}") for k in range(len(spec.path))]
    per_page = furthest_steps(anchored, spec, slice_micros).groupBy(F.col(PAGE).alias("event_page_location")).agg(*reached)
    rows = []
    for k, name in enumerate(spec.path):
        here, before = F.col(f"_{k}"), F.col(f"_{max(0, k - 1)}")
        share = F.when(before > 0, here / before).otherwise(0.0) if k else F.lit(1.0)
        rows.append(F.struct(F.lit(k + 1).cast("long").alias("step_no"), F.lit(name).alias("step"), here.alias("sessions"), share.alias("share_of_previous")))
    return per_page.select("event_page_location", F.inline(F.array(*rows)))


# Intervals ------------------------------------------------------------------


def attribution_intervals(sliced: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """One row per stretch of successive hits of a session that one landing page is credited with.

    ``sliced`` is an anchor scan that kept its slices. Runs of one page are found
    within each slice. A row per slice, with its number of runs and its first and last
    page, tells how many intervals lie before it and whether its first run
    continues the last one. Runs with the same interval number are then one interval.
    """
    w = slice_window()
    starts = F.coalesce(F.col(PAGE) != F.lag(PAGE).over(w), F.lit(True))
    hits = credited(sliced).withColumn("_starts", starts.cast("int"))
    hits = hits.withColumn("run", F.sum("_starts").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    time, met = F.col("event_ts"), lambda name: condition(name, spec)
    runs = runtime.materialize(
        hits.groupBy(*SLICE_KEYS, KEY, "run").agg(
            F.first(PAGE).alias("event_page_location"),
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            F.count("*").alias("hits"),
            F.max(met("questionnaire_entrance")).alias("entered_survey"),
            F.max(met("questionnaire_complete")).alias("completed_survey"),
            F.count_if(met("event_participation")).alias("participation_clicks"),
        ),
        "runs",
    )
    *session, slice_ = SLICE_KEYS
    in_order = Window.partitionBy(*session).orderBy(slice_)
    page = F.col("event_page_location")
    slices = runs.groupBy(*SLICE_KEYS).agg(F.max("run").alias("runs"), F.min_by(page, "run").alias("first"), F.max_by(page, "run").alias("last"))
    slices = slices.withColumn("joined", F.coalesce(F.col("first") == F.lag("last").over(in_order), F.lit(False)).cast("int"))
    before = F.coalesce(F.sum(F.col("runs") - F.col("joined")).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = slices.select(*SLICE_KEYS, (before - F.col("joined")).alias("before"))
    return (
        runs.join(offsets, SLICE_KEYS)
        .groupBy(KEY, (F.col("before") + F.col("run")).alias("interval_no"), "event_page_location")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("hits").alias("hits"),
            F.max("entered_survey").alias("entered_survey"),
            F.max("completed_survey").alias("completed_survey"),
            F.sum("participation_clicks").alias("participation_clicks"),
        )
    )


# Credit models --------------------------------------------------------------


def landing_credit_models(anchored: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Completed surveys per landing page, credited to the first, the last or all pages seen before.

    A session converts once, with its first completed survey; pages seen later earn
    nothing. Hits are reduced to one row per session and page (its first place in the
    session, and that of its first completed survey), which also combines before the
    shuffle. So a session is as large as the number of pages it has seen.
    """
    place = F.struct("event_ts", F.col("candidate").isNull().alias("other"), "event_name", "event_date")
    complete = condition("questionnaire_complete", spec)
    pages = credited(anchored).groupBy(KEY, PAGE).agg(F.min(place).alias("seen"), F.min(F.when(complete, place)).alias("converted"))
    session = Window.partitionBy(KEY)
    touches = (
        pages.withColumns({"conversion": F.min("converted").over(session), "first": F.min("seen").over(session)})
        .where(F.col("seen") <= F.col("conversion"))
        .withColumn("touches", F.count("*").over(session))
    )
    return touches.groupBy(F.col(PAGE).alias("event_page_location")).agg(
        F.count_if(F.col("seen") == F.col("first")).alias("first_touch"),
        F.count_if(F.col("converted") == F.col("conversion")).alias("last_touch"),
        F.sum(1 / F.col("touches")).alias("linear"),
    )
