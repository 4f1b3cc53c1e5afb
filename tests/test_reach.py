"""Sessions over date ranges from stored summaries, against exact counts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.operators import events, funnel
from landfall.plans import jobs, reach
from landfall.schemas import FLAT_SCHEMA
from landfall.sources.tables import Tables

NEWEST = dt.date(2026, 12, 28)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def exact(anchored, first, last):
    hits = funnel.classify_steps(anchored).where(F.col("anchor_event_page").isNotNull() & F.col(funnel.KEY).isNotNull())
    counts = hits.where(F.col("event_date").between(first, last)).groupBy("anchor_event_page").agg(
        *[F.count_distinct(F.when(F.col(c), F.col(funnel.KEY))) for c in ("is_official_events", "is_questionnaire_entrance")]
    )
    return {(first, last, r[0]): r[1:] for r in counts.collect()}


def test_ranges_match_exact_counts(spark, root):
    anchored = jobs.attribute_to_anchor(spark, root)
    newest = anchored.agg(F.max("event_date")).first()[0]
    ranges = [(newest - dt.timedelta(days=n - 1), newest) for n in (7, 28, 90)]
    wanted = {k: v for r in ranges for k, v in exact(anchored, *r).items()}
    assert {tuple(r[:3]): r[3:] for r in jobs.landing_reach(spark, root).collect()} == wanted


def test_new_dates_are_added_alone(spark, data_dir, tmp_path):
    flat = Tables(spark, f"{data_dir}/sf0.001").flat()
    target, day = f"{tmp_path}/reach", dt.timedelta(days=1)
    reach.store_summaries(flat.where(F.col("event_date") < NEWEST), target, (NEWEST - 5 * day, NEWEST - day))
    reach.store_summaries(flat, target, [NEWEST])
    whole = reach.daily_summaries(flat, (NEWEST - 5 * day, NEWEST))
    ranges = [(NEWEST - 5 * day, NEWEST), (NEWEST, NEWEST)]
    rows = lambda summaries: sorted(map(tuple, reach.landing_reach(summaries, ranges).collect()))
    assert rows(reach.read_summaries(spark, target)) == rows(whole)


def test_large_counts_stay_within_two_percent(spark):
    days = spark.range(400_000).select(
        F.expr("date_add(date'2026-12-01', int(id % 3))").alias("event_date"), F.lit("/page").alias("event_page_location"), (F.col("id") % 300_000).cast("string").alias("key")
    )
    sketch = F.theta_sketch_agg("key", reach.SIZE)
    daily = days.groupBy("event_date", "event_page_location").agg(sketch.alias("landed"), sketch.alias("surveyed"))
    got = reach.landing_reach(daily, [(dt.date(2026, 12, 1), dt.date(2026, 12, 3))]).first()
    assert got["sessions"] == pytest.approx(300_000, rel=0.02)


def test_hits_are_combined_after_their_rows_are_dealt_out(spark):
    """Combining sorts rows, so it must not begin with all that one scan task reads."""
    flat = spark.createDataFrame([], FLAT_SCHEMA)
    plan = events.pivot_params(flat.union(spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in FLAT_SCHEMA])))
    steps = plan._jdf.queryExecution().executedPlan().toString()
    assert steps.rfind("Exchange hashpartitioning") > steps.rfind("SortAggregate") > 0
