"""Distinct sessions per landing page over any date range.

Daily counts don't add up, since a session can have hits on several dates. So each
date and landing page is stored as two sketches of its session keys, which can be
united for any range. A sketch holds up to 2^16 keys as they are and a sample of
them beyond, for a standard error of 0.4%.

Summaries are stored by date. New dates are added from the sessions that have a hit on
them, and a range reads only its own dates and no hits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators import attribution
from landfall.operators.funnel import step_condition
from landfall.operators.journeys import credited
from landfall.operators.sessions import KEY
from landfall.plans import build
from landfall.sources import sinks
from landfall.spec import PRESET, AttributionSpec

#: Logarithm of the number of keys that a sketch keeps.
SIZE = 16
SUMMARIES = (
    T.StructType().add("event_page_location", T.StringType()).add("landed", T.BinaryType()).add("surveyed", T.BinaryType()).add("event_date", T.DateType())
)


def daily_summaries(flat: DataFrame, dates: build.Dates = None, spec: AttributionSpec = PRESET) -> DataFrame:
    """Per date and landing page, sketches of the sessions that landed there and of those that opened the survey."""
    anchored = credited(attribution.anchor_scan(build.keyed_hits(flat, spec, dates), spec, keyed_only=True)).where(build.in_dates(dates))
    met = lambda name: F.max(step_condition(spec.step(name)))
    # One row per session first, so a busy session costs a sketch no more than any other.
    visits = anchored.groupBy("event_date", F.col("anchor_event_page").alias("event_page_location"), KEY).agg(
        met("official_events").alias("landed"), met("questionnaire_entrance").alias("surveyed")
    )
    keys = lambda flag: F.theta_sketch_agg(F.when(F.col(flag), F.col(KEY)), SIZE).alias(flag)
    return visits.groupBy("event_date", "event_page_location").agg(keys("landed"), keys("surveyed"))


def store_summaries(flat: DataFrame, target: str, dates: build.Dates = None, spec: AttributionSpec = PRESET) -> None:
    """Adds or replaces the summaries of ``dates``; those of other dates stay."""
    sinks.overwrite_partitions(daily_summaries(flat, dates, spec), target, cluster=None)


def read_summaries(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_table(spark, target, SUMMARIES)


def landing_reach(summaries: DataFrame, ranges: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Per range (both ends included) and landing page, the distinct sessions that landed and that opened the survey."""
    day = F.col("event_date")
    span = F.array(*[F.struct(F.lit(a).alias("first_date"), F.lit(b).alias("last_date")) for a, b in ranges])
    held = summaries.where(day.between(min(a for a, _ in ranges), max(b for _, b in ranges))).select(
        F.inline(F.filter(span, lambda r: day.between(r["first_date"], r["last_date"]))), "event_page_location", "landed", "surveyed"
    )
    count = lambda sketch: F.theta_sketch_estimate(F.theta_union_agg(sketch, SIZE)).cast("long")
    return held.groupBy("first_date", "last_date", "event_page_location").agg(count("landed").alias("sessions"), count("surveyed").alias("survey_sessions"))
