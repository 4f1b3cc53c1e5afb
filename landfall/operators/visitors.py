"""Figures about visitors across their sessions: who comes back, and which events
interest the same people."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.url import strip_query
from landfall.operators import sessions
from landfall.operators.sessions import KEY
from landfall.spec import PRESET, AttributionSpec


def _week(day: str | Column) -> Column:
    return F.date_trunc("week", day).cast("date")


def visitor_retention(hits: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Per week and entrance source of a visitor's first visit, how many visitors there are and
    how many have a visit in each later week, up to the newest one.

    A visitor is reduced to the first visit and the set of weeks with a visit.
    """
    visits = (
        hits.where(F.col(KEY).isNotNull())
        .groupBy("upid", KEY)
        .agg(*sessions.part_aggregates(spec), F.min("event_date").alias("day"), F.min("event_ts").alias("at"))
        .select("upid", "day", F.struct("day", "at", KEY).alias("place"), sessions.source_of(spec).alias("source"))
    )
    visitors = visits.groupBy("upid").agg(
        _week(F.min("day")).alias("cohort_week"), F.min_by("source", "place").alias("first_source"), F.collect_set(_week("day")).alias("weeks")
    )
    seen = visitors.select("cohort_week", "first_source", F.explode("weeks").alias("week"))
    counts = seen.groupBy("cohort_week", "first_source", "week").agg(F.count("*").alias("returned"))
    # From here on there is one row per cohort and week.
    newest = F.max("week").over(Window.partitionBy(F.lit(0)))
    cohorts = counts.withColumn("newest", newest).groupBy("cohort_week", "first_source", "newest").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "returned"))).alias("by_week")
    )
    weeks = F.sequence("cohort_week", "newest", F.expr("interval 7 days"))
    visitors_, returned = F.col("by_week")[F.col("cohort_week")], F.coalesce(F.try_element_at("by_week", "week"), F.lit(0).cast("long"))
    return cohorts.select("*", F.posexplode(weeks).alias("weeks_later", "week")).select(
        "cohort_week",
        "first_source",
        F.col("weeks_later").cast("long").alias("weeks_later"),
        visitors_.alias("visitors"),
        returned.alias("returned"),
        (returned / visitors_).alias("return_rate"),
    )


def related_events(hits: DataFrame, most: int = 10) -> DataFrame:
    """For each event, the ``most`` other events whose landing pages share most visitors with it.

    Similarity is the share of visitors of either event that viewed both. A visitor
    adds a pair for every two events viewed, so a crawler adds no more than the
    square of the number of events.
    """
    event = F.regexp_extract(strip_query(F.col("page_location")), "official-events/([0-9]+)", 1)
    viewed = hits.where(F.col("upid").isNotNull()).select("upid", event.alias("event_id")).where("event_id != ''").distinct()
    sizes = viewed.groupBy("event_id").agg(F.count("*").alias("n"))
    other = viewed.select("upid", F.col("event_id").alias("related_event_id"))
    pairs = viewed.join(other, "upid").where("event_id != related_event_id").groupBy("event_id", "related_event_id").agg(F.count("*").alias("shared_visitors"))
    related = sizes.select(F.col("event_id").alias("related_event_id"), F.col("n").alias("m"))
    similarity = F.col("shared_visitors") / (F.col("n") + F.col("m") - F.col("shared_visitors"))
    order = Window.partitionBy("event_id").orderBy(F.desc("similarity"), F.desc("shared_visitors"), "related_event_id")
    return (
        pairs.join(sizes, "event_id")
        .join(related, "related_event_id")
        .withColumn("similarity", similarity)
        .withColumn("position", F.row_number().over(order).cast("long"))
        .where(F.col("position") <= most)
        .select("event_id", "position", "related_event_id", "shared_visitors", "similarity")
    )
