"""Event-time daily counts of tracked clicks, accepting hits up to two days late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import runtime
from landfall.functions.dates import parse_yyyymmdd
from landfall.operators import funnel
from landfall.operators.validation import tokyo_moment, upload_micros
from landfall.sources import sinks
from landfall.spec import PRESET, AttributionSpec
from landfall.streaming.source import _largest, read_export_stream

HIT_KEY = ["user_pseudo_id", "event_date", "event_timestamp", "event_name"]
RESULT = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("click", T.StringType()), T.StructField("clicks", T.LongType())]
)


def on_time(late_days: int = 2) -> F.Column:
    """Uploaded before 00:00 Tokyo of the day after ``event_date + late_days``;
    a NULL upload delay counts as on time."""
    deadline = tokyo_moment(F.date_add(F.col("event_date"), late_days + 1), 0)
    return F.col("event_server_timestamp_offset").isNull() | F.coalesce(upload_micros() < deadline, F.lit(False))


HIT_SCHEMA = T.StructType(
    [
        T.StructField("user_pseudo_id", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_timestamp", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("Click_Classes", T.StringType()),
    ]
)


def on_time_hits(export: DataFrame, late_days: int = 2) -> DataFrame:
    """On-time export rows with a valid date: the hit key, hit time and the
    row's largest ``Click_Classes`` value."""
    rows = export.withColumn("event_date", parse_yyyymmdd(F.col("event_date_raw"))).where(
        F.col("event_date").isNotNull() & on_time(late_days)
    )
    return rows.select(*HIT_KEY, "event_ts", _largest("Click_Classes", "string_value").alias("Click_Classes"))


def daily_counts(hits: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Clicks per (event_date, click) from one row per hit."""
    kinds = F.array_compact(F.array(*[F.when(funnel.click_condition(c), F.lit(c.name)) for c in spec.clicks]))
    return (
        hits.select("event_date", F.explode(kinds).alias("click"))
        .groupBy("event_date", "click")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def stream_daily_click_counts(
    spark: SparkSession,
    export_path: str,
    target: str,
    checkpoint: str,
    spec: AttributionSpec = PRESET,
    late_days: int = 2,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Runs the click stream over everything available and returns the
    counts per (event_date, click) with at least one click.

    Rows of one hit (same browser, date, time and name) are one hit with
    their largest class list. Each trigger merges its on-time hits into a hit
    table stored by date and counts the dates it touched anew. Only the upload
    time decides what is late, so the order of the files doesn't matter.
    """
    raw = read_export_stream(spark, export_path, files_per_trigger).withColumnRenamed("event_date", "event_date_raw")
    raw = raw.withColumn("event_ts", F.timestamp_micros(F.col("event_timestamp")))
    hit_table = f"{target}_hits"

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = runtime.materialize(batch.select(*HIT_SCHEMA.fieldNames()), "click-hits")
        dates = [r[0] for r in new.select("event_date").distinct().collect()]
        if not dates:
            return
        stored = sinks.read_or_empty(spark, hit_table, HIT_SCHEMA).where(F.col("event_date").isin(dates))
        merged = runtime.materialize(stored.union(new).groupBy(*HIT_KEY).agg(F.max("Click_Classes").alias("Click_Classes")), "click-hits")
        sinks.overwrite_partitions(merged, hit_table, cluster=None)
        counts = runtime.materialize(daily_counts(merged, spec), "click-counts")
        counted = {r[0] for r in counts.select("event_date").distinct().collect()}
        sinks.overwrite_partitions(counts, target, cluster=None)
        # A date whose clicks are gone loses its old counts too.
        stale = sinks.stored_values(spark, target, RESULT, ["event_date"], lambda v: v[0] in set(dates) - counted)
        sinks.empty_partitions(spark, target, [{"event_date": d} for d, in sorted(stale)], RESULT)

    query = (
        on_time_hits(raw, late_days)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return sinks.read_or_empty(spark, target, RESULT)
