"""Streaming anchor credit and session attributes.

A late hit can change the credit of hits of its session written earlier,
and rows of one hit (same browser, date, time and name) can arrive in
different triggers, possibly with different session ids. Each trigger
therefore:

1. appends its hits, pivoted within each export row, to a hit store kept as
   the stream's state, bucketed by browser;
2. re-pivots the stored rows of the browsers it touched, so rows of one hit
   merge exactly as in the batch pivot;
3. recomputes those browsers with the batch operators (the sliced anchor
   scan, or the session attribute parts);
4. writes those browsers' rows as a new version; readers take the latest
   version of each browser.

A trigger reads and writes what belongs to the browsers it touches and leaves
all other result files alone. The store and the results are written
idempotently per trigger, and the checkpoint records which triggers finished,
so a restart resumes from the kept state.

Session attributes are stored as reduced parts per (browser, session key)
and combined per key when read. The NULL key, which spans browsers, is
exact as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.operators import attribution, events, sessions
from landfall.schemas import ANCHORED_COLUMNS, HIT_COLUMNS
from landfall.sources import sinks
from landfall.spec import PRESET, AttributionSpec
from landfall.streaming.source import read_export_stream, row_hits

USER_BUCKET = "user_bucket"
BATCH = "batch_id"
BUCKETS = 64

STORE_SCHEMA = T.StructType(
    [
        T.StructField("upid", T.StringType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("device_category", T.StringType()),
        T.StructField("ga_session_id", T.LongType()),
        T.StructField("page_location", T.StringType()),
        T.StructField("Click_Classes", T.StringType()),
        T.StructField("traffic_source", T.StringType()),
        T.StructField(USER_BUCKET, T.IntegerType()),
        T.StructField(BATCH, T.LongType()),
    ]
)


def user_bucket(buckets: int = BUCKETS) -> Column:
    return F.pmod(F.xxhash64(F.col("upid")), F.lit(buckets)).cast("int")


def touched_hits(batch: DataFrame, batch_id: int, store: str) -> DataFrame:
    """Stores the trigger's rows and returns the re-pivoted hits of every
    browser the trigger touched (all their stored rows, old and new)."""
    spark = batch.sparkSession
    rows = batch.withColumn(USER_BUCKET, user_bucket()).withColumn(BATCH, _version(batch_id))
    sinks.overwrite_partitions(rows.select(*STORE_SCHEMA.fieldNames()), store, partitions=(USER_BUCKET, BATCH), cluster=None)
    users = rows.select("upid", USER_BUCKET).distinct()
    buckets = [r[0] for r in users.select(USER_BUCKET).distinct().collect()]
    stored = sinks.read_table(spark, store, STORE_SCHEMA).where(F.col(USER_BUCKET).isin(buckets))
    mine = stored.join(users.select("upid"), stored["upid"].eqNullSafe(users["upid"]), "left_semi")
    return mine.groupBy("upid", "event_date", "event_ts", "event_name").agg(
        F.min("device_category").alias("device_category"),
        F.max("ga_session_id").alias("ga_session_id"),
        F.max("page_location").alias("page_location"),
        F.max("Click_Classes").alias("Click_Classes"),
        F.max("traffic_source").alias("traffic_source"),
    ).select(*HIT_COLUMNS)


def _run(spark: SparkSession, export_path: str, checkpoint: str, files_per_trigger: int, step) -> None:
    query = (
        row_hits(read_export_stream(spark, export_path, files_per_trigger))
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(step)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


ANCHOR_SCHEMA = T.StructType(
    [T.StructField(c, T.DateType() if c == "event_date" else T.TimestampType() if c == "event_ts" else T.StringType()) for c in ANCHORED_COLUMNS]
    + [T.StructField("upid", T.StringType()), T.StructField(BATCH, T.LongType())]
)


def _version(batch_id: int) -> Column:
    return F.lit(batch_id).cast("long")


def _latest(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    return sinks.latest_versions(sinks.read_or_empty(spark, target, schema), "upid", BATCH)


def stream_anchor_attribution(
    spark: SparkSession,
    export_path: str,
    store: str,
    target: str,
    checkpoint: str,
    spec: AttributionSpec = PRESET,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Runs the anchor stream over everything available and returns the
    anchored hits (the columns of ``attribution.attribute_to_anchor``)."""

    def step(batch: DataFrame, batch_id: int) -> None:
        hits = events.hit_fields(touched_hits(batch, batch_id, store), spec)
        anchored = attribution.anchor_scan(hits, spec).withColumn(BATCH, _version(batch_id))
        sinks.add_version(anchored.select(*ANCHOR_SCHEMA.fieldNames()), target, BATCH)

    _run(spark, export_path, checkpoint, files_per_trigger, step)
    return _latest(spark, target, ANCHOR_SCHEMA).select(*ANCHORED_COLUMNS)


def _parts_schema(spec: AttributionSpec) -> T.StructType:
    fields = [T.StructField("upid", T.StringType()), T.StructField(sessions.KEY, T.StringType())]
    for name in sessions.hit_parts(spec):
        kind = T.StringType() if name == "_dev" else T.TimestampType() if name in ("_v", "_l", "_r") else T.BooleanType()
        fields.append(T.StructField(name, kind))
    return T.StructType(fields + [T.StructField(BATCH, T.LongType())])


def stream_session_flags(
    spark: SparkSession,
    export_path: str,
    store: str,
    target: str,
    checkpoint: str,
    spec: AttributionSpec = PRESET,
    files_per_trigger: int = 1_000,
) -> DataFrame:
    """Runs the attribute stream over everything available and returns the
    attributes per session key (the NULL key as one row)."""
    schema = _parts_schema(spec)

    def step(batch: DataFrame, batch_id: int) -> None:
        hits = events.hit_fields(touched_hits(batch, batch_id, store), spec)
        parts = hits.groupBy("upid", sessions.KEY).agg(*sessions.part_aggregates(spec)).withColumn(BATCH, _version(batch_id))
        sinks.add_version(parts, target, BATCH)

    _run(spark, export_path, checkpoint, files_per_trigger, step)
    parts = _latest(spark, target, schema)
    return parts.groupBy(sessions.KEY).agg(*sessions.part_aggregates(spec, reduced=True)).select(
        sessions.KEY, *sessions.flag_columns(spec)
    )
