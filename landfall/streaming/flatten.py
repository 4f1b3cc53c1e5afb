"""Continuous flatten of the export into a flat table stored by date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import events, validation
from landfall.schemas import FLAT_COLUMNS, FLAT_SCHEMA
from landfall.streaming.source import read_export_stream


def stream_flatten_params(spark: SparkSession, export_path: str, sink: str, quarantine: str, checkpoint: str, files_per_trigger: int = 1_000) -> DataFrame:
    """Flattens every export row available, appending to ``sink``.

    Two queries read the same stream: one appends flat rows to a Parquet
    sink partitioned by ``event_date``, the other appends rows whose date
    does not parse to ``quarantine`` with the rule they break. The file
    sink commits each batch's files in its log together with the source
    offsets, so a restart replays neither lost nor repeated rows.
    Returns the sink's content.
    """
    flat = events.flatten_params(read_export_stream(spark, export_path, files_per_trigger))
    flat_query = (
        flat.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/flat")
        .partitionBy("event_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    bad = validation.export_violations(read_export_stream(spark, export_path, files_per_trigger)).where(
        F.col("rule") == validation.BAD_EVENT_DATE
    )
    bad_query = (
        bad.writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint}/quarantine")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(quarantine)
    )
    flat_query.awaitTermination()
    bad_query.awaitTermination()
    return spark.read.schema(FLAT_SCHEMA).parquet(sink).select(*FLAT_COLUMNS)
