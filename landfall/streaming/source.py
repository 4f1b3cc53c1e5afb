"""The export as a file stream."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import parse_yyyymmdd
from landfall.schemas import EXPORT_SCHEMA


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.getFileStatus(jvm_path).isDirectory()


def read_export_stream(spark: SparkSession, path: str, files_per_trigger: int = 1_000) -> DataFrame:
    """Export rows as a stream with the fixed nested schema.

    A folder is watched for new files; a single file is read through its
    folder with a file-name filter, as the file source watches folders.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    folder, name = posixpath.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def _largest(key: str, slot: str) -> Column:
    """The largest value of ``slot`` among the row's parameters keyed ``key``."""
    params = F.filter(F.col("event_params"), lambda p: p["key"] == F.lit(key))
    return F.array_max(F.transform(params, lambda p: p["value"][slot]))


def row_hits(export: DataFrame) -> DataFrame:
    """One normalized hit per export row with parameters, pivoted within the
    row (no grouping, so it works on a stream without state)."""
    return export.where(
        parse_yyyymmdd(F.col("event_date")).isNotNull() & (F.coalesce(F.array_size("event_params"), F.lit(0)) > 0)
    ).select(
        F.col("user_pseudo_id").alias("upid"),
        parse_yyyymmdd(F.col("event_date")).alias("event_date"),
        F.timestamp_micros(F.col("event_timestamp")).alias("event_ts"),
        F.col("event_name"),
        F.col("device.category").alias("device_category"),
        _largest("ga_session_id", "int_value").alias("ga_session_id"),
        _largest("page_location", "string_value").alias("page_location"),
        _largest("Click_Classes", "string_value").alias("Click_Classes"),
        _largest("traffic_source_source", "string_value").alias("traffic_source"),
    )
