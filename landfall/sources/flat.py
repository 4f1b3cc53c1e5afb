"""The stored flat parameter table: one row per event parameter.

The table the refresh jobs maintain is partitioned by ``event_date`` and then
by ``load_shard``, the export shard a row was flattened from, so that
reloading a shard replaces exactly the rows that shard produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions.dates import as_date
from landfall.schemas import FLAT_COLUMNS, FLAT_SCHEMA

LOAD_SHARD = "load_shard"
FLAT_STORED_SCHEMA = T.StructType(FLAT_SCHEMA.fields + [T.StructField(LOAD_SHARD, T.StringType())])


def is_stored_layout(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a flat table stored by ``event_date`` and
    ``load_shard`` folders (checked on folder names, no files opened)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + f"/event_date=*/{LOAD_SHARD}=*")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.globStatus(jvm_path))


def read_flat(spark: SparkSession, path: str) -> DataFrame:
    """Read a flat table, stored by the refresh jobs or delivered as is,
    with its fixed schema."""
    if is_stored_layout(spark, path):
        return spark.read.schema(FLAT_STORED_SCHEMA).parquet(path).select(*FLAT_COLUMNS)
    return spark.read.schema(FLAT_SCHEMA).parquet(path)


def scan_flat_range(flat: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start <= event_date <= end; an absent bound imposes nothing.

    On a table partitioned by ``event_date`` the bounds prune partitions.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("event_date") >= F.lit(as_date(start)))
    if end is not None:
        cond = cond & (F.col("event_date") <= F.lit(as_date(end)))
    return flat.where(cond)
