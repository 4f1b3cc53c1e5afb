"""Writing stored tables partitioned by date.

The report and the flat table are Parquet directories with one folder per
``event_date`` (the flat table also has one per ``load_shard`` below it).
Replacing data always goes through Spark's writer: a dynamic partition
overwrite replaces exactly the partitions present in the new rows, and a
partition that must end empty is overwritten with an empty frame. New rows
are written to the working folder first, so they are complete before
anything stored is touched and a rerun starts from the same rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import runtime
from landfall.functions.dates import as_date, date_range
from landfall.schemas import REPORT_KEYS

CLUSTER = ("event_page_location", "device_category")
#: Rows that a task sorts to write them by partition.
SORTED_ROWS = 250_000


def clustered(df: DataFrame, partition: str = "event_date", cluster: Iterable[str] = CLUSTER) -> DataFrame:
    """Rows grouped by date and sorted by (date, cluster keys) within each task.

    Meant for the report, where a date holds at most one row per cell and
    landing page: sending each date to one task stays bounded, gives one
    sorted file per date (tight Parquet min/max statistics on page and
    device), and avoids the sampling pass of a range partitioning.
    """
    keys = [F.col(k).asc_nulls_first() for k in (partition, *cluster)]
    writers = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(writers, partition).sortWithinPartitions(*keys)


def gathered(df: DataFrame, partitions: Iterable[str]) -> DataFrame:
    """Stored rows dealt out by partition for writing, about ``SORTED_ROWS`` to a task.

    A writer sorts the rows of its task by partition. How many a scan gives to one
    task depends on how the files compress, so without this the sort can take any
    amount of memory. A large partition is split over several tasks. ``df`` is read
    three times: for its number of rows, for the borders between tasks, and to write.
    """
    return df.repartitionByRange(max(1, ceil(df.count() / SORTED_ROWS)), *partitions, F.xxhash64(*df.columns))


def write_clustered(df: DataFrame, target: str, partition: str = "event_date", cluster: Iterable[str] = CLUSTER) -> None:
    """Full build: replaces the whole table, one folder per date."""
    clustered(df, partition, cluster).write.mode("overwrite").partitionBy(partition).parquet(target)


def overwrite_partitions(df: DataFrame, target: str, partitions: Iterable[str] = ("event_date",), cluster: Iterable[str] | None = CLUSTER) -> None:
    """Replaces only the partitions present in ``df``; other folders keep
    their files."""
    parts = list(partitions)
    # Without clustering, rows stay in their tasks (no shuffle by date, so a
    # large date is written by many tasks) and are only sorted by partition.
    out = clustered(df, parts[0], cluster) if cluster else df.sortWithinPartitions(*parts)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(target)
    )


def read_or_empty(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The table at ``target``, or no rows while nothing has been written there."""
    return read_table(spark, target, schema) if exists(spark, target) else spark.createDataFrame([], schema)


def read_table(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """A stored table with its columns in schema order."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def _filesystem(spark: SparkSession, path: str):
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, target: str) -> bool:
    """Whether the table folder exists (a metadata call, no listing job)."""
    fs, path = _filesystem(spark, target)
    return bool(fs.exists(path))


def _partition_value(raw: str, dtype: T.DataType):
    text = unquote(raw)
    if text == "__HIVE_DEFAULT_PARTITION__":
        return None
    if isinstance(dtype, T.DateType):
        return dt.date.fromisoformat(text)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return int(text)
    return text


def partition_values(spark: SparkSession, target: str, schema: T.StructType, columns: list[str]) -> set[tuple]:
    """Values of the leading partition columns present as folders, read from
    folder names with one glob (no files are opened)."""
    if not exists(spark, target):
        return set()
    fs, path = _filesystem(spark, target.rstrip("/") + "/" + "/".join(f"{c}=*" for c in columns))
    statuses = fs.globStatus(path) or []
    types = {f.name: f.dataType for f in schema.fields}
    out = set()
    for st in statuses:
        if not st.isDirectory():
            continue
        parts = str(st.getPath().toString()).rstrip("/").split("/")[-len(columns):]
        out.add(tuple(_partition_value(p.split("=", 1)[1], types[c]) for p, c in zip(parts, columns)))
    return out


def partition_path(target: str, values: dict) -> str:
    parts = [f"{k}={v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v}" for k, v in values.items()]
    return "/".join([target.rstrip("/"), *parts])


def empty_partition(spark: SparkSession, target: str, values: dict, schema: T.StructType) -> None:
    """Overwrites one partition folder with no rows."""
    rest = T.StructType([f for f in schema.fields if f.name not in values])
    spark.createDataFrame([], rest).coalesce(1).write.mode("overwrite").parquet(partition_path(target, values))


def empty_partitions(spark: SparkSession, target: str, partitions: list[dict], schema: T.StructType, parallel: int = 8) -> None:
    """Overwrites several partition folders with no rows. Each is a small
    job of its own, so they are submitted together from a thread pool and
    run side by side on the cluster."""
    if len(partitions) <= 1:
        for values in partitions:
            empty_partition(spark, target, values, schema)
        return
    with ThreadPoolExecutor(max_workers=min(parallel, len(partitions))) as pool:
        list(pool.map(lambda values: empty_partition(spark, target, values, schema), partitions))


def stored_values(spark: SparkSession, target: str, schema: T.StructType, columns: list[str], where=None) -> set[tuple]:
    """Partition values of the stored table, optionally only those for which
    ``where(values)`` holds (a Python predicate on the value tuple)."""
    values = partition_values(spark, target, schema, columns)
    return {v for v in values if where is None or where(v)}


def replace_date_range(df: DataFrame, target: str, start, end, schema: T.StructType) -> None:
    """Replaces the dates start..end with ``df``; range dates without new
    rows end empty. New rows dated outside the range are an error, raised
    before anything is written."""
    spark = df.sparkSession
    lo, hi = as_date(start), as_date(end)
    date_range(lo, hi)
    staged = runtime.materialize(df, "replace-range")
    outside = staged.where(~F.col("event_date").between(F.lit(lo), F.lit(hi))).limit(1).count()
    if outside:
        raise ValueError(f"new rows dated outside {lo}..{hi}")
    written = {r[0] for r in staged.select("event_date").distinct().collect()}
    stored = stored_values(spark, target, schema, ["event_date"], lambda v: v[0] is not None and lo <= v[0] <= hi)
    overwrite_partitions(staged, target)
    empty_partitions(spark, target, [{"event_date": d} for (d,) in sorted(stored) if d not in written], schema)


def upsert_by_grain(df: DataFrame, target: str, schema: T.StructType, keys: list[str] = REPORT_KEYS) -> None:
    """Merges ``df`` into the stored table on ``keys`` (NULL equal to NULL):
    stored rows whose key matches a new row are replaced, new keys are
    inserted, everything else stays. Only dates holding new rows are
    rewritten."""
    spark = df.sparkSession
    new = runtime.materialize(df, "upsert-new")
    dates = sorted({r[0] for r in new.select("event_date").distinct().collect()})
    if not dates:
        return
    stored = read_table(spark, target, schema).where(F.col("event_date").isin(dates))
    grain = new.select(*keys).distinct()
    kept = stored.join(grain, [stored[k].eqNullSafe(grain[k]) for k in keys], "left_anti")
    merged = runtime.materialize(kept.unionByName(new.select(*schema.fieldNames())), "upsert-merged")
    overwrite_partitions(merged, target)


def add_version(new: DataFrame, target: str, version: str) -> None:
    """Writes a version of some groups beside the stored ones, which keep their files.

    ``version`` is a column that grows from write to write and partitions the table.
    Writing a version again replaces it. Rows that later versions replace stay
    stored; to drop them, write what ``latest_versions`` returns to a new table.
    """
    overwrite_partitions(new, target, partitions=(version,), cluster=None)


def latest_versions(table: DataFrame, key: str, version: str) -> DataFrame:
    """Of each group of rows with the same ``key`` (NULL equal to NULL), those of its latest version."""
    latest = table.groupBy(F.col(key).alias("_of")).agg(F.max(version).alias("_latest"))
    mine = F.col(key).eqNullSafe(F.col("_of")) & (F.col(version) == F.col("_latest"))
    return table.join(latest, mine, "left_semi")
