"""The raw daily export: one nested row per hit, one shard per day.

A shard is the set of rows whose ``shard_date`` is its ``yyyyMMdd`` suffix.
Whether the export is one dataset with a ``shard_date`` column or a
directory partitioned by ``shard_date``, the shard filter reaches the scan:
as a pushed Parquet filter in the first case, as partition pruning in the
second.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from math import ceil

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from landfall.functions.dates import date_range, shard_suffix
from landfall.schemas import EXPORT_SCHEMA


#: File footers that one task reads.
FOOTERS_PER_TASK = 256


class SchemaMismatch(ValueError):
    pass


def _shape(dt: T.DataType):
    """A data type with nullability removed, for comparing layouts."""
    if isinstance(dt, T.StructType):
        return ("struct", tuple((f.name, _shape(f.dataType)) for f in dt.fields))
    if isinstance(dt, T.ArrayType):
        return ("array", _shape(dt.elementType))
    if isinstance(dt, T.MapType):
        return ("map", _shape(dt.keyType), _shape(dt.valueType))
    return dt.simpleString()


def schema_problems(found: T.StructType, expected: T.StructType) -> str:
    """What keeps ``found`` from having every expected column with the expected type; empty if nothing does."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in expected.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _shape(have[f.name]) != _shape(f.dataType):
            problems.append(f"{f.name}: found {have[f.name].simpleString()}, expected {f.dataType.simpleString()}")
    return "; ".join(problems)


def _expected(file: str, schema: T.StructType) -> T.StructType:
    """The columns of one file: a folder that names the shard stands for that column."""
    return T.StructType([f for f in schema.fields if f.name != "shard_date"]) if "shard_date=" in file else schema


def _footer(uri: str) -> T.StructType:
    system, path = FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
    return from_arrow_schema(pq.read_schema(path, filesystem=system))


def check_files(spark: SparkSession, files: list[str], schema: T.StructType) -> None:
    """Raise unless every file has the expected columns.

    Tasks read the footers, and only files with a problem come back. Where a task
    can't open or interpret a file, Spark's own reader decides about it.
    """
    if not files:
        return

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for file in batch["file"]:
                try:
                    problem = schema_problems(_footer(file), _expected(file, schema))
                except (OSError, ValueError, TypeError, pa.ArrowException, PySparkException):
                    problem = None
                if problem != "":
                    found.append((file, problem))
            yield pd.DataFrame(found, columns=["file", "problem"], dtype=object)

    listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(ceil(len(files) / FOOTERS_PER_TASK))
    doubtful = listed.mapInPandas(look, "file string, problem string").collect()
    unread = [r["file"] for r in doubtful if r["problem"] is None]
    with ThreadPoolExecutor(max_workers=16) as pool:
        layouts = pool.map(lambda file: spark.read.parquet(file).schema, unread)
        problems = {r["file"]: r["problem"] for r in doubtful if r["problem"]}
        problems |= {file: schema_problems(found, _expected(file, schema)) for file, found in zip(unread, layouts, strict=True)}
    wrong = sorted((file, problem) for file, problem in problems.items() if problem)
    if wrong:
        raise SchemaMismatch(f"export layout changed in {len(wrong)} files, first in {wrong[0][0]}: {wrong[0][1]}")


def read_export(spark: SparkSession, path: str, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Read the export with the fixed nested schema.

    The scans of date shards check the layout of the files that they read,
    and fail on a change before any row is read.
    """
    return spark.read.schema(schema).parquet(path)


def _in_shards(export: DataFrame, suffixes: list[str]) -> DataFrame:
    return export.where(F.col("shard_date").isin(suffixes))


def scan_date_shards(export: DataFrame, start, end) -> DataFrame:
    """Rows of the shards dated start..end inclusive, all columns unchanged.

    Raises if any file to be read lacks a column. ``start > end`` is an error.
    Dates of the range without rows add nothing; rows are not filtered on their own ``event_date``.
    """
    suffixes = [shard_suffix(d) for d in date_range(start, end)]
    files = [f for f in export.inputFiles() if "shard_date=" not in f or any(f"shard_date={s}/" in f for s in suffixes)]
    check_files(export.sparkSession, files, EXPORT_SCHEMA)
    return _in_shards(export, suffixes)


def shard_counts(export: DataFrame, start, end) -> dict[str, int]:
    """Row count of each shard of the range; a missing shard is absent.

    Reads only the ``shard_date`` column of the range's shards, and checks no layout.
    """
    rows = _in_shards(export, [shard_suffix(d) for d in date_range(start, end)]).groupBy("shard_date").count().collect()
    return {r["shard_date"]: r["count"] for r in rows}


def require_shards(export: DataFrame, start, end) -> list[str]:
    """The range's shard suffixes; raises when any shard has no rows."""
    wanted = [shard_suffix(d) for d in date_range(start, end)]
    found = shard_counts(export, start, end)
    missing = [s for s in wanted if not found.get(s)]
    if missing:
        raise FileNotFoundError(f"export shards missing or empty: {', '.join(missing)}")
    return wanted
