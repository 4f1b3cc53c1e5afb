"""Repairs of stored tables whose loads went wrong: lost, doubled or late ones.

A repair finds its own dates. It first writes everything that it is going to store
to a journal folder, and only then replaces dates in the stored tables. Each entry
of the journal is written once. So a repair that stopped midway is finished by calling
it again with the same journal: what it had planned is stored again, whatever state
the tables are in. The journal stays as the record of the repair; a finished one does
nothing more, and the next repair takes a new folder.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.operators import events, volumes
from landfall.plans import build
from landfall.plans.refresh import MART_SCHEMA, read_mart, read_stored_flat
from landfall.schemas import FLAT_COLUMNS
from landfall.sources import sinks
from landfall.sources.flat import FLAT_STORED_SCHEMA, LOAD_SHARD
from landfall.spec import PRESET, AttributionSpec

PARTS = ["event_date", LOAD_SHARD]


class Journal:
    """Tables in a folder that are each written once, as a whole."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")

    def has(self, name: str) -> bool:
        # Spark adds this file when all others are complete.
        return sinks.exists(self.spark, f"{self.folder}/{name}/_SUCCESS")

    def entry(self, name: str, make: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.folder}/{name}"
        if not self.has(name):
            make().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        self.entry("finished", lambda: self.spark.range(1))


def _dates(df: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in df.select("event_date").distinct().collect())


def _planned_loads(journal: Journal, export: DataFrame, flat_target: str) -> tuple[DataFrame, DataFrame]:
    """The faulty dates with both row counts, and the rows that they should have."""
    faults = journal.entry("faulty-loads", lambda: volumes.faulty_loads(read_stored_flat(export.sparkSession, flat_target), export))
    suffixes = [d.strftime("%Y%m%d") for d in _dates(faults)]
    reload = export.where(F.col("event_date").isin(suffixes))
    rows = journal.entry("flat", lambda: events.flatten_params(reload, carry=("shard_date",)).withColumnRenamed("shard_date", LOAD_SHARD))
    return faults, rows


def _store_loads(faults: DataFrame, rows: DataFrame, flat_target: str) -> None:
    """Replaces the faulty dates: new partitions first, then what else is stored for these dates is emptied."""
    spark, dates = rows.sparkSession, set(_dates(faults))
    if not dates:
        return
    written = {tuple(r) for r in rows.select(*PARTS).distinct().collect()}
    stored = sinks.stored_values(spark, flat_target, FLAT_STORED_SCHEMA, PARTS, lambda v: v[0] in dates)
    sinks.overwrite_partitions(sinks.gathered(rows, PARTS), flat_target, partitions=PARTS, cluster=None)
    stale = sorted(stored - written)
    sinks.empty_partitions(spark, flat_target, [dict(zip(PARTS, v, strict=True)) for v in stale], FLAT_STORED_SCHEMA)


def repair_flat_loads(export: DataFrame, flat_target: str, journal: str) -> DataFrame:
    """Reloads the dates whose number of stored rows differs from what the export gives.

    Returns these dates with both numbers. Other dates, and dates that the export
    lacks, stay as they are.
    """
    log = Journal(export.sparkSession, journal)
    faults, rows = _planned_loads(log, export, flat_target)
    if not log.has("finished"):
        _store_loads(faults, rows, flat_target)
        log.close()
    return faults


def affected_dates(stored: DataFrame, rows: DataFrame, dates: list[dt.date]) -> list[dt.date]:
    """``dates``, and all dates of sessions that have a stored or new row on one of them.

    Sessions cross midnight, and their attributes look at all of their hits.
    """
    old, new = build.session_days(stored), build.session_days(rows)
    own = old.where(F.col("event_date").isin(dates)).union(new).select(*build.SESSION).distinct()
    return sorted({*dates, *_dates(old.join(own, build.SESSION, "left_semi"))})


def stale_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` on dates whose rows differ from those of ``before``."""
    sided = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1)))
    differing = sided.groupBy(*after.columns).agg(F.sum("side").alias("more")).where("more != 0").select("event_date").distinct()
    return after.join(differing, "event_date", "left_semi").select(*after.columns)


def repair_report(
    export: DataFrame,
    source_master: DataFrame,
    device_master: DataFrame,
    flat_target: str,
    mart_target: str,
    journal: str,
    spec: AttributionSpec = PRESET,
) -> list[dt.date]:
    """Repairs the flat table, then rebuilds the report dates whose figures the repair changes.

    Both the report before and after are built for the affected dates only. Hand edits
    on other dates stay. Returns the rebuilt dates.
    """
    spark = export.sparkSession
    log = Journal(spark, journal)
    faults, rows = _planned_loads(log, export, flat_target)

    def rebuilt() -> DataFrame:
        dates, stored = _dates(faults), read_stored_flat(spark, flat_target)
        if not dates:
            return read_mart(spark, mart_target).limit(0)
        repaired = stored.where(~F.col("event_date").isin(dates)).unionByName(rows.select(*FLAT_COLUMNS))
        affected = affected_dates(stored, rows, dates)
        report = lambda flat: build.attribution_mart(flat, source_master, device_master, spec, dates=affected)
        return stale_rows(report(stored), report(repaired)).select(*MART_SCHEMA.fieldNames())

    report = log.entry("report", rebuilt)
    stale = _dates(report)
    if not log.has("finished"):
        _store_loads(faults, rows, flat_target)
        if stale:
            sinks.overwrite_partitions(report, mart_target)
        log.close()
    return stale
