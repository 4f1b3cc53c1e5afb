"""Daily refreshes of the stored flat table and report.

Each day settles the dates ``as_of - 7`` .. ``as_of - 2``; hits that arrive
later than the last refresh of their date are not picked up.

* ``refresh_flat`` re-flattens the window's export shards into the flat
  table. The flat table is stored by ``event_date`` and then ``load_shard``
  (the shard a row came from). A flattened row keeps its own date even
  outside the window, so the refresh owns two sets of partitions: every
  partition of a window date, and every partition loaded from a window
  shard. It rewrites those that get rows and empties the rest. A rerun
  rewrites the same partitions with the same rows.
* ``refresh_mart_window`` rebuilds the window's report from the window's
  flat rows only, with the script's source rules, and replaces the window's
  dates, emptying those without rows.
* ``refresh_mart_incremental`` builds the report over all history and
  overwrites only the dates present among the window's new rows.
* ``daily_refresh_run`` chains the flat refresh, the incremental report
  refresh and the check suite; ``backfill_refresh_range`` replays it per day
  and resumes after the last finished day.

New rows are written to the working folder before stored partitions are
replaced, and the flat refresh checks every window shard before it writes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall import runtime
from landfall.functions.dates import as_date, date_range, window_bounds
from landfall.operators import events, funnel, quality, validation
from landfall.plans import build
from landfall.schemas import FLAT_COLUMNS, mart_schema
from landfall.sources import sinks
from landfall.sources.export import require_shards, scan_date_shards
from landfall.sources.flat import FLAT_STORED_SCHEMA, LOAD_SHARD
from landfall.spec import PRESET, AttributionSpec

MART_SCHEMA = mart_schema()
# load_shard of rows stored before the table tracked which shard they came from.
EARLIER_LOADS = "earlier"


def window(as_of, spec: AttributionSpec = PRESET) -> tuple[dt.date, dt.date]:
    return window_bounds(as_of, spec.refresh_from_days, spec.refresh_to_days)


def in_window(lo: dt.date, hi: dt.date):
    return F.col("event_date").between(F.lit(lo), F.lit(hi))


# Flat table ---------------------------------------------------------------


def store_flat(flat: DataFrame, target: str, load_shard: str = EARLIER_LOADS) -> None:
    """Writes a flat table as the refresh jobs store it."""
    rows = flat.select(*FLAT_COLUMNS).withColumn(LOAD_SHARD, F.lit(load_shard))
    sinks.gathered(rows, ["event_date"]).sortWithinPartitions("event_date").write.mode("overwrite").partitionBy("event_date", LOAD_SHARD).parquet(target)


def read_stored_flat(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_table(spark, target, FLAT_STORED_SCHEMA).select(*FLAT_COLUMNS)


def refresh_flat(export: DataFrame, target: str, as_of, quarantine: str | None = None, spec: AttributionSpec = PRESET) -> None:
    """Re-flattens the window's shards into the stored flat table at ``target``.

    Raises before writing anything when a window shard is missing or empty.
    Export rows whose date does not parse are written to ``quarantine`` with
    the reason, and are not flattened.
    """
    spark = export.sparkSession
    lo, hi = window(as_of, spec)
    shards = require_shards(export, lo, hi)
    raw = scan_date_shards(export, lo, hi)
    if quarantine:
        bad = validation.export_violations(raw).where(F.col("rule") == validation.BAD_EVENT_DATE)
        bad.write.mode("overwrite").parquet(quarantine)
    new = runtime.materialize(
        events.flatten_params(raw, carry=("shard_date",)).withColumnRenamed("shard_date", LOAD_SHARD), "flat-new"
    )
    written = {(r[0], r[1]) for r in new.select("event_date", LOAD_SHARD).distinct().collect()}
    window_shards = set(shards)

    def owned(values) -> bool:
        d, shard = values
        return (d is not None and lo <= d <= hi) or shard in window_shards

    stale = sinks.stored_values(spark, target, FLAT_STORED_SCHEMA, ["event_date", LOAD_SHARD], owned) - written
    parts = ["event_date", LOAD_SHARD]
    sinks.overwrite_partitions(sinks.gathered(new, parts), target, partitions=parts, cluster=None)
    sinks.empty_partitions(spark, target, [{"event_date": d, LOAD_SHARD: s} for d, s in sorted(stale)], FLAT_STORED_SCHEMA)


# Report -------------------------------------------------------------------


def store_mart(mart: DataFrame, target: str) -> None:
    sinks.write_clustered(mart.select(*MART_SCHEMA.fieldNames()), target)


def read_mart(spark: SparkSession, target: str) -> DataFrame:
    return sinks.read_table(spark, target, MART_SCHEMA)


def window_rows_script(flat: DataFrame, source_master: DataFrame, device_master: DataFrame, as_of, spec: AttributionSpec = PRESET) -> DataFrame:
    """The script refresh's new rows: the report over the window's flat rows only."""
    lo, hi = window(as_of, spec)
    return build.attribution_mart(flat.where(in_window(lo, hi)), source_master, device_master, spec, rules="script")


def refresh_mart_window(flat, source_master, device_master, target: str, as_of, spec: AttributionSpec = PRESET) -> None:
    lo, hi = window(as_of, spec)
    new = window_rows_script(flat, source_master, device_master, as_of, spec)
    sinks.replace_date_range(new, target, lo, hi, MART_SCHEMA)


def window_rows_incremental(
    flat,
    source_master,
    device_master,
    as_of,
    spec: AttributionSpec = PRESET,
    keep_filler: bool = True,
    flagged=None,
    context_days: int | None = None,
) -> DataFrame:
    """The model refresh's new rows: the report over all history, window dates only.

    ``keep_filler=False`` also drops the empty filler rows, as a filter on
    the report's nullable page column does. ``flagged`` reuses anchored,
    flagged hits already computed from ``flat``. ``context_days`` reads only
    the window padded by that many days on both sides instead of all
    history (pruning date partitions); the result is the same for every
    session that spans at most that many days.
    """
    lo, hi = window(as_of, spec)
    if context_days is not None:
        pad = dt.timedelta(days=context_days)
        flat = flat.where(F.col("event_date").between(F.lit(lo - pad), F.lit(hi + pad)))
        flagged = None
    rows = build.attribution_mart(flat, source_master, device_master, spec, flagged=flagged, dates=(lo, hi))
    return rows if keep_filler else rows.where(F.col("event_page_location").isNotNull())


def refresh_mart_incremental(
    flat, source_master, device_master, target: str, as_of, spec: AttributionSpec = PRESET, flagged=None, context_days: int | None = None
) -> None:
    new = window_rows_incremental(flat, source_master, device_master, as_of, spec, flagged=flagged, context_days=context_days)
    sinks.overwrite_partitions(new, target)


# Daily run ----------------------------------------------------------------


@dataclass
class RunResult:
    as_of: dt.date
    violations: DataFrame
    passed: bool


def daily_refresh_run(
    export: DataFrame,
    source_master: DataFrame,
    device_master: DataFrame,
    flat_target: str,
    mart_target: str,
    as_of=None,
    checks_target: str | None = None,
    quarantine: str | None = None,
    spec: AttributionSpec = PRESET,
) -> RunResult:
    """Flat refresh, then incremental report refresh on the flat table just
    written, then the check suite on the new tables.

    ``as_of`` defaults to today's Asia/Tokyo date. Violations are written
    to ``checks_target``; any violation marks the run failed, and the
    written tables stay in place. Export rows with a bad date are written to
    ``quarantine`` with the reason.
    """
    spark = export.sparkSession
    day = as_date(as_of) if as_of is not None else tokyo_today()
    refresh_flat(export, flat_target, day, quarantine, spec)
    flat = read_stored_flat(spark, flat_target)
    # One anchor scan serves the report (keyed hits) and the checks (all hits).
    flagged = build.flagged_events(flat, spec, keyed_only=False)
    refresh_mart_incremental(flat, source_master, device_master, mart_target, day, spec, flagged=flagged)
    mart = read_mart(spark, mart_target)
    violations = quality.union_violations(
        quality.int_layer_checks(*funnel.session_and_click_counts(flagged, spec), spec),
        quality.mart_layer_checks(mart, spec),
    )
    if checks_target:
        violations.write.mode("overwrite").parquet(checks_target)
        violations = spark.read.parquet(checks_target)
    return RunResult(day, violations, violations.limit(1).count() == 0)


def tokyo_today() -> dt.date:
    return (dt.datetime.now(dt.timezone.utc) + dt.timedelta(hours=9)).date()


def backfill_refresh_range(
    export: DataFrame,
    source_master: DataFrame,
    device_master: DataFrame,
    flat_target: str,
    mart_target: str,
    first,
    last,
    progress: str,
    checks: str | None = None,
    spec: AttributionSpec = PRESET,
) -> list[RunResult]:
    """Runs the daily run for each as_of from first to last, in order.

    Each day's violations and quarantined rows go to folders of that day under
    ``checks`` (by default beside the report). After each finished day a marker row goes to ``progress``; a restart
    skips the days already marked and reruns the first unfinished one,
    which is safe since each daily run is idempotent.
    """
    spark = export.sparkSession
    days = date_range(first, last)
    done = {r[0] for r in spark.read.parquet(progress).select("as_of").collect()} if sinks.exists(spark, progress) else set()
    results = []
    for day in days:
        if day in done:
            continue
        own = f"{checks or mart_target + '_checks'}/{day.isoformat()}"
        results.append(
            daily_refresh_run(export, source_master, device_master, flat_target, mart_target, day, f"{own}/violations", f"{own}/quarantine", spec)
        )
        marker = T.StructType([T.StructField("as_of", T.DateType()), T.StructField("passed", T.BooleanType())])
        spark.createDataFrame([(day, results[-1].passed)], marker).write.mode("append").parquet(progress)
    return results

