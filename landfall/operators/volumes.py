"""Daily volumes of the export and the flat table, and their reconciliation.

The flat table should hold exactly one row per export parameter, so per day
the export's parameter count minus the flat row count should be 0; a lost
or doubled load shows as a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import as_date, date_range, parse_yyyymmdd, shard_suffix, window_bounds


def daily_flat_volume(flat: DataFrame) -> DataFrame:
    """Flat rows per date, with weekday 1 = Sunday .. 7 = Saturday."""
    return flat.groupBy("event_date").agg(F.count(F.lit(1)).alias("row_count")).select(
        "event_date", F.dayofweek("event_date").cast("long").alias("weekday_num"), "row_count"
    )


def daily_raw_volume(export: DataFrame) -> DataFrame:
    """Hits and parameter elements per shard, dated by the shard name.

    ``array_size`` of a NULL list is NULL, which ``sum`` skips, so the
    parameter count is NULL only when every list of the shard is NULL.
    """
    return (
        export.groupBy("shard_date")
        .agg(F.count(F.lit(1)).alias("raw_event_cnt"), F.sum(F.array_size("event_params")).cast("long").alias("raw_param_cnt"))
        .select(parse_yyyymmdd(F.col("shard_date")).alias("event_date"), "raw_event_cnt", "raw_param_cnt")
    )


def previous_day_volume(daily: DataFrame) -> DataFrame:
    """Each day's row count beside that of the latest earlier date present.

    A window without partitioning runs in one task; its input is the daily
    aggregate, one row per calendar date.
    """
    w = Window.orderBy("event_date")
    return daily.withColumn("prev_day_row_count", F.lag("row_count").over(w))


def join_daily_volumes(flat_daily: DataFrame, raw_daily: DataFrame, how: str = "left") -> DataFrame:
    """Every flat date with the export volumes of the same date, if any.

    ``how="full"`` also keeps export dates that have no flat rows at all,
    which a flat-side join cannot show.
    """
    joined = flat_daily.join(raw_daily, "event_date", how)
    weekday = F.coalesce(F.col("weekday_num"), F.dayofweek("event_date").cast("long"))
    return joined.select(
        "event_date", weekday.alias("weekday_num"), F.col("row_count").alias("flat_row_count"), "raw_event_cnt", "raw_param_cnt"
    )


def reconcile_raw_flat(flat_daily: DataFrame, raw_daily: DataFrame) -> DataFrame:
    """Per date of either side: export parameters minus flat rows.

    A full join, so a wholly missing flat day shows as a positive difference.
    """
    f = flat_daily.select("event_date", F.col("row_count").alias("flat_row_count"))
    r = raw_daily.select("event_date", "raw_param_cnt")
    return f.join(r, "event_date", "full").select(
        "event_date",
        F.coalesce(F.col("flat_row_count"), F.lit(0).cast("long")).alias("flat_row_count"),
        "raw_param_cnt",
        (F.col("raw_param_cnt") - F.coalesce(F.col("flat_row_count"), F.lit(0))).cast("long").alias("diff_from_raw_param_cnt"),
    )


def faulty_loads(flat: DataFrame, export: DataFrame) -> DataFrame:
    """Dates for which the export gives another number of flat rows than are stored, with both numbers.

    Dates without any export row are left out. One leaf of the parameter lists
    is enough to count them.
    """
    stored = flat.groupBy("event_date").agg(F.count("*").alias("stored_rows"))
    given = export.groupBy(parse_yyyymmdd(F.col("event_date")).alias("event_date")).agg(F.sum(F.array_size("event_params.key")).alias("export_rows"))
    rows = given.where(F.col("event_date").isNotNull() & (F.col("export_rows") > 0)).join(stored, "event_date", "left")
    number = F.coalesce("stored_rows", F.lit(0))
    return rows.where(number != F.col("export_rows")).select("event_date", number.alias("stored_rows"), "export_rows")


def raw_flat_audit(flat: DataFrame, export: DataFrame, as_of, from_days: int = 30, to_days: int = 2) -> DataFrame:
    """The monthly audit: flat dates from ``as_of - from_days`` on, beside
    the export parameter counts of the shards ``as_of - from_days`` ..
    ``as_of - to_days``; newest first for display."""
    d = as_date(as_of)
    lo, hi = F.date_sub(F.lit(d), from_days), F.date_sub(F.lit(d), to_days)
    flat_daily = daily_flat_volume(flat.where(F.col("event_date") >= lo))
    raw = daily_raw_volume(export.where(F.col("shard_date").isin(*_suffixes(d, from_days, to_days)))).where(
        F.col("event_date").between(lo, hi)
    )
    return (
        flat_daily.join(raw.select("event_date", "raw_param_cnt"), "event_date", "left")
        .select(
            "event_date",
            "weekday_num",
            F.col("row_count").alias("flat_row_count"),
            "raw_param_cnt",
            (F.col("raw_param_cnt") - F.col("row_count")).cast("long").alias("diff_from_raw_param_cnt"),
        )
        .orderBy(F.col("event_date").desc())
    )


def _suffixes(d, from_days: int, to_days: int) -> list[str]:
    a, b = window_bounds(d, from_days, to_days)
    return [shard_suffix(x) for x in date_range(a, b)]
