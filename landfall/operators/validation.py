"""Checks on raw export rows before they are flattened, and the cost of the
refresh schedule for late uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import parse_yyyymmdd

BAD_EVENT_DATE = "bad_event_date"
SHARD_MISMATCH = "shard_mismatch"
NO_TIMESTAMP = "no_timestamp"
NO_PARAMS = "no_params"
NO_SESSION_ID = "no_session_id"
NO_USER = "no_user"

ROW_COLUMNS = ["shard_date", "event_date", "event_timestamp", "event_name", "user_pseudo_id"]


def export_violations(export: DataFrame) -> DataFrame:
    """One row per (export row, broken rule), in one scan.

    Rules: the date is NULL or not an existing ``yyyyMMdd`` date; a valid
    date differs from the shard; no timestamp; no parameters; no
    parameter keyed exactly ``ga_session_id`` with an integer value; no
    browser id. The flatten drops or the report misreads each of these.
    """
    parsed = parse_yyyymmdd(F.col("event_date"))
    has_session = F.exists(
        F.col("event_params"), lambda p: (p["key"] == F.lit("ga_session_id")) & p["value"]["int_value"].isNotNull()
    )
    rules = [
        (BAD_EVENT_DATE, parsed.isNull()),
        (SHARD_MISMATCH, parsed.isNotNull() & (F.col("event_date") != F.col("shard_date"))),
        (NO_TIMESTAMP, F.col("event_timestamp").isNull()),
        (NO_PARAMS, F.coalesce(F.array_size("event_params"), F.lit(0)) == 0),
        (NO_SESSION_ID, ~F.coalesce(has_session, F.lit(False))),
        (NO_USER, F.col("user_pseudo_id").isNull()),
    ]
    broken = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]))
    return export.select(*ROW_COLUMNS, F.explode(broken).alias("rule"))


def upload_micros() -> F.Column:
    """Upload time of a hit: client time plus upload delay, NULL if either is."""
    return F.col("event_timestamp") + F.col("event_server_timestamp_offset")


def tokyo_moment(d: F.Column, hour: int) -> F.Column:
    """Epoch microseconds of ``hour``:00 Asia/Tokyo on date ``d``."""
    ts = F.make_timestamp(F.year(d), F.month(d), F.dayofmonth(d), F.lit(hour), F.lit(0), F.lit(0), F.lit("Asia/Tokyo"))
    return F.unix_micros(ts)


def late_hit_loss(export: DataFrame, settle_days: int = 7, refresh_hour: int = 9) -> DataFrame:
    """Per valid date: hits, and hits and parameters uploaded after the date's
    last daily refresh (``refresh_hour``:00 Tokyo, ``settle_days`` later)."""
    d = parse_yyyymmdd(F.col("event_date"))
    rows = export.select(d.alias("event_date"), upload_micros().alias("_up"), "event_params").where(F.col("event_date").isNotNull())
    lost = F.coalesce(F.col("_up") > tokyo_moment(F.date_add("event_date", settle_days), refresh_hour), F.lit(False))
    return rows.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(lost).cast("long").alias("lost_hits"),
        F.coalesce(F.sum(F.when(lost, F.coalesce(F.array_size("event_params"), F.lit(0)))), F.lit(0)).cast("long").alias("lost_params"),
    )
