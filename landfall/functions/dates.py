"""Date helpers: safe parsing of export dates and refresh windows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_yyyymmdd(s: Column) -> Column:
    """Date of an 8-digit ``yyyyMMdd`` string; NULL for anything else.

    ``to_date`` raises on bad input under ANSI mode; ``try_to_date`` gives
    NULL, and the digit check rejects other layouts such as ``yyyy-MM-dd``.
    """
    return F.when(s.rlike(r"^[0-9]{8}$"), F.try_to_date(s, "yyyyMMdd"))


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def window_bounds(as_of, from_days: int = 7, to_days: int = 2) -> tuple[dt.date, dt.date]:
    """Inclusive dates ``as_of - from_days`` .. ``as_of - to_days``."""
    d = as_date(as_of)
    return d - dt.timedelta(days=from_days), d - dt.timedelta(days=to_days)


def date_range(start, end) -> list[dt.date]:
    """Every date from start to end inclusive; an empty range is an error."""
    a, b = as_date(start), as_date(end)
    if a > b:
        raise ValueError(f"empty date range: {a} is after {b}")
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]


def shard_suffix(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def filter_lookback(df, as_of, from_days: int = 7, to_days: int = 2, column: str = "event_date"):
    """Rows dated ``as_of - from_days`` .. ``as_of - to_days``, both ends
    inclusive. On a table partitioned by the date column this prunes
    partitions at the scan."""
    lo, hi = window_bounds(as_of, from_days, to_days)
    return df.where(F.col(column).between(F.lit(lo), F.lit(hi)))
