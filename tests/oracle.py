"""Comparing a job's DataFrame with the reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("export_events", "flat_params", "funnel_mart", "device_master", "source_master")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> tuple[list[str], Counter]:
    rows = df.collect()
    return df.columns, Counter(tuple(_norm(x) for x in r) for r in rows)


def rows_of_sql(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())


def diff(spark_df, con, sql: str, show: int = 5) -> str:
    """Empty string when equal; otherwise a short description."""
    sc, sr = rows_of_spark(spark_df)
    dc, dr = rows_of_sql(con, sql)
    if sc != dc:
        return f"columns differ:\n spark {sc}\n sql   {dc}"
    if sr == dr:
        return ""
    only_s = list((sr - dr).elements())[:show]
    only_d = list((dr - sr).elements())[:show]
    return (
        f"rows differ: spark {sum(sr.values())}, sql {sum(dr.values())}\n"
        f" only in spark: {only_s}\n only in sql: {only_d}"
    )
