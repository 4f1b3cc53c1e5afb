"""Diagnostics that compare two ways of producing the report.

Both compare row sets without joining on nullable keys: the two sides are
stacked with a side marker and grouped on the key columns, so NULL pages
group together and rows missing on one side count as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.schemas import REPORT_KEYS
from landfall.spec import PRESET, AttributionSpec

RATE_DIGITS = 9


def measure_differences(full: DataFrame, windowed: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Per (key, count column) where the two reports differ: the value in
    ``full`` and in ``windowed``, a missing row counting as 0."""
    counts = spec.count_columns()

    def long_form(df: DataFrame, side: str) -> DataFrame:
        return df.unpivot(REPORT_KEYS, counts, "measure", "value").withColumn("side", F.lit(side))

    both = long_form(full, "full").unionByName(long_form(windowed, "window"))
    return (
        both.groupBy(*REPORT_KEYS, "measure")
        .agg(
            F.coalesce(F.sum(F.when(F.col("side") == "full", F.col("value"))), F.lit(0)).cast("long").alias("full_value"),
            F.coalesce(F.sum(F.when(F.col("side") == "window", F.col("value"))), F.lit(0)).cast("long").alias("window_value"),
        )
        .where(F.col("full_value") != F.col("window_value"))
    )


def _row_signature(df: DataFrame, spec: AttributionSpec) -> list:
    """Whole-row comparison columns; rates compared within 1e-9."""
    return [*REPORT_KEYS, *spec.count_columns(), *[F.round(F.col(c), RATE_DIGITS).alias(c) for c in spec.rate_columns()]]


def copy_counts(left: DataFrame, right: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Each distinct whole row of either side with its number of copies in
    ``left`` (``n_left``) and in ``right`` (``n_right``)."""
    sig = _row_signature(left, spec)
    names = [*REPORT_KEYS, *spec.count_columns(), *spec.rate_columns()]
    lhs = left.select(*sig).withColumn("_side", F.lit(0))
    rhs = right.select(*sig).withColumn("_side", F.lit(1))
    return (
        lhs.unionByName(rhs)
        .groupBy(*names)
        .agg(F.count_if(F.col("_side") == 0).alias("n_left"), F.count_if(F.col("_side") == 1).alias("n_right"))
    )


def _copies(df: DataFrame, kind: str, n) -> DataFrame:
    return df.select(F.lit(kind).alias("kind"), *REPORT_KEYS, F.explode(F.sequence(F.lit(1), n)).alias("_i")).drop("_i")


def incremental_vs_full(
    refreshed: DataFrame, full: DataFrame, stored: DataFrame, lo, hi, spec: AttributionSpec = PRESET
) -> DataFrame:
    """'window_differs': one row per copy of a window row present in only
    one of the full report and the refreshed table; 'outside_changed': every
    stored row outside the window whose number of copies changed."""
    inside = F.col("event_date").between(F.lit(lo), F.lit(hi))
    window = copy_counts(full.where(inside), refreshed.where(inside), spec).where(F.col("n_left") != F.col("n_right"))
    outside = copy_counts(stored.where(~inside), refreshed.where(~inside), spec).where(
        (F.col("n_left") > 0) & (F.col("n_left") != F.col("n_right"))
    )
    return _copies(window, "window_differs", F.abs(F.col("n_left") - F.col("n_right"))).unionByName(
        _copies(outside, "outside_changed", F.col("n_left"))
    )
