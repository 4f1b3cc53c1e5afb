"""The gap-free daily report: cells, densified counts, rates and the stored schema.

A cell is (date, entrance source, device). The date dimension holds the
dates seen in the flat table; the source and device dimensions come from
their master tables. A cell gets one row per landing page with counts, or
one all-zero row with a NULL page, so charts have no gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall import runtime
from landfall.functions.rates import half_up_rate
from landfall.schemas import REPORT_KEYS, column_descriptions, mart_schema
from landfall.spec import PRESET, AttributionSpec

def observed_dates(flat: DataFrame) -> DataFrame:
    """Every date with any flat row (anchored or not); no gap filling."""
    return flat.select("event_date").distinct()


def source_dimension(source_master: DataFrame) -> DataFrame:
    return source_master.select(F.col("entrance_source").cast("string"))


def device_dimension(device_master: DataFrame) -> DataFrame:
    return device_master.select(F.col("device_category").cast("string"))


def dimension_spine(dates: DataFrame, sources: DataFrame, devices: DataFrame) -> DataFrame:
    """Every (date, source, device) cell: by definition the product of the three."""
    cells = dates.select("event_date").crossJoin(sources.select("entrance_source"))
    return cells.crossJoin(devices.select("device_category"))


def densify(spine: DataFrame, session_counts: DataFrame) -> DataFrame:
    """One row per counts row of a cell, or one NULL-page row for a cell
    without pages. Counts whose device or source is not a cell drop.

    Written as the counts rows whose cell is on the spine (a semi join: the
    spine is broadcast when small, and a cell with very many pages can be
    split by adaptive execution) plus the cells that have no counts (an
    anti join against the distinct cells of the counts). A left outer join
    of the spine to the counts gives the same rows, but cannot split a hot
    cell, which sits on its non-preserved side.
    """
    cells = ["event_date", "entrance_source", "device_category"]
    measures = [c for c in session_counts.columns if c not in REPORT_KEYS]
    types = dict(session_counts.dtypes)
    with_pages = session_counts.join(spine, cells, "left_semi").select(*REPORT_KEYS, *measures)
    empty = spine.join(session_counts.select(*cells).distinct(), cells, "left_anti").select(
        "event_date",
        "entrance_source",
        F.lit(None).cast("string").alias("event_page_location"),
        "device_category",
        *[F.lit(None).cast(types[m]).alias(m) for m in measures],
    )
    return with_pages.unionByName(empty)


def attach_click_counts(dense: DataFrame, click_counts: DataFrame) -> DataFrame:
    """Adds the click counts of the same four keys. Plain equality: a NULL
    page matches nothing, and click groups without a dense row are not added."""
    clicks = [c for c in click_counts.columns if c not in REPORT_KEYS]
    c = click_counts.select(*[F.col(k).alias(f"_c_{k}") for k in REPORT_KEYS], *clicks)
    cond = [dense[k] == c[f"_c_{k}"] for k in REPORT_KEYS]
    return dense.join(c, cond, "left").select(*dense.columns, *clicks)


def zero_fill(df: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Missing counts become 0; the page of an empty cell stays NULL."""
    counts = [c for c in spec.count_columns() if c in df.columns]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("long")) for c in counts})


def participation_rates(spec: AttributionSpec = PRESET) -> dict:
    entrance, landing = spec.step("questionnaire_entrance"), spec.step("official_events")
    return {
        spec.participation_rate(g.name): half_up_rate(
            F.col(spec.session_measure(g.name, entrance)), F.col(spec.session_measure(g.name, landing))
        )
        for g in spec.segments
    }


def completion_rates(spec: AttributionSpec = PRESET) -> dict:
    complete, entrance = spec.step("questionnaire_complete"), spec.step("questionnaire_entrance")
    return {
        spec.completion_rate(g.name): half_up_rate(
            F.col(spec.session_measure(g.name, complete)), F.col(spec.session_measure(g.name, entrance))
        )
        for g in spec.segments
    }


def with_rates(df: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    return df.withColumns({**participation_rates(spec), **completion_rates(spec)})


def participation_rate(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Per segment, survey entrances per landing session, on stored rows."""
    return mart.select(*REPORT_KEYS, *[v.alias(k) for k, v in participation_rates(spec).items()])


def completion_rate(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Per segment, survey completions per survey entrance, on stored rows."""
    return mart.select(*REPORT_KEYS, *[v.alias(k) for k, v in completion_rates(spec).items()])


def conform_schema(df: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """The 40 report columns in stored order and type, each with its
    description in the column metadata (``comment``)."""
    notes = column_descriptions(spec)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name, metadata={"comment": notes[f.name]}) for f in mart_schema(spec).fields]
    )


def order_by_date(mart: DataFrame) -> DataFrame:
    """Report keys with their position, oldest date first, numbered without
    a global window.

    The rows are range-sorted on the keys, so each sort partition holds a
    contiguous run of positions and rows equal in all keys share a
    partition. Each row is numbered within its partition; a partition's
    offset is the number of rows in the partitions before it, summed over
    a table with one row per partition. The sorted rows are written once,
    so the numbering and the offsets read the same partitioning.
    """
    order = [
        F.col("event_date").asc_nulls_first(),
        F.col("entrance_source").asc_nulls_first(),
        F.col("event_page_location").asc_nulls_first(),
        F.col("device_category").asc_nulls_first(),
    ]
    sorted_rows = mart.select(*REPORT_KEYS).orderBy(*order).withColumn("_part", F.spark_partition_id())
    numbered = runtime.materialize(
        sorted_rows.withColumn("_i", F.row_number().over(Window.partitionBy("_part").orderBy(*order))), "ordered-report"
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per sort partition, so this window is bounded by the partition count.
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_part", "_offset")
    return numbered.join(F.broadcast(offsets), "_part").select(
        *REPORT_KEYS, (F.col("_offset") + F.col("_i")).cast("long").alias("row_position")
    )


def assemble(spine: DataFrame, counts: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Fused report tail: the counts already hold sessions and clicks per
    cell and page, so they only need placing on the spine. The counts (one
    row per cell and page) are written once, as densify reads them twice."""
    counts = runtime.materialize(counts, "report-counts")
    return conform_schema(with_rates(zero_fill(densify(spine, counts), spec), spec), spec)
