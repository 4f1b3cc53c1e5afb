"""Data-quality checks on the counts and the stored report.

Each check returns the rows that break a rule; an empty result means pass.
A rule family over several measures runs as one scan: every row builds the
array of (metric, error) pairs it breaks and ``explode`` emits one output
row per pair. So a row breaking several rules appears once per rule and
measure, without a union of one filter per measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.schemas import REPORT_KEYS
from landfall.spec import PRESET, RATE_LABELS, AttributionSpec

SUM_MISMATCH = "sum_mismatch"
INVALID_RANGE = "invalid_range"
INVALID_RATE = "invalid_rate"


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def measure_families(spec: AttributionSpec = PRESET) -> dict[str, list[tuple[str, dict[str, str]]]]:
    """Per kind ('session', 'click'): (label, segment -> column) of each measure."""
    return {
        "session": [(s.label, {g.name: spec.session_measure(g.name, s) for g in spec.segments}) for s in spec.steps],
        "click": [(c.label, {g.name: spec.click_measure(g.name, c) for g in spec.segments}) for c in spec.clicks],
    }


def segment_rules(spec: AttributionSpec, cols: dict[str, str]) -> dict[str, Column]:
    """The sum and containment rules of one measure, NULL counted as 0."""
    z = {seg: _z(col) for seg, col in cols.items()}
    total = z[spec.segment_total]
    a, b = (z[p] for p in spec.segment_parts)
    outer, inner = (z[p] for p in spec.segment_nested)
    return {
        SUM_MISMATCH: total != a + b,
        INVALID_RANGE: (total < a) | (total < b) | (outer < inner),
    }


def _explode_breaks(df: DataFrame, breaks: list[tuple[str, str, str, Column]], keep: list[str], with_layer: bool = True) -> DataFrame:
    """One row per (input row, broken rule): ``layer`` (unless left out),
    ``metric``, ``error_type``, then the ``keep`` columns. ``inline`` emits
    the broken rules' fields as columns in a single projection."""
    if not breaks:
        raise ValueError("no rules to check")

    def fields(layer: str, metric: str, err: str) -> list[Column]:
        head = [F.lit(layer).alias("layer")] if with_layer else []
        return head + [F.lit(metric).alias("metric"), F.lit(err).alias("error_type")]

    items = F.array(*[F.when(cond, F.struct(*fields(layer, metric, err))) for layer, metric, err, cond in breaks])
    return df.select(F.inline(F.array_compact(items)), *keep)


def segment_breaks(spec: AttributionSpec, kinds: dict[str, str], errors=(SUM_MISMATCH, INVALID_RANGE)) -> list:
    """Rules for the measure kinds present, labelled with their layer name."""
    fams = measure_families(spec)
    rules = {(kind, label): segment_rules(spec, cols) for kind in kinds for label, cols in fams[kind]}
    return [
        (layer, label, err, rules[(kind, label)][err])
        for err in errors
        for kind, layer in kinds.items()
        for label, _ in fams[kind]
    ]


def rate_breaks(spec: AttributionSpec, layer: str = "mart_rate") -> list:
    return [
        (layer, label, INVALID_RATE, F.coalesce((F.col(c) < 0) | (F.col(c) > 1), F.lit(False)))
        for label, c in zip(RATE_LABELS, spec.rate_columns())
    ]


def check_segment_sum(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Rows where All differs from login + UnloginAll, per measure."""
    breaks = segment_breaks(spec, {"session": "s", "click": "c"}, errors=(SUM_MISMATCH,))
    return _explode_breaks(mart, breaks, mart.columns, with_layer=False)


def check_segment_containment(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Rows where a segment count exceeds a segment containing it, per measure."""
    breaks = segment_breaks(spec, {"session": "s", "click": "c"}, errors=(INVALID_RANGE,))
    return _explode_breaks(mart, breaks, mart.columns, with_layer=False)


def check_rate_bounds(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Rows whose rates fall outside [0, 1]; NULL passes."""
    return _explode_breaks(mart, rate_breaks(spec), mart.columns, with_layer=False)


def check_rate_upper_bound(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Count of rows with any rate above 1."""
    any_high = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) > 1, F.lit(False)) for c in spec.rate_columns()])
    return mart.agg(F.count_if(any_high).cast("long").alias("bad_rows"))


def check_null_anchor(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Count of filler rows (NULL page) carrying landing sessions or join clicks."""
    landing = spec.session_measure(spec.segment_total, spec.steps[0])
    join_clicks = spec.click_measure(spec.segment_total, spec.clicks[0])
    bad = F.col("event_page_location").isNull() & F.coalesce((F.col(landing) > 0) | (F.col(join_clicks) > 0), F.lit(False))
    return mart.agg(F.count_if(bad).cast("long").alias("bad_rows"))


def check_grain(mart: DataFrame) -> DataFrame:
    """Report keys held by more than one row (NULL equal to NULL)."""
    return (
        mart.groupBy(*REPORT_KEYS)
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_segment_totals(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Table-wide sums of All against login + UnloginAll, one row per measure.

    One aggregate computes every sum; ``stack`` turns the single result row
    into one row per measure.
    """
    a, b = spec.segment_parts
    sums, names = [], []
    for kind, fam in measure_families(spec).items():
        for _, cols in fam:
            total = cols[spec.segment_total]
            names.append(total.replace(spec.segment_total, "", 1))
            sums += [F.sum(cols[spec.segment_total]).alias(f"t{len(names)}"), (F.sum(cols[a]) + F.sum(cols[b])).alias(f"p{len(names)}")]
    row = mart.agg(*sums)
    stacked = ", ".join(f"'{n}', t{i + 1}, p{i + 1}" for i, n in enumerate(names))
    return row.selectExpr(f"stack({len(names)}, {stacked}) as (measure, all_total, parts_total)").select(
        "measure",
        F.col("all_total").cast("long").alias("all_total"),
        F.col("parts_total").cast("long").alias("parts_total"),
        (F.col("all_total") - F.col("parts_total")).cast("long").alias("difference"),
    )


def int_layer_checks(session_counts: DataFrame, click_counts: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Sum and containment checks on the intermediate counts, by layer."""
    s = _explode_breaks(session_counts, segment_breaks(spec, {"session": "int_session"}), REPORT_KEYS)
    c = _explode_breaks(click_counts, segment_breaks(spec, {"click": "int_click"}), REPORT_KEYS)
    return s.unionByName(c)


def mart_layer_checks(mart: DataFrame, spec: AttributionSpec = PRESET) -> DataFrame:
    """Sum, containment and rate checks on the stored report in one scan."""
    breaks = segment_breaks(spec, {"session": "mart_session", "click": "mart_click"}) + rate_breaks(spec)
    return _explode_breaks(mart, breaks, REPORT_KEYS)


def union_violations(*checks: DataFrame) -> DataFrame:
    """Stack labelled violation rows; no de-duplication."""
    return reduce(lambda a, b: a.unionByName(b), checks)
