"""Properties of the physical plans and of input order."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from landfall.functions.dates import filter_lookback
from landfall.plans import build, jobs, refresh
from landfall.sources.tables import Tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_has_no_expand_and_no_python(spark, data_dir):
    df = jobs.attribution_mart(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(df)
    assert "Expand" not in text
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_flat_scan_reads_only_pivot_columns(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    text = plan_text(build.keyed_hits(t.flat()))
    schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schema and "traffic_source_name" not in schema[0] and "float_value" not in schema[0]


def test_window_read_prunes_date_partitions(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    target = os.path.join(tempfile.mkdtemp(prefix="landfall-plan-"), "flat")
    refresh.store_flat(t.flat(), target)
    windowed = filter_lookback(refresh.read_stored_flat(spark, target), dt.date(2026, 12, 20))
    text = windowed._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in text or "PartitionFilters: [(event_date" in text


def test_report_ignores_input_order_and_partitioning(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    flat = t.flat()
    shuffled = flat.repartition(5, F.rand(seed=7)).orderBy(F.rand(seed=3))
    a = build.attribution_mart(flat, t.source_master(), t.device_master())
    b = build.attribution_mart(shuffled, t.source_master(), t.device_master())
    assert Counter(a.collect()) == Counter(b.collect())
