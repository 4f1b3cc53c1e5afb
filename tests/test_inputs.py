"""Inputs in several files: date bounds, exports stored by shard, changed layouts, and file order in streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.plans import jobs
from landfall.sources import export
from landfall.sources.export import SchemaMismatch, read_export, scan_date_shards
from landfall.streaming import clicks
from tests import fixtures as fx
from tests.test_streaming import hit


def unreadable(uri):
    raise OSError(uri)


def test_flat_range_honours_each_bound_alone(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    flat = spark.read.parquet(f"{root}/flat_params.parquet")
    day = dt.date(2026, 12, 1)
    assert jobs.scan_flat_range_job(spark, root).count() == flat.count()
    assert jobs.scan_flat_range_job(spark, root, start=day).count() == flat.where(F.col("event_date") >= F.lit(day)).count()
    assert jobs.scan_flat_range_job(spark, root, end=day).count() == flat.where(F.col("event_date") <= F.lit(day)).count()


def test_one_shard_bound_is_kept(spark, data_dir):
    shards = jobs.scan_date_shards_job(spark, f"{data_dir}/sf0.001", start=dt.date(2026, 12, 1)).agg(F.min("shard_date")).first()[0]
    assert shards == "20261201"
    late = jobs.scan_date_shards_job(spark, f"{data_dir}/sf0.001", start=dt.date(2026, 12, 29)).agg(F.min("shard_date"), F.max("shard_date"))
    assert tuple(late.first()) == ("20261229", "20261231")


def test_export_in_folders_by_shard_is_pruned(spark, tmp_path):
    rows = fx.export_frame(spark, [hit(d, 3, 0, "/home") for d in (1, 2, 3)])
    rows.write.partitionBy("shard_date").parquet(f"{tmp_path}/export")
    found = scan_date_shards(read_export(spark, f"{tmp_path}/export"), dt.date(2026, 12, 2), dt.date(2026, 12, 3))
    assert sorted(r[0] for r in found.select("shard_date").collect()) == ["20261202", "20261203"]
    assert "PartitionFilters: [shard_date" in found._jdf.queryExecution().toString()


@pytest.mark.parametrize("by_shard", [False, True])
def test_a_file_without_a_column_stops_the_scan(spark, tmp_path, by_shard):
    for day, missing in ((1, []), (2, ["device"])):
        writer = fx.export_frame(spark, [hit(day, 3, 0, "/home")]).drop(*missing).write.mode("append")
        (writer.partitionBy("shard_date") if by_shard else writer).parquet(f"{tmp_path}/export")
    with pytest.raises(SchemaMismatch, match="device"):
        scan_date_shards(read_export(spark, f"{tmp_path}/export"), dt.date(2026, 12, 1), dt.date(2026, 12, 2))


@pytest.mark.parametrize("own_reader", [False, True])
def test_a_second_bad_file_of_a_shard_stops_its_scan_only(spark, tmp_path, monkeypatch, own_reader):
    if own_reader:  # as on storage that only Spark can open
        monkeypatch.setattr(export, "_footer", unreadable)
    for day, column in ((1, F.col("platform")), (2, F.col("platform")), (2, F.lit(7))):
        rows = fx.export_frame(spark, [hit(day, 3, 0, "/home")]).withColumn("platform", column)
        rows.coalesce(1).write.mode("append").partitionBy("shard_date").parquet(f"{tmp_path}/export")
    stored = read_export(spark, f"{tmp_path}/export")
    assert scan_date_shards(stored, dt.date(2026, 12, 1), dt.date(2026, 12, 1)).count() == 1
    with pytest.raises(SchemaMismatch, match="in 1 files.*platform: found int, expected string"):
        scan_date_shards(stored, dt.date(2026, 12, 1), dt.date(2026, 12, 2))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_click_counts_do_not_depend_on_file_order(spark, tmp_path, order):
    click = {"name": "OfficialEventsClick"}
    files = [
        [hit(3, 1, 0, "/home", classes="participateBtn", **click), hit(4, 1, 0, "/home", classes="participateBtn", **click)],
        # A later copy of the hit on the 4th with a greater class list that is no tracked click.
        [hit(4, 1, 0, "/home", classes="z", **click)],
        # A hit dated far ahead of the others.
        [fx.export_row("20261205", "20301205", 1_922_659_200_000_000, "page_view", [("page_location", "/home", None)])],
    ]
    for k in order:
        fx.export_frame(spark, files[k]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/export")
        counts = clicks.stream_daily_click_counts(spark, f"{tmp_path}/export", f"{tmp_path}/counts", f"{tmp_path}/checkpoint", files_per_trigger=1)
    assert [(r["event_date"], r["clicks"]) for r in counts.collect()] == [(dt.date(2026, 12, 3), 1)]
