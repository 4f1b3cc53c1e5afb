"""Repairs of faulty loads on small made-up tables, also when they stop midway."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from landfall.operators import events
from landfall.plans import build, refresh, repair
from landfall.sources import sinks
from tests import fixtures as fx

DAYS = [dt.date(2026, 12, d) for d in range(10, 16)]


def export_of(spark):
    """A session per day and page, and one that lands on the 11th and opens the survey on the 12th."""
    rows = []

    def add(day, hour, url, user):
        at = int(dt.datetime.combine(day, dt.time(hour), dt.timezone.utc).timestamp() * 1_000_000)
        params = [("page_location", url, None), ("ga_session_id", None, 1)]
        rows.append(fx.export_row(day.strftime("%Y%m%d"), day.strftime("%Y%m%d"), at, "page_view", params, user=user))

    for day in DAYS:
        add(day, 3, f"/official-events/{day.day}", f"u{day.day}")
    add(DAYS[1], 14, "/official-events/99", "night")
    add(DAYS[2], 15, "/surveys/1/responses/new", "night")
    rows.append(fx.export_row("20261213", "2026-12-13", 0, "page_view", [("page_location", "/bad", None)]))
    return fx.export_frame(spark, rows)


@pytest.fixture
def tables(spark):
    """Stored tables: the 11th was never loaded, the 14th was loaded twice, and an older date has no export."""
    work = tempfile.mkdtemp(prefix="landfall-repair-")
    export = export_of(spark)
    good = events.flatten_params(export)
    old = good.where("event_date = '2026-12-10'").selectExpr("date'2026-11-01' as event_date", *[c for c in good.columns if c != "event_date"])
    faulty = good.where("event_date != '2026-12-11'").union(good.where("event_date = '2026-12-14'")).union(old.select(*good.columns))
    flat, mart = os.path.join(work, "flat"), os.path.join(work, "mart")
    refresh.store_flat(faulty, flat)
    sources, devices = fx.dimension_frames(spark)
    edited = build.attribution_mart(faulty, sources, devices).replace(0, 7, ["Click_All_event_participation"])
    refresh.store_mart(edited, mart)
    return work, export, sources, devices, flat, mart, good.union(old.select(*good.columns))


def content(df):
    return Counter(map(tuple, df.collect()))


def test_repair_reloads_faulty_dates_only(spark, tables):
    work, export, _, _, flat, _, good = tables
    found = repair.repair_flat_loads(export, flat, f"{work}/first")
    assert {tuple(r) for r in found.collect()} == {(dt.date(2026, 12, 11), 0, 4), (dt.date(2026, 12, 14), 4, 2)}
    assert content(refresh.read_stored_flat(spark, flat)) == content(good)
    assert repair.repair_flat_loads(export, flat, f"{work}/second").count() == 0
    assert content(refresh.read_stored_flat(spark, flat)) == content(good)


@pytest.mark.parametrize("stop", [1, 3])
def test_stopped_repair_ends_in_the_same_tables(spark, tables, monkeypatch, stop):
    work, export, sources, devices, flat, mart, good = tables
    edited = content(refresh.read_mart(spark, mart))
    calls = []

    def stopping(step):
        def run(*args, **kwargs):
            calls.append(step)
            if len(calls) == stop:
                raise InterruptedError
            return step(*args, **kwargs)

        return run

    with monkeypatch.context() as patch:
        patch.setattr(sinks, "overwrite_partitions", stopping(sinks.overwrite_partitions))
        patch.setattr(sinks, "empty_partitions", stopping(sinks.empty_partitions))
        with pytest.raises(InterruptedError):
            repair.repair_report(export, sources, devices, flat, mart, f"{work}/journal")
    rebuilt = repair.repair_report(export, sources, devices, flat, mart, f"{work}/journal")

    # The 12th was loaded well, but a session of it landed on the 11th. The doubled rows of the 14th change no figure.
    assert rebuilt == [dt.date(2026, 12, 11), dt.date(2026, 12, 12)]
    assert content(refresh.read_stored_flat(spark, flat)) == content(good)
    wanted = Counter({r: n for r, n in edited.items() if r[0] not in rebuilt})
    wanted += Counter({r: n for r, n in content(build.attribution_mart(good, sources, devices)).items() if r[0] in rebuilt})
    got = content(refresh.read_mart(spark, mart))
    assert got == wanted
    assert repair.repair_report(export, sources, devices, flat, mart, f"{work}/next") == []
    assert content(refresh.read_mart(spark, mart)) == wanted


def test_refresh_reads_whole_sessions_of_its_dates_only(spark, tables):
    _, _, sources, devices, _, _, good = tables
    window = (dt.date(2026, 12, 12), dt.date(2026, 12, 13))
    hits = build.keyed_hits(good, dates=window).collect()
    assert {(r["upid"], r["event_date"].day) for r in hits} == {("night", 11), ("night", 12), ("u12", 12), ("u13", 13)}
    full = build.attribution_mart(good, sources, devices).where(build.in_dates(window))
    assert content(build.attribution_mart(good, sources, devices, dates=window)) == content(full)


def test_reloaded_rows_are_written_by_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sinks, "SORTED_ROWS", 100)
    work, export = tempfile.mkdtemp(), export_of(spark)
    many = export.join(spark.range(40), how="cross").drop("id").coalesce(1)
    refresh.store_flat(events.flatten_params(export), f"{work}/flat")
    repair.repair_flat_loads(many, f"{work}/flat", f"{work}/journal")
    stored = spark.read.parquet(f"{work}/flat").groupBy("event_date", F.input_file_name()).count().collect()
    assert sum(r["count"] for r in stored) == events.flatten_params(many).count() == 640
    assert max(r["count"] for r in stored) < 160 and len(stored) > len(DAYS)
