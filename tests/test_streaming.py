"""Streams over made-up export files arriving out of order, with restarts."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from landfall.operators import attribution, events, sessions
from landfall.plans import build
from landfall.streaming import clicks, flatten
from landfall.streaming import sessions as stream_sessions
from tests import fixtures as fx


def micros(day: int, hh: int, mm: int) -> int:
    return int(dt.datetime(2026, 12, day, hh, mm, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)


def hit(day, hh, mm, url, user="7.7", session=100, name="page_view", classes=None, shard=None):
    params = [("page_location", url, None), ("ga_session_id", None, session)]
    if classes:
        params.append(("Click_Classes", classes, None))
    d = f"202612{day:02d}"
    return fx.export_row(shard or d, d, micros(day, hh, mm), name, params, user=user)


# Three files; the landing page of the second session arrives last, after
# the hits it credits, and the second file repeats a hit of the first.
FILES = [
    [hit(1, 1, 0, "/home"), hit(1, 1, 5, "/official-events/5"), hit(1, 2, 0, "/surveys/1/responses/new", session=200)],
    [hit(1, 2, 30, "/official-events/5", name="OfficialEventsClick", classes="participateBtn", session=200),
     hit(1, 1, 5, "/official-events/5"), hit(2, 3, 0, "/home", user="8.8", session=None)],
    [hit(1, 1, 50, "/official-events/9?utm_source=x", session=200), hit(1, 1, 55, "/users/add", session=200)],
]


@pytest.fixture
def export_dir(spark):
    folder = tempfile.mkdtemp(prefix="landfall-export-")
    for i, rows in enumerate(FILES):
        fx.export_frame(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
    return folder


def arrive(export_dir, name, upto=None):
    """A folder receiving the export files one by one; yields after each."""
    files = os.path.join(export_dir, name)
    os.makedirs(files)
    for i in range(len(FILES) if upto is None else upto):
        part = os.path.join(export_dir, f"part{i}")
        for f in os.listdir(part):
            if f.endswith(".parquet"):
                os.link(os.path.join(part, f), os.path.join(files, f"{i}-{f}"))
        yield files


def all_rows(spark, export_dir):
    return fx.export_frame(spark, [r for rows in FILES for r in rows])


def test_anchor_stream_equals_batch_despite_order_and_restart(spark, export_dir):
    work = tempfile.mkdtemp(prefix="landfall-stream-")
    args = (f"{work}/hits", f"{work}/out", f"{work}/ck")
    for files in arrive(export_dir, "files"):
        got = stream_sessions.stream_anchor_attribution(spark, files, *args)
    batch = attribution.attribute_to_anchor(build.hits_with_fields(events.flatten_params(all_rows(spark, export_dir))))
    assert Counter(got.collect()) == Counter(batch.collect())
    credited = {r["event_ts"].hour * 60 + r["event_ts"].minute: r["anchor_event_page"] for r in got.collect()}
    assert credited[120] == "/official-events/9"


def test_a_trigger_leaves_files_of_other_browsers_alone(spark, export_dir):
    work = tempfile.mkdtemp(prefix="landfall-stream-")
    stored = lambda: {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(f"{work}/out") for f in fs if f.endswith(".parquet")}
    before = {}
    for files in arrive(export_dir, "versions"):
        got = stream_sessions.stream_anchor_attribution(spark, files, f"{work}/hits", f"{work}/out", f"{work}/ck")
        assert before.items() < stored().items()
        before = stored()
    # The last file holds hits of one browser only: the other one's rows come from an earlier trigger.
    newest = spark.read.parquet(f"{work}/out").where("batch_id = 2")
    assert {r["upid"] for r in newest.select("upid").collect()} == {"7.7"} and got.where("user_unique_session_id is null").count() == 1


def test_flag_stream_equals_batch(spark, export_dir):
    work = tempfile.mkdtemp(prefix="landfall-stream-")
    *_, files = arrive(export_dir, "flags-files")
    got = stream_sessions.stream_session_flags(spark, files, f"{work}/hits", f"{work}/flags", f"{work}/ck")
    batch = sessions.session_flags(build.hits_with_fields(events.flatten_params(all_rows(spark, export_dir))))
    assert Counter(got.collect()) == Counter(batch.collect())
    assert {r[0]: r["entrance_source"] for r in got.collect()}["7.7-200"] == "X"


def test_flatten_stream_restart_neither_loses_nor_repeats(spark, export_dir):
    work = tempfile.mkdtemp(prefix="landfall-stream-")
    for files in arrive(export_dir, "flat-files"):
        got = flatten.stream_flatten_params(spark, files, f"{work}/flat", f"{work}/bad", f"{work}/ck")
    again = flatten.stream_flatten_params(spark, files, f"{work}/flat", f"{work}/bad", f"{work}/ck")
    want = Counter(events.flatten_params(all_rows(spark, export_dir)).collect())
    assert Counter(got.collect()) == want == Counter(again.collect())


def test_click_stream_counts_a_repeated_hit_once_and_drops_late_hits(spark):
    folder = tempfile.mkdtemp(prefix="landfall-clicks-")
    on_time = hit(3, 1, 0, "/official-events/5", name="OfficialEventsClick", classes="participateBtn")
    repeat = hit(3, 1, 0, "/official-events/5", name="OfficialEventsClick", classes="btn participateBtn")
    late = list(hit(3, 2, 0, "/official-events/5", name="OfficialEventsClick", classes="participateBtn"))
    late[6] = 4 * 86_400 * 1_000_000  # uploaded four days later: after the deadline
    fx.export_frame(spark, [on_time, repeat, tuple(late)]).coalesce(1).write.parquet(f"{folder}/export")
    got = clicks.stream_daily_click_counts(spark, f"{folder}/export", f"{folder}/out", f"{folder}/ck").collect()
    assert [(r["event_date"], r["click"], r["clicks"]) for r in got] == [(dt.date(2026, 12, 3), "event_participation", 1)]
