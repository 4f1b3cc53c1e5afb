"""The report on a hand-worked case, edge cases of attribution and plan properties."""

import datetime as dt
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from landfall.functions.rates import half_up_rate
from landfall.operators import attribution, events, funnel, mart, quality, sessions
from landfall.plans import build, refresh
from landfall.spec import PRESET
from tests import fixtures as fx

D1, D2 = fx.DAY1, fx.DAY1 + dt.timedelta(days=1)
COUNTS = PRESET.count_columns()


def report(spark, hits, **kw):
    sources, devices = fx.dimension_frames(spark)
    return build.attribution_mart(fx.flat_frame(spark, hits), sources, devices, **kw)


def by_key(df):
    return {(r["event_date"], r["entrance_source"], r["event_page_location"], r["device_category"]): r for r in df.collect()}


def seg(row, name):
    steps = [row[PRESET.session_measure(name, s)] for s in PRESET.steps]
    clicks = [row[PRESET.click_measure(name, c)] for c in PRESET.clicks]
    return steps + clicks


@pytest.fixture(scope="module")
def golden(spark):
    return by_key(report(spark, fx.GOLDEN_HITS))


def test_golden_row_count_and_fillers(golden):
    assert len(golden) == 25
    fillers = [r for k, r in golden.items() if k[2] is None]
    assert len(fillers) == 20
    assert all(all(f[c] == 0 for c in COUNTS) for f in fillers)


def test_golden_counts(golden):
    x12 = golden[(D1, "X", "/official-events/12", "mobile")]
    assert seg(x12, "All") == [1, 1, 1, 1, 1, 1, 1]
    assert seg(x12, "login") == [1, 1, 1, 1, 1, 1, 1]
    assert seg(x12, "UnloginAll") == [0] * 7
    assert [x12[c] for c in PRESET.rate_columns()] == [1.0, 1.0, 0.0, 0.0, 1.0, 1.0, 0.0, 0.0]

    o12 = golden[(D1, "Organic", "/official-events/12", "mobile")]
    assert seg(o12, "All") == [1, 0, 0, 0, 0, 0, 0]
    assert seg(o12, "UnloginNew") == [1, 0, 0, 0, 0, 0, 0]

    o13 = golden[(D1, "Organic", "/official-events/13", "mobile")]
    assert seg(o13, "All") == [2, 1, 0, 0, 2, 0, 0]
    assert seg(o13, "login") == [1, 0, 0, 0, 0, 0, 0]
    assert seg(o13, "UnloginAll") == [1, 1, 0, 0, 2, 0, 0]
    assert seg(o13, "UnloginNew") == [1, 1, 0, 0, 2, 0, 0]
    assert [o13[PRESET.participation_rate(g.name)] for g in PRESET.segments] == [0.5, 0.0, 1.0, 1.0]

    i1 = golden[(D1, "instagram", "/official-events/12", "desktop")]
    assert seg(i1, "UnloginAll") == [1, 0, 0, 0, 0, 0, 0]
    assert seg(i1, "UnloginNew") == [0] * 7
    i2 = golden[(D2, "instagram", "/official-events/12", "desktop")]
    assert seg(i2, "All") == [0, 1, 0, 0, 0, 0, 0]


def test_golden_script_rules_move_off_page_utm(spark):
    rows = by_key(report(spark, fx.GOLDEN_HITS, rules="script"))
    assert len(rows) == 26
    assert seg(rows[(D1, "X", "/official-events/13", "mobile")], "All")[0] == 1


def test_golden_flags(spark):
    hits = build.hits_with_fields(fx.flat_frame(spark, fx.GOLDEN_HITS))
    flags = {r[0]: tuple(r[2:]) for r in sessions.session_flags(hits).collect()}
    assert flags["u1-1"] == (0, 0, "X")
    assert flags["u2-1"] == (1, 1, "Organic")
    assert flags["u3-1"] == (1, 0, "instagram")
    assert flags["u4-1"] == flags["u6-1"] == flags[None] == (0, 0, "Organic")


def test_fused_equals_staged_on_golden(spark):
    sources, devices = fx.dimension_frames(spark)
    flat = fx.flat_frame(spark, fx.GOLDEN_HITS)
    fused = build.attribution_mart(flat, sources, devices)
    staged = build.attribution_mart_staged(flat, sources, devices)
    assert Counter(fused.collect()) == Counter(staged.collect())


def test_click_without_session_breaks_int_sum_only(spark):
    hits = build.hits_with_fields(fx.flat_frame(spark, fx.GOLDEN_HITS))
    flagged = funnel.events_with_flags(attribution.attribute_to_anchor(hits), sessions.session_flags(hits))
    checks = quality.int_layer_checks(funnel.funnel_session_counts(flagged), funnel.click_counts(flagged)).collect()
    assert [(r["layer"], r["metric"], r["error_type"]) for r in checks] == [("int_click", "event_participation_click", "sum_mismatch")]


def anchors_of(spark, hits, **kw):
    flat = fx.flat_frame(spark, hits)
    rows = attribution.attribute_to_anchor(build.hits_with_fields(flat), **kw).collect()
    return {(r["event_ts"], r["event_name"]): r["anchor_event_page"] for r in rows}


def test_anchor_crosses_midnight_and_alternates(spark):
    hits = [
        fx.hit("a", 7, "mobile", 1, "23:00", fx.VIEW, "/official-events/12"),
        fx.hit("a", 7, "mobile", 1, "23:10", fx.VIEW, "/official-events/13"),
        fx.hit("a", 7, "mobile", 1, "23:20", fx.VIEW, "/official-events/12?x=1"),
        fx.hit("a", 7, "mobile", 2, "00:30", fx.VIEW, "/home"),
        fx.hit("a", 8, "mobile", 2, "00:40", fx.VIEW, "/home"),
    ]
    got = sorted(anchors_of(spark, hits).items())
    assert [a for _, a in got] == ["/official-events/12", "/official-events/13", "/official-events/12", "/official-events/12", None]
    rows = by_key(report(spark, hits))
    assert seg(rows[(D1, "Organic", "/official-events/12", "mobile")], "All")[0] == 1
    assert seg(rows[(D1, "Organic", "/official-events/13", "mobile")], "All")[0] == 1
    assert seg(rows[(D2, "Organic", "/official-events/12", "mobile")], "All") == [0] * 7


def test_tie_at_same_time_credits_click_to_landing(spark):
    hits = [
        fx.hit("b", 1, "mobile", 1, "09:00", fx.CLICK, "/official-events/3", "participateBtn"),
        fx.hit("b", 1, "mobile", 1, "09:00", fx.VIEW, "/official-events/3"),
    ]
    assert set(anchors_of(spark, hits).values()) == {"/official-events/3"}


def test_login_page_with_landing_in_query_is_an_anchor(spark):
    hits = [fx.hit("c", 1, "mobile", 1, "09:00", fx.VIEW, "/users/add?next=/official-events/12")]
    assert set(anchors_of(spark, hits).values()) == {"/users/add"}
    flags = sessions.session_flags(build.hits_with_fields(fx.flat_frame(spark, hits))).collect()
    assert flags[0]["is_logged_in_at_official_events"] == 1


def test_slicing_does_not_change_anchors(spark):
    hits = [
        fx.hit("d", 1, "mobile", 1, f"{h:02d}:{m:02d}", fx.VIEW, url)
        for h in range(0, 24, 3)
        for m, url in ((5, "/official-events/%d" % h), (20, "/home"), (40, "/surveys/1/responses/new"))
        if not (h == 9 and m == 5)
    ]
    whole = anchors_of(spark, hits, spec=replace(PRESET, slice_micros=10**15))
    fine = anchors_of(spark, hits, spec=replace(PRESET, slice_micros=1))
    hourly = anchors_of(spark, hits)
    assert whole == fine == hourly
    # 09:20 JST has no anchor in its own hour; the one from 06:05 carries in.
    at_0920 = fx.hit("d", 1, "mobile", 1, "09:20", fx.VIEW, "/home")[3].astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert whole[(at_0920, fx.VIEW)] == "/official-events/6"


@pytest.mark.parametrize("seconds", [120, 3600])
def test_hits_of_nobody_are_split_by_the_second(spark, monkeypatch, seconds):
    monkeypatch.setattr(attribution, "ANONYMOUS_PART", seconds)
    rows = [fx.hit(None, None, "mobile", 1, f"09:{m:02}", fx.VIEW, f"/official-events/{m}" if m % 9 == 4 else "/home") for m in range(60)]
    plain = anchors_of(spark, rows, spec=replace(PRESET, anonymous_slice_micros=10**15))
    assert anchors_of(spark, rows) == plain and len(set(plain.values())) > 5
    hits = build.hits_with_fields(fx.flat_frame(spark, rows))
    assert attribution.slice_keyed(hits).select(*attribution.SLICE_KEYS).distinct().count() == 60


def test_repeated_key_takes_largest_value(spark):
    rows = fx.flat_rows([fx.hit("e", 1, "mobile", 1, "09:00", fx.VIEW, "/b")])
    extra = list(rows[0])
    extra[6] = "/a"
    flat = spark.createDataFrame(rows + [tuple(extra)] + rows, fx.FLAT_SCHEMA)
    hits = events.pivot_params(flat).collect()
    assert len(hits) == 1 and hits[0]["page_location"] == "/b"


def test_flatten_drops_empty_and_null_lists(spark):
    export = fx.export_frame(
        spark,
        [
            fx.export_row("20261201", "20261201", 1, "page_view", [("page_location", "/x", None), ("ga_session_id", None, 5)]),
            fx.export_row("20261201", "20261201", 2, "page_view", []),
            fx.export_row("20261201", "20261201", 3, "page_view", None),
            fx.export_row("20261201", "2026-12-01", 4, "page_view", [("page_location", "/y", None)]),
        ],
    )
    flat = events.flatten_params(export).collect()
    assert sorted(r["params_key"] for r in flat) == ["ga_session_id", "page_location"]


@pytest.mark.parametrize("n,d,rate", [(57, 800, 0.0713), (1, 3, 0.3333), (2, 3, 0.6667), (5, 4, 1.25), (0, 0, 0.0), (None, 4, 0.0), (1, 8, 0.125)])
def test_half_up_rate(spark, n, d, rate):
    df = spark.createDataFrame([(n, d)], "n long, d long")
    assert df.select(half_up_rate(F.col("n"), F.col("d"))).first()[0] == rate


def test_conform_schema_carries_descriptions(spark):
    rows = report(spark, fx.GOLDEN_HITS)
    assert len(rows.columns) == 40
    assert all(f.metadata.get("comment") for f in rows.schema.fields)
    assert mart.conform_schema(rows).schema == rows.schema


def test_publish_views_expose_stages_to_sql(spark):
    sources, devices = fx.dimension_frames(spark)
    build.publish_views(fx.flat_frame(spark, fx.GOLDEN_HITS), sources, devices, prefix="golden_")
    hits, anchored = (spark.sql(f"SELECT count(*) FROM golden_{v}").first()[0] for v in ("pivot_params", "attribute_to_anchor"))
    assert hits == anchored > 0
    assert spark.sql("SELECT count(*) FROM golden_session_flags WHERE entrance_source = 'X'").first()[0] == 1


def test_context_days_matches_full_history_for_short_sessions(spark):
    sources, devices = fx.dimension_frames(spark)
    flat = fx.flat_frame(spark, fx.GOLDEN_HITS)
    as_of = fx.DAY1 + dt.timedelta(days=7)
    full = refresh.window_rows_incremental(flat, sources, devices, as_of)
    padded = refresh.window_rows_incremental(flat, sources, devices, as_of, context_days=1)
    assert Counter(full.collect()) == Counter(padded.collect())


def test_session_length_profile_on_golden(spark):
    hits = build.hits_with_fields(fx.flat_frame(spark, fx.GOLDEN_HITS))
    got = {r["hits_per_session"]: (r["sessions"], r["hits"]) for r in sessions.session_length_profile(hits).collect()}
    # u1 has 8 hits and u2 6; u3 4 and u4 2; u6 1; u5 has no session id.
    assert got == {"6-20": (2, 14), "2-5": (2, 6), "1": (1, 1), "no_session": (1, 1)}
