"""Every check finds exactly the faults planted in a made-up stored report."""

import datetime as dt

import pytest

from landfall.operators import events, quality, volumes
from landfall.schemas import mart_columns, mart_schema
from tests import fixtures as fx

DAY = dt.date(2026, 12, 1)


def row(page="/official-events/1", source="Organic", device="mobile", **values):
    r = {c: 0 for c in mart_columns()}
    r.update({"event_date": DAY, "entrance_source": source, "event_page_location": page, "device_category": device})
    for c in r:
        if c.endswith("_rate"):
            r[c] = 0.0
    r.update(values)
    return tuple(r[c] for c in mart_columns())


@pytest.fixture
def mart(spark):
    def make(*rows):
        return spark.createDataFrame(list(rows), mart_schema())

    return make


def test_clean_report_passes_every_check(mart):
    m = mart(
        row(All_official_events_session=3, login_official_events_session=1, UnloginAll_official_events_session=2, UnloginNew_official_events_session=2),
        row(page=None),
    )
    assert quality.check_null_anchor(m).first()["bad_rows"] == 0
    assert quality.check_grain(m).count() == 0
    assert quality.mart_layer_checks(m).count() == 0
    assert {r["difference"] for r in quality.check_segment_totals(m).collect()} == {0}


def test_filler_row_with_a_landing_is_counted(mart):
    m = mart(row(page=None, All_official_events_session=1, login_official_events_session=1), row(page=None))
    assert quality.check_null_anchor(m).first()["bad_rows"] == 1


def test_repeated_row_is_one_group_of_two(mart):
    m = mart(row(), row(), row(page=None))
    got = quality.check_grain(m).collect()
    assert len(got) == 1 and got[0]["row_count"] == 2


def test_raised_all_count_breaks_sum_once(mart):
    m = mart(row(All_questionnaire_entrance_session=1))
    sums = quality.check_segment_sum(m).collect()
    assert [(r["metric"], r["error_type"]) for r in sums] == [("questionnaire_entrance", "sum_mismatch")]
    totals = {r["measure"]: r["difference"] for r in quality.check_segment_totals(m).collect()}
    assert totals["_questionnaire_entrance_session"] == 1
    assert sum(abs(v) for v in totals.values()) == 1
    assert len(quality.check_segment_sum(m).columns) == 42


def test_nested_segment_above_its_parent_breaks_range_once(mart):
    m = mart(row(Click_UnloginNew_googleform_event_participation=2, Click_UnloginAll_googleform_event_participation=1,
                 Click_All_googleform_event_participation=1))
    got = quality.check_segment_containment(m).collect()
    assert [(r["metric"], r["error_type"]) for r in got] == [("googleform_click", "invalid_range")]


def test_only_rates_outside_zero_to_one_are_reported(mart):
    m = mart(
        row(All_events_participate_rate=-0.1),
        row(All_events_participate_rate=0.0),
        row(All_events_participate_rate=1.0),
        row(All_events_participate_rate=1.1),
        row(All_events_participate_rate=None),
    )
    got = sorted(r["All_events_participate_rate"] for r in quality.check_rate_bounds(m).collect())
    assert got == [-0.1, 1.1]
    assert quality.check_rate_upper_bound(m).first()["bad_rows"] == 1


def test_null_count_is_zero_in_row_rules(mart):
    m = mart(row(All_official_events_session=None, login_official_events_session=None))
    assert quality.check_segment_sum(m).count() == 0


def test_one_row_breaking_several_rules_appears_once_per_rule(mart):
    m = mart(row(All_official_events_session=1, UnloginNew_official_events_session=2, All_events_participate_rate=2.0))
    got = sorted((r["layer"], r["metric"], r["error_type"]) for r in quality.mart_layer_checks(m).collect())
    assert got == [
        ("mart_rate", "official_events_participate_rate", "invalid_rate"),
        ("mart_session", "official_events", "invalid_range"),
        ("mart_session", "official_events", "sum_mismatch"),
    ]


def test_reconcile_finds_a_lost_row_and_a_lost_day(spark):
    # Made-up export: two shards of two hits with two parameters each.
    rows = [
        fx.export_row(d, d, i, "page_view", [("page_location", "/x", None), ("ga_session_id", None, 1)], user=f"u{i}")
        for d in ("20261201", "20261202")
        for i in (1, 2)
    ]
    export = fx.export_frame(spark, rows)
    flat = events.flatten_params(export)
    lost_row = flat.where("NOT (upid = 'u1' AND event_date = DATE'2026-12-01' AND params_key = 'page_location')")
    lost_day = flat.where("event_date <> DATE'2026-12-02'")
    raw = volumes.daily_raw_volume(export)

    diffs = {r["event_date"].day: r["diff_from_raw_param_cnt"] for r in volumes.reconcile_raw_flat(volumes.daily_flat_volume(lost_row), raw).collect()}
    assert diffs == {1: 1, 2: 0}
    flat_side = volumes.join_daily_volumes(volumes.daily_flat_volume(lost_day), raw).collect()
    both = volumes.join_daily_volumes(volumes.daily_flat_volume(lost_day), raw, how="full").collect()
    assert [r["event_date"].day for r in flat_side] == [1]
    assert sorted(r["event_date"].day for r in both) == [1, 2]
    assert {r["event_date"].day: r["flat_row_count"] for r in both}[2] is None
