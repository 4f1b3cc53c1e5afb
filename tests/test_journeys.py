"""Journeys against a plain walk over each session, for any width of the time slices."""

import dataclasses
import datetime as dt
import random
from collections import Counter

import pytest

from landfall.operators import attribution, events, journeys
from landfall.spec import PRESET

PAGES = [f"https://site.example/official-events/{k}" for k in range(3)]
# Made-up hits for the test: URL, event name, class list, and the steps that each meets beside the landing.
KINDS = [
    (None, "page_view", None, ()),
    ("https://site.example/surveys/1/responses/new", "page_view", None, ("questionnaire_entrance",)),
    ("https://site.example/surveys/1/responses/7", "page_view", None, ("questionnaire_complete",)),
    ("https://site.example/surveys/1/content", "page_view", None, ("LP_after_questionnaire_complete",)),
    ("https://site.example/home", "OfficialEventsClick", "participateBtn", ("event_participation",)),
    ("https://site.example/home", "OfficialEventsClick", "squareBtnM", ("questionnaire_complete_event_participation",)),
    ("https://site.example/home", "AfterQuestionnaireGoogleFormClick", None, ("googleform_event_participation",)),
]
START = dt.datetime(2026, 12, 1, 22)
COLUMNS = "upid string, event_date date, event_ts timestamp, event_name string, device_category string, ga_session_id long, page_location string, Click_Classes string, traffic_source string"


def made_up_hits() -> list[tuple]:
    pick, rows = random.Random(3), {}
    for session in range(60):
        at = START
        for _ in range(pick.choice((3, 12, 60))):
            at += dt.timedelta(seconds=pick.choice((0, 0, 1, 40, 4_000)))
            url, name, classes, _ = pick.choice(KINDS)
            if pick.random() < 0.25:
                url, name, classes = pick.choice(PAGES) + pick.choice(("", "?utm_source=x")), "page_view", None
            ts = None if pick.random() < 0.03 else at
            rows[session, ts, name] = (str(session % 50), at.date(), ts, name, "mobile", session, url, classes, None)
    return list(rows.values())


def walks(rows: list[tuple]) -> dict[str, list[tuple]]:
    """Per session, its credited hits in order: time, page, steps met."""
    sessions: dict[str, list[tuple]] = {}
    landing = lambda r: (r[6] or "").split("?")[0] if (r[6] or "").split("?")[0] in PAGES else None
    order = lambda r: (r[2] is not None, r[2] or START, landing(r) is None, r[3], r[1])
    for r in sorted(rows, key=order):
        walk = sessions.setdefault(f"{r[0]}-{r[5]}", [])
        page = landing(r) or (walk[-1][1] if walk else None)
        met = {"official_events"} if landing(r) else set()
        met |= {s for url, name, classes, steps in KINDS for s in steps if (url, name, classes) == (r[6], r[3], r[7])}
        walk.append((r[2], page, met))
    return {k: [h for h in walk if h[1]] for k, walk in sessions.items()}


@pytest.fixture(scope="module")
def rows():
    return made_up_hits()


@pytest.fixture(scope="module", params=[1, 3_600_000_000, 10**15])
def scanned(request, spark, rows):
    spec = dataclasses.replace(PRESET, slice_micros=request.param)
    hits = events.hit_fields(spark.createDataFrame(rows, COLUMNS).repartition(4), spec)
    return attribution.anchor_scan(hits, spec, with_slices=True), spec


def test_ordered_funnel(scanned, rows):
    wanted = Counter()
    for walk in walks(rows).values():
        for page in {p for ts, p, _ in walk if ts}:
            at, hits = START, [(ts, met) for ts, p, met in walk if p == page and ts]
            for step in PRESET.path:
                later = [ts for ts, met in hits if step in met and ts >= at]
                if not later:
                    break
                at = min(later)
                wanted[page, step] += 1
    got = journeys.ordered_funnel(*scanned).orderBy("event_page_location", "step_no").collect()
    assert len(got) == 7 * len(PAGES)
    assert {(r[0], r[2]): r[3] for r in got if r[3]} == dict(wanted)
    for before, r in zip(got, got[1:]):
        if r["step_no"] > 1:
            assert r["share_of_previous"] == (r["sessions"] / before["sessions"] if before["sessions"] else 0)


def test_intervals(scanned, rows):
    wanted = Counter()
    for key, walk in walks(rows).items():
        number = 0
        for k, (_, page, _) in enumerate(walk):
            if k and walk[k - 1][1] == page:
                continue
            end = next((e for e in range(k, len(walk)) if walk[e][1] != page), len(walk))
            times, met = [h[0] for h in walk[k:end] if h[0]], [s for h in walk[k:end] for s in h[2]]
            number += 1
            wanted[
                key, number, page, min(times, default=None), max(times, default=None), end - k,
                "questionnaire_entrance" in met, "questionnaire_complete" in met, met.count("event_participation"),
            ] += 1
    assert Counter(map(tuple, journeys.attribution_intervals(*scanned).collect())) == wanted


def test_credit_models(scanned, rows):
    first, last, linear = Counter(), Counter(), Counter()
    for walk in walks(rows).values():
        end = next((k for k, h in enumerate(walk) if "questionnaire_complete" in h[2]), None)
        if end is not None:
            touches = {h[1] for h in walk[: end + 1]}
            first[walk[0][1]] += 1
            last[walk[end][1]] += 1
            for page in touches:
                linear[page] += 1 / len(touches)
    got = {r[0]: r[1:] for r in journeys.landing_credit_models(*scanned).collect()}
    assert got == {p: (first[p], last[p], pytest.approx(linear[p])) for p in linear}
    assert sum(r[0] for r in got.values()) == sum(r[1] for r in got.values()) == pytest.approx(sum(r[2] for r in got.values()))
