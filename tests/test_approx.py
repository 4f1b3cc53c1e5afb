"""Sketched distinct-session counts stay within 2% (or 1 below 50) of the exact ones."""

import os

import pytest

from landfall.plans import jobs
from landfall.schemas import REPORT_KEYS
from landfall.spec import PRESET


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_counts_within_tolerance(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    exact = {tuple(r[k] for k in REPORT_KEYS): r for r in jobs.funnel_session_counts(spark, root).collect()}
    approx = {tuple(r[k] for k in REPORT_KEYS): r for r in jobs.approx_funnel_session_counts(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        for c in PRESET.session_measures():
            want, got = row[c], approx[key][c]
            assert (got == 0) == (want == 0)
            assert abs(got - want) <= (1 if want < 50 else 0.02 * want), (key, c, want, got)


def test_approx_report_has_exact_clicks(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    exact = {tuple(r[k] for k in REPORT_KEYS): r for r in jobs.attribution_mart(spark, root).collect()}
    approx = {tuple(r[k] for k in REPORT_KEYS): r for r in jobs.approx_attribution_mart(spark, root).collect()}
    assert exact.keys() == approx.keys()
    assert all(exact[k][c] == approx[k][c] for k in exact for c in PRESET.click_measures())
