"""Session reports, computed over their narrow cleaned copy, equal the same
sessions over the full cleaned feed."""

from __future__ import annotations

import math
import os

import pytest

from scorelens.plans import cleaning, reports

FOLDERS = ["sf0.001", "odd"]


def _figures(df):
    out = {}
    for r in df.collect():
        v = r["value"]
        out[(r["section"], r["label"], r["metric"])] = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
    return out


def _assert_same(got, want):
    assert got.keys() == want.keys()
    for k, v in want.items():
        g = got[k]
        if v is None or g is None:
            assert g == v, k
        else:
            assert g == pytest.approx(v, rel=1e-9, abs=1e-9), k


@pytest.mark.parametrize("name", FOLDERS)
def test_score_report_matches_full_rows(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = _figures(reports.fraud_score_report(spark, folder))
    want = _figures(reports.score_report(spark, cleaning.cleaned_feed(spark, folder)))
    _assert_same(got, want)


@pytest.mark.parametrize("name", FOLDERS)
def test_analysis_dashboard_matches_full_rows(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = _figures(reports.fraud_analysis_dashboard(spark, folder))
    want = _figures(
        reports.analysis_session(spark, cleaning.cleaned_feed(spark, folder), {"score_level": ["mid", "high"]})
    )
    _assert_same(got, want)


@pytest.mark.parametrize("name", FOLDERS)
def test_explore_dashboard_matches_full_rows(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    got = _figures(reports.explore_dashboard(spark, folder))
    want = _figures(reports.exploration_session(spark, cleaning.cleaned_feed(spark, folder)))
    _assert_same(got, want)
