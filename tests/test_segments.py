"""Segment findings on hand-worked sessions, and conversion drivers against a direct solution."""

from __future__ import annotations

import math

import numpy as np
import pytest

from stageflow.functions.text import segment_key
from stageflow.operators.segments import clean_segment_findings, conversion_drivers
from stageflow.plans.inputs import sessions

DIMENSIONS = ("device", "region", "channel", "product_category")


@pytest.fixture
def make_sessions(spark):
    """Session rows from (device, region, bought, revenue, how often)."""
    schema = "device string, region string, channel string, product_category string, reached_purchase int, revenue decimal(20,2)"

    def make(rows):
        from decimal import Decimal

        whole = [(d, r, None, None, b, None if v is None else Decimal(v)) for d, r, b, v, n in rows for _ in range(n)]
        return spark.createDataFrame(whole, schema)

    return make


def test_spellings_merge_and_the_best_segment_is_a_sure_one(make_sessions):
    # 40 of 100 desktop sessions buy, 10 of 100 mobile ones in three spellings, and 1 of 1 on a watch.
    st = make_sessions([
        ("Desktop", "N", 1, "2.00", 40), ("Desktop", "N", 0, None, 60), ("Mobile", "N", 1, "1.50", 10),
        (" mobile　", "N", 0, None, 80), ("MOBILE", "N", 0, None, 10), ("Watch", "N", 1, None, 1), (" ", "N", 0, None, 1), (None, "N", 0, None, 1)])
    got = {r.segment: r for r in clean_segment_findings(st).where("dimension = 'device'").collect()}
    assert set(got) == {"desktop", "mobile", "watch", None}
    assert (got["mobile"].spellings, got["mobile"].sessions, got["mobile"].purchases, str(got["mobile"].revenue)) == (3, 100, 10, "15.00")
    assert (got["mobile"].conversion_pct, got["mobile"].gap_points, got["mobile"].extra_purchases) == (10.0, 30.0, 30.0)
    assert (got["watch"].gap_points, got["watch"].extra_purchases) == (-60.0, 0.0)
    assert (got[None].spellings, got[None].sessions, got[None].extra_purchases) == (1, 2, 0.8)
    other = clean_segment_findings(st).where("dimension = 'channel'").collect()
    assert [(r.segment, r.gap_points, r.extra_purchases) for r in other] == [(None, None, None)]


def _exact_odds(st, penalty):
    """The minimum by Newton's method over all sessions, one column for each segment."""
    rows = st.select(*[segment_key(st[c]).alias(c) for c in DIMENSIONS], "reached_purchase").toPandas()
    names = sorted({(c, v if isinstance(v, str) else None) for c in DIMENSIONS for v in rows[c].unique()}, key=str)
    x = np.column_stack([np.ones(len(rows)), *[(rows[c] == v if v is not None else rows[c].isna()).astype(float) for c, v in names]])
    y = rows["reached_purchase"].to_numpy(float)
    ridge = np.diag([0.0, *[2 * penalty] * len(names)])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(y) + ridge, x.T @ (p - y) / len(y) + ridge @ w)
    return {name: math.exp(v) for name, v in zip(names, w[1:])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_drivers_reach_the_exact_minimum(spark, data_root, folder):
    st = sessions(spark, f"{data_root}/{folder}")
    exact = _exact_odds(st, 0.0005)
    got = {(r.dimension, r.segment): r.odds_ratio for r in conversion_drivers(st).collect()}
    assert got.keys() == exact.keys()
    assert all(got[k] == pytest.approx(exact[k], rel=1e-3) for k in exact)


def test_drivers_without_both_outcomes_are_null(make_sessions):
    got = conversion_drivers(make_sessions([("Desktop", "N", 1, None, 3), ("Mobile", "N", 1, None, 2)])).collect()
    assert {(r.dimension, r.segment, r.sessions, r.odds_ratio) for r in got} == {
        ("device", "desktop", 3, None), ("device", "mobile", 2, None), ("region", "n", 5, None), ("channel", None, 5, None), ("product_category", None, 5, None)}
    assert conversion_drivers(make_sessions([])).collect() == []
