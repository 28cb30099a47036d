"""Change breakdown, variant comparison and recovered sessions on hand-worked rows."""

from __future__ import annotations

import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stageflow.operators.comparisons import abandonment_recovery, compare_variants, conversion_change_breakdown

SCHEMA = ("session_id string, user_id string, device string, region string, channel string, product_category string, session_start timestamp_ntz, "
          "session_end timestamp_ntz, session_date date, reached_cart int, reached_checkout int, reached_purchase int, revenue decimal(20,2)")


@pytest.fixture
def table(spark):
    """Session rows from keyword arguments; what isn't given is NULL or 0."""
    names = [c.split()[0] for c in SCHEMA.split(", ")]

    def make(*rows):
        return spark.createDataFrame([tuple(r.get(c, 0 if c.startswith("reached") else None) for c in names) for r in rows], SCHEMA)

    return make


def test_change_is_split_into_mix_and_rate(table):
    early, late = date(2026, 2, 15), date(2026, 2, 16)
    rows = [("App", early, 1, 1), ("App", early, 0, 1), ("Web", early, 0, 2), (" app", late, 1, 3), ("Web", late, 1, 1), ("New", date(2026, 3, 1), 0, 4), ("App", date(2026, 3, 2), 1, 9)]
    st = table(*[{"device": d, "session_date": day, "reached_purchase": b} for d, day, b, n in rows for _ in range(n)], {"device": "App"})
    out = conversion_change_breakdown(st).collect()
    got = {r.segment: r for r in out if r.dimension == "device"}
    # Conversion rises from 1 in 4 to 4 in 8. The app: half of 4 sessions at 1/2, then 3 of 8 at 1.
    assert {s: (r.sessions_1, r.sessions_2) for s, r in got.items()} == {"app": (2, 3), "web": (2, 1), "new": (0, 4)}
    assert math.isclose(got["app"].mix_points, 50 * (3 / 8 - 1 / 2) * (1 / 2 + 1 - 3 / 4)) and math.isclose(got["app"].rate_points, 50 * (1 / 2) * (7 / 8))
    assert got["new"].rate_points == 0 and math.isclose(got["new"].mix_points, 50 * (1 / 2) * (0 - 3 / 4))
    for dimension in ("device", "region"):
        assert math.isclose(sum(r.mix_points + r.rate_points for r in out if r.dimension == dimension), 25)
    alone = conversion_change_breakdown(st.where("session_date < '2026-02-16'")).collect()
    assert all(r.mix_points is None and r.rate_points is None for r in alone) and len(alone) == 5
    assert conversion_change_breakdown(table()).collect() == []


def test_variants_are_compared_by_visitor(table):
    buy = lambda user, revenue=None, bought=1, checkout=1: {"user_id": user, "reached_checkout": checkout, "reached_purchase": bought, "revenue": None if revenue is None else Decimal(revenue)}
    st = table(buy("a1", "10"), buy("a1", "5", 0), buy("a2", "4"), buy("b1", None), buy("b2", "6"), buy("b2", "2"), buy("b3", "1", 0), buy(None, "9"), buy("b3", "9", 1, 0))
    variant = F.when(F.col("user_id").startswith("a"), "control").otherwise("simplified")
    got = {r.metric: r for r in compare_variants(st, variant).collect()}
    row = got["revenue"]
    assert (row.control_visitors, row.simplified_visitors) == (2, 3)
    control, simplified = 14 / 3, 8 / 4
    spread = 2 / 1 * ((10 - 2 * control) ** 2 + (4 - control) ** 2) / 9 + 3 / 2 * ((0 - 2) ** 2 + (8 - 4) ** 2 + (0 - 2) ** 2) / 16
    assert math.isclose(row.control, control) and math.isclose(row.difference, simplified - control)
    assert math.isclose(row.ci_high - row.difference, 1.959964 * math.sqrt(spread)) and math.isclose(row.difference - row.ci_low, 1.959964 * math.sqrt(spread))
    assert math.isclose(got["purchases"].control, 2 / 3) and math.isclose(got["purchases"].simplified, 3 / 4)
    one = {r.metric: r for r in compare_variants(st.where("user_id <> 'a2'"), variant).collect()}["purchases"]
    assert (one.control_visitors, one.control, one.ci_low) == (1, 0.5, None)
    assert [tuple(r)[1:] for r in compare_variants(table(), variant).collect()] == [(0, 0, None, None, None, None, None)] * 2


def test_abandoned_sessions_that_come_back(table):
    at = lambda day, hour=12: datetime(2026, 2, day, hour)
    lost = lambda name, user, end, device="App", **more: {"session_id": name, "user_id": user, "device": device, "session_start": end, "session_end": end, "reached_cart": 1, **more}
    buy = lambda name, user, start, device="App": lost(name, user, start, device, reached_checkout=1, reached_purchase=1)
    cart, checkout = "Added to cart, left before checkout", "Reached checkout, left before purchase"
    st = table(
        lost("s1", "u", at(2)), lost("s2", "u", at(2, 13)), buy("p2", "u", at(2, 13), "Web"), buy("p1", "u", at(9, 13)),  # s1 at once elsewhere, s2 to the second after seven days
        lost("s3", "v", at(2)), buy("p3", "v", at(9, 13)),  # an hour too late
        lost("s4", "w", at(3), reached_checkout=1), buy("p5", "w", at(5), None), buy("p4", "w", at(5), "App"),  # a tie goes to the first id
        lost("s5", "x", at(20)), buy("p6", "x", at(21)), lost("s6", None, at(2)), lost("s7", "y", at(2), None))
    got = {(r.abandonment_type, r.device): tuple(r)[2:] for r in abandonment_recovery(st).collect()}
    assert got == {(cart, "App"): (4, 3, 2, 1, 66.67), (checkout, "App"): (1, 1, 1, 0, 100.0), (cart, None): (1, 1, 0, 0, 0.0)}
    assert abandonment_recovery(table()).collect() == []
