"""Credits of ad campaigns on hand-worked clicks and purchases, and against a plain join."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from table_checks import duck

from stageflow.operators import campaigns
from stageflow.operators.campaigns_sql import MULTI_TOUCH_ATTRIBUTION_SQL
from stageflow.plans import analysis
from stageflow.sources.events import type_events
from stageflow.sources.raw import RAW_SCHEMA, SPEND_SCHEMA, TOUCH_SCHEMA


def at(day: int, hour: int = 12, second: int = 0) -> dt.datetime:
    return dt.datetime(2026, 2, day, hour, 0, second)


@pytest.fixture
def purchases(spark):
    """Typed purchases from (visitor, time, amount)."""
    def make(*rows):
        raw = [(u, "s", str(t) if t else None, "Purchase", "Mobile", "North", "Email", "Toys", a, "No") for u, t, a in rows]
        return type_events(spark.createDataFrame(raw, RAW_SCHEMA))

    return make


def credits(spark, bought, clicks):
    touches = spark.createDataFrame([(c, t, u, None) for u, t, c in clicks], TOUCH_SCHEMA)
    return {(r.model, r.campaign_id): (pytest.approx(r.purchases), pytest.approx(r.revenue)) for r in campaigns.multi_touch_attribution(bought, touches).collect()}


def test_clicks_of_the_last_week_share_a_purchase(spark, purchases):
    # Campaign 5 clicked exactly seven days before, 1 a second too early, 7 and 6 at the purchase itself.
    bought = purchases(("a", at(10), "30.00"), ("a", at(10), "30.00"), ("b", at(10), "4.00"), (None, at(10), None), ("a", None, "1.00"))
    clicks = [("a", at(3), 5), ("a", at(3) - dt.timedelta(seconds=1), 1), ("a", at(10), 7), ("a", at(10), 7), ("a", at(10), 6), ("a", at(11), 8), (None, at(9), 9)]
    assert credits(spark, bought, clicks) == {
        ("first", 5): (1, 30), ("last", 7): (1, 30),
        ("linear", 5): (1 / 3, 10), ("linear", 6): (1 / 3, 10), ("linear", 7): (1 / 3, 10),
        **{(m, None): (3, 5) for m in ("first", "last", "linear")}}


def test_no_purchases_give_no_credit(spark, purchases):
    assert credits(spark, purchases(), [("a", at(3), 5)]) == {}
    assert credits(spark, purchases(("a", at(4), "2.00")), []) == {(m, None): (1, 2) for m in ("first", "last", "linear")}


def test_a_busy_visitors_credits_are_cut_into_ranges(spark, purchases, monkeypatch):
    """Shares summed over ranges of three clicks equal those of each purchase alone."""
    monkeypatch.setattr(campaigns, "_CLICKS", 3)
    clicks = [("a", at(1 + i % 20, i % 24, i % 60), i % 4) for i in range(60)]
    sales = [("a", at(2 + i % 20, (5 * i) % 24), f"{i}.00") for i in range(40)]
    expected: dict = {}
    for u, t, amount in sales:
        seen = sorted({(s, c) for _, s, c in clicks if t - dt.timedelta(days=7) <= s <= t})
        for model, chosen in (("first", seen[:1]), ("last", seen[-1:]), ("linear", seen)):
            for c in [c for _, c in chosen] or [None]:
                n, r = expected.get((model, c), (0, 0))
                share = 1 / max(len(chosen), 1)
                expected[model, c] = (n + share, r + share * float(amount))
    assert credits(spark, purchases(*sales), clicks) == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_attribution_equals_a_join_of_clicks_and_purchases(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {(r.model, r.campaign_id): (r.purchases, r.revenue) for r in analysis.multi_touch_attribution(spark, data_dir).collect()}
    expected = {(m, c): (pytest.approx(n), pytest.approx(float(r))) for m, c, n, r in duck(data_dir).execute(MULTI_TOUCH_ATTRIBUTION_SQL).fetchall()}
    assert got == expected


def test_return_on_a_campaigns_spend(spark):
    spend = spark.createDataFrame([
        (1, dt.date(2026, 2, 2), "Email", "Spring", None, 1, Decimal("10.00")), (1, dt.date(2026, 2, 2), "Email", "Spring", None, 1, Decimal("12.00")),
        (1, dt.date(2026, 2, 3), "Email", "Summer", None, 1, None), (2, dt.date(2026, 2, 2), "Email", "Free", None, 1, Decimal("0.00"))], SPEND_SCHEMA)
    touches = spark.createDataFrame([(2, at(2), "u", "s1"), (1, at(3), "u", "s1"), (1, at(3), "u", "s2"), (3, at(3), "u", None), (2, at(3), "u", "gone")], TOUCH_SCHEMA)
    st = spark.createDataFrame([("s1", 1, Decimal("30.00")), ("s2", 0, None), ("s3", 1, Decimal("9.00"))], "session_id string, reached_purchase int, revenue decimal(20,2)")
    got = {r.campaign_id: tuple(r)[1:] for r in campaigns.campaign_roi(st, spend, touches).collect()}
    assert got == {1: ("Summer", Decimal("12.00"), 2, 1, Decimal("30.00"), 2.5, 12.0), 2: ("Free", Decimal("0.00"), 0, 0, None, None, None),
                   3: (None, None, 0, 0, None, None, None)}
