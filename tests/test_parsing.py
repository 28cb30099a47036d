"""Typing rules and exact rounding."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stageflow.functions.parsing import parse_event_time, parse_revenue, purchase_flag
from stageflow.functions.rounding import money_mean, pct, round_ratio


def _one(spark, expr, values, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_event_time_layouts(spark):
    got = _one(spark, parse_event_time, [
        "2026-02-02 09:00:01",
        "2026-02-02T09:00:01.5",
        "2026-02-02 09:00:01.1234567",  # seventh digit is cut, not rounded
        "2026-02-02 09:00:01.9999999",
        "2026-02-30 10:15:00",  # impossible date
        "2026-02-11 25:61:00",  # impossible time
        "2026-02-02 24:00:00",
        "14/02/2026 09:30",
        "yesterday",
        " 2026-02-02 09:00:01",
        "2026-02-02 09:00:01.12345678",
        None,
    ])
    assert got == [
        dt.datetime(2026, 2, 2, 9, 0, 1),
        dt.datetime(2026, 2, 2, 9, 0, 1, 500000),
        dt.datetime(2026, 2, 2, 9, 0, 1, 123456),
        dt.datetime(2026, 2, 2, 9, 0, 1, 999999),
        None, None, None, None, None, None, None, None,
    ]


def test_revenue_texts(spark):
    got = _one(spark, parse_revenue, [
        "49.99", "0", "0.00", "12.345", "12.344", "-12.345", "00012.5", "99999999.99", "99999999.995",
        "123456789.50", "$49.99", "49,99", "N/A", "12.5.1", "-", ".5", "5.", "1.0049999", None,
    ])
    d = Decimal
    assert got == [
        d("49.99"), d("0.00"), d("0.00"), d("12.35"), d("12.34"), d("-12.35"), d("12.50"), d("99999999.99"),
        None, None, None, None, None, None, None, None, None, d("1.00"), None,
    ]


def test_purchase_flag_is_exact_and_never_null(spark):
    got = _one(spark, purchase_flag, ["No", "no", "No ", "N", "Yes", None])
    assert got == [True, False, False, False, False, False]


def _half_away(fr: Fraction, scale: int) -> Decimal:
    exact = abs(fr) * 10**scale
    whole = exact.numerator // exact.denominator
    if (exact - whole) * 2 >= 1:
        whole += 1
    sign = -1 if fr < 0 else 1
    return (Decimal(sign * whole) / Decimal(10**scale)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**9)), min_size=1, max_size=40))
def test_round_ratio_is_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(round_ratio(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [_half_away(Fraction(n, d), 2) for n, d in pairs]


def test_pct_boundaries(spark):
    pairs = [(1, 8), (1, 200), (1, 3), (2, 3), (0, 5), (-1, 8), (5, 0), (None, 4), (3, None)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()]
    assert got == [12.5, 0.5, 33.33, 66.67, 0.0, -12.5, None, None, None]


def test_money_mean_rounds_the_exact_mean(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("-0.05"), 2), (Decimal("10.00"), 3), (Decimal("1.00"), 0)],
                               "t decimal(20,2), n long")
    got = [r[0] for r in df.select(money_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("3.33"), None]


def test_column_map_renames_extract_columns(spark):
    from stageflow.sources.events import type_events

    # A made-up extract whose flag column is spelled differently.
    df = spark.createDataFrame(
        [("U", "s", "2026-02-02 09:00:00", "Purchase", "d", "r", "c", "p", "1.00", "No")],
        "user_id string, session_id string, event_time string, event string, device string, region string, "
        "channel string, product_category string, revenue string, Bonus_Flag string",
    )
    row = type_events(df, column_map={"Bonus_Flag": "bonus_flag"}).first()
    assert row.is_purchase is True and row.revenue == Decimal("1.00")
