"""Statistics, sketches, learned scores and the forecast, each against a brute-force
computation in Python or the quality bar it promises."""

from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from stageflow.operators import approx, forecast, journeys, models, stats
from stageflow.plans.inputs import sessions, typed_events


@pytest.fixture(scope="module")
def st(spark, data_root):
    return sessions(spark, f"{data_root}/sf0.01").cache()


@pytest.fixture(scope="module")
def ev(spark, data_root):
    return typed_events(spark, f"{data_root}/sf0.01")


def test_significance_matches_brute_force(st):
    rows = st.select("device", "reached_purchase").collect()
    got = {r.segment: r for r in stats.segment_significance(st, ("device",)).collect()}
    values = {r.device for r in rows if r.device is not None}
    assert set(got) == values
    n, x = len(rows), sum(r.reached_purchase for r in rows)
    for v in values:
        n1 = sum(1 for r in rows if r.device == v)
        x1 = sum(r.reached_purchase for r in rows if r.device == v)
        n2, x2 = n - n1, x - x1
        p = (x1 + x2) / (n1 + n2)
        if n2 == 0 or p in (0, 1):
            assert got[v].z_score is None
            continue
        z = (x1 / n1 - x2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
        assert got[v].z_score == pytest.approx(z, rel=1e-9)
        assert got[v].p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9, abs=1e-15)


def _exact_pct(x, n):
    return float(round_half_up(Fraction(100 * x, n))) if n else None


def round_half_up(f: Fraction) -> Fraction:
    """Round a non-negative fraction to 2 places, halves away from zero."""
    return Fraction(math.floor(f * 100 + Fraction(1, 2)), 100)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pair_lift_matches_brute_force(spark, data_root, folder):
    table = sessions(spark, f"{data_root}/{folder}")
    rows = table.select("channel", "device", "reached_purchase").collect()
    got = {(r.channel, r.device): r for r in journeys.segment_pair_lift(table).collect()}
    pairs = {(r.channel, r.device) for r in rows}
    assert set(got) == pairs
    n, x = len(rows), sum(r.reached_purchase for r in rows)
    for c, d in pairs:
        n1 = sum(1 for r in rows if (r.channel, r.device) == (c, d))
        x1 = sum(r.reached_purchase for r in rows if (r.channel, r.device) == (c, d))
        nc = sum(1 for r in rows if r.channel == c)
        xc = sum(r.reached_purchase for r in rows if r.channel == c)
        nd = sum(1 for r in rows if r.device == d)
        xd = sum(r.reached_purchase for r in rows if r.device == d)
        g = got[(c, d)]
        assert (g.sessions, g.purchases) == (n1, x1)
        assert g.conversion_pct == _exact_pct(x1, n1)
        assert g.channel_conversion_pct == _exact_pct(xc, nc)
        assert g.device_conversion_pct == _exact_pct(xd, nd)
        assert g.lift_vs_channel == (pytest.approx((x1 / n1) / (xc / nc), rel=1e-12) if xc else None)
        assert g.lift_vs_device == (pytest.approx((x1 / n1) / (xd / nd), rel=1e-12) if xd else None)
        n2, x2 = n - n1, x - x1
        p = x / n
        if n2 == 0 or p in (0, 1):
            assert g.z_score is None and g.p_value is None
            continue
        z = (x1 / n1 - x2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
        assert g.z_score == pytest.approx(z, rel=1e-9, abs=1e-12)
        assert g.p_value == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-9, abs=1e-12)


def test_wilson_interval_brackets_the_rate(st):
    for r in stats.conversion_rate_intervals(st).collect():
        assert -1e-9 <= r.ci_low_pct <= r.conversion_pct + 1e-9 and r.conversion_pct <= r.ci_high_pct <= 100 + 1e-9


def test_approx_counts_within_five_percent(ev):
    from stageflow.operators import funnel

    exact = {}
    for dim in ("device", "region", "channel", "product_category"):
        for r in funnel.funnel_by(ev, dim).collect():
            for stage, col in (("Browse", "browse"), ("Add to Cart", "add_to_cart"), ("Checkout", "checkout"), ("Purchase", "purchase")):
                if r[col] is not None:
                    exact[(dim, r[dim], stage)] = r[col]
    got = {(r.dimension, r.segment, r.funnel_stage): r.sessions_estimate for r in approx.approx_funnel_by_segment(ev).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, k


def test_daily_active_users_within_five_percent(ev):
    exact = {
        r.d: (r.u, r.s)
        for r in ev.groupBy(F.to_date("event_time").alias("d")).agg(
            F.count_distinct("user_id").alias("u"), F.count_distinct("session_id").alias("s")
        ).collect()
    }
    got = {r.event_date: (r.users_estimate, r.sessions_estimate) for r in approx.approx_daily_active_users(ev).collect()}
    assert set(got) == set(exact)
    for k, (u, s) in exact.items():
        assert abs(got[k][0] - u) <= 0.05 * u and abs(got[k][1] - s) <= 0.05 * s


def test_duration_quantiles_rank_within_tolerance(ev):
    from stageflow.operators.sessions import session_durations

    d = session_durations(ev).filter("session_duration_mins is not null").collect()
    by = {}
    for r in d:
        by.setdefault("Converted" if r.converted == 1 else "Not Converted", []).append(float(r.session_duration_mins))
    for r in approx.approx_duration_quantiles(ev).collect():
        values = sorted(by[r.outcome])
        n = len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.duration_mins]
        assert ranks, r
        assert min(abs(k - r.quantile * n) for k in ranks) <= 0.01 * n + 1


def _auc_and_baseline(st, scores, col, label, subset):
    lab = st.filter(subset).select("session_id", "session_date", "device", "product_category", label.cast("double").alias("label"))
    train = lab.filter(F.col("session_date") < "2026-02-23")
    rates = train.groupBy("device", "product_category").agg(F.avg("label").alias("base"))
    overall = train.agg(F.avg("label")).first()[0]
    test = lab.filter(F.col("session_date") >= "2026-02-23").join(rates, ["device", "product_category"], "left").fillna({"base": overall})
    joined = test.join(scores, "session_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol=col, labelCol="label").evaluate(joined)
    base = BinaryClassificationEvaluator(rawPredictionCol="base", labelCol="label").evaluate(joined)
    means = joined.agg(F.avg(col), F.avg("label"), F.count("*")).first()
    return auc, base, means[0], means[1], means[2], test.count()


def test_conversion_propensity_quality(st):
    scores = models.conversion_propensity(st)
    auc, base, mean_p, rate, n, n_test = _auc_and_baseline(st, scores, "purchase_probability", F.col("reached_purchase") == 1, F.lit(True))
    assert n == n_test == scores.count()
    assert auc >= base - 0.01
    assert abs(mean_p - rate) <= 0.02


def test_checkout_abandonment_quality(st, ev):
    scores = models.checkout_abandonment_risk(st, ev)
    auc, base, mean_p, rate, n, n_test = _auc_and_baseline(
        st, scores, "abandon_probability", F.col("reached_purchase") == 0, F.col("reached_checkout") == 1
    )
    assert n == n_test == scores.count()
    assert auc >= base - 0.01
    assert abs(mean_p - rate) <= 0.03


def test_bootstrap_interval_contains_the_observed_gap(st):
    r = stats.bootstrap_gap_interval(st, "device", replicates=200).first()
    assert r.replicates == 200
    assert r.ci_low_points <= r.gap_points <= r.ci_high_points
    again = stats.bootstrap_gap_interval(st, "device", replicates=200).first()
    assert again == r


def test_forecast_covers_the_week_after_the_data(ev):
    out = forecast.daily_revenue_forecast(ev, horizon=7).collect()
    last = ev.agg(F.max(F.to_date("event_time"))).first()[0]
    channels = {r.channel for r in out}
    assert len(out) == 7 * len(channels)
    for r in out:
        assert 1 <= (r.forecast_date - last).days <= 7
        assert 0 <= r.low_90 <= r.forecast_revenue <= r.high_90
