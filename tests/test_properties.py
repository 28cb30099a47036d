"""Properties: results ignore row order and partitioning, and repeated rows do not
change distinct-session reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from table_checks import norm_rows
from stageflow.operators import abandonment, funnel, insights, sessions
from stageflow.plans.inputs import typed_events


def _reports(ev):
    return {
        "funnel_overall": funnel.funnel_overall(ev),
        "funnel_by_device": funnel.funnel_by(ev, "device"),
        "daily_funnel": funnel.daily_funnel(ev),
        "weekday_funnel": funnel.weekday_funnel(ev),
        "stage_transitions": funnel.stage_transitions(ev),
        "abandonment_by_channel": abandonment.abandonment_by(ev, "channel"),
        "session_flags": sessions.session_stage_flags(ev),
    }


def test_partitioning_does_not_change_results(spark, odd_dir):
    ev = typed_events(spark, odd_dir)
    shuffled = ev.repartition(13, F.rand(5)).sortWithinPartitions(F.rand(3))
    for name, df in _reports(ev).items():
        assert norm_rows(df.collect()) == norm_rows(_reports(shuffled)[name].collect()), name


def test_repeated_rows_leave_distinct_counts_unchanged(spark, odd_dir):
    ev = typed_events(spark, odd_dir)
    doubled = ev.unionByName(ev.sample(fraction=0.3, seed=11))
    for name, df in _reports(ev).items():
        assert norm_rows(df.collect()) == norm_rows(_reports(doubled)[name].collect()), name


def test_grains_agree_on_clean_nested_sessions(spark, small_dir):
    ev = typed_events(spark, small_dir)
    # Keep sessions with one value per segment, a time on every event and nested stages.
    keep = (
        ev.groupBy("session_id")
        .agg(
            *[F.count_distinct(F.coalesce(F.col(c), F.lit("<null>"))).alias(c) for c in ("device", "region", "channel", "product_category")],
            F.count_if(F.col("event_time").isNull()).alias("no_time"),
            F.max((F.col("event_name") == "Browse").cast("int")).alias("b"),
            F.max((F.col("event_name") == "Add to Cart").cast("int")).alias("c"),
            F.max((F.col("event_name") == "Checkout").cast("int")).alias("k"),
            F.max((F.col("event_name") == "Purchase").cast("int")).alias("p"),
        )
        .filter("session_id is not null and device = 1 and region = 1 and channel = 1 and product_category = 1 "
                "and no_time = 0 and b >= c and c >= k and k >= p and b = 1")
        .select("session_id")
    )
    clean = ev.join(keep, "session_id", "left_semi").filter(
        F.col("event_name").isin("Browse", "Add to Cart", "Checkout", "Purchase")
    )
    st = sessions.session_table(clean)
    total = st.count()
    buckets = {r.abandonment_type: r.sessions for r in abandonment.abandonment_breakdown(clean).collect()}
    cart_or_more = sum(v for k, v in buckets.items() if k != "Browsed only, left before cart")
    assert sum(buckets.values()) == total
    assert cart_or_more == insights.kpi_summary(st).first().carts
    overall = {r.funnel_stage: r.users_at_stage for r in funnel.funnel_overall(clean).collect()}
    assert overall["Browse"] == total
