"""Plan shape: no Python evaluation in the core reports, one shuffle for the session
table, and the purchase filter and column pruning reach the Parquet scan."""

from __future__ import annotations

import pytest

from stageflow.operators import abandonment, funnel, revenue, sessions
from stageflow.operators.joins import broadcast_limit_bytes
from stageflow.plans.inputs import late_raw_events, raw_events, typed_events
from stageflow.plans.tables import new_rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ev(spark, small_dir):
    return typed_events(spark, small_dir)


def test_core_reports_stay_in_the_jvm(ev):
    for df in (funnel.funnel_overall(ev), funnel.funnel_by(ev, "device"), sessions.session_table(ev),
               revenue.revenue_by(ev, "channel"), abandonment.abandonment_breakdown(ev), funnel.daily_funnel(ev)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_session_table_shuffles_once(spark, ev):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(sessions.session_table(ev))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("FileScan parquet") == 1


def test_purchase_filter_and_pruning_reach_the_scan(ev):
    plan = _plan(revenue.revenue_by(ev, "channel"))
    assert "PushedFilters: [EqualNullSafe(event,Purchase)]" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "device" not in scan and "bonus_flag" not in scan


def test_funnel_by_segment_avoids_expand(ev):
    assert "Expand" not in _plan(funnel.funnel_by(ev, "device"))
    assert "Expand" not in _plan(funnel.daily_funnel(ev))


def test_resend_check_streams_the_base_through_a_broadcast(spark, small_dir):
    """A small delivery's digests are broadcast: the base rows are not shuffled."""
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(new_rows_of(late_raw_events(spark, small_dir), raw_events(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


@pytest.mark.parametrize("text, expected", [("10MB", 10 << 20), ("10485760b", 10485760), ("2g", 2 << 30),
                                            ("-1", -1), ("1024", 1024)])
def test_broadcast_threshold_is_read_in_bytes(spark, text, expected):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", text)
    try:
        assert broadcast_limit_bytes(spark.range(1)) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
