"""A small hand-built event table whose expected results separate the counting grains.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from stageflow.operators import abandonment, funnel, insights, quality, revenue, sessions
from stageflow.sources.events import type_events
from stageflow.sources.raw import RAW_SCHEMA

T = "2026-02-02 "
ROWS = [
    # session A: full funnel, device changes from Desktop to Mobile at checkout, buys twice
    ("U1", "A", T + "09:00:00", "Browse", "Desktop", "North", "Email", "Home", "0", "Yes"),
    ("U1", "A", T + "09:01:00.9", "Add to Cart", "Desktop", "North", "Email", "Home", "0.00", "Yes"),
    ("U1", "A", T + "09:02:00", "Checkout", "Mobile", "North", "Email", "Home", "4.99", "Yes"),
    ("U1", "A", T + "09:03:01.1", "Purchase", "Mobile", "North", "Email", "Home", "20.005", "No"),
    ("U1", "A", T + "09:04:00", "Purchase", "Mobile", "North", "Email", "Home", "10.00", "No"),
    # session B: browse and cart only, the cart row repeated exactly
    ("U2", "B", T + "10:00:00", "Browse", "Tablet", "South", "Social", "Toys", "0", "Yes"),
    ("U2", "B", T + "10:05:00", "Add to Cart", "Tablet", "South", "Social", "Toys", "0", "Yes"),
    ("U2", "B", T + "10:05:00", "Add to Cart", "Tablet", "South", "Social", "Toys", "0", "Yes"),
    # session C: purchase without any earlier stage, malformed amount and a NULL time
    ("U3", "C", None, "Purchase", "Desktop", "East", "Email", "Books", "$5", "No"),
    ("U3", "C", T + "23:59:00", "Search", "Desktop", "East", "Email", "Books", "0", "Yes"),
    # session D: only unknown events, across midnight
    ("U2", "D", T + "23:50:00", "browse ", "Mobile", "West", None, "Home", None, None),
    ("U2", "D", "2026-02-03 00:10:00", "Wishlist", "Mobile", "West", None, "Home", "0", "Yes"),
    # events without a session id
    (None, None, T + "12:00:00", "Browse", "Desktop", "North", "Email", "Home", "0", "Yes"),
    ("U4", None, T + "12:01:00", "Purchase", "Desktop", "North", "Email", "Home", "7.50", "No"),
    # a NULL event name
    ("U5", "E", T + "13:00:00", None, None, "North", "Direct", "Home", "0", "Yes"),
]


@pytest.fixture(scope="module")
def ev(spark):
    return type_events(spark.createDataFrame(ROWS, RAW_SCHEMA))


def test_funnel_overall_counts_sessions_per_name(ev):
    rows = {r.funnel_stage: r for r in funnel.funnel_overall(ev).collect()}
    assert rows["Browse"].users_at_stage == 2
    assert rows["Add to Cart"].users_at_stage == 2
    assert rows["Purchase"].users_at_stage == 2
    assert rows[None].users_at_stage == 1
    assert rows["browse "].stage_order is None
    order = [r.funnel_stage for r in funnel.funnel_overall(ev).collect()]
    assert order[:1] == [None] and order[-4:] == ["Browse", "Add to Cart", "Checkout", "Purchase"]


def test_case_blind_merges_variants(ev):
    rows = {r.funnel_stage: r.users_at_stage for r in funnel.funnel_overall_case_blind(ev).collect()}
    assert rows["Browse"] == 3


def test_stage_flags_count_the_null_session(ev):
    flags = {r.session_id: r for r in sessions.session_stage_flags(ev).collect()}
    assert set(flags) == {"A", "B", "C", "D", "E", None}
    assert flags[None].reached_browse == 1 and flags[None].reached_purchase == 1
    t = {r.transition: (r.from_stage, r.to_stage) for r in funnel.stage_transitions(ev).collect()}
    assert t["Browse to Add to Cart"] == (3, 2)
    assert t["Browse to Purchase (Overall)"] == (3, 3)


def test_funnel_by_device_counts_a_session_under_each_device(ev):
    rows = {r.device: r for r in funnel.funnel_by(ev, "device").collect()}
    assert rows["Mobile"].purchase == 1 and rows["Desktop"].add_to_cart == 1
    assert rows["Mobile"].browse is None
    assert rows["Desktop"].purchase == 1  # session C; the NULL-session purchase adds none
    assert rows[None].browse is None


def test_session_table_first_touch_and_labels(ev):
    st = {r.session_id: r for r in sessions.session_table(ev).collect()}
    assert set(st) == {"A", "B", "C", "D", "E"}
    a = st["A"]
    assert (a.device, a.furthest_stage, a.furthest_stage_num) == ("Desktop", "Purchase", 4)
    assert a.revenue == Decimal("35.00")  # 4.99 + 20.01 + 10.00: all events count
    assert a.session_duration_mins == Decimal("4.00")
    b = st["B"]
    assert (b.furthest_stage, b.furthest_stage_num) == ("Browse", 2)
    c = st["C"]
    assert c.session_start == dt.datetime(2026, 2, 2, 23, 59) and c.revenue == Decimal("0.00")
    assert c.converted == "Converted" and c.reached_browse == 0
    d = st["D"]
    assert (d.furthest_stage, d.furthest_stage_num, d.reached_browse) == ("Browse", 1, 0)
    assert d.session_date == dt.date(2026, 2, 2) and d.day_of_week == "Monday"
    ordinal = {r.session_id: r.furthest_stage for r in sessions.session_table(ev, furthest="ordinal").collect()}
    assert ordinal["B"] == "Add to Cart"


def test_whole_second_durations(ev):
    d = {r.session_id: r.session_duration_mins for r in sessions.session_durations(ev).collect()}
    # 09:01:00.9 to 09:03:01.1 would be 2 minutes 0.2 seconds; whole seconds give 121 s.
    sub = ev.filter("session_id = 'A' and event_name in ('Add to Cart', 'Purchase') and revenue <> 10.00")
    assert sessions.session_durations(sub).first().session_duration_mins == Decimal("2.016667")
    assert d["C"] == Decimal("0.000000")
    assert d["E"] == Decimal("0.000000")


def test_slices_split_a_session_whose_device_changes(ev):
    slices = sessions.session_slice_flags(ev).filter("session_id = 'A'").collect()
    assert sorted((r.device, r.did_cart, r.did_purchase) for r in slices) == [("Desktop", 1, 0), ("Mobile", 0, 1)]
    b = {r.abandonment_type: r.sessions for r in abandonment.abandonment_breakdown(ev).collect()}
    assert b["Added to cart, left before checkout"] == 2  # B and A's Desktop slice
    assert b["Completed purchase"] == 3


def test_revenue_counts_purchase_rows(ev):
    rows = {r.channel: r for r in revenue.revenue_by(ev, "channel").collect()}
    email = rows["Email"]
    assert email.purchases == 2  # A and C; the NULL session is not counted
    assert email.total_revenue == Decimal("37.51")
    assert email.avg_order_value == Decimal("12.50")  # mean over the three non-NULL amounts
    assert email.min_order_value == Decimal("7.50")


def test_audits(ev):
    dup = {(r.session_id, r.event_name): r.cnt for r in quality.duplicate_events(ev).collect()}
    assert dup == {("A", "Purchase"): 2, ("B", "Add to Cart"): 2}
    nulls = quality.null_profile(ev).first()
    assert (nulls.null_user, nulls.null_session, nulls.null_time, nulls.null_event, nulls.null_revenue) == (1, 2, 1, 1, 2)
    assert quality.deduplicate_events(ev).count() == len(ROWS) - 1


def test_kpis_and_leaks(ev):
    st = sessions.session_table(ev)
    k = insights.kpi_summary(st).first()
    assert (k.sessions, k.browses, k.carts, k.checkouts, k.purchases) == (5, 2, 2, 1, 2)
    assert k.conversion_pct == 40.0
    assert k.avg_order_value == Decimal("17.50")
    leaks = {r.transition: (r.entered, r.lost, r.rank_by_volume) for r in insights.leak_ranking(st).collect()}
    assert leaks["Add to Cart to Checkout"] == (2, 1, 1)


def test_empty_input(spark):
    ev = type_events(spark.createDataFrame([], RAW_SCHEMA))
    assert quality.null_profile(ev).first().null_user is None
    assert funnel.funnel_overall(ev).count() == 0
    assert [r.sessions for r in abandonment.abandonment_breakdown(ev).collect()] == [0, 0, 0, 0]
    assert all(r.pct_of_all_sessions is None for r in abandonment.abandonment_breakdown(ev).collect())
    assert insights.kpi_summary(sessions.session_table(ev)).first().sessions == 0
