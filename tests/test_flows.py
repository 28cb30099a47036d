"""Event flow, stage lists and cross-selling on hand-worked sessions."""

from __future__ import annotations

import pytest

from stageflow.operators.flows import category_cross_sell, session_event_flow, stage_list_funnels, stage_lists_from_rows
from stageflow.sources.events import type_events
from stageflow.sources.raw import RAW_SCHEMA


@pytest.fixture
def events(spark):
    """Typed events from (visitor, session, time of day, event name, category)."""
    def make(*rows):
        raw = [(u, s, f"2026-02-02 {t}" if t else None, e, "Mobile", "North", "Email", c, "0", "Yes") for u, s, t, e, c in rows]
        return type_events(spark.createDataFrame(raw, RAW_SCHEMA))

    return make


def test_steps_cross_hours_and_keep_unknown_names(events):
    ev = events(("u", "a", "09:00:00", "Browse", "x"), ("u", "a", "09:00:00", "Browse", "y"), ("u", "a", "09:59:59", None, "x"), ("u", "a", "13:00:00", "Browse", "x"),
                ("u", "a", "13:00:00", "Add to Cart", "x"), ("u", "b", "10:00:00", "Browse", "x"), ("u", "b", None, "Purchase", "x"), ("u", None, "10:00:00", "Browse", "x"))
    got = {(r.from_event, r.to_event): (r.transitions, r.sessions, r.share_pct) for r in session_event_flow(ev).collect()}
    assert got == {("(start)", "Browse"): (2, 2, 100.0), ("Browse", None): (1, 1, 33.33), (None, "Add to Cart"): (1, 1, 100.0),
                   ("Add to Cart", "Browse"): (1, 1, 100.0), ("Browse", "(exit)"): (2, 2, 66.67)}


def test_steps_in_equal_steps_out(spark, odd_dir):
    from stageflow.plans.inputs import typed_events

    rows = session_event_flow(typed_events(spark, odd_dir)).collect()
    into, out = {}, {}
    for r in rows:
        into[r.to_event] = into.get(r.to_event, 0) + r.transitions
        out[r.from_event] = out.get(r.from_event, 0) + r.transitions
    assert into.pop("(exit)") == out.pop("(start)")
    assert into == out


def test_funnels_of_any_length_from_one_scan(events):
    ev = events(("u", "a", "09:00:00", "Browse", "x"), ("u", "a", "08:00:00", "Purchase", "x"), ("u", "b", None, "Browse", "x"),
                ("u", "c", "09:00:00", "Purchase", "x"), ("u", "c", "09:00:00", "Purchase", "x"), ("u", None, "09:00:00", "Browse", "x"))
    lists = stage_lists_from_rows([{"funnel": "short", "stage_order": 2, "stage": "Purchase"}, {"funnel": "short", "stage_order": 1, "stage": "Browse"},
                                   {"funnel": "after", "stage_order": 1, "stage": "Refund"}, {"funnel": "after", "stage_order": 2, "stage": "Browse"},
                                   {"funnel": "after", "stage_order": 3, "stage": "Purchase"}])
    got = sorted(tuple(r) for r in stage_list_funnels(ev, lists).collect())
    assert got == [("after", 1, "Refund", 0, 0, None, None), ("after", 2, "Browse", 2, 1, None, None), ("after", 3, "Purchase", 2, None, 100.0, None),
                   ("short", 1, "Browse", 2, 1, None, 100.0), ("short", 2, "Purchase", 2, None, 100.0, 100.0)]
    with pytest.raises(ValueError, match="single"):
        stage_list_funnels(ev, {"single": ["Browse"]})


def test_pairs_of_categories_bought_by_the_same_visitor(events):
    ev = events(("u1", "a", None, "Purchase", "Toys"), ("u1", "b", None, "Purchase", "Books"), ("u1", "b", None, "Purchase", "Books"), ("u2", "c", None, "Purchase", "Books"),
                ("u2", "c", None, "Purchase", "Toys"), ("u3", "d", None, "Purchase", "Toys"), ("u3", "d", None, "Browse", "Books"), ("u4", "e", None, "Purchase", None),
                (None, "f", None, "Purchase", "Home"), ("u5", "g", None, "Purchase", "Home"))
    assert [tuple(r) for r in category_cross_sell(ev).collect()] == [("Books", "Toys", 2, 3, 2, 2 * 4 / 6)]
    assert category_cross_sell(events()).collect() == []
