"""Gap sessions against a brute-force walk over each visitor's events, with made-up
rows at exactly and just over 30 minutes apart."""

from __future__ import annotations

import datetime as dt

from stageflow.operators.users import gap_sessions
from stageflow.plans.inputs import typed_events
from stageflow.sources.events import type_events
from stageflow.sources.raw import RAW_SCHEMA


def _brute(rows):
    by = {}
    for r in rows:
        if r.user_id is not None and r.event_time is not None:
            by.setdefault(r.user_id, []).append(r)
    out = set()
    for user, evs in by.items():
        evs.sort(key=lambda r: r.event_time)
        seq, cur = 0, None
        for e in evs:
            if cur is None or e.event_time - cur["end"] > dt.timedelta(minutes=30):
                if cur:
                    out.add((user, seq, cur["start"], cur["end"], cur["n"], cur["p"]))
                seq += 1
                cur = {"start": e.event_time, "end": e.event_time, "n": 0, "p": 0}
            cur["end"] = e.event_time
            cur["n"] += 1
            cur["p"] = max(cur["p"], int(e.event_name == "Purchase"))
        out.add((user, seq, cur["start"], cur["end"], cur["n"], cur["p"]))
    return out


def test_boundaries(spark):
    rows = [
        ("U1", "x", "2026-02-02 10:00:00", "Browse", None, None, None, None, "0", "Yes"),
        ("U1", "x", "2026-02-02 10:30:00", "Browse", None, None, None, None, "0", "Yes"),  # exactly 30 min: same
        ("U1", "y", "2026-02-02 11:00:00.000001", "Purchase", None, None, None, None, "5", "No"),  # just over: new
        ("U1", "y", "2026-02-02 11:00:00.000001", "Browse", None, None, None, None, "0", "Yes"),
        ("U2", "z", "2026-02-02 10:29:59", "Browse", None, None, None, None, "0", "Yes"),
        ("U2", "z", "2026-02-02 10:30:01", "Browse", None, None, None, None, "0", "Yes"),
        (None, "z", "2026-02-02 10:31:00", "Browse", None, None, None, None, "0", "Yes"),
    ]
    ev = type_events(spark.createDataFrame(rows, RAW_SCHEMA))
    got = {tuple(r) for r in gap_sessions(ev).collect()}
    assert got == _brute(ev.collect())
    assert len([g for g in got if g[0] == "U1"]) == 2


def test_matches_brute_force_on_odd_rows(spark, odd_dir):
    ev = typed_events(spark, odd_dir)
    assert {tuple(r) for r in gap_sessions(ev).collect()} == _brute(ev.collect())
