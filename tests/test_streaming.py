"""Streaming jobs over arrival files the test writes: results after a stop and restart
equal the batch operators over all rows, late rows included.

All rows are made up for the test.
"""

from __future__ import annotations

import uuid

import pytest

from table_checks import norm_rows
from stageflow.operators import funnel, sessions, users
from stageflow.sources.events import type_events
from stageflow.sources.raw import RAW_SCHEMA
from stageflow.sources.sinks import shared_dir
from stageflow.streaming import jobs

FIRST = [
    ("U1", "a", "2026-02-02 10:00:00", "Browse", "Desktop", "North", "Email", "Home", "0", "Yes"),
    ("U1", "a", "2026-02-02 10:05:00", "Add to Cart", "Mobile", "North", "Email", "Home", "0", "Yes"),
    ("U1", "b", "2026-02-02 11:00:00", "Browse", "Desktop", "North", "Email", "Home", "0", "Yes"),
    ("U2", "c", "2026-02-02 23:59:00", "Browse", "Tablet", "South", "Social", "Toys", "0", "Yes"),
    (None, None, "2026-02-02 12:00:00", "Browse", None, None, None, None, None, None),
]
LATER = [
    # arrives late but belongs before session a's first event: first touch changes
    ("U1", "a", "2026-02-02 09:58:00", "Browse", "Tablet", "West", "Social", "Toys", "0", "Yes"),
    # bridges U1's two inactivity sessions (10:05 and 11:00 are 55 minutes apart)
    ("U1", "b", "2026-02-02 10:32:00", "Checkout", "Desktop", "North", "Email", "Home", "3.50", "Yes"),
    ("U2", "c", "2026-02-03 00:01:00", "Purchase", "Tablet", "South", "Social", "Toys", "19.99", "No"),
    ("U2", "c", "2026-02-03 00:01:00", "Purchase", "Tablet", "South", "Social", "Toys", "19.99", "No"),
]

CASES = {
    "ingest": (jobs.start_typed_ingest, jobs.read_typed_ingest, lambda ev: ev),
    "sessions": (jobs.start_session_table, jobs.read_session_table, sessions.session_table),
    "daily": (jobs.start_daily_keys, jobs.read_daily_funnel, funnel.daily_funnel),
    "overall": (jobs.start_funnel_keys, jobs.read_funnel_overall, funnel.funnel_overall),
    "gaps": (jobs.start_gap_buckets, jobs.read_gap_sessions, users.gap_sessions),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_after_restart_equals_batch(spark, name):
    start, read, batch = CASES[name]
    base = f"{shared_dir(spark)}/tests/stream-{name}-{uuid.uuid4().hex}"
    landing, out, checkpoint = f"{base}/landing", f"{base}/out", f"{base}/checkpoint"
    spark.createDataFrame(FIRST, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start(spark, landing, out, checkpoint).awaitTermination()
    spark.createDataFrame(LATER, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    start(spark, landing, out, checkpoint).awaitTermination()
    start(spark, landing, out, checkpoint).awaitTermination()  # nothing new: no change
    expected = batch(type_events(spark.createDataFrame(FIRST + LATER, RAW_SCHEMA)))
    assert norm_rows(read(spark, out).collect()) == norm_rows(expected.collect())


def test_late_row_bridges_gap_sessions(spark):
    ev = type_events(spark.createDataFrame(FIRST + LATER, RAW_SCHEMA))
    u1 = users.gap_sessions(ev).filter("user_id = 'U1'").collect()
    assert len(u1) == 1 and u1[0].events == 5


def test_state_is_kept_outside_the_heap(spark):
    base = f"{shared_dir(spark)}/tests/stream-state-{uuid.uuid4().hex}"
    spark.createDataFrame(FIRST, RAW_SCHEMA).write.parquet(f"{base}/landing")
    query = jobs.start_session_table(spark, f"{base}/landing", f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    [state] = query.recentProgress[0]["stateOperators"]
    assert state["numRowsTotal"] == 3 and any(name.startswith("rocksdb") for name in state["customMetrics"])
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
