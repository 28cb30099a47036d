"""Stores: reruns replace, appends skip rows already held, merges are idempotent and the
CSV export survives a round trip."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from table_checks import norm_rows
from stageflow.operators.joins import may_be_among
from stageflow.operators.sessions import session_stage_flags, session_table
from stageflow.plans import runs, tables
from stageflow.plans.inputs import late_raw_events, raw_events
from stageflow.sources.events import type_events, type_events_keyed
from stageflow.sources.raw import RAW_SCHEMA
from stageflow.sources.sinks import export_csv, read_csv_export, read_table, replace_table, shared_dir


def _fresh(spark, name):
    return f"{shared_dir(spark)}/tests/{name}-{uuid.uuid4().hex}"


def test_replace_table_leaves_one_copy(spark, small_dir):
    target = _fresh(spark, "typed")
    raw = raw_events(spark, small_dir)
    tables.store_typed_events(raw, target)
    tables.store_typed_events(raw, target)
    assert read_table(spark, target).count() == raw.count()


def test_append_twice_adds_nothing(spark, odd_dir):
    base = _fresh(spark, "append")
    target = f"{base}/events"
    replace_table(type_events_keyed(raw_events(spark, odd_dir)), target)
    late = late_raw_events(spark, odd_dir)
    tables.append_delivery(spark, late, target, f"{base}/staged")
    once = norm_rows(read_table(spark, target).collect())
    tables.append_delivery(spark, late, target, f"{base}/staged")
    assert norm_rows(read_table(spark, target).collect()) == once


@pytest.fixture(params=["10MB", "-1"], ids=["broadcast", "shuffle"])
def broadcast_threshold(request, spark):
    """Run a test with small key sets broadcast, and again with broadcasting off."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield request.param
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_merge_twice_changes_nothing_and_equals_rebuild(spark, odd_dir, broadcast_threshold):
    base = _fresh(spark, "merge")
    events = f"{base}/events"
    replace_table(type_events_keyed(raw_events(spark, odd_dir)), events)
    tables.store_session_table(read_table(spark, events).drop("raw_digest"), f"{base}/v1")
    late = late_raw_events(spark, odd_dir)
    tables.merge_sessions(spark, events, f"{base}/v1", late, f"{base}/v2", f"{base}/staged")
    tables.merge_sessions(spark, events, f"{base}/v2", late, f"{base}/v3", f"{base}/staged")
    v2 = norm_rows(tables.read_session_table(spark, f"{base}/v2").collect())
    v3 = norm_rows(tables.read_session_table(spark, f"{base}/v3").collect())
    raw = raw_events(spark, odd_dir)
    rebuilt = session_table(type_events(raw.unionByName(tables.new_rows_of(late, raw))))
    assert v2 == v3 == norm_rows(rebuilt.collect())


def test_digests_take_16_bytes_an_event(spark):
    # Made-up rows that differ in one text, NULL and empty text being different.
    rows = [("U-1", "s1", "2026-02-02 09:00:00", "Browse", None, x, "Direct", "Home", "1.50", "Yes") for x in ("North", "", None)]
    digests = [r.raw_digest for r in type_events_keyed(spark.createDataFrame(rows * 2, RAW_SCHEMA)).collect()]
    assert {len(d) for d in digests} == {16}
    assert len({bytes(d) for d in digests}) == 3


def test_few_other_rows_reach_a_join_with_many_keys(spark):
    ids = spark.range(40_000).select(F.when(F.col("id") > 0, F.concat(F.lit("s"), "id")).alias("session_id"))
    wanted = ids.where("int(substr(session_id, 2)) % 4 = 0")
    passed = {r.session_id for r in ids.where(may_be_among(wanted, "session_id")).collect()}
    assert {r.session_id for r in wanted.collect()} <= passed
    assert None not in passed and len(passed) < 12_500


def test_csv_round_trip_keeps_awkward_text(spark):
    # Made-up rows with commas, quotes, line breaks, outer blanks, non-ASCII letters,
    # empty strings and a long value.
    rows = [
        ("U-1", "s1", "2026-02-02 09:00:00.123456", "Browse", " Mobile", 'say "hi", ok', "Direct", "Süd\nline", "1.50", "Yes"),
        ("U-2", "s2", "2026-02-02 09:00:00", "Purchase", "", "North ", None, "x" * 5000, "2.00", "No"),
    ]
    st = session_table(type_events(spark.createDataFrame(rows, RAW_SCHEMA)))
    target = _fresh(spark, "csv")
    export_csv(st, target)
    export_csv(st, target)
    back = read_csv_export(spark, target, st.schema)
    assert norm_rows(back.collect()) == norm_rows(st.collect())
    header = spark.read.text(target).filter(F.col("value").startswith("session_id,")).count()
    assert header >= 1


def test_reports_of_a_run_group_by_session_without_a_shuffle(spark, odd_dir, monkeypatch, capsys):
    plans = []

    def flags(ev):
        session_stage_flags(ev).explain()
        plans.append(capsys.readouterr().out)
        return session_stage_flags(ev)

    monkeypatch.setattr(runs, "EVENT_REPORTS", {"flags": flags})
    base, named = _fresh(spark, "run"), spark.catalog.listTables()
    raw = raw_events(spark, odd_dir)
    written = dict(runs.report_run(spark, raw, base))
    assert "Aggregate" in plans[0] and "Exchange" not in plans[0]
    assert norm_rows(read_table(spark, written["flags"]).collect()) == norm_rows(session_stage_flags(type_events(raw)).collect())
    assert norm_rows(read_table(spark, written["typed_events"]).collect()) == norm_rows(type_events(raw).collect())
    assert spark.catalog.listTables() == named
