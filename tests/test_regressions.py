"""Small made-up inputs for rules that are easy to break."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F
from table_checks import norm_rows

from stageflow.functions.parsing import parse_event_time, parse_revenue
from stageflow.operators.abandonment import abandonment_breakdown, abandonment_by, dropoff_by
from stageflow.operators.insights import kpi_summary
from stageflow.operators.sessions import session_table
from stageflow.operators.stats import bootstrap_gap_interval
from stageflow.plans import tables
from stageflow.sources.events import TYPED_COLUMNS, type_events, type_events_keyed
from stageflow.sources.raw import RAW_SCHEMA
from stageflow.sources.sinks import export_csv, read_csv_export, shared_dir
from stageflow.spec import SHOP_STAGES, FunnelSpec, Stage


def raw(spark, *events):
    """Raw events from (session, minute, event name, device)."""
    rows = [("u", s, f"2026-02-02 09:{m:02d}:00", e, d, "North", "Email", "Toys", "10.00" if e == "Purchase" else "0", "No") for s, m, e, d in events]
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_text_that_ends_in_a_line_break_is_not_typed(spark):
    row = spark.createDataFrame([("2026-02-02 09:00:00\n", "12.34\n", "12\n")], "t string, a string, b string").select(
        parse_event_time(F.col("t")), parse_revenue(F.col("a")), parse_revenue(F.col("b"))).first()
    assert tuple(row) == (None, None, None)


def test_backslash_texts_survive_the_csv_export(spark):
    table = spark.createDataFrame([("\\N", 1), ("\\", 2), (None, 3), ("", 4), ("\\\\x", 5), ("a\\N", 6)], "device string, n int")
    path = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    export_csv(table, path)
    assert {r.n: r.device for r in read_csv_export(spark, path, table.schema).collect()} == {r.n: r.device for r in table.collect()}


def test_session_table_without_rows_can_be_read(spark):
    path = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    tables.store_session_table(type_events(raw(spark).where("false")), path)
    assert dict(tables.read_session_table(spark, path).dtypes)["session_date"] == "date"


def test_merge_that_stopped_after_the_append_is_mended_by_a_rerun(spark):
    base = f"{shared_dir(spark)}/{uuid.uuid4().hex}"
    first = raw(spark, ("a", 1, "Browse", "Mobile"), ("b", 1, "Browse", "Mobile"))
    late = raw(spark, ("a", 5, "Purchase", "Mobile"), ("c", 2, "Checkout", "Tablet"))
    tables.replace_table(type_events_keyed(first), f"{base}/events")
    tables.store_session_table(type_events(first), f"{base}/v1")
    tables.append_delivery(spark, late, f"{base}/events", f"{base}/staged")
    tables.merge_sessions(spark, f"{base}/events", f"{base}/v1", late, f"{base}/v2", f"{base}/staged-again")
    whole = session_table(type_events(first.union(late)).select(*TYPED_COLUMNS))
    got = tables.read_session_table(spark, f"{base}/v2")
    assert norm_rows(got.collect()) == norm_rows(whole.select(*got.columns).collect())


@pytest.mark.parametrize("count", [2, 3, 5])
def test_every_stage_of_a_funnel_is_reported(spark, count):
    stages = (*SHOP_STAGES, Stage(5, "Review", "review", "review"))[:count]
    spec = FunnelSpec(stages=stages)
    events = type_events(raw(spark, *[(f"s{n}", m, s.event, "Mobile") for n in range(1, count + 1) for m, s in enumerate(stages[:n])]))
    kpis = kpi_summary(session_table(events, spec=spec), spec).first().asDict()
    assert [kpis[c] for c in list(kpis)[1:count + 1]] == list(range(count, 0, -1))
    assert kpis["conversion_pct"] == round(100 / count, 2)
    reach = dropoff_by(events, ["device"], spec).first().asDict()
    assert [reach[f"reached_{s.key}"] for s in stages[1:]] == list(range(count - 1, 0, -1))
    assert reach[f"{stages[-2].key}_to_{stages[-1].key}_pct"] == 50
    left = abandonment_by(events, "device", spec).first().asDict()
    assert {k: v for k, v in left.items() if k.endswith("_abandonment")} == {f"{s.key}_abandonment": 1 for s in stages[min(1, count - 2):-1]}
    assert {r.abandonment_type: r.sessions for r in abandonment_breakdown(events, spec).collect()} == {
        **{f"Reached {a.event}, left before {b.event}": 1 for a, b in zip(stages, stages[1:])}, f"Completed {stages[-1].event}": 1}


def test_small_segments_count_in_the_gap(spark):
    events = [(f"m{i}", 1, "Browse", "Mobile") for i in range(30)] + [("t", 1, "Browse", "Tablet"), ("t", 2, "Purchase", "Tablet")]
    got = bootstrap_gap_interval(session_table(type_events(raw(spark, *events))), replicates=10).first()
    assert (got.best_segment, got.worst_segment, got.gap_points) == ("Tablet", "Mobile", 100.0)
