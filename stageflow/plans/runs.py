"""Whole runs: the full analysis run and the dashboard refresh.

Both store the typed events (or sessions) once and compute every report from the stored
table, as the original analysis does, then write each result under the run folder. The
returned DataFrame is a manifest of the written datasets with their row counts, read
back from what was written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators import abandonment, funnel, insights, quality, revenue, sessions as sess
from stageflow.plans.inputs import raw_events
from stageflow.sources.events import type_events
from stageflow.plans.tables import read_session_table, store_session_table
from stageflow.sources.sinks import bucketed_table, export_csv, read_table, replace_table, run_dir
from stageflow.spec import DEFAULT_SPEC

#: Events in one bucket of the stored table, which one task reads.
BUCKET_ROWS = 500_000

EVENT_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "duplicate_events": quality.duplicate_events,
    "null_profile": quality.null_profile,
    "event_distribution": quality.event_distribution,
    "funnel_overall": funnel.funnel_overall,
    "stage_transitions": funnel.stage_transitions,
    "funnel_by_device": lambda ev: funnel.funnel_by(ev, "device"),
    "funnel_by_channel": lambda ev: funnel.funnel_by(ev, "channel"),
    "funnel_by_category": lambda ev: funnel.funnel_by(ev, "product_category"),
    "funnel_by_region": lambda ev: funnel.funnel_by(ev, "region"),
    "time_to_convert": funnel.time_to_convert,
    "revenue_by_channel": lambda ev: revenue.revenue_by(ev, "channel"),
    "revenue_by_device": lambda ev: revenue.revenue_by(ev, "device"),
    "revenue_by_category": lambda ev: revenue.revenue_by(ev, "product_category"),
    "revenue_by_region": lambda ev: revenue.revenue_by(ev, "region"),
    "dropoff_by_channel_device": lambda ev: abandonment.dropoff_by(ev, ["channel", "device"]),
    "daily_funnel": funnel.daily_funnel,
    "weekday_funnel": funnel.weekday_funnel,
    "abandonment_breakdown": abandonment.abandonment_breakdown,
    "abandonment_by_device": lambda ev: abandonment.abandonment_by(ev, "device"),
    "abandonment_by_channel": lambda ev: abandonment.abandonment_by(ev, "channel"),
    "abandonment_by_category": lambda ev: abandonment.abandonment_by(ev, "product_category"),
}

SESSION_CHECKS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "session_count": sess.session_count,
    "outcome_summary": sess.outcome_summary,
}

# Dashboard pages and the datasets behind each.
DASHBOARD_PAGES: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    "overview": {
        "kpi_summary": insights.kpi_summary,
        "leak_ranking": insights.leak_ranking,
        "revenue_at_stake": insights.revenue_at_stake,
        "abandonment_by_cut": lambda st: abandonment.abandonment_cuts(
            st, ("device", "channel", "product_category", "region", "day_of_week")
        ),
    },
    "segments": {
        "segment_scorecard": insights.segment_scorecard,
        "segment_extremes": lambda st: insights.segment_extremes(insights.segment_scorecard(st)),
        "segment_gap_sizing": insights.segment_gap_sizing,
        "crossfilter_cube": insights.segment_cube,
    },
    "trends": {
        "session_daily_trend": insights.session_daily_trend,
        "session_weekday_volume": insights.session_weekday_volume,
        "category_stage_heatmap": insights.stage_heatmap,
    },
}


def _write_all(spark: SparkSession, source: DataFrame, reports: dict[str, Callable[[DataFrame], DataFrame]],
               folder: str) -> list[tuple[str, str]]:
    written = []
    for name, build in reports.items():
        path = f"{folder}/{name}"
        replace_table(build(source), path)
        written.append((name, path))
    return written


def manifest(spark: SparkSession, written: list[tuple[str, str]]) -> DataFrame:
    """Dataset name, location and row count of each written dataset, read back."""
    parts = [
        read_table(spark, path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), F.lit(path).alias("location"), "rows"
        )
        for name, path in written
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_run(spark: SparkSession, raw: DataFrame, base: str) -> list[tuple[str, str]]:
    """Type and store the events, run every audit and report from the stored table, then
    store the session table and run its checks.

    Nearly every report groups events by session, so they are stored in buckets of sessions:
    they are shuffled once, and not again for each report."""
    events_path, sessions_path = f"{base}/typed_events", f"{base}/session_table"
    buckets = max(spark.sparkContext.defaultParallelism, -(-raw.count() // BUCKET_ROWS))
    written = [("typed_events", events_path)]
    with bucketed_table(type_events(raw), events_path, DEFAULT_SPEC.session, buckets) as ev:
        written += _write_all(spark, ev, EVENT_REPORTS, f"{base}/reports")
        store_session_table(ev, sessions_path)
    written.append(("session_table", sessions_path))
    written += _write_all(spark, read_session_table(spark, sessions_path), SESSION_CHECKS, f"{base}/checks")
    return written


def full_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "report-run")
    return manifest(spark, report_run(spark, raw_events(spark, data_dir), base))


def refresh_dashboard(spark: SparkSession, raw: DataFrame, base: str) -> list[tuple[str, str]]:
    """Rebuild and store the session table from raw events, export it as CSV and write
    every dataset of the three dashboard pages."""
    sessions_path = f"{base}/session_table"
    store_session_table(type_events(raw), sessions_path)
    st = read_session_table(spark, sessions_path)
    export_csv(st, f"{base}/session_table_csv")
    written = [("session_table", sessions_path)]
    for page, datasets in DASHBOARD_PAGES.items():
        written += _write_all(spark, st, datasets, f"{base}/{page}")
    return written


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "dashboard")
    return manifest(spark, refresh_dashboard(spark, raw_events(spark, data_dir), base))
