"""Visitor-level operators: inactivity sessions rebuilt from event times.

Gap sessions are cut per visitor where more than 30 minutes pass between consecutive
events. Only the first event of a visitor's 30-minute time bucket can open a session
(any two events in one bucket are less than 30 minutes apart), so events are first
reduced to one row per (visitor, bucket) with partial aggregation. The ordered window
then runs over at most one row per 30 minutes of a visitor's activity, however many
events a very active visitor or crawler produces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.stages import is_stage, presence_flag
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

GAP_MINUTES = 30


def gap_buckets(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """One row per (visitor, time bucket of ``gap_minutes``): first and last event time,
    event count and purchase flag. Rows of this shape merge by plain re-aggregation,
    which is what the streaming version keeps as state."""
    t = F.col(spec.time)
    width = gap_minutes * 60
    return (
        ev.filter(F.col(spec.user).isNotNull() & t.isNotNull())
        .groupBy(F.col(spec.user).alias("user_id"), F.floor(F.unix_timestamp(t) / width).alias("bucket"))
        .agg(
            F.min(t).alias("first_time"),
            F.max(t).alias("last_time"),
            F.count(F.lit(1)).alias("events"),
            presence_flag(is_stage(spec, spec.last)).alias("reached_purchase"),
        )
    )


def sessions_from_buckets(buckets: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Gap sessions from bucket rows: a bucket opens a session when its first event comes
    more than ``gap_minutes`` after the previous bucket's last event."""
    w = Window.partitionBy("user_id").orderBy("bucket")
    prev_last = F.lag("last_time").over(w)
    opens = F.when(
        prev_last.isNull() | (F.col("first_time") > prev_last + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1
    ).otherwise(0)
    marked = buckets.select("*", opens.alias("_open"))
    seq = F.sum("_open").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = marked.select("*", seq.cast("bigint").alias("session_seq"))
    return numbered.groupBy("user_id", "session_seq").agg(
        F.min("first_time").alias("session_start"),
        F.max("last_time").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.max("reached_purchase").cast("int").alias("reached_purchase"),
    )


def gap_sessions(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """Sessions per visitor cut by more than ``gap_minutes`` of inactivity, ignoring the
    supplied session ids; repeats count as events."""
    return sessions_from_buckets(gap_buckets(ev, spec, gap_minutes), gap_minutes)
