"""Load audits and cleaning: duplicates, NULL and malformed-value profiles, event-name
and segment-value counts, and exact-repeat removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.functions.parsing import event_time_is_bad, revenue_is_bad
from stageflow.sources.raw import RAW_COLUMNS
from stageflow.spec import DEFAULT_SPEC, FunnelSpec


def duplicate_events(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """(user, session, event name) combinations occurring more than once; time is not
    part of the key. Nothing is removed."""
    return (
        ev.groupBy(spec.user, spec.session, spec.event)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .filter(F.col("cnt") > 1)
    )


def null_profile(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row of NULL counts for the audited typed columns (NULL on empty input)."""
    cols = [
        (spec.user, "null_user"),
        (spec.session, "null_session"),
        (spec.time, "null_time"),
        (spec.event, "null_event"),
        (spec.revenue, "null_revenue"),
    ]
    return ev.agg(*[F.sum(F.col(c).isNull().cast("int")).cast("bigint").alias(a) for c, a in cols])


def event_distribution(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Events per exact event name, largest first."""
    return (
        ev.groupBy(spec.event)
        .agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.col("event_count").desc())
    )


def malformed_value_profile(raw: DataFrame) -> DataFrame:
    """Per raw column: rows, NULL texts and non-NULL texts that fail typing.

    Only the time and the amount can fail; the profile is one aggregate over the raw scan,
    unpivoted to one row per column.
    """
    bad = {"event_time": event_time_is_bad(F.col("event_time")), "revenue": revenue_is_bad(F.col("revenue"))}
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in RAW_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_null_{c}"))
        aggs.append(F.count_if(bad[c]).alias(f"_bad_{c}") if c in bad else F.lit(0).cast("bigint").alias(f"_bad_{c}"))
    counts = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("rows"),
                F.col(f"_null_{c}").alias("null_texts"),
                F.col(f"_bad_{c}").alias("bad_texts"),
            )
            for c in RAW_COLUMNS
        ]
    )
    return counts.select(F.inline(rows))


def deduplicate_events(ev: DataFrame) -> DataFrame:
    """Each distinct typed event once; events differing in any column are all kept.

    Rows are shuffled by a hash of all columns, so a large session spreads over tasks.
    """
    return ev.dropDuplicates()


def segment_value_counts(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Events and distinct non-NULL sessions for every value of every segment column.

    Each event is unpivoted to one row per segment and counted in two levels, so the
    distinct count needs no per-group set.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in spec.segments])
    long = ev.select(F.inline(pairs), F.col(spec.session))
    per_session = long.groupBy("dimension", "value", spec.session).agg(F.count(F.lit(1)).alias("_n"))
    return per_session.groupBy("dimension", "value").agg(
        F.sum("_n").cast("bigint").alias("events"), F.count(spec.session).alias("sessions")
    )
