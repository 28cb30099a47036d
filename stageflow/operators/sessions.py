"""Session modelling: per-session flags, durations, first touch and the session table.

Every operator here is one ``groupBy`` over the session key with fixed-size aggregate
state (min, max, sum and a min over a struct), so Spark's map-side partial aggregation
collapses even a session that holds a large share of all events before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions.rounding import money_mean, seconds_to_minutes
from stageflow.functions.stages import is_stage, presence_flag, stage_name, stage_number
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

SESSION_TABLE_COLUMNS = (
    "session_id",
    "user_id",
    "device",
    "region",
    "channel",
    "product_category",
    "session_start",
    "session_end",
    "session_date",
    "day_of_week",
    "session_duration_mins",
    "reached_browse",
    "reached_cart",
    "reached_checkout",
    "reached_purchase",
    "furthest_stage",
    "furthest_stage_num",
    "revenue",
    "converted",
)


def _reached_flags(spec: FunnelSpec, prefix: str = "reached_") -> list[Column]:
    return [presence_flag(is_stage(spec, s)).alias(f"{prefix}{s.key}") for s in spec.stages]


def _elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, each time cut to its second first, so that
    09:00:00.9 to 09:00:01.1 is one second."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)


def session_stage_flags(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per session (NULL being one session) with a 0/1 flag per stage reached,
    in any time order."""
    return ev.groupBy(spec.session).agg(*_reached_flags(spec))


def session_slice_flags(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC,
                        by: tuple[str, ...] = ("device", "channel", "product_category", "region")) -> DataFrame:
    """Stage flags per slice: a distinct (session, segments...) combination on an event.
    A session whose segment values change yields one slice per combination."""
    return ev.groupBy(spec.session, *by).agg(*_reached_flags(spec, "did_"))


def session_max_stage(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC,
                      by: tuple[str, ...] = ("device", "channel", "region", "product_category")) -> DataFrame:
    """Highest stage number per slice; NULL when no event of the slice is a stage."""
    return ev.groupBy(spec.session, *by).agg(
        F.max(stage_number(spec)).cast("int").alias("max_stage_reached")
    )


def session_durations(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Start, end, conversion flag and minutes from first to last event per session.

    The duration runs to the last event, not to the purchase, and is NULL without times.
    """
    t = F.col(spec.time)
    agg = ev.groupBy(spec.session).agg(
        F.min(t).alias("session_start"),
        F.max(t).alias("session_end"),
        presence_flag(is_stage(spec, spec.last)).alias("converted"),
    )
    return agg.select(
        spec.session,
        "session_start",
        "session_end",
        "converted",
        seconds_to_minutes(_elapsed_seconds(F.col("session_start"), F.col("session_end")), 6)
        .cast("decimal(20,6)")
        .alias("session_duration_mins"),
    )


def _first_touch_struct(spec: FunnelSpec) -> Column:
    """Aggregate picking user and segments together from the earliest event; a NULL time
    sorts before every time. Ties pick one whole row."""
    t = F.col(spec.time)
    return F.min(
        F.struct(
            t.isNotNull().alias("has_time"),
            t.alias("t"),
            F.col(spec.user).alias("user"),
            *[F.col(c).alias(c) for c in spec.segments],
        )
    ).alias("first_touch")


def session_first_touch(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """User and segments of each non-NULL session's earliest event."""
    agg = ev.filter(F.col(spec.session).isNotNull()).groupBy(spec.session).agg(_first_touch_struct(spec))
    return agg.select(
        spec.session,
        F.col("first_touch.user").alias(spec.user),
        *[F.col(f"first_touch.{c}").alias(c) for c in spec.segments],
    )


def _furthest_label_alphabetical(spec: FunnelSpec) -> Column:
    """Alphabetically greatest stage name over a session's events, other and NULL names
    counting as the first stage. Built from integer presence flags, checked from the
    greatest name down, so the aggregate keeps no string state."""
    names = {s.event for s in spec.stages}
    ev = F.col(spec.event)
    expr = None
    for s in sorted(spec.stages, key=lambda st: st.event.encode("utf-8"), reverse=True):
        cond = is_stage(spec, s)
        if s.num == spec.first.num:
            cond = cond | ev.isNull() | ~ev.isin(list(names))
        present = F.max(cond.cast("int")) == 1
        expr = (F.when if expr is None else expr.when)(present, F.lit(s.event))
    return expr


def _rollup_aggs(spec: FunnelSpec) -> list[Column]:
    t = F.col(spec.time)
    return [
        F.min(t).alias("session_start"),
        F.max(t).alias("session_end"),
        *_reached_flags(spec),
        F.max(F.coalesce(stage_number(spec), F.lit(spec.first.num))).cast("int").alias("furthest_stage_num"),
        _furthest_label_alphabetical(spec).alias("furthest_stage"),
        F.sum(spec.revenue).cast("decimal(20,2)").alias("session_revenue"),
    ]


def session_rollup(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-session times, stage flags, furthest stage and revenue over all events.

    Events that are not stages count as the first stage for the furthest stage. The label
    is the alphabetically greatest stage name, kept for compatibility with existing
    dashboards; :func:`session_table` offers the ordinal label.
    """
    agg = ev.groupBy(spec.session).agg(*_rollup_aggs(spec))
    return agg.select(
        spec.session,
        "session_start",
        "session_end",
        seconds_to_minutes(_elapsed_seconds(F.col("session_start"), F.col("session_end")), 6)
        .cast("decimal(20,6)")
        .alias("duration_mins"),
        *[f"reached_{s.key}" for s in spec.stages],
        "furthest_stage",
        "furthest_stage_num",
        "session_revenue",
    )


def session_table_aggregates(spec: FunnelSpec = DEFAULT_SPEC) -> list[Column]:
    """Per-session aggregates behind the session table. They merge by re-aggregation,
    so the same list serves batch rollups and streaming state."""
    return [_first_touch_struct(spec), *_rollup_aggs(spec)]


def finish_session_table(agg: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, furthest: str = "alphabetical") -> DataFrame:
    """The 19 session-table columns from :func:`session_table_aggregates` output."""
    if furthest not in ("alphabetical", "ordinal"):
        raise ValueError("furthest must be 'alphabetical' or 'ordinal'")
    start = F.col("session_start")
    label = (
        F.col("furthest_stage")
        if furthest == "alphabetical"
        else stage_name(spec, F.col("furthest_stage_num"))
    )
    return agg.select(
        F.col(spec.session).alias("session_id"),
        F.col("first_touch.user").alias("user_id"),
        *[F.col(f"first_touch.{c}").alias(c) for c in spec.segments],
        start.alias("session_start"),
        F.col("session_end"),
        F.to_date(start).alias("session_date"),
        F.date_format(start, "EEEE").alias("day_of_week"),
        seconds_to_minutes(_elapsed_seconds(start, F.col("session_end")), 2)
        .cast("decimal(12,2)")
        .alias("session_duration_mins"),
        *[F.col(f"reached_{s.key}") for s in spec.stages],
        label.alias("furthest_stage"),
        F.col("furthest_stage_num"),
        F.col("session_revenue").alias("revenue"),
        F.when(F.col(f"reached_{spec.last.key}") == 1, F.lit("Converted"))
        .otherwise(F.lit("Not Converted"))
        .alias("converted"),
    )


def session_table(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, furthest: str = "alphabetical") -> DataFrame:
    """The flat one-row-per-session table behind the dashboard.

    First touch and the rollup come from one aggregate over the session key (no self
    join). ``furthest='ordinal'`` labels the furthest stage by its number instead of the
    alphabetical maximum.
    """
    agg = (
        ev.filter(F.col(spec.session).isNotNull())
        .groupBy(spec.session)
        .agg(*session_table_aggregates(spec))
    )
    return finish_session_table(agg, spec, furthest)


def session_count(st: DataFrame) -> DataFrame:
    """Number of rows of the session table."""
    return st.agg(F.count(F.lit(1)).alias("total_sessions"))


def outcome_summary(st: DataFrame) -> DataFrame:
    """Sessions, total and mean revenue per outcome label of the session table."""
    agg = st.groupBy("converted").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("revenue").alias("_total"),
        F.count("revenue").alias("_n"),
    )
    return agg.select(
        "converted",
        "sessions",
        F.col("_total").cast("decimal(20,2)").alias("total_revenue"),
        money_mean(F.col("_total"), F.col("_n")).alias("avg_revenue"),
    )
