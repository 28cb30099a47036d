"""Funnel conversion reports over typed events.

Distinct-session counts are computed in two levels: first a presence flag per
(group, session), then counts per group. That is two shuffles, both with map-side partial
aggregation, instead of the Expand that several ``count_distinct`` calls would plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.rounding import pct, round_ratio, seconds_to_minutes
from stageflow.functions.stages import is_stage, presence_flag
from stageflow.functions.text import spelling_key
from stageflow.operators.sessions import session_durations, session_stage_flags
from stageflow.spec import DEFAULT_SPEC, FunnelSpec


def _ordered_funnel_rows(counts: DataFrame) -> DataFrame:
    """Add share of the top row, the previous row's count and drop-off to
    (stage_order, funnel_stage, users_at_stage) rows, returned in funnel order.

    The windows run over one row per event name, i.e. already aggregated data.
    """
    everything = Window.partitionBy()
    order = Window.orderBy(F.col("stage_order").asc_nulls_first(), F.col("funnel_stage").asc_nulls_first())
    users = F.col("users_at_stage")
    prev = F.lag(users).over(order)
    return (
        counts.select(
            "stage_order",
            "funnel_stage",
            users,
            pct(users, F.max(users).over(everything)).alias("pct_of_top_funnel"),
            prev.alias("prev_stage_users"),
        )
        .withColumn("drop_off_pct", pct(F.col("prev_stage_users") - users, F.col("prev_stage_users")))
        .orderBy(F.col("stage_order").asc_nulls_first(), F.col("funnel_stage").asc_nulls_first())
    )


def _sessions_per_name(ev: DataFrame, name: Column, spec: FunnelSpec) -> DataFrame:
    pairs = ev.select(name.alias("funnel_stage"), F.col(spec.session)).distinct()
    return pairs.groupBy("funnel_stage").agg(F.count(spec.session).alias("users_at_stage"))


def _stage_order_of(name: Column, spec: FunnelSpec) -> Column:
    expr = None
    for s in spec.stages:
        expr = (F.when if expr is None else expr.when)(name == F.lit(s.event), F.lit(s.num))
    return expr.cast("int")


def funnel_overall(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct non-NULL sessions per observed event name, in funnel order.

    Names that are not stages have a NULL stage order and sort first, so the first stage
    may show a drop-off relative to them; the drop-off can be negative.
    """
    counts = _sessions_per_name(ev, F.col(spec.event), spec)
    counts = counts.select(_stage_order_of(F.col("funnel_stage"), spec).alias("stage_order"), "*")
    return _ordered_funnel_rows(counts)


def funnel_overall_case_blind(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """As :func:`funnel_overall`, grouping names by their case-blind key; keys equal to a
    stage name's key report under the stage name."""
    key = spelling_key(F.col(spec.event))
    canon = None
    for s in spec.stages:
        canon = (F.when if canon is None else canon.when)(key == F.lit(s.event.lower()), F.lit(s.event))
    canon = canon.otherwise(key)
    counts = _sessions_per_name(ev, canon, spec)
    counts = counts.select(_stage_order_of(F.col("funnel_stage"), spec).alias("stage_order"), "*")
    return _ordered_funnel_rows(counts)


def stage_transitions(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Conversion between consecutive stages and over the whole funnel from per-session
    stage flags. The counts are independent, so a rate can exceed 100."""
    flags = session_stage_flags(ev, spec)
    sums = flags.agg(*[F.sum(f"reached_{s.key}").alias(s.key) for s in spec.stages])
    pairs = [(a, b, f"{a.event} to {b.event}") for a, b in zip(spec.stages, spec.stages[1:])]
    pairs.append((spec.first, spec.last, f"{spec.first.event} to {spec.last.event} (Overall)"))
    rows = F.array(
        *[
            F.struct(
                F.lit(label).alias("transition"),
                F.col(a.key).alias("from_stage"),
                F.col(b.key).alias("to_stage"),
            )
            for a, b, label in pairs
        ]
    )
    out = sums.select(F.inline(rows))
    return out.select(
        "transition",
        F.col("from_stage").cast("bigint"),
        F.col("to_stage").cast("bigint"),
        pct(F.col("to_stage"), F.col("from_stage")).alias("conversion_rate_pct"),
    )


def funnel_by(ev: DataFrame, segment: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Stage counts as columns plus step and overall rates for each value of a segment.

    A stage count is NULL when the segment value has no event of that stage and 0 when
    those events all lack a session. A session whose segment changes counts under each
    value. Sorted by the overall rate, highest first.
    """
    has_id = F.col(spec.session).isNotNull().cast("int")
    per_session = ev.groupBy(segment, spec.session).agg(
        *[F.max(F.when(is_stage(spec, s), has_id)).alias(f"_f{s.num}") for s in spec.stages]
    )
    counts = per_session.groupBy(segment).agg(
        *[F.sum(f"_f{s.num}").cast("bigint").alias(s.label) for s in spec.stages]
    )
    steps = [
        pct(F.col(b.label), F.col(a.label)).alias(f"{a.key}_to_{b.key}_pct")
        for a, b in zip(spec.stages, spec.stages[1:])
    ]
    overall = pct(F.col(spec.last.label), F.col(spec.first.label)).alias("overall_conversion_pct")
    return counts.select(segment, *[s.label for s in spec.stages], *steps, overall).orderBy(
        F.col("overall_conversion_pct").desc_nulls_last()
    )


def _outcome(converted: Column) -> Column:
    return F.when(converted == 1, F.lit("Converted")).otherwise(F.lit("Not Converted"))


def middle_values(hist: DataFrame, key: str | list[str], value: str, weight: str) -> DataFrame:
    """The values at the two middle ranks per ``key`` (one column or a list) from
    (key..., value, weight) histogram rows, as columns ``lower_middle`` and
    ``upper_middle``; equal when the weights add up to an odd count.

    The window runs over histogram rows (distinct values), not over input rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = Window.partitionBy(*keys)
    ranked = hist.select(
        *keys,
        value,
        F.sum(weight).over(w).alias("_cum"),
        (F.sum(weight).over(w) - F.col(weight)).alias("_before"),
        F.sum(weight).over(total).alias("_n"),
    )
    lo = F.call_function("div", F.col("_n") + 1, F.lit(2))
    hi = F.call_function("div", F.col("_n"), F.lit(2)) + 1

    def at(rank: Column) -> Column:
        return F.min(F.when((F.col("_before") < rank) & (rank <= F.col("_cum")), F.col(value)))

    return ranked.groupBy(*keys).agg(at(lo).alias("lower_middle"), at(hi).alias("upper_middle"))


def _exact_median(hist: DataFrame, key: str, value: str, weight: str) -> DataFrame:
    """Linearly interpolated median per ``key`` from (key, value, weight) histogram rows,
    computed exactly in decimals: the mean of the values at the two middle ranks."""
    mids = middle_values(hist, key, value, weight)
    return mids.select(key, ((F.col("lower_middle") + F.col("upper_middle")) / 2).alias("median"))


def time_to_convert(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions per outcome and distinct duration, with the outcome's median over its
    distinct durations (each counted once), as the original report groups them.

    Average, least and greatest equal the row's duration because each row is one
    duration; :func:`time_to_convert_summary` gives one row per outcome.
    """
    d = session_durations(ev, spec).select(
        _outcome(F.col("converted")).alias("outcome"), F.col("session_duration_mins").alias("dur")
    )
    groups = d.groupBy("outcome", "dur").agg(F.count(F.lit(1)).alias("session_count"))
    medians = _exact_median(
        groups.filter(F.col("dur").isNotNull()).select("outcome", "dur", F.lit(1).alias("_w")),
        "outcome", "dur", "_w",
    )
    rounded = F.round(F.col("dur"), 2).cast("double")
    return (
        groups.join(medians, "outcome", "left")
        .select(
            "outcome",
            "session_count",
            rounded.alias("avg_duration_mins"),
            rounded.alias("min_duration_mins"),
            rounded.alias("max_duration_mins"),
            F.round(F.col("median"), 2).cast("double").alias("median_duration_mins"),
        )
        .orderBy(F.col("outcome").asc(), F.col("avg_duration_mins").asc_nulls_first())
    )


def time_to_convert_summary(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per outcome: sessions and the mean, least, greatest and true median
    duration over sessions, each session counted once."""
    d = session_durations(ev, spec).select(
        _outcome(F.col("converted")).alias("outcome"), F.col("session_duration_mins").alias("dur")
    )
    hist = d.groupBy("outcome", "dur").agg(F.count(F.lit(1)).alias("_w"))
    stats = hist.groupBy("outcome").agg(
        F.sum("_w").alias("session_count"),
        F.sum(F.round(F.col("dur") * 60).cast("bigint") * F.col("_w")).alias("_seconds"),
        F.sum(F.when(F.col("dur").isNotNull(), F.col("_w"))).alias("_n"),
        F.min("dur").alias("_min"),
        F.max("dur").alias("_max"),
    )
    medians = _exact_median(hist.filter(F.col("dur").isNotNull()), "outcome", "dur", "_w")
    mean = round_ratio(F.col("_seconds"), F.col("_n") * 60, 2)
    return stats.join(medians, "outcome", "left").select(
        "outcome",
        F.col("session_count").cast("bigint"),
        mean.cast("double").alias("avg_duration_mins"),
        F.round("_min", 2).cast("double").alias("min_duration_mins"),
        F.round("_max", 2).cast("double").alias("max_duration_mins"),
        F.round("median", 2).cast("double").alias("median_duration_mins"),
    )


def _calendar_funnel(ev: DataFrame, keys: list[Column], names: list[str], stages, spec: FunnelSpec) -> DataFrame:
    per_session = ev.groupBy(*keys, F.col(spec.session)).agg(
        *[presence_flag(is_stage(spec, s)).alias(f"_f{s.num}") for s in stages]
    )
    has_id = F.col(spec.session).isNotNull()
    return per_session.groupBy(*names).agg(
        *[F.count_if((F.col(f"_f{s.num}") == 1) & has_id).alias(f"_n{s.num}") for s in stages]
    )


def daily_funnel(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct sessions per stage per calendar day of the event, with the day's
    conversion; a session crossing midnight counts on both days."""
    return daily_funnel_from(ev, F.to_date(F.col(spec.time)), spec)


def daily_funnel_from(ev: DataFrame, day: Column, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """:func:`daily_funnel` over rows that carry their day in the ``day`` expression."""
    out = _calendar_funnel(ev, [day.alias("event_date")], ["event_date"], spec.stages, spec)
    return out.select(
        "event_date",
        *[F.col(f"_n{s.num}").alias(f"{s.key}_sessions") for s in spec.stages],
        pct(F.col(f"_n{spec.last.num}"), F.col(f"_n{spec.first.num}")).alias("daily_conversion_pct"),
    ).orderBy(F.col("event_date").asc_nulls_first())


def weekday_funnel(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """First- and last-stage sessions per weekday of the event (Sunday = 1)."""
    t = F.col(spec.time)
    keys = [F.date_format(t, "EEEE").alias("day_of_week"), F.dayofweek(t).alias("dow_number")]
    stages = [spec.first, spec.last]
    out = _calendar_funnel(ev, keys, ["day_of_week", "dow_number"], stages, spec)
    return out.select(
        "day_of_week",
        F.col("dow_number").cast("int"),
        *[F.col(f"_n{s.num}").alias(f"{s.key}_sessions") for s in stages],
        pct(F.col(f"_n{spec.last.num}"), F.col(f"_n{spec.first.num}")).alias("conversion_pct"),
    ).orderBy(F.col("dow_number").asc_nulls_first())


def ordered_funnel(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions that reach each stage in time order: each stage's earliest time not
    before the previous stage's time (equal times are in order).

    Each step aggregates the next stage's events against the previous step's per-session
    time with an equi-join on the session key; adaptive execution splits a skewed
    session's partition on the event side.
    """
    base = ev.filter(F.col(spec.session).isNotNull() & F.col(spec.time).isNotNull()).select(
        spec.session, spec.event, spec.time
    )
    reached = (
        base.filter(is_stage(spec, spec.first))
        .groupBy(spec.session)
        .agg(F.min(spec.time).alias("t"))
        .select(spec.session, "t", F.lit(spec.first.num).alias("stage_order"))
    )
    levels = [reached]
    prev = reached
    for s in spec.stages[1:]:
        nxt = (
            base.filter(is_stage(spec, s))
            .join(prev.select(spec.session, F.col("t").alias("_prev")), spec.session)
            .filter(F.col(spec.time) >= F.col("_prev"))
            .groupBy(spec.session)
            .agg(F.min(spec.time).alias("t"))
            .select(spec.session, "t", F.lit(s.num).alias("stage_order"))
        )
        levels.append(nxt)
        prev = nxt
    counts = None
    for lvl in levels:
        c = lvl.groupBy("stage_order").agg(F.count(F.lit(1)).alias("sessions"))
        counts = c if counts is None else counts.unionByName(c)
    grid = ev.sparkSession.createDataFrame([(s.num, s.event) for s in spec.stages], "stage_order int, funnel_stage string")
    out = grid.join(counts, "stage_order", "left").select(
        F.col("stage_order").cast("int"),
        "funnel_stage",
        F.coalesce(F.col("sessions"), F.lit(0)).cast("bigint").alias("sessions"),
    )
    first = F.max(F.when(F.col("stage_order") == spec.first.num, F.col("sessions"))).over(Window.partitionBy())
    return out.select("*", pct(F.col("sessions"), first).alias("pct_of_first")).orderBy("stage_order")


def time_to_first_purchase(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Minutes from session start to the first purchase for each converting session."""
    t = F.col(spec.time)
    agg = ev.filter(F.col(spec.session).isNotNull()).groupBy(spec.session).agg(
        F.min(t).alias("session_start"),
        F.min(F.when(is_stage(spec, spec.last), t)).alias("first_purchase_time"),
    )
    secs = F.unix_timestamp("first_purchase_time") - F.unix_timestamp("session_start")
    return agg.filter(F.col("first_purchase_time").isNotNull()).select(
        spec.session,
        "session_start",
        "first_purchase_time",
        seconds_to_minutes(secs, 2).cast("decimal(12,2)").alias("minutes_to_purchase"),
    )
