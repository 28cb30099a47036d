"""Journey reports: time between stages, weekly visitor cohorts and the conversion lift of
(channel, device) pairs.

Each report starts from one aggregate over the session key (or from the session table,
which is that aggregate), so a very large session or visitor is collapsed by map-side
partial aggregation before any shuffle; every later step runs over per-session, per-week
or per-pair rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.rounding import pct, round_ratio
from stageflow.functions.stages import is_stage
from stageflow.operators.funnel import middle_values
from stageflow.operators.sessions import _first_touch_struct
from stageflow.operators.stats import normal_two_sided_p
from stageflow.spec import DEFAULT_SPEC, FunnelSpec


def first_stage_times(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per non-NULL session: its first-touch device and the earliest time of each
    stage (``t_<key>``, NULL when the stage has no timed event)."""
    t = F.col(spec.time)
    agg = (
        ev.filter(F.col(spec.session).isNotNull())
        .groupBy(spec.session)
        .agg(
            _first_touch_struct(spec),
            *[F.min(F.when(is_stage(spec, s), t)).alias(f"t_{s.key}") for s in spec.stages],
        )
    )
    return agg.select(
        spec.session,
        F.col("first_touch.device").alias("device"),
        *[f"t_{s.key}" for s in spec.stages],
    )


def stage_dwell_times(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Minutes between the first events of consecutive stages, per step and device.

    For each session (device from its first touch) and each step from one stage to the
    next, the dwell is the whole-second difference between the earliest event of the later
    stage and the earliest event of the earlier one. ``sessions`` counts sessions with
    both times; ``in_order_sessions`` those whose later stage does not come first. Mean
    and interpolated median run over in-order sessions and are NULL without any.
    """
    times = first_stage_times(ev, spec)
    steps = F.array(
        *[
            F.struct(
                F.lit(a.num).alias("step_order"),
                F.lit(f"{a.event} to {b.event}").alias("step"),
                (F.unix_timestamp(F.col(f"t_{b.key}")) - F.unix_timestamp(F.col(f"t_{a.key}"))).alias("secs"),
            )
            for a, b in zip(spec.stages, spec.stages[1:])
        ]
    )
    dwell = times.select("device", F.inline(steps)).filter(F.col("secs").isNotNull())
    keys = ["step_order", "step", "device"]
    hist = dwell.groupBy(*keys, "secs").agg(F.count(F.lit(1)).alias("_w"))
    in_order = F.col("secs") >= 0
    counts = hist.groupBy(*keys).agg(
        F.sum("_w").alias("sessions"),
        F.sum(F.when(in_order, F.col("_w")).otherwise(0)).alias("in_order_sessions"),
        F.sum(F.when(in_order, F.col("secs") * F.col("_w"))).alias("_total_secs"),
    )
    mids = middle_values(hist.filter(in_order), keys, "secs", "_w")
    joined = counts.join(mids, [counts[k].eqNullSafe(mids[k]) for k in keys], "left")
    n = F.col("in_order_sessions")
    return joined.select(
        counts["step_order"].cast("int").alias("step_order"),
        counts["step"],
        counts["device"],
        F.col("sessions").cast("bigint"),
        n.cast("bigint").alias("in_order_sessions"),
        round_ratio(F.col("_total_secs"), n * 60, 2).cast("double").alias("avg_dwell_mins"),
        round_ratio(F.col("lower_middle") + F.col("upper_middle"), F.lit(120), 2).cast("double").alias("median_dwell_mins"),
    ).orderBy("step_order", F.col("device").asc_nulls_first())


def weekly_visitor_cohorts(st: DataFrame) -> DataFrame:
    """Visitors grouped by the week (Monday start) of their first session, with the number
    and share active and converting in each later week.

    Reads the session table; sessions without a user or a start time are left out.
    ``week_offset`` 0 is the cohort week itself, so its active share is 100. A visitor is
    converting in a week when one of their sessions starting that week reached the last
    stage.
    """
    week = F.to_date(F.date_trunc("week", F.col("session_start")))
    visitor_weeks = (
        st.filter(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
        .groupBy("user_id", week.alias("week"))
        .agg(F.max("reached_purchase").alias("_buy"))
    )
    first = F.min("week").over(Window.partitionBy("user_id"))
    placed = visitor_weeks.select("week", "_buy", first.alias("cohort_week"))
    offset = (F.datediff(F.col("week"), F.col("cohort_week")) / 7).cast("int")
    cells = placed.groupBy("cohort_week", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("active_visitors"),
        F.count_if(F.col("_buy") == 1).alias("converting_visitors"),
    )
    # Every cohort has its offset-0 cell, so a window over the (cohort, offset) rows gives
    # the cohort size without joining the cells back to themselves (which would compute
    # the session table twice).
    cohort = Window.partitionBy("cohort_week")
    out = cells.select(
        "*", F.max(F.when(F.col("week_offset") == 0, F.col("active_visitors"))).over(cohort).alias("cohort_visitors")
    )
    size = F.col("cohort_visitors")
    return out.select(
        "cohort_week",
        "week_offset",
        size.cast("bigint").alias("cohort_visitors"),
        F.col("active_visitors").cast("bigint"),
        F.col("converting_visitors").cast("bigint"),
        pct(F.col("active_visitors"), size).alias("active_pct"),
        pct(F.col("converting_visitors"), size).alias("converting_pct"),
    ).orderBy("cohort_week", "week_offset")


def _rate_ratio(x1: Column, n1: Column, x2: Column, n2: Column) -> Column:
    """(x1/n1) / (x2/n2) as a double; NULL when either rate is undefined or the second is 0."""
    num = x1.cast("double") * n2.cast("double")
    den = n1.cast("double") * x2.cast("double")
    return F.when(den != 0, num / den)


def segment_pair_lift(st: DataFrame, first: str = "channel", second: str = "device",
                      spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Conversion of every (first, second) segment pair against its two marginals, with a
    two-proportion z-test of the pair against all other sessions.

    NULL is a value of its own in either column. The lifts are the pair's rate divided by
    the rate of its ``first`` value and of its ``second`` value over all sessions. The
    z-test and its two-sided p-value are NULL when no other session exists or the pooled
    rate is 0 or 1.
    """
    buy = F.col(f"reached_{spec.last.key}") == 1
    pairs = st.groupBy(first, second).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(buy).alias("purchases")
    )
    by_first, by_second, everything = Window.partitionBy(first), Window.partitionBy(second), Window.partitionBy()
    n, x = F.col("sessions"), F.col("purchases")
    marg = pairs.select(
        "*",
        F.sum(n).over(by_first).alias("_n1"), F.sum(x).over(by_first).alias("_x1"),
        F.sum(n).over(by_second).alias("_n2"), F.sum(x).over(by_second).alias("_x2"),
        F.sum(n).over(everything).alias("_n"), F.sum(x).over(everything).alias("_x"),
    )
    n1, x1 = n.cast("double"), x.cast("double")
    n2 = (F.col("_n") - n).cast("double")
    x2 = (F.col("_x") - x).cast("double")
    p = (x1 + x2) / (n1 + n2)
    z = F.when((n2 > 0) & (p > 0) & (p < 1), (x1 / n1 - x2 / n2) / F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)))
    out = marg.select(
        first,
        second,
        n.cast("bigint").alias("sessions"),
        x.cast("bigint").alias("purchases"),
        pct(x, n).alias("conversion_pct"),
        pct(F.col("_x1"), F.col("_n1")).alias(f"{first}_conversion_pct"),
        pct(F.col("_x2"), F.col("_n2")).alias(f"{second}_conversion_pct"),
        _rate_ratio(x, n, F.col("_x1"), F.col("_n1")).alias(f"lift_vs_{first}"),
        _rate_ratio(x, n, F.col("_x2"), F.col("_n2")).alias(f"lift_vs_{second}"),
        z.alias("z_score"),
    )
    return out.withColumn("p_value", F.when(F.col("z_score").isNotNull(), normal_two_sided_p(F.col("z_score"))))
