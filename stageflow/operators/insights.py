"""Dashboard datasets over the session table: headline figures, segment scorecards,
extremes, leaks, sizing of fixes, trends, heat map and the cross-filter cube.

All KPI columns are computed by :func:`kpi_aggregates` so every dataset agrees with the
headline figures over the same sessions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.rounding import money_mean, pct, round_ratio, scale_fraction
from stageflow.functions.stages import stage_name
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

KPI_COLUMNS = (
    "sessions",
    "browses",
    "carts",
    "checkouts",
    "purchases",
    "conversion_pct",
    "total_revenue",
    "avg_order_value",
)

_VOLUME_NAMES = {"browse": "browses", "cart": "carts", "checkout": "checkouts", "purchase": "purchases"}


def volume_names(spec: FunnelSpec = DEFAULT_SPEC) -> list[str]:
    """The session-count column of each stage; stages outside the shop funnel have
    ``<key>_sessions``."""
    return [_VOLUME_NAMES.get(s.key, f"{s.key}_sessions") for s in spec.stages]


def kpi_aggregates(spec: FunnelSpec = DEFAULT_SPEC) -> list[Column]:
    """Partial aggregates behind the KPI columns; finish them with :func:`kpi_finish`."""
    last = F.col(f"reached_{spec.last.key}") == 1
    return [
        F.count(F.lit(1)).alias("sessions"),
        *[F.sum(f"reached_{s.key}").cast("bigint").alias(n) for s, n in zip(spec.stages, volume_names(spec))],
        F.sum("revenue").alias("_rev"),
        F.sum(F.when(last, F.col("revenue"))).alias("_buy_rev"),
        F.count(F.when(last, F.col("revenue"))).alias("_buy_n"),
    ]


def kpi_finish(spec: FunnelSpec = DEFAULT_SPEC) -> list[Column]:
    """The KPI columns from :func:`kpi_aggregates` output: one count for each stage, and the
    share of sessions that reach the last one."""
    return [
        "sessions",
        *volume_names(spec),
        pct(F.col(volume_names(spec)[-1]), F.col("sessions")).alias("conversion_pct"),
        F.col("_rev").cast("decimal(20,2)").alias("total_revenue"),
        money_mean(F.col("_buy_rev"), F.col("_buy_n")).alias("avg_order_value"),
    ]


def kpis(st: DataFrame, by: list[str] | None = None, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """KPI columns over all sessions, or per value of the ``by`` columns."""
    grouped = st.groupBy(*by) if by else st.groupBy()
    return grouped.agg(*kpi_aggregates(spec)).select(*(by or []), *kpi_finish(spec))


def kpi_summary(st: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Headline figures: one row of KPI columns."""
    return kpis(st, None, spec)


def _unpivot_segments(st: DataFrame, segments: tuple[str, ...], keep: list[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("segment")) for c in segments])
    return st.select(F.inline(pairs), *keep)


def _session_measure_columns(spec: FunnelSpec) -> list[str]:
    return [f"reached_{s.key}" for s in spec.stages] + ["revenue"]


def segment_scorecard(st: DataFrame, segments: tuple[str, ...] | None = None, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """KPI columns for every value of every segment column, one aggregate over the
    session table unpivoted by dimension."""
    segments = segments or spec.segments
    long = _unpivot_segments(st, segments, _session_measure_columns(spec))
    return kpis(long, ["dimension", "segment"], spec)


def segment_extremes(scorecard: DataFrame, metric: str = "conversion_pct") -> DataFrame:
    """Best and worst segment of each dimension by ``metric`` and the gap; ties go to
    the segment first in binary string order."""
    rows = scorecard.filter(F.col("segment").isNotNull() & F.col(metric).isNotNull())
    best = Window.partitionBy("dimension").orderBy(F.col(metric).desc(), F.col("segment").asc())
    worst = Window.partitionBy("dimension").orderBy(F.col(metric).asc(), F.col("segment").asc())
    ranked = rows.select(
        "dimension", "segment", metric,
        F.row_number().over(best).alias("_b"),
        F.row_number().over(worst).alias("_w"),
    )
    agg = ranked.groupBy("dimension").agg(
        F.max(F.when(F.col("_b") == 1, F.col("segment"))).alias("best_segment"),
        F.max(F.when(F.col("_b") == 1, F.col(metric))).alias("best_value"),
        F.max(F.when(F.col("_w") == 1, F.col("segment"))).alias("worst_segment"),
        F.max(F.when(F.col("_w") == 1, F.col(metric))).alias("worst_value"),
    )
    gap = (F.col("best_value").cast("decimal(20,2)") - F.col("worst_value").cast("decimal(20,2)")).cast("double")
    return agg.select("*", gap.alias("gap"))


def leak_ranking(st: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions entering each step and lost before the next stage, ranked by share and
    by volume (equal values share a rank)."""
    steps = list(zip(spec.stages, spec.stages[1:]))
    aggs = []
    for i, (a, b) in enumerate(steps):
        fa, fb = F.col(f"reached_{a.key}") == 1, F.col(f"reached_{b.key}") == 0
        aggs += [F.count_if(fa).alias(f"_e{i}"), F.count_if(fa & fb).alias(f"_l{i}")]
    counts = st.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(f"{a.event} to {b.event}").alias("transition"),
                F.col(f"_e{i}").alias("entered"),
                F.col(f"_l{i}").alias("lost"),
            )
            for i, (a, b) in enumerate(steps)
        ]
    )
    out = counts.select(F.inline(rows))
    out = out.select("*", pct(F.col("lost"), F.col("entered")).alias("loss_pct"))
    by_rate = Window.orderBy(F.col("loss_pct").desc_nulls_last())
    by_volume = Window.orderBy(F.col("lost").desc())
    return out.select(
        "transition", "entered", "lost", "loss_pct",
        F.rank().over(by_rate).cast("int").alias("rank_by_rate"),
        F.rank().over(by_volume).cast("int").alias("rank_by_volume"),
    )


def revenue_at_stake(st: DataFrame, lift_points=5, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Extra purchases and revenue if the last step converted ``lift_points`` more
    points, valued at the mean revenue of converting sessions (exact arithmetic)."""
    pre, last = spec.stages[-2], spec.last
    buy = F.col(f"reached_{last.key}") == 1
    agg = st.agg(
        F.count_if(F.col(f"reached_{pre.key}") == 1).alias("checkouts"),
        F.count_if(buy).alias("_buys"),
        F.sum(F.when(buy, F.col("revenue"))).alias("_rev"),
        F.count(F.when(buy, F.col("revenue"))).alias("_n"),
    )
    ln, ld = scale_fraction(lift_points)
    extra_num = F.col("checkouts").cast("decimal(38,0)") * ln
    extra_revenue_cents = round_ratio(
        extra_num * (F.col("_rev") * 100).cast("decimal(38,0)"),
        F.col("_n").cast("decimal(38,0)") * (100 * ld),
        0,
    )
    return agg.select(
        "checkouts",
        pct(F.col("_buys"), F.col("checkouts")).alias("current_pct"),
        (extra_num.cast("double") / (100 * ld)).alias("extra_purchases"),
        (extra_revenue_cents / 100).cast("decimal(20,2)").alias("extra_revenue"),
    )


def segment_gap_sizing(st: DataFrame, segment: str = "device", spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Purchases each segment value would gain converting like the best value.

    Differences of rates are rounded from the exact fractions, never from rounded rates.
    """
    buy = F.col(f"reached_{spec.last.key}") == 1
    agg = st.groupBy(segment).agg(F.count(F.lit(1)).alias("sessions"), F.count_if(buy).alias("_p"))
    best = F.max(F.struct((F.col("_p") / F.col("sessions")).alias("r"), F.col("_p"), F.col("sessions"))).over(
        Window.partitionBy()
    )
    with_best = agg.select("*", best.alias("_best"))
    pb, sb = F.col("_best._p").cast("decimal(38,0)"), F.col("_best.sessions").cast("decimal(38,0)")
    p, s = F.col("_p").cast("decimal(38,0)"), F.col("sessions").cast("decimal(38,0)")
    cross = pb * s - p * sb
    return with_best.select(
        segment,
        "sessions",
        pct(F.col("_p"), F.col("sessions")).alias("conversion_pct"),
        round_ratio(cross * 100, sb * s, 2).cast("double").alias("gap_points"),
        round_ratio(cross, sb, 2).cast("double").alias("extra_purchases"),
    )


def session_daily_trend(st: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """KPI columns per session start date, NULL first; days without sessions absent."""
    return kpis(st, ["session_date"], spec).orderBy(F.col("session_date").asc_nulls_first())


def session_weekday_volume(st: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """KPI columns per weekday name of the session start."""
    return kpis(st, ["day_of_week"], spec)


def stage_heatmap(st: DataFrame, segment: str = "product_category", spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions per segment value and furthest stage number, labelled by the number."""
    agg = st.groupBy(segment, "furthest_stage_num").agg(F.count(F.lit(1)).alias("sessions"))
    return agg.select(segment, "furthest_stage_num", stage_name(spec, F.col("furthest_stage_num")).alias("furthest_stage"), "sessions")


def segment_cube(st: DataFrame, segments: tuple[str, ...] | None = None, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """KPI columns for every combination of segment filters, with ``grouping_id``
    separating rolled-up columns (bit set) from real NULL values."""
    segments = segments or spec.segments
    agg = st.cube(*segments).agg(F.grouping_id().cast("int").alias("grouping_id"), *kpi_aggregates(spec))
    return agg.select(*segments, "grouping_id", *kpi_finish(spec))


def new_vs_returning(st: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """KPI columns for each visitor's first session ('New'), later sessions
    ('Returning') and sessions without a visitor id ('Unknown').

    One aggregate per visitor (NULL visitor included) carries the first session, as a min
    over a struct holding its measures, next to the visitor's totals; the later sessions
    are the totals minus the first. The aggregate keeps fixed-size state and is partially
    aggregated, so a very active visitor costs one row per task, and the session table is
    computed once with no join back to it.
    """
    start = F.col("session_start")
    flags = [f"reached_{s.key}" for s in spec.stages]
    buy_rev = F.when(F.col(f"reached_{spec.last.key}") == 1, F.col("revenue"))
    per_user = st.groupBy("user_id").agg(
        F.min(
            F.struct(
                start.isNotNull().alias("k"), start.alias("t"), F.col("session_id").alias("s"),
                *[F.col(c).alias(c) for c in flags],
                F.col("revenue").alias("rev"), buy_rev.alias("buy_rev"),
            )
        ).alias("_f"),
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in flags],
        F.sum("revenue").alias("rev"), F.count("revenue").alias("rev_n"),
        F.sum(buy_rev).alias("buy_rev"), F.count(buy_rev).alias("buy_n"),
    )

    def part(label: str, n: Column, vals: list[Column], rev: Column, b_rev: Column, b_n: Column) -> Column:
        return F.struct(
            F.lit(label).alias("visitor_type"), n.alias("n"),
            *[v.alias(c) for v, c in zip(vals, flags)],
            rev.alias("rev"), b_rev.alias("buy_rev"), b_n.alias("buy_n"),
        )

    def minus_first(total: Column, count: Column, first: Column) -> Column:
        """Sum over the later sessions: NULL when none of them has a value."""
        later = count - F.when(first.isNotNull(), 1).otherwise(0)
        return F.when(later > 0, total - F.coalesce(first, F.lit(0)))

    def f(c: str) -> Column:
        return F.col(f"_f.{c}")

    first_buy_n = F.when(f("buy_rev").isNotNull(), 1).otherwise(0)
    parts = F.when(
        F.col("user_id").isNull(),
        F.array(part("Unknown", F.col("n"), [F.col(c) for c in flags], F.col("rev"), F.col("buy_rev"), F.col("buy_n"))),
    ).otherwise(
        F.array(
            part("New", F.lit(1).cast("bigint"), [f(c).cast("bigint") for c in flags], f("rev"), f("buy_rev"), first_buy_n.cast("bigint")),
            part(
                "Returning", F.col("n") - 1, [F.col(c) - f(c) for c in flags],
                minus_first(F.col("rev"), F.col("rev_n"), f("rev")),
                minus_first(F.col("buy_rev"), F.col("buy_n"), f("buy_rev")),
                F.col("buy_n") - first_buy_n,
            ),
        )
    )
    long = per_user.select(F.inline(parts)).filter(F.col("n") > 0)
    return long.groupBy("visitor_type").agg(
        F.sum("n").alias("sessions"),
        *[F.sum(c).cast("bigint").alias(name) for c, name in zip(flags, volume_names(spec))],
        F.sum("rev").alias("_rev"),
        F.sum("buy_rev").alias("_buy_rev"),
        F.sum("buy_n").alias("_buy_n"),
    ).select("visitor_type", *kpi_finish(spec))


def user_rollup(st: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per visitor with session, conversion and revenue totals."""
    buy = F.col(f"reached_{spec.last.key}") == 1
    per_day = (
        st.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "session_date")
        .agg(
            F.count(F.lit(1)).alias("_s"),
            F.count_if(buy).alias("_c"),
            F.sum("revenue").alias("_r"),
            F.min("session_start").alias("_first"),
            F.max("session_start").alias("_last"),
        )
    )
    return per_day.groupBy("user_id").agg(
        F.sum("_s").cast("bigint").alias("sessions"),
        F.sum("_c").cast("bigint").alias("converted_sessions"),
        F.sum("_r").cast("decimal(20,2)").alias("revenue"),
        F.min("_first").alias("first_session_start"),
        F.max("_last").alias("last_session_start"),
        F.count("session_date").alias("active_days"),
    )
