"""Approximate reports: HyperLogLog++ distinct counts and Greenwald-Khanna quantiles.

Both sketches are built by Spark's own aggregate functions, merge across partitions and
keep fixed-size state, so their cost does not grow with group size or skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.operators.sessions import session_durations
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

# Relative standard deviation of the distinct-count sketches: about 1%.
DISTINCT_RSD = 0.01
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)
# Relative rank error 1/accuracy of the quantile sketch.
QUANTILE_ACCURACY = 10000


def approx_funnel_by_segment(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct sessions per (segment column, value, stage name) for every
    segment column at once, from one scan of the stage events."""
    names = [s.event for s in spec.stages]
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("segment")) for c in spec.segments])
    long = ev.filter(F.col(spec.event).isin(names)).select(
        F.inline(pairs), F.col(spec.event).alias("funnel_stage"), F.col(spec.session)
    )
    return long.groupBy("dimension", "segment", "funnel_stage").agg(
        F.approx_count_distinct(spec.session, rsd).alias("sessions_estimate")
    )


def approx_duration_quantiles(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC,
                              quantiles: tuple[float, ...] = QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate session-duration quantiles per outcome; each value is an observed
    duration whose rank is within ``1/accuracy`` of the requested one."""
    d = session_durations(ev, spec).filter(F.col("session_duration_mins").isNotNull())
    outcome = F.when(F.col("converted") == 1, F.lit("Converted")).otherwise(F.lit("Not Converted"))
    agg = d.groupBy(outcome.alias("outcome")).agg(
        F.percentile_approx(F.col("session_duration_mins").cast("double"), list(quantiles), accuracy).alias("_v")
    )
    qs = F.array(*[F.lit(q) for q in quantiles])
    return agg.select("outcome", F.inline(F.arrays_zip(qs.alias("quantile"), F.col("_v").alias("duration_mins"))))


def approx_daily_active_users(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct visitors and sessions per event day (NULL times form one day)."""
    return ev.groupBy(F.to_date(F.col(spec.time)).alias("event_date")).agg(
        F.approx_count_distinct(spec.user, rsd).alias("users_estimate"),
        F.approx_count_distinct(spec.session, rsd).alias("sessions_estimate"),
    )
