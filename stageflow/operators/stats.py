"""Statistics over the session table: two-proportion z-tests, Wilson intervals and a
Poisson bootstrap of the best-to-worst device gap.

All counting happens in Spark aggregates; only per-segment summary rows (a handful per
dimension) reach the small numeric helpers.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from stageflow.functions.rounding import pct
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

WILSON_Z = 1.959964


def segment_counts(st: DataFrame, segments: tuple[str, ...], spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Sessions and converted sessions per (dimension, segment), NULL segments included;
    one aggregate over the session table unpivoted by dimension."""
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("segment")) for c in segments])
    long = st.select(F.inline(pairs), F.col(f"reached_{spec.last.key}").alias("_buy"))
    return long.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("_buy") == 1).alias("purchases")
    )


@pandas_udf(DoubleType())
def normal_two_sided_p(z: pd.Series) -> pd.Series:
    """Two-sided tail probability of the standard normal at |z|."""
    return z.map(lambda v: math.erfc(abs(v) / math.sqrt(2.0)) if v is not None and not pd.isna(v) else None).astype("float64")


def segment_significance(st: DataFrame, segments: tuple[str, ...] | None = None, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Two-proportion z-test of each non-NULL segment value against all other sessions of
    the same dimension (NULL-valued ones included)."""
    segments = segments or spec.segments
    counts = segment_counts(st, segments, spec)
    dim = Window.partitionBy("dimension")
    with_totals = counts.select("*", F.sum("sessions").over(dim).alias("_n"), F.sum("purchases").over(dim).alias("_x"))
    n1, x1 = F.col("sessions").cast("double"), F.col("purchases").cast("double")
    n2, x2 = (F.col("_n") - F.col("sessions")).cast("double"), (F.col("_x") - F.col("purchases")).cast("double")
    p1, p2, p = x1 / n1, x2 / n2, (x1 + x2) / (n1 + n2)
    z = F.when((n2 > 0) & (p > 0) & (p < 1), (p1 - p2) / F.sqrt(p * (1 - p) * (1 / n1 + 1 / n2)))
    out = with_totals.filter(F.col("segment").isNotNull()).select(
        "dimension", "segment", "sessions", "purchases",
        pct(F.col("purchases"), F.col("sessions")).alias("conversion_pct"),
        z.alias("z_score"),
    )
    return out.withColumn("p_value", F.when(F.col("z_score").isNotNull(), normal_two_sided_p(F.col("z_score"))))


def wilson_bounds(sessions: Column, purchases: Column, z: float = WILSON_Z) -> tuple[Column, Column]:
    """Lower and upper bound of a conversion rate (0 to 1) by the Wilson score interval."""
    n = sessions.cast("double")
    p = purchases.cast("double") / n
    zz = F.lit(z * z)
    denom = 1 + zz / n
    centre = (p + zz / (2 * n)) / denom
    half = F.lit(z) * F.sqrt(p * (1 - p) / n + zz / (4 * n * n)) / denom
    return centre - half, centre + half


def conversion_rate_intervals(st: DataFrame, segments: tuple[str, ...] | None = None,
                              spec: FunnelSpec = DEFAULT_SPEC, z: float = WILSON_Z) -> DataFrame:
    """95% Wilson score interval of the conversion rate of every segment value."""
    segments = segments or spec.segments
    counts = segment_counts(st, segments, spec)
    low, high = wilson_bounds(F.col("sessions"), F.col("purchases"), z)
    return counts.select(
        "dimension", "segment", "sessions", "purchases",
        (F.col("purchases").cast("double") / F.col("sessions").cast("double") * 100).alias("conversion_pct"),
        (low * 100).alias("ci_low_pct"),
        (high * 100).alias("ci_high_pct"),
    )


REPLICATE_GROUPS = 64


def _replicate_gaps(pdf: pd.DataFrame, seed: int) -> pd.DataFrame:
    """All replicates of one group of replicate ids."""
    return pd.concat([_replicate_gap(part, seed) for _, part in pdf.groupby("replicate", sort=True)], ignore_index=True)


def _replicate_gap(pdf: pd.DataFrame, seed: int) -> pd.DataFrame:
    """One replicate of the gap between the best and worst conversion rate.

    Replicate -1 uses the observed counts. Otherwise every session gets a Poisson(1)
    weight, so a group of m sessions carries a Poisson(m) total; draws are seeded by the
    replicate id, so results do not depend on partitioning.
    """
    pdf = pdf.sort_values("segment", kind="mergesort")
    b = int(pdf["replicate"].iloc[0])
    sessions = pdf["sessions"].to_numpy()
    purchases = pdf["purchases"].to_numpy()
    if b < 0:
        won, n = purchases, sessions
    else:
        rng = np.random.default_rng([seed, b])
        won = rng.poisson(purchases)
        n = rng.poisson(sessions - purchases) + won
    keep = n > 0
    if not keep.any():
        return pd.DataFrame({"replicate": [b], "gap": [np.nan], "best": [None], "worst": [None]})
    rates = np.where(keep, 100.0 * won / np.maximum(n, 1), np.nan)
    names = pdf["segment"].to_numpy()
    best, worst = int(np.nanargmax(rates)), int(np.nanargmin(rates))
    return pd.DataFrame(
        {"replicate": [b], "gap": [float(rates[best] - rates[worst])], "best": [names[best]], "worst": [names[worst]]}
    )


def bootstrap_gap_interval(st: DataFrame, segment: str = "device", replicates: int = 1000, level: float = 0.95,
                           seed: int = 7, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Bootstrap confidence interval of the gap, in points, between the best and worst
    converting value of ``segment`` (NULL values left out; ties go to the first name).
    Every value competes, however few sessions it has; the interval shows how little a gap
    between small ones tells.

    Sessions are resampled with Poisson(1) weights (the Poisson bootstrap). The weights
    only enter through per-segment totals, so a replicate needs the segment counts, not
    the sessions: Spark aggregates the session table once, each replicate draws one total
    per segment value, and replicates run as parallel groups.
    """
    counts = (
        segment_counts(st, (segment,), spec)
        .filter(F.col("segment").isNotNull())
        .select("segment", "sessions", "purchases")
    )
    grid = counts.select("*", F.explode(F.sequence(F.lit(-1), F.lit(replicates - 1))).alias("replicate"))
    gaps = grid.groupBy(F.pmod(F.col("replicate"), F.lit(REPLICATE_GROUPS))).applyInPandas(
        lambda pdf: _replicate_gaps(pdf, seed), "replicate int, gap double, best string, worst string"
    )
    resampled = F.when(F.col("replicate") >= 0, F.col("gap"))
    observed = F.col("replicate") < 0
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    return gaps.agg(
        F.max(F.when(observed, F.col("best"))).alias("best_segment"),
        F.max(F.when(observed, F.col("worst"))).alias("worst_segment"),
        F.max(F.when(observed, F.col("gap"))).alias("gap_points"),
        F.count(resampled).alias("replicates"),
        F.percentile(resampled, lo).alias("ci_low_points"),
        F.percentile(resampled, hi).alias("ci_high_points"),
    ).select(F.lit(segment).alias("dimension"), "*")
