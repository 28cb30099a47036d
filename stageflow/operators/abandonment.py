"""Drop-off and abandonment reports.

Event-level reports count session slices (a session per distinct segment combination),
as the original load reports do; :func:`abandonment_by_cut` counts whole sessions of the
session table instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.rounding import pct
from stageflow.operators.sessions import session_max_stage, session_slice_flags
from stageflow.spec import DEFAULT_SPEC, FunnelSpec, Stage

# Abandonment bucket labels, in stage order.
BUCKET_LABELS = (
    "Browsed only, left before cart",
    "Added to cart, left before checkout",
    "Reached checkout, left before purchase",
    "Completed purchase",
)


def dropoff_by(ev: DataFrame, segments: list[str], spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Cumulative reach per segment combination, counting slices by their highest stage.

    The overall rate divides by all slices, not only those with a first-stage event.
    """
    ms = session_max_stage(ev, spec)
    before, last = spec.stages[-2], spec.last
    agg = ms.groupBy(*segments).agg(
        F.count(F.lit(1)).alias("total_sessions"),
        *[F.count_if(F.col("max_stage_reached") >= s.num).alias(f"reached_{s.key}") for s in spec.stages],
    )
    reached = F.col(f"reached_{last.key}")
    return agg.select(
        *segments,
        "total_sessions",
        *[f"reached_{s.key}" for s in spec.stages[1:]],
        pct(reached, F.col("total_sessions")).alias("overall_conversion_pct"),
        pct(reached, F.col(f"reached_{before.key}")).alias(f"{before.key}_to_{last.key}_pct"),
    ).orderBy(F.col("overall_conversion_pct").desc_nulls_last())


def _bucket_conditions(prefix: str, spec: FunnelSpec) -> list[Column]:
    keys = [s.key for s in spec.stages]
    conds = [
        (F.col(f"{prefix}{a}") == 1) & (F.col(f"{prefix}{b}") == 0) for a, b in zip(keys, keys[1:])
    ]
    conds.append(F.col(f"{prefix}{keys[-1]}") == 1)
    return conds


def _bucket_labels(spec: FunnelSpec) -> tuple[str, ...]:
    if spec.stages == DEFAULT_SPEC.stages:
        return BUCKET_LABELS
    steps = zip(spec.stages, spec.stages[1:])
    return (*(f"Reached {a.event}, left before {b.event}" for a, b in steps), f"Completed {spec.last.event}")


def abandonment_breakdown(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Slices per abandonment bucket and each bucket's share of the bucket total.

    Buckets can overlap (a slice can skip stages) and some slices fall in none, so the
    share is of the sum of all buckets. One aggregate, then an unpivot.
    """
    flags = session_slice_flags(ev, spec)
    conds = _bucket_conditions("did_", spec)
    counts = flags.agg(*[F.count_if(c).alias(f"_b{i}") for i, c in enumerate(conds)])
    rows = F.array(
        *[
            F.struct(F.lit(label).alias("abandonment_type"), F.col(f"_b{i}").alias("sessions"))
            for i, label in enumerate(_bucket_labels(spec))
        ]
    )
    out = counts.select(F.inline(rows))
    total = F.sum("sessions").over(Window.partitionBy())
    return out.select(
        "abandonment_type", "sessions", pct(F.col("sessions"), total).alias("pct_of_all_sessions")
    ).orderBy(F.col("sessions").desc())


def _left_stages(spec: FunnelSpec) -> list[tuple[Stage, Stage]]:
    """Stages whose visitors have shown interest, each with the next one: all but the first
    and last, or the first one of a funnel of two stages."""
    return list(zip(spec.stages, spec.stages[1:]))[min(1, len(spec.stages) - 2):]


def _abandonment_measures(prefix: str, spec: FunnelSpec) -> list[Column]:
    def has(stage: Stage) -> Column:
        return F.col(f"{prefix}{stage.key}") == 1

    return [
        *[F.count_if(has(a) & ~has(b)).alias(f"{a.key}_abandonment") for a, b in _left_stages(spec)],
        F.count_if(has(spec.last)).alias(f"completed_{spec.last.key}"),
        *[F.count_if(has(a)).alias(f"_{a.key}") for a, _ in _left_stages(spec)],
    ]


def _abandonment_rates(df: DataFrame, keys: list[str], spec: FunnelSpec) -> DataFrame:
    left = [a.key for a, _ in _left_stages(spec)]
    rates = [pct(F.col(f"{k}_abandonment"), F.col(f"_{k}")).alias(f"{k}_abandonment_pct") for k in left]
    return df.select(*keys, *[f"{k}_abandonment" for k in left], f"completed_{spec.last.key}", *rates)


def abandonment_by(ev: DataFrame, segment: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Abandonment counts and rates of every stage between the first and the last (cart and
    checkout in the shop funnel) per segment value, counting slices; sorted by the rate of
    the last such stage, highest first."""
    flags = session_slice_flags(ev, spec)
    agg = flags.groupBy(segment).agg(*_abandonment_measures("did_", spec))
    return _abandonment_rates(agg, [segment], spec).orderBy(F.col(f"{spec.stages[-2].key}_abandonment_pct").desc_nulls_last())


def abandonment_cuts(st: DataFrame, cuts: tuple[str, ...], spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Abandonment measures of the session table at several cuts at once.

    Each session row is unpivoted into one (dimension, segment) row per cut and aggregated
    once, so the table is scanned once for all cuts.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("segment")) for c in cuts])
    keys = [f"reached_{s.key}" for s in spec.stages]
    long = st.select(F.inline(pairs), *keys)
    agg = long.groupBy("dimension", "segment").agg(*_abandonment_measures("reached_", spec))
    return _abandonment_rates(agg, ["dimension", "segment"], spec)
