"""Revenue reports over purchase events.

The purchase filter is an equality on a stored column, so it reaches the Parquet scan.
Money statistics are per purchase event while the purchase count is per session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.functions.rounding import money_mean
from stageflow.functions.stages import is_stage
from stageflow.spec import DEFAULT_SPEC, FunnelSpec


def revenue_by(ev: DataFrame, segment: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Purchases (distinct sessions) and order value statistics per segment value,
    largest total first. Segment values without a purchase event are absent."""
    rev = F.col(spec.revenue)
    per_session = (
        ev.filter(is_stage(spec, spec.last))
        .groupBy(segment, spec.session)
        .agg(
            F.sum(rev).alias("_sum"),
            F.count(rev).alias("_n"),
            F.min(rev).alias("_min"),
            F.max(rev).alias("_max"),
        )
    )
    agg = per_session.groupBy(segment).agg(
        F.count(spec.session).alias("purchases"),
        F.sum("_sum").alias("_sum"),
        F.sum("_n").alias("_n"),
        F.min("_min").alias("_min"),
        F.max("_max").alias("_max"),
    )
    return agg.select(
        segment,
        "purchases",
        F.col("_sum").cast("decimal(20,2)").alias("total_revenue"),
        money_mean(F.col("_sum"), F.col("_n")).alias("avg_order_value"),
        F.col("_min").cast("decimal(20,2)").alias("min_order_value"),
        F.col("_max").cast("decimal(20,2)").alias("max_order_value"),
    ).orderBy(F.col("total_revenue").desc_nulls_last())
