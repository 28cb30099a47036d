"""Running totals over long timelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(rows: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``rows`` with each column of ``values`` replaced by its sum over this row and all
    earlier ones of the same ``keys``.

    ``bucket`` cuts each timeline into ranges: it must never fall along ``order``. Totals run
    inside a range first and then over the sums of whole ranges, so a key with very many rows
    is never sorted in one task. Keys and buckets must not be NULL."""
    rows = rows.withColumn("_bucket", bucket)
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys, "_bucket").agg(*[F.sum(v).alias(v) for v in values])
    before = sums.select(*keys, "_bucket", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_before_{v}") for v in values])
    running = rows.select(*[c for c in rows.columns if c not in values], *[F.sum(v).over(inside).alias(v) for v in values])
    totals = [(F.col(v) + F.col(f"_before_{v}")).alias(v) if v in values else F.col(v) for v in rows.columns if v not in (*keys, "_bucket")]
    return running.join(before, [*keys, "_bucket"]).select(*keys, *totals)
