"""Why conversion changed, whether a test variant works, and which abandoned sessions come back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.rounding import pct
from stageflow.functions.text import segment_key
from stageflow.sources.sinks import stored
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

BEFORE = (date(2026, 2, 2), date(2026, 2, 15))
AFTER = (date(2026, 2, 16), date(2026, 3, 1))
#: Normal quantile of a two-sided 95% interval.
_Z95 = 1.959964


def conversion_change_breakdown(st: DataFrame, before: tuple[date, date] = BEFORE, after: tuple[date, date] = AFTER,
                                spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """What each segment adds to the change of the conversion rate between two periods, in points.

    ``mix_points`` is due to the segment's share of the sessions, ``rate_points`` to its own
    conversion rate. Within a dimension both columns together add up to the whole change. A
    segment that a period lacks has no share of it and keeps the other period's rate. Spellings
    are merged and blank text is NULL. Both columns are NULL when a period has no sessions."""
    period = F.when(F.col("session_date").between(*before), 1).when(F.col("session_date").between(*after), 2)
    bought = F.col(f"reached_{spec.last.key}") == 1
    combined = st.groupBy(period.alias("period"), *spec.segments).agg(F.count(F.lit(1)).alias("n"), F.count_if(bought).alias("x")).where("period is not null")
    pairs = F.array(*[F.struct(F.lit(c).alias("dimension"), F.col(c).alias("value")) for c in spec.segments])
    counts = combined.select("period", "n", "x", F.inline(pairs)).groupBy("dimension", segment_key(F.col("value")).alias("segment")).agg(
        *[F.coalesce(F.sum(F.when(F.col("period") == k, F.col(c))), F.lit(0)).alias(f"{c}{k}") for c in "nx" for k in (1, 2)])
    whole = Window.partitionBy("dimension")
    total = {c: F.sum(c).over(whole) for c in ("n1", "n2", "x1", "x2")}
    shares = counts.select("*", *[F.try_divide(F.col(f"n{k}"), total[f"n{k}"]).alias(f"w{k}") for k in (1, 2)],
                           *[F.try_divide(total[f"x{k}"], total[f"n{k}"]).alias(f"all{k}") for k in (1, 2)])
    own1, own2 = (F.try_divide(F.col(f"x{k}"), F.col(f"n{k}")) for k in (1, 2))
    rate1, rate2 = F.coalesce(own1, own2), F.coalesce(own2, own1)
    return shares.select(
        "dimension", "segment", F.col("n1").alias("sessions_1"), F.col("n2").alias("sessions_2"),
        (50 * (F.col("w2") - F.col("w1")) * (rate1 + rate2 - F.col("all1") - F.col("all2"))).alias("mix_points"),
        F.when(F.col("all1").isNotNull() & F.col("all2").isNotNull(), 50 * (rate2 - rate1) * (F.col("w1") + F.col("w2"))).alias("rate_points"))


def compare_variants(st: DataFrame, variant: Column, names: tuple[str, str] = ("control", "simplified")) -> DataFrame:
    """Purchases and revenue per checkout session under two variants of the checkout, with the
    95% confidence interval of their difference.

    ``variant`` gives the variant of a ``user_id``. Visitors were assigned and not sessions, so
    the interval comes from how visitors differ: each one's total is compared with what the
    variant's mean gives for as many sessions. Sessions without a visitor or a checkout don't
    count. An interval needs two visitors in each variant. Always returns one row per metric."""
    bought = F.col("reached_purchase") == 1
    visitors = stored(st.where("reached_checkout = 1 and user_id is not null").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("x"), F.count_if(bought).cast("decimal(20,2)").alias("purchases"),
        F.coalesce(F.sum(F.when(bought, F.col("revenue"))), F.lit(0)).cast("decimal(20,2)").alias("revenue")
    ).select(variant.alias("variant"), "x", "purchases", "revenue"), "variant-visitors")
    metrics = ("purchases", "revenue")
    sums = {r["variant"]: r for r in visitors.where(F.col("variant").isin(*names)).groupBy("variant").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("x"), *[F.sum(m).alias(m) for m in metrics]).collect()}
    none = F.lit(None).cast("double")

    def mean(name: str, metric: str) -> Column:
        return F.lit(float(sums[name][metric]) / sums[name]["x"]) if name in sums else none

    def squared_error(name: str, metric: str) -> Column:
        if name not in sums or sums[name]["n"] < 2:
            return none
        n, x = sums[name]["n"], sums[name]["x"]
        apart = F.col(metric).cast("double") - mean(name, metric) * F.col("x")
        return F.sum(F.when(F.col("variant") == name, apart * apart)) * (n / (n - 1) / x**2)

    errors = visitors.agg(*[(squared_error(names[0], m) + squared_error(names[1], m)).alias(m) for m in metrics])
    rows = []
    for m in metrics:
        low, high = mean(names[0], m), mean(names[1], m)
        reach = _Z95 * F.sqrt(F.col(m))
        rows.append(F.struct(
            F.lit(m).alias("metric"), *[F.lit(sums[v]["n"] if v in sums else 0).cast("long").alias(f"{v}_visitors") for v in names],
            low.alias(names[0]), high.alias(names[1]), (high - low).alias("difference"),
            (high - low - reach).alias("ci_low"), (high - low + reach).alias("ci_high")))
    return errors.select(F.inline(F.array(*rows)))


def _next_purchases(abandoned: DataFrame, purchases: DataFrame) -> DataFrame:
    """``abandoned`` with ``visit``, the visitor's first purchase session that starts later.

    Both are put on one timeline for each visitor and day and read backwards. Where the rest of
    the day has no purchase, the first one of the next day that has any counts; a visitor has
    only as many such rows as there are days, however many sessions."""
    visit = F.struct(F.col("session_start").alias("start"), F.col("session_id"), F.col("device"))
    events = abandoned.withColumns({"at": F.col("session_end"), "is_purchase": F.lit(False), "visit": F.lit(None)}).unionByName(
        purchases.withColumns({"at": F.col("session_start"), "is_purchase": F.lit(True), "visit": visit}), allowMissingColumns=True)
    events = events.withColumn("day", F.to_date("at"))
    backwards = Window.partitionBy("user_id", "day").orderBy(F.col("at").desc(), "is_purchase", F.col("session_id").desc())
    same_day = events.withColumn("visit", F.last("visit", True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))).where(~F.col("is_purchase"))
    later = Window.partitionBy("user_id").orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("user_id", "day").agg(F.min("visit").alias("first")).select("user_id", "day", F.last("first", True).over(later).alias("later_visit"))
    return same_day.join(days, ["user_id", "day"]).withColumn("visit", F.coalesce("visit", "later_visit"))


def abandonment_recovery(st: DataFrame, days: int = 7) -> DataFrame:
    """How many abandoned carts and checkouts their visitors turn into a purchase within ``days``
    days, and how often on another device.

    Only abandonments that the table follows for that long count as ``followed``. One purchase
    may recover several of them. Sessions without a visitor aren't counted."""
    kept = stored(st.select("session_id", "user_id", "device", "session_start", "session_end", "reached_cart", "reached_checkout", "reached_purchase"), "recovery-sessions")
    last_time = F.lit(kept.agg(F.max("session_end").cast("string")).first()[0]).cast("timestamp_ntz")
    kind = F.when(F.col("reached_checkout") == 1, "Reached checkout, left before purchase").when(F.col("reached_cart") == 1, "Added to cart, left before checkout")
    known = kept.where("user_id is not null")
    abandoned = known.where("reached_purchase = 0 and session_end is not null").withColumn("abandonment_type", kind).where("abandonment_type is not null")
    purchases = known.where("reached_purchase = 1 and session_start is not null")
    until = F.col("session_end") + F.expr(f"interval {int(days)} days")
    rows = _next_purchases(abandoned, purchases).select(
        "abandonment_type", "device", (until <= last_time).alias("followed"), F.coalesce(F.col("visit.start") <= until, F.lit(False)).alias("bought"),
        (~F.col("visit.device").eqNullSafe(F.col("device"))).alias("elsewhere"))
    recovered = F.col("followed") & F.col("bought")
    counts = rows.groupBy("abandonment_type", "device").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if("followed").alias("followed"),
        F.count_if(recovered).alias("recovered"), F.count_if(recovered & F.col("elsewhere")).alias("other_device"))
    return counts.select("*", pct(F.col("recovered"), F.col("followed")).alias("recovery_pct"))
