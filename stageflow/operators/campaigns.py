"""Ad campaigns: what their clicks led to, per campaign and per purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions.rounding import round_ratio
from stageflow.functions.running import running_totals
from stageflow.functions.stages import is_stage
from stageflow.functions.times import hour_number
from stageflow.sources.sinks import stored
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

#: Clicks of one visitor whose shares are summed in one task.
_CLICKS = 1 << 16
#: Shares of a purchase are added and taken away again; decimals leave nothing behind.
_EXACT = "decimal(38,18)"
MODELS = ("first", "last", "linear")


def _cents(amount: Column) -> Column:
    return (amount * 100).cast("decimal(38,0)")


def campaign_roi(st: DataFrame, spend: DataFrame, touches: DataFrame) -> DataFrame:
    """Spend, sessions, purchases and revenue per campaign, with the return on ad spend and
    the cost per purchase.

    A session belongs to the campaign of its latest ad click (of clicks at the same time,
    the greatest id). A campaign's spend of a day counts once, at its greatest value, so
    re-sent rows and restatements aren't added up. Campaigns appear that have spend or clicks.
    """
    daily = spend.groupBy("campaign_id", "spend_date").agg(F.max("spend").alias("spend"), F.max("campaign_name").alias("campaign_name"))
    budget = daily.groupBy("campaign_id").agg(F.max("campaign_name").alias("campaign_name"), F.sum("spend").cast("decimal(22,2)").alias("spend"))
    latest = touches.where("session_id is not null").groupBy("session_id").agg(F.max(F.struct("touch_time", "campaign_id")).alias("click"))
    led_to = st.join(latest, "session_id").groupBy(F.col("click.campaign_id").alias("campaign_id")).agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("reached_purchase") == 1).alias("purchases"), F.sum("revenue").alias("revenue"))
    rows = touches.select("campaign_id").distinct().join(budget, "campaign_id", "full").join(led_to, "campaign_id", "left")
    spent, bought = F.col("spend"), F.coalesce("purchases", F.lit(0))
    return rows.select(
        "campaign_id", "campaign_name", "spend",
        F.coalesce("sessions", F.lit(0)).alias("sessions"),
        bought.alias("purchases"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"),
        F.when(spent > 0, round_ratio(_cents(F.col("revenue")), _cents(spent), 2)).cast("double").alias("roas"),
        round_ratio(_cents(spent), bought * 100, 2).cast("double").alias("cost_per_purchase"),
    )


def _clicks_before(bought: DataFrame, clicks: DataFrame, days: int) -> DataFrame:
    """Clicks numbered per visitor in order of time, and purchases with the numbers of the
    first and last click of the ``days`` before them (``first`` above ``last`` if none).

    Purchases stand twice on their visitor's timeline: where the days begin, before clicks of
    the same time, and at the purchase, after them. The clicks so far give both numbers."""
    none = F.lit(None)
    marks = bought.select("user_id", "event_time", "purchases", "revenue", F.inline(F.array(
        F.struct((F.col("event_time") - F.expr(f"interval {days} days")).alias("at"), F.lit(0).alias("side")),
        F.struct(F.col("event_time").alias("at"), F.lit(2).alias("side")))))
    seen = clicks.select("user_id", F.col("touch_time").alias("at"), F.lit(1).alias("side"), "campaign_id", F.lit(1).alias("number"))
    line = marks.select("*", none.cast("long").alias("campaign_id"), F.lit(0).alias("number")).unionByName(seen, allowMissingColumns=True)
    order = [F.col("at"), F.col("side"), F.col("campaign_id")]
    return stored(running_totals(stored(line, "click-times"), ["user_id"], hour_number(F.col("at")), order, ["number"]), "click-numbers")


def multi_touch_attribution(ev: DataFrame, touches: DataFrame, days: int = 7, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Purchases and revenue credited to the campaigns that their visitors clicked up to
    ``days`` before, by three models: all to the first click, all to the last one, or equal
    shares to each (``linear``). What no click led to is credited to a NULL campaign, so each
    model adds up to all purchases and their revenue.

    Repeated events and clicks count once. Purchases are never paired with clicks: each one
    gives its share from one click number on and takes it back after another, and running
    totals over the numbered clicks yield every click's credit. So a visitor with very many
    of both costs no more than their rows."""
    sold = ev.where(is_stage(spec, spec.last)).distinct()
    bought = stored(sold.groupBy("user_id", "event_time").agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(38,2)").alias("revenue")), "purchases")
    known = F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
    clicks = touches.where("user_id is not null and touch_time is not null").select("user_id", "touch_time", "campaign_id").distinct()
    line = _clicks_before(bought.where(known), clicks, days)

    spans = line.where("side <> 1").groupBy("user_id", "event_time", "purchases", "revenue").agg(
        (F.max(F.when(F.col("side") == 0, F.col("number"))) + 1).alias("first"), F.max(F.when(F.col("side") == 2, F.col("number"))).alias("last"))
    led = stored(spans, "purchase-clicks")
    measures = ["purchases", "revenue"]

    def credit(number: Column, model: str, by: Column) -> Column:
        given = [(F.col(m).cast("double") * (by if o == model else 0)).cast(_EXACT).alias(f"{o}_{m}") for o in MODELS for m in measures]
        return F.struct(number.cast("long").alias("number"), *given)

    share = 1 / (F.col("last") - F.col("first") + 1)
    credits = led.where("first <= last").select("user_id", F.inline(F.array(
        credit(F.col("first"), "first", F.lit(1)), credit(F.col("last"), "last", F.lit(1)),
        credit(F.col("first"), "linear", share), credit(F.col("last") + 1, "linear", -share))))
    models = [f"{o}_{m}" for o in MODELS for m in measures]
    numbered = line.where("side = 1").select("user_id", F.col("number").cast("long").alias("number"), "campaign_id", F.lit(True).alias("click"))
    per_click = credits.unionByName(numbered, allowMissingColumns=True).groupBy("user_id", "number").agg(
        F.max("campaign_id").alias("campaign_id"), F.max("click").alias("click"), *[F.coalesce(F.sum(m), F.lit(0)).cast(_EXACT).alias(m) for m in models])
    shares = running_totals(stored(per_click, "click-credits"), ["user_id"], F.floor(F.col("number") / _CLICKS), [F.col("number")], ["linear_purchases", "linear_revenue"])
    totals = shares.where("click").groupBy("campaign_id").agg(*[F.sum(m).alias(m) for m in models])

    def rows(names: dict[str, str]) -> Column:
        return F.inline(F.array(*[F.struct(F.lit(o).alias("model"), *[F.col(c.format(o)).cast("double").alias(m) for m, c in names.items()])
                                  for o in MODELS]))

    credited = totals.select("campaign_id", rows({m: f"{{}}_{m}" for m in measures})).where("purchases > 0")
    alone = led.where("first > last").select(*measures).union(bought.where(~known).select(*measures))
    rest = alone.agg(*[F.sum(m).alias(m) for m in measures]).where("purchases > 0").select(F.lit(None).cast("long").alias("campaign_id"), rows({m: m for m in measures}))
    return credited.union(rest).groupBy("model", "campaign_id").agg(*[F.sum(m).alias(m) for m in measures])
