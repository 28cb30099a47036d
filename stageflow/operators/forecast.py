"""Daily purchase-revenue forecast per channel.

Per channel key, daily revenue of purchase events is filled to a full calendar (days
without purchases are 0), split into a weekday index and a linear trend fitted by least
squares on the de-seasonalised series, and projected over the days after the extract.
Every step is a grouped aggregate or a window over one row per (channel, day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.functions.stages import is_stage
from stageflow.functions.text import spelling_key
from stageflow.spec import DEFAULT_SPEC, FunnelSpec

HORIZON_DAYS = 7
Z_90 = 1.644854


def daily_channel_revenue(ev: DataFrame, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Revenue of purchase events per (channel key, event day) for channels with a
    purchase, every day from the first to the last event day present (missing days 0).

    The day range comes from a window over the (channel, day) aggregate, so no join with
    a one-row table is needed.
    """
    day = F.to_date(F.col(spec.time))
    buy = is_stage(spec, spec.last)
    days = (
        ev.filter(F.col(spec.time).isNotNull() & F.col("channel").isNotNull())
        .groupBy(spelling_key(F.col("channel")).alias("channel"), day.alias("event_date"))
        .agg(F.sum(F.when(buy, F.col(spec.revenue))).alias("revenue"), F.max(buy.cast("int")).alias("_buy"))
    )
    everything = Window.partitionBy()
    spans = days.select(
        "*", F.min("event_date").over(everything).alias("_lo"), F.max("event_date").over(everything).alias("_hi")
    )
    calendar = (
        spans.groupBy("channel")
        .agg(F.max("_buy").alias("_buy"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"))
        .filter(F.col("_buy") == 1)
        .select("channel", F.explode(F.sequence("_lo", "_hi")).alias("event_date"))
    )
    return calendar.join(days, ["channel", "event_date"], "left").select(
        "channel", "event_date", F.coalesce(F.col("revenue"), F.lit(0)).cast("double").alias("revenue")
    )


def daily_revenue_forecast(ev: DataFrame, horizon: int = HORIZON_DAYS, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """Forecast of daily purchase revenue per channel for ``horizon`` days after the last
    event day, with a 90% band from the spread of the days' revenue around the fit. The band
    is as wide on weekdays that had no revenue yet."""
    hist = daily_channel_revenue(ev, spec)
    by_channel = Window.partitionBy("channel")
    hist = hist.select(
        "*",
        F.datediff("event_date", F.min("event_date").over(by_channel)).cast("double").alias("x"),
        F.dayofweek("event_date").alias("dow"),
        F.avg("revenue").over(by_channel).alias("_mean"),
    )
    weekday = hist.groupBy("channel", "dow").agg(F.avg("revenue").alias("_dow_mean"), F.first("_mean").alias("_mean"))
    weekday = weekday.select(
        "channel", "dow",
        F.when(F.col("_mean") > 0, F.col("_dow_mean") / F.col("_mean")).otherwise(F.lit(1.0)).alias("season"),
    )
    fitted = hist.join(weekday, ["channel", "dow"]).withColumn(
        "y", F.when(F.col("season") > 0, F.col("revenue") / F.col("season")).otherwise(F.col("revenue"))
    )
    ols = fitted.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.max("event_date").alias("last_date"), F.max("x").alias("last_x"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    coef = ols.select("*", slope.alias("b")).withColumn("a", (F.col("sy") - F.col("b") * F.col("sx")) / F.col("n"))
    resid = fitted.join(coef.select("channel", "a", "b"), "channel").groupBy("channel").agg(
        F.stddev_samp(F.col("revenue") - (F.col("a") + F.col("b") * F.col("x")) * F.col("season")).alias("sigma")
    )
    future = coef.join(resid, "channel").select(
        "channel", "a", "b", "n", "sigma", "last_x",
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "last_date",
    )
    future = future.select(
        "*", F.date_add("last_date", F.col("step")).alias("forecast_date")
    ).withColumn("dow", F.dayofweek("forecast_date"))
    out = future.join(weekday, ["channel", "dow"], "left").withColumn("season", F.coalesce("season", F.lit(1.0)))
    level = (F.col("a") + F.col("b") * (F.col("last_x") + F.col("step"))) * F.col("season")
    band = F.lit(Z_90) * F.coalesce(F.col("sigma"), F.lit(0.0))
    zero = F.lit(0.0)
    return out.select(
        "channel",
        "forecast_date",
        F.date_format("forecast_date", "EEEE").alias("day_of_week"),
        F.round(F.greatest(level, zero), 2).alias("forecast_revenue"),
        F.round(F.greatest(level - band, zero), 2).alias("low_90"),
        F.round(F.greatest(level + band, zero), 2).alias("high_90"),
        F.col("n").alias("history_days"),
    )
