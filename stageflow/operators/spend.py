"""Paid-media spend: cleaned daily spend per channel and return on spend per channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.functions.rounding import round_ratio
from stageflow.functions.text import spelling_key


def daily_channel_spend(spend: DataFrame) -> DataFrame:
    """Spend, clicks, impressions and campaigns per day and channel key.

    Each (campaign, day) counts once: a restated spend keeps its greatest value and exact
    repeats are not added twice.
    """
    per_campaign_day = spend.groupBy("campaign_id", "spend_date").agg(
        F.max("spend").alias("spend"),
        F.max("channel").alias("channel"),
        F.max("impressions").alias("impressions"),
        F.max("ad_clicks").alias("ad_clicks"),
    )
    return per_campaign_day.groupBy("spend_date", spelling_key(F.col("channel")).alias("channel")).agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum("impressions").alias("impressions"),
        F.sum("ad_clicks").alias("ad_clicks"),
        F.sum("spend").cast("decimal(22,2)").alias("spend"),
    ).select("spend_date", "channel", "campaigns", "impressions", "ad_clicks", "spend")


def channel_roi(st: DataFrame, daily_spend: DataFrame) -> DataFrame:
    """Return on ad spend and cost per purchase per channel key: total spend joined to
    session revenue of sessions whose first touch is on that channel.

    Both sides are aggregated to one row per channel before the full outer join.
    """
    spend = (
        daily_spend.filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(F.sum("spend").cast("decimal(22,2)").alias("spend"))
    )
    sessions = (
        st.select(spelling_key(F.col("channel")).alias("channel"), "reached_purchase", "revenue")
        .filter(F.col("channel").isNotNull())
        .groupBy("channel")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("reached_purchase") == 1).alias("purchases"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
        )
    )
    joined = spend.join(sessions, "channel", "full_outer")
    def cents(c: str) -> Column:
        return (F.col(c) * 100).cast("decimal(38,0)")

    return joined.select(
        "channel",
        "spend",
        F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"),
        F.coalesce(F.col("purchases"), F.lit(0)).alias("purchases"),
        "revenue",
        F.when(F.col("spend") > 0, round_ratio(cents("revenue"), cents("spend"), 2)).cast("double").alias("roas"),
        round_ratio(cents("spend"), F.col("purchases") * 100, 2).cast("double").alias("cost_per_purchase"),
    )
