"""Analysis jobs beyond the core reports: visitor sessions, spend, statistics and
approximate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stageflow.operators import approx, campaigns, comparisons, flows, forecast, journeys, models, segments, spend, stats, users
from stageflow.plans.inputs import ad_touches, campaign_spend, sessions, typed_events


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.gap_sessions(typed_events(spark, data_dir))


def daily_channel_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.daily_channel_spend(campaign_spend(spark, data_dir))


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return spend.channel_roi(sessions(spark, data_dir), spend.daily_channel_spend(campaign_spend(spark, data_dir)))


def segment_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.segment_significance(sessions(spark, data_dir))


def conversion_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.conversion_rate_intervals(sessions(spark, data_dir))


def bootstrap_gap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.bootstrap_gap_interval(sessions(spark, data_dir), "device", replicates=1000)


def approx_funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_funnel_by_segment(typed_events(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles(typed_events(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(typed_events(spark, data_dir))


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.conversion_propensity(sessions(spark, data_dir))


def checkout_abandonment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.checkout_abandonment_risk(sessions(spark, data_dir), typed_events(spark, data_dir))


def daily_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.daily_revenue_forecast(typed_events(spark, data_dir), horizon=7)


def stage_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.stage_dwell_times(typed_events(spark, data_dir))


def weekly_visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.weekly_visitor_cohorts(sessions(spark, data_dir))


def segment_pair_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return journeys.segment_pair_lift(sessions(spark, data_dir), "channel", "device")


def campaign_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.campaign_roi(sessions(spark, data_dir), campaign_spend(spark, data_dir), ad_touches(spark, data_dir))


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaigns.multi_touch_attribution(typed_events(spark, data_dir), ad_touches(spark, data_dir))


def session_event_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.session_event_flow(typed_events(spark, data_dir))


def custom_stage_funnels(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.stage_list_funnels(typed_events(spark, data_dir), flows.STAGE_LISTS)


def category_cross_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    return flows.category_cross_sell(typed_events(spark, data_dir))


def funnel_by_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.funnel_by_first_touch(sessions(spark, data_dir))


def clean_segment_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.clean_segment_findings(sessions(spark, data_dir))


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.conversion_drivers(sessions(spark, data_dir))


def conversion_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.conversion_change_breakdown(sessions(spark, data_dir))


def abandonment_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.abandonment_recovery(sessions(spark, data_dir))
