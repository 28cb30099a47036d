"""Report jobs over a data folder: read, type, compute. Nothing is stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stageflow.operators import abandonment, funnel, insights, quality, revenue, sessions as sess
from stageflow.plans.inputs import raw_events, sessions, typed_events


def funnel_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_overall(typed_events(spark, data_dir))


def funnel_overall_case_blind(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_overall_case_blind(typed_events(spark, data_dir))


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.stage_transitions(typed_events(spark, data_dir))


def funnel_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by(typed_events(spark, data_dir), "device")


def funnel_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by(typed_events(spark, data_dir), "channel")


def funnel_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by(typed_events(spark, data_dir), "product_category")


def funnel_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.funnel_by(typed_events(spark, data_dir), "region")


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.time_to_convert(typed_events(spark, data_dir))


def time_to_convert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.time_to_convert_summary(typed_events(spark, data_dir))


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.daily_funnel(typed_events(spark, data_dir))


def weekday_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.weekday_funnel(typed_events(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.ordered_funnel(typed_events(spark, data_dir))


def time_to_first_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return funnel.time_to_first_purchase(typed_events(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by(typed_events(spark, data_dir), "channel")


def revenue_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by(typed_events(spark, data_dir), "device")


def revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by(typed_events(spark, data_dir), "product_category")


def revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue.revenue_by(typed_events(spark, data_dir), "region")


def dropoff_by_channel_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandonment.dropoff_by(typed_events(spark, data_dir), ["channel", "device"])


def abandonment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandonment.abandonment_breakdown(typed_events(spark, data_dir))


def abandonment_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandonment.abandonment_by(typed_events(spark, data_dir), "device")


def abandonment_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandonment.abandonment_by(typed_events(spark, data_dir), "channel")


def abandonment_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return abandonment.abandonment_by(typed_events(spark, data_dir), "product_category")


def abandonment_by_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    cuts = ("device", "channel", "product_category", "region", "day_of_week")
    return abandonment.abandonment_cuts(sessions(spark, data_dir), cuts)


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_events(typed_events(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(typed_events(spark, data_dir))


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.event_distribution(typed_events(spark, data_dir))


def malformed_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_value_profile(raw_events(spark, data_dir))


def segment_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.segment_value_counts(typed_events(spark, data_dir))


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(spark, data_dir).limit(10)


def session_stage_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.session_stage_flags(typed_events(spark, data_dir))


def session_slice_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.session_slice_flags(typed_events(spark, data_dir))


def session_max_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.session_max_stage(typed_events(spark, data_dir))


def session_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.session_durations(typed_events(spark, data_dir))


def session_first_touch(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.session_first_touch(typed_events(spark, data_dir))


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.session_rollup(typed_events(spark, data_dir))


def session_table_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(spark, data_dir, furthest="ordinal")


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.session_count(sessions(spark, data_dir))


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sess.outcome_summary(sessions(spark, data_dir))


def preview_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(spark, data_dir).orderBy("session_id").limit(10)


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.kpi_summary(sessions(spark, data_dir))


def segment_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.segment_scorecard(sessions(spark, data_dir))


def segment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.segment_extremes(insights.segment_scorecard(sessions(spark, data_dir)))


def leak_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.leak_ranking(sessions(spark, data_dir))


def revenue_at_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.revenue_at_stake(sessions(spark, data_dir), lift_points=5)


def segment_gap_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.segment_gap_sizing(sessions(spark, data_dir), "device")


def session_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.session_daily_trend(sessions(spark, data_dir))


def session_weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.session_weekday_volume(sessions(spark, data_dir))


def category_stage_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.stage_heatmap(sessions(spark, data_dir), "product_category")


def crossfilter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.segment_cube(sessions(spark, data_dir))


def new_vs_returning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.new_vs_returning(sessions(spark, data_dir))


def user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return insights.user_rollup(sessions(spark, data_dir))


def read_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_events(spark, data_dir)


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_events(spark, data_dir)


def session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions(spark, data_dir)
