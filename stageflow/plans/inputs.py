"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stageflow.operators.sessions import session_table
from stageflow.sources.events import type_events
from stageflow.sources.raw import read_ad_touches, read_campaign_spend, read_raw_events, table_path


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, "funnel_raw"))


def late_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_events(spark, table_path(data_dir, "funnel_raw_late"))


def typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_events(raw_events(spark, data_dir))


def sessions(spark: SparkSession, data_dir: str, furthest: str = "alphabetical") -> DataFrame:
    return session_table(typed_events(spark, data_dir), furthest=furthest)


def ad_touches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ad_touches(spark, table_path(data_dir, "ad_touches"))


def campaign_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_campaign_spend(spark, table_path(data_dir, "campaign_spend"))
