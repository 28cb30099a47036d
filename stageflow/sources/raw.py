"""Readers for the raw event extract and the other input tables.

The raw extract always arrives as ten text columns; it is read with that declared schema
so a file whose inferred types drift can never change how the events are typed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stageflow.sources.csv_files import read_csv_by_header

RAW_COLUMNS = (
    "user_id",
    "session_id",
    "event_time",
    "event",
    "device",
    "region",
    "channel",
    "product_category",
    "revenue",
    "bonus_flag",
)

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

STAGE_SCHEMA = StructType(
    [
        StructField("stage_num", IntegerType(), True),
        StructField("event_name", StringType(), True),
        StructField("stage_key", StringType(), True),
        StructField("count_label", StringType(), True),
    ]
)

SPEND_SCHEMA = StructType(
    [
        StructField("campaign_id", LongType(), True),
        StructField("spend_date", DateType(), True),
        StructField("channel", StringType(), True),
        StructField("campaign_name", StringType(), True),
        StructField("impressions", LongType(), True),
        StructField("ad_clicks", LongType(), True),
        StructField("spend", DecimalType(12, 2), True),
    ]
)

TOUCH_SCHEMA = StructType(
    [
        StructField("campaign_id", LongType(), True),
        StructField("touch_time", TimestampNTZType(), True),
        StructField("user_id", StringType(), True),
        StructField("session_id", StringType(), True),
    ]
)


def read_raw_events(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the raw event extract as ten text columns.

    ``fmt`` is ``parquet``, ``csv`` or ``table`` for a catalog table. The columns of CSV files
    are found by the header line of each file, whatever their order and case.
    """
    if fmt == "table":
        return spark.table(source).select(*RAW_COLUMNS)
    if fmt == "csv":
        return read_csv_by_header(spark, source, RAW_COLUMNS)
    return spark.read.schema(RAW_SCHEMA).format(fmt).load(source)


def read_campaign_spend(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the daily campaign spend export with its declared schema."""
    if fmt == "table":
        return spark.table(source)
    return spark.read.schema(SPEND_SCHEMA).format(fmt).load(source)


def read_ad_touches(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the ad clicks with their declared schema."""
    if fmt == "table":
        return spark.table(source)
    return spark.read.schema(TOUCH_SCHEMA).format(fmt).load(source)


def read_stages(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Scan the ordered stage list."""
    if fmt == "table":
        return spark.table(source)
    return spark.read.schema(STAGE_SCHEMA).format(fmt).load(source)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
