"""Typing of raw events into the typed event table.

One output row per raw row: nothing is filtered or deduplicated. Text columns keep their
text unchanged; only the time, the amount and the purchase flag are derived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.functions.parsing import (
    event_time_is_bad,
    parse_event_time,
    parse_revenue,
    purchase_flag,
    revenue_is_bad,
)
from stageflow.sources.raw import RAW_COLUMNS

TYPED_COLUMNS = (
    "user_id",
    "session_id",
    "event_time",
    "event_name",
    "device",
    "region",
    "channel",
    "product_category",
    "revenue",
    "is_purchase",
)


def type_events(raw: DataFrame, keep: tuple[str, ...] = (), column_map: dict[str, str] | None = None) -> DataFrame:
    """Rename and type the ten raw text columns (a single projection, no shuffle).

    ``keep`` names extra columns of ``raw`` to carry along unchanged. ``column_map`` maps
    column names of an extract that differ (for example ``{"Bonus_Flag": "bonus_flag"}``)
    to the raw names used here.
    """
    if column_map:
        raw = raw.withColumnsRenamed(column_map)
    return raw.select(
        F.col("user_id"),
        F.col("session_id"),
        parse_event_time(F.col("event_time")).alias("event_time"),
        F.col("event").alias("event_name"),
        F.col("device"),
        F.col("region"),
        F.col("channel"),
        F.col("product_category"),
        parse_revenue(F.col("revenue")).alias("revenue"),
        purchase_flag(F.col("bonus_flag")).alias("is_purchase"),
        *keep,
    )


def quarantine_reason(raw: DataFrame) -> DataFrame:
    """The raw rows with a ``reason`` column: NULL for good rows, otherwise 'bad_time',
    'bad_revenue' or 'bad_time,bad_revenue'. NULL texts are not bad."""
    reason = F.concat_ws(
        ",",
        F.when(event_time_is_bad(F.col("event_time")), F.lit("bad_time")),
        F.when(revenue_is_bad(F.col("revenue")), F.lit("bad_revenue")),
    )
    return raw.withColumn("reason", F.when(reason != "", reason))


def split_valid_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows into (typed good events, quarantined raw rows with their reason)."""
    flagged = quarantine_reason(raw)
    good = type_events(flagged.filter(F.col("reason").isNull()).drop("reason"))
    bad = flagged.filter(F.col("reason").isNotNull())
    return good, bad


def raw_digest(raw: DataFrame) -> DataFrame:
    """Add ``raw_digest``: a fingerprint of the ten raw texts (NULL-aware), the identity used
    to recognise a re-sent raw row. It is the first 16 bytes of their SHA-256 digest, since it
    is stored and shuffled with every event; two of a trillion rows share one by chance with a
    probability below 1 in 10^14."""
    digest = F.sha2(F.to_json(F.struct(*RAW_COLUMNS)), 256)
    return raw.withColumn("raw_digest", F.unhex(F.substring(digest, 1, 32)))


def type_events_keyed(raw: DataFrame) -> DataFrame:
    """Typed events plus the ``raw_digest`` of the raw row each came from."""
    return type_events(raw_digest(raw), keep=("raw_digest",))
