"""Table-building jobs: typed events, session table, exports, cleaning, quarantine and
late deliveries. Each run writes under a fresh folder of ``spark.checkpoint.dir`` and
returns the stored table read back, so the result reflects what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stageflow.operators.insights import kpi_summary
from stageflow.operators.joins import is_small, keys_held_by, may_be_among
from stageflow.operators.quality import deduplicate_events as dedupe
from stageflow.operators.sessions import SESSION_TABLE_COLUMNS, session_table
from stageflow.plans.inputs import late_raw_events, raw_events, typed_events
from stageflow.sources.events import TYPED_COLUMNS, raw_digest, split_valid_events, type_events, type_events_keyed
from stageflow.sources.raw import RAW_SCHEMA, read_raw_events
from stageflow.sources.sinks import (
    export_csv,
    read_csv_export,
    read_table,
    replace_table,
    run_dir,
)


def store_typed_events(raw: DataFrame, target: str) -> None:
    """Type raw events and store them at ``target``, replacing an earlier copy."""
    replace_table(type_events(raw), target)


def store_session_table(ev: DataFrame, target: str, furthest: str = "alphabetical") -> None:
    """Roll events up into the session table and store it partitioned by start date."""
    write_sessions(session_table(ev, furthest=furthest), target)


def write_sessions(st: DataFrame, target: str) -> None:
    """Store session rows by start date. Rows of one date are brought together first, and a
    date with many rows is split again, so the number of files follows the data and not the
    number of tasks times dates."""
    replace_table(_by_date(st), target, partition_by=["session_date"])


def _by_date(st: DataFrame) -> DataFrame:
    return st.hint("rebalance", "session_date")


def read_session_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored session table; its types are given, as a table without rows or dates has none."""
    no_events = type_events(spark.createDataFrame([], RAW_SCHEMA))
    return read_table(spark, target, session_table(no_events).schema).select(*SESSION_TABLE_COLUMNS)


def ingest_typed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_dir(spark, 'ingest')}/typed_events"
    store_typed_events(raw_events(spark, data_dir), target)
    return read_table(spark, target)


def load_csv_extract(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a folder of CSV files with header lines as the typed event table at ``target``.

    The header lines of all files are checked first: a file without one of the ten columns
    stops the load with that column's name, and the stored table stays as it was."""
    store_typed_events(read_raw_events(spark, source, "csv"), target)
    return read_table(spark, target)


def build_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_dir(spark, 'sessions')}/session_table"
    store_session_table(typed_events(spark, data_dir), target)
    return read_session_table(spark, target)


def export_sessions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    st = session_table(typed_events(spark, data_dir))
    target = f"{run_dir(spark, 'export')}/sessions_csv"
    export_csv(st, target)
    return read_csv_export(spark, target, st.schema)


def deduplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    target = f"{run_dir(spark, 'dedupe')}/typed_events_distinct"
    replace_table(dedupe(typed_events(spark, data_dir)), target)
    return read_table(spark, target)


def quarantine_events(raw: DataFrame, good_target: str, bad_target: str) -> None:
    """Store typed good rows and quarantined raw rows (with their reason) separately."""
    good, bad = split_valid_events(raw)
    replace_table(good, good_target)
    replace_table(bad, bad_target)


def validate_and_quarantine_events(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "quarantine")
    quarantine_events(raw_events(spark, data_dir), f"{base}/typed_events", f"{base}/quarantine")
    return read_table(spark, f"{base}/quarantine")


def stage_new_rows(spark: SparkSession, delivery_raw: DataFrame, target: str, staging: str) -> DataFrame:
    """Type a raw delivery and write to ``staging`` the rows whose raw texts the keyed
    event table at ``target`` does not hold yet (anti join on ``raw_digest``, one
    equi-join column). Rows repeated inside the delivery are all kept.

    The stored digests are first cut to those occurring in the delivery with a semi join
    that broadcasts the delivery's digests when they are measured small; the stored table
    then streams through without a shuffle.
    """
    delivery = type_events_keyed(delivery_raw)
    held = keys_held_by(read_table(spark, target).select("raw_digest"), delivery, "raw_digest")
    replace_table(delivery.join(held, "raw_digest", "left_anti").select(delivery.columns), staging)
    return read_table(spark, staging)


def append_delivery(spark: SparkSession, delivery_raw: DataFrame, target: str, staging: str) -> DataFrame:
    """Append a raw delivery to the keyed typed event table at ``target``, skipping rows
    already held; a repeated run appends nothing. Returns the rows that were added.

    New rows are staged first, so the append never reads the table it writes to.
    """
    added = stage_new_rows(spark, delivery_raw, target, staging)
    added.write.mode("append").option("compression", "zstd").parquet(target)
    return added


def new_rows_of(delivery_raw: DataFrame, base_raw: DataFrame) -> DataFrame:
    """Rows of a delivery that are not re-sends of rows of ``base_raw``.

    Only the base digests that occur in the delivery are kept (a semi join that
    broadcasts the delivery's digests when they are measured small), so the base side
    is not deduplicated or shuffled as a whole.
    """
    delivery = raw_digest(delivery_raw)
    seen = keys_held_by(raw_digest(base_raw).select("raw_digest"), delivery, "raw_digest")
    return delivery.join(seen, "raw_digest", "left_anti").drop("raw_digest")


def _stored_keyed_events(spark: SparkSession, data_dir: str, base: str) -> str:
    target = f"{base}/typed_events"
    replace_table(type_events_keyed(raw_events(spark, data_dir)), target)
    return target


def append_late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "append")
    target = _stored_keyed_events(spark, data_dir, base)
    append_delivery(spark, late_raw_events(spark, data_dir), target, f"{base}/staged_delivery")
    return read_table(spark, target).select(*TYPED_COLUMNS)


def merge_sessions(spark: SparkSession, events_target: str, sessions_source: str, delivery_raw: DataFrame,
                   sessions_target: str, staging: str) -> None:
    """Upsert a stored session table with a raw delivery.

    New rows are appended to the keyed event table first. Every session that the delivery
    names is recomputed from all its stored events (a semi join on the session key); other
    sessions keep their stored rows; the result is written as a new table version. A run
    that stopped after the append is mended by running it again: the events are held
    already, and their sessions are still recomputed.

    The touched session ids are broadcast when they are measured small; else a bitmap of them
    keeps most other rows out of the joins that find them. Either way neither stored table is
    shuffled as a whole, and most kept sessions go from the old version's dates to the new
    one's as they are.
    """
    append_delivery(spark, delivery_raw, events_target, staging)
    touched = delivery_raw.filter(F.col("session_id").isNotNull()).select("session_id").distinct()
    events = read_table(spark, events_target).select(*TYPED_COLUMNS)
    stored = read_session_table(spark, sessions_source)
    if is_small(touched):
        touched = F.broadcast(touched)
        kept = stored.join(touched, "session_id", "left_anti")
        changed = session_table(events.join(touched, "session_id", "left_semi"))
    else:
        suspect = may_be_among(touched, "session_id")
        kept = stored.where(~suspect)
        recomputed = session_table(events.where(suspect).join(touched, "session_id", "left_semi"))
        changed = stored.where(suspect).join(touched, "session_id", "left_anti").unionByName(recomputed)
    replace_table(kept.unionByName(_by_date(changed)), sessions_target, partition_by=["session_date"])


def merge_late_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    base = run_dir(spark, "merge")
    events_target = _stored_keyed_events(spark, data_dir, base)
    store_session_table(read_table(spark, events_target).select(*TYPED_COLUMNS), f"{base}/session_table_v1")
    merge_sessions(spark, events_target, f"{base}/session_table_v1", late_raw_events(spark, data_dir),
                   f"{base}/session_table_v2", f"{base}/staged_delivery")
    return read_session_table(spark, f"{base}/session_table_v2")


def late_delivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI columns before and after merging the later delivery."""
    raw = raw_events(spark, data_dir)
    combined = raw.unionByName(new_rows_of(late_raw_events(spark, data_dir), raw))
    before = kpi_summary(session_table(type_events(raw))).select(F.lit("before").alias("version"), "*")
    after = kpi_summary(session_table(type_events(combined))).select(F.lit("after").alias("version"), "*")
    return before.unionByName(after)
