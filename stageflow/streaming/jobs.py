"""Streaming jobs over a folder of arriving raw event files.

* Typed ingest: a stateless projection into a Parquet file sink. The sink's commit log
  and the source offsets in the checkpoint give each raw row exactly once.
* Funnel keys: a streaming ``dropDuplicates`` keeps each (event name, session) or
  (day, session, event name) key once; the append sink stores each key once, and the
  final counts are one aggregate over those keys.
* Session table and gap sessions: a streaming aggregation keeps mergeable per-key state
  (per session, or per visitor and 30-minute bucket) and emits changed keys each
  micro-batch. ``foreachBatch`` writes them to a folder named by the batch id, so a
  replayed batch overwrites its own output; readers take each key's latest row.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stageflow.operators import funnel, users
from stageflow.operators.sessions import SESSION_TABLE_COLUMNS, finish_session_table, session_table_aggregates
from stageflow.sources.events import TYPED_COLUMNS, type_events
from stageflow.sources.raw import RAW_SCHEMA
from stageflow.spec import DEFAULT_SPEC, FunnelSpec


def raw_event_stream(spark: SparkSession, source_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Arriving raw event files (Parquet, ten text columns) as a stream."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


#: Keeps state on the executors' disks, with a bound on the memory for it. In the heap, where
#: Spark keeps it by default, two versions of every key would have to fit.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _run(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Start the stream. It takes the session's settings as they are now; a checkpoint that
    holds state already keeps the kind of store that it began with."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    with _settings(SparkSession.active(), STATE_SETTINGS):
        return writer.start()


def start_typed_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       available_now: bool = True, files_per_trigger: int | None = None) -> StreamingQuery:
    """Type arriving raw rows and append them to the typed event table at ``table_dir``."""
    typed = type_events(raw_event_stream(spark, source_dir, files_per_trigger))
    return _run(typed.writeStream.format("parquet").option("path", table_dir).outputMode("append"),
                checkpoint_dir, available_now)


def read_typed_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The typed event table written by :func:`start_typed_ingest` (committed files only)."""
    return spark.read.parquet(table_dir).select(*TYPED_COLUMNS)


def _start_key_sink(keys: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    return _run(keys.writeStream.format("parquet").option("path", table_dir).outputMode("append"),
                checkpoint_dir, available_now)


def start_funnel_keys(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_trigger: int | None = None,
                      spec: FunnelSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Keep each distinct (event name, session) pair once, for the overall funnel."""
    ev = type_events(raw_event_stream(spark, source_dir, files_per_trigger))
    keys = ev.select(spec.event, spec.session).dropDuplicates([spec.event, spec.session])
    return _start_key_sink(keys, table_dir, checkpoint_dir, available_now)


def read_funnel_overall(spark: SparkSession, table_dir: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The overall funnel from the stored (event name, session) keys."""
    return funnel.funnel_overall(spark.read.parquet(table_dir), spec)


def start_daily_keys(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True, files_per_trigger: int | None = None,
                     spec: FunnelSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Keep each distinct (event day, session, event name) key once, for the daily funnel."""
    ev = type_events(raw_event_stream(spark, source_dir, files_per_trigger))
    keys = ev.select(F.to_date(F.col(spec.time)).alias("event_date"), spec.session, spec.event).dropDuplicates(
        ["event_date", spec.session, spec.event]
    )
    return _start_key_sink(keys, table_dir, checkpoint_dir, available_now)


def read_daily_funnel(spark: SparkSession, table_dir: str, spec: FunnelSpec = DEFAULT_SPEC) -> DataFrame:
    """The daily funnel from the stored (day, session, event name) keys."""
    keys = spark.read.parquet(table_dir)
    return funnel.daily_funnel_from(keys, F.col("event_date"), spec)


def _start_upsert_log(agg: DataFrame, finish, log_dir: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(f"{log_dir}/batch_id={batch_id}")

    return _run(agg.writeStream.outputMode("update").foreachBatch(write_batch), checkpoint_dir, available_now)


def latest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's row from the highest batch id of an upsert log (one row per key per
    batch, so the aggregation holds a bounded number of rows per key)."""
    value_cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def start_session_table(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                        available_now: bool = True, files_per_trigger: int | None = None,
                        spec: FunnelSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Maintain per-session aggregate state and log updated session rows per batch."""
    ev = type_events(raw_event_stream(spark, source_dir, files_per_trigger))
    agg = ev.filter(F.col(spec.session).isNotNull()).groupBy(spec.session).agg(*session_table_aggregates(spec))
    return _start_upsert_log(agg, lambda b: finish_session_table(b, spec), log_dir, checkpoint_dir, available_now)


def read_session_table(spark: SparkSession, log_dir: str) -> DataFrame:
    """The current session table: each session's latest logged row."""
    log = spark.read.parquet(log_dir)
    return latest_rows(log, ["session_id"]).select(*SESSION_TABLE_COLUMNS)


def start_gap_buckets(spark: SparkSession, source_dir: str, log_dir: str, checkpoint_dir: str,
                      available_now: bool = True, files_per_trigger: int | None = None,
                      spec: FunnelSpec = DEFAULT_SPEC) -> StreamingQuery:
    """Maintain per (visitor, 30-minute bucket) state and log updated buckets per batch."""
    ev = type_events(raw_event_stream(spark, source_dir, files_per_trigger))
    return _start_upsert_log(users.gap_buckets(ev, spec), lambda b: b, log_dir, checkpoint_dir, available_now)


def read_gap_sessions(spark: SparkSession, log_dir: str) -> DataFrame:
    """Gap sessions from the latest bucket rows; a late row that bridges two sessions has
    already merged their buckets' gap, so numbering reflects every row."""
    buckets = latest_rows(spark.read.parquet(log_dir), ["user_id", "bucket"])
    return users.sessions_from_buckets(buckets)
