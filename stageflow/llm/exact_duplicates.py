"""Exact duplicate removal with counting quotient filters and byte verification."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.membership import may_hold
from stageflow.llm.storage import stored
from stageflow.operators.joins import keys_held_by

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_FILTER = "quotient long, remainders binary, counts binary"


def normalised_text(text: Column) -> Column:
    """The text with A-Z lower-cased; NULL counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)


def _count_sorted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values, kind="stable")
    values, counts = values[order], counts[order]
    first = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, int)
    return values[first], np.add.reduceat(counts, first) if len(first) else counts


def _build_filters(quotient_bits: int):
    shift = np.uint64(64 - quotient_bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            new = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            prints, counts = _count_sorted(np.append(prints, new), np.append(counts, np.ones(len(new), np.int64)))
        quotients = prints >> shift if quotient_bits else np.zeros(len(prints), np.uint64)
        at = np.flatnonzero(np.append(True, quotients[1:] != quotients[:-1])) if len(prints) else np.zeros(0, int)
        ends = np.append(at[1:], len(prints))
        rest = prints & np.uint64((1 << (64 - quotient_bits)) - 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(quotients[at].astype(np.int64)),
             pa.array([rest[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
             pa.array([counts[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())],
            ["quotient", "remainders", "counts"])

    return run


def _merge_filters(quotient_bits: int):
    def run(filters: pd.DataFrame) -> pd.DataFrame:
        rest, counts = _count_sorted(
            np.concatenate([np.frombuffer(x, np.uint64) for x in filters["remainders"]]),
            np.concatenate([np.frombuffer(x, np.int64) for x in filters["counts"]]))
        high = np.uint64(int(filters["quotient"].iloc[0]) << (64 - quotient_bits)) if quotient_bits else np.uint64(0)
        return pd.DataFrame({"fingerprint": (rest | high)[counts > 1].view(np.int64)})

    return run


def repeated_fingerprints(prints: DataFrame, per_quotient: int = 1 << 16) -> DataFrame:
    """The values of the one bigint column of ``prints`` that occur more than once.

    Each partition counts its fingerprints in a quotient filter: the high bits name a slot,
    which holds the sorted remainders with a counter each. Slots of the same quotient from
    all partitions merge by sorted remainder and add their counters, which loses nothing.
    The number of quotients follows the row count, so a merged slot has about
    ``per_quotient`` entries at most, however often one value occurs."""
    bits = min(40, max(0, math.ceil(math.log2(max(1, prints.count() / per_quotient)))))
    return (prints.mapInArrow(_build_filters(bits), _FILTER)
            .groupBy("quotient").applyInPandas(_merge_filters(bits), "fingerprint long"))


def _digests(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_text", normalised_text(F.col("text"))).withColumn("_print", F.xxhash64("_text"))


def _copy_groups(docs: DataFrame) -> DataFrame:
    """A row for each text that occurs more than once: its SHA-256, ``keep_id``,
    ``group_size``, ``fingerprint`` and ``ties``, the rows that share both the text and ``keep_id``.

    Only rows whose fingerprint repeats are read again with their text; grouping by the
    text itself compares the bytes, so a fingerprint two texts share joins nothing."""
    marked = _digests(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    repeated = stored(repeated_fingerprints(marked.select("_print")).withColumnRenamed("fingerprint", "_print"), "repeated-fingerprints")
    same = keys_held_by(marked.select("doc_id", "_print", "_text"), repeated, "_print")
    by_id = (same.groupBy("_text", "doc_id").agg(F.count(F.lit(1)).alias("n"))
             .select(F.sha2("_text", 256).alias("text_sha256"), F.xxhash64("_text").alias("fingerprint"), "doc_id", "n"))
    best = F.max(F.struct("doc_id", "n"))
    return (by_id.groupBy("text_sha256").agg(best.alias("best"), F.sum("n").alias("group_size"), F.first("fingerprint").alias("fingerprint"))
            .where("group_size > 1")
            .select("text_sha256", F.col("best.doc_id").alias("keep_id"), "group_size", F.col("best.n").alias("ties"), "fingerprint"))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """What becomes of each document when of equal texts only the largest ``doc_id`` stays.

    Texts are equal when identical after lower-casing A-Z; NULL counts as empty. One row
    per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. A NULL id is the smallest. Of rows that share
    both text and id exactly one is kept. No rows give no rows."""
    groups = stored(_copy_groups(docs), "copy-groups").drop("ties", "fingerprint")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(normalised_text(F.col("text")), 256).alias("text_sha256"))
    alike = rows.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("n")).join(groups, "text_sha256", "left")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return alike.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), "text_sha256",
                        F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))).alias("nth")).select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("nth") == 1)).alias("kept"), "text_sha256")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`duplicate_groups` keeps, with all their columns. Only
    rows whose text may have copies are joined with the groups."""
    groups = stored(_copy_groups(docs), "copy-groups").drop("group_size")
    copied = may_hold(groups.select("fingerprint"))(F.xxhash64(normalised_text(F.col("text"))))
    rows = docs.where(copied).select(F.struct("*").alias("row"), F.sha2(normalised_text(F.col("text")), 256).alias("text_sha256")).join(groups, "text_sha256", "left")
    stay = rows.where(F.col("ties").isNull() | F.col("row.doc_id").cast("long").eqNullSafe(F.col("keep_id")))
    single = stay.where("ties is null or ties = 1")
    tied = stay.where("ties > 1").dropDuplicates(["text_sha256"])
    return docs.where(~copied).union(single.unionByName(tied).select("row.*"))
