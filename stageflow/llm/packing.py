"""Concatenate-and-cut packing of documents into training sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored
from stageflow.llm.tokens import default_vocabulary, encoder
from stageflow.operators.joins import broadcast_if_small

_ROWS_OUT = 256


def _encode_documents(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, at = encoder(path).encode, TaskContext.get().partitionId(), 0
        end = np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for k in range(0, whole.num_rows, _ROWS_OUT):
                batch = whole.slice(k, _ROWS_OUT)
                ids = [encode(t or "") + end for t in batch.column("text").to_pylist()]
                sizes = np.array([len(x) // 4 for x in ids], np.int64)
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(len(ids), part, np.int64)), pa.array(starts),
                     pa.array(sizes), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "part_start", "doc_tokens", "token_ids"])

    return run


def pack_documents(docs: DataFrame, sequence_tokens: int = 1024, end_id: int = 0, vocabulary: str | None = None) -> DataFrame:
    """Cut the concatenation of all documents into sequences of ``sequence_tokens`` tokens.

    The first pass encodes each partition's documents, notes where each begins within the
    partition, and stores them. A running sum over the partitions' totals (one row per
    partition) then gives every document's place in the whole concatenation, and each
    document is cut where a window of fixed length ends, on its own and without a shuffle.
    A document that crosses such an edge leaves a piece on either side. Only the last
    sequence can be shorter than the others.

    Returns one row per piece: ``doc_id``; ``start``, the document's tokens before it;
    ``length``; ``doc_tokens``; ``sequence_id`` and ``offset``, its place there; and
    ``token_ids``, little-endian unsigned 32-bit integers. Each document ends with
    ``end_id``, so a NULL or empty text gives one piece with that token alone. Repeated
    rows and NULL ids are packed like any other row; no rows give no pieces."""
    typed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = stored(typed.mapInArrow(
        _encode_documents(vocabulary or default_vocabulary(), end_id),
        "doc_id long, part long, part_start long, doc_tokens long, token_ids binary"), "encoded-documents")
    totals = encoded.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
    before = totals.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    placed = encoded.join(broadcast_if_small(before, 16), "part").withColumn("at", F.col("before") + F.col("part_start"))
    size = F.lit(sequence_tokens).cast("long")
    first, last = F.floor(F.col("at") / size), F.floor((F.col("at") + F.col("doc_tokens") - 1) / size)

    def piece(sequence):
        start = F.greatest(sequence * size - F.col("at"), F.lit(0).cast("long"))
        end = F.least((sequence + 1) * size - F.col("at"), F.col("doc_tokens"))
        return F.struct(
            start.alias("start"), (end - start).alias("length"), sequence.alias("sequence_id"),
            (F.col("at") + start - sequence * size).alias("offset"),
            F.substring(F.col("token_ids"), (start * 4 + 1).cast("int"), ((end - start) * 4).cast("int")).alias("token_ids"))

    pieces = F.transform(F.sequence(first, last), piece)
    return (placed.select("doc_id", "doc_tokens", F.explode(pieces).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id", "piece.offset", "piece.token_ids"))
