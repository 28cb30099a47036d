"""Hard negatives for anchors, by exact integer scores against every row.

Scores are computed by table lookups. A row's components are small integers whose bits are
stored in planes: one byte holds one bit of eight neighbouring dimensions. For each such
group of eight an anchor has a table with the sum of its components over every subset, so a
byte gives what its eight bits add to the score. Planes are then added up with shifts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stageflow.llm.storage import stored
from stageflow.llm.vectors import is_finite, matrix

#: Anchors that are scored in one pass over all rows; their tables take 8 KB each for 64 dimensions.
_ANCHORS = 2048
#: Anchors whose tables stay in a processor's cache, and rows that are looked up at once.
_CACHED, _ROWS = 128, 4096
_NONE = np.iinfo(np.int64).min
#: The bits of every byte, the first dimension's bit first.
_SUBSETS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def pack_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Integers (rows by dimensions) as bytes (rows by planes by groups of eight dimensions),
    lowest bits first, in two's complement."""
    values = np.pad(values, ((0, 0), (0, -values.shape[1] % 8)))
    bits = [np.packbits(((values >> b) & 1).astype(np.uint8), axis=1) for b in range(planes)]
    return np.stack(bits, axis=1)


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    """The integers of :func:`pack_planes`."""
    bits = np.unpackbits(packed, axis=2).astype(np.int64)
    weights = 1 << np.arange(packed.shape[1])
    weights[-1] *= -1
    return np.einsum("rpd,p->rd", bits, weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, the sum of every anchor's components
    whose bits are set."""
    return np.stack([_SUBSETS @ anchors[:, g:g + 8].T for g in range(0, anchors.shape[1], 8)])


def lookup_scores(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """The inner product of each row with each anchor."""
    scores = np.zeros((len(packed), tables.shape[2]), np.int64)
    for plane in reversed(range(packed.shape[1])):
        scores <<= 1
        for group, table in enumerate(tables):
            found = table[packed[:, plane, group]]
            scores += found if plane < packed.shape[1] - 1 else -found
    return scores


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Of each row the ``count`` highest scores and their ids, smaller ids first among equals."""
    order = np.lexsort((ids, ~scores), axis=-1)[..., :count]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


class _Best:
    """The best rows so far for each of many searches."""

    def __init__(self, searches: int, count: int):
        self.scores, self.ids, self.count = np.full((searches, count), _NONE), np.zeros((searches, count), np.int64), count

    def add(self, at: slice, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        """Rows in order of their ids (second axis), for the searches ``at`` (first axis). One
        number holds a score and the row's place, so equal scores have an order."""
        n = len(ids)
        places = np.where(fits, scores * n + np.arange(n - 1, -1, -1), _NONE)
        top = np.argpartition(places, n - self.count, axis=1)[:, -self.count:] if n > self.count else np.broadcast_to(np.arange(n), places.shape)
        found = np.where(np.take_along_axis(fits, top, 1), np.take_along_axis(scores, top, 1), _NONE)
        both = np.concatenate([self.scores[at], found], 1), np.concatenate([self.ids[at], ids[top]], 1)
        self.scores[at], self.ids[at] = _first(*both, self.count)


def _search(anchors: dict[str, np.ndarray], planes: int, positives: int, negatives: int, low: int, high: int):
    """For each partition its best positives of each anchor or, once these are known, its
    best negatives for each of them."""
    known = anchors.get("positive_score")
    searches = positives if known is None else known.shape[1]
    count = positives if known is None else negatives

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cuts = [slice(a, a + _CACHED) for a in range(0, len(anchors["id"]), _CACHED)]
        tables = [subset_sums(anchors["vector"][c]) for c in cuts]
        best = [_Best(len(anchors["id"]), count) for _ in range(1 if known is None else searches)]
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                order = np.argsort(part.column("id").to_numpy(), kind="stable")
                ids, labels = part.column("id").to_numpy()[order], part.column("label").to_numpy()[order]
                packed = np.frombuffer(b"".join(part.column("planes").to_pylist()), np.uint8).reshape(len(ids), planes, -1)[order]
                for cut, table in zip(cuts, tables):
                    scores = np.ascontiguousarray(lookup_scores(table, packed).T)
                    same = anchors["label"][cut, None] == labels
                    if known is None:
                        best[0].add(cut, scores, same & (anchors["id"][cut, None] != ids), ids)
                        continue
                    for k in range(searches):
                        positive = known[cut, k, None]
                        best[k].add(cut, scores, ~same & (low * positive <= 100 * scores) & (100 * scores <= high * positive), ids)
        for k, b in enumerate(best):
            row, place = np.nonzero(b.scores != _NONE)
            yield pa.RecordBatch.from_pydict({"anchor": row, "search": np.full(len(row), k), "id": b.ids[row, place], "score": b.scores[row, place]})

    return run


def _merged(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("anchor", "search").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


_FOUND = "anchor long, search long, id long, score long"
_RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels whose
    score is ``low`` to ``high`` per cent of the positive's.

    ``rows`` have ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` picks anchors among
    them. Each component becomes ``floor(scale * x)``, and a score is the inner product of
    these integers, which must stay below 2 ** 50. An anchor's positives are the ``positives`` other
    rows of its label with the highest scores. Equal scores are taken by smaller ``vec_id``.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id`` and both
    scores. Rows without an id or label, and vectors that are NULL or hold NULL or non-finite
    components, take no part. Shorter vectors end in zeros; an empty one scores 0 with all.
    Rows that repeat an anchor's id are not its positives. No anchors give no rows.

    Every row is scored against every anchor, in blocks: rows stay where they are, and a
    bounded number of anchors at a time is sent to them. Each partition returns its best rows
    only, so neither labels nor copies that hold much of the data gather in one task."""
    valid = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding")))
    longest = F.max(F.size("embedding")).alias("width")
    reach = F.max(F.abs(F.floor(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double")))) * scale))).alias("reach")
    width, largest = valid.agg(longest, reach).first()
    width, planes = max(width or 0, 1), int(largest or 0).bit_length() + 2

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pack_planes(np.floor(scale * matrix(batch.column("embedding"), width)).astype(np.int64), planes)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([p.tobytes() for p in packed], pa.binary())], ["id", "label", "anchor", "planes"])

    chosen = valid.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), "embedding")
    packed = stored(chosen.mapInArrow(pack, "id long, label long, anchor boolean, planes binary"), "bit-planes")
    anchors = packed.where("anchor")
    blocks = math.ceil(anchors.count() / _ANCHORS)
    candidates = packed.select("id", "label", "planes")
    parts = []
    for block in range(blocks):
        table = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().sort_by("id")
        if not table.num_rows:
            continue
        bits = np.frombuffer(b"".join(table.column("planes").to_pylist()), np.uint8).reshape(table.num_rows, planes, -1)
        sent = {"id": table.column("id").to_numpy(), "label": table.column("label").to_numpy(), "vector": unpack_planes(bits)}
        best = _merged(candidates.mapInArrow(_search(sent, planes, positives, negatives, low, high), _FOUND), positives).toArrow()
        anchor, place = best.column("anchor").to_numpy(), best.column("rank").to_numpy() - 1
        ids, scores = np.zeros((table.num_rows, positives), np.int64), np.full((table.num_rows, positives), -1)
        ids[anchor, place], scores[anchor, place] = best.column("id").to_numpy(), best.column("score").to_numpy()
        found = _merged(candidates.mapInArrow(_search({**sent, "positive_score": scores}, planes, positives, negatives, low, high), _FOUND), negatives)
        names = table.select(["id"]).append_column("anchor", pa.array(np.arange(table.num_rows)))
        pairs = pa.table({"anchor": anchor, "search": place.astype(np.int64), "anchor_id": names.column("id").take(pa.array(anchor)), "positive_id": ids[anchor, place], "positive_score": scores[anchor, place]})
        named = found.join(F.broadcast(rows.sparkSession.createDataFrame(pairs)), ["anchor", "search"])
        parts.append(stored(named.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")), "hard-negatives"))
    return reduce(DataFrame.union, parts) if parts else rows.sparkSession.createDataFrame([], _RESULT)
