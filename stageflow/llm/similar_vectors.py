"""Near-duplicate embeddings found by sorting them along random hashes.

Each pass gives every vector a string of random hyperplane bits and sorts by it, so that
vectors at a small angle, which share most bits, often stand close together. Each is compared
with the next ones in that order; pairs that are similar enough are links, and links of all
passes together make classes. Within a class every pair is then compared, so that the numbers
of links are exact. Equal vectors count as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.components import connected_components
from stageflow.llm.storage import stored
from stageflow.llm.vectors import is_finite, matrix

#: Vectors that each one is compared with in a pass, at least.
WINDOW = 64
#: Chance that a pair at the threshold itself is found in one of the passes; closer pairs have more.
RECALL = 0.995
_BITS = 63
#: Vectors of a class that are compared in one block, and vectors in a group of small classes.
_TILE, _GROUP = 1024, 8192


def _passes(vectors: int, least: float) -> int:
    """How many passes find a pair at the threshold with the chance ``RECALL``.

    Vectors that agree on ``b`` bits stand within a window when about ``vectors / 2 ** b`` do."""
    bits = math.log2(max(vectors / WINDOW, 1))
    chance = (1 - math.acos(least) / math.pi) ** bits
    return 1 if chance == 1 else math.ceil(math.log(1 - RECALL) / math.log(1 - chance))


def _hash(width: int, passes: int):
    """One number for each pass, whose bits say on which side of random planes a vector is."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(width).standard_normal((width, passes * _BITS))
        for batch in batches:
            rows = matrix(batch.column("embedding"), width)
            unit = rows / np.abs(rows).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            sides = (unit @ planes > 0).reshape(len(rows), passes, _BITS)
            keys = sides @ (1 << np.arange(_BITS - 1, -1, -1))
            yield pa.RecordBatch.from_arrays([
                *batch.columns[:3], pa.array([u.tobytes() for u in unit], pa.binary()),
                pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * passes, keys.ravel())], ["node", "label", "copies", "unit", "keys"])

    return run


def _units(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def _roots(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that links reach from each of ``count`` rows."""
    root = np.arange(count)
    while True:
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        root = root[root]
        if (root == before).all():
            return root


def _neighbours(least: float):
    """Links among vectors that stand close together in the order given. Of the vectors that
    links connect in one batch, each is paired with the first only."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([*([last] if last else []), batch])
            nodes, labels, units = table.column("node").to_numpy(), table.column("label").to_numpy(), _units(table.column("unit"))
            pairs = []
            for k in range(0, len(nodes), WINDOW):
                close = units[k:k + WINDOW] @ units[k:k + 2 * WINDOW].T >= least
                i, j = np.nonzero(close & (labels[k:k + WINDOW, None] == labels[k:k + 2 * WINDOW]))
                pairs.append((i[i < j] + k, j[i < j] + k))
            root = _roots(len(nodes), *map(np.concatenate, zip(*pairs)))
            linked = np.flatnonzero(root != np.arange(len(nodes)))
            yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])
            last = batch.slice(max(batch.num_rows - WINDOW, 0))

    return run


def _count_links(least: float):
    """For each vector the copies of others that it links with, in one block of pairs."""
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("component", "ascending"), ("block", "ascending")])
        nodes, copies, block, component = (group.column(c).to_numpy() for c in ("node", "copies", "block", "component"))
        units, links = _units(group.column("unit")), np.zeros(len(nodes), np.int64)
        cuts = np.flatnonzero(np.diff(component)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(units)]):
            middle = a + int(np.searchsorted(block[a:b], block[b - 1]))
            if middle == a:
                close = units[a:b] @ units[a:b].T >= least
                np.fill_diagonal(close, False)
                links[a:b] = close @ copies[a:b]
            else:
                close = units[a:middle] @ units[middle:b].T >= least
                links[a:middle], links[middle:b] = close @ copies[middle:b], copies[a:middle] @ close
        return pa.table({"node": nodes, "links": links})

    return run


def _link_counts(nodes: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The exact number of links of each vector that has any, by comparing all pairs of its
    class. Large classes are cut into blocks and each pair of blocks is a task of its own;
    small classes share tasks."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    members = stored(nodes.select("node", "copies", "unit").join(labels, "node").join(sizes, "component"), "class-members")
    groups = math.ceil(members.count() / _GROUP)
    blocks = F.ceil(F.col("size") / _TILE).cast("int")
    mine = F.pmod(F.xxhash64("node"), blocks).cast("int")
    tiles = members.withColumn("block", mine).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    shared = F.when(F.col("size") <= _TILE, F.pmod(F.xxhash64("component"), F.lit(max(groups, 1)))).otherwise(F.col("component"))
    keys = [(F.col("size") > _TILE).alias("large"), shared.alias("class"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")]
    placed = tiles.select(*keys, "component", "block", "node", "copies", "unit")
    counted = placed.groupBy("large", "class", "low", "high").applyInArrow(_count_links(least), "node long, links long")
    return counted.groupBy("node").agg(F.sum("links").alias("links"))


def similar_vectors(rows: DataFrame, least: float = 0.93) -> DataFrame:
    """The class of near-duplicates of every vector, with its number of links.

    ``rows`` have ``vec_id``, ``embedding`` and ``label``. Two vectors link when their labels
    are equal and not NULL and their cosine, in double precision, is ``least`` or more; a class
    is all that links reach. Links below ``least`` are never made. A pair that is linked through
    no others is found with a chance of ``RECALL`` or more, from which the number of passes
    follows; once a class is found, all links in it count.

    Returns one row per row: ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` of the class) and ``kept``, true for that one.
    Vectors that are NULL, empty or zero, or hold NULL or non-finite components, link with
    nothing, and neither do those without an id. Shorter vectors end in zeros. Rows that repeat
    an id are taken for one vector with the links of all. No rows give no rows."""
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    usable &= F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    digest = [F.xxhash64("label", "embedding"), F.xxhash64("embedding", "label")]
    named = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", *[F.when(usable, d).alias(n) for d, n in zip(digest, ("h1", "h2"))])
    valid = named.where("h1 is not null")
    distinct = stored(valid.groupBy("h1", "h2").agg(
        F.min("vec_id").alias("node"), F.first("label").alias("label"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")), "distinct-vectors")
    per_label = distinct.groupBy("label").agg(F.count(F.lit(1)).alias("n"), F.max(F.size("embedding")).alias("width"))
    most, width = per_label.agg(F.max("n"), F.max("width")).first()
    passes = _passes(most or 0, least)

    nodes = stored(distinct.select("node", "label", "copies", "embedding").mapInArrow(
        _hash(width or 1, passes), "node long, label long, copies long, unit binary, keys array<long>"), "vector-hashes")
    found = []
    for k in range(passes):
        order = ["label", "key", "tie"]
        hashed = nodes.select("node", "label", "unit", F.col("keys")[k].alias("key"), F.xxhash64("node", F.lit(k)).alias("tie"))
        placed = hashed.repartitionByRange(*order).sortWithinPartitions(*order).select("node", "label", "unit")
        found.append(stored(placed.mapInArrow(_neighbours(least), "a long, b long"), "vector-links"))
    labels = connected_components(reduce(DataFrame.union, found))

    counts = _link_counts(nodes, labels, least)
    known = distinct.select("h1", "h2", "node", "copies").join(labels, "node", "left").join(counts, "node", "left")
    linked = known.select("h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    joined = named.select("vec_id", "h1", "h2").join(linked, ["h1", "h2"], "left")
    return joined.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
