"""Near-duplicate classes by an exact Jaccard join over the word shingles of documents.

A distinct set of shingles is a node, named by a 64-bit digest, so exact copies never meet
each other. Two sets of the wanted similarity share one of their rarest shingles (the
prefix). Sets that share one meet first in a star: each is compared with the most typical
set among those it shares with. What this leaves apart is compared in tiles, one for each
group of shingles that the same sets share and band of set sizes, where hashed bitmaps bound the overlap from above.
The sorted sets themselves decide every link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from stageflow.llm.components import connected_components
from stageflow.llm.hashing import mix, shingle_sets
from stageflow.llm.membership import may_hold
from stageflow.llm.storage import stored

#: Texts whose sets are in memory at once.
_TEXTS = 512
#: A set's bitmap: one bit for each shingle, in this many 64-bit words.
_WORDS = 16
#: A shingle is common when this share of all documents has it.
COMMON = 0.0005
#: Prefixes are longer than needed by a shingle for this many in the set, and similar sets
#: then share as many more. That keeps out sets that have a few shingles in common by chance.
_MORE = 20
#: Prefix shingles that this many sets share are merged when nearly the same sets share them.
_WIDE = 16
_HELD = 1 << 20
_MEMBERS = 1 << 16
_FILTER_WORDS = 1 << 20


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, list[np.ndarray], np.ndarray, np.ndarray]]:
    """For some texts at a time: the first one's index, their sets, and sizes and digests."""
    for k in range(0, len(texts), _TEXTS):
        sets = shingle_sets(texts.slice(k, _TEXTS), words)
        sizes = np.array([len(s) for s in sets], np.int64)
        sums = np.append(np.uint64(0), np.cumsum(mix(np.concatenate(sets) ^ np.uint64(0x5EED)), dtype=np.uint64))
        ends = np.cumsum(sizes)
        yield k, sets, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _bitmaps(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    bits = np.zeros((len(sets), _WORDS * 64), bool)
    bits[np.repeat(np.arange(len(sets)), sizes), (np.concatenate(sets) % np.uint64(_WORDS * 64)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def _add_counts(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(values, return_inverse=True)
    return unique, np.bincount(place, counts, len(unique)).astype(np.int64)


def _describe(words: int):
    """A row for each text, and one for each partition with the shingles common in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often, counts, texts = np.zeros(0, np.uint64), np.zeros(0, np.int64), 0
        for batch in batches:
            for k, sets, sizes, nodes in _sets(batch.column("text"), words):
                maps = _bitmaps(sets, sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(k, len(sets)), batch.column("text_hash").slice(k, len(sets)), pa.array(nodes), pa.array(sizes), *map(pa.array, maps.T.copy()), pa.nulls(len(sets), pa.binary()), pa.nulls(len(sets), pa.binary())], _COLUMNS)
                _, one = np.unique(nodes, return_index=True)
                values, n = np.unique(np.concatenate([sets[i] for i in one]), return_counts=True)
                often, counts = _add_counts(np.append(often, values[n > 1]), np.append(counts, n[n > 1]))
                texts += len(sets)
        common = counts >= max(4, COMMON * texts)
        lone = [pa.array([None], pa.int64())] * (_WORDS + 4)
        yield pa.RecordBatch.from_arrays([*lone, pa.array([often[common].tobytes()]), pa.array([counts[common].tobytes()])], _COLUMNS)

    return run


_BITS = [f"bits{i}" for i in range(_WORDS)]
_COLUMNS = ["doc_id", "text_hash", "node", "n_shingles", *_BITS, "common", "counts"]
_DESCRIBED = ", ".join(f"{c} long" for c in _COLUMNS[:-2]) + ", common binary, counts binary"


def _unpack_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for values, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(values, np.int64)), pa.array(np.frombuffer(counts, np.int64))], ["shingle", "n"])


def _common_shingles(described: DataFrame, documents: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that many documents share, sorted, and their counts. There are at most
    ``1 / COMMON`` times as many as a document has on average."""
    packed = described.where("common is not null").select("common", "counts")
    rows = packed.mapInArrow(_unpack_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    table = rows.where(F.col("n") >= max(4, COMMON * documents)).toArrow()
    values = table.column("shingle").to_numpy().astype(np.int64).view(np.uint64)
    order = np.argsort(values)
    return values[order], table.column("n").to_numpy()[order].astype(np.int64)


def _prefixes(words: int, percent: int, blocks: int, common: tuple[np.ndarray, np.ndarray]):
    """The rarest shingles of each set, packed by the range their hash is in. A shingle held
    by very many sets is spread over several groups, numbered from 0; others have -1."""
    values, counts = common
    rank = np.empty(len(values), np.int64)
    rank[np.lexsort((values, counts))] = np.arange(1, len(values) + 1)
    parts = np.where(counts > _MEMBERS, -(-counts // _MEMBERS), 1)
    shift = np.uint64(64 - int(math.log2(blocks)))

    def pack(keys: list[np.ndarray], nodes: list[np.ndarray], split: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        key, node, part = np.concatenate(keys), np.concatenate(nodes), np.concatenate(split)
        part = np.where(part > 1, node % np.maximum(part, 1), -1)
        block = (key >> shift).astype(np.int64)
        order = np.lexsort((part, block))
        key, node, part, block = key[order], node[order], part[order], block[order]
        at = np.flatnonzero(np.append(True, (block[1:] != block[:-1]) | (part[1:] != part[:-1])))
        ends = np.append(at[1:], len(key))
        yield pa.RecordBatch.from_arrays(
            [pa.array(block[at]), pa.array(part[at]), pa.array([key[a:b].tobytes() for a, b in zip(at, ends)], pa.binary()),
             pa.array([node[a:b].tobytes() for a, b in zip(at, ends)], pa.binary())], ["block", "part", "keys", "nodes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, nodes, split, held = [], [], [], 0
        for batch in batches:
            for _, sets, sizes, digests in _sets(batch.column("text"), words):
                for i in np.unique(digests, return_index=True)[1]:
                    s, n = sets[i], sizes[i]
                    if not n:
                        continue
                    length = int(n - -(-percent * n // 100) + 1 + n // _MORE)
                    place = np.minimum(np.searchsorted(values, s), max(len(values) - 1, 0))
                    shared = values[place] == s if len(values) else np.zeros(n, bool)
                    if shared.any():
                        order = np.argsort(np.where(shared, rank[place], 0), kind="stable")[:length]
                        s, many = s[order], np.where(shared, parts[place], 1)[order]
                    else:
                        s, many = s[:length], np.ones(length, np.int64)
                    keys.append(s), nodes.append(np.full(length, digests[i])), split.append(many)
                    held += length
                if held > _HELD:
                    yield from pack(keys, nodes, split)
                    keys, nodes, split, held = [], [], [], 0
        if held:
            yield from pack(keys, nodes, split)

    return run


def _meet(group: pa.Table) -> pa.Table:
    """The sets that share a prefix shingle with another, from one range of hashes."""
    key = np.concatenate([np.frombuffer(x, np.uint64) for x in group.column("keys").to_pylist()])
    node = np.concatenate([np.frombuffer(x, np.int64) for x in group.column("nodes").to_pylist()])
    order = np.lexsort((node, key))
    key, node = key[order], node[order]
    new = np.append(True, (key[1:] != key[:-1]) | (node[1:] != node[:-1]))
    key, node = key[new], node[new]
    if group.column("part")[0].as_py() < 0:
        same = key[1:] == key[:-1]
        several = np.append(same, False) | np.append(False, same)
        key, node = key[several], node[several]
    return pa.table({"key": key.view(np.int64), "node": node})


def _filter_bits(nodes: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has a bit for each of ``nodes``."""
    slot = F.pmod("node", F.lit(_FILTER_WORDS * 64))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int"))
    rows = nodes.select(F.floor(slot / 64).alias("word"), bit.alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(_FILTER_WORDS, np.int64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return words


def _wanted_sets(docs: DataFrame, nodes: DataFrame, words: int) -> DataFrame:
    """The sorted shingle hashes of each of ``nodes``."""
    wanted = docs.sparkSession.sparkContext.broadcast(_filter_bits(nodes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, sets, _, digests in _sets(batch.column("text"), words):
                slot = digests % (_FILTER_WORDS * 64)
                hit = np.flatnonzero((wanted.value[slot // 64] >> (slot % 64)) & 1)
                new = [i for i in hit if digests[i] not in seen and not seen.add(digests[i])]
                yield pa.RecordBatch.from_arrays([pa.array(digests[new]), pa.array([sets[i].tobytes() for i in new], pa.binary())], ["node", "shingles"])

    found = docs.select("text").mapInArrow(run, "node long, shingles binary").join(nodes, "node", "left_semi")
    return stored(found.dropDuplicates(["node"]), "shingle-sets", "none")


@F.arrow_udf(LongType())
def _shared(a: pa.Array, b: pa.Array) -> pa.Array:
    def count(x: bytes, y: bytes) -> int:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        place = np.minimum(np.searchsorted(x, y), len(x) - 1)
        return int((x[place] == y).sum())

    return pa.array([count(x.as_py(), y.as_py()) for x, y in zip(a, b)], pa.int64())


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose sets are similar enough."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", ((F.length("x") + F.length("y")) / 8).cast("long").alias("total"), _shared("x", "y").alias("shared"))
    return stored(both.where((100 + percent) * F.col("shared") >= percent * F.col("total")).select("a", "b"), "links")


def _may_link(percent: int) -> Column:
    """Whether sizes and bitmaps of ``x`` and ``y`` leave room for the wanted similarity: each
    bit that only one set has stands for a shingle that the other lacks."""
    def only(x: str, y: str) -> Column:
        return reduce(Column.__add__, [F.bit_count(F.col(f"{x}.{c}").bitwiseAND(F.bitwise_not(F.col(f"{y}.{c}")))) for c in _BITS])

    n, m = F.col("x.n_shingles"), F.col("y.n_shingles")
    most = F.least(n - only("x", "y"), m - only("y", "x"))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * most >= percent * (n + m))


def _possible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) that may link by their sizes and bitmaps."""
    x, y = nodes.alias("x"), nodes.alias("y")
    met = pairs.join(x, F.col("a") == F.col("x.node")).join(y, F.col("b") == F.col("y.node"))
    return met.where(_may_link(percent)).select("a", "b")


def _merged_keys(shared: DataFrame) -> DataFrame:
    """The prefix shingles of ``shared`` with one key for all that the same sets share, and for
    those among ``_WIDE`` sets or more that nearly the same sets share; ``weight`` tells how many
    of them a set has. A passage in two texts is then one key, however long it is, and so are
    most shingles of a family of versions. Sets that share a shingle always share its key, and
    the smaller of their weights, summed over keys, is never less than the shingles they share."""
    least = [F.min(F.xxhash64("node", F.lit(i))) for i in range(2)]
    merged = F.when(F.count("node") >= _WIDE, F.xxhash64(*least)).otherwise(F.bit_xor(F.xxhash64("node")))
    keys = stored(shared.groupBy("key").agg(merged.alias("merged"), F.count("node").alias("n")).where("n > 1").drop("n"), "merged-keys")
    rows = shared.join(keys, "key").groupBy(F.col("merged").alias("key"), "node").agg(F.count(F.lit(1)).alias("weight"))
    return stored(rows, "merged-shingles")


def _stars(shared: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Each set with the most typical of the sets it shares a prefix shingle with: the one
    with the largest part of its prefix shared."""
    prefix = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1 + F.floor(F.col("n_shingles") / _MORE)
    typical = nodes.select("node", (F.col("held") / prefix).alias("share"))
    best = F.max(F.struct("share", "node")).alias("best")
    centre = stored(shared.join(typical, "node").groupBy("key").agg(best), "centres")
    pairs = shared.join(centre, "key").groupBy("node").agg(F.max("best").alias("best"))
    return pairs.select(F.col("node").alias("a"), F.col("best.node").alias("b")).where("a <> b")


def _least_shared(percent: int) -> Column:
    """How many prefix shingles a set shares at least with any that is similar enough."""
    return F.floor(F.ceil(F.col("n_shingles") * percent / 100) / _MORE) + 1


def _tiles(shared: DataFrame, nodes: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in different components that share enough prefix shingles and may link.
    Similar sets are in the same band of sizes or in neighbouring ones, so each band is in two
    tiles; a pair meets in that of its higher band. Prefixes are longer than needed by a
    shingle for every ``_MORE``, so similar sets share one, and as many more as the smaller
    set's prefix has: long texts with a few common passages never get as far as their sets."""
    placed = stored(shared.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node")), "labelled-keys")
    apart = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    met = stored(placed.join(stored(apart, "open-keys"), "key").select("key", "weight", "node", "component"), "open-shingles")
    enough = met.groupBy("node").agg(F.sum("weight").alias("met")).join(nodes, "node").where(F.col("met") >= _least_shared(percent)).drop("met", "held")
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / -math.log(percent / 100)).cast("long")
    tiles = stored(met.join(enough, "node").withColumn("band", band).withColumn("tile", F.explode(F.array(F.col("band"), F.col("band") + 1))), "tiles")
    x, y = tiles.alias("x"), tiles.alias("y")
    met = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.tile") == F.col("y.tile")) & (F.col("x.tile") == F.greatest("x.band", "y.band"))
                 & (F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component")) & _may_link(percent))
    smaller = F.least("x.n_shingles", "y.n_shingles").alias("smaller")
    pairs = met.groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"), smaller).agg(F.sum(F.least("x.weight", "y.weight")).alias("held"))
    return pairs.where(F.col("held") > F.floor(F.col("smaller") / _MORE)).select("a", "b")


def near_duplicate_classes(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """The class of near-duplicates that each document belongs to.

    A document's set holds its distinct runs of ``words`` words (a shorter text is one run),
    A-Z lower-cased. Two documents link when their sets share at least ``percent`` per cent of
    their union, and a class is all that links reach.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the
    smallest ``doc_id`` of the class. A text that is NULL or has no words has no shingles and
    is its own class. A NULL ``doc_id`` never names a class of several ids. No rows give no rows."""
    return _named_texts(docs, percent, words).drop("text_hash")


def _text_hash(docs: DataFrame) -> Column:
    """Tells rows with the same id and different texts apart."""
    return F.xxhash64(docs["text"].cast("string"))


def _named_texts(docs: DataFrame, percent: int, words: int) -> DataFrame:
    """The rows of :func:`near_duplicate_classes` with a hash of each text as ``text_hash``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), _text_hash(docs).alias("text_hash"))
    described = stored(texts.mapInArrow(_describe(words), _DESCRIBED), "shingle-signatures")
    rows = described.where("node is not null")
    documents, shingles = rows.agg(F.count("node"), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    common = _common_shingles(described, documents)
    blocks = 1 << max(6, math.ceil(math.log2(1 + shingles * (100 - percent) / 100 / _HELD)))
    packed = texts.select("text").mapInArrow(_prefixes(words, percent, blocks, common), "block long, part long, keys binary, nodes binary")
    shared = stored(packed.groupBy("block", "part").applyInArrow(_meet, "key long, node long"), "shared-shingles")

    held = shared.groupBy("node").agg(F.count("key").alias("held"))
    sizes = rows.where("n_shingles > 0").groupBy("node").agg(F.first("n_shingles").alias("n_shingles"))
    close = stored(held.join(sizes, "node").where(F.col("held") >= _least_shared(percent)).select("node", "held"), "meeting-sets")
    nodes = stored(rows.select("node", "n_shingles", *_BITS).join(close, "node").dropDuplicates(["node"]), "meeting-bitmaps")
    shared = _merged_keys(stored(shared.join(close.select("node"), "node"), "close-shingles"))
    sets = _wanted_sets(texts, nodes.select("node"), words)
    links = _links(_possible(_stars(shared, nodes, percent), nodes, percent), sets, percent)
    more = _links(_tiles(shared, nodes, connected_components(links), percent), sets, percent)
    labels = connected_components(links.union(more))

    known = rows.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("least")).join(labels, "node", "left")
    classes = stored(known.withColumn("component", F.coalesce("component", "node")), "classes")
    least = stored(classes.groupBy("component").agg(F.min("least").alias("component_id")), "class-names")
    named = stored(classes.join(least, "component").select("node", "component_id"), "named-sets")
    linked = rows.where("n_shingles > 0").join(named, "node").select("doc_id", "n_shingles", "component_id", "text_hash")
    return linked.union(rows.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"), "text_hash"))


def drop_near_duplicates(docs: DataFrame, percent: int = 75, words: int = 5) -> DataFrame:
    """The rows of ``docs`` that name their class, with all their columns: of each class of
    near-duplicates the smallest ``doc_id`` stays. Rows with a NULL id stay. Rows with the same
    id and different texts are judged each by its own text."""
    others = stored(_named_texts(docs, percent, words).where("doc_id <> component_id").select("doc_id", "text_hash").distinct(), "near-duplicates")
    same = (docs["doc_id"].cast("long") == others["doc_id"]) & (_text_hash(docs) == others["text_hash"])
    suspect = F.coalesce(may_hold(others.select("text_hash"))(_text_hash(docs)), F.lit(False))
    return docs.where(~suspect).union(docs.where(suspect).join(others, same, "left_anti"))
