"""Benchmark decontamination by greedy string tiling."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.hashing import WORDS_AND_SIGNS, ngram_hashes, word_hashes

SEED_WORDS = 5
#: Letters, digits and non-ASCII bytes; signs only part words.
_WORDS = np.where(WORDS_AND_SIGNS == 1, 1, 0).astype(np.uint8)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TILES = "array<struct<item_id: bigint, coverage: double, tiles: int, item_words: int>>"


def _rolling(words: np.ndarray, free: np.ndarray, length: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Karp-Rabin hashes of all windows of ``length`` words without a marked word, and
    where they start. Hashes of two sequences compare if ``width`` is the same."""
    if len(words) < length:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers = np.cumprod(np.full(width, _FACTOR, np.uint64), dtype=np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words * powers[:len(words)], dtype=np.uint64))
    taken = np.append(0, np.cumsum(~free))
    at = np.flatnonzero(taken[length:] == taken[:-length])
    return (sums[at + length] - sums[at]) * powers[width - 1 - at], at


def tile(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences: mark the longest common passage of
    unmarked words in both, again and again while one of ``least`` words is left. Returns
    (start in item, start in text, length) in the order found."""
    free, there, found = np.ones(len(item), bool), np.ones(len(text), bool), []
    width = max(len(item), len(text))

    def common(length: int) -> tuple[int, int] | None:
        a, at = _rolling(item, free, length, width)
        b, bt = _rolling(text, there, length, width)
        for k in np.flatnonzero(np.isin(a, b)):
            for j in bt[b == a[k]]:
                if np.array_equal(item[at[k]:at[k] + length], text[j:j + length]):
                    return int(at[k]), int(j)
        return None

    top = min(len(item), len(text))
    while top >= least and (best := common(least)):
        low, high = least, top
        while low < high:
            middle = (low + high + 1) // 2
            if hit := common(middle):
                low, best = middle, hit
            else:
                high = middle - 1
        i, j = best
        free[i:i + low], there[j:j + low] = False, False
        found.append((i, j, low))
        top = low
    return found


class BenchmarkBlock:
    """Some benchmark items with an index from their seeds of ``SEED_WORDS`` words."""

    def __init__(self, ids: list[int | None], texts: list[str], threshold: float):
        words, bounds = word_hashes(pa.array(texts, pa.string()), _WORDS)
        self.ids, self.threshold = ids, threshold
        self.words = [words[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        seeds = [ngram_hashes(w, SEED_WORDS) for w in self.words]
        owner = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
        seeds = np.concatenate([np.zeros(0, np.uint64), *seeds])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.owner = seeds[order], owner[order]

    def match(self, texts: pa.Array) -> pa.Array:
        words, bounds = word_hashes(texts, _WORDS)
        grams = ngram_hashes(words, SEED_WORDS)
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        if len(self.seeds) and len(grams):
            place = np.minimum(np.searchsorted(self.seeds, grams), len(self.seeds) - 1)
            hits = np.flatnonzero(self.seeds[place] == grams)
            which = np.searchsorted(bounds, hits, "right") - 1
            inside = hits + SEED_WORDS <= bounds[which + 1]
            hits, which = hits[inside], which[inside]
            for doc in np.unique(which):
                found[doc] = self._items(words[bounds[doc]:bounds[doc + 1]], hits[which == doc] - bounds[doc], grams[hits[which == doc]])
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32()), ("item_words", pa.int32())])))

    def _items(self, text: np.ndarray, at: np.ndarray, grams: np.ndarray) -> list[dict]:
        low, high = np.searchsorted(self.seeds, grams), np.searchsorted(self.seeds, grams, "right")
        starts = np.repeat(at, high - low)
        items = np.concatenate([self.owner[a:b] for a, b in zip(low, high)])
        rows = []
        for k in np.unique(items):
            item = self.words[k]
            near = np.zeros(len(text) + 1, np.int64)
            mine = np.unique(starts[items == k])
            np.add.at(near, mine, 1)
            np.add.at(near, mine + SEED_WORDS, -1)
            seen = np.flatnonzero(np.cumsum(near)[:-1] > 0)
            if len(seen) < self.threshold * len(item):
                continue
            # words outside any seed can be in no tile; one word that no item has keeps passages apart
            breaks = np.flatnonzero(np.diff(seen) > 1) + 1
            rest = np.insert(text[seen], breaks, np.uint64(0))
            tiles = tile(item, rest)
            coverage = sum(n for _, _, n in tiles) / len(item)
            if coverage >= self.threshold:
                rows.append({"item_id": self.ids[k], "coverage": coverage, "tiles": len(tiles), "item_words": len(item)})
        return rows


def _blocks(benchmark: DataFrame, threshold: float, block_bytes: int):
    """The benchmark in blocks of about ``block_bytes`` of text, one at a time."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = size // block_bytes + 1
    for k in range(count):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).distinct().orderBy("item_id", "text").collect()
        yield BenchmarkBlock([r["item_id"] for r in part], [r["text"] for r in part], threshold)


def _matches(docs: DataFrame, block: BenchmarkBlock) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(block)

    @F.arrow_udf(_TILES)
    def match(texts: pa.Array) -> pa.Array:
        return shared.value.match(texts)

    return match(F.col("text").cast("string"))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, block_bytes: int = 8 << 20) -> DataFrame:
    """The documents that hold at least ``threshold`` of a benchmark item's words.

    A document and an item meet where they share five words on end, in lower case and
    without signs. Greedy string tiling then marks their longest common passages, none of
    them overlapping, and the marked share of the item counts, so that a passage whose parts
    were put in another order is found too. All documents are matched against the benchmark
    in blocks of about ``block_bytes``, each sent to every task.

    Returns ``doc_id``, ``item_id``, ``coverage`` (0 to 1), ``tiles`` and ``item_words``, one row
    per document row and item. Items of fewer than five words match nothing; NULL texts
    neither. An item without an id is reported with a NULL ``item_id``. An empty table gives no rows."""
    found = [docs.select("doc_id", F.explode(_matches(docs, b)).alias("m")).select("doc_id", "m.*") for b in _blocks(benchmark, threshold, block_bytes)]
    return reduce(DataFrame.unionByName, found)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.5, block_bytes: int = 8 << 20) -> DataFrame:
    """The rows of ``docs`` without those that :func:`contaminated_documents` reports."""
    for block in _blocks(benchmark, threshold, block_bytes):
        docs = docs.where(F.size(_matches(docs, block)) == 0)
    return docs
