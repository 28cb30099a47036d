"""Quality selection by importance resampling with hashed n-gram models."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.hashing import WORDS_AND_SIGNS, mix, ngram_hashes, word_hashes
from stageflow.llm.storage import stored

#: Buckets for single words and signs, and as many for pairs of them.
BUCKETS = 1 << 20
#: Standard errors that a ratio must stand out by, for words and for pairs.
DOUBT = (2.5, 6.0)
_AGAIN = np.uint64(0xA5A5A5A5)
_TEXTS = 512
_SEGMENTS = 64


def _mark_repeats(words: np.ndarray, which: np.ndarray) -> np.ndarray:
    """Words that only repeat the one before become marks shared by all words: one mark for
    the first repeat, one for the next two, then for the next four, and so on."""
    again = np.append(False, (words[1:] == words[:-1]) & (which[1:] == which[:-1]))[:len(words)]
    place = np.arange(len(words))
    run = place - np.maximum.accumulate(np.where(again, 0, place))
    return np.where(again, _AGAIN + np.log2(np.maximum(run, 1)).astype(np.uint64), words)


def _features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For some texts at a time, the distinct buckets of the words, signs and pairs of them in
    each text, and the index of each one's text."""
    for k in range(0, len(texts), _TEXTS):
        words, bounds = word_hashes(texts.slice(k, _TEXTS), WORDS_AND_SIGNS)
        which = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        words = _mark_repeats(words, which)
        inside = which[1:] == which[:-1]
        pairs = ngram_hashes(words, 2)[inside]
        bucket = np.append(mix(words) % np.uint64(BUCKETS), pairs % np.uint64(BUCKETS) + np.uint64(BUCKETS)).astype(np.int64)
        once = np.unique(np.append(which, which[1:][inside]) * 2 * BUCKETS + bucket)
        yield once % (2 * BUCKETS), once // (2 * BUCKETS) + k


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many documents, and how many targets, of a partition have each bucket, in segments."""
    counts, texts = np.zeros((2, 2 * BUCKETS), np.int32), np.zeros(2, np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False)
        texts += len(good), good.sum()
        for buckets, which in _features(batch.column("text")):
            for row, some in zip(counts, (buckets, buckets[good[which]])):
                row += np.bincount(some, minlength=len(row)).astype(np.int32)
    parts = counts.reshape(2, _SEGMENTS, -1).transpose(1, 0, 2)
    for k, part in enumerate(parts):
        yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([part.tobytes()]), *[pa.array([n if k == 0 else 0]) for n in texts]], ["segment", "counts", "texts", "targets"])


def _add_segments(group: pa.Table) -> pa.Table:
    total = np.zeros(4 * BUCKETS // _SEGMENTS, np.int64)
    for counts in group.column("counts"):
        total += np.frombuffer(counts.as_buffer(), np.int32)
    return pa.table({"segment": group.column("segment").slice(0, 1), "counts": pa.array([total.tobytes()]),
                     **{c: pa.array([pa.compute.sum(group.column(c)).as_py()]) for c in ("texts", "targets")}})


def learn_log_ratios(docs: DataFrame, targets: DataFrame, max_targets: int = 20_000) -> np.ndarray:
    """The log ratio of target to raw probability for each n-gram bucket.

    The raw model counts all of ``docs``. The target model counts those whose ``doc_id`` is
    in ``targets``, of which a fixed pseudo-random ``max_targets`` are used, so that the ids
    fit a broadcast. A document counts once for each bucket, however often it repeats the
    n-gram. Each ratio is the one closest to 1 that the target count allows within ``DOUBT``
    standard errors, so n-grams too rare to tell weigh nothing. Only the sums for each bucket
    reach the driver."""
    ids = (targets.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("_id")).distinct()
           .orderBy(F.xxhash64("_id"), "_id").limit(max_targets).withColumn("good", F.lit(True)))
    rows = docs.select(F.col("doc_id").cast("long").alias("_id"), F.col("text").cast("string").alias("text")).join(F.broadcast(ids), "_id", "left")
    shape = "segment long, counts binary, texts long, targets long"
    sums = (rows.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(_count_buckets, shape)
            .groupBy("segment").applyInArrow(_add_segments, shape).orderBy("segment").collect())
    texts, good = sum(r["texts"] for r in sums), sum(r["targets"] for r in sums)
    if not good:
        return np.zeros(2 * BUCKETS, np.float32)
    raw, target = np.concatenate([np.frombuffer(r["counts"], np.int64).reshape(2, -1) for r in sums], axis=1)
    expected = raw * (good / texts)
    doubt = np.repeat(DOUBT, BUCKETS)
    middle, width = target + doubt**2 / 2, doubt * np.sqrt(target + doubt**2 / 4)
    return np.log((np.clip(expected, middle - width, middle + width) + 1) / (expected + 1)).astype(np.float32)


def log_weight(docs: DataFrame, ratios: np.ndarray, text: Column) -> Column:
    """The log importance weight of a text: how much likelier the target model makes its
    n-grams than the raw model. Without words it is 0."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        total = np.zeros(len(texts))
        for buckets, which in _features(texts):
            total += np.bincount(which, shared.value[buckets], minlength=len(texts))
        return pa.array(total)

    return weigh(text)


def gumbel_noise(seed: int, *key: Column) -> Column:
    """Gumbel noise that depends on ``seed`` and ``key`` alone, so a retried task repeats it."""
    even = (F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return -F.log(-F.log(even))


def kth_largest(values: DataFrame, k: int, few: int = 10_000) -> float:
    """The ``k``-th largest value of the one double column of ``values``, exactly.

    Each step counts the values in 1,000 ranges and goes on with the range that holds the
    answer; at most ``few`` values reach the driver."""
    name = values.columns[0]
    value = F.col(name)
    low, high, n = values.agg(F.min(name), F.max(name), F.count(name)).first()
    k = min(k, n)
    while n > few and low < high:
        step = (high - low) / 1000
        ranges = F.least(F.floor((value - low) / step), F.lit(999))
        counts = {r["b"]: r for r in values.where(value.between(low, high)).groupBy(ranges.alias("b")).agg(
            F.count(name).alias("n"), F.min(name).alias("low"), F.max(name).alias("high")).collect()}
        for b in sorted(counts, reverse=True):
            if k <= counts[b]["n"]:
                break
            k -= counts[b]["n"]
        if (low, high) == (counts[b]["low"], counts[b]["high"]):
            break
        low, high, n = counts[b]["low"], counts[b]["high"], counts[b]["n"]
    if low == high:
        return low
    return sorted((r[0] for r in values.where(value.between(low, high)).collect()), reverse=True)[k - 1]


def resample(docs: DataFrame, targets: DataFrame, columns: list[str] | None = None, evidence: float = 1.65,
             size: int | None = None, sharpness: float = 20.0, seed: int = 0) -> DataFrame:
    """Draw the documents that read like ``targets`` (``doc_id``), without replacement.

    A document's log importance weight times ``sharpness`` plus Gumbel noise is its key, and
    the ``size`` largest keys are drawn, which samples in proportion to that power of the
    weights. With 1 it is plain importance resampling; larger values leave less to chance. By
    default ``size`` is the number of documents that the raw model does not explain
    ``evidence`` times better than the target model: text that differs from the targets goes
    and the rest stays.

    Returns the drawn rows with their ``columns`` (all by default), plus ``log_weight`` and ``sample_key`` (with
    underscores added where ``docs`` has such names). Rows that share id and text have equal
    keys; all rows at the last key stay. A NULL or empty text has weight 1. Without targets
    every document has weight 1; no rows give no rows."""
    weight, key = _free(docs, "log_weight"), _free(docs, "sample_key")
    text = F.col("text").cast("string")
    ratios = learn_log_ratios(docs, targets)
    noise = gumbel_noise(seed, F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64(text))
    weighed = docs.withColumn(weight, log_weight(docs, ratios, text)).withColumn(key, F.col(weight) * sharpness + noise)
    scored = stored(weighed.select(*(docs.columns if columns is None else columns), weight, key), "weighed-documents")
    if size is None:
        size = scored.where(F.col(weight) >= -math.log(evidence)).count()
    if size <= 0:
        return scored.where(F.lit(False))
    return scored.where(F.col(key) >= kth_largest(scored.select(key), size))


def _free(docs: DataFrame, name: str) -> str:
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name
