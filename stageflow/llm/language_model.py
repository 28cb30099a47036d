"""Log-probabilities of texts under a word n-gram model, walked as a weighted automaton.

The states are the n-grams that the training texts have, up to one word shorter than the model's
order; a state stands for the last words read. It has an arc for every word that followed them,
with that word's smoothed probability. For any other word the walk takes the state's failure
arc, at its price, to the state without the oldest word.

The whole automaton never has to be in one place. Texts are stored as tokens in chunks. Each
chunk sends its distinct n-grams, by ranges of their hashes, to where they are counted over all
chunks, gets the sums back in the order it sent them, and builds from these the part of the
automaton that its own texts walk through.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.hashing import ngram_hashes, word_hashes
from stageflow.llm.storage import stored

ORDER = 3
#: What single words give up to unknown ones, and a state seen once to the next shorter one.
DISCOUNT = 0.75
#: How the share that goes to the shorter state falls with the number of times a state was seen.
DECAY = 0.1
_END = np.uint64(0xE0D00)
_CHUNK_BYTES = 8 << 20
_HELD = 1 << 21
_BLOCK_BYTES = 16 << 20
#: The lowest byte of a word's hash is left out, which makes stored words smaller.
_WORD_BITS = np.uint64(0xFFFFFFFFFFFFFF00)
_LANE = 512


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words with an end after each text, and where each text begins (one
    more at the end)."""
    words, bounds = word_hashes(texts)
    return np.insert(words & _WORD_BITS, bounds[1:], _END), bounds + np.arange(len(bounds))


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in runs of about ``_CHUNK_BYTES`` of text."""
    sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // _CHUNK_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield batch.slice(a, b - a)


def _add(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(values, return_inverse=True)
    return unique, np.bincount(place, counts, len(unique)).astype(np.int64)


def _pressed(*columns: np.ndarray) -> bytes:
    """Arrays of any lengths as compressed bytes, those of equal weight together."""
    planes = b"".join(c.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes() for c in columns)
    return np.array([len(c) for c in columns], np.int64).tobytes() + pa.compress(planes, "zstd", asbytes=True)


def _unpressed(body: bytes, *kinds: type) -> list[np.ndarray]:
    lengths, widths = np.frombuffer(body, np.int64, len(kinds)), [np.dtype(k).itemsize for k in kinds]
    planes = np.frombuffer(pa.decompress(body[8 * len(kinds):], int(lengths @ widths), "zstd", asbytes=True), np.uint8)
    parts = np.split(planes, np.cumsum(lengths * widths)[:-1])
    return [np.ascontiguousarray(p.reshape(w, n).T).reshape(-1).view(k) for p, w, n, k in zip(parts, widths, lengths, kinds)]


@dataclass
class _Texts:
    """The texts of a chunk as tokens. ``held_out`` is 2 where it is NULL."""

    ids: np.ndarray
    valid: np.ndarray
    held_out: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, chunk: pa.RecordBatch) -> _Texts:
        tokens, bounds = _tokens(chunk.column("text"))
        words, place, counts = np.unique(tokens, return_inverse=True, return_counts=True)
        frequent = np.argsort(-counts, kind="stable")
        rank = np.empty(len(words), np.uint32)
        rank[frequent] = np.arange(len(words))
        ids = chunk.column("doc_id")
        return cls(ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False),
                   chunk.column("held_out").cast(pa.int8()).fill_null(2).to_numpy(), np.diff(bounds), words[frequent], rank[place])

    @classmethod
    def read(cls, body: bytes) -> _Texts:
        return cls(*_unpressed(body, np.int64, np.bool_, np.int8, np.int64, np.uint64, np.uint32))

    def pressed(self) -> bytes:
        return _pressed(self.ids, self.valid, self.held_out, self.lengths, self.words, self.place)

    def teaches(self) -> np.ndarray:
        """Whether each token belongs to a training text."""
        return np.repeat(self.held_out == 0, self.lengths)


def _write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = TaskContext.get().partitionId() << 32
    for batch in batches:
        for chunk in _chunks(batch):
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([name]), "body": pa.array([_Texts.of(chunk).pressed()], pa.binary())})
            name += 1


def _block_rows(shift: np.uint64, keys: np.ndarray, counts: np.ndarray) -> tuple[list[int], list[bytes]]:
    """Sorted keys, as differences, and their counts, cut where the bits above ``shift`` change."""
    if not len(keys):
        return [], []
    blocks, at = np.unique(keys >> shift, return_index=True)
    parts = zip(np.split(keys, at[1:]), np.split(counts, at[1:]))
    return blocks.tolist(), [_pressed(np.diff(k, prepend=np.uint64(0)), c) for k, c in parts]


def _read_block(bodies: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray]:
    """How many keys each part has, and all keys and counts on end."""
    parts = [_unpressed(b, np.uint64, np.int64) for b in bodies]
    return [len(k) for k, _ in parts], np.concatenate([np.cumsum(k, dtype=np.uint64) for k, _ in parts]), np.concatenate([c for _, c in parts])


def _count_words(shift: np.uint64):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            for body in batch.column("body"):
                texts = _Texts.read(body.as_py())
                new = np.bincount(texts.place, texts.teaches(), len(texts.words)).astype(np.int64)
                words, counts = _add(np.append(words, texts.words[new > 0]), np.append(counts, new[new > 0]))
                if len(words) > _HELD:
                    yield _rows(*_block_rows(shift, words, counts))
                    words, counts = words[:0], counts[:0]
        yield _rows(*_block_rows(shift, words, counts))

    return run


def _merge_words(group: pa.Table) -> pa.Table:
    _, words, counts = _read_block(group.column("body").to_pylist())
    return pa.table({"distinct": [len(np.unique(words))], "tokens": [int(counts.sum())]})


def key_bits(size: int) -> int:
    """How many bits tell n-grams apart in ``size`` bytes of text, two of them by the number of
    words: so many that one which no text has is taken for another with a chance of less than
    one in 500."""
    return min(63, max(48, 10 + math.ceil(math.log2(1 + size))))


def _runs(texts: _Texts, bits: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The keys of all runs of 1 to ``ORDER`` words, shorter ones first, and for each number of
    words where the runs end. The lowest two bits of a key are the number of words, so that runs
    of different lengths never have the same key, however many there are."""
    tokens = texts.words[texts.place]
    since = np.arange(len(tokens)) - np.repeat(np.cumsum(texts.lengths) - texts.lengths, texts.lengths)
    ends = [np.flatnonzero(since >= n - 1) for n in range(1, ORDER + 1)]
    keys = [ngram_hashes(tokens, n)[e - n + 1] if len(e) else tokens[:0] for n, e in enumerate(ends, 1)]
    lengths = np.repeat(np.arange(1, ORDER + 1, dtype=np.uint64), [len(e) for e in ends])
    return (np.concatenate(keys) >> np.uint64(66 - bits) << np.uint64(2)) | lengths, ends


def _distinct_runs(texts: _Texts, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct keys and how often training texts have them. The lowest bit of the
    sorted values says whether a training text has the run."""
    keys, ends = _runs(texts, bits)
    marked = np.sort((keys << np.uint64(1)) | texts.teaches()[np.concatenate(ends)])
    first = np.flatnonzero(np.diff(marked >> np.uint64(1), prepend=np.uint64(1 << 63)))
    return marked[first] >> np.uint64(1), np.add.reduceat((marked & np.uint64(1)).astype(np.int64), first)


def _rows(blocks: list[int], bodies: list[bytes], chunk: int = 0) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"block": pa.array(blocks, pa.int64()), "chunk": pa.array([chunk] * len(blocks), pa.int64()), "body": pa.array(bodies, pa.binary())})


_ROWS = "block long, chunk long, body binary"


def _send_ngrams(shift: np.uint64, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, body in zip(batch.column("chunk"), batch.column("body")):
                yield _rows(*_block_rows(shift - np.uint64(64 - bits), *_distinct_runs(_Texts.read(body.as_py()), bits)), chunk.as_py())

    return run


def _answer(group: pa.Table) -> pa.Table:
    """For each chunk the counts of its n-grams in all training texts."""
    sizes, keys, counts = _read_block(group.column("body").to_pylist())
    unique, place = np.unique(keys, return_inverse=True)
    sums = np.bincount(place, counts, len(unique)).astype(np.int64)[place]
    bodies = [_pressed(part) for part in np.split(sums, np.cumsum(sizes)[:-1])]
    return pa.table({"block": group.column("block"), "chunk": group.column("chunk"), "body": pa.array(bodies, pa.binary())})


def failure_share(counts: np.ndarray) -> np.ndarray:
    """How much of the probability after n-grams with these counts goes to the state without
    their oldest word: all of it where they never occur."""
    return np.where(counts > 0, DISCOUNT * np.maximum(counts, 1.0) ** -DECAY, 1.0)


def word_chances(counts: np.ndarray, tokens: int, distinct: int) -> np.ndarray:
    """Probabilities of single words by their counts; a count of 0 is that of all unknown words."""
    return np.where(counts > 0, counts - DISCOUNT, DISCOUNT * distinct) / tokens if tokens else np.ones(len(counts))


class Automaton:
    """The states and arcs that the texts of one chunk can reach.

    ``counts`` has, in the order of their keys, how often all training texts have each distinct
    n-gram of the chunk; they have ``tokens`` tokens and ``distinct`` different ones, and all
    words that they lack are one more word. An n-gram goes by its index there: as an arc, it is
    its last word read after the others; as a state, its words are those read last. State -1 has
    read nothing. ``at[n, p]`` is the n-gram of ``n`` words that ends at token ``p``."""

    def __init__(self, texts: _Texts, bits: int, counts: np.ndarray, tokens: int, distinct: int):
        keys, ends = _runs(texts, bits)
        order, end = np.repeat(np.arange(1, ORDER + 1, dtype=np.int32), [len(e) for e in ends]), np.concatenate(ends)
        place = np.unique(keys, return_inverse=True)[1].astype(np.int32)
        self.at = np.full((ORDER + 1, len(texts.place)), -1, np.int32)
        self.at[order, end] = place
        self.begins = np.zeros(len(texts.place), bool)
        self.begins[np.cumsum(texts.lengths) - texts.lengths] = True
        self.known = counts > 0
        self.length = np.zeros(len(counts) + 1, np.int32)
        self.length[place] = order
        shorter, chance = np.full(len(counts) + 1, -1, np.int32), word_chances(counts, tokens, distinct)
        for n, e in enumerate(ends[1:], 2):
            gram, before = self.at[n, e], self.at[n - 1, e - 1]
            shorter[gram] = self.at[n - 1, e]
            share = failure_share(counts[before])
            chance[gram] = (1 - share) * counts[gram] / np.maximum(counts[before], 1) + share * chance[shorter[gram]]
        self.failure, self.weight = shorter, np.log10(chance)
        self.price = np.append(np.log10(failure_share(counts)), math.log10(word_chances(np.zeros(1), tokens, distinct)[0]))
        self.target = np.where(self.length < ORDER, np.arange(len(shorter), dtype=np.int32), shorter)

    def read(self, states: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The states after reading the tokens at ``places``, and the log10 probabilities of these."""
        states, score, left = states.copy(), np.zeros(len(states)), np.arange(len(states))
        while len(left):
            now = states[left]
            arc = self.at[self.length[now] + 1, places[left]]
            known = self.known[arc]
            score[left] += np.where(known, self.weight[arc], self.price[now])
            states[left] = np.where(known, self.target[arc], self.failure[now])
            left = left[~known & (now >= 0)]
        return states, score

    def walk(self) -> np.ndarray:
        """The log10 probability of every token, read from left to right; each text begins at
        state -1. Lanes of equal length are read side by side. A state depends on no more than
        the last words, so each lane first reads those before it."""
        size = len(self.begins)
        starts = np.arange(0, size, _LANE)
        scores, states = np.zeros((len(starts), _LANE)), np.full(len(starts), -1, np.int32)
        for step in range(1 - ORDER, _LANE):
            places = np.clip(starts + step, 0, size - 1)
            states, score = self.read(np.where(self.begins[places], -1, states), places)
            if step >= 0:
                scores[:, step] = score
        return scores.reshape(-1)[:size]


def _score_chunk(bits: int, tokens: int, distinct: int):
    def run(chunks: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _Texts.read(chunks.column("body")[0].as_py())
        bodies = [body for _, body in sorted(zip(answers.column("block").to_pylist(), answers.column("body").to_pylist()))]
        counts = np.concatenate([_unpressed(body, np.int64)[0] for body in bodies])
        automaton = Automaton(texts, bits, counts, tokens, distinct)
        single = counts[automaton.at[1]]
        which = np.repeat(np.arange(len(texts.lengths)), texts.lengths)
        known, base, score = (np.bincount(which, x, len(texts.lengths)) for x in (
            single > 0, np.log10((single + 1) / (tokens + distinct + 1)), automaton.walk()))
        return pa.table({"doc_id": pa.array(texts.ids, mask=~texts.valid), "held_out": pa.array(texts.held_out == 1, mask=texts.held_out == 2),
                         "n_tokens": texts.lengths, "n_known": known.astype(np.int64), "base_score": base, "score": score})

    return run


def score_texts(docs: DataFrame, held_out: str) -> DataFrame:
    """Score every text with a model learned from the rows whose ``held_out`` column is false.

    Tokens are words without ASCII white space, A-Z lower-cased, and one end a text, so a NULL
    or empty text has one token. Returns one row per row of ``docs``: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (the log10 probability by add-one counts of single words) and ``score`` (the
    model's). Without training texts every probability is 1. No rows give no rows.

    All n-grams of up to ``ORDER`` words count, however rare. Each chunk of texts sends every
    distinct one once, so a frequent n-gram makes no task larger than the number of chunks does."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(held_out).alias("held_out"), F.col("text").cast("string").alias("text"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length(F.col("text").cast("string"))), F.lit(0))).first()[0]
    shift = np.uint64(64 - max(6, math.ceil(math.log2(1 + size / _BLOCK_BYTES))))
    bits = key_bits(size)
    chunks = stored(texts.mapInArrow(_write_chunks, "chunk long, body binary"), "token-chunks")
    counted = chunks.mapInArrow(_count_words(shift), _ROWS).groupBy("block").applyInArrow(_merge_words, "distinct long, tokens long")
    distinct, tokens = counted.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in counted.columns]).first()
    answers = chunks.mapInArrow(_send_ngrams(shift, bits), _ROWS).groupBy("block").applyInArrow(_answer, _ROWS)
    scored = chunks.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        _score_chunk(bits, tokens, distinct), "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
