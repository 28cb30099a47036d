"""Language identification by prediction by partial matching (PPM) over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.hashing import LOWER_CASE, text_bytes

#: Contexts whose counts a task holds at once before it passes them on.
_HELD = 1 << 22
_WINDOW = 1 << 20


def _windows(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each window of bytes: the code of every byte with the ``order`` before it, the
    texts that begin or go on there, and where they do. Before a text there are zero bytes."""
    data, at = text_bytes(texts)
    filled = np.flatnonzero(np.diff(at))
    begins = at[filled]
    for a in range(0, len(data), _WINDOW):
        b = min(a + _WINDOW, len(data))
        lead = min(order, a)
        symbols = np.concatenate([np.zeros(order - lead, np.int64), LOWER_CASE[data[a - lead:b]].astype(np.int64)])
        code = symbols[order:].copy()
        first = np.searchsorted(begins, a, "right") - 1
        last = np.searchsorted(begins, b)
        starts = begins[first:last]
        for k in range(1, order + 1):
            before = symbols[order - k:len(symbols) - k].copy()
            for j in range(k):
                inside = starts + j - a
                before[inside[(inside >= 0) & (inside < b - a)]] = 0
            code += before << 8 * k
        yield code, filled[first:last], np.maximum(starts - a, 0)


def _find(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` is in sorted ``values``, and whether it is there."""
    place = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
    return place, values[place] == wanted


def _add(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique, place = np.unique(codes, return_inverse=True)
    return unique, np.bincount(place, counts, len(unique)).astype(np.int64)


@dataclass
class ContextTree:
    """The contexts that a language has, from the longest to none. For each length: sorted
    codes of a context with its next byte and what that byte costs, then sorted contexts
    and what it costs to leave them."""

    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def grown(cls, codes: np.ndarray, counts: np.ndarray, order: int) -> ContextTree:
        """From the counts of bytes with the ``order`` before them.

        A byte seen after the context has its share of ``total + distinct``; the share of
        ``distinct`` is the escape to the context one shorter, down to an even chance for
        all bytes. A context never seen costs nothing to leave."""
        levels = []
        for depth in range(order, -1, -1):
            codes, counts = _add(codes & ((1 << 8 * (depth + 1)) - 1), counts)
            contexts, place, kinds = np.unique(codes >> 8, return_inverse=True, return_counts=True)
            whole = np.bincount(place, counts, len(contexts)) + kinds
            levels.append((codes, -np.log2(counts / whole[place]).astype(np.float32), contexts, -np.log2(kinds / whole).astype(np.float32)))
        return cls(levels)

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """What each byte costs after its context."""
        total, left = np.zeros(len(codes)), np.arange(len(codes))
        for depth, (known, costs, contexts, escapes) in zip(range(len(self.levels) - 1, -1, -1), self.levels):
            code = codes[left] & ((1 << 8 * (depth + 1)) - 1)
            place, seen = _find(known, code)
            total[left[seen]] += costs[place[seen]]
            left, code = left[~seen], code[~seen]
            place, seen = _find(contexts, code >> 8)
            total[left[seen]] += escapes[place[seen]]
        total[left] += 8
        return total


@dataclass
class LanguageModels:
    """Frozen code lengths of each language."""

    names: list[str]
    order: int
    trees: list[ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """The exact bits for each text (rows) under each language (columns)."""
        total = np.zeros((len(texts), len(self.names)))
        for code, which, starts in _windows(texts, self.order):
            codes, place = np.unique(code, return_inverse=True)
            for k, tree in enumerate(self.trees):
                total[which, k] += np.add.reduceat(tree.bits(codes)[place], starts)
        return total


def _context_counts(order: int):
    def rows(held: dict[str, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        for lang, (codes, counts) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "code", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for code, _, _ in _windows(texts, order):
                    new, n = np.unique(code, return_counts=True)
                    codes, counts = held.get(lang, (new[:0], n[:0]))
                    held[lang] = _add(np.append(codes, new), np.append(counts, n))
                if sum(len(codes) for codes, _ in held.values()) > _HELD:
                    yield from rows(held)
                    held = {}
        yield from rows(held)

    return run


def learn_languages(labelled: DataFrame, order: int = 3) -> LanguageModels:
    """Learn a context tree per ``lang`` from all rows of ``labelled`` (``text``, ``lang``).

    All byte values count, with A-Z lower-cased. The counts reach the driver as one number per
    language and context seen; those grow with the variety of a language's letters and
    hardly with the corpus. Rows without text or language are left out."""
    rows = labelled.where("text is not null and lang is not null").select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    table = rows.mapInArrow(_context_counts(order), "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    langs, codes, n = (table.column(c) for c in ("lang", "code", "n"))
    names, trees = sorted(langs.unique().to_pylist()), []
    for name in names:
        mine = pc.equal(langs, name)
        trees.append(ContextTree.grown(codes.filter(mine).to_numpy(), n.filter(mine).to_numpy(), order))
    return LanguageModels(names, order, trees)


def predicted_language(docs: DataFrame, models: LanguageModels, text: Column) -> Column:
    """A struct of ``lang``, the language that codes the whole text in the fewest bits, and
    ``score``, its share of the probability under all languages (0 to 1). Without a letter
    in the text, or without any language learned, it is ``und`` and 0. Ties go to the first name."""
    shared = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        known = shared.value
        if not known.names:
            return pa.StructArray.from_arrays([pa.array(["und"] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))], ["lang", "score"])
        bits = known.code_lengths(texts)
        best = bits.argmin(1)
        score = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
        return pa.StructArray.from_arrays([pa.array(np.array(known.names, object)[best], pa.string()), pa.array(score)], ["lang", "score"])

    undefined = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(undefined)


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document after learning from two thirds of them.

    A document is held out when the CRC-32 of its id as text leaves 1 when divided by 3;
    the others teach, if they have a ``lang``. Predictions see the text alone. Returns
    ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, one row per row of ``docs``. A
    NULL id is not held out."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    models = learn_languages(docs.where(~held_out))
    guess = predicted_language(docs, models, F.col("text").cast("string"))
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
