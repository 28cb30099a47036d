"""Documents rearranged for learning to fill in the middle, cut at line ends.

Where line number ``r`` ends is looked up in a learned index: line ends lie close to a few
straight segments, so an index holds these and, for each line, a small residual. A cut is
predicted from its segment and then corrected exactly by the residual.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.hashing import text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: How far a segment may be off; residuals then fit one byte.
ERROR = 120
_AHEAD = 256
#: Bytes of text that are indexed at once; a longer text stands alone.
_CHUNK_BYTES = 8 << 20


@dataclass
class RankIndex:
    """Rising offsets by rank, as straight segments with residuals."""

    starts: np.ndarray
    firsts: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @classmethod
    def fit(cls, offsets: np.ndarray, error: int = ERROR) -> "RankIndex":
        """Segments as long as one line from their first offset stays within ``error`` of all.

        The slopes that keep every offset so far in reach form an interval; where it becomes
        empty, the next segment begins."""
        starts, slopes, at = [], [], 0
        while at < len(offsets):
            low, high, end, ahead = -np.inf, np.inf, at + 1, _AHEAD
            while end < len(offsets):
                run = np.arange(end, min(end + ahead, len(offsets)))
                rise, steps = offsets[run] - offsets[at], run - at
                lows = np.maximum(low, np.maximum.accumulate((rise - error) / steps))
                highs = np.minimum(high, np.minimum.accumulate((rise + error) / steps))
                fits = int(np.argmin(lows <= highs)) if (lows > highs).any() else len(run)
                if fits:
                    low, high, end = lows[fits - 1], highs[fits - 1], end + fits
                if fits < len(run):
                    break
                ahead *= 2
            starts.append(at)
            slopes.append((low + high) / 2 if end > at + 1 else 0.0)
            at = end
        index = cls(np.array(starts, np.int64), offsets[starts], np.array(slopes), np.zeros(len(offsets), np.int8))
        residuals = offsets - index.predict(np.arange(len(offsets)))
        index.residuals = residuals.astype(np.int8 if error < 127 else np.int64)
        return index

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        """Offsets by their segments alone, at most the error (and rounding) off."""
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.firsts[segment] + np.rint(self.slopes[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def offset(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets."""
        return self.predict(ranks) + self.residuals[ranks]


def line_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For all texts on end: the offsets in code points where each text begins and each of its
    lines ends, and the rank of each text's beginning among them (one more at the end)."""
    data, at = text_bytes(texts)
    breaks = np.flatnonzero(data == 0x0A) + 1
    marks = np.append(at[:-1], np.union1d(breaks, at[1:][np.diff(at) > 0]))
    kinds = np.append(np.zeros(len(at) - 1, np.int8), np.full(len(marks) - len(at) + 1, -1, np.int8))
    order = np.lexsort((kinds, marks))
    firsts = np.flatnonzero(kinds[order] == 0)
    points = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return points[marks[order]], np.append(firsts, len(marks))


def _chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // _CHUNK_BYTES)) + 1
    for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
        if b > a:
            yield batch.slice(a, b - a)


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _chunks(batch):
            offsets, firsts = line_ends(part.column("text"))
            index = RankIndex.fit(offsets)
            lines = np.diff(firsts) - 1
            one, two = (part.column(c).to_numpy() % (lines + 1) for c in ("cut1", "cut2"))
            begins = index.offset(firsts[:-1])
            first, second = (index.offset(firsts[:-1] + cut(one, two)) - begins for cut in (np.minimum, np.maximum))
            output, form, prefix, middle = [], [], [], []
            for text, want, a, b in zip(part.column("text").to_pylist(), part.column("form").to_pylist(), first.tolist(), second.tolist()):
                plain = want == "plain" or not text or PREFIX in text or SUFFIX in text or MIDDLE in text
                p, m, s = text[:a], text[a:b], text[b:]
                spm = f"{SUFFIX}{s}{PREFIX}{p}{MIDDLE}{m}" if want == "spm" else f"{PREFIX}{p}{SUFFIX}{s}{MIDDLE}{m}"
                output.append(text if plain else spm)
                form.append("plain" if plain else want)
                prefix.append(None if plain else a)
                middle.append(None if plain else b - a)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(lines), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.string())],
                                             ["doc_id", "n_lines", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> DataFrame:
    """Each text cut at two line ends into a prefix, a middle and a suffix, with the middle
    moved to the end behind markers.

    A hash of ``seed`` and ``doc_id`` draws the two cuts, whether a text is rearranged at all
    (``percent`` of them) and whether the suffix comes first (``suffix_first`` per cent), so
    reruns give the same. Returns ``doc_id``, ``n_lines``, ``form`` (``psm``, ``spm`` or
    ``plain``), ``prefix_chars`` and ``middle_chars`` (code points, NULL if plain) and ``output``.

    Empty and NULL texts stay empty, and texts that hold a marker stay as they are; both are
    plain. Rows without an id are drawn as if it were empty, and rows that repeat one are cut by
    the same numbers. :func:`restored` undoes it. No rows give no rows."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    numbers = [F.conv(F.substring("digest", 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), digest.alias("digest"))
    form = F.when(numbers[2] % 100 >= percent, "plain").when(numbers[3] % 100 < suffix_first, "spm").otherwise("psm")
    drawn = rows.select("doc_id", "text", numbers[0].alias("cut1"), numbers[1].alias("cut2"), form.alias("form"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return drawn.mapInArrow(_rearrange, f"doc_id {kind}, n_lines long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` was given."""
    def between(start: str, end: str) -> Column:
        return F.substring_index(F.substr(output, F.instr(output, start) + len(start)), end, 1)

    middle = F.substr(output, F.instr(output, MIDDLE) + len(MIDDLE))
    return F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE))).when(
        form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))).otherwise(output)
