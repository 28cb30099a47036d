"""Vectorised 64-bit hashes of the words and n-grams of a column of texts.

Texts stay in their Arrow buffer: words are found and hashed with numpy over the bytes of
many documents at once, in windows of bounded size, so that memory follows the number of
words and not a multiple of the bytes. Equal hashes are taken for equal words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_WINDOW = 1 << 21
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_SPACES = [0x20, *range(0x09, 0x0E)]
LOWER_CASE = np.arange(256, dtype=np.uint8)
LOWER_CASE[ord("A"):ord("Z") + 1] += 32
_CODE = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_CODE[_SPACES] = 0

#: One class for every byte that is no ASCII white space.
PLAIN_WORDS = np.ones(256, np.uint8)
PLAIN_WORDS[_SPACES] = 0
#: Letters, digits and non-ASCII bytes form words; other ASCII signs form tokens of their own.
WORDS_AND_SIGNS = np.full(256, 2, np.uint8)
WORDS_AND_SIGNS[128:] = 1
WORDS_AND_SIGNS[[*b"abcdefghijklmnopqrstuvwxyz0123456789_"]] = 1
WORDS_AND_SIGNS[_SPACES] = 0


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and the offset where each begins (one more at
    the end). NULL counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def _hash_window(data: np.ndarray, starts: np.ndarray, powers: np.ndarray) -> np.ndarray:
    place = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    return mix(np.add.reduceat(_CODE[data] * powers[place], starts))


def word_hashes(texts: pa.Array | pa.ChunkedArray, classes: np.ndarray = PLAIN_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, with A-Z lower-cased, and the index of each text's first word
    (one more at the end). A word is a run of bytes of one non-zero class in ``classes``;
    by default a run without ASCII white space."""
    data, at = text_bytes(texts)
    data = LOWER_CASE[data]
    kind = classes[data]
    data = np.where(kind, data, np.uint8(0x20))
    first = kind != 0
    if len(data):
        same = kind[1:] == kind[:-1]
        edges = at[(at > 0) & (at < len(data))]
        same[edges - 1] = False
        first[1:] &= ~same
    starts = np.flatnonzero(first)
    bounds = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), bounds
    longest = int(np.diff(np.append(starts, len(data))).max())
    powers = np.cumprod(np.full(longest, _FACTOR, np.uint64), dtype=np.uint64)
    cuts = np.unique(np.searchsorted(starts, np.arange(0, len(data), _WINDOW)))
    cuts = np.append(cuts[cuts < len(starts)], len(starts))
    parts = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        end = starts[b] if b < len(starts) else len(data)
        parts.append(_hash_window(data[starts[a]:end], starts[a:b] - starts[a], powers))
    return np.concatenate(parts), bounds


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every ``n`` words on end in one sequence of word hashes, across texts;
    callers leave out those that cross from one text to the next."""
    count = len(words) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for k in range(n):
        total = total * _FACTOR + words[k:k + count]
    return mix(total + np.uint64(n))


def shingle_sets(texts: pa.Array | pa.ChunkedArray, n: int) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word shingles. A text of fewer
    words has its whole sequence as the only shingle; one without words has none."""
    words, bounds = word_hashes(texts)
    grams = ngram_hashes(words, n)
    sets = []
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            sets.append(np.unique(grams[a:b - n + 1]))
        elif b > a:
            sets.append(ngram_hashes(words[a:b], int(b - a)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
