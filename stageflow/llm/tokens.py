"""Byte-level BPE encoding with a cache of words, read from a tokenizer's JSON file."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import tiktoken

#: How the vocabulary's pre-tokenizer splits text.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 400_000
#: The pattern can't hold about a million blanks at once, so longer runs are encoded in parts.
BLANKS = 1 << 18
_LONG_BLANKS = re.compile(r"[^\S\x1c-\x1f]{%d}(?=\s\s)" % BLANKS)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary file: printable
    bytes stand for themselves, the others for the code points from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Unsplittable(Exception):
    """White space at a cut: the text must be encoded as a whole."""


class TextEncoder:
    """Encodes texts to ids as little-endian unsigned 32-bit bytes.

    Between a word and a single space the pre-tokenizer always cuts, so a text is split at
    its spaces and each word's ids come from a cache. A text with runs of white space at
    such a place is encoded whole."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self._after_space = _Cache(self, " ")
        self.size = max([*ranks.values(), *special.values()]) + 1

    def encode_whole(self, text: str) -> bytes:
        if len(text) > BLANKS:
            cuts = [m.end() for m in _LONG_BLANKS.finditer(text)]
            return b"".join(self._encode_part(text[a:b]) for a, b in zip([0, *cuts], [*cuts, len(text)]))
        return self._encode_part(text)

    def _encode_part(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        head, *rest = text.split(" ")
        try:
            if head[-1:].isspace() and rest:
                raise _Unsplittable
            return self.encode_whole(head) + b"".join(map(self._after_space.__getitem__, rest))
        except _Unsplittable:
            return self.encode_whole(text)

    def decode(self, ids: bytes) -> str:
        return self._bpe.decode(np.frombuffer(ids, "<u4").tolist(), errors="strict")


class _Cache(dict):
    def __init__(self, encoder: TextEncoder, before: str):
        super().__init__()
        self._encoder, self._before = encoder, before

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsplittable
        ids = self._encoder.encode_whole(self._before + word)
        if len(word) <= 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The encoder of a vocabulary file, built once per Python process."""
    return TextEncoder(path)
