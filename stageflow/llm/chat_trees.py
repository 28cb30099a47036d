"""Chat conversations as training text in prefix trees, shared turns written once."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import takewhile

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stageflow.llm.tokens import default_vocabulary, encoder

#: A turn is written as "### role: text</turn>" and a line break. Inside role and text a
#: backslash stands before each control string and before each backslash.
CONTROL = re.compile(r"\\|###|</turn>|:")
_TEXT_CONTROL = re.compile(r"\\|###|</turn>")
_ESCAPED = re.compile(r"\\(\\|###|</turn>|:)")
_TURN = re.compile(r"### ((?:[^\\:]++|\\.)*+): ((?:[^\\<]++|\\.|<(?!/turn>))*+)</turn>\n", re.DOTALL)

_INTERVALS = "array<struct<start: int, end: int>>"
PACKS = (f"pack_id long, token_ids binary, positions binary, "
         f"segments array<struct<start: int, end: int, loss_start: int, loss_end: int, ancestors: {_INTERVALS}>>, "
         f"conversations array<struct<conv_id: bigint, path: array<int>>>")


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """What stands before a turn's text, the escaped text, and what ends the turn."""
    return f"### {CONTROL.sub(r'\\\g<0>', role)}: ", _TEXT_CONTROL.sub(r"\\\g<0>", text), "</turn>\n"


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]


class _Pack:
    """One depth-first walk over the tree of some conversations, in the order of their turns."""

    def __init__(self):
        self.ids: list[bytes] = []
        self.positions: list[np.ndarray] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.size = 0
        self.turns: list[tuple[str, str]] = []
        self.path: list[int] = []

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], encode) -> None:
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(self.turns, turns)))
        self.path = self.path[:shared]
        above = [self.segments[i] for i in self.path]
        position = sum(s["end"] - s["start"] for s in above)
        ancestors: list[dict] = []
        for s in above:
            ancestors = self._extended(ancestors, s)
        for role, text in turns[shared:]:
            head, body, tail = (encode(x) if x else b"" for x in format_turn(role, text))
            start = self.size
            self.size += (len(head) + len(body) + len(tail)) // 4
            body_start = start + len(head) // 4
            body_end = body_start + (len(body) // 4 if role == "assistant" else 0)
            segment = {"start": start, "end": self.size, "loss_start": body_start, "loss_end": body_end, "ancestors": ancestors}
            self.ids += [head, body, tail]
            self.positions.append(np.arange(position, position + self.size - start, dtype="<i4"))
            position += self.size - start
            ancestors = self._extended(ancestors, segment)
            self.path = [*self.path, len(self.segments)]
            self.segments.append(segment)
        self.turns = turns
        self.conversations.append({"conv_id": conv_id, "path": self.path})

    @staticmethod
    def _extended(intervals: list[dict], segment: dict) -> list[dict]:
        if intervals and intervals[-1]["end"] == segment["start"]:
            return [*intervals[:-1], {"start": intervals[-1]["start"], "end": segment["end"]}]
        return [*intervals, {"start": segment["start"], "end": segment["end"]}]

    def row(self, pack_id: int) -> dict:
        return {"pack_id": pack_id, "token_ids": b"".join(self.ids), "positions": b"".join(p.tobytes() for p in self.positions),
                "segments": self.segments, "conversations": self.conversations}


def _schema() -> pa.Schema:
    intervals = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    segment = pa.struct([*[(c, pa.int32()) for c in ("start", "end", "loss_start", "loss_end")], ("ancestors", intervals)])
    conversation = pa.struct([("conv_id", pa.int64()), ("path", pa.list_(pa.int32()))])
    return pa.schema([("pack_id", pa.int64()), ("token_ids", pa.binary()), ("positions", pa.binary()),
                      ("segments", pa.list_(segment)), ("conversations", pa.list_(conversation))])


def _write_packs(vocabulary: str, pack_tokens: int, pack_conversations: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number, pack = encoder(vocabulary).encode, TaskContext.get().partitionId() << 32, _Pack()
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns")):
                if pack.size >= pack_tokens or len(pack.conversations) >= pack_conversations:
                    yield pa.RecordBatch.from_pylist([pack.row(number)], _schema())
                    number, pack = number + 1, _Pack()
                pack.add(conv_id.as_py(), [(t["role"], t["text"]) for t in turns.as_py()], encode)
        if pack.conversations:
            yield pa.RecordBatch.from_pylist([pack.row(number)], _schema())

    return run


def format_conversations(turns: DataFrame, pack_tokens: int = 8192, pack_conversations: int = 512, vocabulary: str | None = None) -> DataFrame:
    """Write conversations (``conv_id``, ``turn``, ``role``, ``text``) as packs of training tokens.

    Conversations are sorted by their turns, so those that begin alike are neighbours and a walk
    over them visits the tree of their common beginnings depth-first. Each pack takes them in
    turn until it has ``pack_tokens`` tokens or ``pack_conversations`` conversations, and holds
    a turn that several of them share once. However many conversations share a beginning, no
    task needs them together; the next pack only repeats the shared turns.

    Returns a row per pack: ``token_ids`` and ``positions`` (little-endian 32-bit integers for
    each token; positions count from the start of the conversation), ``segments`` (one for
    each written turn: its interval of tokens, the interval under the loss mask, which is an
    assistant's text, and the intervals of its ``ancestors`` that it may attend to besides
    itself) and ``conversations`` (``conv_id`` and the ``path`` of its segments).

    Turns are ordered by ``turn`` (NULL first), then role and text; repeated rows are turns of
    their own. NULL roles and texts count as empty. Rows without ``conv_id`` form one
    conversation. No rows give no packs."""
    row = F.struct(F.col("turn").alias("turn"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    talks = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    keyed = talks.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(_write_packs(vocabulary or default_vocabulary(), pack_tokens, pack_conversations), PACKS)


def read_conversations(packs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The conversations in the packs of :func:`format_conversations`, decoded from their
    tokens: ``conv_id``, ``formatted`` text, ``turns`` (``role``, ``text``) parsed from it, and
    ``loss_texts``, the unescaped texts under the loss mask."""
    path = vocabulary or default_vocabulary()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = encoder(path).decode
        for batch in batches:
            for pack in map(dict, batch.to_pylist()):
                ids, segments = pack["token_ids"], pack["segments"]
                texts = [decode(ids[4 * s["start"]:4 * s["end"]]) for s in segments]
                losses = [unescape(decode(ids[4 * s["loss_start"]:4 * s["loss_end"]])) for s in segments]
                rows = []
                for talk in pack["conversations"]:
                    formatted = "".join(texts[i] for i in talk["path"])
                    rows.append({"conv_id": talk["conv_id"], "formatted": formatted,
                                 "turns": [{"role": r, "text": t} for r, t in parse_turns(formatted)],
                                 "loss_texts": [losses[i] for i in talk["path"] if losses[i]]})
                yield pa.RecordBatch.from_pylist(rows, out)

    out = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("loss_texts", pa.list_(pa.string()))])
    return packs.mapInArrow(run, "conv_id long, formatted string, turns array<struct<role: string, text: string>>, loss_texts array<string>")
