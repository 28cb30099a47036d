"""Join helpers for keys that are usually few next to a large table.

A delivery's row digests or the sessions it touches are normally a small set, while the
table they are matched against holds every event. Broadcasting the small side lets the
large side stream through the join without a shuffle, but only a measured size makes
that safe, so the side is counted first; when it is too large the join stays a shuffle
join and gives the same rows. A bitmap of the keys then keeps most other rows out of it.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.membership import may_hold

_UNITS = {"": 1, "b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20,
          "g": 1 << 30, "gb": 1 << 30, "t": 1 << 40, "tb": 1 << 40}
#: A bitmap has a 64-bit word for every four keys, so that at most one in 16 other rows passes,
#: up to 8 MB; beyond four million keys more of them do.
_KEYS_A_WORD, _MOST_WORDS = 4, 1 << 20


def broadcast_limit_bytes(df: DataFrame) -> int:
    """The session's automatic broadcast threshold in bytes; -1 when broadcasting is off."""
    text = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10MB").strip().lower()
    m = re.fullmatch(r"(-?\d+)\s*([a-z]*)", text)
    if not m or m.group(2) not in _UNITS:
        return -1
    value = int(m.group(1))
    return -1 if value < 0 else value * _UNITS[m.group(2)]


def is_small(keys: DataFrame, row_bytes: int = 128) -> bool:
    """Whether the row count of ``keys`` times ``row_bytes`` fits the session's broadcast
    threshold.

    The count is one job over ``keys``; callers pass a narrow, deduplicated key set.
    """
    limit = broadcast_limit_bytes(keys)
    return limit > 0 and keys.limit(limit // row_bytes + 1).count() * row_bytes <= limit


def broadcast_if_small(keys: DataFrame, row_bytes: int = 128) -> DataFrame:
    """``keys`` marked for broadcast when :func:`is_small` says so, else ``keys`` unchanged (a
    shuffle join)."""
    return F.broadcast(keys) if is_small(keys, row_bytes) else keys


def may_be_among(keys: DataFrame, key: str) -> Column:
    """A condition on ``key`` that holds for all values in ``keys`` and for few others, so that
    other rows of a large table can skip a join with ``keys``. It is false for NULL."""
    words = 1 << math.ceil(math.log2(1 + keys.count() / _KEYS_A_WORD))
    held = may_hold(keys.select(F.xxhash64(key).alias("hash")), min(words, _MOST_WORDS))
    return F.col(key).isNotNull() & held(F.xxhash64(key))


def keys_held_by(table_keys: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows of ``table_keys`` whose ``key`` is among ``wanted``'s, as a semi join that
    broadcasts ``wanted`` when it is measured small."""
    keys = wanted.select(key).distinct()
    if is_small(keys):
        return table_keys.join(F.broadcast(keys), key, "left_semi")
    return table_keys.where(may_be_among(keys, key)).join(keys, key, "left_semi")
