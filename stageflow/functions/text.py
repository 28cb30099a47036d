"""Text keys that merge spellings of one value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Every code point with the Unicode property White_Space, non-breaking blanks included.
WHITE_SPACE = "".join(map(chr, [
    *range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def spelling_key(text: Column) -> Column:
    """``text`` in lower case without outer white space; NULL stays NULL, blank text is empty."""
    return F.lower(F.trim(text, F.lit(WHITE_SPACE)))


def segment_key(text: Column) -> Column:
    """The :func:`spelling_key` of a segment value, with blank text counted as NULL."""
    return F.nullif(spelling_key(text), F.lit(""))
