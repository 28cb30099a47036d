"""A bitmap of fixed size that tells most rows without a match from the others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stageflow.llm.storage import stored

#: 64-bit words of the bitmap: 2 MB by default.
_WORDS = 1 << 18


def may_hold(hashes: DataFrame, size: int = _WORDS) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash may be one of the only column of ``hashes``.

    It is false for most values that aren't there and true for all that are. Rows that fail
    it can skip a join, so that only few of a large table's rows move. The bitmap has ``size``
    words of 64 bits; it helps while there are fewer hashes than bits."""
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(64 * size))
    bits = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(slot, F.lit(64)).cast("int")))
    held = hashes.groupBy(F.floor(slot / 64).alias("word")).agg(bits.alias("bits"))
    words = hashes.sparkSession.range(size).select(F.col("id").alias("word")).join(held, "word", "left")
    ordered = F.array_sort(F.collect_list(F.struct("word", F.coalesce("bits", F.lit(0)).alias("bits"))))
    bitmap = stored(words.agg(ordered["bits"].alias("bitmap")), "bitmap").scalar()

    def test(value: Column) -> Column:
        at = F.pmod(value, F.lit(64 * size))
        return F.getbit(F.get(bitmap, F.floor(at / 64).cast("int")), F.pmod(at, F.lit(64)).cast("int")) == 1

    return test
