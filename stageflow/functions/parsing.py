"""Typing rules for the raw text columns.

Each function maps a text column to a typed column with plain Spark expressions, so
parsing stays inside whole-stage codegen. Text that does not follow the rule becomes
NULL instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with a space or 'T' separator and an optional 1-7 digit fraction.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,7})?\z"

# Optional minus sign, digits, optional point followed by digits.
REVENUE_PATTERN = r"^(-?)(\d+)(?:\.(\d+))?\z"

# Integer digits (after leading zeros) that can still fit decimal(10,2) after rounding.
_MAX_REVENUE_INT_DIGITS = 9

# Amounts that are already exact decimal(10,2) values: cast directly, no rounding needed.
_PLAIN_REVENUE_PATTERN = r"^-?\d{1,8}(\.\d{1,2})?\z"


def parse_event_time(text: Column) -> Column:
    """Parse event time text to ``timestamp_ntz``.

    The 'T' separator is read as a space and fraction digits after the sixth are cut off,
    not rounded. Impossible dates or times, any other layout and NULL give NULL.
    """
    normalized = F.substring(F.regexp_replace(text, "T", " "), 1, 26)
    return F.when(text.rlike(EVENT_TIME_PATTERN), normalized.try_cast("timestamp_ntz"))


def event_time_is_bad(text: Column) -> Column:
    """True when the text is present but does not parse as an event time."""
    return text.isNotNull() & parse_event_time(text).isNull()


def parse_revenue(text: Column) -> Column:
    """Parse amount text to ``decimal(10,2)``, rounding half away from zero.

    Only the first three fraction digits can change a half-away-from-zero rounding to two
    places, so the fraction is cut to three digits before the exact decimal round. Values
    that do not fit ``decimal(10,2)`` after rounding give NULL.
    """
    sign = F.regexp_extract(text, REVENUE_PATTERN, 1)
    whole = F.regexp_replace(F.regexp_extract(text, REVENUE_PATTERN, 2), r"^0+(?=\d)", "")
    frac3 = F.rpad(F.regexp_extract(text, REVENUE_PATTERN, 3), 3, "0")
    exact = F.concat(sign, whole, F.lit("."), frac3).try_cast("decimal(12,3)")
    return F.when(text.rlike(_PLAIN_REVENUE_PATTERN), text.try_cast("decimal(10,2)")).when(
        text.rlike(REVENUE_PATTERN) & (F.length(whole) <= _MAX_REVENUE_INT_DIGITS),
        F.round(exact, 2).try_cast("decimal(10,2)"),
    )


def revenue_is_bad(text: Column) -> Column:
    """True when the text is present but does not parse as an amount that fits."""
    return text.isNotNull() & parse_revenue(text).isNull()


def purchase_flag(bonus_flag: Column) -> Column:
    """The legacy purchase marker: true exactly when the flag text is 'No'; never NULL."""
    return bonus_flag.eqNullSafe(F.lit("No"))
