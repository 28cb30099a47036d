"""Exact rounding of ratios.

Rates and money are rounded half away from zero from the exact fraction, with integer
arithmetic on ``decimal(38,0)`` values, so no floating or intermediate decimal rounding
can move a result across a rounding boundary.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def round_ratio(num: Column, den: Column, scale: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places, as a decimal.

    Both inputs are whole numbers. NULL when either is NULL or ``den`` is 0. The result is
    ``decimal(38, scale)``; callers cast it to the width they publish.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    sign = F.when(d < 0, -1).otherwise(1) * F.when(n < 0, -1).otherwise(1)
    unit = F.lit(2 * 10**scale).cast(_WIDE)
    q = _int_div(F.abs(n) * unit + F.abs(d), F.abs(d) * 2).cast(_WIDE)
    out = (q * sign).cast(_WIDE) / F.lit(10**scale).cast(_WIDE)
    return F.when(d != 0, out.cast(f"decimal(38,{scale})"))


def pct(n: Column, d: Column) -> Column:
    """``100 * n / d`` rounded half away from zero to 2 places as a double; NULL when
    ``d`` is 0 or NULL."""
    return round_ratio(n.cast(_WIDE) * 100, d, 2).cast("double")


def money_mean(total: Column, count: Column) -> Column:
    """Mean of an amount with 2 decimals, from its exact sum and count, rounded half away
    from zero to 2 places as ``decimal(20,2)``; NULL when the count is 0."""
    mean_cents = round_ratio((total * 100).cast(_WIDE), count, 0)
    return (mean_cents / 100).cast("decimal(20,2)")


def scale_fraction(value) -> tuple[int, int]:
    """Exact numerator and denominator of a numeric parameter such as a lift in points."""
    f = Fraction(str(value))
    return f.numerator, f.denominator


def seconds_to_minutes(seconds: Column, scale: int) -> Column:
    """Whole seconds as minutes, rounded half away from zero to ``scale`` places."""
    return round_ratio(seconds, F.lit(60), scale)
