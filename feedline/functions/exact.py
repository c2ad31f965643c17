"""Exact sums and means of doubles, rounded half away from zero.

Summing doubles depends on the order of addition, so a rounded mean can flip
between partitionings. The measures are instead converted to decimals at a
fixed scale (the value's shortest decimal text, rounded at that scale), summed
exactly, and rounded with integer arithmetic. The result does not depend on
row order or partitioning. Measures of ordinary size with few decimal places are
summed as whole numbers, which is exact too and needs no decimal for each value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_PRECISION = 38
# Values below _SHORT_BELOW with up to four places: ten thousandths of nine billion of them fit in a long.
_SHORT_PLACES = 4
_SHORT_BELOW = 1e5


def _whole(c: Column) -> Column:
    return c.cast(f"decimal({_PRECISION},0)")


def exact_decimal(c: str | Column, scale: int) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(f"decimal({_PRECISION},{scale})")


def exact_sum(c: str | Column, scale: int) -> Column:
    """Aggregate: the sum of ``exact_decimal(c, scale)``, NULL if there is no value; ``scale`` is 4 or more."""
    col = F.col(c) if isinstance(c, str) else c
    units = F.rint(col * 10.0**_SHORT_PLACES)
    # A double that equals a decimal of so few digits has that decimal as its shortest text.
    short = F.coalesce((F.abs(col) < _SHORT_BELOW) & (units / 10.0**_SHORT_PLACES == col), F.lit(False))
    whole = F.sum(F.when(short, units).cast("bigint"))
    # One digit less than the result has, or adding them would drop a decimal place.
    part = f"decimal({_PRECISION - 1},{scale})"
    few = (whole.cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-_SHORT_PLACES))).cast(part)
    rest = F.sum(F.when(~short, exact_decimal(col, scale))).cast(part)
    return F.coalesce(few + rest, few, rest).cast(f"decimal({_PRECISION},{scale})")


def sum_half_away(exact_sum: Column, decimals: int) -> Column:
    """Round an exact decimal sum half away from zero, returned as a double."""
    return F.round(exact_sum, decimals).cast("double")


def mean_half_away(exact_sum: Column, count: Column, scale: int, decimals: int) -> Column:
    """Mean ``exact_sum / count`` rounded half away from zero, as a double.

    With ``A`` the sum in units of ``10**-scale`` and ``d = count * 10**(scale - decimals)``,
    the rounded mean in units of ``10**-decimals`` is ``sign(A) * floor((2|A| + d) / 2d)``.
    The floor is taken on whole numbers (``n - n mod m`` is a multiple of ``m``), so no
    step rounds.
    """
    units = _whole(exact_sum * F.lit(10**scale))
    d = _whole(count) * F.lit(10 ** (scale - decimals))
    numerator = _whole(F.lit(2) * F.abs(units) + d)
    denominator = _whole(F.lit(2) * d)
    quotient = _whole((numerator - F.pmod(numerator, denominator)) / denominator)
    signed = F.when(units < 0, -quotient).otherwise(quotient)
    return F.when(count > 0, signed.cast("double") / F.lit(10.0**decimals))
