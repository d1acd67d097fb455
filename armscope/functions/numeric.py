"""Rounding and ratios as reported: two decimals, halves away from zero.

Ratios of counts and of money sums are computed in exact decimal arithmetic and rounded
once, so a true half (for example 0.125) always rounds up and no binary representation
error can flip a cent. Values that are already doubles are rounded with
``round_half_away``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` places, halves away from zero.

    The number is rounded as printed, so ``1.005``, whose binary value sits just below the
    half, gives ``1.01``. Values that no decimal holds (NaN, infinity) are rounded as doubles.
    """
    printed = x.try_cast("decimal(38,15)")
    return F.coalesce(F.round(printed, digits).cast("double"), F.round(x, digits))


def ratio(numerator: Column, denominator: Column, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded to ``digits`` places, halves away from zero, as double.

    The numerator may be an integer count or a decimal(·,2) money sum; the denominator is an
    integer count. Division happens in decimal with at least twelve fractional digits, so the
    single rounding step is exact for any realistic count. A NULL input or a zero denominator
    gives NULL.
    """
    num = numerator.cast("decimal(28,2)")
    den = F.when(denominator != 0, denominator).cast("decimal(18,0)")
    return F.round(num / den, digits).cast("double")


def percent(part: Column, whole: Column, digits: int = 2) -> Column:
    """``100 * part / whole`` rounded to ``digits`` places, halves away from zero."""
    return ratio(part.cast("bigint") * F.lit(100), whole, digits)


def exact_mean(total: Column, count: Column) -> Column:
    """Unrounded mean of a decimal sum over a count, as double (NULL for a zero count)."""
    return total.cast("double") / F.when(count != 0, count).cast("double")


def plain_zero(x: Column) -> Column:
    """Turn a negative zero into zero so that signed formatting never prints ``-0.00``."""
    return x + F.lit(0.0)
