"""Display formats of the headline figures.

Two decimals, no thousands separators, NULL in gives NULL out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from armscope.functions.numeric import plain_zero


def _null_safe(x: Column, formatted: Column) -> Column:
    return F.when(x.isNotNull(), formatted)


def percent_text(x: Column) -> Column:
    """``2.64`` → ``'2.64%'``."""
    return _null_safe(x, F.format_string("%.2f%%", plain_zero(x)))


def signed_percent_text(x: Column) -> Column:
    """``0.85`` → ``'+0.85%'``, ``-0.85`` → ``'-0.85%'``; the sign is always shown."""
    return _null_safe(x, F.format_string("%+.2f%%", plain_zero(x)))


def money_text(x: Column) -> Column:
    """``52.63`` → ``'$52.63'``."""
    return _null_safe(x, F.format_string("$%.2f", plain_zero(x)))


def signed_money_text(x: Column) -> Column:
    """Sign first, then the dollar amount: ``'-$17.05'``, ``'+$17.05'``, ``'+$0.00'``."""
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit("+"))
    return _null_safe(x, F.concat(sign, F.format_string("$%.2f", F.abs(x))))


def dollar_prefixed_text(x: Column) -> Column:
    """``'$'`` followed by the value with its own sign: ``'$-16.07'``, ``'$7.50'``."""
    return _null_safe(x, F.concat(F.lit("$"), F.format_string("%.2f", plain_zero(x))))


def direction_of(delta_text: Column) -> Column:
    """``'down'`` when a formatted delta starts with a minus sign, else ``'up'``; NULL stays NULL."""
    return F.when(delta_text.isNull(), F.lit(None).cast("string")).when(
        F.trim(delta_text).startswith("-"), F.lit("down")
    ).otherwise(F.lit("up"))
