"""Reading values out of the JSON text carried by each event.

All functions return Spark Column expressions, so parsing runs inside the JVM's
generated code. A payload that is not well-formed JSON, a missing key and a JSON
``null`` all give NULL; one dirty row never fails a job.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A JSON number written in plain or exponent notation, optionally surrounded by blanks.
_DECIMAL_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A whole number in plain notation, with an optional all-zero fraction ("123", "123.0").
_PLAIN_WHOLE = r"^\s*[+-]?[0-9]+(\.0*)?\s*$"
_EXPONENT_FORM = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+\s*$"


# Only JSON as its standard defines it.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def payload_values(payload: Column | str, *keys: str) -> Column:
    """The named top-level values of a JSON object as a struct of texts, from one strict parse.

    Strings give their content; numbers give a normalised number text; a missing key and JSON
    null give NULL, and of a repeated key the last value counts. The struct is NULL unless the
    text is one well-formed JSON object.
    """
    fields = T.StructType([T.StructField(key, T.StringType()) for key in keys])
    # Wrapped, so that whatever precedes or follows the object breaks the parse.
    wrapped = F.concat(F.lit('[{"p":'), _col(payload), F.lit("}]"))
    return F.from_json(wrapped, T.ArrayType(T.StructType([T.StructField("p", fields)])), _STRICT)[0]["p"]


def payload_text(payload: Column | str, key: str) -> Column:
    """Top-level ``key`` of a JSON object as text (see ``payload_values``)."""
    return payload_values(payload, key)[key]


def payload_text_as_written(payload: Column | str, key: str, values: Column | None = None) -> Column:
    """Like ``payload_text``, but a number keeps the exact text it has in the payload.

    The JSON parser re-prints numbers (``4000000123.0`` comes back as ``4.000000123E9``), so
    the number is looked up in the text: the first one behind this key, at any depth, that
    denotes the value the parser read. ``values`` is a struct from ``payload_values`` to use.
    """
    col = _col(payload)
    parsed = payload_text(col, key) if values is None else values[key]
    behind = r'"' + re.escape(key) + r'"\s*:\s*'
    numbers = F.regexp_extract_all(col, F.lit(behind + r"(-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)\s*[,}]"))
    strings = F.regexp_extract_all(col, F.lit(behind + r'"([^"\\]*)"'))

    def written(value: Column) -> Column:
        same = F.filter(numbers, lambda number: number.try_cast("double") == value.try_cast("double"))
        is_number = value.rlike(_DECIMAL_NUMBER) & ~F.array_contains(strings, value)
        return F.coalesce(F.when(is_number, F.get(same, F.lit(0))), value)

    return _once(parsed, written)


def as_whole_bigint(text: Column) -> Column:
    """Text of a whole number as a 64-bit integer, else NULL.

    ``'123'``, ``'123.0'`` and ``'1.23e2'`` give 123; fractions, words, empty text and
    values outside the 64-bit range give NULL.
    """

    def whole(text: Column) -> Column:
        plain = F.regexp_extract(text, r"^\s*([+-]?[0-9]+)", 1).try_cast("bigint")
        exact = text.try_cast("decimal(38,18)")
        # The decimal rounds very small fractions to zero.
        tiny = (exact == 0) & (text.try_cast("double") != 0)
        return F.when(text.rlike(_PLAIN_WHOLE), plain).when(
            text.rlike(_EXPONENT_FORM) & (exact == F.floor(exact)) & ~tiny, exact.try_cast("bigint")
        )

    return _once(text, whole)


def as_decimal_double(text: Column) -> Column:
    """Text of a decimal number (plain or exponent form) as a double, else NULL.

    Words such as ``'n/a'``, ``'NaN'`` or ``'Infinity'`` and Java-only forms such as
    ``'5d'`` give NULL. Values are not clamped.
    """
    return F.regexp_extract(text, _DECIMAL_NUMBER, 0).try_cast("double")


def is_json_object(payload: Column | str) -> Column:
    """True when the text is exactly one well-formed JSON object (blanks around it allowed).

    Truncated objects, arrays, scalars, single-quoted keys and trailing text are false;
    NULL text is false. Keys may repeat.
    """
    return payload_values(payload, "").isNotNull()


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` evaluated a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
