"""Column expressions: payload parsing, exact rounding and display formats."""

from armscope.functions.numeric import exact_mean, percent, plain_zero, ratio, round_half_away
from armscope.functions.payload import (
    as_decimal_double,
    as_whole_bigint,
    is_json_object,
    payload_text,
    payload_text_as_written,
)
from armscope.functions.text import (
    direction_of,
    dollar_prefixed_text,
    money_text,
    percent_text,
    signed_money_text,
    signed_percent_text,
)

__all__ = [
    "as_decimal_double",
    "as_whole_bigint",
    "direction_of",
    "dollar_prefixed_text",
    "exact_mean",
    "is_json_object",
    "money_text",
    "payload_text",
    "payload_text_as_written",
    "percent",
    "percent_text",
    "plain_zero",
    "ratio",
    "round_half_away",
    "signed_money_text",
    "signed_percent_text",
]
