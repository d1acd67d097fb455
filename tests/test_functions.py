"""Column functions: payload parsing, exact rounding and display formats."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from armscope.functions import (
    as_decimal_double,
    as_whole_bigint,
    is_json_object,
    payload_text,
    payload_text_as_written,
    percent,
    ratio,
    round_half_away,
    signed_money_text,
    signed_percent_text,
)

# Payloads made up for the test, covering every form the order id and depth can take.
PAYLOADS = [
    '{"order_id":4000000123,"currency":"USD"}',
    '{"order_id":4000000123.0}',
    '{"order_id":"4000000123"}',
    '{"order_id":"123.0"}',
    '{"order_id":123.5}',
    '{"order_id":"n/a"}',
    '{"order_id":1e3}',
    '{"order_id":99999999999999999999}',
    '{"order_id":null}',
    '{"currency":"USD"}',
    '{"order_id":4000000123',
    '{"scroll_depth_pct":85.50,"viewport_h":700}',
    '{"scroll_depth_pct":"42"}',
    '{"scroll_depth_pct":100.4}',
    '{"scroll_depth_pct":"NaN"}',
    '{"scroll_depth_pct":"5d"}',
    '{"experiment_var":"b "}',
    '{"experiment_var":null}',
    '  {"experiment_var":"a"}  ',
    "[1, 2]",
    "",
    "{'experiment_var':'a'}",
    '{"experiment_var":"a"},{"x":1}',
    '{"experiment_var":"a"}}',
    '{"experiment_var":"a","experiment_var":"b"}',
    '{"order_id":4000000123.0,"lines":[{"order_id":7}]}',
    '{"lines":[{"order_id":7}]}',
]


def _whole(text):
    """Brute-force whole-number reading of a payload's order id text."""
    if text is None:
        return None
    try:
        value = Fraction(Decimal(text.strip()))
    except Exception:
        return None
    if value.denominator != 1 or not (-(2**63) <= value.numerator < 2**63):
        return None
    return int(value)


def _json_value(payload, key, as_written=False):
    try:
        obj = json.loads(payload)
    except Exception:
        return None
    if not isinstance(obj, dict) or obj.get(key) is None:
        return None
    value = obj[key]
    if isinstance(value, str):
        return value
    if as_written and isinstance(value, (int, float)) and not isinstance(value, bool):
        return re.search(r'"' + key + r'"\s*:\s*([-0-9.eE+]+)', payload).group(1)
    return value


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "p string")
    return df.select(
        "p",
        as_whole_bigint(payload_text("p", "order_id")).alias("order_id"),
        as_decimal_double(payload_text("p", "scroll_depth_pct")).alias("depth"),
        payload_text("p", "experiment_var").alias("arm"),
        payload_text_as_written("p", "order_id").alias("order_text"),
        payload_text_as_written("p", "scroll_depth_pct").alias("depth_text"),
        is_json_object("p").alias("valid"),
    ).collect()


def test_order_id_is_whole_number_or_null(parsed):
    for row in parsed:
        raw = _json_value(row.p, "order_id")
        expected = _whole(str(raw)) if raw is not None else None
        assert row.order_id == expected, row.p


def test_depth_is_decimal_number_or_null(parsed):
    for row in parsed:
        raw = _json_value(row.p, "scroll_depth_pct")
        expected = None
        if raw is not None and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", str(raw)):
            expected = float(raw)
        assert row.depth == expected, row.p


def test_arm_text_is_kept_exactly(parsed):
    for row in parsed:
        assert row.arm == _json_value(row.p, "experiment_var"), row.p


def test_numbers_keep_their_text_as_written(parsed):
    for row in parsed:
        assert row.order_text == _json_value(row.p, "order_id", as_written=True), row.p
        assert row.depth_text == _json_value(row.p, "scroll_depth_pct", as_written=True), row.p


def test_payload_validity(parsed):
    for row in parsed:
        try:
            expected = isinstance(json.loads(row.p), dict)
        except Exception:
            expected = False
        assert row.valid == expected, row.p


def _half_up(x: Fraction, digits=2) -> float:
    q = Decimal(x.numerator) / Decimal(x.denominator)
    return float(q.quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**7)), min_size=1, max_size=30))
def test_percent_rounds_exact_halves_up(spark, pairs):
    rows = spark.createDataFrame([(min(k, n), n) for k, n in pairs], "k long, n long")
    got = [r[0] for r in rows.select(percent(F.col("k"), F.col("n"))).collect()]
    assert got == [_half_up(Fraction(100 * min(k, n), n)) for k, n in pairs]


def test_percent_of_true_halves(spark):
    rows = spark.createDataFrame([(1, 32), (1, 20000), (201, 20000), (1, 8)], "k long, n long")
    assert [r[0] for r in rows.select(percent(F.col("k"), F.col("n"))).collect()] == [3.13, 0.01, 1.01, 12.5]


def test_money_ratio_rounds_from_exact_sum(spark):
    rows = spark.createDataFrame([(Decimal("1.05"), 2), (Decimal("-1.05"), 2), (Decimal("10"), 3)], "s decimal(18,2), n long")
    assert [r[0] for r in rows.select(ratio(F.col("s"), F.col("n"))).collect()] == [0.53, -0.53, 3.33]


def test_round_half_away_on_doubles(spark):
    rows = spark.createDataFrame([(2.675,), (-16.075,), (0.125,), (None,)], "x double")
    assert [r[0] for r in rows.select(round_half_away(F.col("x"))).collect()] == [2.68, -16.08, 0.13, None]


def test_signed_formats(spark):
    rows = spark.createDataFrame([(0.85,), (-0.85,), (0.0,), (-0.0,), (None,)], "x double")
    out = rows.select(signed_percent_text(F.col("x")), signed_money_text(F.col("x") * 20)).collect()
    assert [tuple(r) for r in out] == [
        ("+0.85%", "+$17.00"),
        ("-0.85%", "-$17.00"),
        ("+0.00%", "+$0.00"),
        ("+0.00%", "+$0.00"),
        (None, None),
    ]
