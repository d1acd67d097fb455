"""Analyses over a folder of tables, with the small made-up log of the edge-case tests; all
expected rows were worked out by hand."""

from __future__ import annotations

import tempfile

import pytest

from armscope.plans import catalog
from tests.conftest import assert_same_rows
from tests.test_edge_cases import _events, _lines

EXPECTED = {
    "user_flags": [
        ("c01", "a", 1, 1, 1), ("c02", "a", 0, 0, 0), ("c03", "a", 1, 0, 1),
        ("c06", "b", 0, 0, 1), ("c07", "b", 1, 1, 1), ("c09", "b", 0, 0, 1), ("c10", "b", 0, 0, 0),
    ],
    "user_max_property": [("c01", "a", 100.0), ("c02", "a", 25.0), ("c06", "b", None), ("c07", "b", 9.99), ("c09", "b", 75.0)],
    "join_orders_items": [
        ("c01", "a", 101, 1, 100.0), ("c01", "a", 101, 2, 50.0), ("c01", "a", 102, 3, 30.0),
        ("c06", "b", 201, 4, 40.0), ("c06", "b", 201, 5, 20.0), ("c07", "b", 201, 4, 40.0), ("c07", "b", 201, 5, 20.0),
    ],
    "join_arm_totals": [("a", 17, 3, 17 / 3), ("b", 15, 4, 3.75)],
    "join_arm_pair": [("a", "b", 3, 4)],
    "agg_avg": [("a", 2, 90.0), ("b", 1, 120.0)],
    "group_by_expression": [("a", "Default Bypasser", 1), ("a", "Size Selector", 2), ("b", "Default Bypasser", 3), ("b", "Size Selector", 1)],
    "client_summary": [
        ("c01", "a", 1, 1, 1, 100.0, 2, 180.0), ("c02", "a", 0, 0, 0, 25.0, 0, 0.0), ("c03", "a", 1, 0, 1, None, 0, 0.0),
        ("c06", "b", 0, 0, 1, None, 1, 60.0), ("c07", "b", 1, 1, 1, 9.99, 1, 60.0), ("c09", "b", 0, 0, 1, 75.0, 0, 0.0),
        ("c10", "b", 0, 0, 0, None, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="armscope-small-log-")
    _events(spark).write.parquet(f"{path}/web_events.parquet")
    _lines(spark).write.parquet(f"{path}/order_line_items.parquet")
    return path


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_hand_worked_rows(spark, folder, name):
    assert_same_rows(getattr(catalog, name)(spark, folder).collect(), EXPECTED[name])


def test_dashboard_load(spark, folder):
    expected = [("funnel", 2), ("revenue", 2), ("conditional", 4), ("scroll", 10), ("device", 5), ("attribution", 1)]
    assert_same_rows(catalog.dashboard_load(spark, folder).collect(), expected)
