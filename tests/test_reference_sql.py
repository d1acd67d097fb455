"""Every analysis with reference SQL returns the SQL's rows, on sample and dirty tables."""

from __future__ import annotations

import pytest

from armscope.plans import catalog
from armscope.plans.reference_sql import available, reference_sql
from tests.conftest import assert_same_rows, data_dir, duck

# Analyses whose saved output is re-read: compare their returned rows the same way.
NAMES = available()
# Reports whose row order is part of the result.
ORDERED = {
    "linear_funnel",
    "revenue_metrics",
    "conditional_behavior",
    "scroll_reach",
    "device_breakdown",
    "order_by",
    "daily_arm_trend",
    "arm_significance",
    "late_arrival_profile",
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    path = data_dir(folder)
    result = getattr(catalog, name)(spark, path)
    sql_rows = duck(path).execute(reference_sql(name)).fetchall()
    assert_same_rows(result.collect(), sql_rows, ordered=name in ORDERED)


@pytest.mark.parametrize("name", NAMES)
def test_column_names_match_reference_sql(spark, name):
    path = data_dir("sf0.001")
    result = getattr(catalog, name)(spark, path)
    con = duck(path)
    con.execute(reference_sql(name))
    assert result.columns == [d[0] for d in con.description]
