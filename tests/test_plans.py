"""Physical plans: scans are pruned and filtered, work stays in the JVM, and per-client
aggregation happens before any join."""

from __future__ import annotations

import pytest

from armscope.plans import catalog
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


REPORTS = [
    "linear_funnel",
    "revenue_metrics",
    "conditional_behavior",
    "scroll_reach",
    "device_breakdown",
    "revenue_attribution",
    "client_summary",
]


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_and_no_expand(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" not in plan


@pytest.mark.parametrize("name", REPORTS)
def test_scans_read_only_needed_columns(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
    for column in ("page_url", "user_agent", "client_timestamp"):
        assert column not in plan


def test_exposure_scan_pushes_the_event_filter(spark):
    plan = _plan(catalog.assign_arms(spark, data_dir("sf0.001")))
    assert "EqualTo(event_name,ab_experiment_init)" in plan


def test_events_are_aggregated_before_the_assignment_join(spark):
    df = catalog.linear_funnel(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    # Both join inputs are aggregates keyed by client.
    assert plan.count("Aggregate [client_id", join_at) >= 2
