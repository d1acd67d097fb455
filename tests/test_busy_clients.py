"""Tagging events with arms: the same rows as a plain join, a pruned scan, and a busy
client's rows split over several tasks."""

from __future__ import annotations

import pytest

from armscope.operators import cohort
from armscope.plans import catalog
from tests.conftest import assert_same_rows, data_dir


def test_same_rows_as_a_plain_join(spark):
    events = catalog.events_of(spark, data_dir("odd"))
    assignments = cohort.assign_arms(events)
    plain = events.join(assignments, "client_id")
    tagged = cohort.events_with_arm(events, assignments)
    assert_same_rows(tagged.select(*plain.columns).collect(), plain.collect())


@pytest.mark.parametrize("name", ["valid_events", "join_events_assignment", "case_when", "threshold_predicate"])
def test_scan_reads_only_needed_columns(spark, name):
    plan = getattr(catalog, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "page_url" not in plan and "user_agent" not in plan


def test_a_busy_client_is_split(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.files.maxPartitionBytes": "200k",
    }
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        events = catalog.events_of(spark, data_dir("sf0.01")).repartition(8)
        tagged = cohort.events_with_arm(events, cohort.assign_arms(events))
        tagged.collect()
        assert "skew=true" in tagged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
