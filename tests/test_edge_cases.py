"""The reports on a small hand-written event log that exercises every tricky rule.

The log below is made up for the test. Each client stands for one rule: c01 sees both
arms (the first wins) and fires a checkout twice; c02's exposure is invalid traffic but
still sets its arm; c03 converts with an order that has no lines; c04's first exposure
names no arm; c05 is never exposed; c06 acts before its exposure and reports an order as a
quoted number; c07 reports the same order as c06; c08 has only invalid rows; c09 has an
exposure with no time; c10 has two exposures at the same time. The expected rows were
worked out by hand.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from armscope.operators import cohort, orders, reports, shaping
from armscope.sources.schemas import EVENT_LOG, LINE_ITEMS
from tests.conftest import assert_same_rows

# client_id|seconds after 2024-01-01|event_name|event_data|quality|device (empty = NULL)
LOG = """
c01|1|ab_experiment_init|{"experiment_var":"a","extra":1}|valid|Desktop
c01|2|ab_experiment_init|{"experiment_var":"b"}|valid|Desktop
c01|3|page_viewed|{}|valid|Desktop
c01|4|size_changed|{}|valid|Desktop
c01|5|size_changed|{}|valid|Desktop
c01|6|scroll|{"scroll_depth_pct":30}|valid|Desktop
c01|7|scroll|{"scroll_depth_pct":100}|valid|Desktop
c01|8|product_added_to_cart|{}|valid|Desktop
c01|9|checkout_initiated|{}|valid|Desktop
c01|10|checkout_completed|{"order_id":101}|valid|Desktop
c01|11|checkout_completed|{"order_id":101}|valid|Desktop
c01|12|checkout_completed|{"order_id":102.0}|valid|Desktop
c02|1|ab_experiment_init|{"experiment_var":"a"}|bot|Mobile
c02|2|page_viewed|{}|valid|Mobile
c02|3|scroll|{"scroll_depth_pct":25}|valid|Mobile
c02|4|size_changed|{}|bot|Mobile
c03|1|ab_experiment_init|{"experiment_var":"a"}|valid|Mobile
c03|2|size_changed|{}|valid|Desktop
c03|3|checkout_completed|{"order_id":999}|valid|Desktop
c04|1|ab_experiment_init|{}|valid|Mobile
c04|2|ab_experiment_init|{"experiment_var":"b"}|valid|Mobile
c05|1|page_viewed|{}|valid|Mobile
c06|1|page_viewed|{}|valid|Mobile
c06|2|ab_experiment_init|{"experiment_var":"b"}|valid|Mobile
c06|3|scroll|{"scroll_depth_pct":"n/a"}|valid|Mobile
c06|4|checkout_completed|{"order_id":"201"}|valid|Mobile
c07|1|ab_experiment_init|{"experiment_var":"b"}|valid|Mobile
c07|2|size_changed|{}|valid|Mobile
c07|3|product_added_to_cart|{}|valid|Mobile
c07|4|scroll|{"scroll_depth_pct":9.99}|valid|Mobile
c07|5|checkout_completed|{"order_id":201}|valid|Mobile
c08|1|ab_experiment_init|{"experiment_var":"b"}|bot|Tablet
c09||ab_experiment_init|{"experiment_var":"a"}|valid|
c09|1|ab_experiment_init|{"experiment_var":"b"}|valid|
c09|2|scroll|{"scroll_depth_pct":75}|valid|
c09|3|checkout_completed|{"order_id":"x"}|valid|
c10|1|ab_experiment_init|{}|valid|Tablet
c10|1|ab_experiment_init|{"experiment_var":"b"}|valid|Tablet
|1|ab_experiment_init|{"experiment_var":"a"}|valid|Mobile
"""

LINES = [(101, 100), (101, 50), (102, 30), (201, 40), (201, 20), (300, 500)]

T0 = dt.datetime(2024, 1, 1)


def _events(spark, log=LOG):
    rows = []
    for i, line in enumerate(l for l in log.strip().splitlines()):
        client, t, name, data, quality, device = line.split("|")
        ts = T0 + dt.timedelta(seconds=int(t)) if t else None
        rows.append(
            (i, client or None, f"s-{client}", ts, ts, name, data, quality or None, device or None, None, None)
        )
    return spark.createDataFrame(rows, EVENT_LOG)


def _lines(spark, lines=LINES):
    rows = [
        (oid, n + 1, "SKU-000001", 1, None if v is None else Decimal(v), None if v is None else Decimal(v), "USD", T0)
        for n, (oid, v) in enumerate(lines)
    ]
    return spark.createDataFrame(rows, LINE_ITEMS)


def _reports(spark, events, lines):
    assignments = cohort.assign_arms(events)
    features = cohort.client_features(events, assignments)
    device_features = cohort.client_features(events, assignments, by=["device"])
    totals = orders.order_totals(orders.extract_orders(events, assignments), lines)
    population = cohort.arm_population(features)
    funnel = reports.linear_funnel(features)
    revenue = reports.revenue_metrics(totals, population)
    return {
        "R1": funnel,
        "R2": revenue,
        "R3": reports.conditional_behavior(features),
        "R4": reports.scroll_reach(features),
        "R5": reports.device_breakdown(device_features),
        "R6": reports.revenue_attribution(totals, population),
        "D4": shaping.kpi_summary(funnel, revenue),
        "D6": shaping.attribution_waterfall(reports.revenue_attribution(totals, population)),
    }


EXPECTED = {
    "R1": [("a", 3, 2, 2, 66.67, 1, 33.33, 1, 2, 66.67), ("b", 4, 1, 1, 25.0, 1, 25.0, 0, 3, 75.0)],
    "R2": [("a", 3, 2, 90.0, 180.0, 60.0), ("b", 4, 1, 120.0, 120.0, 30.0)],
    "R3": [
        ("a", "Default Bypasser", 1, 0.0, 0.0),
        ("a", "Size Selector", 2, 50.0, 100.0),
        ("b", "Default Bypasser", 3, 0.0, 66.67),
        ("b", "Size Selector", 1, 100.0, 100.0),
    ],
    "R4": [("a", 3, 66.67, 66.67, 33.33, 33.33, 33.33), ("b", 4, 25.0, 25.0, 25.0, 25.0, 0.0)],
    "R5": [
        ("a", "Desktop", 2, 2, 100.0, 100.0),
        ("a", "Mobile", 2, 0, 0.0, 0.0),
        ("b", "Mobile", 2, 1, 50.0, 100.0),
        ("b", "Tablet", 1, 0, 0.0, 0.0),
        ("b", None, 1, 0, 0.0, 100.0),
    ],
    "R6": [("a", "b", 60.0, 30.0, -30.0, -37.5, 7.5)],
    "D4": [(66.67, 75.0, 8.33, 60.0, 30.0, -30.0)],
    "D6": [
        (1, "Conversion Drop", "relative", -37.5, "$-37.50"),
        (2, "AOV Drift", "relative", 7.5, "$7.50"),
        (3, "Net RPU Delta", "total", -30.0, "$-30.00"),
    ],
}


@pytest.fixture(scope="module")
def hand_reports(spark):
    return _reports(spark, _events(spark), _lines(spark))


@pytest.mark.parametrize("report", sorted(EXPECTED))
def test_hand_worked_rows_in_report_order(hand_reports, report):
    assert_same_rows(hand_reports[report].collect(), EXPECTED[report], ordered=True)


def test_assignment_rules(spark):
    arms = dict(cohort.assign_arms(_events(spark)).collect())
    # First exposure wins (c01), invalid exposure still assigns (c02), NULL first arm drops
    # the client (c04), NULL time sorts last (c09), a tie goes to the non-NULL arm (c10).
    assert arms == {"c01": "a", "c02": "a", "c03": "a", "c06": "b", "c07": "b", "c08": "b", "c09": "b", "c10": "b"}


def test_repeated_rows_and_partitioning_change_nothing(spark, hand_reports):
    events = _events(spark)
    doubled = events.unionByName(events).repartition(7)
    again = _reports(spark, doubled, _lines(spark))
    for name, expected in EXPECTED.items():
        assert_same_rows(again[name].collect(), expected, ordered=True)


def test_order_without_lines_removes_arm_from_revenue(spark):
    lines = [x for x in LINES if x[0] != 201]
    out = _reports(spark, _events(spark), _lines(spark, lines))
    assert [r.arm for r in out["R2"].collect()] == ["a"]
    assert out["R6"].count() == 0
    assert out["D6"].count() == 0
    d4 = out["D4"].first()
    assert d4.rpu_b is None and d4.rpu_delta is None and d4.rpu_a == 60.0


def test_order_with_only_null_values_counts_but_has_no_value(spark):
    out = _reports(spark, _events(spark), _lines(spark, LINES + [(999, None)]))
    a = [r for r in out["R2"].collect() if r.arm == "a"][0]
    assert (a.total_orders, a.avg_order_value_aov, a.revenue_per_user_rpu) == (3, 90.0, 60.0)


def test_arm_without_scrolls_is_absent_from_reach(spark):
    log = "\n".join(
        l for l in LOG.strip().splitlines() if not (l.split("|")[2] == "scroll" and l.split("|")[0] in ("c06", "c07", "c09"))
    )
    out = _reports(spark, _events(spark, log), _lines(spark))
    assert [r.arm for r in out["R4"].collect()] == ["a"]


def test_malformed_payload_gives_null_not_an_error(spark):
    log = LOG.replace('c02|3|scroll|{"scroll_depth_pct":25}', "c02|3|scroll|{bad")
    out = _reports(spark, _events(spark, log), _lines(spark))
    a = out["R4"].collect()[0]
    assert (a.depth_10_pct, a.depth_25_pct) == (33.33, 33.33)


def test_swapped_roles_flip_the_revenue_delta_sign(spark):
    from armscope.config import ExperimentConfig

    cfg = ExperimentConfig(control_arm="b", variant_arm="a")
    events, lines = _events(spark), _lines(spark)
    assignments = cohort.assign_arms(events, cfg)
    features = cohort.client_features(events, assignments, cfg)
    totals = orders.order_totals(orders.extract_orders(events, assignments, cfg), lines)
    summary = shaping.kpi_summary(
        reports.linear_funnel(features), reports.revenue_metrics(totals, cohort.arm_population(features)), cfg
    )
    cards = {r.label: r for r in shaping.kpi_cards(summary).collect()}
    assert cards["ARM B REV/USER"].delta == "+$30.00"
    assert cards["ARM B REV/USER"].direction == "up"


def test_invariants(hand_reports):
    funnel = {r.arm: r for r in hand_reports["R1"].collect()}
    for r in funnel.values():
        assert max(r.page_viewed, r.size_changed, r.atc, r.checkout_initiated, r.completed) <= r.base_users
    segments = hand_reports["R3"].groupBy("arm").agg(F.sum("segment_user_count").alias("n")).collect()
    assert {r.arm: r.n for r in segments} == {a: r.base_users for a, r in funnel.items()}
    for r in hand_reports["R4"].collect():
        pcts = [r.depth_10_pct, r.depth_25_pct, r.depth_50_pct, r.depth_75_pct, r.depth_100_pct]
        assert pcts == sorted(pcts, reverse=True)
    per_arm = hand_reports["R5"].groupBy("arm").agg(F.sum("total_users").alias("n")).collect()
    for r in per_arm:
        assert r.n >= funnel[r.arm].base_users
