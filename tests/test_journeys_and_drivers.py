"""Ordered funnel, visit flow, product sales, lost conversions and the revenue test, against
rows worked out by hand from the small made-up log of the edge-case tests."""

from __future__ import annotations

import math
import tempfile
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from armscope.functions.stats import student_t_bound, student_t_within
from armscope.operators import cohort, drivers, journeys, orders, reports, shaping, significance
from armscope.plans import catalog
from armscope.sources import reports as saved
from armscope.sources.schemas import LINEAR_FUNNEL
from tests.conftest import assert_same_rows, data_dir
from tests.test_edge_cases import LOG, _events, _lines


@pytest.fixture(scope="module")
def cohort_of(spark):
    events = _events(spark, LOG.replace("c01|8|product_added_to_cart|{}", 'c01|8|product_added_to_cart|{"sku":"SKU-000001"}')
                     .replace("c07|3|product_added_to_cart|{}", 'c07|3|product_added_to_cart|{"sku":"X"}'))
    events = events.unionByName(events)  # every row delivered twice
    assignments = cohort.assign_arms(events)
    return events, assignments, cohort.client_features(events, assignments)


def test_ordered_funnel(cohort_of):
    names = ["page_viewed", "size_changed", "product_added_to_cart", "checkout_initiated", "checkout_completed"]
    a = [(2, 66.67, 66.67), (1, 50.0, 33.33), (1, 100.0, 33.33), (1, 100.0, 33.33), (1, 100.0, 33.33)]
    b = [(1, 25.0, 25.0), (0, 0.0, 0.0), (0, None, 0.0), (0, None, 0.0), (0, None, 0.0)]
    expected = [(arm, i + 1, names[i], *row) for arm, rows in (("a", a), ("b", b)) for i, row in enumerate(rows)]
    assert_same_rows(journeys.ordered_funnel(*cohort_of).collect(), expected, ordered=True)


def test_session_flow(cohort_of):
    rows = journeys.session_flow(*cohort_of[:2]).collect()
    found = {(r.arm, r.from_event, r.to_event): (r.transitions, r.share_pct) for r in rows}
    assert found["a", None, "ab_experiment_init"] == (2, 66.67)
    assert found["a", None, "page_viewed"] == (1, 33.33)
    assert found["a", "page_viewed", "size_changed"] == found["a", "page_viewed", "scroll"] == (1, 50.0)
    for arm, visits in (("a", 3), ("b", 4)):
        assert sum(n for (x, start, _), (n, _) in found.items() if x == arm and start is None) == visits
        assert sum(n for (x, _, end), (n, _) in found.items() if x == arm and end is None) == visits


def test_long_visits_flow_as_if_sorted_whole(spark):
    events = catalog.events_of(spark, data_dir("odd"))
    # One made-up visit holds all events of a third of the clients, over the whole span.
    one = F.pmod(F.hash("client_id"), F.lit(3)) == 0
    events = events.withColumn("session_id", F.when(one, "endless").otherwise(F.col("session_id")))
    events = events.withColumn("client_id", F.when(one, "prober").otherwise(F.col("client_id")))
    assignments = cohort.assign_arms(events)
    arms, visits = dict(assignments.collect()), defaultdict(dict)
    for e in cohort.valid_traffic(events).where("session_id IS NOT NULL").collect():
        seen, at = visits[e.client_id, e.session_id], e.ingestion_timestamp or datetime.max
        seen[e.event_id, e.event_name] = min(at, seen.get((e.event_id, e.event_name), at))
    moves = Counter()
    for (client, _), seen in visits.items():
        if client in arms:
            names = [None, *(name for _, _, name in sorted((at, i, name) for (i, name), at in seen.items())), None]
            moves.update((arms[client], a, b) for a, b in zip(names, names[1:]))
    assert "prober" in arms
    assert {(r.arm, r.from_event, r.to_event): r.transitions for r in journeys.session_flow(events, assignments).collect()} == moves


def test_product_sales(spark, cohort_of):
    events, assignments, features = cohort_of
    reported = orders.extract_orders(events, assignments)
    out = drivers.product_sales(events, assignments, reported, _lines(spark), cohort.arm_population(features))
    assert_same_rows(
        out.collect(),
        [("a", "SKU-000001", 1, 2, 3, 180.0, 60.0), ("b", "SKU-000001", 0, 1, 4, 120.0, 30.0), ("b", "X", 1, 0, 0, 0.0, 0.0)],
    )


def test_friction_effects_add_up_to_the_gap(cohort_of):
    rows = drivers.friction_attribution(cohort_of[2]).collect()
    found = {(r.link, r.group_name): r for r in rows}
    none = found["scroll to selector", "none"]
    assert (none.users_a, none.users_b, none.rate_a) == (1, 3, 100.0)
    assert math.isclose(none.mix_effect, 100 * (3 / 4 - 1 / 3)) and math.isclose(none.rate_effect, -50.0)
    gap = lambda link: sum(r.mix_effect + r.rate_effect for r in rows if r.link == link)
    assert math.isclose(gap("scroll to selector"), 25 - 200 / 3)
    assert math.isclose(gap("selector to purchase"), 75 - 200 / 3)


def test_student_t():
    assert math.isclose(student_t_within(3.0, 1.0), 2 / math.pi * math.atan(3.0), rel_tol=1e-11)
    assert math.isclose(student_t_within(3.0, 2.0), 3 / math.sqrt(11), rel_tol=1e-11)
    assert math.isclose(student_t_bound(0.95, 10.0), 2.2281388520, rel_tol=1e-9)
    assert math.isclose(student_t_bound(0.95, 1e9), 1.9599639870, rel_tol=1e-8)


def test_revenue_significance(spark):
    revenue = {"a": [180, 0, 0], "b": [60, 60, 0, 0], "c": [5]}
    clients = spark.createDataFrame([(arm, r) for arm, rs in revenue.items() for r in rs], "arm string, revenue int")
    b, c = significance.revenue_significance(clients.selectExpr("arm", "cast(revenue as decimal(28,2)) revenue")).orderBy("arm").collect()
    assert (b.users, b.mean_revenue, b.control_users, b.control_mean_revenue, b.difference) == (4, 30.0, 3, 60.0, -30.0)
    assert math.isclose(b.t_statistic, -30 / math.sqrt(3900))
    assert math.isclose(b.degrees_of_freedom, 3900**2 / (3600**2 / 2 + 300**2 / 3))
    assert math.isclose(b.ci_low + b.ci_high, -60.0) and b.ci_low < -200 and 0.6 < b.p_value < 0.7
    assert c.difference == -55.0 and c[6:] == (None,) * 5


def test_chart_points_are_labelled_and_placed(spark, cohort_of):
    events, assignments, features = cohort_of
    totals = orders.order_totals(orders.extract_orders(events, assignments), _lines(spark))
    labels = spark.createDataFrame([("a", "Old gallery")], "arm string, arm_label string")
    rows = shaping.chart_data(
        reports.linear_funnel(features), reports.conditional_behavior(features), reports.scroll_reach(features),
        reports.revenue_attribution(totals, cohort.arm_population(features)), labels,
    ).collect()
    assert len(rows) == 6 + 4 + 10 + 3
    assert ("funnel", "a", "Old gallery", 3, "Conversion", 66.67) in rows
    assert ("segments", "b", None, 2, "Size Selector", 100.0) in rows
    assert ("scroll", "b", None, 4, "75%", 25.0) in rows
    assert ("waterfall", None, None, 3, "Net RPU Delta", -30.0) in rows


def test_saved_reports_keep_any_text(spark):
    # Arm names made up for the test.
    arms = [None, "", " ", "b ", 'say "hi", b', "two\nlines", "back\\slash", "end\\", "\\N", "\\\\N", "\\"]
    rows = [(arm, i, 0, 0, None, 0, 0.0, 0, 0, 0.0) for i, arm in enumerate(arms)]
    out = tempfile.mkdtemp(prefix="armscope-text-")
    saved.write_report(spark.createDataFrame(rows, LINEAR_FUNNEL), f"{out}/1_linear_funnel")
    back = saved.read_report(spark, out, "1_linear_funnel").collect()
    assert sorted((tuple(r) for r in back), key=lambda r: r[1]) == rows
