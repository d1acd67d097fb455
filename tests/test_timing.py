"""Last shown arm and time to purchase on small logs made up for the tests."""

from __future__ import annotations

import pytest

from armscope.operators import cohort, timing
from tests.conftest import assert_same_rows
from tests.test_edge_cases import _events

SHOWN = """
c1|5|page_viewed|{}|valid|Desktop
c1|10|ab_experiment_init|{"experiment_var":"a"}|bot|Desktop
c1|10|size_changed|{}|valid|Desktop
c1|7000|ab_experiment_init|{"experiment_var":"c"}|valid|Desktop
c1|7000|ab_experiment_init|{"experiment_var":"b"}|bot|Desktop
c1|7100|ab_experiment_init|{}|bot|Desktop
c1|20000|scroll|{}|valid|Desktop
c1||checkout_initiated|{}|valid|Desktop
c2|1|page_viewed|{}|valid|Desktop
"""

# Followed for 1 (bought), 2 (bought), 2 (bought), 2 and 10 minutes.
BOUGHT = """
p1|0|ab_experiment_init|{"experiment_var":"a"}|valid|Desktop
p1|119|checkout_completed|{}|valid|Desktop
p1|500|checkout_completed|{}|valid|Desktop
p2|10|ab_experiment_init|{"experiment_var":"a"}|bot|Desktop
p2|5|checkout_completed|{}|valid|Desktop
p2|130|checkout_completed|{}|valid|Desktop
p3|0|ab_experiment_init|{"experiment_var":"a"}|valid|Desktop
p3|179|checkout_completed|{}|valid|Desktop
p4|480|ab_experiment_init|{"experiment_var":"a"}|valid|Desktop
p5|0|ab_experiment_init|{"experiment_var":"a"}|valid|Desktop
p5|600|page_viewed|{}|valid|Desktop
p6||ab_experiment_init|{"experiment_var":"a"}|valid|Desktop
q1|0|ab_experiment_init|{"experiment_var":"b"}|valid|Desktop
q1|60|checkout_completed|{}|valid|Desktop
"""


def test_last_shown_arm(spark):
    events = _events(spark, SHOWN)
    rows = timing.arm_at_event(events.unionByName(events), cohort.assign_arms(events)).collect()
    seconds = lambda t: t and t.hour * 3600 + t.minute * 60 + t.second
    assert_same_rows(
        [(r.event_name, seconds(r.event_time), r.arm, r.shown_arm, seconds(r.shown_at)) for r in rows],
        [
            ("page_viewed", 5, "a", None, None), ("size_changed", 10, "a", "a", 10), ("ab_experiment_init", 7000, "a", "b", 7000),
            ("scroll", 20000, "a", "b", 7000), ("checkout_initiated", None, "a", None, None),
        ],
    )


@pytest.mark.parametrize("copies", [1, 2])
def test_time_to_purchase(spark, copies):
    events = _events(spark, BOUGHT)
    events = events if copies == 1 else events.unionByName(events)
    first, second = 100 * 0.8 * (1 / (5 * 4)) ** 0.5, 100 * 0.4 * (1 / (5 * 4) + 2 / (4 * 2)) ** 0.5
    assert_same_rows(
        timing.time_to_purchase(events).collect(),
        [("a", 1, 5, 1, 20.0, first), ("a", 2, 4, 2, 60.0, second), ("b", 1, 1, 1, 100.0, None)],
    )
    assert timing.time_to_purchase(events.limit(0)).count() == 0
