"""Significance of the conversion gap and the daily trend, against plain Python.

The rows here are made up for the test; they cover arms where nobody or everybody
converted, a lone client, and events without an ingestion time.
"""

from __future__ import annotations

import datetime as dt
import math
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from armscope.functions.stats import erfc, two_sided_p
from armscope.operators import cohort, significance, trend
from armscope.sources.schemas import EVENT_LOG


def test_erfc_matches_python(spark):
    xs = [i / 20 for i in range(0, 161)]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = df.select("x", erfc(F.col("x")).alias("e"), two_sided_p(F.col("x")).alias("p")).collect()
    for row in got:
        assert row.e == pytest.approx(math.erfc(row.x), rel=2e-7, abs=1e-300)
        assert row.p == pytest.approx(2 * (1 - NormalDist().cdf(row.x)), rel=2e-6, abs=1e-12)


def _features(spark, counts):
    """Per-client feature rows: ``counts`` maps arm -> (clients, converters)."""
    rows = []
    for arm, (clients, converters) in counts.items():
        rows += [(f"{arm}-{i}", arm, 1 if i < converters else 0) for i in range(clients)]
    return spark.createDataFrame(rows, "client_id string, arm string, has_co int")


def _expected(n1, x1, n2, x2, confidence=0.95):
    p1, p2 = x1 / n1, x2 / n2
    diff = p2 - p1
    pooled = (x1 + x2) / (n1 + n2)
    se = math.sqrt(pooled * (1 - pooled) * (1 / n1 + 1 / n2))
    z = diff / se if se > 0 else None
    p = math.erfc(abs(z) / math.sqrt(2)) if z is not None else None
    half = NormalDist().inv_cdf(0.5 + confidence / 2) * math.sqrt(
        p1 * (1 - p1) / n1 + p2 * (1 - p2) / n2
    )
    return diff * 100, (diff - half) * 100, (diff + half) * 100, z, p


@pytest.mark.parametrize(
    "counts",
    [
        {"a": (2497, 66), "b": (2736, 49)},
        {"a": (1000, 100), "b": (1000, 150), "c": (3, 0)},
        {"a": (10, 0), "b": (12, 0)},
        {"a": (5, 5), "b": (1, 1)},
        {"a": (1, 0), "b": (1, 1)},
    ],
)
def test_significance_matches_formula(spark, counts):
    got = significance.conversion_significance(_features(spark, counts)).collect()
    control = counts["a"]
    assert [r.variant_arm for r in got] == sorted(a for a in counts if a != "a")
    for row in got:
        n2, x2 = counts[row.variant_arm]
        diff, low, high, z, p = _expected(*control, n2, x2)
        assert (row.control_users, row.control_converters) == control
        assert (row.variant_users, row.variant_converters) == (n2, x2)
        assert row.cr_delta_pct == pytest.approx(diff, abs=0.005 + 1e-9)
        assert row.ci_low_pct == pytest.approx(low, abs=0.005 + 1e-9)
        assert row.ci_high_pct == pytest.approx(high, abs=0.005 + 1e-9)
        if z is None:
            assert row.z_score is None and row.p_value is None and row.significant is None
        else:
            assert row.z_score == pytest.approx(z, abs=5e-5 + 1e-9)
            assert row.p_value == pytest.approx(p, abs=5e-7 + 1e-9)
            assert row.significant == (p < 0.05)


def test_published_figures_drop_is_significant(spark):
    # 66 of 2,497 against 49 of 2,736: pooled rate 115 / 5,233, so z = -0.00852 / 0.00406.
    row = significance.conversion_significance(
        _features(spark, {"a": (2497, 66), "b": (2736, 49)})
    ).first()
    assert (row.control_cr_pct, row.variant_cr_pct) == (2.64, 1.79)
    assert row.cr_delta_pct == -0.85
    assert (row.ci_low_pct, row.ci_high_pct) == (-1.65, -0.05)
    assert row.z_score == -2.1004
    assert row.p_value == pytest.approx(0.0357, abs=1e-4)
    assert row.significant is True


def test_no_control_gives_no_rows(spark):
    assert significance.conversion_significance(_features(spark, {"b": (4, 1)})).count() == 0


def _event(event_id, client, name, ts, quality="valid", data="{}"):
    return {
        "event_id": event_id,
        "client_id": client,
        "session_id": "s",
        "ingestion_timestamp": ts,
        "client_timestamp": ts,
        "event_name": name,
        "event_data": data,
        "session_traffic_quality": quality,
        "device": "Mobile",
        "page_url": "u",
        "user_agent": "ua",
    }


def test_daily_trend_by_hand(spark):
    d1 = dt.datetime(2026, 3, 1, 23, 59)
    d2 = dt.datetime(2026, 3, 2, 0, 1)
    exposure_a = '{"experiment_var":"a"}'
    exposure_b = '{"experiment_var":"b"}'
    rows = [
        # c1: exposed day 1 as a, converts on day 2 (twice), valid on both days.
        _event(1, "c1", "ab_experiment_init", d1, data=exposure_a),
        _event(2, "c1", "checkout_completed", d2, data='{"order_id":1}'),
        _event(3, "c1", "checkout_completed", d2, data='{"order_id":2}'),
        # c2: exposed day 2 as b on bot traffic, active only with a time-less valid event.
        _event(4, "c2", "ab_experiment_init", d2, quality="bot", data=exposure_b),
        _event(5, "c2", "page_viewed", None),
        # c3: its exposure without a time sorts last, so its arm is a, from day 1.
        _event(6, "c3", "ab_experiment_init", None, data=exposure_b),
        _event(7, "c3", "ab_experiment_init", d1, data=exposure_a),
        _event(8, "c3", "checkout_completed", d1, quality="suspicious"),
        # c4: never exposed; its events count nowhere.
        _event(9, "c4", "checkout_completed", d1),
    ]
    schema = EVENT_LOG
    events = spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in rows], schema)
    got = [
        tuple(r)
        for r in trend.daily_arm_trend(events, cohort.first_exposures(events)).collect()
    ]
    day1, day2 = dt.date(2026, 3, 1), dt.date(2026, 3, 2)
    assert got == [
        ("a", day1, 2, 2, 0, 0.0),
        ("a", day2, 0, 1, 1, 100.0),
        ("a", None, 0, 1, 0, 0.0),
        ("b", day2, 1, 0, 0, None),
        ("b", None, 0, 1, 0, 0.0),
    ]


def _assignments(spark, counts):
    rows = [(f"{arm}-{i}", arm) for arm, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "client_id string, arm string")


@pytest.mark.parametrize(
    "counts, share",
    [
        ({"a": 500, "b": 500}, 0.5),
        ({"a": 5300, "b": 4700, "A": 9, "holdout": 40}, 0.5),
        ({"a": 600, "b": 400}, 0.6),
        ({"a": 3}, 0.5),
        ({"holdout": 7}, 0.5),
    ],
)
def test_sample_ratio_matches_formula(spark, counts, share):
    got = significance.sample_ratio_check(_assignments(spark, counts), control_share=share).collect()
    assert len(got) == 1
    row = got[0]
    o1, o2 = counts.get("a", 0), counts.get("b", 0)
    assert (row.control_clients, row.variant_clients) == (o1, o2)
    assert row.expected_control_pct == share * 100
    n = o1 + o2
    if n == 0:
        assert row.chi_square is None and row.p_value is None and row.mismatch is None
        assert row.control_pct is None
        return
    e1, e2 = n * share, n * (1 - share)
    chi = (o1 - e1) ** 2 / e1 + (o2 - e2) ** 2 / e2
    p = math.erfc(math.sqrt(chi / 2))
    assert row.chi_square == pytest.approx(chi, abs=5e-5 + 1e-9)
    assert row.p_value == pytest.approx(p, abs=5e-7 + 1e-9)
    assert row.mismatch == (p < 0.001)
    assert row.control_pct == pytest.approx(100 * o1 / n, abs=0.005 + 1e-9)


def test_sample_ratio_flags_a_skewed_split(spark):
    # 5,300 against 4,700 is a chi-square of 36: far beyond chance for a 50/50 split.
    row = significance.sample_ratio_check(_assignments(spark, {"a": 5300, "b": 4700})).first()
    assert row.chi_square == 36.0
    assert row.mismatch is True


def test_late_arrival_profile_by_hand(spark):
    t0 = dt.datetime(2026, 3, 1, 12, 0)
    hour = dt.timedelta(hours=1)
    rows = [
        # c1 (a): one on-time row and one received exactly an hour after its browser time.
        _event(1, "c1", "ab_experiment_init", t0, data='{"experiment_var":"a"}'),
        {**_event(2, "c1", "page_viewed", t0 + hour), "client_timestamp": t0},
        # c2 (b by ingestion): its b exposure was delivered first, but the browser shows
        # the a exposure earlier, so browser-time ordering would move it.
        {**_event(3, "c2", "ab_experiment_init", t0, data='{"experiment_var":"b"}'),
         "client_timestamp": t0 + 2 * hour},
        {**_event(4, "c2", "ab_experiment_init", t0 + 3 * hour, data='{"experiment_var":"a"}'),
         "client_timestamp": t0 + hour},
        # c3 (b): its only exposure has no browser time; it sorts last but still names b.
        {**_event(5, "c3", "ab_experiment_init", t0, quality="bot", data='{"experiment_var":"b"}'),
         "client_timestamp": None},
    ]
    events = spark.createDataFrame([tuple(r[f.name] for f in EVENT_LOG.fields) for r in rows], EVENT_LOG)
    got = [tuple(r) for r in cohort.late_arrival_profile(events).collect()]
    assert got == [
        ("a", 1, 2, 1, 50.0, 0, 0.0),
        ("b", 2, 2, 1, 50.0, 1, 50.0),
    ]
