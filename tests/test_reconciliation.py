"""Reported orders against the order system, strict payload reading and reports in flat files."""

from __future__ import annotations

import tempfile
from decimal import Decimal
from pathlib import Path

import pytest

from armscope.functions.payload import payload_text, payload_text_as_written
from armscope.operators import orders
from armscope.plans import catalog, dashboard
from armscope.sources.reports import ReportMissingError
from tests.conftest import assert_same_rows, data_dir


def test_each_entry_has_the_first_status_that_fits(spark):
    # Made-up entries and line items; the expected rows were worked out by hand.
    entries = spark.createDataFrame(
        [("c1", "a", None), ("c1", "a", 1), ("c1", "a", 2), ("c2", "a", 3), ("c3", "b", 3), ("c3", "b", 4), ("c3", "b", 5)],
        "client_id string, arm string, order_id bigint",
    )
    lines = spark.createDataFrame(
        [(1, 1, Decimal("10.50")), (1, 1, Decimal("10.50")), (1, 2, Decimal("-1.00")), (3, 1, Decimal("7.00")),
         (4, 1, None), (4, 1, None), (5, 1, Decimal("2.00")), (8, 1, Decimal("3.00")), (9, 1, None)],
        "order_id bigint, line_number int, value decimal(18,2)",
    )
    expected = [
        ("a", "no id", 1, 1, 0.0, 0.0),
        ("a", "matched", 1, 1, 20.0, 10.5),
        ("a", "no lines", 1, 1, 0.0, 0.0),
        ("a", "shared", 1, 1, 7.0, 0.0),
        ("b", "shared", 1, 1, 7.0, 0.0),
        ("b", "no value", 1, 1, 0.0, 0.0),
        ("b", "matched", 1, 1, 2.0, 0.0),
        (None, "unclaimed", 2, 0, 3.0, 0.0),
    ]
    assert_same_rows(orders.reconcile_orders(entries, lines).collect(), expected)
    assert orders.reconcile_orders(entries.limit(0), lines.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_values_add_up_to_the_revenue_report(spark, folder):
    found: dict = {}
    for row in catalog.order_reconciliation(spark, data_dir(folder)).collect():
        found[row["arm"]] = found.get(row["arm"], 0) + row["line_value"]
    for row in catalog.revenue_metrics(spark, data_dir(folder)).collect():
        assert float(found[row["arm"]]) == pytest.approx(row["total_revenue"] or 0.0)


def test_payload_values_come_from_one_whole_object(spark):
    payloads = {
        '{"order_id":5.0}': ("5.0", "5.0"),
        '\n\t{"order_id":"5.0"} ': ("5.0", "5.0"),
        '{"m":{"order_id":5},"order_id":"5.0"}': ("5.0", "5.0"),
        '{"m":{"order_id":5}}': (None, None),
        '{"order_id":5} junk': (None, None),
        '{"order_id":5': (None, None),
        '{"order_id":null}': (None, None),
    }
    rows = spark.createDataFrame([(p,) for p in payloads], "p string")
    got = rows.select("p", payload_text("p", "order_id"), payload_text_as_written("p", "order_id")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == payloads


def test_flat_files_load_as_figures(spark):
    # Made-up reports with text that CSV files often lose.
    folder = Path(tempfile.mkdtemp(prefix="armscope-flat-"))
    files = {
        "1_linear_funnel.csv": "arm,base_users,page_viewed,size_changed,size_changed_pct,atc,atc_pct,checkout_initiated,completed,conversion_pct\na,4,4,2,50.0,1,25.0,1,1,\n",
        "2_revenue_metrics.csv": 'arm,base_users,total_orders,avg_order_value_aov,total_revenue,revenue_per_user_rpu\n"",4,1,9.5,9.5,2.38\n,1,1,1.0,1.0,1.0\n',
        "3_conditional_behaviour.csv": 'arm,user_segment,segment_user_count,atc_rate_pct,purchase_rate_pct\n" b ","x, ""y""\nz",3,1.0,2.0\n',
        "4_scroll_telemetry.csv": "arm,base_users,depth_10_pct,depth_25_pct,depth_50_pct,depth_75_pct,depth_100_pct\n",
        "5_device_friction.csv": "arm,device,total_users,size_selectors,size_selector_pct,conversion_pct\na,,1,1,100.0,0.0\n",
        "6_revenue_attribution": "arm_a,arm_b,rpu_a,rpu_b,total_rpu_delta,conversion_rate_impact,aov_impact\na,b,1.0,2.0,1.0,0.5,0.5\n",
    }
    for name, text in list(files.items())[:-1]:
        (folder / name).write_text(text)
    with pytest.raises(ReportMissingError, match="6_revenue_attribution"):
        dashboard.report_figures(spark, str(folder))
    (folder / "6_revenue_attribution").write_text(files["6_revenue_attribution"])
    got = {tuple(r)[:4]: r["value"] for r in dashboard.report_figures(spark, str(folder)).collect()}
    assert len(got) == 9 + 2 * 5 + 3 + 4 + 5
    assert got["1_linear_funnel", "a", None, "conversion_pct"] is None
    assert got["2_revenue_metrics", "", None, "total_revenue"] == 9.5
    assert got["2_revenue_metrics", None, None, "total_revenue"] == 1.0
    assert got["3_conditional_behavior", " b ", 'x, "y"\nz', "segment_user_count"] == 3.0
    assert got["5_device_friction", "a", None, "total_users"] == 1.0
    assert got["6_revenue_attribution", None, None, "aov_impact"] == 0.5
