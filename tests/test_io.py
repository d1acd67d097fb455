"""Reading inputs with declared schemas, and saving and loading reports."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from armscope.plans import catalog, dashboard, report_job
from armscope.sources import reports as saved
from armscope.sources import tables
from armscope.sources.schemas import LINEAR_FUNNEL
from tests.conftest import assert_same_rows, data_dir


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="armscope-io-")


def test_missing_required_column_fails(spark):
    path = f"{_scratch()}/events"
    src = data_dir("sf0.001")
    catalog.events_of(spark, src).drop("device").write.parquet(path)
    with pytest.raises(tables.MissingColumnError, match="device"):
        tables.read_event_log(spark, path)


def test_optional_columns_may_be_absent(spark):
    path = f"{_scratch()}/events"
    catalog.events_of(spark, data_dir("sf0.001")).drop("user_agent", "page_url").write.parquet(path)
    df = tables.read_event_log(spark, path)
    assert df.filter(F.col("user_agent").isNotNull()).count() == 0
    assert df.columns[-2:] == ["page_url", "user_agent"]


def test_csv_event_log_with_json_payloads_round_trips(spark):
    src = catalog.events_of(spark, data_dir("sf0.001"))
    path = f"{_scratch()}/events.csv"
    src.write.options(
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(path)
    back = tables.read_event_log(spark, path, fmt="csv")
    assert_same_rows(back.collect(), src.collect())


def test_report_round_trip_keeps_blanks_and_quotes(spark):
    out = _scratch()
    # Arm names made up for the test: a trailing blank and embedded quotes and commas.
    rows = [('b ', 1, 1, 1, 100.0, 0, 0.0, 0, 0, 0.0), ('{"x":"a,b"}', 2, 1, 0, 0.0, 1, 50.0, 1, 1, 50.0), (None, 3, 0, 0, 0.0, 0, 0.0, 0, 0, 0.0)]
    df = spark.createDataFrame(rows, LINEAR_FUNNEL)
    saved.write_report(df, f"{out}/1_linear_funnel")
    assert_same_rows(saved.read_report(spark, out, "1_linear_funnel").collect(), rows, ordered=True)


def test_overwrite_replaces_whole_report(spark):
    out = _scratch()
    first = spark.createDataFrame([("a", 1, 1, 1, 1.0, 1, 1.0, 1, 1, 1.0)] * 3, LINEAR_FUNNEL)
    second = spark.createDataFrame([("b", 2, 2, 2, 2.0, 2, 2.0, 2, 2, 2.0)], LINEAR_FUNNEL)
    saved.write_report(first, f"{out}/1_linear_funnel")
    saved.write_report(second, f"{out}/1_linear_funnel")
    assert [r.arm for r in saved.read_report(spark, out, "1_linear_funnel").collect()] == ["b"]


def test_missing_or_uncommitted_report_fails(spark):
    out = _scratch()
    with pytest.raises(saved.ReportMissingError):
        saved.read_report(spark, out, "2_revenue_metrics")
    # A folder with part files but no commit marker is a stopped write.
    spark.createDataFrame([("a",)], "arm string").write.csv(f"{out}/2_revenue_metrics")
    import os

    os.remove(f"{out}/2_revenue_metrics/_SUCCESS")
    with pytest.raises(saved.ReportMissingError):
        saved.read_report(spark, out, "2_revenue_metrics")


def test_job_spelling_wins_over_alternate(spark):
    out = _scratch()
    row = ("a", "Size Selector", 1, 0.0, 0.0)
    other = ("b", "Size Selector", 1, 0.0, 0.0)
    schema = saved.REPORT_SCHEMAS["3_conditional_behavior"]
    saved.write_report(spark.createDataFrame([other], schema), f"{out}/3_conditional_behaviour")
    assert saved.read_report(spark, out, "3_conditional_behavior").first().arm == "b"
    saved.write_report(spark.createDataFrame([row], schema), f"{out}/3_conditional_behavior")
    assert saved.read_report(spark, out, "3_conditional_behavior").first().arm == "a"


def test_report_job_saves_six_reports_equal_to_the_plans(spark):
    src = data_dir("odd")
    out = _scratch()
    manifest = {r.report: r.row_count for r in catalog.experiment_reports_job(spark, src, out_dir=out).collect()}
    expected = {
        "1_linear_funnel": catalog.linear_funnel,
        "2_revenue_metrics": catalog.revenue_metrics,
        "3_conditional_behavior": catalog.conditional_behavior,
        "4_scroll_telemetry": catalog.scroll_reach,
        "5_device_friction": catalog.device_breakdown,
        "6_revenue_attribution": catalog.revenue_attribution,
    }
    assert list(manifest) == list(expected)
    for name, query in expected.items():
        rows = query(spark, src).collect()
        assert manifest[name] == len(rows)
        assert_same_rows(saved.read_report(spark, out, name).collect(), rows, ordered=True)
    # A second run over the same folder replaces every report.
    again = {r.report: r.row_count for r in catalog.experiment_reports_job(spark, src, out_dir=out).collect()}
    assert again == manifest
    for name in expected:
        assert saved.read_report(spark, out, name).count() == manifest[name]


def test_dashboard_names_every_missing_report(spark):
    out = _scratch()
    src = data_dir("sf0.001")
    catalog.experiment_reports_job(spark, src, out_dir=out)
    import shutil

    shutil.rmtree(f"{out}/4_scroll_telemetry")
    shutil.rmtree(f"{out}/6_revenue_attribution")
    with pytest.raises(saved.ReportMissingError, match="4_scroll_telemetry.*6_revenue_attribution"):
        dashboard.load_dashboard(spark, out)


def test_staging_folder_is_removed(spark):
    from armscope.session import checkpoint_root
    import os

    out = _scratch()
    catalog.experiment_reports_job(spark, data_dir("sf0.001"), out_dir=out)
    staging = os.path.join(checkpoint_root(spark).removeprefix("file:"), "report-job")
    assert not os.path.exists(staging) or os.listdir(staging) == []
    assert report_job.MANIFEST_SCHEMA.names == ["report", "row_count"]
