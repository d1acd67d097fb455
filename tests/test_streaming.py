"""Streamed assignment, funnel and revenue equal the batch reports, across restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from armscope.operators import cohort, orders, reports
from armscope.plans import catalog
from armscope.streaming import jobs
from tests.conftest import assert_same_rows, data_dir


@pytest.fixture(scope="module")
def landing(spark):
    """The dirty event log split into 6 files in shuffled order, so rows arrive out of
    order over several micro-batches (late exposures, re-sent copies)."""
    folder = tempfile.mkdtemp(prefix="armscope-landing-")
    events = catalog.events_of(spark, data_dir("odd"))
    events.withColumn("_part", F.abs(F.xxhash64("event_id", "client_id", "event_name")) % 6).repartition(
        6, "_part"
    ).drop("_part").write.mode("overwrite").parquet(folder)
    return folder, events


def _stream(spark, folder, files_per_batch=1):
    return jobs.read_event_stream(spark, folder, "*.parquet", max_files_per_trigger=files_per_batch)


def test_streams_equal_batch(spark, landing):
    folder, events = landing
    line_items = catalog.line_items_of(spark, data_dir("odd"))
    base = tempfile.mkdtemp(prefix="armscope-stream-")
    assignments = cohort.assign_arms(events)
    features = cohort.client_features(events, assignments)
    totals = orders.order_totals(orders.extract_orders(events, assignments), line_items)

    got = jobs.run_assignment_stream(spark, _stream(spark, folder), f"{base}/a", f"{base}/a-cp")
    assert_same_rows(got.collect(), assignments.collect())

    got = jobs.run_funnel_stream(spark, _stream(spark, folder), f"{base}/f", f"{base}/f-cp")
    assert_same_rows(got.collect(), reports.linear_funnel(features).collect())

    got = jobs.run_revenue_stream(spark, _stream(spark, folder), line_items, f"{base}/r", f"{base}/r-cp")
    expected = reports.revenue_metrics(totals, cohort.arm_population(features))
    assert_same_rows(got.collect(), expected.collect())


def test_a_batch_rewrites_only_parts_with_changed_clients(spark, landing):
    folder, events = landing
    base = tempfile.mkdtemp(prefix="armscope-parts-")
    run = lambda source: jobs.run_assignment_stream(spark, _stream(spark, source, 9), f"{base}/t", f"{base}/cp")
    source = f"{base}/in"
    exposures = events.filter("event_name = 'ab_experiment_init'")
    exposures.coalesce(1).write.parquet(source)
    run(source)
    table = jobs._client_table(spark, f"{base}/t", jobs.CLIENT_PARTS)
    listing = lambda: table._listing(table.versions()[-1])["parts"]
    before = listing()
    # Made-up exposure of a known client, earlier than all others, and repeats of all the rest.
    client = exposures.filter("client_id IS NOT NULL").first().client_id
    early = exposures.filter(F.col("client_id") == client).limit(1)
    early = early.withColumn("ingestion_timestamp", F.lit("2001-01-01").cast("timestamp_ntz")).withColumn("event_data", F.lit('{"experiment_var":"moved"}'))
    exposures.unionByName(early).coalesce(1).write.mode("append").parquet(source)
    rows = {r.client_id: r.arm for r in run(source).collect()}
    assert rows[client] == "moved"
    assert len([part for part, folders in listing().items() if folders != before[part]]) == 1


def test_restart_resumes_without_losing_or_doubling(spark, landing):
    folder, events = landing
    base = tempfile.mkdtemp(prefix="armscope-restart-")
    partial = tempfile.mkdtemp(prefix="armscope-partial-")
    # First run sees only part of the files, then stops.
    import glob
    import shutil

    files = sorted(glob.glob(f"{folder}/*.parquet"))
    for f in files[:3]:
        shutil.copy(f, partial)
    jobs.run_funnel_stream(spark, _stream(spark, partial), f"{base}/f", f"{base}/cp")
    # The rest arrives; the restarted query picks up from its checkpoint.
    for f in files[3:]:
        shutil.copy(f, partial)
    got = jobs.run_funnel_stream(spark, _stream(spark, partial), f"{base}/f", f"{base}/cp")
    assignments = cohort.assign_arms(events)
    expected = reports.linear_funnel(cohort.client_features(events, assignments))
    assert_same_rows(got.collect(), expected.collect())
    # A third run with nothing new changes nothing.
    again = jobs.run_funnel_stream(spark, _stream(spark, partial), f"{base}/f", f"{base}/cp")
    assert_same_rows(again.collect(), expected.collect())
