"""Merged tables: one row per key whatever the order of deliveries, repeats and stops."""

from __future__ import annotations

import tempfile

import pytest

from armscope.plans import catalog
from armscope.plans.reference_sql import reference_sql
from armscope.sources import merged
from tests.conftest import assert_same_rows, data_dir, duck

CLEAN_EVENTS = reference_sql("event_table_merge")


@pytest.fixture(scope="module")
def log(spark):
    folder = data_dir("odd")
    return catalog.events_of(spark, folder), duck(folder).execute(CLEAN_EVENTS).fetchall()


def test_deliveries_in_any_order_and_twice(spark, log):
    events, expected = log
    deliveries = merged.daily_deliveries(events)
    assert sum(d.count() for d in deliveries) == events.count()
    few = [events.where(f"pmod(event_id, 3) = {i} OR pmod(hash(user_agent), 2) = {i}") for i in (2, 0, 1)]
    table = merged.event_table(spark, tempfile.mkdtemp(prefix="armscope-merged-"))
    assert table.read().count() == 0
    for delivery in [deliveries[-1], deliveries[len(deliveries) // 2], *few]:
        table.merge(delivery)
    assert_same_rows(table.read().collect(), expected)
    before = table._listing(table.versions()[-1])["parts"]
    assert table.merge(few[1]).count() == 0
    assert table._listing(table.versions()[-1])["parts"] == before


def test_stopped_merge_leaves_the_table(spark, log, monkeypatch):
    events, expected = log
    table = merged.event_table(spark, tempfile.mkdtemp(prefix="armscope-stopped-"))
    table.merge(events.where("event_id % 2 = 0"))
    complete = table.read().collect()

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(table, "_commit", stop)
    with pytest.raises(KeyboardInterrupt):
        table.merge(events)
    monkeypatch.undo()
    assert_same_rows(table.read().collect(), complete)
    changes = table.merge(events, version=2).count()
    assert changes > 0 and table.merge(events, version=2).count() == changes
    assert_same_rows(table.read().collect(), expected)


def test_merge_leaves_unrelated_rows_alone(spark):
    columns = [f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in merged.EVENT_LOG if f.name not in merged.EVENT_KEYS]
    events = spark.range(2000).selectExpr("id AS event_id", "concat('c', id % 90) AS client_id", "'view' AS event_name", "'{}' AS event_data", *columns)
    table = merged.event_table(spark, tempfile.mkdtemp(prefix="armscope-unrelated-"))
    table.merge(events.where("event_id < 1950"))
    delivery = events.where("event_id >= 1900")
    met = {row.event_id for row in table._maybe_known(table._listing(1)["parts"], delivery).collect()}
    assert met >= set(range(1900, 1950)) and len(met) < 250
    assert table.merge(delivery).count() == 50
    assert sorted(row.event_id for row in table.read().collect()) == list(range(2000))


def test_daily_merge(spark):
    folder = data_dir("sf0.001")
    assert_same_rows(catalog.event_table_merge(spark, folder).collect(), duck(folder).execute(CLEAN_EVENTS).fetchall())
