"""Reports on generated event logs equal their reference SQL and keep their invariants.

Logs are generated (made up for the test) from a small alphabet so that ties, NULL times,
missing arms, stray arms, case variants, bad payloads, shared orders and invalid traffic
all occur often.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from armscope.plans import catalog
from armscope.plans.reference_sql import available, reference_sql
from tests.conftest import assert_same_rows, duck

NAMES = [
    "ab_experiment_init",
    "page_viewed",
    "size_changed",
    "product_added_to_cart",
    "checkout_initiated",
    "checkout_completed",
    "scroll",
    "Scroll",
    "page_viewed ",
]
PAYLOADS = {
    "ab_experiment_init": ['{"experiment_var":"a"}', '{"experiment_var":"b"}', "{}", '{"experiment_var":null}', '{"experiment_var":"b "}', '{"experiment_var":"a"'],
    "checkout_completed": ['{"order_id":1}', '{"order_id":2}', '{"order_id":"2"}', '{"order_id":3.0}', '{"order_id":"n/a"}', "{}", '{"order_id":1.5}'],
    "scroll": ['{"scroll_depth_pct":10}', '{"scroll_depth_pct":"50"}', '{"scroll_depth_pct":100.5}', '{"scroll_depth_pct":"n/a"}', '{"scroll_depth_pct":75', '{"scroll_depth_pct":24.99}'],
}
T0 = dt.datetime(2026, 3, 2)

event = st.tuples(
    st.sampled_from(["c1", "c2", "c3", "c4", "c5", None]),
    st.one_of(st.none(), st.integers(0, 4)),
    st.sampled_from(NAMES),
    st.integers(0, 6),
    st.sampled_from(["valid", "valid", "valid", "bot", "Valid", None]),
    st.sampled_from(["Mobile", "Desktop", "mobile", None]),
)
line = st.tuples(st.sampled_from([1, 2, 3, 4]), st.one_of(st.none(), st.integers(-20, 500)))


def _write(events, lines) -> str:
    folder = tempfile.mkdtemp(prefix="armscope-gen-")
    ev = {k: [] for k in ("event_id", "client_id", "session_id", "ingestion_timestamp", "client_timestamp",
                          "event_name", "event_data", "session_traffic_quality", "device", "page_url", "user_agent")}
    for i, (client, t, name, pick, quality, device) in enumerate(events):
        options = PAYLOADS.get(name, ["{}"])
        ev["event_id"].append(i)
        ev["client_id"].append(client)
        ev["session_id"].append(None if client is None else f"{client}-{i % 2}")
        ts = None if t is None else T0 + dt.timedelta(hours=t)
        ev["ingestion_timestamp"].append(ts)
        ev["client_timestamp"].append(ts)
        ev["event_name"].append(name)
        ev["event_data"].append(options[pick % len(options)])
        ev["session_traffic_quality"].append(quality)
        ev["device"].append(device)
        ev["page_url"].append(None)
        ev["user_agent"].append(None)
    ts_type = pa.timestamp("us")
    schema = pa.schema([("event_id", pa.int64()), ("client_id", pa.string()), ("session_id", pa.string()),
                        ("ingestion_timestamp", ts_type), ("client_timestamp", ts_type), ("event_name", pa.string()),
                        ("event_data", pa.string()), ("session_traffic_quality", pa.string()), ("device", pa.string()),
                        ("page_url", pa.string()), ("user_agent", pa.string())])
    pq.write_table(pa.table(ev, schema=schema), f"{folder}/web_events.parquet")
    li = pa.table(
        {
            "order_id": pa.array([o for o, _ in lines], pa.int64()),
            "line_number": pa.array(list(range(1, len(lines) + 1)), pa.int32()),
            "sku": pa.array(["SKU-000001"] * len(lines)),
            "quantity": pa.array([1] * len(lines), pa.int32()),
            "unit_price": pa.array([None if v is None else Decimal(v) for _, v in lines], pa.decimal128(18, 2)),
            "value": pa.array([None if v is None else Decimal(v) for _, v in lines], pa.decimal128(18, 2)),
            "currency": pa.array(["USD"] * len(lines)),
            "created_at": pa.array([T0] * len(lines), ts_type),
        }
    )
    pq.write_table(li, f"{folder}/order_line_items.parquet")
    labels = pa.table({"arm": ["a", "b"], "arm_label": ["Arm A (Control)", "Arm B (Variant)"],
                       "role": ["control", "variant"], "experiment_id": ["x", "x"]})
    pq.write_table(labels, f"{folder}/arm_labels.parquet")
    return folder


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=40), st.lists(line, max_size=8))
def test_generated_logs_match_sql(spark, events, lines):
    folder = _write(events, lines)
    con = duck(folder)
    for name in available():
        got = getattr(catalog, name)(spark, folder).collect()
        want = con.execute(reference_sql(name)).fetchall()
        assert_same_rows(got, want)
    funnel = catalog.linear_funnel(spark, folder).collect()
    for r in funnel:
        assert max(r.page_viewed, r.size_changed, r.atc, r.checkout_initiated, r.completed) <= r.base_users
    for r in catalog.scroll_reach(spark, folder).collect():
        pcts = [r.depth_10_pct, r.depth_25_pct, r.depth_50_pct, r.depth_75_pct, r.depth_100_pct]
        assert pcts == sorted(pcts, reverse=True)
