"""Declared schemas of the inputs and of the saved reports.

Inputs are read with these schemas rather than inferred: inference costs an extra pass
over the data and can guess a different type from one file to the next.
"""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_LOG = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("ingestion_timestamp", T.TimestampNTZType()),
        T.StructField("client_timestamp", T.TimestampNTZType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_data", T.StringType()),
        T.StructField("session_traffic_quality", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("page_url", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

# The columns the reports read; any other event column may be absent.
EVENT_LOG_REQUIRED = (
    "client_id",
    "ingestion_timestamp",
    "event_name",
    "event_data",
    "session_traffic_quality",
    "device",
)

LINE_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_number", T.IntegerType()),
        T.StructField("sku", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DecimalType(18, 2)),
        T.StructField("value", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

LINE_ITEMS_REQUIRED = ("order_id", "value")

ARM_LABELS = T.StructType(
    [
        T.StructField("arm", T.StringType()),
        T.StructField("arm_label", T.StringType()),
        T.StructField("role", T.StringType()),
        T.StructField("experiment_id", T.StringType()),
    ]
)

ARM_LABELS_REQUIRED = ("arm", "arm_label")


def _schema(ddl: str) -> T.StructType:
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(T.StructField(name, _TYPES[kind]))
    return T.StructType(fields)


_TYPES = {"string": T.StringType(), "bigint": T.LongType(), "double": T.DoubleType()}

# Saved reports, in column order.
LINEAR_FUNNEL = _schema(
    "arm string, base_users bigint, page_viewed bigint, size_changed bigint, "
    "size_changed_pct double, atc bigint, atc_pct double, checkout_initiated bigint, "
    "completed bigint, conversion_pct double"
)
REVENUE_METRICS = _schema(
    "arm string, base_users bigint, total_orders bigint, avg_order_value_aov double, "
    "total_revenue double, revenue_per_user_rpu double"
)
CONDITIONAL_BEHAVIOR = _schema(
    "arm string, user_segment string, segment_user_count bigint, atc_rate_pct double, "
    "purchase_rate_pct double"
)
SCROLL_REACH = _schema(
    "arm string, base_users bigint, depth_10_pct double, depth_25_pct double, "
    "depth_50_pct double, depth_75_pct double, depth_100_pct double"
)
DEVICE_BREAKDOWN = _schema(
    "arm string, device string, total_users bigint, size_selectors bigint, "
    "size_selector_pct double, conversion_pct double"
)
REVENUE_ATTRIBUTION = _schema(
    "arm_a string, arm_b string, rpu_a double, rpu_b double, total_rpu_delta double, "
    "conversion_rate_impact double, aov_impact double"
)
