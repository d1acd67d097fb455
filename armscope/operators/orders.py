"""Orders reported by clients, matched to the order system's line items.

A checkout event carries the order id in its payload. Orders are taken per client (a
checkout fired twice is one order), attributed to the client's arm, and valued with the
line items. Line items are summed per order before the join, so the shuffle carries one
row per order instead of one per line, and the order table of the whole shop meets only
the orders the experiment's clients reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.numeric import exact_mean
from armscope.functions.payload import as_whole_bigint, payload_text_as_written
from armscope.operators.cohort import valid_traffic


def checkout_order_ids(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Completed checkouts with their order id as a 64-bit integer (NULL if it does not
    parse as a whole number): ``event_id, client_id, order_id``."""
    return events.filter(F.col("event_name") == cfg.purchase_event).select(
        "event_id",
        "client_id",
        as_whole_bigint(payload_text_as_written("event_data", cfg.order_key)).alias("order_id"),
    )


def extract_orders(
    events: DataFrame, assignments: DataFrame, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """Distinct ``client_id, arm, order_id`` of valid completed checkouts of assigned clients.

    An unparseable id stays as one NULL row per client; two clients reporting one order
    give two rows.
    """
    # Repeats are removed before the join (a partial aggregate), so a client that fires
    # many checkouts sends each distinct order once.
    reported = (
        checkout_order_ids(valid_traffic(events, cfg), cfg).select("client_id", "order_id").distinct()
    )
    return reported.join(assignments, "client_id").select("client_id", "arm", "order_id")


def order_line_sums(line_items: DataFrame) -> DataFrame:
    """Per order in the line-item table: ``order_id, line_rows, order_value``.

    Repeated lines each count; NULL values are skipped and an order whose values are all
    NULL has a NULL value. Discount lines are negative and count as given.
    """
    return line_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("value").cast("decimal(28,2)").alias("order_value"),
    )


def order_lines(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Each reported order (non-NULL id) paired with every one of its line items:
    ``client_id, arm, order_id, line_number, value``."""
    return (
        orders.filter(F.col("order_id").isNotNull())
        .join(line_items.select("order_id", "line_number", "value"), "order_id")
        .select("client_id", "arm", "order_id", "line_number", "value")
    )


def order_totals(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Value of each attributed order per arm: ``arm, order_id, order_total``.

    Only orders with at least one line item appear. When several clients of one arm report
    the same order, its lines count once per client, so the total is multiplied; each arm
    reporting an order gets its full value.
    """
    reporters = (
        orders.filter(F.col("order_id").isNotNull())
        .groupBy("arm", "order_id")
        .agg(F.count(F.lit(1)).alias("reporters"))
    )
    return reporters.join(order_line_sums(line_items), "order_id").select(
        "arm",
        "order_id",
        (F.col("order_value") * F.col("reporters")).cast("decimal(28,2)").alias("order_total"),
    )


def arm_order_stats(totals: DataFrame) -> DataFrame:
    """Per arm: ``total_orders`` (order rows), ``valued_orders`` (non-NULL totals) and
    ``revenue`` (their exact sum)."""
    return totals.groupBy("arm").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count("order_total").alias("valued_orders"),
        F.sum("order_total").alias("revenue"),
    )


def average_order_total(totals: DataFrame) -> DataFrame:
    """Per arm: ``orders`` and the unrounded mean of its known order totals."""
    return arm_order_stats(totals).select(
        "arm",
        F.col("total_orders").alias("orders"),
        exact_mean(F.col("revenue"), F.col("valued_orders")).alias("avg_order_total"),
    )


def arm_metrics(totals: DataFrame, population: DataFrame) -> DataFrame:
    """Unrounded per-arm metrics: ``arm, base_users, total_orders, cr, aov, rpu``."""
    return arm_figures(totals, population).drop("revenue")


def arm_figures(totals: DataFrame, population: DataFrame) -> DataFrame:
    """``arm_metrics`` and the exact ``revenue`` they rest on.

    ``cr`` is orders per base user, ``aov`` the mean known order total, ``rpu`` revenue per
    base user. Only arms with base users and at least one order appear. The arm tables are
    tiny (one row per arm), so the join is planned as a broadcast at run time.
    """
    stats = arm_order_stats(totals).join(population, "arm")
    users = F.col("base_users")
    return stats.select(
        "arm",
        "base_users",
        "total_orders",
        (F.col("total_orders").cast("double") / users.cast("double")).alias("cr"),
        exact_mean(F.col("revenue"), F.col("valued_orders")).alias("aov"),
        exact_mean(F.col("revenue"), users).alias("rpu"),
        "revenue",
    )


def checkout_id_coverage(
    events: DataFrame, assignments: DataFrame, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """Per arm: valid completed-checkout rows and how many carry a parseable order id."""
    per_client = (
        checkout_order_ids(valid_traffic(events, cfg), cfg)
        .groupBy("client_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count("order_id").alias("with_id"))
    )
    return (
        per_client.join(assignments, "client_id")
        .groupBy("arm")
        .agg(
            F.sum("rows").alias("checkout_rows"),
            F.sum("with_id").alias("with_order_id"),
        )
    )


def reconcile_orders(orders: DataFrame, line_items: DataFrame) -> DataFrame:
    """Reported orders checked against the order system:
    ``arm, status, entries, clients, line_value, copied_value``.

    ``orders`` holds distinct ``client_id, arm, order_id``. The status of an entry is the first
    that fits: ``'no id'``, ``'no lines'``, ``'shared'`` (several clients report the order),
    ``'no value'``, else ``'matched'``. Orders that nobody reports make one row
    ``'unclaimed'`` without an arm. ``copied_value`` is the part of ``line_value`` that comes
    from line items delivered more than once.
    """
    lines = line_items.filter(F.col("order_id").isNotNull()).groupBy("order_id", "line_number")
    once = F.coalesce(F.max("value"), F.lit(0))
    sums = (
        lines.agg(F.sum("value").alias("value"), (F.coalesce(F.sum("value"), F.lit(0)) - once).alias("copied"))
        .groupBy("order_id")
        .agg(F.sum("value").alias("value"), F.sum("copied").alias("copied"), F.lit(True).alias("has_lines"))
    )
    with_id = orders.filter(F.col("order_id").isNotNull())
    reporters = with_id.groupBy("order_id").agg(F.count(F.lit(1)).alias("reporters"))
    status = (
        F.when(F.col("reporters").isNull(), "unclaimed")
        .when(F.col("has_lines").isNull(), "no lines")
        .when(F.col("reporters") > 1, "shared")
        .when(F.col("value").isNull(), "no value")
        .otherwise("matched")
    )
    known = reporters.join(sums, "order_id", "full").select("order_id", status.alias("status"), "value", "copied")
    # Entries without an id stay out of the join, where they would all meet in one task.
    no_id = orders.filter(F.col("order_id").isNull()).select(
        "client_id", "arm", F.lit("no id").alias("status"), F.lit(None).alias("value"), F.lit(None).alias("copied")
    )
    entries = known.join(with_id, "order_id", "left").select("client_id", "arm", "status", "value", "copied")
    # Per client first, so that clients are counted without a distinct count.
    money = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)").alias(column)
    per_client = (
        entries.unionByName(no_id)
        .groupBy("arm", "status", "client_id")
        .agg(F.count(F.lit(1)).alias("entries"), money("value"), money("copied"))
    )
    return (
        per_client.groupBy("arm", "status")
        .agg(F.sum("entries").alias("entries"), F.count("client_id").alias("clients"), money("value"), money("copied"))
        .select("arm", "status", "entries", "clients", F.col("value").alias("line_value"), F.col("copied").alias("copied_value"))
    )
