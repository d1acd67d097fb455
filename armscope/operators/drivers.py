"""What stands behind a difference between arms: products sold, and lost conversions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.numeric import exact_mean
from armscope.functions.payload import payload_text_as_written
from armscope.operators.cohort import valid_traffic
from armscope.operators.reports import segment_of


def product_sales(
    events: DataFrame,
    assignments: DataFrame,
    reported: DataFrame,
    line_items: DataFrame,
    population: DataFrame,
    cfg: ExperimentConfig = DEFAULT,
) -> DataFrame:
    """Per arm and product: ``cart_clients, orders, units, revenue, revenue_per_user``.

    ``reported`` holds the clients' orders (``extract_orders``). Each line counts as often as
    clients of the arm reported its order, as in the revenue report, so an arm's revenue adds
    up to the report's. Lines are summed per order and product before the join.
    """
    in_cart = (
        valid_traffic(events, cfg)
        .filter(F.col("event_name") == cfg.cart_event)
        .select("client_id", payload_text_as_written("event_data", cfg.product_key).alias("sku"))
        .filter(F.col("sku").isNotNull())
        .distinct()
        .join(assignments, "client_id")
        .groupBy("arm", "sku")
        .agg(F.count(F.lit(1)).alias("cart_clients"))
    )
    reporters = (
        reported.filter(F.col("order_id").isNotNull()).groupBy("arm", "order_id").agg(F.count(F.lit(1)).alias("reporters"))
    )
    per_order = line_items.groupBy("order_id", "sku").agg(F.sum("quantity").alias("units"), F.sum("value").alias("value"))
    sold = (
        reporters.join(per_order, "order_id")
        .groupBy("arm", "sku")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum(F.col("units") * F.col("reporters")).alias("units"),
            F.sum((F.col("value") * F.col("reporters")).cast("decimal(28,2)")).alias("revenue"),
        )
    )
    count = lambda column: F.coalesce(F.col(column), F.lit(0)).cast("bigint").alias(column)
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)")
    return in_cart.join(sold, ["arm", "sku"], "full").join(population, "arm").select(
        "arm",
        "sku",
        count("cart_clients"),
        count("orders"),
        count("units"),
        revenue.alias("revenue"),
        exact_mean(revenue, F.col("base_users")).alias("revenue_per_user"),
    )


def friction_attribution(features: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Splits the variant's gap in size choices and in purchases into who came and what they did.

    ``'scroll to selector'`` groups clients by the deepest threshold they scrolled to and looks
    at size changes; ``'selector to purchase'`` groups them by size selection and looks at
    completed checkouts. ``mix_effect`` is the part due to other shares of the groups,
    ``rate_effect`` the part due to other rates within them, in percentage points; over a link
    they add up to the variant's overall rate minus the control's. ``a`` is the control. No
    rows when either arm has no clients.
    """
    depth = F.lit("none")
    for threshold in sorted(cfg.depth_thresholds):
        depth = F.when(F.col("max_depth") >= float(threshold), f"{threshold}%").otherwise(depth)
    links = F.array(
        F.struct(F.lit("scroll to selector").alias("link"), depth.alias("group_name"), F.col("has_sc").alias("outcome")),
        F.struct(F.lit("selector to purchase").alias("link"), F.col("user_segment").alias("group_name"), F.col("has_co").alias("outcome")),
    )
    compared = segment_of(features).filter(F.col("arm").isin(cfg.control_arm, cfg.variant_arm))
    rows = compared.select("arm", F.inline(links))
    sides = (("a", cfg.control_arm), ("b", cfg.variant_arm))
    groups = rows.groupBy("link", "group_name").agg(
        *[F.count_if(F.col("arm") == arm).alias(f"users_{side}") for side, arm in sides],
        *[F.count_if((F.col("arm") == arm) & (F.col("outcome") == 1)).alias(f"_with_{side}") for side, arm in sides],
    )
    link = Window.partitionBy("link")
    rate = lambda side: F.when(F.col(f"users_{side}") > 0, F.lit(100.0) * F.col(f"_with_{side}") / F.col(f"users_{side}")).otherwise(0.0)
    shared = groups.select(
        "*",
        *[rate(side).alias(f"rate_{side}") for side, _ in sides],
        *[F.sum(f"users_{side}").over(link).alias(f"_all_{side}") for side, _ in sides],
    ).filter((F.col("_all_a") > 0) & (F.col("_all_b") > 0))
    share_a, share_b = F.col("users_a") / F.col("_all_a"), F.col("users_b") / F.col("_all_b")
    return shared.select(
        "link",
        "group_name",
        "users_a",
        "users_b",
        "rate_a",
        "rate_b",
        ((share_b - share_a) * F.col("rate_a")).alias("mix_effect"),
        (share_b * (F.col("rate_b") - F.col("rate_a"))).alias("rate_effect"),
    )
