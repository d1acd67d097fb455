"""The six experiment reports.

Each report is a small aggregation over per-client rows (``cohort.client_features``) or
per-order rows (``orders.order_totals``); none of them touches raw events after the first
aggregation. Percentages and money are rounded to two places, halves away from zero,
from exact unrounded inputs. Rows come back sorted the way the report is read: by arm,
NULLs last (the device report by device, then arm).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.numeric import percent, ratio
from armscope.operators.orders import arm_order_stats


def _by_arm(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("arm").asc_nulls_last())


def linear_funnel(features: DataFrame) -> DataFrame:
    """Per arm: base users and distinct clients at five page steps; size change, add to cart
    and completion also as a percentage of base users.

    Each step is counted on its own, not in sequence, so steps need not decrease.
    """
    funnel = features.groupBy("arm").agg(
        F.count(F.lit(1)).alias("base_users"),
        F.sum("has_pv").cast("bigint").alias("page_viewed"),
        F.sum("has_sc").cast("bigint").alias("size_changed"),
        F.sum("has_atc").cast("bigint").alias("atc"),
        F.sum("has_ci").cast("bigint").alias("checkout_initiated"),
        F.sum("has_co").cast("bigint").alias("completed"),
    )
    return funnel_percentages(funnel)


def funnel_percentages(counts: DataFrame) -> DataFrame:
    """The linear funnel from each arm's counts of clients."""
    users = F.col("base_users")
    return _by_arm(
        counts.select(
            "arm",
            "base_users",
            "page_viewed",
            "size_changed",
            percent(F.col("size_changed"), users).alias("size_changed_pct"),
            "atc",
            percent(F.col("atc"), users).alias("atc_pct"),
            "checkout_initiated",
            "completed",
            percent(F.col("completed"), users).alias("conversion_pct"),
        )
    )


def revenue_metrics(totals: DataFrame, population: DataFrame) -> DataFrame:
    """Per arm: base users, orders, average order value, revenue and revenue per user.

    An arm without a matched order is absent. AOV averages the known order totals; money
    is rounded from exact decimal sums.
    """
    stats = arm_order_stats(totals).join(population, "arm")
    return _by_arm(
        stats.select(
            "arm",
            "base_users",
            "total_orders",
            ratio(F.col("revenue"), F.col("valued_orders")).alias("avg_order_value_aov"),
            F.round(F.col("revenue"), 2).cast("double").alias("total_revenue"),
            ratio(F.col("revenue"), F.col("base_users")).alias("revenue_per_user_rpu"),
        )
    )


SIZE_SELECTOR = "Size Selector"
DEFAULT_BYPASSER = "Default Bypasser"


def segment_of(features: DataFrame) -> DataFrame:
    """Adds ``user_segment``: size selectors (ever changed size) versus default bypassers."""
    return features.withColumn(
        "user_segment",
        F.when(F.col("has_sc") == 1, F.lit(SIZE_SELECTOR)).otherwise(F.lit(DEFAULT_BYPASSER)),
    )


def segment_sizes(features: DataFrame) -> DataFrame:
    """Clients per arm and segment: ``arm, user_segment, clients``."""
    return segment_of(features).groupBy("arm", "user_segment").agg(
        F.count(F.lit(1)).alias("clients")
    )


def conditional_behavior(features: DataFrame) -> DataFrame:
    """Per arm and segment: clients, add-to-cart rate and purchase rate in percent."""
    segments = segment_of(features).groupBy("arm", "user_segment").agg(
        F.count(F.lit(1)).alias("segment_user_count"),
        F.sum("has_atc").alias("_atc"),
        F.sum("has_co").alias("_co"),
    )
    n = F.col("segment_user_count")
    return segments.select(
        "arm",
        "user_segment",
        "segment_user_count",
        percent(F.col("_atc"), n).alias("atc_rate_pct"),
        percent(F.col("_co"), n).alias("purchase_rate_pct"),
    ).orderBy(F.col("arm").asc_nulls_last(), F.col("user_segment").asc_nulls_last())


def scroll_reach(features: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm: percent of all base users whose deepest scroll reaches each threshold.

    The denominator counts every base user, scrolling or not; a NULL depth reaches nothing
    and depths above 100 reach 100. Arms where nobody scrolled are absent. One aggregation
    gives both the reach counts and the denominator.
    """
    depth = F.col("max_depth")
    reach = features.groupBy("arm").agg(
        F.count(F.lit(1)).alias("base_users"),
        F.max("has_scroll").alias("_scrolled"),
        *[
            F.count_if((F.col("has_scroll") == 1) & (depth >= F.lit(float(t)))).alias(f"_r{t}")
            for t in cfg.depth_thresholds
        ],
    )
    users = F.col("base_users")
    return _by_arm(
        reach.filter(F.col("_scrolled") == 1).select(
            "arm",
            "base_users",
            *[
                percent(F.col(f"_r{t}"), users).alias(f"depth_{t}_pct")
                for t in cfg.depth_thresholds
            ],
        )
    )


def device_breakdown(device_features: DataFrame) -> DataFrame:
    """Per arm and device: clients, size selectors, selector and conversion percentages.

    Takes ``client_features(..., by=["device"])``: the device is the event's, so a client
    counts under every device it used and converts only where its checkout happened. A
    NULL device is a group of its own.
    """
    grouped = device_features.groupBy("arm", "device").agg(
        F.count(F.lit(1)).alias("total_users"),
        F.sum("has_sc").cast("bigint").alias("size_selectors"),
        F.sum("has_co").alias("_buyers"),
    )
    n = F.col("total_users")
    return grouped.select(
        "arm",
        "device",
        "total_users",
        "size_selectors",
        percent(F.col("size_selectors"), n).alias("size_selector_pct"),
        percent(F.col("_buyers"), n).alias("conversion_pct"),
    ).orderBy(F.col("device").asc_nulls_last(), F.col("arm").asc_nulls_last())


def control_variant(metrics: DataFrame, columns: list[str], cfg: ExperimentConfig = DEFAULT):
    """Lay the control and variant rows of an arm-keyed table side by side in one row.

    A conditional aggregate over at most two rows rather than a join; the result has one row
    and flags ``_has_control`` / ``_has_variant`` telling which arms were present.
    """
    arm = F.col("arm")
    pairs = []
    for c in columns:
        pairs.append(F.max(F.when(arm == cfg.control_arm, F.col(c))).alias(f"{c}_control"))
        pairs.append(F.max(F.when(arm == cfg.variant_arm, F.col(c))).alias(f"{c}_variant"))
    return metrics.filter(arm.isin(cfg.control_arm, cfg.variant_arm)).agg(
        F.max((arm == cfg.control_arm).cast("int")).alias("_has_control"),
        F.max((arm == cfg.variant_arm).cast("int")).alias("_has_variant"),
        *pairs,
    )


def revenue_attribution(
    totals: DataFrame, population: DataFrame, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """Splits the variant-minus-control revenue-per-user gap into a conversion effect,
    ``(cr_b - cr_a) * aov_a``, and an order-value effect, ``cr_b * (aov_b - aov_a)``.

    All figures are fractions of exact sums and counts, kept as such until each output is
    rounded once, on its own; the parts may therefore miss the total by a cent. One row when
    both arms have metrics, else none.
    """
    figures = arm_order_stats(totals).join(population, "arm").withColumn("reported", ratio(F.col("revenue"), F.col("base_users")))
    side = control_variant(figures, ["revenue", "base_users", "total_orders", "valued_orders", "reported"], cfg)
    count = lambda name: tuple(F.col(f"{name}_{arm}").cast("decimal(12,0)") for arm in ("control", "variant"))
    (users_a, users_b), (orders_a, orders_b), (valued_a, valued_b) = map(count, ("base_users", "total_orders", "valued_orders"))
    revenue_a, revenue_b = F.col("revenue_control"), F.col("revenue_variant")
    rounded = lambda top, below: F.round(top / F.nullif(below, F.lit(0)), 2).cast("double")
    return side.filter((F.col("_has_control") == 1) & (F.col("_has_variant") == 1)).select(
        F.lit(cfg.control_arm).alias("arm_a"),
        F.lit(cfg.variant_arm).alias("arm_b"),
        F.col("reported_control").alias("rpu_a"),
        F.col("reported_variant").alias("rpu_b"),
        rounded(revenue_b * users_a - revenue_a * users_b, users_a * users_b).alias("total_rpu_delta"),
        rounded((orders_b * users_a - orders_a * users_b) * revenue_a, users_a * users_b * valued_a).alias("conversion_rate_impact"),
        rounded((revenue_b * valued_a - revenue_a * valued_b) * orders_b, users_b * valued_a * valued_b).alias("aov_impact"),
    )
