"""Is the conversion gap between arms larger than chance would give?

The reports compare arms by plain differences. This adds the usual check for a
binary outcome: conversion (base users with a valid completed checkout, the funnel's
``completed`` step) of each arm is compared with the control's by a two-proportion
z-test, with a confidence interval for the difference.

All work before the test is the per-client feature aggregate the reports already use;
the test itself runs on the per-arm table (one row per arm), computed once.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.numeric import exact_mean, percent, round_half_away
from armscope.functions.stats import student_t_bound, student_t_within, two_sided_p


def conversion_significance(
    features: DataFrame, cfg: ExperimentConfig = DEFAULT, confidence: float = 0.95
) -> DataFrame:
    """One row per arm other than the control, sorted by that arm.

    Columns: ``control_arm, variant_arm``; ``control_users, variant_users`` (base users);
    ``control_converters, variant_converters``; ``control_cr_pct, variant_cr_pct``
    (conversion in percent); ``cr_delta_pct`` (variant minus control, in percentage
    points); ``ci_low_pct, ci_high_pct`` (the unpooled normal interval of that difference
    at ``confidence``); ``z_score`` (pooled two-proportion statistic, NULL when nobody or
    everybody converted in both arms); ``p_value`` (two-sided) and ``significant``
    (``p_value`` below ``1 - confidence``). No rows when the control has no base users.
    """
    z_crit = NormalDist().inv_cdf(0.5 + confidence / 2.0)
    per_arm = features.groupBy("arm").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("has_co").cast("bigint").alias("converters"),
    )
    # The control's counts are attached to every arm row by a window over the per-arm
    # table (one row per arm), so the events are read and aggregated once.
    whole = Window.partitionBy()
    is_control = F.col("arm") == cfg.control_arm
    paired = per_arm.select(
        F.lit(cfg.control_arm).alias("control_arm"),
        F.col("arm").alias("variant_arm"),
        F.max(F.when(is_control, F.col("users"))).over(whole).alias("control_users"),
        F.col("users").alias("variant_users"),
        F.max(F.when(is_control, F.col("converters"))).over(whole).alias("control_converters"),
        F.col("converters").alias("variant_converters"),
    ).filter((F.col("variant_arm") != cfg.control_arm) & F.col("control_users").isNotNull())

    n1 = F.col("control_users").cast("double")
    n2 = F.col("variant_users").cast("double")
    p1 = F.col("control_converters").cast("double") / n1
    p2 = F.col("variant_converters").cast("double") / n2
    diff = p2 - p1
    pooled = (F.col("control_converters") + F.col("variant_converters")).cast("double") / (n1 + n2)
    se_pooled = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.lit(1.0) / n1 + F.lit(1.0) / n2))
    se_unpooled = F.sqrt(p1 * (F.lit(1.0) - p1) / n1 + p2 * (F.lit(1.0) - p2) / n2)
    z = F.when(se_pooled > 0, diff / se_pooled)

    tested = paired.select(
        "control_arm",
        "variant_arm",
        "control_users",
        "variant_users",
        "control_converters",
        "variant_converters",
        percent(F.col("control_converters"), F.col("control_users")).alias("control_cr_pct"),
        percent(F.col("variant_converters"), F.col("variant_users")).alias("variant_cr_pct"),
        round_half_away(diff * F.lit(100.0)).alias("cr_delta_pct"),
        round_half_away((diff - F.lit(z_crit) * se_unpooled) * F.lit(100.0)).alias("ci_low_pct"),
        round_half_away((diff + F.lit(z_crit) * se_unpooled) * F.lit(100.0)).alias("ci_high_pct"),
        z.alias("_z"),
    ).withColumn("_p", two_sided_p(F.col("_z")))
    return tested.select(
        *[c for c in tested.columns if not c.startswith("_")],
        round_half_away(F.col("_z"), 4).alias("z_score"),
        round_half_away(F.col("_p"), 6).alias("p_value"),
        (F.col("_p") < F.lit(1.0 - confidence)).alias("significant"),
    ).orderBy(F.col("variant_arm").asc_nulls_last())


def sample_ratio_check(
    assignments: DataFrame,
    cfg: ExperimentConfig = DEFAULT,
    control_share: float = 0.5,
    alpha: float = 0.001,
) -> DataFrame:
    """Did the control and variant receive clients in the intended proportion?

    One row: ``control_arm, variant_arm, control_clients, variant_clients`` (assigned
    clients, any traffic quality), ``expected_control_pct`` (``control_share`` in
    percent), ``control_pct`` (observed share of the two arms' clients), ``chi_square``
    (goodness of fit, one degree of freedom), ``p_value`` and ``mismatch`` (``p_value``
    below ``alpha``). A mismatch means randomisation or logging is broken and the
    reports should not be trusted. With no client in either arm the statistics are NULL.

    The assignment is counted per arm (one row per arm after a map-side partial count);
    the two arms' counts are then read side by side by one conditional aggregate.
    """
    per_arm = assignments.groupBy("arm").agg(F.count(F.lit(1)).alias("clients"))
    counts = per_arm.agg(
        F.coalesce(F.sum(F.when(F.col("arm") == cfg.control_arm, F.col("clients"))), F.lit(0))
        .cast("bigint")
        .alias("control_clients"),
        F.coalesce(F.sum(F.when(F.col("arm") == cfg.variant_arm, F.col("clients"))), F.lit(0))
        .cast("bigint")
        .alias("variant_clients"),
    )
    o1 = F.col("control_clients").cast("double")
    o2 = F.col("variant_clients").cast("double")
    n = o1 + o2
    e1 = n * F.lit(control_share)
    e2 = n * F.lit(1.0 - control_share)
    chi = F.when(
        n > 0, (o1 - e1) * (o1 - e1) / e1 + (o2 - e2) * (o2 - e2) / e2
    )
    p = two_sided_p(F.sqrt(chi))
    return counts.select(
        F.lit(cfg.control_arm).alias("control_arm"),
        F.lit(cfg.variant_arm).alias("variant_arm"),
        "control_clients",
        "variant_clients",
        F.lit(round(control_share * 100.0, 2)).alias("expected_control_pct"),
        percent(
            F.col("control_clients"), F.col("control_clients") + F.col("variant_clients")
        ).alias("control_pct"),
        round_half_away(chi, 4).alias("chi_square"),
        round_half_away(p, 6).alias("p_value"),
        (p < F.lit(alpha)).alias("mismatch"),
    )


def revenue_significance(
    clients: DataFrame, cfg: ExperimentConfig = DEFAULT, confidence: float = 0.95
) -> DataFrame:
    """Does revenue per user differ from the control's by more than chance? (Welch's t-test)

    ``clients`` has one row per client with ``arm`` and ``revenue`` (0 without orders). One row
    per arm other than the control: ``arm, users, mean_revenue, control_users,
    control_mean_revenue, difference, ci_low, ci_high, t_statistic, degrees_of_freedom,
    p_value``. The last five are NULL when an arm has fewer than two clients or no revenue
    varies. No rows when the control has no clients.

    Clients are reduced to one row per arm; only those rows reach the Python function that
    evaluates Student's t distribution.
    """

    @F.udf("p double, bound double")
    def tail(t, freedom):
        if t is None or freedom is None:
            return None
        return 1.0 - student_t_within(abs(t), freedom), student_t_bound(confidence, freedom)

    per_arm = clients.groupBy("arm").agg(
        F.count(F.lit(1)).alias("users"),
        exact_mean(F.sum("revenue"), F.count(F.lit(1))).alias("mean_revenue"),
        F.var_samp(F.col("revenue").cast("double")).alias("_variance"),
    )
    whole = Window.partitionBy()
    of_control = lambda column: F.max(F.when(F.col("arm") == cfg.control_arm, F.col(column))).over(whole)
    paired = per_arm.select(
        "*",
        of_control("users").alias("control_users"),
        of_control("mean_revenue").alias("control_mean_revenue"),
        of_control("_variance").alias("_control_variance"),
    ).filter((F.col("arm") != cfg.control_arm) & F.col("control_users").isNotNull())

    part, control_part = F.col("_variance") / F.col("users"), F.col("_control_variance") / F.col("control_users")
    # A single client has no variance, so both divisors are positive where they matter.
    free = lambda column: F.when(F.col(column) > 1, F.col(column) - 1)
    spread = F.when((free("users") > 0) & (free("control_users") > 0) & (part + control_part > 0), part + control_part)
    tested = paired.select(
        "*",
        (F.col("mean_revenue") - F.col("control_mean_revenue")).alias("difference"),
        F.sqrt(spread).alias("_error"),
        (spread * spread / (part * part / free("users") + control_part * control_part / free("control_users"))).alias(
            "degrees_of_freedom"
        ),
    ).withColumn("t_statistic", F.col("difference") / F.col("_error"))
    margin = F.col("_tail.bound") * F.col("_error")
    return tested.withColumn("_tail", tail("t_statistic", "degrees_of_freedom")).select(
        "arm",
        "users",
        "mean_revenue",
        "control_users",
        "control_mean_revenue",
        "difference",
        (F.col("difference") - margin).alias("ci_low"),
        (F.col("difference") + margin).alias("ci_high"),
        "t_statistic",
        "degrees_of_freedom",
        round_half_away(F.col("_tail.p"), 6).alias("p_value"),
    )
