"""Reshaping finished reports for charts and headline cards.

These run at the tail of the same Spark plan that starts from raw events: nothing is
collected to the driver. Inputs are report-sized (a few rows per arm).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.numeric import round_half_away
from armscope.functions.text import (
    direction_of,
    dollar_prefixed_text,
    money_text,
    percent_text,
    signed_money_text,
    signed_percent_text,
)
from armscope.operators.reports import control_variant


def scroll_reach_long(reach: DataFrame) -> DataFrame:
    """Scroll reach in long form: ``arm, Depth, Reach_Pct``, one row per arm and threshold.

    ``depth_10_pct`` becomes the label ``'10%'``; ``base_users`` is dropped. A table without
    depth columns passes through unchanged.
    """
    depth_cols = [c for c in reach.columns if c.startswith("depth_") and c.endswith("_pct")]
    if not depth_cols:
        return reach
    long = reach.unpivot("arm", depth_cols, "Depth", "Reach_Pct")
    label = F.replace(F.replace(F.col("Depth"), F.lit("depth_"), F.lit("")), F.lit("_pct"), F.lit("%"))
    return long.select("arm", label.alias("Depth"), "Reach_Pct")


def label_arms(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds ``Arm_Label`` from the label table, matching the arm exactly; arms without a
    label row keep their row with a NULL label.

    Both sides are report-sized; adaptive execution measures them and broadcasts the
    smaller one, so no hint is needed.
    """
    names = labels.select("arm", F.col("arm_label").alias("Arm_Label"))
    return df.join(names, "arm", "left")


# Funnel rates shown in the engagement chart: display name and source column.
FUNNEL_RATES = (
    ("Size Changed", "size_changed_pct"),
    ("Add To Cart", "atc_pct"),
    ("Conversion", "conversion_pct"),
)


def funnel_long(funnel: DataFrame, labels: DataFrame) -> DataFrame:
    """Funnel rates in long form with display labels: ``arm, Metric, Percentage, Arm_Label``."""
    rows = F.inline(
        F.array(
            *[
                F.struct(F.lit(name).alias("Metric"), F.col(col).alias("Percentage"))
                for name, col in FUNNEL_RATES
            ]
        )
    )
    long = funnel.select("arm", rows)
    return label_arms(long, labels).select("arm", "Metric", "Percentage", "Arm_Label")


def kpi_summary(
    funnel: DataFrame, revenue: DataFrame, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """Exactly one row: control and variant conversion % and revenue per user, with
    variant minus control computed from the rounded figures.

    A figure whose arm is missing from its report is NULL, as is any delta using it.
    """
    figures = funnel.select(
        "arm", F.col("conversion_pct").alias("cr"), F.lit(None).cast("double").alias("rpu")
    ).unionByName(
        revenue.select(
            "arm", F.lit(None).cast("double").alias("cr"), F.col("revenue_per_user_rpu").alias("rpu")
        )
    )
    side = control_variant(figures, ["cr", "rpu"], cfg)
    cr_a, cr_b = F.col("cr_control"), F.col("cr_variant")
    rpu_a, rpu_b = F.col("rpu_control"), F.col("rpu_variant")
    return side.select(
        cr_a.alias("cr_a"),
        cr_b.alias("cr_b"),
        round_half_away(cr_b - cr_a).alias("cr_delta"),
        rpu_a.alias("rpu_a"),
        rpu_b.alias("rpu_b"),
        round_half_away(rpu_b - rpu_a).alias("rpu_delta"),
    )


def _card(label: str, value: Column, delta: Column) -> Column:
    return F.struct(
        F.lit(label).alias("label"),
        value.alias("value"),
        delta.alias("delta"),
        direction_of(delta).alias("direction"),
    )


def kpi_cards(summary: DataFrame) -> DataFrame:
    """Four formatted headline cards: ``label, value, delta, direction``.

    Control cards carry no delta. The conversion delta always shows its sign
    (``'+0.85%'``); the revenue delta puts the sign before the dollar (``'-$17.05'``).
    """
    none = F.lit(None).cast("string")
    cards = F.array(
        _card("ARM A CONV RATE", percent_text(F.col("cr_a")), none),
        _card("ARM B CONV RATE", percent_text(F.col("cr_b")), signed_percent_text(F.col("cr_delta"))),
        _card("ARM A REV/USER", money_text(F.col("rpu_a")), none),
        _card("ARM B REV/USER", money_text(F.col("rpu_b")), signed_money_text(F.col("rpu_delta"))),
    )
    return summary.select(F.inline(cards))


# Waterfall steps: position, label, bar kind and the attribution column it shows.
WATERFALL_STEPS = (
    (1, "Conversion Drop", "relative", "conversion_rate_impact"),
    (2, "AOV Drift", "relative", "aov_impact"),
    (3, "Net RPU Delta", "total", "total_rpu_delta"),
)


def attribution_waterfall(attribution: DataFrame) -> DataFrame:
    """Three waterfall rows per attribution row: ``position, step, measure, value, text``;
    no rows when the attribution has none."""
    steps = F.array(
        *[
            F.struct(
                F.lit(pos).cast("int").alias("position"),
                F.lit(step).alias("step"),
                F.lit(measure).alias("measure"),
                F.col(col).alias("value"),
                dollar_prefixed_text(F.col(col)).alias("text"),
            )
            for pos, step, measure, col in WATERFALL_STEPS
        ]
    )
    return attribution.select(F.inline(steps))


def chart_data(
    funnel: DataFrame,
    segments: DataFrame,
    reach: DataFrame,
    attribution: DataFrame,
    labels: DataFrame,
    cfg: ExperimentConfig = DEFAULT,
) -> DataFrame:
    """All points of the dashboard's charts: ``chart, arm, arm_label, position, category, value``.

    Takes the funnel, segment, scroll and attribution reports. ``position`` is a category's
    place in its chart, the same in every arm. Waterfall points belong to no arm.
    """

    def points(chart: str, rows: DataFrame, category: str, value: str, order: list[str]) -> DataFrame:
        place = F.array_position(F.array(*map(F.lit, order)), F.col(category)).cast("int")
        return rows.select(
            F.lit(chart).alias("chart"), "arm", place.alias("position"), F.col(category).alias("category"), F.col(value).alias("value")
        )

    waterfall = attribution_waterfall(attribution).withColumn("arm", F.lit(None).cast("string"))
    every = (
        points("funnel", funnel_long(funnel, labels), "Metric", "Percentage", [name for name, _ in FUNNEL_RATES])
        .unionByName(points("segments", segments, "user_segment", "purchase_rate_pct", ["Default Bypasser", "Size Selector"]))
        .unionByName(points("scroll", scroll_reach_long(reach), "Depth", "Reach_Pct", [f"{t}%" for t in cfg.depth_thresholds]))
        .unionByName(points("waterfall", waterfall, "step", "value", [step for _, step, _, _ in WATERFALL_STEPS]))
    )
    return label_arms(every, labels).select(
        "chart", "arm", F.col("Arm_Label").alias("arm_label"), "position", "category", "value"
    )
