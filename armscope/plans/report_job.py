"""The batch job: raw event log and line items to the six saved experiment reports.

The event log is read three times, each scan pruned to the columns and rows it needs
(exposures; valid traffic; completed checkouts). The per-client and per-order tables
that all six reports share are written once to a working folder under the shared
checkpoint folder, which cuts the lineage: if an executor is lost later, only report-sized
work is redone. Each report then replaces its saved folder whole, and the job returns a
manifest of what it saved.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armscope.config import DEFAULT, ExperimentConfig
from armscope.operators import cohort, orders, reports
from armscope.session import work_dir
from armscope.sources.reports import REPORT_NAMES, write_report
from armscope.sources.tables import read_event_log, read_line_items

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("report", T.StringType()), T.StructField("row_count", T.LongType())]
)


@dataclass(frozen=True)
class SharedTables:
    """Per-client and per-order tables every report is computed from."""

    features: DataFrame
    device_features: DataFrame
    population: DataFrame
    totals: DataFrame


def collapse_devices(device_features: DataFrame) -> DataFrame:
    """Per-client features from per-(client, device) features: flags and depth are maxima,
    row counts add up."""
    flags = ("has_pv", "has_sc", "has_atc", "has_ci", "has_co", "has_scroll")
    return device_features.groupBy("client_id", "arm").agg(
        *[F.max(c).alias(c) for c in flags],
        F.max("max_depth").alias("max_depth"),
        F.sum("valid_rows").alias("valid_rows"),
    )


def shared_tables(
    events: DataFrame,
    line_items: DataFrame,
    cfg: ExperimentConfig = DEFAULT,
    stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df,
) -> SharedTables:
    """Build the shared tables from raw inputs.

    ``stage`` is applied to each table as it is built (the job writes it out and reads it
    back); later tables are built from the staged ones, so each of the three event scans –
    exposures, valid traffic, completed checkouts – runs once.
    """
    assignments = stage(cohort.assign_arms(events, cfg), "assignments")
    device_features = stage(
        cohort.client_features(events, assignments, cfg, by=["device"]), "client_device_features"
    )
    features = stage(collapse_devices(device_features), "client_features")
    totals = stage(
        orders.order_totals(orders.extract_orders(events, assignments, cfg), line_items),
        "order_totals",
    )
    return SharedTables(features, device_features, cohort.arm_population(features), totals)


def staged_in(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A ``stage`` function writing each table as Parquet under ``folder`` and reading it
    back, which cuts the lineage at that table."""

    def stage(df: DataFrame, name: str) -> DataFrame:
        path = f"{folder}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    return stage


def report_frames(tables: SharedTables, cfg: ExperimentConfig = DEFAULT) -> dict[str, DataFrame]:
    """The six reports, keyed by saved name, in saving order."""
    return {
        REPORT_NAMES["linear_funnel"]: reports.linear_funnel(tables.features),
        REPORT_NAMES["revenue_metrics"]: reports.revenue_metrics(tables.totals, tables.population),
        REPORT_NAMES["conditional_behavior"]: reports.conditional_behavior(tables.features),
        REPORT_NAMES["scroll_reach"]: reports.scroll_reach(tables.features, cfg),
        REPORT_NAMES["device_breakdown"]: reports.device_breakdown(tables.device_features),
        REPORT_NAMES["revenue_attribution"]: reports.revenue_attribution(
            tables.totals, tables.population, cfg
        ),
    }


def save_reports(spark: SparkSession, frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Save each report under ``out_dir`` and return the manifest ``report, row_count``,
    the rows written for each."""
    counts = [(name, write_report(frame, f"{out_dir.rstrip('/')}/{name}")) for name, frame in frames.items()]
    return spark.createDataFrame(counts, MANIFEST_SCHEMA)


def _remove_own_folder(spark: SparkSession, folder: str) -> None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def run_reports(
    spark: SparkSession,
    events: DataFrame,
    line_items: DataFrame,
    out_dir: str,
    cfg: ExperimentConfig = DEFAULT,
) -> DataFrame:
    """Compute the six reports from raw inputs, save them under ``out_dir`` (replacing
    earlier runs) and return the manifest."""
    staging = work_dir(spark, "report-job")
    try:
        tables = shared_tables(events, line_items, cfg, staged_in(spark, staging))
        return save_reports(spark, report_frames(tables, cfg), out_dir)
    finally:
        _remove_own_folder(spark, staging)


def run_report_job(
    spark: SparkSession,
    events_path: str,
    line_items_path: str,
    out_dir: str,
    cfg: ExperimentConfig = DEFAULT,
) -> DataFrame:
    """Read both inputs with their declared schemas and run ``run_reports``."""
    return run_reports(
        spark,
        read_event_log(spark, events_path),
        read_line_items(spark, line_items_path),
        out_dir,
        cfg,
    )
