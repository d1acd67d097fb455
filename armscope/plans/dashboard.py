"""Loading the saved reports for the dashboard.

The dashboard reads only the six saved report folders, never raw data. Loading checks
that every report is present and complete before anything is read, then shapes the
scroll report into long form for its line chart.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armscope.operators.shaping import scroll_reach_long
from armscope.plans.report_job import MANIFEST_SCHEMA
from armscope.sources.reports import REPORT_NAMES, REPORT_SCHEMAS, read_report, require_reports

# Dashboard name of each saved report, in loading order.
DASHBOARD_REPORTS = {
    "funnel": REPORT_NAMES["linear_funnel"],
    "revenue": REPORT_NAMES["revenue_metrics"],
    "conditional": REPORT_NAMES["conditional_behavior"],
    "scroll": REPORT_NAMES["scroll_reach"],
    "device": REPORT_NAMES["device_breakdown"],
    "attribution": REPORT_NAMES["revenue_attribution"],
}


@dataclass(frozen=True)
class DashboardData:
    funnel: DataFrame
    revenue: DataFrame
    conditional: DataFrame
    scroll: DataFrame
    device: DataFrame
    attribution: DataFrame

    def frames(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DASHBOARD_REPORTS}


def load_dashboard(spark: SparkSession, report_dir: str) -> DashboardData:
    """Load all six saved reports; scroll reach comes back in long form.

    Raises ``ReportMissingError`` naming every missing report before reading any.
    """
    require_reports(spark, report_dir, DASHBOARD_REPORTS.values())
    loaded = {name: read_report(spark, report_dir, saved) for name, saved in DASHBOARD_REPORTS.items()}
    loaded["scroll"] = scroll_reach_long(loaded["scroll"])
    return DashboardData(**loaded)


def dashboard_manifest(spark: SparkSession, data: DashboardData) -> DataFrame:
    """``report, row_count`` for each loaded dashboard table."""
    rows = [(name, frame.count()) for name, frame in data.frames().items()]
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


# The column that, with the arm, tells the rows of a report apart.
_SLICES = {"3_conditional_behavior": "user_segment", "5_device_friction": "device"}


def _figures(report: DataFrame, name: str) -> DataFrame:
    text = lambda column: F.col(column) if column in report.columns else F.lit(None).cast("string")
    numbers = [f.name for f in report.schema.fields if not isinstance(f.dataType, T.StringType)]
    measures = [F.struct(F.lit(n).alias("measure"), F.col(n).cast("double").alias("value")) for n in numbers]
    return report.select(
        F.lit(name).alias("report"),
        text("arm").alias("arm"),
        text(_SLICES.get(name, "")).alias("slice"),
        F.inline(F.array(*measures)),
    )


def report_figures(spark: SparkSession, report_dir: str) -> DataFrame:
    """Every figure of the six saved reports: ``report, arm, slice, measure, value``.

    One row per report row and numeric column; ``slice`` is the segment or device where a
    report has one. The revenue attribution compares two arms, so its ``arm`` is NULL. Fails
    before reading when a report is missing.
    """
    require_reports(spark, report_dir, REPORT_SCHEMAS)
    return reduce(
        DataFrame.unionByName, [_figures(read_report(spark, report_dir, name), name) for name in REPORT_SCHEMAS]
    )
