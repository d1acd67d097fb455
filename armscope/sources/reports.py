"""Saving and loading the report tables as headed CSV folders.

Each report is one folder of CSV part files with a header row. Writing replaces the
folder whole (never appends), and Spark's job commit leaves a ``_SUCCESS`` marker only
once every part file is in place; a folder without the marker is treated as missing,
so a run that stopped part way never passes for a complete report.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armscope.sources import schemas

# Saved name of each report, in the order the report job writes them.
REPORT_NAMES = {
    "linear_funnel": "1_linear_funnel",
    "revenue_metrics": "2_revenue_metrics",
    "conditional_behavior": "3_conditional_behavior",
    "scroll_reach": "4_scroll_telemetry",
    "device_breakdown": "5_device_friction",
    "revenue_attribution": "6_revenue_attribution",
}

# Other spellings a saved report may carry; the name the job writes always wins.
ALTERNATE_NAMES = {
    "3_conditional_behavior": ("3_conditional_behaviour",),
}

REPORT_SCHEMAS = {
    "1_linear_funnel": schemas.LINEAR_FUNNEL,
    "2_revenue_metrics": schemas.REVENUE_METRICS,
    "3_conditional_behavior": schemas.CONDITIONAL_BEHAVIOR,
    "4_scroll_telemetry": schemas.SCROLL_REACH,
    "5_device_friction": schemas.DEVICE_BREAKDOWN,
    "6_revenue_attribution": schemas.REVENUE_ATTRIBUTION,
}

# Quotes inside values are doubled (RFC 4180), so JSON-like text survives; blanks around
# values are kept, because an arm such as 'b ' differs from 'b'. A NULL is written as \N, and
# text that begins with a backslash gets a second one, so that no text passes for a NULL. A
# quoted value may hold line breaks.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": "",
    "quoteAll": "true",
    "multiLine": "true",
}


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    texts = {f.name: change(F.col(f.name)) for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    return df.withColumns(texts) if texts else df


def _marked(text: Column) -> Column:
    return F.when(text.startswith("\\"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unmarked(text: Column) -> Column:
    return F.when(text.startswith("\\\\"), F.substr(text, F.lit(2))).otherwise(text)


class ReportMissingError(FileNotFoundError):
    """A saved report is absent or was never completely written."""


def write_report(df: DataFrame, path: str) -> int:
    """Save a report as one headed CSV folder at ``path``, replacing any earlier copy, and
    return the number of rows written.

    Reports are small (one row per arm, or per arm and device), so a single part file
    keeps them easy to hand on. The caller's row order is kept. Rows are counted as they
    are written (a Spark observation), so no second pass is needed.
    """
    written = Observation("report_rows")
    _texts(df, _marked).observe(written, F.count(F.lit(1)).alias("rows")).coalesce(1).write.mode(
        "overwrite"
    ).options(**_CSV_OPTIONS).csv(path)
    return int(written.get["rows"])


def _jvm_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder whose write committed (it holds ``_SUCCESS``), or a
    single file, as other tools save a report."""
    jvm, fs = _jvm_fs(spark, path)
    found = jvm.org.apache.hadoop.fs.Path(path.rstrip("/"))
    if not fs.exists(found):
        return False
    return bool(fs.getFileStatus(found).isFile() or fs.exists(jvm.org.apache.hadoop.fs.Path(found, "_SUCCESS")))


def locate_report(spark: SparkSession, report_dir: str, name: str) -> str:
    """Path of the saved report ``name`` under ``report_dir``.

    Tries the job's own name, then ``name.csv``, then known alternate spellings; raises
    ``ReportMissingError`` when none is complete.
    """
    base = report_dir.rstrip("/")
    candidates = [name, f"{name}.csv"]
    for alt in ALTERNATE_NAMES.get(name, ()):
        candidates += [alt, f"{alt}.csv"]
    for candidate in candidates:
        path = f"{base}/{candidate}"
        if is_complete(spark, path):
            return path
    raise ReportMissingError(f"saved report {name!r} is missing or incomplete under {base}")


def require_reports(spark: SparkSession, report_dir: str, names: Iterable[str]) -> None:
    """Raise ``ReportMissingError`` naming every one of ``names`` that isn't saved complete."""
    missing = []
    for name in names:
        try:
            locate_report(spark, report_dir, name)
        except ReportMissingError:
            missing.append(name)
    if missing:
        raise ReportMissingError(f"saved report(s) missing under {report_dir}: {', '.join(missing)}")


def read_report(
    spark: SparkSession, report_dir: str, name: str, schema: T.StructType | None = None
) -> DataFrame:
    """Load saved report ``name`` with its declared schema; fail if it is missing.

    The header is checked against the schema's column names, so a report saved with other
    columns fails instead of being read by position.
    """
    path = locate_report(spark, report_dir, name)
    declared = schema or REPORT_SCHEMAS[name]
    rows = (
        spark.read.schema(declared)
        .options(**_CSV_OPTIONS)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return _texts(rows, _unmarked)
