"""Scans of the raw inputs with declared schemas.

Parquet is the default format at rest; CSV exports (JSON payloads inside quoted fields)
are read with RFC-4180 quoting. Either way the declared schema is applied and a missing
required column fails the read instead of silently turning into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armscope.functions.payload import is_json_object
from armscope.sources import schemas


class MissingColumnError(ValueError):
    """An input lacks a column the analysis needs."""


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt
    return "csv" if path.rstrip("/").lower().endswith(".csv") else "parquet"


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    required: tuple[str, ...],
    fmt: str | None = None,
) -> DataFrame:
    """Scan ``path`` with ``schema``; columns of ``schema`` absent from the file come back NULL
    unless they are ``required``, in which case the scan fails."""
    kind = _format_of(path, fmt)
    if kind == "csv":
        found = spark.read.option("header", True).option("escape", '"').csv(path).columns
    else:
        found = spark.read.format(kind).load(path).columns
    missing = [c for c in required if c not in found]
    if missing:
        raise MissingColumnError(f"{path} lacks required column(s): {', '.join(missing)}")
    present = T.StructType([f for f in schema.fields if f.name in found])
    if kind == "csv":
        # The header decides the column order; extra columns are read as text and dropped.
        by_header = T.StructType(
            [present[n] if n in present.names else T.StructField(n, T.StringType()) for n in found]
        )
        df = read_csv(spark, path, by_header)
    else:
        df = spark.read.schema(present).format(kind).load(path)
    return df.select(
        *[
            F.col(f.name) if f.name in found else F.lit(None).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A headed CSV export with RFC-4180 quoting (JSON payloads survive inside quoted
    fields), blanks around values kept.

    With ``schema`` the header is checked against it by name; without one the types are
    inferred, which costs an extra pass over the file – pass a schema for large inputs.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).option("enforceSchema", False).csv(path)


def read_event_log(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The clickstream: one row per delivered event, all columns typed as declared."""
    return read_table(spark, path, schemas.EVENT_LOG, schemas.EVENT_LOG_REQUIRED, fmt)


def read_line_items(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Order line items from the order system, money as decimal(18,2)."""
    return read_table(spark, path, schemas.LINE_ITEMS, schemas.LINE_ITEMS_REQUIRED, fmt)


def read_arm_labels(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Display labels and roles of the arms."""
    return read_table(spark, path, schemas.ARM_LABELS, schemas.ARM_LABELS_REQUIRED, fmt)


def typed_event_log(events: DataFrame) -> DataFrame:
    """The event log with a ``payload_valid`` flag: whether ``event_data`` is one
    well-formed JSON object. Rows are neither dropped nor changed."""
    return events.select(*[F.col(f.name) for f in schemas.EVENT_LOG.fields]).withColumn(
        "payload_valid", is_json_object(F.col("event_data"))
    )


@dataclass(frozen=True)
class IngestResult:
    path: str
    rows: int
    malformed_payloads: int | None = None


def ingest_event_log(
    spark: SparkSession, source: str, target: str, fmt: str | None = None
) -> IngestResult:
    """Load the raw event log into a typed Parquet table at ``target`` (replacing it) and
    count rows and malformed payloads of what was written."""
    typed_event_log(read_event_log(spark, source, fmt)).write.mode("overwrite").parquet(target)
    stats = (
        spark.read.parquet(target)
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("payload_valid")).alias("bad"))
        .first()
    )
    return IngestResult(target, int(stats["rows"]), int(stats["bad"]))


def ingest_line_items(
    spark: SparkSession, source: str, target: str, fmt: str | None = None
) -> IngestResult:
    """Load raw line items into a typed Parquet table at ``target`` (replacing it)."""
    read_line_items(spark, source, fmt).write.mode("overwrite").parquet(target)
    return IngestResult(target, spark.read.parquet(target).count())
