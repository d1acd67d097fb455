"""Saved tables with one row per key, kept current by merging rows into them.

A merge rewrites only the parts of the table that lose a row and adds files for new ones. Rows
that all belong to one part are written once: the record of the changes holds them. The
list of current files is replaced last, in one step, so a merge that stops part way leaves the
table as it was. Merging the same rows again changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armscope.sources.schemas import EVENT_LOG

# A merge looks its keys up in a bitmap with this many bits for each, 32 MB at most.
BITS_PER_KEY = 32
MOST_BITS = 1 << 28


class MergedTable:
    """A table under ``root`` with the columns of ``schema`` and one row per ``keys``.

    ``combine`` folds rows so that one is left per key; neither their order nor a repeated row
    may matter to it. ``part`` says in which part of the table a row is kept, such as its day
    or a hash of its key, as a plain text or number. Keys must not be NULL.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, keys: list[str], combine: Callable[[DataFrame], DataFrame], part: Column):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.keys, self.combine, self.part = keys, combine, part
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        path = self._path(folder)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(path)) if self._fs.exists(path) else []

    def _listing(self, version: int) -> dict:
        """What a version consists of: the folders of each part, and the folder of its changes."""
        if not version:
            return {"parts": {}}
        stream = self._fs.open(self._path(f"{self.root}/versions/{version:012d}"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _commit(self, version: int, listing: dict) -> None:
        draft = self._path(f"{self.root}/drafts/{uuid.uuid4().hex}")
        stream = self._fs.create(draft)
        stream.write(bytearray(json.dumps(listing).encode()))
        stream.close()
        self._fs.mkdirs(self._path(f"{self.root}/versions"))
        if not self._fs.rename(draft, self._path(f"{self.root}/versions/{version:012d}")):
            raise RuntimeError(f"version {version} of the table under {self.root} was written by another merge")

    def versions(self) -> list[int]:
        return [int(name) for name in self._names(f"{self.root}/versions") if name.isdigit()]

    def _rows(self, parts: dict[str, list[str]]) -> DataFrame:
        folders = [(part, folder) for part, of_part in parts.items() for folder in of_part]
        own = [f"{self.root}/{folder}/part={part}" for part, folder in folders if folder.startswith("rows/")]
        recorded = [f"{self.root}/{folder}" for _, folder in folders if folder.startswith("changes/")]
        found = [self.spark.read.schema(self.schema).parquet(*own)] if own else []
        found += [self._changes(*recorded).select("new.*")] if recorded else []
        return reduce(DataFrame.union, found) if found else self.spark.createDataFrame([], self.schema)

    def _changes(self, *paths: str) -> DataFrame:
        state = T.StructType([T.StructField("old", self.schema), T.StructField("new", self.schema)])
        return self.spark.read.schema(state).parquet(*paths)

    def read(self) -> DataFrame:
        """The table after the last complete merge; empty before the first."""
        return self._rows(self._listing(max(self.versions(), default=0))["parts"])

    def _maybe_known(self, parts: dict[str, list[str]], rows: DataFrame) -> DataFrame:
        """The table's rows whose keys are among those of ``rows``, and a few others.

        A bitmap of hashed keys that every task holds picks them, so the table is read but only
        these rows are shuffled.
        """
        bits = min(MOST_BITS, 1 << (BITS_PER_KEY * rows.count()).bit_length())
        place = F.pmod(F.xxhash64(*self.keys), F.lit(bits))
        bucket, bit = F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place)
        seen = rows.select(bucket, bit.alias("bit")).repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap"))
        byte = F.conv(F.hex(F.substring("bitmap", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        known = self._rows(parts).dropna(subset=self.keys).withColumn("bucket", bucket)
        return known.join(F.broadcast(seen), "bucket").where(F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1).select(self.schema.fieldNames())

    def merge(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Merges ``rows`` and returns what changed: structs ``old`` (NULL for a new key) and ``new``.

        ``version`` numbers the merges from 1, for callers that may repeat one after a stop: a
        merge that was complete is not done again and returns its changes.
        """
        done = self.versions()
        version = version or max(done, default=0) + 1
        if version in done:
            return self._changes(f"{self.root}/{self._listing(version)['changes']}")
        parts = self._listing(max((v for v in done if v < version), default=0))["parts"]
        name = f"{version:012d}-{uuid.uuid4().hex[:8]}"

        columns = self.schema.fieldNames()
        whole = F.struct(*columns)
        rows = rows.select(columns)
        known = self._rows({})
        if parts:
            self._maybe_known(parts, rows).write.parquet(f"{self.root}/met/{name}")
            known = self.spark.read.schema(self.schema).parquet(f"{self.root}/met/{name}")
        now = self.combine(known.unionByName(rows)).select(*self.keys, whole.alias("new"))
        before = known.select(*self.keys, whole.alias("old"))
        changed = now.join(before, self.keys, "left").where(~F.col("new").eqNullSafe(F.col("old"))).select("old", "new")
        changed.write.parquet(f"{self.root}/changes/{name}")
        changes = self._changes(f"{self.root}/changes/{name}")

        current, part = changes.select("new.*"), self.part.cast("string").alias("part")
        losing = changes.where("old IS NOT NULL").select("old.*")
        touched = current.select(part, F.lit(False).alias("loses")).union(losing.select(part, F.lit(True))).distinct().collect()  # names of parts
        rewritten = {row.part: parts[row.part] for row in touched if row.loses}
        if len(touched) == 1 and not rewritten:
            parts = {**parts, touched[0].part: [*parts.get(touched[0].part, []), f"changes/{name}"]}
        elif touched:
            if rewritten:
                current = current.union(self._rows(rewritten).join(current.select(self.keys), self.keys, "left_anti").select(columns))
            current.withColumn("part", part).hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.root}/rows/{name}")
            parts = {part: folders for part, folders in parts.items() if part not in rewritten}
            for folder in self._names(f"{self.root}/rows/{name}"):
                if folder.startswith("part="):
                    part = folder.removeprefix("part=")
                    parts[part] = [*parts.get(part, []), f"rows/{name}"]
        self._commit(version, {"parts": parts, "changes": f"changes/{name}"})
        return changes


EVENT_KEYS = ["event_id", "client_id", "event_name", "event_data"]


def _earliest_delivery(events: DataFrame) -> DataFrame:
    """One whole row per event: the first received, ties by the other columns, NULLs last."""
    others = [name for name in EVENT_LOG.fieldNames() if name not in EVENT_KEYS]
    others.sort(key=["ingestion_timestamp", "client_timestamp", "session_id", "session_traffic_quality", "device", "page_url", "user_agent"].index)
    ranked = F.struct(*(f for name in others for f in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))))
    kept = events.groupBy(*EVENT_KEYS).agg(F.min(ranked).alias("kept"))
    return kept.select(*(name if name in EVENT_KEYS else F.col(f"kept.{name}") for name in EVENT_LOG.fieldNames()))


def event_table(spark: SparkSession, root: str) -> MergedTable:
    """The clean event table under ``root``: deliveries of the raw log are merged into it, and an
    event that is delivered again stays one row. It is kept by the day of receipt, so an ordinary
    day's delivery adds files and rewrites none."""
    day = F.coalesce(F.date_format("ingestion_timestamp", "yyyy-MM-dd"), F.lit("none"))
    return MergedTable(spark, root, EVENT_LOG, EVENT_KEYS, _earliest_delivery, day)


def daily_deliveries(events: DataFrame) -> list[DataFrame]:
    """The log split by the day of receipt, in order; rows without a time come last."""
    at = F.col("ingestion_timestamp")
    days = [row.day for row in events.select(F.to_date(at).alias("day")).distinct().collect()]  # one row per day
    bound = lambda day, add: F.lit(str(day)).cast("timestamp_ntz") + F.expr(f"INTERVAL {add} DAY")
    parts = [events.where((at >= bound(day, 0)) & (at < bound(day, 1))) for day in sorted(d for d in days if d)]
    return parts + [events.where(at.isNull())] * (None in days)
