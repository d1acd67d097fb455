"""Assignment, funnel and revenue kept current while the event log arrives as a stream.

Events may arrive in any order and in any number of micro-batches; a late exposure that
is earlier than the one seen so far must move the client (and the client's counts) to
the other arm. Every per-client quantity the reports need is monotone: the first
exposure is a minimum, the behaviour flags are maxima, and the client's orders form a
set, so re-sent or repeated rows change nothing.

Assignment and funnel keep a saved table of clients. A micro-batch is folded to one row per
client and merged into it, which rewrites only the parts that hold changed clients. The funnel
then moves by differences: what each changed client counted for before is taken back, and what
it counts for now is added. A batch repeated after a stop finds its merge done and takes the
same changes from it.

Revenue keeps its clients and orders in Spark's checkpointed state, and derives the arms' totals
from all of them in each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.payload import as_whole_bigint, payload_text, payload_text_as_written
from armscope.operators import orders, reports
from armscope.session import work_dir
from armscope.sources.merged import MergedTable
from armscope.sources.schemas import EVENT_LOG, LINEAR_FUNNEL, REVENUE_METRICS
from armscope.sources.tables import read_line_items


class SnapshotTable:
    """A table that each micro-batch replaces whole, kept as numbered versions.

    Version ``n`` is written by batch ``n``; a version counts once Spark's commit marker
    (``_SUCCESS``) is in place, and readers take the newest such version. Of the versions this
    object wrote, the one before the newest stays: readers may still use it, and it serves
    while a batch that is replayed after a stop writes its version again.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[str] = []

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jvm, jvm.org.apache.hadoop.fs.Path(self.root).getFileSystem(conf)

    def write(self, df: DataFrame, batch_id: int) -> None:
        path = f"{self.root}/v={batch_id:012d}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(path)
        jvm, fs = self._fs()
        self._written.append(path)
        while len(self._written) > 2:
            fs.delete(jvm.org.apache.hadoop.fs.Path(self._written.pop(0)), True)

    def latest(self, before: int | None = None) -> str | None:
        """Folder of the newest complete version, on request of those before a batch; None if
        there is none yet. Raises when versions exist but none is complete, rather than pass
        for an empty table."""
        jvm, fs = self._fs()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        if not fs.exists(root):
            return None
        versions = sorted(
            str(s.getPath().getName())
            for s in fs.listStatus(root)
            if s.isDirectory() and str(s.getPath().getName()).startswith("v=")
        )
        if before is not None:
            versions = [name for name in versions if int(name.removeprefix("v=")) < before]
        for name in reversed(versions):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/_SUCCESS")):
                return f"{self.root}/{name}"
        if versions:
            raise RuntimeError(f"no complete version of the table under {self.root}")
        return None

    def read(self, before: int | None = None) -> DataFrame:
        path = self.latest(before)
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)


def read_event_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Event files landing in ``source_dir`` (those matching ``file_glob``), as a stream
    with the declared event schema."""
    reader = spark.readStream.schema(EVENT_LOG).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _exposure_key(cfg: ExperimentConfig) -> Column:
    # Ordered like the batch assignment: time (NULL last), then arm (NULL last).
    ts = F.col("ingestion_timestamp")
    arm = payload_text("event_data", cfg.arm_key)
    return F.when(
        F.col("event_name") == cfg.exposure_event,
        F.struct(
            ts.isNull().alias("ts_missing"),
            ts.alias("ts"),
            arm.isNull().alias("arm_missing"),
            arm.alias("arm"),
        ),
    )


def _valid(cfg: ExperimentConfig) -> Column:
    return F.col("session_traffic_quality") == cfg.valid_quality


def _valid_flag(cfg: ExperimentConfig) -> Column:
    return F.max(F.when(_valid(cfg), 1).otherwise(0))


# Counts of the funnel by bit of a client's activity: any valid event, then the page steps.
FUNNEL_COUNTS = ("base_users", "page_viewed", "size_changed", "atc", "checkout_initiated", "completed")
EXPOSURE = (
    T.StructType().add("ts_missing", "boolean").add("ts", T.TimestampNTZType()).add("arm_missing", "boolean").add("arm", "string")
)
CLIENT_STATE = T.StructType().add("client_id", "string").add("first_exposure", EXPOSURE).add("activity", "integer")
CLIENT_PARTS = 32


def _activity_code(cfg: ExperimentConfig) -> Column:
    name = F.col("event_name")
    events = (
        cfg.page_view_event,
        cfg.size_event,
        cfg.cart_event,
        cfg.checkout_start_event,
        cfg.purchase_event,
    )
    code = F.lit(1)
    for position, event in reversed(list(enumerate(events, start=1))):
        code = F.when(name == event, F.lit(1 | (1 << position))).otherwise(code)
    return F.when(_valid(cfg), code).otherwise(F.lit(0))


def client_state(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """What some events say about their clients: ``client_id, first_exposure, activity``.

    ``activity`` holds a bit for each of ``FUNNEL_COUNTS`` that the client counts for, so one
    bitwise OR keeps them current.
    """
    return (
        events.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.min(_exposure_key(cfg)).alias("first_exposure"),
            F.bit_or(_activity_code(cfg)).alias("activity"),
        )
    )


def _client_table(spark: SparkSession, root: str, parts: int) -> MergedTable:
    """One row per client with its first exposure and activity so far."""

    def combine(states: DataFrame) -> DataFrame:
        return states.groupBy("client_id").agg(F.min("first_exposure").alias("first_exposure"), F.bit_or("activity").alias("activity"))

    return MergedTable(spark, root, CLIENT_STATE, ["client_id"], combine, F.pmod(F.xxhash64("client_id"), F.lit(parts)))


def _counts(client: str) -> list[Column]:
    """What a client adds to its arm's funnel: nothing without an arm or a valid event."""
    bits = F.col(f"{client}.activity")
    in_arm = F.col(f"{client}.first_exposure.arm").isNotNull() & (bits.bitwiseAND(F.lit(1)) != 0)
    counted = lambda i: F.when(in_arm & (bits.bitwiseAND(F.lit(1 << i)) != 0), 1).otherwise(0)
    return [counted(i).cast("bigint").alias(name) for i, name in enumerate(FUNNEL_COUNTS)]


def funnel_changes(changes: DataFrame) -> DataFrame:
    """By how much changed clients (``old``, ``new``) move each arm's counts."""
    side = lambda client: changes.select(F.col(f"{client}.first_exposure.arm").alias("arm"), *_counts(client))
    taken_back = side("old").select("arm", *((-F.col(name)).alias(name) for name in FUNNEL_COUNTS))
    return side("new").union(taken_back).where("arm IS NOT NULL").groupBy("arm").agg(*(F.sum(name).alias(name) for name in FUNNEL_COUNTS))


def client_order_state(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Streaming state keyed by (client, reported order).

    Every event contributes to its client's row (``order_id`` NULL: first exposure and
    whether it has valid traffic); a valid completed checkout also contributes a row for
    the order id it reports, so a client's orders are separate keys rather than one
    growing list.
    """
    reported = F.when(
        _valid(cfg) & (F.col("event_name") == cfg.purchase_event),
        as_whole_bigint(payload_text_as_written("event_data", cfg.order_key)),
    )
    keys = F.when(
        reported.isNotNull(), F.array(F.lit(None).cast("bigint"), reported)
    ).otherwise(F.array(F.lit(None).cast("bigint")))
    return (
        events.filter(F.col("client_id").isNotNull())
        .withColumn("order_id", F.explode(keys))
        .groupBy("client_id", "order_id")
        .agg(
            F.min(_exposure_key(cfg)).alias("first_exposure"),
            _valid_flag(cfg).alias("has_valid"),
        )
    )


def _assigned(state: DataFrame) -> DataFrame:
    return state.withColumn("arm", F.col("first_exposure.arm")).filter(F.col("arm").isNotNull())


def _run(
    spark: SparkSession,
    state: DataFrame,
    derive: Callable[[DataFrame], DataFrame],
    table: SnapshotTable,
    checkpoint: str,
    trigger: dict,
    staged: SnapshotTable,
) -> DataFrame:
    """Runs the stream and returns ``table``. ``derive`` reads the state several times, so
    ``staged`` takes it once per batch; each read would otherwise evaluate the state anew."""

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        staged.write(batch, batch_id)
        table.write(derive(staged.read()), batch_id)

    query = (
        state.writeStream.outputMode("complete")
        .foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
    query.awaitTermination()
    return table.read()


def _run_batches(events: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None) -> None:
    query = (
        events.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )
    query.awaitTermination()


def run_assignment_stream(
    spark: SparkSession,
    events: DataFrame,
    table_dir: str,
    checkpoint: str,
    cfg: ExperimentConfig = DEFAULT,
    trigger: dict | None = None,
    parts: int = CLIENT_PARTS,
) -> DataFrame:
    """Keep the client → arm table current; returns the table once the trigger ends.

    ``parts`` is how many parts the table has; a batch rewrites those with changed clients.
    """
    table = _client_table(spark, table_dir, parts)
    exposures = events.filter(F.col("event_name") == cfg.exposure_event)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        # Behaviour plays no part here, so it must not make a client look changed.
        table.merge(client_state(batch, cfg).withColumn("activity", F.lit(0)), batch_id + 1)

    _run_batches(exposures, each_batch, checkpoint, trigger)
    return table.read().select("client_id", F.col("first_exposure.arm").alias("arm")).filter(F.col("arm").isNotNull())


def run_funnel_stream(
    spark: SparkSession,
    events: DataFrame,
    table_dir: str,
    checkpoint: str,
    cfg: ExperimentConfig = DEFAULT,
    trigger: dict | None = None,
    parts: int = CLIENT_PARTS,
) -> DataFrame:
    """Keep the per-arm linear funnel current; returns the table once the trigger ends.

    The clients it rests on are kept beside it, in ``parts`` parts.
    """
    clients = _client_table(spark, f"{table_dir.rstrip('/')}-clients", parts)
    table = SnapshotTable(spark, table_dir, LINEAR_FUNNEL)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        moved = funnel_changes(clients.merge(client_state(batch, cfg), batch_id + 1))
        counts = table.read(before=batch_id).select("arm", *FUNNEL_COUNTS).union(moved)
        counts = counts.groupBy("arm").agg(*(F.sum(name).alias(name) for name in FUNNEL_COUNTS)).where("base_users > 0")
        table.write(reports.funnel_percentages(counts), batch_id)

    _run_batches(events, each_batch, checkpoint, trigger)
    return table.read()


def run_revenue_stream(
    spark: SparkSession,
    events: DataFrame,
    line_items: DataFrame,
    table_dir: str,
    checkpoint: str,
    cfg: ExperimentConfig = DEFAULT,
    trigger: dict | None = None,
) -> DataFrame:
    """Keep the per-arm revenue metrics current against the line-item table; returns the
    table once the trigger ends."""
    def derive(batch: DataFrame) -> DataFrame:
        clients = _assigned(batch.filter(F.col("order_id").isNull()))
        population = (
            clients.filter(F.col("has_valid") == 1)
            .groupBy("arm")
            .agg(F.count(F.lit(1)).alias("base_users"))
        )
        reported = batch.filter(F.col("order_id").isNotNull()).select("client_id", "order_id")
        client_orders = reported.join(clients.select("client_id", "arm"), "client_id")
        totals = orders.order_totals(client_orders, line_items)
        return reports.revenue_metrics(totals, population)

    table = SnapshotTable(spark, table_dir, REVENUE_METRICS)
    state = client_order_state(events, cfg)
    return _run(
        spark,
        state,
        derive,
        table,
        checkpoint,
        trigger or {"availableNow": True},
        staged=SnapshotTable(spark, f"{table_dir.rstrip('/')}-clients", state.schema),
    )


# Runs over a folder of tables ------------------------------------------------------------

EVENTS_FILE = "web_events.parquet"
LINE_ITEMS_FILE = "order_line_items.parquet"


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = work_dir(spark, name)
    return f"{base}/table", f"{base}/checkpoint"


def _event_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's event log as a stream: a folder of part files named like the table,
    or a single file of that name among the folder's other tables."""
    table = f"{data_dir.rstrip('/')}/{EVENTS_FILE}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return read_event_stream(spark, table, "*.parquet")
    return read_event_stream(spark, data_dir, EVENTS_FILE)


def assignment_stream(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Stream the folder's event log into a client → arm table; returns the table."""
    table_dir, checkpoint = _folders(spark, "assignment-stream")
    events = _event_source(spark, data_dir)
    return run_assignment_stream(spark, events, table_dir, checkpoint, cfg)


def funnel_stream(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Stream the folder's event log into the per-arm funnel; returns the table."""
    table_dir, checkpoint = _folders(spark, "funnel-stream")
    events = _event_source(spark, data_dir)
    return run_funnel_stream(spark, events, table_dir, checkpoint, cfg)


def revenue_stream(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Stream the folder's event log against its line items into per-arm revenue."""
    table_dir, checkpoint = _folders(spark, "revenue-stream")
    events = _event_source(spark, data_dir)
    line_items = read_line_items(spark, f"{data_dir.rstrip('/')}/{LINE_ITEMS_FILE}")
    return run_revenue_stream(spark, events, line_items, table_dir, checkpoint, cfg)
