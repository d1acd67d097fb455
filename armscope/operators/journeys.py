"""What clients do one step after another: the funnel in order, and the flow of visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.numeric import percent
from armscope.operators.cohort import arm_population, tag_with_arm, valid_traffic
from armscope.session import work_dir


def ordered_funnel(
    events: DataFrame, assignments: DataFrame, features: DataFrame, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """Clients of each arm that took the five funnel steps in order.

    A client passes the first step at its earliest such event, and each later one at its
    earliest such event at or after the step before. Returns ``arm, step, event_name, clients,
    previous_pct, base_pct``, five rows per arm with base users. ``previous_pct`` is NULL when
    nobody passed the step before. Events without a time are ignored.

    The clients that pass a step (one row each) are saved under the checkpoint folder, so the
    next step starts from them and each event is read once per step it can count for.
    """
    spark = events.sparkSession
    folder = work_dir(spark, "ordered-funnel")
    steps = (cfg.page_view_event, cfg.size_event, cfg.cart_event, cfg.checkout_start_event, cfg.purchase_event)
    timed = valid_traffic(events, cfg).select("client_id", "event_name", F.col("ingestion_timestamp").alias("at"))
    passed = assignments.select("client_id", "arm")
    counts = None
    for step, name in enumerate(steps, start=1):
        reached = tag_with_arm(timed.filter((F.col("event_name") == name) & F.col("at").isNotNull()), passed)
        if step > 1:
            reached = reached.filter(F.col("at") >= F.col("since"))
        firsts = reached.groupBy("client_id", "arm").agg(F.min("at").alias("since"))
        path = f"{folder}/step={step}"
        firsts.write.parquet(path)
        passed = spark.read.schema(firsts.schema).parquet(path)
        of_step = passed.groupBy("arm").agg(F.count(F.lit(1)).alias("clients")).withColumn("step", F.lit(step))
        counts = of_step if counts is None else counts.unionByName(of_step)

    named = F.array(*[F.struct(F.lit(i).alias("step"), F.lit(n).alias("event_name")) for i, n in enumerate(steps, start=1)])
    every = arm_population(features).select("arm", "base_users", F.inline(named))
    known = every.join(counts, ["arm", "step"], "left").withColumn("clients", F.coalesce("clients", F.lit(0)).cast("bigint"))
    before = F.lag("clients").over(Window.partitionBy("arm").orderBy("step"))
    return known.select(
        "arm",
        "step",
        "event_name",
        "clients",
        percent(F.col("clients"), F.when(F.col("step") == 1, F.col("base_users")).otherwise(before)).alias("previous_pct"),
        percent(F.col("clients"), F.col("base_users")).alias("base_pct"),
    ).orderBy("arm", "step")


def session_flow(events: DataFrame, assignments: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """What follows each kind of event within a visit, per arm.

    A visit is a client's valid events of one session. Returns ``arm, from_event, to_event,
    transitions, share_pct``; a NULL ``from_event`` is the start of a visit and a NULL
    ``to_event`` its end. An event delivered again counts once, at its earliest time. Events
    are ordered by time (missing last), then id and name. ``share_pct`` is the share of all
    that follows ``from_event`` in the arm.
    """
    visit = ["client_id", "session_id"]
    at, name = F.col("at"), F.col("event_name")
    once = (
        valid_traffic(events, cfg)
        .filter(F.col("session_id").isNotNull())
        .groupBy(*visit, "event_id", "event_name")
        .agg(F.min("ingestion_timestamp").alias("at"))
        .withColumn("slice", F.coalesce(F.date_trunc(cfg.exposure_slice, at), F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")))
    )
    # Neighbours within a slice of time, then the edges of neighbouring slices: a visit that
    # never ends, such as a probe's, is spread over as many tasks as it has slices.
    order = Window.partitionBy(*visit, "slice").orderBy(at.asc_nulls_last(), "event_id", "event_name")
    move = lambda a, b: F.struct(a.cast("string").alias("from_event"), b.cast("string").alias("to_event"))
    inside = once.select("client_id", name.alias("from_event"), F.lead(name).over(order).alias("to_event")).where("to_event IS NOT NULL")
    place = F.struct("at", "event_id", "event_name")
    edges = once.groupBy(*visit, "slice").agg(F.min(place)["event_name"].alias("first"), F.max(place)["event_name"].alias("last"))
    slices = Window.partitionBy(*visit).orderBy("slice")
    edges = edges.select("client_id", "first", "last", F.lead("first").over(slices).alias("next"), F.row_number().over(slices).alias("n"))
    onward, start = move(F.col("last"), F.col("next")), move(F.lit(None), F.col("first"))
    between = edges.select("client_id", F.inline(F.when(F.col("n") == 1, F.array(start, onward)).otherwise(F.array(onward))))
    moves = inside.union(between)
    per_client = moves.groupBy("client_id", "from_event", "to_event").agg(F.count(F.lit(1)).alias("n"))
    per_arm = (
        per_client.join(assignments, "client_id")
        .groupBy("arm", "from_event", "to_event")
        .agg(F.sum("n").alias("transitions"))
    )
    leaving = F.sum("transitions").over(Window.partitionBy("arm", "from_event"))
    return per_arm.withColumn("share_pct", percent(F.col("transitions"), leaving))
