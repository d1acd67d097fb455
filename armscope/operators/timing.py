"""When clients were shown an arm and when they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.operators.cohort import armed_exposures, first_exposures, tag_with_arm, valid_traffic


def arm_at_event(events: DataFrame, assignments: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Each valid event of an assigned client with the arm the client had last been shown.

    Returns ``client_id, event_id, event_name, event_time, arm, shown_arm, shown_at``. An event
    delivered again counts once, at its earliest time. ``arm`` is the assigned arm; ``shown_arm``
    and ``shown_at`` belong to the latest exposure (any traffic quality, with an arm and a time) at or
    before the event, the smallest arm if several share that time. They are NULL without one.

    The latest exposure is looked up within slices of time; what a slice inherits from earlier
    ones comes from one row per client and slice. So a client with a large share of all events
    is spread over as many tasks as it has slices.
    """
    once = valid_traffic(events, cfg).groupBy("client_id", "event_id", "event_name").agg(F.min("ingestion_timestamp").alias("at"))
    exposures = (
        armed_exposures(events, cfg)
        .filter(F.col("client_id").isNotNull())
        .groupBy("client_id", "event_id", "arm")
        .agg(F.min("ingestion_timestamp").alias("at"))
        .filter(F.col("at").isNotNull())
        .groupBy("client_id", "at")
        .agg(F.min("arm").alias("shown_arm"))
    )
    happened = tag_with_arm(once, assignments).select("client_id", "at", F.struct("event_id", "event_name", "arm").alias("event"))
    shown = exposures.select("client_id", "at", F.struct("at", "shown_arm").alias("shown"))
    line = happened.unionByName(shown, allowMissingColumns=True).withColumn("slice", F.date_trunc(cfg.exposure_slice, "at"))

    until_now = Window.partitionBy("client_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("client_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = line.filter(F.col("slice").isNotNull()).groupBy("client_id", "slice").agg(F.max("shown").alias("newest"))
    inherited = slices.select("client_id", "slice", F.max("newest").over(earlier).alias("inherited"))
    found = line.withColumn("within", F.max("shown").over(until_now)).filter(F.col("event").isNotNull())
    last = F.coalesce("within", "inherited")
    return found.join(inherited, ["client_id", "slice"], "left").select(
        "client_id",
        "event.event_id",
        "event.event_name",
        F.col("at").alias("event_time"),
        "event.arm",
        last["shown_arm"].alias("shown_arm"),
        last["at"].alias("shown_at"),
    )


def time_to_purchase(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm, the share of base users who have bought within each time since first exposure.

    One row per arm and duration in whole minutes at which a client bought: ``arm, minutes,
    at_risk, buyers, bought_pct, standard_error``. A client is followed from its first exposure to
    its first valid purchase from then on, or else to the latest time in the log; clients
    whose first exposure has no time are left out. ``bought_pct`` is the Kaplan-Meier estimate,
    which allows for clients not yet followed for long, and ``standard_error`` Greenwood's, NULL
    where all have bought.

    Clients are counted per arm and minute before the curve is formed, so its windows see one
    row for each minute of the experiment at most, however many clients there are.
    """
    firsts = first_exposures(events, cfg).filter(F.col("exposed_at").isNotNull())
    valid = valid_traffic(events, cfg)
    bought = (
        tag_with_arm(valid.filter(F.col("event_name") == cfg.purchase_event).select("client_id", "ingestion_timestamp"), firsts)
        .filter(F.col("ingestion_timestamp") >= F.col("exposed_at"))
        .groupBy("client_id")
        .agg(F.min("ingestion_timestamp").alias("bought_at"))
    )
    log_end = events.agg(F.max("ingestion_timestamp")).scalar()
    clients = valid.select("client_id").distinct().join(firsts, "client_id").join(bought, "client_id", "left")
    followed = F.coalesce("bought_at", log_end) - F.col("exposed_at")
    per_minute = (
        clients.select("arm", followed.cast("interval minute").cast("bigint").alias("minutes"), "bought_at")
        .groupBy("arm", "minutes")
        .agg(F.count(F.lit(1)).alias("clients"), F.count("bought_at").alias("buyers"))
    )
    by_time = Window.partitionBy("arm").orderBy("minutes")
    risk = per_minute.withColumn("at_risk", F.sum("clients").over(by_time.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    d, n = F.col("buyers").cast("double"), F.col("at_risk").cast("double")
    # Only an arm's last row can have as many buyers as clients at risk.
    some_left = F.col("buyers") < F.col("at_risk")
    curve = risk.filter(F.col("buyers") > 0).select(
        "arm", "minutes", "at_risk", "buyers", some_left.alias("some_left"),
        F.exp(F.sum(F.when(some_left, F.log1p(-d / n))).over(by_time)).alias("left"),
        F.sum(F.when(some_left, d / (n * (n - d)))).over(by_time).alias("spread"),
    )
    return curve.select(
        "arm", "minutes", "at_risk", "buyers",
        F.when(F.col("some_left"), F.lit(100.0) * (F.lit(1.0) - F.col("left"))).otherwise(100.0).alias("bought_pct"),
        F.when(F.col("some_left"), F.lit(100.0) * F.col("left") * F.sqrt("spread")).alias("standard_error"),
    )
