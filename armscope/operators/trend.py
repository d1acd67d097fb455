"""How each arm develops day by day over the run of the experiment.

Whole-period reports hide novelty effects (a variant that converts well only in its
first days) and unbalanced exposure (one arm receiving most new clients on some days).
The daily trend shows both: new assigned clients per arm and exposure day, and per arm
and event day the clients active on valid traffic and how many of them completed a
checkout that day.

Days are calendar dates of ``ingestion_timestamp``, the time that orders exposures. Rows
without that time form a day of their own (NULL), so no row of the log is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.numeric import percent
from armscope.operators.cohort import valid_traffic


def daily_arm_trend(
    events: DataFrame, exposures: DataFrame, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """Per arm and day: ``arm, event_date, new_clients, active_users, converters,
    conversion_pct``, sorted by arm then day (NULL day last).

    ``exposures`` is ``cohort.first_exposures``. ``new_clients`` counts assigned clients
    whose first exposure fell on the day (any traffic quality); ``active_users`` counts
    assigned clients with a valid event that day; ``converters`` those of them with a
    valid completed checkout that day; ``conversion_pct`` is ``converters`` in percent of
    ``active_users`` (NULL on a day without active users).

    Valid events are first reduced to one row per (client, day), map-side, so a client
    that floods the log costs at most one row per day after the shuffle. Each client's
    days are then gathered into one list (as long as the number of calendar days in the
    log, whatever the client's row count) and joined with the first exposures; both sides
    are aggregates keyed by client, so the join needs no further exchange and the
    exposures are aggregated once. Every joined client yields its arrival row plus one
    row per active day, and a final aggregate per (arm, day) sums them.
    """
    day = F.to_date(F.col("ingestion_timestamp")).alias("event_date")
    per_client_day = valid_traffic(events, cfg).groupBy("client_id", day).agg(
        F.max(F.when(F.col("event_name") == cfg.purchase_event, 1).otherwise(0)).alias("converted")
    )
    per_client = per_client_day.groupBy("client_id").agg(
        F.collect_list(F.struct("event_date", "converted")).alias("days")
    )
    arrival = F.struct(
        F.to_date(F.col("exposed_at")).alias("event_date"),
        F.lit(1).alias("new_clients"),
        F.lit(0).alias("active_users"),
        F.lit(0).alias("converters"),
    )
    activity = F.transform(
        F.coalesce(F.col("days"), F.array()),
        lambda d: F.struct(
            d["event_date"].alias("event_date"),
            F.lit(0).alias("new_clients"),
            F.lit(1).alias("active_users"),
            d["converted"].alias("converters"),
        ),
    )
    rows = exposures.select("client_id", "arm", "exposed_at").join(per_client, "client_id", "left")
    merged = (
        rows.select("arm", F.inline(F.concat(F.array(arrival), activity)))
        .groupBy("arm", "event_date")
        .agg(
            F.sum("new_clients").cast("bigint").alias("new_clients"),
            F.sum("active_users").cast("bigint").alias("active_users"),
            F.sum("converters").cast("bigint").alias("converters"),
        )
    )
    return merged.select(
        "arm",
        "event_date",
        "new_clients",
        "active_users",
        "converters",
        percent(F.col("converters"), F.col("active_users")).alias("conversion_pct"),
    ).orderBy(F.col("arm").asc_nulls_last(), F.col("event_date").asc_nulls_last())
