"""Who is in which arm, and what each client did.

The unit of analysis is the client. A client's arm is the arm of its first exposure;
its behaviour is summarised from its valid-traffic events. Everything downstream is an
aggregate of these per-client rows, so the heavy work – one pass over the event log – is
a partial (map-side) aggregation keyed by client: a client that sends a large share of
all rows collapses to one row per task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.functions.numeric import percent
from armscope.functions.payload import as_decimal_double, payload_text


def exposure_rows(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Exposure events with the raw arm text of the payload as ``experiment_var``.

    The arm is kept exactly as sent (``'A'``, ``'b '`` and ``'holdout'`` are arms of their
    own); a missing key, JSON null or a malformed payload gives NULL.
    """
    return events.filter(F.col("event_name") == cfg.exposure_event).withColumn(
        "experiment_var", payload_text("event_data", cfg.arm_key)
    )


def valid_exposures(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Exposure events from valid traffic, both matched exactly (NULL quality fails)."""
    return events.filter(
        (F.col("event_name") == cfg.exposure_event)
        & (F.col("session_traffic_quality") == cfg.valid_quality)
    )


def armed_exposures(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Exposure events whose payload names an arm, with that arm as ``arm``."""
    return (
        exposure_rows(events, cfg)
        .withColumnRenamed("experiment_var", "arm")
        .filter(F.col("arm").isNotNull())
    )


def _first_exposure_key(ts: Column, arm: Column) -> Column:
    # Smallest ingestion time first, NULL times last; ties by arm, NULL arm last.
    return F.struct(
        ts.isNull().alias("ts_missing"),
        ts.alias("ts"),
        arm.isNull().alias("arm_missing"),
        arm.alias("arm"),
    )


def first_exposures(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """One row per client whose first exposure names an arm: ``client_id, arm, exposed_at``.

    Exposures of any traffic quality count. The first exposure is the one with the
    smallest ``ingestion_timestamp`` (NULL last), ties broken by arm (NULL last);
    ``exposed_at`` is its time. A client whose first exposure has no arm is left out even
    if a later one has an arm. The minimum is an ordinary aggregate, so repeated rows
    change nothing and each task combines its rows before the shuffle.
    """
    exposures = events.filter(
        (F.col("event_name") == cfg.exposure_event) & F.col("client_id").isNotNull()
    ).select(
        "client_id",
        _first_exposure_key(
            F.col("ingestion_timestamp"), payload_text("event_data", cfg.arm_key)
        ).alias("exposure"),
    )
    return (
        exposures.groupBy("client_id")
        .agg(F.min("exposure").alias("first"))
        .select(
            "client_id", F.col("first.arm").alias("arm"), F.col("first.ts").alias("exposed_at")
        )
        .filter(F.col("arm").isNotNull())
    )


def assign_arms(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """One row per client whose first exposure names an arm: ``client_id, arm``
    (see ``first_exposures``)."""
    return first_exposures(events, cfg).select("client_id", "arm")


def arm_crossover(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm of first exposure: ``exposed_clients`` (assigned clients, any traffic quality),
    ``crossed_clients`` (those with a later exposure naming a different arm) and
    ``crossed_pct``.

    The reports keep every client in its first arm; this measures how many of them also
    saw the other experience, which dilutes the measured difference between arms.
    """
    arm = payload_text("event_data", cfg.arm_key)
    per_client = (
        events.filter((F.col("event_name") == cfg.exposure_event) & F.col("client_id").isNotNull())
        .select("client_id", _first_exposure_key(F.col("ingestion_timestamp"), arm).alias("exposure"), arm.alias("arm"))
        .groupBy("client_id")
        .agg(F.min("exposure").alias("first"), F.count_distinct("arm").alias("arms_seen"))
        .filter(F.col("first.arm").isNotNull())
    )
    counts = per_client.groupBy(F.col("first.arm").alias("arm")).agg(
        F.count(F.lit(1)).alias("exposed_clients"),
        F.count_if(F.col("arms_seen") > 1).alias("crossed_clients"),
    )
    return counts.select(
        "arm",
        "exposed_clients",
        "crossed_clients",
        percent(F.col("crossed_clients"), F.col("exposed_clients")).alias("crossed_pct"),
    )


def number_exposures(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Each exposure (non-NULL client) numbered from 1 within its client, by ingestion time
    (NULL last), then arm (NULL last): ``event_id, client_id, ingestion_timestamp, arm, rn``.

    Row 1 is the exposure that sets the client's arm. Rather than one window over each
    client – which puts a client with a huge share of exposures into a single task – the
    exposures are numbered within (client, time slice) windows, and each slice is offset by
    the count of the client's exposures in earlier slices. The slice counts are a small
    partially aggregated table; the exposures themselves are shuffled once.
    """
    ts, arm = F.col("ingestion_timestamp"), F.col("arm")
    # NULL times form their own slice after every real one.
    slice_col = F.coalesce(
        F.date_trunc(cfg.exposure_slice, ts),
        F.lit("9999-12-31 23:59:59").cast("timestamp_ntz"),
    )
    exposures = (
        events.filter((F.col("event_name") == cfg.exposure_event) & F.col("client_id").isNotNull())
        .select(
            "event_id",
            "client_id",
            "ingestion_timestamp",
            payload_text("event_data", cfg.arm_key).alias("arm"),
        )
        .withColumn("_slice", slice_col)
    )
    slice_sizes = exposures.groupBy("client_id", "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("client_id").orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = slice_sizes.select(
        "client_id", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    # Rows equal in time and arm may be numbered either way; the event id makes it repeatable.
    within = Window.partitionBy("client_id", "_slice").orderBy(
        ts.asc_nulls_last(), arm.asc_nulls_last(), F.col("event_id").asc_nulls_last()
    )
    return (
        exposures.withColumn("_local", F.row_number().over(within))
        .join(offsets, ["client_id", "_slice"])
        .select(
            "event_id",
            "client_id",
            "ingestion_timestamp",
            "arm",
            (F.col("_before") + F.col("_local")).cast("int").alias("rn"),
        )
    )


def valid_traffic(events: DataFrame, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Rows whose session quality is exactly the valid value (NULL and variants fail)."""
    return events.filter(F.col("session_traffic_quality") == cfg.valid_quality)


def tag_with_arm(events: DataFrame, assignments: DataFrame) -> DataFrame:
    """Event rows of assigned clients, each with its client's ``arm`` (inner join).

    The join has a second key derived from the client. It changes no row, but makes both
    sides arrive through an exchange of their own, which lets adaptive execution split the
    partition of a very busy client (an uptime probe, a crawler) over several tasks.
    """
    keyed = lambda df: df.withColumn("_spread", F.xxhash64("client_id"))
    return keyed(events).join(keyed(assignments), ["client_id", "_spread"]).drop("_spread")


def valid_events(
    events: DataFrame, assignments: DataFrame, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """Valid-traffic events of assigned clients, each with its client's ``arm``.

    Events before the first exposure count too: the join has no time condition.
    """
    return tag_with_arm(valid_traffic(events, cfg), assignments)


def events_with_arm(
    events: DataFrame, assignments: DataFrame, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """Events of assigned clients of any traffic quality, each with its client's ``arm``."""
    return tag_with_arm(events, assignments)


def _activity_bits(cfg: ExperimentConfig) -> tuple[tuple[str, str], ...]:
    # Flag column and the event name that sets it; the flag's bit is its position.
    return (
        ("has_pv", cfg.page_view_event),
        ("has_sc", cfg.size_event),
        ("has_atc", cfg.cart_event),
        ("has_ci", cfg.checkout_start_event),
        ("has_co", cfg.purchase_event),
        ("has_scroll", cfg.scroll_event),
    )


def client_features(
    events: DataFrame,
    assignments: DataFrame,
    cfg: ExperimentConfig = DEFAULT,
    by: Sequence[str] = (),
) -> DataFrame:
    """One row per assigned client (and ``by`` value) with at least one valid event.

    Columns: ``client_id, *by, arm`` and 0/1 flags ``has_pv, has_sc, has_atc, has_ci,
    has_co, has_scroll`` for having any valid event of that name, ``max_depth`` (deepest
    parseable scroll depth, NULL if none) and ``valid_rows``. Events are aggregated per
    client before the join with the assignment, so the join sees one row per client and
    both sides arrive partitioned by client. Each event sets one bit, and a single
    bitwise-OR aggregate collects all flags (measured about 10% faster than one maximum
    per flag). Unused columns are pruned by the optimizer.
    """
    name = F.col("event_name")
    bits = _activity_bits(cfg)
    code = F.lit(0)
    for position, (_, event) in reversed(list(enumerate(bits))):
        code = F.when(name == event, F.lit(1 << position)).otherwise(code)
    depth = F.when(
        name == cfg.scroll_event, as_decimal_double(payload_text("event_data", cfg.depth_key))
    )
    per_client = valid_traffic(events, cfg).groupBy("client_id", *by).agg(
        F.bit_or(code).alias("_bits"),
        F.max(depth).alias("max_depth"),
        F.count(F.lit(1)).alias("valid_rows"),
    )
    flags = [
        (F.col("_bits").bitwiseAND(F.lit(1 << position)) != 0).cast("int").alias(flag)
        for position, (flag, _) in enumerate(bits)
    ]
    return per_client.join(assignments, "client_id").select(
        "client_id", *by, "arm", *flags, "max_depth", "valid_rows"
    )


def arm_population(features: DataFrame) -> DataFrame:
    """Base users: distinct clients with at least one valid event, per arm."""
    return features.groupBy("arm").agg(F.count(F.lit(1)).alias("base_users"))


def user_flags(features: DataFrame) -> DataFrame:
    """0/1 flags per client for a size change, an add to cart and a completed checkout."""
    return features.select(
        "client_id",
        "arm",
        F.col("has_sc").cast("int"),
        F.col("has_atc").cast("int"),
        F.col("has_co").cast("int"),
    )


def user_max_property(features: DataFrame) -> DataFrame:
    """Deepest parseable scroll depth of each client with a valid scroll event (NULL when
    none of its depths parse; not clamped)."""
    return features.filter(F.col("has_scroll") == 1).select("client_id", "arm", "max_depth")


def late_arrival_profile(
    events: DataFrame, cfg: ExperimentConfig = DEFAULT, late_after: str = "1 hour"
) -> DataFrame:
    """Per arm: how much of the log arrived late, and whether late rows moved assignments.

    Columns: ``arm, assigned_clients, valid_events`` (valid-traffic rows of the arm's
    clients), ``late_events`` (those received ``late_after`` or more after the browser's
    clock, both times known), ``late_pct``, ``reordered_clients`` (assigned clients whose
    first exposure by browser time names a different arm, or none) and ``reordered_pct``.

    Arms follow ingestion time, as in every report; a high ``reordered_pct`` says that
    delivery delays, not the visitor, decided many assignments. Both first exposures come
    from one aggregate over the exposures; valid rows are counted per client map-side and
    joined with it, both sides keyed by client.
    """
    arm = payload_text("event_data", cfg.arm_key)
    exposures = events.filter(
        (F.col("event_name") == cfg.exposure_event) & F.col("client_id").isNotNull()
    )
    firsts = (
        exposures.groupBy("client_id")
        .agg(
            F.min(_first_exposure_key(F.col("ingestion_timestamp"), arm)).alias("by_ingestion"),
            F.min(_first_exposure_key(F.col("client_timestamp"), arm)).alias("by_client"),
        )
        .select(
            "client_id",
            F.col("by_ingestion.arm").alias("arm"),
            (~F.col("by_client.arm").eqNullSafe(F.col("by_ingestion.arm"))).alias("reordered"),
        )
        .filter(F.col("arm").isNotNull())
    )
    late = F.col("ingestion_timestamp") >= F.col("client_timestamp") + F.expr(f"INTERVAL {late_after}")
    per_client = valid_traffic(events, cfg).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    )
    counts = firsts.join(per_client, "client_id", "left").groupBy("arm").agg(
        F.count(F.lit(1)).alias("assigned_clients"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("valid_events"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_events"),
        F.count_if(F.col("reordered")).alias("reordered_clients"),
    )
    return counts.select(
        "arm",
        "assigned_clients",
        "valid_events",
        "late_events",
        percent(F.col("late_events"), F.col("valid_events")).alias("late_pct"),
        "reordered_clients",
        percent(F.col("reordered_clients"), F.col("assigned_clients")).alias("reordered_pct"),
    ).orderBy(F.col("arm").asc_nulls_last())
