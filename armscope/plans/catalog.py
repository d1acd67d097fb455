"""Every analysis as a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the experiment's tables as ``web_events.parquet``,
``order_line_items.parquet`` and ``arm_labels.parquet``. Each function reads what it
needs with the declared schemas and returns a lazy DataFrame; jobs that save files
(the report job, ingestion, report round trips) write under the session's shared
checkpoint folder and return what they saved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.config import DEFAULT, ExperimentConfig
from armscope.operators import activity, cohort, drivers, journeys, orders, reports, shaping, significance, timing, trend
from armscope.plans import dashboard, report_job
from armscope.session import work_dir
from armscope.sources import merged, tables
from armscope.sources import reports as saved
from armscope.sources.reports import REPORT_NAMES

EVENTS_FILE = "web_events.parquet"
LINE_ITEMS_FILE = "order_line_items.parquet"
ARM_LABELS_FILE = "arm_labels.parquet"


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}"


def events_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_event_log(spark, _path(data_dir, EVENTS_FILE))


def line_items_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_line_items(spark, _path(data_dir, LINE_ITEMS_FILE))


def arm_labels_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_arm_labels(spark, _path(data_dir, ARM_LABELS_FILE))


def _assigned(spark: SparkSession, data_dir: str, cfg: ExperimentConfig):
    events = events_of(spark, data_dir)
    return events, cohort.assign_arms(events, cfg)


def _features(spark, data_dir, cfg, by=()):
    events, assignments = _assigned(spark, data_dir, cfg)
    return cohort.client_features(events, assignments, cfg, by=by)


def _revenue_inputs(spark, data_dir, cfg):
    """Per-client features, order totals and base users, built from one read of each table
    so the plans share their scans and exchanges."""
    events, assignments = _assigned(spark, data_dir, cfg)
    features = cohort.client_features(events, assignments, cfg)
    totals = orders.order_totals(
        orders.extract_orders(events, assignments, cfg), line_items_of(spark, data_dir)
    )
    return features, totals, cohort.arm_population(features)


def _totals_and_population(spark, data_dir, cfg):
    _, totals, population = _revenue_inputs(spark, data_dir, cfg)
    return totals, population


# Cohort -----------------------------------------------------------------------------


def assign_arms(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Arm of each client, from its earliest exposure."""
    return cohort.assign_arms(events_of(spark, data_dir), cfg)


def valid_events(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Valid-traffic events of assigned clients, tagged with the arm."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return cohort.valid_events(events, assignments, cfg).select(
        "event_id",
        "client_id",
        "session_id",
        "ingestion_timestamp",
        "event_name",
        "event_data",
        "device",
        "arm",
    )


def arm_population(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Base users per arm."""
    return cohort.arm_population(_features(spark, data_dir, cfg))


def user_flags(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Size-change, add-to-cart and purchase flags per client."""
    return cohort.user_flags(_features(spark, data_dir, cfg))


def user_max_property(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Deepest scroll of each client with a valid scroll event."""
    return cohort.user_max_property(_features(spark, data_dir, cfg))


def arm_crossover(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per first arm: assigned clients and how many were later shown another arm."""
    return cohort.arm_crossover(events_of(spark, data_dir), cfg)


def daily_arm_trend(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm and ingestion day: new assigned clients, active valid clients, converters and
    conversion percentage, to spot novelty effects and unbalanced exposure."""
    events = events_of(spark, data_dir)
    return trend.daily_arm_trend(events, cohort.first_exposures(events, cfg), cfg)


def arm_significance(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Each arm's conversion against the control's: difference, 95% interval, two-proportion
    z-test and p-value."""
    return significance.conversion_significance(_features(spark, data_dir, cfg), cfg)


def sample_ratio_check(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Assigned clients of the control and variant against an even split, by a chi-square
    test; a mismatch flags broken randomisation before the reports are read."""
    return significance.sample_ratio_check(assign_arms(spark, data_dir, cfg), cfg)


def late_arrival_profile(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm: share of valid events received an hour or more after the browser's clock,
    and how many assignments would change if exposures were ordered by browser time."""
    return cohort.late_arrival_profile(events_of(spark, data_dir), cfg)


def row_number(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Each client's exposures numbered by ingestion time; 1 sets the arm."""
    return cohort.number_exposures(events_of(spark, data_dir), cfg)


def project_alias(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Exposure rows with the raw arm text pulled out of the payload."""
    return cohort.exposure_rows(events_of(spark, data_dir), cfg).select(
        "event_id", "client_id", "ingestion_timestamp", "event_data", "experiment_var"
    )


def filter_equals(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Exposure rows from valid traffic."""
    return cohort.valid_exposures(events_of(spark, data_dir), cfg).select(
        "event_id", "client_id", "ingestion_timestamp", "event_data"
    )


def filter_not_null(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Exposure rows whose payload names an arm."""
    return cohort.armed_exposures(events_of(spark, data_dir), cfg).select("event_id", "client_id", "arm")


def join_events_assignment(
    spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT
) -> DataFrame:
    """All events of assigned clients, any traffic quality, with the arm."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return cohort.events_with_arm(events, assignments, cfg).select(
        "event_id", "client_id", "event_name", "session_traffic_quality", "arm"
    )


# Orders and revenue ---------------------------------------------------------------------


def extract_orders(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Distinct order ids reported by each client's valid completed checkouts."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return orders.extract_orders(events, assignments, cfg)


def order_totals(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Line value of each attributed order, per arm."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return orders.order_totals(
        orders.extract_orders(events, assignments, cfg), line_items_of(spark, data_dir)
    )


def arm_metrics(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Unrounded conversion rate, order value and revenue per user, per arm."""
    totals, population = _totals_and_population(spark, data_dir, cfg)
    return orders.arm_metrics(totals, population)


def join_orders_items(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Each client-reported order paired with each of its line items."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return orders.order_lines(
        orders.extract_orders(events, assignments, cfg), line_items_of(spark, data_dir)
    )


def count_non_null(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Checkout rows per arm and how many carry a parseable order id."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return orders.checkout_id_coverage(events, assignments, cfg)


def agg_sum(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Line rows and total line value of every order in the line-item table."""
    return orders.order_line_sums(line_items_of(spark, data_dir))


def agg_avg(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Mean known order total of each arm's attributed orders."""
    events, assignments = _assigned(spark, data_dir, cfg)
    totals = orders.order_totals(
        orders.extract_orders(events, assignments, cfg), line_items_of(spark, data_dir)
    )
    return orders.average_order_total(totals)


def try_cast_bigint(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Order id of each completed checkout as a 64-bit integer."""
    return orders.checkout_order_ids(events_of(spark, data_dir), cfg)


def client_summary(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """One feature row per valid-traffic client: arm, flags, deepest scroll, orders, revenue."""
    events, assignments = _assigned(spark, data_dir, cfg)
    features = cohort.client_features(events, assignments, cfg)
    reported = orders.extract_orders(events, assignments, cfg).filter(F.col("order_id").isNotNull())
    valued = reported.join(orders.order_line_sums(line_items_of(spark, data_dir)), "order_id")
    per_client = valued.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").alias("revenue")
    )
    return features.join(per_client, "client_id", "left").select(
        "client_id",
        "arm",
        F.col("has_sc").cast("int"),
        F.col("has_atc").cast("int"),
        F.col("has_co").cast("int"),
        "max_depth",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


# Reports --------------------------------------------------------------------------------


def linear_funnel(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Funnel report per arm."""
    return reports.linear_funnel(_features(spark, data_dir, cfg))


def revenue_metrics(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Revenue report per arm."""
    totals, population = _totals_and_population(spark, data_dir, cfg)
    return reports.revenue_metrics(totals, population)


def conditional_behavior(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Size selectors versus default bypassers per arm."""
    return reports.conditional_behavior(_features(spark, data_dir, cfg))


def scroll_reach(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Scroll reach per arm."""
    return reports.scroll_reach(_features(spark, data_dir, cfg), cfg)


def device_breakdown(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm and device: clients, selectors and conversion."""
    return reports.device_breakdown(_features(spark, data_dir, cfg, by=["device"]))


def order_by(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """The device report, sorted by device then arm, NULLs last."""
    return device_breakdown(spark, data_dir, cfg)


def revenue_attribution(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Conversion and order-value effects of the revenue-per-user gap."""
    totals, population = _totals_and_population(spark, data_dir, cfg)
    return reports.revenue_attribution(totals, population, cfg)


def group_by_expression(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Clients per arm and size-selection segment."""
    return reports.segment_sizes(_features(spark, data_dir, cfg))


# Activity views ------------------------------------------------------------------------


def json_extract(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """The three payload keys of every event, as text."""
    return activity.payload_fields(events_of(spark, data_dir), cfg)


def try_cast_double(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Scroll depth of each scroll event as a double."""
    return activity.scroll_depths(events_of(spark, data_dir), cfg)


def case_when(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Funnel step label of each valid event."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return activity.funnel_steps(cohort.valid_events(events, assignments, cfg), cfg)


def threshold_predicate(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Valid scroll events at or past half the page."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return activity.deep_scrolls(cohort.valid_events(events, assignments, cfg), 50.0, cfg)


def group_by_keys(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Valid event rows and clients per arm and raw event name."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return activity.event_name_counts(events, assignments, cfg)


def count_distinct(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Distinct clients and sessions per arm."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return activity.clients_and_sessions(events, assignments, cfg)


def count_distinct_if(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Clients who scrolled and who bought, per arm."""
    return activity.scrollers_and_buyers(_features(spark, data_dir, cfg))


def join_arm_totals(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Valid event rows per arm next to base users."""
    return activity.arm_event_totals(_features(spark, data_dir, cfg))


def join_arm_pair(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Control and variant base users side by side."""
    return activity.control_variant_users(cohort.arm_population(_features(spark, data_dir, cfg)), cfg)


def agg_max(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Deepest scroll per client and session."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return activity.session_max_depth(events, assignments, cfg)


def select_distinct(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Distinct client, arm and device combinations among valid events."""
    return activity.client_devices(_features(spark, data_dir, cfg, by=["device"]))


# Shaping for the dashboard ---------------------------------------------------------------


def scroll_reach_long(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Scroll reach, one row per arm and threshold."""
    return shaping.scroll_reach_long(scroll_reach(spark, data_dir, cfg))


def funnel_long(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Funnel rates, one row per arm and metric, with display labels."""
    return shaping.funnel_long(linear_funnel(spark, data_dir, cfg), arm_labels_of(spark, data_dir))


def label_arms(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Base users per arm with display labels."""
    return shaping.label_arms(arm_population(spark, data_dir, cfg), arm_labels_of(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Headline conversion and revenue-per-user figures, control versus variant."""
    features, totals, population = _revenue_inputs(spark, data_dir, cfg)
    return shaping.kpi_summary(
        reports.linear_funnel(features), reports.revenue_metrics(totals, population), cfg
    )


def kpi_cards(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Four formatted headline cards."""
    return shaping.kpi_cards(kpi_summary(spark, data_dir, cfg))


def attribution_waterfall(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Waterfall rows of the revenue attribution."""
    return shaping.attribution_waterfall(revenue_attribution(spark, data_dir, cfg))


def dashboard_chart_data(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """All points of the dashboard's four charts, labelled and in drawing order."""
    features, totals, population = _revenue_inputs(spark, data_dir, cfg)
    return shaping.chart_data(
        reports.linear_funnel(features),
        reports.conditional_behavior(features),
        reports.scroll_reach(features, cfg),
        reports.revenue_attribution(totals, population, cfg),
        arm_labels_of(spark, data_dir),
        cfg,
    )


# Behind the differences ------------------------------------------------------------------


def revenue_significance(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Each arm's revenue per user against the control's, by Welch's t-test."""
    return significance.revenue_significance(client_summary(spark, data_dir, cfg), cfg)


def friction_attribution(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """The variant's gap in size choices and purchases, split into mix and rate effects."""
    return drivers.friction_attribution(_features(spark, data_dir, cfg), cfg)


def product_sales_by_arm(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm and product: clients with it in the cart, orders, units and revenue."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return drivers.product_sales(
        events,
        assignments,
        orders.extract_orders(events, assignments, cfg),
        line_items_of(spark, data_dir),
        cohort.arm_population(cohort.client_features(events, assignments, cfg)),
        cfg,
    )


def order_reconciliation(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm, how the orders reported by the page fare in the order system."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return orders.reconcile_orders(orders.extract_orders(events, assignments, cfg), line_items_of(spark, data_dir))


def ordered_funnel(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Clients per arm that took the five funnel steps one after another."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return journeys.ordered_funnel(events, assignments, cohort.client_features(events, assignments, cfg), cfg)


def session_flow(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm, what follows each kind of event within a visit, and where visits end."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return journeys.session_flow(events, assignments, cfg)


def arm_at_event(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Each valid event with the arm its client had last been shown, next to the assigned arm."""
    events, assignments = _assigned(spark, data_dir, cfg)
    return timing.arm_at_event(events, assignments, cfg)


def time_to_purchase(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Per arm, the share of clients who have bought within each time since first exposure."""
    return timing.time_to_purchase(events_of(spark, data_dir), cfg)


# Reading, ingesting and saving -----------------------------------------------------------


def read_event_log(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """The event columns the reports use, typed as declared."""
    return events_of(spark, data_dir).select(
        "client_id",
        "ingestion_timestamp",
        "event_name",
        "event_data",
        "session_traffic_quality",
        "device",
    )


def read_line_items(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Order id and line value of every line item."""
    return line_items_of(spark, data_dir).select("order_id", "value")


def event_log_ingest(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Load the event log into a typed table with a payload-validity flag; returns the table."""
    result = tables.ingest_event_log(
        spark, _path(data_dir, EVENTS_FILE), work_dir(spark, "typed-events")
    )
    return spark.read.parquet(result.path)


def event_table_merge(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Merge the event log into a clean event table, one day's delivery at a time; returns the table."""
    table = merged.event_table(spark, work_dir(spark, "event-table"))
    for delivery in merged.daily_deliveries(events_of(spark, data_dir)):
        table.merge(delivery)
    return table.read()


def line_items_ingest(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Load line items into a typed table; returns the table."""
    result = tables.ingest_line_items(
        spark, _path(data_dir, LINE_ITEMS_FILE), work_dir(spark, "typed-line-items")
    )
    return spark.read.parquet(result.path)


def write_report(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Save the funnel report as a headed CSV folder and return the rows read back."""
    out_dir = work_dir(spark, "reports")
    name = REPORT_NAMES["linear_funnel"]
    saved.write_report(linear_funnel(spark, data_dir, cfg), f"{out_dir}/{name}")
    return saved.read_report(spark, out_dir, name)


def experiment_reports_job(
    spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Run the report job over the folder's tables; returns the manifest."""
    return report_job.run_report_job(
        spark,
        _path(data_dir, EVENTS_FILE),
        _path(data_dir, LINE_ITEMS_FILE),
        out_dir or work_dir(spark, "reports"),
        cfg,
    )


def read_report(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Run the report job, then load its saved revenue report with the declared schema."""
    out_dir = work_dir(spark, "reports")
    experiment_reports_job(spark, data_dir, cfg, out_dir)
    return saved.read_report(spark, out_dir, REPORT_NAMES["revenue_metrics"])


def dashboard_load(spark: SparkSession, data_dir: str, cfg: ExperimentConfig = DEFAULT) -> DataFrame:
    """Run the report job, load the six saved reports as the dashboard does, and return
    what was loaded."""
    out_dir = work_dir(spark, "reports")
    experiment_reports_job(spark, data_dir, cfg, out_dir)
    return dashboard.dashboard_manifest(spark, dashboard.load_dashboard(spark, out_dir))
