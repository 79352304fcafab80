"""Data-quality checks on the feeds, the landing files and the stored facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.kpis import KPI_NAMES
from shiftgauge.plans import fact_checks, feed_checks, file_checks, reconciliation
from shiftgauge.plans.conform import (
    conform_events,
    conform_landing,
    is_valid,
    get_latest_events,
    get_latest_rows,
)
from shiftgauge.plans.dimensions import find_intake_errors
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import (
    AGENTS,
    CHANNELS,
    DATES,
    EVENTS,
    FACT_IDS,
    FACTS,
    INTAKE,
    LANDING_ROWS,
)


def conform_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the four channel feeds into one typed table with an `is_valid` flag."""
    conformed = _read_conformed_rows(Warehouse(spark, data_dir))
    return conformed.filter(F.col("file_date").isNotNull()).select(
        "row_id",
        "folder",
        "file_date",
        *FACT_IDS,
        *KPI_NAMES,
        is_valid().alias("is_valid")
    )


def check_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landing rows missing an ID or one of the three KPIs required for every channel."""
    return feed_checks.find_missing_required_values(
        Warehouse(spark, data_dir).read(LANDING_ROWS)
    )


def check_unique_agent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate agent-days, distinguishing resends from conflicting versions."""
    return feed_checks.find_duplicate_agent_days(
        Warehouse(spark, data_dir).read(LANDING_ROWS)
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the three incoming feeds that have no matching dimension row."""
    warehouse = Warehouse(spark, data_dir)
    feeds = {table: warehouse.read(table) for table in (LANDING_ROWS, EVENTS, INTAKE)}
    return feed_checks.find_foreign_key_violations(feeds, warehouse.parents(FACTS))


def check_cell_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find KPI values in landing rows that are non-numeric or overflow their column type."""
    return feed_checks.find_invalid_cells(Warehouse(spark, data_dir).read(LANDING_ROWS))


def check_intake_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find roster rows with missing values, names that are too long or unparseable dates."""
    return find_intake_errors(Warehouse(spark, data_dir).read(INTAKE))


def feed_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feed's daily rejections and their reasons."""
    warehouse = Warehouse(spark, data_dir)
    return feed_checks.summarize_daily_rejections(
        _read_conformed_rows(warehouse), _read_conformed_events(warehouse)
    )


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected and received landing files for each channel and day."""
    return file_checks.build_file_inventory(
        *Warehouse(spark, data_dir).read_all(LANDING_ROWS, DATES)
    )


def misfiled_landing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows delivered in the wrong day's file or the wrong channel's folder."""
    warehouse = Warehouse(spark, data_dir)
    landing_rows = warehouse.read(LANDING_ROWS)
    return file_checks.find_misfiled_rows(
        landing_rows, *warehouse.lookups(CHANNELS, DATES)
    )


def kpi_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored KPI values that fit their data type but fall outside the valid range."""
    return fact_checks.find_out_of_range_values(Warehouse(spark, data_dir).read(FACTS))


def mask_channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts, masking KPIs that do not apply to their channel."""
    warehouse = Warehouse(spark, data_dir)
    return fact_checks.mask_inapplicable_kpis(
        warehouse.read(FACTS), warehouse.lookup(CHANNELS)
    )


def missing_agent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find calendar days since each agent's hire date that have no fact row."""
    return fact_checks.find_missing_agent_days(
        *Warehouse(spark, data_dir).read_all(AGENTS, DATES, FACTS)
    )


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, agents, teams and days in the facts and both feeds for pre/post-load checks."""
    warehouse = Warehouse(spark, data_dir)
    sources = {table: warehouse.read(table) for table in (FACTS, LANDING_ROWS, EVENTS)}
    return feed_checks.count_rows_by_source(sources)


def landing_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the agent-days that loading the landing files would insert or update."""
    warehouse = Warehouse(spark, data_dir)
    latest_rows = get_latest_rows(_read_conformed_rows(warehouse))
    return reconciliation.find_pending_changes(latest_rows, warehouse.read(FACTS))


def batch_stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile agent-days between the landing files and streaming events, summarized by day."""
    warehouse = Warehouse(spark, data_dir)
    return reconciliation.reconcile_feeds(
        get_latest_rows(_read_conformed_rows(warehouse)),
        get_latest_events(_read_conformed_events(warehouse)),
    )


def _read_conformed_rows(warehouse: Warehouse) -> DataFrame:
    return conform_landing(warehouse.read(LANDING_ROWS), warehouse.parents(FACTS))


def _read_conformed_events(warehouse: Warehouse) -> DataFrame:
    return conform_events(warehouse.read(EVENTS), warehouse.parents(FACTS))
