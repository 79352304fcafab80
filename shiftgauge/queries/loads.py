"""Dry runs of the jobs that load facts and team rollups."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.functions.dates import date_to_id
from shiftgauge.jobs.facts import (
    insert_new_facts,
    stage_valid_files,
    upsert_landed_rows,
)
from shiftgauge.jobs.loads import BACKFILL_DAYS, backfill, catch_up, load_day
from shiftgauge.jobs.nightly import run_nightly_pipeline, team_coverage
from shiftgauge.jobs.team_days import run_team_rollup
from shiftgauge.kpis import ITEMS
from shiftgauge.operators.execution import distinct_values
from shiftgauge.operators.merge import INSERTED, KEPT, UPDATED
from shiftgauge.operators.reshape import sum_by_key, union_all
from shiftgauge.plans.conform import VERSION_TIME_ORDER, conform_landing
from shiftgauge.plans.reconciliation import summarize_fact_lineage
from shiftgauge.queries.rehearsal import (
    archived_rows,
    restore_landing_files,
    sandbox_for_loads,
)
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.streaming.ingest import ingest_events
from shiftgauge.tables import (
    DATES,
    DIMENSIONS,
    EVENTS,
    FACTS,
    LANDING_ROWS,
    RUN_LOG,
    TEAM_DAYS,
)


def daily_load_job(
    spark: SparkSession, data_dir: str, day: date = date(2024, 3, 15)
) -> DataFrame:
    """Load one day's CSV files and return the stored team totals for that day."""
    source = Warehouse(spark, data_dir)
    sandbox = sandbox_for_loads(source)
    load_day(sandbox, restore_landing_files(source, [day]), day)
    return sandbox.read_partitions(TEAM_DAYS, [date_to_id(day)]).select(
        *TEAM_DAYS.columns
    )


def daily_load_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dates with no successful daily load and return the outcome for each."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS, copy=[FACTS, RUN_LOG])
    return catch_up(sandbox, partial(archived_rows, source))


def backfill_job(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 1, 1),
    days: int = BACKFILL_DAYS,
) -> DataFrame:
    """Backfill facts from the CSV files in a date range and return the daily team rollup."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS)
    landing_root = restore_landing_files(
        source, [start + timedelta(n) for n in range(days)]
    )
    backfill(sandbox, landing_root, start, days)
    return sandbox.read(TEAM_DAYS)


def team_rollup_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landing rows, re-merge every date and return the daily team rollup."""
    source = Warehouse(spark, data_dir)
    sandbox = sandbox_for_loads(source)
    upsert_landed_rows(sandbox, source.read(LANDING_ROWS), "all")
    run_team_rollup(sandbox, distinct_values(source.read(DATES), "full_date"))
    return sandbox.read(TEAM_DAYS, lineage=True).select(
        *TEAM_DAYS.columns, "merge_action"
    )


def nightly_refresh_job(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 16)
) -> DataFrame:
    """Run the nightly pipeline and return each table's coverage per team."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS, copy=[FACTS])
    run_nightly_pipeline(sandbox, source.read(LANDING_ROWS), run_date)
    return team_coverage(sandbox)


def night_beside_stream_job(
    spark: SparkSession, data_dir: str, run_date: date = date(2024, 3, 16)
) -> DataFrame:
    """Catch up while streaming events, run the nightly pipeline and summarize lineage per team."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS, copy=[FACTS, RUN_LOG])
    query = ingest_events(sandbox, source.read_stream(EVENTS))
    try:
        report = catch_up(sandbox, partial(archived_rows, source), VERSION_TIME_ORDER)
    finally:
        query.awaitTermination()
    catch_up_dates = distinct_values(report, "run_date")
    run_date_rows = archived_rows(
        source, [day for day in catch_up_dates if day == run_date]
    )
    run_nightly_pipeline(sandbox, run_date_rows, run_date, VERSION_TIME_ORDER)

    conformed = conform_landing(
        archived_rows(source, catch_up_dates), source.parents(FACTS)
    )
    lineage = summarize_fact_lineage(sandbox.read(FACTS, lineage=True), conformed)
    items = sandbox.read(TEAM_DAYS).select(
        "team_id", F.col(ITEMS.team_name).alias("total_items")
    )
    coverage = team_coverage(sandbox)
    model_counts = coverage.select(
        "team_id", "anomaly_rows", "forecast_rows", "scored_agents"
    )
    return sum_by_key(union_all([lineage, items, model_counts]), "team_id")


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all landing rows and return the fact table with each row's upsert action."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS, copy=[FACTS])
    new_ids = upsert_landed_rows(sandbox, source.read(LANDING_ROWS), "all").new_ids
    action = (
        F.when(F.col("row_id").isNull(), KEPT)
        .when(F.col("metric_id").between(new_ids.start, new_ids.stop - 1), INSERTED)
        .otherwise(UPDATED)
    )
    return sandbox.read(FACTS, lineage=True).select(
        *FACTS.columns, action.alias("upsert_action")
    )


def append_new_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only load and return the outcome for each landing row."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS, copy=[FACTS])
    return insert_new_facts(sandbox, source.read(LANDING_ROWS))


def landing_file_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which landing files pass strict validation, with rejection reasons for the rest."""
    source = Warehouse(spark, data_dir)
    return stage_valid_files(
        source.sandbox(borrow=DIMENSIONS), source.read(LANDING_ROWS)
    )
