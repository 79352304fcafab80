"""Scheduled loads: daily, catch-up of missed dates, and full backfill of a date range."""

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.dates import date_to_id, full_date
from shiftgauge.jobs.facts import (
    Batch,
    validate_landed_rows,
    replace_facts,
    upsert_facts,
)
from shiftgauge.jobs.run_log import logged_run
from shiftgauge.jobs.team_days import (
    merge_team_days,
    rebuild_team_days,
    refresh_team_days,
)
from shiftgauge.kpis import FOLDERS, ITEMS
from shiftgauge.operators.execution import checkpoint, distinct_values
from shiftgauge.operators.merge import KEPT
from shiftgauge.operators.reshape import union_all
from shiftgauge.plans.runs import SKIPPED, SUCCESS, get_pending_dates
from shiftgauge.sources.landing import read_landing_files
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import DATES, RUN_LOG, TEAM_DAYS

DAILY_LOAD = "daily_load"
BACKFILL_DAYS = 90


def load_day(
    warehouse: Warehouse,
    landing_root: str,
    run_date: date,
    folders: Collection[str] = FOLDERS,
    precedence: Sequence[str] = (),
) -> None:
    """Upsert one day's files, merge that day's team totals, and log the run.

    A day with no rows is logged as skipped and changes no data. A row is loaded under its own date
    even if it arrives in another day's file; that date's totals are updated by its next rollup.
    If a stream also writes to the fact table, pass `VERSION_TIME_ORDER` as `precedence` so a file
    cannot overwrite a newer event. Totals for all affected dates are then refreshed immediately,
    as in the streaming job.
    """
    with logged_run(warehouse, DAILY_LOAD, [run_date]) as run:
        landing_df = read_landing_files(
            warehouse.spark, landing_root, [run_date], folders
        )
        batch = validate_landed_rows(warehouse, landing_df, f"{DAILY_LOAD}-{run_date}")
        if batch.valid_count + batch.refused_count == 0:
            run.skipped.add(run_date)
        else:
            run.rows_loaded = _load_and_roll_up(
                warehouse, batch, [run_date], precedence
            )


def catch_up(
    warehouse: Warehouse,
    read_landing_rows: Callable[[Sequence[date]], DataFrame],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Load each calendar date whose latest daily load did not succeed and return a per-date report.

    `read_landing_rows` returns the landing rows for the given file dates. See `load_day` for
    `precedence`. All pending dates share one upsert and one merge. They are logged only afterwards,
    so an interrupted run leaves them pending and a retry repeats the same writes.
    """
    pending_df = get_pending_dates(
        warehouse.read_or_empty(RUN_LOG), warehouse.read(DATES), DAILY_LOAD
    )
    pending_days = distinct_values(pending_df, "run_date")
    with logged_run(warehouse, DAILY_LOAD, pending_days) as run:
        batch = validate_landed_rows(
            warehouse, read_landing_rows(pending_days), "catch_up"
        )
        landing_counts_df = batch.rows.groupBy(
            F.col("file_date").alias("run_date")
        ).agg(
            F.count("*").alias("landed_rows"), F.count("reason").alias("rejected_rows")
        )
        loaded_days = distinct_values(landing_counts_df, "run_date")
        run.skipped = set(pending_days).difference(loaded_days)
        if loaded_days:
            run.rows_loaded = _load_and_roll_up(
                warehouse, batch, loaded_days, precedence
            )

    counts_df = union_all(
        [pending_df, landing_counts_df, _read_merged_totals(warehouse, loaded_days)]
    )
    return counts_df.groupBy("run_date").agg(
        F.when(F.sum("landed_rows") > 0, SUCCESS).otherwise(SKIPPED).alias("status"),
        *[F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:]],
    )


def backfill(
    warehouse: Warehouse, landing_root: str, start_date: date, days: int = BACKFILL_DAYS
) -> None:
    """Overwrite the fact and team-day tables from the landing files for a date range.

    The whole range uses one scan and one rollup. Every day is logged, with 0 rows for empty days.
    """
    dates = [start_date + timedelta(offset) for offset in range(days)]
    with logged_run(warehouse, "backfill", dates) as run:
        landing_df = read_landing_files(warehouse.spark, landing_root, dates)
        replace_facts(warehouse, landing_df, f"backfill-{start_date}-{days}")
        run.rows_loaded = rebuild_team_days(warehouse)


def _load_and_roll_up(
    warehouse: Warehouse,
    batch: Batch,
    days: Collection[date],
    precedence: Sequence[str],
) -> dict[date, int]:
    upsert_facts(warehouse, batch, precedence)
    if precedence:
        refresh_team_days(warehouse, batch.date_ids)
    return merge_team_days(warehouse, days)


def _read_merged_totals(warehouse: Warehouse, days: Collection[date]) -> DataFrame:
    return checkpoint(
        warehouse.read_partitions(TEAM_DAYS, [date_to_id(day) for day in days])
        .filter(~F.col("merge_action").eqNullSafe(KEPT))
        .groupBy(full_date().alias("run_date"))
        .agg(
            F.count("*").alias("rows_loaded"),
            F.sum(ITEMS.team_name).alias("total_items"),
        )
    )
