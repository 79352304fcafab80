"""Helpers for writing the job run log."""

import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.operators.execution import literal_frame
from shiftgauge.plans.runs import FAILED, SKIPPED, SUCCESS
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import RUN_LOG

_ENTRY_SCHEMA = "entry_no bigint, run_date date, status string, rows_loaded bigint, error_message string"


@dataclass
class Run:
    """Per-date row counts and skipped dates, populated by a job as it runs."""

    rows_loaded: dict[date, int] = field(default_factory=dict)
    skipped: set[date] = field(default_factory=set)


def append_entries(
    warehouse: Warehouse, job_name: str, entries_df: DataFrame, start_time: float
) -> None:
    """Append a run's log entries atomically by writing them as a single file.

    Each entry has a 1-based `entry_no`, `run_date`, `status`, `rows_loaded` and `error_message`.
    `start_time` is a `time.time()` value. Messages are truncated to the column's maximum length.
    A row count that overflows its 32-bit column is recorded in the message instead.
    """
    row_count = F.col("rows_loaded").try_cast("int")
    overflow_message = F.when(
        row_count.isNull(), F.concat(F.col("rows_loaded"), F.lit(" rows were loaded."))
    )
    message = F.coalesce("error_message", overflow_message)
    with warehouse.turn_at(RUN_LOG):
        columns = {
            # A write takes far more nanoseconds than it has entries, so IDs never collide.
            "log_id": F.col("entry_no") + time.time_ns(),
            "job_name": F.lit(job_name),
            "rows_loaded": row_count,
            "error_message": message.substr(1, RUN_LOG.max_lengths["error_message"]),
            "duration_secs": F.lit(int(time.time()) - int(start_time)),
        }
        warehouse.append(RUN_LOG, entries_df.withColumns(columns).coalesce(1))


@contextmanager
def logged_run(
    warehouse: Warehouse, job_name: str, days: Sequence[date]
) -> Iterator[Run]:
    """Write one log entry per day when the block exits. Exceptions are logged and re-raised."""
    run, start_time = Run(), time.time()

    def write_log_entries(error_message: str | None) -> None:
        entries = [
            {
                "entry_no": entry_no,
                "run_date": day,
                "status": (
                    FAILED
                    if error_message
                    else SKIPPED if day in run.skipped else SUCCESS
                ),
                "rows_loaded": 0 if error_message else run.rows_loaded.get(day, 0),
                "error_message": error_message,
            }
            for entry_no, day in enumerate(days, start=1)
        ]
        if entries:
            entries_df = literal_frame(warehouse.spark, entries, _ENTRY_SCHEMA)
            append_entries(warehouse, job_name, entries_df, start_time)

    try:
        yield run
    except Exception as error:
        write_log_entries(str(error) or type(error).__name__)
        raise
    write_log_entries(None)
