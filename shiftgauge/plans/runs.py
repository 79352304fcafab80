"""Reports on the run log. Statuses and job names are matched exactly, without normalization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.dates import second_boundaries_between
from shiftgauge.operators.constraints import find_duplicate_keys, find_violations
from shiftgauge.operators.execution import checkpoint
from shiftgauge.operators.ordering import SLICE_COLUMN, range_partition
from shiftgauge.tables import RUN_LOG

SUCCESS = "Success"
FAILED = "Failed"
SKIPPED = "Skipped"

_JOB_DAY_KEY = ("job_name", "run_date")
_LOG_ORDER = ("logged_at", "log_id")


def summarize_run_statuses(log: DataFrame) -> DataFrame:
    """Return the run count and mean duration, truncated to whole seconds, per status."""
    avg_duration = F.call_function(
        "div", F.sum("duration_secs"), F.nullifzero(F.count("duration_secs"))
    )
    return log.groupBy("status").agg(
        F.count("*").alias("run_count"),
        avg_duration.cast("int").alias("avg_duration_secs"),
    )


def find_invalid_log_entries(log: DataFrame) -> DataFrame:
    """Return one row per entry and `problem`: a length violation, unknown status or duplicate."""
    entry = F.struct(*log.drop("log_id").columns)
    # Join against duplicated entries only; the join can split a heavily skewed entry.
    duplicates = find_duplicate_keys(
        log.withColumn("entry", entry), ["entry"], F.min("log_id").alias("first_log_id")
    )
    rules = {
        **{
            f"long_{name}": F.length(name) > max_length
            for name, max_length in RUN_LOG.max_lengths.items()
        },
        "unknown_status": ~F.coalesce(
            F.col("status").isin(SUCCESS, FAILED, SKIPPED), F.lit(False)
        ),
        "repeated_entry": F.col("log_id") > F.col("first_log_id"),
    }
    joined = log.join(checkpoint(duplicates), entry == F.col("entry"), "left")
    return find_violations(joined, rules, "problem").select(
        "log_id", "problem", *_JOB_DAY_KEY, "status"
    )


def get_latest_runs(log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most recently logged runs, ranked by `recency` starting at 1."""
    newest_first = [F.desc(name) for name in _LOG_ORDER]
    latest_runs = log.orderBy(*newest_first).limit(limit)
    return latest_runs.withColumn(
        "recency", F.row_number().over(Window.orderBy(*newest_first))
    )


def summarize_job_days(log: DataFrame) -> DataFrame:
    """Summarize the attempts and the latest outcome per job and run date."""
    outcome_columns = ("status", "rows_loaded", "error_message")
    latest = F.max(F.struct(*_LOG_ORDER, *outcome_columns))
    return log.groupBy(*_JOB_DAY_KEY).agg(
        F.count("*").alias("attempt_count"),
        F.count_if(F.col("status") == FAILED).alias("failed_count"),
        F.sum("duration_secs").alias("total_duration_secs"),
        *[
            latest[name].alias(f"last_{name}")
            for name in (*outcome_columns, "logged_at")
        ],
    )


def get_completed_job_days(log: DataFrame) -> DataFrame:
    """Return the job and run date pairs whose latest attempt succeeded."""
    return (
        summarize_job_days(log)
        .filter(F.col("last_status") == SUCCESS)
        .select(*_JOB_DAY_KEY)
    )


def get_pending_dates(log: DataFrame, dates: DataFrame, job_name: str) -> DataFrame:
    """Return the calendar dates that the job has not completed, as `run_date`."""
    completed = get_completed_job_days(log.filter(F.col("job_name") == job_name))
    return dates.select(F.col("full_date").alias("run_date")).join(
        completed, "run_date", "left_anti"
    )


def find_failure_recoveries(log: DataFrame) -> DataFrame:
    """Match each failure to the next success for its job and run date, with seconds to recovery.

    A job stuck in retries can skew the log, so the search runs within range partitions. A failure
    with no later success in its own partition uses the first success from a later partition.
    """
    attempts = log.filter(F.col("status").isin(SUCCESS, FAILED))
    partitioned = range_partition(
        attempts.select(*_JOB_DAY_KEY, *_LOG_ORDER, "status"),
        [*_JOB_DAY_KEY, *_LOG_ORDER],
    )
    success = F.when(F.col("status") == SUCCESS, F.struct(*_LOG_ORDER))

    partition_window = Window.partitionBy(*_JOB_DAY_KEY).orderBy(F.desc(SLICE_COLUMN))
    partition_successes = (
        partitioned.groupBy(*_JOB_DAY_KEY, SLICE_COLUMN)
        .agg(F.min(success).alias("first_success"))
        .withColumn(
            "carried",
            F.min("first_success").over(_preceding_rows_frame(partition_window)),
        )
    )
    row_window = Window.partitionBy(*_JOB_DAY_KEY, SLICE_COLUMN).orderBy(
        *map(F.desc, _LOG_ORDER)
    )
    recovery = F.coalesce("nearby", "carried")
    return (
        partitioned.withColumn(
            "nearby", F.min(success).over(_preceding_rows_frame(row_window))
        )
        .filter(F.col("status") == FAILED)
        .join(partition_successes, [*_JOB_DAY_KEY, SLICE_COLUMN])
        .select(
            "log_id",
            *_JOB_DAY_KEY,
            recovery["log_id"].alias("recovery_log_id"),
            second_boundaries_between(F.col("logged_at"), recovery["logged_at"]).alias(
                "recovery_secs"
            ),
        )
    )


def _preceding_rows_frame(window):
    """Restrict the window frame to all preceding rows.

    Spark evaluates this frame incrementally, but recomputes an unbounded following frame per row.
    """
    return window.rowsBetween(Window.unboundedPreceding, -1)
