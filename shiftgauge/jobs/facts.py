"""Write paths for the fact table: upsert, insert-only, full overwrite, and staging."""

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.dates import utc_now
from shiftgauge.functions.names import lookup, path_date
from shiftgauge.jobs.run_log import append_entries
from shiftgauge.operators.execution import (
    FEW_ROWS,
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    coalesce_if_small,
    literal_frame,
    observe_metrics,
    value_counts,
)
from shiftgauge.operators.merge import (
    INSERTED,
    resolve_latest_versions,
    upsert_latest_versions,
    filter_by_batch_keys,
)
from shiftgauge.operators.ordering import (
    assign_fresh_ids,
    ids_needed,
    number_rows,
    find_unused_id_range,
)
from shiftgauge.plans.conform import (
    BAD_HEADER,
    ROW_ID_ORDER,
    conform_landing,
    build_fact_versions,
    is_valid,
    get_rejected_rows,
    get_latest_rows,
)
from shiftgauge.plans.file_checks import validate_files
from shiftgauge.plans.reconciliation import insert_outcomes
from shiftgauge.plans.runs import FAILED
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import (
    AGENT_DAY_KEY,
    FACTS,
    LAST_METRIC_ID,
    LINE_ORDER,
    REJECTED_ROWS,
    STAGED_FACTS,
)

# At or above this fraction of changed rows, rewriting a partition is cheaper than merge-on-read.
_REWRITE_THRESHOLD = 1 / 8
# Sorting this many fact rows takes about 200 MB per task.
_ROWS_PER_TASK = 1_000_000


class HeaderError(ValueError):
    """A landing file's header is missing an ID column, so its rows cannot be keyed."""


@dataclass(frozen=True)
class Batch:
    """Checkpointed conformed rows or events, with metrics collected during materialization."""

    rows: DataFrame
    valid_count: int
    refused_count: int
    headless_count: int
    date_ids: Sequence[int]

    @classmethod
    def of(cls, conformed_df: DataFrame) -> "Batch":
        checkpointed_df, metrics = checkpoint_with_metrics(
            conformed_df,
            valid_count=F.count_if(is_valid()),
            refused_count=F.count("reason"),
            headless_count=F.count_if(F.col("reason") == BAD_HEADER),
            # Valid dates must exist in the date dimension, which bounds the size of this list.
            date_ids=F.sort_array(F.collect_set(F.when(is_valid(), F.col("date_id")))),
        )
        return cls(checkpointed_df, **metrics)


@dataclass(frozen=True)
class UpsertResult:
    """An upsert's input agent-day count, input dates, and reserved ID range."""

    row_count: int
    date_ids: Sequence[int]
    new_ids: range


@dataclass(frozen=True)
class _RewritePlan:
    """Date partitions to rewrite, each with its combined count of existing and incoming rows."""

    sizes: Mapping[int, int]
    version_count: int

    @property
    def tasks(self) -> dict[int, int]:
        return {
            date_id: math.ceil(size / _ROWS_PER_TASK)
            for date_id, size in self.sizes.items()
        }

    @property
    def id_count(self) -> int:
        """Number of IDs to reserve so that every task has enough, regardless of data skew."""
        return sum(self.tasks.values()) * max(self.sizes.values(), default=0)


def reserve_metric_ids(warehouse: Warehouse, row_count: int, extra: int = 0) -> range:
    """Reserve an ID range before use, so an interrupted load never causes duplicate IDs.

    A single-row table stores the last reserved ID and the end of the free range, which avoids a
    full fact table scan on each load. The scan runs only if that row is missing or the range is
    exhausted.
    """
    id_count = ids_needed(row_count) + extra
    state_rows = warehouse.read_or_empty(LAST_METRIC_ID).dropna().collect()
    first_id, free_until = (
        (state_rows[0].metric_id + 1, state_rows[0].free_until)
        if state_rows
        else (0, 0)
    )
    if first_id + id_count - 1 > free_until:
        first_id, free_until = find_unused_id_range(
            warehouse.read_or_empty(FACTS), "metric_id", id_count
        )
    new_state = {"metric_id": first_id + id_count - 1, "free_until": free_until}
    state_df = literal_frame(warehouse.spark, [new_state], LAST_METRIC_ID.schema())
    warehouse.replace(LAST_METRIC_ID, state_df)
    return range(first_id, first_id + id_count)


def upsert_facts(
    warehouse: Warehouse,
    batch: Batch,
    precedence: Sequence[str] = (),
    may_rewrite: bool = True,
) -> UpsertResult:
    """Upsert the batch's latest valid version of each agent-day.

    Updated facts keep their `metric_id`. With `precedence`, a fact is updated only by a newer
    version, which makes the upsert idempotent and independent of arrival order.

    Only changed facts are written, as revisions. If a large batch changes much of a date partition,
    the partition is rewritten instead to avoid merge-on-read overhead. Set `may_rewrite` to False
    to leave existing files in place for concurrent readers.
    """
    if not batch.valid_count:
        return UpsertResult(0, [], range(0))
    versions_df = build_fact_versions(batch.rows)
    reserved_ids = range(0)
    with warehouse.turn_at(FACTS):
        is_bulk = may_rewrite and batch.valid_count > FEW_ROWS
        plan = (
            _plan_rewrite(warehouse, versions_df, batch.date_ids)
            if is_bulk
            else _RewritePlan({}, 0)
        )
        existing_df = warehouse.read_partitions(
            FACTS, set(batch.date_ids).difference(plan.sizes)
        )
        incremental_df = (
            versions_df.filter(~F.col("date_id").isin(*plan.sizes))
            if plan.sizes
            else versions_df
        )
        candidates_df = filter_by_batch_keys(
            existing_df,
            incremental_df,
            AGENT_DAY_KEY,
            batch.valid_count - plan.version_count,
        )
        latest_df, metrics = checkpoint_with_metrics(
            resolve_latest_versions(
                candidates_df,
                incremental_df,
                AGENT_DAY_KEY,
                precedence,
                _tie_breaker_columns(incremental_df),
                ["metric_id"],
            ),
            given=F.count("*"),
            newer=F.count_if("is_newer"),
            new=F.count_if(F.col("metric_id").isNull()),
        )
        input_key_count, changes_df = metrics["given"], latest_df.filter(
            "is_newer AND metric_id IS NOT NULL"
        )
        if metrics["new"] or plan.sizes:
            reserved_ids = reserve_metric_ids(
                warehouse, metrics["new"], extra=plan.id_count
            )
        if metrics["new"]:
            inserts_df = coalesce_if_small(latest_df, input_key_count).filter(
                "metric_id IS NULL"
            )
            with_ids_df = assign_fresh_ids(
                inserts_df, AGENT_DAY_KEY, "metric_id", reserved_ids[plan.id_count :]
            )
            changes_df = changes_df.unionByName(with_ids_df)
        warehouse.revise(FACTS, changes_df, metrics["newer"])
        if plan.sizes:
            input_key_count += _rewrite_dates(
                warehouse, versions_df, precedence, plan, reserved_ids.start
            )
    return UpsertResult(input_key_count, batch.date_ids, reserved_ids)


def validate_landed_rows(
    warehouse: Warehouse,
    landing_df: DataFrame,
    load_id: str,
    unattended_job: str | None = None,
) -> Batch:
    """Validate landing rows and quarantine invalid ones, without duplicating them on reload.

    Raises `HeaderError` if a file has an invalid header. If `unattended_job` is set, the failure is
    logged under that job name instead, so the remaining files are still processed.
    """
    start_time = time.time()
    # Re-parsing text files to extract their IDs would cost more than the shuffle it avoids.
    is_text = LINE_ORDER in landing_df.columns
    parent_tables = (
        warehouse.parents(FACTS)
        if is_text
        else warehouse.parents_for(FACTS, landing_df)
    )
    batch = Batch.of(conform_landing(landing_df, parent_tables))
    rejected_df = get_rejected_rows(batch.rows).withColumn("load_id", F.lit(load_id))
    warehouse.revise(REJECTED_ROWS, rejected_df, batch.refused_count)
    if batch.headless_count:
        failed_files_df = (
            rejected_df.filter(F.col("reason") == BAD_HEADER)
            .select("file_path")
            .distinct()
        )
        message = F.format_string("The header of %s lacks an id column.", "file_path")
        if unattended_job is None:
            raise HeaderError(failed_files_df.agg(F.min(message)).first()[0])
        _log_failed_files(
            warehouse, unattended_job, failed_files_df, message, start_time
        )
    return batch


def upsert_landed_rows(
    warehouse: Warehouse,
    landing_df: DataFrame,
    load_id: str,
    precedence: Sequence[str] = (),
) -> UpsertResult:
    """Quarantine invalid rows and upsert the latest valid row for each agent-day."""
    return upsert_facts(
        warehouse, validate_landed_rows(warehouse, landing_df, load_id), precedence
    )


def replace_facts(warehouse: Warehouse, landing_df: DataFrame, load_id: str) -> None:
    """Quarantine invalid rows and overwrite the fact table with the latest valid rows."""
    batch = validate_landed_rows(warehouse, landing_df, load_id)
    with warehouse.turn_at(FACTS):
        reserved_ids = reserve_metric_ids(warehouse, batch.valid_count)
        facts_df = assign_fresh_ids(
            get_latest_rows(batch.rows), AGENT_DAY_KEY, "metric_id", reserved_ids
        )
        warehouse.replace(FACTS, facts_df, batch.valid_count)


def insert_new_facts(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Insert agent-days missing from the fact table, leaving existing rows unchanged.

    Returns the `outcome` of every row from a file with a valid name.
    """
    if LINE_ORDER in landing_df.columns:
        landing_df = landing_df.withColumn("row_id", F.coalesce("row_id", LINE_ORDER))
    batch = Batch.of(
        conform_landing(landing_df, warehouse.parents(FACTS)).drop("cells")
    )
    with warehouse.turn_at(FACTS):
        reserved_ids = reserve_metric_ids(warehouse, batch.valid_count)
        with_file_date_df = batch.rows.filter(F.col("file_date").isNotNull())
        existing_df = warehouse.read_partitions(FACTS, batch.date_ids)
        outcomes_df = checkpoint(
            insert_outcomes(with_file_date_df, existing_df, reserved_ids)
        )
        warehouse.append(FACTS, outcomes_df.filter(F.col("outcome") == INSERTED))
    return outcomes_df.select("row_id", *AGENT_DAY_KEY, "outcome", "metric_id")


def stage_valid_records(warehouse: Warehouse, landing_df: DataFrame) -> None:
    """Overwrite staging with the valid records, including duplicates, and quarantine the rest."""
    batch = validate_landed_rows(
        warehouse, landing_df, "intake", unattended_job="landing_intake"
    )
    warehouse.replace(STAGED_FACTS, batch.rows.filter(is_valid()))


def stage_valid_files(warehouse: Warehouse, landing_df: DataFrame) -> DataFrame:
    """Stage typed rows from files that pass validation and log a failure for each rejected file.

    Returns the validation result for every file with a valid name.
    """
    start_time = time.time()
    conformed_df = checkpoint(
        conform_landing(landing_df, warehouse.parents(FACTS)).drop("cells")
    )
    validation_df = checkpoint(validate_files(conformed_df))
    accepted_files_df = broadcast_if_small(
        validation_df.filter("accepted").select("file_path")
    )
    warehouse.replace(
        STAGED_FACTS, conformed_df.join(accepted_files_df, "file_path", "left_semi")
    )
    template = "%s refused: %d invalid rows, %d repeated agent-days"
    message = F.format_string(template, "file_path", "invalid_rows", "repeated_keys")
    failed_files_df = validation_df.filter("NOT accepted")
    _log_failed_files(
        warehouse, "landing_file_gate", failed_files_df, message, start_time
    )
    return validation_df


def _tie_breaker_columns(versions_df: DataFrame) -> list[str]:
    return [name for name in (*ROW_ID_ORDER, LINE_ORDER) if name in versions_df.columns]


def _plan_rewrite(
    warehouse: Warehouse, versions_df: DataFrame, date_ids: Sequence[int]
) -> _RewritePlan:
    """Select partitions where the batch's distinct keys are a large fraction of the rows to rewrite.

    Partitions whose incoming rows are mostly duplicates of a few agent-days use revisions instead,
    which deduplicate them before the shuffle.
    """
    existing_counts = value_counts(
        warehouse.read_partitions(FACTS, date_ids), "date_id"
    )
    incoming_counts_df = versions_df.groupBy("date_id").agg(
        F.count("*"), F.approx_count_distinct("agent_id", 0.1)
    )
    partition_sizes, version_count = {}, 0
    for date_id, row_count, agent_count in sorted(incoming_counts_df.collect()):
        total_rows = existing_counts.get(date_id, 0) + row_count
        if agent_count >= total_rows * _REWRITE_THRESHOLD:
            partition_sizes[date_id] = total_rows
            version_count += row_count
    return _RewritePlan(partition_sizes, version_count)


def _rewrite_dates(
    warehouse: Warehouse,
    versions_df: DataFrame,
    precedence: Sequence[str],
    plan: _RewritePlan,
    first_id: int,
) -> int:
    """Upsert by rewriting the planned partitions and return the number of input agent-days."""
    tasks_per_date = plan.tasks
    date_id = F.col("date_id")
    *task_offsets, task_count = accumulate(tasks_per_date.values(), initial=0)
    hash_bucket = F.pmod(F.xxhash64("agent_id"), lookup(date_id, tasks_per_date))
    facts_df = upsert_latest_versions(
        warehouse.read_partitions(FACTS, tasks_per_date),
        versions_df.filter(date_id.isin(*tasks_per_date)),
        ["date_id", "agent_id"],
        precedence,
        _tie_breaker_columns(versions_df),
        inherited=["metric_id"],
        task=lookup(date_id, dict(zip(tasks_per_date, task_offsets))) + hash_bucket,
        task_count=task_count,
    )
    # The low 33 bits are the row index within a task. Rows are sorted, so retries get the same IDs.
    row_index = F.monotonically_increasing_id() % 2**33
    new_id = row_index * task_count + F.spark_partition_id() + first_id
    with_ids_df = facts_df.withColumn("metric_id", F.coalesce("metric_id", new_id))
    observed_df, observation = observe_metrics(
        with_ids_df, given=F.count_if("is_given")
    )
    warehouse.rewrite(FACTS, tasks_per_date, observed_df)
    return observation.get["given"]


def _log_failed_files(
    warehouse: Warehouse,
    job_name: str,
    failed_files_df: DataFrame,
    message: Column,
    start_time: float,
) -> None:
    entries_df = number_rows(failed_files_df, ["file_path"], "entry_no").withColumns(
        {
            "run_date": F.coalesce(
                path_date(F.col("file_path")), F.lit(utc_now().date())
            ),
            "status": F.lit(FAILED),
            "rows_loaded": F.lit(0),
            "error_message": message,
        }
    )
    append_entries(warehouse, job_name, entries_df, start_time)
