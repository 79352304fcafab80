"""Keep the team-day aggregate table in sync with the fact table."""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.dates import date_to_id, day_of, utc_now
from shiftgauge.functions.logic import all_matching_labels
from shiftgauge.jobs.run_log import logged_run
from shiftgauge.kpis import ITEMS, KPIS
from shiftgauge.operators.execution import checkpoint_with_metrics, value_counts
from shiftgauge.operators.merge import merge, outer_join_as_structs
from shiftgauge.plans.rollups import roll_up_with_lineage
from shiftgauge.sources.warehouse import IS_WITHDRAWN, Warehouse
from shiftgauge.tables import FACTS, TEAM_DAY_KEY, TEAM_DAYS


def merge_team_days(warehouse: Warehouse, days: Collection[date]) -> dict[date, int]:
    """Recompute and upsert team totals for the given days. Return the merged row count per day.

    No rows are deleted: a team-day with no remaining facts keeps its previous values.
    """
    date_ids = [date_to_id(day) for day in days]
    with _compute_totals_under_lock(warehouse, date_ids) as totals_df:
        totals_df, daily_counts = _materialize_with_daily_counts(totals_df)
        merged_df = merge(
            warehouse.read_partitions(TEAM_DAYS, date_ids), totals_df, TEAM_DAY_KEY
        )
        warehouse.revise(TEAM_DAYS, merged_df, sum(daily_counts.values()))
    return daily_counts


def run_team_rollup(warehouse: Warehouse, days: date | Sequence[date]) -> None:
    """Run `merge_team_days` for one or more execution dates and write a log entry for each."""
    days = [days] if isinstance(days, date) else sorted(set(days))
    with logged_run(warehouse, "team_rollup", days) as run:
        run.rows_loaded = merge_team_days(warehouse, days)


def refresh_team_days(warehouse: Warehouse, date_ids: Collection[int]) -> None:
    """Recompute team-days for the given dates, deleting those with no remaining facts."""
    with _compute_totals_under_lock(warehouse, date_ids) as totals_df:
        warehouse.mirror(TEAM_DAYS, date_ids, totals_df)


def rebuild_team_days(warehouse: Warehouse) -> dict[date, int]:
    """Rebuild the entire team-day table from the facts. Return the written row count per day."""
    with _compute_totals_under_lock(warehouse) as totals_df:
        totals_df, daily_counts = _materialize_with_daily_counts(totals_df)
        warehouse.replace(TEAM_DAYS, totals_df, sum(daily_counts.values()))
    return daily_counts


def repair_team_days(warehouse: Warehouse) -> DataFrame:
    """Reconcile all team-days with the fact table and log the number of rows repaired.

    Daily loads roll up only their own date and never delete, so a team-day can be `stale`,
    `missing` or an `orphan`. Returns each repaired row with that `problem`, its `changed_kpis` if
    stale, and its item totals before and after the repair.
    """
    actual = F.col("stored")
    expected = F.col("wanted")
    today = utc_now().date()
    kpi_columns = [kpi.team_name for kpi in KPIS]
    changed_kpis = all_matching_labels(
        {name: ~actual[name].eqNullSafe(expected[name]) for name in kpi_columns}
    )
    mismatch_type = F.when(actual.isNull(), "missing").when(expected.isNull(), "orphan")
    mismatch_type = mismatch_type.when(F.size(changed_kpis) > 0, "stale")
    with logged_run(
        warehouse, "team_repair", [today]
    ) as run, _compute_totals_under_lock(warehouse) as totals_df:
        joined_df = outer_join_as_structs(
            warehouse.read_or_empty(TEAM_DAYS, lineage=True), totals_df, TEAM_DAY_KEY
        )
        mismatches_df, metrics = checkpoint_with_metrics(
            joined_df.withColumn("problem", mismatch_type).dropna(subset="problem"),
            rows=F.count("*"),
        )
        repairs_df = mismatches_df.select(
            *TEAM_DAY_KEY, "wanted.*", expected.isNull().alias(IS_WITHDRAWN)
        )
        warehouse.revise(TEAM_DAYS, repairs_df, metrics["rows"])
        run.rows_loaded[today] = metrics["rows"]
    return mismatches_df.select(
        *TEAM_DAY_KEY,
        "problem",
        F.when(F.col("problem") == "stale", F.array_join(changed_kpis, ",")).alias(
            "changed_kpis"
        ),
        actual[ITEMS.team_name].alias("stored_items"),
        expected[ITEMS.team_name].alias("repaired_items"),
    )


@contextmanager
def _compute_totals_under_lock(
    warehouse: Warehouse, date_ids: Collection[int] | None = None
) -> Iterator[DataFrame]:
    """Lock the fact and team-day tables and yield totals for `date_ids` (all dates if None)."""
    with warehouse.turn_at(FACTS), warehouse.turn_at(TEAM_DAYS):
        if date_ids is None:
            yield roll_up_with_lineage(warehouse.read(FACTS, lineage=True))
        else:
            yield roll_up_with_lineage(warehouse.read_partitions(FACTS, date_ids))


def _materialize_with_daily_counts(
    team_days_df: DataFrame,
) -> tuple[DataFrame, dict[date, int]]:
    """Checkpoint the team-days and count rows per day. A single date needs no second pass."""
    team_days_df, metrics = checkpoint_with_metrics(
        team_days_df, rows=F.count("*"), date_ids=F.collect_set("date_id")
    )
    counts = dict.fromkeys(metrics["date_ids"], metrics["rows"])
    if len(counts) > 1:
        counts = value_counts(team_days_df, "date_id")
    return team_days_df, {
        day_of(date_id): row_count for date_id, row_count in counts.items()
    }
