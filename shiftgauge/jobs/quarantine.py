"""Reprocess quarantined landing rows after late-arriving dimensions have been loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.jobs.facts import Batch, upsert_facts
from shiftgauge.jobs.team_days import refresh_team_days
from shiftgauge.kpis import ITEMS
from shiftgauge.operators.merge import split_by_bloom_filter
from shiftgauge.plans.conform import (
    ROW_ID_ORDER,
    FILE_ERROR_REASONS,
    conform_landing,
    build_fact_versions,
)
from shiftgauge.sources.warehouse import IS_WITHDRAWN, Warehouse
from shiftgauge.tables import (
    AGENT_DAY_KEY,
    FACTS,
    LINE_ORDER,
    REJECTED_ROWS,
    TEAM_DAY_KEY,
    TEAM_DAYS,
)


def replay_quarantine(
    warehouse: Warehouse, precedence: Sequence[str] = ROW_ID_ORDER
) -> DataFrame:
    """Load quarantined rows that now pass validation, without overwriting newer versions.

    Invalid rows stay quarantined with their current rejection reason. The quarantine table is
    updated last, so an interrupted replay is safe to retry. Returns each revalidated row's
    `outcome`: `held` with its `reason`, `superseded`, or `loaded` with the team's updated
    `team_items` for that day.
    """
    reason = F.col("reason")
    quarantined_df = warehouse.read_or_empty(REJECTED_ROWS, lineage=True)
    landing_df = quarantined_df.withColumns(
        {
            "defect": F.when(reason.isin(*FILE_ERROR_REASONS), reason),
            LINE_ORDER: F.col("line_no"),
        }
    ).withColumnRenamed("reason", "former_reason")
    batch = Batch.of(
        conform_landing(landing_df, warehouse.parents_for(FACTS, landing_df))
    )
    upsert_facts(warehouse, batch, precedence)
    refresh_team_days(warehouse, batch.date_ids)

    changed_df = batch.rows.filter(~reason.eqNullSafe(F.col("former_reason")))
    raw_columns = {
        name: F.col("cells")[name] for name in changed_df.schema["cells"].dataType.names
    }
    revisions_df = changed_df.withColumns(
        {**raw_columns, IS_WITHDRAWN: reason.isNull()}
    )
    warehouse.revise(REJECTED_ROWS, revisions_df)
    return _get_replay_outcomes(warehouse, batch)


def _get_replay_outcomes(warehouse: Warehouse, batch: Batch) -> DataFrame:
    valid_df = build_fact_versions(batch.rows).drop(LINE_ORDER)
    version_struct = F.struct(*valid_df.columns)
    facts_df, _ = split_by_bloom_filter(
        warehouse.read_partitions(FACTS, batch.date_ids), valid_df, AGENT_DAY_KEY
    )
    team_days_df = warehouse.read_partitions(TEAM_DAYS, batch.date_ids)
    is_loaded = version_struct == F.col("stored")
    outcomes_df = (
        valid_df.join(
            facts_df.select(*AGENT_DAY_KEY, version_struct.alias("stored")),
            list(AGENT_DAY_KEY),
        )
        .join(
            team_days_df.select(*TEAM_DAY_KEY, ITEMS.team_name),
            list(TEAM_DAY_KEY),
            "left",
        )
        .select(
            "row_id",
            *AGENT_DAY_KEY,
            F.when(is_loaded, "loaded").otherwise("superseded").alias("outcome"),
            F.when(is_loaded, F.col(ITEMS.team_name)).alias("team_items"),
        )
    )
    rejected_df = batch.rows.dropna(subset="reason").select(
        "row_id", *AGENT_DAY_KEY, F.lit("held").alias("outcome"), "reason"
    )
    return rejected_df.unionByName(outcomes_df, allowMissingColumns=True)
