"""Data-quality checks on the raw feeds. Each returns the offending records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.cells import parse_numeric_cell, is_missing, is_number
from shiftgauge.functions.names import column_value_by_name
from shiftgauge.kpis import KPI_NAMES, KPIS, REQUIRED_KPIS
from shiftgauge.operators.constraints import (
    look_up_parents,
    find_duplicate_keys,
    find_violations,
)
from shiftgauge.operators.execution import broadcast_if_small, ensure_min_parallelism
from shiftgauge.operators.reshape import union_all
from shiftgauge.plans.conform import is_valid
from shiftgauge.tables import AGENT_DAY_KEY, EVENTS, FACT_IDS, LANDING_ROWS, Table


def find_missing_required_values(landing_rows: DataFrame) -> DataFrame:
    """Return one row per landing row and missing ID or required KPI."""
    rules = {
        **{name: F.col(name).isNull() for name in FACT_IDS},
        **{kpi.name: is_missing(kpi.name) for kpi in REQUIRED_KPIS},
    }
    return find_violations(landing_rows, rules, "column_name").select(
        "row_id", "column_name", "file_path"
    )


def find_duplicate_agent_days(landing_rows: DataFrame) -> DataFrame:
    """Return agent-days with multiple landing rows. A `version_count` of 1 means exact duplicates.

    A key-only first pass finds the duplicates, so only their value columns are shuffled.
    """
    duplicate_keys = broadcast_if_small(
        find_duplicate_keys(landing_rows, AGENT_DAY_KEY).select(*AGENT_DAY_KEY)
    )
    payload = F.struct("team_id", "channel_id", *KPI_NAMES)
    return find_duplicate_keys(
        landing_rows.join(duplicate_keys, list(AGENT_DAY_KEY), "left_semi"),
        AGENT_DAY_KEY,
        F.count_distinct("file_path").alias("file_count"),
        F.count_distinct(payload).alias("version_count"),
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
    )


def find_foreign_key_violations(
    feeds: Mapping[Table, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one distinct row per feed record and foreign key missing from its dimension."""
    violations = []
    for table, records in feeds.items():
        table_parents = {
            name: parent for name, parent in parents.items() if name in table.columns
        }
        violations.append(
            find_violations(
                *look_up_parents(records, table_parents), "column_name"
            ).select(
                F.lit(table.name).alias("source_table"),
                F.col(table.id_column).alias("record_id"),
                "column_name",
                column_value_by_name(F.col("column_name"), table_parents).alias(
                    "unknown_id"
                ),
            )
        )
    return union_all(violations).distinct()


def find_invalid_cells(landing_rows: DataFrame) -> DataFrame:
    """Return one row per KPI cell that is `not_a_number` or would `overflow` its data type."""
    rules = {
        kpi.name: parse_numeric_cell(kpi.name, kpi.data_type).isNull()
        & ~is_missing(kpi.name)
        for kpi in KPIS
    }
    problem = F.when(is_number("cell_text"), "overflow").otherwise("not_a_number")
    return (
        find_violations(ensure_min_parallelism(landing_rows), rules, "column_name")
        .withColumn("cell_text", column_value_by_name(F.col("column_name"), KPI_NAMES))
        .select("row_id", "column_name", problem.alias("problem"), "cell_text")
    )


def summarize_daily_rejections(
    conformed_rows: DataFrame, conformed_events: DataFrame
) -> DataFrame:
    """Compute the rejection count and rate per feed, arrival date and reason.

    A spike in the rate suggests an upstream change. Duplicates count each time they arrive.
    """
    feeds = [
        (LANDING_ROWS, conformed_rows, "landed_at"),
        (EVENTS, conformed_events, "received_at"),
    ]
    counts = union_all(
        records.groupBy(
            F.lit(table.name).alias("source_table"),
            F.col(arrival_column).cast("date").alias("arrival_date"),
            "reason",
        ).agg(F.count("*").alias("refused_count"))
        for table, records, arrival_column in feeds
    )
    daily_total = F.sum("refused_count").over(
        Window.partitionBy("source_table", "arrival_date")
    )
    return counts.withColumn(
        "refused_share", F.col("refused_count") / daily_total
    ).filter(~is_valid())


def count_rows_by_source(sources: Mapping[Table, DataFrame]) -> DataFrame:
    """Return exact counts of rows and distinct agents, teams, days and agent-days per source."""
    return union_all(_count_source(table.name, df) for table, df in sources.items())


def _count_source(table_name: str, df: DataFrame) -> DataFrame:
    """Count in two aggregations, since four distinct counts in one would expand every row."""
    team_day_counts = (
        df.groupBy("team_id", "date_id")
        .count()
        .agg(
            F.sum("count").alias("row_count"),
            F.count_distinct("team_id").alias("team_count"),
            F.count_distinct("date_id").alias("date_count"),
        )
    )
    agent_counts = (
        df.filter(F.col("agent_id").isNotNull())
        .groupBy("agent_id")
        .agg(F.count_distinct("date_id").alias("days"))
        .agg(F.count("*").alias("agent_count"), F.sum("days").alias("agent_day_count"))
    )
    count_columns = (
        "row_count",
        "agent_count",
        "team_count",
        "date_count",
        "agent_day_count",
    )
    return union_all([team_day_counts, agent_counts]).agg(
        F.lit(table_name).alias("source_table"),
        *[F.zeroifnull(F.max(column)).alias(column) for column in count_columns],
    )
