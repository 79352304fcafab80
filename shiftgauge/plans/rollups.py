"""Team-level aggregations of the fact table."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shiftgauge.functions.dates import full_date, week_start
from shiftgauge.functions.measures import (
    headline_subtotals,
    headline_totals,
    team_measure,
)
from shiftgauge.kpis import HEADLINE_KPIS, TEAM_KPIS
from shiftgauge.tables import TEAM_DAY_KEY

_PERIOD_TYPES = ("week", "month", "quarter")
_TEAM_PERIOD_KEY = ("team_id", "period_type", "period_start")


def roll_up_team_days(facts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate per team and day: sum items, average the other KPIs and apply `extra_aggs`.

    Means are per fact, not weighted by volume. They skip nulls and are rounded once to two decimals,
    half away from zero. Facts are grouped by their own `team_id`, not the agent's current team.
    """
    return facts.groupBy(*TEAM_DAY_KEY).agg(*map(team_measure, TEAM_KPIS), *extra_aggs)


def roll_up_with_lineage(facts: DataFrame) -> DataFrame:
    """Aggregate per team and day, adding the fact count and the latest landing `row_id`."""
    return roll_up_team_days(
        facts, F.count("*").alias("agent_count"), F.max("row_id").alias("last_row_id")
    )


def roll_up_team_periods(facts: DataFrame) -> DataFrame:
    """Aggregate headline KPIs and distinct agents per team by week, month and quarter.

    Facts are pre-aggregated by team, week and month before being expanded to the three period
    types. Distinct agents are counted separately to avoid shuffling partial sums per agent.
    """
    day = full_date()
    with_periods = facts.withColumns(
        {"week": week_start(day), "month": F.trunc(day, "month")}
    )
    subtotals = with_periods.groupBy("team_id", "week", "month").agg(
        *headline_subtotals()
    )
    totals = _group_by_period(subtotals).agg(*headline_totals())
    team_agents = with_periods.select("team_id", "agent_id", "week", "month").distinct()
    agent_counts = _group_by_period(team_agents).agg(
        F.count_distinct("agent_id").alias("active_agents")
    )
    return totals.join(agent_counts, list(_TEAM_PERIOD_KEY)).select(
        *_TEAM_PERIOD_KEY,
        "fact_rows",
        "active_agents",
        "total_items",
        *[kpi.team_name for kpi in HEADLINE_KPIS],
    )


def _group_by_period(df: DataFrame) -> GroupedData:
    with_quarter = df.withColumn("quarter", F.trunc("month", "quarter"))
    id_columns = [name for name in with_quarter.columns if name not in _PERIOD_TYPES]
    return with_quarter.unpivot(
        id_columns, _PERIOD_TYPES, "period_type", "period_start"
    ).groupBy(*_TEAM_PERIOD_KEY)
