"""Data-quality checks on stored facts: out-of-range values, inapplicable KPIs and missing days."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.dates import to_date_id
from shiftgauge.functions.names import column_value_by_name, lookup
from shiftgauge.kpis import KPI_NAMES, KPIS
from shiftgauge.operators.constraints import find_violations
from shiftgauge.tables import AGENT_DAY_KEY


def find_out_of_range_values(facts: DataFrame) -> DataFrame:
    """Return one row per fact and KPI that is `too_low` or `too_high`, e.g. a rate in percent."""
    rules = {
        kpi.name: (
            F.col(kpi.name) < kpi.low
            if kpi.high is None
            else ~F.col(kpi.name).between(kpi.low, kpi.high)
        )
        for kpi in KPIS
    }
    value = column_value_by_name(F.col("kpi_name"), KPI_NAMES)
    lower_bound = lookup(F.col("kpi_name"), {kpi.name: kpi.low for kpi in KPIS})
    return find_violations(facts, rules, "kpi_name").select(
        "metric_id",
        "kpi_name",
        *AGENT_DAY_KEY,
        value.cast("decimal(12,2)").alias("kpi_value"),
        F.when(value < lower_bound, "too_low").otherwise("too_high").alias("problem"),
    )


def mask_inapplicable_kpis(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Null out KPI values that do not apply to a fact's channel, counting them in `masked_count`."""
    applicability = {
        kpi.name: F.col("channel_name").isin(*kpi.channels)
        for kpi in KPIS
        if kpi.channels
    }
    masked_count = sum(
        (F.col(name).isNotNull() & ~applies).cast("int")
        for name, applies in applicability.items()
    )
    return (
        facts.join(channels, "channel_id")
        .withColumn("masked_count", masked_count)
        .withColumns(
            {
                name: F.when(applies, F.col(name))
                for name, applies in applicability.items()
            }
        )
        .select(*facts.columns, "masked_count")
    )


def find_missing_agent_days(
    agents: DataFrame, dates: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return agent-days with no fact on or after the hire date, with the agent's current team.

    Each agent's date array is bounded by the calendar size, so an array difference finds the gaps.
    This avoids building or shuffling a cross join of agents and dates.
    """
    worked_dates = facts.groupBy("agent_id").agg(
        F.collect_list("date_id").alias("worked")
    )
    missing_dates = F.array_except("calendar", F.coalesce("worked", F.array()))
    return (
        agents.join(worked_dates, "agent_id", "left")
        .withColumn("calendar", dates.select(F.collect_list("date_id")).scalar())
        .withColumn("date_id", F.explode(missing_dates))
        .filter(F.col("date_id") >= to_date_id(F.col("hire_date")))
        .select(*AGENT_DAY_KEY, "team_id")
    )
