"""Seed the dimensions, onboard new hires and extend the calendar."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.operators.execution import checkpoint, get_column_max
from shiftgauge.operators.ordering import ntile_from_row_number, number_rows
from shiftgauge.plans.dimensions import (
    build_calendar,
    build_channels,
    build_teams,
    validate_intake,
    get_latest_hires,
    build_missing_calendar_days,
    build_roster,
)
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import (
    AGENTS,
    CHANNELS,
    DATES,
    REJECTED_INTAKE,
    SERVICE_LINES,
    TEAMS,
)

# Default date dimension range for a new warehouse.
CALENDAR_START = date(2024, 1, 1)
CALENDAR_DAYS = 90


def seed_dimensions(
    warehouse: Warehouse,
    service_lines: DataFrame,
    intake: DataFrame,
    start: date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
) -> DataFrame:
    """Seed the five dimensions unless service lines already exist, and return the roster.

    Every service line gets one team per channel. Agents are numbered in `staff_no` order and
    assigned to teams in evenly sized, contiguous buckets; their requested team is ignored.
    """
    if warehouse.read_or_empty(SERVICE_LINES).isEmpty():
        numbered_lines = number_rows(
            service_lines, ["service_line_id"], "number"
        ).withColumn("service_line_id", F.col("number"))
        teams = build_teams(numbered_lines)
        validated_df = validate_intake(intake)
        warehouse.replace_all(
            {
                CHANNELS: build_channels(warehouse.spark),
                TEAMS: teams,
                AGENTS: _assign_teams(get_latest_hires(validated_df), teams.count()),
                DATES: build_calendar(warehouse.spark, start, days),
                REJECTED_INTAKE: _filter_rejected(validated_df),
            }
        )
        # Write service lines last, since their presence marks seeding as complete.
        warehouse.replace(SERVICE_LINES, numbered_lines)
    agents = warehouse.read(AGENTS, lineage=True)
    return build_roster(agents, *warehouse.lookups(TEAMS, CHANNELS))


def onboard_agents(warehouse: Warehouse, intake: DataFrame) -> DataFrame:
    """Append valid new hires with sequential surrogate keys in `staff_no` order, and return them.

    The dimension stores each onboarded agent's `staff_no`, which prevents duplicate inserts.
    """
    agents = warehouse.read_or_empty(AGENTS, lineage=True)
    validated_df = validate_intake(intake, warehouse.lookup(TEAMS))
    max_id = get_column_max(agents, "agent_id") or 0
    new_hires = get_latest_hires(validated_df).join(
        agents.dropna(subset="staff_no"), "staff_no", "left_anti"
    )
    new_agents = number_rows(new_hires, ["staff_no"], "agent_id", after=max_id)
    quarantined_df = warehouse.read_or_empty(REJECTED_INTAKE)
    warehouse.append(
        REJECTED_INTAKE,
        _filter_rejected(validated_df).join(quarantined_df, "intake_id", "left_anti"),
    )
    warehouse.append(AGENTS, new_agents)
    return new_agents.select(
        "agent_id", "staff_no", "team_id", "agent_name", "hire_date"
    )


def extend_calendar(warehouse: Warehouse) -> DataFrame:
    """Append and return the missing days from the first hire date to a week past the last date."""
    new_days = checkpoint(
        build_missing_calendar_days(warehouse.read(DATES), warehouse.read(AGENTS))
    )
    warehouse.append(DATES, new_days)
    return new_days


def _assign_teams(hires: DataFrame, team_count: int) -> DataFrame:
    if team_count == 0:
        raise ValueError("Seeding needs at least one service line.")
    agents = number_rows(hires, ["staff_no"], "agent_id")
    return agents.withColumn(
        "team_id", ntile_from_row_number(F.col("agent_id"), agents.count(), team_count)
    )


def _filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reason").isNotNull())
