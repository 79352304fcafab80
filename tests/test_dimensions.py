"""Tests for dimension seeding and agent onboarding. All agent records are synthetic."""

from pathlib import Path

from shiftgauge.jobs.deployment import audit_warehouse
from shiftgauge.jobs.dimensions import extend_calendar, onboard_agents, seed_dimensions
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import (
    AGENTS,
    DATES,
    INTAKE,
    REJECTED_INTAKE,
    SERVICE_LINES,
    TEAMS,
)
from tests.support.builders import make_calendar_row, day, make_df
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tests.support.faults import outage_at


def make_intake_row(intake_id, staff_no, **overrides):
    defaults = {
        "agent_name": f"Person {staff_no}",
        "hire_date": "2023-05-01",
        "team_id": 1,
    }
    return {"intake_id": intake_id, "staff_no": staff_no, **defaults, **overrides}


def test_seed_dimensions_recovers_from_failure_and_is_idempotent(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    service_lines = {70: "Sellers", 30: "Buyers"}.items()
    service_lines_df = make_df(
        spark,
        SERVICE_LINES,
        [dict(zip(SERVICE_LINES.columns, row)) for row in service_lines],
    )
    intake_rows = [make_intake_row(n, 900 - n) for n in range(500)] + [
        make_intake_row(500, 1, agent_name=" ")
    ]
    intake_df = make_df(spark, INTAKE, intake_rows)
    with outage_at(AGENTS.name):
        seed_dimensions(warehouse, service_lines_df, intake_df)
    roster_df = seed_dimensions(warehouse, service_lines_df, intake_df)

    assert [
        size for _, size in collect_sorted_rows(roster_df.groupBy("team_id").count())
    ] == [32] * 4 + [31] * 12
    assert collect_sorted_rows(warehouse.read(TEAMS))[11] == (
        12,
        2,
        4,
        "Sellers - Chat Outbound",
    )
    expected_dates_df = make_df(
        spark, DATES, [make_calendar_row(day(n)) for n in range(1, 91)]
    )
    assert_same_rows(warehouse.read(DATES), expected_dates_df)
    rejected_rows = collect_sorted_rows(
        warehouse.read(REJECTED_INTAKE), "intake_id", "reason"
    )
    assert rejected_rows == [(500, "missing_name")]
    assert audit_warehouse(warehouse).filter("broken_rows > 0").isEmpty()

    files_before = set(Path(tmp_path).rglob("*"))
    assert_same_rows(
        seed_dimensions(warehouse, service_lines_df, intake_df.limit(3)), roster_df
    )
    assert set(Path(tmp_path).rglob("*")) == files_before


def test_onboarding_continues_id_sequence_and_deduplicates_agents(warehouse):
    intake_rows = [
        make_intake_row(1, 20),
        make_intake_row(2, 20, team_id=2),
        make_intake_row(3, 20, team_id=404),
        make_intake_row(4, 10),
    ]
    intake_df = make_df(warehouse.spark, INTAKE, intake_rows)
    inserted_rows = collect_sorted_rows(
        onboard_agents(warehouse, intake_df), "agent_id", "staff_no", "team_id"
    )
    assert inserted_rows == [(6, 10, 1), (7, 20, 2)]
    assert onboard_agents(warehouse, intake_df).isEmpty()
    assert warehouse.read(AGENTS).count() == 7
    assert collect_sorted_rows(
        warehouse.read(REJECTED_INTAKE), "intake_id", "reason"
    ) == [(3, "unknown_team")]


def test_extend_calendar_covers_forecast_horizon(warehouse):
    assert extend_calendar(warehouse).count() == 7
    assert collect_sorted_rows(warehouse.read(DATES), "full_date") == [
        (day(n),) for n in range(1, 39)
    ]
