"""End-to-end CLI tests for the warehouse lifecycle. All names and values are synthetic."""

import pytest

from shiftgauge.cli import JDBC_URL_VARIABLE, main
from shiftgauge.sources.database import get_dry_run_database
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import (
    AGENT_RISK,
    EVENTS,
    FACTS,
    INTAKE,
    SERVICE_LINES,
    STAR_SCHEMA,
    TEAM_DAYS,
)
from tests.support.builders import (
    day,
    write_landing_csvs,
    make_event,
    make_landing_row,
    write_tables,
)
from tests.support.comparison import assert_same_rows, collect_sorted_rows


def test_pipeline_runs_end_to_end(spark, tmp_path, monkeypatch):
    intake_row = {
        "intake_id": 1,
        "staff_no": 1,
        "agent_name": "Ann",
        "hire_date": "2024-01-01",
    }
    service_line = {"service_line_id": 1, "service_line_name": "Buyers"}
    source_tables = {
        SERVICE_LINES: [service_line],
        INTAKE: [intake_row],
        EVENTS: [make_event(1, on=18)],
    }
    source_dir = write_tables(tmp_path / "source", source_tables)
    landing_dir = write_landing_csvs(
        tmp_path / "landing", [make_landing_row(n, on=n, items=n) for n in range(1, 18)]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    database = get_dry_run_database(spark)
    monkeypatch.setenv(JDBC_URL_VARIABLE, database.url)

    for command in [
        "create",
        f"seed --source {source_dir} --start 2024-01-01 --days 20",
        f"backfill --landing {landing_dir} --start 2024-01-01 --days 14",
        f"load --landing {landing_dir} --date 2024-01-15",
        f"night --landing {landing_dir} --date 2024-01-16 --by-time",
        f"catch-up --landing {landing_dir}",
        f"stream-events ingest --source {source_dir}",
        "replay",
        "repair",
        "compact",
        "audit",
        "publish-models",
        "publish-dashboards",
        "publish-database --table from_the_command_line",
        f"query team_daily_rollup --output {tmp_path}/rollup",
    ]:
        main(["--warehouse", warehouse.root, *command.split()])

    assert warehouse.read(FACTS).count() == 18
    assert not any(warehouse.read(table).isEmpty() for table in STAR_SCHEMA)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rollup"), warehouse.read(TEAM_DAYS)
    )
    assert_same_rows(
        database.read_table("from_the_command_line"), warehouse.read(TEAM_DAYS)
    )


def test_maintenance_commands(warehouse, tmp_path):
    intake_row = {
        "intake_id": 1,
        "staff_no": 1,
        "agent_name": "Bo",
        "hire_date": "2024-01-01",
    }
    write_tables(warehouse.root, {INTAKE: [intake_row | {"team_id": 1}]})
    landing_dir = write_landing_csvs(
        tmp_path / "landing", [make_landing_row(1, agent=6)]
    )

    for command in [
        "onboard",
        "extend-calendar",
        f"stage --landing {landing_dir} --dates 2024-01-01",
        f"intake --landing {landing_dir} --dates 2024-01-01",
        f"insert --landing {landing_dir} --dates 2024-01-01",
        "rollup --dates 2024-01-01 2024-01-02",
        "anomalies",
        "forecast",
        "risk --run-date 2024-01-02",
        f"export --landing {tmp_path}/export",
        f"stream-landing --landing {tmp_path}/export",
    ]:
        main(["--warehouse", warehouse.root, *command.split()])

    (fact_row,) = warehouse.read(FACTS, lineage=True).collect()
    assert fact_row.agent_id == 6 and fact_row.version_ts is not None
    assert collect_sorted_rows(warehouse.read(TEAM_DAYS), "total_items_handled") == [
        (10,)
    ]
    assert collect_sorted_rows(
        warehouse.read(AGENT_RISK), "agent_id", "scored_date"
    ) == [(6, day(2))]


def test_rejects_invalid_date_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["--warehouse", "w", "load", "--landing", "l", "--date", "2024-02-30"])
    assert "2024-02-30" in capsys.readouterr().err
