from shiftgauge.jobs.deployment import audit_warehouse
from shiftgauge.jobs.nightly import run_nightly_pipeline, team_coverage
from shiftgauge.queries.equivalent_sql import get_partial_sql
from shiftgauge.queries.loads import nightly_refresh_job
from shiftgauge.tables import (
    AGENT_RISK,
    AGENTS,
    ANOMALIES,
    FACTS,
    LANDING_ROWS,
    PREDICTIONS,
    RUN_LOG,
    TEAM_DAYS,
)
from tests.support.builders import day, make_df, make_landing_row, write_tables
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.faults import outage_at


def test_failure_blocks_downstream_steps_and_rerun_completes_remaining_steps(warehouse):
    rows = [
        make_landing_row(n, on=n, items=n**2, csat_score=str(n / 4))
        for n in range(1, 16)
    ]
    batch_df = make_df(warehouse.spark, LANDING_ROWS, rows)
    with outage_at(TEAM_DAYS.name):
        run_nightly_pipeline(warehouse, batch_df, day(16))
    with outage_at(ANOMALIES.name):
        run_nightly_pipeline(warehouse, batch_df, day(16))
    run_nightly_pipeline(warehouse, batch_df, day(16))
    run_nightly_pipeline(warehouse, batch_df, day(16))

    log_rows = collect_sorted_rows(
        warehouse.read(RUN_LOG), "log_id", "job_name", "status", "rows_loaded"
    )
    entries = [entry[1:] for entry in log_rows]
    assert entries[:3] == [
        ("nightly_load", "Success", 15),
        ("nightly_rollup", "Failed", 0),
        ("nightly_rollup", "Success", 15),
    ]
    assert sorted(entries[3:6]) == [
        ("nightly_agent_risk", "Success", 1),
        ("nightly_anomalies", "Failed", 0),
        ("nightly_forecasts", "Success", 21),
    ]
    assert entries[6:] == [("nightly_anomalies", "Success", 45)]
    assert warehouse.read(PREDICTIONS).count() == 21
    assert audit_warehouse(warehouse).filter("broken_rows > 0").isEmpty()


def test_flagged_agents_are_counted_under_current_team(warehouse):
    reassigned_agents = [{"agent_id": n, "team_id": 2} for n in (6, 7)]
    risk_rows = [{"agent_id": n, "risk_flag": n in (1, 2, 6)} for n in range(1, 8)]
    write_tables(
        warehouse.root, {AGENTS: reassigned_agents, AGENT_RISK: risk_rows, FACTS: []}
    )
    counts = collect_sorted_rows(
        team_coverage(warehouse), "team_id", "scored_agents", "flagged_agents"
    )
    assert counts == [(1, 5, 2), (2, 2, 1)]


def test_nightly_refresh_covers_every_team(spark, sample_dir):
    coverage_df = nightly_refresh_job(spark, sample_dir)
    sql = get_partial_sql("team_coverage")
    assert_same_rows(coverage_df.drop("flagged_agents"), run_sql(sql, sample_dir))
    assert (
        0
        < coverage_df.selectExpr("sum(flagged_agents) / sum(scored_agents)").first()[0]
        < 0.2
    )
