import pytest

from shiftgauge.jobs.dashboards import publish_dashboards, read_page, read_snapshot
from shiftgauge.jobs.deployment import create_warehouse
from shiftgauge.queries.reports import agent_drilldown
from shiftgauge.sources.database import Database, get_dry_run_database
from shiftgauge.tables import (
    AGENT_RISK,
    ANOMALIES,
    DASHBOARD_PAGES,
    FACTS,
    PREDICTIONS,
    TEAM_DAYS,
)
from tests.support.builders import NOON, day, make_fact, make_df, write_tables
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tests.support.faults import outage_at


def test_duplicates_from_task_retry_are_detected_and_overwritten(spark, monkeypatch):
    database = get_dry_run_database(spark)
    df = spark.range(5)
    attempts = iter([df.union(df.limit(1)), df])
    original_writer = Database._writer
    monkeypatch.setattr(
        Database,
        "_writer",
        lambda db, table, _: original_writer(db, table, next(attempts)),
    )
    database.replace("retried", df)
    assert collect_sorted_rows(database.read_table("retried")) == collect_sorted_rows(
        df
    )


@pytest.fixture
def scored(warehouse):
    """Seed the warehouse with one row in each model table and no facts to train on."""
    row_by_table = {
        ANOMALIES: (1, 20240101, "avg_csat", 0.7125, True, NOON),
        AGENT_RISK: (1, day(1), 2**40, 0.9001, True, "csat_score", NOON),
        PREDICTIONS: (1, "avg_csat", day(2), 4.1234, -1.5, 10**13, NOON),
        TEAM_DAYS: (1, 20240101, 10),
    }
    write_tables(
        warehouse.root,
        {t: [dict(zip(t.columns, row))] for t, row in row_by_table.items()},
    )
    return warehouse


def test_readers_see_consistent_snapshot(warehouse):
    create_warehouse(warehouse)
    warehouse.append(FACTS, make_df(warehouse.spark, FACTS, [make_fact(1)]))
    snapshot = read_snapshot(warehouse)
    warehouse.append(FACTS, make_df(warehouse.spark, FACTS, [make_fact(2)]))
    publish_dashboards(snapshot, warehouse)
    with outage_at(DASHBOARD_PAGES.name):
        publish_dashboards(read_snapshot(warehouse), warehouse)
    assert collect_sorted_rows(read_page(warehouse, "agent_drilldown"), "agent_id") == [
        (1,)
    ]


def test_agent_drilldown_filters_by_agent_id(spark, awkward_dir):
    all_agents_df = agent_drilldown(spark, awkward_dir)
    single_agent_df = agent_drilldown(spark, awkward_dir, agent_id=0)
    assert not single_agent_df.isEmpty()
    assert_same_rows(single_agent_df, all_agents_df.filter("agent_id = 0"))
