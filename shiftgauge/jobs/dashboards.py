"""Publish the datasets for the ten dashboard pages.

Each refresh writes a new version (an edition) and commits it to the `dashboard_pages` manifest only
after all pages are written. Readers use the manifest, so they never see partial or mixed editions.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.dates import utc_now
from shiftgauge.models.anomalies import kpi_anomalies
from shiftgauge.models.forecasts import forecast
from shiftgauge.models.risk import score_agents
from shiftgauge.operators.execution import checkpoint, get_column_max, run_concurrently
from shiftgauge.operators.reshape import union_all
from shiftgauge.plans import reports
from shiftgauge.plans.rollups import roll_up_team_days
from shiftgauge.plans.runs import summarize_job_days
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import (
    AGENT_RISK,
    ANOMALIES,
    DASHBOARD_PAGES,
    DIMENSIONS,
    FACTS,
    PREDICTIONS,
    RUN_LOG,
    TARGETS,
    TEAM_DAYS,
    Table,
)

Snapshot = Mapping[Table, DataFrame]


def read_snapshot(warehouse: Warehouse) -> Snapshot:
    """Read a snapshot of the current tables, including the results of the last nightly run.

    Each DataFrame pins its file listing when it is created. Rows appended later are excluded, and
    if a load replaces a file, the refresh fails instead of reading inconsistent data.
    """
    derived_tables = (TEAM_DAYS, ANOMALIES, AGENT_RISK, PREDICTIONS)
    return _read_base_snapshot(warehouse) | {
        table: warehouse.read(table) for table in derived_tables
    }


def recompute_snapshot(warehouse: Warehouse, run_date: date) -> Snapshot:
    """Like `read_snapshot`, but recompute team-days and model outputs from the snapshot's facts."""
    snapshot = _read_base_snapshot(warehouse)
    team_days = checkpoint(roll_up_team_days(snapshot[FACTS]))
    return snapshot | {
        TEAM_DAYS: team_days,
        ANOMALIES: kpi_anomalies(team_days),
        AGENT_RISK: score_agents(snapshot[FACTS], run_date),
        PREDICTIONS: forecast(team_days),
    }


def build_pages(snapshot: Snapshot) -> dict[str, DataFrame]:
    service_lines, channels, teams, agents, dates = (
        snapshot[table] for table in DIMENSIONS
    )
    facts = snapshot[FACTS]
    targets = snapshot[TARGETS]
    return {
        "executive_overview": reports.executive_overview(facts),
        "channel_performance": reports.channel_performance(facts, channels, targets),
        "team_scorecard": reports.team_scorecard(facts, teams, targets),
        "service_line_comparison": reports.service_line_comparison(
            facts, teams, service_lines
        ),
        "agent_drilldown": reports.agent_drilldown(facts, agents, teams, channels),
        "kpi_trends": reports.kpi_trends(facts, channels, dates),
        "run_health": summarize_job_days(snapshot[RUN_LOG]),
        "kpi_alerts": reports.kpi_alerts(
            snapshot[ANOMALIES], snapshot[TEAM_DAYS], teams
        ),
        "risk_heatmap": reports.risk_heatmap(snapshot[AGENT_RISK], agents, teams),
        "forecast_report": reports.forecast_report(
            snapshot[PREDICTIONS], teams, service_lines
        ),
    }


def publish_dashboards(snapshot: Snapshot, target: Warehouse) -> DataFrame:
    """Write a new edition of all pages and return its `dashboard_pages` manifest rows."""
    edition = f"{utc_now():%Y%m%dT%H%M%S%f}"
    pages = build_pages(snapshot)

    def write_page(page: str) -> DataFrame:
        path = _page_path(target, edition, page)
        pages[page].write.parquet(path)
        written_df = target.spark.read.schema(pages[page].schema).parquet(path)
        return written_df.agg(
            F.lit(page).alias("page"), F.count("*").alias("row_count")
        )

    row_counts = run_concurrently(
        target.spark, [partial(write_page, page) for page in pages]
    )
    manifest = union_all(row_counts).withColumn("edition", F.lit(edition))
    # Write the ten manifest rows as a single file so the edition is published atomically.
    target.append(DASHBOARD_PAGES, manifest.coalesce(1))
    return target.read(DASHBOARD_PAGES).filter(F.col("edition") == edition)


def read_page(target: Warehouse, page: str) -> DataFrame:
    """Read a page from the latest complete edition."""
    edition = get_column_max(target.read(DASHBOARD_PAGES), "edition")
    return target.spark.read.parquet(_page_path(target, edition, page))


def _read_base_snapshot(warehouse: Warehouse) -> dict[Table, DataFrame]:
    """Read the base tables. Targets are optional; without them the scorecard is empty."""
    snapshot = {table: warehouse.read(table) for table in (*DIMENSIONS, FACTS, RUN_LOG)}
    return snapshot | {TARGETS: warehouse.read_or_empty(TARGETS)}


def _page_path(target: Warehouse, edition: str, page: str) -> str:
    return target.folder(f"dashboards/{edition}/{page}.parquet")
