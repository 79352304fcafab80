"""Reports on contact centre, channel, team and agent performance, and on job runs."""

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.plans import agents, estimates, reports, runs
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import (
    AGENTS,
    CHANNELS,
    DATES,
    FACTS,
    RUN_LOG,
    SERVICE_LINES,
    TARGETS,
    TEAMS,
)


def executive_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centre-wide headline KPIs, overall and by day."""
    return reports.executive_overview(Warehouse(spark, data_dir).read(FACTS))


def channel_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each channel's KPIs with their targets."""
    warehouse = Warehouse(spark, data_dir)
    return reports.channel_performance(*warehouse.read_all(FACTS, CHANNELS, TARGETS))


def team_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate every team red, amber or green on each KPI that has a target."""
    warehouse = Warehouse(spark, data_dir)
    return reports.team_scorecard(
        *warehouse.read_all(FACTS, TEAMS), warehouse.lookup(TARGETS)
    )


def service_line_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare service lines on volume, staffing and quality."""
    warehouse = Warehouse(spark, data_dir)
    facts, service_lines = warehouse.read_all(FACTS, SERVICE_LINES)
    return reports.service_line_comparison(
        facts, warehouse.lookup(TEAMS), service_lines
    )


def agent_drilldown(
    spark: SparkSession, data_dir: str, agent_id: int | None = None
) -> DataFrame:
    """Return all KPIs with dimension names for the last 90 days, optionally for one agent."""
    warehouse = Warehouse(spark, data_dir)
    dimensions = warehouse.lookups(AGENTS, TEAMS, CHANNELS)
    return reports.agent_drilldown(warehouse.read(FACTS), *dimensions, agent_id)


def kpi_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily volume and quality per channel family over the last 90 days."""
    return reports.kpi_trends(
        *Warehouse(spark, data_dir).read_all(FACTS, CHANNELS, DATES)
    )


def agent_team_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank agents within their team on satisfaction, resolution and volume."""
    return agents.team_rankings(Warehouse(spark, data_dir).read(FACTS))


def agent_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each agent's team membership history from the facts."""
    return agents.team_stints(*Warehouse(spark, data_dir).read_all(FACTS, AGENTS))


def check_run_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find run log entries that are duplicated, exceed a length limit or have an unknown status."""
    return runs.find_invalid_log_entries(Warehouse(spark, data_dir).read(RUN_LOG))


def run_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run count and mean duration for each status."""
    return runs.summarize_run_statuses(Warehouse(spark, data_dir).read(RUN_LOG))


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most recently logged runs."""
    return runs.get_latest_runs(Warehouse(spark, data_dir).read(RUN_LOG))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt count and latest status for each job and run date."""
    return runs.summarize_job_days(Warehouse(spark, data_dir).read(RUN_LOG))


def run_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed run to its successful retry, if any."""
    return runs.find_failure_recoveries(Warehouse(spark, data_dir).read(RUN_LOG))


def approx_channel_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's low-performance cutoffs, with at most 0.1% rank error."""
    return estimates.estimate_cutoffs(Warehouse(spark, data_dir).read(FACTS))


def approx_team_kpi_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles for each team and KPI, with at most 0.5% rank error."""
    return estimates.estimate_team_percentiles(Warehouse(spark, data_dir).read(FACTS))


def approx_active_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active agents per channel and day over trailing 7- and 28-day windows."""
    return estimates.estimate_active_agents(Warehouse(spark, data_dir).read(FACTS))
