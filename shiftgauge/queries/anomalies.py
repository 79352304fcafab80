"""Anomaly detection queries for team-days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.jobs.scoring import refresh_anomalies
from shiftgauge.models import anomalies
from shiftgauge.plans import reports
from shiftgauge.plans.conform import conform_landing, get_latest_rows
from shiftgauge.plans.rollups import roll_up_team_days
from shiftgauge.queries.rehearsal import computed_team_days, sandbox_for_models
from shiftgauge.queries.teams import team_daily_rollup
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import ANOMALIES, FACTS, LANDING_ROWS, TEAM_DAYS, TEAMS


def kpi_anomaly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score team-days with one isolation forest per team and flag the most anomalous 5%."""
    sandbox = sandbox_for_models(Warehouse(spark, data_dir))
    refresh_anomalies(sandbox)
    return sandbox.read_or_empty(ANOMALIES).drop("detected_at")


def team_anomaly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly model's features: team KPIs, median-imputed and standardized per team."""
    return anomalies.anomaly_features(team_daily_rollup(spark, data_dir))


def anomaly_score_new_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score landed team-days newer than the latest fact against each team's stored history."""
    warehouse = Warehouse(spark, data_dir)
    facts, landing_rows = warehouse.read_all(FACTS, LANDING_ROWS)
    new_rows = landing_rows.filter(
        F.col("date_id") > facts.select(F.max("date_id")).scalar()
    )
    new_facts = get_latest_rows(conform_landing(new_rows, warehouse.parents(FACTS)))
    return anomalies.score_new_days(
        roll_up_team_days(facts), roll_up_team_days(new_facts)
    )


def anomaly_driver_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most anomalous KPI for each team-day."""
    return anomalies.most_unusual_kpis(team_daily_rollup(spark, data_dir))


def kpi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flagged team-days with names and headline KPIs, computing scores if none are stored."""
    warehouse = Warehouse(spark, data_dir)
    team_days = warehouse.read_or(
        TEAM_DAYS, lambda: computed_team_days(spark, data_dir)
    )
    scores = warehouse.read_or(ANOMALIES, lambda: anomalies.kpi_anomalies(team_days))
    return reports.kpi_alerts(scores, team_days, warehouse.read(TEAMS))
