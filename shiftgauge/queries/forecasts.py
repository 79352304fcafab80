"""Trend and seven-day forecast queries for team KPIs."""

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.jobs.scoring import refresh_forecasts
from shiftgauge.kpis import HEADLINE_KPIS
from shiftgauge.models import forecasts
from shiftgauge.plans import reports
from shiftgauge.queries.rehearsal import computed_team_days, sandbox_for_models
from shiftgauge.queries.teams import team_daily_rollup
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import DATES, PREDICTIONS, SERVICE_LINES, TARGETS, TEAMS


def team_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast five KPIs per team for the next seven days, with prediction intervals."""
    sandbox = sandbox_for_models(Warehouse(spark, data_dir))
    refresh_forecasts(sandbox)
    return sandbox.read(PREDICTIONS).drop("generated_at")


def team_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the slope and residual spread of the linear trend per team and forecast KPI."""
    return forecasts.fit_trends(team_daily_rollup(spark, data_dir))


def trend_refit_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively refit the linear trends, excluding outlier days."""
    return forecasts.fit_trends_without_outliers(team_daily_rollup(spark, data_dir))


def forecast_calendar_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's KPIs aligned to calendar dates, including series that ended early."""
    return forecasts.calendar_aligned_forecast(computed_team_days(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the weekly forecast over all history, reporting error and interval coverage."""
    dates = Warehouse(spark, data_dir).lookup(DATES)
    return forecasts.backtest(team_daily_rollup(spark, data_dir), dates)


def forecast_target_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the teams forecast to miss a KPI target in the coming week."""
    predictions = forecasts.forecast(computed_team_days(spark, data_dir), HEADLINE_KPIS)
    teams, targets = Warehouse(spark, data_dir).lookups(TEAMS, TARGETS)
    return forecasts.target_breaches(predictions, teams, targets)


def forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot next week's KPI forecasts to one row per team and day, computing them if not stored."""
    warehouse = Warehouse(spark, data_dir)
    predictions = warehouse.read_or(
        PREDICTIONS, lambda: forecasts.forecast(computed_team_days(spark, data_dir))
    )
    return reports.forecast_report(
        predictions, *warehouse.lookups(TEAMS, SERVICE_LINES)
    )
