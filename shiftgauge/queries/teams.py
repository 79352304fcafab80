"""Team rollups and the time series derived from them."""

from pyspark.sql import DataFrame, SparkSession

from shiftgauge.plans.rollups import roll_up_team_days, roll_up_team_periods
from shiftgauge.plans.series import build_kpi_series, check_series_eligibility
from shiftgauge.queries.rehearsal import computed_team_days
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import FACTS


def team_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily agent facts to one row per team and day."""
    return roll_up_team_days(Warehouse(spark, data_dir).read(FACTS))


def team_period_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate team performance by week, month and quarter into one table."""
    return roll_up_team_periods(Warehouse(spark, data_dir).read(FACTS))


def team_kpi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team totals as long-format time series with a day index."""
    return build_kpi_series(team_daily_rollup(spark, data_dir))


def team_kpi_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which team KPI series have enough history for anomaly scoring and forecasting."""
    return check_series_eligibility(computed_team_days(spark, data_dir))
