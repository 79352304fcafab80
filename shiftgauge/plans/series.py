"""Reshape team-days into one time series per team and KPI.

A series has at most one point per day, so window partitions stay small regardless of team size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.dates import full_date
from shiftgauge.kpis import FORECAST_KPIS, KPIS, Kpi
from shiftgauge.operators.reshape import melt
from shiftgauge.plans.periods import latest_date
from shiftgauge.tables import TEAM_DAY_KEY

SERIES_KEY = ("team_id", "kpi_name")

# Minimum number of non-null daily points that each model requires of a series.
MIN_ANOMALY_POINTS = 10
MIN_FORECAST_POINTS = 14


def unpivot_kpis(team_days: DataFrame, kpis: Sequence[Kpi] = KPIS) -> DataFrame:
    """Unpivot to one row per team, `kpi_name` and `full_date` with a `kpi_value`."""
    with_date = team_days.withColumn("full_date", full_date())
    kpi_columns = [kpi.team_name for kpi in kpis]
    return melt(
        with_date, ["team_id", "full_date"], kpi_columns, "kpi_name", "kpi_value"
    )


def build_kpi_series(team_days: DataFrame, kpis: Sequence[Kpi] = KPIS) -> DataFrame:
    """Unpivot the KPIs and add `day_index`, the calendar days since the series' first point."""
    first_date = F.min("full_date").over(Window.partitionBy(*SERIES_KEY))
    day_index = F.datediff("full_date", first_date).alias("day_index")
    return unpivot_kpis(team_days, kpis).select(
        *SERIES_KEY, "full_date", day_index, F.col("kpi_value").cast("decimal(20,2)")
    )


def check_series_eligibility(team_days: DataFrame) -> DataFrame:
    """Profile all ten KPI series per team and flag those with enough points for each model."""
    kpi_columns = [kpi.team_name for kpi in KPIS]
    value = F.col("kpi_value")
    point_date_id = F.when(value.isNotNull(), F.col("date_id"))
    profiles = (
        team_days.unpivot(list(TEAM_DAY_KEY), kpi_columns, "kpi_name", "kpi_value")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count(value).alias("point_count"),
            full_date(F.min(point_date_id)).alias("first_date"),
            full_date(F.max(point_date_id)).alias("last_date"),
            F.median(value.cast("double")).alias("median_value"),
        )
    )
    point_count = F.col("point_count")
    is_forecast_kpi = F.col("kpi_name").isin([kpi.team_name for kpi in FORECAST_KPIS])
    return profiles.select(
        *SERIES_KEY,
        "point_count",
        "first_date",
        "last_date",
        F.datediff(latest_date(team_days), "last_date").alias("days_behind"),
        "median_value",
        (point_count >= MIN_ANOMALY_POINTS).alias("anomaly_ready"),
        (is_forecast_kpi & (point_count >= MIN_FORECAST_POINTS)).alias(
            "forecast_ready"
        ),
    )
