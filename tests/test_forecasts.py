import numpy as np
import pytest
from shiftgauge.queries.equivalent_sql import get_partial_sql
from shiftgauge.queries.forecasts import trend_refit_without_outliers
from shiftgauge.tables import TEAM_DAYS
from tests.support.builders import day, day_id, make_df
from tests.support.comparison import run_sql


def make_daily_volumes_df(spark, *team_series):
    """Build team-day rows from one series of daily volumes per team. None marks a day with no facts."""
    rows = [
        {
            "team_id": team_id,
            "date_id": day_id(day_of_year),
            "total_items_handled": volume,
        }
        for team_id, volumes in enumerate(team_series, start=1)
        for day_of_year, volume in enumerate(volumes, start=1)
        if volume is not None
    ]
    return make_df(spark, TEAM_DAYS, rows)


def reference_refit(x, y):
    fit_count = 0
    while True:
        fit_count += 1
        slope, intercept = np.polyfit(x, y, 1)
        residuals = y - slope * x - intercept
        inlier_mask = np.abs(residuals) <= 3 * residuals.std() + 1e-9
        if inlier_mask.all() or inlier_mask.sum() < 14:
            return len(x), fit_count, slope, intercept, residuals.std()
        x, y = x[inlier_mask], y[inlier_mask]


def test_trend_refit_matches_numpy(spark, data_dir):
    sql = get_partial_sql("forecast_points")
    expected = {
        key: (len(points), *reference_refit(points.x.to_numpy(), points.y.to_numpy()))
        for key, points in run_sql(sql, data_dir)
        .to_pandas()
        .groupby(["team_id", "kpi_name"])
    }
    actual = {
        row[:2]: row[2:]
        for row in trend_refit_without_outliers(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert max(fit_count for _, _, fit_count, *_ in actual.values()) > 2
    for key, fit in actual.items():
        assert fit == pytest.approx(expected[key], abs=1e-7)
