import math
from random import Random

import numpy as np
import pytest
from shiftgauge.queries import anomalies as queries
from shiftgauge.queries.equivalent_sql import get_partial_sql
from tests.support.builders import day_id
from tests.support.comparison import assert_same_columns, collect_sorted_rows, run_sql


def make_team_days(num_days, team_id=1, start_day=1, seed=0):
    rng = Random(seed)
    return [
        {
            "team_id": team_id,
            "date_id": day_id(day_of_year),
            "total_items_handled": rng.randint(900, 1100),
            "avg_csat": rng.randint(380, 420) / 100,
            "avg_aht": rng.choice([None, 280, 300, 320]),
        }
        for day_of_year in range(start_day, start_day + num_days)
    ]


def expected_path_length(sample_size):
    if sample_size <= 2:
        return sample_size - 1
    return (
        2 * (math.log(sample_size - 1) + np.euler_gamma)
        - 2 * (sample_size - 1) / sample_size
    )


def reference_path_lengths(sample, points, max_depth, rng):
    """Return path lengths in one isolation tree, built recursively as in the Isolation Forest paper."""
    splittable_features = np.flatnonzero(np.ptp(sample, axis=0))
    if max_depth == 0 or len(splittable_features) == 0:
        return np.full(len(points), expected_path_length(len(sample)))
    feature = rng.choice(splittable_features)
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    path_lengths = np.empty(len(points))
    for compare in (np.less_equal, np.greater):
        mask = compare(points[:, feature], threshold)
        child_sample = sample[compare(sample[:, feature], threshold)]
        path_lengths[mask] = 1 + reference_path_lengths(
            child_sample, points[mask], max_depth - 1, rng
        )
    return path_lengths


def test_anomalies_cover_all_scored_kpis_and_match_alerts(spark, data_dir):
    anomalies_df = queries.kpi_anomaly_job(spark, data_dir)
    assert_same_columns(anomalies_df, run_sql(get_partial_sql("scored_kpis"), data_dir))

    flagged_df = (
        anomalies_df.where("is_anomaly")
        .groupBy("team_id", "date_id", "anomaly_score")
        .count()
    )
    alerts_pdf = queries.kpi_alerts(spark, data_dir).toPandas()
    actual = alerts_pdf[["team_id", "anomaly_score", "kpi_count"]].itertuples(
        index=False, name=None
    )
    assert sorted(actual) == collect_sorted_rows(
        flagged_df, "team_id", "anomaly_score", "count"
    )
    sorted_pdf = alerts_pdf.sort_values(
        ["anomaly_score", "full_date"], ascending=[False, True]
    )
    assert (sorted_pdf.groupby("team_id").cumcount() + 1).equals(
        sorted_pdf.alert_rank.astype("int64")
    )


def test_scores_all_new_days_for_teams_with_history(spark, data_dir):
    scored_df = queries.anomaly_score_new_days(spark, data_dir)
    assert_same_columns(scored_df, run_sql(get_partial_sql("new_team_days"), data_dir))
