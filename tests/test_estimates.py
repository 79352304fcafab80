import math

import pytest

from shiftgauge.queries import reports
from shiftgauge.queries.equivalent_sql import get_partial_sql
from tests.support.comparison import collect_sorted_rows, run_sql


def query_sorted_values(data_dir, sql_name):
    group_keys, kpi_names, values = (
        run_sql(get_partial_sql(sql_name), data_dir).to_pydict().values()
    )
    return dict(zip(zip(group_keys, kpi_names), values))


def assert_rank_near(estimate, sorted_values, quantile, relative_error):
    min_rank = max(math.floor((quantile - relative_error) * len(sorted_values)), 1)
    max_rank = min(
        math.ceil((quantile + relative_error) * len(sorted_values)) + 1,
        len(sorted_values),
    )
    assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_approx_cutoffs_are_within_rank_error_bound(spark, data_dir):
    values = query_sorted_values(data_dir, "channel_values")
    estimates = reports.approx_channel_cutoffs(spark, data_dir).collect()
    assert {row.channel_id for row in estimates} == {
        channel_id for channel_id, _ in values
    }
    for channel_id, count, resolution_cutoff, csat_cutoff in estimates:
        assert count == len(values[channel_id, "csat_score"])
        assert_rank_near(
            resolution_cutoff, values[channel_id, "resolution_rate"], 0.2, 0.001
        )
        assert_rank_near(csat_cutoff, values[channel_id, "csat_score"], 0.2, 0.001)


def test_approx_active_agents_are_within_five_percent(spark, data_dir):
    exact_rows = zip(
        *run_sql(get_partial_sql("active_agents"), data_dir).to_pydict().values()
    )
    estimates = collect_sorted_rows(reports.approx_active_agents(spark, data_dir))
    for estimate, expected in zip(estimates, exact_rows, strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=1)
