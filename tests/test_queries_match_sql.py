import inspect

import pytest

from shiftgauge.queries import loads, streams
from shiftgauge.queries.catalog import all_queries
from shiftgauge.queries.equivalent_sql import get_equivalent_sql, list_queries_with_sql
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.session import settings

# These settings differ from the default test session and must not affect query results.
NON_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

# Load and streaming jobs rewrite every date partition of the sample, which is slow, so test one of each.
SAMPLE_QUERIES = ["daily_load_job", "batch_and_stream_rollup_job"] + [
    name
    for name in list_queries_with_sql()
    if inspect.getmodule(all_queries()[name]) not in (loads, streams)
]


@pytest.mark.parametrize("name", SAMPLE_QUERIES)
def test_query_matches_sql_on_sample_tables(spark, sample_dir, name):
    expected = run_sql(get_equivalent_sql(name), sample_dir)
    assert expected.num_rows > 0
    assert_same_rows(all_queries()[name](spark, sample_dir), expected)


@pytest.mark.parametrize("name", list_queries_with_sql())
@pytest.mark.usefixtures("large_dimensions")
def test_query_matches_sql_on_edge_case_tables(spark, awkward_dir, name):
    expected = run_sql(get_equivalent_sql(name), awkward_dir)
    assert expected.num_rows > 0
    with settings(spark, NON_DEFAULT_SETTINGS):
        assert_same_rows(all_queries()[name](spark, awkward_dir), expected)
