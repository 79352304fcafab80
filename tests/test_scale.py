"""Tests for physical plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from shiftgauge.jobs.facts import upsert_landed_rows
from shiftgauge.jobs.quarantine import replay_quarantine
from shiftgauge.operators.constraints import look_up_parents
from shiftgauge.operators.merge import filter_by_batch_keys
from shiftgauge.operators.ordering import ids_needed
from shiftgauge.operators.percentiles import rank_descending
from shiftgauge.plans.conform import conform_landing, get_latest_rows
from shiftgauge.plans.reconciliation import summarize_fact_lineage, insert_outcomes
from shiftgauge.queries.catalog import all_queries
from shiftgauge.sources.files import create_temp_dir
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import AGENTS, FACTS, LANDING_ROWS
from tests.support.builders import (
    day_id,
    make_fact,
    make_df,
    make_landing_row,
    write_tables,
)
from tests.support.session import settings

# Disable automatic broadcast joins and treat partitions of a few kilobytes as large.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"[ -]Exchange hashpartitioning", plan))


def count_shuffled_rows(df) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def copies(spark, table, row, sequence_column):
    """Return 30,000 copies of a row, differing only in `sequence_column`, read from eight files."""
    df = make_df(spark, table, [row]).withColumn(
        sequence_column, F.expr("explode(sequence(0, 29999))")
    )
    temp_warehouse = Warehouse(spark, create_temp_dir(spark))
    df.to(table.schema()).repartition(8).write.parquet(temp_warehouse.path(table))
    return temp_warehouse.read(table)


@pytest.mark.parametrize(
    ("name", "most"),
    [
        ("mask_channel_kpis", 0),
        ("team_daily_rollup", 1),
        ("missing_agent_days", 1),
        ("agent_team_history", 1),
        ("team_trend_fit", 2),
        ("forecast_backtest", 2),
        ("anomaly_driver_kpis", 2),
    ],
)
def test_queries_have_expected_shuffle_count_and_stay_in_jvm(
    spark, awkward_dir, name, most
):
    plan = get_executed_plan(all_queries()[name](spark, awkward_dir))
    assert count_shuffles(plan) == most
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        history_plan = get_executed_plan(
            all_queries()["agent_team_history"](spark, sample_dir)
        )
        single_agent_df = all_queries()["agent_drilldown"](spark, sample_dir, 7)
        lookup_plan = single_agent_df._jdf.queryExecution().executedPlan().toString()
    assert "struct<agent_id:bigint,team_id:bigint,date_id:bigint>" in history_plan
    assert lookup_plan.count("EqualTo(agent_id,7)") == 2


def test_validation_against_small_dimensions_uses_broadcast_joins(spark, awkward_dir):
    with settings(spark, LARGE_SCALE_SETTINGS):
        plan = get_executed_plan(
            all_queries()["conform_landing_rows"](spark, awkward_dir)
        )
    assert plan.count("BroadcastHashJoin") == 4


def test_read_partitions_lists_only_requested_dates(warehouse):
    warehouse.replace(
        FACTS,
        make_df(
            warehouse.spark,
            FACTS,
            [make_fact(on=day_number) for day_number in range(1, 9)],
        ),
    )
    assert (
        len(warehouse.read_partitions(FACTS, [day_id(2), day_id(30)]).inputFiles()) == 1
    )


def test_large_date_partition_is_written_by_multiple_tasks(warehouse):
    with settings(warehouse.spark, LARGE_SCALE_SETTINGS):
        warehouse.replace(
            FACTS, copies(warehouse.spark, FACTS, make_fact(), "agent_id")
        )
    assert len(warehouse.read(FACTS).inputFiles()) > 4


@pytest.mark.usefixtures("large_dimensions")
def test_hot_agent_day_key_triggers_skew_join_for_every_dimension(warehouse):
    duplicates_df = copies(warehouse.spark, LANDING_ROWS, make_landing_row(0), "row_id")
    with settings(warehouse.spark, LARGE_SCALE_SETTINGS):
        latest_df = get_latest_rows(
            conform_landing(duplicates_df, warehouse.parents(FACTS))
        )
        assert get_executed_plan(latest_df).count("skew=true") == 4
    assert [row.row_id for row in latest_df.collect()] == [29_999]


def test_new_hot_agent_day_key_triggers_skew_join_in_insert_only_load(warehouse):
    duplicates_df = copies(warehouse.spark, LANDING_ROWS, make_landing_row(0), "row_id")
    conformed_df = conform_landing(duplicates_df, warehouse.parents(FACTS))
    with settings(warehouse.spark, LARGE_SCALE_SETTINGS):
        outcomes_df = insert_outcomes(
            conformed_df, warehouse.empty(FACTS), range(ids_needed(1))
        )
        assert "skew=true" in get_executed_plan(outcomes_df)


def test_dominant_value_triggers_skew_join_in_ranking(spark):
    facts_df = copies(spark, FACTS, make_fact(), "agent_id")
    with settings(spark, LARGE_SCALE_SETTINGS):
        ranked_df = rank_descending(facts_df, ["team_id"], {"items_handled": "place"})
        assert "skew=true" in get_executed_plan(ranked_df)


@pytest.mark.parametrize("small_bytes", [0, 2**20])
def test_reading_revised_facts_does_not_shuffle_unchanged_rows(
    warehouse, monkeypatch, small_bytes
):
    monkeypatch.setattr("shiftgauge.sources.warehouse.MAX_LOOKUP_BYTES", small_bytes)
    warehouse.replace(FACTS, copies(warehouse.spark, FACTS, make_fact(), "agent_id"))
    warehouse.revise(
        FACTS,
        make_df(
            warehouse.spark, FACTS, [make_fact(7, items=1), make_fact(-1, items=1)]
        ),
    )
    with settings(warehouse.spark, LARGE_SCALE_SETTINGS):
        counts_df = warehouse.read(FACTS).groupBy("items_handled").count()
        assert count_shuffled_rows(counts_df) < 100
    assert dict(counts_df.collect()) == {1: 2, 10: 29_999}


def test_lineage_summary_shuffles_only_facts_from_events(warehouse):
    lineage_columns = {
        "event_id": F.when(F.col("agent_id") < 3, 1),
        "row_id": F.lit(None),
    }
    facts_df = copies(warehouse.spark, FACTS, make_fact(), "agent_id").withColumns(
        lineage_columns
    )
    landing_df = make_df(
        warehouse.spark,
        LANDING_ROWS,
        [make_landing_row(1), make_landing_row(2), make_landing_row(3, agent=4)],
    )
    with settings(warehouse.spark, LARGE_SCALE_SETTINGS):
        lineage_df = summarize_fact_lineage(
            facts_df, conform_landing(landing_df, warehouse.parents(FACTS))
        )
        assert count_shuffled_rows(lineage_df) < 100
    assert lineage_df.collect() == [(1, 29_997, 0, 3, 1)]


def test_quarantine_replay_report_shuffles_only_released_agent_days(warehouse):
    warehouse.replace(FACTS, copies(warehouse.spark, FACTS, make_fact(), "agent_id"))
    upsert_landed_rows(
        warehouse,
        make_df(warehouse.spark, LANDING_ROWS, [make_landing_row(1, 6)]),
        "load",
    )
    write_tables(warehouse.root, {AGENTS: [{"agent_id": 6}]})
    with settings(warehouse.spark, LARGE_SCALE_SETTINGS):
        outcomes_df = replay_quarantine(warehouse).select("outcome", "team_items")
        assert count_shuffled_rows(outcomes_df) < 100
    assert outcomes_df.collect() == [("loaded", 300_000)]


@pytest.mark.usefixtures("large_dimensions")
def test_validation_against_large_dimensions_does_not_shuffle_input_rows(warehouse):
    landing_df = copies(
        warehouse.spark, LANDING_ROWS, make_landing_row(0, team_id=None), "agent_id"
    )
    with settings(warehouse.spark, LARGE_SCALE_SETTINGS):
        joined_df, unknown_id_conditions = look_up_parents(
            landing_df, warehouse.parents_for(FACTS, landing_df)
        )
        counts_df = joined_df.agg(*map(F.count_if, unknown_id_conditions.values()))
        assert count_shuffled_rows(counts_df) < 100
    assert counts_df.collect() == [(29_995, 0, 0, 0)]


def test_batch_too_large_to_broadcast_shuffles_only_matching_stored_rows(spark):
    stored_df = copies(spark, FACTS, make_fact(), "agent_id")
    batch_df = spark.range(-2, 3).select(F.col("id").cast("int").alias("agent_id"))
    with settings(spark, LARGE_SCALE_SETTINGS):
        matched_df = filter_by_batch_keys(
            stored_df, batch_df, ["agent_id"], batch_rows=10**9
        )
        assert count_shuffled_rows(matched_df) < 100
    assert sorted(row.agent_id for row in matched_df.collect()) == [0, 1, 2]
