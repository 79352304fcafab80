from collections import Counter
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shiftgauge.operators.constraints import apply_defaults
from shiftgauge.operators.execution import (
    broadcast_if_small,
    literal_frame,
    run_concurrently,
)
from shiftgauge.operators.merge import (
    resolve_latest_versions,
    merge,
    get_latest_records,
)
from shiftgauge.operators.ordering import (
    SLICE_COLUMN,
    assign_fresh_ids,
    ntile_from_row_number,
    ids_needed,
    number_rows,
    range_partition,
)
from shiftgauge.operators.percentiles import (
    distribution,
    interpolated_percentile,
    rank_descending,
)
from shiftgauge.operators.scaling import fit_scaler_stats
from shiftgauge.tables import ANOMALIES
from tests.support.comparison import collect_sorted_rows
from tests.support.session import settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    """Disable AQE coalescing, which would put small inputs in one partition and hide boundary bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def table(spark, schema, rows):
    column_names = [column.split()[0] for column in schema.split(", ")]
    return literal_frame(spark, [dict(zip(column_names, row)) for row in rows], schema)


def test_rows_are_numbered_in_order_without_gaps(spark):
    keys_df = spark.range(3_000).select(F.xxhash64("id").alias("key"))
    numbered_rows = collect_sorted_rows(
        number_rows(keys_df, ["key"], "number", after=2**40)
    )
    assert [number - 2**40 for _, number in numbered_rows] == list(range(1, 3_001))
    assert number_rows(keys_df.limit(0), ["key"], "number").isEmpty()


def test_large_group_spans_multiple_range_partitions(spark):
    partitioned_df = range_partition(
        spark.range(8_000).withColumn("group", F.lit(1)), ["group", "id"]
    )
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                partitioned_df.groupBy(SLICE_COLUMN).count()
            )
        )
        < 2_000
    )


def test_new_ids_are_unique_within_reserved_range_and_deterministic(spark):
    df = spark.range(200_000)
    reserved_ids = range(78, 78 + ids_needed(200_000))
    assigned_df = assign_fresh_ids(df, ["id"], "fresh", reserved_ids)
    min_id, max_id = assigned_df.agg(F.min("fresh"), F.max("fresh")).first()
    assert (
        77 < min_id
        and max_id in reserved_ids
        and assigned_df.select("fresh").distinct().count() == 200_000
    )
    assert (
        assign_fresh_ids(df.repartition(3), ["id"], "fresh", reserved_ids)
        .exceptAll(assigned_df)
        .isEmpty()
    )


def test_exhausted_id_range_raises(spark):
    with pytest.raises(Exception, match="used up"):
        assign_fresh_ids(spark.range(9), ["id"], "fresh", range(1, 5)).collect()


@pytest.mark.parametrize(("rows", "blocks"), [(500, 16), (32, 16), (5, 16), (7, 1)])
def test_ntile_from_row_number_matches_window_ntile(spark, rows, blocks):
    numbered_df = spark.range(1, rows + 1)
    actual = collect_sorted_rows(
        numbered_df.withColumn(
            "block", ntile_from_row_number(F.col("id"), rows, blocks)
        )
    )
    assert actual == collect_sorted_rows(
        numbered_df.withColumn("block", F.ntile(blocks).over(Window.orderBy("id")))
    )
    assert max(Counter(bucket for _, bucket in actual).values()) == -(-rows // blocks)


@pytest.mark.parametrize("value_type", ["decimal(5,2)", "int"])
@pytest.mark.parametrize("fraction", ["0", "0.2", "0.5", "1"])
def test_percentiles_match_numpy(spark, value_type, fraction):
    rng = np.random.default_rng(3)
    groups = {size: rng.integers(-50, 50, size).tolist() for size in (1, 2, 6, 36, 500)}
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    typed_df = table(spark, "size int, v int", rows).withColumn(
        "v", F.col("v").cast(value_type)
    )
    grouped_distribution = distribution(typed_df, ["size"], ["v"]).groupBy("size")
    for size, value in collect_sorted_rows(
        grouped_distribution.agg(interpolated_percentile(Decimal(fraction)))
    ):
        assert float(value) == pytest.approx(np.quantile(groups[size], float(fraction)))


def test_rank_descending_matches_window_rank(spark):
    df = spark.range(2_000).selectExpr(
        "id", "least(id % 9, 2) AS team", "hash(id) % 40 AS v"
    )
    team_window = Window.partitionBy("team")
    expected_df = df.select(
        "id",
        F.rank().over(team_window.orderBy(F.desc("v"))),
        F.count("*").over(team_window),
    )
    ranked_df = rank_descending(df, ["team"], {"v": "rank"})
    assert collect_sorted_rows(
        ranked_df, "id", "rank", "group_size"
    ) == collect_sorted_rows(expected_df)


def test_scaler_stats_use_exact_median_and_population_stddev(spark):
    rows = [(value, 5, None) for value in (1, 2, 3, 10, None)]
    columns = ["varied", "constant", "absent"]
    stats = fit_scaler_stats(
        table(spark, "varied int, constant int, absent int", rows), columns
    )
    imputed_values = np.array([1, 2, 3, 10, 2.5])
    varied_stats = stats["varied"]
    assert (
        varied_stats.median,
        varied_stats.mean,
        varied_stats.deviation,
    ) == pytest.approx((2.5, 3.7, imputed_values.std()))
    assert collect_sorted_rows(
        spark.sql(f"SELECT {stats['constant'].z_score_sql('constant')}")
    ) == [(0,)]
    assert "absent" not in stats


def test_merge_replaces_whole_rows_and_is_idempotent(spark):
    target_df = table(spark, "k string, v int", [("a", 1), ("b", 2)])
    source_df = table(spark, "k string, v int", [("b", None), ("c", 3)])
    merged_df = merge(target_df, source_df, ["k"])
    assert collect_sorted_rows(merged_df) == [
        ("a", 1, "kept"),
        ("b", None, "updated"),
        ("c", 3, "inserted"),
    ]
    assert collect_sorted_rows(
        merge(merged_df, source_df, ["k"]), "k", "v"
    ) == collect_sorted_rows(merged_df, "k", "v")


def test_only_newer_version_supersedes_stored_row(spark):
    stored_rows = [("a", 5, 1), ("b", 5, 2), ("c", None, 3), ("d", 5, 4)]
    incoming_rows = [("a", 4), ("b", 6), ("b", 1), ("c", -9), ("d", 5), ("e", None)]
    latest_df = resolve_latest_versions(
        table(spark, "k string, version int, id int", stored_rows),
        table(spark, "k string, version int", incoming_rows),
        ["k"],
        precedence=["version"],
        inherited=["id"],
    )
    newer_rows = collect_sorted_rows(latest_df.filter("is_newer"), "k", "version", "id")
    assert latest_df.count() == 5 and newer_rows == [
        ("b", 6, 2),
        ("c", -9, 3),
        ("e", None, None),
    ]


def test_get_latest_records_returns_one_whole_row_per_key(spark):
    df = table(
        spark, "v int, k int, version int", [(7, 1, 1), (None, 1, 2), (9, 1, None)]
    )
    assert collect_sorted_rows(get_latest_records(df, ["k"], ["version"])) == [
        (None, 1, 2)
    ]


def test_broadcast_if_small_respects_threshold_without_truncating(spark):
    def is_broadcast(summary_df):
        joined_df = spark.range(100).join(summary_df, "id")
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    small_df, large_df = (
        broadcast_if_small(spark.range(count), max_rows=10) for count in (10, 11)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast(small_df) and not is_broadcast(large_df)
    assert large_df.count() == 11


def test_defaults_apply_only_to_missing_flag_and_timestamp_columns(spark):
    now = datetime(2024, 3, 16, 2)
    assert collect_sorted_rows(
        apply_defaults(spark.range(1), ANOMALIES.columns, now)
    ) == [(0, False, now)]
    flagged_df = spark.range(1).withColumn("is_anomaly", F.lit(True))
    assert collect_sorted_rows(apply_defaults(flagged_df, ANOMALIES.columns, now)) == [
        (0, True, now)
    ]


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
