"""Row numbering and running totals that avoid moving a whole table or group to one partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.operators.execution import checkpoint

SLICE_COLUMN = "slice_no"

_ID_BUCKETS = 65_536
_MAX_ID = 2**63 - 2


def range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Split rows into evenly sized range partitions and store the partition id in `slice_no`.

    A large group spans several partitions, so ordered computations can run per partition and then
    carry one summary row between partitions. Range boundaries are sampled, so the result is
    checkpointed to keep them stable across readers and after executor loss.
    """
    return checkpoint(
        df.repartitionByRange(*order).withColumn(SLICE_COLUMN, F.spark_partition_id())
    )


def number_rows(
    df: DataFrame, order: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Number rows `after + 1`, `after + 2`, ... in the given order, using one shuffle.

    Rows get consecutive ids within each partition, which are then shifted by an offset derived
    from the partition sizes.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = checkpoint(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                id_col: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        indexed_df.groupBy(SLICE_COLUMN).agg(F.min(id_col), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=after + 1)
    offsets = [0] * (partition_stats[-1][SLICE_COLUMN] + 1 if partition_stats else 1)
    for (partition_id, min_id, _), start in zip(partition_stats, starts):
        offsets[partition_id] = start - min_id
    return indexed_df.withColumn(
        id_col, F.col(id_col) + F.lit(offsets)[F.col(SLICE_COLUMN)]
    ).drop(SLICE_COLUMN)


def ids_needed(row_count: int) -> int:
    """Return the size of the id range that `assign_fresh_ids` needs for `row_count` rows."""
    return (2 * row_count // _ID_BUCKETS + 64) * _ID_BUCKETS


def find_unused_id_range(df: DataFrame, id_col: str, min_size: int) -> tuple[int, int]:
    """Return the inclusive bounds of an unused range of at least `min_size` ids.

    Prefers the range above the column's maximum. If that is too small, splits the 64-bit range
    into 4,096 buckets and uses the widest gap between values in different buckets.
    """
    buckets = (
        df.groupBy(F.shiftright(id_col, 52))
        .agg(F.min(id_col), F.max(id_col))
        .dropna()
        .collect()
    )
    min_ids = sorted(bucket[1] for bucket in buckets)
    max_ids = sorted(bucket[2] for bucket in buckets)
    upper_range = (max_ids[-1] + 1 if max_ids else 1, _MAX_ID)
    if upper_range[1] - upper_range[0] >= min_size:
        return upper_range
    gaps = [
        (high + 1, low - 1)
        for high, low in zip([min(min_ids[0], 0), *max_ids], min_ids)
    ]
    first, last = max(gaps, key=lambda gap: gap[1] - gap[0])
    if last - first < min_size:
        raise OverflowError(f"No {min_size} consecutive values of {id_col} are free.")
    return first, last


def assign_fresh_ids(
    df: DataFrame, key: Sequence[str], id_col: str, id_range: range
) -> DataFrame:
    """Assign unique, non-consecutive surrogate ids to rows with distinct keys.

    Size `id_range` with `ids_needed`. Keys are hashed into buckets, and ids within a bucket
    increase by the bucket count. This needs no extra pass, avoids the collisions of hash-based
    ids, and is deterministic across retries.
    """
    bucket = F.pmod(F.xxhash64(*key), F.lit(_ID_BUCKETS))
    row_index = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(*key)).cast("bigint") - 1
    )
    new_id = id_range.start + bucket + row_index * _ID_BUCKETS
    overflow_error = F.raise_error(f"The ids reserved for {id_col} are used up.")
    return df.withColumn(id_col, new_id).withColumn(
        id_col,
        F.when(F.col(id_col) < id_range.stop, F.col(id_col)).otherwise(overflow_error),
    )


def ntile_from_row_number(
    row_number: Column, row_count: int, num_buckets: int
) -> Column:
    """Map a 1-based row number to a 1-based bucket, with extra rows going to the first buckets.

    Computes `ntile` arithmetically, since `ntile` over a whole table runs in a single task.
    """
    bucket_size, remainder = divmod(row_count, num_buckets)
    index = row_number - 1
    large_bucket = F.call_function("div", index, F.lit(bucket_size + 1))
    small_bucket = F.call_function("div", index - remainder, F.lit(max(bucket_size, 1)))
    return (
        F.when(index < remainder * (bucket_size + 1), large_bucket).otherwise(
            small_bucket
        )
        + 1
    )


def running_totals(counts: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Add `before` (sum of `weight` over preceding rows) and `total` (over all rows) per group.

    Each group is a single window partition, so use this only when group size is bounded.
    """
    group_window = Window.partitionBy(*by)
    running_window = group_window.orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weight = F.col("weight")
    return counts.withColumns(
        {
            "before": F.sum(weight).over(running_window) - weight,
            "total": F.sum(weight).over(group_window),
        }
    )


def sliced_running_totals(
    counts: DataFrame, by: Sequence[str], order: str
) -> DataFrame:
    """Compute `running_totals` for groups of any size, using range partitioning."""
    partition_cols = [*by, SLICE_COLUMN]
    partitioned_df = range_partition(counts, [*by, order])
    partition_weights = partitioned_df.groupBy(*partition_cols).agg(
        F.sum("weight").alias("weight")
    )
    offsets = running_totals(partition_weights, by, SLICE_COLUMN).select(
        *partition_cols, F.col("before").alias("carried"), "total"
    )
    return (
        running_totals(partitioned_df, partition_cols, order)
        .drop("total")
        .join(offsets, partition_cols)
        .withColumn("before", F.col("before") + F.col("carried"))
        .drop(SLICE_COLUMN, "carried")
    )
