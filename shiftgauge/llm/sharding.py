"""Shard rows into contiguous ranges of a Hilbert curve over several metadata columns.

Adjacent points on the curve are close in every dimension, so each shard, file and row group covers
a narrow range of each column. Filters on any of them can skip most data using min/max statistics.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.operators.execution import run_concurrently
from shiftgauge.operators.ordering import (
    ntile_from_row_number,
    number_rows,
    sliced_running_totals,
)


def hilbert_shards(
    rows: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 6,
) -> DataFrame:
    """Add `shard` and `slot` (0-based position in the shard). Shard sizes differ by at most 1 row.

    Each dimension, of any orderable type, is bucketed into `2**bits` cells by exact quantiles, with
    nulls first. Rows within a cell are ordered by the tie breakers and may span shards, so frequent
    values do not cause task skew. Every row is assigned, including duplicates. All columns are
    preserved, but existing `shard` and `slot` columns are overwritten.
    """
    if not 0 < bits * len(dimensions) < 64 or num_shards < 1:
        raise ValueError(
            "There must be at least one shard, and 1 to 63 bits for all dimensions."
        )
    cells = run_concurrently(
        rows.sparkSession,
        [partial(quantile_cell, rows, name, bits) for name in dimensions],
    )

    @F.arrow_udf("long")
    def hilbert_index_udf(*coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(np.array([axis.to_numpy() for axis in coordinates]), bits)
        )

    indexed_df = rows.drop("shard", "slot").select(
        hilbert_index_udf(*cells).alias("position"),
        F.struct(*tie_breakers).alias("tie"),
        F.struct("*").alias("row"),
    )
    row_count = rows.count()
    base_size, num_larger_shards = divmod(row_count, num_shards)
    shard = ntile_from_row_number(F.col("number"), row_count, num_shards) - 1
    shard_offset = shard * base_size + F.least(shard, F.lit(num_larger_shards))
    return number_rows(indexed_df, ["position", "tie"], "number").select(
        "row.*",
        shard.cast("int").alias("shard"),
        (F.col("number") - 1 - shard_offset).alias("slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write `hilbert_shards` output as Parquet partitioned by shard, each file in Hilbert order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def shard_ranges(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each dimension's min (`low`) and max (`high`) per shard, as used for data skipping."""
    ranges = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in dimensions
    )
    return sharded_df.groupBy("shard").agg(*ranges)


def quantile_cell(rows: DataFrame, column: str, bits: int) -> Column:
    """Return the quantile bucket: floor(fraction of rows with a smaller value * `2**bits`)."""
    counts = rows.groupBy(F.col(column).alias("value")).agg(
        F.count("*").alias("weight")
    )
    cell = F.floor(F.col("before") / F.col("total") * 2**bits).alias("cell")
    lower_bounds = (
        sliced_running_totals(counts, [], "value").groupBy(cell).agg(F.min("value"))
    )
    boundaries = sorted(lower_bounds.filter(F.col("cell") > 0).collect())

    def build_search_expr(default_cell: int, candidates: list) -> Column:
        if not candidates:
            return F.lit(default_cell)
        mid = len(candidates) // 2
        cell_id, bound = candidates[mid]
        upper_expr = build_search_expr(cell_id, candidates[mid + 1 :])
        return F.when(F.col(column) >= bound, upper_expr).otherwise(
            build_search_expr(default_cell, candidates[:mid])
        )

    return build_search_expr(0, boundaries)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one row of coordinates per dimension.

    Uses the transform from Skilling, "Programming the Hilbert curve", 2004.
    """
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_upper_half = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper_half, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_upper_half, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # Interleaving the bits of the axes gives the Gray code of the index, which is decoded here.
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index
