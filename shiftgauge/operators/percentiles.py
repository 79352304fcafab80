"""Exact percentiles and ranks from value counts.

Counting each distinct value benefits from partial aggregation before the shuffle. Only the
aggregated counts are sorted, so this scales to groups with any number of rows.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shiftgauge.operators.ordering import running_totals, sliced_running_totals
from shiftgauge.operators.reshape import melt

# Decimals up to this precision have under two million values, which fit in one window partition.
_MAX_NARROW_PRECISION = 6


def distribution(df: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Build a frequency table with one row per group, `column` and distinct non-null `value`.

    `weight` counts the rows with that value, `before` the rows with a smaller value, and `total`
    all rows with a non-null value.
    """
    counts = (
        melt(df, by, columns, "column", "value")
        .groupBy(*by, "column", "value")
        .agg(F.count("*").alias("weight"))
    )
    value_type = counts.schema["value"].dataType
    is_low_precision = (
        isinstance(value_type, DecimalType)
        and value_type.precision <= _MAX_NARROW_PRECISION
    )
    add_running_totals = running_totals if is_low_precision else sliced_running_totals
    return add_running_totals(counts, [*by, "column"], "value")


def interpolated_percentile(quantile: Decimal, column: str | None = None) -> Column:
    """Build an aggregate expression for a linearly interpolated percentile of a `distribution`.

    Computes the value at position `quantile * (n - 1)` using decimal arithmetic. If `column` is
    given, only that column's rows are used.
    """
    position = (F.col("total") - 1) * F.lit(quantile)
    if column is not None:
        position = F.when(F.col("column") == column, position)
    low = F.max(F.when(F.col("before") <= F.floor(position), F.col("value")))
    high = F.max(F.when(F.col("before") <= F.ceil(position), F.col("value")))
    return low + (high - low) * F.max(position % 1)


def rank_descending(
    df: DataFrame, by: Sequence[str], rank_cols: Mapping[str, str]
) -> DataFrame:
    """Rank rows within each group by descending value. Ties share a rank and leave a gap.

    `rank_cols` maps each value column to its output rank column. Also adds `group_size`.
    Values must not be null.
    """
    distribution_df = distribution(df, by, list(rank_cols))
    rank = F.col("total") - F.col("before") - F.col("weight") + 1
    for value_col, rank_col in rank_cols.items():
        ranked_values = distribution_df.filter(F.col("column") == value_col).select(
            *by,
            F.col("value").alias(value_col),
            rank.alias(rank_col),
            F.col("total").alias("group_size"),
        )
        df = df.drop("group_size").join(ranked_values, [*by, value_col], "left")
    return df
