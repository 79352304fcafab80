"""Reshape DataFrames between wide and long formats."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def melt(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str,
    value_name: str,
) -> DataFrame:
    """Unpivot `value_cols` to long format, dropping null values."""
    return df.unpivot(list(id_cols), list(value_cols), var_name, value_name).filter(
        F.col(value_name).isNotNull()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_key(df: DataFrame, key: str) -> DataFrame:
    """Sum every non-key column by key, returning 0 where all values are null."""
    sums = [F.zeroifnull(F.sum(name)).alias(name) for name in df.columns if name != key]
    return df.groupBy(key).agg(*sums)
