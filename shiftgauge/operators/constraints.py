"""Relational constraint checks and column defaults, implemented as DataFrame queries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, TimestampNTZType

from shiftgauge.functions.dates import timestamp_ntz_literal, utc_now
from shiftgauge.functions.logic import all_matching_labels, any_of
from shiftgauge.operators.execution import broadcast_if_small


@dataclass(frozen=True)
class UnknownIds:
    """Foreign key values in a DataFrame that are missing from a dimension.

    Can replace the dimension when validating that same DataFrame.
    """

    ids: DataFrame

    @classmethod
    def among(cls, df: DataFrame, column: str, parent: DataFrame) -> "UnknownIds":
        """Find the ids in `column` that are missing from `parent`.

        Only distinct ids are shuffled. The result is usually small enough to broadcast.
        """
        distinct_ids = df.select(column).dropna().distinct()
        return cls(
            broadcast_if_small(
                distinct_ids.join(parent.select(column), column, "left_anti")
            )
        )


Parents = Mapping[str, DataFrame | UnknownIds]


def find_violations(
    df: DataFrame, rules: Mapping[str, Column], rule_col: str
) -> DataFrame:
    """Return one row per input row and violated rule, with the rule name in `rule_col`.

    Each rule is a condition that is true on violation. Valid rows are filtered out first, so
    only the few invalid rows are exploded.
    """
    return df.filter(any_of(rules.values())).withColumn(
        rule_col, F.explode(all_matching_labels(rules))
    )


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their `row_count` and any extra aggregates."""
    key_counts = df.groupBy(*key).agg(F.count("*").alias("row_count"), *extra_aggs)
    return key_counts.filter(F.col("row_count") > 1)


def look_up_parents(
    df: DataFrame, parents: Parents
) -> tuple[DataFrame, dict[str, Column]]:
    """Left join each foreign key column to its dimension or `UnknownIds` in `parents`.

    Returns the joined DataFrame and, per column, a condition that is true where the id is
    non-null but missing from the dimension.

    Null ids are salted with a hash of the first column, as they would otherwise all go to one task
    when a dimension is too large to broadcast. Salting also stops later steps from reusing the
    join's partitioning, which would prevent Spark from splitting partitions skewed by hot keys.
    """
    salt = F.xxhash64(df.columns[0])
    unknown_id_conditions = {}
    for column, parent in parents.items():
        lookup_col = f"listed_{column}"
        is_unknown_ids = isinstance(parent, UnknownIds)
        lookup_df = (parent.ids if is_unknown_ids else parent).selectExpr(
            f"{column} AS {lookup_col}"
        )
        df = df.join(
            lookup_df, F.coalesce(column, salt) == lookup_df[lookup_col], "left"
        )
        null_check = "IS NOT NULL" if is_unknown_ids else "IS NULL"
        unknown_id_conditions[column] = F.expr(
            f"{column} IS NOT NULL AND {lookup_col} {null_check}"
        )
    return df, unknown_id_conditions


def apply_defaults(
    df: DataFrame, column_types: Mapping[str, DataType], now: datetime | None = None
) -> DataFrame:
    """Add missing timestamp and boolean columns from `column_types`, set to `now` and false."""
    defaults = {
        TimestampNTZType(): timestamp_ntz_literal(now or utc_now()),
        BooleanType(): F.lit(False),
    }
    return df.withColumns(
        {
            name: defaults[data_type]
            for name, data_type in column_types.items()
            if name not in df.columns and data_type in defaults
        }
    )
