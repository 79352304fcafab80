"""Median imputation and z-score standardization.

MLlib's `Imputer` uses an approximate median and its `StandardScaler` uses the sample standard
deviation. These functions use the exact median and the population standard deviation.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from shiftgauge.operators.percentiles import distribution, interpolated_percentile

# A constant column whose non-null count gives the total row count.
_GLOBAL_GROUP_KEY = "every_row"


@dataclass(frozen=True)
class ScalerStats:
    """A column's median, and its mean and standard deviation after median imputation."""

    median: float
    mean: float
    deviation: float

    def z_score_sql(self, column: str) -> str:
        """Return SQL that imputes and standardizes the column. A constant column yields 0."""
        if self.deviation == 0:
            return "0D"
        imputed = f"coalesce(double(`{column}`), {self.median!r}D)"
        return f"({imputed} - ({self.mean!r}D)) / {self.deviation!r}D"


def fit_scaler_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute global scaler statistics for integer or two-decimal columns in a single scan.

    All-null columns are omitted from the result.
    """
    value = F.col("value").cast("decimal(12,2)")
    weight = F.col("weight")
    summary_df = (
        distribution(
            df.withColumn(_GLOBAL_GROUP_KEY, F.lit(0)),
            [],
            [*columns, _GLOBAL_GROUP_KEY],
        )
        .groupBy("column")
        .agg(
            interpolated_percentile(Decimal("0.5")).alias("median"),
            F.sum(weight).alias("value_count"),
            F.sum(value * weight).alias("value_sum"),
            F.sum(value * value * weight).alias("square_sum"),
        )
    )
    summaries = {summary["column"]: summary for summary in summary_df.collect()}
    populated_cols = [name for name in columns if name in summaries]
    return {
        name: _compute_scaler_stats(
            summaries[name], summaries[_GLOBAL_GROUP_KEY].value_count
        )
        for name in populated_cols
    }


def _compute_scaler_stats(summary: Row, row_count: int) -> ScalerStats:
    median = Fraction(summary.median)
    null_count = row_count - summary.value_count
    mean = (Fraction(summary.value_sum) + null_count * median) / row_count
    variance = (
        Fraction(summary.square_sum) + null_count * median**2
    ) / row_count - mean**2
    return ScalerStats(float(median), float(mean), math.sqrt(variance))


def build_z_score_exprs(
    stats: Mapping[str, ScalerStats], columns: Sequence[str]
) -> list[str]:
    """Build SQL to impute and standardize each column as `z_<column>`, or null without stats."""
    return [
        f"{stats[name].z_score_sql(name) if name in stats else 'double(NULL)'} AS z_{name}"
        for name in columns
    ]


def standardize_per_group(
    daily_df: DataFrame, by: str, columns: Sequence[str], min_points: int
) -> DataFrame:
    """Impute and standardize columns within each group. Expects one row per group and day.

    Statistics are computed only from rows flagged `is_history`. Adds the array `scaled`, with one
    struct per column that has at least `min_points` non-null values in those rows. Each struct
    holds the column's `name` and `median`, and the row's `filled_value`, `was_filled` and
    `z_score`. Groups with no qualifying column are dropped.
    """

    def build_history_agg(agg_func: str, expr: str) -> str:
        return (
            f"{agg_func}(if(is_history, double({expr}), NULL)) OVER (PARTITION BY {by})"
        )

    medians, z_scores, structs = {}, {}, []
    for name in columns:
        has_min_points = f"{build_history_agg('count', name)} >= {min_points}"
        imputed = f"coalesce(double({name}), median_{name})"
        mean = build_history_agg("avg", imputed)
        stddev = build_history_agg("stddev_pop", imputed)
        medians[f"median_{name}"] = F.expr(
            f"if({has_min_points}, {build_history_agg('median', name)}, NULL)"
        )
        z_scores[f"z_{name}"] = F.expr(
            f"coalesce(try_divide({imputed} - {mean}, {stddev}), 0)"
        )
        structs.append(
            f"struct('{name}' AS name, median_{name} AS median, {imputed} AS filled_value, "
            f"{name} IS NULL AS was_filled, z_{name} AS z_score)"
        )
    scaled = F.expr(
        f"filter(array({', '.join(structs)}), entry -> entry.median IS NOT NULL)"
    )
    eligible_df = daily_df.withColumns(medians).dropna(how="all", subset=list(medians))
    return eligible_df.withColumns(z_scores).select(
        *daily_df.columns, scaled.alias("scaled")
    )
