"""Labeling rule for agent risk: a day is weak if both resolution and CSAT are low."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.kpis import CSAT, RESOLUTION
from shiftgauge.operators.execution import broadcast_if_small
from shiftgauge.operators.percentiles import distribution, interpolated_percentile

# A value is low if it is at or below this quantile of its peer group.
WEAK_DAY_QUANTILE = Decimal("0.2")

BY_CHANNEL = ("channel_id",)
BY_CHANNEL_AND_DAY = ("channel_id", "date_id")


def compute_weak_day_cutoffs(
    facts: DataFrame,
    group_columns: Sequence[str] = BY_CHANNEL,
    quantile: Decimal = WEAK_DAY_QUANTILE,
) -> DataFrame:
    """Compute `peer_count` and the exact resolution and CSAT percentiles per peer group.

    The cutoffs are decimals, so floating-point error cannot misclassify a value equal to a cutoff.
    """
    is_csat = F.col("column") == CSAT.name
    return (
        distribution(facts, group_columns, [RESOLUTION.name, CSAT.name])
        .groupBy(*group_columns)
        .agg(
            F.sum(F.when(is_csat, F.col("weight"))).alias("peer_count"),
            interpolated_percentile(quantile, RESOLUTION.name).alias(
                "resolution_cutoff"
            ),
            interpolated_percentile(quantile, CSAT.name).alias("csat_cutoff"),
        )
    )


def apply_cutoffs(
    agent_days: DataFrame, cutoffs: DataFrame, group_columns: Sequence[str] = BY_CHANNEL
) -> DataFrame:
    """Add `peer_count` and `risk_label`: 1 at or below both cutoffs, 0 otherwise or if none exist."""
    is_weak = (F.col(RESOLUTION.name) <= F.col("resolution_cutoff")) & (
        F.col(CSAT.name) <= F.col("csat_cutoff")
    )
    return agent_days.join(cutoffs, list(group_columns), "left").select(
        *agent_days.columns,
        "peer_count",
        F.when(is_weak, 1).otherwise(0).alias("risk_label")
    )


def label_weak_days(
    facts: DataFrame, group_columns: Sequence[str] = BY_CHANNEL
) -> DataFrame:
    """Label each fact using the 20th-percentile cutoffs of its peer group."""
    return apply_cutoffs(
        facts,
        broadcast_if_small(compute_weak_day_cutoffs(facts, group_columns)),
        group_columns,
    )
