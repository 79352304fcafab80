"""Exact KPI aggregations and comparisons against targets."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shiftgauge.kpis import HEADLINE_KPIS, ITEMS, Kpi


def exact_mean(kpi: Kpi) -> Column:
    """Return the high-precision mean of a fact KPI's non-null values, avoiding double rounding.

    Spark's `avg` rounds to six decimals first, which can push the mean of a large group across a
    rounding boundary.
    """
    return F.expr(_mean_sql(kpi))


def team_measure(kpi: Kpi) -> Column:
    """Aggregate the KPI over facts, using its column name and type from the team-day table."""
    measure = _sum_sql(kpi) if kpi.summed else _mean_sql(kpi)
    return F.expr(
        f"CAST({measure} AS {kpi.team_type.simpleString()}) AS {kpi.team_name}"
    )


def kpi_means(kpis: Sequence[Kpi] = HEADLINE_KPIS) -> list[Column]:
    """Return the unrounded mean of each KPI, aliased to its team-level column name."""
    return [F.expr(f"double({_mean_sql(kpi)}) AS {kpi.team_name}") for kpi in kpis]


def headline_subtotals() -> list[Column]:
    """Return partial sums and counts over facts for `headline_totals` to roll up to any grain."""
    subtotals = [
        "count(*) AS fact_rows",
        f"{_sum_sql(ITEMS)} AS total_items",
        *[f"{_sum_sql(kpi)} AS {kpi.name}_sum" for kpi in HEADLINE_KPIS],
        *[f"count({kpi.name}) AS {kpi.name}_count" for kpi in HEADLINE_KPIS],
    ]
    return list(map(F.expr, subtotals))


def headline_totals() -> list[Column]:
    """Roll up `headline_subtotals` into a fact count, item total and per-fact headline means."""
    totals = ["sum(fact_rows) AS fact_rows", "sum(total_items) AS total_items"]
    for kpi in HEADLINE_KPIS:
        mean = _ratio_sql(f"sum({kpi.name}_sum)", f"sum({kpi.name}_count)")
        totals.append(f"double({mean}) AS {kpi.team_name}")
    return list(map(F.expr, totals))


def meets_threshold(
    value: Column, threshold: Column, higher_is_better: Column
) -> Column:
    """Return whether the value is at least as good as the threshold; null if any input is null."""
    return F.when(higher_is_better, value >= threshold).when(
        ~higher_is_better, value <= threshold
    )


def _sum_sql(kpi: Kpi) -> str:
    """Build SQL that sums the KPI, widening decimals to avoid overflow.

    `sum` adds ten digits of precision, too few for a trillion `decimal(3,2)` values. Starting at
    precision 8 leaves enough room and still lets Spark accumulate in 64-bit integers.
    """
    return (
        f"sum({kpi.name})"
        if kpi.is_integer
        else f"sum(CAST({kpi.name} AS decimal(8,2)))"
    )


def _mean_sql(kpi: Kpi) -> str:
    return _ratio_sql(_sum_sql(kpi), f"count({kpi.name})")


def _ratio_sql(total: str, count: str) -> str:
    """Build SQL for `total / count` to 19 decimal places, or null if the count is 0.

    For fewer than 10^14 values, rounding the quotient or comparing it with a target gives the same
    result as the exact fraction.
    """
    return f"try_divide(CAST({total} AS decimal(21,2)), {count})"
