"""Single-pass approximate aggregates over the facts, using mergeable sketches with known error."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.dates import full_date
from shiftgauge.kpis import CSAT, KPI_NAMES, RESOLUTION
from shiftgauge.plans.weak_days import WEAK_DAY_QUANTILE

# 2^14 HyperLogLog (HLL) registers give a standard error of about 0.8%.
_REGISTER_BITS = 14


def estimate_cutoffs(facts: DataFrame, accuracy: int = 5_000) -> DataFrame:
    """Estimate weak-day cutoffs per channel, with a relative rank error of about `1 / accuracy`."""
    quantile = float(WEAK_DAY_QUANTILE)
    return facts.groupBy("channel_id").agg(
        F.count("*").alias("fact_rows"),
        _approx_percentile(RESOLUTION.name, quantile, accuracy).alias(
            "resolution_cutoff"
        ),
        _approx_percentile(CSAT.name, quantile, accuracy).alias("csat_cutoff"),
    )


def estimate_team_percentiles(facts: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate p20/p50/p95 per team and KPI, with a relative rank error of about `1 / accuracy`."""
    quantiles = {"p20": 0.2, "p50": 0.5, "p95": 0.95}
    summaries = [
        F.struct(
            F.lit(name).alias("kpi_name"),
            F.count(name).alias("value_count"),
            _approx_percentile(name, list(quantiles.values()), accuracy).alias(
                "values"
            ),
        )
        for name in KPI_NAMES
    ]
    return (
        facts.groupBy("team_id")
        .agg(F.array(*summaries).alias("summaries"))
        .select("team_id", F.inline("summaries"))
        .filter(F.col("value_count") > 0)
        .withColumns(
            {name: F.col("values")[index] for index, name in enumerate(quantiles)}
        )
        .drop("values")
    )


def estimate_active_agents(
    facts: DataFrame, window_sizes: tuple[int, ...] = (7, 28)
) -> DataFrame:
    """Estimate distinct active agents per channel and day over each trailing window.

    Builds one HLL sketch per channel and day, then merges them, so each fact is read only once.
    """
    daily_sketches = facts.groupBy("channel_id", "date_id").agg(
        F.count("*").alias("agents_today"),
        F.hll_sketch_agg("agent_id", _REGISTER_BITS).alias("agents"),
    )
    window = Window.partitionBy("channel_id").orderBy(F.unix_date(full_date()))
    estimates = []
    for num_days in window_sizes:
        merged_sketch = F.hll_union_agg("agents").over(
            window.rangeBetween(1 - num_days, Window.currentRow)
        )
        estimates.append(
            F.hll_sketch_estimate(merged_sketch).alias(f"agents_{num_days}d")
        )
    return daily_sketches.select(
        "channel_id", full_date().alias("full_date"), "agents_today", *estimates
    )


def _approx_percentile(
    column: str, quantiles: float | list[float], accuracy: int
) -> Column:
    return F.percentile_approx(F.col(column).cast("double"), quantiles, accuracy)
