"""Forecast each agent's share of weak days for the next week.

Training examples are built point-in-time for each historical week: the features come from the
agent's earlier weeks, and the label is the share of weak days in that week.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.dates import full_date
from shiftgauge.operators.execution import broadcast_if_small, checkpoint
from shiftgauge.plans.periods import latest_date
from shiftgauge.plans.weak_days import apply_cutoffs, compute_weak_day_cutoffs

# Lookback windows, in weeks, for the weak-day share features.
_LOOKBACKS = {"last_week": 1, "last_month": 4, "ever": -Window.unboundedPreceding}

# Smooth each share with a prior of this many days at the overall rate, so a new agent's first
# day cannot produce an extreme value.
_PRIOR_DAYS = 3

# A small ridge penalty keeps the fit well defined when the features are collinear.
_L2_PENALTY = 1e-4


def next_week_outlook(facts: DataFrame) -> DataFrame:
    """Return predicted and actual weak-day shares for the last seven days of `facts`.

    The result has one row per agent with prior history. The last week is held out from both the
    cutoff calculation and model training.
    """
    weeks_back = F.floor(F.datediff(latest_date(facts), full_date()) / 7)
    dated_facts = facts.withColumn("weeks_back", weeks_back)
    cutoffs = broadcast_if_small(
        compute_weak_day_cutoffs(dated_facts.filter(F.col("weeks_back") > 0))
    )
    weekly_counts = (
        apply_cutoffs(dated_facts, cutoffs)
        .groupBy("agent_id", "weeks_back")
        .agg(F.count("*").alias("days"), F.sum("risk_label").alias("weak_days"))
    )
    examples = checkpoint(_build_examples(weekly_counts))
    test_df = examples.filter(F.col("target_week") == 0)
    train_df = examples.filter((F.col("target_week") > 0) & (F.col("target_days") > 0))

    base_rate = (
        test_df.agg(F.try_divide(F.sum("ever_weak"), F.sum("ever_days"))).first()[0]
        or 0.0
    )
    if train_df.isEmpty():
        predictions = test_df.withColumn("prediction", F.lit(base_rate))
    else:
        regression = LinearRegression(
            labelCol="actual_share", weightCol="target_days", regParam=_L2_PENALTY
        )
        model = regression.fit(_with_features(train_df, base_rate))
        predictions = model.transform(_with_features(test_df, base_rate))
    return predictions.select(
        "agent_id",
        F.col("ever_days").alias("history_days"),
        F.col("target_days").alias("test_days"),
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0)).alias(
            "predicted_share"
        ),
        "actual_share",
    )


def _build_examples(weekly_counts: DataFrame) -> DataFrame:
    """Count days and weak days per agent in each `target_week` and its lookback windows."""
    holdout_week = weekly_counts.select("agent_id", F.lit(0).alias("weeks_back"))
    agent_window = Window.partitionBy("agent_id").orderBy(-F.col("target_week"))
    lookback_sums = {
        f"{lookback}_{measure}": F.sum(f"target_{measure}").over(
            agent_window.rangeBetween(-weeks, -1)
        )
        for lookback, weeks in _LOOKBACKS.items()
        for measure in ("days", "weak")
    }
    return (
        weekly_counts.unionByName(holdout_week, allowMissingColumns=True)
        .groupBy("agent_id", F.col("weeks_back").alias("target_week"))
        .agg(
            F.sum("days").alias("target_days"), F.sum("weak_days").alias("target_weak")
        )
        .withColumns(lookback_sums)
        .fillna(0)
        .filter(F.col("ever_days") > 0)
        .withColumn("actual_share", F.try_divide("target_weak", "target_days"))
    )


def _with_features(examples: DataFrame, base_rate: float) -> DataFrame:
    prior_weak_days = _PRIOR_DAYS * base_rate
    smoothed_shares = {
        lookback: (F.col(f"{lookback}_weak") + prior_weak_days)
        / (F.col(f"{lookback}_days") + _PRIOR_DAYS)
        for lookback in _LOOKBACKS
    }
    assembler = VectorAssembler(inputCols=list(smoothed_shares), outputCol="features")
    return assembler.transform(examples.withColumns(smoothed_shares))
