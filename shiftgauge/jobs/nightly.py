"""Nightly pipeline: load the facts, roll them up, then run the three models."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.jobs.facts import upsert_landed_rows
from shiftgauge.jobs.run_log import logged_run
from shiftgauge.jobs.scoring import (
    refresh_agent_risk,
    refresh_anomalies,
    refresh_forecasts,
)
from shiftgauge.jobs.team_days import rebuild_team_days
from shiftgauge.operators.execution import distinct_values, run_concurrently
from shiftgauge.operators.reshape import sum_by_key, union_all
from shiftgauge.plans.runs import get_completed_job_days
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import (
    AGENT_RISK,
    AGENTS,
    ANOMALIES,
    FACTS,
    PREDICTIONS,
    REJECTED_ROWS,
    RUN_LOG,
    TEAM_DAYS,
    TEAMS,
)


def run_nightly_pipeline(
    warehouse: Warehouse,
    landing_df: DataFrame,
    run_date: date,
    precedence: Sequence[str] = (),
) -> None:
    """Run the stages not yet logged as completed for `run_date`.

    The load stage ends by compacting the day's revisions. When running alongside a stream, pass
    `VERSION_TIME_ORDER` as `precedence` so file rows cannot overwrite newer events. A failed load
    or rollup aborts the pipeline. The models are independent, so they run concurrently and a
    failure in one does not stop the others.
    """

    def load_and_compact() -> int:
        result = upsert_landed_rows(
            warehouse, landing_df, f"nightly-{run_date}", precedence
        )
        warehouse.compact(FACTS)
        warehouse.compact(REJECTED_ROWS)
        return result.row_count

    etl_stages = {
        "nightly_load": load_and_compact,
        "nightly_rollup": lambda: sum(rebuild_team_days(warehouse).values()),
    }
    model_stages = {
        "nightly_anomalies": lambda: refresh_anomalies(warehouse).written,
        "nightly_agent_risk": lambda: refresh_agent_risk(warehouse, run_date).written,
        "nightly_forecasts": lambda: refresh_forecasts(warehouse).written,
    }
    run_log_df = warehouse.read_or_empty(RUN_LOG).filter(
        (F.col("run_date") == run_date)
        & F.col("job_name").isin(*etl_stages, *model_stages)
    )
    completed_stages = distinct_values(get_completed_job_days(run_log_df), "job_name")

    def run_stage(name: str, stage: Callable[[], int]) -> None:
        if name not in completed_stages:
            with logged_run(warehouse, name, [run_date]) as run:
                run.rows_loaded[run_date] = stage()

    for name, stage in etl_stages.items():
        run_stage(name, stage)
    run_concurrently(
        warehouse.spark, [partial(run_stage, *model) for model in model_stages.items()]
    )


def team_coverage(warehouse: Warehouse) -> DataFrame:
    """Return per-team counts from each table, as a completeness check after a nightly run."""
    row_count = F.count("*")
    anomalies_df = warehouse.read_or_empty(ANOMALIES)
    risk_df = warehouse.read_or_empty(AGENT_RISK).join(
        warehouse.read(AGENTS), "agent_id"
    )
    measures = {
        "fact_rows": (warehouse.read(FACTS), row_count),
        "team_days": (warehouse.read_or_empty(TEAM_DAYS), row_count),
        "anomaly_rows": (anomalies_df, row_count),
        "forecast_rows": (warehouse.read_or_empty(PREDICTIONS), row_count),
        "scored_agents": (risk_df, row_count),
        "flagged_agents": (risk_df.filter("risk_flag"), row_count),
        "flagged_days": (
            anomalies_df.filter("is_anomaly"),
            F.count_distinct("date_id"),
        ),
    }
    count_dfs = [
        df.groupBy("team_id").agg(agg_expr.alias(name))
        for name, (df, agg_expr) in measures.items()
    ]
    return sum_by_key(
        union_all([warehouse.read(TEAMS).select("team_id"), *count_dfs]), "team_id"
    )
