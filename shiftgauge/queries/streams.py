"""Dry runs of the streaming jobs. Each replays a whole stored feed and returns the output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftgauge.kpis import HEADLINE_KPIS, KPI_NAMES
from shiftgauge.models.forecasts import forecast
from shiftgauge.plans.rollups import roll_up_team_days
from shiftgauge.queries.rehearsal import sandbox_for_loads
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.streaming import alerts, ingest, monitors
from shiftgauge.tables import (
    AGENT_BOARD,
    DIMENSIONS,
    EVENT_HISTORY,
    EVENTS,
    FACT_IDS,
    FACTS,
    FEED_HEALTH,
    FORECAST_BREACHES,
    LANDING_ROWS,
    LIVE_RISK_SCORES,
    OPEN_ALERTS,
    PREDICTIONS,
    REJECTED_EVENTS,
    TEAM_DAYS,
    Table,
)


def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all events and return the fact table with the source event ID of each changed row."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS, copy=[FACTS])
    ingest.ingest_events(
        sandbox, source.read_stream(EVENTS), roll_up=False
    ).awaitTermination()
    return sandbox.read(FACTS, lineage=True).select(*FACT_IDS, *KPI_NAMES, "event_id")


def batch_and_stream_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load files and events into one fact table concurrently and return the daily team rollup."""
    source = Warehouse(spark, data_dir)
    sandbox = sandbox_for_loads(source)
    query = ingest.ingest_events(sandbox, source.read_stream(EVENTS))
    try:
        ingest.load_landing_batch(sandbox, source.read(LANDING_ROWS), "all")
    finally:
        query.awaitTermination()
    return sandbox.read(TEAM_DAYS, lineage=True).select(
        *TEAM_DAYS.columns, "agent_count"
    )


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landing rows into an empty fact table and return the daily team rollup."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS)
    ingest.ingest_landing(sandbox, source.read_stream(LANDING_ROWS)).awaitTermination()
    return sandbox.read_or_empty(TEAM_DAYS, lineage=True).drop("merge_action")


def stream_decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed history of agent-day versions, with one row per distinct valid event."""
    return _replay_events(spark, data_dir, ingest.record_history, EVENT_HISTORY)


def stream_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated dead-letter events with their rejection reasons."""
    rejected = _replay_events(
        spark, data_dir, ingest.record_dead_letters, REJECTED_EVENTS
    )
    return rejected.select("event_id", "received_at", "reason", "payload")


def stream_hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly volume, redelivery and lateness metrics for the event stream."""
    return _replay_events(spark, data_dir, monitors.watch_feed_health, FEED_HEALTH)


def stream_agent_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's most recent day and running totals."""
    return _replay_events(spark, data_dir, monitors.keep_agent_board, AGENT_BOARD)


def stream_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open alerts: agent-days whose latest event is at or below low-performance cutoffs."""
    return _replay_events(spark, data_dir, alerts.raise_risk_alerts, OPEN_ALERTS)


def stream_risk_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score streamed agent-days with a random forest risk model trained on the stored facts."""
    return _replay_events(spark, data_dir, alerts.score_live_risk, LIVE_RISK_SCORES)


def stream_forecast_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streamed team KPIs that fall outside this week's forecast bounds."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=DIMENSIONS)
    sandbox.replace(
        PREDICTIONS, forecast(roll_up_team_days(source.read(FACTS)), HEADLINE_KPIS)
    )
    alerts.watch_forecast_bounds(sandbox, source.read_stream(EVENTS)).awaitTermination()
    return sandbox.read_or_empty(FORECAST_BREACHES)


def _replay_events(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    result: Table,
) -> DataFrame:
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(borrow=[*DIMENSIONS, FACTS])
    start(sandbox, source.read_stream(EVENTS)).awaitTermination()
    return sandbox.read_or_empty(result)
