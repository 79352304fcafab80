"""Streams that check live agent-days against cutoffs and models fitted on the stored facts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shiftgauge.functions.dates import day_of
from shiftgauge.models.forecasts import bound_breaches
from shiftgauge.models.risk_forest import RiskForest
from shiftgauge.operators.execution import broadcast_if_small
from shiftgauge.plans.rollups import roll_up_team_days
from shiftgauge.plans.weak_days import apply_cutoffs, compute_weak_day_cutoffs
from shiftgauge.sources.files import write_once
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.streaming.batches import (
    get_latest_batch_events,
    upsert_latest_events,
    start_stream,
    define_latest_events_table,
)
from shiftgauge.tables import (
    FACTS,
    FORECAST_BREACHES,
    LIVE_RISK_SCORES,
    OPEN_ALERTS,
    PREDICTIONS,
)


def raise_risk_alerts(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `open_risk_alerts`: the agent-days whose latest version is labelled weak.

    An alert is deleted when a newer version is no longer weak. Cutoffs are computed from the stored
    facts when the stream first starts and are never updated by events.
    """
    name = "risk_alerts"
    state_table = define_latest_events_table(name)
    cutoffs = _get_or_create_cutoff_snapshot(warehouse, name)

    def apply_batch(warehouse: Warehouse, batch: DataFrame, _batch_id: int) -> None:
        date_ids = upsert_latest_events(
            warehouse, state_table, get_latest_batch_events(warehouse, batch)
        )
        labelled = apply_cutoffs(
            warehouse.read_partitions(state_table, date_ids), cutoffs
        )
        warehouse.mirror(OPEN_ALERTS, date_ids, labelled.filter("risk_label = 1"))

    return start_stream(
        warehouse, events, name, apply_batch, interval, [state_table, OPEN_ALERTS]
    )


def score_live_risk(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_risk_scores`: the risk model's score for each agent-day's latest version.

    The model is trained on the stored facts at the first start and saved for reuse on restarts.
    """
    name = "risk_scoring"
    cutoffs = _get_or_create_cutoff_snapshot(warehouse, name)
    model_path = write_once(
        warehouse.spark,
        warehouse.folder(f"models/{name}/forest"),
        lambda path: RiskForest.train(
            apply_cutoffs(warehouse.read(FACTS), cutoffs)
        ).save(path),
    )
    model = RiskForest.load(model_path)

    def apply_batch(warehouse: Warehouse, batch: DataFrame, _batch_id: int) -> None:
        labelled = apply_cutoffs(get_latest_batch_events(warehouse, batch), cutoffs)
        scored = model.score(labelled.withColumnRenamed("risk_label", "rule_label"))
        upsert_latest_events(warehouse, LIVE_RISK_SCORES, scored)

    return start_stream(
        warehouse, events, name, apply_batch, interval, [LIVE_RISK_SCORES]
    )


def watch_forecast_bounds(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_forecast_breaches`: live team means outside the stored forecast's bounds.

    Live means are computed from events only. A breach is deleted if later events resolve it.
    """
    name = "forecast_breaches"
    state_table = define_latest_events_table(name)

    def apply_batch(warehouse: Warehouse, batch: DataFrame, _batch_id: int) -> None:
        date_ids = upsert_latest_events(
            warehouse, state_table, get_latest_batch_events(warehouse, batch)
        )
        live_team_days = roll_up_team_days(
            warehouse.read_partitions(state_table, date_ids)
        )
        breaches = bound_breaches(live_team_days, warehouse.read(PREDICTIONS))
        warehouse.mirror(FORECAST_BREACHES, list(map(day_of, date_ids)), breaches)

    tables_to_compact = [state_table, FORECAST_BREACHES]
    return start_stream(
        warehouse, events, name, apply_batch, interval, tables_to_compact
    )


def _get_or_create_cutoff_snapshot(warehouse: Warehouse, stream_name: str) -> DataFrame:
    path = write_once(
        warehouse.spark,
        warehouse.folder(f"models/{stream_name}/cutoffs"),
        lambda path: compute_weak_day_cutoffs(warehouse.read(FACTS)).write.parquet(
            path
        ),
    )
    return broadcast_if_small(warehouse.spark.read.parquet(path))
