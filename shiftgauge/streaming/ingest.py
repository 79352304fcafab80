"""Streaming ingestion into the warehouse, and the batch file load that shares the fact table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftgauge.functions.dates import to_date_id
from shiftgauge.jobs.facts import Batch, validate_landed_rows, upsert_facts
from shiftgauge.jobs.team_days import refresh_team_days
from shiftgauge.plans.conform import (
    ROW_ID_ORDER,
    VERSION_TIME_ORDER,
    conform_events,
    is_valid,
    get_valid_events,
)
from shiftgauge.sources.landing import parse_landing_rows
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.streaming.batches import append_new_events, start_stream
from shiftgauge.tables import (
    EVENT_HISTORY,
    EVENTS,
    FACTS,
    LOADED_TABLES,
    REJECTED_EVENTS,
)


def ingest_events(
    warehouse: Warehouse,
    events: DataFrame,
    interval: str | None = None,
    roll_up: bool = True,
) -> StreamingQuery:
    """Upsert the latest valid event per agent-day into the fact table, however late it arrives.

    Invalid events go to the dead-letter table. With `roll_up`, team-days for the affected dates are
    also refreshed. With an `interval`, readers may run concurrently, so batches are append-only.
    """
    apply_batch = partial(_apply_events, roll_up=roll_up, may_rewrite=not interval)
    return start_stream(
        warehouse, events, "ingest_events", apply_batch, interval, LOADED_TABLES
    )


def ingest_landing(
    warehouse: Warehouse,
    landed: DataFrame,
    interval: str | None = None,
    precedence: tuple[str, ...] = ROW_ID_ORDER,
) -> StreamingQuery:
    """Ingest landing data as it arrives, keeping facts and team-days up to date.

    `landed` is a stream of either landing rows or raw lines from `stream_landing_files`. Bad files
    do not fail the stream. Pass `VERSION_TIME_ORDER` as `precedence` if `ingest_events` writes to
    the same fact table.
    """

    def apply_batch(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
        df = parse_landing_rows(batch) if "line" in batch.columns else batch
        load_landing_batch(
            warehouse, df, f"ingest_landing-{batch_id}", precedence, not interval
        )

    return start_stream(
        warehouse, landed, "ingest_landing", apply_batch, interval, LOADED_TABLES
    )


def load_landing_batch(
    warehouse: Warehouse,
    landed: DataFrame,
    load_id: str,
    precedence: tuple[str, ...] = VERSION_TIME_ORDER,
    may_rewrite: bool = True,
) -> None:
    """Load landing rows and refresh the affected team-days. Can run concurrently with a stream."""
    batch = validate_landed_rows(
        warehouse, landed, load_id, unattended_job="ingest_landing"
    )
    upsert_facts(warehouse, batch, precedence, may_rewrite)
    refresh_team_days(warehouse, batch.date_ids)


def record_history(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each valid event once to `event_history`, keeping all versions of an agent-day."""

    def apply_batch(warehouse: Warehouse, batch: DataFrame, _batch_id: int) -> None:
        conformed = conform_events(batch, warehouse.parents(FACTS))
        append_new_events(warehouse, EVENT_HISTORY, get_valid_events(conformed))

    return start_stream(warehouse, events, "record_history", apply_batch, interval)


def record_dead_letters(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each invalid event once to `rejected_events`. Use if `ingest_events` isn't running."""

    def apply_batch(warehouse: Warehouse, batch: DataFrame, _batch_id: int) -> None:
        _quarantine_events(warehouse, conform_events(batch, warehouse.parents(FACTS)))

    return start_stream(warehouse, events, "record_dead_letters", apply_batch, interval)


def _apply_events(
    warehouse: Warehouse,
    events: DataFrame,
    _batch_id: int,
    roll_up: bool,
    may_rewrite: bool,
) -> None:
    batch = Batch.of(conform_events(events, warehouse.parents_for(FACTS, events)))
    if batch.refused_count:
        _quarantine_events(warehouse, batch.rows)
    upsert_facts(warehouse, batch, VERSION_TIME_ORDER, may_rewrite)
    if roll_up:
        refresh_team_days(warehouse, batch.date_ids)


def _quarantine_events(warehouse: Warehouse, conformed: DataFrame) -> None:
    received_date_id = to_date_id(F.col("received_at")).alias("received_date_id")
    rejected = conformed.filter(~is_valid()).select(
        *EVENTS.columns, "reason", received_date_id
    )
    append_new_events(warehouse, REJECTED_EVENTS, rejected)
