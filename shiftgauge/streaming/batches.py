"""A `foreachBatch` stream runner and idempotent write helpers for micro-batch handlers."""

from collections.abc import Callable, Collection
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftgauge.operators.execution import (
    cached,
    checkpoint_with_metrics,
    distinct_values,
)
from shiftgauge.operators.merge import resolve_latest_versions, filter_by_batch_keys
from shiftgauge.plans.conform import EVENT_TIME_ORDER, conform_events, get_latest_events
from shiftgauge.session import PLAN_SETTINGS
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import AGENT_DAY_KEY, EVENT_HISTORY, FACTS, Table

BATCHES_PER_COMPACTION = 240

BatchHandler = Callable[[Warehouse, DataFrame, int], None]


def start_stream(
    warehouse: Warehouse,
    source: DataFrame,
    name: str,
    handler: BatchHandler,
    interval: str | None,
    tables_to_compact: Collection[Table] = (),
) -> StreamingQuery:
    """Start a stream that calls `handler(warehouse, batch, batch_id)` for each micro-batch.

    With an `interval` such as `"1 minute"`, the stream runs until it is stopped. Without one, it
    processes the available data and terminates. It is checkpointed in the warehouse under `name`,
    so a restart resumes where it left off. `tables_to_compact` are compacted every
    `BATCHES_PER_COMPACTION` batches.
    """

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        # Each stream runs in its own session, so these settings do not affect other queries.
        session = batch.sparkSession
        for key, value in PLAN_SETTINGS.items():
            session.conf.set(key, session.conf.get(key, value))
        handler(replace(warehouse, spark=session), batch, batch_id)
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in tables_to_compact:
                warehouse.compact(table)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        source.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", warehouse.folder(f"checkpoints/{name}"))
        .trigger(**trigger)
        .start()
    )


def define_latest_events_table(stream_name: str) -> Table:
    """Define a stream's state table, which holds the latest event per agent-day."""
    return replace(
        EVENT_HISTORY, name=f"{stream_name}_winners", revised_by=AGENT_DAY_KEY
    )


def get_latest_batch_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Return a batch's latest valid event per agent-day, validated against current dimensions."""
    return get_latest_events(conform_events(events, warehouse.parents(FACTS)))


def upsert_latest_events(
    warehouse: Warehouse, table: Table, latest_events: DataFrame
) -> list[int]:
    """Upsert events that are new or newer than the stored version. Return the batch's date ids."""
    latest_events, metrics = checkpoint_with_metrics(
        latest_events.select(*table.schema(lineage=True).names),
        rows=F.count("*"),
        date_ids=F.collect_set("date_id"),
    )
    with warehouse.turn_at(table):
        stored = warehouse.read_partitions(table, metrics["date_ids"])
        previous = filter_by_batch_keys(
            stored, latest_events, AGENT_DAY_KEY, metrics["rows"]
        )
        upserts = resolve_latest_versions(
            previous, latest_events, AGENT_DAY_KEY, EVENT_TIME_ORDER
        ).filter("is_newer")
        warehouse.revise(table, upserts, metrics["rows"])
    return metrics["date_ids"]


def append_new_events(warehouse: Warehouse, table: Table, events: DataFrame) -> None:
    """Deduplicate the events and append those not already in the table.

    Duplicates are identical and so share a partition; only the batch's partitions are scanned.
    """
    with cached(events.distinct()) as deduped:
        stored = warehouse.read_partitions(
            table, distinct_values(deduped, table.partition_by)
        )
        warehouse.append(table, deduped.join(stored, "event_id", "left_anti"))
