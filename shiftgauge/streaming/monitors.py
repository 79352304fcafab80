"""Incremental streaming aggregates: feed health metrics and a board with one row per agent.

Both add each micro-batch's increments to stored totals instead of rereading history. Addition is
not idempotent, so each row records the id of the last batch applied to it, and the totals are
written before the state table that the increments were computed against.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shiftgauge.functions.dates import hour_start, seconds_between, to_date_id
from shiftgauge.kpis import REQUIRED_KPIS
from shiftgauge.operators.execution import cached, distinct_values, value_counts
from shiftgauge.operators.merge import filter_by_batch_keys
from shiftgauge.plans.conform import EVENT_TIME_ORDER
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.streaming.batches import (
    get_latest_batch_events,
    upsert_latest_events,
    start_stream,
    define_latest_events_table,
)
from shiftgauge.tables import (
    AGENT_BOARD,
    AGENT_DAY_KEY,
    FEED_HEALTH,
    SEEN_EVENTS,
    Table,
)

LATE_AFTER_SECS = 3_600
BOARD_LATEST_EVENTS = define_latest_events_table("agent_board")

# Both tables are partitioned only so that compaction can rewrite them in place. Bucketing bounds
# the partition count even if a producer sends bad timestamps, and does not limit parallelism.
_NUM_BUCKETS = 16
_FEED_COUNT_COLUMNS = ("delivery_count", "event_count", "late_count", "early_count")
_LATEST_DAY_COLUMNS = (
    "date_id",
    "team_id",
    "event_ts",
    *(kpi.name for kpi in REQUIRED_KPIS),
)


def watch_feed_health(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `hourly_feed_health`: deliveries, distinct events and delays per event hour."""
    tables_to_compact = [FEED_HEALTH]
    return start_stream(
        warehouse,
        events,
        "feed_health",
        _update_feed_health,
        interval,
        tables_to_compact,
    )


def keep_agent_board(
    warehouse: Warehouse, events: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain `live_agent_board`: each agent's latest day and running totals across all days."""
    tables_to_compact = [AGENT_BOARD, BOARD_LATEST_EVENTS]
    return start_stream(
        warehouse, events, "agent_board", _update_board, interval, tables_to_compact
    )


def _update_feed_health(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    deliveries = (
        batch.dropna(subset="event_ts")
        .groupBy("event_id", "event_ts", "received_at")
        .agg(F.count("*").alias("copies"))
        .withColumn("received_date_id", to_date_id(F.col("received_at")))
    )
    with cached(deliveries):
        received_date_ids = distinct_values(deliveries, "received_date_id")
        seen = warehouse.read_partitions(SEEN_EVENTS, received_date_ids)
        flagged = deliveries.join(
            seen.withColumn("is_new", F.lit(False)), seen.columns, "left"
        )
        events = flagged.fillna(True, "is_new")
        sum_exprs = {name: F.sum(name) for name in _FEED_COUNT_COLUMNS}
        agg_exprs = sum_exprs | {"max_delay_secs": F.max("max_delay_secs")}
        _merge_increments(
            warehouse,
            FEED_HEALTH,
            _compute_hourly_increments(events),
            batch_id,
            agg_exprs,
        )
        warehouse.append(SEEN_EVENTS, events.filter("is_new"))


def _compute_hourly_increments(events: DataFrame) -> DataFrame:
    event_ts = F.col("event_ts")
    is_new = F.col("is_new")
    delay = seconds_between(event_ts, F.col("received_at"))
    bucket = F.pmod(F.unix_date(event_ts.cast("date")), F.lit(_NUM_BUCKETS)).alias(
        "day_bucket"
    )
    return events.groupBy(bucket, hour_start(event_ts).alias("hour_start")).agg(
        F.sum("copies").alias("delivery_count"),
        F.count_if(is_new).alias("event_count"),
        F.count_if(is_new & (delay > LATE_AFTER_SECS)).alias("late_count"),
        F.count_if(is_new & (delay < 0)).alias("early_count"),
        F.max(delay).cast("double").alias("max_delay_secs"),
    )


def _update_board(warehouse: Warehouse, batch: DataFrame, batch_id: int) -> None:
    recency = F.struct("date_id", "applied_batch_id")
    agg_exprs = {
        **{name: F.max_by(name, recency) for name in _LATEST_DAY_COLUMNS},
        **{name: F.sum(name) for name in ("reported_days", "total_items")},
    }
    with cached(get_latest_batch_events(warehouse, batch)) as latest_events:
        partition_counts = value_counts(latest_events, "date_id")
        stored = warehouse.read_partitions(BOARD_LATEST_EVENTS, partition_counts)
        previous = filter_by_batch_keys(
            stored, latest_events, AGENT_DAY_KEY, sum(partition_counts.values())
        )
        _merge_increments(
            warehouse,
            AGENT_BOARD,
            _compute_board_increments(latest_events, previous),
            batch_id,
            agg_exprs,
        )
        upsert_latest_events(warehouse, BOARD_LATEST_EVENTS, latest_events)


def _compute_board_increments(
    latest_events: DataFrame, previous: DataFrame
) -> DataFrame:
    """Compute each agent's increments and latest-day values from new or updated agent-days."""
    stored = previous.select(
        *AGENT_DAY_KEY,
        F.struct(*EVENT_TIME_ORDER).alias("stored_version"),
        F.col("items_handled").cast("bigint").alias("stored_items"),
    )
    is_new_day = F.col("stored_version").isNull()
    return (
        latest_events.join(stored, list(AGENT_DAY_KEY), "left")
        .filter(is_new_day | (F.struct(*EVENT_TIME_ORDER) > F.col("stored_version")))
        .groupBy("agent_id")
        .agg(
            *[F.max_by(name, "date_id").alias(name) for name in _LATEST_DAY_COLUMNS],
            F.count_if(is_new_day).alias("reported_days"),
            F.sum(F.col("items_handled") - F.zeroifnull("stored_items")).alias(
                "total_items"
            ),
        )
        .withColumn("agent_bucket", F.pmod(F.xxhash64("agent_id"), F.lit(_NUM_BUCKETS)))
    )


def _merge_increments(
    warehouse: Warehouse,
    table: Table,
    increments: DataFrame,
    batch_id: int,
    agg_exprs: dict[str, Column],
) -> None:
    """Merge increments into the stored rows using `agg_exprs`, at most once per batch."""
    key_cols = list(table.revised_by)
    with cached(increments.withColumn("applied_batch_id", F.lit(batch_id))) as updates:
        partition_counts = value_counts(updates, table.partition_by)
        row_count = sum(partition_counts.values())
        stored = filter_by_batch_keys(
            warehouse.read_partitions(table, partition_counts),
            updates,
            key_cols,
            row_count,
        )
        pending = updates.join(stored, [*key_cols, "applied_batch_id"], "left_anti")
        all_agg_exprs = agg_exprs | {"applied_batch_id": F.max("applied_batch_id")}
        merged = (
            stored.unionByName(pending)
            .groupBy(*key_cols)
            .agg(*[expr.alias(name) for name, expr in all_agg_exprs.items()])
        )
        warehouse.revise(table, merged, row_count)
