"""Reconcile agent-day records across the landing files, the event stream and the warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.kpis import KPI_NAMES
from shiftgauge.operators.merge import INSERTED
from shiftgauge.operators.ordering import assign_fresh_ids
from shiftgauge.plans.conform import is_valid
from shiftgauge.tables import AGENT_DAY_KEY, FACT_IDS

_COMPARED_COLUMNS = ("team_id", "channel_id", *KPI_NAMES)


def find_pending_changes(latest_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the agent-days that these rows would insert or update, with the changed columns."""
    stored = F.col("stored")
    changed_columns = [
        F.when(~F.col(name).eqNullSafe(stored[name]), name)
        for name in _COMPARED_COLUMNS
    ]
    items_delta = F.col("items_handled").cast("bigint") - F.zeroifnull(
        stored["items_handled"]
    )
    return (
        latest_rows.join(
            _pack_compared_columns(facts, "stored"), list(AGENT_DAY_KEY), "left"
        )
        .filter(~stored.eqNullSafe(F.struct(*_COMPARED_COLUMNS)))
        .select(
            *AGENT_DAY_KEY,
            "row_id",
            F.when(stored.isNull(), "new").otherwise("changed").alias("change_type"),
            F.when(stored.isNotNull(), F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            items_delta.alias("items_delta"),
        )
    )


def reconcile_feeds(latest_rows: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Count matching, mismatched, file-only and stream-only agent-days per day."""
    file_record = F.col("filed")
    stream_record = F.col("streamed")
    items_delta = (
        file_record["items_handled"].cast("bigint") - stream_record["items_handled"]
    )
    return (
        _pack_compared_columns(latest_rows, "filed")
        .join(
            _pack_compared_columns(latest_events, "streamed"),
            list(AGENT_DAY_KEY),
            "full",
        )
        .groupBy("date_id")
        .agg(
            F.count_if(file_record == stream_record).alias("agree_count"),
            F.count_if(file_record != stream_record).alias("differ_count"),
            F.count_if(stream_record.isNull()).alias("file_only_count"),
            F.count_if(file_record.isNull()).alias("stream_only_count"),
            F.zeroifnull(F.sum(items_delta)).alias("items_gap"),
        )
    )


def summarize_fact_lineage(facts: DataFrame, conformed_rows: DataFrame) -> DataFrame:
    """Count each team's facts by source, using their lineage columns and the landing rows.

    `protected_facts` counts event-sourced facts whose agent-day also has a valid landing row.
    """
    file_keys = (
        conformed_rows.filter(is_valid())
        .select(*AGENT_DAY_KEY, F.lit(True).alias("is_filed"))
        .distinct()
    )
    from_event = F.col("event_id").isNotNull()
    from_file = F.col("row_id").isNotNull()
    event_facts = facts.filter(from_event).join(file_keys, list(AGENT_DAY_KEY), "left")
    return (
        event_facts.unionByName(facts.filter(~from_event), allowMissingColumns=True)
        .groupBy("team_id")
        .agg(
            F.count_if(~from_event & ~from_file).alias("kept_facts"),
            F.count_if(from_file).alias("file_facts"),
            F.count_if(from_event).alias("event_facts"),
            F.count_if(from_event & F.col("is_filed")).alias("protected_facts"),
        )
    )


def insert_outcomes(
    conformed_rows: DataFrame, facts: DataFrame, id_range: range
) -> DataFrame:
    """Classify each row of an insert-only load as `invalid`, `exists`, `repeat` or `inserted`.

    The first valid row of each new agent-day is inserted and gets a `metric_id` from `id_range`.
    """
    key = list(AGENT_DAY_KEY)
    first_row_ids = (
        conformed_rows.filter(is_valid())
        .groupBy(*key)
        .agg(F.min("row_id").alias("first_row_id"))
    )
    new_agent_days = assign_fresh_ids(
        first_row_ids.join(facts, key, "left_anti"), key, "fresh_id", id_range
    )
    outcome = (
        F.when(~is_valid(), "invalid")
        .when(F.col("fresh_id").isNull(), "exists")
        .when(F.col("row_id") > F.col("first_row_id"), "repeat")
        .otherwise(INSERTED)
    )
    metric_id = F.when(F.col("outcome") == INSERTED, F.col("fresh_id")).alias(
        "metric_id"
    )
    return (
        conformed_rows.join(new_agent_days, key, "left")
        .withColumn("outcome", outcome)
        .select("row_id", *FACT_IDS, *KPI_NAMES, "outcome", metric_id)
    )


def _pack_compared_columns(df: DataFrame, struct_name: str) -> DataFrame:
    """Pack the compared columns into a struct for null-safe, field-by-field comparison."""
    return df.select(*AGENT_DAY_KEY, F.struct(*_COMPARED_COLUMNS).alias(struct_name))
