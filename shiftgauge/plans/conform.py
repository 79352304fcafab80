"""Conform the two raw feeds into typed, validated agent-day record versions.

No records are dropped. A record that fails the warehouse's validation gets the first applicable
rejection `reason`:

- `bad_path` (files): the path is not `<folder>/<yyyy-MM-dd>.csv` with a known folder and valid date.
- `bad_header`, `malformed` (files): the header lacks an id column, or the record is not valid CSV.
- `bad_payload` (events): the payload is not a well-formed JSON object.
- `missing_time` (events): `event_ts` is null.
- `missing_id`, `unknown_id`: one of the four ids is null, or is not in its dimension.
- `bad_value`: a KPI is not numeric, or does not fit its column type.
- `missing_value`: one of the three required KPIs is missing.

Range checks and channel applicability checks are left to the audits.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.functions.cells import parse_numeric_cell, is_malformed
from shiftgauge.functions.logic import any_null, any_of, first_matching_label
from shiftgauge.functions.names import path_date, path_folder
from shiftgauge.functions.payloads import extract_json_fields, parse_json_object
from shiftgauge.kpis import KPI_NAMES, KPIS, REQUIRED_KPIS
from shiftgauge.operators.constraints import Parents, look_up_parents
from shiftgauge.operators.execution import ensure_min_parallelism
from shiftgauge.operators.merge import get_latest_records
from shiftgauge.tables import AGENT_DAY_KEY, RAW_RECORD_COLUMNS, FACT_IDS, LINE_ORDER

# Precedence columns for deduplicating versions of an agent-day. A fact from neither feed has nulls
# in these columns, so it sorts as oldest. On equal timestamps, an event supersedes a landed row.
ROW_ID_ORDER = ("row_id", "version_ts")
VERSION_TIME_ORDER = ("version_ts", "event_id", "row_id")
EVENT_TIME_ORDER = ("event_ts", "event_id")

BAD_HEADER = "bad_header"
FILE_ERROR_REASONS = (BAD_HEADER, "malformed")


def conform_landing(landing_df: DataFrame, parents: Parents) -> DataFrame:
    """Cast the KPIs of landed rows and validate them, adding `folder`, `file_date` and `reason`.

    Only rejected rows keep their raw text, in the `cells` struct and in `sent_text` if present.
    """
    path = F.col("file_path")
    rejection_rules = {"bad_path": F.col("file_date").isNull()}
    raw_cols = ["cells"]
    if "defect" in landing_df.columns:
        rejection_rules |= {
            defect: F.col("defect") == defect for defect in FILE_ERROR_REASONS
        }
        raw_cols.append("sent_text")
    else:
        landing_df = ensure_min_parallelism(landing_df)
    parsed_df = landing_df.withColumns(
        {
            "folder": path_folder(path),
            "file_date": path_date(path),
            "cells": F.struct(*KPI_NAMES),
        }
    )
    validated_df = _cast_and_validate(parsed_df, parents, rejection_rules)
    return validated_df.withColumns(
        {name: F.when(~is_valid(), F.col(name)) for name in raw_cols}
    )


def conform_events(events: DataFrame, parents: Parents) -> DataFrame:
    """Parse events into typed KPIs and add `reason`. Only rejected events keep their payload."""
    parsed_df = (
        ensure_min_parallelism(events)
        .withColumn("cells", parse_json_object(F.col("payload"), KPI_NAMES))
        .withColumn("cells", extract_json_fields(F.col("cells")))
    )
    rejection_rules = {
        "bad_payload": F.col("cells").isNull(),
        "missing_time": F.col("event_ts").isNull(),
    }
    validated_df = _cast_and_validate(parsed_df, parents, rejection_rules)
    return validated_df.withColumn(
        "payload", F.when(~is_valid(), F.col("payload"))
    ).drop("cells")


def is_valid() -> Column:
    return F.col("reason").isNull()


def get_rejected_rows(conformed_df: DataFrame) -> DataFrame:
    """Return invalid landed rows with their raw values and rejection `reason`.

    `record_key` is deterministic: rereading a record from the same location gives the same key.
    """
    raw_cols = [
        name if name in conformed_df.columns else F.lit(None).alias(name)
        for name in RAW_RECORD_COLUMNS
    ]
    record_cols = ["row_id", "file_path", *FACT_IDS, "cells.*", *raw_cols]
    file_month = F.year("file_date") * 100 + F.month("file_date")
    return conformed_df.filter(~is_valid()).select(
        *record_cols,
        "landed_at",
        "reason",
        F.md5(F.to_json(F.struct(*record_cols))).alias("record_key"),
        F.zeroifnull(file_month).alias("file_month"),
    )


def build_fact_versions(conformed_df: DataFrame) -> DataFrame:
    """Convert valid landed rows or events to fact records with lineage columns."""
    null_id = F.lit(None).cast("bigint")
    if "event_id" in conformed_df.columns:
        lineage_cols = [
            F.col("event_ts").alias("version_ts"),
            "event_id",
            null_id.alias("row_id"),
        ]
    else:
        lineage_cols = [
            F.col("landed_at").alias("version_ts"),
            null_id.alias("event_id"),
            "row_id",
        ]
    line_order_cols = [LINE_ORDER] if LINE_ORDER in conformed_df.columns else []
    return conformed_df.filter(is_valid()).select(
        *FACT_IDS, *KPI_NAMES, *lineage_cols, *line_order_cols
    )


def get_latest_rows(conformed_df: DataFrame) -> DataFrame:
    """Return the latest valid landed row per agent-day as a fact record with lineage columns."""
    line_order_cols = [LINE_ORDER] if LINE_ORDER in conformed_df.columns else []
    return get_latest_records(
        build_fact_versions(conformed_df),
        AGENT_DAY_KEY,
        [*ROW_ID_ORDER, *line_order_cols],
    ).drop(LINE_ORDER)


def get_valid_events(conformed_df: DataFrame) -> DataFrame:
    return conformed_df.filter(is_valid()).select(
        "event_id", "event_ts", *FACT_IDS, *KPI_NAMES
    )


def get_latest_events(conformed_df: DataFrame) -> DataFrame:
    """Return the latest valid event per agent-day, ordered by `event_ts`, then `event_id`."""
    return get_latest_records(
        get_valid_events(conformed_df), AGENT_DAY_KEY, EVENT_TIME_ORDER
    )


def _cast_and_validate(
    df: DataFrame, parents: Parents, rejection_rules: Mapping[str, Column]
) -> DataFrame:
    """Cast the KPIs and set `reason` to the first failed check.

    Cells are validated before the joins, so their raw text need not be carried through them.
    """
    kpi_exprs = {
        kpi.name: parse_numeric_cell(f"cells.{kpi.name}", kpi.data_type) for kpi in KPIS
    }
    typed_df = df.withColumns(kpi_exprs)
    has_bad_cell = any_of(is_malformed(f"cells.{name}", name) for name in KPI_NAMES)
    joined_df, unknown_id_conditions = look_up_parents(
        typed_df.withColumn("has_bad_cell", has_bad_cell), parents
    )
    reason = first_matching_label(
        {
            **rejection_rules,
            "missing_id": any_null(FACT_IDS),
            "unknown_id": any_of(unknown_id_conditions.values()),
            "bad_value": F.col("has_bad_cell"),
            "missing_value": any_null(kpi.name for kpi in REQUIRED_KPIS),
        }
    )
    return joined_df.select(*typed_df.columns, reason.alias("reason"))
