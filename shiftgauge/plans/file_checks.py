"""File-level checks on landing files: completeness, validity and misfiled rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.functions.names import (
    channel_folder,
    landing_path,
    path_date,
    path_folder,
)
from shiftgauge.kpis import CSAT, FOLDERS, ITEMS, KPI_NAMES
from shiftgauge.operators.reshape import union_all
from shiftgauge.plans.conform import is_valid
from shiftgauge.tables import AGENT_DAY_KEY, FACT_IDS


def build_file_inventory(landing_rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Classify each path that is expected or has rows as `present`, `missing` or `unexpected`.

    `day_is_empty` marks the dates that the daily load would skip because no file arrived.
    """
    received_files = landing_rows.groupBy("file_path").agg(
        F.count("*").alias("row_count"), F.max("landed_at").alias("last_landed_at")
    )
    paths = F.array(
        *[landing_path(F.lit(folder), F.col("full_date")) for folder in FOLDERS]
    )
    expected_files = dates.select(
        F.explode(paths).alias("file_path"), F.col("full_date").alias("file_date")
    )
    inventory = expected_files.join(received_files, "file_path", "left").select(
        "file_path",
        F.when(F.col("row_count") > 0, "present")
        .otherwise("missing")
        .alias("file_status"),
        "file_date",
        F.zeroifnull("row_count").alias("row_count"),
        "last_landed_at",
        (F.count("row_count").over(Window.partitionBy("file_date")) == 0).alias(
            "day_is_empty"
        ),
    )
    unexpected_files = received_files.join(expected_files, "file_path", "left_anti")
    return union_all(
        [inventory, unexpected_files.withColumn("file_status", F.lit("unexpected"))]
    )


def validate_files(conformed_rows: DataFrame) -> DataFrame:
    """Per properly named file, whether it is free of invalid rows and repeated agent-days."""
    key_counts = (
        conformed_rows.filter(F.col("file_date").isNotNull())
        .groupBy("file_path", *AGENT_DAY_KEY)
        .agg(F.count("*").alias("rows"), F.count_if(is_valid()).alias("valid_rows"))
    )
    file_counts = key_counts.groupBy("file_path").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.col("rows") - F.col("valid_rows")).alias("invalid_rows"),
        F.count_if(F.col("valid_rows") > 1).alias("repeated_keys"),
    )
    return file_counts.withColumn(
        "accepted", F.col("invalid_rows") + F.col("repeated_keys") == 0
    )


def find_misfiled_rows(
    landing_rows: DataFrame, channels: DataFrame, dates: DataFrame
) -> DataFrame:
    """Return rows in the wrong date's file or channel's folder, which a daily rollup would miss."""
    path = F.col("file_path")
    folders = channels.withColumn(
        "expected_folder", channel_folder(F.col("channel_name"))
    )
    wrong_folder = F.coalesce(
        F.col("expected_folder") != path_folder(path), F.lit(False)
    )
    days_late = F.col("days_late")
    return (
        landing_rows.join(dates, "date_id")
        .join(folders, "channel_id")
        .select(
            "row_id",
            "file_path",
            "date_id",
            F.datediff(path_date(path), "full_date").alias("days_late"),
            "expected_folder",
            wrong_folder.alias("wrong_folder"),
        )
        .filter(days_late.isNotNull() & ((days_late != 0) | F.col("wrong_folder")))
    )


def compute_control_totals(exported_rows: DataFrame) -> DataFrame:
    """Compute control totals per exported file so consumers can verify completeness."""
    null_count = sum(
        F.col(name).isNull().cast("int") for name in (*FACT_IDS, *KPI_NAMES)
    )
    return exported_rows.groupBy("folder", "file_date").agg(
        F.count("*").alias("row_count"),
        F.sum(F.col(ITEMS.name).cast(ITEMS.data_type)).alias("total_items"),
        F.sum(F.col(CSAT.name).cast("decimal(10,2)")).alias("csat_sum"),
        F.sum(null_count).alias("empty_cells"),
    )
