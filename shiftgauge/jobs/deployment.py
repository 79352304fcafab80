"""Create and audit the warehouse tables, and register them in the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.operators.reshape import union_all
from shiftgauge.plans.integrity import build_constraint_report, enforce_constraints
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.tables import STAR_SCHEMA, Table


def create_warehouse(
    warehouse: Warehouse, source: Warehouse | None = None
) -> list[str]:
    """Create any missing star-schema tables and return their names.

    Each new table is loaded from `source` if available, or created empty. Not-null, unique and
    foreign key constraints are validated before anything is written. Existing tables are left
    unchanged, so deployment is idempotent.
    """
    missing_tables = [table for table in STAR_SCHEMA if not warehouse.exists(table)]
    source_dfs = {
        table: source.read(table)
        for table in missing_tables
        if source and source.exists(table)
    }
    if source_dfs:
        enforce_constraints(
            union_all(
                _validate_load(warehouse, table, source_dfs) for table in source_dfs
            )
        )
    warehouse.replace_all(source_dfs)
    for table in missing_tables:
        if table not in source_dfs:
            warehouse.create(table)
    return [table.name for table in missing_tables]


def _validate_load(
    warehouse: Warehouse, table: Table, source_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Validate a table's source rows against the post-load state of its parent tables."""
    parents = {
        parent.id_column: (
            source_dfs[parent]
            if parent in source_dfs
            else warehouse.read_or_empty(parent)
        )
        for parent in table.parents
    }
    return build_constraint_report(table, source_dfs[table], parents, lengths=False)


def register_tables(warehouse: Warehouse, database: str) -> None:
    """Compact the star schema and register it in the Spark catalog. Rerun to expose later loads."""
    spark = warehouse.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for table in STAR_SCHEMA:
        warehouse.compact(table)
        name = f"{database}.{table.name}"
        partition_clause = (
            f"PARTITIONED BY ({table.partition_by})" if table.partition_by else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({table.schema().toDDL()}) "
            f"USING parquet {partition_clause} LOCATION :path",
            {"name": name, "path": warehouse.path(table)},
        )
        if table.partition_by:
            spark.sql("REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS", {"name": name})
        spark.catalog.refreshTable(name)


def table_sizes(warehouse: Warehouse) -> DataFrame:
    """Return the row count of each star-schema table."""
    row_count = F.count("*").alias("row_count")
    return union_all(
        warehouse.read(table).agg(F.lit(table.name).alias("table_name"), row_count)
        for table in STAR_SCHEMA
    )


def audit_warehouse(warehouse: Warehouse) -> DataFrame:
    """Return the number of rows violating each constraint of the existing star-schema tables."""
    return union_all(
        build_constraint_report(table, warehouse.read(table), warehouse.parents(table))
        for table in STAR_SCHEMA
        if warehouse.exists(table)
    )
