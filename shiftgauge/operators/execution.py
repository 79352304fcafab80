"""Helpers for caching, checkpointing, broadcasting and parallelism."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shiftgauge.session import get_checkpoint_dir

# About 100 MB at most, assuming a few numeric columns per row.
MAX_BROADCAST_ROWS = 2_000_000
# Up to this many rows, processing in a single task is faster than shuffling.
FEW_ROWS = 10_000


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Lineage is kept to recompute lost partitions."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the cluster's shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and return it with aggregate metrics computed in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return checkpoint(observed_df), observation.get


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an `Observation` that collects `metrics` on its first action."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation


def broadcast_if_small(
    rows: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Checkpoint a narrow DataFrame and add a broadcast hint if it has at most `max_rows` rows.

    Spark estimates an aggregate's size from its input, so it would shuffle the large side of the
    join before finding that this side is small. A larger DataFrame is returned in full without a
    hint, for a shuffle join.
    """
    checkpointed_df, metrics = checkpoint_with_metrics(rows, rows=F.count("*"))
    return broadcast_if_within_limit(checkpointed_df, metrics["rows"], max_rows)


def broadcast_if_within_limit(
    rows: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known `row_count` is at most `max_rows`."""
    return F.broadcast(rows) if row_count <= max_rows else rows


def ensure_min_parallelism(scan: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work.

    Large inputs already have enough partitions and are returned unchanged.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if scan.rdd.getNumPartitions() < cores else scan


def coalesce_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a small, materialized DataFrame to one partition to avoid downstream shuffles."""
    return rows.coalesce(1) if row_count <= FEW_ROWS else rows


def checkpoint_in_key_order(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Repartition and sort a DataFrame by its unique key, then checkpoint it.

    Seeded sampling depends on row position, so it is only reproducible when partitioning and row
    order are deterministic.
    """
    return checkpoint(rows.repartition(num_partitions, *key).sortWithinPartitions(*key))


def repartition_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key before expensive per-group work.

    The explicit partition count stops adaptive query execution from coalescing small partitions.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        max(shuffle_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def get_column_max(rows: DataFrame, column: str) -> Any:
    """Return the column's maximum, or None if the DataFrame is empty."""
    return rows.agg(F.max(column)).first()[0]


def distinct_values(rows: DataFrame, column: str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as a date or bucket."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def value_counts(rows: DataFrame, column: str) -> dict[Any, int]:
    """Collect the row count for each value of a low-cardinality column."""
    return dict(rows.groupBy(column).count().collect())


def literal_frame(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small, possibly empty DataFrame whose size is known to the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, actions: Sequence[Callable[[], Any]]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    All actions finish before the first failure is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
