"""Helpers for staging intermediate tables, bounded sampling and splitting skewed keys."""

from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.operators.execution import broadcast_if_small, observe_metrics
from shiftgauge.sources.files import create_temp_dir

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already sets a batch size.

    Text data fills Spark's default 64 MB batches, and both the executor and each of its Python
    workers retain buffers several times that size for their whole lifetime.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(4 << 20))


def stage_to_parquet(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the cluster's shared directory and read them back."""
    path = f"{create_temp_dir(rows.sparkSession)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run `stage_to_parquet` and also return the aggregate metrics observed during the write."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return stage_to_parquet(observed_df), observation.get


def bounded_sample(rows: DataFrame, key: str, limit: int, row_count: int) -> DataFrame:
    """Sample the `limit` rows with the lowest key hashes from `row_count` rows with unique keys.

    Rows are prefiltered by a hash threshold, so the tasks emit only about `limit` rows in total.
    """
    normalized_hash = F.xxhash64(key) / 2.0**64 + 0.5
    fraction = (1.2 * limit + 100) / max(row_count, 1)
    return (
        rows.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, key)
        .limit(limit)
    )


def with_split_count(
    rows: DataFrame, key: str, row_size: Column, target_size: int
) -> DataFrame:
    """Add a `pieces` column: the number of splits of about `target_size` that each key needs."""
    split_counts = rows.groupBy(key).agg(
        F.ceil(F.sum(row_size) / target_size).alias("pieces")
    )
    skewed_keys = broadcast_if_small(split_counts.filter(F.col("pieces") > 1))
    return rows.join(skewed_keys, key, "left").fillna({"pieces": 1})


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket number in `[0, num_buckets)`."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
