"""Deduplicate record versions and upsert batches into a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.operators.execution import MAX_BROADCAST_ROWS, broadcast_if_within_limit
from shiftgauge.operators.reshape import union_all

KEPT = "kept"
UPDATED = "updated"
INSERTED = "inserted"

# Size in 64-bit words. With ten million keys, the filter still rejects about 90% of other keys.
_BLOOM_FILTER_WORDS = 2**20


def get_latest_records(
    df: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the latest record per key, ordered by `precedence` with nulls ranked lowest.

    The remaining columns break ties, so the result does not depend on row order. Using an
    aggregate allows partial aggregation before the shuffle, even for heavily duplicated keys.
    """
    other_cols = [name for name in df.columns if name not in (*key, *precedence)]
    latest_df = df.groupBy(*key).agg(
        F.max(F.struct(*precedence, *other_cols)).alias("newest")
    )
    return latest_df.select(*key, "newest.*").select(*df.columns)


def filter_by_batch_keys(
    target: DataFrame, batch: DataFrame, key: Sequence[str], batch_rows: int
) -> DataFrame:
    """Return the target rows whose keys occur in the batch.

    A small batch is broadcast, so the target is not shuffled. For a large batch, only the target
    rows that pass `split_by_bloom_filter` are shuffled.
    """
    if batch_rows > MAX_BROADCAST_ROWS:
        target, _ = split_by_bloom_filter(target, batch, key)
    return target.join(
        broadcast_if_within_limit(batch.select(*key), batch_rows),
        list(key),
        "left_semi",
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches, without shuffling it.

    Each key in `lookup_df` sets two bits in a broadcast Bloom filter of bounded size. The first
    result contains every match plus false positives, so an exact join must follow.
    """
    # Align the key types, since equal numbers of different types hash differently.
    keys = lookup_df.select(
        *[F.col(name).try_cast(df.schema[name].dataType) for name in key]
    )
    key_hash = F.xxhash64(*key)
    word_index = F.pmod(key_hash, F.lit(_BLOOM_FILTER_WORDS))
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.shiftright(key_hash, shift).cast("int"),
        )
        for shift in (40, 50)
    )
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = keys.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    might_contain = (word_index == F.col("sieve_word")) & (
        F.col("sieve_bits").bitwiseAND(mask) == mask
    )
    return tuple(
        df.join(F.broadcast(bloom_filter), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def resolve_latest_versions(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    tiebreakers: Sequence[str] = (),
    inherited: Sequence[str] = (),
) -> DataFrame:
    """Return the latest source row per key, flagging whether it supersedes the target row.

    Source rows are ordered by `precedence`, then `tiebreakers`. `is_newer` is true if the row is
    strictly greater than the target row by `precedence`, if `precedence` is empty, or if there is
    no target row. The `inherited` columns come from the target row. Every key in `target` must
    also occur in `source`.
    """
    order_cols = dict.fromkeys([*precedence, *tiebreakers, *source.drop(*key).columns])
    target_versions = target.select(
        *key, *precedence, *inherited, F.lit(True).alias("is_stored")
    )
    is_source = F.col("is_stored").isNull()
    latest = F.max(F.struct(*precedence, "is_stored"))
    return (
        union_all([source, target_versions])
        .groupBy(*key)
        .agg(
            F.max(F.when(is_source, F.struct(*order_cols))).alias("best"),
            (latest["is_stored"].isNull() if precedence else F.lit(True)).alias(
                "is_newer"
            ),
            *[F.max(name).alias(name) for name in inherited],
        )
        .select(*key, "best.*", *inherited, "is_newer")
    )


def upsert_latest_versions(
    target: DataFrame,
    source: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str],
    tiebreakers: Sequence[str],
    inherited: Sequence[str],
    task: Column,
    task_count: int,
) -> DataFrame:
    """Upsert newer source rows into `target`, using the same rules as `resolve_latest_versions`.

    Requires one shuffle. `task` maps each key to a zero-based partition id, and each partition is
    sorted by key, ready to be written. `is_given` flags one row for each key in `source`.
    """
    is_stored = F.col("is_stored")
    value_cols = dict.fromkeys([*tiebreakers, *source.drop(*key, *precedence).columns])
    order_cols = [*precedence, is_stored if precedence else ~is_stored, *value_cols]
    rank_window = Window.partitionBy(*key, "task_no").orderBy(*map(F.desc, order_cols))
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first = F.row_number().over(rank_window) == 1
    sides = {False: source, True: target}
    return (
        union_all(
            df.withColumn("is_stored", F.lit(is_target))
            for is_target, df in sides.items()
        )
        .withColumn("task_no", task.cast("int"))
        .repartitionById(task_count, "task_no")
        .withColumns(
            {
                "stays": F.when(
                    F.first(is_stored).over(full_window), is_stored
                ).otherwise(is_first),
                "is_given": is_first & ~F.min(is_stored).over(full_window),
                **{
                    name: F.coalesce(name, F.max(name).over(full_window))
                    for name in inherited
                },
            }
        )
        .filter("stays")
        .drop("stays", "is_stored", "task_no")
    )


def merge(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target` and label each row with its `merge_action`.

    Both sides must have at most one row per key, and no rows are deleted. The result has the
    source's columns, and matched rows take all source values, including nulls.
    """
    target_row = F.col("stored")
    source_row = F.col("wanted")
    action = (
        F.when(source_row.isNull(), KEPT)
        .when(target_row.isNull(), INSERTED)
        .otherwise(UPDATED)
    )
    return (
        outer_join_as_structs(target, source, key)
        .select(
            *key,
            F.coalesce(source_row, target_row).alias("row"),
            action.alias("merge_action"),
        )
        .select(*key, "row.*", "merge_action")
    )


def outer_join_as_structs(
    target: DataFrame, source: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Full outer join on `key` into the structs `stored` (target) and `wanted` (source).

    A struct is null when its side has no row for the key.
    """
    value_struct = F.struct(*source.drop(*key).columns)
    sides = {"stored": target, "wanted": source}
    unioned_df = union_all(
        df.select(*key, value_struct.alias(side)) for side, df in sides.items()
    )
    return unioned_df.groupBy(*key).agg(
        *[F.first(side, True).alias(side) for side in sides]
    )
