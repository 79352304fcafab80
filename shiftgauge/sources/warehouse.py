"""Parquet warehouse: a directory that stores each table as `<name>.parquet`.

Updating one row of a Parquet partition means rewriting the whole partition, so updates use
merge-on-read. Changed rows are appended to a change log, `<name>_changes.parquet`, reads take the
latest revision of each key, and `compact` periodically merges the change log into the base table.
"""

import posixpath
import threading
from collections.abc import Callable, Collection, Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from shiftgauge.operators.constraints import Parents, UnknownIds, apply_defaults
from shiftgauge.operators.execution import (
    FEW_ROWS,
    checkpoint_with_metrics,
    distinct_values,
    literal_frame,
    run_concurrently,
    repartition_by_key,
)
from shiftgauge.operators.merge import (
    get_latest_records,
    outer_join_as_structs,
    split_by_bloom_filter,
)
from shiftgauge.sources import files
from shiftgauge.tables import BIGINT, FLAG, Table

MAX_LOOKUP_BYTES = 8 * 2**20
IS_WITHDRAWN = "is_withdrawn"

_REVISION = "revision"
_SMALL_WRITE_ROWS = 1_000_000
_LOCKS: dict[str, AbstractContextManager] = {}


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes declared tables under `root`.

    A table can be read from a single file or a directory, so a table export also works as a
    warehouse. Plain Parquet has no transactions: only one application may write a table at a time.

    Attributes:
        borrowed: paths of read-only tables that belong to another warehouse.
    """

    spark: SparkSession
    root: str
    borrowed: Mapping[Table, str] = field(default_factory=dict)

    def path(self, table: Table) -> str:
        return self.borrowed.get(table) or self.folder(f"{table.name}.parquet")

    def folder(self, name: str) -> str:
        """Return a path under the warehouse root, e.g. for a saved model."""
        return f"{str(self.root).rstrip('/')}/{name}"

    def sandbox(
        self, borrow: Collection[Table] = (), copy: Collection[Table] = ()
    ) -> "Warehouse":
        """Create a temporary warehouse that reads `borrow` in place and holds copies of `copy`."""
        paths = {table: self.path(table) for table in borrow}
        sandbox = Warehouse(self.spark, files.create_temp_dir(self.spark), paths)
        for table, df in zip(copy, self.read_all(*copy)):
            sandbox.replace(table, df, df.count())
        return sandbox

    def exists(self, table: Table) -> bool:
        """Return whether the table exists, ignoring files left by an interrupted first write."""
        return self._has_files(table) or bool(self._changed_folders(table))

    def empty(self, table: Table, lineage: bool = False) -> DataFrame:
        return literal_frame(self.spark, [], table.schema(lineage))

    def read(self, table: Table, lineage: bool = False) -> DataFrame:
        """Read the declared columns and, optionally, the lineage columns. The table must exist."""
        path = self.path(table)
        change_dirs = self._changed_folders(table)
        if change_dirs and not self._has_files(table):
            df = self.empty(table, lineage=True)
        else:
            df = self.spark.read.schema(table.schema(lineage=True)).parquet(path)
        for folder in (
            files.find_uncommitted_partitions(self.spark, path)
            if table.partition_by
            else ()
        ):
            df = df.unionByName(self._read_folders(table, [folder]))
        return self._with_changes(table, df, change_dirs).select(
            *table.schema(lineage).names
        )

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def read_or_empty(self, table: Table, lineage: bool = False) -> DataFrame:
        """Read the table, or return an empty DataFrame if its job has not created it yet."""
        return (
            self.read(table, lineage)
            if self.exists(table)
            else self.empty(table, lineage)
        )

    def read_or(self, table: Table, compute: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists; otherwise return the result of `compute`."""
        return self.read(table) if self.exists(table) else compute()

    def read_partitions(self, table: Table, partition_values: Collection) -> DataFrame:
        """Read the given partitions with lineage columns. Intended for the job writing the table.

        Other partitions are not listed. Recovers any that an interrupted write left uncommitted.
        """
        path = self.path(table)
        if files.is_file(self.spark, path) or files.exists(
            self.spark, f"{path}/*.parquet"
        ):
            raise ValueError(f"{path} is not partitioned by {table.partition_by}.")
        if table not in self.borrowed:
            files.recover_uncommitted_partitions(self.spark, path)
        value_glob = files.build_glob_alternation(partition_values)
        partition_dirs = files.glob_paths(
            self.spark, f"{path}/{table.partition_by}={value_glob}"
        )
        df = self._read_folders(table, partition_dirs)
        return self._with_changes(table, df, self._changed_folders(table, value_glob))

    def read_stream(
        self, table: Table, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream that processes each file once, as it arrives."""
        reader = self.spark.readStream.schema(table.schema()).options(
            **files.UNLIMITED_FILE_AGE_OPTIONS
        )
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file stream source accepts a single file only if the path is a glob.
        parent_dir, _, name = self.path(table).rpartition("/")
        return reader.parquet(f"{parent_dir}/{files.build_glob_alternation([name])}")

    def lookup(self, table: Table) -> DataFrame:
        """Read a dimension for lookup joins, with a broadcast hint if it is small enough.

        Larger dimensions use a shuffle join, where Spark splits any skewed partitions.
        """
        df = self.read(table)
        return F.broadcast(df) if self._is_small(self.path(table)) else df

    def lookups(self, *tables: Table) -> list[DataFrame]:
        return [self.lookup(table) for table in tables]

    def parents(self, table: Table) -> dict[str, DataFrame]:
        """Map each of the table's foreign keys to the dimension it references."""
        return {parent.id_column: self.lookup(parent) for parent in table.parents}

    def parents_for(self, table: Table, df: DataFrame) -> Parents:
        """Like `parents`, but replace each large dimension with the ids in `df` missing from it.

        This costs an extra scan of the id column but avoids shuffling full rows.
        """
        parents = self.parents(table)
        large_dim_keys = [
            dim.id_column for dim in table.parents if not self._is_small(self.path(dim))
        ]
        return parents | {
            name: UnknownIds.among(df, name, parents[name]) for name in large_dim_keys
        }

    def turn_at(self, table: Table) -> AbstractContextManager:
        """Return the lock that serializes this application's job and stream writes to the table."""
        return _LOCKS.setdefault(self.path(table), threading.RLock())

    def create(self, table: Table) -> None:
        """Append a zero-row file so that any Parquet reader can infer the schema."""
        path = self._own_path(table)
        df = self.empty(table)
        if table.partition_by is not None:
            path = f"{path}/{table.partition_by}=0"
            df = df.drop(table.partition_by)
        df.write.mode("append").parquet(path)

    def append(self, table: Table, df: DataFrame) -> None:
        self._writer(table, df).mode("append").parquet(self._own_path(table))

    def replace(
        self, table: Table, df: DataFrame, row_count: int | None = None
    ) -> None:
        """Overwrite the entire table. `df` must not read from it.

        Pass `row_count`, if known, to help parallelize a small write.
        """
        writer = self._writer(table, df, row_count).option(
            "partitionOverwriteMode", "static"
        )
        if self._changed_folders(table):
            self._clear_changes(table)
        writer.mode("overwrite").parquet(self._own_path(table))

    def replace_all(
        self, table_dfs: Mapping[Table, DataFrame], row_count: int | None = None
    ) -> None:
        """Overwrite several tables concurrently. `row_count` refers to the largest table."""
        writes = [
            partial(self.replace, table, df, row_count)
            for table, df in table_dfs.items()
        ]
        run_concurrently(self.spark, writes)

    def rewrite(
        self, table: Table, partition_values: Collection, df: DataFrame
    ) -> None:
        """Overwrite the given partitions, for updates too large to benefit from the change log.

        `df` may read from those partitions and must contain all of their existing keys. It is not
        shuffled: each task writes one file per partition value in its rows.
        """
        path = self._own_path(table)
        key_cols = list(table.revised_by)
        with self.turn_at(table):
            writer = _cast_to_schema(table, df).write.partitionBy(table.partition_by)
            writer.option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).parquet(path)
            change_dirs = self._changed_folders(
                table, files.build_glob_alternation(partition_values)
            )
            if not change_dirs:
                return
            # Earlier revisions still override the new rows. A crash here leaves those keys unchanged.
            partition_dirs = [
                f"{path}/{posixpath.basename(folder)}" for folder in change_dirs
            ]
            stale_keys = self._read_folders(_changes(table), change_dirs).select(
                *key_cols
            )
            candidates, _ = split_by_bloom_filter(
                self._read_folders(table, partition_dirs), stale_keys, key_cols
            )
            self.revise(table, candidates.join(stale_keys, key_cols, "left_semi"))

    def revise(self, table: Table, df: DataFrame, row_count: int | None = None) -> None:
        """Upsert rows by key through the change log, deleting those marked `is_withdrawn`.

        Only these rows are written. Keys must be unique. A `row_count` of 0 skips the write.
        """
        path = _change_log_path(self._own_path(table))
        if row_count == 0:
            return
        with self.turn_at(table):
            # Each revision adds a file, so the file count orders revisions without a clock or scan.
            revision = files.count_glob_matches(self.spark, f"{path}/*=*/*.parquet")
            versioned = df.withColumn(_REVISION, F.lit(revision))
            writer = self._writer(
                _changes(table), versioned, row_count, may_gather=True
            )
            writer.mode("append").parquet(path)

    def mirror(self, table: Table, partition_values: Collection, df: DataFrame) -> None:
        """Sync the given partitions to match `df` exactly, writing only the rows that differ."""
        if not partition_values:
            return
        stored_row = F.col("stored")
        desired_row = F.col("wanted")
        with self.turn_at(table):
            stored = self.read_partitions(table, partition_values)
            typed = df.to(
                stored.select(*(set(stored.columns) & set(df.columns))).schema
            )
            changes, metrics = checkpoint_with_metrics(
                outer_join_as_structs(stored, typed, table.revised_by)
                .filter(~stored_row.eqNullSafe(desired_row))
                .select(
                    *table.revised_by,
                    "wanted.*",
                    desired_row.isNull().alias(IS_WITHDRAWN),
                ),
                rows=F.count("*"),
            )
            self.revise(table, changes, metrics["rows"])

    def compact(self, table: Table) -> None:
        """Merge the change log into the base partitions, making it visible to plain Parquet readers.

        The change log is cleared last, and reapplying it is idempotent, so an interrupted
        compaction leaves the table's contents unchanged.
        """
        with self.turn_at(table):
            change_dirs = self._changed_folders(table)
            if not change_dirs:
                return
            path = self._own_path(table)
            empty_partitions = self._emptied_partitions(table, change_dirs)
            df = self.read_partitions(
                table, list(map(_parse_partition_value, change_dirs))
            )
            writer = self._writer(table, df).option("partitionOverwriteMode", "dynamic")
            writer.mode("overwrite").parquet(path)
            for value in empty_partitions:
                empty_df = self.empty(table).drop(table.partition_by)
                empty_df.write.mode("overwrite").parquet(
                    f"{path}/{table.partition_by}={value}"
                )
            self._clear_changes(table)

    def _is_small(self, path: str) -> bool:
        return files.size_in_bytes(self.spark, path) <= MAX_LOOKUP_BYTES

    def _has_files(self, table: Table) -> bool:
        path = self.path(table)
        pattern = files.build_glob_alternation(["_SUCCESS", "[^_.]*"])
        return files.is_file(self.spark, path) or files.exists(
            self.spark, f"{path}/{pattern}"
        )

    def _read_folders(self, table: Table, folders: list[str]) -> DataFrame:
        """Read partition directories that share a parent, including lineage columns."""
        if not folders:
            return self.empty(table, lineage=True)
        schema = table.schema(lineage=True)
        reader = self.spark.read.schema(schema).option(
            "basePath", posixpath.dirname(folders[0])
        )
        return reader.parquet(*folders).select(*schema.names)

    def _changed_folders(self, table: Table, value_glob: str = "*") -> list[str]:
        pattern = (
            f"{_change_log_path(self.path(table))}/{table.partition_by}={value_glob}"
        )
        return files.glob_paths(self.spark, pattern) if table.revised_by else []

    def _has_few_changes(self, table: Table) -> bool:
        committed_glob = f"{_change_log_path(self.path(table))}/*=*/*.parquet"
        return files.is_within_size_limit(self.spark, committed_glob, MAX_LOOKUP_BYTES)

    def _with_changes(
        self, table: Table, df: DataFrame, change_dirs: list[str]
    ) -> DataFrame:
        """Apply the changes in `change_dirs` to `df`, passing unchanged partitions through as is.

        In changed partitions, only rows that may have been updated are shuffled. A small change
        log is broadcast, so no base rows are shuffled.
        """
        if not change_dirs:
            return df
        changes = self._read_folders(_changes(table), change_dirs)
        key_cols = list(table.revised_by)
        data_type = df.schema[table.partition_by].dataType.simpleString()
        literals = ", ".join(
            f"{data_type}('{_parse_partition_value(folder)}')" for folder in change_dirs
        )
        is_changed = F.expr(f"{table.partition_by} IN ({literals})")
        stored = df.filter(is_changed)
        changed_keys = changes.select(*key_cols)
        if self._has_few_changes(table):
            unchanged = stored.join(F.broadcast(changed_keys), key_cols, "left_anti")
        else:
            candidates, unmatched = split_by_bloom_filter(
                stored, changed_keys, key_cols
            )
            unchanged = unmatched.unionByName(
                candidates.join(changed_keys, key_cols, "left_anti")
            )
        upserts = get_latest_records(changes, key_cols, [_REVISION]).filter(
            ~F.col(IS_WITHDRAWN)
        )
        return (
            df.filter(~is_changed)
            .unionByName(unchanged)
            .union(upserts.select(*df.columns))
        )

    def _emptied_partitions(self, table: Table, change_dirs: list[str]) -> set:
        """Return the values of the partitions left empty by the changes in `change_dirs`."""
        tombstones = self._read_folders(_changes(table), change_dirs).filter(
            IS_WITHDRAWN
        )
        partitions_with_deletes = set(distinct_values(tombstones, table.partition_by))
        if not partitions_with_deletes:
            return partitions_with_deletes
        remaining = self.read_partitions(table, partitions_with_deletes)
        return partitions_with_deletes.difference(
            distinct_values(remaining, table.partition_by)
        )

    def _clear_changes(self, table: Table) -> None:
        self.empty(table).write.mode("overwrite").parquet(
            _change_log_path(self._own_path(table))
        )

    def _own_path(self, table: Table) -> str:
        if table in self.borrowed:
            raise PermissionError(
                f"{table.name} is borrowed and cannot be written from here."
            )
        return self.path(table)

    def _writer(
        self,
        table: Table,
        df: DataFrame,
        row_count: int | None = None,
        may_gather: bool = False,
    ) -> DataFrameWriter:
        """Build a writer, choosing how to distribute rows based on the size of the write.

        Rebalancing writes one file per small partition and splits large ones across tasks. It
        would also run a small write with many partitions as a single task, so writes known to be
        small are hash-partitioned instead. With `may_gather`, very small writes are coalesced to
        avoid a shuffle.
        """
        typed = _cast_to_schema(table, df)
        partition_col = table.partition_by
        if partition_col is None:
            return typed.write
        if row_count is None or row_count > _SMALL_WRITE_ROWS:
            repartitioned = typed.hint("rebalance", partition_col)
        elif may_gather and row_count <= FEW_ROWS:
            repartitioned = typed.coalesce(1)
        else:
            repartitioned = repartition_by_key(typed, partition_col)
        return repartitioned.write.partitionBy(partition_col)


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    df = apply_defaults(df, table.columns)
    lineage = {
        name: data_type
        for name, data_type in table.lineage.items()
        if name in df.columns
    }
    columns = {**table.columns, **lineage}.items()
    casts = [
        f"CAST({name} AS {data_type.simpleString()}) AS {name}"
        for name, data_type in columns
    ]
    return df.selectExpr(*casts)


def _changes(table: Table) -> Table:
    return replace(
        table, columns={**table.columns, _REVISION: BIGINT, IS_WITHDRAWN: FLAG}
    )


def _change_log_path(table_path: str) -> str:
    return f"{table_path.removesuffix('.parquet')}_changes.parquet"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
