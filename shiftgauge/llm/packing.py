"""Pack token pieces into training sequences using sum-of-squares bin packing.

Let N(g) be the number of open sequences with a gap of g free tokens. Each piece is placed to
minimize the sum of N(g)^2 (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing", JACM
2006). This keeps many gap sizes available, so later pieces are likely to find an exact fit.

The published algorithm assumes an unbounded stream and may open a sequence just to add a gap size.
A corpus is finite, so this version opens a sequence only when a piece fits no open one.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftgauge.llm.staging import hash_bucket
from shiftgauge.llm.tokens import token_pieces
from shiftgauge.operators.execution import repartition_by_key

_LAST_RESORT, _IMPOSSIBLE = 1 << 50, 1 << 60


class OpenSequences:
    """Tracks the sequences in one pool that have remaining capacity."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._opened = 0
        self._with_gap: dict[int, list[int]] = defaultdict(list)
        # Change in the sum of squares when a sequence leaves or enters each gap size.
        # Full sequences are excluded from the sum.
        self._leaving = np.array([*[_IMPOSSIBLE] * capacity, _LAST_RESORT])
        self._entering = np.array([0, *[1] * capacity])

    def place(self, length: int) -> tuple[int, int]:
        """Place a piece and return its sequence index and offset. Ties go to the smallest gap."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens fits no sequence of {self._capacity}."
            )
        cost_deltas = (
            self._leaving[length:] + self._entering[: self._capacity - length + 1]
        )
        gap = length + int(cost_deltas.argmin())
        if gap == self._capacity:
            sequence_idx, self._opened = self._opened, self._opened + 1
        else:
            sequence_idx = self._with_gap[gap].pop()
            self._recount(gap)
        if gap > length:
            self._with_gap[gap - length].append(sequence_idx)
            self._recount(gap - length)
        return sequence_idx, self._capacity - gap

    def _recount(self, gap: int) -> None:
        count = len(self._with_gap[gap])
        self._leaving[gap] = 1 - 2 * count if count else _IMPOSSIBLE
        self._entering[gap] = 1 + 2 * count


def pool_count(document_count: int, pool_size: int = 32_768) -> int:
    """Return the number of packing pools. The default size wastes a few sequences per 10,000."""
    return max(-(-document_count // pool_size), 1)


def pack_pieces(pieces: DataFrame, capacity: int, pools: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with `doc_id`, `piece` and `length` columns.

    Pieces are hash-partitioned into pools, and each pool is streamed in descending length order,
    so a task keeps only its open sequences in memory. Every row is placed, including duplicates,
    and ties are broken by id. Other columns are preserved, but existing `sequence_id` and `offset`
    columns are overwritten.
    """
    input_df = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_pool_id, sequences = None, None
        for batch in batches:
            pool_ids = batch["sequence_id"].to_numpy()
            placements = np.empty((batch.num_rows, 2), np.int64)
            for row, (pool_id, length) in enumerate(
                zip(pool_ids.tolist(), batch["length"].tolist())
            ):
                if pool_id != current_pool_id:
                    current_pool_id = pool_id
                    sequences = OpenSequences(capacity)
                placements[row] = sequences.place(length)
            yield (
                batch.drop_columns("sequence_id")
                .append_column(
                    "sequence_id", pa.array(placements[:, 0] * pools + pool_ids)
                )
                .append_column("offset", pa.array(placements[:, 1]))
            )

    # Before packing, `sequence_id` holds the pool id, which is also the pool's first sequence id.
    bucketed_df = input_df.withColumn(
        "sequence_id", hash_bucket(pools, "doc_id", "piece", "length")
    )
    sorted_df = repartition_by_key(bucketed_df, "sequence_id").sortWithinPartitions(
        "sequence_id", F.desc("length"), "doc_id", "piece"
    )
    return sorted_df.mapInArrow(
        pack_partition, StructType(list(bucketed_df.schema)).add("offset", "long")
    )


def pack_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Split documents with `token_pieces` and assign each piece a `sequence_id` and `offset`."""
    pieces = token_pieces(docs, tokenizer_path, end_id, capacity)
    return pack_pieces(pieces, capacity, pool_count(docs.count()))


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token `ids`, `doc_ids` and `offsets` in piece order."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
