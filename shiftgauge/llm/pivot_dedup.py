"""Detect near-duplicate embeddings with a pivot-permutation index.

Each vector is represented by its nearest pivots, in order, and added to each pivot's inverted list.
Similar vectors have mostly the same pivots, so only those that share several are compared (Tellez,
Chavez and Navarro, "Succinct nearest neighbor search", 2011). Long lists are split into blocks, and
each pair of blocks forms a tile of bounded size.

The lists store only 4-bit sketches with a known quantization error. Full vectors are shuffled only
to tiles where the sketches cannot rule out a match, which cuts shuffle volume without losing pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.llm.links import (
    TILE_LINKS_SCHEMA,
    group_exact_duplicates,
    summarize_tile,
    with_links,
)
from shiftgauge.llm.staging import (
    bounded_sample,
    hash_bucket,
    stage_to_parquet,
    stage_with_metrics,
    with_split_count,
)
from shiftgauge.llm.vectors import (
    as_matrix,
    finite_vectors,
    encode_sketches,
    decode_sketches,
    bounded_row_slices,
    normalize_rows,
)
from shiftgauge.operators.execution import repartition_by_key

_TILE_KEY = ("pivot", "low", "high")
_ASSIGNMENT_COLUMNS = (*_TILE_KEY, "block", "node", "copies", "nearest")
_SKETCH_SCHEMA = "node long, copies long, nearest array<int>, sketch binary, blur float"


def near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    prefix_length: int = 12,
    min_shared: int = 2,
    max_pivots: int = 16_384,
    block_size: int = 1_024,
) -> DataFrame:
    """Link vectors whose double-precision cosine similarity is at least `min_cosine`.

    A pair is found if it shares at least `min_shared` of its `prefix_length` nearest pivots. With
    the defaults, recall is about 99% at a similarity of 0.9. Pairs below the threshold are never
    linked. Pivots are chosen from a sample of at most `max_pivots` rows; every row is indexed.

    Returns one row per `vec_id` with `n_links`, `component_id` (the minimum id in its connected
    component) and `kept`, which flags the row with that id. Zero vectors and those that
    `finite_vectors` treats as invalid are never linked. Shorter vectors are zero-padded. Other
    columns are ignored.
    """
    is_nonzero = F.exists("vector", lambda x: x != 0)
    fingerprint = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    vectors, metrics = stage_with_metrics(
        finite_vectors(embeddings).withColumn(
            "fingerprint", F.when(is_nonzero, fingerprint)
        ),
        usable=F.count("fingerprint"),
        width=F.max(F.array_size("vector")),
    )
    valid_df = vectors.filter(F.col("fingerprint").isNotNull())
    dim = metrics["width"] or 1
    # This pivot count balances the cost of pivot assignment against that of the inverted lists.
    num_pivots = min(8 * math.isqrt(metrics["usable"]) + 1, max_pivots)
    sample = bounded_sample(
        valid_df, "vec_id", num_pivots, metrics["usable"]
    ).toArrow()["vector"]
    pivots = choose_pivots(as_matrix(sample, dim), num_pivots, min_cosine)
    prefix_length = min(prefix_length, len(pivots))
    min_shared = min(min_shared, prefix_length)

    duplicate_groups = group_exact_duplicates(vectors, "vec_id")
    full_vectors = valid_df.select(F.col("vec_id").alias("node"), "vector")
    nodes = duplicate_groups.drop("fingerprint").join(full_vectors, "node")
    sketched_df = stage_to_parquet(_sketch_vectors(nodes, pivots, prefix_length))

    def prune_candidates(tile: pa.Table) -> pa.Table:
        left, right, is_candidate = _find_candidate_pairs(
            tile, prefix_length, min_shared
        )
        decoded = decode_sketches(tile["sketch"])
        errors = tile["blur"].to_numpy().astype(float)
        max_distance = (
            math.sqrt(2 - 2 * min_cosine) + errors[left, None] + errors[right]
        )
        may_match = is_candidate & (
            2 - 2 * decoded[left] @ decoded[right].T <= max_distance**2
        )
        rows = np.union1d(left[may_match.any(axis=1)], right[may_match.any(axis=0)])
        return tile.select(list(_ASSIGNMENT_COLUMNS)).take(rows)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right, is_candidate = _find_candidate_pairs(
            tile, prefix_length, min_shared
        )
        unit_vectors = normalize_rows(as_matrix(tile["vector"], dim))
        rows, columns = np.nonzero(
            is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        return summarize_tile(tile, left[rows], right[columns])

    postings = repartition_by_key(_tiles(sketched_df, block_size), *_TILE_KEY)
    candidates = postings.groupBy(*_TILE_KEY).applyInArrow(
        prune_candidates, postings.select(*_ASSIGNMENT_COLUMNS).schema
    )
    tiles = repartition_by_key(
        stage_to_parquet(candidates).join(full_vectors, "node"), *_TILE_KEY
    )
    tile_links = tiles.groupBy(*_TILE_KEY).applyInArrow(
        verify_candidates, TILE_LINKS_SCHEMA
    )
    linked_df = with_links(
        vectors.drop("vector"), "vec_id", duplicate_groups, tile_links
    )
    return linked_df.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def choose_pivots(sample: np.ndarray, max_pivots: int, min_cosine: float) -> np.ndarray:
    """Select up to `max_pivots` well-separated unit vectors, from the sample and then at random.

    Pivots are separated by at least twice the threshold angle. Otherwise a large cluster of
    near-duplicates would get so many pivots that its members would share few of them.
    """
    random_vectors = np.random.default_rng(0).standard_normal(
        (max_pivots, sample.shape[1])
    )
    max_pivot_cosine = math.cos(min(2 * math.acos(min_cosine), math.pi)) - 1e-6
    pivots = np.empty((max_pivots, sample.shape[1]), np.float32)
    num_pivots = 0
    for candidate in normalize_rows(np.concatenate([sample, random_vectors])).astype(
        np.float32
    ):
        if (
            num_pivots < max_pivots
            and not (pivots[:num_pivots] @ candidate > max_pivot_cosine).any()
        ):
            pivots[num_pivots], num_pivots = candidate, num_pivots + 1
    return pivots[:num_pivots]


def _sketch_vectors(
    nodes: DataFrame, pivots: np.ndarray, prefix_length: int
) -> DataFrame:
    """Replace each vector with its ordered `nearest` pivots, `sketch` and sketch error (`blur`)."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        negated_pivots = -pivots.T.astype(float)
        for batch in batches:
            for row_slice in bounded_row_slices(batch.num_rows, len(pivots)):
                unit_vectors = normalize_rows(
                    as_matrix(batch["vector"][row_slice], len(negated_pivots))
                )
                distances = unit_vectors @ negated_pivots
                nearest = np.argpartition(distances, prefix_length - 1)[
                    :, :prefix_length
                ]
                order = np.take_along_axis(distances, nearest, axis=1).argsort()
                prefixes = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
                sketches, errors = encode_sketches(unit_vectors)
                yield (
                    batch[row_slice]
                    .select(["node", "copies"])
                    .append_column("nearest", pa.array(list(prefixes)))
                    .append_column("sketch", sketches)
                    .append_column("blur", pa.array(errors))
                )

    return nodes.mapInArrow(sketch_partition, _SKETCH_SCHEMA)


def _tiles(sketched_df: DataFrame, block_size: int) -> DataFrame:
    """Build the inverted lists, replicating each entry to every tile that includes its `block`."""
    postings = sketched_df.withColumn("pivot", F.explode("nearest"))
    return (
        with_split_count(postings, "pivot", F.lit(1), block_size)
        .withColumn("block", hash_bucket(F.col("pieces"), "node"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("pieces", "other")
    )


def _find_candidate_pairs(
    tile: pa.Table, prefix_length: int, min_shared: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate row indices for the tile's two blocks and a mask of the pairs to compare.

    A pair appears in the list of every shared pivot but is compared only under the lowest pivot id.
    """
    pivot, low, high = (tile[name][0].as_py() for name in ("pivot", "low", "high"))
    blocks = tile["block"].to_numpy()
    left = np.flatnonzero(blocks == low)
    right = np.flatnonzero(blocks == high)
    pivot_ids, nearest = np.unique(
        as_matrix(tile["nearest"], prefix_length, int), return_inverse=True
    )
    # The penalty for sharing a lower pivot id outweighs all other votes, which deduplicates pairs.
    votes = np.zeros((len(pivot_ids), len(right)), np.int16)
    pivot_weights = np.where(pivot_ids < pivot, -prefix_length, 1)
    votes[nearest[right], np.arange(len(right))[:, None]] = pivot_weights[
        nearest[right]
    ]
    is_candidate = sum(votes[column] for column in nearest[left].T) >= min_shared
    if low == high:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    return left[row_mask], right[column_mask], is_candidate[row_mask][:, column_mask]
