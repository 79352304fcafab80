"""Exact top-k inner product join using Voronoi partitioning.

Based on Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce",
VLDB 2012. An extra coordinate maps all vectors onto a sphere, where maximizing the inner product is
equivalent to minimizing the distance (Bachrach et al., RecSys 2014).

1. Queries and data rows are assigned to the cell of their nearest pivot.
2. Per-cell statistics (the query radius and the smallest data distances) bound the distance to the
   k-th neighbour of any query in a cell.
3. Neighbouring query cells are grouped into regions. A data row is replicated only to regions where
   it could be a top-k result.
4. The exact top k is computed in tiles of bounded size, and the results are merged.

Pruning depends on the data: it is most effective for clustered vectors and has no effect on
uniformly distributed high-dimensional ones. The result is the same either way.
"""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.llm.staging import bounded_sample, hash_bucket, stage_to_parquet
from shiftgauge.llm.vectors import (
    as_matrix,
    finite_vectors,
    bounded_row_slices,
    normalize_rows,
)
from shiftgauge.llm.words import Runs
from shiftgauge.operators.execution import (
    literal_frame,
    run_concurrently,
    repartition_by_key,
    value_counts,
)

# Allows for rounding error in unit-sphere distances, so that no bound is too tight.
_DISTANCE_TOLERANCE = 1e-5
_MAX_SCORE = 2**63 - 1
_NO_SCORE = -_MAX_SCORE - 1
_MAX_COMPONENT = math.nextafter(2.0**63, 0)
_KMEANS_ITERATIONS = 4
_SAMPLE_PER_PIVOT = 16


class _SphereTransform(NamedTuple):
    """Maps vectors onto the unit sphere, where a larger inner product means a smaller distance."""

    width: int
    longest: float

    def of_data(self, vectors: pa.Array) -> np.ndarray:
        scaled = as_matrix(vectors, self.width) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def of_queries(self, vectors: pa.Array) -> np.ndarray:
        return normalize_rows(as_matrix(vectors, self.width + 1))


def integer_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Quantize the non-null `finite_vectors`, mapping each component `x` to `floor(scale * x)`.

    Components that overflow int64 are clamped to the nearest double in range.
    """

    def quantize(x: Column) -> Column:
        scaled = F.least(x.cast("double") * scale, F.lit(_MAX_COMPONENT))
        return F.floor(F.greatest(scaled, F.lit(-_MAX_COMPONENT)))

    valid_vectors = finite_vectors(embeddings).dropna(subset="vector")
    return valid_vectors.select(
        "vec_id", F.transform("vector", quantize).alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int = 1_024,
    tile_queries: int = 2_048,
    tile_rows: int = 4_096,
) -> DataFrame:
    """Return up to `k` data rows with the largest inner product for each query.

    Both inputs must be `integer_vectors` and are scanned several times. Rows with the query's own
    id are excluded, ties are broken by the smaller id, and short vectors are zero-padded. Returns
    `query_id`, a 1-based `rank`, `vec_id` and `score`, whose magnitude is clamped to 2**63 - 1.
    Pivots are fitted on 16 sampled rows each and affect only performance.
    """
    tiles = repartition_by_key(
        voronoi_tiles(queries, data, k, max_pivots, tile_queries, tile_rows),
        "region",
        "tile",
    )
    tile_top_k = tiles.groupBy("region", "tile").applyInArrow(
        lambda tile: _top_k_in_tile(tile, k), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def voronoi_tiles(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    max_pivots: int,
    tile_queries: int,
    tile_rows: int,
) -> DataFrame:
    """Partition queries and data by `region` and `tile`.

    A query shares exactly one tile with each of its top-k rows.
    """
    spark = data.sparkSession
    queries = queries.select("vec_id", "vector")
    data = data.select("vec_id", "vector")
    all_vectors = data.withColumn("norm", _norm("vector")).unionByName(
        queries.withColumn("query_norm", _norm("vector")), allowMissingColumns=True
    )
    # Scores clamped to the int64 limit tie regardless of distance, so pruning would be unsafe.
    may_overflow = F.max("norm") * F.max("query_norm") > _MAX_SCORE / 2
    row_count, max_norm, width, is_unbounded = all_vectors.agg(
        F.count("norm"), F.max("norm"), F.max(F.size("vector")), may_overflow
    ).first()
    transform = _SphereTransform(width or 1, max_norm or 1.0)
    pivots = _fit_pivots(
        data, row_count, transform, min(math.isqrt(row_count) + 1, max_pivots)
    )

    assigned_queries = stage_to_parquet(
        _assign_cells(queries, transform.of_queries, pivots)
    )
    # Keep k + 1 rows per cell, since one of them may be the query itself.
    distance_rank = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    data_distances = _assign_cells(data, transform.of_data, pivots).select(
        "cell", "distance"
    )
    cell_stats, nearest_rows = run_concurrently(
        spark,
        [
            assigned_queries.groupBy("cell")
            .agg(F.count("*"), F.max("distance"))
            .collect,
            data_distances.withColumn("place", distance_rank)
            .filter(F.col("place") <= k + 1)
            .toArrow,
        ],
    )
    query_counts = np.zeros(len(pivots), int)
    cell_radii = np.zeros(len(pivots))
    for cell, count, radius in cell_stats:
        query_counts[cell], cell_radii[cell] = count, np.inf if is_unbounded else radius
    regions = _group_cells_into_regions(pivots, query_counts, tile_queries)
    routed_data = stage_to_parquet(
        _route_to_regions(
            data,
            transform,
            pivots,
            _compute_search_radii(pivots, cell_radii, nearest_rows, k + 1),
            regions,
        )
    )
    replicas = routed_data.select(
        "vec_id", "vector", F.explode("regions").alias("region")
    )

    region_sizes = value_counts(replicas, "region")
    grid = [
        {
            "cell": cell,
            "region": region,
            "across": math.ceil(query_counts[cells].sum() / tile_queries),
            "down": math.ceil(region_sizes[region] / tile_rows),
        }
        for region, cells in enumerate(regions)
        for cell in cells
        if region in region_sizes
    ]
    # The grid has at most one row per pivot, so it is safe to broadcast.
    grid = literal_frame(spark, grid, "cell long, region long, across long, down long")
    query_rows = assigned_queries.join(F.broadcast(grid), "cell")
    data_rows = replicas.join(F.broadcast(grid.drop("cell").distinct()), "region")
    return _replicate_to_tiles(query_rows, is_query=True).unionByName(
        _replicate_to_tiles(data_rows, is_query=False)
    )


def _norm(vector: Column | str) -> Column:
    return F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _fit_pivots(
    data: DataFrame, row_count: int, transform: _SphereTransform, num_pivots: int
) -> np.ndarray:
    """Sample pivots and refine them with a few k-means iterations to make their cells compact."""
    sample = bounded_sample(data, "vec_id", _SAMPLE_PER_PIVOT * num_pivots, row_count)
    points = transform.of_data(sample.toArrow()["vector"])
    pivots = np.resize(points, (num_pivots, points.shape[1]))
    for _ in range(_KMEANS_ITERATIONS):
        sums, counts = pivots.copy(), np.ones(num_pivots)
        for row_slice in bounded_row_slices(len(points), num_pivots):
            nearest = _distances(points[row_slice], pivots).argmin(axis=1)
            np.add.at(sums, nearest, points[row_slice])
            np.add.at(counts, nearest, 1)
        pivots = sums / counts[:, None]
    return pivots


def _assign_cells(
    vectors: DataFrame, to_sphere: Callable[[pa.Array], np.ndarray], pivots: np.ndarray
) -> DataFrame:
    """Add each row's Voronoi `cell` and its `distance` from that cell's pivot."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_row_slices(batch.num_rows, len(pivots)):
                distances = _distances(to_sphere(batch["vector"][row_slice]), pivots)
                yield (
                    batch[row_slice]
                    .append_column("cell", pa.array(distances.argmin(axis=1)))
                    .append_column("distance", pa.array(distances.min(axis=1)))
                )

    return vectors.mapInArrow(
        assign_batches, "vec_id long, vector array<long>, cell long, distance double"
    )


def _compute_search_radii(
    pivots: np.ndarray, cell_radii: np.ndarray, nearest_rows: pa.Table, k: int
) -> np.ndarray:
    """Return a radius around each pivot that covers the `k` nearest rows of any query in its cell.

    By the triangle inequality, the distance from a pivot to a row is at most the path length via
    that row's own pivot. If `k` rows lie within d of the pivot and the cell radius is r, they lie
    within d + r of any query in the cell. Any row that close to the query is within d + 2r of the
    pivot.
    """
    if nearest_rows.num_rows < k:
        return np.full(len(pivots), np.inf)
    pivot_distances = _distances(pivots, pivots)
    kth_bounds = np.empty(len(pivots))
    for row_slice in bounded_row_slices(len(pivots), nearest_rows.num_rows):
        upper_bounds = (
            pivot_distances[row_slice][:, nearest_rows["cell"].to_numpy()]
            + nearest_rows["distance"].to_numpy()
        )
        kth_bounds[row_slice] = np.partition(upper_bounds, k - 1)[:, k - 1]
    return kth_bounds + 2 * cell_radii + _DISTANCE_TOLERANCE


def _group_cells_into_regions(
    pivots: np.ndarray, query_counts: np.ndarray, capacity: int
) -> list[list[int]]:
    """Greedily merge neighbouring non-empty query cells, up to `capacity` queries per region."""
    pivot_distances = _distances(pivots, pivots)
    remaining = np.flatnonzero(query_counts)
    regions = []
    while len(remaining):
        nearest_first = remaining[
            np.argsort(pivot_distances[remaining[0], remaining], kind="stable")
        ]
        num_cells = max(
            np.searchsorted(np.cumsum(query_counts[nearest_first]), capacity, "right"),
            1,
        )
        regions.append(nearest_first[:num_cells].tolist())
        remaining = nearest_first[num_cells:]
    return regions


def _route_to_regions(
    data: DataFrame,
    transform: _SphereTransform,
    pivots: np.ndarray,
    search_radii: np.ndarray,
    regions: list[list[int]],
) -> DataFrame:
    """Add `regions`, listing each region with a cell whose search radius covers the row."""
    membership = np.zeros((len(pivots), len(regions)), np.float32)
    for region, cells in enumerate(regions):
        membership[cells, region] = 1

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_row_slices(batch.num_rows, len(pivots)):
                in_radius = (
                    _distances(transform.of_data(batch["vector"][row_slice]), pivots)
                    <= search_radii
                )
                region_mask = in_radius.astype(np.float32) @ membership > 0
                region_ids = Runs.of_lengths(
                    np.nonzero(region_mask)[1], region_mask.sum(axis=1)
                )
                yield batch[row_slice].append_column("regions", region_ids.to_arrow())

    return data.mapInArrow(
        route_batches, "vec_id long, vector array<long>, regions array<long>"
    )


def _replicate_to_tiles(rows: DataFrame, is_query: bool) -> DataFrame:
    """Replicate a query to one column of its region's tile grid, or a data row to one grid row."""
    hash_axis, replica_axis = ("across", "down") if is_query else ("down", "across")
    bucket = hash_bucket(F.col(hash_axis), "vec_id")
    replica_index = F.col("repeat")
    column, row = (bucket, replica_index) if is_query else (replica_index, bucket)
    replicas = rows.withColumn(
        "repeat", F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
    )
    tile = (row * F.col("across") + column).alias("tile")
    return replicas.select(
        "region", tile, F.lit(is_query).alias("is_query"), "vec_id", "vector"
    )


def _exact_inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute exact inner products of integer-valued rows, clamped to +/-`_MAX_SCORE`."""
    float_products = queries @ candidates.T
    norms = [np.linalg.norm(matrix, axis=1) for matrix in (queries, candidates)]
    # Doubles multiply much faster, and are exact as long as no sum can exceed 53 bits.
    if math.prod(row_norms.max(initial=0) for row_norms in norms) < 2**52:
        return float_products.astype(np.int64)
    # Intermediate values may overflow, but the result is correct whenever it fits in int64.
    products = queries.astype(np.int64) @ candidates.T.astype(np.int64)
    error_bound = np.outer(*norms) * queries.shape[1] * 2.0**-51
    excess = np.abs(float_products) - float(_MAX_SCORE)
    products = np.where(
        excess > error_bound,
        np.where(float_products > 0, _MAX_SCORE, -_MAX_SCORE),
        products,
    )
    for row, column in np.argwhere(np.abs(excess) <= error_bound):
        exact = sum(int(a) * int(b) for a, b in zip(queries[row], candidates[column]))
        products[row, column] = min(max(exact, -_MAX_SCORE), _MAX_SCORE)
    return products


def _top_k_in_tile(tile: pa.Table, k: int) -> pa.Table:
    """Return the `k` highest-scoring data rows for each query in the tile."""
    tile = tile.sort_by("vec_id")
    ids = tile["vec_id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    width = int(tile["vector"].combine_chunks().value_lengths().to_numpy().max())
    vectors = as_matrix(tile["vector"], width)
    query_ids = ids[is_query]
    candidate_ids = ids[~is_query]
    candidates = vectors[~is_query]
    effective_k = min(k, len(candidate_ids))
    top_indices, scores = np.empty((2, len(query_ids), effective_k), np.int64)
    for row_slice in bounded_row_slices(len(query_ids), len(candidate_ids)):
        products = _exact_inner_products(vectors[is_query][row_slice], candidates)
        products[query_ids[row_slice, None] == candidate_ids] = _NO_SCORE
        rows = np.arange(len(products))
        for rank in range(effective_k):
            best_indices = products.argmax(axis=1)
            top_indices[row_slice, rank], scores[row_slice, rank] = (
                best_indices,
                products[rows, best_indices],
            )
            products[rows, best_indices] = _NO_SCORE
    results = {
        "query_id": np.repeat(query_ids, effective_k),
        "vec_id": candidate_ids[top_indices.ravel()],
        "score": scores.ravel(),
    }
    return pa.table(results).filter(scores.ravel() != _NO_SCORE)
