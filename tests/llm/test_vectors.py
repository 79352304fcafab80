import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftgauge.llm import queries, reference_sql
from shiftgauge.llm.knn_join import integer_vectors, top_inner_products, voronoi_tiles
from shiftgauge.llm.pivot_dedup import near_duplicate_vectors
from shiftgauge.llm.vectors import normalize_rows
from tests.llm.corpus import summarize_connected_components, table
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]


def make_embeddings_df(spark, rows):
    return table(spark, rows, "vec_id long, embedding array<double>")


def generate_clusters(rng, num_clusters, cluster_size, dim, noise_std):
    centroids = normalize_rows(rng.normal(size=(num_clusters, dim)))
    return np.repeat(centroids, cluster_size, axis=0) + noise_std * rng.normal(
        size=(num_clusters * cluster_size, dim)
    )


def test_near_duplicates_have_high_recall_and_no_false_positives_at_threshold(spark):
    rng = np.random.default_rng(0)
    base = normalize_rows(rng.normal(size=(3_000, 64)))
    noise = rng.normal(size=(3_000, 64))
    orthogonal = normalize_rows(
        noise - base * (base * noise).sum(axis=1, keepdims=True)
    )
    cosine = np.where(np.arange(3_000) < 2_000, 0.900001, 0.899999)[:, None]
    vectors = np.concatenate(
        [base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal]
    )
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist()))
    )
    duplicates = collect_sorted_rows(
        result_df.filter("NOT kept"), "vec_id", "component_id"
    )
    assert all(
        vec_id - 3_000 == component_id < 2_000 for vec_id, component_id in duplicates
    )
    assert len(duplicates) / 2_000 > 0.98


@pytest.mark.parametrize("width", [3, 64])
def test_skewed_cluster_with_small_blocks_matches_brute_force(spark, width):
    rng = np.random.default_rng(1)
    large_cluster = generate_clusters(rng, 1, 150, width, 0.03)
    vectors = np.concatenate(
        [
            large_cluster,
            large_cluster[[0] * 100],
            generate_clusters(rng, 40, 3, width, 0.02),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, zip(ids, vectors.tolist())), block_size=40
    )
    expected = summarize_connected_components(
        ids, normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.9
    )
    assert (
        collect_sorted_rows(result_df, "vec_id", "n_links", "component_id") == expected
    )


def test_deduplication_handles_edge_case_vectors(spark):
    isolated_rows = list(
        enumerate([*INVALID_VECTORS, *INVALID_VECTORS, [], [0.0, 0.0], [0.0, 0.0]])
    )
    similar_rows = [
        (20, [1e300, 0.0]),
        (21, [1e-300]),
        (22, [1.0, 0.1]),
        (22, [1.0, 0.1]),
        (22, None),
    ]
    result_df = near_duplicate_vectors(
        make_embeddings_df(spark, [*isolated_rows, *similar_rows, (None, [1.0, 0.0])])
    )
    assert collect_sorted_rows(result_df) == [
        (None, 0, None, True),
        *[(n, 0, n, True) for n, _ in isolated_rows],
        *[(n, 2, 20, n == 20) for n in (20, 21, 22)],
    ]


def test_empty_inputs_return_empty_results(spark):
    assert near_duplicate_vectors(make_embeddings_df(spark, [])).collect() == []
    empty_df, single_df = (
        integer_vectors(make_embeddings_df(spark, rows), 1)
        for rows in ([], [(1, [1.0])])
    )
    for query_df, corpus_df in (
        (empty_df, empty_df),
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert top_inner_products(query_df, corpus_df, 5).collect() == []


@pytest.mark.parametrize("kind", ["clustered", "tied", "of any length"])
def test_top_k_matches_brute_force(spark, kind):
    rng = np.random.default_rng(2)
    vectors = {
        "clustered": generate_clusters(rng, 10, 60, 8, 0.02),
        "tied": rng.integers(-1, 2, (600, 3)) / 256,
        "of any length": rng.normal(size=(600, 6)) * 10 ** rng.uniform(-3, 6, (600, 1)),
    }[kind]
    vectors[0] = 0
    quantized = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for query_id in range(0, 600, 7):
        scores = (quantized @ quantized[query_id]).tolist()
        top_k = sorted((-score, n) for n, score in enumerate(scores) if n != query_id)[
            :5
        ]
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(top_k, start=1)
        ]

    corpus_df = integer_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), 256
    )
    result_df = top_inner_products(
        corpus_df.filter("vec_id % 7 = 0"), corpus_df, 5, tile_queries=8, tile_rows=100
    )
    assert collect_sorted_rows(result_df) == expected


def test_voronoi_tiles_limit_replication_and_tile_size_for_clustered_data(spark):
    vectors = generate_clusters(np.random.default_rng(3), 8, 250, 16, 0.002)
    corpus_df = integer_vectors(
        make_embeddings_df(spark, enumerate(normalize_rows(vectors).tolist())), 4_096
    )
    query_df = corpus_df.filter("vec_id % 10 = 0")
    tiles_df = voronoi_tiles(query_df, corpus_df, 5, 64, tile_queries=25, tile_rows=100)
    replica_count, max_region = (
        tiles_df.filter("NOT is_query").agg(F.count("*"), F.max("region")).first()
    )
    assert max_region >= 7 and replica_count < 2 * len(vectors)
    assert (
        tiles_df.groupBy("region", "tile").count().agg(F.max("count")).first()[0] < 200
    )


def test_top_k_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [1e30]),
        (None, [9.0]),
    ]
    corpus_df = integer_vectors(
        make_embeddings_df(spark, [*rows, *enumerate(INVALID_VECTORS, start=4)]), 256
    )
    result_df = top_inner_products(corpus_df.filter("vec_id = 0"), corpus_df, 5)
    assert collect_sorted_rows(result_df) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 1, 256 * 512),
        (0, 3, 2, 0),
    ]


def test_large_magnitude_vectors_are_ranked_with_exact_scores(spark):
    rng = np.random.default_rng(4)
    vectors = np.floor(rng.normal(size=(120, 3)) * 10 ** rng.uniform(0, 12, (120, 1)))
    # The large terms in this pair's inner product cancel, so double precision would lose the remainder.
    vectors[:2] = [[2.0**62, 3, 2.0**62], [2.0**62, 5, -(2.0**62)]]
    quantized = vectors.astype(np.int64).astype(object)
    scores = np.clip(quantized @ quantized.T, 1 - 2**63, 2**63 - 1)
    corpus_df = integer_vectors(
        make_embeddings_df(spark, enumerate(vectors.tolist())), 1
    )
    for k in (3, 119):
        expected = []
        for query_id, query_scores in enumerate(scores):
            top_k = sorted(
                (-score, n) for n, score in enumerate(query_scores) if n != query_id
            )[:k]
            expected += [
                (query_id, rank, n, -score)
                for rank, (score, n) in enumerate(top_k, start=1)
            ]
        assert (
            collect_sorted_rows(
                top_inner_products(
                    corpus_df, corpus_df, k, tile_queries=8, tile_rows=50
                )
            )
            == expected
        )


def test_queries_match_reference_sql_on_sample_data(spark, sample_dir):
    for query, sql in (
        (queries.nearest_embeddings, reference_sql.NEAREST_EMBEDDINGS),
        (queries.embedding_duplicates, reference_sql.EMBEDDING_DUPLICATES),
    ):
        assert_same_rows(query(spark, sample_dir), run_sql(sql, sample_dir))
