import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftgauge.llm import queries
from shiftgauge.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    quantile_cell,
    shard_ranges,
    write_shards,
)
from tests.llm.corpus import table
from tests.support.comparison import collect_sorted_rows


def assert_balanced_and_contiguous(sharded_df, num_shards):
    assignments = collect_sorted_rows(sharded_df, "shard", "slot")
    counts = Counter(shard for shard, _ in assignments)
    sizes = [counts[shard] for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 3), (2, 1), (2, 5), (3, 4), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    indices = hilbert_index(cells.T, bits)
    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[indices.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_quantile_cell_buckets_strings_and_nulls(spark):
    df = table(
        spark, [[None], [None], ["a"], ["a"], ["a"], ["a"], ["b"], ["é"]], "lang string"
    )
    cells_df = df.select("lang", quantile_cell(df, "lang", bits=2)).distinct()
    assert collect_sorted_rows(cells_df) == [(None, 0), ("a", 1), ("b", 3), ("é", 3)]


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    df = spark.range(4_096).selectExpr(
        "id AS doc_id", "id % 64 AS x", "exp(id DIV 64) AS y"
    )
    write_shards(hilbert_shards(df, ["x", "y"], 16), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_balanced_and_contiguous(stored_df, 16)
    ranges_df = shard_ranges(stored_df, ["x", "y"])
    for column in ("x", "y"):
        assert (
            ranges_df.filter(
                F.lit(20).between(ranges_df[column].low, ranges_df[column].high)
            ).count()
            == 4
        )


@pytest.mark.parametrize("count", [0, 3, 301])
def test_sharding_of_edge_case_and_skewed_rows_is_independent_of_partitioning(
    spark, count
):
    edge_case_rows = [(None, None, None), (1, "", float("nan")), (1, "", float("nan"))]
    rows = edge_case_rows + [
        (n, "hot" if n % 2 else f"s{n}", 1.0) for n in range(2, 300)
    ]
    docs_df = table(spark, rows[:count], "doc_id long, source string, size double")
    sharded_df, resharded_df = (
        hilbert_shards(df, ["source", "size"], 8)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert (
        sharded_df.columns == [*docs_df.columns, "shard", "slot"]
        and sharded_df.count() == count
    )
    assert_balanced_and_contiguous(sharded_df, 8)
    assert collect_sorted_rows(
        sharded_df, "doc_id", "shard", "slot"
    ) == collect_sorted_rows(resharded_df, "doc_id", "shard", "slot")


def test_sharding_preserves_all_sample_documents(spark, sample_dir):
    sharded_df = queries.document_shards(spark, sample_dir)
    assert_balanced_and_contiguous(sharded_df, 8)
    texts = collect_sorted_rows(
        queries.read_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    ]
    assert collect_sorted_rows(sharded_df, "doc_id", "size", "text_crc32") == expected
