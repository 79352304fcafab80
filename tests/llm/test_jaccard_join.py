import re
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shiftgauge.llm import jaccard_join, queries, reference_sql
from shiftgauge.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from shiftgauge.llm.links import connected_components
from shiftgauge.llm.part_enum import signatures
from shiftgauge.llm.words import Runs
from tests.llm.corpus import (
    make_documents_df,
    summarize_connected_components,
    edge_case_texts,
    generate_words,
)
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql


def shingles(text, n):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_jaccard_join(ids, sets, threshold_percent):
    intersection = np.array([[len(a & b) for b in sets] for a in sets])
    union = intersection.diagonal() + intersection.diagonal()[:, None] - intersection
    return summarize_connected_components(
        ids, (100 * intersection >= threshold_percent * union) & (intersection > 0)
    )


def compute_signatures(sets, threshold_percent):
    runs = Runs.of_lengths(np.concatenate(sets), [len(elements) for elements in sets])
    set_indices, values = signatures(runs, threshold_percent)
    return [set(values[set_indices == i]) for i in range(len(sets))]


@settings(max_examples=1_500, deadline=None)
@given(st.integers(1, 400), st.sampled_from([30, 50, 80, 85, 95, 100]), st.data())
def test_sets_at_similarity_threshold_share_a_signature(
    num_shared, threshold_percent, data
):
    num_different = num_shared * 100 // threshold_percent - num_shared
    num_left_only = data.draw(st.integers(0, num_different))
    rng = np.random.default_rng(data.draw(st.integers(0, 2**32)))
    union = rng.integers(0, 2**64, num_shared + num_different, np.uint64)
    left, right = compute_signatures(
        [union[: num_left_only + num_shared], union[num_left_only:]], threshold_percent
    )
    assert left & right


def test_unrelated_sets_share_no_signature():
    rng = np.random.default_rng(0)
    sets = [
        rng.integers(0, 2**64, size, np.uint64) for size in rng.integers(30, 600, 1_000)
    ]
    signature_sets = compute_signatures(sets, 85)
    assert (
        len(set().union(*signature_sets))
        == sum(map(len, signature_sets))
        < sum(map(len, sets)) / 2
    )


@pytest.mark.parametrize(
    ("words", "percent", "block_load"), [(4, 85, 3_000), (5, 80, 400_000)]
)
def test_link_counts_and_components_match_brute_force(
    spark, words, percent, block_load
):
    rng, texts = Random(3), edge_case_texts() + ["ONE ", "a b", "a  B", "b a", "É", "é"]
    texts.append(texts[7] + " and a new ending")
    shared_prefix = generate_words(rng, 60)
    original = generate_words(rng, 150)
    texts += [
        " ".join(shared_prefix + generate_words(rng, length))
        for length in range(0, 90, 3)
    ]
    texts += [" ".join(original)] * 60
    for step in range(120):
        edited = original.copy()
        for _ in range(rng.randint(1, 5)):
            edited[rng.randrange(150)] = rng.choice(["", "new", "new words"])
        texts.append(" ".join(edited))
        original = edited if step > 80 else original
    ids = rng.sample(range(-500, 500), len(texts))

    shingle_sets = [shingles(text, words) for text in texts]
    expected = brute_force_jaccard_join(ids, shingle_sets, percent)
    docs_df = make_documents_df(spark, zip(ids, texts))
    groups_df = jaccard_groups(docs_df, words, percent, block_load)
    assert (
        collect_sorted_rows(groups_df, "doc_id", "n_links", "component_id") == expected
    )
    assert collect_sorted_rows(groups_df, "doc_id", "n_shingles") == sorted(
        zip(ids, map(len, shingle_sets))
    )
    no_counts_df = jaccard_groups(
        docs_df, words, percent, block_load, count_links=False
    )
    assert "n_links" not in no_counts_df.columns
    assert collect_sorted_rows(no_counts_df, "doc_id", "component_id") == [
        row[::2] for row in expected
    ]


def test_groups_large_near_duplicate_cluster_with_linear_work(spark, monkeypatch):
    rng = Random(5)
    original = generate_words(rng, 104, vocabulary=10**9)
    texts = [" ".join([*original, f"ending{n}"]) for n in range(600)]
    # Each of these just meets the similarity threshold with the text it extends, and matches no other.
    texts += [" ".join([texts[n], *(f"w{n}x{i}" for i in range(25))]) for n in range(3)]
    texts.append(" ".join([*original, *(f"apart{i}" for i in range(27))]))
    expected = brute_force_jaccard_join(
        range(len(texts)), [shingles(text, 5) for text in texts], 80
    )
    assert [row[1:] for row in expected[600:]] == [(1, 0), (1, 0), (1, 0), (0, 603)]

    tile_dfs, make_tiles = [], jaccard_join._tiles

    def capture_tiles(*args):
        tile_dfs.append(make_tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(jaccard_join, "_tiles", capture_tiles)
    docs_df = make_documents_df(spark, enumerate(texts))
    groups_df = jaccard_groups(docs_df, block_load=6_000, count_links=False)
    assert collect_sorted_rows(groups_df, "doc_id", "component_id") == [
        row[::2] for row in expected
    ]
    # Counting the links would replicate each set across about 36 tiles.
    assert sum(df.count() for df in tile_dfs) < 3 * len(texts)


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (3, "A b"),
        (None, "a b"),
        (4, None),
        (5, None),
        (6, "c"),
    ]
    docs_df = make_documents_df(spark, rows)
    assert collect_sorted_rows(
        jaccard_groups(docs_df), "doc_id", "n_links", "component_id"
    ) == [
        *[(None, 0, None), (2, 2, 2), (2, 2, 2), (3, 2, 2)],
        *[(4, 0, 4), (5, 0, 5), (6, 0, 6)],
    ]
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df, "doc_id") == [
        (None,),
        (2,),
        (4,),
        (5,),
        (6,),
    ]


def test_empty_input_yields_no_groups(spark):
    assert jaccard_groups(make_documents_df(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    shuffled_nodes = Random(4).sample(range(100, 160), 60)
    edges = [(n, n + 1) for n in range(60)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(999, n) for n in range(200, 300)] + [(500, 500)]
    actual = collect_sorted_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    )
    nodes_by_root = {
        0: range(1, 61),
        100: range(101, 160),
        200: [*range(201, 300), 999],
    }
    assert actual == [
        (node, root) for root, nodes in nodes_by_root.items() for node in nodes
    ]


def test_sample_duplicates_match_reference_sql(spark, sample_dir):
    expected = run_sql(reference_sql.TEXT_DUPLICATES, sample_dir)
    assert max(expected["n_links"].to_pylist()) > 1
    assert_same_rows(queries.text_duplicates(spark, sample_dir), expected)
