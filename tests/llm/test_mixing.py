from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftgauge.llm import queries
from shiftgauge.llm.mixing import LANDING_SIZE, apply_mix, draw_balanced, fly, plan_mix
from tests.llm.corpus import edge_case_texts, table
from tests.support.comparison import collect_sorted_rows

DOCS_SCHEMA = "doc_id long, source string, text string"


def collect_source_totals(plan_df):
    agg_exprs = (
        F.max("source_size"),
        F.max("target"),
        F.sum("taken"),
        F.sum("copies"),
        F.count("*"),
    )
    return {
        row[0]: row[1:] for row in plan_df.groupBy("source").agg(*agg_exprs).collect()
    }


@pytest.mark.parametrize("distinct_sizes", [1, 2, 3, 5_000])
def test_flight_phase_preserves_expected_count_and_size(distinct_sizes):
    rng = np.random.default_rng(0)
    sizes = rng.integers(0, distinct_sizes, 3_000)
    probs = rng.random(3_000)
    updated_probs = fly(probs, sizes, rng)
    assert (
        np.count_nonzero(updated_probs % 1) <= LANDING_SIZE
        and 0 <= updated_probs.min() <= updated_probs.max() <= 1
    )
    assert (updated_probs.sum(), updated_probs @ sizes) == pytest.approx(
        (probs.sum(), probs @ sizes)
    )


def test_balanced_sampling_preserves_inclusion_probabilities():
    rng = np.random.default_rng(1)
    sizes = rng.integers(50, 500, 40)
    probs = np.linspace(0.1, 0.9, 40)
    inclusion_rates = np.mean(
        [draw_balanced(probs, sizes, rng) for _ in range(600)], axis=0
    )
    assert np.abs(inclusion_rates - probs).max() < 0.08


def test_sampling_stays_balanced_with_size_outlier():
    rng = np.random.default_rng(2)
    sizes = np.append(rng.lognormal(5.5, 0.9, 499).astype(int), 20_000)
    for _ in range(10):
        selected = draw_balanced(np.full(500, 0.4), sizes, rng)
        assert selected @ sizes == pytest.approx(0.4 * sizes.sum(), rel=0.005)
        assert selected.sum() == pytest.approx(200, abs=2)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    word_counts = {"B": 10, "a": 60, "z": 0, "é": 1_000, "🙂": 70, None: 860}
    rows = [
        (None, source, "w " * (n // 10))
        for source, n in word_counts.items()
        for _ in range(10)
    ]
    source_totals = collect_source_totals(
        plan_mix(table(spark, rows, DOCS_SCHEMA), (5, 2, 1))
    )
    remaining_budget = 2_000 - 30 - 180 - 210
    expected_targets = {
        "B": 30,
        "a": 180,
        "z": 0,
        "é": remaining_budget * 5 / 6,
        "🙂": 210,
        None: remaining_budget / 6,
    }
    for source, (size, target, sampled_size, *_) in source_totals.items():
        assert (size, target) == (
            word_counts[source],
            pytest.approx(expected_targets[source]),
        )
        assert abs(sampled_size - target) <= size / 20


def test_skewed_source_meets_size_and_count_targets_across_blocks_deterministically(
    spark,
):
    rng = Random(3)
    rows = [
        (n, "hot" if n % 5 else "cold", "w " * rng.randint(0, 90)) for n in range(2_000)
    ]
    docs_df = table(spark, [*rows, (2_000, "unwanted", "w w")], DOCS_SCHEMA)
    weights = {"hot": 1, "cold": 1}
    plan_df = plan_mix(docs_df, weights, block_size=128)
    for size, target, sampled_size, copies, num_docs in collect_source_totals(
        plan_df
    ).values():
        assert (
            abs(sampled_size - target) < 10
            and abs(copies - num_docs * target / size) <= 3
        )
    assert collect_source_totals(plan_df)["unwanted"][1:3] == (0, 0)
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(docs_df.repartition(7), weights, block_size=128)
    )
    assert collect_sorted_rows(plan_df) != collect_sorted_rows(
        plan_mix(docs_df, weights, block_size=128, seed=1)
    )


def test_apply_mix_replicates_edge_case_rows_as_planned(spark):
    rows = [(doc_id, "odd", text) for doc_id, text in enumerate(edge_case_texts())]
    rows += [
        (None, None, "a b"),
        (None, None, "c"),
        (9, "x", "d"),
        (9, "x", "d"),
        (9, "x", "e f"),
    ]
    docs_df = table(spark, rows, DOCS_SCHEMA)
    plan_df = plan_mix(docs_df, (5, 2, 1))
    sizes = [
        size
        for _, size in collect_sorted_rows(
            plan_df.filter("source = 'odd'"), "doc_id", "size"
        )
    ]
    assert sizes == [len((text or "").encode().split()) for text in edge_case_texts()]
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    expected = [
        (row.doc_id, row.size) for row in plan_df.collect() for _ in range(row.copies)
    ]
    actual = [
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text")
    ]
    assert Counter(actual) == Counter(expected) and Counter(actual)[9, 1] == 6


@pytest.mark.parametrize("rows", [[], [(1, "a", None), (2, None, "")]])
def test_corpus_without_words_yields_empty_mix(spark, rows):
    plan_df = plan_mix(table(spark, rows, DOCS_SCHEMA), (5, 2, 1))
    assert collect_sorted_rows(plan_df, "target", "copies", "taken") == [
        (0, 0, 0)
    ] * len(rows)


def test_sample_mix_meets_source_targets(spark, sample_dir):
    mix_df = queries.source_mix(spark, sample_dir)
    sizes, targets, sampled_sizes, *_ = zip(
        *(row for _, row in sorted(collect_source_totals(mix_df).items()))
    )
    assert sum(targets) == pytest.approx(sum(sizes))
    assert np.divide(targets[:4], targets[2]) == pytest.approx([5, 2, 1, 5])
    assert sampled_sizes == pytest.approx(targets, rel=0.01)
    assert mix_df.filter("taken > 3 * size").isEmpty()
