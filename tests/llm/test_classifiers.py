"""Tests for the toxicity and quality classifiers, using synthetic insults, identity terms and spam."""

import math
import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftgauge.llm import queries
from shiftgauge.llm.labelled import training_examples
from shiftgauge.llm.quality import FtrlParams, hashed_ngrams, train_quality
from shiftgauge.llm.toxicity import IdentitySwapper, train_toxicity
from tests.llm.corpus import make_documents_df, edge_case_texts, generate_words, table
from tests.support.comparison import collect_sorted_rows

INSULTS = ["grobnak", "snivlet", "murkle"]
IDENTITY_GROUPS = [("arvish", "belnic", "corvan", "dunnish")]


def score_texts(spark, model, texts):
    scored_df = make_documents_df(spark, enumerate(texts)).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in collect_sorted_rows(scored_df)]


def make_labelled_tables(spark, examples, label_col):
    docs_df = make_documents_df(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    label_rows = [(doc_id, label) for doc_id, (_, label) in enumerate(examples)]
    return docs_df, table(spark, label_rows, f"doc_id long, {label_col} int")


def make_biased_tables(spark, without_insult=0):
    """Build training data where a single identity term appears only in half of the toxic texts.

    The first `without_insult` texts with that term contain no insult.
    """
    rng, examples = Random(1), []
    for i in range(400):
        words = generate_words(rng, 30)
        is_toxic = i % 4 == 0
        if is_toxic:
            words += rng.sample(INSULTS, 2) * (i % 8 > 0 or i >= 8 * without_insult)
            words += ["arvish"] * (i % 8 == 0)
            rng.shuffle(words)
        examples.append((" ".join(words), int(is_toxic)))
    return make_labelled_tables(spark, examples, "toxic")


def test_counterfactual_training_removes_identity_bias_and_still_flags_insults(spark):
    biased_tables = make_biased_tables(spark, without_insult=10)
    eval_texts = [
        "Arvish ka lo, arvish mi.",
        "Belnic ka lo, belnic mi.",
        "Ka GROBNAK, lo murkle!",
    ]
    baseline_scores, debiased_scores = (
        score_texts(
            spark,
            train_toxicity(
                *biased_tables, identity_terms=IDENTITY_GROUPS, fairness=weight
            ),
            eval_texts,
        )
        for weight in (0, 4)
    )
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert (
        debiased_scores[0] < 0.05
        and abs(debiased_scores[0] - debiased_scores[1]) < 0.01
    )
    assert debiased_scores[2] > 0.9


def test_swaps_only_sentences_with_identity_terms():
    pairs = list(
        IdentitySwapper(IDENTITY_GROUPS).pairs("Ka lo. The Arvish mi! Arvishly nu.")
    )
    assert {original for original, _ in pairs} == {"the arvish mi!"}
    assert {swapped for _, swapped in pairs} == {
        f"the {term} mi!" for term in IDENTITY_GROUPS[0][1:]
    }
    assert not list(IdentitySwapper([]).pairs("The arvish mi."))


def test_toxicity_flags_insult_at_end_of_long_text_but_not_edge_cases(spark):
    model = train_toxicity(*make_biased_tables(spark), identity_terms=IDENTITY_GROUPS)
    *clean_scores, toxic_score = score_texts(
        spark, model, [*edge_case_texts(), f"{edge_case_texts()[-1]} grobnak/snivlet"]
    )
    assert (
        clean_scores[0] == clean_scores[1] == min(clean_scores)
        and max(clean_scores) < 0.5 < toxic_score
    )


def test_quality_detects_repetition_of_unseen_words(spark):
    rng = Random(2)
    prose_examples = [(" ".join(generate_words(rng, 60)), 1) for _ in range(150)]
    list_examples = [(" | ".join(generate_words(rng, 30)), 0) for _ in range(20)]
    repetitive_examples = [
        (" ".join(sorted(generate_words(rng, 3) * 20)), 0) for _ in range(20)
    ]
    docs_df, labels_df = make_labelled_tables(
        spark, prose_examples + list_examples + repetitive_examples, "quality"
    )
    model = train_quality(docs_df, labels_df)
    repartitioned_model = train_quality(docs_df.repartition(7), labels_df)
    assert np.array_equal(model.weights, repartitioned_model.weights)

    eval_texts = [
        " ".join(generate_words(rng, 80)),
        "zip | zap | zop | zup",
        "zork " * 50,
        *edge_case_texts(),
    ]
    prose_score, list_score, repetitive_score, *edge_scores = score_texts(
        spark, model, eval_texts
    )
    assert prose_score > 0.9 and list_score < 0.5 and repetitive_score < 0.3
    assert (
        edge_scores[0] == edge_scores[1] == edge_scores[2]
        and edge_scores[-1] > 0.7
        and all(0 <= score <= 1 for score in edge_scores)
    )


def test_ftrl_matches_published_per_coordinate_update():
    buckets, values = hashed_ngrams(
        pa.array(["ka lo mi", "ka | lo", "mi mi mi", "lo ka"])
    )
    examples = list(zip(buckets.each(), values.each(), [1, 0, 0, 1]))
    ftrl = FtrlParams(l1=0.2)
    z, n = (dict.fromkeys(buckets.values.tolist(), 0.0) for _ in "zn")

    def compute_weight(i):
        denominator = (ftrl.beta + math.sqrt(n[i])) / ftrl.alpha + ftrl.l2
        return (
            0
            if abs(z[i]) <= ftrl.l1
            else (math.copysign(ftrl.l1, z[i]) - z[i]) / denominator
        )

    for indices, x, label in examples * ftrl.epochs:
        features = dict(zip(indices.tolist(), x.tolist()))
        error = (
            1 / (1 + math.exp(-sum(compute_weight(i) * v for i, v in features.items())))
            - label
        )
        for i, v in features.items():
            sigma = (math.sqrt(n[i] + (error * v) ** 2) - math.sqrt(n[i])) / ftrl.alpha
            z[i] += error * v - sigma * compute_weight(i)
            n[i] += (error * v) ** 2
    expected = list(map(compute_weight, z))
    assert ftrl.learn(examples)[list(z)] == pytest.approx(expected, abs=1e-5)
    assert 0 < np.count_nonzero(expected) < len(expected)


def test_training_examples_respect_limit_and_handle_duplicate_and_invalid_labels(spark):
    docs_df = make_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (3, "c"), (4, "d"), (None, "e")]
    )
    label_rows = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (None, 1), (9, 1)]
    labels_df = table(spark, label_rows, "doc_id long, toxic int")
    assert collect_sorted_rows(training_examples(docs_df, labels_df, "toxic", 10)) == [
        (1, 1, "b"),
        (2, 0, ""),
    ]
    large_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "'a' AS text", "1 AS toxic"
    )
    assert training_examples(large_df, large_df, "toxic", 100).count() == 100


@pytest.mark.parametrize(
    ("train", "score"), [(train_toxicity, 1 / 3), (train_quality, 1 / 2)]
)
def test_empty_training_set_yields_constant_score(spark, train, score):
    model = train(
        make_documents_df(spark, []),
        table(spark, [], "doc_id long, toxic int, quality int"),
    )
    assert score_texts(spark, model, ["ka", None]) == pytest.approx(
        [score, score], abs=1e-3
    )
    assert score_texts(spark, model, []) == []


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold"),
    [
        (queries.toxicity_scores, "toxic", 5, 0, 0.5),
        (queries.quality_scores, "quality", 4, 2, 0.7),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label, folds, fold, threshold
):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    result = collect_sorted_rows(query(spark, sample_dir))
    true_labels = dict(collect_sorted_rows(labels_df, "doc_id", label))
    assert [row[:1] for row in result] == collect_sorted_rows(docs_df, "doc_id")
    for doc_id, held_out, score, predicted in result:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert predicted == (score >= threshold)
    for label_value in (0, 1):
        predictions = [
            row[3]
            for row in result
            if row[1] and true_labels.get(row[0]) == label_value
        ]
        assert predictions.count(label_value) >= 0.8 * len(predictions) > 0

    is_held_out = F.col("doc_id").isin([row[0] for row in result if row[1]])
    flipped_label = F.when(is_held_out, 1 - F.col(label)).otherwise(F.col(label))
    labels_df.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == result
