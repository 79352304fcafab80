"""A toxicity classifier trained not to flag text merely for mentioning an identity group.

The model is a logistic regression on capped counts of unigrams, word prefixes and bigrams. Its
weights are non-negative, so benign text around an insult cannot offset it. Each labelled sentence
that contains an identity term is paired with counterfactuals that substitute other terms, and
differences between their logits are penalised (Garg et al., "Counterfactual Fairness in Text
Classification through Robustness", AIES 2019).
"""

import re
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.llm.labelled import predict_probability, sigmoid, training_examples
from shiftgauge.llm.staging import stage_with_metrics
from shiftgauge.llm.words import (
    Runs,
    distinct,
    hash_strings,
    rechunk_batches,
    ngrams,
    splitmix64,
    split_terms,
)

# Identity terms by category. Terms in the same category are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "american",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "mexican",
        "white",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("blind", "deaf", "disabled", "elderly", "young"),
    ("citizens", "foreigners", "immigrants", "refugees"),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_MAX_COUNT = 3
_SWAPS_PER_SENTENCE = 3
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_MAX_SWEEPS = 100


class ToxicityModel(NamedTuple):
    """Logistic regression parameters: ascending feature hashes, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is toxic. Null or empty text scores lowest."""
        return predict_probability(self._logits, text)

    def _logits(self, texts: pa.Array) -> np.ndarray:
        columns, counts = _count_features(texts, self.features)
        weighted_counts = self.weights[columns.values] * counts.values
        return self.bias + np.bincount(columns.owners, weighted_counts, len(texts))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 20_000,
    max_features: int = 8_192,
    sparsity: float = 0.5,
    fairness: float = 4.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
) -> ToxicityModel:
    """Train a model to predict `labels.toxic` from the `text` of up to `max_training_rows` docs.

    Spark extracts the features, selects the `max_features` most associated with toxicity and builds
    the counterfactual pairs; only the resulting small matrix is fitted on the driver. Relative to
    the summed log loss, `sparsity` scales the L1 penalty and `fairness` scales the squared logit
    differences of the pairs. With no training examples, every text scores 1/3.
    """
    examples, class_counts = stage_with_metrics(
        training_examples(docs, labels, "toxic", max_training_rows),
        toxic=F.count_if(F.col("label") == 1),
        clean=F.count_if(F.col("label") == 0),
    )
    features = _select_features(
        examples, class_counts["toxic"], class_counts["clean"], max_features
    )
    swapper = IdentitySwapper(identity_terms)

    def to_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            yield _to_matrix_batch(
                batch["label"], *_count_features(batch["text"], features)
            )
            yield from _counterfactual_differences(batch["text"], swapper, features)

    rows = examples.mapInArrow(
        to_matrix, "label int, columns array<int>, values array<tinyint>"
    )
    matrix = (
        rows.groupBy(rows.columns)
        .count()
        .withColumn("order", F.xxhash64(*rows.columns))
    )
    weights, bias = _fit(
        matrix.toArrow().sort_by("order"), len(features), sparsity, fairness
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


class IdentitySwapper:
    """Generates counterfactual sentences by swapping identity terms within their category."""

    def __init__(self, identity_terms: Sequence[Sequence[str]]):
        self._others = {
            term.lower(): [other for other in category if other != term] or [term]
            for category in identity_terms
            for term in category
        }
        terms_pattern = "|".join(map(re.escape, self._others)) or "(?!)"
        self._mention = re.compile(rf"\b(?:{terms_pattern})\b")

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield lowercased (sentence, counterfactual) pairs for sentences with an identity term."""
        text = text.lower()
        if self._mention.search(text):
            for sentence in filter(self._mention.search, _SENTENCE_END.split(text)):
                base_seed = zlib.crc32(sentence.encode())
                for seed in range(base_seed, base_seed + _SWAPS_PER_SENTENCE):
                    yield sentence, self._swap(sentence, seed)

    def _swap(self, sentence: str, seed: int) -> str:
        def replace_term(mention: re.Match) -> str:
            choices = self._others[mention[0]]
            return choices[seed % len(choices)]

        return self._mention.sub(replace_term, sentence)


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the document indices and hashes of unigram, word prefix and bigram occurrences.

    Only `_MAX_COUNT` occurrences of a word per document produce unigrams and prefixes.
    """
    terms = split_terms(pc.utf8_lower(texts), keep_symbols=False)
    vocab_size = max(len(terms.vocabulary), 1)
    occurrences = np.sort(terms.codes.owners * vocab_size + terms.codes.values)
    exceeds_cap = (
        occurrences
        == np.pad(occurrences, (_MAX_COUNT, 0), constant_values=-1)[: len(occurrences)]
    )
    doc_indices, codes = np.divmod(occurrences[~exceeds_cap], vocab_size)
    word_hashes = hash_strings(terms.vocabulary)
    bigrams = ngrams(Runs(word_hashes[terms.codes.values], terms.codes.bounds), 2)
    feature_groups = [
        (doc_indices, word_hashes[codes]),
        (bigrams.owners, bigrams.values),
    ]
    word_lengths = pc.utf8_length(terms.vocabulary).to_numpy()[codes]
    for length in _STEM_LENGTHS:
        prefixes = pc.utf8_slice_codeunits(
            terms.vocabulary, 0, length
        ).dictionary_encode()
        hashes = splitmix64(hash_strings(prefixes.dictionary))[
            prefixes.indices.to_numpy()
        ]
        feature_groups.append(
            (doc_indices[word_lengths > length], hashes[codes[word_lengths > length]])
        )
    all_doc_indices, all_hashes = map(np.concatenate, zip(*feature_groups))
    return all_doc_indices, all_hashes.view(np.int64)


def _count_features(texts: pa.Array, features: np.ndarray) -> tuple[Runs, Runs]:
    """Return a sparse row for each text: indices into `features` and their capped counts."""
    doc_indices, hashes = _extract_features(texts)
    columns = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    num_columns = max(len(features), 1)
    flat_indices, counts = np.unique(
        (doc_indices * num_columns + columns)[columns >= 0], return_counts=True
    )
    return _sparse_rows(
        *np.divmod(flat_indices, num_columns),
        np.minimum(counts, _MAX_COUNT),
        len(texts),
    )


def _sparse_rows(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray, row_count: int
) -> tuple[Runs, Runs]:
    columns = Runs.of_lengths(
        columns.astype(np.int32), np.bincount(rows, minlength=row_count)
    )
    return columns, Runs(values.astype(np.int8), columns.bounds)


def _select_features(
    examples: DataFrame, num_toxic: int, num_clean: int, limit: int
) -> np.ndarray:
    """Select up to `limit` features that are most significantly overrepresented in toxic texts."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            doc_indices, hashes = _extract_features(batch["text"])
            features, codes = np.unique(hashes, return_inverse=True)
            codes, doc_indices = np.divmod(
                distinct(codes * batch.num_rows + doc_indices), batch.num_rows
            )
            is_toxic = batch["label"].to_numpy()[doc_indices] == 1
            yield pa.record_batch(
                {
                    "feature": features,
                    "toxic": np.bincount(codes[is_toxic], minlength=len(features)),
                    "texts": np.bincount(codes, minlength=len(features)),
                }
            )

    doc_frequencies = (
        examples.mapInArrow(
            count_doc_frequencies, "feature long, toxic long, texts long"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    )
    score = (
        F.col("toxic") - F.col("texts") * (num_toxic / max(num_toxic + num_clean, 1))
    ) / F.sqrt("texts")
    ranked = doc_frequencies.filter((F.col("toxic") > 1) & (score > 0)).orderBy(
        score.desc(), "feature"
    )
    return np.sort(ranked.limit(limit).toArrow()["feature"].to_numpy())


def _to_matrix_batch(labels: pa.Array, columns: Runs, values: Runs) -> pa.RecordBatch:
    return pa.record_batch(
        {"label": labels, "columns": columns.to_arrow(), "values": values.to_arrow()}
    )


def _counterfactual_differences(
    texts: pa.Array, swapper: IdentitySwapper, features: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield unlabelled rows of each sentence's feature counts minus its counterfactual's."""
    pairs = [pair for text in texts.to_pylist() for pair in swapper.pairs(text)]
    if pairs:
        columns, counts = _count_features(
            pa.array(chain.from_iterable(pairs)), features
        )
        pair, is_swapped = np.divmod(columns.owners, 2)
        num_columns = max(len(features), 1)
        flat_indices, inverse = np.unique(
            pair * num_columns + columns.values, return_inverse=True
        )
        diffs = np.bincount(
            inverse, np.where(is_swapped, -counts.values, counts.values)
        )
        rows = _sparse_rows(
            *np.divmod(flat_indices[diffs != 0], num_columns),
            diffs[diffs != 0],
            len(pairs),
        )
        yield _to_matrix_batch(pa.nulls(len(pairs), pa.int32()), *rows)


def _fit(
    matrix: pa.Table, num_features: int, sparsity: float, fairness: float
) -> tuple[np.ndarray, float]:
    """Minimize log loss plus L1 and fairness penalties by coordinate descent with Newton steps."""
    labels = matrix["label"].fill_null(-1).to_numpy()
    is_pair_diff = labels < 0
    sample_weights = matrix["count"].to_numpy()
    rows = pc.list_parent_indices(matrix["columns"]).to_numpy()
    columns = pc.list_flatten(matrix["columns"]).to_numpy()
    values = pc.list_flatten(matrix["values"]).to_numpy()
    entries_by_column = Runs.of_lengths(
        np.argsort(columns, kind="stable"), np.bincount(columns, minlength=num_features)
    ).each()
    weights = np.zeros(num_features)
    bias = 0.0
    logits = np.zeros(len(labels))

    def compute_derivatives(
        subset: np.ndarray | slice,
    ) -> tuple[np.ndarray, np.ndarray]:
        probs = sigmoid(logits[subset])
        grad = np.where(
            is_pair_diff[subset], fairness * logits[subset], probs - labels[subset]
        )
        hess = np.where(is_pair_diff[subset], fairness, probs * (1 - probs))
        return grad * sample_weights[subset], hess * sample_weights[subset]

    for _ in range(_MAX_SWEEPS):
        # Pseudocounts of 0.1 toxic and 0.2 clean examples keep the bias finite.
        grad, hess = compute_derivatives(~is_pair_diff)
        base_prob = sigmoid(bias)
        step = -(grad.sum() + 0.3 * base_prob - 0.1) / (
            hess.sum() + 0.3 * base_prob * (1 - base_prob)
        )
        step = float(np.clip(step, -2, 2))
        bias, max_change = bias + step, abs(step)
        logits[~is_pair_diff] += step

        weight_grad = (
            np.bincount(
                columns,
                compute_derivatives(slice(None))[0][rows] * values,
                num_features,
            )
            + sparsity
        )
        active = np.flatnonzero((weights > 0) | (weight_grad < 0))
        for column in active[np.argsort(weight_grad[active], kind="stable")]:
            subset, column_values = (
                rows[entries_by_column[column]],
                values[entries_by_column[column]],
            )
            grad, hess = compute_derivatives(subset)
            step = -(grad @ column_values + sparsity) / (hess @ column_values**2 + 1e-9)
            step = max(min(step, 1.0), -0.5, -weights[column])
            weights[column] += step
            logits[subset] += step * column_values
            max_change = max(max_change, abs(step))
        if max_change < 1e-3:
            break
    return weights, bias
