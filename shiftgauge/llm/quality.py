"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

Follow-the-regularised-leader (McMahan et al., "Ad Click Prediction: a View from the Trenches", KDD
2013) uses a per-bucket learning rate and produces sparse weights. One model is trained per shard
of examples, in parallel, and their weights are averaged.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.llm.labelled import predict_probability, sigmoid, training_examples
from shiftgauge.llm.staging import hash_bucket, stage_with_metrics
from shiftgauge.llm.words import Runs, rechunk_batches, ngrams, split_terms
from shiftgauge.operators.execution import repartition_by_key

BUCKETS = 1 << 20

_SHARD_ROWS = 4_000
_REPEAT_WINDOW = 3


class FtrlParams(NamedTuple):
    """FTRL hyperparameters: learning rate schedule, L1 and L2 penalties, and epoch count.

    The learning rate is `alpha / (beta + sqrt(sum of squared gradients))`.
    """

    alpha: float = 4.0
    beta: float = 0.2
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 4

    def learn(self, examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
        """Train for `epochs` passes on (distinct buckets, values, label) tuples; return weights."""
        linear_sums = np.zeros(BUCKETS)
        squared_sums = np.zeros(BUCKETS)
        for buckets, values, label in examples * self.epochs:
            linear_sum = linear_sums[buckets]
            squared_sum = squared_sums[buckets]
            weights = self._leader(linear_sum, squared_sum)
            gradient = (sigmoid(weights @ values) - label) * values
            new_squared_sum = squared_sum + gradient**2
            sigma = (np.sqrt(new_squared_sum) - np.sqrt(squared_sum)) / self.alpha
            linear_sums[buckets], squared_sums[buckets] = (
                linear_sum + gradient - sigma * weights,
                new_squared_sum,
            )
        return self._leader(linear_sums, squared_sums)

    def _leader(self, linear_sum: np.ndarray, squared_sum: np.ndarray) -> np.ndarray:
        soft_thresholded = linear_sum - np.clip(linear_sum, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_sum)) / self.alpha + self.l2
        )


class QualityModel(NamedTuple):
    """A sparse model of bucket indices and their nonzero weights. Bucket 0 holds the bias."""

    buckets: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is high quality.

        Null and empty texts are scored using only the bias.
        """
        return predict_probability(self._logits, text)

    def _logits(self, texts: pa.Array) -> np.ndarray:
        weights = np.zeros(BUCKETS)
        weights[self.buckets] = self.weights
        buckets, values = hashed_ngrams(texts)
        return np.bincount(
            buckets.owners, weights[buckets.values] * values.values, len(texts)
        )


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 40_000,
    ftrl: FtrlParams = FtrlParams(),
) -> QualityModel:
    """Train a `labels.quality` classifier on the `text` of at most `max_training_rows` documents.

    The model is independent of row order and partitioning. With no training examples, every text
    scores 0.5.
    """
    examples, metrics = stage_with_metrics(
        training_examples(docs, labels, "quality", max_training_rows), rows=F.count("*")
    )
    num_shards = max(-(-metrics["rows"] // _SHARD_ROWS), 1)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard_examples = []
        shuffled = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
        for batch in rechunk_batches(shuffled.to_batches()):
            buckets, values = hashed_ngrams(batch["text"])
            shard_examples += zip(
                buckets.each(), values.each(), batch["label"].to_pylist()
            )
        weights = ftrl.learn(shard_examples)
        return pa.table(
            {"bucket": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded_df = examples.withColumns(
        {"shard": hash_bucket(num_shards, "doc_id"), "turn": F.hash("doc_id")}
    )
    shard_weights = (
        repartition_by_key(sharded_df, "shard")
        .groupBy("shard")
        .applyInArrow(train_shard, "bucket long, weight double")
    )
    # Sum as decimals so the result does not depend on aggregation order.
    mean_weight = (
        F.sum(F.col("weight").cast("decimal(18,9)")).cast("double") / num_shards
    )
    model = (
        shard_weights.groupBy("bucket")
        .agg(mean_weight.alias("weight"))
        .toArrow()
        .sort_by("bucket")
    )
    return QualityModel(model["bucket"].to_numpy(), model["weight"].to_numpy())


def hashed_ngrams(texts: pa.Array) -> tuple[Runs, Runs]:
    """Hash each text into a sparse feature vector of bucket indices and values.

    Words are case-sensitive, and runs of symbols count as words. N-grams of repeated-word flags
    are also included, to capture repetition regardless of vocabulary. A bucket's value is the
    square root of its relative frequency among the text's n-grams, so long and short texts have
    the same norm.
    """
    words = split_terms(texts, keep_symbols=True).hashes()
    flat_indices = [np.arange(len(texts)) * BUCKETS]
    for grams in (words, ngrams(words, 2), ngrams(_flag_repeated_words(words), 4)):
        flat_indices.append(
            grams.owners * BUCKETS + (grams.values % (BUCKETS - 1) + 1).view(np.int64)
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    text_ids, buckets = np.divmod(flat_indices, BUCKETS)
    values = np.where(
        buckets == 0, 1, np.sqrt(counts / np.bincount(text_ids, counts)[text_ids])
    )
    lengths = np.bincount(text_ids)
    return (
        Runs.of_lengths(buckets.astype(np.int32), lengths),
        Runs.of_lengths(values.astype(np.float32), lengths),
    )


def _flag_repeated_words(words: Runs) -> Runs:
    """Flag each word: 2 if it occurs in the previous `_REPEAT_WINDOW` words of its text, else 1."""
    flags = np.ones(len(words.values), np.uint64)
    values = words.values
    text_ids = words.owners
    for lag in range(1, _REPEAT_WINDOW + 1):
        flags[lag:][
            (values[lag:] == values[:-lag]) & (text_ids[lag:] == text_ids[:-lag])
        ] = 2
    return Runs(flags, words.bounds)
