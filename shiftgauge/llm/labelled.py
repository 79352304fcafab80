"""Shared text classifier utilities: training examples, holdout splits and scoring."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.llm.staging import bounded_sample
from shiftgauge.llm.words import chunk_slices, sanitize_text
from shiftgauge.operators.execution import broadcast_if_small


def in_fold(folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `folds`, is `fold`. False for null."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def training_examples(
    docs: DataFrame, labels: DataFrame, label_column: str, max_rows: int
) -> DataFrame:
    """Return `doc_id`, `label` and `text` for up to `max_rows` labelled documents, sampled by hash.

    Rows with a null id or a label other than 0 or 1 are skipped. Conflicting labels resolve to 1,
    and if several texts share an id, the lexicographically greatest is used.
    """
    valid_labels = (
        labels.select("doc_id", F.col(label_column).cast("int").alias("label"))
        .filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels = broadcast_if_small(
        bounded_sample(valid_labels, "doc_id", max_rows, valid_labels.count())
    )
    return (
        docs.select("doc_id", "text")
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(sanitize_text(F.max("text")).alias("text"))
    )


def sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def predict_probability(
    compute_logits: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Return a linear model's predicted probability for each full text, treating null as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        logits = np.empty(len(texts))
        for row_slice in chunk_slices(texts):
            logits[row_slice] = compute_logits(texts[row_slice])
        return pa.array(sigmoid(logits))

    return score(sanitize_text(text))
