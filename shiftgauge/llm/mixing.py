"""Mix sources to target weights using balanced sampling with the cube method.

If a source's target is 1.4 times its size, each document is included once, and a second time with
probability 0.4. Independent sampling would miss the target due to variance. The cube method
(Deville and Tillé, "Efficient balanced sampling: the cube method", Biometrika 2004) instead moves
the inclusion probabilities towards 0 or 1 in a random walk that preserves the expected word and
document counts. This flight phase runs in blocks of bounded size. The few undecided documents from
each block are merged and processed again, until each source needs only one small landing phase.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftgauge.llm.staging import hash_bucket, stage_to_parquet, stage_with_metrics
from shiftgauge.operators.ordering import number_rows
from shiftgauge.operators.reshape import union_all

LANDING_SIZE = 16

_JOINT_FLIGHT_SIZE = 512
_MAX_FLIGHTS = 8
_TARGET_TOLERANCE = 0.002
_WORD = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] | Mapping[str, float],
    fraction: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    block_size: int = 4_096,
) -> DataFrame:
    """Compute each document's copy count for a mix of `fraction` times the total word count.

    `weights` is either a mapping from source to weight (default 0) or a sequence assigned
    round-robin to sources in code point order, nulls last. Each target is capped at `max_repeats`
    times the source's size, and the excess is redistributed by weight. Documents are never split,
    so a source misses its target by a few words, and at worst by about half a document.

    Returns one row per input row: `doc_id`, `source`, `row_key`, `size` (word count, 0 for null
    text), `source_size`, `target`, `copies` and `taken` (`copies` times `size`). Duplicate rows are
    sampled separately. The plan is deterministic for a given input and seed, in any row order.
    """
    if block_size < 2 * LANDING_SIZE:
        raise ValueError(f"A block must hold at least {2 * LANDING_SIZE} documents.")
    word_count = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    doc_sizes = stage_to_parquet(
        docs.select("doc_id", "source", _row_hash(docs), word_count.alias("size"))
    )
    sources, metrics = stage_with_metrics(
        source_targets(doc_sizes, weights, fraction, max_repeats).withColumn(
            "blocks", F.ceil(F.col("documents") / block_size)
        ),
        blocks=F.max("blocks"),
    )
    rate = F.least(
        F.nvl(F.try_divide("target", "source_size"), F.lit(0)), F.lit(max_repeats)
    )
    units = (
        doc_sizes.join(sources, doc_sizes["source"].eqNullSafe(sources["source"]))
        .drop(sources["source"])
        .withColumns(
            {
                "copies": F.floor(rate),
                "chance": rate - F.floor(rate),
                "block": hash_bucket(F.col("blocks"), "row_key"),
            }
        )
    )
    sampled = _draw_balanced_sample(
        units, metrics["blocks"] or 1, block_size // LANDING_SIZE, seed
    )
    copies = F.col("copies") + F.col("chance").cast("long")
    return sampled.select(
        *doc_sizes.columns,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its copy count from `plan_mix`, preserving all columns."""
    join_key = F.concat_ws(":", "doc_id", "row_key").alias("key")
    copy_counts = (
        plan.filter(F.col("copies") > 0)
        .groupBy(join_key)
        .agg(F.sum("copies").alias("copies"))
    )
    keyed_docs = docs.select(
        "doc_id", _row_hash(docs), F.struct("*").alias("row")
    ).select(join_key, "row")
    return (
        keyed_docs.dropDuplicates(["key"])
        .join(copy_counts, "key")
        .select("row", F.explode(F.sequence(F.lit(1), "copies")))
        .select("row.*")
    )


def source_targets(
    doc_sizes: DataFrame,
    weights: Sequence[float] | Mapping[str, float],
    fraction: float,
    max_repeats: int,
) -> DataFrame:
    """Return a 1-based `source_no`, `documents`, `source_size` and `target` for each source."""
    totals = doc_sizes.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    with_null_flag = totals.withColumn("unnamed", F.col("source").isNull())
    sources = number_rows(with_null_flag, ["unnamed", "source"], "source_no").drop(
        "unnamed"
    )
    weight = _source_weight(weights)
    cap = F.col("source_size") * max_repeats

    # Words per unit of weight rise as sources reach their cap and their excess is redistributed.
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight > cap
        remaining_words, uncapped_weight, num_capped = sources.agg(
            F.sum("source_size") * fraction
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
            F.count_if(is_capped),
        ).first()
        if not uncapped_weight or num_capped == prev_num_capped:
            return sources.withColumn("target", F.least(weight * words_per_weight, cap))
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped


def fly(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Run the flight phase, rounding all but at most `LANDING_SIZE` probabilities to 0 or 1.

    Preserves the expected word and document counts and each unit's expectation. Each step follows
    a direction that changes neither count up to the boundary of the cube, which decides a unit.
    Large inputs are updated in vectorized triples. The last few hundred units are updated jointly
    to offset the largest, so that only small units remain for the landing phase.
    """
    chances = chances.copy()
    while len(undecided := np.flatnonzero(chances % 1)) > LANDING_SIZE:
        if (
            len(undecided) <= _JOINT_FLIGHT_SIZE
            and len(np.unique(sizes[undecided])) > 2
        ):
            active_indices = undecided[None]
            direction = _largest_unit_direction(chances[undecided], sizes[undecided])[
                None
            ]
        else:
            num_triples = min(len(undecided) // 3, len(undecided) - LANDING_SIZE)
            active_indices = undecided[: 3 * num_triples].reshape(num_triples, 3)
            direction = np.cross(sizes[active_indices], np.ones(3))
            direction[~direction.any(axis=1)] = (1, -1, 0)
        current = chances[active_indices]
        with np.errstate(divide="ignore"):
            max_forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min(axis=1)
            max_backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min(axis=1)
        step = np.where(
            random.random(len(current)) * (max_forward + max_backward) < max_backward,
            max_forward,
            -max_backward,
        )
        updated = current + step[:, None] * direction
        chances[active_indices] = np.where(
            np.abs(updated - updated.round()) < 1e-9, updated.round(), updated
        )
    return chances


def _largest_unit_direction(chances: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the direction that raises the largest unit's probability.

    The increase is offset with the smallest possible change to the other units.
    """
    largest = sizes.argmax()
    variances = chances * (1 - chances)
    variances[largest] = 0
    centred = sizes - variances @ sizes / variances.sum()
    direction = -variances * (
        1 / variances.sum() + centred * centred[largest] / (variances @ centred**2)
    )
    direction[largest] = 1
    return direction


def draw_balanced(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Draw a balanced sample by running the flight and landing phases.

    A unit much larger than the rest can leave the flight phase far from any balanced rounding. In
    that case, try up to `_MAX_FLIGHTS` times and return the sample closest to the target.
    """
    attempts = []
    for _ in range(_MAX_FLIGHTS):
        sample = run_landing_phase(fly(chances, sizes, random), sizes, random)
        error = abs((sample - chances) @ sizes)
        if error <= _TARGET_TOLERANCE * sizes.sum():
            return sample
        attempts.append((error, sample))
    return min(attempts, key=lambda attempt: attempt[0])[1]


def run_landing_phase(
    chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Decide the remaining units by sampling one of their possible 0/1 roundings.

    Each rounding is weighted by its probability under independent sampling, with a strong penalty
    for word count error and a weak penalty for document count error.
    """
    undecided = np.flatnonzero(chances % 1)
    log_probs = word_errors = doc_errors = np.zeros(1)
    for prob, size in zip(chances[undecided], sizes[undecided]):
        log_probs = np.add.outer([np.log1p(-prob), np.log(prob)], log_probs).ravel()
        word_errors = np.add.outer(
            [-prob * size, (1 - prob) * size], word_errors
        ).ravel()
        doc_errors = np.add.outer([-prob, 1 - prob], doc_errors).ravel()
    word_tolerance = max(0.001 * sizes[undecided].sum(), 0.25)
    imbalance = (word_errors / word_tolerance) ** 2 + doc_errors**2
    choice = np.argmax(log_probs - imbalance / 2 + random.gumbel(size=len(log_probs)))
    sample = chances.copy()
    sample[undecided] = (choice >> np.arange(len(undecided))) & 1
    return sample


def _draw_balanced_sample(
    units: DataFrame, max_blocks: int, merge_factor: int, seed: int
) -> DataFrame:
    """Round each unit's `chance` to 0 or 1, recursively merging blocks of undecided units."""

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("row_key", "ascending")])
        block_info = {
            name: block[name][0].as_py() for name in ("source_no", "block", "blocks")
        }
        random = np.random.default_rng([seed, *block_info.values()])
        sampler = draw_balanced if block_info["blocks"] == 1 else fly
        chances = sampler(block["chance"].to_numpy(), block["size"].to_numpy(), random)
        return block.set_column(
            block.column_names.index("chance"), "chance", pa.array(chances)
        )

    sampled = units.groupBy("source_no", "block").applyInArrow(
        sample_block, units.schema
    )
    if max_blocks == 1:
        return sampled
    sampled = stage_to_parquet(sampled)
    is_decided = F.col("chance") % 1 == 0
    undecided_units = sampled.filter(~is_decided).withColumns(
        {
            "block": F.floor(F.col("block") / merge_factor),
            "blocks": F.ceil(F.col("blocks") / merge_factor),
        }
    )
    sampled_remainder = _draw_balanced_sample(
        undecided_units, -(-max_blocks // merge_factor), merge_factor, seed
    )
    return union_all([sampled.filter(is_decided), sampled_remainder])


def _source_weight(weights: Sequence[float] | Mapping[str, float]) -> Column:
    if isinstance(weights, Mapping):
        weight_map = F.create_map(*map(F.lit, chain.from_iterable(weights.items())))
        return F.coalesce(F.try_element_at(weight_map, "source"), F.lit(0.0))
    return F.lit(list(map(float, weights)))[
        ((F.col("source_no") - 1) % len(weights)).cast("int")
    ]


def _row_hash(docs: DataFrame) -> Column:
    """Hash all columns to distinguish rows with duplicate or null ids."""
    metadata_columns = (
        docs[f"`{name.replace('`', '``')}`"] for name in docs.columns if name != "text"
    )
    metadata_json = F.to_json(F.struct(*metadata_columns))
    return F.xxhash64("text", F.isnull("text"), metadata_json).alias("row_key")
