"""PartEnum signatures: two sets that meet the similarity threshold are guaranteed to share one.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006.

1. Sets are grouped into bands by size. A pair is matched in the band of its larger set, so a set
   near its band's upper limit also gets signatures for the next band. Within a band, similar sets
   have a Hamming distance of at most k.
2. The hash space is partitioned into more than k / 2 parts of three cells each. At least one part
   contains at most one difference, so two of its cells are identical in both sets.
3. Each pair of cells in a part yields a signature: a hash of the set's elements in those cells.

Signatures covering few elements cause false positives. To reduce them, extra parts are allocated
and each set keeps only the signatures covering the most elements, just enough that k differences
cannot invalidate them all. All sets use the same ranking, so of two similar sets, the one with the
earlier cutoff retains an unaffected signature that the other also retains.
"""

import numpy as np

from shiftgauge.llm.words import Runs, splitmix64

CELLS_PER_PART = 3

_BAND_GROWTH = 1.5
_PART_COUNT_FACTOR = 1.1


def signatures(sets: Runs, threshold_pct: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each signature's set index and hash, for Jaccard similarity >= `threshold_pct`.

    The sets must be non-empty and contain uniformly distributed 64-bit hashes.
    """
    limits = _band_limits(threshold_pct)
    sizes = sets.lengths
    band_ids = np.searchsorted(limits, sizes)
    needs_next_band = sizes * 100 // threshold_pct > limits[band_ids]
    boundary_sets = Runs.of_lengths(
        sets.values[needs_next_band[sets.owners]], sizes[needs_next_band]
    )
    set_ids, hashes = _band_signatures(sets, limits[band_ids], threshold_pct)
    boundary_ids, boundary_hashes = _band_signatures(
        boundary_sets, limits[band_ids[needs_next_band] + 1], threshold_pct
    )
    set_ids = np.concatenate([set_ids, np.flatnonzero(needs_next_band)[boundary_ids]])
    return set_ids, np.concatenate([hashes, boundary_hashes]).view(np.int64)


def _band_limits(threshold_pct: int) -> np.ndarray:
    """Return the maximum set size of each band. Similar sets are at most one band apart."""
    growth = max(_BAND_GROWTH, 100 / threshold_pct)
    limits = [1]
    while limits[-1] < 2**40:
        limits.append(int(limits[-1] * growth) + 1)
    return np.array(limits)


def _max_hamming_distance(
    size: np.ndarray, other_size: np.ndarray, threshold_pct: int
) -> np.ndarray:
    return (size + other_size) * (100 - threshold_pct) // (100 + threshold_pct)


def _band_signatures(
    sets: Runs, limits: np.ndarray, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each set's signatures for the band whose maximum size is given in `limits`."""
    num_parts = (
        _max_hamming_distance(limits, limits, threshold_pct) * _PART_COUNT_FACTOR
    ).astype(np.int64) // 2 + 1
    part_offsets = np.cumsum(num_parts) - num_parts
    set_ids = sets.owners
    high_bits = (sets.values >> 32).view(np.int64)
    cell_ids = part_offsets[set_ids] * CELLS_PER_PART + (
        (high_bits * (num_parts * CELLS_PER_PART)[set_ids]) >> 32
    )
    cell_sums = np.zeros(num_parts.sum() * CELLS_PER_PART, np.uint64)
    np.add.at(cell_sums, cell_ids, splitmix64(sets.values))
    cell_counts = np.bincount(cell_ids, minlength=len(cell_sums))

    cell_set_ids = np.repeat(np.arange(len(num_parts)), num_parts * CELLS_PER_PART)
    local_cell_ids = (
        np.arange(len(cell_sums)) - part_offsets[cell_set_ids] * CELLS_PER_PART
    )
    salts = splitmix64(
        splitmix64(limits.view(np.uint64))[cell_set_ids]
        + local_cell_ids.view(np.uint64)
    )
    hashes = splitmix64(_leave_one_out_sums(cell_sums) + salts)
    order = np.lexsort((-_leave_one_out_sums(cell_counts), cell_set_ids))

    # One difference can invalidate all but one of a part's signatures; invalidating all takes two.
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    marginal_diffs = np.zeros(len(order), np.int64)
    marginal_diffs[rank.reshape(-1, CELLS_PER_PART).min(axis=1)] = 1
    marginal_diffs[rank.reshape(-1, CELLS_PER_PART).max(axis=1)] = 1
    diffs_to_invalidate_prefix = (
        np.cumsum(marginal_diffs) - marginal_diffs - 2 * part_offsets[cell_set_ids]
    )

    sizes = sets.lengths
    max_distance = _max_hamming_distance(
        sizes, np.minimum(sizes * 100 // threshold_pct, limits), threshold_pct
    )
    selected = order[diffs_to_invalidate_prefix <= max_distance[cell_set_ids]]
    return cell_set_ids[selected], hashes[selected]


def _leave_one_out_sums(cell_values: np.ndarray) -> np.ndarray:
    """Return, for each cell, the sum of the other cells in the same part."""
    by_part = cell_values.reshape(-1, CELLS_PER_PART)
    return (by_part.sum(axis=1, keepdims=True) - by_part).ravel()
