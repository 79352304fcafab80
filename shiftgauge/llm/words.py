"""Words and hashed n-grams of a batch of texts, as flat arrays for use inside tasks."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Working arrays take some thirty times the text's bytes, so tasks handle this much at a time.
CHUNK_BYTES = 2 << 20

_NOT_ALPHANUMERIC = r"[^\pL\pN\pM]+"


def sanitize_text(text: Column | str) -> Column:
    """The text as Python can take it: null is empty, and broken UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def chunk_slices(texts: pa.Array) -> list[slice]:
    """Runs of whole texts of about `CHUNK_BYTES` each."""
    costs = pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    chunk = (np.cumsum(costs) - costs) // CHUNK_BYTES
    starts = np.flatnonzero(np.diff(chunk, prepend=-1)).tolist()
    return [
        slice(start, stop) for start, stop in zip(starts, [*starts[1:], len(texts)])
    ]


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """The batches' rows again, in batches of about `CHUNK_BYTES` of text."""
    for batch in batches:
        for part in chunk_slices(batch[column]):
            yield batch[part]
    # A worker outlives its task, and would keep the freed buffers while it idles.
    pa.default_memory_pool().release_unused()


class Runs(NamedTuple):
    """One run of numbers per text: that of text `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Runs":
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The number of each value's run."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.lengths)

    def each(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in zip(self.bounds, self.bounds[1:])
        ]

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def expand(self, table: "Runs") -> "Runs":
        """Replaces each value `v` with the whole run `v` of `table`."""
        taken = table.to_arrow().take(self.values)
        return Runs(taken.values.to_numpy(), taken.offsets.to_numpy()[self.bounds])


class Words(NamedTuple):
    """Texts as positions in their vocabulary, so that work per word is done once per spelling."""

    vocabulary: pa.Array
    codes: Runs

    def hashes(self) -> Runs:
        return Runs(hash_strings(self.vocabulary)[self.codes.values], self.codes.bounds)


def split_words(texts: pa.Array) -> Words:
    """The runs of characters other than ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    encoded = lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = lists.offsets.to_numpy()
    blanks = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    filled = Runs(np.delete(codes, blanks), bounds - np.searchsorted(blanks, bounds))
    return Words(encoded.dictionary, filled)


def split_terms(texts: pa.Array, keep_symbols: bool) -> Words:
    """The runs of letters and digits, and optionally the runs of symbols between them."""
    words = split_words(texts)
    gap = r" \0 " if keep_symbols else " "
    terms = split_words(
        pc.replace_substring_regex(words.vocabulary, _NOT_ALPHANUMERIC, gap)
    )
    return Words(terms.vocabulary, words.codes.expand(terms.codes))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every bit; the constants are SplitMix64's."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def ngrams(hashes: Runs, n: int) -> Runs:
    """A hash for every `n` words in a row. A text with some words, but fewer, has one for all."""
    words, lengths = hashes.values, hashes.lengths
    counts = np.maximum(lengths - n + 1, lengths > 0)
    starts = np.arange(counts.sum()) + np.repeat(
        hashes.bounds[:-1] - (np.cumsum(counts) - counts), counts
    )
    text_lengths = np.repeat(lengths, counts)
    grams = words[starts]
    for step in range(1, n):
        longer = splitmix64(grams) + words.take(starts + step, mode="clip")
        grams = np.where(text_lengths > step, longer, grams)
    return Runs.of_lengths(grams, counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. Sorting is several times faster than `np.unique`'s hashing."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
