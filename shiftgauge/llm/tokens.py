"""Encode text as token ids using the `tokenizers` library."""

import os
import re
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from shiftgauge.llm.words import Runs, rechunk_batches, sanitize_text, split_words

# DataFrames store each id sequence as a binary value of little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_MAX_REMEMBERED_WORDS = 1_000_000
_KEY_BYTES = 20
_WORDS_PER_CALL = 128
_SEPARATOR = "^"
_PUNCTUATION = ".,"
_PUNCTUATED_ENDINGS = [
    f"{letter}{mark}".encode()
    for letter in string.ascii_letters
    for mark in _PUNCTUATION
]
_PROBE_TEXT = " It's  a\tSMALL Probe:\r\n\n12 \u0301 cafés,\x0bsix\x0cwords. \n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class WordTokenCache:
    """Token id cache for up to `capacity` short words, in flat arrays of ~45 bytes per word."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        # Sorted keys and each key's index into `_ids`. The last key is a sentinel that sorts after
        # all valid UTF-8, and its null value at index 0 is returned for every cache miss.
        self._keys = np.array([b"\xff" * _KEY_BYTES])
        self._places = np.zeros(1, np.int32)
        self._ids = pa.nulls(1, pa.large_binary())

    def __len__(self) -> int:
        return len(self._keys) - 1

    def get(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as one binary value, or null on a cache miss."""
        keys = _to_cache_keys(words)
        positions = np.searchsorted(self._keys, keys)
        return self._ids.take(
            np.where(self._keys[positions] == keys, self._places[positions], 0)
        )

    def add(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache the token ids of distinct new words, skipping words too long for a key."""
        is_short = pc.less(pc.binary_length(words), _KEY_BYTES)
        keys = _to_cache_keys(words.filter(is_short))
        order = np.argsort(keys)
        positions = np.searchsorted(self._keys, keys[order])
        self._keys = np.insert(self._keys, positions, keys[order])
        self._places = np.insert(self._places, positions, len(self._ids) + order)
        self._ids = pa.concat_arrays(
            [self._ids, ids.filter(is_short)], pa.system_memory_pool()
        )
        if len(self) > self._capacity:
            # Frequent words tend to be cached early, so evict the newest entries.
            keep_mask = self._places <= 0.8 * self._capacity
            self._keys, self._places = self._keys[keep_mask], self._places[keep_mask]
            self._ids = self._ids[: len(self._keys)]


def _to_cache_keys(words: pa.Array) -> np.ndarray:
    """Truncate or pad words to a fixed width. Words have no spaces, so padded keys are unique."""
    padded = pc.ascii_rpad(words, _KEY_BYTES, " ").cast(pa.binary())
    keys = pc.binary_slice(padded, 0, _KEY_BYTES)
    return np.frombuffer(keys.buffers()[2], f"S{_KEY_BYTES}", len(keys))


class Encoder:
    """Encodes whole texts without the tokenizer's own special tokens, padding or truncation.

    A tokenizer that ignores whitespace and case gives a word the same ids regardless of context.
    For such tokenizers the ids are cached per word, which is several times faster.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = WordTokenCache(_MAX_REMEMBERED_WORDS)
        self._reads_by_word = _reads_by_word(self._tokenizer)
        # Words of only a-z can skip normalization and pre-tokenization, which dominate the cost.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()

    def greatest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> Runs:
        """Return the token ids of each text, followed by `end_id`."""
        if self._reads_by_word:
            words = split_words(texts)
            normalized = split_words(_normalize_words(words.vocabulary))
            ids = words.codes.expand(
                normalized.codes.expand(self._look_up(normalized.vocabulary))
            )
        else:
            ids = _encode_texts(self._tokenizer, texts.to_pylist())
        return Runs.of_lengths(
            np.insert(ids.values, ids.bounds[1:], end_id), ids.lengths + 1
        )

    def _look_up(self, vocabulary: pa.Array) -> Runs:
        packed = self._remembered.get(vocabulary)
        is_cache_miss = packed.is_null()
        is_ascii_lower = pc.and_(
            pc.ascii_is_alpha(vocabulary), pc.ascii_is_lower(vocabulary)
        )
        for tokenizer, is_eligible in (
            (self._bare, is_ascii_lower),
            (self._tokenizer, True),
        ):
            needs_encoding = pc.and_(packed.is_null(), is_eligible)
            words = (
                vocabulary.filter(needs_encoding)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            ids = pa.array(list(_encode_words(tokenizer, words)), packed.type)
            packed = pc.replace_with_mask(packed, needs_encoding, ids)
        self._remembered.add(
            vocabulary.filter(is_cache_miss), packed.filter(is_cache_miss)
        )
        lengths = pc.binary_length(packed).to_numpy() // ID_TYPE.itemsize
        return Runs.of_lengths(
            np.frombuffer(packed.buffers()[2], ID_TYPE, lengths.sum()), lengths
        )


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Runs:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ids = np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )
    return Runs.of_lengths(ids, np.array([len(encoding) for encoding in encodings]))


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> Iterator[bytes]:
    """Yield each word's token ids.

    For speed, each batch is encoded as one delimited text unless a word contains the separator.
    """
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[batch_start : batch_start + _WORDS_PER_CALL]
        ids = _encode_texts(
            tokenizer, [f" {_SEPARATOR} ".join(["", *batch, ""])]
        ).values
        packed, sep_offsets = (
            ids.tobytes(),
            (np.flatnonzero(ids == ids[0]) * ID_TYPE.itemsize).tolist(),
        )
        if len(sep_offsets) == len(batch) + 1:
            yield from (
                packed[start + ID_TYPE.itemsize : stop]
                for start, stop in zip(sep_offsets, sep_offsets[1:])
            )
        else:
            yield from (
                word_ids.tobytes()
                for word_ids in _encode_texts(tokenizer, batch).each()
            )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off a trailing period or comma to reduce variants."""
    is_alpha = pc.utf8_is_alpha(pc.ascii_rtrim(words, _PUNCTUATION))
    lowered = pc.if_else(is_alpha, pc.ascii_lower(words), words).cast(pa.binary())
    ends_with_punctuation = pc.is_in(
        pc.binary_slice(lowered, -2), pa.array(_PUNCTUATED_ENDINGS)
    )
    spaced = pc.binary_replace_slice(lowered, -1, -1, " ")
    return pc.if_else(ends_with_punctuation, spaced, lowered).cast(pa.string())


def _reads_by_word(tokenizer: Tokenizer) -> bool:
    """Check whether text tokenizes the same whole as word by word after `_normalize_words`."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = tokenizer.normalizer.normalize_str(text)
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    normalized_probe = " ".join(
        _normalize_words(pa.array(_PROBE_TEXT.split())).to_pylist()
    )
    ascii_probe = [_SEPARATOR, string.ascii_lowercase, _SEPARATOR]
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    return (
        None not in (tokenizer.normalizer, tokenizer.pre_tokenizer)
        and pre_tokenize(_PROBE_TEXT)
        == list(chain.from_iterable(map(pre_tokenize, normalized_probe.split())))
        and pre_tokenize(" ".join(ascii_probe)) == ascii_probe
        and len(tokenizer.encode(_SEPARATOR, add_special_tokens=False)) == 1
        and all(re.fullmatch(r"[<\[]\S*[>\]]", token) for token in added_tokens)
    )


class SharedEncoder:
    """Broadcasts a tokenizer definition so that each Python worker builds one `Encoder`."""

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def get(self) -> Encoder:
        # A worker reuses its copy of a broadcast value across the tasks of a job.
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(worker_cache["definition"])
        return worker_cache["encoder"]


def as_binary(ids: Runs) -> pa.Array:
    """Serialize each sequence of token ids as one binary value."""
    offsets = (ids.bounds * ID_TYPE.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ids.values, ID_TYPE)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each row's `text`, append `end_id` and split into pieces of up to `max_length` ids.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. Null or empty text yields one piece containing just `end_id`. Duplicate rows yield
    duplicate pieces, a null `doc_id` is preserved, and other columns are ignored.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            ids = encoder.get().encode(batch["text"], end_id)
            piece_counts = -(-ids.lengths // max_length)
            doc_indices = np.repeat(np.arange(batch.num_rows), piece_counts)
            piece = (
                np.arange(len(doc_indices))
                - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
            )
            start = piece * max_length
            length = np.minimum(ids.lengths[doc_indices] - start, max_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece.astype(np.int32),
                    "start": start,
                    "length": length,
                    "ids": as_binary(Runs.of_lengths(ids.values, length)),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(
        encode_and_split, "doc_id long, piece int, start long, length long, ids binary"
    )
