"""Bit-packed token id files with random access to any document or token range.

A dataset is a directory of `.tok` files and a Parquet `manifest` that lists them in order. Each
file has the following layout, with all numbers little-endian:

- blocks of `BLOCK_IDS` ids, `width` bits per id, least significant bit first;
- the byte offset of each block and of the end of the last block, as unsigned 64-bit integers;
- one `_DOCUMENT_DTYPE` record per document;
- a trailer in `_TRAILER_FORMAT`.

Each task attempt writes to unique file names, and Spark commits only the manifest rows of the
successful attempt. Orphaned files from a lost executor are therefore never read.
"""

import re
import struct
import uuid
from collections.abc import Iterator
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.llm.tokens import ID_TYPE, SharedEncoder, as_binary
from shiftgauge.llm.words import Runs, rechunk_batches, sanitize_text
from shiftgauge.operators.ordering import sliced_running_totals
from shiftgauge.sources.files import qualify_path

BLOCK_IDS = 1 << 16

_MAGIC = b"SGTOKEN1"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("length", "<u4")])
# Bits per id, ids per block, number of blocks, number of documents, magic bytes.
_TRAILER_FORMAT = "<IIQQ8s"
_IDS_PER_READ = 1 << 20


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack ids into `width` bits each, zero-padding to a multiple of eight ids."""
    id_groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(id_groups), width + 8), np.uint8)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        packed[:, byte : byte + 8].view("<u8")[:, 0] |= id_groups[:, lane] << shift
    return packed[:, :width].tobytes()


def unpack_bits(data: bytes, width: int) -> np.ndarray:
    """Unpack the output of `pack_bits`, including its padding."""
    packed = np.pad(np.frombuffer(data, np.uint8).reshape(-1, width), ((0, 0), (0, 8)))
    id_groups = np.empty((len(packed), 8), ID_TYPE)
    for lane in range(8):
        byte, shift = divmod(lane * width, 8)
        id_groups[:, lane] = (packed[:, byte : byte + 8].view("<u8")[:, 0] >> shift) & (
            2**width - 1
        )
    return id_groups.ravel()


class TokenFile:
    """Reader for one token file. Document `i` has id `doc_ids[i]` and token offset `bounds[i]`."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        trailer_offset = source.size() - struct.calcsize(_TRAILER_FORMAT)
        trailer = struct.unpack(
            _TRAILER_FORMAT,
            source.read_at(source.size() - trailer_offset, trailer_offset),
        )
        self.width, self._block_ids, num_blocks, num_docs, magic = trailer
        if magic != _MAGIC:
            raise ValueError("This is no token file, or it is cut off.")
        index_size = 8 * (num_blocks + 1) + _DOCUMENT_DTYPE.itemsize * num_docs
        index = source.read_at(index_size, trailer_offset - index_size)
        self._offsets = np.frombuffer(index, "<u8", num_blocks + 1).tolist()
        records = np.frombuffer(index, _DOCUMENT_DTYPE, offset=8 * (num_blocks + 1))
        self.doc_ids = pa.array(records["doc_id"].copy(), mask=~records["has_id"])
        self.bounds = np.concatenate(
            [[0], np.cumsum(records["length"], dtype=np.int64)]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions `[start, stop)`, reading only the blocks needed."""
        first_block, skip = divmod(start, self._block_ids)
        start_byte = self._offsets[first_block]
        end_byte = self._offsets[-(-stop // self._block_ids)]
        ids = unpack_bits(
            self._source.read_at(end_byte - start_byte, start_byte), self.width
        )
        return ids[skip : skip + stop - start]


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_path: str,
    end_id: int,
    chunks_per_file: int = 128,
) -> None:
    """Tokenize each row's `text`, append `end_id` and write the ids in ascending `doc_id` order.

    Ids use the smallest bit width that fits the vocabulary. Each file covers up to
    `chunks_per_file` 2 MB chunks of text. Null or empty text is written as just `end_id`. Rows with
    a null `doc_id` come first, and rows with a duplicate `doc_id` are all written, ordered by text
    hash. Other columns are ignored. Empty input produces an empty manifest. The write fails if the
    dataset already exists.
    """
    encoder = SharedEncoder(docs.sparkSession, tokenizer_path)
    width = max(encoder.get().greatest_id(), end_id, 1).bit_length()
    uri = qualify_path(docs.sparkSession, dataset_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open_folder(uri)
        partition_id = TaskContext.get().partitionId()
        chunks = rechunk_batches(batches)
        for file_index, first_chunk in zip(count(), chunks):
            file_name = f"{partition_id:08}-{file_index:06}-{uuid.uuid4().hex}.tok"
            encoded = (
                (chunk["doc_id"], encoder.get().encode(chunk["text"], end_id))
                for chunk in chain([first_chunk], islice(chunks, chunks_per_file - 1))
            )
            file_system.create_dir(root)
            with file_system.open_output_stream(f"{root}/{file_name}") as sink:
                n_tokens = _write_file(sink, encoded, width)
            yield pa.record_batch({"file": [file_name], "n_tokens": [n_tokens]})

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    manifest = sorted_texts.withColumn("text", sanitize_text("text")).mapInArrow(
        write_partition, "file string, n_tokens long"
    )
    manifest.write.parquet(f"{dataset_dir}/manifest")


def read_token_files(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its token offset in the dataset) and `ids`."""
    uri = qualify_path(spark, dataset_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = _open_folder(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _read_documents(TokenFile(source), entry["before"])

    manifest = spark.read.parquet(f"{dataset_dir}/manifest")
    files = sliced_running_totals(
        manifest.withColumnRenamed("n_tokens", "weight"), [], "file"
    )
    return files.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, "doc_id long, start long, ids binary"
    )


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_file(
    sink: pa.NativeFile, encoded: Iterator[tuple[pa.Array, Runs]], width: int
) -> int:
    """Stream encoded documents into one file and return the number of tokens written."""
    offsets = [0]
    records = []
    buffer = np.empty(0, ID_TYPE)
    for doc_ids, ids in encoded:
        fields = [doc_ids.fill_null(0), doc_ids.is_valid(), ids.lengths]
        records.append(
            np.rec.fromarrays(list(map(np.asarray, fields)), dtype=_DOCUMENT_DTYPE)
        )
        buffer = np.concatenate([buffer, ids.values])
        while len(buffer) > BLOCK_IDS:
            offsets.append(
                offsets[-1] + sink.write(pack_bits(buffer[:BLOCK_IDS], width))
            )
            buffer = buffer[BLOCK_IDS:]
    offsets.append(offsets[-1] + sink.write(pack_bits(buffer, width)))
    documents = np.concatenate(records)
    sink.write(np.array(offsets, "<u8").tobytes() + documents.tobytes())
    sink.write(
        struct.pack(
            _TRAILER_FORMAT, width, BLOCK_IDS, len(offsets) - 1, len(documents), _MAGIC
        )
    )
    return int(documents["length"].sum())


def _read_documents(file: TokenFile, token_offset: int) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(
        np.diff(file.bounds[:-1] // _IDS_PER_READ, prepend=-1)
    ).tolist()
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(file.doc_ids)]):
        bounds = file.bounds[start : stop + 1]
        ids = Runs(file.tokens(bounds[0], bounds[-1]), bounds - bounds[0])
        yield pa.record_batch(
            {
                "doc_id": file.doc_ids[start:stop],
                "start": token_offset + bounds[:-1],
                "ids": as_binary(ids),
            }
        )
