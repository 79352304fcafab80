"""Embedding helpers: validation, matrix conversion and 4-bit quantized sketches."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Each component is quantized to an integer from -7 to 7, which fits in four bits.
_SKETCH_LEVELS = 7


def finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per `vec_id`, with its `embedding` as `vector`, or null if it is invalid.

    A vector is invalid if its id is null or any component is null or non-finite. Rows with the same
    id are deduplicated by keeping the lexicographically greatest valid vector.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    vector = F.when(is_finite & F.col("vec_id").isNotNull(), F.col("embedding"))
    return embeddings.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(vector).alias("vector")
    )


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = float
) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padding them to `width`."""
    matrix = np.zeros((len(vectors), width), dtype)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Zero rows stay zero."""
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True, initial=0))
    scaled = np.ldexp(matrix, -exponents)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def encode_sketches(unit_vectors: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Quantize unit vectors to four bits per component, returning sketches and L2 error bounds."""
    padded = np.pad(unit_vectors, ((0, 0), (0, unit_vectors.shape[1] % 2)))
    quantized = np.rint(
        _SKETCH_LEVELS * padded / np.abs(padded).max(axis=1, keepdims=True)
    )
    nibbles = (quantized + _SKETCH_LEVELS).astype(np.uint8)
    sketches = [row.tobytes() for row in nibbles[:, ::2] << 4 | nibbles[:, 1::2]]
    error_bounds = np.linalg.norm(normalize_rows(quantized) - padded, axis=1) + 1e-6
    return pa.array(sketches, pa.binary()), error_bounds.astype(np.float32)


def decode_sketches(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Dequantize sketches into unit vectors, zero-padded to an even width."""
    packed = np.frombuffer(b"".join(sketches.to_pylist()), np.uint8)
    nibbles = np.column_stack([packed >> 4, packed & 15]).reshape(len(sketches), -1)
    return normalize_rows(nibbles.astype(float) - _SKETCH_LEVELS)


def bounded_row_slices(
    row_count: int, column_count: int, max_cells: int = 1 << 21
) -> list[slice]:
    """Split a matrix into row slices of up to `max_cells` cells, with at least one row each."""
    step = max(max_cells // max(column_count, 1), 1)
    return [slice(start, start + step) for start in range(0, row_count, step)]
