"""Small synthetic corpora and shared helpers for the tests."""

from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shiftgauge.llm.queries import TOKENIZER
from shiftgauge.llm.tokens import tokenizer_file

# Intermediate and output column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "score label size copies node fingerprint block bucket piece start length ids key row tag "
    "position number tie value weight target chance vector shape site blocks n_links content"
).split()


def generate_words(rng: Random, length: int, vocabulary: int = 3_000) -> list[str]:
    """Generate synthetic words with a heavily skewed frequency distribution."""
    syllables = ["ka", "lo", "mi", "nu", "re", "so", "ti", "va", "ne", "du"]
    word_ids = (int(vocabulary ** rng.random()) for _ in range(length))
    return [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]


def edge_case_texts() -> list[str | None]:
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "Ünïcode ΣΊΣΥΦΟΣ İ 漢字 🙂 é ́ \x00 \x1c end",
        "it's <|endoftext|> a<|startoftext|>b 12345",
        "J\u030c, It'S. A,. <|ENDOFTEXT|>, a^ ^ É. " + "x" * 5_000,
        " ".join(generate_words(Random(0), 30_000)),
    ]


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a three-partition DataFrame with extra columns to expose name collisions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    extra_columns = {
        name: F.lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in struct.names
    }
    return df.withColumns(extra_columns).repartition(3)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(
    text: str | None, end_id: int, name: str = TOKENIZER
) -> list[int]:
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def summarize_connected_components(
    ids: Sequence[int], adjacency: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return (ID, degree, minimum ID in its component) per node of a dense adjacency matrix."""
    adjacency = adjacency & ~np.eye(len(ids), dtype=bool)
    component_ids, previous_ids = np.array(ids), None
    while not np.array_equal(component_ids, previous_ids):
        previous_ids = component_ids
        component_ids = np.where(adjacency, previous_ids, previous_ids[:, None]).min(
            axis=1
        )
    return sorted(zip(ids, adjacency.sum(axis=1).tolist(), component_ids.tolist()))
