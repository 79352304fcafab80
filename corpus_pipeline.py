"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage takes the session, the previous stage's output and the data directory, whose labelled
documents train the two classifiers. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.llm import queries
from shiftgauge.llm.jaccard_join import drop_near_duplicates
from shiftgauge.llm.mixing import apply_mix, plan_mix
from shiftgauge.llm.packing import pack_documents
from shiftgauge.llm.staging import stage_to_parquet
from shiftgauge.llm.tokens import tokenizer_file
from shiftgauge.operators.execution import ensure_min_parallelism


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents scoring below the toxicity threshold. Empty documents are kept."""
    return docs.filter(
        queries.toxicity_model(spark, sf_dir).score("text") < queries.MIN_TOXICITY
    )


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that meet the quality threshold. Null text is treated as empty."""
    return docs.filter(
        queries.quality_model(spark, sf_dir).score("text") >= queries.MIN_QUALITY
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to match the source weights, emitting each document zero to three times."""
    return apply_mix(docs, plan_mix(docs, queries.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token `ids`, checksum and position."""
    tokenizer = tokenizer_file(queries.TOKENIZER)
    packed = pack_documents(
        docs, tokenizer, queries.SEQUENCE_END_ID, queries.SEQUENCE_LENGTH
    )
    return packed.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", deduplicate),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, ensure_min_parallelism(docs), sf_dir))
    return docs
