"""Queries that run the corpus operators with production settings on a data folder's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftgauge.llm.jaccard_join import jaccard_groups
from shiftgauge.llm.knn_join import integer_vectors, top_inner_products
from shiftgauge.llm.labelled import in_fold
from shiftgauge.llm.mixing import plan_mix
from shiftgauge.llm.packing import pack_pieces, pool_count
from shiftgauge.llm.pivot_dedup import near_duplicate_vectors
from shiftgauge.llm.quality import QualityModel, train_quality
from shiftgauge.llm.sharding import hilbert_shards
from shiftgauge.llm.staging import stage_to_parquet, use_small_batches
from shiftgauge.llm.style_tree import extract_main_text
from shiftgauge.llm.token_files import read_token_files, write_token_files
from shiftgauge.llm.tokens import ID_TYPE, token_pieces, tokenizer_file
from shiftgauge.llm.toxicity import ToxicityModel, train_toxicity
from shiftgauge.operators.execution import ensure_min_parallelism
from shiftgauge.sources.files import create_temp_dir

TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 2
SEQUENCE_END_ID = 1
SEQUENCE_LENGTH = 4096
MIN_TOXICITY = 0.5
MIN_QUALITY = 0.7
SOURCE_WEIGHTS = (5, 2, 1)

# Test folds held out of each classifier's training data for evaluation.
_TOXICITY_TEST_FOLD = {"folds": 5, "fold": 0}
_QUALITY_TEST_FOLD = {"folds": 4, "fold": 2}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table and configure the session to send text to Python in small batches."""
    use_small_batches(spark)
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the test fold."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(**_TOXICITY_TEST_FOLD))
    return train_toxicity(read_table(spark, folder, "documents"), labels)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train the quality classifier on the labelled documents, excluding the test fold."""
    labels = read_table(spark, folder, "labels").filter(~in_fold(**_QUALITY_TEST_FOLD))
    return train_quality(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity and flag those held out of training."""
    score = toxicity_model(spark, folder).score("text")
    return _predict_held_out(
        spark, folder, score, MIN_TOXICITY, in_fold(**_TOXICITY_TEST_FOLD)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for prose quality and flag those held out of training."""
    score = quality_model(spark, folder).score("text")
    return _predict_held_out(
        spark, folder, score, MIN_QUALITY, in_fold(**_QUALITY_TEST_FOLD)
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings linked by cosine similarity >= 0.9 and flag one per group to keep."""
    return near_duplicate_vectors(
        read_table(spark, folder, "embeddings"), min_cosine=0.9
    )


def bit_packed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files and read back each one's offset, length and checksum."""
    output_dir = create_temp_dir(spark)
    docs = read_table(spark, folder, "documents")
    write_token_files(docs, output_dir, tokenizer_file(TOKENIZER), FILE_END_ID)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    pieces = token_pieces(
        ensure_min_parallelism(docs),
        tokenizer_file(TOKENIZER),
        SEQUENCE_END_ID,
        SEQUENCE_LENGTH,
    )
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digests, SEQUENCE_LENGTH, pool_count(docs.count()))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Split documents evenly into eight shards, clustered by source, language and length."""
    dimensions = ["source", "lang", "n_chars"]
    text = F.coalesce("text", F.lit(""))
    digests = read_table(spark, folder, "documents").select(
        "doc_id",
        *dimensions,
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return hilbert_shards(digests, dimensions, 8, ["text_crc32", "doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    texts = extract_main_text(
        ensure_min_parallelism(read_table(spark, folder, "pages"))
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents linked by Jaccard similarity >= 85% over four-word shingles."""
    docs = ensure_min_parallelism(read_table(spark, folder, "documents"))
    groups = jaccard_groups(docs, shingle_words=4, percent=85)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words each document contributes to a mix with repeating source weights 5, 2, 1."""
    plan = plan_mix(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 50th embedding, return the top five other embeddings by integer inner product."""
    vectors = stage_to_parquet(
        integer_vectors(read_table(spark, folder, "embeddings"), scale=256)
    )
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def _predict_held_out(
    spark: SparkSession,
    folder: str,
    score: Column,
    threshold: float,
    is_held_out: Column,
) -> DataFrame:
    docs = ensure_min_parallelism(read_table(spark, folder, "documents"))
    scored_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
