"""Exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share a PartEnum signature are candidates. Most share none and are pruned.
3. Each candidate is assigned to a home block of bounded size, co-located with its neighbours where
   possible. It is also replicated to each lower-numbered block in which it has a candidate.
4. Each tile holds a block's home nodes and a subset of its replicas, and computes exact
   intersection sizes by matrix multiplication.

Candidate pairs are never materialized as rows, and each is verified in exactly one tile. Shingles
are compared by 64-bit hashes and whole sets by 128-bit hashes.

Counting links is quadratic in the size of a near-duplicate group. When only the groups are needed,
a family of neighbouring sets that spans several blocks is first connected along a tree of those
blocks. Sets already known to be connected are not replicated to each other's blocks, which makes
the cost linear for such a group without changing the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftgauge.llm.links import (
    TILE_LINKS_SCHEMA,
    connected_components,
    group_exact_duplicates,
    summarize_tile,
    with_links,
)
from shiftgauge.llm.part_enum import signatures
from shiftgauge.llm.staging import (
    hash_bucket,
    stage_to_parquet,
    stage_with_metrics,
    with_split_count,
)
from shiftgauge.llm.words import (
    Runs,
    distinct,
    rechunk_batches,
    ngrams,
    sanitize_text,
    split_words,
)
from shiftgauge.operators.constraints import find_duplicate_keys
from shiftgauge.operators.execution import broadcast_if_small, repartition_by_key

_SUMMARY_SCHEMA = (
    "doc_id long, n_shingles long, fingerprint struct<tag: long, check: long>"
)
_SHINGLES_PER_BUCKET = 2_000_000
# Fixed overhead added to each node's shingle count. This also bounds the nodes per block.
_NODE_LOAD = 256
_MATRIX_CELLS = 1 << 22
_REPRESENTATIVES_PER_BLOCK = 4


def jaccard_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    block_load: int = 400_000,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with too few words becomes a
    single shingle. Returns one row per input row: `doc_id`, `n_shingles`, `n_links` (the number of
    other rows linked to it) and `component_id` (the smallest id in its connected component).
    Disabling `count_links` omits `n_links` and is much cheaper for large near-duplicate groups.

    Rows with no words or a null id are never linked. Repeated rows count as exact duplicates.
    Different texts with the same id share their links. Other columns are ignored.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "A shingle needs a word, and the similarity must be 1 to 100 percent."
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    doc_summaries, shingle_metrics = stage_with_metrics(
        _shingle_texts(texts, shingle_words, keep_sets=False),
        shingles=F.sum("n_shingles"),
    )
    duplicate_groups = group_exact_duplicates(doc_summaries, "doc_id")
    num_buckets = (
        shingle_metrics["shingles"] or 0
    ) // _SHINGLES_PER_BUCKET + _shuffle_partitions(docs)
    shared_signatures = stage_to_parquet(
        _shared_signatures(texts, shingle_words, percent, num_buckets)
    )
    candidates = stage_to_parquet(
        _candidate_sets(texts, duplicate_groups, shared_signatures, shingle_words)
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        return summarize_tile(tile, *_similar_pairs(tile, percent))

    def find_links(stays: DataFrame) -> DataFrame:
        tiles = repartition_by_key(
            _tiles(stage_to_parquet(stays), candidates, block_load), "block", "turn"
        )
        return tiles.groupBy("block", "turn").applyInArrow(
            verify_tile, TILE_LINKS_SCHEMA
        )

    home_blocks, block_metrics = stage_with_metrics(
        _assign_home_blocks(candidates, shared_signatures, block_load),
        pieces=F.max("pieces"),
    )
    if count_links or (block_metrics["pieces"] or 1) == 1:
        tile_links = find_links(
            _build_candidate_assignments(
                home_blocks, shared_signatures.withColumn("is_settled", F.lit(False))
            )
        )
    else:
        tree_links = stage_to_parquet(
            find_links(_build_tree_assignments(home_blocks.filter(F.col("pieces") > 1)))
        )
        tile_links = tree_links.union(
            find_links(
                _build_candidate_assignments(
                    home_blocks,
                    _flag_largest_component(shared_signatures, candidates, tree_links),
                )
            )
        )
    groups = with_links(doc_summaries, "doc_id", duplicate_groups, tile_links)
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the smallest id in each of the `jaccard_groups`, with all columns.

    Rows with the same id and text are deduplicated.
    """
    groups = jaccard_groups(docs, shingle_words, percent, count_links=False)
    groups = stage_to_parquet(groups.dropna(subset="doc_id"))
    is_canonical = F.col("doc_id") == F.col("component_id")
    duplicate_ids = find_duplicate_keys(groups.filter(is_canonical), ["doc_id"]).select(
        "doc_id"
    )
    excluded_ids = groups.filter(~is_canonical).select("doc_id").union(duplicate_ids)
    keyed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated_docs = keyed_docs.join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_semi"
    )
    deduplicated_docs = deduplicated_docs.withColumn(
        "text", F.col("row.text")
    ).dropDuplicates(["doc_id", "text"])
    unique_docs = keyed_docs.join(
        broadcast_if_small(excluded_ids), "doc_id", "left_anti"
    )
    return unique_docs.select("row.*").union(deduplicated_docs.select("row.*"))


def _shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's sorted distinct shingles and their 128-bit digest as two int64 values."""
    shingles = ngrams(split_words(pc.ascii_lower(texts)).hashes(), shingle_words)
    shingle_sets = list(map(distinct, shingles.each()))
    digests = b"".join(map(xxhash.xxh3_128_digest, shingle_sets))
    return shingle_sets, np.frombuffer(digests, np.int64).reshape(-1, 2)


def _shingle_texts(texts: DataFrame, shingle_words: int, keep_sets: bool) -> DataFrame:
    """Return a `_SUMMARY_SCHEMA` row per text, plus a binary `shingles` column if `keep_sets`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            shingle_sets, digests = _shingle_sets(batch["text"], shingle_words)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            is_unlinkable = pc.or_(pa.array(sizes == 0), batch["doc_id"].is_null())
            fingerprints = pa.StructArray.from_arrays(
                list(digests.T), ["tag", "check"], mask=is_unlinkable
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "fingerprint": fingerprints,
            }
            if keep_sets:
                columns["shingles"] = pa.array(
                    [shingles.tobytes() for shingles in shingle_sets]
                )
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        shingle_batches, _SUMMARY_SCHEMA + ", shingles binary" * keep_sets
    )


def _shared_signatures(
    texts: DataFrame, shingle_words: int, percent: int, num_buckets: int
) -> DataFrame:
    """Return (`signature`, `tag`) rows for every signature shared by distinct shingle sets.

    Signatures are shuffled as packed binary arrays. Two sets per chunk are enough to detect a
    shared signature in its bucket. Further occurrences are salted across buckets, so frequent
    signatures do not cause skew.
    """

    def bucket_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches):
            shingle_sets, digests = _shingle_sets(batch["text"], shingle_words)
            sets_by_tag = {
                tag: shingles
                for tag, shingles in zip(digests[:, 0].tolist(), shingle_sets)
                if len(shingles)
            }
            if sets_by_tag:
                shingle_sets = list(sets_by_tag.values())
                runs = Runs.of_lengths(
                    np.concatenate(shingle_sets),
                    [len(shingles) for shingles in shingle_sets],
                )
                set_indices, values = signatures(runs, percent)
                yield _pack_signature_buckets(
                    values, np.array(list(sets_by_tag))[set_indices], num_buckets
                )

    def filter_shared(bucket: pa.Table) -> pa.Table:
        values, tags = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
            for name in ("signatures", "tags")
        )
        is_shared = np.repeat(
            bucket["is_shared"], pc.binary_length(bucket["tags"]).to_numpy() // 8
        )
        order = np.argsort(values)
        values = values[order]
        tags = tags[order]
        is_shared = is_shared[order]
        same_value = values[1:] == values[:-1]
        run_ids = np.concatenate([[0], np.cumsum(~same_value)])
        is_shared |= np.isin(run_ids, run_ids[1:][same_value & (tags[1:] != tags[:-1])])
        return pa.table({"signature": values[is_shared], "tag": tags[is_shared]})

    packed_signatures = texts.mapInArrow(
        bucket_signatures,
        "bucket long, is_shared boolean, signatures binary, tags binary",
    )
    return packed_signatures.groupBy("bucket").applyInArrow(
        filter_shared, "signature long, tag long"
    )


def _pack_signature_buckets(
    values: np.ndarray, tags: np.ndarray, num_buckets: int
) -> pa.RecordBatch:
    value_order = np.argsort(values)
    is_salted = np.zeros(len(values), bool)
    is_salted[value_order[2:]] = values[value_order[2:]] == values[value_order[:-2]]
    routing_keys = (
        np.where(is_salted, tags ^ values, values) % num_buckets * 2 + is_salted
    )
    order = np.argsort(routing_keys, kind="stable")
    unique_keys, starts = np.unique(routing_keys[order], return_index=True)
    return pa.record_batch(
        {
            "bucket": unique_keys // 2,
            "is_shared": unique_keys % 2 == 1,
            "signatures": [
                chunk.tobytes() for chunk in np.split(values[order], starts[1:])
            ],
            "tags": [chunk.tobytes() for chunk in np.split(tags[order], starts[1:])],
        }
    )


def _candidate_sets(
    texts: DataFrame,
    duplicate_groups: DataFrame,
    shared_signatures: DataFrame,
    shingle_words: int,
) -> DataFrame:
    """Return `tag`, `node`, `copies`, `load` and `shingles` for sets that share a signature."""
    tagged_groups = duplicate_groups.withColumn("tag", F.col("fingerprint.tag"))
    candidate_nodes = broadcast_if_small(
        tagged_groups.join(
            shared_signatures.select("tag").distinct(), "tag", "left_semi"
        )
    )
    candidate_texts = texts.join(
        candidate_nodes, F.col("doc_id") == F.col("node"), "left_semi"
    )
    load = (F.col("n_shingles") + _NODE_LOAD).alias("load")
    return (
        _shingle_texts(candidate_texts, shingle_words, keep_sets=True)
        .dropDuplicates(["fingerprint"])
        .join(candidate_nodes, "fingerprint")
        .select("tag", "node", "copies", load, "shingles")
    )


def _assign_home_blocks(
    candidates: DataFrame, shared_signatures: DataFrame, block_load: int
) -> DataFrame:
    """Assign each `tag` a `home` block: split number `piece` of its `family`'s `pieces` splits.

    A set's leader is the smallest tag it shares a signature with, including its own. Its family is
    its leader's leader.
    """
    signature_leaders = stage_to_parquet(
        shared_signatures.groupBy("signature").agg(F.min("tag").alias("leader"))
    )
    tag_leaders = stage_to_parquet(
        shared_signatures.join(signature_leaders, "signature")
        .groupBy("tag")
        .agg(F.min("leader").alias("leader"))
    )
    loads = candidates.groupBy("tag").agg(F.sum("load").alias("load"))
    families = stage_to_parquet(
        tag_leaders.join(tag_leaders.toDF("leader", "family"), "leader").join(
            loads, "tag"
        )
    )
    return (
        with_split_count(families, "family", F.col("load"), block_load)
        .select(
            "tag",
            "load",
            "family",
            "pieces",
            hash_bucket(F.col("pieces"), "tag").alias("piece"),
        )
        .withColumn("home", F.xxhash64("family", "piece"))
    )


def _assign_to_block(shingle_sets: DataFrame, block: Column) -> DataFrame:
    is_resident = (block == F.col("home")).alias("is_resident")
    return shingle_sets.select("tag", "load", block.alias("block"), is_resident)


def _build_tree_assignments(home_blocks: DataFrame) -> DataFrame:
    """Assign each set to its home block and replicate a few per block to the parent block.

    The blocks of a family form a binary tree.
    """
    row_number = F.row_number().over(Window.partitionBy("home").orderBy("tag"))
    representatives = home_blocks.withColumn("place", row_number).filter(
        (F.col("piece") > 0) & (F.col("place") <= _REPRESENTATIVES_PER_BLOCK)
    )
    parent_block = F.xxhash64("family", F.shiftright("piece", 1))
    return _assign_to_block(home_blocks, F.col("home")).union(
        _assign_to_block(representatives, parent_block)
    )


def _flag_largest_component(
    shared_signatures: DataFrame, candidates: DataFrame, known_links: DataFrame
) -> DataFrame:
    """Add `is_settled`: whether the set is in the largest known component for the signature."""
    components = connected_components(known_links.select("node", "root"))
    tag_components = candidates.join(components, "node", "left").select(
        "tag", F.coalesce("component_id", "node").alias("group")
    )
    signature_components = stage_to_parquet(
        shared_signatures.join(tag_components, "tag")
    )
    largest_components = (
        signature_components.groupBy("signature", "group")
        .count()
        .groupBy("signature")
        .agg(F.max_by("group", F.struct("count", "group")).alias("largest"))
    )
    is_settled = (F.col("group") == F.col("largest")).alias("is_settled")
    return stage_to_parquet(
        signature_components.join(
            stage_to_parquet(largest_components), "signature"
        ).select("signature", "tag", is_settled)
    )


def _build_candidate_assignments(
    home_blocks: DataFrame, shared_signatures: DataFrame
) -> DataFrame:
    """Assign each set to its home block and replicate it to blocks with candidates to verify.

    Sets flagged `is_settled` for a signature are already connected and are not replicated for it.
    The remaining sets are replicated to their blocks instead.
    """
    block, home = F.col("block"), F.col("home")
    assigned_signatures = shared_signatures.join(home_blocks, "tag")
    signature_blocks = stage_to_parquet(
        assigned_signatures.groupBy("signature", home.alias("block")).agg(
            F.bool_or("is_settled").alias("has_settled")
        )
    )
    replicas = (
        assigned_signatures.filter(~F.col("is_settled"))
        .join(signature_blocks, "signature")
        .filter((block < home) | ((block > home) & F.col("has_settled")))
    )
    return _assign_to_block(home_blocks, home).union(
        _assign_to_block(replicas, block).distinct()
    )


def _tiles(stays: DataFrame, candidates: DataFrame, block_load: int) -> DataFrame:
    """Split the block assignments in `stays` into tiles keyed by `block` and `turn`.

    Each tile holds all of the block's home sets (`is_resident`) and one bucket of its replicas.
    """
    replica_load = F.when(~F.col("is_resident"), F.col("load"))
    tile_indices = F.when(
        F.col("is_resident"), F.sequence(F.lit(0), F.col("pieces") - 1)
    ).otherwise(F.array(hash_bucket(F.col("pieces"), "tag", "block")))
    return (
        with_split_count(stays, "block", replica_load, block_load)
        .join(candidates.drop("load"), "tag")
        .withColumn("turn", F.explode(tile_indices))
        .select("block", "turn", "is_resident", "node", "copies", "shingles")
    )


def _similar_pairs(tile: pa.Table, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices of similar home-replica pairs, plus home-home pairs when `turn` is 0."""
    sizes = pc.binary_length(tile["shingles"]).to_numpy().astype(np.int64) // 8
    shingle_sets = Runs.of_lengths(
        np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64), sizes
    )
    is_resident = tile["is_resident"].to_numpy()
    home_indices = np.flatnonzero(is_resident)

    # Only shingles that a home set shares with another set can contribute to an intersection.
    _, shingle_ids, shingle_counts = np.unique(
        shingle_sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (shingle_counts > 1) & (
        np.bincount(shingle_ids, is_resident[shingle_sets.owners]) > 0
    )
    rows = shingle_sets.owners[is_shared[shingle_ids]]
    columns = np.cumsum(is_shared)[shingle_ids[is_shared[shingle_ids]]] - 1
    intersection = np.zeros((len(home_indices), len(sizes)), np.int64)
    chunk_width = max(min(_MATRIX_CELLS // len(sizes), is_shared.sum()), 1)
    for start in range(0, is_shared.sum(), chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros((len(sizes), chunk_width), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection += (incidence[home_indices] @ incidence.T).astype(np.int64)

    union = sizes[home_indices, None] + sizes - intersection
    is_first_tile = tile["turn"][0].as_py() == 0
    pair_mask = ~is_resident | (
        is_first_tile & (home_indices[:, None] < np.arange(len(sizes)))
    )
    left, right = np.nonzero((100 * intersection >= percent * union) & pair_mask)
    return home_indices[left], right
