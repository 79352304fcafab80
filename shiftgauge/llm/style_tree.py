"""Extract the main text of web pages by pruning boilerplate with a per-site style tree.

Based on Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining", KDD 2003.
All pages of a host are merged into one tree. Nodes whose text and layout match across pages are
the site's template, and nodes that differ are content. The tree is a table with one row per node
and is built by aggregation, so it scales to any number of pages per host.

Entropy is uninformative for single-page hosts, and it misclassifies reader comments and rotating
ads as content. Nodes that the markup identifies as boilerplate are therefore pruned as well.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shiftgauge.llm.outline import (
    ARTICLE_PROSE,
    FURNITURE,
    HEADLINE,
    PLAIN,
    TITLE,
    Outline,
)
from shiftgauge.llm.staging import stage_to_parquet, stage_with_metrics
from shiftgauge.llm.words import rechunk_batches, sanitize_text

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_NODES_SCHEMA = (
    "shape long, content long, nodes array<struct<path: array<long>, role: int, layout: long, "
    "texts: array<struct<hash: long, length: long>>>>"
)
_BLOCKS_SCHEMA = "shape long, blocks array<struct<path: array<long>, text: string>>"
# Weight of a node's content relative to its layout entropy, applied once per distinct layout.
_ATTENUATION = 0.9
_MAX_BROADCAST_NUMBERS = 8_000_000


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, trust_markup: bool = True
) -> DataFrame:
    """Return each row's `page_id`, `url` and main `text` (its blocks in order, joined by spaces).

    A branch is pruned if its importance is below `threshold` times that of the page's most
    informative text, unless it contains that text. With `trust_markup`, nodes marked up as
    boilerplate are always pruned and the plain paragraphs of a marked-up article are always kept.
    Without article markup, the article is the smallest branch containing both the most informative
    text and an important headline. Character references are decoded, and whitespace within a block
    is collapsed to a single space.

    Null, empty or textless HTML yields an empty string. Pages without a host are treated as one
    site. Duplicate pages are all returned but counted once in the tree. Other columns are ignored.
    """
    nodes = page_nodes(pages)
    if not trust_markup:
        nodes = nodes.withColumn("role", F.lit(PLAIN))
    pruned_by_shape, metrics = stage_with_metrics(
        _pruned_branches(nodes, stage_to_parquet(style_tree(nodes)), threshold),
        numbers=F.sum(F.size("pruned") + 4),
    )
    if (metrics["numbers"] or 0) <= _MAX_BROADCAST_NUMBERS:
        pruned_by_shape = F.broadcast(pruned_by_shape)

    def extract_blocks(outline: Outline) -> tuple:
        return _shape_hash(outline), [
            (node.path, text) for node, text in outline.blocks
        ]

    # Reparsing the HTML is cheaper than storing and shuffling its text.
    content_blocks = F.filter(
        "blocks", lambda block: ~F.arrays_overlap(block["path"], "pruned")
    )
    return (
        _parse_pages(pages, ["page_id", "url"], extract_blocks, _BLOCKS_SCHEMA)
        .join(pruned_by_shape, "shape", "left")
        .select(
            "page_id", "url", F.array_join(content_blocks["text"], " ").alias("text")
        )
    )


def page_nodes(pages: DataFrame) -> DataFrame:
    """Return one row per page and node, with the layout and text blocks replaced by hashes.

    Pages with the same `shape` have the same nodes and roles. Pages with the same `content` are
    duplicates.
    """

    def extract_nodes(outline: Outline) -> tuple:
        text_lengths = defaultdict(dict)
        content_hashes = []
        for node, text in outline.blocks:
            text_lengths[node][text_hash := _hash(text)] = len(text)
            content_hashes += [text_hash] * (node.role != FURNITURE)
        nodes = [
            (
                node.path,
                node.role,
                _hash(",".join(node.layout)),
                list(text_lengths[node].items()),
            )
            for node in outline.nodes
        ]
        return _shape_hash(outline), _hash(str(content_hashes)), nodes

    parsed_pages = _parse_pages(pages, [], extract_nodes, _NODES_SCHEMA)
    return stage_to_parquet(
        parsed_pages.select("shape", "content", F.inline("nodes")).withColumn(
            "node", F.element_at("path", -1)
        )
    )


def style_tree(nodes: DataFrame) -> DataFrame:
    """Compute the `importance` (0 to 1) and `information` of every `node` of every site.

    A text found on n of a site's m pages has entropy log n / log m, and the content importance of
    a branch is one minus the mean entropy of its characters. Presentation importance, the entropy
    of a node's layouts across pages, adds to that. `information` is the number of characters per
    page in the node itself, discounted by their entropy.
    """
    page_count = F.col("pages")
    layout_stats = (
        nodes.groupBy("node", "path", "layout")
        .agg(F.count_distinct("content").alias("pages"))
        .groupBy("node", "path")
        .agg(
            F.sum(page_count).alias("pages"),
            F.count("*").alias("layouts"),
            (
                F.log(F.sum(page_count))
                - F.sum(page_count * F.log(page_count)) / F.sum(page_count)
            ).alias("variety"),
        )
    )
    content_stats = (
        nodes.select("node", "content", F.inline("texts"))
        .groupBy("node", "hash", "length")
        .agg(F.count_distinct("content").alias("pages"))
        .groupBy("node")
        .agg(
            F.sum(page_count * F.col("length")).alias("characters"),
            F.sum(page_count * F.col("length") * F.log(page_count)).alias("repetition"),
        )
    )
    node_stats = stage_to_parquet(
        layout_stats.join(content_stats, "node", "left").withColumn(
            "site", F.col("path")[0]
        )
    )
    site_stats = node_stats.where(F.col("node") == F.col("site")).select(
        "site", F.log(page_count).alias("base")
    )
    branch_stats = (
        node_stats.select(F.explode("path").alias("node"), "characters", "repetition")
        .groupBy("node")
        .agg((F.sum("repetition") / F.sum("characters")).alias("sameness"))
    )

    def normalize_entropy(entropy_col: str):
        return F.coalesce(F.try_divide(entropy_col, "base"), F.lit(0.0))

    presentation = (1 - F.pow(_ATTENUATION, "layouts")) * normalize_entropy("variety")
    return (
        node_stats.join(branch_stats, "node")
        .join(site_stats, "site")
        .select(
            "node",
            (1 - normalize_entropy("sameness") * (1 - presentation)).alias(
                "importance"
            ),
            (
                (F.col("characters") - normalize_entropy("repetition")) / page_count
            ).alias("information"),
        )
        .withColumns({name: F.round(name, 6) for name in ("importance", "information")})
    )


def _pruned_branches(nodes: DataFrame, tree: DataFrame, threshold: float) -> DataFrame:
    """Return each page `shape` with a `pruned` array of the nodes whose branches are dropped."""
    role = F.col("role")
    node = F.col("node")
    shape_window = Window.partitionBy("shape")
    main_candidate = F.when(
        role != FURNITURE, F.struct("information", "importance", "node", "path")
    )
    scored_nodes = (
        nodes.select("shape", "node", "path", "role")
        .distinct()
        .join(tree, "node")
        .withColumn("main", F.max(main_candidate).over(shape_window))
    )
    is_noise = (role == FURNITURE) | (
        F.col("importance") < threshold * F.col("main.importance")
    )
    is_protected = (node == F.col("main.node")) | (role == ARTICLE_PROSE)
    is_protected |= role.isin(HEADLINE, TITLE) & ~is_noise
    protected_nodes = F.flatten(F.collect_list(F.when(is_protected, F.col("path"))))

    shared_depth = F.size(F.array_intersect("path", "main.path"))
    is_title = (role == TITLE) & ~is_noise & (node != F.col("main.node"))
    prune_candidates = F.collect_list(F.when(is_noise | F.col("is_outside"), node))
    return (
        scored_nodes.withColumn(
            "is_outside",
            shared_depth < F.max(F.when(is_title, shared_depth)).over(shape_window),
        )
        .groupBy("shape")
        .agg(F.array_except(prune_candidates, protected_nodes).alias("pruned"))
    )


def _parse_pages(
    pages: DataFrame,
    passthrough_cols: list[str],
    extract: Callable[[Outline], tuple],
    schema_ddl: str,
) -> DataFrame:
    """Parse each page and return `passthrough_cols` plus the `schema_ddl` fields from `extract`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "html"):
            outlines = map(
                Outline, batch["site"].to_pylist(), batch["html"].to_pylist()
            )
            records = pa.array(list(map(extract, outlines)), arrow_type)
            columns = [batch[name] for name in passthrough_cols] + records.flatten()
            yield pa.record_batch(columns, names=passthrough_cols + schema.names)

    site = F.regexp_extract(F.lower(sanitize_text("url")), _HOST, 1)
    pages_with_site = pages.select(
        *passthrough_cols, site.alias("site"), sanitize_text("html").alias("html")
    )
    return pages_with_site.mapInArrow(
        parse_batches, StructType([*pages.select(passthrough_cols).schema, *schema])
    )


def _shape_hash(outline: Outline) -> int:
    return _hash(str([(node.path[-1], node.role) for node in outline.nodes]))


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
