"""Aggregate per-tile links into link counts and connected components.

Rows with the same `fingerprint` are exact duplicates. Only one representative, the *node*, is
compared with other rows, and `copies` records how many rows it represents.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftgauge.llm.staging import stage_to_parquet, stage_with_metrics

TILE_LINKS_SCHEMA = "node long, root long, links long"


def group_exact_duplicates(records: DataFrame, id_column: str) -> DataFrame:
    """Return the smallest id (`node`) and row count (`copies`) for each non-null `fingerprint`."""
    return stage_to_parquet(
        records.filter(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min(id_column).alias("node"), F.count("*").alias("copies"))
    )


def summarize_tile(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Aggregate a tile's links into one row per linked node. The tile must be sorted by `node`.

    `root` is the smallest node in the same component within the tile, and `links` is the sum of
    its neighbours' `copies`. The output never has more rows than the tile, even if it is dense.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.bincount(left, copies[right], len(nodes))
    link_counts += np.bincount(right, copies[left], len(nodes))
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    summary = pa.table(
        {"node": nodes, "root": nodes[roots], "links": link_counts.astype(np.int64)}
    )
    return summary.filter(link_counts > 0)


def with_links(
    records: DataFrame,
    id_column: str,
    duplicate_groups: DataFrame,
    tile_links: DataFrame,
) -> DataFrame:
    """Replace `fingerprint` with `n_links` and `component_id`.

    Link counts assume that each link is reported by exactly one tile.
    """
    staged_links = stage_to_parquet(tile_links)
    link_counts = staged_links.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(staged_links.select("node", "root"))
    linked_groups = (
        duplicate_groups.join(link_counts, "node", "left")
        .join(components, "node", "left")
        .select(
            "fingerprint",
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component_id", "node").alias("component_id"),
        )
        .filter(F.col("n_links") > 0)
    )
    return (
        records.join(stage_to_parquet(linked_groups), "fingerprint", "left")
        .fillna({"n_links": 0})
        .withColumn("component_id", F.coalesce("component_id", id_column))
        .drop("fingerprint")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to the smallest node in its component.

    In each iteration, a node takes its smallest neighbour as its parent. Its edge to the parent is
    redirected to the grandparent, and its other edges to the parents of both endpoints (based on
    Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected Components", 2019). The
    edge count never grows and path lengths halve until only star graphs remain. Both joins read
    materialized tables, so Spark can split the skewed partitions of a large star.
    """
    node = F.col("node")
    neighbour = F.col("neighbour")
    parent = F.col("parent")
    edges = edges.toDF("a", "b")
    while True:
        directed_edges = edges.filter(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("neighbour")
        )
        parents = stage_to_parquet(
            directed_edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
        )
        updated_edges = (
            directed_edges.distinct()
            .join(parents, "node")
            .join(parents.toDF("neighbour", "beyond"), "neighbour", "left")
            .select(
                F.when(neighbour == parent, node).otherwise(parent).alias("a"),
                F.coalesce("beyond", neighbour).alias("b"),
                ((neighbour != parent) | F.col("beyond").isNotNull()).alias(
                    "has_moved"
                ),
            )
        )
        edges, metrics = stage_with_metrics(
            updated_edges, moves=F.count_if("has_moved")
        )
        if not metrics["moves"]:
            return parents.toDF("node", "component_id")
