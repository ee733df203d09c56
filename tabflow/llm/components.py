"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.staging import StagingArea

EDGE_SCHEMA = "node long, parent long"


def connected_components(edges_df: DataFrame, staging: StagingArea) -> DataFrame:
    """Map each node to the smallest node in its component, given undirected edges ``(node, parent)``.

    The smallest node itself has no output row. Large-star and small-star steps alternate (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014), so a long chain converges in a logarithmic number of
    steps. A node's neighbours are only aggregated to their minimum, never collected into a list.
    """
    current_df = staging.store(_canonicalize_edges(edges_df))
    while True:
        symmetric_df = current_df.union(current_df.select("parent", "node"))
        node_stats_df = symmetric_df.groupBy("node").agg(
            F.min("parent").alias("lowest"), F.count("*").alias("degree")
        )
        # Convergence check: in a star forest, a node with a smaller neighbour has no other neighbour.
        internal_nodes_df = staging.store(
            node_stats_df.filter("lowest < node AND degree > 1").selectExpr(
                "node AS parent", "lowest"
            )
        )
        if internal_nodes_df.isEmpty():
            return current_df
        large_star_df = current_df.join(internal_nodes_df, "parent", "left").select(
            "node", F.coalesce("lowest", "parent").alias("parent")
        )
        large_star_df = staging.store(large_star_df)
        min_parent_df = staging.store(
            large_star_df.groupBy("node").agg(F.min("parent").alias("lowest"))
        )
        small_star_df = staging.store(
            _canonicalize_edges(
                min_parent_df.union(
                    large_star_df.join(min_parent_df, "node").select("parent", "lowest")
                )
            )
        )
        staging.release(current_df, internal_nodes_df, large_star_df, min_parent_df)
        current_df = small_star_df


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Direct each edge of a two-column table from its larger node to its smaller, dropping duplicates and self-loops."""
    endpoint_cols = edges_df.columns
    directed_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    return directed_df.filter("node > parent").distinct()


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge components with union-find within a task. ``labels`` maps each item to its component's lowest index."""
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    return labels


def build_spanning_edges(nodes: np.ndarray, labels: np.ndarray) -> pa.Table:
    """Return edges that span the components defined by ``labels``, with at most one edge per item."""
    is_non_root = nodes != nodes[labels]
    return pa.table({"node": nodes[is_non_root], "parent": nodes[labels][is_non_root]})
