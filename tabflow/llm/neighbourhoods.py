"""Edge counting across overlapping neighbourhoods, with each edge counted exactly once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import flatten, offsets_to_segment_ids
from tabflow.llm.components import connected_components, merge_labels
from tabflow.llm.staging import StagingArea
from tabflow.llm.tiles import assign_block, explode_tiles

# Takes the rows of a tile and returns the endpoints of each edge as row indices, listing each edge once.
PairFinder = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def count_edges(
    members: DataFrame,
    block_fraction: Column,
    find_pairs: PairFinder,
    staging: StagingArea,
) -> DataFrame:
    """Return the edge count and connected component of each ``node`` that has an edge.

    ``links`` counts the edges to copies of other nodes, and ``parent`` is the smallest node in the component.
    Pairs are materialized only within the task that processes their tile, which emits two values per member.

    Args:
        members: Staged DataFrame with ``node``, its number of ``copies``, the ``leaders`` that identify its
            neighbourhoods, and any columns that ``find_pairs`` needs.
        block_fraction: Fraction of a block that one member occupies.
    """
    exploded = members.withColumn("leader", F.explode("leaders"))
    sizes = exploded.groupBy("leader").agg(
        F.count("*").alias("members"), F.ceil(F.sum(block_fraction)).alias("blocks")
    )
    tiles = (
        exploded.join(
            staging.store(sizes.filter("members > 1").drop("members")), "leader"
        )
        .withColumn("block", assign_block("node", F.col("blocks")))
        .select("*", explode_tiles(F.col("block"), F.col("blocks"), F.col("blocks")))
        .groupBy("leader", "low", "high")
    )
    tile_counts = staging.store(
        tiles.applyInArrow(
            lambda tile: _count_tile_edges(tile, *find_pairs(tile)),
            "node long, parent long, links long",
        )
    )
    components = connected_components(tile_counts.select("node", "parent"), staging)
    return staging.store(
        tile_counts.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(components, "node", "left")
    )


def _count_tile_edges(tile: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Count the edges this tile owns: those matching its block pair and having it under their smallest shared leader."""
    nodes, copies, block = (
        np.asarray(tile[name]) for name in ("node", "copies", "block")
    )
    leader, low, high = (tile[name][0].as_py() for name in ("leader", "low", "high"))
    is_owned = block[src] + block[dst] == low + high
    src, dst = src[is_owned], dst[is_owned]

    leaders, offsets = flatten(tile["leaders"])
    row_indices = offsets_to_segment_ids(offsets)
    smaller_leaders, member_counts = np.unique(
        leaders[leaders < leader], return_counts=True
    )
    for other_leader in smaller_leaders[member_counts > 1]:
        is_member = (
            np.bincount(row_indices[leaders == other_leader], minlength=len(nodes)) > 0
        )
        is_owned = ~(is_member[src] & is_member[dst])
        src, dst = src[is_owned], dst[is_owned]

    degrees = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
        dst, copies[src], len(nodes)
    )
    parents = nodes[merge_labels(np.arange(len(nodes)), src, dst)]
    return pa.table(
        {"node": nodes, "parent": parents, "links": degrees.astype(np.int64)}
    ).filter(degrees > 0)
