"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical sets, and prune sets with too many unique shingles to match any other.
2. Count the posting lists of the remaining sets. Shingles with the same posting list form one weighted bundle.
3. Apply prefix filtering: similar sets share one of their rarest shingles, so each set is assigned to the
   neighbourhoods (candidate groups) of those posting lists. Lists with the same minimum document id (the leader)
   form one neighbourhood, and a neighbourhood mostly contained in another is merged into it. A cluster of near
   duplicates is therefore compared once, rather than once for every edit that some of them share.
4. Join each neighbourhood with ``SizeAwareJoin``. Oversized neighbourhoods are first joined in overlapping blocks;
   then only the sets outside the largest component are compared with all others, in tiles.

Tasks emit spanning edges, so a cluster of near duplicates is never expanded into all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.arrays import (
    to_list_array,
    segment_unique,
    flatten,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
    slice_text_batches,
)
from tabflow.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_spanning_edges,
)
from tabflow.llm.identity import deduplicate_by_key, select_unique_texts
from tabflow.llm.neighbourhoods import count_edges
from tabflow.llm.size_aware import SizeAwareJoin
from tabflow.llm.staging import StagingArea
from tabflow.llm.tiles import assign_block, explode_tiles
from tabflow.llm.words import WordIndex, ngram_hashes

_DIGEST_COLUMNS = ["n_shingles", "upper", "lower"]
# Fixed per-set overhead, added to the set's bundle count when sizing blocks.
_ENTRIES_PER_SET = 64
# One in this many sets of an oversized neighbourhood is replicated to a second block.
_SETS_PER_VISITOR = 8


def jaccard_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_entries: int = 1 << 19,
    with_link_counts: bool = False,
) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least ``threshold``.

    Each document is represented by the set of 64-bit hashes of its ``shingle_words``-word shingles, after ASCII
    lowercasing. A document with fewer words has one shingle containing all of them. The threshold is inclusive.

    Args:
        docs: DataFrame with ``doc_id`` and ``text``. Other columns are ignored and cannot cause name collisions.
        block_entries: Approximate posting list entries per block. Affects performance only, not the result.
        with_link_counts: Whether to add ``n_links``, the number of direct matches. This evaluates every tile
            of an oversized neighbourhood, so the cost is quadratic in its number of near duplicates.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (minimum id in its connected
        component) and ``kept`` (``doc_id == component_id``). Empty input returns no rows.

    Null or blank texts have an empty set and match nothing. Texts are never truncated. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest text.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    least = Fraction(threshold).limit_denominator(1_000_000)
    texts = select_unique_texts(docs)
    with StagingArea() as staging:
        digest_fn = partial(_compute_digests, shingle_words=shingle_words)
        digests = staging.store(
            texts.mapInArrow(
                digest_fn, "doc_id long, n_shingles long, upper long, lower long"
            )
        )
        duplicate_groups = digests.filter("n_shingles > 0").groupBy(*_DIGEST_COLUMNS)
        distinct_df = staging.store(
            duplicate_groups.agg(
                F.min("doc_id").alias("node"), F.count("*").alias("copies")
            )
        )
        candidates = staging.store(
            _find_candidates(texts, distinct_df, least, shingle_words)
        )
        profiles = _build_set_profiles(
            texts.join(candidates, "doc_id", "left_semi"), least, shingle_words, staging
        )
        if with_link_counts:
            components = _count_similarity_edges(
                profiles, distinct_df, least, block_entries, staging
            )
        else:
            components = _join_neighbourhoods(profiles, least, block_entries, staging)
        clustered_df = digests.join(
            distinct_df.join(components, "node", "left"), _DIGEST_COLUMNS, "left"
        )
        component_exprs = [
            "coalesce(parent, node, doc_id) AS component_id",
            "doc_id = component_id AS kept",
        ]
        count_exprs = (
            ["zeroifnull(copies - 1) + zeroifnull(links) AS n_links"]
            if with_link_counts
            else []
        )
        return staging.result(
            clustered_df.selectExpr(
                "doc_id", "n_shingles", *component_exprs, *count_exprs
            )
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_components`` cluster, preserving all columns."""
    representative_ids = (
        jaccard_components(docs, threshold, shingle_words)
        .filter("kept")
        .select("doc_id")
    )
    return deduplicate_by_key(docs).join(representative_ids, "doc_id", "left_semi")


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text as a flat array with per-text offsets."""
    words = WordIndex(pc.ascii_lower(texts))
    hashes = words.hashes()
    words_remaining = words.remaining()
    shingles = ngram_hashes(hashes, shingle_words)
    is_shingle_start = words_remaining >= shingle_words
    for length in np.unique(
        words.counts[(words.counts > 0) & (words.counts < shingle_words)]
    ).tolist():
        short_text_starts = words.first[:-1][words.counts == length]
        shingles[short_text_starts] = ngram_hashes(
            hashes[short_text_starts[:, None] + np.arange(length)].ravel(), length
        )[::length]
        is_shingle_start[short_text_starts] = True
    return segment_unique(
        shingles[is_shingle_start], lengths_to_offsets(is_shingle_start)[words.first]
    )


def _compute_digests(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
        digest_halves = (
            segment_sums(values, offsets).view(np.int64)
            for values in (shingles, mix64(shingles))
        )
        yield pa.record_batch(
            [batch["doc_id"], np.diff(offsets), *digest_halves],
            ["doc_id", *_DIGEST_COLUMNS],
        )


def _find_candidates(
    texts: DataFrame, distinct_df: DataFrame, least: Fraction, shingle_words: int
) -> DataFrame:
    """Return the ids of the distinct sets, pruning those that provably match no other set.

    A set cannot match if more than ``1 - least`` of its shingles are unique to it. For most sets, sampling a hash
    range a third wider than that fraction finds enough unique shingles. Any other set remains a candidate.
    Sets are identified by digest, so exact duplicates do not reduce a set's unique shingle count.
    """
    max_hash = np.uint64(min((1 - least) * 4 / 3, 1) * (2**64 - 1) // 1)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
            sampled_indices = np.flatnonzero(shingles <= max_hash)
            set_digests = segment_sums(shingles, offsets).view(np.int64)[
                offsets_to_segment_ids(offsets)[sampled_indices]
            ]
            yield pa.record_batch(
                {
                    "shingle": shingles[sampled_indices].view(np.int64),
                    "holder": set_digests,
                }
            )

    posting_lists = texts.mapInArrow(
        emit_postings, "shingle long, holder long"
    ).groupBy("shingle")
    unique_shingles = posting_lists.agg(
        F.min("holder").alias("upper"), F.max("holder").alias("last")
    ).filter("upper = last")
    unique_counts = distinct_df.join(
        unique_shingles.groupBy("upper").agg(F.count("*").alias("private")),
        "upper",
        "left",
    )
    max_overlap = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    return unique_counts.filter(_can_reach_threshold(max_overlap, least)).select(
        F.col("node").alias("doc_id")
    )


def _can_reach_threshold(overlap: Column, least: Fraction) -> Column:
    return overlap * least.denominator >= F.col("n_shingles") * least.numerator


def _build_set_profiles(
    texts: DataFrame, least: Fraction, shingle_words: int, staging: StagingArea
) -> DataFrame:
    """Return each set's ``bundles`` and ``weights``, rarest first, and the ``leaders`` of its neighbourhoods."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = _build_shingle_sets(batch["text"], shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": to_list_array(shingles.view(np.int64), offsets),
                }
            )

    staged_texts = staging.store(texts)
    shingle_sets = staged_texts.mapInArrow(
        extract_shingles, "doc_id long, shingles array<long>"
    )
    sets_with_size = shingle_sets.withColumn(
        "n_shingles", F.size("shingles").cast("long")
    )
    postings = sets_with_size.select(
        "doc_id", "n_shingles", F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.bit_xor(F.xxhash64("doc_id")).alias("bundle"),
        F.min("doc_id").alias("leader"),
    )
    shared_shingles = staging.store(shingle_stats.filter("holders > 1"))
    bundle_groups = postings.join(shared_shingles, "shingle").groupBy(
        "doc_id", "n_shingles", "holders", "bundle", "leader"
    )
    frequency_desc_window = Window.partitionBy("doc_id").orderBy(
        F.desc("holders"), F.desc("bundle")
    )
    profiles = staging.store(
        bundle_groups.agg(F.count("*").alias("weight"))
        .withColumn(
            "in_prefix",
            _can_reach_threshold(F.sum("weight").over(frequency_desc_window), least),
        )
        .groupBy("doc_id", "n_shingles")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "bundle", "weight"))).alias(
                "entries"
            ),
            F.collect_set(F.when(F.col("in_prefix"), F.col("leader"))).alias("leaders"),
        )
        .filter(F.size("leaders") > 0)
        .selectExpr(
            "doc_id",
            "n_shingles",
            "entries.bundle AS bundles",
            "entries.weight AS weights",
            "leaders",
        )
    )
    staging.release(staged_texts, shared_shingles)
    merged_profiles = _merge_neighbourhoods(profiles, staging)
    staging.release(profiles)
    return merged_profiles


def _merge_neighbourhoods(profiles: DataFrame, staging: StagingArea) -> DataFrame:
    """Remap each neighbourhood to the minimum leader shared by a majority of its sets, if any, and drop singletons.

    Neighbourhoods are merged whole, so any two sets that shared a neighbourhood still do.
    """
    members = profiles.select("doc_id", F.array_min("leaders").alias("home"), "leaders")
    members = members.select("doc_id", "home", F.explode("leaders").alias("leader"))
    votes = members.groupBy("leader", "home").agg(F.count("*").alias("sets"))
    target = F.when(
        2 * F.max("sets") > F.sum("sets"), F.max_by("home", "sets")
    ).otherwise(F.col("leader"))
    leader_mapping = votes.groupBy("leader").agg(
        target.alias("target"), F.sum("sets").alias("members")
    )
    leader_mapping = staging.store(leader_mapping.filter("members > 1").drop("members"))
    leaders = (
        members.join(leader_mapping, "leader")
        .groupBy("doc_id")
        .agg(F.collect_set("target").alias("leaders"))
    )
    return staging.store(profiles.drop("leaders").join(leaders, "doc_id"))


def _join_neighbourhoods(
    profiles: DataFrame, least: Fraction, block_entries: int, staging: StagingArea
) -> DataFrame:
    """Return ``(node, parent)`` edges from each set to the minimum id in its connected component."""

    def find_edges_by_group(df: DataFrame, *group_cols: str) -> DataFrame:
        # Repartition explicitly: after a join on the leader, groupBy alone would leave a neighbourhood's blocks in one partition.
        grouped = (
            df.select(*group_cols, "node", "n_shingles", "bundles", "weights")
            .repartition(*group_cols)
            .groupBy(*group_cols)
        )
        return grouped.applyInArrow(
            lambda sets: _link_similar_sets(sets, least), EDGE_SCHEMA
        )

    members = (
        profiles.withColumn("leader", F.explode("leaders"))
        .drop("leaders")
        .withColumn("node", F.col("doc_id"))
    )
    total_entries = F.sum(F.size("bundles") + _ENTRIES_PER_SET)
    block_counts = members.groupBy("leader").agg(
        F.count("*").alias("sets"),
        F.ceil(total_entries / block_entries).alias("blocks"),
    )
    block_counts = staging.store(block_counts.filter("sets > 1").drop("sets"))
    blocked_df = members.join(block_counts, "leader").withColumn(
        "block", F.explode(_assign_initial_blocks(F.col("blocks")))
    )
    components = connected_components(
        find_edges_by_group(blocked_df, "leader", "block"), staging
    )

    oversized_df = block_counts.filter("blocks > 1")
    if oversized_df.isEmpty():
        return components
    members = members.join(oversized_df, "leader", "left_semi").join(
        components, "node", "left"
    )
    members = staging.store(
        members.withColumn("node", F.coalesce("parent", "node")).drop("parent")
    )
    component_sizes = members.groupBy("leader", "node").agg(
        total_entries.alias("entries")
    )
    largest_components = component_sizes.groupBy("leader").agg(
        F.max_by("node", "entries").alias("core"),
        F.ceil(F.max("entries") / block_entries).alias("core_blocks"),
        F.ceil((F.sum("entries") - F.max("entries")) / block_entries).alias(
            "stray_blocks"
        ),
    )
    is_non_core = F.col("node") != F.col("core")
    non_core_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    members = members.join(
        staging.store(largest_components.filter(non_core_blocks > 0)), "leader"
    )
    block = F.when(is_non_core, assign_block("doc_id", non_core_blocks)).otherwise(
        non_core_blocks + assign_block("doc_id", core_blocks)
    )
    tiled_df = members.withColumn("block", block).select(
        "*",
        explode_tiles(F.col("block"), non_core_blocks + core_blocks, non_core_blocks),
    )
    cross_component_edges = staging.store(
        find_edges_by_group(tiled_df, "leader", "low", "high")
    )
    return (
        components
        if cross_component_edges.isEmpty()
        else connected_components(components.union(cross_component_edges), staging)
    )


def _assign_initial_blocks(num_blocks: Column) -> Column:
    """Return a set's block ids. The leader goes to all blocks and sampled sets to two, connecting components across blocks."""
    primary_block = assign_block("doc_id", num_blocks)
    replica_block = F.pmod(
        F.xxhash64("doc_id", "leader"), num_blocks * _SETS_PER_VISITOR
    )
    block_ids = F.array_distinct(
        F.array(
            primary_block,
            F.when(replica_block < num_blocks, replica_block.cast("int")).otherwise(
                primary_block
            ),
        )
    )
    return F.when(
        F.col("doc_id") == F.col("leader"),
        F.sequence(F.lit(0), (num_blocks - 1).cast("int")),
    ).otherwise(block_ids)


def _count_similarity_edges(
    profiles: DataFrame,
    distinct_df: DataFrame,
    least: Fraction,
    block_entries: int,
    staging: StagingArea,
) -> DataFrame:
    def find_similar_pairs(sets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        join = _build_size_aware_join(sets, least)
        return join.pairs(join.cheapest_boundary())

    members = profiles.withColumnRenamed("doc_id", "node").join(
        distinct_df.select("node", "copies"), "node"
    )
    block_fraction = (F.size("bundles") + _ENTRIES_PER_SET) / block_entries
    return count_edges(
        staging.store(members), block_fraction, find_similar_pairs, staging
    )


def _link_similar_sets(sets: pa.Table, least: Fraction) -> pa.Table:
    """Self-join one task's sets and return spanning edges. Sets with the same ``node`` are already connected."""
    nodes = np.asarray(sets["node"])
    join = _build_size_aware_join(sets, least)
    _, first_indices, component_ids = np.unique(
        nodes, return_index=True, return_inverse=True
    )
    return build_spanning_edges(
        nodes, join.connect(first_indices[component_ids], join.cheapest_boundary())
    )


def _build_size_aware_join(sets: pa.Table, least: Fraction) -> SizeAwareJoin:
    (bundles, offsets), (weights, _) = flatten(sets["bundles"]), flatten(
        sets["weights"]
    )
    return SizeAwareJoin(
        np.asarray(sets["n_shingles"]), offsets, bundles, weights, least
    )
