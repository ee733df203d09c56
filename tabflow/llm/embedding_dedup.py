"""Near-duplicate embedding detection using p-stable LSH (Datar et al., 2004) and exact cosine verification.

For unit vectors, a cosine similarity of at least ``t`` equals a Euclidean distance of at most ``sqrt(2 - 2t)``.
Each hash table quantises several Gaussian projections, so vectors within that radius often share a bucket.

Only ids are shuffled by bucket. Buckets with the same minimum id are merged into one neighbourhood,
so a pair that collides in many tables is verified only a few times and counted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabflow.llm.arrays import to_list_array, mix64
from tabflow.llm.identity import deduplicate_by_key
from tabflow.llm.neighbourhoods import count_edges
from tabflow.llm.staging import StagingArea
from tabflow.llm.vectors import to_matrix, is_valid_vector

_VECTOR_BATCH_SIZE = 1024
_MIN_RADIUS = 1e-6
# Beyond this many tables, verifying extra false positives is cheaper than adding more tables.
_HASH_TABLE_BUDGET = 512


@dataclass(frozen=True)
class PStableLsh:
    """Locality-sensitive hashing with Gaussian (2-stable) projections.

    Attributes:
        projections: Projections per table. Higher values reduce false positives but require more tables.
        step: Quantisation bin width, as a multiple of the match radius (the maximum distance between matches).
        miss_rate: False negative rate for a pair exactly at the threshold. Determines the number of tables.
    """

    projections: int = 10
    step: float = 5.0
    miss_rate: float = 1e-4
    seed: int = 42

    @classmethod
    def suited_to(cls, num_vectors: int, threshold: float) -> PStableLsh:
        """Choose enough projections to expect at most one false positive per vector, subject to the table budget."""
        hashing = cls(projections=1)
        orthogonal_distance = math.sqrt(2) / _cosine_to_radius(threshold)
        while (
            num_vectors * hashing.tables * hashing.collision_rate(orthogonal_distance)
            > 1
            and hashing.tables < _HASH_TABLE_BUDGET
        ):
            hashing = cls(hashing.projections + 1)
        return hashing

    @property
    def tables(self) -> int:
        """The minimum number of hash tables needed to satisfy ``miss_rate``."""
        return math.ceil(math.log(self.miss_rate) / math.log1p(-self.collision_rate(1)))

    def collision_rate(self, distance: float) -> float:
        """Return the per-table collision probability at ``distance``, given as a multiple of the match radius."""
        ratio = self.step / distance
        correction = (
            2 / (math.sqrt(2 * math.pi) * ratio) * (1 - math.exp(-(ratio**2) / 2))
        )
        return (math.erf(ratio / math.sqrt(2)) - correction) ** self.projections

    def buckets(self, unit_vectors: np.ndarray, threshold: float) -> np.ndarray:
        """Return the bucket id of each unit vector (rows) in each hash table (columns)."""
        rng = np.random.default_rng([self.seed, unit_vectors.shape[1]])
        num_hashes = self.tables * self.projections
        bin_width = self.step * _cosine_to_radius(threshold)
        bins = np.floor(
            unit_vectors
            @ rng.standard_normal((unit_vectors.shape[1], num_hashes))
            / bin_width
            + rng.random(num_hashes)
        )
        salted = mix64(
            bins.astype(np.int64).view(np.uint64)
            + rng.integers(0, 2**64, num_hashes, np.uint64)
        )
        return (
            salted.reshape(len(unit_vectors), self.tables, self.projections)
            .sum(axis=2)
            .view(np.int64)
        )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    hashing: PStableLsh | None = None,
    block_rows: int = 1024,
) -> DataFrame:
    """Cluster vectors connected by a cosine similarity of at least ``threshold``, computed in double precision.

    Args:
        embeddings: DataFrame with ``vec_id`` and ``embedding``. Other columns are ignored and cannot cause
            name collisions.
        within: Optional blocking column. Only vectors with the same non-null value in it are compared.
        hashing: LSH configuration. By default it is tuned to the number of vectors, at a constant miss rate.
        block_rows: Approximate rows per block when splitting large neighbourhoods. Each task compares two blocks.

    Returns:
        One row per vector with ``vec_id``, ``n_links`` (number of direct matches), ``component_id`` (minimum id
        in its connected component) and ``kept`` (``vec_id == component_id``). Empty input returns no rows.

    Null, empty and zero vectors, and vectors with a null or non-finite element, match nothing. Vectors of
    different dimensions never match. Exact duplicates all match but are hashed only once. Rows with a null id
    are dropped, and duplicate ids are resolved by keeping the greatest vector.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    label = F.col(within) if within else F.lit(0)
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"), "embedding", label.alias("label")
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("upper", "lower")
        )
    )
    is_valid = is_valid_vector("embedding") & F.col("label").isNotNull()
    vectors_df = deduplicate_by_key(vectors_df, "vec_id", "embedding").withColumn(
        "digest", F.when(is_valid, digest)
    )

    with StagingArea() as staging:
        duplicate_groups = vectors_df.filter(is_valid).groupBy(
            "digest", "label", "embedding"
        )
        distinct_df = staging.store(
            duplicate_groups.agg(
                F.min("vec_id").alias("node"), F.count("*").alias("copies")
            )
        )
        hashing = hashing or PStableLsh.suited_to(distinct_df.count(), threshold)
        candidates = _build_lsh_buckets(distinct_df, threshold, hashing, staging)
        edge_counts = count_edges(
            candidates,
            F.lit(1 / block_rows),
            partial(_find_similar_pairs, threshold=threshold),
            staging,
        )
        components = staging.store(
            distinct_df.select("digest", "node", "copies").join(
                edge_counts, "node", "left"
            )
        )
        valid_df = (
            vectors_df.filter(is_valid)
            .select("vec_id", "digest")
            .join(components, "digest")
        )
        valid_df = valid_df.selectExpr(
            "vec_id", "copies - 1 + coalesce(links, 0)", "coalesce(parent, node)"
        )
        invalid_df = vectors_df.filter(~is_valid).selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        return staging.result(
            invalid_df.union(valid_df).withColumn(
                "kept", F.expr("vec_id = component_id")
            )
        )


def _build_lsh_buckets(
    distinct_df: DataFrame, threshold: float, hashing: PStableLsh, staging: StagingArea
) -> DataFrame:
    """Return the vectors that share a bucket, with ``leaders`` holding the minimum id of each shared bucket."""

    def hash_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in pc.unique(batch["length"]):
                same_dim_batch = batch.filter(pc.equal(batch["length"], dim))
                for start in range(0, len(same_dim_batch), _VECTOR_BATCH_SIZE):
                    chunk = same_dim_batch.slice(start, _VECTOR_BATCH_SIZE)
                    vectors, norms = _rescale_vectors(chunk["embedding"])
                    buckets = hashing.buckets(vectors / norms[:, None], threshold)
                    bucket_lists = to_list_array(
                        buckets.ravel(), np.arange(len(chunk) + 1) * hashing.tables
                    )
                    yield chunk.drop_columns("embedding").append_column(
                        "buckets", bucket_lists
                    )

    vectors_df = distinct_df.select(
        "node", "label", F.size("embedding").alias("length"), "embedding"
    )
    schema = (
        vectors_df.drop("embedding")
        .withColumn("buckets", F.lit(None).cast("array<long>"))
        .schema
    )
    bucket_key = ["bucket", "label", "length"]
    assignments = (
        vectors_df.mapInArrow(hash_vectors, schema)
        .withColumn("bucket", F.explode("buckets"))
        .select("node", *bucket_key)
    )
    buckets = assignments.groupBy(*bucket_key).agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    shared_buckets = staging.store(buckets.filter("size > 1").drop("size"))
    candidates = (
        assignments.join(shared_buckets, bucket_key)
        .groupBy("node")
        .agg(F.collect_set("leader").alias("leaders"))
    )
    return staging.store(
        candidates.join(distinct_df.select("node", "copies", "embedding"), "node")
    )


def _find_similar_pairs(
    tile: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    block_ids = np.asarray(tile["block"])
    low_block = tile["low"][0].as_py()
    high_block = tile["high"][0].as_py()
    left = np.flatnonzero(block_ids == low_block)
    right = np.flatnonzero(block_ids == high_block)
    vectors, norms = _rescale_vectors(tile["embedding"])
    is_match = (
        vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        >= threshold
    )
    rows, columns = np.nonzero(
        np.triu(is_match, 1) if low_block == high_block else is_match
    )
    return left[rows], right[columns]


def _cosine_to_radius(threshold: float) -> float:
    """Convert a cosine threshold to the maximum Euclidean distance between matching unit vectors."""
    return max(math.sqrt(2 - 2 * threshold), _MIN_RADIUS)


def _rescale_vectors(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vectors and their norms, scaled by powers of two so squaring cannot overflow and no precision is lost."""
    vectors = to_matrix(column)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)
