"""Euclidean nearest-neighbour search using one vantage-point tree per shard.

Vectors are hash-partitioned by id, so shards stay balanced even when many vectors are identical. Each pair of
query block and shard is searched in a separate task, and the results are merged per query.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabflow.llm.identity import deduplicate_by_key
from tabflow.llm.staging import StagingArea
from tabflow.llm.tiles import assign_block
from tabflow.llm.vantage_tree import TreeSearch, build_tree
from tabflow.llm.vectors import to_matrix, is_valid_vector

_QUERY_BATCH_SIZE = 512
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


@dataclass(frozen=True)
class VantagePointIndex:
    """A forest of ``shards`` trees. ``trees`` has one row per vector and can be saved and loaded like any table.

    Both the indexed vectors and the queries are DataFrames with ``vec_id`` and ``embedding``; other columns are
    ignored, regardless of name. Rows are dropped if the id is null, or if the vector is null, empty, all zeros or
    has a null or non-finite component. Duplicate ids are deduplicated by keeping the greatest vector.
    """

    trees: DataFrame
    shards: int

    @classmethod
    def build(
        cls, embeddings: DataFrame, shard_rows: int = 8192, leaf_rows: int = 128
    ) -> VantagePointIndex:
        """Build an index over all valid vectors, with about ``shard_rows`` vectors per shard."""
        vectors = _filter_valid_embeddings(embeddings)
        num_shards = _num_partitions(vectors.count(), shard_rows)

        def build_shard_tree(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            order, radii = build_tree(to_matrix(shard["embedding"]), leaf_rows)
            return (
                shard.take(order)
                .append_column("place", [np.arange(len(order))])
                .append_column("radius", [radii])
            )

        sharded = vectors.withColumn("shard", assign_block("vec_id", F.lit(num_shards)))
        schema = sharded.withColumns(
            {"place": F.lit(0).cast("long"), "radius": F.lit(0.0)}
        ).schema
        return cls(
            StagingArea.result(
                sharded.groupBy("length", "shard").applyInArrow(
                    build_shard_tree, schema
                )
            ),
            num_shards,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        relaxation: float = 1.5,
        block_rows: int = 8192,
    ) -> DataFrame:
        """Return each query's ``k`` nearest vectors of the same dimension, excluding the one with the query's id.

        Args:
            relaxation: Approximation factor; 1 gives an exact search. Higher values prune more of each tree, and
                each returned distance is at most this factor times the true distance at that rank.
            block_rows: Approximate number of queries per task.

        Returns:
            ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the exact distance in double precision.
            Ties are broken by the smaller id. A query with fewer than ``k`` candidates returns all of them, so
            an empty index or an empty query table returns no rows.
        """
        if k < 1 or relaxation < 1:
            raise ValueError("k and the relaxation must be at least 1")

        def search_shard(block: pa.Table, tree: pa.Table) -> pa.Table:
            if not (len(block) and len(tree)):
                return _RESULT_SCHEMA.empty_table()
            tree = tree.sort_by("place")
            ids = np.asarray(tree["vec_id"])
            radii = np.asarray(tree["radius"])
            searcher = TreeSearch(
                ids, to_matrix(tree["embedding"]), radii, k, relaxation
            )
            batches = block.to_batches(_QUERY_BATCH_SIZE)
            results = (
                searcher.nearest(
                    np.asarray(batch["vec_id"]), to_matrix(batch["embedding"])
                )
                for batch in batches
            )
            return pa.concat_tables(
                pa.table(list(columns), schema=_RESULT_SCHEMA) for columns in results
            )

        queries = _filter_valid_embeddings(queries)
        num_blocks = _num_partitions(queries.count(), block_rows)
        queries = _replicate_rows(
            queries.withColumn("block", assign_block("vec_id", F.lit(num_blocks))),
            "shard",
            self.shards,
        )
        group_keys = ["length", "shard", "block"]
        candidates = (
            queries.groupBy(*group_keys)
            .cogroup(
                _replicate_rows(self.trees, "block", num_blocks).groupBy(*group_keys)
            )
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    deduplicated = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    return deduplicated.filter(is_valid_vector("embedding")).withColumn(
        "length", F.size("embedding")
    )


def _num_partitions(num_rows: int, rows_per_partition: int) -> int:
    return max(-(-num_rows // rows_per_partition), 1)


def _replicate_rows(df: DataFrame, index_col: str, num_replicas: int) -> DataFrame:
    return df.withColumn(
        index_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
