"""Tests comparing vantage-point tree search with brute-force nearest neighbour search."""

import numpy as np
import pytest

from tabflow.llm.neighbours import VantagePointIndex
from tabflow.llm.vantage_tree import TreeSearch, build_tree
from tests.helpers import collect_sorted_rows, make_df
from tests.llm.corpora import add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, query_id, k):
    distances = np.sqrt(np.square(vectors - vectors[query_id]).sum(axis=1))
    return [
        (vec_id, distances[vec_id])
        for vec_id in np.argsort(distances, kind="stable").tolist()
        if vec_id != query_id
    ][:k]


def run_neighbour_search(vectors, query_ids, relaxation):
    order, radii = build_tree(vectors, leaf_rows=16)
    search = TreeSearch(order, vectors[order], radii, 10, relaxation)
    _, ids, distances = search.nearest(query_ids, vectors[query_ids])
    return ids.reshape(-1, 10), distances.reshape(-1, 10), search.comparisons


def test_relaxation_one_is_exact_across_shards_and_blocks_and_breaks_ties_by_smaller_id(
    spark,
):
    vectors = np.random.default_rng(1).integers(1, 6, (900, 3)) / 10
    embeddings_df = add_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    )
    index = VantagePointIndex.build(embeddings_df, shard_rows=250, leaf_rows=8)
    neighbours_df = index.search(
        embeddings_df.filter("vec_id % 20 = 0"), k=12, relaxation=1, block_rows=20
    )
    expected = [
        (query_id, rank, *neighbour)
        for query_id in range(0, 900, 20)
        for rank, neighbour in enumerate(
            brute_force_neighbours(vectors, query_id, 12), start=1
        )
    ]
    assert index.shards == 4 and collect_sorted_rows(neighbours_df) == expected


def test_higher_relaxation_prunes_more_and_respects_approximation_bound():
    vectors = np.random.default_rng(2).standard_normal((6000, 5))
    query_ids = np.arange(100)
    _, exact_distances, exact_comparisons = run_neighbour_search(vectors, query_ids, 1)
    _, relaxed_distances, relaxed_comparisons = run_neighbour_search(
        vectors, query_ids, 3
    )
    assert (
        relaxed_comparisons
        < exact_comparisons / 2
        < 0.15 * len(vectors) * len(query_ids)
    )
    assert (exact_distances <= relaxed_distances).all() and (
        relaxed_distances <= 3 * exact_distances
    ).all()


@pytest.mark.parametrize("length", [4, 64])
def test_default_relaxation_has_high_recall(length):
    vectors = np.random.default_rng(3).standard_normal((3000, length))
    query_ids = np.arange(60)
    ids, _, _ = run_neighbour_search(vectors, query_ids, 1.5)
    hits = [
        vec_id in ids[query_id]
        for query_id in query_ids
        for vec_id, _ in brute_force_neighbours(vectors, query_id, 10)
    ]
    assert np.mean(hits) >= 0.95


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 1.0]),
        (11, [4.0, 5.0]),
        (11, [4.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = make_df(
        spark, EMBEDDINGS_SCHEMA, [*enumerate(invalid_vectors), *valid_vector_rows]
    )
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    index = VantagePointIndex.build(embeddings_df)
    assert collect_sorted_rows(index.search(embeddings_df)) == [
        (10, 1, 11, 5.0),
        (11, 1, 10, 5.0),
    ]
    assert (
        index.search(empty_df).count()
        == VantagePointIndex.build(empty_df).search(embeddings_df).count()
        == 0
    )
