"""Test near-duplicate embedding detection against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest

from tabflow.llm.embedding_dedup import PStableLsh, find_near_duplicate_vectors
from tests.helpers import collect_sorted_rows, make_df
from tests.llm.corpora import compute_connected_components, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(5)
    cluster = rng.standard_normal(16) + 0.14 * rng.standard_normal((120, 16))
    angles = np.arange(20) * 0.15
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, 14)])
    vectors = np.vstack(
        [
            cluster,
            cluster[:5],
            cluster[:5],
            3 * cluster[:5],
            chain,
            rng.standard_normal((80, 16)),
            cluster[:9],
        ]
    )
    labels = [0] * (len(vectors) - 9) + [1] * 9
    ids = rng.permutation(len(vectors)).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = combinations(range(len(ids)), 2)
    edges = [
        (ids[a], ids[b])
        for a, b in pairs
        if labels[a] == labels[b] and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    component_ids = compute_connected_components(ids, edges)
    assert 500 < len(edges) < 8000

    df = add_conflicting_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, list(zip(ids, vectors.tolist(), labels)))
    )
    result_df = find_near_duplicate_vectors(
        df, within="label", hashing=PStableLsh(miss_rate=1e-7), block_rows=40
    )
    degrees = np.bincount(np.ravel(edges), minlength=len(ids))
    assert collect_sorted_rows(result_df) == [
        (
            vec_id,
            degrees[vec_id],
            component_ids[vec_id],
            vec_id == component_ids[vec_id],
        )
        for vec_id in sorted(ids)
    ]


def test_invalid_vectors_are_unmatched_and_ids_are_deduplicated(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
        (22, [1.0, 1.0, 0.0], 0),
        (None, [1.0, 1.0], 0),
    ]
    rows += [
        (30, [1e300, 1e300], 0),
        (31, [1e-300, 1e-300], 0),
        (31, [1e-300, 1e-300], 0),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 22]]
    result_df = find_near_duplicate_vectors(
        make_df(spark, EMBEDDINGS_SCHEMA, rows), within="label"
    )
    assert collect_sorted_rows(result_df) == [
        *singletons,
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).count() == 0
    )


def test_lsh_false_negative_rate_at_threshold_matches_miss_rate():
    rng = np.random.default_rng(2)
    base, orthogonal = np.linalg.qr(rng.standard_normal((4000, 64, 2)))[0].transpose(
        2, 0, 1
    )
    similar = 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal
    lsh = PStableLsh(miss_rate=0.05)
    buckets = lsh.buckets(base, 0.98)
    assert (buckets != lsh.buckets(similar, 0.98)).all(axis=1).mean() == pytest.approx(
        0.05, abs=0.02
    )
    assert (buckets == lsh.buckets(orthogonal, 0.98)).any(axis=1).mean() < 0.002


def test_projection_count_scales_with_input_size_to_limit_collisions():
    vectors = np.random.default_rng(3).standard_normal((3000, 64))
    lsh = PStableLsh.suited_to(len(vectors), 0.98)
    buckets = lsh.buckets(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), 0.98
    )
    assert buckets.size - len(np.unique(buckets)) < len(vectors)
    assert PStableLsh.suited_to(10**9, 0.98).projections > lsh.projections + 8
