"""Test the Jaccard join and its underlying size-aware join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabflow.llm import jaccard_join, size_aware
from tabflow.llm.arrays import lengths_to_offsets
from tabflow.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tabflow.llm.size_aware import SizeAwareJoin
from tests.helpers import collect_sorted_rows, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    compute_connected_components,
    split_words,
)


def brute_force_similar_pairs(sets, threshold):
    return [
        (a, b)
        for (a, x), (b, y) in combinations(sets.items(), 2)
        if x and len(x & y) >= threshold * len(x | y)
    ]


def build_shingles(text, length):
    words = [word.lower() for word in split_words(text)]
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def run_jaccard_join(sets, threshold):
    """Build a ``SizeAwareJoin`` over ``sets`` in which element ``n`` has weight ``n % 3 + 1``."""
    elements = np.concatenate([sorted(items) for items in sets])
    sizes = np.array([sum(item % 3 + 1 for item in items) for items in sets])
    return SizeAwareJoin(
        sizes,
        lengths_to_offsets(np.array([*map(len, sets)])),
        elements,
        elements % 3 + 1,
        threshold,
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(0, 9), min_size=1), min_size=1, max_size=14),
    st.sampled_from([Fraction(1, 5), Fraction(1, 2), Fraction(3, 4), Fraction(1)]),
    st.integers(0, 11),
)
def test_size_aware_join_matches_brute_force_for_any_size_boundary(
    sets, threshold, boundary
):
    expanded_sets = {
        set_id: {(item, copy) for item in items for copy in range(item % 3 + 1)}
        for set_id, items in enumerate(sets)
    }
    join = run_jaccard_join(sets, threshold)
    edges = brute_force_similar_pairs(expanded_sets, threshold)
    assert sorted(tuple(sorted(pair)) for pair in zip(*join.pairs(boundary))) == edges
    assert dict(
        enumerate(join.connect(np.arange(len(sets)), boundary).tolist())
    ) == compute_connected_components(expanded_sets, edges)


def test_cheapest_boundary_separates_small_and_large_sets():
    sets = [{i, i + 1, i + 2} for i in range(5)] + [
        set(range(i, i + 400)) for i in range(5)
    ]
    assert 3 < run_jaccard_join(sets, Fraction(3, 4)).cheapest_boundary() <= 400


def generate_near_duplicates():
    rng = random.Random(8)
    base = generate_random_words(rng, 150)
    shared_prefix = generate_random_words(rng, 60)
    long_doc = generate_random_words(rng, 50_000)
    word_lists = [
        apply_random_edits(rng, base, rng.randrange(10)) for _ in range(70)
    ] + [long_doc, apply_random_edits(rng, long_doc, 300)]
    revision = generate_random_words(rng, 120)
    word_lists += [revision := apply_random_edits(rng, revision, 4) for _ in range(20)]
    word_lists += [
        shared_prefix + generate_random_words(rng, rng.randrange(25)) for _ in range(30)
    ]
    word_lists += [
        generate_random_words(rng, rng.randrange(1, 30), vocabulary=2)
        for _ in range(50)
    ]
    texts = [rng.choice([" ", "\n", "\t "]).join(words) for words in word_lists]
    texts += [
        "a b c d e f g",
        "A B c d e f g h",
        "Été",
        "été",
        "x y",
        "X  y",
        "x",
        None,
        None,
        "",
        " ",
    ]
    return dict(zip(rng.sample(range(-30, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("threshold", "length", "block_entries"),
    [(0.75, 5, 1 << 19), (0.75, 5, 900), (0.4, 3, 900)],
)
def test_components_match_brute_force(spark, threshold, length, block_entries):
    texts = generate_near_duplicates()
    shingles = {doc_id: build_shingles(text, length) for doc_id, text in texts.items()}
    component_ids = compute_connected_components(
        shingles, brute_force_similar_pairs(shingles, Fraction(str(threshold)))
    )
    result_df = jaccard_components(
        create_documents_df(spark, texts), threshold, length, block_entries
    )
    assert collect_sorted_rows(result_df) == [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            doc_id == component_ids[doc_id],
        )
        for doc_id in sorted(texts)
    ]


def test_near_duplicates_with_coincidental_edits_share_one_neighbourhood(
    spark, monkeypatch
):
    rng = random.Random(3)
    base = generate_random_words(rng, 1500)
    variants = [
        ["the" if rng.random() < i / 1500 else word for word in base] for i in range(60)
    ]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(variants)}
    membership_counts = []
    original_join = jaccard_join._join_neighbourhoods

    def spy_join(profiles, *args):
        membership_counts.extend(
            len(row.leaders) for row in profiles.select("leaders").collect()
        )
        return original_join(profiles, *args)

    monkeypatch.setattr(jaccard_join, "_join_neighbourhoods", spy_join)
    result_df = jaccard_components(create_documents_df(spark, texts))
    edges = brute_force_similar_pairs(
        {doc_id: build_shingles(text, 5) for doc_id, text in texts.items()}, 0.75
    )
    assert dict(
        collect_sorted_rows(result_df, "doc_id", "component_id")
    ) == compute_connected_components(texts, edges)
    assert sum(membership_counts) <= 1.2 * len(texts)


def test_batched_scans_sum_overlaps_from_long_and_short_posting_lists(monkeypatch):
    monkeypatch.setattr(size_aware, "_SCAN_CELLS", 2000)
    rng, threshold = random.Random(5), Fraction(3, 5)
    sets = [
        {*rng.sample(range(14), 10), *rng.sample(range(14, 150), 4)} for _ in range(200)
    ]
    expanded_sets = {
        set_id: {(item, copy) for item in items for copy in range(item % 3 + 1)}
        for set_id, items in enumerate(sets)
    }
    join = run_jaccard_join(sets, threshold)
    edges = brute_force_similar_pairs(expanded_sets, threshold)
    assert (
        edges and sorted(tuple(sorted(pair)) for pair in zip(*join.pairs(0))) == edges
    )
    assert dict(
        enumerate(join.connect(np.arange(len(sets)), 0).tolist())
    ) == compute_connected_components(expanded_sets, edges)


def test_edges_are_counted_once_across_tiles_and_neighbourhoods(spark):
    texts = generate_near_duplicates()
    edges = brute_force_similar_pairs(
        {doc_id: build_shingles(text, 5) for doc_id, text in texts.items()}, 0.75
    )
    component_ids = compute_connected_components(texts, edges)
    degrees = Counter(chain.from_iterable(edges))
    result_df = jaccard_components(
        create_documents_df(spark, texts), block_entries=2000, with_link_counts=True
    )
    expected = [
        (doc_id, component_ids[doc_id], degrees[doc_id]) for doc_id in sorted(texts)
    ]
    assert (
        collect_sorted_rows(result_df, "doc_id", "component_id", "n_links") == expected
    )


def test_drop_near_duplicates_keeps_one_document_per_component_with_all_columns(spark):
    rows = [
        (2, "a b", "x"),
        (1, "A b", "y"),
        (1, "A b", "y"),
        (None, "c", "z"),
        (3, None, None),
        (4, None, None),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, f"{DOCUMENTS_SCHEMA}, kept string", rows)
    )
    assert collect_sorted_rows(deduplicated_df) == [
        (1, "A b", "y"),
        (3, None, None),
        (4, None, None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(create_documents_df(spark, {})).count() == 0
