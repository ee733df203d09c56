"""Tests for source mixing: hand-computed targets and the guarantees of pivotal sampling."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tabflow.errors import TooLargeError
from tabflow.llm.mixing import (
    mix_sources,
    pivotal_sample,
    compute_source_targets,
    replicate_documents,
)
from tabflow.llm.queries import build_production_mix
from tests.helpers import collect_sorted_rows, make_df
from tests.llm.corpora import DOCUMENTS_SCHEMA, add_conflicting_columns

SOURCED_DOCUMENTS_SCHEMA = f"{DOCUMENTS_SCHEMA}, source string"


def test_excess_over_cap_is_redistributed_iteratively():
    sizes = {"a": 10, "b": 40, "c": 50, None: 0}
    weights = {"a": 5, "b": 2, "c": 1, None: 5}
    assert compute_source_targets(sizes, weights, 1.5, 2) == {
        "a": 20,
        "b": 80,
        "c": 50,
        None: 0,
    }
    assert compute_source_targets(sizes, {"a": 1}, 1.5, 2) == {
        "a": 20,
        "b": 0,
        "c": 0,
        None: 0,
    }


def test_pivotal_sample_preserves_total_words_and_expected_copies():
    rng = np.random.default_rng(0)
    copies = [0.3, 1.9, 1.0, 0.5, 0.5, 1.25]
    sizes = [40, 7, 5, 10, 10, 90]
    samples = np.array(
        [pivotal_sample(copies, sizes, rng.random(6)) for _ in range(20_000)]
    )
    assert samples @ sizes == pytest.approx(np.dot(copies, sizes))
    assert ((samples % 1 > 0).sum(axis=1) <= 1).all()
    assert (np.floor(copies) <= samples).all() and (samples <= np.ceil(copies)).all()
    assert samples.mean(axis=0) == pytest.approx(copies, abs=0.015)


def test_source_totals_are_within_half_a_document_of_target_with_deep_reduction_tree(
    spark,
):
    rng = random.Random(5)
    rows = [
        (
            doc_id,
            "w " * rng.randrange(1, 21),
            rng.choice(["hot", "hot", "hot", "b", None]),
        )
        for doc_id in range(1500)
    ]
    docs_df = add_conflicting_columns(make_df(spark, SOURCED_DOCUMENTS_SCHEMA, rows))
    weights = {"hot": 1, "b": 1, None: 0.25}
    mix_df = mix_sources(docs_df, weights, budget=0.7, fan_in=8)
    error_by_source = defaultdict(float)
    for row in mix_df.collect():
        rate = row.target / row.source_size
        assert (
            row.copies in (math.floor(rate), math.ceil(rate))
            and row.taken == row.copies * row.size
        )
        error_by_source[row.source] += row.taken - rate * row.size
    assert len(error_by_source) == 3 and max(map(abs, error_by_source.values())) <= 10
    assert collect_sorted_rows(
        mix_sources(docs_df.repartition(7), weights, budget=0.7, fan_in=8)
    ) == collect_sorted_rows(mix_df)

    replicated_df = replicate_documents(docs_df, mix_df)
    assert replicated_df.columns == docs_df.columns
    assert collect_sorted_rows(
        replicated_df.groupBy("doc_id").count()
    ) == collect_sorted_rows(mix_df.filter("copies > 0"), "doc_id", "copies")


def test_production_mix_assigns_weights_in_code_point_order_and_handles_edge_cases(
    spark,
):
    text = "a\u00a0b\tc " * 50_000
    rows = [(1, text, "a"), (2, text, "Z"), (3, text, None), (3, text, None)]
    rows += [(4, None, "a"), (5, " ", "Z"), (None, "x", "q")]
    actual = collect_sorted_rows(
        build_production_mix(make_df(spark, SOURCED_DOCUMENTS_SCHEMA, rows)),
        "doc_id",
        "size",
        "taken",
        "target",
    )
    assert [row[:3] for row in actual] == [
        (1, 1e5, 2e5),
        (2, 1e5, 2e5),
        (3, 1e5, 1e5),
        (4, 0, 0),
        (5, 0, 0),
    ]
    assert [row[3] for row in actual[:3]] == pytest.approx([5e5 / 3, 2e5, 2.5e5 / 3])


def test_empty_input_returns_no_rows_and_too_many_sources_raises(spark):
    assert (
        build_production_mix(make_df(spark, SOURCED_DOCUMENTS_SCHEMA, [])).count() == 0
    )
    with pytest.raises(TooLargeError):
        mix_sources(
            make_df(spark, SOURCED_DOCUMENTS_SCHEMA, [(1, "x", "a"), (2, "x", "b")]),
            {},
            most_sources=1,
        )
