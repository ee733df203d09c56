"""Tests for word hashing, batch slicing, connected components, tiling, staging and key deduplication."""

import random
from collections import Counter
from itertools import combinations_with_replacement
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tabflow.llm.arrays import slice_text_batches
from tabflow.llm.components import EDGE_SCHEMA, connected_components
from tabflow.llm.identity import deduplicate_by_key
from tabflow.llm.staging import StagingArea
from tabflow.llm.tiles import explode_tiles
from tabflow.llm.words import WordIndex
from tests.helpers import Stop, get_physical_plan, collect_sorted_rows, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    compute_connected_components,
    add_conflicting_columns,
    split_words,
)


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aaaab\x00é\u00a0 \t\n\x0b\x1f", max_size=60), min_size=1
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    word_index = WordIndex(pa.array(texts, pa.string()))
    expected = [split_words(text) for text in texts]
    assert word_index.counts.tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = word_index.hashes().tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


def test_slice_text_batches_preserves_all_rows():
    batch = pa.record_batch({"text": ["x" * 5000, None, "", "y" * 300] * 5})
    slices = list(slice_text_batches([batch, batch.slice(0, 0)], size=1000))
    assert len(slices) > 4
    assert pa.Table.from_batches(slices).equals(pa.table(batch))


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(-50, 150), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    expected = compute_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with StagingArea() as staging:
        actual = collect_sorted_rows(
            connected_components(make_df(spark, EDGE_SCHEMA, edges * 2), staging)
        )
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


@pytest.mark.parametrize("probing", [1, 2, 4])
def test_tiles_pair_each_probe_block_with_every_block_once(spark, probing):
    blocks_df = spark.range(4).select(F.col("id").cast("int"))
    tile_counts = Counter(
        collect_sorted_rows(
            blocks_df.select(explode_tiles(F.col("id"), F.lit(4), F.lit(probing)))
        )
    )
    pairs = combinations_with_replacement(range(4), 2)
    assert tile_counts == {
        (low, high): len({low, high}) for low, high in pairs if low < probing
    }


def test_staged_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(Stop), StagingArea() as staging:
        staged_df = staging.store(spark.range(5))
        result_df = staging.result(staged_df)
        files = staged_df.inputFiles()
        raise Stop
    assert files and not any(Path(urlparse(uri).path).exists() for uri in files)
    assert result_df.count() == 5


def test_deduplicates_by_key_and_skips_shuffle_for_unique_keys(spark, small_folder):
    df = add_conflicting_columns(
        make_df(
            spark,
            DOCUMENTS_SCHEMA,
            [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")],
        )
    )
    assert deduplicate_by_key(df).columns == df.columns
    assert collect_sorted_rows(deduplicate_by_key(df), "doc_id", "text") == [
        (1, "b"),
        (2, None),
    ]
    assert "Exchange" not in get_physical_plan(
        deduplicate_by_key(spark.read.parquet(f"{small_folder}/documents.parquet"))
    )


def test_few_duplicate_keys_do_not_trigger_full_shuffle(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    deduplicated_df = deduplicate_by_key(docs.union(docs.filter("doc_id % 50 = 0")))
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(docs)


def test_deduplicates_by_key_with_broadcast_disabled(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = make_df(
        spark, DOCUMENTS_SCHEMA, [(min(i, 200), f"{i:03}") for i in range(300)]
    )
    assert collect_sorted_rows(deduplicate_by_key(df)) == [
        *((i, f"{i:03}") for i in range(200)),
        (200, "299"),
    ]
