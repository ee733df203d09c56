"""Tests for each stage of the corpus pipeline. All texts, including the toxic term, are synthetic."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpora import (
    apply_random_edits,
    generate_random_words,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_input_tables(spark, data_dir, rows, labels):
    add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(7)
    words = {
        doc_id: generate_random_words(rng, 200) + ["zorblat"] * (doc_id < 30)
        for doc_id in range(100)
    }
    words |= {
        100: words[40],
        101: apply_random_edits(rng, words[41], 2),
        102: generate_random_words(rng, 100) + words[42][:60],
    }
    words |= {
        103: generate_random_words(rng, 100) + words[0][:60],
        104: generate_random_words(rng, 5000),
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()} | {
        105: None,
        106: "",
    }
    rows = [
        (doc_id, text, None, [None, "a", "b"][doc_id % 3], text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(5, 100)]
    write_input_tables(
        spark, tmp_path, [*rows, rows[50], (None, "no id", None, None, None)], labels
    )

    docs_df = spark.read.parquet(f"{tmp_path}/documents.parquet")
    outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs_df = spark.read.parquet(f"{tmp_path}/{name}")
        outputs.append(docs_df.collect())
    non_toxic, deduplicated, spans_removed, mixed, packed = outputs

    assert {row.doc_id for row in non_toxic} == {*range(30, 107), None}
    assert sorted(row.doc_id for row in deduplicated) == [
        *range(30, 100),
        *range(102, 107),
    ]
    (changed_row,) = (row for row in spans_removed if row.text != texts[row.doc_id])
    assert len(spans_removed) == len(deduplicated)
    assert (changed_row.doc_id, changed_row.text.split(), changed_row.n_chars) == (
        102,
        words[102][:100],
        len(changed_row.text),
    )
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in rows)
        for rows in (spans_removed, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.1) and set(
        mixed
    ) <= set(spans_removed)
    assert Counter(row.doc_id for row in packed if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    write_input_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
