"""Tests comparing seed-and-extend substring deduplication with a brute-force sliding-window reference."""

import random

import pytest

from tabflow.llm.substring_dedup import find_duplicate_spans, remove_duplicate_spans
from tests.helpers import collect_sorted_rows, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    apply_random_edits,
    generate_random_words,
    split_words,
)


def reference_substring_dedup(texts, window_size):
    seen_windows, remaining_words = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        windows = [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen_windows
            for offset in range(window_size)
        }
        remaining_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in duplicate_positions
        ]
        seen_windows.update(windows)
    return remaining_words


def generate_overlapping_corpus():
    rng = random.Random(3)
    base = generate_random_words(rng, 700)
    passage = generate_random_words(rng, 40)
    word_lists = [apply_random_edits(rng, base, rng.randrange(30)) for _ in range(25)]
    word_lists += [apply_random_edits(rng, words, 5) for words in word_lists[:10]]
    word_lists += [
        generate_random_words(rng, rng.randrange(9))
        + passage[:end]
        + generate_random_words(rng, rng.randrange(9))
        for end in range(10, 40)
    ]
    # With a two-word vocabulary, most matching anchors occur in different contexts.
    word_lists += [
        generate_random_words(rng, rng.randrange(150), vocabulary=2) for _ in range(40)
    ]
    word_lists += [["la"] * length for length in (12, 13, 300)] + [
        generate_random_words(rng, 20) * 3,
        generate_random_words(rng, 60_000) + passage,
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t\r"]) for word in words)
        for words in word_lists
    ]
    return dict(
        zip(
            rng.sample(range(-20, 400), len(word_lists) + 3), [*texts, None, "", " \n "]
        )
    )


@pytest.mark.parametrize(("window", "anchor"), [(13, 5), (20, 2), (4, 9)])
def test_removes_exactly_the_windows_seen_in_earlier_documents(spark, window, anchor):
    texts = generate_overlapping_corpus()
    docs_df = create_documents_df(spark, texts)
    expected = reference_substring_dedup(texts, window)
    cleaned_df = remove_duplicate_spans(
        docs_df, find_duplicate_spans(docs_df, window, anchor), count_as="removed"
    )
    assert cleaned_df.columns == [*docs_df.columns, "removed"]
    rows = cleaned_df.collect()
    assert {row.doc_id: split_words(row.text) for row in rows} == expected
    for row in rows:
        assert row.removed == len(split_words(texts[row.doc_id])) - len(
            expected[row.doc_id]
        )
        assert row.removed or row.text == texts[row.doc_id]


def test_finds_duplicate_when_each_anchor_first_occurs_at_another_document_boundary(
    spark,
):
    rng, texts = random.Random(1), []
    for _ in range(20):
        passage = generate_random_words(rng, 13)
        texts += [
            passage[start : start + 5] + generate_random_words(rng, 8)
            for start in range(9)
        ] + [passage, passage]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(texts)}
    spans_df = find_duplicate_spans(create_documents_df(spark, texts))
    assert collect_sorted_rows(spans_df, "doc_id", "start_word", "end_word") == [
        (doc_id, 0, 13) for doc_id in range(10, 220, 11)
    ]


def test_spans_are_maximal_and_remaining_whitespace_is_preserved(spark):
    rows = [
        (1, "a b c d", 7),
        (2, "e f g", 5),
        (3, "é\na  b c d e f g\nend  it", 0),
        (4, "a b c d", 7),
    ]
    docs_df = make_df(
        spark,
        f"{DOCUMENTS_SCHEMA}, n_chars long",
        [*rows, rows[0], (None, "a b c d", 7)],
    )
    spans_df = find_duplicate_spans(docs_df, min_words=3, anchor_words=2)
    assert collect_sorted_rows(spans_df) == [(3, 1, 8, 3, 17), (4, 0, 4, 0, 7)]
    cleaned_df = remove_duplicate_spans(docs_df, spans_df, length_column="n_chars")
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, "a b c d"),
        (2, "e f g"),
        (3, "é\nend  it"),
        (4, ""),
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "n_chars") == [
        (1, 7),
        (2, 5),
        (3, 9),
        (4, 0),
    ]


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_input_without_words_is_unchanged(spark, texts):
    docs_df = create_documents_df(spark, texts)
    assert (
        dict(
            collect_sorted_rows(
                remove_duplicate_spans(docs_df, find_duplicate_spans(docs_df)),
                "doc_id",
                "text",
            )
        )
        == texts
    )
