"""Tests for sequence packing: parity with the reference tokenizer, packing plan bounds, and token round trips."""

import os
import random
from collections import Counter, defaultdict
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabflow.llm import tokenization
from tabflow.llm.packing import assemble_sequences, assign_sequences, tokenize_pieces
from tabflow.llm.packing_plan import plan_patterns
from tabflow.llm.staging import StagingArea
from tabflow.llm.tokenization import TOKEN_DTYPE, TextEncoder
from tests.helpers import collect_sorted_rows, make_df
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    generate_random_words,
    add_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"  \n\r\t.,\u00a0\u2003\x85\x1caé漢'1!",
    "the",
    "'s",
    "'r",
    "e",
    "<|endoftext|>",
]


def load_tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def pack_and_expand_sequences(length_counts, capacity):
    patterns = plan_patterns(length_counts, capacity)
    return [
        sorted(Counter(pattern.pieces).elements())
        for pattern in patterns
        for _ in range(pattern.repeats)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_word_encoding_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokenization, "MOST_KNOWN_WORDS", 60)
    reference_tokenizer = load_tokenizer(name)
    encoder = TextEncoder(reference_tokenizer.to_str())

    @settings(deadline=None, max_examples=400)
    @given(
        st.lists(
            st.none()
            | st.text()
            | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def assert_matches_reference(texts):
        encoded = encoder.encode(
            pa.record_batch({"text": pa.array(texts, pa.string())})
        )
        actual = [
            ids[start:end].tolist()
            for _, ids, offsets in encoded
            for start, end in pairwise(offsets)
        ]
        assert actual == [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]

    assert_matches_reference()


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 12)))
def test_plan_packs_every_piece_and_misses_no_exact_fit(length_counts):
    sequences = pack_and_expand_sequences(length_counts, 40)
    assert (
        Counter(length for sequence in sequences for length in sequence)
        == length_counts
    )
    for i, sequence in enumerate(sequences):
        assert sum(sequence) <= 40
        subset_sums = {(0, 0)}
        for length in sequence[:-1] + sum(sequences[i + 1 :], []):
            subset_sums |= {
                (num_pieces + 1, total + length)
                for num_pieces, total in subset_sums
                if num_pieces < 3
            }
        assert sum(sequence) == 40 or all(
            total != 40 - sequence[-1] for _, total in subset_sums
        )


def test_exact_fit_search_outperforms_plain_best_fit():
    assert pack_and_expand_sequences({5: 1, 4: 2, 3: 1, 2: 2}, 10) == [
        [2, 3, 5],
        [2, 4, 4],
    ]
    assert pack_and_expand_sequences({9: 1, 5: 3, 2: 3}, 15) == [
        [2, 2, 2, 9],
        [5, 5, 5],
    ]


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(4)
    length_counts = {
        length: rng.randrange(10**9) // (length + 200) + 1 for length in range(1, 2049)
    }
    patterns = plan_patterns(length_counts, 2048)
    assert len(patterns) < 3 * 2048
    num_tokens = sum(length * count for length, count in length_counts.items())
    assert sum(pattern.repeats for pattern in patterns) < 1.001 * num_tokens / 2048


def test_packing_preserves_all_tokens(spark):
    rng = random.Random(6)
    reference_tokenizer = load_tokenizer()
    rows = [
        (doc_id, " ".join(generate_random_words(rng, rng.randrange(30))))
        for doc_id in range(150)
    ]
    rows += [
        (150, None),
        (151, ""),
        (152, " a" * 31),
        (153, " a" * 32),
        (154, " ".join(generate_random_words(rng, 4000))),
    ]
    rows += [(None, "no id"), rows[0], rows[0]]
    expected = Counter()
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        piece_bounds = pairwise([0, *range(len(ids) % 32 or 32, len(ids) + 1, 32)])
        expected.update(
            (doc_id, piece, start, tuple(ids[start:end]))
            for piece, (start, end) in enumerate(piece_bounds)
        )

    pieces_df = StagingArea.result(
        tokenize_pieces(
            add_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows)), capacity=32
        )
    )
    assigned_df = assign_sequences(
        pieces_df.selectExpr("*", "'extra' AS rank", "'extra' AS offset"), capacity=32
    )
    assigned_rows = assigned_df.orderBy("offset").collect()
    sequences = defaultdict(list)
    assert (
        Counter(
            (*row[:3], tuple(np.frombuffer(row.token_ids, TOKEN_DTYPE)))
            for row in assigned_rows
        )
        == expected
    )
    for row in assigned_rows:
        sequences[row.sequence_id].append(row)
    for pieces in sequences.values():
        *offsets, total = accumulate((row.length for row in pieces), initial=0)
        assert [row.offset for row in pieces] == offsets and total <= 32
    assert len(sequences) <= 1.01 * sum(row.length for row in assigned_rows) / 32

    expected_sequences = {
        sequence_id: b"".join(row.token_ids for row in pieces)
        for sequence_id, pieces in sequences.items()
    }
    assert {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(assigned_df).collect()
    } == expected_sequences
    assignment_columns = ["doc_id", "piece", "sequence_id", "offset"]
    assert collect_sorted_rows(
        assign_sequences(pieces_df.repartition(5), capacity=32), *assignment_columns
    ) == collect_sorted_rows(assigned_df, *assignment_columns)


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert (
        assign_sequences(tokenize_pieces(create_documents_df(spark, {}))).count() == 0
    )
    with pytest.raises(ValueError, match="from 1 to 8"):
        assign_sequences(
            make_df(spark, "doc_id long, piece int, length long", [(1, 0, 9)]),
            capacity=8,
        )
