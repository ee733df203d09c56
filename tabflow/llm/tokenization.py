"""Token ids for a batch of texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import json
import string
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tabflow.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    texts_to_bytes,
    slice_text_batches,
)

TOKEN_DTYPE = np.dtype("<u4")
# The UTF-8 lead bytes of visible characters: no white space of Unicode starts with one of them.
_NON_WHITESPACE_LEAD_BYTES = [
    *range(0x21, 0x7F),
    *range(0xC3, 0xE1),
    *range(0xE4, 0xF5),
]
_WHITESPACE = " \t\n\r"
# Where two adjacent bytes allow a cut.
_BEFORE, _BETWEEN = 1, 2
_WORDS_PER_CALL = 256
_MAX_LOOKUP_BYTES = 4 << 20
# With more words than this, the encoder forgets them and starts anew.
MOST_KNOWN_WORDS = 1_000_000

EncodedBatch = tuple[pa.RecordBatch, np.ndarray, np.ndarray]


class TextEncoder:
    """Gives the ids of ``Tokenizer.encode(text, add_special_tokens=False)``. A null text is empty.

    A plain byte-level BPE starts a new token at the last blank before a visible character, and at punctuation
    after a letter. With such a vocabulary, texts are cut there, and only words not met yet are encoded.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        settings = json.loads(definition)
        self._token_bytes = _get_token_lengths(settings)
        self._cuts = _build_word_boundary_table(settings)
        self._forget()

    def encode(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        """For each slice of a batch with a column ``text``: the slice, its ids, and where each text's ids start."""
        encode_part = (
            self._encode_whole if self._token_bytes is None else self._encode_by_words
        )
        for part in slice_text_batches([batch], _MAX_LOOKUP_BYTES):
            yield from encode_part(part)

    def _encode_whole(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        lists = self._encode_each(pc.fill_null(batch["text"], "").to_pylist())
        yield batch, np.fromiter(
            chain.from_iterable(lists), TOKEN_DTYPE
        ), lengths_to_offsets(np.array([*map(len, lists)]))

    def _encode_by_words(self, batch: pa.RecordBatch) -> Iterator[EncodedBatch]:
        words, first_word = _split_into_words(batch["text"], self._cuts)
        word_nos = self._learn(words.dictionary)[np.asarray(words.indices)]
        row = 0
        for part in slice_text_batches([batch]):
            bounds = first_word[row : row + len(part) + 1]
            used = word_nos[bounds[0] : bounds[-1]]
            starts = self._first_id[used]
            counts = self._first_id[used + 1] - starts
            yield part, self._ids[concat_ranges(starts, counts)], lengths_to_offsets(
                counts
            )[bounds - bounds[0]]
            row += len(part)

    def _learn(self, words: pa.BinaryArray) -> np.ndarray:
        """The number of each of some distinct words among the known ones, to which the new ones are added."""
        if len(self._known) > MOST_KNOWN_WORDS:
            self._forget()
        places = pc.index_in(self._known, words)
        numbers = np.full(len(words), -1)
        numbers[np.asarray(places.drop_null())] = np.flatnonzero(places.is_valid())
        new = np.flatnonzero(numbers < 0)
        numbers[new] = len(self._known) + np.arange(len(new))
        ids, first_id = self._encode_words(words.take(new))
        self._first_id = np.concatenate((self._first_id, len(self._ids) + first_id[1:]))
        self._known, self._ids = pa.concat_arrays(
            [self._known, words.take(new)]
        ), np.concatenate((self._ids, ids))
        return numbers

    def _forget(self) -> None:
        self._known, self._ids, self._first_id = (
            pa.array([], pa.binary()),
            np.zeros(0, TOKEN_DTYPE),
            np.zeros(1, np.int64),
        )

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and where each word's start. Words that cannot merge share a call."""
        data, offsets = texts_to_bytes(words)
        starts = offsets[:-1]
        separate = (
            self._cuts[data[starts], data.take(starts + 1, mode="clip")] != _BEFORE
        ) | (np.diff(offsets) < 2)
        separate[::_WORDS_PER_CALL] = True
        calls = pa.record_batch(
            {
                "text": to_binary_array(
                    data, np.append(starts[separate], len(data))
                ).cast(pa.string())
            }
        )
        lists = chain.from_iterable(
            self._encode_each(part["text"].to_pylist())
            for part in slice_text_batches([calls])
        )
        ids = np.fromiter(chain.from_iterable(lists), TOKEN_DTYPE)
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        """One text per call, so that a task keeps to its own core."""
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]


def _build_word_boundary_table(definition: dict) -> np.ndarray:
    special = {
        char for token in definition["added_tokens"] for char in token["content"]
    }
    punctuation = [ord(char) for char in string.punctuation if char not in special]
    cuts = np.zeros((256, 256), np.uint8)
    cuts[np.ix_([*_WHITESPACE.encode()], _NON_WHITESPACE_LEAD_BYTES)] = _BEFORE
    cuts[np.ix_([*string.ascii_letters.encode()], punctuation)] = _BETWEEN
    return cuts


def _split_into_words(
    texts: pa.Array, cuts: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, each with the blank before it, and the number of each text's first word."""
    data, offsets = texts_to_bytes(texts)
    by_pair = cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[: len(by_pair)] = by_pair == _BEFORE
    is_start[1 : len(by_pair) + 1] |= by_pair == _BETWEEN
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return pc.dictionary_encode(to_binary_array(data, starts)), np.searchsorted(
        starts, offsets
    )


def _get_token_lengths(definition: dict) -> np.ndarray | None:
    """The bytes of text that each id stands for, if the vocabulary is a plain byte-level BPE."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added = definition["added_tokens"]
    is_plain = (
        splitter.get("type") == "ByteLevel"
        and splitter["use_regex"]
        and not (splitter["add_prefix_space"] or definition["normalizer"])
        and model["type"] == "BPE"
        and not any(
            model[option]
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or {*_WHITESPACE} & {*token["content"]}
            for token in added
        )
    )
    if not is_plain:
        return None
    by_id = {number: len(token) for token, number in model["vocab"].items()}
    by_id |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.bincount(list(by_id), list(by_id.values())).astype(np.int32)
