"""Vectorized word splitting, hashing and character normalization for batches of texts."""

from __future__ import annotations

import sys
import unicodedata

import numpy as np
import pyarrow as pa

from tabflow.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
    texts_to_bytes,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE = 0x20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordIndex:
    """The words in a batch of texts, indexed consecutively across the batch. A null text has no words.

    Attributes:
        first: Index of each text's first word, followed by the total word count.
        counts: Word count of each text.
        text_no: For each word, the index of the text that contains it.
    """

    def __init__(self, texts: pa.Array):
        # The spaces separate the texts and pad the buffer so that an eight-byte read is safe at any word.
        self._data, self._offsets = texts_to_bytes(texts, b" ", b" " * 8)
        is_whitespace = (self._data == SPACE) | (
            self._data - np.uint8(0x09) <= 0x0D - 0x09
        )
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
        self._starts = boundaries[0::2] + 1
        self._ends = boundaries[1::2] + 1
        self.first = np.searchsorted(self._starts, self._offsets)
        self.counts = np.diff(self.first)
        self.text_no = offsets_to_segment_ids(self.first)

    def __len__(self) -> int:
        return len(self._starts)

    def position(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based position of each given word within its own text."""
        return (word_idx - self.first[self.text_no[word_idx]]).astype(np.int32)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.first[1:][self.text_no] - np.arange(len(self))

    def byte_range(
        self, first_word: np.ndarray, last_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offsets where ``first_word`` starts and ``last_word`` ends, relative to their text."""
        text_start = self._offsets[self.text_no[first_word]] + 1
        return (self._starts[first_word] - text_start).astype(np.int32), (
            self._ends[last_word] - text_start
        ).astype(np.int32)

    def hashes(self, max_bytes: int = sys.maxsize) -> np.ndarray:
        """Return a 64-bit hash of each word, using at most its first ``max_bytes`` bytes."""
        uint64_view = np.ndarray(
            max(len(self._data) - 7, 0), "<u8", self._data, strides=(1,)
        )
        lengths = np.minimum(self._ends - self._starts, max_bytes)
        head_chunks = (
            uint64_view[self._starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = mix64(head_chunks + lengths.astype(np.uint64) * GOLDEN_RATIO_64)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_chunks = (
            uint64_view[self._starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
        )
        hashes[long_words] += segment_sums(
            mix64(tail_chunks - byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(tail_counts),
        )
        return hashes


def ngram_hashes(
    word_hashes: np.ndarray, n: int, multiplier: np.uint64 = GOLDEN_RATIO_64
) -> np.ndarray:
    """Hash the n-gram starting at each word. The hash is meaningless if the n-gram runs past the end of its text."""
    combined = word_hashes.copy()
    for offset in range(1, min(n, len(word_hashes))):
        combined *= multiplier
        combined[:-offset] += word_hashes[offset:]
    return mix64(combined)


class CharacterNormalizer:
    """Lowercases letters, keeps combining marks, and replaces every other character with a space."""

    def __init__(self) -> None:
        self._folded = np.zeros(0, np.uint32)

    def code_points(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return normalized code points and per-text offsets.

        Each text is padded with a space on both sides. Nulls are treated as empty.
        """
        padded = [
            f" {(text or b'').decode(errors='replace')} "
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        self._cover(int(code_points.max(initial=0)))
        return self._folded.take(code_points), lengths_to_offsets(
            np.array([len(text) for text in padded])
        )

    def words(self, texts: pa.Array) -> WordIndex:
        """Return an index of the lowercased runs of letters in ``texts``."""
        code_points, offsets = self.code_points(texts)
        normalized = code_points.tobytes().decode("utf-32-le")
        encoded = [
            normalized[start:end].encode()
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        return WordIndex(
            to_binary_array(
                data, lengths_to_offsets(np.array([len(text) for text in encoded]))
            )
        )

    def _cover(self, max_code_point: int) -> None:
        """Extend the lookup table up to ``max_code_point``. It grows lazily, as most corpora use only low code points."""
        chars = map(chr, range(len(self._folded), max_code_point + 1))
        new_entries = [
            ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else SPACE
            for char in chars
        ]
        if new_entries:
            self._folded = np.concatenate(
                (self._folded, np.array(new_entries, np.uint32))
            )
