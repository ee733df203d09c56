"""NumPy and Arrow helpers for the work inside one task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The multipliers of the SplitMix64 finaliser, and the golden ratio as an odd 64-bit number.
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Texts are worked on in slices that fit the processor's cache. Each row counts as some bytes even if empty.
SLICE_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 128


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values = (values ^ (values >> 27)) * _MIX_SECOND
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by their total length."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each item of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; 0 for an empty run."""
    filled = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def segment_unique(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each run, sorted, and the offsets of the shortened runs. Reorders ``values``."""
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_new = np.ones(len(values) + 1, bool)
    is_new[1:-1] = values[1:] != values[:-1]
    is_new[offsets] = True
    kept = np.flatnonzero(is_new[:-1])
    return values[kept], np.searchsorted(kept, offsets)


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The items and offsets of a column of lists of numbers. A null list is empty."""
    lengths = pc.fill_null(pc.list_value_length(lists), 0)
    return np.asarray(pc.list_flatten(lists)), lengths_to_offsets(np.asarray(lengths))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """The inverse of ``flatten``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def texts_to_bytes(
    texts: pa.Array, before: bytes = b"", after: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a column of texts, each between ``before`` and ``after``. A null text is empty."""
    head, tail, nothing = (
        pa.scalar(part, pa.large_binary()) for part in (before, after, b"")
    )
    framed = pc.binary_join_element_wise(
        head, texts.cast(pa.large_binary()), tail, nothing, null_handling="replace"
    )
    _, offset_buffer, data_buffer = framed.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer, np.uint8, offsets[-1]), offsets


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """A column of byte strings that ``offsets``, in bytes, cut from ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches between rows, into slices with about ``size`` bytes in the column ``text``."""
    for batch in batches:
        lengths = (
            np.asarray(pc.fill_null(pc.binary_length(batch["text"]), 0))
            + _ROW_OVERHEAD_BYTES
        )
        starts = np.flatnonzero(
            np.diff(lengths_to_offsets(lengths)[:-1] // size, prepend=-1)
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)
