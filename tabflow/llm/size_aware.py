"""Size-aware set similarity join (Deng, Tao and Li, 2018) over the sets within a single task.

Small sets are matched by enumerating their two-item subsets. Large sets have too many subsets, so they scan the
inverted lists of their items and count overlaps. The size boundary is chosen to minimize the estimated cost.

With near-duplicates, most inverted lists contain most sets. These long lists are stored as the columns of a
binary matrix, so that a single matrix product scans them for many sets at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np

from tabflow.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    segment_sums,
)
from tabflow.llm.components import merge_labels

# Costs, in units of scanned list entries, of processing one subset or candidate item and of starting a scan.
_SUBSET_COST = 12
_SCAN_SETUP_COST = 4000
_MATRIX_CELLS_PER_ENTRY = 256
# A list is long if it contains at least one in this many sets, which bounds the matrix size by the task's entry count.
_LONG_LIST_SHARE = 16
# Approximate number of counters and list entries per scan batch.
_SCAN_CELLS = 1 << 17


class SizeAwareJoin:
    """Finds pairs of sets whose Jaccard similarity meets a threshold.

    Items that occur in exactly the same sets are passed as a single bundle, weighted by its item count.

    Args:
        sizes: Number of items in each set, including items unique to that set.
        offsets: Start offset of each set's entries in ``bundles`` and ``weights``.
        bundles: Bundle ids of each set, in a global order with the rarest first.
    """

    def __init__(
        self,
        sizes: np.ndarray,
        offsets: np.ndarray,
        bundles: np.ndarray,
        weights: np.ndarray,
        threshold: Fraction,
    ):
        self._sizes = sizes
        self._offsets = offsets
        self._weights = weights
        self._threshold = threshold
        _, self._bundles, self._list_lengths = np.unique(
            bundles, return_inverse=True, return_counts=True
        )
        set_ids = offsets_to_segment_ids(offsets)
        is_long = self._list_lengths * _LONG_LIST_SHARE >= len(sizes)
        in_long_list = is_long[self._bundles]
        self._short_lengths = np.where(is_long, 0, self._list_lengths)
        self._short_starts = lengths_to_offsets(self._short_lengths)
        self._short_entries = set_ids[~in_long_list][
            np.argsort(self._bundles[~in_long_list], kind="stable")
        ]
        self._short_met = segment_sums(self._short_lengths[self._bundles], offsets)

        # float32 represents counts exactly below 2 ** 24.
        count_dtype = np.float32 if sizes.max() < 1 << 24 else np.float64
        columns = lengths_to_offsets(is_long)[self._bundles[in_long_list]]
        self._long_weights = np.zeros(np.count_nonzero(is_long), count_dtype)
        self._long_weights[columns] = weights[in_long_list]
        self._long_lists = np.zeros((len(sizes), len(self._long_weights)), count_dtype)
        self._long_lists[set_ids[in_long_list], columns] = 1

        # Prefix filter: similar sets' first two common items must occur while enough remain to reach the minimum overlap.
        self._least_overlap = -(-sizes * threshold.numerator // threshold.denominator)
        cum_weights = lengths_to_offsets(weights)
        self._in_prefix = (
            cum_weights[offsets[1:]][set_ids] - cum_weights[:-1]
            >= self._least_overlap[set_ids] - 1
        )

    def cheapest_boundary(self) -> int:
        """Return the lowest-cost size boundary. Sets with at least this many bundles are treated as large."""
        bundle_counts = np.diff(self._offsets)
        list_lengths = self._list_lengths[self._bundles]
        prefix_lengths = segment_sums(self._in_prefix.astype(np.int64), self._offsets)
        num_candidates = np.minimum(
            segment_sums((list_lengths - 1) * self._in_prefix, self._offsets),
            len(bundle_counts) - 1,
        )
        subset_costs = _SUBSET_COST * (
            prefix_lengths * (prefix_lengths + 1) // 2 + num_candidates * bundle_counts
        )
        scan_costs = (
            _SCAN_SETUP_COST
            + self._short_met
            + self._long_lists.size // _MATRIX_CELLS_PER_ENTRY
        )
        return int(
            np.argmin(
                np.cumsum(np.bincount(bundle_counts + 1, subset_costs - scan_costs))
            )
        )

    def pairs(self, boundary: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right set indices of all similar pairs, listing each pair once."""
        is_large = np.diff(self._offsets) >= boundary
        matches = [self._pairs_by_subsets(np.flatnonzero(~is_large))]
        for batch in self._scan_groups(np.flatnonzero(is_large)):
            left, right = self._scan(batch)
            is_canonical = ~is_large[right] | (right < left)
            matches.append((left[is_canonical], right[is_canonical]))
        return tuple(map(np.concatenate, zip(*matches)))

    def connect(self, labels: np.ndarray, boundary: int) -> np.ndarray:
        """Merge the connected components in ``labels`` (see ``merge_labels``) using all similar pairs as edges."""
        is_large = np.diff(self._offsets) >= boundary
        small_sets = np.flatnonzero(~is_large)
        labels = merge_labels(labels, *self._pairs_by_subsets(small_sets))
        labels, all_scanned = self._scan_all(labels, np.flatnonzero(is_large))
        return labels if all_scanned else self._scan_all(labels, small_sets)[0]

    def _pairs_by_subsets(
        self, small_sets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        subset_index: dict[tuple[int, int], list[int]] = defaultdict(list)
        weights_by_set: dict[int, dict[int, int]] = {}
        candidates = []
        for set_id in small_sets.tolist():
            entries = slice(self._offsets[set_id], self._offsets[set_id + 1])
            weights = weights_by_set[set_id] = dict(
                zip(self._bundles[entries].tolist(), self._weights[entries].tolist())
            )
            prefix = self._bundles[entries][self._in_prefix[entries]].tolist()
            self_pairs = [
                (bundle, bundle)
                for bundle in prefix
                if weights[bundle] > 1 or self._least_overlap[set_id] == 1
            ]
            other_ids: set[int] = set()
            for subset in (*self_pairs, *combinations(prefix, 2)):
                other_ids.update(subset_index[subset])
                subset_index[subset].append(set_id)
            candidates += [
                (
                    set_id,
                    other,
                    sum(map(weights.get, weights.keys() & weights_by_set[other])),
                )
                for other in other_ids
            ]
        left, right, overlap = np.array(candidates, np.int64).reshape(-1, 3).T
        is_similar = self._is_similar(overlap, self._sizes[left] + self._sizes[right])
        return left[is_similar], right[is_similar]

    def _scan_all(
        self, labels: np.ndarray, set_ids: np.ndarray
    ) -> tuple[np.ndarray, bool]:
        """Scan ``set_ids`` and merge labels. Sets in a majority component are skipped, as other sets' scans find them."""
        all_scanned = True
        for batch in self._scan_groups(set_ids):
            minority_sets = batch[2 * np.bincount(labels)[labels[batch]] <= len(labels)]
            all_scanned &= len(minority_sets) == len(batch)
            labels = merge_labels(labels, *self._scan(minority_sets))
        return labels, all_scanned

    def _scan_groups(self, set_ids: np.ndarray) -> Iterator[np.ndarray]:
        cell_offsets = lengths_to_offsets(self._short_met[set_ids] + len(self._sizes))[
            :-1
        ]
        return filter(
            len,
            np.split(set_ids, np.flatnonzero(np.diff(cell_offsets // _SCAN_CELLS)) + 1),
        )

    def _scan(self, set_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each set in ``set_ids`` with every set similar to it."""
        overlap = (
            (self._long_lists[set_ids] * self._long_weights) @ self._long_lists.T
        ).astype(np.int64, order="C")
        entries = concat_ranges(
            self._offsets[set_ids], self._offsets[set_ids + 1] - self._offsets[set_ids]
        )
        entries = entries[self._short_lengths[self._bundles[entries]] > 0]
        bundles = self._bundles[entries]
        lengths = self._short_lengths[bundles]
        flat_indices = self._short_entries[
            concat_ranges(self._short_starts[bundles], lengths)
        ]
        flat_indices += np.repeat(
            np.arange(len(set_ids)) * len(self._sizes), self._short_met[set_ids]
        )
        np.add.at(
            overlap.reshape(-1),
            flat_indices,
            np.repeat(self._weights[entries], lengths),
        )
        row_indices, match_ids = np.nonzero(
            self._is_similar(overlap, self._sizes[set_ids, None] + self._sizes)
        )
        return set_ids[row_indices], match_ids

    def _is_similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return self._threshold.denominator * overlap >= self._threshold.numerator * (
            size_sum - overlap
        )
