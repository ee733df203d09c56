"""Bin-packing planner that groups piece lengths into sequences using only the length histogram.

Each sequence starts with the longest remaining piece. An index of the sums of one, two and three available
lengths finds pieces that fill the remaining gap exactly. If there is no exact complement, the best-fit piece is
added and the search continues with the smaller gap. Each pattern is repeated as often as the counts allow, so
the running time depends on the capacity rather than on the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PackingPattern:
    """A layout shared by ``repeats`` sequences, each containing ``pieces[length]`` pieces of each length."""

    pieces: Mapping[int, int]
    repeats: int


def plan_patterns(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together pack exactly ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"every length must be from 1 to {capacity}")
    inventory = _PieceInventory(counts, capacity)
    patterns = []
    while longest := inventory.best_fit(capacity):
        pieces = Counter(inventory.take([longest]))
        gap = capacity - longest
        while best_fit_length := inventory.best_fit(gap):
            added = inventory.take(inventory.exact_complement(gap) or [best_fit_length])
            pieces.update(added)
            gap -= sum(added)
        patterns.append(PackingPattern(dict(pieces), 1 + inventory.take_all(pieces)))
    return patterns


class _PieceInventory:
    """Tracks the remaining pieces and the number of ordered ways to form each sum from 1, 2 or 3 available lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._counts = np.zeros(capacity + 1, np.int64)
        self._counts[list(counts)] = list(counts.values())
        singles = (self._counts > 0).astype(np.int64)
        pairs = np.convolve(singles, singles)[: capacity + 1]
        self._ways = {
            1: singles,
            2: pairs,
            3: np.convolve(pairs, singles)[: capacity + 1],
        }

    def best_fit(self, gap: int) -> int:
        """Return the longest available length that is at most ``gap``, or 0 if there is none."""
        return int(np.flatnonzero(self._counts[: gap + 1]).max(initial=0))

    def exact_complement(self, gap: int) -> list[int]:
        """Return the lengths of the fewest available pieces (at most three) that sum to ``gap``, or an empty list."""
        return next(
            filter(None, (self._split(gap, num_parts) for num_parts in self._ways)), []
        )

    def _split(self, total: int, num_parts: int) -> list[int]:
        """Split ``total`` into available lengths, preferring even splits to save short pieces for small gaps."""
        if not self._ways[num_parts][total]:
            return []
        if num_parts == 1:
            return [total] if self._counts[total] else []
        candidates = np.arange(-(-total // num_parts), total)
        for length in candidates[
            (self._counts[candidates] > 0)
            & (self._ways[num_parts - 1][total - candidates] > 0)
        ].tolist():
            self._counts[length] -= 1
            rest = self._split(total - length, num_parts - 1)
            self._counts[length] += 1
            if rest:
                return [length, *rest]
        return []

    def take(self, lengths: list[int]) -> list[int]:
        """Remove one piece for each entry in ``lengths`` and return ``lengths``."""
        for length in lengths:
            self._remove(length, 1)
        return lengths

    def take_all(self, pieces: Mapping[int, int]) -> int:
        """Remove a combination of pieces as many times as possible and return the number of repeats."""
        repeats = min(
            int(self._counts[length]) // per_sequence
            for length, per_sequence in pieces.items()
        )
        for length, per_sequence in pieces.items():
            self._remove(length, repeats * per_sequence)
        return repeats

    def _remove(self, length: int, count: int) -> None:
        self._counts[length] -= count
        singles, pairs, triples = self._ways.values()
        if self._counts[length] or not singles[length]:
            return

        def shift(coefficients: np.ndarray) -> np.ndarray:
            return np.concatenate((np.zeros(length, np.int64), coefficients[:-length]))

        # Update the index incrementally. As polynomials, with S the old singles and T = S - x^length the new ones:
        # S^2 - T^2 = x^length (S + T), and S^3 - T^3 = x^length (S^2 + ST + T^2).
        old_singles = singles.copy()
        singles[length] = 0
        cross_term = pairs - shift(old_singles)
        new_pairs = cross_term - shift(singles)
        triples -= shift(pairs + cross_term + new_pairs)
        pairs[:] = new_pairs
