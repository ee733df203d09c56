"""A vantage-point tree (Yianilos, 1993) for batched k-nearest-neighbour search over the vectors of one shard.

The tree is stored as a permutation of the vectors. Each node is a contiguous range: the vantage point, then the nearer
half of the remaining vectors, then the farther half. The vantage point's radius separates the halves; leaves have none.
"""

from __future__ import annotations

import numpy as np

_SENTINEL_ID = np.iinfo(np.int64).max
# Absorbs floating-point error in the lower bounds below, so that a true neighbour or a tie is never pruned.
_DISTANCE_TOLERANCE = 1e-9


def build_tree(vectors: np.ndarray, leaf_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of ``vectors`` in tree order and the radius at each position (NaN in leaves)."""
    order = np.arange(len(vectors))
    radii = np.full(len(vectors), np.nan)
    stack = [(0, len(vectors))]
    while stack:
        start, end = stack.pop()
        if end - start > max(leaf_rows, 2):
            # The last vector is the farthest from the parent's vantage point, so it lies near the boundary.
            vantage = order[end - 1]
            others = order[start : end - 1].copy()
            distances = _euclidean_distances(vectors[others], vectors[vantage])
            distance_order = np.argsort(distances, kind="stable")
            middle = _split_index(start, end)
            order[start], order[start + 1 : end] = vantage, others[distance_order]
            radii[start] = distances[distance_order[middle - start - 1]]
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


class TreeSearch:
    """Finds the ``k`` nearest neighbours of each query in one tree, breaking ties by smaller id.

    By the triangle inequality, a query's distance to a node's boundary is a lower bound for every vector on the other
    side. That subtree is pruned if ``relaxation`` times this bound exceeds the ``k``-th best distance so far.

    Attributes:
        comparisons: Number of query-vector distances evaluated.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        radii: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._ids = ids
        self._vectors = vectors
        self._radii = radii
        self._k = k
        self._relaxation = relaxation
        self._squares = np.square(vectors).sum(axis=1)
        self.comparisons = 0

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query id, neighbour id and distance of each match, excluding self-matches by id."""
        top_k = _TopKNeighbours(query_ids, queries, self._k)
        self._visit(0, len(self._ids), np.arange(len(queries)), top_k)
        rows, ranks = np.nonzero(
            np.isfinite(top_k.distances) | (top_k.ids != _SENTINEL_ID)
        )
        return query_ids[rows], top_k.ids[rows, ranks], top_k.distances[rows, ranks]

    def _visit(
        self, start: int, end: int, active: np.ndarray, top_k: _TopKNeighbours
    ) -> None:
        if not len(active):
            return
        if np.isnan(self._radii[start]):
            self._compare(start, end, active, top_k)
            return
        self._compare(start, start + 1, active, top_k)
        signed_distance = (
            _euclidean_distances(top_k.queries[active], self._vectors[start])
            - self._radii[start]
        )
        bound = (
            (np.abs(signed_distance) - _DISTANCE_TOLERANCE * self._radii[start])
            * self._relaxation
            * (1 - _DISTANCE_TOLERANCE)
        )
        is_inside = signed_distance < 0
        middle = _split_index(start, end)
        self._visit(start + 1, middle, active[is_inside], top_k)
        self._visit(
            middle, end, active[~(is_inside & (bound > top_k.reach(active)))], top_k
        )
        self._visit(
            start + 1,
            middle,
            active[~(is_inside | (bound > top_k.reach(active)))],
            top_k,
        )

    def _compare(
        self, start: int, end: int, active: np.ndarray, top_k: _TopKNeighbours
    ) -> None:
        """Prefilter candidates with a matrix product, then compute exact distances only for those that remain."""
        self.comparisons += len(active) * (end - start)
        squared_norm_sums = (top_k.squares[active, None] + self._squares[start:end]) * (
            1 - _DISTANCE_TOLERANCE
        )
        squared_lower_bounds = squared_norm_sums - 2 * (
            top_k.queries[active] @ self._vectors[start:end].T
        )
        rows, columns = np.nonzero(
            ~(squared_lower_bounds > np.square(top_k.reach(active))[:, None])
        )
        rows, columns = active[rows], start + columns
        is_not_self = top_k.query_ids[rows] != self._ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        if len(rows):
            top_k.offer(
                rows,
                self._ids[columns],
                _euclidean_distances(top_k.queries[rows], self._vectors[columns]),
            )


class _TopKNeighbours:
    """The ``k`` nearest neighbours found so far for each query, sorted by ascending distance."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids = query_ids
        self.queries = queries
        self.squares = np.square(queries).sum(axis=1)
        self.ids = np.full((len(queries), k), _SENTINEL_ID)
        self.distances = np.full((len(queries), k), np.inf)

    def reach(self, rows: np.ndarray) -> np.ndarray:
        return self.distances[rows, -1]

    def offer(self, rows: np.ndarray, ids: np.ndarray, distances: np.ndarray) -> None:
        k = self.ids.shape[1]
        updated_rows = np.unique(rows)
        rows = np.concatenate((rows, np.repeat(updated_rows, k)))
        ids = np.concatenate((ids, self.ids[updated_rows].ravel()))
        distances = np.concatenate((distances, self.distances[updated_rows].ravel()))
        order = np.lexsort((ids, distances, rows))
        top_k_idx = order[
            np.searchsorted(rows[order], updated_rows)[:, None] + np.arange(k)
        ]
        self.ids[updated_rows], self.distances[updated_rows] = (
            ids[top_k_idx],
            distances[top_k_idx],
        )


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _euclidean_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    return np.sqrt(np.square(vectors - others).sum(axis=1))
