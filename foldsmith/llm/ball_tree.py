"""Exact inner-product search within one shard, using branch and bound on a ball tree (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from foldsmith.llm.arrays import enumerate_runs

# Bounds and matrix products are padded by this fraction of the maximum possible score, well above their rounding error.
BOUND_TOLERANCE = 1e-9

# Number of vector components per batch when computing exact scores.
VALUES_PER_STEP = 2**20

INT64_LIMITS = np.iinfo(np.int64)


class BallTree(NamedTuple):
    """A complete binary tree over ``points``, in which the children of node ``i`` are ``2i + 1`` and ``2i + 2``.

    Node ``i`` covers the row range ``spans[i]``. Its points lie within ``radii[i]`` of ``centres[i]``, their
    maximum norm is ``lengths[i]``, and their minimum id is ``first_ids[i]``.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    lengths: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> BallTree:
        """Build the tree by splitting each node at the median along the axis through two distant points."""
        n_internal = 2 ** ((len(ids) - 1) // leaf_size).bit_length() - 1
        order = np.arange(len(ids))
        spans = [(0, len(ids))]
        node_stats = []
        for node, (start, end) in enumerate(spans):
            rows = order[start:end]
            vectors = points[rows].astype(np.float64)
            centre = vectors.mean(axis=0)
            distances = _row_norms(vectors - centre)
            node_stats.append(
                (centre, distances.max(), _row_norms(vectors).max(), ids[rows].min())
            )
            if node < n_internal:
                pivot = vectors[distances.argmax()]
                rows[:] = rows[
                    np.argsort(
                        vectors
                        @ (vectors[_row_norms(vectors - pivot).argmax()] - pivot),
                        kind="stable",
                    )
                ]
                spans += [(start, (start + end) // 2), ((start + end) // 2, end)]
        return cls(
            ids[order], points[order], np.array(spans), *map(np.array, zip(*node_stats))
        )

    def is_leaf(self, node: int) -> bool:
        return 2 * node + 1 >= len(self.spans)


class Hits(NamedTuple):
    """Search results as parallel arrays. ``query`` holds indices into the search's queries."""

    query: np.ndarray
    vec_id: np.ndarray
    score: np.ndarray

    def take(self, rows: np.ndarray) -> Hits:
        return Hits(*(column[rows] for column in self))


class TopKSearch:
    """Batched top-k search of one tree. A new hit must beat its query's threshold (``floor``), the k-th best hit so far.

    ``thresholds`` holds the initial thresholds from other shards. ``n_compared`` counts the pairs that were not pruned.
    """

    def __init__(
        self,
        tree: BallTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: Hits,
    ):
        self.tree = tree
        self.query_ids = query_ids
        self.k = k
        n_dims = tree.points.shape[1]
        self.queries = np.pad(
            queries[:, :n_dims], ((0, 0), (0, max(0, n_dims - queries.shape[1])))
        )
        self.directions = self.queries.astype(np.float64)
        self.lengths = _row_norms(self.directions)
        self.floor = np.full(len(queries), -np.inf)
        self.floor_id = np.full(len(queries), INT64_LIMITS.max)
        self.hits = thresholds.take(slice(0))
        self.n_compared = 0
        self._raise_floors(thresholds)

    def run(self) -> Hits:
        """Return up to ``k`` best hits per query from this tree, excluding any that cannot beat the query's threshold.

        Each query first descends greedily by upper bound to one leaf to get a good initial threshold. Nodes are
        then expanded best-first by maximum bound, each only for the queries whose results it could still improve.
        """
        all_queries = np.arange(len(self.queries))
        first_leaf = np.zeros(len(all_queries), np.int64)
        self._dive(0, all_queries, first_leaf)
        heap = [(0.0, 0, all_queries, self._bounds(0, all_queries))]
        while heap:
            _, node, query_idx, bounds = heapq.heappop(heap)
            query_idx = query_idx[
                self._may_gain(query_idx, bounds, self.tree.first_ids[node])
            ]
            if self.tree.is_leaf(node):
                self._scan(node, query_idx[first_leaf[query_idx] != node])
            elif len(query_idx):
                for child in (2 * node + 1, 2 * node + 2):
                    bounds = self._bounds(child, query_idx)
                    heapq.heappush(heap, (-bounds.max(), child, query_idx, bounds))
        return self.hits

    def _dive(self, node: int, query_idx: np.ndarray, first_leaf: np.ndarray) -> None:
        if self.tree.is_leaf(node):
            first_leaf[query_idx] = node
            self._scan(node, query_idx)
        elif len(query_idx):
            goes_left = self._bounds(2 * node + 1, query_idx) >= self._bounds(
                2 * node + 2, query_idx
            )
            self._dive(2 * node + 1, query_idx[goes_left], first_leaf)
            self._dive(2 * node + 2, query_idx[~goes_left], first_leaf)

    def _bounds(self, node: int, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's upper bound on scores in the node: the tighter of the ball and maximum-norm bounds."""
        tree, norms = self.tree, self.lengths[query_idx]
        ball_bounds = (
            self.directions[query_idx] @ tree.centres[node] + norms * tree.radii[node]
        )
        return (
            np.minimum(ball_bounds, norms * tree.lengths[node])
            + BOUND_TOLERANCE * norms * tree.lengths[node]
        )

    def _may_gain(
        self, query_idx: np.ndarray, bounds: np.ndarray, min_ids: np.ndarray
    ) -> np.ndarray:
        if self.hits.score.dtype == np.int64:
            bounds = np.maximum(bounds, INT64_LIMITS.min)
        thresholds = self.floor[query_idx]
        return ~(
            (bounds < thresholds)
            | ((bounds == thresholds) & (min_ids > self.floor_id[query_idx]))
        )

    def _scan(self, leaf: int, query_idx: np.ndarray) -> None:
        """Scan a leaf. Matrix product rounding depends on shape, so the product only selects candidates for exact scoring."""
        rows = slice(*self.tree.spans[leaf])
        ids = self.tree.ids[rows]
        points = self.tree.points[rows]
        query_col = query_idx[:, None]
        bounds = (
            self.directions[query_idx] @ points.T
            + BOUND_TOLERANCE * self.lengths[query_col] * self.tree.lengths[leaf]
        )
        self.n_compared += bounds.size
        query_pos, point_pos = np.nonzero(
            self._may_gain(query_col, bounds, ids) & (self.query_ids[query_col] != ids)
        )
        batch_size = max(1, VALUES_PER_STEP // points.shape[1])
        for start in range(0, len(point_pos), batch_size):
            query_rows = query_idx[query_pos[start : start + batch_size]]
            point_rows = point_pos[start : start + batch_size]
            self._add(
                Hits(
                    query_rows,
                    ids[point_rows],
                    compute_inner_products(
                        self.queries[query_rows], points[point_rows]
                    ),
                )
            )

    def _add(self, new_hits: Hits) -> None:
        needs_merge = np.isin(self.hits.query, new_hits.query, kind="table")
        candidates = Hits(
            *map(np.concatenate, zip(self.hits.take(needs_merge), new_hits))
        )
        candidates = candidates.take(
            np.lexsort((~candidates.vec_id, candidates.score, -candidates.query))[::-1]
        )
        _, ranks = enumerate_runs(np.bincount(candidates.query))
        self.hits = Hits(
            *map(
                np.concatenate,
                zip(self.hits.take(~needs_merge), candidates.take(ranks < self.k)),
            )
        )
        self._raise_floors(candidates.take(ranks == self.k - 1))

    def _raise_floors(self, kth_hits: Hits) -> None:
        kth_hits = kth_hits.take(
            self._may_gain(
                kth_hits.query, kth_hits.score.astype(np.float64), kth_hits.vec_id
            )
        )
        self.floor[kth_hits.query], self.floor_id[kth_hits.query] = (
            kth_hits.score,
            kth_hits.vec_id,
        )


def compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products. Integers saturate at the int64 limits; doubles are summed sequentially."""
    if left.dtype.kind == "f":
        return (
            np.nan_to_num(
                np.cumsum(left.astype(np.float64) * right, axis=1)[:, -1],
                nan=-np.finfo(float).max,
            )
            + 0.0
        )
    if (
        _row_norms(left.astype(np.float64)) * _row_norms(right.astype(np.float64))
    ).max() < 2.0**62:
        return np.einsum("ij,ij->i", left, right, dtype=np.int64)
    return (
        (left.astype(object) * right.astype(object))
        .sum(axis=1)
        .clip(INT64_LIMITS.min, INT64_LIMITS.max)
        .astype(np.int64)
    )


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
