"""The in-memory part of the nearest-neighbour index: balanced centroids and a graph to search them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from foldsmith.llm.arrays import enumerate_runs

# Number of edges per centroid, and how many of them link to its nearest neighbours.
DEGREE, N_SHORT_EDGES = 32, 8
SPLIT_ITERATIONS = 12
ROWS_PER_PRODUCT = 256
CELLS_PER_PRODUCT = 2**21


@dataclass(frozen=True)
class CentroidGraph:
    """A directed graph over centroids, where ``edges[i]`` is the adjacency list of centroid ``i``."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, n_clusters: int, seed: int = 0) -> CentroidGraph:
        """Group ``points`` into equal-sized clusters and connect the centroids with short- and long-range edges.

        Beyond its nearest neighbours, a centroid links to the r-th nearest with probability proportional to 1/r,
        which makes the graph navigable (Liben-Nowell et al., 2005). An extra edge to the next centroid ensures
        that the graph is strongly connected.
        """
        rng = np.random.default_rng(seed)
        centroids = np.array(_balanced_bisecting_kmeans(points, n_clusters, rng))
        successors = (np.arange(n_clusters) + 1) % n_clusters
        n_candidates = max(0, n_clusters - 2)
        slots = np.arange(min(DEGREE - 1, n_candidates))
        edges = np.repeat(successors[:, None], 1 + len(slots), axis=1)
        for start in range(0, n_clusters, ROWS_PER_PRODUCT):
            rows = np.arange(start, min(start + ROWS_PER_PRODUCT, n_clusters))
            distance_keys = (centroids**2).sum(axis=1) - 2 * centroids[
                rows
            ] @ centroids.T
            distance_keys[rows - start, rows] = distance_keys[
                rows - start, successors[rows]
            ] = np.inf
            scale = (slots - N_SHORT_EDGES + rng.random((len(rows), len(slots)))) / (
                DEGREE - 1 - N_SHORT_EDGES
            )
            rank_offsets = N_SHORT_EDGES * (
                (1 + (n_candidates - len(slots)) / N_SHORT_EDGES)
                ** np.maximum(scale, 0)
                - 1
            )
            edges[rows, 1:] = np.take_along_axis(
                np.argsort(distance_keys, axis=1),
                slots + rank_offsets.astype(np.int64),
                axis=1,
            )
        return cls(centroids, edges)

    def __len__(self) -> int:
        return len(self.centroids)

    def distances(self, points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the Euclidean distance from each point to each centroid in its row of ``clusters``."""
        diffs = self.centroids[clusters] - points[:, None, :]
        return np.sqrt(np.einsum("pcd,pcd->pc", diffs, diffs))

    def nearest(self, points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``k`` nearest centroids and their distances by brute-force search, nearest first."""
        centroids = self.centroids.astype(np.float64)
        k = min(k, len(self))
        sq_norms = (centroids**2).sum(axis=1)
        batch_size = max(1, CELLS_PER_PRODUCT // (len(self) + k * points.shape[1]))
        neighbours = np.empty((len(points), k), np.int64)
        distances = np.empty((len(points), k), np.float32)
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, len(points), batch_size)
        ):
            distance_keys = sq_norms - 2 * points[rows] @ centroids.T
            neighbours[rows] = np.argpartition(distance_keys, k - 1, axis=1)[:, :k]
            distances[rows] = self.distances(points[rows], neighbours[rows])
        order = np.lexsort((neighbours, distances))
        return np.take_along_axis(neighbours, order, axis=1), np.take_along_axis(
            distances, order, axis=1
        )

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's ``beam_width`` approximate nearest centroids and their distances, nearest first.

        Runs a vectorised beam search from the first centroid. Each iteration expands the nearest few unexpanded
        centroids in the beam, until none remain. The search is exhaustive if the beam is as wide as the graph.
        """
        beam_width, n_to_expand = min(beam_width, len(self)), max(2, beam_width // 8)
        beam = np.full((len(points), beam_width), -1)
        distances = np.full((len(points), beam_width), np.inf, np.float32)
        is_visited = np.zeros((len(points), len(self)), bool)
        beam[:, 0], is_visited[:, 0] = 0, True
        distances[:, :1], is_open = self.distances(points, beam[:, :1]), beam >= 0
        while is_open.any():
            point_idx, beam_idx = np.nonzero(
                is_open & (is_open.cumsum(axis=1) <= n_to_expand)
            )
            is_open[point_idx, beam_idx] = False
            pair_keys = (
                point_idx[:, None] * len(self) + self.edges[beam[point_idx, beam_idx]]
            ).ravel()
            point_idx, neighbours = np.divmod(
                np.sort(pd.unique(pair_keys[~is_visited.ravel()[pair_keys]])), len(self)
            )
            is_visited[point_idx, neighbours] = True

            active, n_neighbours = np.unique(point_idx, return_counts=True)
            cells = enumerate_runs(n_neighbours)
            shape = (len(active), n_neighbours.max(initial=0))
            candidates = np.full(shape, -1)
            candidate_distances = np.full(shape, np.inf, np.float32)
            batches = np.array_split(
                np.arange(len(point_idx)),
                1 + len(point_idx) * points.shape[1] // CELLS_PER_PRODUCT,
            )
            batch_distances = [
                self.distances(points[point_idx[batch]], neighbours[batch, None])[:, 0]
                for batch in batches
            ]
            candidates[cells], candidate_distances[cells] = neighbours, np.concatenate(
                batch_distances
            )
            best_idx = np.argsort(
                np.hstack([distances[active], candidate_distances]),
                axis=1,
                kind="stable",
            )[:, :beam_width]
            for state, new_values in (
                (beam, candidates),
                (distances, candidate_distances),
                (is_open, candidates >= 0),
            ):
                state[active] = np.take_along_axis(
                    np.hstack([state[active], new_values]), best_idx, axis=1
                )
        return beam, distances


def _balanced_bisecting_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Recursively bisect the points using k-means with fixed cluster sizes, and return the centroids."""
    if n_clusters == 1:
        return [points.mean(axis=0)]
    n_left_clusters = n_clusters // 2
    left_size = len(points) * n_left_clusters // n_clusters
    direction = rng.standard_normal(points.shape[1], np.float32)
    for _ in range(SPLIT_ITERATIONS):
        is_left = np.zeros(len(points), bool)
        is_left[np.argpartition(points @ direction, left_size)[:left_size]] = True
        direction = (
            np.where(is_left, -1 / left_size, 1 / (len(points) - left_size)).astype(
                np.float32
            )
            @ points
        )
    halves = (
        (points[is_left], n_left_clusters),
        (points[~is_left], n_clusters - n_left_clusters),
    )
    return [
        centroid
        for half, n in halves
        for centroid in _balanced_bisecting_kmeans(half, n, rng)
    ]
