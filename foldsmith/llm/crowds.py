"""Find similar pairs in a dense LSH bucket (vectors sharing a key prefix) by rehashing it in additional passes.

Relative to the origin, the vectors in a dense region all point in a similar direction, so unrelated vectors agree
on nearly as many bits as matching ones. Mean-centring spreads them over all directions, so a hyperplane through
the centroid separates unrelated vectors half of the time. Centring preserves distances, which bounds the angle of
a matching pair and therefore the number of passes it needs. The few vectors too close to the centroid for this
bound are compared with all others by brute force.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from foldsmith.llm.arrays import enumerate_runs, iter_equal_runs

# Maximum probability that a pair at the threshold collides in none of the additional passes.
MISS_RATE = 0.05

PREFIX_LENGTHS = range(6, 62, 2)
N_PROBES = 3
VALUES_PER_STEP = 2**21

# Number of values gathered at a time, sized to fit in the CPU cache.
VALUES_PER_GATHER = 2**17

# Fraction of a bucket's vectors, those nearest the centroid, that are compared with the whole bucket.
INNER_SHARE = 1 / 256

# Cost of projecting one vector, measured in comparisons. Sorting costs the same per vector.
KEY_COST = 2

# Cosine tolerance for the float32 candidate prefilter; float32 rounding error stays far below this.
bit_collision_probability = 1e-3

Pairs = tuple[np.ndarray, np.ndarray]


def bit_agreement(cosine: float | np.ndarray) -> float | np.ndarray:
    """Return the probability that two vectors with this cosine fall on the same side of a random hyperplane."""
    return 1 - np.arccos(cosine) / math.pi


def compute_cosine_lower_bounds(
    threshold: float, radii: np.ndarray, inner_radius: float
) -> np.ndarray:
    """Return each unit vector's minimum cosine with any match, after centring on a point at distances ``radii``.

    Matches are assumed to be at least ``inner_radius`` from that point. The angle is largest along the tangent
    from that point to the ball containing the vector's possible matches.
    """
    squared_tangents = radii**2 - 2 * (1 - threshold)
    match_radii = np.sqrt(np.maximum(inner_radius**2, squared_tangents))
    return np.clip(
        (squared_tangents + match_radii**2)
        / np.maximum(2 * radii * match_radii, 1e-300),
        -1,
        1,
    )


class _CentredBucket(NamedTuple):
    """A bucket's vectors as ``offsets`` from a reference point.

    ``agreement`` is a lower bound on each vector's per-bit collision probability with its non-inner matches.
    """

    offsets: np.ndarray
    is_inner: np.ndarray
    agreement: np.ndarray | float

    def n_passes(self, n_bits: int) -> np.ndarray:
        """Return the number of passes each vector needs. Vectors farther from the centre need fewer."""
        collision_prob = np.clip(self.agreement**n_bits, 1e-30, 1 - MISS_RATE)
        return np.where(
            self.is_inner, 0, np.ceil(math.log(MISS_RATE) / np.log1p(-collision_prob))
        )

    def keys(self, n_bits: int, rng: np.random.Generator) -> np.ndarray:
        planes = rng.standard_normal((n_bits, self.offsets.shape[1]), np.float32)
        keys = np.zeros(len(self.offsets), np.min_scalar_type(2**n_bits - 1))
        for sign_bits in planes @ self.offsets.T > 0:
            keys += keys + sign_bits
        return keys


class DenseBucket:
    """Similarity search between the ``left`` and ``right`` rows of the unit vectors ``points``.

    The two sets of row indices must be identical or disjoint.
    ``n_compared`` counts the pairs whose cosine was computed.
    """

    def __init__(
        self,
        points: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        threshold: float,
        seed: Sequence[int],
    ):
        self.points = points
        self.left = left
        self.right = right
        self.threshold = threshold
        self.random = np.random.default_rng(seed)
        self.n_compared = 0
        self._rough = points.astype(np.float32)
        self._is_square = np.array_equal(left, right)

    def close_pairs(self) -> Iterator[Pairs]:
        """Yield verified pairs in bounded batches. A pair may be yielded more than once."""
        view, n_bits = self._cheapest_keys()
        if not view:
            yield from self._compare_all(self.left, self.right, self._is_square)
            return
        left = self.left
        right = self.right
        n_passes = view.n_passes(n_bits)
        yield from self._compare_all(left[view.is_inner[left]], right)
        if not self._is_square:
            yield from self._compare_all(
                left[~view.is_inner[left]], right[view.is_inner[right]]
            )
        for pass_no in range(int(n_passes.max())):
            left = left[n_passes[left] > pass_no]
            right = right[n_passes[right] > pass_no]
            yield from self._compare_runs(
                *self._runs(view.keys(n_bits, self.random), left, right)
            )

    def _cheapest_keys(self) -> tuple[_CentredBucket | None, int]:
        """Choose the view and key length that minimise hashing plus comparison cost, estimated from a few probes.

        Return ``(None, 0)`` if brute force is cheapest, as it is for small or tightly clustered buckets.
        """
        n_pairs = len(self.left) * len(self.right) / (1 + self._is_square)
        min_cost, best_plan = n_pairs, (None, 0)
        for view in self._views():
            probes = [
                view.keys(PREFIX_LENGTHS[-1], self.random) for _ in range(N_PROBES)
            ]
            for n_bits in PREFIX_LENGTHS:
                n_passes = view.n_passes(n_bits)
                cost = (
                    2 * view.is_inner.mean() * n_pairs
                    + KEY_COST * (n_passes.max() + n_passes).sum()
                )
                if cost >= min_cost:
                    break
                collision_counts = [
                    self._runs(keys % 2**n_bits, self.left, self.right)[-1].sum()
                    for keys in probes
                ]
                if (
                    cost := cost + n_passes.mean() * np.mean(collision_counts)
                ) < min_cost:
                    min_cost, best_plan = cost, (view, n_bits)
        return best_plan

    def _views(self) -> Iterator[_CentredBucket]:
        """Yield the mean-centred view, then the uncentred one, which is better for a tight cluster at the centroid."""
        offsets = self.points - self.points.mean(axis=0)
        radii = np.linalg.norm(offsets, axis=1)
        inner_radius = np.quantile(radii, INNER_SHARE, method="lower")
        agreement = bit_agreement(
            compute_cosine_lower_bounds(self.threshold, radii, inner_radius)
        )
        yield _CentredBucket(
            offsets.astype(np.float32), radii < inner_radius, agreement
        )
        yield _CentredBucket(
            self._rough, np.zeros(len(radii), bool), bit_agreement(self.threshold)
        )

    def _runs(
        self, keys: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return both sides sorted by key, and the start and size of each left row's candidate range on the right."""
        sorted_right = right[np.argsort(keys[right], kind="stable")]
        sorted_left = (
            sorted_right
            if self._is_square
            else left[np.argsort(keys[left], kind="stable")]
        )
        starts = (
            np.arange(1, len(sorted_left) + 1)
            if self._is_square
            else keys[sorted_right].searchsorted(keys[sorted_left])
        )
        return (
            sorted_left,
            sorted_right,
            starts,
            keys[sorted_right].searchsorted(keys[sorted_left], "right") - starts,
        )

    def _compare_runs(
        self,
        sorted_left: np.ndarray,
        sorted_right: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> Iterator[Pairs]:
        for rows in iter_equal_runs(
            sizes.cumsum() * self.points.shape[1] // VALUES_PER_GATHER
        ):
            run_idx, offset = enumerate_runs(sizes[rows])
            left_idx = sorted_left[rows][run_idx]
            right_idx = sorted_right[starts[rows][run_idx] + offset]
            self.n_compared += len(left_idx)
            for points, margin in (
                (self._rough, bit_collision_probability),
                (self.points, 0),
            ):
                is_match = (
                    np.einsum(
                        "ij,ij->i", points.take(left_idx, 0), points.take(right_idx, 0)
                    )
                    >= self.threshold - margin
                )
                left_idx = left_idx[is_match]
                right_idx = right_idx[is_match]
            yield left_idx, right_idx

    def _compare_all(
        self, left: np.ndarray, right: np.ndarray, is_self_join: bool = False
    ) -> Iterator[Pairs]:
        batch_size = max(1, VALUES_PER_STEP // max(1, len(right)))
        right_points = self.points[right]
        for start in range(0, len(left), batch_size):
            left_batch = left[start : start + batch_size]
            right_start = start if is_self_join else 0
            is_match = (
                self.points[left_batch] @ right_points[right_start:].T >= self.threshold
            )
            self.n_compared += is_match.size
            left_idx, right_idx = np.nonzero(is_match)
            yield left_batch[left_idx], right[right_start + right_idx]
