"""Word shingling, one-permutation MinHash signatures, and exact set intersection sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsmith.errors import InvalidParametersError
from foldsmith.functions.draws import splitmix64_mix
from foldsmith.llm.arrays import TokenisedTexts, hash_strings

# Number of distinct shingles per matrix multiplication when computing intersection sizes.
SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class SimilaritySettings:
    """MinHash LSH settings. Texts match if the Jaccard similarity of their shingle sets is at least ``threshold``.

    The band length is the largest for which a pair at the threshold misses in all ``bands`` bands with
    probability at most ``miss_rate``. The false negative rate is much lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands) < 1 or not 0 < self.threshold <= 1:
            raise InvalidParametersError(
                f"shingles and bands must not be empty, and the threshold must lie in (0, 1]: {self}"
            )
        if self._chance_to_miss(1) > self.miss_rate:
            raise InvalidParametersError(f"so low a threshold needs more bands: {self}")

    @property
    def band_length(self) -> int:
        return max(
            length
            for length in range(1, 17)
            if self._chance_to_miss(length) <= self.miss_rate
        )

    def is_reached(
        self, overlap: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold using integer arithmetic, so pairs exactly at the threshold match."""
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return threshold.denominator * overlap >= threshold.numerator * (
            left_size + right_size - overlap
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

        A text shorter than ``shingle_words`` yields one shingle, and a text with no words yields none.
        """
        words = TokenisedTexts.split(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        # Zero-pad each text so that a short one still produces a full shingle.
        starts = words.offsets + padding * np.arange(len(words.offsets))
        padded = np.zeros(starts[-1] + padding, np.uint64)
        padded[np.arange(len(words.codes)) + padding * words.owners] = hash_strings(
            words.vocabulary
        )[words.codes]
        hashes = np.full(starts[-1], self.seed, np.uint64)
        for offset in range(self.shingle_words):
            hashes = splitmix64_mix(hashes + padded[offset : offset + len(hashes)])
        counts = np.maximum(words.sizes - padding, np.minimum(words.sizes, 1))
        return [
            _sorted_unique(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one-permutation MinHash signatures: the minimum per equal-width bin (Li, Owen and Zhang, 2012).

        Empty bins are filled by optimal densification (Shrivastava, 2017): each copies the first non-empty
        bin in its own fixed random probe order. An empty set yields an all-zero signature.
        """
        n_bins = self.bands * self.band_length
        bin_edges = np.arange(n_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // n_bins
        )
        min_hashes = np.zeros((len(sets), n_bins), np.uint64)
        is_filled = np.zeros((len(sets), n_bins), bool)
        for row, hashes in enumerate(sets):
            bin_starts = np.searchsorted(hashes, bin_edges)
            is_filled[row, :-1], is_filled[row, -1] = bin_starts[:-1] < bin_starts[
                1:
            ], bin_starts[-1] < len(hashes)
            min_hashes[row, is_filled[row]] = hashes[bin_starts[is_filled[row]]]

        rows, bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
        for probe_bins in _probe_orders(n_bins, self.seed):
            is_hit = is_filled[rows, probe_bins[bins]]
            min_hashes[rows[is_hit], bins[is_hit]] = min_hashes[
                rows[is_hit], probe_bins[bins[is_hit]]
            ]
            rows, bins = rows[~is_hit], bins[~is_hit]
        return min_hashes

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signed 64-bit LSH bucket key per set and band."""
        bands = self.signatures(sets).reshape(len(sets), self.band_length, self.bands)
        keys = np.arange(self.bands, dtype=np.uint64)
        for band_row in range(self.band_length):
            keys = splitmix64_mix(keys + bands[:, band_row])
        return keys.view(np.int64)

    def _chance_to_miss(self, band_length: int) -> float:
        return (1 - self.threshold**band_length) ** self.bands


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    sets = [*left, *right]
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    shingle_ids = np.cumsum(_first_occurrence_mask(hashes[order])) - 1
    left_counts = np.bincount(shingle_ids, set_ids < len(left))
    in_both = (left_counts > 0) & (left_counts < np.bincount(shingle_ids))
    set_ids = set_ids[in_both[shingle_ids]]
    columns = (np.cumsum(in_both) - 1)[shingle_ids[in_both[shingle_ids]]]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    n_columns = in_both.sum()
    for start in range(0, n_columns, SHINGLES_PER_MATMUL):
        entries = slice(*np.searchsorted(columns, [start, start + SHINGLES_PER_MATMUL]))
        membership = np.zeros(
            (len(sets), min(SHINGLES_PER_MATMUL, n_columns - start)), np.float32
        )
        membership[set_ids[entries], columns[entries] - start] = 1
        overlaps += (membership[: len(left)] @ membership[len(left) :].T).astype(
            np.int64
        )
    return overlaps


def _first_occurrence_mask(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_first


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[_first_occurrence_mask(sorted_hashes)]


@lru_cache(maxsize=2)
def _probe_orders(n_bins: int, seed: int) -> np.ndarray:
    """Return the densification probe table: entry ``[i, j]`` is the bin that bin ``j`` probes on attempt ``i``."""
    return np.random.default_rng(seed).permuted(
        np.tile(np.arange(n_bins)[:, None], n_bins), axis=0
    )
