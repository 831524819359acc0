"""Arrow and NumPy helpers used inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Tasks process text in batches of about this size, regardless of Spark's input batch size.
TEXT_BATCH_BYTES = 2**20
BYTES_PER_ROW = 512


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(log_odds, np.float64)))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive run lengths, return each element's run index and its position within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def sum_runs(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum each run of ``values``. Empty runs sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def iter_equal_runs(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive equal values."""
    bounds = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
    return (slice(start, end) for start, end in pairwise(bounds) if end > start)


def rebatch_by_text_size(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches to limit their total ``text`` size. A single long text may exceed the limit."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + BYTES_PER_ROW
        for row_slice in iter_equal_runs(
            sizes_to_offsets(row_sizes)[1:] // TEXT_BATCH_BYTES
        ):
            yield batch[row_slice]


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, strings.offset + len(strings) + 1)[
        strings.offset :
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenisedTexts(NamedTuple):
    """Dictionary-encoded texts: the words of text ``i`` are ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenisedTexts:
        """Tokenise texts on ASCII whitespace."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.greater(pc.binary_length(tokens.values), 0)
        words = tokens.values.filter(is_word).dictionary_encode()
        offsets = sizes_to_offsets(is_word.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        return cls(words.dictionary, words.indices.to_numpy(), offsets)

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def spelling(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated code points of the vocabulary and each word's offset."""
        data, _ = flatten_bytes(self.vocabulary)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        return code_points, sizes_to_offsets(pc.utf8_length(self.vocabulary).to_numpy())
