"""Helpers for working with embeddings as Spark columns and NumPy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from foldsmith.llm.arrays import enumerate_runs

# Spark orders NaN above infinity, so a single comparison rejects both.
IS_VALID_EMBEDDING = """coalesce(exists(embedding, x -> x != 0)
                        AND forall(embedding, x -> coalesce(abs(x) < double('inf'), false)), false)"""


def vec_id() -> Column:
    return col("vec_id").cast("long").alias("vec_id")


def embedding(vectors: DataFrame) -> Column:
    """Return the ``embedding`` column, cast to ``array<double>`` unless it is ``array<float>``.

    Keeping floats halves the data sent to tasks. All arithmetic still uses double precision.
    """
    is_float = vectors.select("embedding").dtypes[0][1] == "array<float>"
    return (
        col("embedding")
        .cast("array<float>" if is_float else "array<double>")
        .alias("embedding")
    )


def as_matrix(
    embeddings: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Return a float64 matrix with one row per vector, zero-padded or truncated to ``width`` (default: max length)."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = pc.list_flatten(embeddings).to_numpy()
    width = int(lengths.max(initial=0)) if width is None else width
    if (lengths == width).all():
        return values.astype(np.float64).reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), max(width, lengths.max())))
    matrix[enumerate_runs(lengths)] = values
    return matrix[:, :width]


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow. All-zero rows are unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
