"""Score rows with many models in a single pass. Matrices have shape (n_features, n_rows)."""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldsmith.learners.base import Learner, Model, get_passthrough_columns
from foldsmith.learners.training import as_lists, as_matrix
from foldsmith.operators.scaling import Scaler
from foldsmith.runtime import map_batches, coalesce_batches

# Maps the full feature matrix to class probabilities (one row per class) and predicted classes.
Predictor = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]

# Approximate number of probabilities a task buffers before emitting scores.
PROBS_PER_BATCH = 2**20


class ArrayLearner(Learner):
    """A learner whose models are NumPy arrays."""

    # Input batches are coalesced up to this size before scoring.
    scoring_bytes = 0

    @abstractmethod
    def predictor(self, model: Model) -> Predictor:
        """Return a predictor for ``model``. It must score identical rows identically, regardless of batching."""

    def score(self, rows: DataFrame, models: Sequence[Model]) -> DataFrame:
        passthrough_columns = get_passthrough_columns(rows)
        score_schema = StructType.fromDDL(
            "model_no int, probs array<double>, pred_class int"
        )
        schema = StructType(
            [*(rows.schema[column] for column in passthrough_columns), *score_schema]
        )
        predictors = [(model.task.holdout, self.predictor(model)) for model in models]
        return map_batches(
            rows,
            partial(
                _score_partition, predictors, passthrough_columns, self.scoring_bytes
            ),
            schema,
        )


def standardised(
    features: np.ndarray, scaler: Scaler, columns: Sequence[int]
) -> np.ndarray:
    """Select the features at ``columns`` and standardise them with ``scaler``."""
    means = np.take(scaler.means, columns)
    scales = np.take(scaler.scales, columns)
    selected = features[list(columns)].astype(np.float64, copy=False)
    selected -= means[:, None]
    selected /= scales[:, None]
    return selected


def get_target_classes(classes: Sequence[int]) -> Sequence[int]:
    """Return the one-vs-rest target classes: all of them for multiclass, or only the second for binary."""
    return classes if len(classes) > 2 else classes[1:]


def compute_class_probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds, one row per class from :func:`get_target_classes`, to probabilities for all classes."""
    log_probs = -np.logaddexp(0, -log_odds)
    if len(log_odds) == 1:
        positive_probs = np.exp(log_probs)
        return np.vstack([1 - positive_probs, positive_probs])
    unnormalised_probs = np.exp(log_probs - log_probs.max(axis=0))
    return unnormalised_probs / sum(unnormalised_probs)


def _score_partition(
    predictors: Sequence[tuple],
    carried: Sequence[str],
    n_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, n_bytes):
        features = as_matrix(batch["features"])
        folds = as_matrix(batch["folds"]) if "folds" in batch.schema.names else None
        model_scores, n_probs = [], 0
        for model_no, (holdout, predict) in enumerate(predictors):
            row_indices = (
                np.arange(len(batch))
                if holdout is None
                else np.flatnonzero(folds[holdout[0]] == holdout[1])
            )
            if len(row_indices):
                probs, predictions = predict(features.take(row_indices, axis=1))
                model_scores.append(
                    (
                        row_indices,
                        np.full(len(row_indices), model_no, np.int32),
                        probs,
                        predictions,
                    )
                )
                n_probs += probs.size
            if model_scores and (
                "row_id" not in carried
                or n_probs >= PROBS_PER_BATCH
                or model_no == len(predictors) - 1
            ):
                yield from _interleave_scores(batch, carried, model_scores)
                model_scores, n_probs = [], 0


def _interleave_scores(
    batch: pa.RecordBatch, carried: Sequence[str], model_scores: Sequence[tuple]
) -> Iterator[pa.RecordBatch]:
    """Yield the scores of several models ordered by input row, so that repeated IDs compress well in storage."""
    row_indices, model_no, probs, predictions = (
        np.concatenate(columns, axis=-1) for columns in zip(*model_scores)
    )
    for order in np.array_split(
        row_indices.argsort(kind="stable"), math.ceil(len(row_indices) / len(batch))
    ):
        yield pa.record_batch(
            {
                **{
                    column: batch[column].take(row_indices.take(order))
                    for column in carried
                },
                "model_no": model_no.take(order),
                "probs": as_lists(probs.take(order, axis=1)),
                "pred_class": predictions.take(order),
            }
        )
