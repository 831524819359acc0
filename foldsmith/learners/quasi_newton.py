"""Fit many linear models on thousands of features with L-BFGS (Liu and Nocedal, 1989), sharing passes over the data.

Newton's method aggregates a Hessian that is quadratic in the feature count. Here each pass aggregates only the loss
and gradient of every unconverged model, and curvature is estimated from recent steps. This takes dozens of passes
instead of six, but compute and network I/O are linear in the feature count, or in the non-zero count for sparse data.

Rows are packed once and never standardised, which would destroy sparsity; the weights are rescaled instead.
"""

from __future__ import annotations

import math
import pickle
from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.errors import ConvergenceError
from foldsmith.functions.sparse import is_sparse
from foldsmith.learners.newton import BYTES_PER_PASS, Loss, sum_over_rows
from foldsmith.learners.training import (
    Holdout,
    TrainingSet,
    as_sparse_entries,
    as_matrix,
)
from foldsmith.operators.scaling import Scaler
from foldsmith.runtime import Batches, map_batches, run_concurrently

# Models that need more passes raise ConvergenceError rather than being returned partially fitted.
MAX_PASSES = 3000

LBFGS_HISTORY_SIZE = 40

# Armijo condition: accept a step that achieves this fraction of the decrease predicted by its slope.
SUFFICIENT_DECREASE = 1e-4

# A block is stored in sparse format if at most this fraction of its values are non-zero.
SPARSE_DENSITY_THRESHOLD = 0.1

# Sparse partitions are fast to process, so up to this many are coalesced into one task.
SPARSE_PARTITIONS_PER_TASK = 4


@dataclass(frozen=True, eq=False)
class WideProblem:
    """A one-vs-rest problem for class ``target``: minimise ``c * sum(loss) + |w|^2 / 2``, intercept unpenalised.

    The weights apply to the features at ``columns``, standardised by ``scaler``. The problem has converged once
    the gradient norm falls to ``tolerance`` times its initial value.
    """

    columns: Sequence[int]
    scaler: Scaler
    loss: Loss
    c: float
    holdout: Holdout | None
    tolerance: float
    target: int = 1


def solve_wide(
    training: TrainingSet, problems: Sequence[WideProblem]
) -> list[np.ndarray]:
    """Return the optimal weights for each problem, with the intercept as the last element."""
    means = np.array(training.overall_scaler.means)
    scales = np.array(training.overall_scaler.scales)
    # Centre features with a large mean and low variance to preserve precision. Mostly-zero features never need it.
    origin = np.where(np.abs(means) > scales, means, 0)
    rows, n_tasks = training.stored.drop("row_id", "sample_id"), training.n_partitions
    if is_sparse(rows):
        # A single zero would push a feature's scale past this bound, so centred features have an entry in every row.
        origin[np.abs(means) <= 2 * math.sqrt(training.n_rows) * scales] = 0
        parallelism = min(n_tasks, training.spark.sparkContext.defaultParallelism)
        n_tasks = parallelism * math.ceil(
            n_tasks / SPARSE_PARTITIONS_PER_TASK / parallelism
        )
        rows = rows.coalesce(n_tasks)

    def build_blocks() -> DataFrame:
        return training.keep_cached(
            map_batches(rows, partial(_pack_blocks, origin), "packed binary")
        )

    blocks = training.prepared(WideProblem, build_blocks)
    optimisers = [_LbfgsOptimiser(problem, origin) for problem in problems]
    group_size = max(1, BYTES_PER_PASS // origin.nbytes)
    for _ in range(MAX_PASSES):
        active = [optimiser for optimiser in optimisers if not optimiser.done]
        groups = (
            active[start : start + group_size]
            for start in range(0, len(active), group_size)
        )
        run_concurrently(
            training.spark,
            (partial(_advance, blocks, n_tasks, group) for group in groups),
        )
    if n_unconverged := sum(not optimiser.done for optimiser in optimisers):
        raise ConvergenceError(
            f"{n_unconverged} of {len(optimisers)} models did not converge in {MAX_PASSES} passes"
        )
    return [optimiser.solution for optimiser in optimisers]


class _Block(NamedTuple):
    """A block of rows. ``values`` is a dense (n_rows, n_features) matrix, or row-major sparse entries at ``columns``.

    In sparse format, ``lengths`` holds the entry count of each row, and ``values`` is None if every entry is 1.
    """

    labels: np.ndarray
    folds: np.ndarray | None
    values: np.ndarray | None
    lengths: np.ndarray | None = None
    columns: np.ndarray | None = None

    def widened(self) -> _Block:
        """Return the block with ``columns`` cast to NumPy's index type, avoiding an implicit cast on every use."""
        return (
            self
            if self.columns is None
            else self._replace(columns=self.columns.astype(np.intp))
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        if self.columns is None:
            return self.values @ weights
        margins = np.zeros(len(self.labels))
        non_empty = self.lengths > 0
        row_offsets = self.lengths.cumsum() - self.lengths
        margins[non_empty] = np.add.reduceat(
            self._times_values(weights.take(self.columns)), row_offsets[non_empty]
        )
        return margins

    def gradient(self, slopes: np.ndarray, n_features: int) -> np.ndarray:
        if self.columns is None:
            return slopes @ self.values
        return np.bincount(
            self.columns, self._times_values(slopes.repeat(self.lengths)), n_features
        )

    def _times_values(self, factors: np.ndarray) -> np.ndarray:
        return factors if self.values is None else factors * self.values


class _TrialPoint(NamedTuple):
    """Task inputs for evaluating one problem at ``weights``, which apply directly to a block's unscaled values."""

    loss: Loss
    target: int
    holdout: Holdout | None
    weights: np.ndarray
    offset: float

    def sums(self, block: _Block) -> np.ndarray:
        """Return the block's total loss, followed by its gradient with respect to the offset and the weights."""
        signs = 2.0 * (block.labels == self.target) - 1
        training_mask = (
            block.folds[self.holdout[0]] != self.holdout[1]
            if self.holdout
            else np.ones(len(signs))
        )
        loss, slope, _ = self.loss(signs * (block.margins(self.weights) + self.offset))
        slopes = slope * signs * training_mask
        return np.concatenate(
            [
                [loss @ training_mask, slopes.sum()],
                block.gradient(slopes, len(self.weights)),
            ]
        )


class _LbfgsOptimiser:
    """L-BFGS for one problem. ``solution`` is the best point so far, and ``solution + step`` is the trial point."""

    def __init__(self, problem: WideProblem, origin: np.ndarray):
        self.problem = problem
        self.width = len(origin)
        self.columns = np.array(problem.columns)
        self.means = (np.array(problem.scaler.means) - origin)[self.columns]
        self.scales = np.array(problem.scaler.scales)[self.columns]
        self.solution = self.step = np.zeros(len(self.columns) + 1)
        self.objective = math.inf
        self.gradient = None
        self.goal = 0.0
        self.history: deque[tuple[np.ndarray, np.ndarray]] = deque(
            maxlen=LBFGS_HISTORY_SIZE
        )
        self.done = False

    @property
    def trial(self) -> _TrialPoint:
        point = self.solution + self.step
        weights = np.zeros(self.width)
        weights[self.columns] = point[:-1] / self.scales
        offset = point[-1] - weights[self.columns] @ self.means
        return _TrialPoint(
            self.problem.loss,
            self.problem.target,
            self.problem.holdout,
            weights,
            offset,
        )

    def update(self, sums: np.ndarray) -> None:
        """Choose the next trial point from the aggregated loss and gradient at the current one."""
        point, (loss, offset_grad), weight_grad = self.solution + self.step, *np.split(
            self.problem.c * sums, [2]
        )
        objective = loss + point[:-1] @ point[:-1] / 2
        gradient = np.append(
            (weight_grad[self.columns] - offset_grad * self.means) / self.scales
            + point[:-1],
            offset_grad,
        )
        if self.gradient is None:
            self.goal = self.problem.tolerance * np.linalg.norm(gradient)
        else:
            slope_before = self.gradient @ self.step
            slope_after = gradient @ self.step
            # By convexity, a non-positive slope at the end of the step implies a decrease, even if rounding hides it.
            if not (
                slope_after <= 0
                or objective <= self.objective + SUFFICIENT_DECREASE * slope_before
            ):
                self.step = self.step * np.clip(
                    np.nan_to_num(slope_before / (slope_before - slope_after)),
                    0.01,
                    0.5,
                )
                return
            if slope_after > slope_before:
                self.history.append((self.step, gradient - self.gradient))
        self.solution, self.objective, self.gradient = point, objective, gradient
        self.done = np.linalg.norm(gradient) <= self.goal
        if not self.done:
            self.step = self._next_step()

    def _next_step(self) -> np.ndarray:
        """Compute the next step by two-loop recursion, applying the approximate inverse Hessian without forming it."""
        if not self.history:
            return -self.gradient / max(1, np.linalg.norm(self.gradient))
        step, alphas = -self.gradient, []
        for point_delta, grad_delta in reversed(self.history):
            alphas.append(point_delta @ step / (point_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        point_delta, grad_delta = self.history[-1]
        step = step * (point_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (point_delta, grad_delta), alpha in zip(self.history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (point_delta @ grad_delta)) * point_delta
            )
        return step


def _pack_blocks(origin: np.ndarray, batches: Batches) -> Batches:
    for batch in batches:
        folds = as_matrix(batch["folds"]) if "folds" in batch.schema.names else None
        block = _Block(
            batch["true_class"].to_numpy(),
            folds,
            *_centre_features(batch["features"], origin),
        )
        yield pa.record_batch({"packed": [pickle.dumps(block)]})


def _centre_features(features: pa.Array, origin: np.ndarray) -> tuple:
    """Centre the features on ``origin`` and return a block's ``values``, ``lengths`` and ``columns``."""
    if pa.types.is_struct(features.type):
        lengths, columns, values = as_sparse_entries(features)
        values = values - origin[columns]
    else:
        values = features.flatten().to_numpy().reshape(len(features), -1) - origin
        if np.count_nonzero(values) > SPARSE_DENSITY_THRESHOLD * values.size:
            return values, None, None
        lengths = np.count_nonzero(values, axis=1)
        columns = values.nonzero()[1]
        values = values[values != 0]
    return (
        None if (values == 1).all() else values,
        lengths,
        columns.astype(np.min_scalar_type(len(origin))),
    )


def _advance(
    blocks: DataFrame, n_partitions: int, descents: Sequence[_LbfgsOptimiser]
) -> None:
    """Run one pass over the data and advance each optimiser by one step."""
    sum_batch = partial(_sum_batch, [optimiser.trial for optimiser in descents])
    total = sum_over_rows(
        blocks,
        sum_batch,
        n_partitions,
        sum(2 + optimiser.width for optimiser in descents),
    )
    for optimiser, sums in zip(descents, np.split(total, len(descents))):
        optimiser.update(sums)


def _sum_batch(trials: Sequence[_TrialPoint], batch: pa.RecordBatch) -> np.ndarray:
    blocks = (pickle.loads(packed).widened() for packed in batch["packed"].to_pylist())
    return sum(
        np.concatenate([trial.sums(block) for trial in trials]) for block in blocks
    )
