"""Fit many regularised linear models with Newton's method, sharing passes over the data.

Fitting them individually would scan the data (models x iterations) times. Instead, each pass aggregates
the loss, gradient and Hessian of every unconverged model across all partitions, and each model then takes
a Newton step. About six passes cover a whole cross-validation or search generation, and the size of a
task's output depends only on the model sizes, not on the number of rows.

Matrices have shape (n_features, n_rows).
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.errors import ConvergenceError
from foldsmith.learners.training import Holdout, TrainingSet, as_matrix
from foldsmith.runtime import map_batches, coalesce_batches, run_concurrently

# Models that need more passes raise ConvergenceError rather than being returned partially fitted.
MAX_PASSES = 300

# Warm-start threshold in (rows x models). From here on, a pass's compute time outweighs its launch overhead.
WARM_START_WORK = 10_000_000

# Minimum size of a cached block. Each block produces its own partial sums in every pass, so small ones are costly.
BYTES_PER_BLOCK = 4 * 2**20

# Models are grouped so that one task's partial sums take about this many bytes.
BYTES_PER_PASS = 8 * 2**20

# Basis expansion runs in chunks small enough to fit in the CPU cache.
TERMS_PER_CHUNK = 2**17

# Number of trials batched into one matrix product. They also share pairwise term products if the term
# count is within both the absolute limit and the per-trial limit.
TRIALS_PER_PRODUCT = 50
MAX_PAIRED_TERMS = 32
PAIRED_TERMS_PER_TRIAL = 4

# Partial sums are tree-aggregated on the executors with this fan-in until they are small enough to collect.
FAN_IN = 32
MAX_FETCH_BYTES = 64 * 2**20

# An incrementally updated Hessian is recomputed once its rows drop to this fraction of their peak, or too few per term.
MIN_SHARE_LEFT, MIN_ROWS_PER_TERM = 0.05, 2

Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def log_loss(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log loss and its first two derivatives, given margins signed by the true class."""
    exp_neg_abs = np.exp(-np.abs(agreement))
    error_prob = np.maximum(exp_neg_abs, agreement <= 0) / (1 + exp_neg_abs)
    return (
        np.log1p(exp_neg_abs) - np.minimum(agreement, 0),
        -error_prob,
        error_prob * (1 - error_prob),
    )


def squared_hinge(agreement: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the squared hinge (SVM) loss and its first two derivatives. See :func:`log_loss`."""
    slack = np.maximum(1 - agreement, 0)
    return slack**2, -2 * slack, 2.0 * (slack > 0)


class BasisProjection(NamedTuple):
    """Selects a problem's ``picked`` terms from the ``n_terms`` of a shared basis, with optional ``whitening``."""

    n_terms: int
    picked: np.ndarray
    whitening: np.ndarray | None

    def own_terms(self, shared_terms: np.ndarray) -> np.ndarray:
        return (
            shared_terms[self.picked]
            if self.whitening is None
            else self.whitening @ shared_terms[self.picked]
        )

    def shared_weights(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.picked,
            weights if self.whitening is None else weights @ self.whitening,
            self.n_terms,
        )


@dataclass(frozen=True, eq=False)
class Problem:
    """A one-vs-rest problem for class ``target``: minimise ``c * sum(loss) + w' penalty w / 2``.

    ``basis`` expands features into the terms that the weights apply to. Consecutive problems with
    the same basis object share that expansion. Rows in either ``holdout`` or ``inner_holdout`` are
    excluded from training. With log loss, ``doubt`` applies label smoothing: it holds the probability
    assigned to the opposite label for negative and positive rows, respectively.

    ``mixing`` is for squared hinge loss over many terms, the last of which is the constant 1. When it is set, a pass
    aggregates only the change in the Hessian, which comes from rows that have crossed the margin.
    """

    basis: Callable[[np.ndarray], np.ndarray]
    penalty: np.ndarray
    loss: Loss
    c: float
    holdout: Holdout | None
    tolerance: float
    target: int = 1
    inner_holdout: Holdout | None = None
    doubt: tuple[float, float] | None = None
    mixing: BasisProjection | None = None


def solve(training: TrainingSet, problems: Sequence[Problem]) -> list[np.ndarray]:
    """Return the optimal weights for each problem.

    Problems that differ only in their holdout fold have almost the same solution. On large datasets,
    one is solved first and used to warm-start the others, which then need only a pass or two.
    The problems are convex, so the starting point does not affect what each one converges to.
    """
    optimisers = [_NewtonOptimiser(problem) for problem in problems]
    if len(problems) * training.n_rows >= WARM_START_WORK:
        representatives = {optimiser.family: optimiser for optimiser in optimisers}
        _run_optimisers(training, list(representatives.values()))
        for optimiser in optimisers:
            optimiser.start_from(representatives[optimiser.family])
    _run_optimisers(training, optimisers)
    n_unconverged = sum(not optimiser.done for optimiser in optimisers)
    if n_unconverged:
        raise ConvergenceError(
            f"{n_unconverged} of {len(optimisers)} models did not converge in {MAX_PASSES} passes"
        )
    return [optimiser.solution for optimiser in optimisers]


def sum_over_rows(
    rows: DataFrame,
    sum_batch: Callable[[pa.RecordBatch], np.ndarray],
    n_partitions: int,
    n_values: int,
) -> np.ndarray:
    """Apply ``sum_batch`` to every batch and sum the resulting vectors of length ``n_values`` in one pass."""
    sums_df = map_batches(
        rows, lambda batches: _sum_and_pack(map(sum_batch, batches)), "sums binary"
    )
    while n_partitions > 1 and n_partitions * 8 * n_values > MAX_FETCH_BYTES:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        sums_df = map_batches(
            sums_df.repartition(n_partitions), _merge_partial_sums, "sums binary"
        )
    return sum(np.frombuffer(row.sums) for row in sums_df.collect())


class _TrialPoint(NamedTuple):
    """Task inputs for evaluating one problem at ``weights``. ``known_at`` holds the weights of any cached Hessian."""

    basis: Callable[[np.ndarray], np.ndarray]
    loss: Loss
    target: int
    holdouts: list[Holdout]
    doubt: tuple[float, float] | None
    weights: np.ndarray
    mixing: BasisProjection | None
    known_at: np.ndarray | None


class _NewtonOptimiser:
    """Newton's method for one problem, with backtracking when a step increases the objective.

    Stops when the predicted, actual or maximum decrease is within ``tolerance**2`` times the first predicted decrease.
    """

    def __init__(self, problem: Problem):
        self.problem = problem
        self.weights = self.solution = np.zeros(len(problem.penalty))
        self.objective = math.inf
        self.first_promise = None
        # Upper bound on the decrease from the trial step, which holds because the problem is convex.
        self.best_gain = math.inf
        self.overshot = False
        self.done = False
        self.known_at = None
        self.known_hessian = 0.0
        self.most_curvature = 0.0

    @property
    def family(self) -> tuple:
        """Warm-start grouping key. Includes the term count, which can differ between kernel models sharing a basis."""
        return (
            self.problem.basis,
            self.problem.c,
            self.problem.target,
            len(self.weights),
        )

    @property
    def trial(self) -> _TrialPoint:
        problem = self.problem
        holdouts = [
            holdout for holdout in (problem.holdout, problem.inner_holdout) if holdout
        ]
        hessian_args = problem.mixing, self.known_at
        return _TrialPoint(
            problem.basis,
            problem.loss,
            problem.target,
            holdouts,
            problem.doubt,
            self.weights,
            *hessian_args,
        )

    def start_from(self, source: _NewtonOptimiser) -> None:
        if source is not self and source.done:
            self.weights, self.first_promise = source.solution, source.first_promise

    def update(self, sums: np.ndarray) -> None:
        """Choose the next weights from the aggregated loss, gradient and Hessian at the current ``weights``."""
        problem, n_terms = self.problem, len(self.weights)
        if problem.mixing:
            sums = np.append(
                sums[: 1 + n_terms], self._whole_hessian(sums[1 + n_terms :])
            )
        loss, gradient, hessian = np.split(problem.c * sums, [1, 1 + n_terms])
        penalty_gradient = problem.penalty @ self.weights
        objective = loss[0] + self.weights @ penalty_gradient / 2
        gradient = gradient + penalty_gradient
        hessian = hessian.reshape(n_terms, n_terms) + problem.penalty
        if not objective <= self.objective * (1 + 1e-12):
            self._shorten(gradient, hessian)
            return

        step = _newton_step(gradient, hessian)
        predicted_decrease = max(-gradient @ step / 2, 0.0)
        actual_decrease = self.objective - objective
        if self.first_promise is None:
            self.first_promise = predicted_decrease
        self.solution, self.objective, self.weights = (
            self.weights,
            objective,
            self.weights + step,
        )
        self.best_gain = 2 * predicted_decrease
        self.done = (
            min(predicted_decrease, actual_decrease)
            <= problem.tolerance**2 * self.first_promise
        )
        # The final step adds accuracy without another pass, but is unverified and can be far off for separable classes.
        if self.done and not self.overshot and predicted_decrease < objective / 10:
            self.solution = self.weights

    def _whole_hessian(self, delta: np.ndarray) -> np.ndarray:
        """Return the cached Hessian plus ``delta``.

        The last entry tracks the number of rows within the margin. The cache is reset when few remain,
        because rounding errors from the removed rows would become significant.
        """
        hessian = self.known_hessian + delta
        self.most_curvature = max(self.most_curvature, hessian[-1])
        if hessian[-1] > max(
            MIN_SHARE_LEFT * self.most_curvature,
            2 * MIN_ROWS_PER_TERM * len(self.weights),
        ):
            self.known_at, self.known_hessian = self.weights, hessian
        else:
            self.known_at, self.known_hessian, self.most_curvature = None, 0.0, 0.0
        return hessian if hessian[-1] else np.zeros_like(hessian)

    def _shorten(self, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Backtrack by at least 10% after an overshoot, using a Newton step along the search direction."""
        step = self.weights - self.solution
        step_scale = np.clip(
            np.nan_to_num(1 - (gradient @ step) / (step @ hessian @ step)), 0.01, 0.9
        )
        self.weights, self.best_gain, self.overshot = (
            self.solution + step_scale * step,
            step_scale * self.best_gain,
            True,
        )
        self.done = self.best_gain <= self.problem.tolerance**2 * self.first_promise


def _newton_step(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    """Solve for the Newton step, using unit-diagonal scaling and slight damping to handle collinear terms."""
    scales = np.sqrt(np.where(hessian.diagonal() > 0, hessian.diagonal(), 1.0))
    return (
        np.linalg.solve(
            hessian / np.outer(scales, scales) + 1e-12 * np.eye(len(scales)),
            -gradient / scales,
        )
        / scales
    )


def _run_optimisers(
    training: TrainingSet, descents: Sequence[_NewtonOptimiser]
) -> None:
    group_size = max(
        1,
        BYTES_PER_PASS
        // max(optimiser.problem.penalty.nbytes for optimiser in descents),
    )
    for _ in range(MAX_PASSES):
        active = [optimiser for optimiser in descents if not optimiser.done]
        groups = (
            active[start : start + group_size]
            for start in range(0, len(active), group_size)
        )
        run_concurrently(
            training.spark, (partial(_advance, training, group) for group in groups)
        )


def _advance(training: TrainingSet, descents: Sequence[_NewtonOptimiser]) -> None:
    """Run one pass over the data and advance each optimiser by one step."""
    trials = [optimiser.trial for optimiser in descents]
    end_offsets = np.cumsum(
        [
            1 + len(optimiser.weights) + len(optimiser.weights) ** 2
            for optimiser in descents
        ]
    )
    total = sum_over_rows(
        get_cached_blocks(training),
        partial(_sum_batch, trials),
        training.n_partitions,
        end_offsets[-1],
    )
    for optimiser, sums in zip(descents, np.split(total, end_offsets[:-1])):
        optimiser.update(sums)


def get_cached_blocks(training: TrainingSet) -> DataFrame:
    """Return the training rows as cached matrix blocks, avoiding per-value conversion by Spark in every pass."""

    def build_blocks() -> DataFrame:
        return training.keep_cached(
            map_batches(
                training.rows.drop("row_id", "sample_id"), _pack_blocks, "packed binary"
            )
        )

    return training.prepared(Problem, build_blocks)


def unpack_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Deserialise a batch from :func:`get_cached_blocks` into ``(features, labels, folds)`` tuples."""
    return (pickle.loads(packed.as_buffer()) for packed in batch["packed"])


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, BYTES_PER_BLOCK):
        folds = (
            as_matrix(batch["folds"])
            if "folds" in batch.schema.names
            else np.zeros((0, len(batch)), int)
        )
        folds = folds.astype(np.min_scalar_type(folds.max(initial=0)))
        block = as_matrix(batch["features"]), batch["true_class"].to_numpy(), folds
        yield pa.record_batch({"packed": [pickle.dumps(block)]})


def _sum_batch(trials: Sequence[_TrialPoint], batch: pa.RecordBatch) -> np.ndarray:
    return reduce(
        np.add,
        (
            np.concatenate(list(_compute_trial_sums(trials, *block)))
            for block in unpack_blocks(batch)
        ),
    )


def _compute_trial_sums(
    trials: Sequence[_TrialPoint],
    features: np.ndarray,
    labels: np.ndarray,
    folds: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield one flat vector per trial with the loss, gradient and Hessian summed over its training rows."""

    def get_training_mask(holdouts: Sequence[Holdout]) -> np.ndarray:
        return np.all(
            [
                np.ones(len(labels), bool),
                *(folds[repeat] != fold for repeat, fold in holdouts),
            ],
            axis=0,
        )

    for basis, basis_trials in groupby(trials, key=attrgetter("basis")):
        group = list(basis_trials)
        masks = np.array([get_training_mask(trial.holdouts) for trial in group])
        n_terms, row_indices = len(group[0].weights), np.flatnonzero(masks.any(axis=0))
        totals = [
            np.zeros(1 + len(trial.weights) + len(trial.weights) ** 2)
            for trial in group
        ]
        chunks = (
            (
                basis(_take_rows(features, chunk)),
                _take_rows(labels, chunk),
                _take_rows(masks, chunk),
            )
            for chunk in np.array_split(
                row_indices, 1 + len(row_indices) * n_terms // TERMS_PER_CHUNK
            )
        )
        (_accumulate_hinge_updates if group[0].mixing else _accumulate_sums)(
            group, chunks, totals
        )
        yield from totals


def _take_rows(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Select data rows by sorted index, returning a view instead of a copy when they are contiguous."""
    if len(ascending) and ascending[-1] - ascending[0] < len(ascending):
        return values[..., ascending[0] : ascending[-1] + 1]
    return values.take(ascending, axis=-1)


def _accumulate_sums(
    group: Sequence[_TrialPoint], chunks: Iterator[tuple], totals: Sequence[np.ndarray]
) -> None:
    """Add each trial's loss, gradient and Hessian to ``totals`` in place.

    Trials differ only in their per-row weighting, so one matrix product computes many gradients.
    """
    n_terms = len(group[0].weights)
    targets = {trial.target for trial in group}
    for terms, labels, masks in chunks:
        signs = {target: 2.0 * (labels == target) - 1 for target in targets}
        for start in range(0, len(group), TRIALS_PER_PRODUCT):
            trial_slice = slice(start, start + TRIALS_PER_PRODUCT)
            slopes = np.array([trial.weights for trial in group[trial_slice]]) @ terms
            curvatures = masks[trial_slice].astype(np.float64)
            for trial, margins, mask, sums in zip(
                group[trial_slice], slopes, curvatures, totals[trial_slice]
            ):
                sums[0] += _compute_loss_and_derivatives(
                    trial, signs[trial.target], margins, mask
                )
            for sums, gradient, hessian in zip(
                totals[trial_slice],
                slopes @ terms.T,
                _compute_hessians(terms, curvatures),
            ):
                sums[1 : 1 + n_terms] += gradient
                sums[1 + n_terms :] += hessian.ravel()


def _compute_loss_and_derivatives(
    trial: _TrialPoint, signs: np.ndarray, margins: np.ndarray, mask: np.ndarray
) -> float:
    """Return the total loss, overwriting ``margins`` and ``mask`` with the per-row first and second derivatives."""
    signed_margins = signs * margins
    loss, slope, curvature = trial.loss(signed_margins)
    if trial.doubt:
        smoothing = np.take(trial.doubt, signs > 0)
        loss = loss + smoothing * signed_margins
        slope = slope + smoothing
    total_loss = loss @ mask
    np.multiply(slope * signs, mask, out=margins)
    mask *= curvature
    return total_loss


def _compute_hessians(
    terms: np.ndarray, curvatures: np.ndarray
) -> Iterable[np.ndarray]:
    """Compute one Hessian per row of ``curvatures``, reusing pairwise term products when there are few terms."""
    n_terms = len(terms)
    if n_terms > min(MAX_PAIRED_TERMS, PAIRED_TERMS_PER_TRIAL * len(curvatures)):
        return (
            weighted @ weighted.T
            for weighted in (terms * np.sqrt(curvature) for curvature in curvatures)
        )
    hessians = np.empty((len(curvatures), n_terms, n_terms))
    for i, term in enumerate(terms):
        hessians[:, i, i:] = hessians[:, i:, i] = curvatures @ (terms[i:] * term).T
    return hessians


def _accumulate_hinge_updates(
    group: Sequence[_TrialPoint], chunks: Iterator[tuple], totals: Sequence[np.ndarray]
) -> None:
    """Like :func:`_accumulate_sums` for squared hinge loss, but compute only the change from the cached Hessian.

    Terms are projected only for rows that have crossed the margin. For the rest, projecting the weights is enough.
    """
    losses = np.zeros(len(group))
    targets = np.array([[trial.target] for trial in group])
    cached_indices = [i for i, trial in enumerate(group) if trial.known_at is not None]
    weights = [trial.mixing.shared_weights(trial.weights) for trial in group]
    weights = np.array(
        weights
        + [group[i].mixing.shared_weights(group[i].known_at) for i in cached_indices]
    )
    # At zero weights all rows are within the margin, so trials with the same rows and terms share one Hessian.
    initial_flags = (
        trial.known_at is None and not trial.weights.any() for trial in group
    )
    dedup_keys = [
        (id(trial.mixing), trial.holdouts) if is_initial else None
        for trial, is_initial in zip(group, initial_flags)
    ]
    owners = [
        i if key is None else dedup_keys.index(key) for i, key in enumerate(dedup_keys)
    ]
    accumulators = {
        (owner, direction): _OuterProductAccumulator(group[owner].mixing)
        for owner in owners
        for direction in (1, -1)
    }
    gradients = np.zeros((len(group), weights.shape[1]))
    for terms, labels, masks in chunks:
        signs = 2.0 * (labels == targets) - 1
        margins = weights @ terms
        slack = np.maximum(1 - signs * margins[: len(group)], 0) * masks
        losses += (slack**2).sum(axis=1)
        gradients -= 2 * slack * signs @ terms.T
        crossings = np.sign(slack)
        crossings[cached_indices] -= (
            signs[cached_indices] * margins[len(group) :] < 1
        ) & masks[cached_indices]
        for (owner, direction), accumulator in accumulators.items():
            accumulator.add(terms.compress(crossings[owner] == direction, axis=1))
    for trial, sums, loss, gradient, owner in zip(
        group, totals, losses, gradients, owners
    ):
        n_terms = len(trial.weights)
        sums[0], sums[1 : 1 + n_terms] = loss, trial.mixing.own_terms(gradient)
        sums[1 + n_terms :] = 2 * np.ravel(
            accumulators[owner, 1].total() - accumulators[owner, -1].total()
        )


class _OuterProductAccumulator:
    """Sums the outer products of each row's terms, buffering rows so that the matrix product is efficient."""

    def __init__(self, mixing: BasisProjection):
        self.mixing = mixing
        self.waiting = []
        self.n_terms = 0
        self.summed = 0.0

    def add(self, terms: np.ndarray) -> None:
        self.waiting.append(terms)
        self.n_terms += terms.size
        if self.n_terms >= TERMS_PER_CHUNK:
            self.total()

    def total(self) -> np.ndarray | float:
        if self.n_terms:
            terms = self.mixing.own_terms(np.hstack(self.waiting))
            self.summed += terms @ terms.T
        self.waiting, self.n_terms = [], 0
        return self.summed


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_and_pack(
        np.frombuffer(partial_sum.as_py())
        for batch in batches
        for partial_sum in batch["sums"]
    )


def _sum_and_pack(vectors: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    first = next(vectors, None)
    if first is not None:
        yield pa.record_batch({"sums": [sum(vectors, first).tobytes()]})
