"""Logistic regression and support vector machines: weighted sums, each class against the rest."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby, islice, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from foldsmith.functions.draws import random_uniform_per_row
from foldsmith.learners.base import (
    Importance,
    Learner,
    Model,
    Params,
    ParamRange,
    TrainingTask,
)
from foldsmith.learners.expressions import score_linear
from foldsmith.learners.newton import (
    Loss,
    BasisProjection,
    Problem,
    get_cached_blocks,
    log_loss,
    solve,
    squared_hinge,
    unpack_blocks,
)
from foldsmith.learners.quasi_newton import WideProblem, solve_wide
from foldsmith.learners.scoring import (
    ArrayLearner,
    Predictor,
    compute_class_probabilities,
    standardised,
    get_target_classes,
)
from foldsmith.learners.training import Holdout, TrainingSet, as_matrix
from foldsmith.operators.scaling import Scaler
from foldsmith.runtime import Batches, map_batches
from foldsmith.sources.files import Location

# A search may draw C = 0, at which the intercept would be undetermined.
MIN_C = 1e-12

# Beyond this many features, summing Hessians costs more than the passes that it saves.
MAX_NEWTON_WIDTH = 512

CALIBRATION_TOLERANCE = 1e-5

# Rows are scored so many terms at a time, and products are summed in tiles that stay in the processor's cache.
TERMS_PER_SCORING, VALUES_PER_TILE = 2**21, 2**15

# Eigenvalues of the landmarks' kernel matrix, as shares of its largest.
WELL_CONDITIONED, ROUNDING_ERROR = 1e-5, 1e-13


@dataclass(frozen=True)
class Weights:
    """``values`` has one row per target class, the intercept last. Two classes need one target."""

    values: np.ndarray
    landmarks: np.ndarray | None = None
    calibration: np.ndarray | None = None


class MarginLearner(ArrayLearner):
    """Scoring and storage for models whose ``fitted`` part is :class:`Weights`."""

    def predictor(self, model: Model) -> Predictor:
        calibration = model.fitted.calibration
        classes = np.array(model.classes, np.int32)

        def predict(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            margins = _margins(model, features)
            if calibration is None:
                probs = compute_class_probabilities(margins)
                return probs, classes[probs.argmax(axis=0)]
            sides = margins if len(classes) > 2 else np.vstack([-margins, margins])
            return (
                compute_class_probabilities(
                    _deterministic_matmul(calibration, _add_intercept_term(margins))
                ),
                classes[sides.argmax(axis=0)],
            )

        return predict

    def count_decisions(
        self, training: TrainingSet, tasks: Sequence[TrainingTask]
    ) -> DataFrame:
        """Tasks score the blocks that the models were trained from, and only their counts leave them."""
        predictors = [
            (model.task.holdout, self.predictor(model))
            for model in self.fit(training, tasks)
        ]
        count = partial(
            _compute_confusion_counts, predictors, np.int32(sorted(training.classes))
        )
        return map_batches(
            get_cached_blocks(training),
            count,
            "model_no int, true_class int, pred_class int, n bigint",
        )

    def save(self, fitted: Weights, folder: Location) -> None:
        parts = {
            name: part.tolist()
            for name, part in vars(fitted).items()
            if part is not None
        }
        (folder / "weights.json").write_text(json.dumps(parts))

    def load(self, folder: Location) -> Weights:
        parts = json.loads((folder / "weights.json").read_text())
        return Weights(**{name: np.array(part) for name, part in parts.items()})


class LinearLearner(MarginLearner):
    """Minimises C times the summed loss plus half the squared weights, the intercept unpenalised.

    With a free intercept, standardising by a fold's own training rows only changes how strongly
    each weight is penalised. So all folds are solved on one shared standardisation with their own
    penalties, and the weights are converted afterwards; the result is the same. Wide models are solved
    by :mod:`~foldsmith.learners.quasi_newton`, which finds the same minimum.
    """

    loss: Loss
    has_importances = True
    scores_sparse_rows = True

    def __init__(self, tolerance: float = 1e-5):
        self.tolerance = tolerance

    def fit(self, training: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Model]:
        is_wide = max(len(task.columns) for task in tasks) > MAX_NEWTON_WIDTH
        solutions = (
            self._by_gradients(training, tasks)
            if is_wide
            else self._by_hessians(training, tasks)
        )
        return [
            Model(
                task, training.classes, training.scaler(task.holdout), Weights(values)
            )
            for task, values in zip(tasks, solutions)
        ]

    def score(self, rows: DataFrame, models: Sequence[Model]) -> DataFrame:
        """One model becomes column expressions; many share a pass in which each is a matrix product."""
        if len(models) == 1:
            return score_linear(rows, models[0], models[0].fitted.values)
        return super().score(rows, models)

    def _by_gradients(
        self, training: TrainingSet, tasks: Sequence[TrainingTask]
    ) -> list[np.ndarray]:
        """Newton's last step squares a loose tolerance, so that accuracy is asked for here."""
        problems = []
        for columns, params, holdout in tasks:
            c = max(params["C"], MIN_C)
            tolerance = self._tolerance(training, params)
            tolerance = min(tolerance, max(tolerance**2, 1e-5))
            problems.append(
                WideProblem(
                    columns, training.scaler(holdout), self.loss, c, holdout, tolerance
                )
            )
        return _solve_one_vs_rest(training, problems, solve_wide)

    def _by_hessians(
        self, training: TrainingSet, tasks: Sequence[TrainingTask]
    ) -> list[np.ndarray]:
        shared = training.overall_scaler
        shared_basis = cache(lambda columns: _build_basis(columns, shared))
        problems, conversions = [], []
        for task in tasks:
            shared_means, shared_scales = _get_scaler_stats(shared, task.columns)
            means, scales = _get_scaler_stats(
                training.scaler(task.holdout), task.columns
            )
            penalty = np.diag(np.append((scales / shared_scales) ** 2, 0.0))
            c = max(task.params["C"], MIN_C)
            tolerance = self._tolerance(training, task.params)
            problems.append(
                Problem(
                    shared_basis(task.columns),
                    penalty,
                    self.loss,
                    c,
                    task.holdout,
                    tolerance,
                )
            )
            conversion = np.diag(np.append(scales / shared_scales, 1.0))
            conversion[:-1, -1] = (means - shared_means) / shared_scales
            conversions.append(conversion)
        return [
            values @ conversion
            for values, conversion in zip(
                _solve_one_vs_rest(training, problems), conversions
            )
        ]

    def importances(self, model: Model) -> list[Importance]:
        """The coefficients on the model's scale, and the intercept."""
        labels = model.classes if len(model.classes) > 2 else [None]
        return [
            Importance(label, column, float(value))
            for label, values in zip(labels, model.fitted.values)
            for column, value in zip([*model.task.columns, None], values)
        ]

    def _tolerance(self, training: TrainingSet, params: Params) -> float:
        return self.tolerance


class Logistic(LinearLearner):
    name = "logistic"
    loss = staticmethod(log_loss)
    defaults = {"C": 1.0}
    space = (
        ParamRange("C", "float", 0.1, 10.0),
        ParamRange("random_state", "fixed", 1, 1),
    )

    def for_search(self) -> Learner:
        """Convergence is quadratic, so the step that follows the last pass leaves an error of about 1e-4."""
        return Logistic(tolerance=1e-2)


class LinearSvm(LinearLearner):
    """Squared hinge loss. Its scores rank rows but are not calibrated probabilities."""

    name = "lnsvm"
    loss = staticmethod(squared_hinge)
    gives_probabilities = False
    defaults = {"C": 1.0, "tol": 1e-4}
    space = (
        ParamRange("C", "float", 0.0, 1.0),
        ParamRange("tol", "float", 0.0, 1.0),
        ParamRange("random_state", "fixed", 1, 1),
    )

    def _tolerance(self, training: TrainingSet, params: Params) -> float:
        """``tol`` times the share of the rarest class, which a loose fit would neglect first."""
        return max(
            self.tolerance,
            params["tol"] * min(training.class_counts.values()) / training.n_rows,
        )


@dataclass(frozen=True, eq=False)
class _NystromBasis:
    """The terms that a kernel machine is solved in: the kernels around its landmarks, mixed by ``whitening``.

    With few features those kernels are nearly dependent, and Newton's method would creep along for
    hundreds of passes. They are then replaced by an orthonormal basis of the same functions.
    """

    landmarks: np.ndarray
    whitening: np.ndarray | None

    @classmethod
    def of(cls, landmarks: np.ndarray) -> _NystromBasis:
        spectrum, axes = np.linalg.eigh(_rbf_kernel(landmarks, landmarks))
        if spectrum[0] > WELL_CONDITIONED * spectrum[-1]:
            return cls(landmarks, None)
        kept = spectrum > ROUNDING_ERROR * spectrum[-1]
        whitening = np.pad((axes[:, kept] / np.sqrt(spectrum[kept])).T, (0, 1))
        whitening[-1, -1] = 1
        return cls(landmarks, whitening)

    @property
    def penalty(self) -> np.ndarray:
        plain = self.whitening is None
        return np.pad(
            (
                _rbf_kernel(self.landmarks, self.landmarks)
                if plain
                else np.eye(len(self.whitening) - 1)
            ),
            (0, 1),
        )

    def weights(self, solved: np.ndarray) -> Weights:
        return Weights(
            solved if self.whitening is None else solved @ self.whitening,
            self.landmarks,
        )


class KernelSvm(MarginLearner):
    """A support vector machine with the kernel exp(-squared distance / number of features).

    The exact machine compares all pairs of rows. This one is trained on all rows too, but in the
    primal (Chapelle 2007) and with its support restricted to random landmark rows (the Nyström
    method, Williams and Seeger 2001). About 2 sqrt(n) landmarks are used, up to ``max_landmarks``.

    A sigmoid turns margins into probabilities (Platt 1999). A machine is too sure of the rows that it was
    trained on, so the sigmoid is fitted to margins from ``n_inner_folds`` further machines, each of which
    scores the one fold that it has not seen.
    """

    name = "svm"
    defaults = {"C": 100000.0, "random_state": 1}
    space = (
        ParamRange("C", "fixed", 100000, 100000),
        ParamRange("random_state", "fixed", 1, 1),
    )
    max_models = 200

    def __init__(
        self,
        max_landmarks: int = 256,
        tolerance: float = 3e-3,
        calibrate: bool = True,
        n_inner_folds: int = 5,
    ):
        self.max_landmarks = max_landmarks
        self.tolerance = tolerance
        self.gives_probabilities = calibrate
        self.n_inner_folds = n_inner_folds

    def for_search(self) -> Learner:
        return KernelSvm(self.max_landmarks, self.tolerance, calibrate=False)

    def fit(self, training: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Model]:
        if self.gives_probabilities:
            return self.cross_fit(training, tasks)[0]
        return [
            machine
            for (machine,) in self._machines(
                training, _build_untrained_models(training, tasks), [None]
            )
        ]

    def cross_fit(
        self, training: TrainingSet, tasks: Sequence[TrainingTask]
    ) -> tuple[list[Model], DataFrame]:
        """The calibrated models, and the training rows with the margins that they were calibrated on.

        Those take the place of ``features``, by task and target class. The last of ``folds`` is the inner fold.
        """
        untrained = _build_untrained_models(training, tasks)
        inner = [(-1, fold) for fold in range(self.n_inner_folds)]
        with training.with_inner_folds(self.n_inner_folds) as nested:
            machines = self._machines(nested, untrained, [None, *inner])
            score = partial(_compute_out_of_fold_margins, [own[1:] for own in machines])
            margins = nested.with_rows(
                map_batches(nested.rows, score, nested.rows.schema)
            )
        with margins:
            sigmoids = _fit_sigmoids(margins, tasks)
        models = [own[0] for own in machines]
        weights = [
            replace(model.fitted, calibration=sigmoid)
            for model, sigmoid in zip(models, sigmoids)
        ]
        return [
            replace(model, fitted=fitted) for model, fitted in zip(models, weights)
        ], margins.rows

    def decision_values(self, rows: DataFrame, model: Model) -> DataFrame:
        """The rows with ``margins``, one for each target class, in place of ``features``."""

        def score(batches: Batches) -> Batches:
            return (
                _replace_features(batch, _margins(model, as_matrix(batch["features"])))
                for batch in batches
            )

        return map_batches(rows, score, rows.schema).withColumnRenamed(
            "features", "margins"
        )

    def _machines(
        self,
        training: TrainingSet,
        untrained: Sequence[Model],
        inner_holdouts: Sequence[Holdout | None],
    ) -> list[list[Model]]:
        """For each model, one machine without each of the inner folds. All of them share their passes.

        Machines on the same features and scale have most landmarks in common, whose kernels are computed once.
        """
        pool = cache(partial(self._landmark_pool, training))
        problems, spans = [], []
        for (columns, scaler), alike in groupby(
            untrained, lambda model: (model.task.columns, model.scaler)
        ):
            machines = list(product(alike, inner_holdouts))
            own = [
                self._landmarks(
                    training, model, inner, pool(int(model.task.params["random_state"]))
                )
                for model, inner in machines
            ]
            landmarks, places = np.unique(np.hstack(own), axis=1, return_inverse=True)
            basis = _build_kernel_basis(columns, scaler, landmarks)
            places = places.flat
            n_shared = landmarks.shape[1]
            for (model, inner), span in zip(machines, map(_NystromBasis.of, own)):
                picked = np.array([*islice(places, span.landmarks.shape[1]), n_shared])
                c = max(model.task.params["C"], MIN_C)
                mixing = BasisProjection(n_shared + 1, picked, span.whitening)
                problem = Problem(
                    basis,
                    span.penalty,
                    squared_hinge,
                    c,
                    model.task.holdout,
                    self.tolerance,
                )
                problems.append(replace(problem, inner_holdout=inner, mixing=mixing))
                spans.append(span)
        fitted = map(
            _NystromBasis.weights, spans, _solve_one_vs_rest(training, problems)
        )
        return [
            [replace(model, fitted=next(fitted)) for _ in inner_holdouts]
            for model in untrained
        ]

    def _landmark_pool(self, training: TrainingSet, seed: int) -> list[Row]:
        """Random rows in random order, enough that every fold finds its landmarks among them."""
        size = 4 * self.max_landmarks
        drawn = training.rows.withColumn(
            "draw", random_uniform_per_row("landmarks", seed)
        )
        return (
            drawn.filter(f"draw < {size / training.n_rows}D")
            .drop("sample_id")
            .orderBy("draw")
            .take(size)
        )

    def _landmarks(
        self,
        training: TrainingSet,
        model: Model,
        inner: Holdout | None,
        pool: Sequence[Row],
    ) -> np.ndarray:
        """Rows that the machine is trained on, or the mean if it has none."""
        count = min(
            self.max_landmarks,
            math.ceil(2 * math.sqrt(training.size_without(model.task.holdout))),
        )
        holdouts = [holdout for holdout in (model.task.holdout, inner) if holdout]
        allowed = (
            row.features
            for row in pool
            if all(row.folds[repeat] != fold for repeat, fold in holdouts)
        )
        features = np.transpose(list(islice(allowed, count)) or [model.scaler.means])
        return np.unique(
            standardised(features, model.scaler, model.task.columns), axis=1
        )


def _build_untrained_models(
    training: TrainingSet, tasks: Sequence[TrainingTask]
) -> list[Model]:
    return [
        Model(task, training.classes, training.scaler(task.holdout), None)
        for task in tasks
    ]


def _compute_confusion_counts(
    predictors: Sequence[tuple], classes: np.ndarray, batches: Batches
) -> Batches:
    for features, labels, folds in (
        block for batch in batches for block in unpack_blocks(batch)
    ):
        firsts = classes.searchsorted(labels) * len(classes)
        parts = []
        for model_no, (holdout, predict) in enumerate(predictors):
            picked = (
                np.arange(len(labels))
                if holdout is None
                else np.flatnonzero(folds[holdout[0]] == holdout[1])
            )
            if len(picked):
                _, decisions = predict(features.take(picked, axis=1))
                cells, counts = np.unique(
                    firsts.take(picked) + classes.searchsorted(decisions),
                    return_counts=True,
                )
                pairs = classes.take(np.divmod(cells, len(classes)))
                parts.append((np.full(len(cells), model_no, np.int32), *pairs, counts))
        if parts:
            yield pa.record_batch(
                [*map(np.concatenate, zip(*parts))],
                ["model_no", "true_class", "pred_class", "n"],
            )


def _margins(
    machine: Model, features: np.ndarray, multiply: Callable | None = None
) -> np.ndarray:
    multiply = multiply or _deterministic_matmul
    terms = _build_basis(
        machine.task.columns, machine.scaler, machine.fitted.landmarks, multiply
    )
    n_chunks = (
        1 + features.shape[1] * machine.fitted.values.shape[1] // TERMS_PER_SCORING
    )
    return np.hstack(
        [
            multiply(machine.fitted.values, terms(own))
            for own in np.array_split(features, n_chunks, 1)
        ]
    )


def _replace_features(batch: pa.RecordBatch, features: np.ndarray) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(
        np.arange(len(batch) + 1, dtype=np.int32) * len(features), features.T.ravel()
    )
    return batch.set_column(batch.schema.get_field_index("features"), "features", lists)


def _compute_out_of_fold_margins(
    machines: Sequence[Sequence[Model]], batches: Batches
) -> Batches:
    """Each row is scored, for every model, by the machine that left out its inner fold."""
    for batch in batches:
        features = as_matrix(batch["features"])
        inner_fold = as_matrix(batch["folds"])[-1]
        margins = np.empty(
            (len(machines), len(machines[0][0].fitted.values), len(batch))
        )
        for own_margins, own_machines in zip(margins, machines):
            for fold, machine in enumerate(own_machines):
                own_margins[:, inner_fold == fold] = _margins(
                    machine, features[:, inner_fold == fold], np.matmul
                )
        yield _replace_features(batch, margins.reshape(-1, len(batch)))


def _fit_sigmoids(
    margins: TrainingSet, tasks: Sequence[TrainingTask]
) -> list[np.ndarray]:
    """For each task, the weights from its margins to each target class's log odds.

    Labels are softened as if each class had one more row on either side, so the weights stay finite even if
    the margins separate the classes. With two classes that needs no penalty.
    """
    targets = get_target_classes(margins.classes)
    width = len(targets)
    plain = Scaler.identity(len(tasks) * len(targets))
    penalty = np.diag([float(width > 1)] * width + [0.0])
    problems = []
    priors = []
    for number, task in enumerate(tasks):
        basis = _build_basis(range(number * width, (number + 1) * width), plain)
        n_rows = margins.size_without(task.holdout)
        problem = Problem(
            basis, penalty, log_loss, 1.0, task.holdout, CALIBRATION_TOLERANCE
        )
        for target in targets:
            n_within = margins.class_counts.get(target, 0) * n_rows / margins.n_rows
            problems.append(
                replace(
                    problem,
                    target=target,
                    doubt=(1 / (n_rows - n_within + 2), 1 / (n_within + 2)),
                )
            )
            priors.append(math.log((n_within + 1) / (n_rows - n_within + 1)))
    sigmoids = np.reshape(solve(margins, problems), (len(tasks), width, width + 1))
    if width > 1:
        return list(sigmoids)
    # A machine that did worse than chance on held-out rows gets a flat sigmoid, not one that reverses it.
    return [
        sigmoid if sigmoid[0, 0] >= 0 else np.array([[0.0, prior]])
        for sigmoid, prior in zip(sigmoids, priors)
    ]


def _solve_one_vs_rest(
    training: TrainingSet,
    problems: Sequence[Problem | WideProblem],
    solver: Callable = solve,
) -> list[np.ndarray]:
    """Solve each problem for every target class; returns a matrix with a row per target for each."""
    targets = get_target_classes(training.classes)

    def aimed(problem: Problem | WideProblem, target: int) -> Problem | WideProblem:
        """A lopsided problem needs a tighter tolerance, since its first step mostly moves the intercept."""
        count = training.class_counts.get(target, 0)
        minority = max(1, min(count, training.n_rows - count)) / training.n_rows
        return replace(
            problem,
            target=target,
            tolerance=problem.tolerance * math.sqrt(min(1, 5 * minority)),
        )

    solutions = iter(
        solver(
            training,
            [aimed(problem, target) for problem in problems for target in targets],
        )
    )
    return [np.array([next(solutions) for _ in targets]) for _ in problems]


def _get_scaler_stats(
    scaler: Scaler, columns: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    return np.take(scaler.means, columns), np.take(scaler.scales, columns)


def _build_basis(
    columns: Sequence[int],
    scaler: Scaler,
    landmarks: np.ndarray | None = None,
    multiply=np.matmul,
) -> Callable:
    """The function from features to a model's terms: standardised values or kernel values, and 1."""

    def terms(features: np.ndarray) -> np.ndarray:
        points = standardised(features, scaler, columns)
        return _add_intercept_term(
            points if landmarks is None else _rbf_kernel(landmarks, points, multiply)
        )

    return terms


def _build_kernel_basis(
    columns: Sequence[int], scaler: Scaler, landmarks: np.ndarray
) -> Callable:
    """:func:`_basis` for training, with all exponents from one matrix product. That of the last term is 0."""
    factors = np.c_[
        2 * landmarks.T, -np.ones(landmarks.shape[1]), -(landmarks**2).sum(axis=0)
    ] / len(landmarks)
    factors = np.pad(factors, ((0, 1), (0, 0)))

    def terms(features: np.ndarray) -> np.ndarray:
        points = standardised(features, scaler, columns)
        exponent = factors @ _add_intercept_term(
            np.vstack([points, (points**2).sum(axis=0)])
        )
        return np.exp(np.minimum(exponent, 0, out=exponent), out=exponent)

    return terms


def _rbf_kernel(
    landmarks: np.ndarray, points: np.ndarray, multiply=np.matmul
) -> np.ndarray:
    width = len(points)
    exponent = multiply(landmarks.T * (2 / width), points)
    exponent -= (landmarks**2).sum(axis=0)[:, None] / width
    exponent -= sum(points**2) / width
    return np.exp(np.minimum(exponent, 0, out=exponent), out=exponent)


def _add_intercept_term(terms: np.ndarray) -> np.ndarray:
    return np.vstack([terms, np.ones(terms.shape[1])])


def _deterministic_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right`` summed in a fixed order, so equal rows get equal scores in any batch."""
    result = np.zeros((len(left), right.shape[1]))
    height = 1 + VALUES_PER_TILE // (1 + right.shape[1])
    for first in range(0, len(left), height):
        tile = result[first : first + height]
        for factors, values in zip(left[first : first + height].T, right):
            tile += factors[:, None] * values
    return result
