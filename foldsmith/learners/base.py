"""The learner interface and the data types shared between learners and jobs."""

from __future__ import annotations

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame

from foldsmith.errors import InvalidParametersError
from foldsmith.functions.numbers import DECIMAL_PATTERN
from foldsmith.learners.training import Holdout, TrainingSet
from foldsmith.operators.parameters import USE_DEFAULTS
from foldsmith.operators.scaling import Scaler
from foldsmith.sources.files import Location

log = logging.getLogger(__name__)

Params = Mapping[str, float]


class ParamRange(NamedTuple):
    """The search range for a hyperparameter. ``kind`` is ``int``, ``float`` or ``fixed``."""

    name: str
    kind: str
    low: float
    high: float


class TrainingTask(NamedTuple):
    """One model to train. ``columns`` are indices into ``features``, and ``holdout`` rows are excluded."""

    columns: tuple[int, ...]
    params: Params
    holdout: Holdout | None = None


class Importance(NamedTuple):
    """A feature importance. ``class_no`` is None for a model-wide value; ``column`` is None for the intercept."""

    class_no: int | None
    column: int | None
    value: float


@dataclass(frozen=True)
class Model:
    """A trained model. ``fitted`` is learner-specific state that expects features scaled by ``scaler``."""

    task: TrainingTask
    classes: tuple[int, ...]
    scaler: Scaler
    fitted: Any


class Learner(ABC):
    """Base class for learners. ``space`` is the hyperparameter search space; ``defaults`` apply without a search."""

    name: str
    space: Sequence[ParamRange] = ()
    defaults: Params = {}
    has_importances = False
    gives_probabilities = True

    # Whether a single model can score rows with sparse feature vectors.
    scores_sparse_rows = False

    # Maximum number of models per batch in a hyperparameter search.
    max_models = 1000

    @abstractmethod
    def fit(self, training: TrainingSet, tasks: Sequence[TrainingTask]) -> list[Model]:
        """Train one model per task."""

    @abstractmethod
    def score(self, rows: DataFrame, models: Sequence[Model]) -> DataFrame:
        """Apply each model to its holdout rows, or to all rows if it has no holdout.

        ``features`` and ``folds`` are replaced by ``model_no``, ``probs`` in class order and ``pred_class``.
        """

    def evaluate(
        self, training: TrainingSet, tasks: Sequence[TrainingTask], rows: DataFrame
    ) -> tuple[DataFrame, list[list[Importance]]]:
        """Train and return the scores and each task's importances, for jobs that do not need the models."""
        models = self.fit(training, tasks)
        return self.score(rows, models), [self.importances(model) for model in models]

    def count_decisions(
        self, training: TrainingSet, tasks: Sequence[TrainingTask]
    ) -> DataFrame:
        """Train and return partial holdout confusion counts: ``n`` by ``model_no``, ``true_class``, ``pred_class``."""
        scores, _ = self.evaluate(
            training, tasks, training.rows.drop("row_id", "sample_id")
        )
        return scores.selectExpr("model_no", "true_class", "pred_class", "1L AS n")

    @abstractmethod
    def save(self, fitted: Any, folder: Location) -> None:
        """Write a model's ``fitted`` state to a folder, to be read by :meth:`load`."""

    @abstractmethod
    def load(self, folder: Location) -> Any:
        """Read the fitted state written by :meth:`save`."""

    def importances(self, model: Model) -> list[Importance]:
        """Return the feature importances, or an empty list if ``has_importances`` is false."""
        return []

    def for_search(self) -> Learner:
        """Return a learner for hyperparameter search that skips work with no effect on candidate ranking."""
        return self

    def unhonoured(self, params: Params) -> dict[str, str]:
        """Map each parameter that is not applied as given to the reason why."""
        known = {param_range.name for param_range in self.space} | set(self.defaults)
        return {name: "unknown" for name in params if name not in known}

    def settle(self, params: Params | str | None) -> dict[str, float]:
        """Merge a mapping or parameter string over the defaults, validate, and warn about unsupported settings."""
        overrides = (
            self._parse(params) if isinstance(params, str) else dict(params or {})
        )
        negative = [
            param_range.name
            for param_range in self.space
            if overrides.get(param_range.name, 0) < 0 <= param_range.low
        ]
        if negative:
            raise InvalidParametersError(
                f"{self.name} takes no negative value for {negative}"
            )
        for name, reason in self.unhonoured(overrides).items():
            log.warning(
                "%s does not honour %s=%s: %s", self.name, name, overrides[name], reason
            )
        self.check({**self.defaults, **overrides})
        return {**self.defaults, **overrides}

    def check(self, params: Params) -> None:
        """Validate the parameters, raising if no model can be trained with them."""

    def _parse(self, text: str) -> dict[str, float]:
        text = text.rstrip("\r\n")
        if text == USE_DEFAULTS:
            return {}
        raw_params = dict(
            pair.split("=")[:2] for pair in text.split(",") if "=" in pair
        )
        params = {
            name: float(value)
            for name, value in raw_params.items()
            if re.fullmatch(DECIMAL_PATTERN, value)
        }
        missing = [
            param_range.name
            for param_range in self.space
            if param_range.name not in params
        ]
        if missing:
            raise InvalidParametersError(
                f"the parameter text gives no number for {missing}"
            )
        return params


def get_passthrough_columns(rows: DataFrame) -> list[str]:
    """Return the columns that scoring passes through unchanged."""
    return [column for column in rows.columns if column not in ("features", "folds")]
