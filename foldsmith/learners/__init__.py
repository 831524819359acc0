"""Built-in classifiers. Each trains models in batches, since cross-validation and searches need hundreds."""

from __future__ import annotations

from foldsmith.errors import InvalidLearnerError
from foldsmith.learners.base import Learner
from foldsmith.learners.margins import KernelSvm, LinearSvm, Logistic
from foldsmith.learners.trees import BoostedTrees, RandomForest

LEARNERS = {
    learner.name: learner
    for learner in (
        Logistic(),
        RandomForest(),
        BoostedTrees(),
        KernelSvm(),
        LinearSvm(),
    )
}


def get_learner(learner: Learner | str) -> Learner:
    """Look up a built-in learner by name, or return a ``Learner`` instance unchanged."""
    if isinstance(learner, Learner):
        return learner
    if learner not in LEARNERS:
        raise InvalidLearnerError(
            f"unknown learner {learner!r}; choose one of {sorted(LEARNERS)}"
        )
    return LEARNERS[learner]


def get_probability_learner(learner: Learner | str) -> Learner:
    """Like :func:`get_learner`, but require a learner that outputs probabilities."""
    learner = get_learner(learner)
    if not learner.gives_probabilities:
        raise InvalidLearnerError(
            f"{learner.name} gives no probabilities and can only be searched"
        )
    return learner
