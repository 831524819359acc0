"""A weakly supervised quality classifier that needs no labelled documents.

1. Overlapping labelling functions vote on every document, and Spark counts each vote pattern.
2. Expectation-maximisation on those counts estimates each labelling function's accuracy on good
   documents and on each class of bad ones (Dawid and Skene, 1979). Every pattern gets a posterior label.
3. A logistic regression on hashed features is trained on the posterior labels of a bounded sample.
4. The model scores every document in full, including those on which the labelling functions abstain.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, shiftrightunsigned, size

from foldsmith.functions.draws import random_key
from foldsmith.llm import frames
from foldsmith.llm.arrays import (
    sizes_to_offsets,
    sigmoid,
    sum_runs,
    rebatch_by_text_size,
)
from foldsmith.llm.text_signals import N_FEATURES, TextView
from foldsmith.operators.grouping import aggregate
from foldsmith.runtime import map_batches, release_memory

BAD, ABSTAIN, GOOD = -1, 0, 1


class LabellingFunction(NamedTuple):
    """Votes on one of :meth:`TextView.signals`. Abstains between the thresholds or below ``min_words`` words."""

    signal: str
    good_below: float
    bad_above: float
    min_words: int = 10


LABELLING_FUNCTIONS = (
    LabellingFunction("marks", 0.1, 0.2),
    LabellingFunction("symbol_words", 0.05, 0.25),
    LabellingFunction("capitals", 0.15, 0.4),
    LabellingFunction("odd_words", 0.2, 0.35),
    LabellingFunction("word_length", 10, 20),
    LabellingFunction("content_words", 0.9, 0.98, min_words=50),
    LabellingFunction("stutter", 0.1, 0.3),
    LabellingFunction("repeated_phrases", 0.3, 0.6),
    LabellingFunction("monotony", 0.4, 0.6),
)

# Prior pseudo-counts of (correct, incorrect) votes: a labeller rarely rejects a good document, but may or may
# not detect a given class of bad ones. The priors keep the classes separate when a corpus contains only one.
PRIOR_ON_GOOD = (20.0, 0.2)
PRIOR_ON_BAD = (1.0, 1.0)
EM_STEPS, EM_TOLERANCE = 500, 1e-6

SGD_STEPS = 1200
BATCH_ROWS = 64
STEP_SIZE = 1.0
MOMENTUM = 0.9
PENALTY = 2e-5


@dataclass(frozen=True)
class LabelModel:
    """Latent class proportions (``shares``) and each labeller's per-class accuracy when it does not abstain.

    Class 0 holds the good documents. There may be several bad classes, because different labellers detect
    different types of low-quality text, and a single bad class would treat the rarer types as labeller errors.
    """

    shares: np.ndarray
    accuracies: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to ``votes`` (patterns by labellers) and the document ``counts`` per pattern.

        Each labeller defines a candidate bad class: the documents rejected by it and at least one other. The class
        is kept if it explains the votes better than chance agreement does, by the Hannan-Quinn criterion.
        """
        model = cls._maximised(votes, counts, np.ones((len(votes), 1)))
        complexity_penalty = (votes.shape[1] + 1) * np.log(np.log(counts.sum() + 3))
        is_bad_vote = votes == BAD
        for new_class in (is_bad_vote & (is_bad_vote.sum(axis=1, keepdims=True) > 1)).T[
            :, :, None
        ]:
            candidate = cls._maximised(
                votes,
                counts,
                np.hstack([model._memberships(votes) * ~new_class, new_class]),
            )
            if (
                counts
                @ np.log(
                    candidate._joint(votes).sum(axis=1)
                    / model._joint(votes).sum(axis=1)
                )
                > complexity_penalty
            ):
                model = candidate
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of ``votes``."""
        return self._memberships(votes)[:, 0]

    @classmethod
    def _maximised(
        cls, votes: np.ndarray, counts: np.ndarray, memberships: np.ndarray
    ) -> LabelModel:
        """Run expectation-maximisation, initialised with each pattern's class ``memberships``."""
        priors = np.array([PRIOR_ON_GOOD, *[PRIOR_ON_BAD] * (memberships.shape[1] - 1)])
        for _ in range(EM_STEPS):
            weights = memberships.T * counts
            n_correct = (
                np.vstack([weights[:1] @ (votes == GOOD), weights[1:] @ (votes == BAD)])
                + priors[:, :1]
            )
            n_votes = weights @ (votes != ABSTAIN) + priors.sum(axis=1, keepdims=True)
            model = cls(
                (weights.sum(axis=1) + 1 / len(weights)) / (counts.sum() + 1),
                n_correct / n_votes,
            )
            prev_memberships = memberships
            memberships = model._memberships(votes)
            if np.allclose(memberships, prev_memberships, rtol=0, atol=EM_TOLERANCE):
                break
        return model

    def _joint(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint probability of each class and each row of ``votes``."""
        rejection_rates = np.vstack([1 - self.accuracies[:1], self.accuracies[1:]]).T
        log_likelihood = (votes == BAD) @ np.log(rejection_rates) + (
            votes == GOOD
        ) @ np.log1p(-rejection_rates)
        return self.shares * np.exp(log_likelihood)

    def _memberships(self, votes: np.ndarray) -> np.ndarray:
        joint = self._joint(votes)
        return joint / joint.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class QualityModel:
    """Logistic quality scorer. A text's log odds of being good are ``bias`` plus its mean feature weight per word."""

    label_model: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labellers: Sequence[LabellingFunction] = LABELLING_FUNCTIONS,
        max_fit_rows: int = 10_000,
        max_fit_bytes: int = 64 * 2**20,
        seed: int = 0,
    ) -> QualityModel:
        """Fit the label model on all documents, then train the scorer on a seeded sample.

        The sample is limited to ``max_fit_rows`` documents and ``max_fit_bytes`` of features.
        """
        patterns = _count_vote_patterns(docs, labellers)
        counts = patterns["n_docs"].to_numpy()
        label_model = LabelModel.fit(
            _unpack_votes(patterns["votes"], labellers), counts
        )

        sample_key = shiftrightunsigned(
            random_key("quality", seed, frames.doc_id(), frames.text()), 1
        ).alias("draw")
        sampled_df = docs.select(sample_key, frames.text()).filter(
            col("draw") / 2.0**63 <= max_fit_rows / max(1, counts.sum())
        )
        sample = frames.collect_sample(
            _extract_votes_and_features(sampled_df, labellers),
            8 * size("features"),
            max_fit_rows,
            max_fit_bytes,
        )
        labels = label_model.posterior(_unpack_votes(sample["votes"], labellers))
        # The bias is fixed rather than learnt, so texts too short to be informative fall back to the corpus prior.
        bias = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
        weights = _train_scorer(sample.combine_chunks(), labels, bias, seed)
        del sample
        release_memory()
        return cls(label_model, weights, bias)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        view = TextView(texts)
        totals = sum_runs(self.weights[view.features()].sum(axis=0), view.words.offsets)
        return sigmoid(self.bias + totals * view.word_shares) * (view.words.sizes > 0)

    def score(self, docs: DataFrame) -> Column:
        """Return a column with the probability that each document is good, or 0 if it has no words."""
        return frames.build_text_score_column(docs, self.score_texts)


def score_quality(
    docs: DataFrame, min_score: float = 0.5, model: QualityModel | None = None
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` for every row, including duplicates and rows with a null id.

    If ``model`` is omitted, one is fitted on ``docs``. Null and blank texts score 0 and are not kept.
    """
    scored = docs.select(
        frames.doc_id(), (model or QualityModel.fit(docs)).score(docs).alias("score")
    )
    return scored.withColumn("kept", col("score") >= min_score)


def drop_low_quality(
    docs: DataFrame, min_score: float = 0.5, model: QualityModel | None = None
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` marks as ``kept``."""
    return docs.filter((model or QualityModel.fit(docs)).score(docs) >= min_score)


def _apply_labelling_functions(
    view: TextView, labellers: Sequence[LabellingFunction]
) -> pa.Array:
    """Return the votes for each text, packed as one signed byte per labeller."""
    signals = view.signals()
    votes = np.zeros((len(view.words.sizes), len(labellers)), np.int8)
    for column, labeller in enumerate(labellers):
        value = signals[labeller.signal]
        has_min_words = view.words.sizes >= labeller.min_words
        votes[:, column] = has_min_words * (
            GOOD * (value < labeller.good_below) + BAD * (value > labeller.bad_above)
        )
    return pa.array([row.tobytes() for row in votes], pa.binary())


def _unpack_votes(
    packed: pa.ChunkedArray, labellers: Sequence[LabellingFunction]
) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.int8).reshape(
        -1, len(labellers)
    )


def _count_vote_patterns(
    docs: DataFrame, labellers: Sequence[LabellingFunction]
) -> pa.Table:
    """Count documents per vote pattern. Returns at most ``3 ** len(labellers)`` rows, regardless of corpus size."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            yield pa.record_batch(
                {
                    "votes": _apply_labelling_functions(
                        TextView(batch["text"]), labellers
                    )
                }
            )

    votes = map_batches(docs.select(frames.text()), label_batches, "votes binary")
    return aggregate(votes, ["votes"], "count(*) AS n_docs").toArrow().sort_by("votes")


def _extract_votes_and_features(
    sampled_df: DataFrame, labellers: Sequence[LabellingFunction]
) -> DataFrame:
    """Return ``votes``, distinct ``features`` and their per-word frequencies (``shares``) for each text with words."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            view = TextView(batch["text"])
            keys, counts = np.unique(
                view.words.owners * N_FEATURES + view.features(), return_counts=True
            )
            doc_idx, features = np.divmod(keys, N_FEATURES)
            offsets = sizes_to_offsets(np.bincount(doc_idx, minlength=len(batch)))
            columns = {
                "draw": batch["draw"],
                "votes": _apply_labelling_functions(view, labellers),
                "features": pa.ListArray.from_arrays(
                    offsets, features.astype(np.int32)
                ),
                "shares": pa.ListArray.from_arrays(
                    offsets, (counts * view.word_shares[doc_idx]).astype(np.float32)
                ),
            }
            yield pa.record_batch(columns).filter(view.words.sizes > 0)

    return map_batches(
        sampled_df,
        featurise,
        "draw long, votes binary, features array<int>, shares array<float>",
    )


def _train_scorer(
    sample: pa.Table, labels: np.ndarray, bias: float, seed: int
) -> np.ndarray:
    """Fit logistic regression on soft labels, using SGD with momentum and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    weights, velocity = np.zeros((2, N_FEATURES), np.float32)
    for step in range(SGD_STEPS if len(labels) else 0):
        rows = rng.integers(len(labels), size=BATCH_ROWS)
        features, freqs = (
            sample[name].chunk(0).take(rows) for name in ("features", "shares")
        )
        offsets = features.offsets.to_numpy()
        features = features.values.to_numpy()
        freqs = freqs.values.to_numpy()
        errors = (
            sigmoid(bias + sum_runs(weights[features] * freqs, offsets)) - labels[rows]
        ) / BATCH_ROWS
        velocity = MOMENTUM * velocity + PENALTY * weights
        np.add.at(
            velocity,
            features,
            np.repeat(errors.astype(np.float32), np.diff(offsets)) * freqs,
        )
        weights -= STEP_SIZE * (1 - step / SGD_STEPS) * velocity
    return weights
