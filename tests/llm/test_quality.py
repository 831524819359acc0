"""Tests for document quality scoring. The low-quality text is synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from foldsmith.llm import quality, queries
from foldsmith.llm.quality import (
    BAD,
    GOOD,
    LabelModel,
    QualityModel,
    drop_low_quality,
    score_quality,
)
from foldsmith.llm.text_signals import NEUTRAL_WORDS, TextView
from tests.llm.made_corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

TEXT_CORRUPTORS = (
    lambda words: [f"{word}@@~" for word in words],
    lambda words: [f"{word.upper()}???" for word in words],
    lambda words: [word for word in words[:6] for _ in range(25)],
    lambda words: [f"{word} >>" for word in words if len(word) > 3],
)


def corpus(first_id, n_rows):
    """Generate (doc_id, text) rows, corrupting every fifth document in one of four ways."""
    texts = {
        n: generate_text(n, 40 + n % 300) for n in range(first_id, first_id + n_rows)
    }
    return [
        (n, text if n % 5 else " ".join(TEXT_CORRUPTORS[n % 4](text.split())))
        for n, text in texts.items()
    ]


@pytest.fixture(scope="module")
def model(spark):
    return QualityModel.fit(
        documents(spark, [*corpus(0, 600), *make_edge_case_rows()]), max_fit_rows=300
    )


def test_label_model_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    is_good = rng.random((40_000, 1)) < 0.8
    accuracies = np.array([0.99, 0.97, 0.95, 0.9, 0.65, 0.6])
    votes = np.where((rng.random((40_000, 6)) < accuracies) == is_good, GOOD, BAD) * (
        rng.random((40_000, 6)) < 0.8
    )
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.shares[0] == pytest.approx(0.8, abs=0.03)
    assert fitted.accuracies[0] == pytest.approx(accuracies, abs=0.02)
    errors = [
        (preds != is_good[:, 0]).mean()
        for preds in (fitted.posterior(votes) > 0.5, votes.sum(axis=1) >= 0)
    ]
    assert errors[0] < errors[1] / 2


def test_fit_on_vote_patterns_matches_per_document_expectation_maximisation():
    rng = np.random.default_rng(0)
    is_good = rng.random((400, 1)) < 0.7
    votes = np.where(
        (rng.random((400, 4)) < [0.95, 0.9, 0.85, 0.8]) == is_good, GOOD, BAD
    )
    votes *= rng.random((400, 4)) < 0.9
    posteriors, rows = [float(sum(row) >= 0) for row in votes], votes.tolist()
    for _ in range(150):
        joint_probs = []
        for label, (alpha, beta) in (
            (GOOD, quality.PRIOR_ON_GOOD),
            (BAD, quality.PRIOR_ON_BAD),
        ):
            weights, accuracies = [
                p if label == GOOD else 1 - p for p in posteriors
            ], []
            for labeller_votes in zip(*rows):
                n_correct = sum(
                    weight
                    for weight, vote in zip(weights, labeller_votes)
                    if vote == label
                )
                n_votes = sum(
                    weight for weight, vote in zip(weights, labeller_votes) if vote
                )
                accuracies.append((n_correct + alpha) / (n_votes + alpha + beta))
            likelihoods = (
                [
                    p if vote == label else 1 - p
                    for vote, p in zip(row, accuracies)
                    if vote
                ]
                for row in rows
            )
            joint_probs.append(
                [(sum(weights) + 0.5) * math.prod(factors) for factors in likelihoods]
            )
        posteriors = [
            joint_good / (joint_good + joint_bad)
            for joint_good, joint_bad in zip(*joint_probs)
        ]
    fitted = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert list(fitted.posterior(votes)) == pytest.approx(posteriors, abs=1e-4)


def test_scores_match_naive_per_word_implementation(spark, model):
    def compute_score(text: str) -> float:
        words = TextView(pa.array([text])).features().T.tolist()
        mean = sum(
            float(model.weights[feature]) for word in words for feature in word
        ) / (len(words) + NEUTRAL_WORDS)
        return 1 / (1 + math.exp(-model.bias - mean))

    rows = corpus(2000, 40)
    scores = dict(
        score_quality(documents(spark, rows), model=model)
        .select("doc_id", "score")
        .collect()
    )
    assert scores == pytest.approx(
        {doc_id: compute_score(text) for doc_id, text in rows}, rel=1e-4
    )


def test_drops_only_low_quality_documents_from_held_out_data(spark, model):
    rows = corpus(1000, 400)
    docs = documents(spark, rows)
    filtered = drop_low_quality(docs, model=model)
    assert filtered.dtypes == docs.dtypes
    assert collect_sorted_rows(filtered, "doc_id", "score") == [
        (n, "own score") for n, _ in rows if n % 5
    ]


def test_only_blank_edge_case_rows_are_rejected(spark, model):
    scored = score_quality(documents(spark, make_edge_case_rows()), model=model)
    assert collect_sorted_rows(scored, "doc_id", "kept") == sort_rows(
        (n, bool((text or "").strip())) for n, text, *_ in make_edge_case_rows()
    )


def test_score_uses_full_text_and_is_independent_of_batch(model):
    clean = generate_text(1, 2000)
    corrupted = " ".join(TEXT_CORRUPTORS[0](generate_text(2, 30_000).split()))
    scores = model.score_texts(
        pa.array([corrupted, clean, f"{clean} {corrupted}", clean])
    )
    assert (
        scores[1] == scores[3] == model.score_texts(pa.array([clean]))[0] > 0.9
        and scores[2] < 0.1
    )


def test_clean_corpus_is_fully_retained(spark):
    assert (
        drop_low_quality(
            documents(spark, [(n, generate_text(n, n)) for n in range(1, 200)])
        ).count()
        == 199
    )


def test_empty_input_returns_no_scores(spark):
    assert score_quality(documents(spark, [])).collect() == []


def test_quality_scores_query_agrees_with_held_out_labels(spark, sample_dir):
    labelled = queries.quality_scores(spark, sample_dir).join(
        queries.read(spark, sample_dir, "labels"), "doc_id"
    )
    assert np.mean([row.kept == row.quality for row in labelled.collect()]) > 0.97
