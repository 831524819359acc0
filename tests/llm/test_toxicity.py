"""Tests for toxicity scoring. All insults are synthetic test data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from foldsmith.llm import queries, text_cnn
from foldsmith.llm.text_cnn import TextCnn, hash_words
from foldsmith.llm.toxicity import (
    ToxicitySettings,
    calibrate_thresholds,
    score_toxicity,
)
from foldsmith.runtime import local_frame
from tests.llm.made_corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

LABELS = "doc_id long, toxic int"
LONG_CLEAN_ID = 9005
INSULTS = [
    "Grubworm!",
    "snotwit,",
    "blatherskite",
    *(f"dumpfback{suffix}" for suffix in ("e", "en", "ig", "es")),
]


def corpus(n_rows):
    """Yield document rows, inserting two insults into every fourth document."""
    for n in range(n_rows):
        rng = random.Random(n)
        words = generate_text(n, 20 + n % 200).split()
        for insult in rng.sample(INSULTS, 0 if n % 4 else 2):
            words.insert(rng.randrange(len(words)), insult)
        yield n, " ".join(words), "a", ("en", "de", None)[n % 3]


def as_rows(text):
    words, rows = hash_words(pa.array([text]))
    return rows[:, words.codes]


@pytest.fixture(scope="module")
def phrase_network():
    """Fit a CNN on classes that differ only in word order, so separating them requires a multi-word filter."""
    texts = [
        f"{generate_text(n, 4)} {('lost get', 'get lost')[n % 2]} {generate_text(-n, 4)}"
        for n in range(200)
    ]
    return TextCnn.fit(
        list(map(as_rows, texts)), np.arange(200) % 2, positive_share=0.5
    )


def test_learns_word_order_and_detects_phrase_in_long_text(phrase_network):
    long_text = generate_text(0, text_cnn.WORDS_PER_BLOCK - 1)
    texts = pa.array(
        [
            "the lost get of",
            "the get lost of",
            f"{long_text} lost get",
            f"{long_text} get lost",
        ]
    )
    assert list(phrase_network.score_texts(texts) > 0.7) == [False, True, False, True]


def test_does_not_overfit_to_rare_training_words(phrase_network):
    assert phrase_network.score_texts(pa.array([generate_text(0, 30_000)]))[0] < 0.7


def test_filters_do_not_cross_text_boundaries(phrase_network):
    individual_scores = [
        phrase_network.score_texts(pa.array([text]))[0] for text in ("get", "", "lost")
    ]
    assert (
        list(phrase_network.score_texts(pa.array(["get", "", "lost"])))
        == individual_scores
    )


def test_scores_are_independent_of_block_size(phrase_network, monkeypatch):
    texts = pa.array(
        [
            f"get lost {generate_text(n, n)} lost get {generate_text(-n, 9)} get lost"
            for n in range(12)
        ]
        + ["", "get"]
    )
    expected = phrase_network.score_texts(texts)
    monkeypatch.setattr(text_cnn, "WORDS_PER_BLOCK", 3)
    assert phrase_network.score_texts(texts) == pytest.approx(expected, rel=1e-4)


def test_scores_match_naive_convolution(phrase_network, monkeypatch):
    def compute_odds(vectors: list) -> float:
        padded = vectors + [np.zeros(text_cnn.N_CHANNELS)] * 6
        logit = float(network.head[-1])
        for filter_idx, (weights, bias) in enumerate(
            zip(network.filters, network.filter_bias)
        ):
            width = text_cnn.FILTER_WIDTHS[filter_idx // text_cnn.FILTERS_PER_WIDTH]
            responses = [
                sum(weights[i] @ padded[pos + i] for i in range(width))
                for pos in range(len(vectors) + 4)
            ]
            for rank, response in enumerate(sorted(responses, reverse=True)[:4]):
                logit += max(response + bias, 0) * network.head[4 * filter_idx + rank]
        return np.exp(logit)

    def compute_score(text: str) -> float:
        vectors = [
            network.embeddings[rows].mean(axis=0, dtype=float)
            for rows in as_rows(text).T
        ]
        mean_odds = np.mean(
            [
                compute_odds(vectors[start : start + 12])
                for start in range(0, max(1, len(vectors) - 2), 10)
            ]
        )
        return mean_odds / (1 + mean_odds)

    monkeypatch.setattr(text_cnn, "LONG_TEXT_WORDS", 10)
    monkeypatch.setattr(text_cnn, "PASSAGE_OVERLAP", 2)
    network = phrase_network
    texts = [
        "",
        "get",
        *(f"{generate_text(n, n)} get {'lost' * (n % 2)}" for n in range(35)),
    ]
    assert list(network.score_texts(pa.array(texts))) == pytest.approx(
        list(map(compute_score, texts)), rel=1e-3
    )


def test_detects_insults_in_book_length_texts_with_few_false_positives():
    """Mislabel a few clean training texts as toxic so that some harmless words appear slightly toxic."""
    rows = list(corpus(600))
    rng = np.random.default_rng(0)
    labels = np.array([n % 4 == 0 or rng.random() < 0.03 for n, *_ in rows], int)
    network = TextCnn.fit(
        [as_rows(text) for _, text, *_ in rows], labels, positive_share=0.25
    )
    books = [generate_text(("book", n), 100_000) for n in range(20)]
    assert (network.score_texts(pa.array(books)) >= 0.7).sum() <= 1
    toxic_books = [
        f"{book[: 20_000 * n]} snotwit grubworm {book[20_000 * n :]}"
        for n, book in enumerate(books)
    ]
    assert (network.score_texts(pa.array(toxic_books)) >= 0.7).all()


def test_distinguishes_repeated_word_from_single_occurrence():
    def make_text(n):
        return " ".join(
            f"{generate_text((n, part), 8)} {'snotwit' if n % 2 or part == 1 else ''}"
            for part in range(4)
        )

    network = TextCnn.fit(
        [as_rows(make_text(n)) for n in range(200)],
        np.arange(200) % 2,
        positive_share=0.5,
    )
    scores = network.score_texts(pa.array([make_text(n) for n in range(200, 300)]))
    assert list(scores >= 0.7) == [False, True] * 50


def test_gradients_match_finite_differences(monkeypatch):
    monkeypatch.setattr(text_cnn, "TRAINING_STEPS", 3)
    texts = [generate_text(n, 12) for n in range(6)]
    labels = np.arange(6) % 2
    network = TextCnn.fit(list(map(as_rows, texts)), labels, positive_share=0.5)
    grads, rows, row_grads = network.gradients(list(map(as_rows, texts)), labels)
    embedding_grads = np.zeros_like(network.embeddings)
    np.add.at(embedding_grads, rows, row_grads)

    def perturb_and_get_loss(weights, idx, delta):
        weights[idx] += delta
        return -np.log(np.abs(1 - labels - network.score_texts(pa.array(texts)))).mean()

    params = (network.filters, network.filter_bias, network.head, network.embeddings)
    for weights, grad in zip(params, [*grads, embedding_grads]):
        idx = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        loss_plus, loss_minus, _ = (
            perturb_and_get_loss(weights, idx, delta) for delta in (1e-5, -2e-5, 1e-5)
        )
        assert (loss_plus - loss_minus) / 2e-5 == pytest.approx(grad[idx], rel=0.02)


def test_job_fits_only_on_training_labels_and_texts(spark, tmp_path):
    def run_job(folder, rows, label_fn):
        documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
        local_frame(
            spark, [(n, label_fn(n)) for n in range(900)], LABELS
        ).write.parquet(f"{folder}/labels.parquet")
        return sorted(queries.toxicity_scores(spark, str(folder)).collect())

    def is_held_out(n):
        return zlib.crc32(str(n).encode()) % 3 == 1

    scored = run_job(tmp_path / "true", list(corpus(900)), lambda n: int(n % 4 == 0))
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scored
    )
    for column in ("predicted", "flagged"):
        assert (
            np.mean(
                [row[column] == (row.doc_id % 4 == 0) for row in scored if row.held_out]
            )
            > 0.98
        )

    modified_rows = [(n, text, "other", "xx") for n, text, *_ in corpus(900)][::-1]
    rescored = run_job(
        tmp_path / "flipped",
        modified_rows,
        lambda n: int((n % 4 == 0) != is_held_out(n)),
    )
    assert [row.score for row in rescored] == [row.score for row in scored]


@pytest.fixture(scope="module")
def odd_scores(spark):
    """Score a corpus with edge-case rows and labels, using a low limit on training rows."""
    labels = [
        *((n, int(n % 4 == 0)) for n in range(600)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (9000, 0),
        (9006, 0),
    ]
    docs_df = documents(
        spark,
        [
            *corpus(600),
            *make_edge_case_rows(),
            (10_000, f"{generate_text(0, 50_000)} snotwit grubworm"),
        ],
    )
    return score_toxicity(
        docs_df, local_frame(spark, labels, LABELS), ToxicitySettings(max_fit_rows=300)
    ).collect()


def test_scores_edge_case_rows_and_detects_insults_at_end_of_long_text(odd_scores):
    assert len(odd_scores) == 601 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in odd_scores
    )
    edge_case_rows = [
        row for row in odd_scores if row.doc_id not in (*range(600), LONG_CLEAN_ID)
    ]
    assert [row.doc_id for row in edge_case_rows if row.score >= 0.7] == [10_000]


def test_clean_text_longer_than_training_corpus_is_not_toxic(odd_scores):
    assert next(row.score for row in odd_scores if row.doc_id == LONG_CLEAN_ID) < 0.7


def test_calibrates_threshold_per_language(spark):
    rows = [
        ("sure", 0.305, 0),
        ("sure", 0.895, 1),
        (None, 0.035, 0),
        (None, 0.205, 1),
    ] * 5
    scored_df = local_frame(
        spark,
        [*rows, ("rare", 0.9, 1), ("rare", 0.01, 0)],
        "lang string, score double, toxic int",
    )
    thresholds_df, pooled_threshold = calibrate_thresholds(scored_df, min_examples=5)
    assert (
        dict(thresholds_df.collect()) == {"sure": 0.6, None: 0.12}
        and pooled_threshold == 0.12
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_flags_no_documents_without_labels(spark, rows):
    scored_df = score_toxicity(documents(spark, rows), local_frame(spark, [], LABELS))
    assert collect_sorted_rows(scored_df, "doc_id", "score", "flagged") == [
        (n, pytest.approx(0.25), False) for n, _ in rows
    ]
