"""A small convolutional text classifier (Kim, 2014) over hashed word embeddings.

A word's embedding is the mean of several hashed rows: one for the whole word and one for each of several
prefixes. Inflections of a stem therefore share most rows, and a single hash collision has little effect.
Filters of several widths are convolved over the whole text, and only each filter's top activations are
kept (k-max pooling; Kalchbrenner et al., 2014). This prevents surrounding text from diluting an indicative
phrase, while still letting the network distinguish several weakly indicative words from a single one.

In very long documents, spurious activations from distant sections would accumulate. Texts longer than the
training examples are therefore pooled per passage, and the passage odds are averaged. This follows from Bayes'
rule for one positive passage at an unknown position, so longer texts require stronger evidence.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsmith.functions.draws import splitmix64_mix
from foldsmith.llm.arrays import (
    TokenisedTexts,
    unflatten_bytes,
    enumerate_runs,
    flatten_bytes,
    hash_strings,
    sizes_to_offsets,
    sigmoid,
)

N_ROWS, N_CHANNELS = 2**19, 8
STEM_LENGTHS = (4, 5, 6, 7)
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
PEAKS_PER_FILTER = 4
WORDS_PER_BLOCK = 2**15

TRAINING_STEPS = 500
BATCH_TEXTS = 32
DENSE_STEP = 0.02
EMBEDDING_STEP = 1.0
WORD_DROPOUT = 0.15
LONG_TEXT_PARTS, LONG_TEXT_WORDS = 256, 10_000
PASSAGE_OVERLAP = 200

# Document frequency at which an embedding row gets half the learning rate. Rarer rows are barely updated.
LR_HALVING_TEXTS = 16

# Prior probability that an embedding row indicates the positive class, and the positive rate of texts with such a row.
TELLING_PRIOR, TELLING_PURITY = 1e-3, 0.97

# Weight of a positive text as evidence for a word when a stronger indicator already explains its label.
EXPLAINED_WEIGHT = 0.5

_WIDTHS = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_FILTER_MASK = (np.arange(_MAX_FILTER_WIDTH) < _WIDTHS[:, None])[:, :, None]
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)


def hash_words(texts: pa.Array) -> tuple[TokenisedTexts, np.ndarray]:
    """Return lowercased words, split on whitespace and punctuation, and each distinct word's embedding row indices."""
    data, offsets = flatten_bytes(texts)
    words = TokenisedTexts.split(
        unflatten_bytes(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.large_string())
    )
    words = words._replace(
        vocabulary=pc.utf8_trim(pc.utf8_lower(words.vocabulary), "¡¿«»‘’‚“”„…–—")
    )
    code_points, offsets = words.spelling()
    code_points = np.append(code_points, np.uint32(0))
    hashes = [hash_strings(words.vocabulary)]
    stem_hash = np.uint64(1)
    for position in range(max(STEM_LENGTHS)):
        indices = offsets[:-1] + position
        stem_hash = splitmix64_mix(
            stem_hash
            + code_points[np.where(indices < offsets[1:], indices, -1)].astype(
                np.uint64
            )
        )
        if position + 1 in STEM_LENGTHS:
            hashes.append(stem_hash)
    return words, (np.stack(hashes) % np.uint64(N_ROWS)).astype(np.int32)


@dataclass
class TextCnn:
    """A binary text CNN. ``filters`` is indexed by (filter, word, channel), and ``head[-1]`` is the output bias."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        positive_share: float,
        seed: int = 0,
    ) -> TextCnn:
        """Train with class-balanced batches on texts encoded as embedding row indices.

        The output bias is then adjusted to the true class prior, ``positive_share``. If either class is missing,
        every score equals that prior.
        """
        rng = np.random.default_rng(seed)
        model = cls(
            rng.standard_normal((N_ROWS, N_CHANNELS), np.float32) * np.float32(0.02),
            rng.standard_normal(
                (len(_WIDTHS), _MAX_FILTER_WIDTH, N_CHANNELS), np.float32
            )
            * np.float32(0.3)
            * _FILTER_MASK,
            np.zeros(len(_WIDTHS), np.float32),
            np.zeros(PEAKS_PER_FILTER * len(_WIDTHS) + 1, np.float32),
        )
        classes = [np.flatnonzero(labels == label) for label in (0, 1)]
        if all(map(len, classes)):
            counts = np.zeros((2, N_ROWS))
            for rows, label in zip(texts, labels):
                counts[label, rows.ravel()] += 1
            model.embeddings[:, 0] = _positive_indicator_probs(
                counts, [texts[i] for i in classes[1]]
            )
            model.filters[::FILTERS_PER_WIDTH, 0, 0] = 1
            model._train(texts, classes, counts.sum(axis=0), rng)
        model.head[-1] += np.log(positive_share / (1 - positive_share))
        return model

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        words, rows = hash_words(texts)
        vectors = self._embed(rows)
        n_passages = np.maximum(
            1, -((PASSAGE_OVERLAP - words.sizes) // LONG_TEXT_WORDS)
        )
        text_no, passage_no = enumerate_runs(n_passages)
        starts = words.offsets[text_no] + passage_no * LONG_TEXT_WORDS
        ends = np.minimum(
            starts + LONG_TEXT_WORDS + PASSAGE_OVERLAP, words.offsets[text_no + 1]
        )
        peaks = [
            self._strongest(vectors, words.codes[start:end])[0]
            for start, end in zip(starts, ends)
        ]
        log_sum_odds = np.logaddexp.reduceat(
            self._output(np.array(peaks))[1], sizes_to_offsets(n_passages)[:-1]
        )
        return sigmoid(log_sum_odds - np.log(n_passages))

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        """Return the word embeddings, followed by a zero vector for end-of-text padding."""
        vectors = np.zeros((rows.shape[1] + 1, N_CHANNELS), np.float32)
        for indices in rows:
            vectors[:-1] += self.embeddings.take(indices, axis=0)
        return vectors / len(rows)

    def _strongest(
        self, vectors: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k activations on ``vectors[codes]`` and the word codes that produced them."""
        codes = np.concatenate(
            [codes, np.full(_MAX_FILTER_WIDTH - 1 + PEAKS_PER_FILTER, -1)]
        )
        peaks, positions = [], []
        for start in range(0, len(codes) - _MAX_FILTER_WIDTH + 1, WORDS_PER_BLOCK):
            block = vectors.take(
                codes[start : start + WORDS_PER_BLOCK + _MAX_FILTER_WIDTH - 1], axis=0
            )
            windows = np.hstack(
                [
                    block[offset : len(block) - _MAX_FILTER_WIDTH + 1 + offset]
                    for offset in range(_MAX_FILTER_WIDTH)
                ]
            )
            block_peaks, indices = _pop_top_k(
                self.filters.reshape(len(_WIDTHS), -1) @ windows.T
            )
            peaks.append(block_peaks)
            positions.append(start + indices)
        peaks, indices = _pop_top_k(np.hstack(peaks))
        return (
            peaks,
            codes[
                np.take_along_axis(np.hstack(positions), indices, axis=1)[:, :, None]
                + np.arange(_MAX_FILTER_WIDTH)
            ],
        )

    def _output(self, peaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the pooled activations after bias and ReLU, and the output logits."""
        pooled = np.maximum(peaks + self.filter_bias[:, None], 0).reshape(
            len(peaks), -1
        )
        return (
            pooled,
            (pooled * self.head[:-1]).sum(axis=1, dtype=np.float64) + self.head[-1],
        )

    def _train(
        self,
        texts: Sequence[np.ndarray],
        classes: list[np.ndarray],
        doc_freq: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train dense weights with Adam and embeddings with SGD, damping updates to rare rows to avoid overfitting."""
        row_lrs = (
            EMBEDDING_STEP * doc_freq**2 / (doc_freq**2 + LR_HALVING_TEXTS**2)
        ).astype(np.float32)
        dense_params = (self.filters, self.filter_bias, self.head)
        labels = np.repeat([0, 1], BATCH_TEXTS // 2)
        moments = [
            (np.zeros_like(weights), np.zeros_like(weights)) for weights in dense_params
        ]
        for step in range(1, TRAINING_STEPS + 1):
            batch = [
                texts[i]
                for class_indices in classes
                for i in rng.choice(class_indices, BATCH_TEXTS // 2)
            ]
            negative_text = _concat_negative_texts(texts, classes[0], rng)
            batch[0], batch[-1] = np.hstack([batch[0], negative_text]), np.hstack(
                [batch[-1], negative_text]
            )
            batch = [
                rows[:, rng.random(rows.shape[1]) >= WORD_DROPOUT] for rows in batch
            ]
            dense_grads, rows, row_grads = self.gradients(batch, labels)
            lr_scale = min(1, 2 - 2 * step / TRAINING_STEPS)
            np.subtract.at(
                self.embeddings, rows, lr_scale * row_lrs[rows, None] * row_grads
            )
            for weights, grad, (m, v) in zip(dense_params, dense_grads, moments):
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                weights -= (
                    lr_scale
                    * DENSE_STEP
                    * m
                    / (1 - 0.9**step)
                    / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
                )

    def gradients(
        self, batch: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients for the three dense arrays, the embedding row indices used, and their gradients.
        """
        peaks = []
        windows = []
        used_rows = []
        is_word = []
        for rows in batch:
            vectors = self._embed(rows)
            text_peaks, word_indices = self._strongest(
                vectors, np.arange(rows.shape[1])
            )
            peaks.append(text_peaks)
            windows.append(vectors[word_indices])
            is_word.append(word_indices >= 0)
            used_rows.append(rows[:, word_indices[word_indices >= 0]])
        pooled, logits = self._output(np.array(peaks))
        logit_grads = ((sigmoid(logits) - labels) / len(batch)).astype(np.float32)
        peak_grads = (logit_grads[:, None] * self.head[:-1] * (pooled > 0)).reshape(
            len(batch), -1, PEAKS_PER_FILTER
        )
        filter_grads = (
            np.einsum("tfp,tfpwc->fwc", peak_grads, np.array(windows)) * _FILTER_MASK
        )
        rows = np.hstack(used_rows)
        row_grads = (peak_grads[..., None, None] * self.filters[:, None])[
            np.array(is_word)
        ] / len(rows)
        return (
            [
                filter_grads,
                peak_grads.sum(axis=(0, 2)),
                np.append(logit_grads @ pooled, logit_grads.sum()),
            ],
            rows,
            row_grads,
        )


def _pop_top_k(activations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's top-k values in descending order and their indices, setting them to ``-inf`` in the input."""
    row_indices = np.arange(len(activations))
    shape = (len(activations), PEAKS_PER_FILTER)
    values = np.empty(shape, np.float32)
    indices = np.empty(shape, np.int64)
    for rank in range(PEAKS_PER_FILTER):
        indices[:, rank] = max_indices = activations.argmax(axis=1)
        values[:, rank] = activations[row_indices, max_indices]
        activations[row_indices, max_indices] = -np.inf
    return values, indices


def _concat_negative_texts(
    texts: Sequence[np.ndarray], negative_indices: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Concatenate randomly sampled negative texts.

    The result is appended to one example of each class so the model learns that length alone is not predictive.
    """
    sampled = [texts[i] for i in rng.choice(negative_indices, LONG_TEXT_PARTS)]
    return np.hstack(
        sampled[
            : 1
            + np.searchsorted(
                np.cumsum([rows.shape[1] for rows in sampled]), LONG_TEXT_WORDS
            )
        ]
    )


def _positive_indicator_probs(
    counts: np.ndarray, positives: Sequence[np.ndarray]
) -> np.ndarray:
    """Estimate each embedding row's probability of indicating a positive text, from per-class document ``counts``.

    This initialises one embedding channel. With random initialisation, max pooling would pass gradients only to
    the few words that happen to activate most, and the model would memorise a few dozen positive texts.

    Some rare words appear only in positive texts by chance, and any long text contains a few of them. Because
    they co-occur with a stronger indicator in those positive texts, a second pass down-weights that evidence.
    """
    base_rates = (counts.sum(axis=1) + 1) / (counts.sum() + 2)
    log_likelihood_ratios = np.log(
        np.array([1 - TELLING_PURITY, TELLING_PURITY]) / base_rates
    )
    log_odds = np.log(TELLING_PRIOR) + log_likelihood_ratios @ counts
    explained_counts = np.zeros(N_ROWS)
    for rows in filter(np.size, positives):
        word_log_odds = log_odds[rows].max(axis=0)
        weaker_rows = np.setdiff1d(rows, rows[:, word_log_odds == word_log_odds.max()])
        explained_counts[weaker_rows] += sigmoid(word_log_odds.max())
    return sigmoid(
        log_odds - (1 - EXPLAINED_WEIGHT) * log_likelihood_ratios[1] * explained_counts
    )
