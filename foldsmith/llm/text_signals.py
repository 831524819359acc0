"""Feature extraction for the quality classifier: heuristic text signals and hashed features."""

from __future__ import annotations

import unicodedata
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foldsmith.functions.draws import splitmix64_mix
from foldsmith.llm.arrays import (
    TokenisedTexts,
    enumerate_runs,
    hash_strings,
    sizes_to_offsets,
    sum_runs,
)

N_FEATURES = 2**18

# Smoothing term added to each text's word count, so very short texts provide only weak evidence.
NEUTRAL_WORDS = 8

SMALL, CAPITAL, DIGIT, PUNCTUATION, SYMBOL = range(5)

# Standard sentence punctuation. Any other non-alphanumeric character is classified as a symbol.
SENTENCE_MARKS = ".,;:!?'\"()-‐–—…‘’‚“”„«»¡¿。、，！？"

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as be by are this from have
    der die das und ist zu den von mit sich des auf für nicht ein eine dem im als
    le la les de un une et est en du que qui dans pour pas par au avec sur
    el los las y una por con no del se su para al lo es
""".split()

# All code points at or above this value are ideographs or unassigned.
_CLASSIFIED_CODE_POINTS = 0x20001


class TextView:
    """Feature extractor for a batch of texts. Each distinct word is analysed only once."""

    def __init__(self, texts: pa.Array):
        self.words = TokenisedTexts.split(texts)
        code_points, self._spelling_offsets = self.words.spelling()
        self._classes = _character_classes().take(code_points, mode="clip")

    def signals(self) -> dict[str, np.ndarray]:
        """Compute quality signals for each text, mostly as fractions of its word or character count."""
        lower, upper, digits, punctuation, symbols = (
            sum_runs(self._classes == char_class, self._spelling_offsets, np.int32)
            for char_class in range(5)
        )
        letters = lower + upper
        non_alnum = punctuation + symbols
        is_function_word = pc.is_in(
            pc.utf8_lower(self.words.vocabulary), pa.array(FUNCTION_WORDS)
        )
        n_words = np.maximum(self.words.sizes, 1)
        n_chars = np.maximum(self._total(letters + digits + non_alnum), 1)
        return {
            "marks": self._total(non_alnum) / n_chars,
            "symbol_words": self._total(symbols > 0) / n_words,
            "capitals": self._total(upper) / n_chars,
            "odd_words": self._total(
                (letters == 0) | (symbols > 0) | (punctuation > 1) | (upper > 2)
            )
            / n_words,
            "word_length": n_chars / n_words,
            "content_words": 1
            - self._total(is_function_word.to_numpy(zero_copy_only=False)) / n_words,
            "stutter": sum_runs(self._stutters, self.words.offsets) / n_words,
            "repeated_phrases": sum_runs(self._repeats(3), self.words.offsets)
            / n_words,
            "monotony": np.sqrt(n_words)
            / (n_words - sum_runs(self._repeats(1), self.words.offsets)),
        }

    def features(self) -> np.ndarray:
        """Return four hashed feature indices per word: the word, its shape, the shape bigram, and repetition flags."""
        shapes = self._shapes()[self.words.codes]
        feature_hashes = [
            hash_strings(self.words.vocabulary)[self.words.codes],
            shapes,
            splitmix64_mix(shapes + np.uint64(3) * self._before(shapes, 0)),
            splitmix64_mix(np.arange(1, 5, dtype=np.uint64))[
                2 * self._stutters + self._repeats(3)
            ],
        ]
        return np.stack(
            [
                (hashes & np.uint64(N_FEATURES - 1)).astype(np.int32)
                for hashes in feature_hashes
            ]
        )

    @property
    def word_shares(self) -> np.ndarray:
        """The per-word weight for each text: the reciprocal of its smoothed word count."""
        return 1 / (self.words.sizes + NEUTRAL_WORDS)

    def _total(self, vocab_values: np.ndarray) -> np.ndarray:
        return sum_runs(vocab_values[self.words.codes], self.words.offsets)

    def _before(self, word_values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag the values by one word within each text, using ``fill_value`` for the first word."""
        shifted = np.roll(word_values, 1)
        shifted[self.words.offsets[:-1][self.words.sizes > 0]] = fill_value
        return shifted

    def _shapes(self) -> np.ndarray:
        """Hash each distinct word's character class sequence, collapsing runs of the same letter or digit class."""
        keep_mask = (self._classes != np.roll(self._classes, 1)) | (
            self._classes >= PUNCTUATION
        )
        keep_mask[self._spelling_offsets[:-1]] = True
        sizes = sum_runs(keep_mask, self._spelling_offsets, np.int64)
        positional_codes = (
            8 * enumerate_runs(sizes)[1] + self._classes[keep_mask] + 8
        ).astype(np.uint64)
        return sum_runs(
            splitmix64_mix(positional_codes), sizes_to_offsets(sizes), np.uint64
        )

    @cached_property
    def _stutters(self) -> np.ndarray:
        return self.words.codes == self._before(self.words.codes, -1)

    def _repeats(self, ngram_size: int) -> np.ndarray:
        """Return whether the n-gram ending at each word already occurred in the same text."""
        keys = self.words.owners.astype(np.uint64)
        codes = self.words.codes
        for _ in range(ngram_size):
            keys = splitmix64_mix(keys) + codes.astype(np.uint64)
            codes = self._before(codes, -1)
        # Dictionary indices are assigned in order of first occurrence.
        ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
        return ngram_ids <= self._before(np.maximum.accumulate(ngram_ids), -1)


@cache
def _character_classes() -> np.ndarray:
    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category[0] in "LM":
            return CAPITAL if category == "Lu" else SMALL
        return (
            DIGIT
            if category[0] == "N"
            else PUNCTUATION if character in SENTENCE_MARKS else SYMBOL
        )

    return np.fromiter(
        map(classify, map(chr, range(_CLASSIFIED_CODE_POINTS))), np.uint8
    )
