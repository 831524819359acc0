"""Detect licence notices in documents using a positional index of rare words. Uses only Spark SQL.

A first pass computes the document frequency of each template word. Each template is then indexed by
its anchor, the key-phrase word with the highest IDF, with all word offsets relative to that anchor.
The scan looks up only the anchors in a document, intersects their postings with the surrounding
words, and verifies the key phrases. No text is shuffled, and a document without an anchor costs
only a single split.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_intersect,
    array_remove,
    arrays_overlap,
    col,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import frames
from foldsmith.llm.licence_templates import COMMON_LICENCES, LicenceTemplate

# All ASCII characters except digits and lowercase letters. Any other character is part of a word.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# The only non-ASCII character that lowercases to an ASCII letter, and its replacement.
KELVIN_SIGN, STAND_IN = "\u212a", "\ufffd"

# IDF weights are scaled to integers so that a complete match scores exactly 1.
IDF_SCALE = 1000

_POSTING_SCHEMA = "struct<word: string, offset: int, weight: long>"
_INDEX_SCHEMA = f"""map<string, array<struct<template_no: int, label: string, postings: array<{_POSTING_SCHEMA}>, total: long,
                                     phrases: array<struct<slack: int, postings: array<{_POSTING_SCHEMA}>>>>>>"""


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = COMMON_LICENCES,
    min_score: float = 0.5,
    slack: int = 3,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, licence ``matches``, sorted distinct ``labels`` and best ``score``.

    Each match has a ``template_no``, a ``label``, the template's implied ``start`` word position and a
    ``score``: the IDF-weighted fraction of template words found within ``slack`` words of their expected
    positions. Overlapping matches are all reported. Text with no matches, including empty or null text,
    scores 0. Duplicate rows and rows with null ids are scanned normally.
    """
    index = _build_index(templates, compute_idf_weights(docs, templates), slack)
    matches = frames.let(
        col("words"), lambda words: _match_templates(words, index, min_score, slack)
    )
    return (
        docs.select(frames.doc_id(), _tokenise_document().alias("words"))
        .select(
            "doc_id",
            size("words").cast("long").alias("n_words"),
            matches.alias("matches"),
        )
        .selectExpr(
            "*",
            "array_sort(array_distinct(matches.label)) AS labels",
            "coalesce(array_max(matches.score), 0) AS score",
        )
    )


def compute_idf_weights(
    docs: DataFrame, templates: Sequence[LicenceTemplate]
) -> dict[str, int]:
    """Compute the smoothed inverse document frequency of each template word, scaled by ``IDF_SCALE``."""
    vocabulary = sorted(
        {word for template in templates for word in _tokenise_notice(template.notice)}
    )
    if not vocabulary:
        raise InvalidParametersError("a licence scan needs at least one template")
    # Append an empty-string sentinel to every document to get the document count in the same pass.
    doc_terms = array_append(array_intersect(_tokenise_document(), lit(vocabulary)), "")
    doc_freqs = dict(
        docs.select(explode(doc_terms).alias("word")).groupBy("word").count().collect()
    )
    idf = {
        word: 1 + math.log((1 + doc_freqs.get("", 0)) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }
    return {word: round(IDF_SCALE * value) for word, value in idf.items()}


def _match_templates(
    words: Column, index: Mapping[str, list[dict]], min_score: float, slack: int
) -> Column:
    """Match each template at every occurrence of its anchor word."""
    anchor_positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(*index), pos))
    )
    index_map = from_json(lit(json.dumps(index)), _INDEX_SCHEMA)

    def find_matches_at(anchor_pos: Column) -> Column:
        def matches_posting(posting: Column, shift: Column) -> Column:
            return get(words, anchor_pos + shift + posting["offset"]).eqNullSafe(
                posting["word"]
            )

        def has_phrase(phrase: Column) -> Column:
            shifts = sequence(-phrase["slack"], phrase["slack"])
            return exists(
                shifts,
                lambda shift: forall(
                    phrase["postings"], lambda posting: matches_posting(posting, shift)
                ),
            )

        def add_weight(acc: Column, posting: Column) -> Column:
            is_within_slack = exists(
                lit(list(range(-slack, slack + 1))),
                lambda shift: matches_posting(posting, shift),
            )
            return acc + when(is_within_slack, posting["weight"]).otherwise(0)

        def build_match(entry: Column) -> Column:
            start = greatest(lit(0), anchor_pos + entry["postings"][0]["offset"]).cast(
                "long"
            )
            score = (
                aggregate(entry["postings"], lit(0).cast("long"), add_weight)
                / entry["total"]
            )
            fields = {
                "template_no": entry["template_no"],
                "label": entry["label"],
                "start": start,
                "score": score,
            }
            return struct(*(value.alias(name) for name, value in fields.items()))

        verified_entries = F.filter(
            index_map[words[anchor_pos]],
            lambda entry: forall(entry["phrases"], has_phrase),
        )
        return F.filter(
            transform(verified_entries, build_match),
            lambda match: match["score"] >= min_score,
        )

    has_anchor = arrays_overlap(words, lit(sorted(index)))
    return when(
        has_anchor, flatten(transform(anchor_positions, find_matches_at))
    ).otherwise(array())


def _tokenise_document() -> Column:
    """Split the document text into lowercase words.

    ``lower`` is much faster than ``translate``. Replacing the Kelvin sign first ensures that only A-Z can
    lowercase to the letters of an ASCII word.
    """
    lowercase_text = lower(replace(frames.text(), lit(KELVIN_SIGN), lit(STAND_IN)))
    return array_remove(split(lowercase_text, SEPARATOR_PATTERN), "")


def _tokenise_notice(notice: str) -> list[str]:
    return [word for word in re.split(SEPARATOR_PATTERN, notice.lower()) if word]


def _build_index(
    templates: Sequence[LicenceTemplate], weights: Mapping[str, int], slack: int
) -> dict[str, list[dict]]:
    """Index each template by its rarest key-phrase word. Matches require all key phrases, so none are missed."""
    index: dict[str, list[dict]] = {}
    for template_no, template in enumerate(templates):
        words: list[str] = []
        key_phrases: list[range] = []
        for segment_no, segment in enumerate(
            map(_tokenise_notice, re.split(r"[\[\]]", template.notice))
        ):
            if segment_no % 2 and segment:
                key_phrases.append(range(len(words), len(words) + len(segment)))
            words += segment
        if not key_phrases:
            raise InvalidParametersError(
                f"{template} has no key phrase in square brackets"
            )

        anchor_pos = max(
            (pos for phrase in key_phrases for pos in phrase),
            key=lambda pos: weights[words[pos]],
        )
        postings = [
            {"word": word, "offset": pos - anchor_pos, "weight": weights[word]}
            for pos, word in enumerate(words)
        ]
        phrases = [
            {
                "slack": 0 if anchor_pos in phrase else slack,
                "postings": postings[phrase.start : phrase.stop],
            }
            for phrase in key_phrases
        ]
        total_weight = sum(weights[word] for word in words)
        entry = dict(
            template_no=template_no,
            label=template.label,
            postings=postings,
            total=total_weight,
            phrases=phrases,
        )
        index.setdefault(words[anchor_pos], []).append(entry)
    return index
