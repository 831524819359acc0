import math
import random
import re
from collections import Counter

import pytest

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import queries
from foldsmith.llm.licence_templates import COMMON_LICENCES, LicenceTemplate
from foldsmith.llm.licences import scan_licences, compute_idf_weights
from tests.llm.made_corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    get_query_plan,
    generate_text,
    collect_sorted_rows,
)

PHRASES = {
    b"under the mit license": "mit",
    b"apache license version 2": "apache-2",
    b"cc by nc": "cc-by-nc",
}


def compute_expected_base_result(doc_id, text):
    words = re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_scan_matches_naive_search(spark, sample_dir, tmp_path):
    edge_case_texts = [
        "CC cc-BY_nc; cc by nc cc by nc nc",
        "...UNDER\nthe `MIT` License",
        "under the mit licensed, under the MİT license, éunder the mit license, the mit license under",
        "Apache License, Version 2.0 apache license version 20 cc\xa0by nc cc by",
        generate_text(1, 30_000) + " cc by nc",
    ]
    sample = (
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = [*enumerate(edge_case_texts, 5000), *make_edge_case_rows(), *sample]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    result = queries.licence_scan(spark, str(tmp_path)).collect()
    assert sort_rows(row[:6] for row in result) == sort_rows(
        compute_expected_base_result(*row[:2]) for row in rows
    )
    for row in result:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0.5 <= row.score <= 1 if row.labels else row.score == 0


def tokenize_words(text):
    return re.findall("[a-z0-9]+", text.lower())


def brute_force_matches(words, weight_fn, max_shift=3):
    """Try each template at each position, without an index. The phrase with its rarest keyword must align exactly."""

    def matches_at(phrase, position):
        return position >= 0 and words[position : position + len(phrase)] == phrase

    def matches_near(phrase, position):
        return any(
            matches_at(phrase, position + shift)
            for shift in range(-max_shift, max_shift + 1)
        )

    for template_no, (_, notice) in enumerate(COMMON_LICENCES):
        notice_words, brackets = tokenize_words(notice), re.finditer(
            r"\[(.*?)\]", notice
        )
        phrases = [
            (len(tokenize_words(notice[: match.start()])), tokenize_words(match[1]))
            for match in brackets
        ]
        anchor_offset, anchor = max(
            phrases, key=lambda entry: max(map(weight_fn, entry[1]))
        )
        for start in range(-len(notice_words), len(words)):
            if matches_at(anchor, start + anchor_offset) and all(
                matches_near(phrase, start + i) for i, phrase in phrases
            ):
                matched_weight = sum(
                    weight_fn(w)
                    for i, w in enumerate(notice_words)
                    if matches_near([w], start + i)
                )
                if (score := matched_weight / sum(map(weight_fn, notice_words))) >= 0.5:
                    yield template_no, max(0, start), score


def perturb_notice(notice, rng):
    """Build a synthetic variant of a notice by randomly deleting, replacing and inserting words."""
    edits = (
        rng.choices([[word], [], ["other"], [word, "the", "said"]], [22, 1, 1, 2])
        for word in notice.split()
    )
    return " ".join(word for (edit,) in edits for word in edit)


def test_scan_matches_brute_force_on_perturbed_notices(spark):
    rng = random.Random(0)
    notices = [template.notice for template in COMMON_LICENCES]
    texts = [
        " ".join(
            perturb_notice(notice, rng) for notice in rng.sample(notices, 1 + n % 3)
        )
        for n in range(240)
    ]
    doc_freq = Counter(word for text in texts for word in set(tokenize_words(text)))

    def idf_weight(word):
        return round(1000 * (1 + math.log((1 + len(texts)) / (1 + doc_freq[word]))))

    scanned = scan_licences(documents(spark, list(enumerate(texts)))).collect()
    for row in scanned:
        expected = sorted(
            brute_force_matches(tokenize_words(texts[row.doc_id]), idf_weight)
        )
        assert (
            sorted(
                (match.template_no, match.start, match.score) for match in row.matches
            )
            == expected
        )
        assert row.labels == sorted(
            {COMMON_LICENCES[template_no].label for template_no, *_ in expected}
        )
    outcomes = Counter(
        row.score if row.score in (0, 1) else "partial" for row in scanned
    )
    assert len(outcomes) == 3 and min(outcomes.values()) > 10


def test_each_template_notice_matches_only_its_own_licence(spark):
    rows = [
        (n, f"{generate_text(n, 20)} {template.notice} {generate_text(-n, 20)}")
        for n, template in enumerate(COMMON_LICENCES)
    ]
    for row in scan_licences(documents(spark, rows)).collect():
        assert (row.labels, row.score) == ([COMMON_LICENCES[row.doc_id].label], 1)
        assert (row.doc_id, 20) in {
            (match.template_no, match.start) for match in row.matches
        }


def test_allows_rewording_but_requires_exact_key_phrases(spark):
    expected = {
        "Licensed to you under the Apache License (the 'License'), Version 2.0": [
            "apache-2"
        ],
        "Distributed under GNU General Public License version 3 or later": ["gpl-3"],
        "licensed under the GNU General Public License, version 1": [],
        "licensed under the GNU Public General License, version 3": [],
        f"the GNU General Public License {generate_text(0, 30)} version 3": [],
        "Sie fuhr mit dem Apache, all rights are reserved": [],
    }
    scanned = scan_licences(documents(spark, list(enumerate(expected))))
    assert collect_sorted_rows(scanned, "doc_id", "labels") == list(
        enumerate(expected.values())
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange|from_json", get_query_plan(scanned)
    )


def test_idf_weight_decreases_with_document_frequency(spark):
    docs = documents(spark, [(1, "mit mit mit"), (2, "mit license"), (3, None)])
    weights = compute_idf_weights(docs, [LicenceTemplate("mit", "[the mit license]")])
    assert weights["mit"] < weights["license"] < weights["the"]


def test_handles_empty_input_and_rejects_template_without_key_phrase(spark):
    assert scan_licences(documents(spark, [])).collect() == []
    with pytest.raises(InvalidParametersError, match="key phrase"):
        scan_licences(documents(spark, []), [LicenceTemplate("own", "free for all")])
