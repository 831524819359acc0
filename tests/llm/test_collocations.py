import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import collocations, pair_tiles, queries
from foldsmith.llm.collocations import PhraseSettings, mine_phrases, get_top_phrases
from foldsmith.llm.pair_tiles import TileCounts
from tests.llm.made_corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)


def extract_ngrams(words: tuple, max_length: int) -> list[tuple]:
    return [
        words[start : start + n]
        for n in range(1, max_length + 1)
        for start in range(len(words) - n + 1)
    ]


def brute_force_collocations(
    texts, min_count: int, top_k: int, max_words: int = 4
) -> list[tuple]:
    """Compute the expected top collocations per language from ``(text, lang)`` pairs."""
    counts_by_lang, result = defaultdict(Counter), []
    for text, lang in texts:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                extract_ngrams(words, max_words)
            )
    for lang, counts in counts_by_lang.items():
        n_words = sum(count for words, count in counts.items() if len(words) == 1)
        rows = []
        candidates = {
            words
            for words, count in counts.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            ngram
            for candidate in candidates
            for ngram in extract_ngrams(candidate, len(candidate) - 1)
            if 100 * counts[candidate] >= 80 * counts[ngram]
        }
        for words in candidates - subsumed:
            splits = [
                (k, counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left_count, right_count = min(
                (2000000 * counts[words] // sum(split[1:]), *split) for split in splits
            )
            rows.append(
                (-score, -counts[words], b" ".join(words), left_count, right_count)
            )
        for rank, (score, neg_count, phrase, left_count, right_count) in enumerate(
            sorted(rows)[:top_k], 1
        ):
            result.append(
                (
                    lang,
                    rank,
                    phrase.decode(),
                    -neg_count,
                    left_count,
                    right_count,
                    n_words,
                    -score,
                )
            )
    return sort_rows(result)


def corpus() -> list[tuple]:
    rows = [
        (n, generate_text(n, 150), "a", ["en", "de", None, "und", "e n"][n % 5])
        for n in range(60)
    ]
    rows += [
        (
            100 + n,
            f"ÉCOLE Normale\tsupérieure {n} 😀 ￿; no\vphrase\x00 x\xa0y z",
            "a",
            "fr",
        )
        for n in range(5)
    ]
    rows += [
        (200, "ha " * 50, "a", ""),
        (201, "new york city. " * 8 + "New York! " * 2 + "york city, " * 3, "a", "fr"),
    ]
    return (
        rows
        + [(300 + n, generate_text("copied", 30), "a", "de") for n in range(30)]
        + make_edge_case_rows()
    )


def test_dense_and_sparse_tile_counts_are_exact(monkeypatch):
    monkeypatch.setattr(pair_tiles, "PAIRS_PER_STEP", 1000)
    left, right = np.random.default_rng(0).zipf(1.1, (2, 900_000)) % 2**39
    partial_counts = [
        TileCounts.of_pairs(left[start::3], right[start::3]) for start in range(3)
    ]
    total = TileCounts.total(partial_counts)
    assert (
        total.tiles == 0
    ).sum() * pair_tiles.CELLS_PER_ENTRY > pair_tiles.CELLS_PER_TILE and total.counts.sum() == len(
        left
    )
    actual = zip(zip(*(side.tolist() for side in total.pairs())), total.counts.tolist())
    assert dict(actual) == Counter(zip(left.tolist(), right.tolist()))


def test_phrases_match_hand_computed_example(spark):
    """``a b`` is subsumed at exactly 80%, but ``b c`` is not. The second split of ``a b c`` has the lower score."""
    docs_df = documents(spark, [(1, "A b c. " * 4 + "a b, b c; b c\nc")])
    assert collect_sorted_rows(
        get_top_phrases(mine_phrases(docs_df, PhraseSettings(min_count=4)), 10)
    ) == [
        ("en", 1, "b c", 6, 7, 7, 19, 857142),
        ("en", 2, "a b c", 4, 5, 7, 19, 666666),
    ]


def test_edge_cases_match_brute_force(spark):
    result_df = get_top_phrases(
        mine_phrases(documents(spark, corpus()), PhraseSettings(min_count=3)), 300
    )
    assert collect_sorted_rows(result_df) == brute_force_collocations(
        [(row[1], row[3]) for row in corpus()], 3, 300
    )


def test_matches_brute_force_beyond_broadcast_limit_with_tree_aggregation(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(collocations, "HEAD_BYTES", 300)
    monkeypatch.setattr(pair_tiles, "PAIRS_PER_STEP", 5000)
    monkeypatch.setattr(pair_tiles, "PAIRS_PER_LANE", 2000)
    monkeypatch.setattr(pair_tiles, "FAN_IN", 3)
    result_df = get_top_phrases(
        mine_phrases(
            documents(spark, corpus()), PhraseSettings(min_count=3, max_words=3)
        ),
        10**6,
    )
    assert collect_sorted_rows(result_df) == brute_force_collocations(
        [(row[1], row[3]) for row in corpus()], 3, 10**6, max_words=3
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " .")], [(1, "alone. " * 40)]])
def test_returns_empty_result_without_phrases(spark, rows):
    result_df = get_top_phrases(
        mine_phrases(documents(spark, rows), PhraseSettings(max_words=3)), 5
    )
    assert result_df.collect() == [] and result_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
    ]


def test_rejects_max_words_below_two():
    with pytest.raises(InvalidParametersError):
        PhraseSettings(max_words=1)


def test_job_matches_brute_force_on_sample_documents(spark, larger_dir):
    result_df = queries.phrase_collocations(spark, larger_dir)
    expected = brute_force_collocations(
        queries.read(spark, larger_dir, "documents").select("text", "lang").collect(),
        30,
        2000,
    )
    assert collect_sorted_rows(result_df) == expected != [] and {
        dtype for _, dtype in result_df.dtypes
    } == {"string", "bigint"}
