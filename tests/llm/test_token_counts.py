import pandas as pd
import pytest

from foldsmith.llm import queries
from foldsmith.llm.token_counts import count_tokens
from foldsmith.llm.tokenizing import Tokenizer
from tests.llm.made_corpus import (
    documents,
    sort_rows,
    library_encoder,
    make_edge_case_rows,
    collect_sorted_rows,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def expected_counts(rows, tokenizer_name):
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    return sort_rows(
        (doc_id, len(text.encode()), len(library_encoder(tokenizer_name)(text)))
        for doc_id, text in texts
    )


@pytest.fixture
def entries_added(spark, tmp_path):
    """Provide a helper that counts tokens using a shared cache, checks the counts and returns the cache miss count."""

    def count_cache_entries():
        return sum(len(pd.read_parquet(batch)) for batch in tmp_path.glob("*/batch-*"))

    def run(rows, tokenizer_name):
        entries_before = count_cache_entries()
        counts = count_tokens(
            documents(spark, rows), Tokenizer.read(tokenizer_name), str(tmp_path)
        )
        assert collect_sorted_rows(counts) == expected_counts(rows, tokenizer_name)
        return count_cache_entries() - entries_before

    return run


def test_only_distinct_cache_misses_are_encoded(entries_added):
    rows = [
        (1, "one two"),
        (2, "one \n\t two"),
        (3, "<|endoftext|>"),
        (4, "<|ENDOFTEXT|>"),
    ]
    assert entries_added(rows, WORDS) == 3
    assert entries_added(rows, WORDS) == 0
    assert entries_added([*rows, (5, "one\ntwo"), (6, "three")], WORDS) == 1
    assert entries_added(rows, BYTES) == 4


def test_handles_edge_case_rows_and_many_duplicates(entries_added, large_plans):
    rows = [
        *make_edge_case_rows(),
        *((n, "the same") for n in range(200)),
        *[(None, "no id")] * 100,
    ]
    assert entries_added(rows, PIECES) == len({text or "" for _, text, *_ in rows})


def test_empty_input_returns_no_counts(entries_added):
    assert entries_added([], WORDS) == 0


def test_token_counts_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = expected_counts(
        queries.read(spark, sample_dir, "documents").collect(), WORDS
    )
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == sort_rows(
        (*row, row[2] > 2048) for row in expected
    )
