import re
from collections import Counter, defaultdict
from itertools import permutations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, size

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import queries
from foldsmith.llm.filter_audit import audit_filters, positional_popcount
from foldsmith.runtime import local_frame
from tests.llm.made_corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    collect_sorted_rows,
    split_words,
)


def get_failed_filters(doc_id, text: str, ids_by_text) -> set[str]:
    words = split_words(text)
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
        "E": doc_id is not None
        and any(other is not None and other < doc_id for other in ids_by_text[text]),
    }
    return {name for name, failed in failures.items() if failed}


def brute_force_audit(docs, labels) -> list[tuple]:
    """Compute the expected audit by applying all 120 filter orderings to (doc_id, text, lang) rows."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    ids_by_text = defaultdict(list)
    groups = defaultdict(list)
    rows = []
    shapley = Counter()
    for doc_id, text, _ in docs:
        ids_by_text[text or ""].append(doc_id)
    for doc_id, text, lang in docs:
        groups[lang or ""].append(
            (doc_id, get_failed_filters(doc_id, text or "", ids_by_text))
        )
    for (group, members), order in product(groups.items(), permutations("ABCDE")):
        passed, already_removed = members, []
        for step, name in enumerate(order, 1):
            removed, passed = [doc for doc in passed if name in doc[1]], [
                doc for doc in passed if name not in doc[1]
            ]
            overlap = sum(name in fails for _, fails in already_removed), sum(
                fails == {name} for _, fails in members
            )
            label_counts = (
                sum(doc_id in ids for doc_id, _ in removed)
                for ids in (good_ids, toxic_ids)
            )
            rows.append(
                (
                    group,
                    "".join(order),
                    step,
                    len(passed),
                    len(removed),
                    *overlap,
                    *label_counts,
                )
            )
            shapley[group, name] += len(removed)
            already_removed += removed
    return sort_rows((*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows)


def run_filter_audit(spark, data_dir, rows, labels):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    local_frame(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return queries.filter_interactions(spark, str(data_dir))


@given(st.lists(st.integers(0, 2**32 - 1), max_size=60), st.integers(1, 40))
def test_positional_popcount_matches_naive_count(masks, n_copies):
    expected = [n_copies * sum(mask >> bit & 1 for mask in masks) for bit in range(32)]
    assert (
        positional_popcount(np.array(masks * n_copies, np.uint32)).tolist() == expected
    )


def test_audit_matches_brute_force_on_failure_combinations_and_edge_cases(
    spark, tmp_path, large_plans
):
    texts = []
    for short, repetitive, uppercase, has_markup in product([False, True], repeat=4):
        text = (
            " ".join(
                f"w{n % (20 if repetitive else 200)}"
                for n in range(99 if short else 100)
            )
            + "|" * has_markup
        )
        texts += [text.upper() if uppercase else text] * (2 + short + 2 * uppercase)
    texts += [
        " ".join(f"w{n % n_distinct}" for n in range(100)) for n_distinct in (79, 80)
    ]
    texts += ["A" + "😀" * 9, "A" + "😀" * 8, "É" * 9, "a A", *["one hot text"] * 40]
    rows = [
        (500 - n, text, "a", ["en", "de", None, ""][n % 4])
        for n, text in enumerate(texts)
    ] + make_edge_case_rows()
    labels = [(500 - n, [1, 0, None][n % 3], int(n % 5 == 0)) for n in range(-5, 70)]
    labels += [(9006, 1, 1), (9006, 1, 0), (None, 1, 1)]
    result = run_filter_audit(spark, tmp_path, rows, labels)
    assert collect_sorted_rows(result) == brute_force_audit(
        [(doc_id, text, lang) for doc_id, text, _, lang in rows], labels
    )
    assert [dtype for _, dtype in result.dtypes] == [
        "string",
        "string",
        "int",
        *["bigint"] * 7,
    ]


def test_reports_by_subset_and_order_with_custom_filters_and_group_column(spark):
    docs = documents(
        spark, [(1, "a b", "web", "en"), (2, "a", "web", "de"), (3, "a", "web", None)]
    )
    audit = audit_filters(
        docs,
        {"short": size("words") < 2, "foreign": col("doc.lang") != "en"},
        part="source",
    )
    retained_counts = {
        tuple(row.filters): row.kept for row in audit.by_subset().collect()
    }
    assert retained_counts == {
        (): 3,
        ("short",): 1,
        ("foreign",): 2,
        ("short", "foreign"): 1,
    }
    assert collect_sorted_rows(audit.by_order(">").filter("step = 2")) == [
        ("web", "foreign>short", 2, 1, 1, 1, 1, 3),
        ("web", "short>foreign", 2, 1, 0, 1, 0, 1),
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []).collect() == []


def test_rejects_more_filter_subsets_than_fit_in_bitmask(spark):
    with pytest.raises(InvalidParametersError):
        audit_filters(documents(spark, []), {name: lit(True) for name in "ABCDEF"})


def test_filter_interactions_query_matches_brute_force_on_sample_data(
    spark, sample_dir
):
    docs = (
        queries.read(spark, sample_dir, "documents")
        .select("doc_id", "text", "lang")
        .collect()
    )
    labels = (
        queries.read(spark, sample_dir, "labels")
        .select("doc_id", "quality", "toxic")
        .collect()
    )
    assert collect_sorted_rows(
        queries.filter_interactions(spark, sample_dir)
    ) == brute_force_audit(docs, labels)
