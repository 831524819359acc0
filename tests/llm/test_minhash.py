import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foldsmith.llm import frames, minhash, queries
from foldsmith.llm.minhash import drop_near_duplicates, find_near_duplicates
from foldsmith.llm.shingles import SimilaritySettings, intersection_sizes
from tests.llm.made_corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    compute_component_ids,
    replace_words,
    split_words,
)


def brute_force_dedup(rows, shingle_size, threshold_pct):
    ids, sets = [row[0] for row in rows], []
    for words in ([word.lower() for word in split_words(row[1])] for row in rows):
        sets.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left
        and 100 * len(left & right)
        >= threshold_pct * (len(left) + len(right) - len(left & right))
    ]
    roots = compute_component_ids(ids, edges)
    return sort_rows(
        (doc_id, len(shingles), root, doc_id == root)
        for doc_id, shingles, root in zip(ids, sets, roots)
    )


def near_duplicate_groups():
    """Build rows with duplicates, a transitive chain, pairs above and below the threshold, and a shared passage."""
    rng = random.Random(1)
    base = generate_text("base", 200)
    passage = generate_text("passage", 60)
    texts = [
        base,
        base.upper(),
        base.replace(" ", " \t"),
        *[generate_text("copied", 50)] * 40,
    ]
    texts += [
        replace_words(generate_text("chain", 400), range(0, 12 * step, 6))
        for step in range(30)
    ]
    texts += [
        replace_words(base, rng.sample(range(0, 200, 12), rng.randrange(1, 9)))
        for _ in range(120)
    ]
    texts += [f"{passage} {generate_text(n, 2 + n)}" for n in range(40)]
    texts += ["one", "ONE", "one two", "É", "é"]
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_rows(), (None, base)]


def test_connected_components_match_brute_force(spark, large_plans, monkeypatch):
    monkeypatch.setattr(minhash, "SHINGLES_PER_CHUNK", 10 * minhash.MIN_SET_WEIGHT)
    rows = near_duplicate_groups()
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), SimilaritySettings(3, 0.85))
    ) == brute_force_dedup(rows, 3, 85)


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    docs = documents(spark, near_duplicate_groups())
    deduped = drop_near_duplicates(docs)
    expected = [
        (doc_id,)
        for doc_id, *_, is_kept in brute_force_dedup(near_duplicate_groups(), 5, 80)
        if is_kept and doc_id != 9006
    ]
    assert deduped.dtypes == docs.dtypes and collect_sorted_rows(
        deduped, "doc_id"
    ) == sort_rows([*expected, (9006,)])
    assert set(collect_sorted_rows(deduped)) <= set(collect_sorted_rows(docs))


def test_similarity_threshold_is_inclusive():
    assert list(
        SimilaritySettings(3, 0.85).is_reached(
            np.array([17, 17]), np.array([17, 17]), np.array([20, 21])
        )
    ) == [1, 0]


@pytest.mark.parametrize("n_shingles", [6, 60, 6000])
def test_signature_agreement_estimates_jaccard_similarity(n_shingles):
    """Sets much smaller than the signature length exercise densification."""
    similarity = SimilaritySettings(shingle_words=1)
    agreement = []
    for trial in range(200 if n_shingles < 100 else 10):
        words = [f"{trial}.{i}" for i in range(n_shingles * 4 // 3)]
        sets = similarity.shingle_sets(
            pa.array([" ".join(words[:n_shingles]), " ".join(words[-n_shingles:])])
        )
        left_signature, right_signature = similarity.signatures(sets)
        assert np.isin(left_signature, sets[0]).all()
        agreement.append((left_signature == right_signature).mean())
    assert (
        np.mean(agreement) == pytest.approx(0.5, abs=0.02) and np.std(agreement) < 0.06
    )


def test_intersection_sizes_are_exact():
    rng = np.random.default_rng(0)
    sets = [
        np.unique(rng.integers(9000, size=size).astype(np.uint64))
        for size in (1, 50, 4000, 7000, 3, 6000)
    ]
    assert intersection_sizes(sets[:4], sets[2:]).tolist() == [
        [len(set(a) & set(b)) for b in sets[2:]] for a in sets[:4]
    ]


def test_large_near_duplicate_group_generates_few_candidate_pairs(spark):
    similarity = SimilaritySettings()
    base = generate_text("base", 600)
    sets = similarity.shingle_sets(
        pa.array([replace_words(base, [n, 599 - n // 2], n) for n in range(500)])
    )
    sketches = spark.createDataFrame(
        pa.table({"node": range(500), "buckets": similarity.buckets(sets).tolist()})
    )
    assert minhash._build_star_edges(sketches).count() < 8 * 500


def test_finds_near_duplicates_in_templated_pages_without_comparing_all_pairs(
    spark, monkeypatch
):
    def tiles_spy(members, *args):
        max_group_sizes.append(
            members.groupBy("group_id").count().selectExpr("max(count)").first()[0]
        )
        return original_tiles(members, *args)

    max_group_sizes, original_tiles = [], frames.tiles
    monkeypatch.setattr(frames, "tiles", tiles_spy)
    monkeypatch.setattr(minhash, "SHINGLES_PER_CHUNK", 10 * minhash.MIN_SET_WEIGHT)
    pages = [
        replace_words(generate_text("template", 120), range(100, 120), n)
        for n in range(400)
    ]
    rows = list(enumerate([*pages, *(f"{page} again" for page in pages[:10])]))
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows), SimilaritySettings(3, 0.85))
    ) == brute_force_dedup(rows, 3, 85)
    assert max_group_sizes[0] <= 41


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_minhash_dedup_query_matches_brute_force_on_sample_data(spark, sample_dir):
    rows = queries.read(spark, sample_dir, "documents").collect()
    assert collect_sorted_rows(
        queries.minhash_dedup(spark, sample_dir)
    ) == brute_force_dedup(rows, 3, 85)
