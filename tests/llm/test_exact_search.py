import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import queries
from foldsmith.llm.ball_tree import BallTree, Hits, TopKSearch
from foldsmith.llm.exact_search import ShardSettings, exact_top_k, quantise_vectors
from tests.llm.made_corpus import embeddings, sort_rows, collect_sorted_rows

NO_SCORE_THRESHOLDS = Hits(*np.zeros((3, 0), np.int64))


def brute_force_top_k(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = {
            vec_id: sum(a * b for a, b in zip(vectors[query_id], vector))
            for vec_id, vector in vectors.items()
        }
        ranked_ids = sorted(
            (vec_id for vec_id in scores if vec_id != query_id),
            key=lambda vec_id: (-scores[vec_id], vec_id),
        )
        rows += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return sort_rows(rows)


def quantize_vectors(vectors: dict) -> dict:
    return {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in vectors.items()
    }


def make_clustered_vectors(n_clusters: int, cluster_size: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return np.repeat(
        rng.normal(size=(n_clusters, 6)), cluster_size, axis=0
    ) + 0.05 * rng.normal(size=(n_clusters * cluster_size, 6))


@given(
    st.lists(
        st.lists(st.integers(-2, 2), min_size=2, max_size=2), min_size=1, max_size=40
    ),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_ball_tree_matches_brute_force_with_tied_scores(vectors, k):
    ids = np.arange(len(vectors))
    points = np.array(vectors)
    hits = TopKSearch(
        BallTree.build(ids, points, leaf_size=2), ids, points, k, NO_SCORE_THRESHOLDS
    ).run()
    expected = brute_force_top_k(dict(enumerate(vectors)), range(len(vectors)), k)
    assert sorted(zip(*hits)) == sorted(
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    )


def test_bounds_prune_most_pairs_and_shared_thresholds_prune_more():
    points = np.floor(256 * make_clustered_vectors(64, 256)).astype(np.int64)
    ids = np.arange(len(points))
    query_slice = slice(0, None, 101)
    small_tree, large_tree = (
        BallTree.build(ids[mask], points[mask], 8)
        for mask in (ids % 16 == 0, ids % 16 > 0)
    )
    initial_search = TopKSearch(
        large_tree, ids[query_slice], points[query_slice], 20, NO_SCORE_THRESHOLDS
    )
    hits = initial_search.run()
    assert initial_search.n_compared < 0.1 * len(ids[query_slice]) * len(large_tree.ids)

    shared_thresholds = hits.take(
        np.lexsort((hits.vec_id, -hits.score, hits.query))[19::20]
    )
    baseline_search, pruned_search = (
        TopKSearch(small_tree, ids[query_slice], points[query_slice], 20, thresholds)
        for thresholds in (NO_SCORE_THRESHOLDS, shared_thresholds)
    )
    assert len(pruned_search.run().query) < 0.2 * len(baseline_search.run().query)
    assert pruned_search.n_compared < 0.8 * baseline_search.n_compared


def test_sharded_search_matches_brute_force_with_many_duplicate_vectors(spark):
    points = make_clustered_vectors(30, 30)[
        np.where(np.arange(900) % 3, np.arange(900), 0)
    ]
    vectors = dict(
        zip(np.random.default_rng(1).permutation(900).tolist(), points.tolist())
    )
    vectors_df = quantise_vectors(
        embeddings(spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()]),
        256,
    )
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id % 5 = 0"),
        5,
        ShardSettings(shard_values=6 * 60, leaf_size=4),
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        quantize_vectors(vectors), range(0, 900, 5), 5
    )


def test_float_vectors_are_scored_in_double_precision(spark):
    vectors = dict(
        enumerate(
            (
                make_clustered_vectors(20, 20)
                * np.random.default_rng(2).lognormal(size=(400, 1))
            ).tolist()
        )
    )
    vectors_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()]
    )
    result_df = exact_top_k(
        vectors_df,
        vectors_df.filter("vec_id < 40"),
        3,
        ShardSettings(shard_values=600, leaf_size=8),
    )
    expected = brute_force_top_k(vectors, range(40), 3)
    assert [row[:3] for row in collect_sorted_rows(result_df)] == [
        row[:3] for row in expected
    ]
    assert [row[3] for row in collect_sorted_rows(result_df)] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


def test_handles_edge_case_rows(spark, tmp_path):
    """Zero, empty and short vectors are valid. The large vectors' scores differ only beyond a double's 53-bit precision."""
    valid_vectors = {
        0: [0.0, -0.0],
        50: [],
        -50: [-0.001, 1.0],
        100: [2.0**22, 1 / 256],
        3: [2.0**22],
        4: [2.0**22, 1 / 256],
    }
    valid_vectors |= {5: [1.0, 1.0, 7.0]}
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]
    rows = [
        *valid_vectors.items(),
        (3, valid_vectors[3]),
        (5, [2.0]),
        (None, [9.0]),
        *zip(range(150, 350, 50), invalid_vectors),
    ]
    embeddings(spark, [(*row, None) for row in rows]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.exact_top_scores(spark, str(tmp_path))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted_rows(result_df) == brute_force_top_k(
        quantize_vectors(valid_vectors), [0, 50, -50, 100], 5
    )


def test_scores_are_clamped_to_long_range(spark):
    vectors_df = quantise_vectors(
        embeddings(spark, [(0, [1e30], 0), (1, [-1e30], 0), (2, [1e9], 0)]), 256
    )
    assert collect_sorted_rows(
        exact_top_k(vectors_df, vectors_df.filter("vec_id = 0"), 5)
    ) == [(0, 1, 2, 2**63 - 1), (0, 2, 1, -(2**63))]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)], [(1, [1.0], 1), (2, [1.0], 1)]])
def test_returns_empty_result_without_queries_or_candidates(spark, rows):
    assert (
        exact_top_k(
            embeddings(spark, rows), embeddings(spark, rows).filter("vec_id = 0"), 3
        ).collect()
        == []
    )


def test_k_must_be_positive(spark):
    with pytest.raises(InvalidParametersError):
        exact_top_k(embeddings(spark, []), embeddings(spark, []), 0)


def test_job_matches_brute_force_on_sample_vectors(spark, larger_dir):
    vectors = quantize_vectors(
        {
            row.vec_id: row.embedding
            for row in queries.read(spark, larger_dir, "embeddings").collect()
        }
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    assert collect_sorted_rows(
        queries.exact_top_scores(spark, larger_dir)
    ) == brute_force_top_k(vectors, query_ids, 5)
