from collections import defaultdict

import numpy as np
import pytest

from foldsmith.llm import neighbours, queries
from foldsmith.llm.centroid_graph import CentroidGraph
from foldsmith.llm.neighbours import IndexSettings, VectorIndex
from tests.llm.made_corpus import INVALID_VECTORS, embeddings, collect_sorted_rows


def validate_and_compute_recall(result, vectors: dict, query_ids, k: int) -> float:
    """Validate ranks, ordering and scores, and return mean recall@k against exact search."""
    by_query = defaultdict(list)
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    recalls = []
    for row in sorted(result.collect()):
        by_query[row.query_id].append(row)
    assert sorted(by_query) == sorted(query_ids)
    for query_id, hits in by_query.items():
        scores = dict(zip(ids.tolist(), (matrix * vectors[query_id]).sum(axis=1)))
        del scores[query_id]
        assert [row.rank for row in hits] == list(range(1, k + 1)) and len(
            {row.vec_id for row in hits}
        ) == k
        assert hits == sorted(hits, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in hits] == pytest.approx(
            [scores[row.vec_id] for row in hits], rel=1e-12
        )
        ground_truth = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        recalls.append(len({row.vec_id for row in hits} & set(ground_truth)) / k)
    return np.mean(recalls)


def clustered(rng):
    return np.repeat(rng.normal(size=(50, 24)), 60, axis=0) + 0.3 * rng.normal(
        size=(3000, 24)
    )


def of_many_lengths(rng):
    return rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.5, (3000, 1))


def a_third_the_same(rng):
    return rng.normal(size=(3000, 24))[
        np.where(np.arange(3000) % 3, np.arange(3000), 0)
    ]


@pytest.mark.parametrize("make", [clustered, of_many_lengths, a_third_the_same])
def test_recall_against_brute_force(spark, monkeypatch, make):
    """Low limits force posting lists to be partitioned and results to be merged in two stages."""
    monkeypatch.setattr(neighbours, "VECTORS_PER_PART", 150)
    monkeypatch.setattr(neighbours, "MERGE_FAN_IN", 16)
    vectors = dict(enumerate(make(np.random.default_rng(0))))
    df = embeddings(spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()])
    index = VectorIndex.build(df, IndexSettings(list_size=50, max_fit_values=24 * 1500))
    assert index.postings.count() == 3000
    result = index.search(df.filter("vec_id % 10 = 0"), k=10, n_calibration=60)
    assert validate_and_compute_recall(result, vectors, range(0, 3000, 10), k=10) >= 0.9


def test_recall_with_many_clusters_spanning_multiple_posting_lists(spark):
    """With 20 posting lists per cluster, a centroid's nearest neighbours are all in the same cluster."""
    rng = np.random.default_rng(0)
    vectors = dict(
        enumerate(
            np.repeat(rng.normal(size=(256, 24)), 320, axis=0)
            + 0.1 * rng.normal(size=(81920, 24))
        )
    )
    df = embeddings(spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()])
    index = VectorIndex.build(df, IndexSettings(list_size=16))
    result = index.search(df.filter("vec_id % 700 = 0"), k=10, n_calibration=60)
    assert (
        validate_and_compute_recall(result, vectors, range(0, 81920, 700), k=10) >= 0.9
    )

    router = index.router
    postings = index.postings.filter("vec_id % 300 = 0").collect()
    points = router.lift(np.array([row.embedding for row in postings]), router.radius)
    distances = router.graph.distances(
        points, np.tile(np.arange(len(router.graph)), (len(points), 1))
    )
    assert [row.lists[0] for row in postings] == distances.argmin(axis=1).tolist()


def test_graph_search_finds_nearest_centroid_with_few_distance_computations(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    eval_counts = []
    distances = CentroidGraph.distances
    points = np.repeat(rng.normal(size=(200, 24)), 250, axis=0) + 0.1 * rng.normal(
        size=(50_000, 24)
    )
    graph = CentroidGraph.fit(points.astype(np.float32), 3125)
    query_points = points[::97].astype(np.float32)
    exact = graph.nearest(query_points, 1)[0][:, 0]
    monkeypatch.setattr(
        CentroidGraph,
        "distances",
        lambda *args: eval_counts.append(args[2].size) or distances(*args),
    )
    assert (graph.search(query_points, 32)[0][:, 0] == exact).mean() > 0.98
    assert sum(eval_counts) < 0.3 * len(query_points) * len(graph)


@pytest.mark.parametrize("n_lists", [2, 8, 200])
def test_small_index_search_uses_only_graph_traversal(n_lists):
    points = np.random.default_rng(0).normal(size=(3200, 8)).astype(np.float32)
    graph = CentroidGraph.fit(points, n_lists)
    assert (
        graph.search(points, 16)[0][:, 0] == graph.nearest(points, 1)[0][:, 0]
    ).mean() > 0.99
    assert set(
        CentroidGraph(graph.centroids, 0 * graph.edges).search(points, 16)[0][:, 0]
    ) == {0}


def test_calibration_excludes_queries_and_index_caps_duplicate_vectors(
    spark, monkeypatch
):
    vectors = dict(enumerate(a_third_the_same(np.random.default_rng(0))[:240]))
    calls, calibrate = [], VectorIndex._calibrate
    monkeypatch.setattr(
        VectorIndex, "_calibrate", lambda *args: calls.append(args) or calibrate(*args)
    )
    df = embeddings(spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()])
    result = VectorIndex.build(df).search(df.filter("vec_id % 20 = 0"), k=5)
    ((index, calibration_set, *_),) = calls
    assert (
        all(vec_id % 20 for vec_id in calibration_set["vec_id"].to_pylist())
        and index.postings.count() == 160 + 6
    )
    assert validate_and_compute_recall(result, vectors, range(0, 240, 20), k=5) == 1


def test_tight_ratio_prunes_posting_lists_but_still_returns_k_results(spark):
    vectors = dict(enumerate(np.random.default_rng(0).normal(size=(800, 24))))
    df = embeddings(spark, [(vec_id, vector, 0) for vec_id, vector in vectors.items()])
    index = VectorIndex.build(
        df, IndexSettings(list_size=16, max_replicas=2, replica_ratio=1.02)
    )
    assert {row[0] for row in index.postings.selectExpr("size(lists)").collect()} == {
        1,
        2,
    }
    assert (
        validate_and_compute_recall(
            index.search(df.filter("vec_id < 30"), k=40, ratio=1),
            vectors,
            range(30),
            k=40,
        )
        < 0.7
    )


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroid():
    points = np.random.default_rng(0).normal(size=(6000, 8)).astype(np.float32)
    graph = CentroidGraph.fit(points, 200)
    exact = graph.distances(points, np.tile(np.arange(200), (6000, 1))).argmin(axis=1)
    assert (graph.search(points, 16)[0][:, 0] == exact).mean() > 0.99 and np.bincount(
        exact
    ).max() < 2 * 30
    assert sorted(graph.search(points[:1], 500)[0][0]) == list(range(200))


def test_search_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, 0.0], 1),
        (3, [2.0, 5.0], None),
        (2, [2.0], 1),
        (2, [2.0], 1),
        (4, [-1.0, 0, 9], 1),
    ]
    rows += [
        (None, [9.0, 9.0], 1),
        *((20 * n, vector, 1) for n, vector in enumerate(INVALID_VECTORS, 1)),
    ]
    df = embeddings(spark, rows)
    result = VectorIndex.build(df).search(df.filter("vec_id % 20 = 0"), k=20)
    assert collect_sorted_rows(result) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0], 1)]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        VectorIndex.build(embeddings(spark, rows))
        .search(embeddings(spark, rows), k=3)
        .collect()
        == []
    )


def test_nearest_neighbours_query_meets_recall_target_on_sample_data(spark, sample_dir):
    vectors = {
        row.vec_id: np.array(row.embedding)
        for row in queries.read(spark, sample_dir, "embeddings").collect()
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        validate_and_compute_recall(
            queries.nearest_neighbours(spark, sample_dir), vectors, query_ids, k=20
        )
        >= 0.9
    )
