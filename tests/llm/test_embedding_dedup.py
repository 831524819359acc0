import numpy as np
import pytest

from foldsmith.llm import crowds, embedding_dedup, queries
from foldsmith.llm.embedding_dedup import CosineLshSettings, find_embedding_duplicates
from foldsmith.llm.vectors import normalise_rows
from tests.llm.made_corpus import (
    INVALID_VECTORS,
    embeddings,
    sort_rows,
    collect_sorted_rows,
    compute_component_ids,
)


def brute_force_dedup(rows):
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = compute_component_ids(ids.tolist(), np.argwhere(adjacency))
    results = zip(ids.tolist(), adjacency.sum(axis=1).tolist(), component_ids)
    return sort_rows(
        (vec_id, degree, component_id, vec_id == component_id)
        for vec_id, degree, component_id in results
    )


def groups():
    """Generate isolated vectors, near-threshold pairs, exact duplicates, a tight and a loose cluster, and an arc."""
    rng = np.random.default_rng(0)
    base_vectors = rng.normal(size=(900, 32))
    angles = 0.2 * np.arange(15)[:, None]
    vector_groups = [
        base_vectors,
        base_vectors[:150] + 0.39 * rng.normal(size=(150, 32)),
        np.tile(base_vectors[200], (300, 1)),
        base_vectors[200] + 0.05 * rng.normal(size=(300, 32)),
        (
            base_vectors[202]
            + rng.uniform(0.1, 0.4, (300, 1)) * rng.normal(size=(300, 32))
        )
        * rng.uniform(1, 9, (300, 1)),
        np.repeat(
            np.cos(angles) * base_vectors[204] + np.sin(angles) * base_vectors[206],
            2,
            axis=0,
        ),
    ]
    vectors = np.vstack(vector_groups).astype(np.float32).astype(float)
    return list(
        zip(rng.permutation(len(vectors)).tolist(), vectors, [0, 1] * len(vectors))
    )


def add_near_duplicates(points, rng):
    """Append a near-duplicate of each unit vector, with cosine similarity just above the threshold."""
    orthogonal = rng.normal(size=points.shape)
    orthogonal = normalise_rows(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    return np.vstack([points, 0.9301 * points + np.sqrt(1 - 0.9301**2) * orthogonal])


def test_counts_are_exact_for_groups_much_larger_than_window(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CHUNK", 40)
    monkeypatch.setattr(embedding_dedup, "VALUES_PER_CROWD_CHUNK", 40 * 32)
    result_df = find_embedding_duplicates(
        embeddings(spark, groups()), CosineLshSettings(window=16, miss_rate=1e-5)
    )
    assert collect_sorted_rows(result_df) == brute_force_dedup(groups())


def test_finds_duplicates_in_dense_region(spark, large_plans, monkeypatch):
    """The vectors share long hash prefixes but rarely match. Their near-duplicates are just above the threshold."""
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_CHUNK", 200)
    monkeypatch.setattr(embedding_dedup, "VALUES_PER_CROWD_CHUNK", 200 * 64)
    rng = np.random.default_rng(0)
    cluster = normalise_rows(1 + 0.42 * rng.normal(size=(3000, 64)))
    orthogonal = rng.normal(size=(300, 64))
    orthogonal = normalise_rows(
        orthogonal
        - (orthogonal * cluster[:300]).sum(axis=1, keepdims=True) * cluster[:300]
    )
    near_duplicates = 0.935 * cluster[:300] + np.sqrt(1 - 0.935**2) * orthogonal
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([cluster, near_duplicates]))
    ]
    rows += [
        (vec_id, vector, 1) for vec_id, vector in enumerate(cluster[:300], len(rows))
    ]
    assert collect_sorted_rows(
        find_embedding_duplicates(embeddings(spark, rows), CosineLshSettings(window=8))
    ) == brute_force_dedup(rows)


@pytest.mark.parametrize("two_chunks", [False, True])
def test_longer_prefixes_prune_most_dense_bucket_pairs_within_miss_rate(two_chunks):
    """The bucket has a mean cosine similarity of 0.7, and each vector has a near-duplicate just above the threshold."""
    rng = np.random.default_rng(0)
    base_indices = np.arange(6000)
    all_indices = np.arange(12_000)
    points = add_near_duplicates(
        normalise_rows(1 + 0.655 * rng.normal(size=(6000, 64))), rng
    )
    bucket = crowds.DenseBucket(
        points,
        *(
            (base_indices, 6000 + base_indices)
            if two_chunks
            else (all_indices, all_indices)
        ),
        0.93,
        seed=[0],
    )
    left, right = map(np.concatenate, zip(*bucket.close_pairs()))
    assert (points[left] * points[right]).sum(axis=1).min() >= 0.93
    assert len(set(left[abs(left - right) == 6000] % 6000)) > 6000 * (
        1 - 1.3 * crowds.MISS_RATE
    )
    assert bucket.n_compared < 0.1 * (6000**2 if two_chunks else 12_000**2 / 2)


def test_centred_cosine_of_matching_pairs_respects_lower_bound():
    rng = np.random.default_rng(0)
    points = add_near_duplicates(
        normalise_rows(1 + rng.uniform(0.1, 2, (3000, 1)) * rng.normal(size=(3000, 8))),
        rng,
    )
    left, right = np.split(points - points.mean(axis=0), 2)
    cosines = (normalise_rows(left) * normalise_rows(right)).sum(axis=1)
    radii = np.linalg.norm([left, right], axis=2)
    for inner_radius in (0, 0.2, 0.5, 0.9):
        slack = (
            cosines - crowds.compute_cosine_lower_bounds(0.93, radii, inner_radius)
        )[:, radii.min(axis=0) >= inner_radius]
        assert 0 <= slack.min() < 0.001


@pytest.mark.parametrize("two_chunks", [False, True])
def test_finds_all_pairs_near_dense_bucket_centroid(two_chunks):
    rng = np.random.default_rng(0)
    base_indices = np.arange(3000)
    all_indices = np.arange(6000)
    points = add_near_duplicates(
        normalise_rows(
            1
            + np.where(base_indices < 8, 0.05, 0.655)[:, None]
            * rng.normal(size=(3000, 64))
        ),
        rng,
    )
    left, right = (
        (base_indices, 3000 + base_indices)
        if two_chunks
        else (all_indices, all_indices)
    )
    bucket = crowds.DenseBucket(points, left, right, 0.93, seed=[0])
    actual_pairs = {
        frozenset(pair) for pairs in bucket.close_pairs() for pair in zip(*pairs)
    }
    is_match = points[left] @ points[right].T >= 0.93
    true_pairs = {frozenset((left[i], right[j])) for i, j in np.argwhere(is_match)}
    central_pairs = {
        pair
        for pair in true_pairs
        if len(pair) == 2 and any(row % 3000 < 8 for row in pair)
    }
    assert (
        len(central_pairs) > 8
        and central_pairs <= actual_pairs <= true_pairs
        and bucket.n_compared < 0.15 * len(left) * len(right)
    )


@pytest.mark.parametrize("spread", [0, 0.01])
def test_unsplittable_dense_bucket_compares_all_pairs(spread):
    points = normalise_rows(
        1 + spread * np.random.default_rng(0).normal(size=(300, 16))
    )
    rows = np.arange(300)
    pairs = crowds.DenseBucket(
        points, rows[:100], rows[100:], 0.93, seed=[0]
    ).close_pairs()
    assert len({pair for batch in pairs for pair in zip(*batch)}) == 100 * 200


def test_job_matches_brute_force_on_synthetic_vectors(spark, tmp_path):
    embeddings(spark, groups(), "float").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert collect_sorted_rows(
        queries.embedding_dedup(spark, str(tmp_path))
    ) == brute_force_dedup(groups())


def test_handles_edge_case_rows(spark):
    duplicates = [
        (5, [1.0, 0.0], 1),
        (5, [1.0, 0.0], 1),
        (None, [1e-200, 0.0], 1),
        (6, [1e200, 1e199], 1),
    ]
    unmatched = [
        ([1.0, 0.0], None),
        ([1.0, 0.0], None),
        ([1.0, 0.0], 2),
        ([1.0], 1),
        ([-1.0, 0.0], 1),
    ]
    unmatched += 2 * [(vector, 1) for vector in INVALID_VECTORS]
    rows = [*duplicates, *((n, *row) for n, row in enumerate(unmatched, 10))]
    expected = [(5, 3, 5, True), (5, 3, 5, True), (None, 3, 5, False), (6, 3, 5, False)]
    expected += [(n, 0, n, True) for n in range(10, 10 + len(unmatched))]
    assert collect_sorted_rows(
        find_embedding_duplicates(embeddings(spark, rows))
    ) == sort_rows(expected)


def test_pass_count_increases_with_label_group_size():
    assert (
        1
        == CosineLshSettings().n_passes(500)
        < CosineLshSettings().n_passes(10**4)
        < CosineLshSettings().n_passes(10**9)
        < 150
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(embeddings(spark, []), label=None).collect() == []
