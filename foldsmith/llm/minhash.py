"""Detect near-duplicate documents using one-permutation MinHash, LSH banding and star-shaped candidate graphs.

1. Collapse all documents with the same shingle set into a single node.
2. Hash each node into one bucket per band of its signature.
3. Compare each bucket member with the bucket's hub only, using their full shingle sets.
4. A member that does not match its hub may still match another member. Compare it exactly with the
   rest of that star, tile by tile, and keep only the spanning edges.

Any two similar nodes that share a bucket therefore end up in the same connected component, and the cost
of a near-duplicate cluster is linear in its size. Step 4 costs the star size times its number of unmatched
members, so stars with many are first pruned of members with too much unique text to match any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from foldsmith.llm import frames
from foldsmith.llm.arrays import flatten_bytes, rebatch_by_text_size
from foldsmith.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_spanning_edges,
)
from foldsmith.llm.shingles import SimilaritySettings, intersection_sizes
from foldsmith.operators.grouping import LookupTable, aggregate, join_lookup
from foldsmith.runtime import map_batches, map_groups, materialize, materialize_result

# Approximate number of shingles on each side of a tile. Each set counts as at least MIN_SET_WEIGHT shingles.
SHINGLES_PER_CHUNK = 2**18
MIN_SET_WEIGHT = 512
_SET_WEIGHT_SQL = f"greatest(n_shingles, {MIN_SET_WEIGHT})"

# When a star's unmatched leaves exceed this many chunks, pruning is cheaper than comparing all of its tiles.
LARGE_STAR_CHUNKS = 4


def find_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Text with no words matches nothing. Duplicate rows get identical results. A row with a null id still
    connects other rows, but is kept only if every id in its component is null.
    """
    return materialize_result(
        partial(_assign_representatives, docs, similarity)
    ).selectExpr(
        "doc_key.doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_key.doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the document with the smallest id in each component, deduplicating rows with the same id and text."""
    representatives = materialize_result(
        lambda: _assign_representatives(docs, similarity)
        .filter("doc_key = leader")
        .select("doc_key")
    )
    key_counts = aggregate(representatives, ["doc_key"], "count(*) AS n_rows")
    return frames.unnest_documents(
        frames.fetch_deduplicated_rows(
            frames.nest_documents(docs, frames.doc_key()), key_counts
        )
    )


def _assign_representatives(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return each row's ``doc_key``, ``n_shingles`` and ``leader``, the key of its component's representative."""
    texts = docs.select(frames.doc_key(), frames.text())
    schema = "doc_key struct<doc_id: long, content: long>, n_shingles long, digest binary, buckets array<long>"
    doc_sketches = frames.assign_unique_ids(
        map_batches(texts, partial(_compute_sketches, similarity), schema), "row_no"
    )

    key_counts = aggregate(
        doc_sketches.filter("n_shingles > 0"),
        ["digest", "doc_key"],
        "count(*) AS n_rows",
        "min(row_no) AS node",
    )
    first_key_sql = "min(struct(doc_key.doc_id IS NULL AS lacks_id, doc_key, n_rows, node)) AS first"
    nodes = materialize(
        aggregate(key_counts, ["digest"], first_key_sql, "count(*) AS n_keys").select(
            "digest", "n_keys", "first.*"
        )
    )

    node_sketches = join_lookup(
        doc_sketches.selectExpr("row_no AS node", "buckets"),
        nodes.select("node"),
        ["node"],
    )
    star_edges = materialize(_build_star_edges(node_sketches))
    candidate_nodes = star_edges.selectExpr(
        "explode(array(hub, node)) AS node"
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node", "semi").select(
        "node", "doc_key", "n_rows"
    )
    candidate_texts = frames.fetch_deduplicated_rows(texts, candidate_keys).select(
        "node", "text"
    )
    shingle_sets = LookupTable.store(
        map_batches(
            candidate_texts,
            partial(_compute_shingle_sets, similarity),
            "node long, shingles binary",
        )
    )

    roots = connected_components(
        _find_verified_edges(star_edges, shingle_sets, similarity)
    )
    members = nodes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    components = aggregate(
        members,
        ["root"],
        "min(struct(lacks_id, doc_key)).doc_key AS leader",
        "sum(n_keys) AS n_keys",
    )
    representatives = join_lookup(
        members, components.filter("n_keys > 1").drop("n_keys"), ["root"], ["node"]
    )
    assignments = join_lookup(
        doc_sketches.drop("buckets"),
        representatives.select("digest", "leader"),
        ["digest"],
        ["row_no"],
        "left",
    )
    return assignments.selectExpr(
        "doc_key", "n_shingles", "coalesce(leader, doc_key) AS leader"
    )


def _build_star_edges(sketches: DataFrame) -> DataFrame:
    """Return distinct edges from each bucket's ``hub`` to every other ``node`` in that bucket.

    The hub is the member with the largest total shared-bucket size across all bands. It is the most typical
    text in a near-duplicate cluster, so it matches the most members and is their hub in most bands.
    """
    bucket_entries = sketches.selectExpr(
        "node", "xxhash64(buckets) AS draw", "explode(buckets) AS bucket"
    )
    bucket_sizes = aggregate(bucket_entries, ["bucket"], "count(*) AS size").filter(
        "size > 1"
    )
    collisions = materialize(
        join_lookup(bucket_entries, bucket_sizes, ["bucket"], ["node"])
    )
    scored_entries = collisions.selectExpr(
        "*", "sum(size) OVER (PARTITION BY node) AS company"
    )
    hubs = aggregate(
        scored_entries, ["bucket"], "max(struct(company, draw, node)).node AS hub"
    )
    return (
        join_lookup(collisions, hubs, ["bucket"], ["node"])
        .filter("node != hub")
        .select("hub", "node")
        .distinct()
    )


def _find_verified_edges(
    star_edges: DataFrame, shingle_sets: LookupTable, similarity: SimilaritySettings
) -> DataFrame:
    """Return verified edges that connect all similar nodes within each star."""
    schema = "group_id long, node long, n_shingles long, settled boolean"
    leaves = materialize(
        map_batches(
            _join_shingle_sets(star_edges, shingle_sets),
            partial(_compare_with_hub, similarity),
            schema,
        )
    )
    tiled_leaves = frames.tiles(
        _prune_isolated_leaves(leaves, shingle_sets, similarity),
        _SET_WEIGHT_SQL,
        SHINGLES_PER_CHUNK,
    )
    tiled_leaves = _prefilter_shingle_sets(shingle_sets, tiled_leaves, "node").join(
        tiled_leaves, ["node"]
    )
    leaf_edges = map_groups(
        tiled_leaves,
        ["group_id", "tile"],
        partial(_find_tile_edges, similarity),
        EDGE_SCHEMA,
    )
    return (
        leaves.filter("settled")
        .selectExpr("node", "group_id AS other")
        .unionByName(leaf_edges)
    )


def _join_shingle_sets(star_edges: DataFrame, shingle_sets: LookupTable) -> DataFrame:
    hub_sets = _prefilter_shingle_sets(
        shingle_sets.select("node AS hub", "shingles AS hub_shingles"),
        star_edges,
        "hub",
    )
    return _prefilter_shingle_sets(shingle_sets, star_edges, "node").join(
        hub_sets.join(star_edges, ["hub"], ["node"]), ["node"]
    )


def _prefilter_shingle_sets(
    shingle_sets: LookupTable, candidates: DataFrame, key: str
) -> LookupTable:
    return replace(
        shingle_sets, frame=frames.bloom_prefilter(shingle_sets.frame, candidates, key)
    )


def _prune_isolated_leaves(
    leaves: DataFrame, shingle_sets: LookupTable, similarity: SimilaritySettings
) -> DataFrame:
    """Prune leaves that cannot match any other leaf in large stars, such as pages generated from one template.

    Shingles unique to a leaf count towards every union but no intersection, giving an upper bound on its similarity.
    """
    unmatched_weights = aggregate(
        leaves.filter("NOT settled"), ["group_id"], f"sum({_SET_WEIGHT_SQL}) AS weight"
    )
    large_stars = LookupTable.store(
        unmatched_weights.filter(
            f"weight > {LARGE_STAR_CHUNKS * SHINGLES_PER_CHUNK}"
        ).select("group_id")
    )
    if large_stars.frame.isEmpty():
        return leaves
    members = large_stars.join(leaves, ["group_id"], ["node"])
    pairs = _join_shingle_sets(
        members.selectExpr("group_id AS hub", "node"), shingle_sets
    )
    non_hub_shingles = map_batches(
        pairs, _subtract_hub_shingles, "group_id long, node long, shingles array<long>"
    )
    non_hub_shingles = non_hub_shingles.selectExpr(
        "group_id", "node", "explode(shingles) AS shingle"
    )
    shingle_freqs = aggregate(
        non_hub_shingles,
        ["group_id", "shingle"],
        "count(*) AS n_holders",
        "min(node) AS node",
    )
    unique_counts = aggregate(
        shingle_freqs.filter("n_holders = 1"), ["group_id", "node"], "count(*) AS n_own"
    )
    members = materialize(
        members.join(unique_counts, ["group_id", "node"], "left").fillna({"n_own": 0})
    )

    star_minimums = aggregate(
        members,
        ["group_id"],
        "min(n_shingles) AS least_size",
        "min(n_own) AS least_own",
    )
    min_union_sql = "greatest(n_shingles + least_own, least_size + n_own)"
    can_match_sql = (
        f"n_shingles - n_own >= floor({similarity.threshold}D * {min_union_sql})"
    )
    candidates = (
        join_lookup(members, star_minimums, ["group_id"], ["node"])
        .filter(can_match_sql)
        .select(*leaves.columns)
    )
    return materialize(
        large_stars.join(leaves, ["group_id"], ["node"], "anti").unionByName(candidates)
    )


def _compute_sketches(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        shingle_sets = similarity.shingle_sets(batch["text"])
        buckets = pa.FixedSizeListArray.from_arrays(
            similarity.buckets(shingle_sets).ravel(), similarity.bands
        )
        yield pa.record_batch(
            {
                "doc_key": batch["doc_key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": buckets.cast(pa.list_(pa.int64())),
            }
        )


def _compute_shingle_sets(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        packed = [
            shingles.tobytes() for shingles in similarity.shingle_sets(batch["text"])
        ]
        yield pa.record_batch(
            {"node": batch["node"], "shingles": pa.array(packed, pa.binary())}
        )


def _unpack_shingle_sets(packed: pa.Array) -> list[np.ndarray]:
    data, offsets = flatten_bytes(packed)
    return np.split(data.view(np.uint64), offsets[1:-1] // 8)


def _compare_with_hub(
    similarity: SimilaritySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [
            (
                len(np.intersect1d(leaf_set, hub_set, assume_unique=True)),
                len(leaf_set),
                len(hub_set),
            )
            for leaf_set, hub_set in zip(
                _unpack_shingle_sets(batch["shingles"]),
                _unpack_shingle_sets(batch["hub_shingles"]),
            )
        ]
        overlap_sizes, leaf_sizes, hub_sizes = np.array(counts, np.int64).T
        columns = [
            batch["hub"],
            batch["node"],
            leaf_sizes,
            similarity.is_reached(overlap_sizes, leaf_sizes, hub_sizes),
        ]
        yield pa.record_batch(
            columns, names=["group_id", "node", "n_shingles", "settled"]
        )


def _subtract_hub_shingles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(
            _unpack_shingle_sets(batch["shingles"]),
            _unpack_shingle_sets(batch["hub_shingles"]),
        )
        non_hub_shingles = [
            np.setdiff1d(leaf_set, hub_set, assume_unique=True).view(np.int64)
            for leaf_set, hub_set in pairs
        ]
        columns = [
            batch["hub"],
            batch["node"],
            pa.array(non_hub_shingles, pa.list_(pa.int64())),
        ]
        yield pa.record_batch(columns, names=["group_id", "node", "shingles"])


def _find_tile_edges(similarity: SimilaritySettings, tile: pa.Table) -> pa.Table:
    shingle_sets = _unpack_shingle_sets(tile["shingles"].combine_chunks())
    sizes = tile["n_shingles"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    overlap_sizes = intersection_sizes(
        [shingle_sets[i] for i in left], [shingle_sets[i] for i in right]
    )
    rows, columns = np.nonzero(
        similarity.is_reached(overlap_sizes, sizes[left, None], sizes[right])
    )
    return find_spanning_edges(tile["node"].to_numpy(), left[rows], right[columns])
