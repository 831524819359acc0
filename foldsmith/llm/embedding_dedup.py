"""Near-duplicate embedding detection using sorted random-projection LSH (Charikar, 2002).

Each pass sorts the distinct vectors by label and by a bit signature made from the signs of random
projections. Similar vectors share a long prefix in some passes and sort close together, so each vector
is compared only with a bounded window of its predecessors. The verified pairs from all passes are
merged into connected components.

In a dense region, more vectors share a prefix than fit in a window. These buckets are detected by their size
and rehashed in additional passes (:mod:`foldsmith.llm.crowds`). Pairs within a bucket's largest component
are already connected and are skipped. The miss rate bound therefore holds regardless of local density.

A window cannot cover all neighbours of a vector in a large cluster, so exact edge counts are computed
afterwards within each component. Core vectors, those within half the threshold angle of the centroid, are
guaranteed to match each other, so only pairs with a non-core vector are compared. No pair is materialized.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import crowds, frames
from foldsmith.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_spanning_edges,
    find_spanning_edges_batched,
)
from foldsmith.llm.vectors import (
    IS_VALID_EMBEDDING,
    as_matrix,
    embedding,
    normalise_rows,
    vec_id,
)
from foldsmith.operators.grouping import LookupTable, aggregate, join_lookup
from foldsmith.operators.ordering import with_running_aggregates
from foldsmith.runtime import map_batches, map_groups, materialize

KEY_BITS = 64
WINDOWS_PER_BLOCK = 4
VECTORS_PER_CHUNK = 2048

# Approximate number of values per chunk of a dense bucket. Larger chunks benefit more from a longer prefix.
VALUES_PER_CROWD_CHUNK = 2**20

# The prefix length is chosen so that a window spans at most this many buckets of uniformly distributed keys.
DENSE_BUCKET_FACTOR = 4

# Safety margin so that rounding error cannot misclassify a vector as a core member.
ANGLE_MARGIN = 1e-6


@dataclass(frozen=True)
class CosineLshSettings:
    """LSH settings for matching vectors whose cosine similarity is at least ``threshold``.

    Unless ``passes`` is set, the pass count is chosen so that a pair at the threshold is missed with
    probability at most ``miss_rate``. It grows with the fifth root of the size of the largest label group.
    """

    threshold: float = 0.93
    window: int = 512
    miss_rate: float = 1e-3
    passes: int | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 0 < self.miss_rate < 1 or self.window < 1:
            raise InvalidParametersError(
                f"threshold and miss rate must be positive shares, and the window not empty: {self}"
            )

    def n_passes(self, max_group_size: int) -> int:
        if self.passes:
            return self.passes
        if max_group_size <= self.window + 1 or self.threshold == 1:
            return 1
        agreement = crowds.bit_agreement(self.threshold)
        window_recall = agreement ** math.log2(
            DENSE_BUCKET_FACTOR * max_group_size / self.window
        )
        bucket_recall = agreement ** self.prefix_bits(max_group_size) * (
            1 - crowds.MISS_RATE
        )
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-min(window_recall, bucket_recall))
        )

    def prefix_bits(self, max_group_size: int) -> int:
        """Return the prefix length in bits. Vectors sharing a prefix fit in one window or form a dense bucket."""
        return int(
            math.log2(DENSE_BUCKET_FACTOR * max(1, max_group_size / self.window))
        )


def find_embedding_duplicates(
    vectors: DataFrame,
    closeness: CosineLshSettings = CosineLshSettings(),
    label: str | None = "label",
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` for each row.

    Only vectors with the same dimension and the same non-null ``label`` value are compared; labels are ignored
    if ``label`` is None. Vectors that are null, zero or contain null or non-finite values never match.
    Each row counts as a separate vector, so duplicate rows match each other. A row with a null id is kept
    only if all ids in its component are null.
    """
    label_col = col(label).cast("string") if label else lit("")
    rows = vectors.select(vec_id(), embedding(vectors), label_col.alias("tag"))
    family_expr = f"IF(tag IS NOT NULL AND {IS_VALID_EMBEDDING}, concat(size(embedding), ' ', tag), NULL) AS family"
    digest_expr = "IF(family IS NULL, NULL, struct(xxhash64(family, embedding), xxhash64(1, embedding, family))) AS digest"
    rows = rows.selectExpr("vec_id", "embedding", family_expr).selectExpr(
        "*", digest_expr
    )
    dedup_aggs = ("min(vec_id) AS first_id", "count(*) AS n_copies")
    nodes = aggregate(
        rows.filter("family IS NOT NULL"),
        ["digest", "family", "embedding"],
        *dedup_aggs,
    )
    nodes = frames.assign_unique_ids(nodes, "node")

    roots = _find_components(nodes, closeness)
    membership = roots.selectExpr(
        "explode(array(node, root)) AS node", "root AS group_id"
    ).distinct()
    members = _mark_core_members(
        materialize(nodes.drop("digest", "family").join(membership, "node")), closeness
    )
    component_stats = aggregate(
        members,
        ["group_id"],
        "min(first_id) AS leader",
        "sum(IF(settled, n_copies, 0)) AS n_core",
    )
    member_stats = (
        join_lookup(members.drop("embedding"), component_stats, ["group_id"], ["node"])
        .join(_count_non_core_edges(members, closeness), "node", "left")
        .selectExpr(
            "node",
            "leader",
            "IF(settled, n_core - n_copies, 0) + coalesce(n_found, 0) AS n_others",
        )
    )
    results = (
        nodes.join(member_stats, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(leader, first_id) AS leader",
            "n_copies - 1 + coalesce(n_others, 0) AS n_links",
        )
        .filter("n_links > 0")
    )
    return (
        join_lookup(
            rows.select("vec_id", "digest"), results, ["digest"], ["vec_id"], "left"
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(leader, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _find_components(nodes: DataFrame, closeness: CosineLshSettings) -> DataFrame:
    """Return ``node`` and ``root`` using edges from each pass's windows and from buckets larger than a window."""
    group_sizes = aggregate(nodes, ["family"], "count(*) AS n")
    (max_group_size,) = group_sizes.selectExpr("coalesce(max(n), 0)").first()
    project = partial(_project, closeness.n_passes(max_group_size), closeness.seed)
    inputs = nodes.selectExpr(
        "node",
        "family",
        "xxhash64(digest) AS draw",
        "size(embedding) AS width",
        "embedding",
    )
    keys = materialize(
        map_batches(
            inputs,
            project,
            "node long, family string, draw long, width int, keys array<long>",
        )
    )
    pass_keys = keys.selectExpr(
        "node", "family", "draw", "width", "posexplode(keys) AS (pass_no, key)"
    )
    roots = connected_components(_find_window_edges(nodes, pass_keys, closeness))

    prefix = f"shiftright(key, {KEY_BITS - closeness.prefix_bits(max_group_size)})"
    buckets = pass_keys.selectExpr(
        "node",
        "draw",
        "width",
        f"concat_ws(' ', pass_no, {prefix}, family) AS group_id",
    )
    dense_buckets = LookupTable.store(
        aggregate(buckets, ["group_id"], "count(*) AS n").filter(
            f"n > {closeness.window + 1}"
        )
    )
    if dense_buckets.frame.isEmpty():
        return roots
    edges = _find_prefix_run_edges(
        nodes,
        dense_buckets.select("group_id").join(buckets, ["group_id"], ["node"]),
        roots,
        closeness,
    )
    if edges.isEmpty():
        return roots
    return connected_components(
        edges.unionByName(roots.withColumnRenamed("root", "other"))
    )


def _find_window_edges(
    nodes: DataFrame, pass_keys: DataFrame, closeness: CosineLshSettings
) -> DataFrame:
    """Return spanning edges for the verified pairs in the sliding windows of all passes."""
    # Overlap each sorted block with the previous one by a window, so no window is split at a block boundary.
    block_size = WINDOWS_PER_BLOCK * closeness.window
    block_expr = f"explode(sequence(place DIV {block_size}, (place + {closeness.window}) DIV {block_size})) AS block"
    ordered = with_running_aggregates(
        pass_keys, ["pass_no"], ["family", "key", "draw"], sums={"place": "1"}
    )
    positions = ordered.selectExpr("node", "pass_no", "place", block_expr)
    positions_by_node = aggregate(
        positions, ["node"], "collect_list(struct(pass_no, block, place)) AS places"
    )
    block_rows = nodes.join(positions_by_node, "node").selectExpr(
        "node", "family", "embedding", "inline(places)"
    )
    return map_groups(
        block_rows,
        ["pass_no", "block"],
        partial(_compare_windows, closeness),
        EDGE_SCHEMA,
    ).distinct()


def _project(
    n_passes: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        points = normalise_rows(as_matrix(batch["embedding"]))
        keys = np.empty((len(batch), n_passes), np.int64)
        for pass_no in range(n_passes):
            planes = np.random.default_rng([seed, pass_no]).standard_normal(
                (points.shape[1], KEY_BITS)
            )
            keys[:, pass_no] = (
                np.packbits(points @ planes > 0, axis=1).view(">i8").ravel()
            )
        key_lists = pa.FixedSizeListArray.from_arrays(keys.ravel(), n_passes).cast(
            pa.list_(pa.int64())
        )
        yield batch.drop_columns("embedding").append_column("keys", key_lists)


def _compare_windows(closeness: CosineLshSettings, block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    window = closeness.window
    points = normalise_rows(as_matrix(block["embedding"]))
    group_codes = (
        block["family"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    pairs = []
    for start in range(0, len(points), window):
        window_start = max(0, start - window)
        cosines = (
            points[start : start + window] @ points[window_start : start + window].T
        )
        later, earlier = (
            np.argwhere(cosines >= closeness.threshold) + [start, window_start]
        ).T
        is_match = (
            (earlier < later)
            & (later - earlier <= window)
            & (group_codes[earlier] == group_codes[later])
        )
        pairs.append(np.stack([later[is_match], earlier[is_match]]))
    return find_spanning_edges(block["node"].to_numpy(), *np.hstack(pairs))


def _find_prefix_run_edges(
    nodes: DataFrame, runs: DataFrame, roots: DataFrame, closeness: CosineLshSettings
) -> DataFrame:
    """Return edges between component ``roots`` connected by a matching pair in one of the dense buckets in ``runs``."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        left, right = (
            np.flatnonzero(tile[name].to_numpy()) for name in ("is_left", "is_right")
        )
        seed = [closeness.seed, *tile["group_id"][0].as_py().encode()]
        bucket = crowds.DenseBucket(
            normalise_rows(as_matrix(tile["embedding"])),
            left,
            right,
            closeness.threshold,
            seed,
        )
        return find_spanning_edges_batched(
            tile["root"].to_numpy(), bucket.close_pairs()
        )

    members = materialize(
        runs.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    component_sizes = aggregate(members, ["group_id", "root"], "count(*) AS n")
    largest_components = aggregate(
        component_sizes, ["group_id"], "max(struct(n, root)).root AS largest"
    )
    flagged = join_lookup(members, largest_components, ["group_id"], ["node"])
    flagged = flagged.selectExpr(*members.columns, "root = largest AS settled")
    tiled = frames.tiles(flagged, "width", VALUES_PER_CROWD_CHUNK, by="draw").drop(
        "draw", "width"
    )
    with_embeddings = tiled.join(nodes.select("node", "embedding"), "node")
    return materialize(
        map_groups(
            with_embeddings, ["group_id", "tile"], find_tile_edges, EDGE_SCHEMA
        ).distinct()
    )


def _mark_core_members(members: DataFrame, closeness: CosineLshSettings) -> DataFrame:
    """Add a ``settled`` flag for members within half the threshold angle of their component's mean direction."""
    with_max_abs = members.selectExpr(
        "group_id",
        "embedding",
        "greatest(array_max(embedding), -array_min(embedding)) peak",
    )
    values = with_max_abs.selectExpr(
        "group_id", "peak", "posexplode(embedding) AS (axis, value)"
    )
    sums = aggregate(values, ["group_id", "axis"], "sum(value / peak) AS value")
    centroids = aggregate(
        sums,
        ["group_id"],
        "sort_array(collect_list(struct(axis, value))).value AS centre",
    )
    core_angle = math.acos(closeness.threshold) / 2 - ANGLE_MARGIN

    def add_core_flag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = (
                normalise_rows(as_matrix(batch["embedding"]))
                * normalise_rows(as_matrix(batch["centre"]))
            ).sum(axis=1)
            is_core = np.arccos(cosines.clip(-1, 1)) <= core_angle
            yield batch.drop_columns("centre").append_column(
                "settled", pa.array(is_core)
            )

    with_centroids = join_lookup(members, centroids, ["group_id"], ["node"]).select(
        *members.columns, "centre"
    )
    return materialize(
        map_batches(
            with_centroids, add_core_flag, f"{members.schema.toDDL()}, settled boolean"
        )
    )


def _count_non_core_edges(
    members: DataFrame, closeness: CosineLshSettings
) -> DataFrame:
    """Count the rows matching each node as ``n_found``, excluding its exact duplicates and core-to-core edges."""

    def count_tile_edges(tile: pa.Table) -> pa.Table:
        points = normalise_rows(as_matrix(tile["embedding"]))
        is_left, is_right, n_copies = (
            tile[name].to_numpy() for name in ("is_left", "is_right", "n_copies")
        )
        adjacency = points[is_left] @ points[is_right].T >= closeness.threshold
        if (is_left & is_right).any():
            adjacency = np.triu(adjacency, 1)
        n_matches = np.zeros(len(tile), np.int64)
        n_matches[is_left] += adjacency @ n_copies[is_right]
        n_matches[is_right] += n_copies[is_left] @ adjacency
        return pa.table({"node": tile["node"], "n_found": n_matches})

    tiled = frames.tiles(members.drop("first_id"), "1", VECTORS_PER_CHUNK)
    counts = map_groups(
        tiled, ["group_id", "tile"], count_tile_edges, "node long, n_found long"
    )
    return aggregate(counts, ["node"], "sum(n_found) AS n_found")
