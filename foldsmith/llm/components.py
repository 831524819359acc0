"""Connected components of an edge list."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from foldsmith.operators.grouping import LookupTable, aggregate
from foldsmith.runtime import materialize

EDGE_SCHEMA = "node long, other long"


def find_spanning_edges(
    nodes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return a forest with the same connected components as the edges from ``nodes[left]`` to ``nodes[right]``."""
    return find_spanning_edges_batched(nodes, [(left, right)])


def find_spanning_edges_batched(
    nodes: np.ndarray, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Batched version of :func:`find_spanning_edges` for edge lists that do not fit in memory."""
    nodes, node_indices = np.unique(nodes, return_inverse=True)
    root = np.arange(len(nodes))
    for left, right in edge_batches:
        left = node_indices[left]
        right = node_indices[right]
        while (roots_differ := root[left] != root[right]).any():
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(root[root], root):
                root = root[root]
    is_non_root = nodes[root] != nodes
    return pa.table({"node": nodes[is_non_root], "other": nodes[root[is_non_root]]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` in ``edges`` with its ``root``, the smallest node in its component.

    In each iteration, a node picks its smallest neighbour as its parent and shortcuts to its grandparent,
    while all other edges are rewired to the parents of their endpoints (Liu and Tarjan, 2019). The edge count
    never grows, the number of iterations is polylogarithmic, and no task has to hold a whole component.
    """
    edges = edges.filter("node != other").selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    edges = materialize(edges)
    while True:
        parents = LookupTable.store(aggregate(edges, ["node"], "min(other) AS parent"))
        with_parents = parents.join(edges, ["node"], ["other"])
        with_parents = parents.select("node AS other", "parent AS above").join(
            with_parents, ["other"], ["node"], "left"
        )
        rewired = with_parents.selectExpr(
            "IF(other = parent, node, parent) AS near",
            "coalesce(above, other) AS far",
            "other != parent OR above IS NOT NULL AS changed",
        ).filter("near != far")
        oriented = rewired.selectExpr(
            "greatest(near, far) AS node", "least(near, far) AS other", "changed"
        )
        edges = materialize(
            aggregate(oriented, ["node", "other"], "bool_and(changed) AS changed")
        )
        if edges.filter("changed").isEmpty():
            return edges.selectExpr("node", "other AS root")
        edges = edges.drop("changed")
