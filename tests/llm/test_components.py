import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np

from foldsmith.llm import frames
from foldsmith.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_spanning_edges,
)
from foldsmith.runtime import local_frame
from tests.llm.made_corpus import sort_rows, collect_sorted_rows, compute_component_ids

N_NODES = 400


def edges():
    """Return an ordered path, a shuffled path, a star centred on its largest node, and random edges with duplicates."""
    rng = random.Random(3)
    structured_edges = [
        *pairwise(range(40)),
        *pairwise(rng.sample(range(40, 80), 40)),
        *((n, 199) for n in range(80, 199)),
    ]
    return (
        structured_edges
        + 2
        * [
            (rng.randrange(200, N_NODES), rng.randrange(200, N_NODES))
            for _ in range(110)
        ]
        + [(7, 7)]
    )


def expected_roots():
    roots = compute_component_ids(range(N_NODES), edges())
    return sort_rows((node, root) for node, root in enumerate(roots) if node != root)


def test_components_across_tasks(spark):
    assert (
        collect_sorted_rows(
            connected_components(local_frame(spark, edges(), EDGE_SCHEMA))
        )
        == expected_roots()
    )


def test_components_within_a_task():
    spanning_edges = find_spanning_edges(np.arange(N_NODES), *np.array(edges()).T)
    assert sort_rows(zip(*spanning_edges.to_pydict().values())) == expected_roots()


def test_each_unsettled_pair_appears_in_exactly_one_bounded_tile(spark):
    members_df = spark.range(150).selectExpr(
        "id DIV 100 AS group_id", "id AS node", "id >= 25 AS settled"
    )
    rows_by_tile = defaultdict(list)
    pair_counts = Counter()
    for row in frames.tiles(members_df, "1", capacity=10).collect():
        rows_by_tile[row.group_id, row.tile].append(row)
    for rows in rows_by_tile.values():
        assert len(rows) < 40
        pair_counts.update(
            {
                frozenset((a.node, b.node))
                for a in rows
                for b in rows
                if a.is_left and b.is_right and a != b
            }
        )
    assert pair_counts == Counter(
        frozenset(pair) for pair in combinations(range(100), 2) if min(pair) < 25
    )
