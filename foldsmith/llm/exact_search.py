"""Exact maximum inner product search using one ball tree per vector shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task searches one
shard's tree for one block. A block is searched against the shards in waves that grow eightfold. Between waves,
Spark merges the hits, and each query's k-th best score becomes a lower bound that prunes every tree node
unable to beat it. Later waves therefore prune more and return very few hits.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, pmod, xxhash64
from pyspark.sql.types import IntegralType

from foldsmith.errors import InvalidParametersError
from foldsmith.llm.arrays import enumerate_runs
from foldsmith.llm.ball_tree import BallTree, Hits, TopKSearch
from foldsmith.llm.vectors import embedding, vec_id
from foldsmith.operators.grouping import aggregate
from foldsmith.runtime import map_groups, materialize, materialize_result

WAVE_GROWTH_FACTOR = 8


@dataclass(frozen=True)
class ShardSettings:
    """Target number of values per shard or query block (``shard_values``) and maximum vectors per leaf (``leaf_size``).

    Neither setting affects the results.
    """

    shard_values: int = 2**19
    leaf_size: int = 128

    def __post_init__(self) -> None:
        if self.shard_values < 1 or self.leaf_size < 2:
            raise InvalidParametersError(
                f"shards must not be empty, and leaves need room for two vectors: {self}"
            )


def quantise_vectors(vectors: DataFrame, steps: int) -> DataFrame:
    """Return ``vec_id`` and ``embedding`` with each element x quantised to floor(steps * x), or null if non-finite."""
    quantise_expr = f"transform(embedding, x -> IF(abs(double(x)) < double('inf'), floor({steps} * double(x)), NULL))"
    return vectors.select(vec_id(), expr(quantise_expr).alias("embedding"))


def exact_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` of the largest inner products per query.

    A query never matches its own id, and ties are broken by the smaller id. If both inputs have integer
    embeddings, scores are exact longs that saturate on overflow; otherwise they are doubles.

    Rows with a null id, and vectors that are null or contain null or non-finite values, are ignored. Zero and
    empty vectors are included, and shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector.
    """
    if k < 1:
        raise InvalidParametersError(f"a search needs k of 1 or more, not {k}")
    return materialize_result(partial(_search_in_waves, vectors, queries, k, settings))


def _search_in_waves(
    vectors: DataFrame, queries: DataFrame, k: int, settings: ShardSettings
) -> DataFrame:
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    trees, n_shards = _hash_partition_and_pack(
        _filter_valid_vectors(vectors, is_integral),
        "shard",
        settings,
        partial(_tree, k, settings.leaf_size),
    )
    blocks, n_blocks = _hash_partition_and_pack(
        _filter_valid_vectors(queries, is_integral),
        "block",
        settings,
        _deduplicate_vectors,
    )
    hit_schema = f"block long, query_id long, vec_id long, score {'long' if is_integral else 'double'}"
    rank = expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")

    top_k = vectors.sparkSession.createDataFrame([], f"{hit_schema}, rank int").limit(0)
    n_visited = 0
    while n_visited < n_shards:
        wave_start = n_visited
        n_visited = min(n_shards, max(1, WAVE_GROWTH_FACTOR * n_visited))
        # Stagger the starting shard by block so that even the first wave is balanced across shards.
        shards_for_block = f"transform(sequence({wave_start}, {n_visited - 1}), step -> (block + step) % {n_shards})"
        is_in_wave = (
            f"pmod(shard - block, {n_shards}) BETWEEN {wave_start} AND {n_visited - 1}"
        )
        blocks_for_shard = (
            f"filter(sequence(0L, {n_blocks - 1}), block -> {is_in_wave})"
        )
        lower_bounds = aggregate(
            top_k.filter(f"rank = {k}"),
            ["block"],
            "collect_list(struct(query_id, vec_id, score)) floors",
        )
        query_rows = blocks.unionByName(
            lower_bounds, allowMissingColumns=True
        ).withColumn("shard", explode(expr(shards_for_block)))
        search_inputs = trees.selectExpr(
            "shard", "packed AS tree", f"explode({blocks_for_shard}) AS block"
        ).unionByName(query_rows, allowMissingColumns=True)
        hits = map_groups(
            search_inputs, ["shard", "block"], partial(_search_shard, k), hit_schema
        )
        top_k = materialize(
            hits.unionByName(top_k.drop("rank"))
            .withColumn("rank", rank)
            .filter(f"rank <= {k}")
        )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, is_integral: bool) -> DataFrame:
    embedding_col = (
        col("embedding").cast("array<long>").alias("embedding")
        if is_integral
        else embedding(vectors)
    )
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return vectors.select(vec_id(), embedding_col).filter(
        f"vec_id IS NOT NULL AND {is_finite}"
    )


def _hash_partition_and_pack(
    df: DataFrame, key: str, settings: ShardSettings, pack_fn
) -> tuple[DataFrame, int]:
    """Hash-partition rows and materialize one row per group with its pickled ``pack_fn`` result.

    Partitioning by id spreads duplicate vectors across groups. Also returns the number of groups.
    """
    n_rows, n_dims = df.selectExpr(
        "count(*)", "greatest(max(size(embedding)), 1)"
    ).first()
    n_groups = max(1, math.ceil(n_rows / max(1, settings.shard_values // n_dims)))

    def pack_group(group: pa.Table) -> pa.Table:
        return pa.table({key: group[key][:1], "packed": [pickle.dumps(pack_fn(group))]})

    partitioned = df.withColumn(key, pmod(xxhash64("vec_id"), lit(n_groups)))
    return (
        materialize(
            map_groups(partitioned, [key], pack_group, f"{key} long, packed binary")
        ),
        n_groups,
    )


def _deduplicate_vectors(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and one vector per id, with integers downcast to the narrowest dtype that fits."""
    sizes = pc.list_value_length(group["embedding"]).to_numpy()
    values = pc.list_flatten(group["embedding"]).to_numpy()
    dtype = values.dtype
    if dtype == np.int64:
        dtype = np.min_scalar_type(min(values.min(initial=-1), ~values.max(initial=0)))
    ids = group["vec_id"].to_numpy()
    points = np.zeros((len(sizes), max(1, sizes.max())), dtype)
    points[enumerate_runs(sizes)] = values
    order = np.lexsort((*points.T[::-1], ids))
    first_idx = order[np.unique(ids[order], return_index=True)[1]]
    return ids[first_idx], points[first_idx]


@np.errstate(over="ignore", invalid="ignore")
def _tree(k: int, leaf_size: int, shard: pa.Table) -> BallTree:
    """Build a shard's ball tree, keeping at most ``k + 1`` ids per distinct vector.

    Identical vectors always tie, so only their ``k`` smallest ids can rank, plus one if a query's own id is among them.
    """
    ids, points = _deduplicate_vectors(shard)
    _, inverse, counts = np.unique(
        points, axis=0, return_inverse=True, return_counts=True
    )
    candidate_idx = np.argsort(inverse.ravel(), kind="stable")[
        enumerate_runs(counts)[1] <= k
    ]
    return BallTree.build(ids[candidate_idx], points[candidate_idx], leaf_size)


@np.errstate(over="ignore", invalid="ignore")
def _search_shard(k: int, meeting: pa.Table) -> pa.Table:
    """Search one shard for one query block.

    ``meeting`` has at most one row each for the shard's tree, the block's queries and their score lower bounds.
    """
    trees, blocks = (
        meeting[name].drop_null().to_pylist() for name in ("tree", "packed")
    )
    lower_bounds = pc.list_flatten(meeting["floors"]).combine_chunks()
    query_ids, vec_ids, scores = (
        lower_bounds.field(name).to_numpy() for name in ("query_id", "vec_id", "score")
    )
    hits = Hits(query_ids, vec_ids, scores).take(slice(0))
    if trees and blocks:
        ids, queries = pickle.loads(blocks[0])
        hits = TopKSearch(
            pickle.loads(trees[0]),
            ids,
            queries,
            k,
            Hits(ids.searchsorted(query_ids), vec_ids, scores),
        ).run()
        hits = hits._replace(query=ids[hits.query])
    block_ids = np.full(len(hits.query), meeting["block"][0].as_py())
    return pa.table(
        {
            "block": block_ids,
            "query_id": hits.query,
            "vec_id": hits.vec_id,
            "score": hits.score,
        }
    )
