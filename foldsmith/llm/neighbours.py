"""Approximate nearest neighbour search by inner product, over balanced posting lists (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and vectors near a boundary are replicated
to the next few. Assignment is exact, since a misassigned vector would be missed by every query. A query finds
centroids through an in-memory graph and probes the lists whose distance is within a ratio of the nearest
one's. The ratio and the beam width are calibrated against brute-force search on non-query vectors,
because no fixed values suit both clustered and uniformly distributed data.

An extra dimension gives all vectors the same norm, which reduces maximum inner product search to nearest
neighbour search (Bachrach et al., 2014). Scores are always computed on the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, shiftrightunsigned

from foldsmith.errors import InvalidParametersError
from foldsmith.functions.draws import random_key
from foldsmith.llm.arrays import enumerate_runs, iter_equal_runs, sizes_to_offsets
from foldsmith.llm.centroid_graph import CentroidGraph
from foldsmith.llm.vectors import (
    IS_VALID_EMBEDDING,
    as_matrix,
    embedding,
    normalise_rows,
    vec_id,
)
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.runtime import local_frame, map_batches, materialize, shuffle_partitions

BEAM_WIDTH = 16

# Fraction of the allowed recall loss budgeted to beam search. Distance-ratio pruning gets the rest.
BEAM_MISS_RATE = 0.1

VECTORS_PER_BATCH = 512
MIN_SAMPLE_PER_LIST = 16

# Longer posting lists are split into chunks of about this size. A query that probes a list scans all its chunks.
VECTORS_PER_PART = 8192

# Number of chunks whose hits are merged in one step.
MERGE_FAN_IN = 4096

_HITS_SCHEMA = "query_id long, hits array<struct<cost: double, vec_id: long>>"


@dataclass(frozen=True)
class IndexSettings:
    """Index build settings. Posting lists hold about ``list_size`` vectors, excluding replicas. A vector is stored
    in up to ``max_replicas`` lists, whose centroids are at most ``replica_ratio`` times as far as its nearest.

    Centroids are fitted on a seeded sample of at most ``max_fit_values`` scalar values. Every vector is indexed.
    """

    list_size: int = 256
    max_replicas: int = 4
    replica_ratio: float = 1.1
    max_fit_values: int = 2**23
    seed: int = 0


@dataclass(frozen=True)
class _Router:
    """Routes vectors and queries to posting lists. ``radius`` is the maximum vector norm."""

    graph: CentroidGraph
    width: int
    radius: float

    @staticmethod
    def lift(vectors: np.ndarray, radius: float) -> np.ndarray:
        scaled = vectors / radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
        ).astype(np.float32)

    def query_points(self, embeddings: pa.Array) -> np.ndarray:
        return np.pad(
            normalise_rows(as_matrix(embeddings, self.width)), ((0, 0), (0, 1))
        ).astype(np.float32)

    def assign(
        self, settings: IndexSettings, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in _steps(batches):
            points = self.lift(as_matrix(batch["embedding"], self.width), self.radius)
            lists, distances = self.graph.nearest(points, settings.max_replicas)
            mask = distances <= settings.replica_ratio * distances[:, :1]
            lists = pa.ListArray.from_arrays(
                sizes_to_offsets(mask.sum(axis=1)), lists[mask].astype(np.int32)
            )
            yield batch.append_column("lists", lists)

    def select(
        self,
        ratio: float,
        beam: int,
        list_sizes: np.ndarray,
        min_candidates: int,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Select the lists to probe: those within ``ratio``, plus more until they hold ``min_candidates`` vectors.

        A query that selects every list in its beam is retried with a wider beam.
        """
        for batch in _steps(batches):
            width = beam
            while len(batch):
                lists, distances = self.graph.search(
                    self.query_points(batch["embedding"]), width
                )
                mask = _distance_ratios(distances, distances[:, :1]) <= ratio
                mask |= (
                    np.cumsum(list_sizes[lists], axis=1) - list_sizes[lists]
                    < min_candidates
                )
                is_done = ~mask[:, -1] | (width >= len(self.graph))
                lists = pa.ListArray.from_arrays(
                    sizes_to_offsets(mask.sum(axis=1)), lists[mask].astype(np.int32)
                )
                yield batch.append_column("lists", lists).filter(is_done)
                batch, width = batch.filter(~is_done), 4 * width


@dataclass(frozen=True)
class VectorIndex:
    """Inverted vector index. ``postings`` has ``vec_id``, ``embedding`` and the assigned ``lists``, nearest first.

    Rows with a null id, and vectors that are null, zero or contain null or non-finite values, are excluded
    from both candidates and queries. Rows are deduplicated by id, keeping the first vector in array
    sort order. Shorter vectors are zero-padded.
    """

    router: _Router
    postings: DataFrame
    settings: IndexSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        rows = _deduplicate_valid_vectors(vectors)
        norm_sql = "aggregate(embedding, 0D, (length, x) -> hypot(length, x))"
        n_rows, width, radius = rows.selectExpr(
            "count(*)", "max(size(embedding))", f"max({norm_sql})"
        ).first()
        width, radius = width or 1, radius or 1.0
        sample = _sample_rows(
            rows, n_rows, max(1, settings.max_fit_values // width), settings.seed
        )
        points = _Router.lift(
            as_matrix(sample["embedding"], width) if n_rows else np.ones((1, 1)), radius
        )
        unique_points = np.unique(points, axis=0)
        n_lists = math.ceil(
            n_rows * len(unique_points) / len(points) / settings.list_size
        )
        n_lists = max(1, min(n_lists, len(unique_points) // MIN_SAMPLE_PER_LIST))
        router = _Router(
            CentroidGraph.fit(unique_points, n_lists, settings.seed), width, radius
        )
        postings = map_batches(
            rows,
            partial(router.assign, settings),
            f"{rows.schema.toDDL()}, lists array<int>",
        )
        return cls(router, materialize(postings), settings)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        n_calibration: int = 256,
        ratio: float | None = None,
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits, or all if fewer.

        Self-matches are excluded, and ties are broken by the smaller id. ``ratio`` defaults to the smallest
        value that reaches the target ``recall`` on a sample of ``n_calibration`` indexed vectors.
        The sample excludes the queries, unless nearly all indexed vectors are queries.
        """
        if k < 1 or not 0 < recall <= 1:
            raise InvalidParametersError(
                f"a search needs k of 1 or more and a recall in (0, 1], not {k} and {recall}"
            )
        spark = queries.sparkSession
        queries = _deduplicate_valid_vectors(queries)
        postings = self._without_spare_copies(k)
        entries = postings.selectExpr(
            "vec_id", "embedding", "posexplode(lists) AS (replica, list_no)"
        )
        primary_sizes, sizes = np.zeros((2, len(self.router.graph)), np.int64)
        for list_no, *counts in aggregate(
            entries, ["list_no"], "count_if(replica = 0)", "count(*)"
        ).collect():
            primary_sizes[list_no], sizes[list_no] = counts
        n_chunks = -(-sizes // VECTORS_PER_PART)
        ranges = zip(
            range(len(sizes)), sizes_to_offsets(n_chunks).tolist(), n_chunks.tolist()
        )
        chunks = broadcast(
            local_frame(
                spark,
                [row for row in ranges if row[2]],
                "list_no int, first long, n long",
            )
        )

        beam = BEAM_WIDTH
        if ratio is None:
            calibration_queries = self._stand_ins(postings, queries, n_calibration)
            ratio, beam = replace(self, postings=postings)._calibrate(
                calibration_queries, primary_sizes, k, recall
            )
        select_lists = partial(self.router.select, ratio, beam, primary_sizes, k + 1)
        repartitioned = queries.repartition(shuffle_partitions(spark), "vec_id")
        routed_queries = map_batches(
            repartitioned, select_lists, f"{queries.schema.toDDL()}, lists array<int>"
        )
        probes = routed_queries.selectExpr("*", "explode(lists) AS list_no").join(
            chunks, "list_no"
        )
        probes = probes.selectExpr(
            "explode(sequence(first, first + n - 1)) part",
            "true is_query",
            "vec_id",
            "embedding",
        )
        indexed = entries.join(chunks, "list_no")
        indexed = indexed.selectExpr(
            "first + pmod(xxhash64(vec_id), n) part",
            "false is_query",
            "vec_id",
            "embedding",
        )
        combined = indexed.unionByName(probes).repartition(
            shuffle_partitions(spark), "part"
        )
        scan = partial(_scan_list_chunks, self.router.width, k)
        hits = map_batches(
            combined.sortWithinPartitions("part", "is_query"),
            scan,
            f"part long, {_HITS_SCHEMA}",
        )
        top_k = self._merge(hits, int(n_chunks.sum()), k).selectExpr(
            "query_id", "posexplode(hits) AS (at, hit)"
        )
        return top_k.selectExpr(
            "query_id", "at + 1 AS rank", "hit.vec_id", "0 - hit.cost AS score"
        )

    def _without_spare_copies(self, k: int) -> DataFrame:
        """Keep the ``k + 1`` smallest ids among identical vectors: they always tie, and one may be the query."""
        hashed = self.postings.selectExpr(
            "*", "struct(xxhash64(embedding), xxhash64(1, embedding)) AS digest"
        )
        ranked = hashed.selectExpr(
            "*", "row_number() OVER (PARTITION BY digest ORDER BY vec_id) AS copy_no"
        )
        cutoffs = ranked.filter(f"copy_no = {k + 2}").selectExpr(
            "digest", "vec_id AS first_spare"
        )
        joined = join_lookup(hashed, cutoffs, ["digest"], ["vec_id"], "left")
        return joined.filter("(vec_id >= first_spare) IS NOT TRUE").select(
            *self.postings.columns
        )

    def _stand_ins(
        self, postings: DataFrame, queries: DataFrame, size: int
    ) -> pa.Table:
        flagged = postings.select("vec_id").join(
            queries.selectExpr("vec_id", "true AS is_query"), "vec_id", "left"
        )
        sample = flagged.orderBy(
            "is_query", random_key("stand-ins", self.settings.seed, "vec_id")
        ).take(size)
        n_non_query = sum(not row.is_query for row in sample)
        ids = local_frame(
            postings.sparkSession,
            [row[:1] for row in sample[: max(n_non_query, size // 8)]],
            "vec_id long",
        )
        return (
            postings.join(broadcast(ids), "vec_id")
            .drop("lists")
            .toArrow()
            .sort_by("vec_id")
        )

    def _merge(self, hits: DataFrame, n_chunks: int, k: int) -> DataFrame:
        """Tree-aggregate each query's top ``k`` distinct hits, so that collected arrays don't grow with the index."""
        top_hits_sql = f"slice(sort_array(flatten(collect_list(hits))), 1, {k * self.settings.max_replicas})"
        while True:
            hits = hits.withColumn("part", expr(f"part DIV {MERGE_FAN_IN}"))
            hits = aggregate(
                hits,
                ["query_id", "part"],
                f"slice(array_distinct({top_hits_sql}), 1, {k}) AS hits",
            )
            if (n_chunks := math.ceil(n_chunks / MERGE_FAN_IN)) <= 1:
                return hits

    def _calibrate(
        self, queries: pa.Table, list_sizes: np.ndarray, k: int, recall: float
    ) -> tuple[float, int]:
        """Return a distance ratio and beam width that reach the target ``recall`` on ``queries``.

        The ratio is a quantile of the ratios required to find each true neighbour. The beam is widened until
        the lists actually selected by the graph search reach the target.
        """
        router = self.router
        exact = self._true_neighbours(queries, k)
        beam = BEAM_WIDTH
        if not len(exact):
            return 1.0, beam
        ratio = float(
            np.quantile(
                exact["needed"].to_numpy(),
                recall + BEAM_MISS_RATE * (1 - recall),
                method="higher",
            )
        )
        expected = list(zip(exact["query_id"].to_pylist(), exact["lists"].to_pylist()))
        while beam < len(router.graph):
            probes = pa.Table.from_batches(
                router.select(ratio, beam, list_sizes, k + 1, queries.to_batches())
            )
            selected = dict(
                zip(
                    probes["vec_id"].to_pylist(),
                    (lists.values.to_numpy() for lists in probes["lists"]),
                )
            )
            if (
                np.mean(
                    [
                        np.isin(selected[query_id], lists).any()
                        for query_id, lists in expected
                    ]
                )
                >= recall
            ):
                break
            beam *= 4
        return ratio, beam

    def _true_neighbours(self, queries: pa.Table, k: int) -> pa.Table:
        """Return a row per exact neighbour: ``query_id``, its ``lists``, and the ratio ``needed`` to probe one."""
        router = self.router
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = as_matrix(queries["embedding"], router.width)
        points = router.query_points(queries["embedding"])
        nearest = router.graph.nearest(points, BEAM_WIDTH)[1][:, 0]

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch["vec_id"].to_numpy()
                vectors = as_matrix(batch["embedding"], router.width)
                query_idx, vec_idx, score = find_top_k_hits(
                    query_ids, query_vectors, ids, vectors, k
                )
                lists = batch["lists"].take(vec_idx)
                point_idx = query_idx[lists.value_parent_indices().to_numpy()]
                dists = router.graph.distances(
                    points[point_idx], lists.values.to_numpy()[:, None]
                )[:, 0]
                ratios = np.minimum.reduceat(
                    _distance_ratios(dists, nearest[point_idx]),
                    lists.offsets.to_numpy()[:-1],
                )
                hits = {
                    "query_id": query_ids[query_idx],
                    "vec_id": ids[vec_idx],
                    "score": score,
                }
                yield pa.record_batch(hits | {"lists": lists, "needed": ratios})

        ddl = (
            "query_id long, vec_id long, score double, lists array<int>, needed double"
        )
        rank = expr(
            "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        )
        ranked = map_batches(self.postings, brute_force_search, ddl).withColumn(
            "at", rank
        )
        return (
            ranked.filter(f"at <= {k}").select("query_id", "lists", "needed").toArrow()
        )


def find_top_k_hits(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, vector index, score) arrays of each query's ranked top ``k``, excluding self-matches.

    Rounding in a matrix product depends on its shape, so the product is only used to select candidates. Final
    scores are summed in dimension order, so identical vectors get identical scores in every posting list.
    """
    approx_scores = queries @ vectors.T
    is_not_self = query_ids[:, None] != ids
    approx_scores[~is_not_self] = -np.inf
    cutoff = (
        np.partition(approx_scores, -k, axis=1)[:, -k]
        if len(ids) > k
        else np.full(len(queries), -np.inf)
    )
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    query_idx, vec_idx = np.nonzero(
        is_not_self & (approx_scores >= (cutoff - tolerance)[:, None])
    )
    score = np.zeros(len(query_idx))
    for query_values, values in zip(queries.T.copy(), vectors.T.copy()):
        score += query_values[query_idx] * values[vec_idx]
    order = np.lexsort((ids[vec_idx], -score, query_idx))
    top_k = order[enumerate_runs(np.bincount(query_idx))[1] < k]
    return query_idx[top_k], vec_idx[top_k], score[top_k]


def _scan_list_chunks(
    width: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load one posting list chunk at a time and score its queries in streaming batches."""

    def iter_keyed_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = 2 * batch["part"].to_numpy() + batch["is_query"].to_numpy(
                zero_copy_only=False
            )
            yield from (
                (int(keys[rows.start]), batch[rows]) for rows in iter_equal_runs(keys)
            )

    loaded_chunk_id = None
    for key, runs in groupby(iter_keyed_runs(), itemgetter(0)):
        (chunk_id, is_query), runs = divmod(key, 2), map(itemgetter(1), runs)
        if not is_query:
            table = pa.Table.from_batches(runs)
            loaded_chunk_id = chunk_id
            ids = table["vec_id"].to_numpy()
            vectors = as_matrix(table["embedding"], width)
        elif chunk_id == loaded_chunk_id:
            for probes in _steps(runs):
                query_ids = probes["vec_id"].to_numpy()
                query_idx, vec_idx, score = find_top_k_hits(
                    query_ids, as_matrix(probes["embedding"], width), ids, vectors, k
                )
                hits = pa.StructArray.from_arrays(
                    [-score, ids[vec_idx]], ["cost", "vec_id"]
                )
                hits = pa.ListArray.from_arrays(
                    sizes_to_offsets(np.bincount(query_idx, minlength=len(probes))),
                    hits,
                )
                yield pa.record_batch(
                    {"part": probes["part"], "query_id": query_ids, "hits": hits}
                )


def _distance_ratios(distances: np.ndarray, nearest: np.ndarray) -> np.ndarray:
    """Divide distances by the nearest distance. The epsilon avoids division by zero for a query on a centroid."""
    return (distances.astype(np.float64) + 1e-3) / (nearest.astype(np.float64) + 1e-3)


def _steps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[i : i + VECTORS_PER_BATCH]
        for batch in batches
        for i in range(0, len(batch), VECTORS_PER_BATCH)
    )


def _deduplicate_valid_vectors(vectors: DataFrame) -> DataFrame:
    valid_df = vectors.select(vec_id(), embedding(vectors)).filter(
        f"vec_id IS NOT NULL AND {IS_VALID_EMBEDDING}"
    )
    return materialize(aggregate(valid_df, ["vec_id"], "min(embedding) AS embedding"))


def _sample_rows(df: DataFrame, n_rows: int, size: int, seed: int) -> pa.Table:
    """Sample the ``size`` rows with the smallest random keys. An oversampling pre-filter avoids sorting the rest."""
    sample_key = shiftrightunsigned(random_key("vectors", seed, "vec_id"), 1) / 2.0**63
    return (
        df.filter(sample_key <= (1.1 * size + 100) / max(1, n_rows))
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )
