"""Exact per-class ROC and precision-recall AUC for many models, shuffling only the scores.

Cross-validation produces one score per row, repeat and class. Storing each as a keyed Spark row would multiply
the size of every shuffle and sort. Instead, each task sorts its scores and emits one packed, sorted run per
score-range bucket of a curve. Each run also carries the task's count of scores above that bucket, so buckets
can be processed independently. Sampling only determines the bucket boundaries; the result is exact.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from foldsmith.operators.grouping import aggregate
from foldsmith.runtime import Batches, map_batches, map_groups, coalesce_batches

SCORES_PER_SLICE = 2**20
SAMPLES_PER_BUCKET = 500

# Bytes of input a task sorts at a time, and the target number of scores per task when aggregating buckets.
BYTES_PER_SORT = 32 * 2**20
SCORES_PER_TASK = 2**23


class _SortedRun(NamedTuple):
    """Distinct sort keys (``marks``), their ``counts``, and the (positive, total) row counts ``above`` the bucket.

    A sort key is a score's bit pattern followed by one bit that is set for positives, so keys sort in score order.
    """

    marks: np.ndarray
    counts: np.ndarray
    above: tuple[int, int]


def class_curve_areas(
    scores: DataFrame, keys: Sequence[str], classes: Mapping[int, int]
) -> DataFrame:
    """Compute one-vs-rest :func:`~foldsmith.operators.curves.curve_areas` metrics per group and ``class_no``.

    ``classes`` maps indices in ``probs`` to classes. Rows with a null class and scores outside [0, 1] are ignored.
    """
    names = [f"_score_{position}" for position in classes]
    score_exprs = (
        f"IF(get(probs, {i}) >= 0 AND get(probs, {i}) <= 1, double(get(probs, {i})), NULL)"
        for i in classes
    )
    df = scores.filter("true_class IS NOT NULL").selectExpr(
        *keys, "true_class", *map("{} AS {}".format, score_exprs, names)
    )
    n_rows, max_group_size = (
        aggregate(df, keys, "count(*) AS _n")
        .selectExpr("sum(_n)", "max(_n)")
        .collect()[0]
    )
    cuts = _cuts(df, keys, names, math.ceil((max_group_size or 0) / SCORES_PER_SLICE))
    n_scores = (n_rows or 1) * len(classes)
    n_cores = scores.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(n_scores / SCORES_PER_TASK),
        min(n_cores, math.ceil(n_scores / SCORES_PER_SLICE)),
    )

    def build_schema(ddl: str) -> StructType:
        return StructType(
            [*df.select(*keys).schema, *StructType.fromDDL(f"class_no int, {ddl}")]
        ).toNullable()

    curve = [*keys, "class_no"]
    pack_runs = partial(
        _pack_sorted_runs, list(keys), dict(zip(names, classes.values())), cuts
    )
    runs = map_batches(
        df, pack_runs, build_schema("_slice int, _run binary")
    ).repartition(n_tasks, *curve, "_slice")
    partial_schema = build_schema(
        "positives bigint, negatives bigint, roc double, pr double"
    )
    return aggregate(
        map_groups(
            runs,
            [*curve, "_slice"],
            partial(_compute_partial_areas, curve),
            partial_schema,
        ),
        curve,
        "sum(positives) AS n_positive",
        "sum(negatives) AS n_negative",
        "try_divide(sum(roc), double(sum(positives)) * sum(negatives)) AS auc_roc",
        "try_divide(sum(pr), sum(positives)) AS auc_pr",
    ).filter("n_positive + n_negative > 0")


def _cuts(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], n_buckets: int
) -> dict[tuple, list[float]]:
    """Estimate bucket boundaries for large groups, keyed by the group's key values and the score column name."""
    if n_buckets <= 1:
        return {}
    fraction = min(1.0, SAMPLES_PER_BUCKET / SCORES_PER_SLICE)
    quantile_levels = ", ".join(f"{i / n_buckets}D" for i in range(1, n_buckets))
    quantile_exprs = (
        f"array_distinct(percentile_approx({name}, array({quantile_levels}))) AS {name}"
        for name in names
    )
    sample_stats = aggregate(
        df.sample(fraction, 1), keys, "count(*) AS _n", *quantile_exprs
    )
    large_groups = sample_stats.filter(f"_n > {fraction * SCORES_PER_SLICE}").collect()
    return {
        (*group[: len(keys)], name): group[name] or []
        for group in large_groups
        for name in names
    }


def _pack_sorted_runs(
    keys: list[str],
    classes: Mapping[str, int],
    cuts: Mapping[tuple, list[float]],
    batches: Batches,
) -> Batches:
    for batch in coalesce_batches(batches, BYTES_PER_SORT):
        labels = batch["true_class"].to_numpy()
        scores = {name: batch[name].to_numpy(zero_copy_only=False) for name in classes}
        indexed = pa.table(
            {**{key: batch[key] for key in keys}, "_row": np.arange(len(batch))}
        )
        groups = indexed.group_by(keys, use_threads=False).aggregate([("_row", "list")])
        for group_index, row_list in enumerate(groups["_row_list"]):
            indices = row_list.values.to_numpy()
            group = [groups[key][group_index].as_py() for key in keys]
            for name, label in classes.items():
                runs = list(
                    _runs(
                        scores[name].take(indices),
                        labels.take(indices) == label,
                        cuts.get((*group, name), []),
                    )
                )
                columns = {
                    key: groups[key].take([group_index] * len(runs)).combine_chunks()
                    for key in keys
                }
                columns["class_no"] = np.full(len(runs), label, np.int32)
                yield pa.record_batch(
                    columns
                    | {"_slice": np.arange(len(runs), dtype=np.int32), "_run": runs}
                )


def _encode_sort_keys(scores: np.ndarray | Sequence[float]) -> np.ndarray:
    # The shift drops the sign bit, so -0.0 and 0.0 get the same key.
    return np.asarray(scores, np.float64).view(np.int64) << 1


def _runs(
    scores: np.ndarray, is_positive: np.ndarray, cuts: Sequence[float]
) -> Iterator[bytes]:
    sort_keys, counts = np.unique(
        (_encode_sort_keys(scores) | is_positive)[~np.isnan(scores)], return_counts=True
    )
    positives = counts * (sort_keys & 1)
    downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    counts_above = int(positives.sum()), int(counts.sum())
    for start, end in pairwise(
        [0, *sort_keys.searchsorted(_encode_sort_keys(cuts)), len(sort_keys)]
    ):
        counts_above = counts_above[0] - int(positives[start:end].sum()), counts_above[
            1
        ] - int(counts[start:end].sum())
        yield pickle.dumps(
            _SortedRun(sort_keys[start:end], downcast_counts[start:end], counts_above)
        )


def _compute_partial_areas(curve: Sequence[str], group: pa.Table) -> pa.Table:
    """Compute one bucket's unnormalized ROC and PR areas by the trapezoidal rule, in descending score order."""
    sort_keys, counts, counts_above = zip(*map(pickle.loads, group["_run"].to_pylist()))
    sort_keys, (tp_above, n_above) = np.concatenate(sort_keys), np.sum(
        counts_above, axis=0
    )
    order = sort_keys.argsort()[::-1]
    sort_keys = sort_keys.take(order)
    counts = np.concatenate(counts).take(order).astype(np.int64)
    threshold_indices = np.flatnonzero(np.diff(sort_keys >> 1, append=-1))
    tp = tp_above + np.append(
        0, (counts * (sort_keys & 1)).cumsum().take(threshold_indices)
    )
    n_rows = n_above + np.append(0, counts.cumsum().take(threshold_indices))
    positives = np.diff(tp)
    negatives = np.diff(n_rows - tp)
    precision = np.divide(tp, n_rows, out=np.ones(len(tp)), where=n_rows > 0)
    terms = {
        "positives": positives,
        "negatives": negatives,
        "roc": negatives * (tp[1:] - positives / 2),
        "pr": positives * (precision[1:] + precision[:-1]) / 2,
    }
    return pa.table(
        {key: group[key][:1] for key in curve}
        | {name: [values.sum()] for name, values in terms.items()}
    )
