"""ROC and precision-recall curves, their AUCs, and score quantiles.

The input must have a non-null, non-NaN ``score`` and a boolean ``positive``. Tied scores form
one point. Unlike in Spark ML, the precision-recall curve starts at recall 0 and precision 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.operators.ordering import count_bounds_below, with_running_aggregates

# Quantile sketches have a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000

_CLASS_COUNTS = (
    "count_if(positive) AS positives",
    "count_if(NOT positive) AS negatives",
)
_CUMULATIVE_COUNTS = {"tp": "positives", "fp": "negatives"}


def explode_one_vs_rest(
    scores: DataFrame, keys: Sequence[str], classes: Sequence[int] | None = None
) -> DataFrame:
    """Explode ``probs`` into one row per ``class_no``, keeping only probabilities in [0, 1].

    Element i maps to ``classes[i]``, or to class i if ``classes`` is not given.
    """
    class_expr = (
        "position"
        if classes is None
        else f"array({', '.join(map(str, classes))})[position]"
    )
    return (
        scores.filter("true_class IS NOT NULL")
        .selectExpr(*keys, "true_class", "posexplode(probs) AS (position, score)")
        .filter("score >= 0 AND score <= 1")
        .selectExpr(
            *keys,
            f"{class_expr} AS class_no",
            "score",
            f"true_class = {class_expr} AS positive",
        )
    )


def curve_points(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ROC and precision-recall points for each distinct score, numbered in descending score order."""
    rows, points = _counts_by_score(scored, keys)
    sums = {"point_no": "1", **_CUMULATIVE_COUNTS}
    totals = {"all_positives": "positives", "all_negatives": "negatives"}
    return with_running_aggregates(
        points, keys, ["negated"], sums=sums, totals=totals, sample_from=rows
    ).selectExpr(
        *keys,
        "point_no",
        "0 - negated AS score",
        "tp",
        "fp",
        "tp / (tp + fp) AS precision",
        "try_divide(tp, all_positives) AS recall",
        "try_divide(fp, all_negatives) AS fp_rate",
    )


def curve_areas(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ``auc_roc`` and ``auc_pr``. Each is null if a class it requires is missing."""
    rows, points = _counts_by_score(scored, keys)
    return _integrate_curves(
        with_running_aggregates(
            points,
            keys,
            ["negated"],
            sums=_CUMULATIVE_COUNTS,
            sample_from=rows,
            carry_from=rows,
        ),
        keys,
    )


def approximate_curve_areas(
    scored: DataFrame, keys: Sequence[str], n_quantiles: int = 1000
) -> DataFrame:
    """Approximate ROC and precision-recall AUC in two scans, shuffling only sketches and bin counts.

    Scores are binned at quantiles of the positives. Each boundary value gets its own bin, so heavily
    tied scores stay exact. All other bins hold at most about 1/``n_quantiles`` of the positives each.
    With the default, the error is within 0.001 for ROC AUC and 0.01 for precision-recall AUC,
    regardless of score distribution or class balance.
    """
    quantile_levels = ", ".join(f"{i / n_quantiles}D" for i in range(n_quantiles + 1))
    quantiles_expr = f"array_distinct(percentile_approx(score, array({quantile_levels}), {SKETCH_ACCURACY})) AS cuts"
    boundaries = aggregate(scored.filter("positive"), keys, quantiles_expr)
    with_boundaries = join_lookup(
        scored, boundaries, keys, spread_by=["score"], how="left"
    )
    binned = count_bounds_below(
        with_boundaries, "score", "cuts", n_quantiles + 1, "passed"
    ).selectExpr(
        *keys, "positive", "2 * passed - int(get(cuts, passed - 1) <=> score) AS bin"
    )
    # A group has at most 2 * n_quantiles + 3 bins, so a plain window is safe.
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY bin DESC)"
    bins = aggregate(binned, [*keys, "bin"], *_CLASS_COUNTS)
    return _integrate_curves(
        bins.selectExpr(
            "*", f"sum(positives) {window} AS tp", f"sum(negatives) {window} AS fp"
        ),
        keys,
    )


def score_quantiles(
    scored: DataFrame, keys: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Return the approximate score at each percentile ``pct`` per group. Each result is an observed score."""
    quantile_levels = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_expr = f"percentile_approx(score, array({quantile_levels}), {SKETCH_ACCURACY}) AS scores"
    explode_expr = f"inline(arrays_zip(array({', '.join(map(str, percentiles))}), scores)) AS (pct, score)"
    summary = aggregate(scored, keys, "count(*) AS n_rows", quantiles_expr)
    return summary.selectExpr("*", explode_expr).select(*keys, "pct", "n_rows", "score")


def _counts_by_score(
    scored: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return ``positives`` and ``negatives`` by ``negated`` score, both per row and summed per distinct score."""
    indicator_exprs = (
        "int(positive IS TRUE) AS positives",
        "int(positive IS FALSE) AS negatives",
    )
    rows = scored.selectExpr(*keys, "0 - score AS negated", *indicator_exprs)
    return rows, aggregate(
        rows,
        [*keys, "negated"],
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
    )


def _integrate_curves(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute both AUCs by the trapezoidal rule, deriving the previous point from each row's counts to avoid a lag."""
    previous_precision = (
        "coalesce(try_divide(tp - positives, tp + fp - positives - negatives), 1D)"
    )
    return aggregate(
        points,
        keys,
        "sum(positives) AS n_positive",
        "sum(negatives) AS n_negative",
        "try_divide(sum(negatives * (tp - positives / 2)), double(sum(positives)) * sum(negatives)) AS auc_roc",
        f"try_divide(sum(positives * (tp / (tp + fp) + {previous_precision}) / 2), sum(positives)) AS auc_pr",
    )
