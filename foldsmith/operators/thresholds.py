"""Threshold sweeps and score histograms for binary classification.

Both are derived from class counts in twenty equal-width bins, so one pass covers every threshold.
The input must have a ``score`` that is neither null nor NaN and a boolean ``positive`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from foldsmith.operators.grouping import aggregate

N_BINS = 20


def bin_counts(scores: DataFrame, keys: Sequence[str], *extra_aggs: str) -> DataFrame:
    """Return one row per group with per-bin counts in the arrays ``positives`` and ``negatives``.

    Bin b covers [b/20, (b+1)/20); out-of-range scores are clamped to the first or last bin.
    This is a single aggregation, so it also supports streaming. ``extra_aggs`` are additional aggregate expressions.
    """
    nearest_edge = f"int(rint(least(greatest(score, 0D), 1D) * {N_BINS}))"
    # Compare against the edge as a double; multiplying the score instead would put values near it in the wrong bin.
    bin_no = f"greatest(0, least({N_BINS - 1}, edge - int(score < edge / {N_BINS}D)))"
    binned = scores.selectExpr("*", f"{nearest_edge} AS edge").selectExpr(
        "*", f"2 * {bin_no} + int(positive) AS cell"
    )

    def build_counts_sql(label: int) -> str:
        count_exprs = (
            f"count(IF(cell = {2 * bin_index + label}, 1, NULL))"
            for bin_index in range(N_BINS)
        )
        return f"array({', '.join(count_exprs)})"

    return aggregate(
        binned,
        keys,
        f"{build_counts_sql(1)} AS positives",
        f"{build_counts_sql(0)} AS negatives",
        *extra_aggs,
    )


def score_histogram(counts: DataFrame) -> DataFrame:
    """Explode the output of :func:`bin_counts` into one row per group and bin, including empty bins."""
    bins = counts.selectExpr("*", "posexplode(negatives) AS (bin_no, n_class_0)")
    return bins.selectExpr("*", "positives[bin_no] AS n_class_1").drop(
        "positives", "negatives"
    )


def threshold_sweep(counts: DataFrame) -> DataFrame:
    """Compute confusion counts and rates at each interior bin edge of :func:`bin_counts`.

    A score at or above the threshold predicts class 1. A rate is null when its denominator is 0, and the
    F-measure is null when there are no true positives.
    """

    def build_slice_sum_sql(column: str, start: str, length: str) -> str:
        return f"aggregate(slice({column}, {start}, {length}), 0L, (so_far, n) -> so_far + n)"

    return (
        counts.selectExpr("*", f"explode(sequence(1, {N_BINS - 1})) AS step")
        .selectExpr(
            "* EXCEPT (positives, negatives)",
            f"step / {N_BINS}D AS threshold",
            f"{build_slice_sum_sql('positives', 'step + 1', str(N_BINS))} AS tp",
            f"{build_slice_sum_sql('positives', '1', 'step')} AS fn",
            f"{build_slice_sum_sql('negatives', 'step + 1', str(N_BINS))} AS fp",
            f"{build_slice_sum_sql('negatives', '1', 'step')} AS tn",
        )
        .selectExpr(
            "*",
            "try_divide(tp + tn, tp + fn + fp + tn) AS accuracy",
            "try_divide(tp, tp + fp) AS precision",
            "try_divide(tp, tp + fn) AS recall",
            "try_divide(tn, tn + fp) AS specificity",
            "IF(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL) AS f_measure",
        )
    )


def best_threshold(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's threshold with the highest F-measure (lowest threshold on ties) and the F-measure at 0.5."""
    best = aggregate(
        sweep.filter("tp > 0"),
        keys,
        "max_by(struct(step, threshold, precision, recall, f_measure), struct(f_measure, -step)) AS best",
        f"max(IF(step = {N_BINS // 2}, f_measure, NULL)) AS f_measure_at_half",
    )
    return best.select(*keys, "best.*", "f_measure_at_half")


def reliability(scores: DataFrame, keys: Sequence[str], n_bins: int = 10) -> DataFrame:
    """Compute the mean ``score`` and the fraction of ``positive`` rows for each group and non-empty bin.

    The two match when the scores are calibrated probabilities.
    """
    binned = scores.selectExpr(
        "*", f"int(least(floor(score * {n_bins}), {n_bins - 1})) AS bin_no"
    )
    rate_exprs = "avg(score) AS predicted_share", "avg(int(positive)) AS observed_share"
    return aggregate(binned, [*keys, "bin_no"], "count(*) AS n_rows", *rate_exprs)
