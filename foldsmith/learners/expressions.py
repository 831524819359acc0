"""Score linear models with Catalyst expressions, avoiding Python on the executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from foldsmith.functions.names import quoted
from foldsmith.functions.numbers import array_literal_sql, array_argmax
from foldsmith.functions.sparse import is_sparse
from foldsmith.learners.base import Model, get_passthrough_columns

# Maximum number of terms to inline for code generation. More would make the generated method too large for
# the JVM to compile, so larger models loop over an array of weights instead.
MAX_INLINE_TERMS = 64


def score_linear(rows: DataFrame, model: Model, weights: np.ndarray) -> DataFrame:
    """Implement :meth:`Learner.score` for one model. ``weights`` has one row per target class, intercept last."""
    if model.task.holdout:
        rows = rows.filter("folds[{}] = {}".format(*model.task.holdout))
    scored = rows.withColumn(
        "_margins",
        F.expr((_sparse_margins_sql if is_sparse(rows) else _margins)(model, weights)),
    )
    if len(weights) == 1:
        scored = scored.withColumn("_positive", F.expr("1 / (1 + exp(-_margins[0]))"))
        scored = scored.withColumn("probs", F.expr("array(1 - _positive, _positive)"))
    else:
        column_exprs = {
            "_logs": "transform(_margins, margin -> least(margin, 0D) - log1p(exp(-abs(margin))))",
            "_shares": "zip_with(_logs, array_repeat(array_max(_logs), size(_logs)), (own, top) -> exp(own - top))",
            "_totals": "array_repeat(aggregate(_shares, 0D, (total, share) -> total + share), size(_shares))",
            "probs": "zip_with(_shares, _totals, (share, total) -> share / total)",
        }
        for name, expr in column_exprs.items():
            scored = scored.withColumn(name, F.expr(expr))
    prediction = F.expr(array_literal_sql(model.classes, "int"))[
        array_argmax("probs")
    ].alias("pred_class")
    return scored.select(
        *map(quoted, get_passthrough_columns(rows)),
        lit(0).alias("model_no"),
        "probs",
        prediction,
    )


def _margins(model: Model, weights: np.ndarray) -> str:
    """Build SQL for the margins array. The inline and loop forms both sum in feature order, then add the intercept."""
    terms = [
        (index, model.scaler.means[index], model.scaler.scales[index])
        for index in model.task.columns
    ]
    if len(weights) * len(terms) <= MAX_INLINE_TERMS:
        return f"array({', '.join(_inline_weighted_sum_sql(terms, coefs) for coefs in weights.tolist())})"
    class_params = [
        {
            "terms": [
                dict(zip(("at", "mean", "scale"), term), weight=weight)
                for term, weight in zip(terms, coefs)
            ]
        }
        | {"intercept": coefs[-1]}
        for coefs in weights.tolist()
    ]
    element_type = "struct<terms: array<struct<at: int, mean: double, scale: double, weight: double>>, intercept: double>"
    merge_sql = "(total, term) -> total + term.weight * ((features[term.at] - term.mean) / term.scale)"
    return f"transform({array_literal_sql(class_params, element_type)}, line -> aggregate(line.terms, 0D, {merge_sql}) + line.intercept)"


def _sparse_margins_sql(model: Model, weights: np.ndarray) -> str:
    """Sparse version of :func:`_margins`: add each stored value's contribution to the margin of an all-zero row."""
    columns = list(model.task.columns)
    slopes = np.zeros((len(weights), len(model.scaler.means)))
    slopes[:, columns] = weights[:, :-1] / np.take(model.scaler.scales, columns)
    intercepts = weights[:, -1] - slopes @ model.scaler.means
    class_params = [
        {"slopes": coefs, "at_zero": intercept}
        for coefs, intercept in zip(slopes.tolist(), intercepts.tolist())
    ]
    terms = "zip_with(features.indices, features.values, (at, value) -> line.slopes[at] * value)"
    margin = f"aggregate({terms}, 0D, (total, term) -> total + term) + line.at_zero"
    return f"transform({array_literal_sql(class_params, 'struct<slopes: array<double>, at_zero: double>')}, line -> {margin})"


def _inline_weighted_sum_sql(
    terms: Sequence[tuple[int, float, float]], weights: Sequence[float]
) -> str:
    standardised = (
        f"((features[{index}] - ({mean}D)) / {scale}D)" for index, mean, scale in terms
    )
    products = [
        f"({weight}D) * {value}" for value, weight in zip(standardised, weights)
    ]
    return " + ".join([*products, f"({weights[-1]}D)"])
