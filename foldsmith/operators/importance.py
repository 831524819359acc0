"""Feature importance averaging across folds and threshold-based feature selection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from foldsmith.functions.numbers import TIE_DECIMALS, is_finite
from foldsmith.operators.fold_columns import pivot_by_fold
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.scores import RUN_KEYS

INTERCEPT = "intercept"

# A feature is selected if its mean importance exceeds the threshold. The strict threshold is for
# unlabelled test data.
KEEP_THRESHOLD = 0.0
STRICT_KEEP_THRESHOLD = 0.0001


def mean_importances(fold_importances: DataFrame, fold_columns: DataFrame) -> DataFrame:
    """Return each feature's finite importances (``by_fold``), their mean and a ``complete`` flag.

    Duplicate rows count once. ``fold_columns`` lists the folds of each run.
    """
    finite_df = fold_importances.withColumn(
        "importance", when(is_finite("importance"), col("importance"))
    )
    pivoted_df = pivot_by_fold(
        finite_df, fold_columns, RUN_KEYS, ["feature"], "importance"
    )
    return pivoted_df.selectExpr(
        "* EXCEPT (mean)", f"round(mean, {TIE_DECIMALS}) AS importance_mean"
    )


def select_features_by_importance(importance_means: DataFrame) -> DataFrame:
    """List, per run, the complete features above each threshold and those dropped for a negative mean."""
    is_feature = f"feature != '{INTERCEPT}'"

    def feature_list_sql(condition: str) -> str:
        return f"sort_array(collect_list(IF({is_feature} AND complete AND importance_mean {condition}, feature, NULL)))"

    return aggregate(
        importance_means,
        RUN_KEYS,
        f"count_if({is_feature}) AS n_features",
        f"{feature_list_sql(f'> {KEEP_THRESHOLD}D')} AS kept",
        f"{feature_list_sql(f'> {STRICT_KEEP_THRESHOLD}D')} AS kept_strict",
        f"{feature_list_sql('< 0')} AS dropped_negative",
    )
