"""Data quality checks to run before training."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from foldsmith.operators.grouping import aggregate


def count_missing_values(df: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Count null, NaN and infinite values for each element of ``features`` in a single pass."""
    counts_sql = ", ".join(
        f"""struct(count_if(features[{index}] IS NULL) AS n_null,
                   count_if(isnan(features[{index}])) AS n_nan,
                   count_if(abs(features[{index}]) = double('inf')) AS n_infinite)"""
        for index in range(len(feature_names))
    )
    return (
        df.selectExpr("count(*) AS n_rows", f"array({counts_sql}) AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (position, gaps)")
        .select(
            lit(list(feature_names))[col("position")].alias("feature"),
            "n_rows",
            "gaps.*",
        )
        .selectExpr("*", "n_null + n_nan + n_infinite = 0 AS complete")
    )


def find_duplicate_ids(train: DataFrame, test: DataFrame) -> DataFrame:
    """Return IDs duplicated within or across the training and test data, with their distinct class counts."""
    combined = train.selectExpr(
        "sample_id", "true_class", "true AS in_train"
    ).unionByName(test.selectExpr("sample_id", "true_class", "false AS in_train"))
    id_counts = aggregate(
        combined.filter("sample_id IS NOT NULL"),
        ["sample_id"],
        "count_if(in_train) AS n_train",
        "count_if(NOT in_train) AS n_test",
        "count(DISTINCT true_class) AS n_classes",
    )
    return id_counts.filter("n_train + n_test > 1")


def check_label_contiguity(labels: DataFrame, datasets: DataFrame) -> DataFrame:
    """Check that each dataset's ``label`` values are consecutive integers starting at 0.

    ``datasets`` contains the distinct keys to report on. A null label represents a non-numeric value.
    """
    keys = datasets.columns
    label_counts = datasets.join(
        aggregate(labels, [*keys, "label"], "count(*) AS n"), keys, "left"
    )
    report = aggregate(
        label_counts.fillna({"n": 0}),
        keys,
        "sum(n) AS n_records",
        "sum(IF(label IS NULL, n, 0)) AS n_not_number",
        "sum(IF(label != rint(label), n, 0)) AS n_fractional",
        "min(label) AS min_label",
        "max(label) AS max_label",
        "count_if(label = rint(label)) AS n_classes",
    )
    is_contiguous = "n_classes >= 2 AND min_label = 0 AND max_label = n_classes - 1"
    return report.selectExpr(
        "*", f"n_not_number = 0 AND n_fractional = 0 AND {is_contiguous} AS valid"
    )
