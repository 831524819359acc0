"""Dataset validation to run before a long-running job."""

from __future__ import annotations

from functools import partial

from pyspark.sql.functions import lit

from foldsmith.operators import validation
from foldsmith.runtime import local_frame, run_concurrently
from foldsmith.sources.datasets import Dataset
from foldsmith.sources.outputs import OutputFolder


def check_dataset(train: Dataset, test: Dataset | None, out: OutputFolder) -> None:
    """Report missing values, the label domain, and duplicate IDs within or across the datasets."""
    out.begin(f"{train.name}_check", {"test": test and test.name})
    datasets = [train, test.aligned_with(train)] if test else [train]
    reports = {}
    for dataset in datasets:
        reports[f"{dataset.name}_missing_values"] = validation.count_missing_values(
            dataset.rows(), dataset.feature_names
        )
        labels = dataset.labels().withColumn("dataset", lit(dataset.name))
        dataset_keys = local_frame(dataset.spark, [(dataset.name,)], "dataset string")
        reports[f"{dataset.name}_label_domain"] = validation.check_label_contiguity(
            labels, dataset_keys
        )
    test_rows = datasets[1].rows() if test else train.rows().filter("false")
    reports[f"{train.name}_repeated_ids"] = validation.find_duplicate_ids(
        train.rows(), test_rows
    )

    def write_report(name: str) -> None:
        out.csv(f"{name}.csv", lambda: reports[name])

    run_concurrently(train.spark, (partial(write_report, name) for name in reports))
