"""Report tests on small inputs with hand-computed expected values. The invalid input values are synthetic."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foldsmith.queries import data_checks, fold_reports, tables

FEATURES = "row_id bigint, sample_id string, true_class int, f_a double, f_b int"

# Learner, fold, sample ID, true class, predicted class and the probability of class 1.
SCORES = [
    ("rf", 0, "a", 1, 1, 0.9),
    ("rf", 0, "b", 1, 0, 0.4),
    ("rf", 0, "c", 0, 0, 0.4),
    ("rf", 0, "d", 0, 0, 0.1),
    ("rf", 0, "e", None, 1, 0.5),
    ("rf", 1, "a", 1, 1, 0.7),
    ("rf", 1, "f", 1, 1, 1.0),
    ("svm", 0, "a", 1, 0, math.nan),
    ("xgb", 0, None, 0, 0, 0.2),
]

# Feature importances for folds 0 and 1, where available.
IMPORTANCES = {
    "big": [0.5, math.nan],
    "tiny": [0.0002, 0],
    "zero": [1, -1],
    "against": [-1, 0],
    "once": [9],
}

TABLES = {
    "fold_scores": [
        ("x", learner, 0, *row, [1 - prob, prob], None)
        for learner, *row, prob in SCORES
    ],
    "fold_importances": [
        ("x", "rf", 0, fold, feature, value)
        for feature, values in (IMPORTANCES | {"intercept": [1, 1]}).items()
        for fold, value in [*enumerate(values), (0, values[0])]
    ],
    "csv_files": [
        (1, "train", "id,b,y,a\r\np,1,0,1\r\nq,1,1.0,1\r\n\r\nshort\r\n", None),
        (2, "train", '\N{BYTE ORDER MARK}y,"C",id,a\n1,1,r,1\n', None),
        (3, "test", "id,a,y\ns,1,2.5\nt,1,NA\nu,1,-1\n", None),
        (4, "test", "", None),
    ],
    "run_manifest": [
        (1, "train", "test", "id", "y", "lnsvm", "C=1,tol=x,C=2.5e-1, seed=3", None),
        (2, "test", "none", "id", "y", "lnsvm", "0", None),
        (3, "none", "test", "id", "y", "LNSVM", None, None),
    ],
    "param_space": [
        (i, "lnsvm", name, "float", 0, 1) for i, name in enumerate(["C", "tol", "seed"])
    ],
    "binary_train": [
        (1, "07", 0, None, None),
        (2, "07", 1, math.nan, 1),
        (3, "7", 9, 1, 1),
        (4, None, 1, 1, 1),
    ],
    "binary_test": [
        (1, "7", None, -math.inf, 1),
        (2, None, 0, 1, 1),
        (3, "7 ", 0, 1, 1),
    ],
    "unlabelled_rows": [(1, "a", None, 1, 1)],
    "multi_rows": [(1, "a", 4, math.inf, 1), (2, "a", 4, math.nan, 1)],
}


@pytest.fixture(scope="module")
def check(spark, tmp_path_factory):
    """Return a helper that asserts on selected columns of a job's output, optionally filtered by a predicate."""
    tables_dir = tmp_path_factory.mktemp("worked")
    for name, rows in TABLES.items():
        schema = to_arrow_schema(StructType.fromDDL(tables.SCHEMAS.get(name, FEATURES)))
        pq.write_table(
            pa.table(list(map(list, zip(*rows))), schema=schema),
            tables_dir / f"{name}.parquet",
        )

    def assert_job_output(
        job, columns: str, expected: list[tuple], where: str = "true"
    ) -> None:
        actual = sorted(
            map(
                tuple,
                job(spark, str(tables_dir))
                .where(where)
                .select(*columns.split())
                .collect(),
            )
        )
        assert actual == [
            tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
            for row in expected
        ]

    return assert_job_output


def test_confusion_matrix(check):
    expected = [(0, 0, 0, 2), (0, 0, 1, 0), (0, 1, 0, 1), (0, 1, 1, 1), (1, 1, 1, 2)]
    check(
        fold_reports.fold_confusion_matrix,
        "fold true_class pred_class n",
        expected,
        "learner = 'rf'",
    )


def test_classification_report(check):
    expected = [
        ("rf", 0, 2, 3, 2 / 3, 1, 0.8),
        ("rf", 1, 2, 1, 1, 0.5, 2 / 3),
        ("svm", 0, 0, 1, 0, 0, 0),
    ]
    expected += [("svm", 1, 1, 0, 0, 0, 0), ("xgb", 0, 1, 1, 1, 1, 1)]
    columns = "learner class_no support n_predicted precision recall f1"
    check(fold_reports.fold_class_report, columns, expected, "fold = 0")


def test_roc_and_pr_auc(check):
    """Three of four positive-negative pairs are concordant and one is tied. Precision is 1 to recall 0.5, then 2/3."""
    expected = [
        ("rf", 0, 2, 2, 3.5 / 4, 1 / 2 + 5 / 12),
        ("rf", 1, 2, 0, None, 1),
        ("xgb", 0, 0, 1, None, None),
    ]
    check(
        fold_reports.fold_curve_areas,
        "learner fold n_positive n_negative auc_roc auc_pr",
        expected,
        "class_no = 1",
    )


def test_class_metric_means_skip_folds_with_missing_class_or_null_auc(check):
    expected = [(0, 1, 2, 2 / 3, 1, 0.8, 0.875), (1, 2, 2, 1, 0.75, 5 / 6, 0.875)]
    columns = "class_no n_folds support precision recall f1 auc_roc"
    check(fold_reports.cv_class_metric_means, columns, expected, "learner = 'rf'")


def test_threshold_sweep_of_mean_scores(check):
    """Mean scores are 1, 0.8 and 0.4 for the positive samples, and 0.4 and 0.1 for the negative samples."""
    expected = [
        (0.4, 3, 0, 1, 1, 0.8, 0.75, 1, 0.5, 6 / 7),
        (0.8, 2, 1, 0, 2, 0.8, 1, 2 / 3, 1, 0.8),
    ]
    columns = "threshold tp fn fp tn accuracy precision recall specificity f_measure"
    check(fold_reports.threshold_sweep_cv, columns, expected, "step IN (8, 16)")


def test_histogram_of_mean_scores(check):
    nonempty_bins = {2: (1, 0), 8: (1, 1), 16: (0, 1), 19: (0, 1)}
    expected = [(bin_no, *nonempty_bins.get(bin_no, (0, 0))) for bin_no in range(20)]
    check(fold_reports.score_histogram_cv, "bin_no n_class_0 n_class_1", expected)


def test_leaderboard(check):
    expected = [
        ("rf", 2, 5 / 6, 1 / 6, 0.875, 1),
        ("svm", 1, 0, 0, 0, 2),
        ("xgb", 1, 0, 0, 1, 2),
    ]
    check(
        fold_reports.learner_leaderboard,
        "learner n_folds f1_mean f1_deviation accuracy_mean place",
        expected,
    )


def test_feature_pruning(check):
    expected = [(5, ["big", "tiny"], ["big"], ["against"])]
    check(
        fold_reports.prune_by_importance,
        "n_features kept kept_strict dropped_negative",
        expected,
    )


def test_column_check(check):
    expected = [
        (1, "C", 0, None, 1, 1),
        (1, "a", 1, 1, 0, 0),
        (1, "b", 2, 0, 1, 1),
        (2, "a", 0, 0, 0, 0),
    ]
    columns = (
        "run_id feature sorted_pos file_pos train_files_lacking test_files_lacking"
    )
    check(data_checks.dataset_column_check, columns, expected)


def test_label_check(check):
    expected = [
        ("none", 0, 0, 0, None, None, 0, False),
        ("test", 3, 1, 1, -1, 2.5, 1, False),
    ]
    columns = "train_path n_records n_not_number n_fractional min_label max_label n_classes valid"
    check(
        data_checks.label_domain_check,
        columns,
        [*expected, ("train", 3, 0, 0, 0, 1, 2, True)],
    )


def test_missing_values(check):
    expected = [("binary_test", 3, 0, 0, 1, False), ("binary_train", 4, 1, 1, 0, False)]
    expected += [
        ("multi_rows", 2, 0, 1, 1, False),
        ("unlabelled_rows", 1, 0, 0, 0, True),
    ]
    columns = "table_name n_rows n_null n_nan n_infinite complete"
    check(data_checks.missing_value_report, columns, expected, "feature = 'f_a'")


def test_invalid_rows(check):
    expected = [
        ("binary_test", "bad_target", "f_a", 1),
        ("binary_train", "bad_feature", "f_a", 1),
    ]
    expected += [
        ("binary_train", "bad_feature", "f_a,f_b", 1),
        ("binary_train", "bad_target", "", 1),
    ]
    expected += [("multi_rows", "bad_feature", "f_a", 2)]
    check(
        data_checks.unusable_row_report, "dataset reason bad_features n_rows", expected
    )


def test_duplicate_ids(check):
    check(
        data_checks.repeated_id_report,
        "sample_id n_train n_test n_classes",
        [("07", 2, 0, 2), ("7", 1, 1, 1)],
    )


def test_run_parameters(check):
    expected = [
        (1, "C", "given", 0.25),
        (1, "seed", "missing", None),
        (1, "tol", "bad", None),
    ]
    expected += [(2, name, "default", None) for name in ("C", "seed", "tol")]
    check(
        data_checks.resolve_run_parameters,
        "run_id param_name status param_value",
        expected,
    )
