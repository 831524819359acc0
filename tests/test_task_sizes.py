"""Tests that task count, not task size, grows with the input, regardless of the session's partition setting."""

from foldsmith import runtime
from foldsmith.learners import get_learner
from foldsmith.learners import training as training_module
from foldsmith.learners.training import TrainingSet
from foldsmith.operators.splits import StratifiedFolds
from foldsmith.plans.evaluation import cross_validate
from foldsmith.queries import tables
from foldsmith.runtime import setting_applied, shuffle_partitions
from tests.support import read_report


def narrow_dataset(spark):
    label = "int(sin(id) + sin(13 * id) > 0) AS true_class"
    df = spark.range(1000, 2000).selectExpr(
        "id AS row_id", "string(id) AS sample_id", label, "sin(id) AS f_x"
    )
    return tables.to_dataset(df, "rows", (0, 1))


def test_task_size_estimate_includes_fold_assignments(spark, monkeypatch):
    monkeypatch.setattr(training_module, "BYTES_PER_TASK", 20_000)
    training = TrainingSet(narrow_dataset(spark), StratifiedFolds(n_repeats=20))
    assert len(training.rows.inputFiles()) >= 1000 * (8 + 4 * 20) / 20_000


def test_large_score_report_sort_uses_more_partitions_than_session_default(
    spark, out, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "SHUFFLE_PART_BYTES", 10_000)
    with (
        setting_applied(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1"),
        setting_applied(
            spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"
        ),
    ):
        cross_validate(
            narrow_dataset(spark),
            get_learner("logistic").for_search(),
            out,
            splitter=StratifiedFolds(2, 2),
        )
    report_dir = tmp_path / "out" / "rows_LOGISTICprob_mean.csv"
    assert len(list(report_dir.glob("part-*"))) > shuffle_partitions(spark)
    assert list(read_report(report_dir).sample_id) == list(range(1000, 2000))
    assert spark.conf.get(runtime.SHUFFLE_PARTS_SETTING, None) is None
