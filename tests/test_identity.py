"""Test that a job resumes only if its scoring rule, estimator, model and input files are unchanged."""

import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from foldsmith.cli import main
from foldsmith.errors import OutputExistsError
from foldsmith.identity import digest
from foldsmith.operators.grouping import aggregate
from foldsmith.plans.evaluation import evaluate_holdout
from foldsmith.queries import tables
from foldsmith.search.genetic import SearchSettings, run_search

RULE_MODULE = """
import numpy as np
WEIGHTS = {"hit", "miss", "alarm"}
class Cost:
    def __init__(self, factor): self.factor = factor
    def __call__(self, value): return value * self.factor
def helper(scores, depth=3):
    return helper(scores, depth - 1) if depth else np.sqrt(scores) + len(WEIGHTS)
def rule(scores, cost=Cost(2)):
    return [cost(helper(score)) for score in scores if score not in {"a", "b", "c"}]
"""


def digest_of_rule(source: str) -> str:
    namespace = {"__name__": "rules"}
    exec(source, namespace)
    return digest(namespace["rule"])


def make_mean_aggregator(expr: str):
    return lambda scores: aggregate(scores, ["model_no"], f"avg({expr})")


@pytest.mark.parametrize(
    "change",
    [
        ("sqrt", "log"),
        ("depth=3", "depth=4"),
        ("alarm", "calm"),
        ("Cost(2)", "Cost(3)"),
        ("value *", "value +"),
    ],
)
def test_digest_changes_with_rule_dependencies(change):
    assert digest_of_rule(RULE_MODULE.replace(*change)) != digest_of_rule(RULE_MODULE)


def test_digest_ignores_comments_and_is_stable_across_processes():
    script = "from tests.test_identity import *; print(digest_of_rule('# A remark.' + RULE_MODULE))"
    options = {
        "env": os.environ | {"PYTHONHASHSEED": "7"},
        "cwd": Path(__file__).parents[1],
        "timeout": 120,
    }
    subprocess_digest = subprocess.check_output(
        [sys.executable, "-c", script], text=True, **options
    )
    assert subprocess_digest.strip() == digest_of_rule(RULE_MODULE)


def test_explicit_identity_keeps_stateful_rule_digest_stable():
    def rule(scores):
        calls.append(scores)

    calls, rule.identity = [], "version 1"
    initial_digest = digest(rule)
    rule(None)
    assert digest(rule) == initial_digest


def test_search_resume_requires_same_metric(spark, made_dir, out):
    def search(metric_expr: str, stop_after=None):
        settings = SearchSettings(
            population=2, generations=2, metric=make_mean_aggregator(metric_expr)
        )
        dataset = tables.binary_train(spark, made_dir)
        folder = replace(out, resume=True)
        return run_search(dataset, "logistic", folder, settings, stop_after)

    assert search("int(true_class = pred_class)", stop_after=0).n_generations() == 1
    with pytest.raises(OutputExistsError):
        search("-pow(probs[1] - true_class, 2)")
    assert search("int(true_class = pred_class)").n_generations() == 2


@pytest.mark.parametrize("command", ["sweep", "rescore"])
def test_report_resume_rejects_changed_score_files(spark, tmp_path, command):
    def run(score: float) -> int:
        (tmp_path / "a.csv").write_text(f"id,y,prob_1\n1,0,0.2\n2,1,{score}\n")
        return main(
            [
                command,
                "--scores",
                f"{tmp_path}/a.csv",
                "--out",
                f"{tmp_path}/out",
                "--resume",
            ],
            spark,
        )

    assert [run(0.9), run(0.1), run(0.9)] == [0, 1, 0]


def test_builtin_job_resume_rejects_changed_tables(spark, made_dir, tmp_path):
    command = f"job --name decode_genome_columns --tables {tmp_path} --out {tmp_path}/out --resume".split()
    writer = tables.read(spark, made_dir, "genomes").write.mode("append")
    writer.parquet(f"{tmp_path}/genomes.parquet")
    assert main(command, spark) == main(command, spark) == 0
    writer.parquet(f"{tmp_path}/genomes.parquet")
    assert main(command, spark) == 1
