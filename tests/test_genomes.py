"""Test the stochastic operators of the genetic search: initialisation, crossover and mutation."""

import math

import numpy as np
import pandas as pd
import pytest

from foldsmith.operators import genomes
from foldsmith.queries import search_history
from tests.support import to_pandas


@pytest.fixture(scope="module")
def stored(made_dir):
    return (
        pd.read_parquet(f"{made_dir}/genomes.parquet")
        .set_index("genome_id")
        .sort_index()
    )


def assert_near_expectation(count, trials, probability):
    assert abs(count - trials * probability) <= 4 * math.sqrt(
        trials * probability * (1 - probability)
    )


def test_initial_populations_are_uniformly_distributed(spark, made_dir):
    initial = to_pandas(search_history.search_initial_population(spark, made_dir))
    assert not initial.duplicated(["learner", "restart", "slot"]).any()
    for learner, n_reals in {
        "rf": 5,
        "logistic": 1,
        "svm": 0,
        "lnsvm": 2,
        "xgb": 7,
    }.items():
        bits, reals = (
            np.stack(initial[initial.learner == learner][column])
            for column in ("bits", "reals")
        )
        assert bits.shape == (900, 6) and reals.shape == (900, n_reals)
        assert (abs(bits.mean(axis=0) - 0.5) < 0.08).all() and (
            abs(reals.mean(axis=0) - 0.5) < 0.05
        ).all()
        assert ((reals >= 0) & (reals < 1)).all() and len(
            np.unique(reals)
        ) == reals.size


def test_crossover_produces_complementary_children(spark, made_dir, stored):
    result = (
        to_pandas(search_history.population_crossover(spark, made_dir))
        .set_index("genome_id")
        .sort_index()
    )
    eligible_parents = stored[
        ~stored.groupby("population_id").is_child.transform("any")
    ]
    assert list(result.index) == list(eligible_parents.index)
    assert (
        result.mate_id.isna()
        .groupby(result.population_id)
        .sum()
        .equals(result.groupby("population_id").size() % 2)
    )
    assert (
        result[result.mate_id.isna()][["child_bits", "child_reals"]]
        .isna()
        .all(axis=None)
    )

    n_differing = n_swapped = 0
    for genome_id, mate_id in result.mate_id.dropna().astype(int).items():
        assert result.mate_id[mate_id] == genome_id != mate_id
        assert stored.population_id[mate_id] == stored.population_id[genome_id]
        parent, mate = (
            np.r_[stored.bits[key], stored.reals[key]] for key in (genome_id, mate_id)
        )
        child, sibling = (
            np.r_[result.child_bits[key], result.child_reals[key]]
            for key in (genome_id, mate_id)
        )
        assert (
            ((child == parent) & (sibling == mate))
            | ((child == mate) & (sibling == parent))
        ).all()
        if genome_id < mate_id:
            n_differing = n_differing + (parent != mate).sum()
            n_swapped = n_swapped + (child != parent).sum()
    assert_near_expectation(n_swapped, n_differing, 0.5)


def test_mutation_skips_elites_and_clears_stale_fitness(spark, made_dir, stored):
    mutated = (
        to_pandas(search_history.population_mutation(spark, made_dir))
        .set_index("genome_id")
        .sort_index()
    )
    parents = stored[~stored.is_child]
    elites = parents.dropna(subset="fitness").groupby("population_id").fitness.idxmax()
    assert list(mutated.index) == list(parents.index)
    assert (
        set(mutated.index[mutated.is_elite]) == set(elites)
        and not mutated.chosen[elites].any()
    )
    for genome_id, after in mutated.iterrows():
        before = parents.loc[genome_id]
        changed = (
            np.r_[after.bits, after.reals] != np.r_[before.bits, before.reals]
        ).any()
        assert after.chosen or not changed
        assert after.fitness == pytest.approx(
            math.nan if changed else before.fitness, nan_ok=True
        )


def test_mutation_rates(spark):
    gene_exprs = "array_repeat(0, 20) AS bits", "array_repeat(0.5D, 10) AS reals"
    population_df = spark.range(5000).selectExpr(
        "id AS genome_id", "false AS is_elite", "1D AS fitness", *gene_exprs
    )
    selected = to_pandas(genomes.mutate(population_df).where("chosen"))
    assert_near_expectation(len(selected), 5000, 0.2)
    assert_near_expectation(np.stack(selected.bits).sum(), 20 * len(selected), 0.05)
    assert_near_expectation(
        (np.stack(selected.reals) != 0.5).sum(), 10 * len(selected), 0.05
    )
