"""Genetic search for feature selection and hyperparameter tuning.

All restarts advance in lockstep, so each generation evaluates its new candidates in one batch. Each
generation is checkpointed as one table containing its survivors (the trace and the next population)
and all of its parents and children (the fitness cache). Every random choice is derived from a hash
of the seed, so a resumed search produces the same results as an uninterrupted one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, lit, map_from_arrays, transform

from foldsmith.errors import InvalidParametersError, UnusableData
from foldsmith.functions.numbers import TIE_DECIMALS
from foldsmith.identity import digest
from foldsmith.learners import get_learner
from foldsmith.learners.base import Learner, ParamRange
from foldsmith.learners.training import TrainingSet
from foldsmith.operators import genomes
from foldsmith.operators.grouping import aggregate
from foldsmith.operators.splits import OrderedFolds
from foldsmith.runtime import local_frame, run_concurrently, scratch_scope
from foldsmith.search.fitness import METRICS, Candidate, Metric, is_metric, measure
from foldsmith.search.log import SearchLog
from foldsmith.sources.datasets import Dataset
from foldsmith.sources.files import Location
from foldsmith.sources.outputs import OutputFolder

_MEMBER_SCHEMA = """population_id int, genome_id bigint, family_no bigint, is_child boolean, bits array<int>,
                    reals array<double>, columns array<int>, settings array<double>, fitness double"""
_STORED_SCHEMA = """restart int, slot int, genome_id bigint, bits array<int>, reals array<double>, columns array<int>,
                    settings array<double>, features array<string>, params map<string, double>, fitness double,
                    n_rows bigint, start_no int, generation int"""
_UNPACK_BEST_CANDIDATE = (
    "* EXCEPT (leader)",
    "leader.features",
    "map_from_entries(leader.params) AS params",
    "leader.fitness",
)

# File name prefixes for the best result: one combined file, then one per line. Learner and dataset names are appended.
BEST_FILES = ("01_score_cols_params", "02_score", "03_cols", "04_params")


@dataclass(frozen=True)
class SearchSettings:
    """Search options. ``space`` overrides the learner's ranges by name; ``scaling`` is passed to the training set."""

    population: int = 10
    generations: int = 5
    restarts: int = 1
    n_folds: int = 5
    metric: Metric = "f1"
    space: Sequence[ParamRange] = ()
    scaling: str = "train"
    seed: int = 0
    genome_mutation_rate: float = genomes.GENOME_MUTATION_RATE
    gene_mutation_rate: float = genomes.GENE_MUTATION_RATE

    def __post_init__(self) -> None:
        if min(self.population, self.generations, self.restarts) < 1:
            raise InvalidParametersError(
                "population, generations and restarts must be at least 1"
            )
        if not is_metric(self.metric):
            raise InvalidParametersError(
                f"{self.metric!r} is no scoring rule, no evaluator and none of {METRICS}"
            )


@dataclass(frozen=True)
class BestCandidate:
    features: list[str]
    params: dict[str, float]
    fitness: float
    n_rows: int


@dataclass(frozen=True)
class SearchState:
    """The checkpointed generations of a search. Safe to read from any process while the search is running."""

    location: Location

    def n_generations(self) -> int:
        return sum(name.startswith("generation=") for name in self.location.names())

    def stored(self) -> DataFrame:
        """Read all generations into one partition: at three rows per slot and generation, a shuffle isn't worth it."""
        return (
            self.location.spark.read.schema(_STORED_SCHEMA)
            .parquet(self.location.path)
            .coalesce(1)
        )

    def trace(self) -> DataFrame:
        """Return each restart's population after every selection step, with its running ``best_fitness``.

        ``trial_no`` numbers trials consecutively across restarts; ``best_so_far`` is the running maximum in that order.
        """
        trial_window = "OVER (ORDER BY restart, generation, slot)"
        survivors = self.stored().filter("slot IS NOT NULL")
        return survivors.selectExpr(
            *("restart", "generation", "slot", "features", "params", "fitness"),
            "max(fitness) OVER (PARTITION BY restart ORDER BY generation) AS best_fitness",
            f"bigint(row_number() {trial_window} - 1) AS trial_no",
            f"max(fitness) {trial_window} AS best_so_far",
        )

    def best(self, keys: Sequence[str] = ()) -> DataFrame:
        """Return the best candidate per group (e.g. per ``restart``), or overall if ``keys`` is empty."""
        return self._leaders(keys).selectExpr(*_UNPACK_BEST_CANDIDATE)

    def best_so_far(self) -> DataFrame:
        """Return the best candidate found up to and including each ``generation``."""
        best_expr = "min(leader) OVER (ORDER BY generation) AS leader"
        running_best = self._leaders(["generation", "start_no"]).selectExpr(
            "* EXCEPT (leader)", best_expr
        )
        return running_best.selectExpr(*_UNPACK_BEST_CANDIDATE)

    def winner(self) -> BestCandidate:
        best = self.best().collect()[0]
        if best.features is None:
            raise UnusableData("no candidate of the search selected a feature")
        return BestCandidate(
            best.features, dict(best.params), best.fitness, best.n_rows
        )

    def _leaders(self, keys: Sequence[str]) -> DataFrame:
        """Return each group's fittest candidate with at least one feature. Ties go to the earliest candidate."""
        candidate_struct = "struct(-fitness AS rank, generation, genome_id, features, map_entries(params) AS params, fitness)"
        best_expr = f"min(IF(size(features) > 0 AND fitness IS NOT NULL, {candidate_struct}, NULL)) AS leader"
        return aggregate(
            self.stored().filter("slot IS NULL"),
            keys,
            "max(n_rows) AS n_rows",
            best_expr,
        )


def run_search(
    data: Dataset,
    learner: Learner | str,
    out: OutputFolder,
    settings: SearchSettings = SearchSettings(),
    stop_after: int | None = None,
) -> SearchState:
    """Run or resume a search, through generation ``stop_after`` if given, and write its results."""
    learner = get_learner(learner)
    tag = f"{learner.name}_{data.name}"
    space = tuple(
        {param.name: param for param in (*learner.space, *settings.space)}.values()
    )
    metric = (
        settings.metric if isinstance(settings.metric, str) else digest(settings.metric)
    )
    resolved_config = {
        "metric": metric,
        "space": space,
        "defaults": learner.defaults,
        "data": data.describe(),
    }
    out.begin(
        f"search_{tag}", vars(settings) | resolved_config | {"learner": digest(learner)}
    )

    state = SearchState(out / f"00_trace_{tag}")
    log = search_log(data, learner, out, settings)
    target_generations = (
        settings.generations
        if stop_after is None
        else min(settings.generations, stop_after + 1)
    )

    def log_generation(generation: int) -> None:
        log.add(
            generation,
            state.stored().filter(f"generation = {generation} AND slot IS NOT NULL"),
        )

    def run_generations() -> None:
        if n_completed := state.n_generations():
            # The previous run may have stopped after checkpointing a generation but before logging it.
            log_generation(n_completed - 1)
        if n_completed < target_generations:
            with scratch_scope(), TrainingSet(
                data, OrderedFolds(settings.n_folds), settings.scaling
            ) as training:
                # A custom metric may depend on the predicted probabilities, so it needs the unmodified learner.
                search_learner = (
                    learner.for_search()
                    if isinstance(settings.metric, str)
                    else learner
                )
                runner = _SearchRunner(training, search_learner, space, settings, state)
                for generation in range(n_completed, target_generations):
                    runner.run(generation)
                    log_generation(generation)

    run_concurrently(
        data.spark,
        [
            run_generations,
            partial(out.table, f"search_{tag}_quarantine", data.rejected),
        ],
    )
    if target_generations == settings.generations:
        write_restart_results = partial(
            out.table, f"05_restarts_{tag}", partial(state.best, ["restart"])
        )
        run_concurrently(
            data.spark,
            [
                write_restart_results,
                lambda: _write_best(state.winner(), data, out, tag),
            ],
        )
    return state


def search_log(
    data: Dataset, learner: Learner | str, out: OutputFolder, settings: SearchSettings
) -> SearchLog:
    """Return the log that :func:`run_search` writes when called with the same arguments."""
    tag = f"{get_learner(learner).name}_{data.name}"
    return SearchLog(out / f"00_log_{tag}", tag, settings.generations, data.selected)


def format_params(params: Mapping[str, float]) -> str:
    """Format parameters as the comma-separated ``name=value`` string that evaluations accept."""
    return ",".join(
        f"{name}={repr(float(value)).removesuffix('.0')}"
        for name, value in params.items()
    )


def _write_best(
    best: BestCandidate, data: Dataset, out: OutputFolder, tag: str
) -> None:
    """Write the best candidate, with its columns as 0-based indices into the features in file order."""
    feature_indices = ",".join(
        str(index) for index, name in enumerate(data.selected) if name in best.features
    )
    lines = [
        f"{best.fitness}\n",
        f"{feature_indices}\n",
        f"{format_params(best.params)}\n",
    ]
    for prefix, text in zip(BEST_FILES, ["".join(lines), *lines]):
        out.text(f"{prefix}_{tag}.csv", text)


class _Phenotype(NamedTuple):
    """A decoded genome. Different genomes can decode to the same phenotype, which is evaluated only once."""

    columns: tuple[int, ...]
    settings: tuple[float, ...]

    @classmethod
    def of(cls, row: Row) -> _Phenotype:
        return cls(tuple(row["columns"]), tuple(row["settings"]))


class _SearchRunner:
    """Runs one attempt of a search. Collects only two genomes per slot to the driver, regardless of data size."""

    def __init__(
        self,
        training: TrainingSet,
        learner: Learner,
        space: Sequence[ParamRange],
        settings: SearchSettings,
        state: SearchState,
    ):
        self.training = training
        self.learner = learner
        self.space = space
        self.settings = settings
        self.state = state
        self.memo: dict[_Phenotype, float | None] = {}
        self.start_no = 1
        if state.n_generations():
            evaluated = (
                state.stored()
                .filter("slot IS NULL")
                .select("columns", "settings", "fitness", "start_no")
                .collect()
            )
            self.memo = {_Phenotype.of(row): row.fitness for row in evaluated}
            self.start_no = 1 + max(row.start_no for row in evaluated)

    def run(self, generation: int) -> None:
        writer = self._selected(
            self._measured(self._families(self._parents(generation)))
        ).write
        (self.state.location / f"generation={generation}").publish(
            lambda staging: writer.parquet(staging.path)
        )

    def _parents(self, generation: int) -> DataFrame:
        """Return random genomes for generation 0, otherwise the mutated survivors of the previous generation."""
        settings = self.settings
        id_and_seed_exprs = (
            "restart AS population_id",
            f"2L * (restart * {settings.population} + slot) AS genome_id",
            f"xxhash64({settings.seed}, {generation}) AS seed",
        )
        if generation == 0:
            n_reals = sum(param.kind != "fixed" for param in self.space)
            shape_rows = [
                (self.learner.name, len(self.training.feature_names), n_reals)
            ]
            shapes_df = local_frame(
                self.training.spark,
                shape_rows,
                "learner string, n_bits int, n_reals int",
            )
            initial_population = genomes.initial_population(
                shapes_df, settings.restarts, settings.population, settings.seed
            )
            return initial_population.selectExpr(*id_and_seed_exprs, "bits", "reals")
        survivors = self.state.stored().filter(
            f"generation = {generation - 1} AND slot IS NOT NULL"
        )
        with_elite_flag = survivors.selectExpr(
            *id_and_seed_exprs, "bits", "reals", "fitness", "slot = 0 AS is_elite"
        )
        return genomes.mutate(
            with_elite_flag,
            col("seed"),
            settings.genome_mutation_rate,
            settings.gene_mutation_rate,
        )

    def _families(self, parents: DataFrame) -> DataFrame:
        """Apply crossover and decode parents and children. A child's id is its corresponding parent's id plus 1."""
        members = genomes.crossover(parents, col("seed")).selectExpr(
            "population_id",
            "IF(mate_id IS NULL, NULL, least(genome_id, mate_id)) AS family_no",
            """stack(2, genome_id, false, bits, reals, genome_id + 1, true, child_bits, child_reals)
               AS (genome_id, is_child, bits, reals)""",
        )
        return members.filter("bits IS NOT NULL").select(
            "population_id",
            "genome_id",
            "family_no",
            "is_child",
            "bits",
            "reals",
            genomes.selected_positions().alias("columns"),
            self._decoded_settings().alias("settings"),
        )

    def _decoded_settings(self) -> Column:
        value_exprs, gene_index = [], 0
        for _, kind, low, high in self.space:
            value_exprs.append(
                genomes.parameter_value(
                    f"'{kind}'", f"{low}D", f"{high}D", f"get(reals, {gene_index})"
                )
            )
            gene_index += kind != "fixed"
        return expr(f"CAST(array({', '.join(value_exprs)}) AS array<double>)")

    def _measured(self, families: DataFrame) -> DataFrame:
        """Add the ``fitness`` column, training only candidates missing from the cache shared by all restarts."""
        members = families.collect()
        uncached = sorted(set(map(_Phenotype.of, members)) - set(self.memo))
        # Candidates with no features get the minimum of the built-in metrics; a custom metric has no known minimum.
        min_fitness = 0.0 if isinstance(self.settings.metric, str) else None
        self.memo.update(
            {
                phenotype: None if phenotype.columns else min_fitness
                for phenotype in uncached
            }
        )
        to_train = [phenotype for phenotype in uncached if phenotype.columns]
        batch_size = max(1, self.learner.max_models // self.settings.n_folds)
        for start in range(0, len(to_train), batch_size):
            self.memo.update(self._fitness(to_train[start : start + batch_size]))
        rows = [(*member, self.memo[_Phenotype.of(member)]) for member in members]
        return local_frame(self.training.spark, rows, _MEMBER_SCHEMA)

    def _fitness(self, choices: Sequence[_Phenotype]) -> dict[_Phenotype, float | None]:
        param_names = [param.name for param in self.space]
        candidates = [
            Candidate(phenotype.columns, dict(zip(param_names, phenotype.settings)))
            for phenotype in choices
        ]
        with scratch_scope():
            fitness_df = measure(
                self.training,
                self.learner,
                candidates,
                {"fitness": self.settings.metric},
            )
            rows = fitness_df.selectExpr(
                "candidate_no", f"round(fitness, {TIE_DECIMALS})"
            ).collect()
        return {choices[candidate_no]: fitness for candidate_no, fitness in rows}

    def _selected(self, families: DataFrame) -> DataFrame:
        """Return the survivors ranked into slots (fittest in slot 0), unioned with all parents and children."""
        slot_expr = "row_number() OVER (PARTITION BY population_id ORDER BY fitness DESC, genome_id) - 1 AS slot"
        survivors = genomes.select_survivors(families).selectExpr("*", slot_expr)
        feature_names = lit(self.training.feature_names)
        param_names = lit([param.name for param in self.space]).cast("array<string>")
        return survivors.unionByName(families, allowMissingColumns=True).select(
            col("population_id").alias("restart"),
            "slot",
            "genome_id",
            "bits",
            "reals",
            "columns",
            "settings",
            transform("columns", lambda index: feature_names[index]).alias("features"),
            map_from_arrays(param_names, "settings").alias("params"),
            "fitness",
            expr(f"{self.training.n_rows}L AS n_rows"),
            expr(f"{self.start_no} AS start_no"),
        )
