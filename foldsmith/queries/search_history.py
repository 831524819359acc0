"""Queries over the logs and saved populations of existing searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foldsmith.operators import genomes, search_logs
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.plans import search_reports
from foldsmith.queries import tables
from foldsmith.queries.tables import Out
from foldsmith.runtime import shuffle_partitions


def best_search_result(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Write and return the best score, columns and parameters in each search log, including unfinished searches."""
    snapshot_folder = search_reports.next_snapshot_folder(tables.output(spark, out))
    return search_reports.write_best_results(
        _read_search_log(spark, data_dir), snapshot_folder
    )


def search_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitness of each trial in order, along with the running best."""
    return search_logs.progress(_read_search_log(spark, data_dir))


def search_log_to_trace(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Upsert the search logs into a trace table with one row per generation."""
    return search_reports.upsert_trace(
        _read_search_log(spark, data_dir), tables.output(spark, out)
    )


def restart_feature_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many restarts of each search selected each feature, as a measure of selection stability."""
    return search_logs.feature_agreement(_read_search_log(spark, data_dir))


def search_initial_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate three random initial populations of 300 genomes per learner, with one bit per training feature."""
    genome_shapes = aggregate(
        tables.read(spark, data_dir, "param_space"),
        ["learner"],
        f"{len(tables.binary_train(spark, data_dir).selected)} AS n_bits",
        "int(count_if(kind IN ('int', 'float'))) AS n_reals",
    )
    return genomes.initial_population(genome_shapes, n_restarts=3, size=300)


def decode_genome_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each genome into its selected feature positions."""
    decoded = _read_genomes(spark, data_dir).select(
        "genome_id", genomes.selected_positions().alias("positions")
    )
    return decoded.selectExpr(
        "*", "size(positions) AS n_selected", "array_join(positions, ',') AS cols_text"
    )


def decode_genome_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each genome into its hyperparameter values."""
    return genomes.decode_parameters(
        _read_genomes(spark, data_dir), tables.read(spark, data_dir, "param_space")
    )


def population_crossover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair parents and apply crossover in populations that have no children yet."""
    all_genomes = _read_genomes(spark, data_dir)
    populations_with_children = (
        all_genomes.filter("is_child").select("population_id").distinct()
    )
    parents = join_lookup(
        all_genomes,
        populations_with_children,
        ["population_id"],
        spread_by=["genome_id"],
        how="left_anti",
    )
    children = genomes.crossover(parents, n_pools=shuffle_partitions(spark))
    return children.select(
        "genome_id", "population_id", "mate_id", "child_bits", "child_reals"
    )


def family_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the two fittest genomes in each family, plus any parents that have no family."""
    survivors = genomes.select_survivors(_read_genomes(spark, data_dir))
    return survivors.select(
        "genome_id", "population_id", "family_no", "is_child", "family_rank", "fitness"
    )


def population_mutation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mutate the parents in each population, leaving the elite genome unchanged."""
    mutated = genomes.mutate(
        genomes.mark_elite(_read_genomes(spark, data_dir).filter("NOT is_child"))
    )
    return mutated.select("genome_id", "is_elite", "chosen", "bits", "reals", "fitness")


def population_elite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each population's best genome and distinct genome count."""
    return genomes.population_summary(_read_genomes(spark, data_dir))


def fitness_memo_lookup(
    spark: SparkSession, data_dir: str, out: Out = None
) -> DataFrame:
    """Look up cached fitness for unevaluated genomes and pick one genome to train per distinct cache miss."""
    return search_reports.resolve_fitness_from_memo(
        _read_genomes(spark, data_dir), tables.output(spark, out)
    )


def _read_search_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "search_log")


def _read_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "genomes")
