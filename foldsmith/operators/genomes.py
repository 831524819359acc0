"""Genetic algorithm operators that process any number of populations at once.

A genome has a unique ``genome_id``, a ``population_id``, ``bits`` (one per feature), ``reals`` (one
value in [0, 1) per range parameter) and a ``fitness`` that is null or NaN until it is evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, least

from foldsmith.functions.draws import random_key, uniform
from foldsmith.functions.numbers import nan_to_null
from foldsmith.operators.grouping import aggregate, join_lookup

# Probability that a genome is selected for mutation, and that each gene of a selected genome mutates.
GENOME_MUTATION_RATE = 0.2
GENE_MUTATION_RATE = 0.05

SURVIVORS_PER_FAMILY = 2
MEMO_KEY = ("population_id", "digest")


def initial_population(
    shapes: DataFrame, n_restarts: int, size: int, seed: int = 0
) -> DataFrame:
    """Generate a random genome per ``restart`` and ``slot`` for each (``learner``, ``n_bits``, ``n_reals``) row."""
    id_cols = ("learner", "restart", "slot")
    random_expr = uniform("key", "position")
    return (
        shapes.selectExpr("*", f"explode(sequence(0, {n_restarts - 1})) AS restart")
        .selectExpr("*", f"explode(sequence(0, {size - 1})) AS slot")
        .withColumns(
            {
                f"{gene_col}_key": random_key(f"first {gene_col}", seed, *id_cols)
                for gene_col in ("bits", "reals")
            }
        )
        .selectExpr(
            *id_cols,
            "n_bits",
            "n_reals",
            f"transform(array_repeat(bits_key, n_bits), (key, position) -> int({random_expr} < 0.5D)) AS bits",
            f"transform(array_repeat(reals_key, n_reals), (key, position) -> {random_expr}) AS reals",
        )
    )


def selected_positions() -> Column:
    """Return the 0-based indices of the set bits in ``bits``."""
    return expr(
        "array_compact(transform(bits, (bit, position) -> IF(bit = 1, position, NULL)))"
    )


def parameter_value(kind: str, low: str, high: str, gene: str) -> str:
    """Build SQL that decodes a real-valued gene into a parameter value. Integer ranges include both bounds."""
    return f"""CASE {kind}
                 WHEN 'int' THEN double(bigint({gene} * ({high} - {low} + 1) + {low}))
                 WHEN 'float' THEN {low} + {gene} * ({high} - {low})
                 ELSE {low} END"""


def decode_parameters(genomes: DataFrame, param_space: DataFrame) -> DataFrame:
    """Return one row per genome and learner parameter. Range parameters map to ``reals`` in ``param_id`` order."""
    gene_index_expr = "int(count_if(kind IN ('int', 'float')) OVER (PARTITION BY learner ORDER BY param_id)) - 1"
    indexed_params = param_space.selectExpr("*", f"{gene_index_expr} AS gene_no")
    value_expr = parameter_value("kind", "low", "high", "get(reals, gene_no)")
    joined = join_lookup(genomes, indexed_params, ["learner"], spread_by=["genome_id"])
    return joined.selectExpr("genome_id", "param_name", f"{value_expr} AS param_value")


def crossover(
    genomes: DataFrame, seed: int | Column = 0, n_pools: int = 1
) -> DataFrame:
    """Randomly pair genomes within each population and add ``mate_id``, ``child_bits`` and ``child_reals``.

    Both parents use the same uniform crossover mask, so their children are complementary. Large populations
    are paired in parallel within ``n_pools`` random pools. Each pool leaves at most one genome unpaired,
    and these are paired in a second pass. In an odd-sized population, one genome gets nulls.
    """
    with_random_key = genomes.withColumn(
        "_draw", random_key("pairing", seed, "genome_id")
    )
    paired = _pair_adjacent_genomes(
        with_random_key, f"population_id, pmod(_draw, {n_pools})"
    )
    if n_pools > 1:
        unpaired = paired.filter("_mate IS NULL").drop("_mate")
        paired = paired.filter("_mate IS NOT NULL").unionByName(
            _pair_adjacent_genomes(unpaired, "population_id")
        )

    def build_child_expr(gene_col: str) -> str:
        gene_expr = f"IF(xxhash64(_coins, '{gene_col}', position) < 0, other, {gene_col}[position])"
        return f"transform(_mate.{gene_col}, (other, position) -> {gene_expr}) AS child_{gene_col}"

    mask_seed = random_key("crossover", seed, least("genome_id", "_mate.genome_id"))
    return paired.withColumn("_coins", mask_seed).selectExpr(
        *genomes.columns,
        "_mate.genome_id AS mate_id",
        build_child_expr("bits"),
        build_child_expr("reals"),
    )


def select_survivors(genomes: DataFrame) -> DataFrame:
    """Return the two fittest genomes per ``family_no`` with their ``family_rank``, plus any unpaired parents.

    Unevaluated genomes rank last; ties go to parents, then to the lower id. Spark applies the top-k
    limit to each family before the shuffle, so families can be arbitrarily large.
    """
    genomes = genomes.withColumn("fitness", nan_to_null("fitness"))
    window = "PARTITION BY population_id, family_no ORDER BY fitness DESC NULLS LAST, is_child, genome_id"
    ranked = genomes.filter("family_no IS NOT NULL").selectExpr(
        "*", f"row_number() OVER ({window}) AS family_rank"
    )
    unpaired = genomes.filter("family_no IS NULL AND NOT is_child")
    return ranked.filter(f"family_rank <= {SURVIVORS_PER_FAMILY}").unionByName(
        unpaired, allowMissingColumns=True
    )


def mark_elite(genomes: DataFrame) -> DataFrame:
    """Add ``is_elite``, true for the fittest evaluated genome in each population."""
    evaluated = genomes.filter(nan_to_null("fitness").isNotNull())
    elites = aggregate(
        evaluated,
        ["population_id"],
        "min_by(genome_id, struct(-fitness, genome_id)) AS _elite_id",
    )
    joined = join_lookup(
        genomes, elites, ["population_id"], spread_by=["genome_id"], how="left"
    )
    return joined.selectExpr(*genomes.columns, "genome_id <=> _elite_id AS is_elite")


def mutate(
    genomes: DataFrame,
    seed: int | Column = 0,
    genome_rate: float = GENOME_MUTATION_RATE,
    gene_rate: float = GENE_MUTATION_RATE,
) -> DataFrame:
    """Flip bits and resample reals in randomly ``chosen`` genomes, excluding those marked ``is_elite``.

    Fitness is reset to null for any genome that changes.
    """

    def mutate_genes(gene_col: str, new_gene: str) -> Column:
        should_mutate = f"{uniform('_key', repr(gene_col), 'position')} < {gene_rate}D"
        return expr(
            f"IF(chosen, transform({gene_col}, (gene, position) -> IF({should_mutate}, {new_gene}, gene)), {gene_col})"
        )

    resampled_gene = uniform("_key", "'redraw'", "position")
    return (
        genomes.withColumn("_key", random_key("mutation", seed, "genome_id"))
        .withColumn(
            "chosen", expr(f"NOT is_elite AND {uniform('_key')} < {genome_rate}D")
        )
        .withColumns(
            {
                "_bits": mutate_genes("bits", "1 - gene"),
                "_reals": mutate_genes("reals", resampled_gene),
            }
        )
        .selectExpr(
            "* EXCEPT (_key, _bits, _reals, bits, reals, fitness)",
            "IF(_bits = bits AND _reals = reals, nanvl(fitness, NULL), NULL) AS fitness",
            "_bits AS bits",
            "_reals AS reals",
        )
    )


def population_summary(genomes: DataFrame) -> DataFrame:
    """Return each population's size, distinct genome count, mean fitness and best genome with a feature selected."""
    is_eligible = "fitness IS NOT NULL AND array_contains(bits, 1)"
    digest_stats = aggregate(
        _with_digest(genomes),
        MEMO_KEY,
        "count(*) AS n_genomes",
        "count(fitness) AS n_measured",
        "sum(fitness) AS total",
        f"min(IF({is_eligible}, struct(-fitness AS rank, genome_id, fitness, bits), NULL)) AS elite",
    )
    population_stats = aggregate(
        digest_stats,
        ["population_id"],
        "sum(n_genomes) AS n_genomes",
        "count(*) AS n_distinct",
        "try_divide(sum(total), sum(n_measured)) AS mean_fitness",
        "min(elite) AS elite",
    )
    return population_stats.selectExpr(
        "* EXCEPT (elite)",
        "elite.genome_id AS elite_id",
        "elite.fitness AS elite_fitness",
        "elite.bits AS elite_bits",
    )


def genome_digests(genomes: DataFrame) -> DataFrame:
    """Return each genome's population, id and fitness, with a ``digest`` hash in place of its genes."""
    return _with_digest(genomes).select(*MEMO_KEY, "genome_id", "fitness")


def memo_entries(genomes: DataFrame) -> DataFrame:
    """Deduplicate evaluated genomes per population, keeping the id, genes and fitness of the lowest-id copy."""
    evaluated = _with_digest(genomes).filter("fitness IS NOT NULL")
    deduplicated = aggregate(
        evaluated,
        MEMO_KEY,
        "min_by(struct(genome_id, bits, reals, fitness), genome_id) AS first",
    )
    return deduplicated.select(*MEMO_KEY, "first.*")


def look_up_fitness(digests: DataFrame, fitness_cache: DataFrame) -> DataFrame:
    """Look up each unevaluated genome in the fitness cache.

    ``outcome`` is ``known`` for a cache hit, ``measure`` if the genome needs evaluating, or ``wait``
    if a duplicate will be evaluated instead.
    """
    pending = digests.filter("fitness IS NULL")
    lookup = aggregate(
        pending.unionByName(fitness_cache),
        MEMO_KEY,
        "min(IF(fitness IS NULL, genome_id, NULL)) AS first_waiting",
        "min(IF(fitness IS NULL, NULL, genome_id)) AS known_id",
        "max(fitness) AS fitness",
    )
    pending_lookup = lookup.filter("first_waiting IS NOT NULL")
    return join_lookup(
        pending.drop("fitness"), pending_lookup, MEMO_KEY, spread_by=["genome_id"]
    ).selectExpr(
        "genome_id",
        """CASE WHEN known_id IS NOT NULL THEN 'known'
                WHEN genome_id = first_waiting THEN 'measure' ELSE 'wait' END AS outcome""",
        "coalesce(known_id, first_waiting) AS source_id",
        "fitness",
    )


def _pair_adjacent_genomes(genomes: DataFrame, partition_by: str) -> DataFrame:
    window = f"OVER (PARTITION BY {partition_by} ORDER BY _draw, genome_id)"
    genome_struct = "struct(genome_id, bits, reals)"
    mate_expr = f"IF(row_number() {window} % 2 = 1, lead({genome_struct}) {window}, lag({genome_struct}) {window})"
    return genomes.selectExpr("*", f"{mate_expr} AS _mate")


def _with_digest(genomes: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so equal genes produce the same hash.
    digest_expr = "unhex(sha2(concat(string(bits), string(transform(reals, gene -> gene + 0D))), 256))"
    return genomes.withColumns(
        {"digest": expr(digest_expr), "fitness": nan_to_null("fitness")}
    )
