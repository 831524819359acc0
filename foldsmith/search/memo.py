"""A persistent cache of evaluated genomes that can be shared across searches and never expires."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from foldsmith.operators import genomes
from foldsmith.runtime import materialize
from foldsmith.sources.files import Location
from foldsmith.sources.keyed_table import KeyedTable

_SCHEMA = """population_id bigint, digest binary, genome_id bigint, bits array<int>, reals array<double>,
             fitness double, load_no int"""


class FitnessMemo:
    """An insert-only fitness cache with one entry per distinct genome in each population. The first write wins."""

    def __init__(self, location: Location):
        self.table = KeyedTable(location, StructType.fromDDL(_SCHEMA), genomes.MEMO_KEY)

    def add(self, population: DataFrame, load_no: int | None = None) -> bool:
        """Insert evaluated genomes not yet cached, deduplicated by lowest id. Return whether any were inserted."""
        return self.table.insert_new(
            genomes.memo_entries(population).withColumn("load_no", lit(load_no))
        )

    def answer(self, population: DataFrame) -> DataFrame:
        """Look up each unevaluated genome in the cache; see :func:`~foldsmith.operators.genomes.look_up_fitness`."""
        unevaluated = materialize(
            genomes.genome_digests(population).filter("fitness IS NULL")
        )
        cache_hits = self.table.look_up(
            unevaluated.select(*genomes.MEMO_KEY).distinct()
        )
        return genomes.look_up_fitness(
            unevaluated, cache_hits.select(*unevaluated.columns)
        )

    def entries(self) -> DataFrame:
        return self.table.read().drop("digest")
