"""DataFrame helpers shared by the operators: document keys, bounded sampling and tiling of large groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from foldsmith.llm.arrays import rebatch_by_text_size
from foldsmith.operators.grouping import aggregate, join_lookup
from foldsmith.runtime import materialize, prepare_tasks, release_memory

# Size, in 64-bit words, of the Bloom filter that is broadcast before joining large rows.
BLOOM_FILTER_WORDS = 2**20


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by the empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def doc_key(*extra_cols: Column) -> Column:
    """Build a document join key from its id and content hash. Unlike the id, it is never null and varies by text."""
    return struct(
        doc_id(), xxhash64(col("text").cast("string"), *extra_cols).alias("content")
    ).alias("doc_key")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Spark may otherwise inline it into a loop in ``func``."""
    return transform(array(value), func)[0]


def concat_slice(parts: Column, start: Column, end: Column) -> Column:
    """Concatenate the strings ``parts[start:end]``. Unlike ``slice`` in a loop, this does not copy all of ``parts``."""
    selected = transform(
        sequence(start.cast("int"), (end - 1).cast("int")), lambda i: parts[i]
    )
    return when(start < end, array_join(selected, "")).otherwise("")


def build_text_score_column(
    docs: DataFrame, score_texts: Callable[[pa.Array], np.ndarray]
) -> Column:
    """Return a column that scores each text in ``docs`` with a model, in batches bounded by text size."""
    prepare_tasks(docs.sparkSession)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in rebatch_by_text_size(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            yield pa.array(score_texts(batch["text"]))
        release_memory()

    return arrow_udf(score, "double")(text())


def assign_unique_ids(df: DataFrame, name: str) -> DataFrame:
    """Add a unique id column. Materializing keeps the ids stable within a run, but they differ between runs."""
    return materialize(df.withColumn(name, monotonically_increasing_id()))


def nest_documents(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select ``columns`` and nest all original columns in a ``doc`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("doc"), *columns)


def unnest_documents(df: DataFrame, new_text: Column | None = None) -> DataFrame:
    """Reverse :func:`nest_documents`. A non-null ``new_text`` replaces ``text`` and updates ``n_chars`` if present."""
    if new_text is None:
        return df.select("doc.*")
    doc_schema = df.schema["doc"].dataType
    updated_doc = col("doc").withField("text", col("new_text"))
    if "n_chars" in doc_schema.names:
        updated_doc = updated_doc.withField(
            "n_chars", length("new_text").cast(doc_schema["n_chars"].dataType)
        )
    doc = when(col("new_text").isNull(), col("doc")).otherwise(updated_doc)
    return df.select("doc", new_text.alias("new_text")).select(inline(array(doc)))


def fetch_deduplicated_rows(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``df`` per ``doc_key`` in ``keys_df``, whose ``n_rows`` column gives each key's row count.

    Only keys with duplicates go through an aggregation, which partially deduplicates them before any shuffle.
    """
    keys_df = materialize(keys_df)
    unique_keys = keys_df.filter("n_rows = 1")
    duplicate_keys = keys_df.filter("n_rows > 1")
    matched = bloom_prefilter(df, unique_keys, "doc_key").join(unique_keys, "doc_key")
    if not duplicate_keys.isEmpty():
        deduplicated = bloom_prefilter(df, duplicate_keys, "doc_key").dropDuplicates(
            ["doc_key"]
        )
        matched = matched.unionByName(deduplicated.join(duplicate_keys, "doc_key"))
    return matched.drop("n_rows")


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Use a fixed-size Bloom filter to drop most rows whose ``key`` is not in ``keys_df`` before a join shuffles them."""
    word_idx = expr(f"pmod(xxhash64({key}), {BLOOM_FILTER_WORDS})")
    bit_mask = f"shiftleft(1L, pmod(hash({key}), 64))"
    bloom_filter = aggregate(
        keys_df.withColumn("word", word_idx), ["word"], f"bit_or({bit_mask}) AS bits"
    )
    candidates = (
        df.withColumn("word", word_idx)
        .join(broadcast(bloom_filter), "word")
        .filter(f"(bits & {bit_mask}) != 0")
    )
    return candidates.drop("word", "bits")


def collect_sample(
    df: DataFrame, n_bytes: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Collect rows in ascending ``draw`` order, up to the ``max_rows`` and ``max_bytes`` limits."""
    candidates = df.filter(n_bytes <= max_bytes).orderBy("draw").limit(max_rows)
    cumulative_bytes = F.sum(n_bytes).over(
        Window.orderBy("draw").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        candidates.withColumn("so_far", cumulative_bytes)
        .filter(f"so_far <= {max_bytes}")
        .drop("so_far")
        .orderBy("draw")
        .toArrow()
    )


def tiles(
    members: DataFrame, weight: str, capacity: int, by: str = "node"
) -> DataFrame:
    """Split groups of any size into tiles that cover each pair of members once, unless both are ``settled``.

    ``members`` must have ``group_id``, ``node`` and ``settled``. Each group is hash-partitioned on column ``by``
    into chunks whose ``weight`` sums to about ``capacity``. A tile pairs two chunks, or one chunk with itself.
    Each member is returned once per tile with ``tile``, ``is_left`` and ``is_right``. A fully settled group
    produces no tiles; with only a few unsettled members, the cost is linear in the group size.
    """
    chunk_counts = aggregate(
        members,
        ["group_id"],
        f"int(ceil(sum(IF(settled, 0, {weight})) / {capacity})) AS n_open",
        f"int(ceil(sum(IF(settled, {weight}, 0)) / {capacity})) AS n_settled",
        "count(*) AS n_members",
    ).filter("n_open > 0 AND n_members > 1")
    chunk_expr = f"IF(settled, n_open + pmod(xxhash64({by}), n_settled), pmod(xxhash64({by}), n_open))"
    return (
        join_lookup(members, chunk_counts, ["group_id"], ["node"])
        .withColumn("chunk", expr(chunk_expr))
        .withColumn(
            "other",
            explode(expr("sequence(0, n_open + IF(settled, 0, n_settled) - 1)")),
        )
        .selectExpr(
            *members.columns,
            "least(chunk, other) * (n_open + n_settled) + greatest(chunk, other) AS tile",
            "chunk <= other AS is_left",
            "chunk >= other AS is_right",
        )
    )
