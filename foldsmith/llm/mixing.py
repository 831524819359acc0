"""Mix sources to target weights by sampling blocks of words.

Each source's documents are concatenated in a seeded random order and split into fixed-length blocks
of words. Each output shard samples how many blocks to take from each source. A source's n-th output
slot is mapped to a block index by a pseudorandom permutation that changes every epoch, and slots are
joined to blocks on that index. The full list of blocks or sources is never collected in one place,
and a source is repeated only after it has been exhausted.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    ceil,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from foldsmith.errors import InvalidParametersError
from foldsmith.functions.draws import random_key, splitmix64_mix
from foldsmith.llm import frames
from foldsmith.llm.arrays import enumerate_runs
from foldsmith.operators.grouping import LookupTable, aggregate, join_lookup
from foldsmith.operators.ordering import with_running_aggregates
from foldsmith.runtime import local_frame, map_groups, materialize, shuffle_partitions

SourceWeights = Mapping[str | None, float] | DataFrame | Callable[[DataFrame], Column]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"

# A stripe is a run of consecutive shards that holds its exact share of every source and is sampled by one task.
SHARDS_PER_STRIPE = 16
FEISTEL_ROUNDS = 4

# A large source's per-stripe shares are generated in batches of this size to spread the work across tasks.
SHARES_PER_STEP = 4096

# Weights are rounded up to integers of this many bits so that their sums are exact and order-independent.
WEIGHT_BITS = 62

_SLOT_SCHEMA = (
    "shard long, slot long, source_no long, epoch long, block long, n_words long"
)


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``total_share`` times the corpus word count, with each source capped at ``max_epochs``."""

    total_share: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 2048
    shard_blocks: int = 256
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.total_share, self.max_epochs) < 0
            or min(self.block_words, self.shard_blocks) < 1
        ):
            raise InvalidParametersError(
                f"shares must not be negative, nor blocks and shards empty: {self}"
            )


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources. Each row of ``spans`` maps words ``start`` to ``start + length`` of document
    ``doc_key`` to ``offset`` in block ``slot`` of ``shard``. ``layout`` has one row per row of ``docs``.
    """

    docs: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size`` and words sampled (``taken``), with its source's ``source_size`` and ``target``."""
        sampled_counts = aggregate(self.spans, ["row_no"], "sum(length) AS taken")
        return self.layout.join(sampled_counts, "row_no", "left").selectExpr(
            "doc_key.doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return each document once per epoch that samples from it, trimmed to the sampled words."""
        doc_epochs = aggregate(
            self.spans,
            ["row_no", "epoch", "doc_key", "size"],
            "IF(sum(length) < size, sort_array(collect_list(struct(start, length))), NULL) AS parts",
        )
        trimmed_text = when(
            col("parts").isNotNull(), array_join(_extract_passages(), "")
        )
        return frames.unnest_documents(self._with_docs(doc_epochs), trimmed_text)

    def blocks(self) -> DataFrame:
        """Return the mixed corpus with one row per block: ``shard``, ``slot``, ``doc_ids`` and ``text``."""
        doc_spans = aggregate(
            self.spans,
            ["row_no", "doc_key"],
            "collect_list(struct(shard, slot, offset, start, length)) AS parts",
        )
        parts_with_text = inline(arrays_zip("parts", _extract_passages().alias("text")))
        passages = (
            self._with_docs(doc_spans)
            .select("doc_key.doc_id", parts_with_text)
            .select("doc_id", "parts.*", "text")
        )
        sorted_parts_sql = (
            "sort_array(collect_list(struct(offset, doc_id, text))) AS parts"
        )
        block_parts = aggregate(passages, ["shard", "slot"], sorted_parts_sql)
        return block_parts.selectExpr(
            "shard",
            "slot",
            "parts.doc_id AS doc_ids",
            r"array_join(parts.text, '\n') AS text",
        )

    def _with_docs(self, doc_spans: DataFrame) -> DataFrame:
        """Join the ``parts`` in each row of ``doc_spans`` to the corresponding ``doc``."""
        key_counts = aggregate(self.layout, ["doc_key"], "count(*) AS n_rows").join(
            self.spans, "doc_key", "semi"
        )
        docs = frames.fetch_deduplicated_rows(
            frames.nest_documents(self.docs, frames.doc_key(_source_column())),
            key_counts,
        )
        return join_lookup(docs, doc_spans.select("doc_key", "parts"), ["doc_key"])


def mix_sources(
    docs: DataFrame, weights: SourceWeights, settings: MixSettings = MixSettings()
) -> Mix:
    """Mix documents by ``source``. Each source contributes its target word count, rounded down.

    ``weights`` is a mapping or a DataFrame of ``source`` and ``weight``. Missing sources get weight 0, and
    duplicate sources get their maximum weight. It may also be a function that returns a weight column given a
    DataFrame with ``source``, ``source_size`` and ``source_no``, a zero-based index in code point order.

    There may be as many sources as documents. Null is a separate source and sorts last. Documents with no words
    have size 0 and are never sampled. Every row is a separate document, even if it is a duplicate or has a null id.
    """
    block_words = settings.block_words
    size = regexp_count(frames.text(), lit(WORD_PATTERN)).cast("long").alias("size")
    doc_sizes = materialize(
        docs.select(frames.doc_key(_source_column()), _source_column(), size)
    )
    sources = LookupTable.store(
        allocate_source_targets(
            _build_weighted_sources(doc_sizes, weights),
            settings.total_share,
            settings.max_epochs,
        )
    )

    # Wrap the source in a struct to make the join key null-safe.
    targets = sources.select(
        "struct(source) AS name", "source_no", "source_size", "target"
    )
    docs_with_targets = targets.join(
        doc_sizes.withColumn("name", struct("source")), ["name"], ["doc_key"]
    ).drop("name")
    docs_with_targets = docs_with_targets.withColumn(
        "draw", random_key("mix", settings.seed, "doc_key")
    )
    layout = frames.assign_unique_ids(
        with_running_aggregates(
            docs_with_targets, ["source_no"], ["draw"], sums={"stream_end": "size"}
        ),
        "row_no",
    )
    doc_blocks = layout.filter("size > 0").selectExpr(
        "row_no",
        "doc_key",
        "size",
        "source_no",
        "stream_end - size AS stream_start",
        f"explode(sequence((stream_end - size) DIV {block_words}, (stream_end - 1) DIV {block_words})) AS block",
    )
    slots = _assign_slots(sources.frame, settings)
    # Spark estimates only one slot per source, so materialize and measure the slots before the join.
    spans = (
        join_lookup(doc_blocks, slots, ["source_no", "block"])
        .withColumn("first", expr(f"greatest(stream_start, block * {block_words})"))
        .selectExpr(
            *("shard", "slot", "epoch", "row_no", "doc_key", "size"),
            f"first - block * {block_words} AS offset",
            "first - stream_start AS start",
            f"least(stream_start + size, block * {block_words} + n_words) - first AS length",
        )
        .filter("length > 0")
    )
    return Mix(docs, layout, materialize(spans))


def allocate_source_targets(
    sources: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Add a ``target`` proportional to ``weight``, redistributing any excess over a source's cap by weight.

    Each iteration runs one aggregation to find the sources that have reached their cap. The product of the excess
    and the remaining weight shrinks at least fourfold each time, so this converges quickly for any number of sources.
    """
    n_invalid, max_weight, n_words = sources.selectExpr(
        "count_if(NOT coalesce(weight >= 0 AND weight < double('inf'), false))",
        "max(weight)",
        "sum(source_size)",
    ).first()
    if n_invalid:
        raise InvalidParametersError(
            f"every source needs a finite weight that is not negative, but {n_invalid} have none"
        )
    if not max_weight:
        return sources.withColumn("target", lit(0.0))

    scaled_weight = ceil(
        col("weight")
        / 2.0 ** (math.frexp(max_weight)[1] - 1)
        * 2.0 ** (WEIGHT_BITS - 1)
    )
    cap = when(scaled_weight > 0, float(max_epochs) * col("source_size")).otherwise(0.0)
    is_capped, prev_n_capped = lit(False), -1
    while True:
        n_capped, capped_words, remaining_weight = sources.agg(
            count_if(is_capped),
            F.sum(
                when(is_capped & (scaled_weight > 0), col("source_size")).otherwise(0)
            ),
            F.sum(when(~is_capped, scaled_weight).cast("decimal(28, 0)")),
        ).first()
        if not remaining_weight:
            return sources.withColumn("target", cap)
        allocation = (
            max(0.0, float(total_share * n_words - max_epochs * capped_words))
            * scaled_weight
            / float(remaining_weight)
        )
        if n_capped <= prev_n_capped:
            return sources.withColumn("target", least(cap, allocation))
        is_capped = allocation >= cap
        prev_n_capped = n_capped


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map ``index`` element-wise through the pseudorandom permutation of ``range(size)`` defined by ``key``.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range results.
    """
    half_bits = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    result = index.astype(np.uint64)
    pending = np.arange(len(index))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = result[pending] >> bits
        right = result[pending] & mask
        for round_no in np.arange(FEISTEL_ROUNDS, dtype=np.uint64):
            left, right = right, left ^ (
                splitmix64_mix(right + splitmix64_mix(key[pending] + round_no)) & mask
            )
        result[pending] = left << bits | right
        pending = pending[result[pending].astype(np.int64) >= size[pending]]
    return result.astype(np.int64)


def draw_counts(
    rng: np.random.Generator, quotas: np.ndarray, n_slots: int
) -> np.ndarray:
    """Sample multinomial source counts for one shard, weighted by remaining quota, and resample any excess."""
    counts = np.zeros_like(quotas)
    while n_unfilled := n_slots - counts.sum():
        counts = np.minimum(
            quotas,
            counts
            + rng.multinomial(n_unfilled, (quotas - counts) / (quotas - counts).sum()),
        )
    return counts


def _build_weighted_sources(doc_sizes: DataFrame, weights: SourceWeights) -> DataFrame:
    """Materialize one row per ``source`` with its ``source_size``, ``source_no`` and ``weight``."""
    source_sizes = aggregate(doc_sizes, ["source"], "sum(size) AS source_size")
    source_sizes = materialize(
        source_sizes.selectExpr("*", "0 AS corpus", "source IS NULL AS is_last")
    )
    ranked_sources = with_running_aggregates(
        source_sizes, ["corpus"], ["is_last", "source"], sums={"place": "1"}
    )
    sources = ranked_sources.selectExpr(
        "source", "source_size", "place - 1 AS source_no"
    )
    if callable(weights):
        return materialize(
            sources.withColumn("weight", weights(sources).cast("double"))
        )
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = local_frame(
            doc_sizes.sparkSession, weight_rows, "source string, weight double"
        )
    max_weights = aggregate(
        weights.select(struct(_source_column()).alias("name"), "weight"),
        ["name"],
        "max(double(weight)) most",
    )
    joined = join_lookup(
        sources.withColumn("name", struct("source")), max_weights, ["name"], how="left"
    )
    return materialize(
        joined.selectExpr(*sources.columns, "coalesce(most, 0D) AS weight")
    )


def _assign_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each slot of each shard a source block and the number of words to take from it.

    Each source's ``quota`` of slots is spread evenly across the stripes. A stripe only receives rows for sources
    with a slot in it, so its row count is bounded by its slot count regardless of the number of sources.
    """
    block_words = settings.block_words

    def build_block_count_sql(words_sql: str) -> str:
        return f"(({words_sql} + {block_words - 1}) DIV {block_words})"

    quota_sql = f"wanted DIV source_size * {build_block_count_sql('source_size')} + {build_block_count_sql('wanted % source_size')}"
    quotas = sources.filter("target >= 1").selectExpr(
        "source_no", "source_size", "floor(target) AS wanted"
    )
    quotas = quotas.withColumns(
        {
            "quota": expr(quota_sql),
            "key": random_key("blocks", settings.seed, "source_no"),
        }
    )
    (n_slots,) = quotas.selectExpr("coalesce(sum(quota), 1)").first()
    n_stripes = -(-n_slots // (SHARDS_PER_STRIPE * settings.shard_blocks))
    n_partitions = min(n_stripes, shuffle_partitions(sources.sparkSession))

    # Give each source a random phase offset so that small sources do not cluster in one stripe.
    quotas_with_phase = quotas.withColumn(
        "phase", pmod(random_key("phase", settings.seed, "source_no"), lit(n_stripes))
    )
    last_share_sql = f"least(quota, {n_stripes}) - 1"
    stripe_sql = f"IF(quota >= {n_stripes}, share_no, ((share_no + 1) * {n_stripes} - phase - 1) DIV quota)"
    shares = (
        quotas_with_phase.withColumn(
            "first", expr(f"explode(sequence(0, {last_share_sql}, {SHARES_PER_STEP}))")
        )
        .repartition(n_partitions, "source_no", "first")
        .withColumn(
            "share_no",
            expr(
                f"explode(sequence(first, least(first + {SHARES_PER_STEP - 1}, {last_share_sql})))"
            ),
        )
        .withColumn("stripe", expr(stripe_sql))
        .selectExpr(
            *("stripe", "source_no", "source_size", "wanted", "key"),
            f"(quota * stripe + phase) DIV {n_stripes} AS given",
            f"(quota * (stripe + 1) + phase) DIV {n_stripes} AS due",
        )
    )
    return map_groups(
        shares.repartition(n_partitions, "stripe"),
        ["stripe"],
        partial(_assign_stripe_slots, settings),
        _SLOT_SCHEMA,
    )


def _assign_stripe_slots(settings: MixSettings, shares: pa.Table) -> pa.Table:
    """Distribute each source's sample indices in ``[given, due)`` across the shards of one stripe."""
    shares, stripe = shares.sort_by("source_no"), shares["stripe"][0].as_py()
    rng = np.random.default_rng([settings.seed, stripe])
    shards = []
    next_index = shares["given"].to_numpy()
    end_index = shares["due"].to_numpy()
    for shard_offset in range(SHARDS_PER_STRIPE):
        counts = draw_counts(
            rng,
            end_index - next_index,
            (end_index - next_index).sum() // (SHARDS_PER_STRIPE - shard_offset),
        )
        source_index, offset = enumerate_runs(counts)
        shard = np.full(len(source_index), stripe * SHARDS_PER_STRIPE + shard_offset)
        slots = {"shard": shard, "slot": rng.permutation(len(source_index))}
        shards.append(
            pa.table(
                slots
                | _resolve_source_blocks(
                    shares.take(source_index),
                    next_index[source_index] + offset,
                    settings.block_words,
                )
            )
        )
        next_index = next_index + counts
    return pa.concat_tables(shards)


def _resolve_source_blocks(
    sources: pa.Table, sample_index: np.ndarray, block_words: int
) -> dict[str, np.ndarray]:
    """Map each source's sample index to an epoch, block and word count.

    A source's partial block comes last in every epoch, and its final sample is truncated so the total is ``wanted``.
    """
    source_no, size, target_words, key = (
        sources[name].to_numpy()
        for name in ("source_no", "source_size", "wanted", "key")
    )
    epoch, index = np.divmod(sample_index, -(-size // block_words))
    n_words = np.minimum(block_words, target_words - epoch * size - index * block_words)
    n_full_blocks = size // block_words
    is_full = index < n_full_blocks
    index[is_full] = permute(
        index[is_full],
        n_full_blocks[is_full],
        splitmix64_mix(key.view(np.uint64) + epoch.astype(np.uint64))[is_full],
    )
    return {"source_no": source_no, "epoch": epoch, "block": index, "n_words": n_words}


def _extract_passages() -> Column:
    """Extract the text for each of a document's ``parts``, preserving the whitespace after each word."""

    def slice_parts(words: Column) -> Column:
        return transform(
            "parts",
            lambda part: frames.concat_slice(
                words, part.start, part.start + part.length
            ),
        )

    return frames.let(
        regexp_extract_all("doc.text", lit(WORD_PATTERN + WHITESPACE_PATTERN), 0),
        slice_parts,
    )


def _source_column() -> Column:
    return col("source").cast("string").alias("source")
