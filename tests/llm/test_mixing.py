from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import sqrt

from foldsmith.errors import InvalidParametersError
from foldsmith.llm import mixing, queries
from foldsmith.llm.mixing import (
    MixSettings,
    draw_counts,
    mix_sources,
    permute,
    allocate_source_targets,
)
from foldsmith.operators import grouping
from foldsmith.runtime import local_frame, setting_applied
from tests.llm.made_corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    get_query_plan,
    collect_sorted_rows,
    split_words,
)

SMALL_BLOCKS = MixSettings(
    total_share=1.5, max_epochs=2, block_words=16, shard_blocks=4
)


def unique_word_docs():
    """Build documents with globally unique words, assigning half of the documents to one source."""
    texts = (" ".join(f"{n}.{i}" for i in range(n % 50)) for n in range(240))
    return [(n, text, "hot" if n % 2 else f"s{n % 5}") for n, text in enumerate(texts)]


def compute_expected_targets(sizes, weights):
    """Allocate 150% of the total size by weight, capping each source at twice its size and redistributing excess."""
    targets, uncapped_sources, excess = (
        [0.0] * len(sizes),
        set(range(len(sizes))),
        1.5 * sum(sizes),
    )
    while excess > 1e-9:
        for source in uncapped_sources:
            targets[source] += (
                excess * weights[source] / sum(weights[i] for i in uncapped_sources)
            )
        excess = sum(max(0, target - 2 * size) for target, size in zip(targets, sizes))
        targets = [min(target, 2 * size) for target, size in zip(targets, sizes)]
        uncapped_sources = {
            source for source in uncapped_sources if targets[source] < 2 * sizes[source]
        }
    return targets


def assert_targets_met(usage, rows):
    assert sort_rows((row.doc_id, row.size) for row in usage) == sort_rows(
        (n, len(split_words(t))) for n, t, *_ in rows
    )
    assert all(0 <= row.taken <= 2 * row.size for row in usage)
    by_source = defaultdict(list)
    for row in sorted(usage, key=lambda row: (row.source is None, row.source)):
        by_source[row.source].append(row)
    sizes = [sum(row.size for row in group) for group in by_source.values()]
    for group, size, target in zip(
        by_source.values(),
        sizes,
        compute_expected_targets(sizes, [3, 1, 2] * len(sizes)),
    ):
        assert all(
            row.source_size == size and row.target == pytest.approx(target)
            for row in group
        )
        assert sum(row.taken for row in group) == int(group[0].target)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_indices_are_permuted(size):
    orders = [
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (1, 99)
    ]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(size))
    assert (
        size < 1000
        or abs(np.corrcoef([*orders, np.arange(size)]) - np.eye(3)).max() < 0.1
    )


def test_shard_counts_are_multinomial_and_capped_by_remaining_quota():
    rng = np.random.default_rng(0)
    counts = np.array(
        [draw_counts(rng, np.array([7500, 2498, 2, 0]), 100) for _ in range(2000)]
    )
    assert (counts.sum(axis=1) == 100).all() and (
        counts.max(axis=0)[2:] <= [2, 0]
    ).all()
    assert (counts[:, 0].mean(), counts[:, 0].var()) == pytest.approx(
        (75, 18.75), rel=0.1
    )


def allocate_targets(spark, sizes, weights, total_share):
    rows = list(zip(range(len(sizes)), sizes, weights))
    sources = local_frame(
        spark, rows, "source_no long, source_size long, weight double"
    )
    return [
        target
        for _, target in sorted(
            allocate_source_targets(sources, total_share, 2)
            .select("source_no", "target")
            .collect()
        )
    ]


def test_excess_is_redistributed_by_weight(spark):
    sizes = [10, 1000, 0, 300, 40]
    weights = [3, 1, 2, 3, 1]
    assert allocate_targets(spark, sizes, weights, 1.5) == pytest.approx(
        compute_expected_targets(sizes, weights)
    )
    assert allocate_targets(spark, [10, 20], [1, 0], 5) == [20, 0]
    assert allocate_targets(spark, [10, 20], [0, 0], 1) == [0, 0]
    for weight in (-1.0, np.inf, np.nan, None):
        with pytest.raises(InvalidParametersError):
            allocate_targets(spark, [10, 10], [1.0, weight], 1.5)


@pytest.mark.parametrize("scale", [1e-200, 1e200])
def test_allocation_is_order_independent_with_skewed_sizes_and_weights(spark, scale):
    rng = np.random.default_rng(0)
    sizes = rng.lognormal(6, 3, 200).astype(int).tolist()
    weights = (scale * rng.lognormal(0, 3, 200)).tolist()
    targets = allocate_targets(spark, sizes, weights, 1.5)
    assert targets == pytest.approx(compute_expected_targets(sizes, weights))
    assert targets == allocate_targets(spark, sizes[::-1], weights[::-1], 1.5)[::-1]


def test_word_counts_agree_across_blocks_documents_and_usage(spark, large_plans):
    rows = unique_word_docs()
    docs = documents(spark, rows)
    mix = mix_sources(docs, queries.repeating_weights, SMALL_BLOCKS)
    usage = mix.usage().collect()
    blocks = mix.blocks().collect()
    mixed = mix.documents()
    assert_targets_met(usage, rows)

    word_counts = Counter(word for block in blocks for word in block.text.split())
    words_per_doc = Counter(int(word.split(".")[0]) for word in word_counts.elements())
    assert max(word_counts.values()) == 2 and words_per_doc == +Counter(
        {row.doc_id: row.taken for row in usage}
    )
    lengths = Counter(len(block.text.split()) for block in blocks)
    assert max(lengths) == 16 and lengths.total() - lengths[16] <= 2 * 6
    slots = {(block.shard, block.slot) for block in blocks}
    assert all(
        slot < 4 and (slot == 0 or (shard, slot - 1) in slots) for shard, slot in slots
    )

    result = mixed.collect()
    assert (
        mixed.dtypes == docs.dtypes
        and Counter(word for row in result for word in row.text.split()) == word_counts
    )
    assert all(
        row.n_chars == len(row.text) and row.parts == "own parts" for row in result
    )


def test_mixing_edge_case_rows_is_order_independent(spark):
    rows = [*make_edge_case_rows(), *unique_word_docs()[:30]]
    tables = documents(spark, rows), documents(spark, rows[::-1])
    first, second = (
        mix_sources(docs, queries.repeating_weights, queries.MIX_SETTINGS)
        for docs in tables
    )
    usage = first.usage().collect()
    assert_targets_met(usage, rows)
    assert collect_sorted_rows(second.usage()) == sort_rows(map(tuple, usage))
    assert sum(
        len(split_words(row.text)) for row in first.documents().collect()
    ) == sum(row.taken for row in usage)


def test_sources_without_a_weight_are_excluded(spark):
    usage = mix_sources(
        documents(spark, unique_word_docs()), {"s0": 1}, MixSettings(max_epochs=3)
    ).usage()
    assert all(
        row.taken == (3 * row.size if row.source == "s0" else 0)
        for row in usage.collect()
    )


def test_empty_input_returns_empty_mix(spark):
    mix = mix_sources(documents(spark, []), queries.repeating_weights)
    assert mix.usage().collect() == mix.blocks().collect() == []


def test_source_mixing_query_meets_targets_on_sample_data(spark, sample_dir):
    rows = queries.read(spark, sample_dir, "documents").collect()
    assert_targets_met(queries.source_mixing(spark, sample_dir).collect(), rows)


def test_slots_are_not_broadcast_based_on_stripe_size_estimate(spark, monkeypatch):
    """Both broadcast thresholds are well above the stripe table size and below the slot table size, as at TB scale."""
    plans, materialize = [], mixing.materialize
    monkeypatch.setattr(
        mixing,
        "materialize",
        lambda df: plans.append(get_query_plan(df)) or materialize(df),
    )
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 1000)
    with setting_applied(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        mix_sources(
            documents(spark, unique_word_docs()),
            queries.repeating_weights,
            MixSettings(block_words=1),
        )
    assert "SortMergeJoin" in plans[-1] and "Broadcast" not in plans[-1]


def test_stripes_stay_balanced_with_high_source_cardinality_and_a_hot_key(
    spark, large_plans, monkeypatch
):
    monkeypatch.setattr(mixing, "SHARES_PER_STEP", 7)
    names = [None, "", "\uffff", "\U0001f600", *(f"host{n}" for n in range(896))]
    rows = [
        (n, "word " * (1 + n % 40), "hot" if n % 3 == 2 else name)
        for n, name in enumerate(names)
    ]
    mix = mix_sources(documents(spark, rows), queries.repeating_weights, SMALL_BLOCKS)
    assert_targets_met(mix.usage().collect(), rows)

    slots = (
        mix.spans.join(mix.layout.select("row_no", "source"), "row_no")
        .select("shard", "slot", "source")
        .distinct()
    )
    sources_by_stripe = defaultdict(list)
    for shard, _, source in slots.collect():
        sources_by_stripe[shard // mixing.SHARDS_PER_STRIPE].append(source)
    hot_counts = [sources.count("hot") for sources in sources_by_stripe.values()]
    assert len(hot_counts) > 3 * 7 and max(hot_counts) - min(hot_counts) <= 1
    assert (
        max(map(len, sources_by_stripe.values()))
        < 1.5 * mixing.SHARDS_PER_STRIPE * SMALL_BLOCKS.shard_blocks
    )


def test_accepts_weights_as_dataframe_or_function_of_source_size(spark):
    docs = documents(
        spark, [(1, "w " * 100, None), (2, "w " * 400, "b"), (3, "w " * 900, "c")]
    )
    weights_df = local_frame(
        spark,
        [(None, 1), ("c", 2), ("c", 6), ("unknown", 9)],
        "source string, weight int",
    )
    assert collect_sorted_rows(
        mix_sources(docs, weights_df).usage(), "doc_id", "taken"
    ) == [(1, 200), (2, 0), (3, 1200)]
    sqrt_mix = mix_sources(docs, lambda sources: sqrt(sources["source_size"]))
    assert collect_sorted_rows(sqrt_mix.usage(), "doc_id", "taken") == [
        (1, 200),
        (2, 480),
        (3, 720),
    ]
