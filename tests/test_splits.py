import itertools
import math

import pandas as pd
import pytest

from foldsmith.errors import InvalidParametersError
from foldsmith.operators import grouping, order_statistics
from foldsmith.operators.splits import (
    StratifiedGroupSplitter,
    HashedFolds,
    OrderedFolds,
    StratifiedFolds,
    sample_exactly,
)
from foldsmith.queries import preparation
from tests.brute_force import assign_ordered_folds
from tests.support import to_pandas


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two large classes and three rare classes of 1, 6 and 10 rows."""
    label = "CASE WHEN id < 1 THEN 7 WHEN id < 7 THEN 8 WHEN id < 17 THEN 9 ELSE int(id % 4 = 0) END AS true_class"
    return spark.range(12_003).selectExpr("id AS row_id", label)


def labelled(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet").dropna(
        subset="true_class"
    )


def assert_repeats_are_independent(folds):
    wide = folds.pivot(index="row_id", columns="repeat_no", values="fold")
    assert list(wide) == list(range(20)) and wide.notna().all(axis=None)
    assert all(
        0.08 < (wide[a] == wide[b]).mean() < 0.32
        for a, b in itertools.combinations(wide, 2)
    )


def test_stratified_folds_are_balanced_in_every_repeat(spark, made_dir):
    folds = to_pandas(preparation.stratified_folds(spark, made_dir))
    sizes = pd.crosstab([folds.repeat_no, folds.true_class], folds.fold)
    assert set(folds.row_id) == set(labelled(made_dir, "binary_train").row_id)
    assert (
        list(sizes) == list(range(5))
        and (sizes.max(axis=1) - sizes.min(axis=1)).max() <= 1
    )
    assert_repeats_are_independent(folds)


def test_hashed_folds_are_nearly_balanced(spark, made_dir):
    folds = to_pandas(preparation.approx_stratified_folds(spark, made_dir))
    for _, sizes in pd.crosstab(
        [folds.repeat_no, folds.true_class], folds.fold
    ).iterrows():
        assert (sizes - sizes.sum() / 5).abs().max() <= 2 + 2 * math.sqrt(sizes.sum())
    assert_repeats_are_independent(folds)


def test_hashed_folds_do_not_depend_on_other_rows(rows):
    full_df, subset_df = (
        HashedFolds(5, 3).assign(df) for df in (rows, rows.where("row_id % 7 = 0"))
    )
    assert subset_df.subtract(full_df).isEmpty()


@pytest.mark.parametrize(
    "splitter",
    [
        StratifiedFolds(5, 2),
        StratifiedGroupSplitter(3, 2),
        StratifiedGroupSplitter(2, 2, ratio=0.3),
    ],
    ids=repr,
)
def test_folds_do_not_depend_on_partitioning_or_row_order(rows, splitter):
    reordered = rows.repartition(3).sortWithinPartitions("row_id", ascending=False)
    assert sorted(splitter.assign(rows).collect()) == sorted(
        splitter.assign(reordered).collect()
    )


def chunk_sizes(n_rows, n_groups):
    chunk_size = math.ceil(n_rows / n_groups)
    return [
        max(0, min(chunk_size, n_rows - group * chunk_size))
        for group in range(n_groups)
    ]


def test_groups_are_filled_chunk_by_chunk(spark, made_dir):
    groups = to_pandas(preparation.stratified_divide(spark, made_dir))
    assert sorted(groups.row_id) == sorted(labelled(made_dir, "multi_rows").row_id)
    for _, sizes in pd.crosstab(groups.true_class, groups.group_no).iterrows():
        assert list(sizes) == chunk_sizes(sizes.sum(), 5)


def test_group_split_preserves_chunk_sizes_in_every_repeat(rows):
    groups = to_pandas(
        StratifiedGroupSplitter(5, 4)
        .assign(rows)
        .selectExpr("true_class", "posexplode(folds) AS (repeat_no, fold)")
    )
    counts = pd.crosstab([groups.true_class, groups.repeat_no], groups.fold)
    assert list(counts.loc[8, 3]) == [2, 2, 2, 0, 0]
    assert all(
        list(sizes) == chunk_sizes(sizes.sum(), 5) for _, sizes in counts.iterrows()
    )


def test_ratio_split_rounds_larger_group_up(spark, made_dir):
    groups = to_pandas(preparation.ratio_divide(spark, made_dir))
    for _, sizes in pd.crosstab(groups.true_class, groups.group_no).iterrows():
        assert sizes[1] == math.ceil(0.75 * sizes.sum())


def test_ratio_split_uses_decimal_arithmetic(spark):
    df = spark.range(100).selectExpr("id AS row_id", "0 AS true_class")
    assert (
        StratifiedGroupSplitter(2, ratio=0.55).assign(df).where("folds[0] = 0").count()
        == 55
    )


def test_repeated_ratio_splits_are_exact_and_independent(rows):
    with_null_labels = rows.selectExpr(
        "row_id", "IF(row_id > 11000, NULL, true_class) AS true_class"
    )
    assigned = to_pandas(
        StratifiedGroupSplitter(2, 20, ratio=0.7).assign(with_null_labels)
    )
    groups = pd.DataFrame(list(assigned.folds))
    for _, class_groups in groups.groupby(assigned.true_class, dropna=False):
        assert list((class_groups == 0).sum()) == [-(-7 * len(class_groups) // 10)] * 20
    assert len(groups) == 12_003
    assert all(
        0.55 < (groups[a] == groups[b]).mean() < 0.61
        for a, b in itertools.combinations(groups, 2)
    )


def test_repeated_ratio_splits_avoid_shuffles_and_extra_scans(spark, rows, capsys):
    def count_scans(n_repeats):
        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        rows_read = spark.sparkContext.accumulator(0)
        assigned = StratifiedGroupSplitter(2, n_repeats, ratio=0.7).assign(
            rows.mapInArrow(count_rows, rows.schema)
        )
        assigned.write.format("noop").mode("append").save()
        assigned.explain()
        return rows_read.value // 12_003

    assert count_scans(1) == count_scans(50) <= 4
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_value_at_rank_with_ties_and_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(order_statistics, "MAX_SORTED", 20)
    monkeypatch.setattr(order_statistics, "DIGIT_BITS", 30)
    monkeypatch.setattr(grouping, "BROADCAST_BYTES", 0)
    groups = {
        "hot": [n % 50 - 40 for n in range(3000)],
        None: [-(2**63), 5, 2**63 - 1],
        "too small": [1],
    }
    df = spark.createDataFrame(
        [(key, value) for key, values in groups.items() for value in values],
        "key string, v long",
    )
    actual = order_statistics.value_at_rank(df, ["key"], "v", "size DIV 3")
    assert dict(actual.collect()) == {"hot": sorted(groups["hot"])[999], None: -(2**63)}


def test_ordered_folds_split_each_class_in_row_order(rows):
    folds = to_pandas(
        OrderedFolds(5)
        .assign(rows)
        .selectExpr("row_id", "true_class", "folds[0] AS fold")
    )
    assert list(folds.fold) == list(assign_ordered_folds(folds.true_class))


@pytest.mark.parametrize(
    "settings", [{"n_folds": 1}, {"n_folds": 2, "ratio": 0}, {"n_folds": 2, "ratio": 1}]
)
def test_rejects_invalid_split_parameters(settings):
    with pytest.raises(InvalidParametersError):
        StratifiedGroupSplitter(**settings)


def test_rejects_group_count_equal_to_row_count(rows):
    with pytest.raises(InvalidParametersError):
        StratifiedGroupSplitter(5).assign(rows.where("row_id < 5"))


def test_samples_ten_percent_without_replacement(spark, made_dir):
    source = pd.read_parquet(f"{made_dir}/binary_train.parquet")
    sample = to_pandas(preparation.sample_without_replacement(spark, made_dir))
    assert (
        len(sample)
        == sample.row_id.nunique()
        == len(sample.merge(source))
        == math.ceil(len(source) / 10)
    )


@pytest.mark.parametrize("size", [0, 1, 5000, 12_003])
def test_sample_has_exact_size_and_is_uniform(rows, size):
    sampled_ids = to_pandas(sample_exactly(rows, size)).row_id
    assert len(sampled_ids) == sampled_ids.nunique() == size
    assert abs((sampled_ids < 6001).sum() - size / 2) <= 2.5 * math.sqrt(size)
