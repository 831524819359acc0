"""Test the skew-handling operators that distribute a hot key across multiple tasks."""

import pandas as pd
import pytest

from foldsmith.operators.grouping import join_lookup
from foldsmith.operators.ordering import (
    BUCKET_COL,
    RangeBuckets,
    with_running_aggregates,
)
from tests.support import assert_same_table


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where half the rows share a key, a sixth have a null key and the rest form small groups."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 3 != 0 THEN string(id % 101) END AS key"
    return spark.range(120_000).selectExpr(
        "id", key_expr, "string(xxhash64(id)) AS place", "nullif(id % 997, 5) AS value"
    )


def test_running_aggregates_match_window_functions(skewed):
    actual_df = with_running_aggregates(
        skewed,
        ["key"],
        ["place"],
        sums={"rank": "1"},
        totals={"total": "id"},
        maxima={"best": "value"},
    )
    expected_df = skewed.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY key ORDER BY place) AS rank",
        "sum(id) OVER (PARTITION BY key) AS total",
        "max(value) OVER (PARTITION BY key ORDER BY place) AS best",
    )
    pd.testing.assert_frame_equal(
        *(df.toArrow().sort_by("id").to_pandas() for df in (actual_df, expected_df))
    )


def test_hot_keys_are_split_across_range_buckets(skewed):
    buckets = RangeBuckets.sample(skewed, ["key"], ["place"])
    sizes = buckets.number(skewed).groupBy("key", BUCKET_COL).count().collect()
    assert max(size for *_, size in sizes) < 120_000 / 8
    assert {
        row.key for row in buckets.cut_groups(skewed).select("key").distinct().collect()
    } == {"hot", None}


def test_bucket_boundaries_are_sampled_in_one_pass(spark, skewed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert RangeBuckets.sample(
        skewed.mapInArrow(count_rows, skewed.schema), ["key"], ["place"]
    ).cuts
    assert rows_read.value == 120_000


def test_running_aggregates_handle_empty_input(skewed):
    assert (
        with_running_aggregates(
            skewed.where("id < 0"), ["key"], ["place"], sums={"rank": "1"}
        ).collect()
        == []
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_lookup_join_matches_plain_join(skewed, how):
    df = skewed.where("id < 3000")
    lookup_df = df.where("key NOT LIKE '1%'").groupBy("key").count()
    salted_df = join_lookup(
        df, lookup_df, ["key"], spread_by=["id"], how=how, broadcast_bytes=0
    )
    assert_same_table(salted_df.toArrow(), df.join(lookup_df, "key", how).toArrow())
