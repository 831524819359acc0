"""Tests for readers, writers and persisted tables."""

from collections import Counter
from urllib.parse import unquote_plus

import pandas as pd
import pyarrow.parquet as pq
import pytest

from foldsmith.errors import UnusableData
from foldsmith.functions.csv_text import join_cells, split_cells
from foldsmith.functions.names import folder_label
from foldsmith.queries import holdout_reports
from foldsmith.runtime import local_frame
from foldsmith.sources import stored
from foldsmith.sources.csv_files import CODE_PAGE_932
from foldsmith.sources.datasets import read_dataset
from foldsmith.sources.stored import AppendTable, UpsertTable
from tests.support import to_pandas

# Synthetic test data: each line from the fourth onwards is invalid in a different way.
CSV_TEXT = '番号,"b, wide",a.1,y\r\n007,1.5,2,1\r\n"x, ""y""", -3 ,1e2,0.0\r\n'
CSV_TEXT += "3,NA,1,1\r\n4,1,1,0.5\r\n5,1\r\n6,1,1,1,1\r\n"


@pytest.mark.parametrize(
    ("codec", "encoding"), [("utf-8-sig", "UTF-8"), ("cp932", CODE_PAGE_932)]
)
def test_csv_preserves_string_ids_and_rejects_invalid_rows_with_reason(
    spark, tmp_path, codec, encoding
):
    (tmp_path / "shops.v2.csv").write_bytes(CSV_TEXT.encode(codec))
    data = read_dataset(spark, str(tmp_path / "shops.v2.csv"), "番号", "y", encoding)
    assert (data.name, data.selected, data.feature_names) == (
        "shops.v2",
        ("b, wide", "a.1"),
        ["a.1", "b, wide"],
    )
    assert sorted(map(tuple, data.usable().collect())) == [
        (0, "007", 1, [2, 1.5]),
        (1, 'x, "y"', 0, [100, -3]),
    ]
    rejected = to_pandas(data.rejected())
    assert list(rejected.reason) == [
        "bad_feature",
        "bad_target",
        "bad_shape",
        "bad_shape",
    ]
    assert list(rejected.malformed_line) == [None, None, "5,1", "6,1,1,1,1"]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_row_ids_follow_file_order_across_partitions(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "id,x,y\n" + "".join(f"{n},{n},{n % 2}\n" for n in range(3000))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    try:
        pdf = to_pandas(
            read_dataset(spark, str(tmp_path / "long.csv"), "1", "y").usable()
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert (
        list(pdf.sample_id) == [str(row_id) for row_id in pdf.row_id]
        and len(pdf) == 3000
    )


def test_reads_catalog_table_without_id_column(spark):
    spark.range(4).selectExpr(
        "id AS x", "id > 1 AS flag", "id % 2 AS y"
    ).createOrReplaceTempView("plain_rows")
    data = read_dataset(spark, "table:plain_rows", "0", "y")
    assert [list(values) for values in to_pandas(data.usable()).features] == [
        [0, 0],
        [0, 1],
        [1, 2],
        [1, 3],
    ]
    assert data.table().columns == ["x", "flag", "y"]


def test_error_names_missing_file_or_column(spark, tmp_path, made_dir):
    with pytest.raises(UnusableData, match="nowhere.csv"):
        read_dataset(spark, str(tmp_path / "nowhere.csv"), "id", "y")
    with pytest.raises(UnusableData, match="outcome"):
        read_dataset(spark, f"{made_dir}/binary_train.parquet", "sample_id", "outcome")


def test_key_column_must_be_unique(spark, made_dir):
    assert read_dataset(
        spark,
        f"{made_dir}/binary_train.parquet",
        "sample_id",
        "true_class",
        key_col="row_id",
    )
    with pytest.raises(UnusableData, match="unique"):
        read_dataset(
            spark, f"{made_dir}/unlabelled_rows.parquet", "sample_id", key_col="row_id"
        )


def test_join_and_split_cells_round_trip(spark):
    rows = [
        ["a", "", "b"],
        ['"', '""', ","],
        ['a"b,c', " x ", ""],
        [""],
        ['"' * 30_000 + ",", "é"],
    ]
    df = local_frame(spark, [(cells,) for cells in rows], "cells array<string>")
    assert [
        row[0] for row in df.select(split_cells(join_cells("cells"))).collect()
    ] == rows


def test_folder_labels_are_safe_and_distinct(spark):
    names = [
        "plain.csv",
        "解約",
        "a/b",
        "a~2Fb",
        "a b",
        "a+b",
        "",
        "__HIVE_DEFAULT_PARTITION__",
        "😀" * 300,
        "😀" * 301,
    ]
    df = local_frame(spark, [(name,) for name in names], "name string")
    labels = [row[0] for row in df.select(folder_label("name")).collect()]
    assert [unquote_plus(label.replace("~", "%")) for label in labels[:6]] == names[:6]
    assert labels[0] == "plain.csv" and len(set(labels) | {names[7]}) == len(names) + 1
    assert all(
        label.isascii() and 0 < len(label) < 240 and "/" not in label
        for label in labels
    )


def test_scores_round_trip_through_cp932(spark, made_dir, out):
    def is_encodable(sample_id):
        return (
            sample_id is None
            or sample_id.encode("cp932", "replace").decode("cp932") == sample_id
        )

    rows = (
        pq.read_table(f"{made_dir}/holdout_scores.parquet")
        .drop_columns("written_at")
        .to_pylist()
    )
    expected = [
        {**row, "sample_id": row["sample_id"] or None}
        for row in rows
        if is_encodable(row["sample_id"])
    ]
    actual = (
        holdout_reports.legacy_encoding_round_trip(spark, made_dir, out.path)
        .toArrow()
        .to_pylist()
    )
    assert Counter(map(repr, actual)) == Counter(map(repr, expected))
    assert (
        len(pd.read_parquet((out / "quarantine").path)) == len(rows) - len(expected) > 0
    )


def test_failed_write_publishes_nothing(out):
    def write_then_fail(staging_path):
        staging_path.write_text("half")
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        (out / "note.txt").publish(write_then_fail)
    assert not (out / "note.txt").exists()
    out.text("note.txt", "whole")
    out.text("note.txt", "second try")
    assert (out / "note.txt").read_text() == "whole"


def pairs(spark, *rows):
    return local_frame(spark, rows, "key int, value string")


def test_insert_new_skips_existing_keys(spark, out):
    table = AppendTable(out / "table", pairs(spark).schema)
    assert table.read().collect() == []
    table.insert_new(pairs(spark, (1, "a")), ["key"])
    table.insert_new(pairs(spark, (1, "changed"), (2, "b")), ["key"])
    assert (
        dict(table.read().collect()) == {1: "a", 2: "b"} and table.read().count() == 2
    )


def test_upsert_merges_across_snapshots_and_ignores_replayed_batch(
    spark, out, monkeypatch
):
    monkeypatch.setattr(stored, "SNAPSHOT_INTERVAL", 2)
    table = UpsertTable(out / "table", pairs(spark).schema, ["key"])
    for rows in ([(1, "a"), (2, "b")], [(2, "c")], [(3, "d")], [(1, "e")]):
        assert table.upsert(pairs(spark, *rows))
    assert not table.upsert(pairs(spark, (1, "replayed")), 3)
    assert sorted(map(tuple, table.read().collect())) == [(1, "e"), (2, "c"), (3, "d")]
