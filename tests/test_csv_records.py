"""Tests for CSV files with multiline quoted fields. All malformed records are synthetic test data."""

import csv
import io
import random

import pandas as pd
import pytest

from foldsmith.cli import main
from foldsmith.errors import UnusableData
from foldsmith.runtime import setting_applied
from foldsmith.sources.csv_files import CODE_PAGE_932, write_csv
from foldsmith.sources.csv_records import read_records
from foldsmith.sources.datasets import read_dataset
from tests.support import to_pandas


def override_split_size(spark, n_bytes):
    return setting_applied(spark, "spark.sql.files.maxPartitionBytes", str(n_bytes))


def test_records_spanning_input_splits_match_sequential_reader(spark, tmp_path):
    """Cover fields spanning several splits, splits containing no line start, and literal quotes in unquoted fields."""
    rng, lines = random.Random(0), ['a,"b\nb",c\n']
    fragments = ["\n", "\r\n", '""', ",", "\n\n", '"",""\n', "é", "1,2,3\n", "x" * 150]
    for _ in range(60):
        fields = [
            f'"{"".join(rng.choices(fragments, k=rng.randrange(6)))}"',
            rng.choice(['5" disk', "", "7"]),
            '"\n"',
            "z",
        ]
        lines.append(
            ",".join(rng.sample(fields, 3)) + rng.choice(["\n", "\r\n", "\n\n"])
        )
    (tmp_path / "hard.csv").write_bytes("".join(lines).rstrip().encode())

    reader = csv.reader(io.StringIO("".join(lines), newline="\n"))
    expected = []
    line_no = 1
    for fields in reader:
        expected += [(line_no, [field or None for field in fields])] if fields else []
        line_no = reader.line_num + 1
    with override_split_size(spark, 100):
        assert (
            spark.read.text(
                str(tmp_path / "hard.csv"), lineSep="\n"
            ).rdd.getNumPartitions()
            > 20
        )
        records = read_records(spark, str(tmp_path / "hard.csv"))
    assert [
        (1, records.names),
        *sorted(map(tuple, records.rows.select("line_no", "cells").collect())),
    ] == expected


@pytest.mark.parametrize(
    ("codec", "encoding"), [("utf-8-sig", "UTF-8"), ("cp932", CODE_PAGE_932)]
)
def test_multiline_ids_round_trip(spark, tmp_path, codec, encoding):
    text = '"番号",x,y\r\n"x\ny",1,0\r\n007,2,1\r\n"表,\r\n""ソ""",3,1\r\n"a\nb",4\r\n"a"b,5,1\r\n'
    (tmp_path / "shops.csv").write_bytes(text.encode(codec))
    with override_split_size(spark, 16):
        data = read_dataset(spark, str(tmp_path / "shops.csv"), "番号", "y", encoding)
    rows = sorted(map(tuple, data.usable().collect()))
    assert rows == [(0, "x\ny", 0, [1]), (1, "007", 1, [2]), (2, '表,\r\n"ソ"', 1, [3])]
    assert list(to_pandas(data.rejected()).malformed_line) == ['"a\nb",4', '"a"b,5,1']
    if encoding == "UTF-8":
        write_csv(data.table(), str(tmp_path / "again.csv"))
        reloaded_rows = (
            read_dataset(spark, str(tmp_path / "again.csv"), "番号", "y")
            .usable()
            .collect()
        )
        assert sorted(row[1:] for row in reloaded_rows) == sorted(
            row[1:] for row in rows
        )


@pytest.mark.parametrize(
    ("texts", "complaint"),
    [
        (['a,b\n"open,1\n2,3\n'], "ends inside"),
        (['a,b\n1,2\n"open,1\n2,3\n4,5\n6",7\n'], "line 3"),
        (['a,b\n"\n",1\n', "b,a\n1,2\n"], "differ"),
    ],
)
def test_rejects_files_that_cannot_be_parsed_safely(spark, tmp_path, texts, complaint):
    for i, text in enumerate(texts):
        (tmp_path / f"{i}.csv").write_text(text)
    with pytest.raises(UnusableData, match=complaint):
        read_records(spark, str(tmp_path), max_record_lines=3)


def test_ingest_casts_valid_records_and_quarantines_invalid_records_verbatim(
    spark, tmp_path
):
    invalid_records = ['2,"b\nb",1,,', "3,c,inf,1,", '4,"d\r\n",1', "5,e,1,0.5,"]
    lines = ["no,id,x,y,note", '9007199254740993,007,1e2,1.0,"a\nb"', *invalid_records]
    (tmp_path / "raw.csv").write_bytes("\n".join(lines).encode())
    options = f"--data {tmp_path}/raw.csv --id id --target y --key no --text-columns note --out {tmp_path}/out"
    assert main(["ingest", *options.split()], spark) == 0
    valid_pdf = pd.read_parquet(tmp_path / "out/raw.parquet")
    assert valid_pdf.values.tolist() == [[9007199254740993, "007", 100.0, 1, "a\nb"]]
    quarantine_pdf = pd.read_parquet(tmp_path / "out/raw_quarantine").sort_values(
        "line_no"
    )
    assert (
        list(quarantine_pdf.line_no) == [4, 6, 7, 9]
        and list(quarantine_pdf.text) == invalid_records
    )
    assert list(quarantine_pdf.status) == [
        "bad_target",
        "bad_feature",
        "bad_shape",
        "bad_target",
    ]
