"""Tests that streaming results are unaffected by micro-batch boundaries or a failure between write and commit."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from foldsmith.queries import streams
from tests.brute_force import predict_holdout_probs, usable
from tests.support import to_pandas


@pytest.fixture
def run_in_pieces(spark, made_dir, tmp_path, monkeypatch):
    """Stream a table in two halves. The first run fails after writing its batch but before Spark commits it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, write_batch):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, write_then_fail)

    def run(job, table):
        rows = pq.read_table(f"{made_dir}/{table}.parquet")
        data_dir = tmp_path / "data"
        out = str(tmp_path / "out")
        source_dir = data_dir / f"{table}.parquet"
        source_dir.mkdir(parents=True)
        shutil.copy(f"{made_dir}/binary_train.parquet", data_dir)
        pq.write_table(rows[: len(rows) // 2], source_dir / "first.parquet")
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped by the test"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            job(spark, str(data_dir), out)
        pq.write_table(rows[len(rows) // 2 :], source_dir / "second.parquet")
        return job(spark, str(data_dir), out)

    return run


def test_each_row_is_scored_or_quarantined_exactly_once(
    run_in_pieces, made_dir, tmp_path
):
    scores = to_pandas(run_in_pieces(streams.stream_predict, "unlabelled_rows"))
    valid = usable(made_dir, "unlabelled_rows")
    assert list(scores.row_id) == list(valid.row_id) and list(scores.sent_at) == list(
        valid.sent_at
    )
    np.testing.assert_allclose(
        scores.prob_1,
        predict_holdout_probs(usable(made_dir, "binary_train", 2), valid)[:, 1],
        atol=1e-8,
    )
    input_ids = set(pd.read_parquet(f"{made_dir}/unlabelled_rows.parquet").row_id)
    assert sorted(pd.read_parquet(tmp_path / "out/quarantine").row_id) == sorted(
        input_ids - set(valid.row_id)
    )
