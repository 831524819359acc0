import pandas as pd
import pytest

from foldsmith.llm.__main__ import main


def test_job_writes_parquet_output(spark, sample_dir, tmp_path):
    main(
        ["licence_scan", "--tables", sample_dir, "--out", str(tmp_path / "out")], spark
    )
    assert len(pd.read_parquet(tmp_path / "out")) == len(
        pd.read_parquet(f"{sample_dir}/documents.parquet")
    )


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "source_mixing" in capsys.readouterr().out
