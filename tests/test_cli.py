"""The command-line runner writes a job's rows."""

from __future__ import annotations

import os

import pytest

import peakline.catalog as catalog
from peakline.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "backtest" in out and "optimize_allocation" in out
    assert set(jobs()) >= {"backtest", "monthly_series", "ingest_price_files"}


def test_runs_a_job(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    out = f"{scratch_dir}/total_capital"
    assert main(["total_capital", data, out]) == 0
    assert sorted(spark.read.parquet(out).collect()) == sorted(catalog.total_capital(spark, data).collect())
    with pytest.raises(Exception):
        main(["total_capital", data, out])
    assert main(["total_capital", data, out, "--mode", "overwrite", "--format", "json"]) == 0


def test_stream_runner_catches_up(spark, data_root, scratch_dir):
    from peakline.operators import quotes as qt
    from peakline.sources.tables import read_quotes
    from peakline.streaming.__main__ import main as stream_main
    from peakline.streaming.jobs import read_current_quotes

    data = os.path.join(data_root, "sf0.001")
    table = f"{scratch_dir}/current"
    args = ["current_quotes", f"{data}/quotes.parquet", table, f"{scratch_dir}/ck", "--available-now"]
    assert stream_main(args) == 0
    assert read_current_quotes(spark, table).count() == qt.current_quotes(read_quotes(spark, data)).count()
