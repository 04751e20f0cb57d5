"""Streaming jobs: many batches, late rows, restarts; the end state equals the batch job."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from peakline.operators import quotes as qt
from peakline.operators import series as se
from peakline.sources import price_files as pf
from peakline.sources.tables import read_price_files, read_price_lines, read_quotes
from peakline.streaming import jobs


def _same(a, b) -> bool:
    """Equal as bags of rows (values compared by their text, so NaN equals NaN)."""
    cols = a.columns

    def rows(df):
        return sorted(tuple(repr(r[c]) for c in cols) for r in df.select(*cols).collect())

    return rows(a) == rows(b)


def _split(df, order_col: str, parts: int, folder: str, first: int) -> None:
    """Write ``df`` as ``parts`` files in hashed order (late rows and corrections land anywhere)."""
    ranked = df.withColumn("_part", F.pmod(F.xxhash64(order_col), F.lit(parts)) + 1)
    for i in range(1, first + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i:02d}")


def _land(src_folder: str, dest: str, parts: range) -> None:
    os.makedirs(dest, exist_ok=True)
    for i in parts:
        sub = f"{src_folder}/part{i:02d}"
        for name in os.listdir(sub):
            if name.endswith(".parquet"):
                os.link(f"{sub}/{name}", f"{dest}/part{i:02d}-{name}")


def test_quote_streams_survive_restarts_and_late_rows(spark, data_root, scratch_dir):
    quotes = read_quotes(spark, os.path.join(data_root, "odd"))
    staged, inbox = f"{scratch_dir}/staged", f"{scratch_dir}/inbox"
    _split(quotes, "received_at", 4, staged, 4)
    _land(staged, inbox, range(1, 3))
    run = f"{scratch_dir}/run"
    for started in range(2):
        if started:
            _land(staged, inbox, range(3, 5))
        jobs.start_current_quotes(spark, inbox, f"{run}/current", f"{run}/ck_current", available_now=True,
                                  max_files=1).awaitTermination()
        jobs.start_monthly_series(spark, inbox, f"{run}/daily", f"{run}/series", f"{run}/ck_series",
                                  available_now=True, max_files=1).awaitTermination()
    current = jobs.read_current_quotes(spark, f"{run}/current")
    assert _same(current, qt.current_quotes(quotes))
    series = jobs.read_monthly_series(spark, f"{run}/series")
    assert _same(series, se.monthly_series(qt.daily_prices(quotes)))


def test_price_file_stream_handles_lines_before_their_manifest(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    files, lines = read_price_files(spark, data), read_price_lines(spark, data)
    staged = f"{scratch_dir}/staged"
    # Lines arrive first; the manifest only in the second run.
    _split(lines, "line_no", 2, f"{staged}/lines", 2)
    _split(files, "file_id", 2, f"{staged}/files", 2)
    run = f"{scratch_dir}/run"
    _land(f"{staged}/lines", f"{run}/in_lines", range(1, 2))
    os.makedirs(f"{run}/in_files", exist_ok=True)
    args = (spark, f"{run}/in_files", f"{run}/in_lines", f"{run}/out", f"{run}/ck")
    jobs.start_ingest(*args, available_now=True).awaitTermination()
    _land(f"{staged}/lines", f"{run}/in_lines", range(2, 3))
    _land(f"{staged}/files", f"{run}/in_files", range(1, 3))
    jobs.start_ingest(*args, available_now=True, max_files=1).awaitTermination()
    prices = jobs.read_prices(spark, f"{run}/out")
    assert _same(prices, pf.ingest_price_files(files, lines))
    assert _same(jobs.read_quarantine(spark, f"{run}/out"), pf.rejected_lines(files, lines))


def test_streams_read_a_table_of_part_files(spark, data_root, scratch_dir):
    quotes = read_quotes(spark, os.path.join(data_root, "odd"))
    quotes.repartition(3).write.parquet(f"{scratch_dir}/quotes.parquet")
    jobs.start_current_quotes(spark, f"{scratch_dir}/quotes.parquet", f"{scratch_dir}/out", f"{scratch_dir}/ck", available_now=True).awaitTermination()
    assert _same(jobs.read_current_quotes(spark, f"{scratch_dir}/out"), qt.current_quotes(quotes))


def test_a_new_checkpoint_on_an_old_table_is_refused(spark, data_root, scratch_dir):
    quotes = os.path.join(data_root, "odd", "quotes.parquet")
    jobs.start_current_quotes(spark, quotes, f"{scratch_dir}/out", f"{scratch_dir}/ck", available_now=True).awaitTermination()
    with pytest.raises(ValueError, match="another checkpoint"):
        jobs.start_current_quotes(spark, quotes, f"{scratch_dir}/out", f"{scratch_dir}/new", available_now=True)
