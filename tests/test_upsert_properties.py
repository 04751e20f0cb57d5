"""Keyed merges give the one-pass answer whatever the batches and their order."""

from __future__ import annotations

import os
import random
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from peakline.operators import quotes as qt
from peakline.sources.tables import read_quotes
from peakline.streaming.upsert import BatchTable, latest_batch


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(parts=st.integers(2, 4), seed=st.integers(0, 10_000))
def test_merging_slices_in_any_order_equals_one_pass(spark, data_root, parts, seed):
    quotes = read_quotes(spark, os.path.join(data_root, "odd")).withColumn(
        "_part", F.pmod(F.xxhash64("asset", "quoted_at", "received_at", F.lit(seed)), F.lit(parts))
    )
    order = list(range(parts))
    random.Random(seed).shuffle(order)
    order.append(order[0])  # a replayed batch

    table = BatchTable(tempfile.mkdtemp(prefix="peakline-merge-") + "/current", qt.current_quotes, compact_after=2)
    for p in order:
        table.append(quotes.where(F.col("_part") == p).drop("_part"))
    merged = table.read(spark).select(*qt.QUOTE_COLUMNS)
    expected = qt.current_quotes(quotes.drop("_part"))

    def rows(df):
        return sorted(tuple(repr(r[c]) for c in qt.QUOTE_COLUMNS) for r in df.collect())

    assert rows(merged) == rows(expected)


def test_a_replayed_batch_is_written_once_and_half_a_write_does_not_count(spark, scratch_dir):
    table = BatchTable(f"{scratch_dir}/table", latest_batch("k"), compact_after=2)

    def rows(batch, *pairs):
        return spark.createDataFrame([(k, v, batch) for k, v in pairs], "k string, v int, batch int")

    table.append(rows(0, ("a", 1), ("a", 1), (None, 2)), 0)
    rows(1, ("a", 9)).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table.path}/batch-000000000001-stopped")
    assert sorted(r["v"] for r in table.read(spark).collect()) == [1, 1, 2]
    for _ in range(2):
        table.append(rows(1, ("a", 3), ("b", 4), ("b", 4)), 1)
        assert sorted(r["v"] for r in table.read(spark).collect()) == [2, 3, 4, 4]
    table.append(rows(2, (None, 5)), 2)
    assert len(table.folders(spark)) == 1
    table.append(rows(3, ("b", 6)), 3)
    assert sorted(r["v"] for r in table.read(spark).collect()) == [3, 5, 6]
    assert [r["v"] for r in table.read(spark, only=spark.createDataFrame([(None,)], "k string")).collect()] == [5]
