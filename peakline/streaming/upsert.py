"""Tables that streaming micro-batches only add to.

Each batch writes its own folder, and nothing written is changed or removed,
so a batch costs what it holds, however large the table is. Readers reduce the
rows of all batches, for instance to the latest version of each key.

A folder counts once Spark has marked its write as finished. A batch that
stopped half-way is written again to a new folder when it is replayed, and a
batch that was finished is not written twice, so no row is lost or doubled.

After ``compact_after`` batches the reduced table is written to one folder,
which readers then use in place of the earlier ones. Those are not removed;
delete them by hand once no reader of the older state is left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakline.plans.storage import finished, fresh_path, list_children


def with_keys_of(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose key is in ``keys``, a frame of one column; null is a key like any other."""
    (key,) = keys.columns
    wanted = keys.select(F.col(key).alias("_key")).distinct()
    return rows.join(wanted, F.col(key).eqNullSafe(F.col("_key")), "left_semi")


def latest_batch(key: str) -> Callable[[DataFrame], DataFrame]:
    """A reduction for tables that restate all rows of a key at once: each key's rows of its last ``batch``."""

    def reduce(rows: DataFrame) -> DataFrame:
        last = rows.groupBy(F.col(key).alias("_key")).agg(F.max("batch").alias("_batch"))
        same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("batch") == F.col("_batch"))
        return rows.join(last, same, "left_semi")

    return reduce


@dataclass(frozen=True)
class BatchTable:
    """A table at ``path``; ``reduce`` turns the rows of several batches, or its own output with more, into the table."""

    path: str
    reduce: Callable[[DataFrame], DataFrame]
    compact_after: int = 100

    def folders(self, spark: SparkSession) -> dict[int, str]:
        """Folders that make up the table, by the last batch they hold."""
        found: dict[int, str] = {}
        compacted = -1
        # In this order compacted folders ("whole") come first, the newest in front.
        for name in sorted(list_children(spark, self.path), reverse=True):
            kind, _, rest = name.partition("-")
            if kind not in ("whole", "batch"):
                continue
            batch = int(rest.partition("-")[0])
            if batch > compacted and batch not in found and finished(spark, f"{self.path}/{name}"):
                found[batch] = f"{self.path}/{name}"
                if kind == "whole":
                    compacted = batch
        return found

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        """Add the rows of a batch, by default the next one; a batch that the table already has is left as it is."""
        spark = rows.sparkSession
        held = self.folders(spark)
        last = max(held, default=-1)
        batch = last + 1 if batch is None else batch
        if batch <= last:
            return
        rows.write.parquet(fresh_path(self.path, f"batch-{batch:012d}"))
        if len(held) >= self.compact_after:
            self.read(spark).write.parquet(fresh_path(self.path, f"whole-{batch:012d}"))

    def read(self, spark: SparkSession, only: DataFrame | None = None) -> DataFrame:
        """The table, or its rows with the keys in ``only``."""
        rows = spark.read.parquet(*self.folders(spark).values())
        return self.reduce(rows if only is None else with_keys_of(rows, only))

    def check_resumes(self, spark: SparkSession, checkpoint: str) -> None:
        """Refuse a new stream on an old table: its batches would be numbered from 0 again and taken for known ones."""
        if list_children(spark, self.path) and not list_children(spark, f"{checkpoint}/offsets"):
            raise ValueError(f"{self.path} was written by a stream with another checkpoint than {checkpoint}")
