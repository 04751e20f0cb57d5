"""Intermediate tables and joins of multi-step operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.plans.storage import checkpoint_root, persist

#: Bits of the filter that goes before a join of texts; 4 MB whatever the size of the tables.
FILTER_BITS = 1 << 25
#: Spark's setting that removes shuffle files at the end of each query.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Bits in one value of Spark's bitmap functions.
_BUCKET_BITS = 32768


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared checkpoint folder and read back.

    Later steps read files instead of recomputing, so a lost executor costs
    only the step that was running. Nothing needs the step's shuffle files once
    it is written, so Spark is told to remove them.
    """
    conf = df.sparkSession.conf
    before = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return persist(df, checkpoint_root(df.sparkSession), name)
    finally:
        conf.set(_SHUFFLE_CLEANUP, before)


def key_filter(keys: DataFrame, key: str, n_bits: int = FILTER_BITS) -> Callable[[np.ndarray], np.ndarray]:
    """A test that every value of a 64-bit key column passes and most others fail.

    It is a bitmap of the hashed keys, so its size does not depend on theirs.
    """
    place = F.pmod(F.col(key), F.lit(n_bits)) + 1
    marked = keys.select(place.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
    bits = np.zeros((n_bits // _BUCKET_BITS, _BUCKET_BITS // 8), np.uint8)
    for r in marked.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect():
        bits[r["bucket"] - 1] = np.frombuffer(r["bits"], np.uint8)
    shared = keys.sparkSession.sparkContext.broadcast(bits.ravel())  # within a function's own data, a worker would hold it twice

    def passes(values: np.ndarray) -> np.ndarray:
        at = values % n_bits
        return (shared.value[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)

    return passes


def rows_of(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``keys`` (a column of the same name).

    A small filter goes to all tasks first, so most other rows are dropped
    where they are read and only few texts are shuffled. The join after it is
    exact.
    """
    passes = key_filter(keys.select(F.xxhash64(key).alias("hash")), "hash")

    @F.arrow_udf(T.BooleanType())
    def known(hashes: pa.Array) -> pa.Array:
        return pa.array(passes(np.asarray(hashes)))

    return rows.where(known(F.xxhash64(key))).join(keys, key, "left_semi")
