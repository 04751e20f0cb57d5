"""Equi-joins that stay balanced when one key holds a large share of the rows.

A popular asset can be held by most portfolios. Joined on the asset key, all
of its holdings would meet its series rows in one task. ``spread_hot_keys``
finds the keys with more than ``threshold`` rows on the many side, spreads
those rows over ``salts`` buckets by a hash of another column, and copies
only the hot keys' rows on the other side once per bucket. Cold keys join
exactly as before.

Only the ``HOT_PER_SALT * salts`` most frequent keys can be hot. Any other key
holds less than that fraction of the rows, so it does not unbalance the tasks,
and the hot-key table has a fixed greatest length and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 100_000
HOT_PER_SALT = 4


def hot_keys(df: DataFrame, key: str, threshold: int, most: int) -> DataFrame:
    """The ``most`` most frequent keys, as far as they have more than ``threshold`` rows."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > threshold)
    return counts.orderBy(F.desc("_n"), key).limit(most).select(key, F.lit(True).alias("_hot"))


def spread_hot_keys(
    many: DataFrame,
    other: DataFrame,
    key: str,
    spread_by: Sequence[str],
    threshold: int = DEFAULT_THRESHOLD,
    salts: int | None = None,
    how: str = "inner",
) -> DataFrame:
    """Equi-join of ``many`` and ``other`` on ``key`` with hot keys split.

    ``spread_by`` are columns of ``many`` whose hash picks a hot row's bucket;
    ``salts`` (default: the session's shuffle partitions) is the number of
    buckets a hot key is spread over.
    ``how`` is ``"inner"`` or ``"left"`` (every row of ``many`` kept). The
    result has the columns of both sides, once each, like
    ``many.join(other, key, how)``.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    if salts is None:
        salts = max(1, int(many.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    hot = F.broadcast(hot_keys(many, key, threshold, HOT_PER_SALT * salts))
    salted_many = many.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col("_hot"), F.pmod(F.xxhash64(*[F.col(c) for c in spread_by]), F.lit(salts)))
        .otherwise(F.lit(0))
        .cast("int"),
    ).drop("_hot")
    copies = F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    salted_other = other.join(hot, key, "left").withColumn("_salt", F.explode(copies)).drop("_hot")
    return salted_many.join(salted_other, [key, "_salt"], how).drop("_salt")
