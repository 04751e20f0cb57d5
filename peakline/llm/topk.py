"""Exact top-k by inner product, reading sorted lists without random access.

Every dimension of a block of vectors is a list sorted by value. A query reads
all lists in step, from the end that suits the sign of its own component. What
has been read bounds each vector's score from below and above; once nothing
outside the best k known so far can still reach them, the few vectors left
are resolved to their final scores. Blocks of queries meet blocks of vectors,
so no task holds more than one of each.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows of a block, and of the parts in which a task reads its block's lists.
QUERY_BLOCK, VECTOR_BLOCK, PART = 1024, 8192, 2048
#: Depths, as shares of the lists, at which the bounds are compared.
DEPTHS = (0.5, 0.75)
#: Largest share of the vectors left at which they are resolved at once.
FEW = 0.05


def _best(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each query, ties to the smaller id."""
    order = np.lexsort((ids, -scores, rows))
    rows, scores, ids = rows[order], scores[order], ids[order]
    keep = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[keep], scores[keep], ids[keep]


def _candidates(q: np.ndarray, x: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a query and a vector that can be among the k best, with their final scores.

    ``least`` is, for each query, a score that k vectors of other parts have.
    """
    n = len(x)
    up, down = np.maximum(q, 0), np.minimum(q, 0)
    rank = np.argsort(np.argsort(x, axis=0, kind="stable"), axis=0, kind="stable")
    lists = np.sort(x, axis=0)
    for depth in DEPTHS:
        if not np.isfinite(least).any():
            break
        read = max(int(n * depth), 1)
        high, low = rank >= n - read, rank < read  # read from the top for positive components, else from the bottom
        last_high, last_low = lists[n - read], lists[read - 1]
        known = up @ np.where(high, x - last_high, 0).T + down @ np.where(low, x - last_low, 0).T
        above = known + (up @ last_high + down @ last_low)[:, None]  # what isn't read yet is at most the last value read
        rows, places = np.nonzero(above >= least[:, None])
        if len(rows) <= FEW * above.size:
            return rows, places, np.einsum("ij,ij->i", q[rows], x[places])
    scores = q @ x.T
    if n > k:
        least = np.maximum(least, np.partition(scores, n - k, axis=1)[:, n - k])
    rows, places = np.nonzero(scores >= least[:, None])
    return rows, places, scores[rows, places]


def block_top_k(query_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, scores and vector ids of each query's k best other vectors in one block."""
    most = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * max(q.shape[1], 1)
    kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64  # whole numbers stay exact
    q, x = q.astype(kind), x.astype(kind)
    best = np.zeros(0, int), np.zeros(0, kind), np.zeros(0, np.int64)
    least = np.full(len(q), -np.inf)
    for at in range(0, len(x), PART):
        part = ids[at : at + PART]
        rows, places, scores = _candidates(q, x[at : at + PART], least, k + 1)  # one more, as a query's own vector drops out
        other = query_ids[rows] != part[places]
        best = _best(*(np.concatenate(pair) for pair in zip(best, (rows[other], scores[other], part[places[other]]), strict=True)), k)
        full = np.flatnonzero(np.bincount(best[0], minlength=len(q)) == k)
        least[full] = best[1][np.searchsorted(best[0], full, "right") - 1]
    return query_ids[best[0]], best[1], best[2]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.asarray(vectors.value_lengths(), dtype=np.int64)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(vectors.flatten())
    return out


def top_k(vectors: DataFrame, is_query, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """Each query row's k best other rows: query_id, rank, vec_id, score.

    Components are ``floor(scale * x)``. Rows whose vector is null or holds a
    null or non-finite component take no part; a shorter vector counts as
    ending in zeros. Queries with fewer than k other rows get all of them.
    """
    whole = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & whole).select(
        F.col(key).cast("long").alias("id"), is_query.alias("query"),
        F.transform(vector, lambda v: F.floor(v.cast("double") * scale).cast("long")).alias("vector"),
    )
    n = rows.agg(F.count("*").alias("vectors"), F.count_if("query").alias("queries")).first()
    across, down = n["vectors"] // VECTOR_BLOCK + 1, n["queries"] // QUERY_BLOCK + 1

    def blocks(of: int):
        return F.pmod(F.xxhash64("id"), F.lit(of)).cast("int")

    def every(of: int):
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    queries = rows.where("query").select(blocks(down).alias("row"), every(across).alias("column"), "id", F.lit(True).alias("query"), "vector")
    others = rows.select(every(down).alias("row"), blocks(across).alias("column"), "id", F.lit(False).alias("query"), "vector")

    def cell(table: pa.Table) -> pa.Table:
        asks = np.asarray(table["query"].combine_chunks()).astype(bool)
        width = int(max(np.asarray(table["vector"].combine_chunks().value_lengths()).max(initial=0), 1))
        ids, matrix = np.asarray(table["id"]), _matrix(table["vector"], width)
        query_ids, scores, found = block_top_k(ids[asks], matrix[asks], ids[~asks], matrix[~asks], k)
        return pa.table({"query_id": query_ids, "vec_id": found, "score": scores.astype(np.int64)})

    best = queries.unionAll(others).groupBy("row", "column").applyInArrow(cell, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    return top_k(spark.read.parquet(f"{data_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, k=20)
