"""Whitening of vectors along the leading eigenvectors of their covariance.

The covariance is added up by tasks, after centring, and is only as large as the
number of dimensions squared. Its leading eigenpairs come from slicing its spectrum:
the signs of the pivots of an LDL' factorisation of the covariance less a shift
count the eigenvalues above that shift. Halving an interval by such counts isolates
each eigenvalue, Rayleigh quotient iteration then finds it to full precision in a few
steps, and counts on both sides of the result confirm which one it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakline.llm.steps import stored
from peakline.llm.vectors import matrix, whole_vectors

#: Vectors multiplied at a time.
BLOCK = 4096
#: Most steps of one Rayleigh quotient iteration; it needs about five.
STEPS = 30


def count_above(symmetric: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    They are as many as the positive pivots of LDL' (Sylvester's law of inertia).
    The largest entry left decides between a single pivot and a block of two,
    which has one eigenvalue of either sign.
    """
    a = symmetric - shift * np.eye(len(symmetric))
    found = at = 0

    def swap(i: int, j: int) -> None:
        a[[i, j]] = a[[j, i]]
        a[:, [i, j]] = a[:, [j, i]]

    while at < len(a):
        rest = np.abs(a[at:, at:])
        single = int(np.argmax(rest.diagonal()))
        i, j = sorted(divmod(int(np.argmax(rest)), len(rest)))
        if rest[i, j] == 0:
            break
        size = 1 if rest[single, single] >= 0.64 * rest[i, j] else 2
        swap(at, at + (single if size == 1 else i))
        if size == 2:
            swap(at + 1, at + j)
        pivot, side = a[at : at + size, at : at + size], a[at + size :, at : at + size]
        found += int(pivot[0, 0] > 0) if size == 1 else 1
        a[at + size :, at + size :] -= side @ np.linalg.solve(pivot, side.T)
        at += size
    return found


def _rayleigh(symmetric: np.ndarray, shift: float, known: np.ndarray, enough: float) -> tuple[float, np.ndarray]:
    """An eigenpair near ``shift`` whose vector is at right angles to the columns of ``known``."""
    x = np.random.Generator(np.random.PCG64(len(known.T))).standard_normal(len(symmetric))
    value, size = shift, np.abs(symmetric).max()
    for step in range(STEPS):
        try:
            x = np.linalg.solve(symmetric - value * np.eye(len(x)), x)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            x = np.linalg.solve(symmetric - (value + 1e-15 * size) * np.eye(len(x)), x)
        for _ in range(2):
            x -= known @ (known.T @ x)
            x /= np.linalg.norm(x)
        if step:  # the first steps stay at the given shift, so that its own neighbour is found
            value = float(x @ symmetric @ x)
        if np.linalg.norm(symmetric @ x - value * x) <= enough:
            break
    return float(x @ symmetric @ x), x


def leading_eigenpairs(symmetric: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Eigenvalues that are zero but for rounding are left out. Vectors of equal
    eigenvalues are at right angles to each other.
    """
    top = float(np.abs(symmetric).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    tiny = 4 * len(symmetric) * np.finfo(float).eps * top
    values, vectors = [], np.zeros((len(symmetric), 0))
    for number in range(1, min(most, count_above(symmetric, tiny)) + 1):
        low, high = tiny, top + tiny
        above_low, above_high = count_above(symmetric, low), 0
        while True:
            middle = (low + high) / 2
            if above_low - above_high == 1 or high - low <= tiny:
                value, x = _rayleigh(symmetric, middle, vectors, tiny)
                if low - tiny <= value <= high + tiny and count_above(symmetric, value + 2 * tiny) < number <= count_above(symmetric, value - 2 * tiny):
                    break
                if high - low <= tiny / 4:
                    raise ArithmeticError(f"eigenvalue {number} near {middle} can't be confirmed")
            above = count_above(symmetric, middle)
            low, above_low, high, above_high = (middle, above, high, above_high) if above >= number else (low, above_low, middle, above)
        values.append(value)
        vectors = np.column_stack([vectors, x])
    return np.array(values), vectors


def _moments(rows: DataFrame, width: int, means: np.ndarray | None = None) -> np.ndarray:
    """Sums of the components, or, with their rounded means, sums of the products of centred components."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1, width), np.int64) if means is None else np.zeros((width, width))
        for b in batches:
            x = matrix(b.column("vector"), width)
            for at in range(0, len(x), BLOCK):
                if means is None:
                    total += x[at : at + BLOCK].sum(axis=0)
                else:
                    centred = (x[at : at + BLOCK] - means).astype(float)
                    total += centred.T @ centred
        i, j = np.indices(total.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], ["i", "j", "total"])

    kind = "long" if means is None else "double"
    found = rows.select("vector").mapInArrow(summed, f"i long, j long, total {kind}").groupBy("i", "j").agg(F.sum("total").alias("total"))
    out = np.zeros((1, width), np.int64) if means is None else np.zeros((width, width))
    for r in found.collect():
        out[r.i, r.j] = r.total
    return out


def whiten(vectors: DataFrame, components: int = 8, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """Per vector: key, n, deviation, whitened, explained, identity_error.

    Components c of a vector are taken as ``floor(scale * c)``; adding a constant to
    all of them would change no result. ``whitened`` holds
    the centred vector's coordinate along each leading eigenvector, over the square
    root of the eigenvalue; ``explained`` the eigenvalues' shares in the whole variance.
    ``deviation`` is the squared distance to the mean times the squared number ``n`` of
    vectors, in whole numbers; null where it exceeds a long. ``identity_error`` is
    the largest entry of the whitened vectors' covariance less the identity.

    Rows without a whole vector are left out (see ``whole_vectors``), and a shorter vector
    counts as ending in zeros. There are fewer coordinates where the vectors vary
    in fewer directions, none if all are equal.
    """
    rows = stored(whole_vectors(vectors, vector, scale, F.col(key).alias("id")), "whole-vectors")
    shape = rows.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    n, width = shape["n"], max(shape["width"] or 0, 1)
    sums = _moments(rows, width)[0]
    near, rest = sums // max(n, 1), sums % max(n, 1) / max(n, 1)
    covariance = _moments(rows, width, near) / max(n, 1) - np.outer(rest, rest)
    values, axes = leading_eigenpairs(covariance, components)
    axes = axes / np.sqrt(values)
    shares = (values / np.trace(covariance)).tolist() if len(values) else []
    error = float(np.abs(axes.T @ covariance @ axes - np.eye(len(values))).max(initial=0))

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b.column("vector"), width)
            far = n * x - sums
            fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = pa.array((far * far).sum(axis=1), mask=~fits)
            along = (x - near - rest) @ axes
            at = np.arange(0, along.size + 1, max(len(values), 1), dtype=np.int32) if len(values) else np.zeros(len(x) + 1, np.int32)
            yield pa.RecordBatch.from_arrays([b.column("id"), deviation, pa.ListArray.from_arrays(at, along.ravel())], ["id", "deviation", "whitened"])

    out = rows.mapInArrow(projected, f"id {rows.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>")
    return out.select(
        F.col("id").alias(key), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*map(F.lit, shares)).cast("array<double>").alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight leading whitened coordinates of all embeddings, one row each."""
    found = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    each = found.select("vec_id", F.posexplode("whitened").alias("place", "whitened"), "n", "deviation", "explained", "identity_error")
    return each.select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", "place").alias("explained"), "identity_error"
    )
