"""Short codes for vectors, with the nearest codebook entries kept by grid cell.

A vector is cut into parts, and each part is replaced by the number of its
nearest entry in the codebook of its position. A part's coarse grid cell tells
most entries apart: an entry whose least distance to the cell's box is above
another one's greatest can't be nearest anywhere in it. A task finds the other
entries once for each cell, remembers them under the cell's coordinates, and
measures the exact distance to those alone.

Codebooks come from rounds of averaging. Tasks add up the parts of each entry, so
only sums, one set for each entry whatever the size of the table, reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakline.llm.steps import stored
from peakline.llm.vectors import matrix, whole_vectors

#: Side of a grid cell, in the units of whole components.
CELL = 32
#: Cells that a task remembers for each part, and cells or vectors handled at a time.
KNOWN_CELLS, BLOCK = 1 << 16, 256


class NearestEntries:
    """The nearest entry of one codebook (entries x components) for many parts."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self._forget()

    def _forget(self) -> None:
        self.number: dict[bytes, int] = {}
        self.possible = np.zeros((0, len(self.entries)), bool)

    def _not_dominated(self, cells: np.ndarray) -> np.ndarray:
        """Which entries can be nearest to a part in each cell."""
        low = cells[:, None] * CELL
        below, above = low - self.entries, self.entries - (low + CELL - 1)
        least = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        greatest = (np.maximum(np.abs(below), np.abs(above)) ** 2).sum(axis=2)
        return least <= greatest.min(axis=1, keepdims=True)

    def _entries_of(self, parts: np.ndarray) -> np.ndarray:
        cells = parts // CELL
        keys = [c.tobytes() for c in cells]
        if len(self.number) > KNOWN_CELLS:
            self._forget()
        new = {k: i for i, k in enumerate(keys) if k not in self.number}
        if new:
            self.number |= {k: len(self.possible) + i for i, k in enumerate(new)}
            self.possible = np.concatenate([self.possible, self._not_dominated(cells[list(new.values())])])
        return self.possible[[self.number[k] for k in keys]]

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry, the first of equally near ones, and its squared distance."""
        nearest, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        for at in range(0, len(parts), BLOCK):
            block = parts[at : at + BLOCK]
            rows, entries = np.nonzero(self._entries_of(block))
            far = ((block[rows] - self.entries[entries]) ** 2).sum(axis=1)
            order = np.lexsort((entries, far, rows))
            first = order[np.searchsorted(rows[order], np.arange(len(block)))]
            nearest[at : at + BLOCK], distance[at : at + BLOCK] = entries[first], far[first]
        return nearest, distance


def _sums(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """For each part position, entry and component: the sum over the parts nearest to that entry, and their number."""
    n_parts, n_entries, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(c) for c in codebooks]
        total, count = np.zeros_like(codebooks), np.zeros((n_parts, n_entries), np.int64)
        for b in batches:
            parts = matrix(b.column("vector"), n_parts * width).reshape(-1, n_parts, width)
            for p in range(n_parts):
                entry, _ = nearest[p](parts[:, p])
                np.add.at(total[p], entry, parts[:, p])
                count[p] += np.bincount(entry, minlength=n_entries)
        part, entry = np.nonzero(count)
        at = [pa.array(np.repeat(x, width)) for x in (part, entry, count[part, entry])]
        component = pa.array(np.tile(np.arange(width), len(part)))
        yield pa.RecordBatch.from_arrays([*at, component, pa.array(total[part, entry].ravel())], ["part", "entry", "n", "component", "total"])

    found = rows.mapInArrow(summed, "part long, entry long, n long, component long, total long")
    return found.groupBy("part", "entry", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def fit_codebooks(rows: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part position x entry x component) for ``rows`` (id, vector).

    They start as the parts of the vectors with the smallest ids, equal ids by their
    components. Each round replaces every entry by the mean, rounded down, of the parts
    nearest to it; an entry without parts stays.
    """
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(-(-longest // parts), 1)
    first = [r.vector for r in rows.orderBy("id", "vector").limit(entries).collect()]
    codebooks = matrix(pa.array(first, pa.list_(pa.int64())), parts * width).reshape(-1, parts, width).transpose(1, 0, 2).copy()
    for _ in range(rounds if first else 0):
        for r in _sums(rows, codebooks).collect():
            codebooks[r.part, r.entry, r.component] = r.total // r.n
    return codebooks


def encode(rows: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``rows`` (id, vector, and more) with ``code``, the numbers of the nearest entries, and ``error``, the squared distances summed."""
    n_parts, _, width = codebooks.shape

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(c) for c in codebooks]
        for b in batches:
            parts = matrix(b.column("vector"), n_parts * width).reshape(-1, n_parts, width)
            entry, far = zip(*(nearest[p](parts[:, p]) for p in range(n_parts)), strict=True)
            code = pa.FixedSizeListArray.from_arrays(pa.array(np.stack(entry, axis=1).astype(np.int32).ravel()), n_parts)
            yield pa.RecordBatch.from_arrays([*b.drop_columns("vector").columns, code.cast(pa.list_(pa.int32())), pa.array(sum(far))], [*kept, "code", "error"])

    kept = [c for c in rows.columns if c != "vector"]
    fields = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept]
    return rows.mapInArrow(coded, ", ".join([*fields, "code array<int>", "error long"]))


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Per vector: key, label, code, error, label_error; and the codebooks.

    Components are taken as ``floor(1024 * x)``. Rows without a whole vector are left
    out (see ``whole_vectors``), a shorter vector counts as ending in zeros, and rows that
    share a key are coded one by one. ``label_error`` is the error summed over all rows
    with the same label, where null is a label like any other.
    """
    rows = stored(whole_vectors(vectors, vector, 1024, F.col(key).alias("id"), F.col(label).alias("label")), "whole-vectors")
    codebooks = fit_codebooks(rows.select("id", "vector"))
    coded = stored(encode(rows, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    out = coded.join(by_label, F.col("label").eqNullSafe(F.col("of")))
    return out.select(F.col("id").alias(key), F.col("label").alias(label), "code", "error", "label_error"), codebooks


def coded_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes and errors of all embeddings, with a digest of the codebooks."""
    found, codebooks = compress(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    code = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return found.select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
