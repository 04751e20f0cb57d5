"""Words and word shingles of whole Arrow batches of texts, hashed with numpy.

Everything here works on the UTF-8 bytes of many texts at once, so no Python
code runs per word. A word is a run of bytes other than the ASCII white-space
characters (space and 0x09 to 0x0D), with A-Z read as a-z. Hashes are 64 bits
wide and the same in every task and session.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text hashed at a time; one longer text is taken whole.
CHUNK_BYTES = 2 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EXACT_BYTE = _BYTE.copy()
_BYTE[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_P = np.uint64(0x9E3779B97F4A7C15)
_P_INVERSE = np.uint64(pow(int(_P), -1, 2**64))
_KNOWN: dict[int, np.ndarray] = {}
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of the splitmix generator)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    """1, base, base^2, ... up to at least ``n`` factors, modulo 2^64; kept for the next call."""
    known = _KNOWN.get(int(base))
    if known is None or len(known) < n:
        known = np.full((1 << max(n - 2, 1).bit_length()) + 1, base, np.uint64)  # enough for a text of any length up to a power of two
        known[0] = 1
        _KNOWN[int(base)] = np.cumprod(known, out=known)
    return known[:n]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes end to end, and where each text starts (one more entry for the end). Nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = text_bytes(batch.column(column))[1]
        low = 0
        while low < batch.num_rows:
            high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
            yield batch.slice(low, high - low)
            low = high


@dataclass
class Words:
    """Hashes of all words of a batch; text i has words ``at[i]`` to ``at[i + 1]``, at bytes ``start`` to ``end``."""

    hashes: np.ndarray
    at: np.ndarray
    start: np.ndarray
    end: np.ndarray
    text_at: np.ndarray


def words(column: pa.Array) -> Words:
    data, text_at = text_bytes(column)
    solid = ~_SPACE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    full = text_at[:-1][np.diff(text_at) > 0]
    first[full] |= solid[full]
    last[full[1:] - 1] |= solid[full[1:] - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * _powers(_P, len(data)), out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * _powers(_P_INVERSE, len(data) + 1)[start] + (end - start).astype(np.uint64))
    return Words(hashes, np.searchsorted(start, text_at), start, end, text_at)


@dataclass
class Shingles:
    """Hashes of all runs of ``width`` words, in text order; text i has ``at[i]`` to ``at[i + 1]``, ``first`` is a run's first word."""

    hashes: np.ndarray
    at: np.ndarray
    first: np.ndarray


def shingles(w: Words, width: int = 5) -> Shingles:
    """A text with fewer words, but at least one, has its whole sequence as its only shingle."""
    n = np.diff(w.at)
    count = np.where(n == 0, 0, np.maximum(n - width + 1, 1))
    at = np.concatenate([[0], np.cumsum(count)])
    first = np.arange(at[-1]) - np.repeat(at[:-1] - w.at[:-1], count)
    length = np.repeat(np.minimum(n, width), count)
    total = length.astype(np.uint64) * _PLACE[-1]
    for j in range(width):
        inside = j < length if (n < width).any() else slice(None)
        total[inside] += w.hashes[first[inside] + j] * _PLACE[j]
    return Shingles(mix(total), at, first)


def word_runs(w: Words, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each word on. Runs near the end of a text reach into the next one; callers leave them out."""
    sums = np.zeros(len(w.hashes) + 1, np.uint64)
    np.cumsum(w.hashes * _powers(_P, len(w.hashes)), out=sums[1:])
    n = max(len(w.hashes) - length + 1, 0)
    return mix((sums[length : length + n] - sums[:n]) * _powers(_P_INVERSE, n))


def texts(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Only the key and the text, under fixed names, whatever else the table holds."""
    return docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))


def byte_runs(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes end to end, where each text starts, and a hash of the ``length`` bytes from each place on.

    Upper and lower case differ here. Runs near the end of a text reach into the next one; callers leave them out.
    """
    data, at = text_bytes(column)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_EXACT_BYTE[data] * _powers(_P, len(data)), out=sums[1:])
    n = max(len(data) - length + 1, 0)
    return data, at, mix((sums[length : length + n] - sums[:n]) * _powers(_P_INVERSE, n))
