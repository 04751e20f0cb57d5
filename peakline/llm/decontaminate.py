"""Benchmark decontamination: find benchmark items that documents contain.

For every benchmark item, windows of the item's own size are laid over the
parts of a text that share a shingle with it, and each window gets a 64-bit
SimHash of its weighted shingles. The items' fingerprints are indexed in
several blocks of bits, each searched within a small Hamming distance, which
guarantees to return every fingerprint within the whole radius. What comes
back is verified by the exact weighted similarity of the shingles. Case does
not count, in any script.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.llm.batches import chunks, shingles, words

#: Least weighted Jaccard similarity of a window and an item, on shingles of five words.
SIMILARITY, WIDTH = 0.8, 5
#: Largest Hamming distance of two fingerprints, and the blocks of the index (each searched within 2 bits: 7 * 3 > 20).
RADIUS, BLOCKS = 20, 7
#: Bytes of benchmark text that are indexed and broadcast at a time; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

_EDGES = np.linspace(0, 64, BLOCKS + 1).astype(int)
MATCHES = T.ArrayType(
    T.StructType([
        T.StructField("item_id", T.LongType()),
        T.StructField("first_word", T.LongType()),
        T.StructField("n_words", T.LongType()),
        T.StructField("similarity", T.DoubleType()),
    ])
)


def _votes(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of a hash's 64 bits."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.int32) * 2 - 1


def _fingerprints(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1, bitorder="little").view(np.uint64).ravel()


def _block(fingerprints: np.ndarray, b: int) -> np.ndarray:
    low, high = _EDGES[b], _EDGES[b + 1]
    return ((fingerprints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)).astype(np.int64)


class SizeIndex:
    """Items of one size by the blocks of their fingerprints."""

    def __init__(self, items: list[int], hashes: list[np.ndarray]):
        self.items, self.bags = items, [np.unique(h, return_counts=True) for h in hashes]
        self.fingerprints = np.concatenate([_fingerprints(_votes(h).sum(0, keepdims=True)) for h in hashes])
        self.near = []
        for b in range(BLOCKS):
            bits = _EDGES[b + 1] - _EDGES[b]
            flips = np.array([0] + [1 << i for i in range(bits)] + [1 << i | 1 << j for i in range(bits) for j in range(i)])
            value = (_block(self.fingerprints, b)[:, None] ^ flips).ravel()
            order = np.argsort(value, kind="stable")
            self.near.append((np.searchsorted(value[order], np.arange((1 << bits) + 1)), np.repeat(np.arange(len(items)), len(flips))[order]))

    def search(self, fingerprints: np.ndarray) -> np.ndarray:
        """All pairs of a query and an item within the radius, as two columns."""
        pairs = []
        for b, (at, items) in enumerate(self.near):
            value = _block(fingerprints, b)
            n = at[value + 1] - at[value]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(at[value], n)
            pairs.append(np.column_stack([np.repeat(np.arange(len(value)), n), items[place]]))
        pairs = np.unique(np.concatenate(pairs), axis=0)
        apart = np.bitwise_count(fingerprints[pairs[:, 0]] ^ self.fingerprints[pairs[:, 1]])
        return pairs[apart <= RADIUS]


class BenchmarkIndex:
    """Fingerprints of benchmark items by size, and which sizes a shingle occurs in."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        w = words(pc.utf8_lower(pa.array(texts, pa.string())))
        s = shingles(w, WIDTH)
        sizes: dict[tuple[int, int], tuple[list, list]] = {}
        for i, item in enumerate(ids):
            own = s.hashes[s.at[i] : s.at[i + 1]]
            if len(own) and item is not None:
                width = int(min(WIDTH, w.at[i + 1] - w.at[i]))
                items, hashes = sizes.setdefault((width, len(own)), ([], []))
                items.append(item)
                hashes.append(own)
        self.sizes = list(sizes)
        self.indexes = [SizeIndex(*x) for x in sizes.values()]
        self.widths = {width for width, _ in sizes}
        pairs = [np.column_stack([u := np.unique(np.concatenate(h)), np.full(len(u), k, np.uint64)]) for k, (_, h) in enumerate(sizes.values())]
        pairs = np.concatenate([np.zeros((0, 2), np.uint64), *pairs])
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.shingles, self.shingle_sizes = pairs[:, 0].copy(), pairs[:, 1].astype(np.int64)

    def _sizes_of(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each known shingle among ``hashes``: its place, and each size it occurs in."""
        low = np.searchsorted(self.shingles, hashes)
        hit = np.flatnonzero((low < len(self.shingles)) & (self.shingles[np.minimum(low, len(self.shingles) - 1)] == hashes)) if len(self.shingles) else np.zeros(0, int)
        n = np.searchsorted(self.shingles, hashes[hit], "right") - low[hit]
        return np.repeat(hit, n), self.shingle_sizes[np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low[hit], n)]

    def matches(self, texts: pa.Array) -> list[list[dict]]:
        w = words(pc.utf8_lower(texts))
        best: list[dict[int, tuple]] = [{} for _ in range(len(texts))]
        for width in self.widths:
            s = shingles(w, width)
            places, kinds = self._sizes_of(s.hashes)
            owners = np.searchsorted(s.at, places, "right") - 1
            for key in np.unique(owners * len(self.sizes) + kinds):
                doc, kind = divmod(int(key), len(self.sizes))
                if self.sizes[kind][0] == width:
                    own = s.hashes[s.at[doc] : s.at[doc + 1]]
                    at = places[(owners == doc) & (kinds == kind)] - s.at[doc]
                    self._match(own, at, kind, best[doc])
        return [[dict(item_id=i, first_word=x[1], n_words=x[2], similarity=x[0]) for i, x in sorted(found.items())] for found in best]

    def _match(self, own: np.ndarray, hits: np.ndarray, kind: int, best: dict[int, tuple]) -> None:
        """Windows of one size over one text; ``hits`` are places of shingles that items of this size have."""
        width, size = self.sizes[kind]
        least = int(np.ceil(SIMILARITY * size))  # a similar window shares at least so many shingles
        last = max(len(own) - size, 0)
        starts = np.unique(np.clip((hits[:, None] - np.arange(size)).ravel(), 0, last))
        starts = starts[np.searchsorted(hits, starts + size) - np.searchsorted(hits, starts) >= least]
        if not len(starts):
            return
        low, high = starts[0], min(starts[-1] + size, len(own))
        votes = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_votes(own[low:high]), axis=0)])
        ends = np.minimum(starts + size, len(own))
        index = self.indexes[kind]
        for q, i in index.search(_fingerprints(votes[ends - low] - votes[starts - low])):
            keys, counts = np.unique(own[starts[q] : ends[q]], return_counts=True)
            known, weights = index.bags[i]
            _, a, b = np.intersect1d(keys, known, True, return_indices=True)
            shared = int(np.minimum(counts[a], weights[b]).sum())
            similarity = shared / (int(counts.sum() + weights.sum()) - shared)
            item = index.items[i]
            if similarity >= SIMILARITY and (item not in best or similarity > best[item][0]):
                best[item] = (similarity, int(starts[q]), int(ends[q] - starts[q] + width - 1))


def benchmark_matches(text: Column, index: BenchmarkIndex) -> Column:
    """The benchmark items in a text, each with its most similar window."""

    @F.arrow_udf(MATCHES)
    def matched(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        found = [row for c in chunks(iter([batch])) for row in index.matches(c.column(0))]
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())])))

    return matched(text)


def indexes(benchmark: DataFrame, key: str = "item_id", text: str = "text"):
    """The benchmark in as many indexes as keep each within ``PASS_BYTES`` or so. Null keys and texts without words do not count."""
    items = benchmark.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).where("key is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = total // PASS_BYTES + 1
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == k).toArrow()
        yield BenchmarkIndex(rows["key"].to_pylist(), rows["text"].to_pylist())


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and benchmark item in it: key, item_id, first_word, n_words, similarity.

    Documents without such a passage, among them null and empty ones, give no
    row. An item of fewer than five words matches where its exact words occur.
    """
    found = [
        docs.select(F.col(key), F.explode(benchmark_matches(F.col(text), index)).alias("match")).select(key, "match.*")
        for index in indexes(benchmark)
    ]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents that contain no benchmark item, with their own columns."""
    for index in indexes(benchmark):
        docs = docs.where(F.size(benchmark_matches(F.col(text), index)) == 0)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
