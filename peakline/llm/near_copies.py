"""Near copies: a similarity join on sets of word n-grams.

Two texts are near copies when the Jaccard similarity of their sets of
five-word shingles is 0.8 or more. The join finds them by prefix filtering:
each set is ordered rarest shingle first, and two similar sets must share a
shingle among their first ones. Candidates that share one pass a length, a
positional and a suffix filter, and each remaining pair is verified once on
the whole texts.

Groups of copies do not multiply. Texts with equal sets are joined as one.
Within a group that shares a prefix shingle, texts are first compared with the
text that has it earliest, which in a family of edited copies is the original;
all pairs are only formed between texts that are still in different components
after that. No pair that could join two components is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.llm.batches import chunks, mix, shingles, texts, words
from peakline.llm.components import components
from peakline.llm.steps import rows_of, stored

#: Least similarity, in percent of the union.
PERCENT, WIDTH = 80, 5
#: Counters of the frequency sketch that orders shingles, as a power of two.
COUNTERS = 18
#: Classes of shingles whose counts the suffix filter compares.
CLASSES = 32


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: set size, signature and class counts. At the end, how often shingles fell on each counter."""
    seen = np.zeros(1 << COUNTERS, np.int64)
    for c in chunks(batches):
        s = shingles(words(c.column("text")), WIDTH)
        rows = []
        for i in range(c.num_rows):
            own = np.unique(s.hashes[s.at[i] : s.at[i + 1]])
            np.add.at(seen, (own >> np.uint64(64 - COUNTERS)).astype(np.int64), 1)
            rows.append((len(own), mix(own, 1).sum(dtype=np.uint64), mix(own, 2).sum(dtype=np.uint64), np.bincount((own % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES)))
        n, one, two, classes = zip(*rows, strict=True)
        yield pa.RecordBatch.from_pydict({
            "doc_id": c.column("doc_id"), "n": pa.array(n, pa.int64()), "one": pa.array(np.array(one, np.uint64).view(np.int64)),
            "two": pa.array(np.array(two, np.uint64).view(np.int64)), "classes": pa.array(classes, pa.list_(pa.int32())), "counter": pa.nulls(len(n), pa.int32()),
        })
    used = np.flatnonzero(seen)
    nothing = pa.nulls(len(used), pa.int64())
    yield pa.RecordBatch.from_pydict({
        "doc_id": nothing, "n": pa.array(seen[used]), "one": nothing, "two": nothing,
        "classes": pa.nulls(len(used), pa.list_(pa.int32())), "counter": pa.array(used, pa.int32()),
    })


def _prefix(frequency: np.ndarray) -> Column:
    """The rarest shingles of a text, as many as two similar sets need to share one."""

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def prefix(text: pa.Array) -> pa.Array:
        out = []
        for c in chunks(iter([pa.RecordBatch.from_arrays([text], ["text"])])):
            s = shingles(words(c.column(0)), WIDTH)
            for i in range(c.num_rows):
                own = np.unique(s.hashes[s.at[i] : s.at[i + 1]])
                rare = np.argsort(frequency[(own >> np.uint64(64 - COUNTERS)).astype(np.int64)], kind="stable")
                out.append(own[rare[: len(own) - -(-len(own) * PERCENT // 100) + 1]].view(np.int64) if len(own) else [])
        return pa.array(out, pa.list_(pa.int64()))

    return prefix("text")


@F.arrow_udf(T.BooleanType())
def similar(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether two texts' sets have the least similarity or more."""
    out = []
    for c in chunks(iter([pa.RecordBatch.from_arrays([left, right], ["left", "right"])]), "left"):
        a, b = shingles(words(c.column(0)), WIDTH), shingles(words(c.column(1)), WIDTH)
        for i in range(c.num_rows):
            x, y = np.unique(a.hashes[a.at[i] : a.at[i + 1]]), np.unique(b.hashes[b.at[i] : b.at[i + 1]])
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(shared > 0 and 100 * shared >= PERCENT * (len(x) + len(y) - shared))
    return pa.array(out, pa.bool_())


def _verified(pairs: DataFrame, sets: DataFrame, rows: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar. Suffix filter first: class counts that differ too much rule a pair out."""
    info = sets.select("node", "n", "classes")
    a, b = (info.select(F.col("node").alias(x), F.col("n").alias(f"n_{x}"), F.col("classes").alias(f"classes_{x}")) for x in "ab")
    apart = F.aggregate(F.zip_with("classes_a", "classes_b", lambda x, y: F.abs(x - y)), F.lit(0), lambda s, d: s + d)
    most = (F.col("n_a") + F.col("n_b")) * (100 - PERCENT) / (100 + PERCENT)
    pairs = stored(pairs.join(a, "a").join(b, "b").where(apart <= most + 1e-6).select("a", "b"), "near-pairs")
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    own = stored(rows_of(rows.select(F.col("doc_id").alias("node"), "text"), wanted, "node"), "near-texts")
    left, right = own.select(F.col("node").alias("a"), F.col("text").alias("left")), own.select(F.col("node").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(similar("left", "right")).select("a", "b")


def _close(a: str, b: str) -> Column:
    """Length and positional filter for two entries of one shingle: what follows it must suffice for the overlap."""
    n_a, n_b, at_a, at_b = (F.col(f"{x}.{y}") for y in ("n", "place") for x in (a, b))
    overlap = (n_a + n_b) * PERCENT / (100 + PERCENT) - 1e-6
    return (n_a * 100 >= n_b * PERCENT) & (n_b * 100 >= n_a * PERCENT) & (F.least(n_a - at_a, n_b - at_b) >= overlap)


def _ordered(a: str, b: str) -> list[Column]:
    return [F.least(F.col(a), F.col(b)).alias("a"), F.greatest(F.col(a), F.col(b)).alias("b")]


def near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_shingles, component_id, the smallest key reachable by links of similar texts.

    Texts without words, null and empty ones among them, have no shingles and
    are linked with nothing. Rows with a null key keep a null component. Rows
    that share a key count as one document with several texts.
    """
    rows = texts(docs, key, text)
    found = stored(rows.mapInArrow(_sets, "doc_id long, n long, one long, two long, classes array<int>, counter int"), "near-sets")
    frequency = np.zeros(1 << COUNTERS, np.int64)
    counted = found.where("counter is not null").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()  # one row per counter at most
    frequency[np.asarray(counted["counter"])] = np.asarray(counted["n"])
    sets = found.where("counter is null")

    # Texts with equal sets are one node, named after the smallest key.
    nodes = sets.where("n > 0 and doc_id is not null").groupBy("one", "two").agg(F.min("doc_id").alias("node"))
    nodes = stored(nodes, "near-nodes")
    of_node = stored(
        sets.join(nodes, ["one", "two"]).where("doc_id = node").dropDuplicates(["node"]).select("node", "n", "classes"), "near-nodes"
    )
    prefixes = stored(
        rows.select(F.col("doc_id").alias("node"), _prefix(frequency).alias("shingles")).join(of_node.select("node", "n"), "node"), "near-prefixes"
    )
    entries = prefixes.select("node", "n", F.posexplode("shingles").alias("place", "shingle"))
    shared = stored(entries.groupBy("shingle").count().where("count > 1").select("shingle"), "near-shared")
    entries = stored(entries.join(shared, "shingle"), "near-entries")

    # Each text against the one that has the shingle earliest.
    first = entries.groupBy("shingle").agg(F.min(F.struct("place", "n", "node")).alias("first"))
    first = stored(first.select("shingle", "first.*"), "near-firsts")
    pairs = entries.alias("e").join(first.alias("f"), "shingle").where((F.col("e.node") != F.col("f.node")) & _close("e", "f"))
    tried = stored(pairs.select(*_ordered("e.node", "f.node")).distinct(), "near-tried")
    links = stored(_verified(tried, of_node, rows), "near-links")
    joined = components(links)

    # All pairs that could still join two components.
    own = F.coalesce("component", "node").alias("component")
    entries = entries.join(joined, "node", "left").select("shingle", "node", "n", "place", own)
    split = entries.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    entries = stored(entries.join(stored(split.select("shingle"), "near-split"), "shingle"), "near-entries")
    pairs = entries.alias("e").join(entries.alias("f"), "shingle").where((F.col("e.component") < F.col("f.component")) & _close("e", "f"))
    pairs = pairs.select(*_ordered("e.node", "f.node")).distinct().join(tried, ["a", "b"], "left_anti")
    more = stored(_verified(pairs, of_node, rows), "near-links")
    if not more.isEmpty():
        joined = components(links.union(more))

    labels = stored(nodes.join(joined, "node", "left").select("one", "two", own), "near-labels")
    return sets.join(labels, ["one", "two"], "left").select(
        F.col("doc_id").alias(key), F.col("n").alias("n_shingles"),
        F.when((F.col("n") > 0) & F.col("doc_id").isNotNull(), F.col("component")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group of near copies, the one with the smallest key. Texts without words all stay."""
    gone = near_copies(docs, key, text).where(F.col("component_id") < F.col(key)).select(F.col(key).alias("_gone"))
    return docs.join(gone, docs[key] == gone["_gone"], "left_anti")


def near_copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return near_copies(spark.read.parquet(f"{data_dir}/documents.parquet"))
