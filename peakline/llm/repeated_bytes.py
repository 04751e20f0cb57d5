"""Removal of repeated byte strings by a suffix order built column by column.

A byte is removed when it lies in a string of 50 bytes that also starts in a
document with a smaller key. Every such string holds an anchor, the run of 16
bytes whose hash is smallest in it, so equal strings have equal anchors. The
surroundings of an anchor are the strings that it stands for, end to end.

The surroundings of anchors that several documents have form a collection. It
is dealt out by anchor, and each part is built column-wise, from the last
symbol to the first: every round puts one symbol in front of each member's
suffix, which turns the order of the suffixes, their Burrows-Wheeler column
and their common prefixes into those of the next round. Each round reads its
arrays in sequence. Neighbours with a common prefix of 50 bytes are repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.llm.batches import byte_runs, chunks, mix
from peakline.llm.steps import key_filter, stored

#: Bytes of a repeated string and of an anchor, and the places that an anchor can have in a string.
LENGTH, ANCHOR = 50, 16
PLACES = LENGTH - ANCHOR + 1
#: Members of the collection that are built together; one anchor's members are never parted.
MEMBERS = 1 << 17
#: Bits of the filters for anchors, of which there is one for about 18 bytes of text; 32 MB whatever the size of the tables.
ANCHOR_BITS = 1 << 28
#: Parts of the collection that are built one after the other, so that only one part's surroundings are on disk.
PARTS = 2
#: Bytes of text whose anchors are sought at a time; one longer text is taken whole.
TEXT_BYTES = 1 << 19
_HALF = np.uint64(32)


def _anchors(data: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of the anchors, and where the first and the last string that each stands for start."""
    # The upper half of a hash and its place in one number: of equal hashes the first counts.
    least = hashes >> _HALF << _HALF | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < PLACES:
        step = min(span, PLACES - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    whole = np.ones(len(least), bool)
    across = (at[1:, None] - np.arange(1, LENGTH)).ravel()
    whole[across[(across >= 0) & (across < len(whole))]] = False
    starts = np.flatnonzero(whole)
    places = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(places, prepend=-1))
    return places[new], starts[new], starts[np.append(new[1:], len(starts))[: len(new)] - 1]


#: What is known of each anchor; ``around`` are the strings that it stands for, end to end.
_FIELDS = {
    "doc_id": "long", "version": "long", "anchor": "long", "member": "long",
    "start": "int", "before": "int", "size": "int", "around": "binary",
}


def anchors(rows: DataFrame, fields: list[str], known: str = "", passes: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Every anchor of every text, or those whose value of ``known`` passes.

    ``around`` are the bytes of all strings that the anchor stands for,
    ``start`` is where they lie in the text, ``size`` how many there are and
    ``before`` how many of them precede the anchor. Equal surroundings of an
    anchor have the same ``member``.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for c in chunks(batches, size=TEXT_BYTES):
            data, at, hashes = byte_runs(c.column("text"), ANCHOR)
            if len(data) < LENGTH:
                continue
            places, low, high = _anchors(data, at, hashes)
            high = high + LENGTH
            out = {"anchor": hashes[places].view(np.int64)}
            if "member" in fields:
                member = ((places - low) * 128 + high - low).astype(np.uint64)
                for part in (low, low + ANCHOR, low + 2 * ANCHOR, high - 3 * ANCHOR, high - 2 * ANCHOR, high - ANCHOR):
                    member = mix(member ^ hashes[part])
                out["member"] = member.view(np.int64)
            if passes:
                keep = passes(out[known])
                places, low, high = places[keep], low[keep], high[keep]
                out = {name: values[keep] for name, values in out.items()}
            own = np.searchsorted(at, places, "right") - 1
            out |= {"start": (low - at[own]).astype(np.int32), "before": (places - low).astype(np.int32), "size": (high - low).astype(np.int32)}
            columns = {name: pa.array(values) for name, values in out.items()}
            for name in {"doc_id", "version"} & set(fields):
                columns[name] = c.column(name).take(pa.array(own))
            if "around" in fields:
                ends = np.concatenate([[0], np.cumsum(high - low)]).astype(np.int32)
                at_byte = np.repeat((low - ends[:-1]).astype(np.int32), high - low)
                at_byte += np.arange(ends[-1], dtype=np.int32)
                columns["around"] = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(ends), pa.py_buffer(data[at_byte])])
            yield pa.RecordBatch.from_pydict({name: columns[name] for name in fields})

    return rows.mapInArrow(found, ", ".join(f"{name} {_FIELDS[name]}" for name in fields))


def _range_minimum(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Least of ``values[low : high + 1]`` for each pair."""
    level = np.frexp((high - low + 1).astype(np.float64))[1] - 1
    out, table = np.empty(len(low), values.dtype), values
    for k in range(int(level.max(initial=0)) + 1):
        at = np.flatnonzero(level == k)
        out[at] = np.minimum(table[low[at]], table[high[at] - (1 << k) + 1])
        table = np.minimum(table[: -(1 << k)], table[1 << k :]) if len(table) > 1 << k else table
    return out


def repeats(around: pa.Array, before: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which strings of each member a member with a smaller key has too; bit i stands for the string at byte i."""
    n, width = len(keys), PLACES - 1 + LENGTH
    offsets = np.frombuffer(around.buffers()[1], np.int32)[around.offset : around.offset + n + 1].astype(np.int64)
    sizes, data = np.diff(offsets), np.frombuffer(around.buffers()[2], np.uint8)
    columns = np.zeros((width, n), np.uint8)
    shift = PLACES - 1 - before  # anchors stand in one column
    for column in range(width):  # one at a time: places of all bytes would take many times the memory of the bytes
        inside = np.flatnonzero((column >= shift) & (column < shift + sizes))
        columns[column, inside] = data[offsets[inside] + column - shift[inside]]
    order, common, removed = np.arange(n), np.zeros(n, np.uint8), np.zeros(n, np.int64)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        longer = np.zeros(n, np.uint8)
        longer[same] = np.minimum(_range_minimum(common, moved[same - 1] + 1, moved[same]), LENGTH - 1) + 1
        common = longer
        if column < PLACES:
            inside = (column >= shift[order]) & (column + LENGTH <= (shift + sizes)[order])
            starts = np.flatnonzero(common < LENGTH)
            first = np.minimum.reduceat(np.where(inside, keys[order], np.iinfo(np.int64).max), starts)
            again = order[inside & (np.repeat(first, np.diff(np.append(starts, n))) < keys[order])]
            removed[again] |= 1 << (column - shift[again])
    return removed


def _built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members sorted by anchor, built some anchors at a time; only those with repeated strings are returned.

    An anchor with one member has nothing to compare: its strings are repeated if several documents have them.
    """

    def build(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, several = np.asarray(table["anchor"]), np.asarray(table["first"]) < np.asarray(table["last"])
        again = anchor[1:] == anchor[:-1]
        compared = np.append(again, False) | np.append(False, again)
        masks = np.zeros(len(anchor), np.int64)
        if compared.any():
            own = table.filter(pa.array(compared)).combine_chunks()
            masks[compared] = repeats(own["around"].combine_chunks(), np.asarray(own["before"]).astype(np.int64), np.asarray(own["first"]))
        out = table.select(["anchor", "member", "first"]).append_column("strings", pa.array(masks))
        yield from out.filter(pa.array(several | (masks != 0))).combine_chunks().to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= MEMBERS:
            table = pa.Table.from_batches(held)
            values = np.asarray(table["anchor"])
            end = int(np.searchsorted(values, values[-1]))
            if end:
                yield from build(table.slice(0, end))
                held = table.slice(end).to_batches()
    if held:
        yield from build(pa.Table.from_batches(held))


def _cut(text: Column, strings: Column) -> Column:
    """The text's bytes without the repeated strings, and the number of runs removed."""

    @F.arrow_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_spans", T.LongType())]))
    def cut(texts: pa.Array, found: pa.Array) -> pa.Array:
        kept, spans = [], []
        for value, row in zip(texts, found, strict=True):
            data = np.frombuffer(value.as_buffer() if value.is_valid else b"", np.uint8)
            if row.is_valid and len(row):
                starts, masks = np.asarray(row.values.field(0)).astype(np.int64), np.asarray(row.values.field(1))
                begins = np.unique(np.concatenate([starts[masks >> i & 1 == 1] + i for i in range(PLACES)]))
                change = np.zeros(len(data) + 1, np.int64)
                change[begins] += 1
                change[begins + LENGTH] -= 1
                gone = np.cumsum(change)[:-1] > 0
                spans.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                data = data[~gone]
            else:
                spans.append(0)
            kept.append(data.tobytes())
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.int64())], ["kept", "n_spans"])

    return cut(text, strings)


def drop_repeated_bytes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_bytes, n_removed, n_spans (runs removed) and ``kept``, the remaining bytes.

    Null texts count as empty. Rows with a null key are left whole and count
    as nobody's repeat; rows that share a key do not remove each other's
    bytes. Cuts may fall within a character, so ``kept`` is binary.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("version", F.xxhash64("text"))
    # Of equal texts only the first takes part: the others are removed whole.
    digest = F.sha2("text", 256)
    copies = rows.where((F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull()).select("doc_id", "version", digest.alias("digest"))
    copies = stored(copies, "text-digests")
    first = copies.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = copies.join(first, "digest").where("doc_id > first").select("doc_id", "version", F.lit(True).alias("copy")).distinct()
    copies = stored(copies, "copied-texts")
    own = stored(rows.where((F.octet_length("text") >= LENGTH) & F.col("doc_id").isNotNull()).join(copies, ["doc_id", "version"], "left_anti"), "own-texts")

    shared = anchors(own, ["doc_id", "anchor"]).groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    in_several = key_filter(stored(shared.select("anchor"), "shared-anchors"), "anchor", ANCHOR_BITS)
    parts = []
    for part in range(PARTS):
        mine = anchors(own, ["doc_id", "anchor", "member", "before", "around"], "anchor", lambda a, part=part: in_several(a) & (a % PARTS == part))
        members = mine.groupBy("anchor", "member", "before", "around").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        members = members.repartition("anchor").sortWithinPartitions("anchor")
        parts.append(stored(members.mapInArrow(_built, "anchor long, member long, first long, strings long"), "anchor-strings"))
    built = reduce(DataFrame.unionAll, parts)
    places = anchors(own, ["doc_id", "version", "start", "anchor", "member", "size"], "member", key_filter(built, "member", ANCHOR_BITS))
    places = places.join(built.hint("merge"), ["anchor", "member"])
    whole = F.expr(f"shiftleft(1L, size - {LENGTH} + 1) - 1")
    places = places.withColumn("strings", F.when(F.col("doc_id") > F.col("first"), whole).otherwise(F.col("strings"))).where("strings <> 0")
    removed = places.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "strings")).alias("strings"))
    removed = stored(removed.withColumn("copy", F.lit(False)).unionByName(copies, allowMissingColumns=True), "removed-strings")

    out = rows.join(removed.hint("merge"), ["doc_id", "version"], "left").withColumn("cut", _cut(F.when(~F.coalesce("copy", F.lit(False)), F.col("text")), F.col("strings")))
    n_bytes = F.octet_length("text").cast("long")
    return out.select(
        F.col("doc_id").alias(key), n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("cut.kept")).alias("n_removed"),
        F.when(F.col("copy"), F.lit(1).cast("long")).otherwise(F.col("cut.n_spans")).alias("n_spans"), F.col("cut.kept").alias("kept"),
    )


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is left, with a digest of what is."""
    return drop_repeated_bytes(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
