"""Shards of near-equal size through virtual slots.

Rows are hashed into a few thousand virtual slots. The bytes of each slot are
summed, and a small versioned map says which shard holds which slot. When
sizes or the number of shards change, only that map is edited: slots stay
where they are as long as their shard has room, and the rest move to the
emptiest shards. The rows are never sorted or grouped as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakline.llm.steps import stored

#: Virtual slots; the map has one row for each, so it can always be broadcast.
N_SLOTS = 4096
#: Bytes that a stored row takes besides its text.
ROW_BYTES = 16
#: Parts of a slot that are numbered on their own, so that no task numbers a whole shard.
N_PARTS = 16


def slot_of(key: Column, n_slots: int = N_SLOTS) -> Column:
    """The virtual slot of a key; equal keys share a slot, null is a key like any other."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit(""))), F.lit(n_slots)).cast("int")


def place_slots(slot_bytes: DataFrame, n_shards: int, previous: DataFrame | None = None, n_slots: int = N_SLOTS) -> DataFrame:
    """The next version of the slot map: version, virtual_slot, shard, moved.

    ``slot_bytes`` has virtual_slot and bytes (slots without rows may be
    missing). ``previous`` is an earlier map; without one, version 0 deals the
    slots out in turn. A shard keeps its largest slots up to the mean load;
    what is left over goes, largest first, to the shard with the least bytes.
    Slots of shards that no longer exist move too.
    """
    spark = slot_bytes.sparkSession
    if previous is None:
        previous = spark.range(n_slots).select(
            F.lit(0).alias("version"), F.col("id").cast("int").alias("virtual_slot"), F.pmod("id", F.lit(n_shards)).cast("int").alias("shard")
        )
    sizes = slot_bytes.groupBy("virtual_slot").agg(F.sum("bytes").alias("bytes"))
    slots = previous.select("version", "virtual_slot", "shard").join(F.broadcast(sizes), "virtual_slot", "left").fillna(0, "bytes")
    mean = F.sum("bytes").over(Window.partitionBy("version")) / n_shards
    filled = F.sum("bytes").over(Window.partitionBy("shard").orderBy(F.desc("bytes"), "virtual_slot"))
    slots = slots.withColumn("mean", mean).withColumn("stays", (filled <= F.col("mean")) & (F.col("shard") < n_shards))
    # One row of a few thousand slots: fold the movable ones into the emptiest shards.
    folded = slots.agg(
        F.max("version").alias("version"),
        F.collect_list(F.when(F.col("stays"), F.struct("shard", "bytes", "virtual_slot"))).alias("kept"),
        F.sort_array(F.collect_list(F.when(~F.col("stays"), F.struct((-F.col("bytes")).alias("less"), "virtual_slot", "shard")))).alias("movable"),
    ).withColumn(
        "loads",
        F.expr(f"transform(sequence(0, {n_shards - 1}), s -> aggregate(filter(kept, k -> k.shard = s), 0L, (sum, k) -> sum + k.bytes))"),
    )
    emptiest = "int(array_position(a.loads, array_min(a.loads)))"
    moved = F.expr(f"""
        aggregate(
            movable,
            named_struct('loads', loads, 'placed', cast(array() as array<int>)),
            (a, m) -> named_struct(
                'loads', transform(a.loads, (load, i) -> if(i + 1 = {emptiest}, load - m.less, load)),
                'placed', concat(a.placed, array({emptiest} - 1))),
            a -> a.placed)""")
    placed = folded.withColumn("placed", moved).select(
        (F.col("version") + 1).alias("version"),
        F.explode(
            F.concat(
                F.expr("transform(kept, k -> struct(k.virtual_slot as virtual_slot, k.shard as shard, false as moved))"),
                F.expr("transform(movable, (m, i) -> struct(m.virtual_slot as virtual_slot, placed[i] as shard, placed[i] <> m.shard as moved))"),
            )
        ).alias("slot"),
    )
    return placed.select("version", "slot.*")


def shard_rows(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text", n_slots: int = N_SLOTS) -> DataFrame:
    """``docs`` with a column ``shard`` (an existing one is replaced), shards near equal in bytes.

    The rows themselves are not shuffled: the map is broadcast to them. Rows
    with a null key share a slot; a null text counts no bytes; an empty table
    stays empty.
    """
    sizes = docs.groupBy(slot_of(F.col(key), n_slots).alias("virtual_slot")).agg(F.sum(row_bytes(F.col(text))).alias("bytes"))
    slot_map = place_slots(sizes, n_shards, n_slots=n_slots).select("virtual_slot", "shard")
    rows = docs.drop("shard").select(F.struct("*").alias("row"), slot_of(F.col(key), n_slots).alias("virtual_slot"))
    return rows.join(F.broadcast(slot_map), "virtual_slot").select("row.*", "shard")


def row_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def place_rows(docs: DataFrame, n_shards: int, key: str = "doc_id", text: str = "text", n_slots: int = N_SLOTS) -> DataFrame:
    """Where each row lies: key, size, text_crc32, law, shard, slot, grown_shard, virtual_slot.

    ``law`` is ``bytes``: shards are near equal in bytes. ``slot`` numbers the
    rows of a shard from 0 without gaps. ``grown_shard`` is null, since a
    balanced map may move slots between any shards when one is added.
    """
    own = F.col("virtual_slot"), F.col("part")
    rows = stored(
        docs.select(
            F.col(key).alias("key"),
            row_bytes(F.col(text)).alias("size"),
            F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary")).alias("text_crc32"),
            slot_of(F.col(key), n_slots).alias("virtual_slot"),
            F.pmod(F.xxhash64(F.col(key), F.lit(1)), F.lit(N_PARTS)).cast("int").alias("part"),
        ),
        "shard-sizes",
    )
    parts = rows.groupBy(*own).agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
    slot_map = place_slots(parts, n_shards, n_slots=n_slots).select("virtual_slot", "shard")
    before = F.sum("n").over(Window.partitionBy("shard").orderBy(*own)) - F.col("n")
    starts = parts.join(F.broadcast(slot_map), "virtual_slot").select("virtual_slot", "part", "shard", before.alias("before"))
    place = F.row_number().over(Window.partitionBy(*own).orderBy("key", "text_crc32"))
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(starts), ["virtual_slot", "part"])  # at most N_PARTS rows for each slot
        .select(
            F.col("key").alias(key), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("before") + F.col("place") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
        )
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal size."""
    return place_rows(spark.read.parquet(f"{data_dir}/documents.parquet"), n_shards=40)
