"""Line deduplication by overlapping chunks of lines.

Every line forms a chunk with the next line that isn't blank, and any blank ones
between, so each run of two or more lines is covered by chunks whatever stands around it. A chunk that occurs more
than once in the whole table is removed everywhere but at its first place,
after its bytes have been compared with those of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakline.llm.steps import stored


def _chunks(docs: DataFrame, *fields: str) -> DataFrame:
    """One row per two neighbouring lines of ``docs`` that aren't blank: the row's key and version, and ``fields``.

    Fields are written with the text's ``lines`` and the places ``a`` and ``b`` of the two.
    """
    # Each outer transform has an array of one value: it works it out once and gives it a name.
    full = "filter(sequence(0, size(lines) - 1), i -> trim(BOTH ' \t\r' FROM lines[i]) <> '')"
    pairs = f"transform(slice(sequence(0, size(full)), 1, greatest(size(full) - 1, 0)), k -> named_struct('a', full[k], 'b', full[k + 1]))"
    chunks = f"transform(transform(array({full}), full -> {pairs})[0], p -> struct({', '.join(fields)}))"
    found = F.expr(f"transform(array(split(text, '\\n', -1)), lines -> {chunks})[0]")
    return docs.where("text is not null").select("key", "version", F.explode(found).alias("c")).select("key", "version", "c.*")


def drop_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, text without repeated chunks, n_lines, n_removed (lines), and the places of removed lines from 0 on.

    The first place is the one with the smallest key, then the earliest. So
    every run of two or more lines that an earlier place has goes, and each
    line of it stays somewhere. A null text stays null, a text with all lines
    removed becomes empty. Blank lines alone are no repeat. Documents with a null key
    are left as they are and do not count as repeats. Rows that share a key are
    documents of their own if their texts differ, and one if they are equal.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).withColumn("version", F.xxhash64("text"))
    keyed = rows.where("key is not null")
    at = ("p.a as place", "p.b as end", "xxhash64(lines[p.a], p.b - p.a, lines[p.b]) as hash")
    first = F.min(F.struct("key", "version", "place", "end")).alias("first")
    firsts = _chunks(keyed, *at).groupBy("hash").agg(F.count("*").alias("n"), first).where("n > 1")
    firsts = stored(firsts.select("hash", "first"), "repeated-hashes")
    # The same plan at every size: texts meet by a sorted join, which splits common chunks over tasks.
    parts = _chunks(keyed, *at, "array_join(slice(lines, p.a + 1, p.b - p.a + 1), '\n') as chunk")
    repeated = stored(parts.join(firsts.hint("merge"), "hash"), "repeated-chunks")
    same_row = (F.col("key") == F.col("first.key")) & (F.col("version") == F.col("first.version"))
    is_first = same_row & (F.col("place") == F.col("first.place"))
    originals = repeated.where(is_first).dropDuplicates(["hash"]).select("hash", F.col("chunk").alias("original"))
    originals = stored(originals, "original-chunks")
    same = repeated.where(~is_first).join(originals, "hash").where("chunk = original")
    # In a row of equal lines the second chunk begins with the end of the first one, which stays.
    within = same_row & (F.col("place") == F.col("first.end"))
    lines = F.sequence(F.col("place") + F.when(within, 1).otherwise(0), F.col("end"))
    gone = same.select("key", "version", F.explode(lines).alias("line")).groupBy("key", "version").agg(F.collect_set("line").alias("removed"))
    gone = stored(gone, "removed-lines")
    left = rows.join(gone.hint("merge"), ["key", "version"], "left").withColumn("removed", F.coalesce("removed", F.expr("cast(array() as array<int>)")))
    left = left.withColumn("lines", F.coalesce(F.split("text", "\n", -1), F.expr("cast(array() as array<string>)")))
    kept = F.expr("transform(array_except(slice(sequence(0, size(lines)), 1, size(lines)), removed), i -> lines[i])")
    return left.withColumn("kept", kept).select(
        F.col("key").alias(key), F.when(F.col("text").isNotNull(), F.array_join("kept", "\n")).alias("text"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size("kept")).alias("n_removed"), F.sort_array("removed").alias("removed_lines"),
    )


def documents_without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document has."""
    return drop_repeated_chunks(spark.read.parquet(f"{data_dir}/documents.parquet"))
