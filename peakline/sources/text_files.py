"""Read raw price files from storage into (path, line_no, value) lines.

This is the file-system front of the price-file jobs: it produces the same
table the jobs take as ``price_lines``, with every line kept as read (blank
lines, headers, junk, carriage returns), numbered from 1 within its file.

Spark reads a large file in blocks, each on its own, so no task holds a whole
file. A line's number is its place within its block plus the lines of the
file's earlier blocks. The lines are stored once, since both steps must see the
same blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from peakline.plans.storage import checkpoint_root, persist

BYTE_ORDER_MARK = "\ufeff"
_MARK_BYTES = 3
# The size of a compressed file says nothing about the bytes of its lines.
_COMPRESSED = r"\.(gz|bz2|lz4|snappy|deflate|zst|zstd|xz)$"


def read_price_lines(
    spark: SparkSession, *paths: str, path_glob: str | None = None, path_as: str = "uri"
) -> DataFrame:
    """Lines of the price files under ``paths`` (files or folders).

    ``path`` is the file's location as Spark reports it, a URI such as
    ``file:/data/x.csv`` or ``hdfs://nn/data/x.csv``; with ``path_as="path"``
    the scheme and authority are dropped (``/data/x.csv``) to match a manifest
    that lists plain paths. ``path_glob`` filters file names (for example
    ``"*.csv"``). Only a newline ends a line. A final newline ends the last line; it
    does not start an empty one. Files that are empty, or hold only a byte-order mark, have no lines. A byte-order mark stays at
    the front of its line, except in compressed files, where the reader removes it.
    """
    if path_as not in ("uri", "path"):
        raise ValueError(f"path_as must be 'uri' or 'path', not {path_as!r}")
    reader = spark.read.option("lineSep", "\n")
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    location = F.col("_metadata.file_path")
    if path_as == "path":
        location = F.regexp_replace(location, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    read = reader.text(list(paths)).select(
        location.alias("path"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        "value",
    )
    lines = persist(read, checkpoint_root(spark), "text-lines")

    blocks = lines.groupBy("path", "block").agg(
        F.min("place").alias("first_place"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.octet_length("value") + 1).alias("n_bytes"),
        F.max("file_size").alias("file_size"),
    )
    whole = Window.partitionBy("path")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # Spark drops a byte-order mark. The lines are then three bytes shorter than their file,
    # or two if the last one has no newline.
    missing = F.col("file_size") - F.sum("n_bytes").over(whole)
    marked = missing.isin(_MARK_BYTES, _MARK_BYTES - 1) & ~F.col("path").rlike(_COMPRESSED)
    blocks = blocks.select(
        "path",
        "block",
        (F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)) - F.col("first_place") + 1).alias("shift"),
        marked.alias("marked"),
    )
    line_no = F.col("place") + F.col("shift")
    value = F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value")).otherwise(F.col("value"))
    return lines.join(blocks, ["path", "block"]).select("path", line_no.alias("line_no"), value.alias("value"))
