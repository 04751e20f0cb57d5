"""Raw price files: scan, parse, quarantine and load.

Price files arrive as text lines (``price_lines``: path, line_no, value) with
a manifest (``price_files``) naming each file's asset, class label and date
layout. A line belongs to the manifest row with exactly its path; manifest
rows repeated under one ``file_id`` count once.

The manifest is small next to the lines (a few hundred files per million
lines), and Spark broadcasts it after checking its size; nothing here
assumes that. Every per-line step is a narrow projection, and the load job's
one wide step is a keyed max per (asset, date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions.text import field, is_blank, known_layout, parse_date, parse_decimal

# Lines per chunk when finding out-of-order lines, so no window holds a whole file.
ORDER_CHUNK = 1 << 16

DATE_FIELD = 0
PRICE_FIELD = 5


def manifest(price_files: DataFrame) -> DataFrame:
    """Manifest rows, copies under one ``file_id`` counted once."""
    return price_files.dropDuplicates(["file_id"])


def scan_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Every line of every listed file, untouched, tagged with asset and layout name."""
    files = manifest(price_files).select("path", "asset", "date_format")
    return price_lines.join(files, "path").select("path", "line_no", "value", "asset", "date_format")


def drop_blank_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold something besides white space (values returned untrimmed)."""
    return lines.where(~is_blank(F.col("value")))


def extract_quote_fields(lines: DataFrame) -> DataFrame:
    """Date text (field 1) and adjusted-price text (field 6) of each non-blank line."""
    return drop_blank_lines(lines).select(
        "path",
        "line_no",
        field(F.col("value"), DATE_FIELD).alias("date_text"),
        field(F.col("value"), PRICE_FIELD).alias("price_text"),
    )


def clean_prices(lines: DataFrame) -> DataFrame:
    """Adjusted price of each non-blank line as a double; bad values 0.0 and flagged."""
    price, valid = parse_decimal(F.col("price_text"))
    return extract_quote_fields(lines).select("path", "line_no", price.alias("price"), valid.alias("price_valid"))


def normalize_dates(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """The date of each non-blank line of a listed file, read in its file's layout."""
    files = manifest(price_files).select("path", "date_format")
    fields = extract_quote_fields(price_lines).join(files, "path")
    return fields.select(
        "path", "line_no", "date_text", "date_format",
        parse_date(F.col("date_text"), F.col("date_format")).alias("date"),
    )


def classified_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Every non-blank line with its file, parsed date and price, and a reject reason.

    ``reason`` is null for a loadable line, else ``unlisted_file`` (no
    manifest row has the path), ``unknown_format`` (the layout name is not
    known) or ``bad_date``. One pass computes both the loaded rows and the
    quarantine, so they always partition the non-blank lines.
    """
    files = manifest(price_files).select(
        "path", "file_id", "asset", "asset_class", "date_format", "registered_at", F.lit(True).alias("_listed")
    )
    # One manifest row per path: a huge file costs its lines' worth of work,
    # nothing more, and a skewed partition is split by adaptive execution.
    # Fields are cut from a line once, before the join, not in every expression after it.
    fields = drop_blank_lines(price_lines).select(
        "path", "line_no", "value",
        field(F.col("value"), DATE_FIELD).alias("date_text"), field(F.col("value"), PRICE_FIELD).alias("price_text"),
    )
    lines = fields.join(files, "path", "left")
    price, valid = parse_decimal(F.col("price_text"))
    parsed = lines.select(
        "path", "line_no", "value", "file_id", "asset", "asset_class", "date_format", "registered_at", "_listed",
        parse_date(F.col("date_text"), F.col("date_format")).alias("date"),
        price.alias("price"),
        valid.alias("price_valid"),
    )
    reason = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted_file"))
        .when(F.col("date_format").isNull() | ~known_layout(F.col("date_format")), F.lit("unknown_format"))
        .when(F.col("date").isNull(), F.lit("bad_date"))
    )
    return parsed.withColumn("reason", reason).drop("_listed")


def parse_price_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Typed rows of every non-blank listed line with a valid date; nothing deduplicated."""
    return classified_lines(price_files, price_lines).where(F.col("reason").isNull()).select(
        "path", "line_no", "asset", "asset_class", "date", "price", "price_valid"
    )


def rejected_lines(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Quarantine: non-blank lines that cannot be loaded, with the reason."""
    return classified_lines(price_files, price_lines).where(F.col("reason").isNotNull()).select(
        "path", "line_no", "value", "reason"
    )


def file_load_report(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """Per listed file: line counts by outcome, date range and out-of-order lines.

    A parsed line is out of order when its date is not later than the date
    of some earlier parsed line of the file (by line number). The running
    maximum of earlier dates is found in two parts so that no window holds a
    whole file: within chunks of ``ORDER_CHUNK`` lines, and over the much
    smaller table of per-chunk maxima of earlier chunks.
    """
    files = manifest(price_files).select("file_id", "path", "asset", "date_format")
    blank = is_blank(F.col("value"))
    _, valid = parse_decimal(field(F.col("value"), PRICE_FIELD))
    lines = price_lines.join(files.select("path", "date_format"), "path").select(
        "path",
        "line_no",
        blank.alias("blank"),
        F.when(~blank, parse_date(field(F.col("value"), DATE_FIELD), F.col("date_format"))).alias("date"),
        valid.alias("price_valid"),
    )
    lines = lines.withColumn("_chunk", F.floor(F.col("line_no") / F.lit(ORDER_CHUNK)))
    before = Window.partitionBy("path", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    chunk_before = Window.partitionBy("path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = lines.groupBy("path", "_chunk").agg(F.max("date").alias("_chunk_max")).select(
        "path", "_chunk", F.max("_chunk_max").over(chunk_before).alias("_earlier_chunks")
    )
    parsed = F.col("date").isNotNull()
    stats = (
        lines.withColumn("_in_chunk", F.max("date").over(before))
        .join(chunks, ["path", "_chunk"])
        .withColumn("_prior", F.greatest("_in_chunk", "_earlier_chunks"))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count(F.when(F.col("blank"), 1)).alias("n_blank"),
            F.count(F.when(parsed, 1)).alias("n_parsed"),
            F.count(F.when(parsed & ~F.col("price_valid"), 1)).alias("n_bad_price"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count(F.when(parsed & (F.col("date") <= F.col("_prior")), 1)).alias("n_out_of_order"),
        )
    )
    zero = F.lit(0).cast("long")
    return files.join(stats, "path", "left").select(
        "file_id",
        "path",
        "asset",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_blank", zero).alias("n_blank"),
        F.coalesce("n_parsed", zero).alias("n_parsed"),
        (F.coalesce("n_lines", zero) - F.coalesce("n_blank", zero) - F.coalesce("n_parsed", zero)).alias("n_rejected"),
        F.coalesce("n_bad_price", zero).alias("n_bad_price"),
        "first_date",
        "last_date",
        F.coalesce("n_out_of_order", zero).alias("n_out_of_order"),
    )


INGEST_COLUMNS = ["asset", "date", "asset_class", "price", "price_valid", "file_id", "line_no"]


def latest_line_per_day(parsed: DataFrame) -> DataFrame:
    """One row per (asset, date): the line of the latest registered file wins.

    Ties go to the larger ``file_id``, then the larger ``line_no``, so a
    re-sent line later in a file replaces an earlier one. The choice is a
    max, so re-applying it to its own output (or to a replayed batch) changes
    nothing.
    """
    pick = F.max(F.struct("registered_at", "file_id", "line_no", "asset_class", "price", "price_valid")).alias("c")
    return parsed.groupBy("asset", "date").agg(pick).select(
        "asset", "date",
        F.col("c.asset_class").alias("asset_class"),
        F.col("c.price").alias("price"),
        F.col("c.price_valid").alias("price_valid"),
        F.col("c.file_id").alias("file_id"),
        F.col("c.line_no").alias("line_no"),
        F.col("c.registered_at").alias("registered_at"),
    )


def ingest_price_files(price_files: DataFrame, price_lines: DataFrame) -> DataFrame:
    """One typed, deduplicated price row per asset and date from the raw files."""
    parsed = classified_lines(price_files, price_lines).where(F.col("reason").isNull())
    return latest_line_per_day(parsed).select(*INGEST_COLUMNS)
