"""Continuously updated versions of the current-quotes, monthly-series and load jobs.

Inputs are read as file streams with declared schemas, in any arrival
order, with no watermark: a row that arrives years late still counts. Each
micro-batch only adds to its tables (see ``peakline.streaming.upsert``), which
are read with the ``read_`` functions here. The streaming checkpoint records
which input files are done, so a stopped job resumes without losing or
doubling rows. Once every row has arrived, each table equals the batch job
over the whole input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.operators import quotes as qt
from peakline.operators import series as se
from peakline.plans.storage import checkpoint_root, fresh_path, is_folder
from peakline.sources import price_files as pfiles
from peakline.sources.tables import PRICE_FILES, PRICE_LINES, QUOTES
from peakline.streaming.upsert import BatchTable, latest_batch


def file_stream(spark: SparkSession, schema: T.StructType, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream with a declared schema.

    ``path`` is a folder that receives new files, such as a table of many
    part files, or one table file in a shared folder (read through a name
    filter, since a file stream watches folders). ``max_files`` bounds the files per batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


# --------------------------------------------------------------------------- current quotes


def current_table(path: str) -> BatchTable:
    return BatchTable(path, qt.current_quotes)


def read_current_quotes(spark: SparkSession, table_path: str) -> DataFrame:
    """The current quotes of a stream or of repeated upserts."""
    return current_table(table_path).read(spark).select(*qt.QUOTE_COLUMNS)


def start_current_quotes(
    spark: SparkSession, quotes_path: str, table_path: str, checkpoint: str,
    available_now: bool = False, max_files: int | None = None,
):
    """Keep ``table_path`` equal to ``current_quotes`` over every quote file seen so far."""
    table = current_table(table_path)
    table.check_resumes(spark, checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.append(qt.current_quotes(batch), batch_id)

    stream = file_stream(spark, QUOTES, quotes_path, max_files)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --------------------------------------------------------------------------- monthly series


def read_monthly_series(spark: SparkSession, series_path: str) -> DataFrame:
    """The monthly series of a stream, each asset as last restated."""
    return BatchTable(series_path, latest_batch("asset")).read(spark).select(*se.SERIES_COLUMNS)


def start_monthly_series(
    spark: SparkSession, quotes_path: str, daily_path: str, series_path: str, checkpoint: str,
    available_now: bool = False, max_files: int | None = None,
):
    """Keep ``series_path`` equal to ``monthly_series`` over every quote seen so far.

    Each batch adds to a daily-price table; then every asset in the batch has
    its monthly series recomputed from its daily rows and restated, because a
    late row or a correction can change the sampled rows and every later
    measure of its asset.
    """
    daily, series = BatchTable(daily_path, qt.choose_daily), BatchTable(series_path, latest_batch("asset"))
    for table in (daily, series):
        table.check_resumes(spark, checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        daily.append(qt.choose_daily(qt.daily_candidates(batch)), batch_id)
        changed = daily.read(batch.sparkSession, only=batch.select("asset"))
        series.append(se.monthly_series(changed).withColumn("batch", F.lit(batch_id)), batch_id)

    stream = file_stream(spark, QUOTES, quotes_path, max_files)
    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


# --------------------------------------------------------------------------- price files

ENVELOPE = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        *PRICE_FILES.fields,
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def _envelope(df: DataFrame, kind: str) -> DataFrame:
    cols = []
    for f in ENVELOPE.fields:
        if f.name == "kind":
            cols.append(F.lit(kind).alias("kind"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def start_ingest(
    spark: SparkSession, price_files_path: str, price_lines_path: str, out_dir: str, checkpoint: str,
    available_now: bool = False, max_files: int | None = None,
):
    """Load price files continuously into ``out_dir/prices`` and ``out_dir/quarantine``.

    Manifest rows and lines arrive as two streams in any order, merged into
    one stream of envelopes so a single writer owns the tables. Landed
    manifest rows and lines are kept; each batch classifies all lines of its
    paths again, restates their quarantine rows (a line quarantined as
    unlisted leaves the quarantine once its manifest row arrives) and adds
    their loaded rows to the price table, where the latest registered file,
    then file id, then line wins.
    """
    files_table = BatchTable(f"{out_dir}/landing_files", DataFrame.distinct)
    lines_table = BatchTable(f"{out_dir}/landing_lines", DataFrame.distinct)
    prices, quarantine = _prices_table(out_dir), _quarantine_table(out_dir)
    for table in (files_table, lines_table, prices, quarantine):
        table.check_resumes(spark, checkpoint)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        files_table.append(batch.where("kind = 'file'").select(*PRICE_FILES.names).distinct(), batch_id)
        lines_table.append(batch.where("kind = 'line'").select(*PRICE_LINES.names).distinct(), batch_id)
        paths = batch.select("path").distinct()
        classified = pfiles.classified_lines(files_table.read(session), lines_table.read(session, only=paths)).persist()
        rejected = classified.where("reason is not null").select("path", "line_no", "value", "reason")
        # A row without a reason restates a path that may have no rejected lines any more; readers drop it.
        restated = rejected.unionByName(paths, allowMissingColumns=True)
        quarantine.append(restated.withColumn("batch", F.lit(batch_id)), batch_id)
        prices.append(pfiles.latest_line_per_day(classified.where("reason is null")), batch_id)
        classified.unpersist()

    files_stream = _envelope(file_stream(spark, PRICE_FILES, price_files_path, max_files), "file")
    lines_stream = _envelope(file_stream(spark, PRICE_LINES, price_lines_path, max_files), "line")
    writer = files_stream.unionByName(lines_stream).writeStream.foreachBatch(upsert).option(
        "checkpointLocation", checkpoint
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _prices_table(out_dir: str) -> BatchTable:
    return BatchTable(f"{out_dir}/prices", pfiles.latest_line_per_day)


def _quarantine_table(out_dir: str) -> BatchTable:
    return BatchTable(f"{out_dir}/quarantine", latest_batch("path"))


def read_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed price table of a price-file stream."""
    return _prices_table(out_dir).read(spark).select(*pfiles.INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines that a price-file stream could not load, with the reason."""
    return _quarantine_table(out_dir).read(spark).where("reason is not null").drop("batch")


# --------------------------------------------------------------------------- one-shot runs over a folder


def _run_folder(spark: SparkSession, name: str) -> str:
    return fresh_path(f"{checkpoint_root(spark)}/streams", name)


def current_quotes_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the current-quotes stream over the folder's quotes until caught up; return the table."""
    run = _run_folder(spark, "current_quotes")
    q = start_current_quotes(spark, f"{data_dir}/quotes.parquet", f"{run}/table", f"{run}/checkpoint",
                             available_now=True)
    q.awaitTermination()
    return read_current_quotes(spark, f"{run}/table")


def monthly_series_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly-series stream over the folder's quotes until caught up; return the table."""
    run = _run_folder(spark, "monthly_series")
    q = start_monthly_series(spark, f"{data_dir}/quotes.parquet", f"{run}/daily", f"{run}/series",
                             f"{run}/checkpoint", available_now=True)
    q.awaitTermination()
    return read_monthly_series(spark, f"{run}/series")


def ingest_price_files_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the price-file load stream over the folder's files until caught up; return the table."""
    run = _run_folder(spark, "ingest")
    q = start_ingest(spark, f"{data_dir}/price_files.parquet", f"{data_dir}/price_lines.parquet", run,
                     f"{run}/checkpoint", available_now=True)
    q.awaitTermination()
    return read_prices(spark, run)
