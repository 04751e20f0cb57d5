"""End-to-end jobs that write their tables.

Each job builds one lazy plan from the operators and writes it; where two
outputs share an expensive input, the input is written once to the session's
checkpoint folder and both outputs read it, so nothing is computed twice and
a lost executor only repeats the current stage.

Output tables are written with Spark's save ``mode``, by default
``"errorifexists"``: a job never replaces a table unless the caller asks. To
rerun after a stop, pass ``mode="overwrite"``; the rerun writes the same
content.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakline.operators import portfolio as pf
from peakline.operators import quotes as qt
from peakline.operators import series as se
from peakline.plans.storage import checkpoint_root, persist
from peakline.sources import export
from peakline.sources import price_files as pfiles
from peakline.sources.tables import PRICE_FILES, PRICE_LINES
from peakline.sources.text_files import read_price_lines
from peakline.streaming.jobs import current_table, read_current_quotes


def run_backtest(
    quotes: DataFrame,
    holdings: DataFrame,
    begin: date,
    end: date,
    summary_path: str,
    years_path: str,
    bounds: str = "years",
    mode: str = "errorifexists",
) -> DataFrame:
    """Backtest every portfolio from raw quotes; write the summary and the yearly side output.

    The yearly rows are written first, and the summary is computed from the
    written rows, so the series and the capital join run once.
    """
    spark = quotes.sparkSession
    years = pf.backtest_years(qt.first_prices(quotes, every_day_of=begin), holdings, begin, end, bounds)
    years.write.mode(mode).parquet(years_path)
    written = spark.read.parquet(years_path)
    summary = pf.average_yield(pf.portfolio_summary(written)).select(*pf.BACKTEST_COLUMNS)
    summary.write.mode(mode).parquet(summary_path)
    return spark.read.parquet(summary_path)


def read_as(df: DataFrame, path: str) -> DataFrame:
    """The table that ``df`` was written to, with ``df``'s own types.

    Spark would otherwise guess the type of partition folders and read a
    ticker such as ``0700`` as a number.
    """
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def run_monthly_series(
    daily: DataFrame, series_path: str, report_path: str, mode: str = "errorifexists", **options
) -> DataFrame:
    """Write the monthly series partitioned by asset, and the worst-episode report.

    Rows are hash-partitioned by asset before the write so each asset's
    folder comes from one task; the report is read from the written table.
    ``options`` are those of ``monthly_series`` (begin, calendar, drop_bad).
    """
    spark = daily.sparkSession
    series = se.monthly_series(daily, **options)
    series.repartition("asset").sortWithinPartitions("asset", "date").write.mode(mode).partitionBy(
        "asset"
    ).parquet(series_path)
    written = read_as(series, series_path)
    se.worst_drawdown_report(written).write.mode(mode).parquet(report_path)
    return written


class DuplicateRowsError(RuntimeError):
    """The written price table holds an (asset, date) more than once."""


def run_ingest(
    spark: SparkSession,
    price_files_path: str,
    price_lines_path: str,
    table_path: str,
    quarantine_path: str,
    rejected_files_path: str | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Load raw price files into the typed price table.

    Reads the manifest and lines with their declared schemas, quarantines
    every non-blank line that cannot be loaded (with its reason), writes one
    row per asset and date partitioned by asset, and checks that asset and
    date are unique in the written table. Files whose layout name is unknown
    are rejected as a whole (their lines are quarantined as
    ``unknown_format``) and, with ``rejected_files_path``, listed there.
    """
    files = spark.read.schema(PRICE_FILES).parquet(price_files_path)
    lines = spark.read.schema(PRICE_LINES).parquet(price_lines_path)
    classified = persist(pfiles.classified_lines(files, lines), checkpoint_root(spark), "ingest-lines")
    classified.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason").write.mode(
        mode
    ).parquet(quarantine_path)
    if rejected_files_path:
        from peakline.functions.text import known_layout

        pfiles.manifest(files).where(
            F.col("date_format").isNull() | ~known_layout(F.col("date_format"))
        ).write.mode(mode).parquet(rejected_files_path)
    typed = pfiles.latest_line_per_day(classified.where(F.col("reason").isNull())).select(*pfiles.INGEST_COLUMNS)
    typed.repartition("asset").write.mode(mode).partitionBy("asset").parquet(table_path)
    written = read_as(typed, table_path)
    repeated = written.groupBy("asset", "date").count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise DuplicateRowsError(f"{table_path} holds an (asset, date) more than once")
    return written


def run_export_series(daily: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the monthly series as text lines, one folder per asset."""
    export.write_lines(export.monthly_lines(se.monthly_series(daily)), path, mode)


def run_export_yearly_series(
    daily: DataFrame, path: str, begin_year: int, end_year: int, mode: str = "errorifexists"
) -> None:
    """Write the yearly series with its worst episodes as text lines, one folder per asset."""
    export.write_lines(export.yearly_lines(se.yearly_series(daily, begin_year, end_year)), path, mode)


def run_current_quotes(quotes: DataFrame, table_path: str) -> DataFrame:
    """Upsert quotes into the current-quotes table keyed by asset and quote time.

    The quotes are added as a batch of their own. Readers keep, per key, the
    latest received version, so running it again with the same or older quotes
    changes nothing.
    """
    current_table(table_path).append(qt.current_quotes(quotes))
    return read_current_quotes(quotes.sparkSession, table_path)


def _file_prices(files: DataFrame, lines: DataFrame, quarantine_path: str, mode: str) -> DataFrame:
    """One price per asset and date from raw lines; lines that cannot be loaded go to ``quarantine_path``."""
    classified = persist(pfiles.classified_lines(files, lines), checkpoint_root(files.sparkSession), "file-lines")
    classified.where(F.col("reason").isNotNull()).select("path", "line_no", "value", "reason").write.mode(
        mode
    ).parquet(quarantine_path)
    return pfiles.latest_line_per_day(classified.where(F.col("reason").isNull()))


def run_file_monthly_series(
    spark: SparkSession, price_files_path: str, price_lines_path: str, series_path: str, quarantine_path: str,
    mode: str = "errorifexists",
) -> DataFrame:
    """Price files straight to the monthly series, partitioned by asset; rejected lines quarantined."""
    files = spark.read.schema(PRICE_FILES).parquet(price_files_path)
    lines = spark.read.schema(PRICE_LINES).parquet(price_lines_path)
    return _write_file_series(files, lines, series_path, quarantine_path, mode)


def _write_file_series(
    files: DataFrame, lines: DataFrame, series_path: str, quarantine_path: str, mode: str
) -> DataFrame:
    series = se.monthly_series(_file_prices(files, lines, quarantine_path, mode))
    series.repartition("asset").sortWithinPartitions("asset", "date").write.mode(mode).partitionBy("asset").parquet(series_path)
    return read_as(series, series_path)


def run_text_files_monthly_series(
    price_files: DataFrame, folder: str, series_path: str, quarantine_path: str,
    path_glob: str | None = None, path_as: str = "uri", mode: str = "errorifexists",
) -> DataFrame:
    """A folder of raw price files straight to the monthly series of every asset in them.

    ``price_files`` is the manifest; its paths are matched with the files' locations as
    ``read_price_lines`` gives them for ``path_as``. Files may be larger than one task can
    hold. The series is written partitioned by asset, and lines that cannot be loaded,
    those of unlisted files among them, with their file, number and reason.
    """
    lines = read_price_lines(price_files.sparkSession, folder, path_glob=path_glob, path_as=path_as)
    return _write_file_series(price_files, lines, series_path, quarantine_path, mode)


def run_file_yearly_series(
    spark: SparkSession, price_files_path: str, price_lines_path: str, series_path: str, quarantine_path: str,
    begin_year: int, end_year: int, mode: str = "errorifexists",
) -> DataFrame:
    """Price files straight to the yearly series (with classes); rejected lines quarantined."""
    files = spark.read.schema(PRICE_FILES).parquet(price_files_path)
    lines = spark.read.schema(PRICE_LINES).parquet(price_lines_path)
    prices = _file_prices(files, lines, quarantine_path, mode)
    se.yearly_series(prices, begin_year, end_year).write.mode(mode).parquet(series_path)
    return spark.read.parquet(series_path)


def run_daily_prices(quotes: DataFrame, table: str, n_buckets: int = 64, mode: str = "errorifexists") -> DataFrame:
    """Write daily prices as a table bucketed and sorted by asset; return it.

    Every series job windows by asset, so a daily table bucketed on asset lets
    them read it with no shuffle: the buckets already hold each asset's rows
    together. ``table`` is a catalog table name.
    """
    spark = quotes.sparkSession
    (
        qt.daily_prices(quotes)
        .write.mode(mode)
        .bucketBy(n_buckets, "asset")
        .sortBy("asset", "date")
        .saveAsTable(table)
    )
    return spark.table(table)
