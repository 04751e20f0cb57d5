"""Declared schemas and readers for the input tables.

Every table is read with an explicit schema, so a file whose columns drift
fails loudly instead of being silently re-inferred, and Catalyst can prune
columns and push filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES = T.StructType(
    [
        T.StructField("asset", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("quoted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PRICE_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("asset", T.StringType()),
        T.StructField("asset_class", T.StringType()),
        T.StructField("date_format", T.StringType()),
        T.StructField("registered_at", T.TimestampType()),
    ]
)

PRICE_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

HOLDINGS = T.StructType(
    [
        T.StructField("portfolio", T.LongType()),
        T.StructField("asset", T.StringType()),
        T.StructField("capital", T.DoubleType()),
    ]
)

CANDIDATES = T.StructType(
    [
        T.StructField("chain", T.LongType()),
        T.StructField("candidate", T.LongType()),
        T.StructField("w_stock", T.DoubleType()),
        T.StructField("w_bond", T.DoubleType()),
        T.StructField("w_other", T.DoubleType()),
    ]
)

SEARCHES = T.StructType(
    [
        T.StructField("search_id", T.LongType()),
        T.StructField("w_stock", T.DoubleType()),
        T.StructField("w_bond", T.DoubleType()),
        T.StructField("w_other", T.DoubleType()),
        T.StructField("begin_year", T.IntegerType()),
        T.StructField("end_year", T.IntegerType()),
        T.StructField("goal", T.DoubleType()),
        T.StructField("max_rounds", T.IntegerType()),
        T.StructField("draw_key", T.LongType()),
    ]
)

SCHEMAS = {
    "quotes": QUOTES,
    "price_files": PRICE_FILES,
    "price_lines": PRICE_LINES,
    "holdings": HOLDINGS,
    "candidates": CANDIDATES,
    "searches": SEARCHES,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quotes")


def read_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_files")


def read_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_lines")


def read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "holdings")


def read_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidates")


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "searches")
