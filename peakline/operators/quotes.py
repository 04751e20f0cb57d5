"""Operators over the raw quote feed.

The feed arrives in arrival order with intraday quotes, corrections, exact
copies and late rows. These operators reduce it to one clean row per key
with keyed aggregates (``max`` over an ordering struct), which Spark runs as
a partial aggregate before the shuffle: a hot asset with millions of intraday
quotes is combined map-side and only one row per (asset, day) crosses the
network.
"""

from __future__ import annotations

import functools
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakline.functions.prices import classify_label, clean_price, is_finite, zero_if_undefined

QUOTE_COLUMNS = [
    "asset",
    "quoted_at",
    "asset_class",
    "date",
    "open",
    "high",
    "low",
    "close",
    "adj_close",
    "volume",
    "received_at",
]


def daily_candidates(quotes: DataFrame) -> DataFrame:
    """Each quote as a candidate for its asset's daily price, with its cleaned price."""
    return quotes.select(
        "asset",
        "date",
        "quoted_at",
        "received_at",
        clean_price(F.col("adj_close")).alias("price"),
        is_finite(F.col("adj_close")).alias("price_valid"),
        "asset_class",
    )


def choose_daily(candidates: DataFrame) -> DataFrame:
    """One candidate per (asset, date): latest quote time, then latest receipt, then greatest price.

    The choice is a maximum, so applying it again to its own output together
    with more candidates (a later batch, a replayed batch, copies) gives the
    same answer as one pass over everything.
    """
    chosen = F.max(
        F.struct("quoted_at", "received_at", "price", "price_valid", "asset_class")
    ).alias("q")
    return candidates.groupBy("asset", "date").agg(chosen).select(
        "asset",
        "date",
        F.col("q.asset_class").alias("asset_class"),
        F.col("q.price").alias("price"),
        F.col("q.price_valid").alias("price_valid"),
        F.col("q.quoted_at").alias("quoted_at"),
        F.col("q.received_at").alias("received_at"),
    )


def daily_prices(quotes: DataFrame) -> DataFrame:
    """One clean price per asset and trading day.

    The chosen quote has the latest ``quoted_at`` (the intraday asset keeps
    its last quote of the day), then the latest ``received_at`` (a correction
    replaces the row it corrects), then the greatest cleaned price. Bad
    adjusted closes (null, NaN, infinite) become price 0.0 with
    ``price_valid`` false. Exact copies cannot change a maximum, so they
    count once without a separate distinct.
    """
    return choose_daily(daily_candidates(quotes)).drop("received_at")


def first_prices(quotes: DataFrame, unit: str = "month", every_day_of: date | None = None) -> DataFrame:
    """The rows of ``daily_prices`` for the first day of each asset's months (or years, ``unit="year"``).

    Series that are sampled by month or year give the same result on these
    rows as on all daily ones, and one aggregate finds them: it combines
    before its shuffle, so no daily rows are moved. In the month of
    ``every_day_of`` all days are kept.
    """
    chosen = F.max(F.expr(_EARLIEST_DAY)).alias("q")
    return daily_candidates(quotes).groupBy("asset", _period(unit, every_day_of)).agg(chosen).select("asset", *_chosen_day())


# Ordered so that the greatest is the daily price of the earliest day.
_EARLIEST_DAY = "struct(-unix_date(date) AS day, quoted_at, received_at, price, price_valid, asset_class)"


def _period(unit: str, every_day_of: date | None) -> Column:
    period = F.trunc("date", unit)
    if every_day_of is not None:
        period = F.when(F.trunc("date", "month") == F.lit(every_day_of.replace(day=1)), F.col("date")).otherwise(period)
    return period.alias("period")


def _chosen_day() -> list[Column]:
    rest = [F.col(f"q.{c}").alias(c) for c in ("asset_class", "price", "price_valid", "quoted_at")]
    return [F.date_from_unix_date(-F.col("q.day")).alias("date"), *rest]


def first_prices_then_and_now(quotes: DataFrame, known_at: datetime, every_day_of: date | None = None) -> DataFrame:
    """``first_prices`` by month in two states of the data, told apart by the column ``state``.

    State ``first`` has only quotes received before ``known_at``, state ``now`` all of
    them. Both come from one aggregate over the quotes.
    """
    seen = F.when(F.col("received_at") < F.lit(known_at), F.expr(_EARLIEST_DAY))
    both = daily_candidates(quotes).groupBy("asset", _period("month", every_day_of)).agg(
        F.max(seen).alias("first"), F.max(F.expr(_EARLIEST_DAY)).alias("now")
    )
    states = both.selectExpr("asset", "stack(2, 'first', first, 'now', now) AS (state, q)")
    return states.where("q IS NOT NULL").select("asset", "state", *_chosen_day())


def current_quotes(quotes: DataFrame) -> DataFrame:
    """Merge corrections: per asset and quote time, the latest received row.

    Ties on ``received_at`` go to the greatest ``adj_close`` (null least, NaN
    greatest, which is Spark's own double ordering); what remains tied is an
    exact copy. The reduction is a max, so it is idempotent and commutative:
    merging the result with itself, or with a replayed batch, changes nothing.
    """
    rest = [c for c in QUOTE_COLUMNS if c not in ("asset", "quoted_at", "received_at", "adj_close")]
    chosen = F.max(F.struct("received_at", "adj_close", *rest)).alias("q")
    return quotes.groupBy("asset", "quoted_at").agg(chosen).select(
        *[F.col(c) if c in ("asset", "quoted_at") else F.col(f"q.{c}").alias(c) for c in QUOTE_COLUMNS]
    )


def quote_quality_report(quotes: DataFrame) -> DataFrame:
    """Per asset: copies, corrections, bad and non-positive prices, late rows, span.

    Counts over distinct rows come from a first aggregate keyed by every
    column (which also counts copies); the per-asset roll-up then combines
    those partial rows.
    """
    distinct_rows = quotes.groupBy(*QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    adj = F.col("adj_close")
    late = (F.unix_micros("received_at") - F.unix_micros("quoted_at")) > F.lit(24 * 3600 * 1_000_000)
    label = F.col("asset_class")
    one_label = (F.count(label) == F.count(F.lit(1))) & (F.min(label) == F.max(label))
    return distinct_rows.groupBy("asset").agg(
        F.when(one_label, F.min(label)).alias("asset_class"),
        F.sum("n").alias("n_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("n_copies"),
        (F.count(F.lit(1)) - F.count_distinct("quoted_at")).alias("n_corrections"),
        F.count(F.when(~is_finite(adj), 1)).alias("n_bad_price"),
        F.count(F.when(is_finite(adj) & (adj <= 0), 1)).alias("n_nonpositive"),
        F.count(F.when(late, 1)).alias("n_late"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("n_days"),
    )


def classify_assets(quotes: DataFrame) -> DataFrame:
    """Each distinct (asset, label) pair with its stock / bond / other class."""
    return (
        quotes.select("asset", F.col("asset_class").alias("asset_label"))
        .distinct()
        .withColumn("asset_class", classify_label(F.col("asset_label")))
    )


def filter_years(daily: DataFrame, begin_year: int, end_year: int) -> DataFrame:
    """Keep rows whose calendar year lies in ``[begin_year, end_year]``.

    Written as a plain date range so that it reaches the Parquet scan.
    """
    return daily.where(
        (F.col("date") >= F.make_date(F.lit(begin_year), F.lit(1), F.lit(1)))
        & (F.col("date") <= F.make_date(F.lit(end_year), F.lit(12), F.lit(31)))
    )


def percent_change(current: DataFrame, old: str = "open", new: str = "close") -> DataFrame:
    """``(new - old) / old * 100`` per row; null, NaN or infinite results are 0.0."""
    change = F.try_divide(F.col(new) - F.col(old), F.col(old)) * F.lit(100.0)
    return current.select("asset", "quoted_at", old, new, zero_if_undefined(change).alias("change_pct"))


def union_series(*series: DataFrame) -> DataFrame:
    """Bag union of price series by column name; duplicates stay."""
    return functools.reduce(DataFrame.unionByName, series)


def tag_source(df: DataFrame, source: str) -> DataFrame:
    """Project a series onto the shared union layout, tagged with its source."""
    return df.select(
        "asset", "asset_class", "date", "price", "price_valid", F.lit(source).alias("source")
    )
