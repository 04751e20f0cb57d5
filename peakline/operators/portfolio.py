"""Portfolio backtest operators: capital weighting, monthly roll-up, year ends.

A portfolio's monthly figure is the capital-weighted sum of its assets'
year-to-date returns and drawdowns, divided by the portfolio's total
capital. The divisor always comes from holdings, never from the joined rows,
so an asset with no row that month counts as idle cash.

The join of holdings to series rows is an equi-join on asset. A popular
asset is held by many portfolios, so the holdings side can be skewed: keys
with many holdings are spread over several tasks (``spread_hot_keys``). The
year and month filters of the backtest are written on the series columns so
Catalyst pushes them below the join and into the Parquet scan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peakline.operators.joins import spread_hot_keys
from peakline.plans.storage import checkpoint_root, persist

WEIGHTED_COLUMNS = [
    "portfolio",
    "asset",
    "date",
    "price",
    "capital",
    "weighted_ytd",
    "weighted_drawdown",
    "total_capital",
]


def holdings_lots(holdings: DataFrame) -> DataFrame:
    """Capital per (portfolio, asset): exact copies once, lots added, nulls ignored.

    Both steps are aggregates combined map-side before their shuffles, so a
    portfolio or an asset with a large share of the rows never lands whole
    in one task. The capital is null when no row of the pair has one.
    """
    return holdings.distinct().groupBy("portfolio", "asset").agg(F.sum("capital").alias("capital"))


def stored_lots(holdings: DataFrame) -> DataFrame:
    """``holdings_lots``, written once to the session's checkpoint folder.

    Weighting needs them several times: to find popular assets, to total the
    portfolios and for the join itself. All of these read the stored lots, so the
    holdings are scanned once.
    """
    return persist(holdings_lots(holdings), checkpoint_root(holdings.sparkSession), "holdings-lots")


def with_capital(lots: DataFrame) -> DataFrame:
    """Lots that have capital; zero and negative capital count as given."""
    return lots.where(F.col("capital").isNotNull())


def clean_holdings(holdings: DataFrame) -> DataFrame:
    """Held assets with capital; zero and negative capital count as given."""
    return with_capital(holdings_lots(holdings))


def total_capital(holdings: DataFrame) -> DataFrame:
    """Total money per portfolio from holdings alone, priced or not.

    Null when no row of the portfolio has capital; ``n_assets`` counts the
    distinct tickers among rows with capital.
    """
    return capital_of_lots(holdings_lots(holdings))


def capital_of_lots(lots: DataFrame) -> DataFrame:
    """``total_capital`` from the lots of the holdings."""
    return lots.groupBy("portfolio").agg(F.sum("capital").alias("total_capital"), F.count("capital").alias("n_assets"))


def weight_by_capital(series: DataFrame, holdings: DataFrame) -> DataFrame:
    """Every held asset's series rows weighted by the capital put in it.

    ``weighted_ytd = ytd_pct * capital`` and
    ``weighted_drawdown = drawdown_pct * capital``; ``total_capital`` is the
    portfolio's. Held tickers without prices give no rows.
    """
    lots = stored_lots(holdings)
    totals = capital_of_lots(lots).select("portfolio", "total_capital")
    # Totals join the holdings, so that the many weighted rows are not moved for them.
    return _weighted_rows(series, with_capital(lots).join(totals, "portfolio")).select(*WEIGHTED_COLUMNS)


def _weighted_rows(series: DataFrame, held: DataFrame) -> DataFrame:
    """Held capital, with any further columns of ``held``, joined to the series rows of its asset."""
    more = [c for c in held.columns if c not in ("portfolio", "asset", "capital")]
    rows = series.select("asset", "date", "price", "ytd_pct", "drawdown_pct")
    return (
        spread_hot_keys(held, rows, "asset", ["portfolio"])
        .select(
            "portfolio",
            "asset",
            "date",
            "price",
            "capital",
            (F.col("ytd_pct") * F.col("capital")).alias("weighted_ytd"),
            (F.col("drawdown_pct") * F.col("capital")).alias("weighted_drawdown"),
            *more,
        )
    )


def in_backtest_range(begin: date, end: date, bounds: str = "years") -> F.Column:
    """The backtest range test on ``date``.

    ``bounds="years"`` compares years only: ``begin.year < year <= end.year``
    (so 2007-01-01 to 2009-01-01 means all of 2008 and 2009).
    ``bounds="dates"`` is an inclusive date range ``begin <= date <= end``.
    """
    if bounds == "years":
        return (F.col("date") > F.lit(date(begin.year, 12, 31))) & (F.col("date") <= F.lit(date(end.year, 12, 31)))
    if bounds == "dates":
        return F.col("date").between(F.lit(begin), F.lit(end))
    raise ValueError(f"bounds must be 'years' or 'dates', not {bounds!r}")


def filter_backtest_years(series: DataFrame, begin: date, end: date, bounds: str = "years") -> DataFrame:
    """Keep series rows in the backtest range, after all measures are computed."""
    return series.where(in_backtest_range(begin, end, bounds))


def union_in_range(weighted: DataFrame, begin: date, end: date, bounds: str = "years") -> DataFrame:
    """The weighted rows of all held assets that lie in the backtest range."""
    return weighted.where(in_backtest_range(begin, end, bounds))


def portfolio_months(in_range: DataFrame) -> DataFrame:
    """Per portfolio, year and month: weighted sums, total capital and row count."""
    return (
        in_range.groupBy(
            "portfolio",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
        )
        .agg(
            F.sum("weighted_ytd").alias("weighted_ytd"),
            F.sum("weighted_drawdown").alias("weighted_drawdown"),
            F.max("total_capital").alias("total_capital"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def year_end_rows(months: DataFrame) -> DataFrame:
    """December rows, whose year-to-date figures stand for the whole year."""
    return months.where(F.col("month") == 12)


def _as_percent_of_capital(df: DataFrame) -> DataFrame:
    return df.withColumn("return_pct", F.try_divide(F.col("weighted_ytd"), F.col("total_capital"))).withColumn(
        "drawdown_pct", F.try_divide(F.col("weighted_drawdown"), F.col("total_capital"))
    )


def portfolio_years(year_ends: DataFrame) -> DataFrame:
    """Yearly return and drawdown as percentages of total capital."""
    return _as_percent_of_capital(year_ends).select("portfolio", "year", "return_pct", "drawdown_pct")


def portfolio_monthly_view(months: DataFrame) -> DataFrame:
    """Every month's year-to-date return and drawdown as percentages of total capital."""
    return _as_percent_of_capital(months).select("portfolio", "year", "month", "return_pct", "drawdown_pct")


def portfolio_summary(years: DataFrame) -> DataFrame:
    """Per portfolio: summed yearly returns, largest drawdown, year span."""
    return years.groupBy("portfolio").agg(
        F.sum("return_pct").alias("total_return_pct"),
        F.max("drawdown_pct").alias("worst_drawdown_pct"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
    )


def average_yield(summary: DataFrame) -> DataFrame:
    """Add ``avg_yield_pct`` and ``mean_yield_pct``.

    ``avg_yield_pct`` divides the summed return by ``last_year - first_year``
    (N yearly returns over N - 1), null for a single year;
    ``mean_yield_pct`` divides by the number of years.
    """
    span = (F.col("last_year") - F.col("first_year")).cast("double")
    return summary.withColumn(
        "avg_yield_pct", F.try_divide(F.col("total_return_pct"), span)
    ).withColumn("mean_yield_pct", F.try_divide(F.col("total_return_pct"), F.col("n_years").cast("double")))


BACKTEST_COLUMNS = [
    "portfolio",
    "avg_yield_pct",
    "mean_yield_pct",
    "total_return_pct",
    "worst_drawdown_pct",
    "first_year",
    "last_year",
    "n_years",
]


def backtest_years(daily: DataFrame, holdings: DataFrame, begin: date, end: date, bounds: str = "years") -> DataFrame:
    """Per portfolio and year of the range: return and drawdown of total capital."""
    from peakline.operators.series import monthly_series

    series = monthly_series(daily, begin=begin)
    lots = stored_lots(holdings)
    rows = union_in_range(_weighted_rows(series, with_capital(lots)), begin, end, bounds)
    # Totals join the (portfolio, month) sums, not every weighted row.
    sums = rows.groupBy("portfolio", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("weighted_ytd").alias("weighted_ytd"),
        F.sum("weighted_drawdown").alias("weighted_drawdown"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    months = year_end_rows(sums).join(capital_of_lots(lots).select("portfolio", "total_capital"), "portfolio")
    return portfolio_years(months)


def backtest(daily: DataFrame, holdings: DataFrame, begin: date, end: date, bounds: str = "years") -> DataFrame:
    """Average yearly yield, worst year-end drawdown and year span per portfolio.

    One lazy plan: monthly series (history before the range still sets
    peaks), capital weighting, monthly roll-up, December rows, summary.
    """
    years = backtest_years(daily, holdings, begin, end, bounds)
    return average_yield(portfolio_summary(years)).select(*BACKTEST_COLUMNS)


def compound_capital(years: DataFrame, totals: DataFrame) -> DataFrame:
    """Each portfolio's capital curve, compounding its yearly returns in year order.

    A null return counts as 0; the curve is null when total capital is.
    """
    growth = F.product(F.lit(1.0) + F.coalesce(F.col("return_pct"), F.lit(0.0)) / F.lit(100.0)).over(
        Window.partitionBy("portfolio").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return years.join(totals.select("portfolio", "total_capital"), "portfolio", "left").select(
        "portfolio", "year", "return_pct", (F.col("total_capital") * growth).alias("capital")
    )


def holdings_issues(holdings: DataFrame, priced_assets: DataFrame) -> DataFrame:
    """Holdings rows with null or non-positive capital, or a ticker with no prices.

    ``priced_assets`` has one column, ``asset``. Each distinct holdings row is
    reported once with the number of copies of it.
    """
    counted = holdings.groupBy("portfolio", "asset", "capital").agg(F.count(F.lit(1)).alias("n_copies"))
    priced = priced_assets.select("asset").distinct().withColumn("_priced", F.lit(True))
    reason = (
        F.when(F.col("capital").isNull(), F.lit("null_capital"))
        .when(F.col("capital") <= 0, F.lit("nonpositive_capital"))
        .when(F.col("_priced").isNull(), F.lit("no_prices"))
    )
    return (
        spread_hot_keys(counted, priced, "asset", ["portfolio"], how="left")
        .select("portfolio", "asset", "capital", reason.alias("reason"), "n_copies")
        .where(F.col("reason").isNotNull())
    )


def portfolio_contributions(in_range: DataFrame) -> DataFrame:
    """Each held asset's share of its portfolio's year-end return and drawdown.

    From the December rows of the weighted series: ``return_pct`` is the
    asset's weighted year-to-date return over the portfolio's total capital,
    ``drawdown_pct`` likewise. Summed over a portfolio's assets they give the
    portfolio's yearly figures.
    """
    december = in_range.where(F.month("date") == 12)
    return december.select(
        "portfolio",
        F.year("date").alias("year"),
        "asset",
        "capital",
        F.try_divide(F.col("weighted_ytd"), F.col("total_capital")).alias("return_pct"),
        F.try_divide(F.col("weighted_drawdown"), F.col("total_capital")).alias("drawdown_pct"),
    )


BY_CLASS_COLUMNS = ["portfolio", "asset_class", "total_return_pct", "worst_drawdown_pct", "first_year", "last_year",
                    "n_years"]


def backtest_by_class(daily: DataFrame, holdings: DataFrame, begin: date, end: date, bounds: str = "years") -> DataFrame:
    """The backtest split by the stock / bond / other class of each held asset.

    For every year-end of the range, a class's return and drawdown are the
    sums of its assets' capital-weighted year-to-date figures over the
    portfolio's total capital, so the classes of a year add up to the
    portfolio's year. Per portfolio and class: summed yearly returns, the
    worst yearly drawdown share, and the year span. An asset's class is that
    of the label on its year-end series row.
    """
    from peakline.operators.series import monthly_series

    series = monthly_series(daily, begin=begin, with_class=True)
    lots = stored_lots(holdings)
    rows = spread_hot_keys(with_capital(lots), series.select("asset", "date", "asset_class", "ytd_pct", "drawdown_pct"),
                           "asset", ["portfolio"])
    year_ends = rows.where(in_backtest_range(begin, end, bounds) & (F.month("date") == 12))
    sums = year_ends.groupBy("portfolio", "asset_class", F.year("date").alias("year")).agg(
        F.sum(F.col("ytd_pct") * F.col("capital")).alias("weighted_ytd"),
        F.sum(F.col("drawdown_pct") * F.col("capital")).alias("weighted_drawdown"),
    )
    totals = capital_of_lots(lots).select("portfolio", "total_capital")
    years = _as_percent_of_capital(sums.join(totals, "portfolio"))
    return years.groupBy("portfolio", "asset_class").agg(
        F.sum("return_pct").alias("total_return_pct"),
        F.max("drawdown_pct").alias("worst_drawdown_pct"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("n_years"),
    ).select(*BY_CLASS_COLUMNS)
