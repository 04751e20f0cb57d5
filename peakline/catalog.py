"""Ready-made jobs over a folder of input tables.

Each function takes a ``SparkSession`` and the folder that holds the input
Parquet tables (``quotes``, ``holdings``, ``price_files``, ``price_lines``,
``candidates``, ``searches``) and returns a lazy DataFrame with the job's
result, built from the operators with the project's standard parameters:
the backtest runs from 2007-01-01 to 2009-01-01 (the years 2008 and 2009),
yearly scoring uses the years 2000 to 2019.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakline.operators import allocation as al
from peakline.operators import holdings as ho
from peakline.operators import portfolio as pf
from peakline.operators import quotes as qt
from peakline.operators import series as se
from peakline.sources import price_files as pfiles
from peakline.sources.tables import (
    read_candidates,
    read_holdings,
    read_price_files,
    read_price_lines,
    read_quotes,
    read_searches,
)

BACKTEST_BEGIN = date(2007, 1, 1)
BACKTEST_END = date(2009, 1, 1)
# When the backtest's range was over and its results could first be reported.
BACKTEST_KNOWN_AT = datetime(2010, 1, 1, tzinfo=timezone.utc)
HISTORY_BEGIN = date(1990, 1, 1)
HISTORY_END = date(2024, 12, 31)
YEARS_BEGIN = 2000
YEARS_END = 2019


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return qt.daily_prices(read_quotes(spark, data_dir))


def _monthly(spark: SparkSession, data_dir: str, begin: date | None = None) -> DataFrame:
    return qt.first_prices(read_quotes(spark, data_dir), every_day_of=begin)


def _backtest_series(spark: SparkSession, data_dir: str, begin: date = BACKTEST_BEGIN) -> DataFrame:
    return se.monthly_series(_monthly(spark, data_dir, begin), begin=begin)


def _yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = qt.filter_years(read_quotes(spark, data_dir), YEARS_BEGIN, YEARS_END)
    return se.yearly_series(qt.first_prices(quotes, "year"), YEARS_BEGIN, YEARS_END)


def _files(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_price_files(spark, data_dir), read_price_lines(spark, data_dir)


def _ingested(spark: SparkSession, data_dir: str) -> DataFrame:
    return pfiles.ingest_price_files(*_files(spark, data_dir))


# --------------------------------------------------------------------------- quote feed


def daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean price per asset and trading day: last quote of the day, corrections applied, copies ignored."""
    return _daily(spark, data_dir)


def current_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every quote: per asset and quote time, the latest received row."""
    return qt.current_quotes(read_quotes(spark, data_dir))


def quote_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: copies, corrections, bad and non-positive prices, late arrivals and date span of the feed."""
    return qt.quote_quality_report(read_quotes(spark, data_dir))


def classify_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every asset's vendor label mapped to stock, bond or other."""
    return qt.classify_assets(read_quotes(spark, data_dir))


def filter_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices of the years 2000 to 2019, cut before any measure."""
    return qt.filter_years(_daily(spark, data_dir), YEARS_BEGIN, YEARS_END)


def percent_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open-to-close change of every current quote, in percent; undefined results are 0."""
    return qt.percent_change(qt.current_quotes(read_quotes(spark, data_dir)))


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """File-fed and feed-fed price rows stacked into one table, tagged by source."""
    files = qt.tag_source(pfiles.parse_price_lines(*_files(spark, data_dir)), "file")
    feed = qt.tag_source(_daily(spark, data_dir), "feed")
    return qt.union_series(files, feed)


# --------------------------------------------------------------------------- series


def sample_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices sampled to about one row a month by month number, all of January 2007 kept."""
    rows = _monthly(spark, data_dir, BACKTEST_BEGIN).select("asset", "date", "price")
    return se.sample_monthly(rows, begin=BACKTEST_BEGIN)


def sample_monthly_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices sampled to the first row of each calendar month."""
    rows = _monthly(spark, data_dir).select("asset", "date", "price")
    return se.sample_monthly_calendar(rows).withColumn("year", F.year("date")).withColumn("month", F.month("date"))


def sample_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily prices sampled to the first row of each calendar year."""
    rows = qt.first_prices(read_quotes(spark, data_dir), "year").select("asset", "date", "price")
    return se.sample_yearly(rows).withColumn("year", F.year("date"))


def running_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest price so far per asset and day, with the date it was first reached."""
    daily = _daily(spark, data_dir).select("asset", "date", "price")
    return se.with_running_peak(daily)


def period_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of every daily price against the previous one, carried over zero prices."""
    daily = _daily(spark, data_dir).select("asset", "date", "price")
    return se.with_period_return(daily)


def ytd_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date return of every daily price against the year's first price."""
    daily = _daily(spark, data_dir).select("asset", "date", "price")
    return se.with_ytd_return(daily)


def drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop of every daily price from the running peak, in money and percent."""
    daily = _daily(spark, data_dir).select("asset", "date", "price")
    return se.with_drawdown(se.with_running_peak(daily)).select("asset", "date", "price", "peak", "drop", "drawdown_pct")


def _daily_worst(spark: SparkSession, data_dir: str, rank_by: str) -> DataFrame:
    daily = _daily(spark, data_dir).select("asset", "date", "price")
    measured = se.with_running_worst(se.with_drawdown(se.with_running_peak(daily)), rank_by=rank_by)
    return measured.select("asset", "date", "worst_drop", "worst_drawdown_pct", "worst_peak_date", "worst_trough_date")


def running_worst_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst drawdown episode so far per asset and day, by money drop."""
    return _daily_worst(spark, data_dir, "drop")


def running_worst_drawdown_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst drawdown episode so far per asset and day, by percentage (maximum drawdown)."""
    return _daily_worst(spark, data_dir, "pct")


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The asset-risk series: monthly points with peak, returns, drawdown and worst episode."""
    return se.monthly_series(_monthly(spark, data_dir))


def monthly_series_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series with exactly one point per calendar month."""
    return se.monthly_series(_monthly(spark, data_dir), calendar=True)


def monthly_series_drop_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series with bad prices removed instead of read as a total loss."""
    return se.monthly_series(_daily(spark, data_dir), drop_bad=True)


def worst_drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the worst drawdown episode of its monthly series, by money drop."""
    return se.worst_drawdown_report(se.monthly_series(_monthly(spark, data_dir)))


def max_drawdown_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset, the maximum drawdown of its monthly series, by percentage."""
    return se.worst_drawdown_report(se.monthly_series(_monthly(spark, data_dir)), rank_by="pct")


def asset_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset: return over its history, final peak and worst drawdown with dates."""
    return se.asset_risk_report(se.monthly_series(_monthly(spark, data_dir)))


def loss_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every loss of every asset, how deep it went and when the old peak was reached again."""
    return se.loss_recoveries(_daily(spark, data_dir))


def yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly points of 2000 to 2019 with class, return, drawdown and worst episode."""
    return _yearly(spark, data_dir)


def asset_yearly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset and calendar year: first and last price and the year's return."""
    return se.asset_yearly_returns(_daily(spark, data_dir))


# --------------------------------------------------------------------------- portfolios


def total_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money invested per portfolio, from holdings alone."""
    return pf.total_capital(read_holdings(spark, data_dir))


def filter_backtest_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest series rows of 2008 and 2009, measured over the whole history."""
    return pf.filter_backtest_years(_backtest_series(spark, data_dir), BACKTEST_BEGIN, BACKTEST_END)


def weight_by_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every held asset's monthly returns and drawdowns weighted by the capital in it."""
    return pf.weight_by_capital(_backtest_series(spark, data_dir), read_holdings(spark, data_dir))


def union_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted monthly rows of all holdings within the backtest years."""
    weighted = pf.weight_by_capital(_backtest_series(spark, data_dir), read_holdings(spark, data_dir))
    return pf.union_in_range(weighted, BACKTEST_BEGIN, BACKTEST_END)


def portfolio_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and month: weighted sums, total capital and row count."""
    return pf.portfolio_months(union_in_range(spark, data_dir))


def year_end_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The December rows of the portfolio months."""
    return pf.year_end_rows(portfolio_months(spark, data_dir))


def portfolio_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and year: return and drawdown as percentages of total capital."""
    return pf.portfolio_years(year_end_rows(spark, data_dir))


def portfolio_monthly_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio and month: year-to-date return and drawdown as percentages of total capital."""
    return pf.portfolio_monthly_view(portfolio_months(spark, data_dir))


def portfolio_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio, year and asset: the asset's share of the year's return and drawdown."""
    return pf.portfolio_contributions(union_in_range(spark, data_dir))


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio: summed yearly returns, worst drawdown and year span."""
    return pf.portfolio_summary(portfolio_years(spark, data_dir))


def average_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per portfolio: average yearly yield (over N - 1 years) and plain mean."""
    return pf.average_yield(portfolio_summary(spark, data_dir)).select("portfolio", "avg_yield_pct", "mean_yield_pct")


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest of every portfolio over 2008 and 2009."""
    return pf.backtest(_monthly(spark, data_dir, BACKTEST_BEGIN), read_holdings(spark, data_dir), BACKTEST_BEGIN, BACKTEST_END)


def backtest_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest of 2008 and 2009 split by the stock / bond / other class of the holdings."""
    return pf.backtest_by_class(_monthly(spark, data_dir, BACKTEST_BEGIN), read_holdings(spark, data_dir), BACKTEST_BEGIN, BACKTEST_END)


def backtest_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest with the range compared as whole dates (2007-01-01 to 2009-01-01)."""
    return pf.backtest(
        _monthly(spark, data_dir, BACKTEST_BEGIN), read_holdings(spark, data_dir), BACKTEST_BEGIN, BACKTEST_END, bounds="dates"
    )


def backtest_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest over the whole quote history, 1991 to 2024."""
    return pf.backtest(_monthly(spark, data_dir, HISTORY_BEGIN), read_holdings(spark, data_dir), HISTORY_BEGIN, HISTORY_END)


def backtest_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest of 2008 and 2009 as known at the start of 2010 and as known now, for every portfolio."""
    states = qt.first_prices_then_and_now(read_quotes(spark, data_dir), BACKTEST_KNOWN_AT, every_day_of=BACKTEST_BEGIN)
    return ho.backtest_restatements(states, read_holdings(spark, data_dir), BACKTEST_BEGIN, BACKTEST_END)


def held_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of the monthly returns of every two assets that a portfolio holds together."""
    return ho.held_pair_correlations(_monthly(spark, data_dir), read_holdings(spark, data_dir))


def portfolio_value_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's own value and drawdown by month, next to its assets' mean drawdown."""
    return ho.portfolio_value_drawdown(_monthly(spark, data_dir), read_holdings(spark, data_dir))


def compound_capital(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each portfolio's capital compounded by its yearly returns."""
    return pf.compound_capital(portfolio_years(spark, data_dir), pf.total_capital(read_holdings(spark, data_dir)))


def holdings_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings with no capital, non-positive capital or a ticker without prices."""
    # Every quote row gives its asset a daily price, so the feed's priced
    # assets are simply the quote assets; no need to reduce the feed first.
    feed = read_quotes(spark, data_dir).select("asset")
    priced = feed.unionByName(_ingested(spark, data_dir).select("asset"))
    return pf.holdings_issues(read_holdings(spark, data_dir), priced)


# --------------------------------------------------------------------------- price files


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line of every listed price file, tagged with asset and layout name."""
    return pfiles.scan_lines(*_files(spark, data_dir))


def drop_blank_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw price lines that are not blank."""
    return pfiles.drop_blank_lines(read_price_lines(spark, data_dir))


def extract_quote_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date text and adjusted-price text of every non-blank raw line."""
    return pfiles.extract_quote_fields(read_price_lines(spark, data_dir))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted price of every non-blank raw line as a double, bad values 0.0 and flagged."""
    return pfiles.clean_prices(read_price_lines(spark, data_dir))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date of every non-blank listed line, read in its file's layout."""
    return pfiles.normalize_dates(*_files(spark, data_dir))


def parse_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed price rows of every loadable raw line."""
    return pfiles.parse_price_lines(*_files(spark, data_dir))


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines that cannot be loaded, with the reason."""
    return pfiles.rejected_lines(*_files(spark, data_dir))


def file_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed file: line counts by outcome, date range and out-of-order lines."""
    return pfiles.file_load_report(*_files(spark, data_dir))


def ingest_price_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed price row per asset and date from the raw files."""
    return _ingested(spark, data_dir)


def file_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly series of every asset loaded from price files."""
    return se.monthly_series(_ingested(spark, data_dir))


def file_yearly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly series (2000 to 2019) of every asset loaded from price files."""
    return se.yearly_series(_ingested(spark, data_dir), YEARS_BEGIN, YEARS_END)


# --------------------------------------------------------------------------- allocations


def class_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per asset class: summed yearly returns, worst drawdown and counts, years 2000 to 2019."""
    return al.class_totals(_yearly(spark, data_dir)).select(
        "asset_class", "sum_return_pct", "max_drawdown_pct", "n_assets", "n_rows"
    )


def apply_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yearly row scaled by every candidate's share of its class."""
    return al.apply_allocations(_yearly(spark, data_dir), read_candidates(spark, data_dir))


def allocation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: total weighted return and worst weighted drawdown per class."""
    return al.allocation_totals(_yearly(spark, data_dir), read_candidates(spark, data_dir))


def score_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: return less the drawdown penalty."""
    return al.score_allocations(allocation_totals(spark, data_dir))


def score_allocations_without_other(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: the score with the other class left out of the penalty."""
    return al.score_allocations(allocation_totals(spark, data_dir), other_in_penalty=False)


def best_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chain, the best-scoring candidate."""
    return al.best_allocation(score_allocations(spark, data_dir))


def top_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-scoring candidates of all chains."""
    return al.top_allocations(score_allocations(spark, data_dir))


def long_only_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates that borrow nothing."""
    return al.long_only_candidates(read_candidates(spark, data_dir))


def shift_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate moved by five fixed draw sets."""
    return al.shift_allocations(read_candidates(spark, data_dir))


def neighbour_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three repeatable random neighbours of every candidate."""
    return al.neighbour_allocations(read_candidates(spark, data_dir))


def grid_search_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best long-only split of 10,000 in steps of 100."""
    return al.grid_search_allocations(_yearly(spark, data_dir), al.weight_grid(spark))


def walk_forward_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each year from 2002 to 2019: the best split by the years since 2000, and its return in the year itself."""
    quotes = qt.filter_years(read_quotes(spark, data_dir), YEARS_BEGIN, YEARS_END)
    return al.walk_forward_allocation(qt.first_prices(quotes, "year"), YEARS_BEGIN, YEARS_BEGIN + 2, YEARS_END)


def allocation_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many grid splits fall in each penalty band, with each band's best score."""
    return al.allocation_band_counts(_yearly(spark, data_dir), al.weight_grid(spark))


def search_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hill-climbing round of every search."""
    return al.search_round(qt.first_prices(read_quotes(spark, data_dir), "year"), read_searches(spark, data_dir))


def optimize_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search hill-climbed to its best split."""
    return al.optimize_allocation(qt.first_prices(read_quotes(spark, data_dir), "year"), read_searches(spark, data_dir))


def optimize_allocation_long_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search hill-climbed without ever borrowing from the other class."""
    return al.optimize_allocation(qt.first_prices(read_quotes(spark, data_dir), "year"), read_searches(spark, data_dir), long_only=True)
