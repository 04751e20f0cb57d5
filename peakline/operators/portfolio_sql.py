"""DuckDB SQL stating what the portfolio backtest operators return.

Parameters are the standard backtest: begin 2007-01-01, end 2009-01-01,
meaning the years 2008 and 2009.
"""

from peakline.operators.quotes_sql import DAILY_PRICES_CTE
from peakline.operators.series_sql import BACKTEST_SAMPLE_CTE, SERIES_SELECT, measures_cte

HOLDINGS_CTE = """
held AS (
  SELECT portfolio, asset, sum(capital) AS capital
  FROM (SELECT DISTINCT portfolio, asset, capital FROM holdings) h
  WHERE capital IS NOT NULL
  GROUP BY portfolio, asset
), totals AS (
  SELECT portfolio, sum(capital) AS total_capital,
         count(DISTINCT CASE WHEN capital IS NOT NULL THEN asset END) AS n_assets
  FROM (SELECT DISTINCT portfolio, asset, capital FROM holdings) h
  GROUP BY portfolio
)"""

TOTAL_CAPITAL = "WITH " + HOLDINGS_CTE + "\nSELECT * FROM totals"


def backtest_ctes(sample_cte: str = BACKTEST_SAMPLE_CTE, range_test: str = "year(date) > 2007 AND year(date) <= 2009") -> str:
    return (
        DAILY_PRICES_CTE
        + ","
        + sample_cte
        + ",\n"
        + measures_cte("sampled", "series")
        + ","
        + HOLDINGS_CTE
        + f""",
weighted AS (
  SELECT h.portfolio, s.asset, s.date, s.price, h.capital,
         s.ytd_pct * h.capital AS weighted_ytd, s.drawdown_pct * h.capital AS weighted_drawdown, t.total_capital
  FROM held h JOIN series s ON s.asset = h.asset JOIN totals t ON t.portfolio = h.portfolio
), in_range AS (
  SELECT * FROM weighted WHERE {range_test}
), months AS (
  SELECT portfolio, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         sum(weighted_ytd) AS weighted_ytd, sum(weighted_drawdown) AS weighted_drawdown,
         max(total_capital) AS total_capital, count(*) AS n_rows
  FROM in_range GROUP BY 1, 2, 3
), year_ends AS (
  SELECT * FROM months WHERE month = 12
), years AS (
  SELECT portfolio, year,
         CASE WHEN total_capital <> 0 THEN weighted_ytd / total_capital END AS return_pct,
         CASE WHEN total_capital <> 0 THEN weighted_drawdown / total_capital END AS drawdown_pct
  FROM year_ends
), summary AS (
  SELECT portfolio, sum(return_pct) AS total_return_pct, max(drawdown_pct) AS worst_drawdown_pct,
         min(year) AS first_year, max(year) AS last_year, count(*) AS n_years
  FROM years GROUP BY portfolio
), result AS (
  SELECT portfolio,
         CASE WHEN last_year <> first_year THEN total_return_pct / (last_year - first_year) END AS avg_yield_pct,
         total_return_pct / n_years AS mean_yield_pct,
         total_return_pct, worst_drawdown_pct, first_year, last_year, n_years
  FROM summary
)"""
    )


BACKTEST_CTES = backtest_ctes()

FILTER_BACKTEST_YEARS = "WITH " + BACKTEST_CTES + f"\nSELECT {SERIES_SELECT} FROM series WHERE year(date) > 2007 AND year(date) <= 2009"
WEIGHT_BY_CAPITAL = "WITH " + BACKTEST_CTES + "\nSELECT * FROM weighted"
UNION_IN_RANGE = "WITH " + BACKTEST_CTES + "\nSELECT * FROM in_range"
PORTFOLIO_MONTHS = "WITH " + BACKTEST_CTES + "\nSELECT * FROM months"
YEAR_END_ROWS = "WITH " + BACKTEST_CTES + "\nSELECT * FROM year_ends"
PORTFOLIO_YEARS = "WITH " + BACKTEST_CTES + "\nSELECT * FROM years"
PORTFOLIO_MONTHLY_VIEW = (
    "WITH "
    + BACKTEST_CTES
    + """
SELECT portfolio, year, month,
       CASE WHEN total_capital <> 0 THEN weighted_ytd / total_capital END AS return_pct,
       CASE WHEN total_capital <> 0 THEN weighted_drawdown / total_capital END AS drawdown_pct
FROM months"""
)
PORTFOLIO_SUMMARY = "WITH " + BACKTEST_CTES + "\nSELECT * FROM summary"
AVERAGE_YIELD = "WITH " + BACKTEST_CTES + "\nSELECT portfolio, avg_yield_pct, mean_yield_pct FROM result"
BACKTEST = "WITH " + BACKTEST_CTES + "\nSELECT * FROM result"

BACKTEST_DATE_BOUNDS = (
    "WITH " + backtest_ctes(range_test="date BETWEEN DATE '2007-01-01' AND DATE '2009-01-01'") + "\nSELECT * FROM result"
)

BACKTEST_FULL_HISTORY = (
    "WITH "
    + backtest_ctes(
        sample_cte=BACKTEST_SAMPLE_CTE.replace("year(date) = 2007", "year(date) = 1990"),
        range_test="year(date) > 1990 AND year(date) <= 2024",
    )
    + "\nSELECT * FROM result"
)

COMPOUND_CAPITAL = (
    "WITH "
    + BACKTEST_CTES
    + """,
growth AS (
  SELECT y.portfolio, y.year, y.return_pct, t.total_capital,
         product(1 + coalesce(y.return_pct, 0) / 100) OVER (
             PARTITION BY y.portfolio ORDER BY y.year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS factor
  FROM years y JOIN totals t USING (portfolio)
)
SELECT portfolio, year, return_pct, total_capital * factor AS capital FROM growth"""
)

PORTFOLIO_CONTRIBUTIONS = (
    "WITH "
    + BACKTEST_CTES
    + """
SELECT portfolio, CAST(year(date) AS INTEGER) AS year, asset, capital,
       CASE WHEN total_capital <> 0 THEN weighted_ytd / total_capital END AS return_pct,
       CASE WHEN total_capital <> 0 THEN weighted_drawdown / total_capital END AS drawdown_pct
FROM in_range WHERE month(date) = 12"""
)

BACKTEST_BY_CLASS = (
    "WITH "
    + DAILY_PRICES_CTE
    + """,
sampled AS (
  SELECT asset, date, price,
         CASE WHEN lower(asset_class) = 'stock' THEN 'stock' WHEN lower(asset_class) = 'bond' THEN 'bond'
              ELSE 'other' END AS asset_class
  FROM daily
  QUALIFY lag(month(date)) OVER (PARTITION BY asset ORDER BY date) IS DISTINCT FROM month(date)
       OR (year(date) = 2007 AND month(date) = 1)
),"""
    + measures_cte("sampled", "series")
    + ","
    + HOLDINGS_CTE
    + """,
class_year_ends AS (
  SELECT h.portfolio, s.asset_class, CAST(year(s.date) AS INTEGER) AS year,
         sum(s.ytd_pct * h.capital) AS weighted_ytd, sum(s.drawdown_pct * h.capital) AS weighted_drawdown
  FROM held h JOIN series s ON s.asset = h.asset
  WHERE year(s.date) > 2007 AND year(s.date) <= 2009 AND month(s.date) = 12
  GROUP BY 1, 2, 3
), class_years AS (
  SELECT c.portfolio, c.asset_class, c.year,
         CASE WHEN t.total_capital <> 0 THEN c.weighted_ytd / t.total_capital END AS return_pct,
         CASE WHEN t.total_capital <> 0 THEN c.weighted_drawdown / t.total_capital END AS drawdown_pct
  FROM class_year_ends c JOIN totals t USING (portfolio)
)
SELECT portfolio, asset_class, sum(return_pct) AS total_return_pct, max(drawdown_pct) AS worst_drawdown_pct,
       min(year) AS first_year, max(year) AS last_year, count(*) AS n_years
FROM class_years GROUP BY portfolio, asset_class"""
)
