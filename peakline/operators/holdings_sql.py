"""DuckDB SQL stating what the whole-portfolio operators return."""

from peakline.operators.portfolio_sql import BACKTEST_CTES, HOLDINGS_CTE
from peakline.operators.series_sql import MONTHLY_SERIES_CTE


def _known(result: str, before: str | None = None) -> str:
    """``result`` of the backtest over the quotes received before a time."""
    seen = f"quotes AS (SELECT * FROM main.quotes WHERE received_at < TIMESTAMPTZ '{before}'), " if before else ""
    return f"(WITH {seen}{BACKTEST_CTES} SELECT * FROM {result})"


_THEN = "2010-01-01 00:00:00+00"

BACKTEST_RESTATEMENTS = f"""
WITH runs AS (
  SELECT coalesce(f.portfolio, n.portfolio) AS portfolio,
         f.avg_yield_pct AS first_avg_yield_pct, n.avg_yield_pct AS now_avg_yield_pct,
         f.worst_drawdown_pct AS first_worst_drawdown_pct, n.worst_drawdown_pct AS now_worst_drawdown_pct,
         f.n_years AS first_n_years, n.n_years AS now_n_years
  FROM {_known("result", _THEN)} f FULL JOIN {_known("result")} n ON f.portfolio = n.portfolio
), changes AS (
  SELECT coalesce(f.portfolio, n.portfolio) AS portfolio, count(*) AS n
  FROM {_known("in_range", _THEN)} f FULL JOIN {_known("in_range")} n
    ON f.portfolio = n.portfolio AND f.asset = n.asset AND f.date = n.date
  WHERE f.price IS DISTINCT FROM n.price GROUP BY 1
)
SELECT r.*, coalesce(c.n, 0) AS n_changed_prices FROM runs r LEFT JOIN changes c USING (portfolio)"""

HELD_PAIR_CORRELATIONS = (
    "WITH "
    + MONTHLY_SERIES_CTE
    + ","
    + HOLDINGS_CTE
    + """,
points AS (SELECT asset, year(date) * 12 + month(date) AS m, price FROM monthly WHERE price > 0),
returns AS (
  SELECT a.asset, a.m, (a.price - b.price) / b.price * 100 AS r
  FROM points a JOIN points b ON a.asset = b.asset AND a.m = b.m + 1
), pairs AS (
  SELECT a.asset AS asset_a, b.asset AS asset_b, count(*) AS n_portfolios
  FROM held a JOIN held b ON a.portfolio = b.portfolio AND a.asset < b.asset GROUP BY 1, 2
), sums AS (
  SELECT p.asset_a, p.asset_b, count(*) AS n, min(a.r) AS a0, max(a.r) AS a1, min(b.r) AS b0, max(b.r) AS b1,
         covar_pop(a.r, b.r) AS c, stddev_pop(a.r) * stddev_pop(b.r) AS s
  FROM pairs p JOIN returns a ON a.asset = p.asset_a JOIN returns b ON b.asset = p.asset_b AND b.m = a.m
  GROUP BY 1, 2
)
SELECT p.*, coalesce(n, 0) AS n_months, CASE WHEN a1 - a0 > 1e-9 AND b1 - b0 > 1e-9 THEN c / s END AS correlation
FROM pairs p LEFT JOIN sums USING (asset_a, asset_b)"""
)

# Every asset's latest price is looked up for every month, instead of adding changes.
PORTFOLIO_VALUE_DRAWDOWN = (
    "WITH "
    + MONTHLY_SERIES_CTE
    + ","
    + HOLDINGS_CTE
    + """,
bought AS (SELECT asset, min(date) AS day, arg_min(price, date) AS price FROM monthly WHERE price > 0 GROUP BY 1),
means AS (
  SELECT portfolio, year(date) AS year, month(date) AS month, last_day(max(date)) AS month_end, sum(drawdown_pct * capital) AS dd
  FROM held JOIN monthly USING (asset) GROUP BY 1, 2, 3
), assets AS (
  SELECT m.portfolio, m.month_end, h.capital, b.day, b.price AS first_price, s.price
  FROM means m JOIN held h USING (portfolio) LEFT JOIN bought b USING (asset)
  ASOF LEFT JOIN monthly s ON s.asset = h.asset AND s.date <= m.month_end
), held_values AS (
  SELECT portfolio, month_end, sum(CASE WHEN day <= month_end THEN capital * price / first_price ELSE capital END) AS value
  FROM assets GROUP BY 1, 2
), peaks AS (
  SELECT *, greatest(0, max(value) OVER (PARTITION BY portfolio ORDER BY month_end)) AS peak FROM held_values
)
SELECT portfolio, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, value, peak,
       CASE WHEN peak > 0 THEN (peak - value) / peak * 100 END AS value_drawdown_pct,
       CASE WHEN total_capital <> 0 THEN dd / total_capital END AS mean_drawdown_pct
FROM means JOIN peaks USING (portfolio, month_end) JOIN totals USING (portfolio)"""
)
