"""DuckDB SQL stating what the per-asset series operators return.

The formulations differ on purpose from the Spark code: a peak date is the
first date of its run of equal running peaks, and a worst episode is the
first row of its run of equal running worst drops.
"""

from peakline.operators.quotes_sql import DAILY_PRICES_CTE


def measures_cte(source: str, name: str, keys: str = "asset", ytd: bool = True, rank_by: str = "drop") -> str:
    """CTEs adding every series measure to ``source`` (asset, date, price)."""
    run = f"(PARTITION BY {keys} ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    ytd_cols = (
        f""",
         first_value(price) OVER (PARTITION BY {keys}, year(date) ORDER BY date) AS base"""
        if ytd
        else ""
    )
    ytd_raw = ", CASE WHEN base <> 0 THEN (price - base) / base * 100 END AS y_raw" if ytd else ""
    ytd_out = f", coalesce(last_value(y_raw IGNORE NULLS) OVER {run}, 0.0) AS ytd_pct" if ytd else ""
    if rank_by == "drop":
        record = f"max(CASE WHEN drop > 0 THEN drop END) OVER {run}"
    else:
        record = f"max(CASE WHEN drop > 0 THEN drawdown_pct END) OVER {run}"
    rec_col = "drop" if rank_by == "drop" else "drawdown_pct"
    return f"""
{name}_a AS (
  SELECT *, greatest(0.0, max(price) OVER {run}) AS peak,
         lag(price) OVER (PARTITION BY {keys} ORDER BY date) AS prev{ytd_cols}
  FROM {source}
), {name}_b AS (
  SELECT *, CASE WHEN peak > 0 THEN min(date) OVER (PARTITION BY {keys}, peak) END AS peak_date,
         CASE WHEN prev <> 0 THEN (price - prev) / prev * 100 END AS r_raw{ytd_raw},
         peak - price AS drop,
         CASE WHEN peak <> 0 THEN (peak - price) / peak * 100 END AS drawdown_pct
  FROM {name}_a
), {name}_c AS (
  SELECT *, coalesce(last_value(r_raw IGNORE NULLS) OVER {run}, 0.0) AS return_pct{ytd_out},
         {record} AS record
  FROM {name}_b
), {name}_d AS (
  SELECT *, min(date) FILTER (WHERE {rec_col} = record AND drop > 0) OVER (PARTITION BY {keys}, record) AS rec_date
  FROM {name}_c
), {name}_e AS (
  SELECT x.*, r.drop AS w_drop, r.drawdown_pct AS w_pct, r.peak_date AS w_peak_date
  FROM {name}_d x LEFT JOIN {name}_d r
    ON {" AND ".join(f"x.{k} = r.{k}" for k in keys.split(", "))} AND r.date = x.rec_date
), {name} AS (
  SELECT *, coalesce(w_drop, 0.0) AS worst_drop,
         CASE WHEN record IS NULL THEN 0.0 ELSE w_pct END AS worst_drawdown_pct,
         w_peak_date AS worst_peak_date, rec_date AS worst_trough_date
  FROM {name}_e
)"""


SERIES_SELECT = """asset, date, price, peak, peak_date, return_pct, ytd_pct, drop, drawdown_pct,
       worst_drop, worst_drawdown_pct, worst_peak_date, worst_trough_date"""

MONTH_SAMPLE_CTE = """
sampled AS (
  SELECT asset, date, price FROM daily
  QUALIFY lag(month(date)) OVER (PARTITION BY asset ORDER BY date) IS DISTINCT FROM month(date)
)"""

BACKTEST_SAMPLE_CTE = """
sampled AS (
  SELECT asset, date, price FROM daily
  QUALIFY lag(month(date)) OVER (PARTITION BY asset ORDER BY date) IS DISTINCT FROM month(date)
       OR (year(date) = 2007 AND month(date) = 1)
)"""

SAMPLE_MONTHLY = "WITH " + DAILY_PRICES_CTE + "," + BACKTEST_SAMPLE_CTE + "\nSELECT * FROM sampled"

SAMPLE_MONTHLY_CALENDAR = (
    "WITH "
    + DAILY_PRICES_CTE
    + """
SELECT asset, date, price, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM daily
QUALIFY row_number() OVER (PARTITION BY asset, year(date), month(date) ORDER BY date) = 1"""
)

SAMPLE_YEARLY = (
    "WITH "
    + DAILY_PRICES_CTE
    + """
SELECT asset, date, price, CAST(year(date) AS INTEGER) AS year FROM daily
QUALIFY row_number() OVER (PARTITION BY asset, year(date) ORDER BY date) = 1"""
)

_DAILY_MEASURED = "WITH " + DAILY_PRICES_CTE + ",\n" + measures_cte("daily", "m")

RUNNING_PEAK = _DAILY_MEASURED + "\nSELECT asset, date, price, peak, peak_date FROM m"
PERIOD_RETURN = _DAILY_MEASURED + "\nSELECT asset, date, price, return_pct FROM m"
YTD_RETURN = _DAILY_MEASURED + "\nSELECT asset, date, price, ytd_pct FROM m"
DRAWDOWN = _DAILY_MEASURED + "\nSELECT asset, date, price, peak, drop, drawdown_pct FROM m"
RUNNING_WORST_DRAWDOWN = (
    _DAILY_MEASURED + "\nSELECT asset, date, worst_drop, worst_drawdown_pct, worst_peak_date, worst_trough_date FROM m"
)
RUNNING_WORST_DRAWDOWN_PCT = (
    "WITH "
    + DAILY_PRICES_CTE
    + ",\n"
    + measures_cte("daily", "m", rank_by="pct")
    + "\nSELECT asset, date, worst_drop, worst_drawdown_pct, worst_peak_date, worst_trough_date FROM m"
)

MONTHLY_SERIES_CTE = DAILY_PRICES_CTE + "," + MONTH_SAMPLE_CTE + ",\n" + measures_cte("sampled", "monthly")
MONTHLY_SERIES = "WITH " + MONTHLY_SERIES_CTE + f"\nSELECT {SERIES_SELECT} FROM monthly"

MONTHLY_SERIES_CALENDAR = (
    "WITH "
    + DAILY_PRICES_CTE
    + """,
sampled AS (
  SELECT asset, date, price FROM daily
  QUALIFY row_number() OVER (PARTITION BY asset, year(date), month(date) ORDER BY date) = 1
),"""
    + measures_cte("sampled", "monthly")
    + f"\nSELECT {SERIES_SELECT} FROM monthly"
)

MONTHLY_SERIES_DROP_BAD = (
    "WITH "
    + DAILY_PRICES_CTE
    + """,
sampled AS (
  SELECT asset, date, price FROM daily WHERE price_valid
  QUALIFY lag(month(date)) OVER (PARTITION BY asset ORDER BY date) IS DISTINCT FROM month(date)
),"""
    + measures_cte("sampled", "monthly")
    + f"\nSELECT {SERIES_SELECT} FROM monthly"
)

WORST_DRAWDOWN_REPORT = (
    "WITH "
    + MONTHLY_SERIES_CTE
    + """
SELECT asset, worst_drop, worst_drawdown_pct, worst_peak_date, worst_trough_date FROM monthly
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY date DESC) = 1"""
)

MAX_DRAWDOWN_REPORT = (
    "WITH "
    + DAILY_PRICES_CTE
    + ","
    + MONTH_SAMPLE_CTE
    + ",\n"
    + measures_cte("sampled", "monthly", rank_by="pct")
    + """
SELECT asset, worst_drop, worst_drawdown_pct, worst_peak_date, worst_trough_date FROM monthly
QUALIFY row_number() OVER (PARTITION BY asset ORDER BY date DESC) = 1"""
)

ASSET_RISK_REPORT = (
    "WITH "
    + MONTHLY_SERIES_CTE
    + """,
ends AS (
  SELECT asset,
         first_value(date) OVER w AS first_date, last_value(date) OVER w AS last_date,
         first_value(price) OVER w AS first_price, last_value(price) OVER w AS last_price,
         last_value(peak) OVER w AS last_peak, last_value(peak_date) OVER w AS last_peak_date,
         last_value(worst_drop) OVER w AS l_worst_drop, last_value(worst_drawdown_pct) OVER w AS l_worst_pct,
         last_value(worst_peak_date) OVER w AS l_worst_peak, last_value(worst_trough_date) OVER w AS l_worst_trough,
         count(*) OVER (PARTITION BY asset) AS n_points,
         row_number() OVER (PARTITION BY asset ORDER BY date) AS rn
  FROM monthly
  WINDOW w AS (PARTITION BY asset ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT asset, first_date, last_date, first_price, last_price,
       CASE WHEN first_price <> 0 THEN (last_price - first_price) / first_price * 100 END AS total_return_pct,
       last_peak AS peak, last_peak_date AS peak_date, l_worst_drop AS worst_drop, l_worst_pct AS worst_drawdown_pct,
       l_worst_peak AS worst_peak_date, l_worst_trough AS worst_trough_date, n_points
FROM ends WHERE rn = 1"""
)

YEARLY_SELECT = """asset, asset_class, date, price, peak, return_pct, drawdown_pct,
       worst_drop, worst_drawdown_pct, worst_peak_date, worst_trough_date"""

YEARLY_SERIES_CTE = (
    DAILY_PRICES_CTE
    + """,
year_points AS (
  SELECT asset, date, price,
         CASE WHEN lower(asset_class) = 'stock' THEN 'stock' WHEN lower(asset_class) = 'bond' THEN 'bond'
              ELSE 'other' END AS asset_class
  FROM daily WHERE year(date) BETWEEN 2000 AND 2019
  QUALIFY row_number() OVER (PARTITION BY asset, year(date) ORDER BY date) = 1
),"""
    + measures_cte("year_points", "yearly", ytd=False)
)

YEARLY_SERIES = "WITH " + YEARLY_SERIES_CTE + f"\nSELECT {YEARLY_SELECT} FROM yearly"

ASSET_YEARLY_RETURNS = (
    "WITH "
    + DAILY_PRICES_CTE
    + """
SELECT asset, CAST(year(date) AS INTEGER) AS year,
       min(date) AS first_date, max(date) AS last_date,
       arg_min(price, date) AS first_price, arg_max(price, date) AS last_price,
       CASE WHEN arg_min(price, date) <> 0
            THEN (arg_max(price, date) - arg_min(price, date)) / arg_min(price, date) * 100 END AS return_pct,
       count(*) AS n_days
FROM daily GROUP BY asset, year(date)"""
)

LOSS_RECOVERIES = (
    "WITH "
    + DAILY_PRICES_CTE
    + """,
priced AS (
  SELECT asset, date, price, max(price) OVER (PARTITION BY asset ORDER BY date) AS peak FROM daily WHERE price > 0
), peaks AS (
  SELECT *, min(date) OVER (PARTITION BY asset, peak) AS peak_date, max(date) OVER (PARTITION BY asset) AS last_date,
         lag(price < peak) OVER (PARTITION BY asset ORDER BY date) AS was_under
  FROM priced
), starts AS (
  SELECT s.asset, s.date AS start_date, s.peak, s.peak_date, s.last_date, min(r.date) AS recovery_date
  FROM peaks s LEFT JOIN priced r ON r.asset = s.asset AND r.date > s.date AND r.price >= s.peak
  WHERE s.price < s.peak AND NOT s.was_under GROUP BY ALL
)
SELECT s.asset, start_date, s.peak, s.peak_date, arg_min(p.date, (p.price, p.date)) AS trough_date, min(p.price) AS trough_price,
       (s.peak - min(p.price)) / s.peak * 100 AS drawdown_pct, recovery_date,
       CAST(coalesce(recovery_date, last_date) - start_date AS INTEGER) AS days_under
FROM starts s JOIN priced p ON p.asset = s.asset AND p.date >= start_date AND p.date < coalesce(recovery_date, last_date + 1)
GROUP BY s.asset, start_date, s.peak, s.peak_date, recovery_date, last_date"""
)
