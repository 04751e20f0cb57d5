"""DuckDB SQL stating what the quote-feed operators return.

Each constant is a complete query over the input tables registered as views
under their own names (``quotes``, ...). The tests run them next to the
Spark jobs and compare the results row for row.
"""

# A quote's price: the adjusted close, or 0.0 when it is null, NaN or infinite.
CLEAN_QUOTES_CTE = """
clean_quotes AS (
  SELECT *,
         CASE WHEN adj_close IS NULL OR isnan(adj_close) OR isinf(adj_close) THEN 0.0 ELSE adj_close END AS price,
         NOT (adj_close IS NULL OR isnan(adj_close) OR isinf(adj_close)) AS price_valid
  FROM quotes
)"""

DAILY_PRICES_CTE = (
    CLEAN_QUOTES_CTE
    + """,
daily AS (
  SELECT asset, date, asset_class, price, price_valid, quoted_at
  FROM clean_quotes
  QUALIFY row_number() OVER (
    PARTITION BY asset, date
    ORDER BY quoted_at DESC, received_at DESC, price DESC, price_valid DESC, asset_class DESC NULLS LAST) = 1
)"""
)

DAILY_PRICES = "WITH " + DAILY_PRICES_CTE + "\nSELECT * FROM daily"

CURRENT_QUOTES_CTE = """
current_rows AS (
  SELECT asset, quoted_at, asset_class, date, open, high, low, close, adj_close, volume, received_at
  FROM quotes
  QUALIFY row_number() OVER (
    PARTITION BY asset, quoted_at
    ORDER BY received_at DESC,
             CASE WHEN adj_close IS NULL THEN 0 WHEN isnan(adj_close) THEN 2 ELSE 1 END DESC,
             CASE WHEN isnan(adj_close) THEN NULL ELSE adj_close END DESC NULLS LAST,
             asset_class DESC NULLS LAST, date DESC NULLS LAST, open DESC NULLS LAST, high DESC NULLS LAST,
             low DESC NULLS LAST, close DESC NULLS LAST, volume DESC NULLS LAST) = 1
)"""

CURRENT_QUOTES = "WITH " + CURRENT_QUOTES_CTE + "\nSELECT * FROM current_rows"

PERCENT_CHANGE = (
    "WITH "
    + CURRENT_QUOTES_CTE
    + """
SELECT asset, quoted_at, open, close,
       CASE WHEN open IS NULL OR close IS NULL OR open = 0 OR isnan(open) OR isnan(close)
                 OR isinf(open) OR isinf(close) THEN 0.0
            WHEN isnan((close - open) / open * 100) OR isinf((close - open) / open * 100) THEN 0.0
            ELSE (close - open) / open * 100 END AS change_pct
FROM current_rows"""
)

QUOTE_QUALITY_REPORT = """
WITH distinct_rows AS (
  SELECT DISTINCT asset, quoted_at, asset_class, date, open, high, low, close, adj_close, volume, received_at
  FROM quotes
), per_asset AS (
  SELECT asset, count(*) AS n_rows FROM quotes GROUP BY asset
), labels AS (
  SELECT asset, count(DISTINCT coalesce(asset_class, '<null>')) AS n_labels, min(asset_class) AS label
  FROM quotes GROUP BY asset
)
SELECT d.asset,
       CASE WHEN l.n_labels = 1 THEN l.label END AS asset_class,
       p.n_rows,
       p.n_rows - count(*) AS n_copies,
       count(*) - count(DISTINCT d.quoted_at) AS n_corrections,
       count(*) FILTER (WHERE d.adj_close IS NULL OR isnan(d.adj_close) OR isinf(d.adj_close)) AS n_bad_price,
       count(*) FILTER (WHERE NOT (d.adj_close IS NULL OR isnan(d.adj_close) OR isinf(d.adj_close))
                          AND d.adj_close <= 0) AS n_nonpositive,
       count(*) FILTER (WHERE d.received_at > d.quoted_at + INTERVAL 24 HOURS) AS n_late,
       min(d.date) AS first_date, max(d.date) AS last_date, count(DISTINCT d.date) AS n_days
FROM distinct_rows d JOIN per_asset p USING (asset) JOIN labels l USING (asset)
GROUP BY d.asset, l.n_labels, l.label, p.n_rows
"""

CLASSIFY_ASSETS = """
SELECT DISTINCT asset, asset_class AS asset_label,
       CASE WHEN lower(asset_class) = 'stock' THEN 'stock'
            WHEN lower(asset_class) = 'bond' THEN 'bond'
            ELSE 'other' END AS asset_class
FROM quotes
"""

FILTER_YEARS = (
    "WITH "
    + DAILY_PRICES_CTE
    + """
SELECT * FROM daily WHERE year(date) BETWEEN 2000 AND 2019"""
)
