"""DuckDB SQL stating what the raw price-file operators return."""

from peakline.operators.quotes_sql import DAILY_PRICES_CTE
from peakline.operators.series_sql import SERIES_SELECT, YEARLY_SELECT, measures_cte

_STRIP = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_NON_BLANK = r"regexp_matches(value, '[^\x00-\x20]')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


LINES_CTE = f"""
files AS (
  SELECT DISTINCT file_id, path, asset, asset_class, date_format, registered_at FROM price_files
), fields AS (
  SELECT path, line_no, value,
         {_strip("string_split(value, ',')[1]")} AS date_text,
         {_strip("string_split(value, ',')[6]")} AS price_text
  FROM price_lines WHERE {_NON_BLANK}
), parsed AS (
  SELECT f.*, m.file_id, m.asset, m.asset_class, m.date_format, m.registered_at, m.path IS NOT NULL AS listed,
    CASE
      WHEN lower(m.date_format) = 'yyyy-mm-dd' AND regexp_full_match(f.date_text, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
        THEN CAST(try_strptime(f.date_text, '%Y-%m-%d') AS DATE)
      WHEN lower(m.date_format) = 'dd/mm/yyyy' AND regexp_full_match(f.date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime(f.date_text, '%d/%m/%Y') AS DATE)
      WHEN lower(m.date_format) = 'mm/dd/yyyy' AND regexp_full_match(f.date_text, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        THEN CAST(try_strptime(f.date_text, '%m/%d/%Y') AS DATE)
    END AS date,
    CASE WHEN regexp_full_match(f.price_text, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?')
          AND TRY_CAST(f.price_text AS DOUBLE) IS NOT NULL
          AND NOT isinf(TRY_CAST(f.price_text AS DOUBLE))
         THEN TRY_CAST(f.price_text AS DOUBLE) END AS num
  FROM fields f LEFT JOIN files m ON m.path = f.path
), classified AS (
  SELECT *, coalesce(num, 0.0) AS price, num IS NOT NULL AS price_valid,
    CASE WHEN NOT listed THEN 'unlisted_file'
         WHEN date_format IS NULL OR lower(date_format) NOT IN ('yyyy-mm-dd', 'dd/mm/yyyy', 'mm/dd/yyyy')
           THEN 'unknown_format'
         WHEN date IS NULL THEN 'bad_date' END AS reason
  FROM parsed
), ingested AS (
  SELECT asset, date, asset_class, price, price_valid, file_id, line_no FROM classified
  WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY asset, date ORDER BY registered_at DESC, file_id DESC, line_no DESC) = 1
)"""

SCAN_LINES = """
WITH files AS (SELECT DISTINCT file_id, path, asset, date_format FROM price_files)
SELECT l.path, l.line_no, l.value, f.asset, f.date_format FROM price_lines l JOIN files f USING (path)
"""

DROP_BLANK_LINES = f"SELECT path, line_no, value FROM price_lines WHERE {_NON_BLANK}"

EXTRACT_QUOTE_FIELDS = "WITH " + LINES_CTE + "\nSELECT path, line_no, date_text, price_text FROM fields"
CLEAN_PRICES = "WITH " + LINES_CTE + "\nSELECT path, line_no, price, price_valid FROM classified"
NORMALIZE_DATES = (
    "WITH " + LINES_CTE + "\nSELECT path, line_no, date_text, date_format, date FROM classified WHERE listed"
)
PARSE_PRICE_LINES = (
    "WITH "
    + LINES_CTE
    + "\nSELECT path, line_no, asset, asset_class, date, price, price_valid FROM classified WHERE reason IS NULL"
)
REJECTED_LINES = "WITH " + LINES_CTE + "\nSELECT path, line_no, value, reason FROM classified WHERE reason IS NOT NULL"
INGEST_PRICE_FILES = "WITH " + LINES_CTE + "\nSELECT * FROM ingested"

FILE_LOAD_REPORT = (
    "WITH "
    + LINES_CTE
    + f""",
all_lines AS (
  SELECT l.path, count(*) AS n_lines, count(*) FILTER (WHERE NOT {_NON_BLANK}) AS n_blank
  FROM price_lines l GROUP BY l.path
), ok AS (
  SELECT path, line_no, date, price_valid,
         max(date) OVER (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM classified WHERE reason IS NULL
), ok_stats AS (
  SELECT path, count(*) AS n_parsed, count(*) FILTER (WHERE NOT price_valid) AS n_bad_price,
         min(date) AS first_date, max(date) AS last_date, count(*) FILTER (WHERE date <= prior) AS n_out_of_order
  FROM ok GROUP BY path
), rej AS (
  SELECT path, count(*) AS n_rejected FROM classified WHERE reason IS NOT NULL GROUP BY path
)
SELECT f.file_id, f.path, f.asset,
       coalesce(a.n_lines, 0) AS n_lines, coalesce(a.n_blank, 0) AS n_blank,
       coalesce(o.n_parsed, 0) AS n_parsed, coalesce(r.n_rejected, 0) AS n_rejected,
       coalesce(o.n_bad_price, 0) AS n_bad_price, o.first_date, o.last_date,
       coalesce(o.n_out_of_order, 0) AS n_out_of_order
FROM (SELECT DISTINCT file_id, path, asset FROM price_files) f
LEFT JOIN all_lines a USING (path) LEFT JOIN ok_stats o USING (path) LEFT JOIN rej r USING (path)"""
)

FILE_MONTHLY_SERIES = (
    "WITH "
    + LINES_CTE
    + """,
sampled AS (
  SELECT asset, date, price FROM ingested
  QUALIFY lag(month(date)) OVER (PARTITION BY asset ORDER BY date) IS DISTINCT FROM month(date)
),"""
    + measures_cte("sampled", "monthly")
    + f"\nSELECT {SERIES_SELECT} FROM monthly"
)

FILE_YEARLY_SERIES = (
    "WITH "
    + LINES_CTE
    + """,
year_points AS (
  SELECT asset, date, price,
         CASE WHEN lower(asset_class) = 'stock' THEN 'stock' WHEN lower(asset_class) = 'bond' THEN 'bond'
              ELSE 'other' END AS asset_class
  FROM ingested WHERE year(date) BETWEEN 2000 AND 2019
  QUALIFY row_number() OVER (PARTITION BY asset, year(date) ORDER BY date) = 1
),"""
    + measures_cte("year_points", "yearly", ytd=False)
    + f"\nSELECT {YEARLY_SELECT} FROM yearly"
)

UNION_SERIES = (
    "WITH "
    + LINES_CTE
    + ","
    + DAILY_PRICES_CTE
    + """
SELECT asset, asset_class, date, price, price_valid, 'file' AS source FROM classified WHERE reason IS NULL
UNION ALL
SELECT asset, asset_class, date, price, price_valid, 'feed' AS source FROM daily"""
)

HOLDINGS_ISSUES = (
    "WITH "
    + LINES_CTE
    + ","
    + DAILY_PRICES_CTE
    + """,
priced AS (SELECT DISTINCT asset FROM daily UNION SELECT DISTINCT asset FROM ingested),
counted AS (SELECT portfolio, asset, capital, count(*) AS n_copies FROM holdings GROUP BY ALL)
SELECT c.portfolio, c.asset, c.capital,
       CASE WHEN c.capital IS NULL THEN 'null_capital'
            WHEN c.capital <= 0 THEN 'nonpositive_capital'
            WHEN p.asset IS NULL THEN 'no_prices' END AS reason,
       c.n_copies
FROM counted c LEFT JOIN priced p USING (asset)
WHERE c.capital IS NULL OR c.capital <= 0 OR p.asset IS NULL"""
)
