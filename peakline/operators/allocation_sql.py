"""DuckDB SQL stating what the allocation operators return.

Unlike the Spark jobs, which reduce the yearly series to per-class totals
first, these queries weight every yearly row by every candidate's share and
aggregate afterwards, as the definitions read. Agreement of the two checks
the per-class rewrite.
"""

from peakline.operators.series_sql import YEARLY_SERIES_CTE

CANDIDATE_SHARES_CTE = """
cands AS (
  SELECT DISTINCT chain, candidate, w_stock, w_bond, w_other FROM candidates
), shares AS (
  SELECT c.*, k.asset_class,
         CASE k.asset_class WHEN 'stock' THEN w_stock WHEN 'bond' THEN w_bond ELSE w_other END
           / (w_stock + w_bond + w_other) AS share
  FROM cands c, (VALUES ('stock'), ('bond'), ('other')) k(asset_class)
  WHERE w_stock IS NOT NULL AND w_bond IS NOT NULL AND w_other IS NOT NULL AND w_stock + w_bond + w_other <> 0
)"""

CLASS_TOTALS = (
    "WITH "
    + YEARLY_SERIES_CTE
    + """
SELECT asset_class, sum(return_pct) AS sum_return_pct, max(worst_drawdown_pct) AS max_drawdown_pct,
       count(DISTINCT asset) AS n_assets, count(*) AS n_rows
FROM yearly GROUP BY asset_class"""
)

APPLY_ALLOCATIONS = (
    "WITH "
    + YEARLY_SERIES_CTE
    + ","
    + CANDIDATE_SHARES_CTE
    + """
SELECT s.chain, s.candidate, y.asset, y.asset_class, y.date,
       y.return_pct * s.share AS weighted_return, y.worst_drawdown_pct * s.share AS weighted_drawdown
FROM yearly y JOIN shares s USING (asset_class)"""
)

ALLOCATION_TOTALS_CTE = (
    YEARLY_SERIES_CTE
    + ","
    + CANDIDATE_SHARES_CTE
    + """,
per_class AS (
  SELECT s.chain, s.candidate, s.asset_class,
         sum(y.return_pct * s.share) AS ret, max(y.worst_drawdown_pct * s.share) AS dd
  FROM shares s LEFT JOIN yearly y USING (asset_class)
  GROUP BY 1, 2, 3
), measured AS (
  SELECT c.chain, c.candidate, c.w_stock, c.w_bond, c.w_other,
         CASE WHEN count(p.asset_class) > 0 THEN coalesce(sum(p.ret), 0.0) END AS total_return_pct,
         CASE WHEN count(p.asset_class) > 0 THEN coalesce(max(p.dd) FILTER (WHERE p.asset_class = 'stock'), 0.0) END AS dd_stock,
         CASE WHEN count(p.asset_class) > 0 THEN coalesce(max(p.dd) FILTER (WHERE p.asset_class = 'bond'), 0.0) END AS dd_bond,
         CASE WHEN count(p.asset_class) > 0 THEN coalesce(max(p.dd) FILTER (WHERE p.asset_class = 'other'), 0.0) END AS dd_other
  FROM cands c LEFT JOIN per_class p USING (chain, candidate)
  GROUP BY 1, 2, 3, 4, 5
)"""
)

ALLOCATION_TOTALS = "WITH " + ALLOCATION_TOTALS_CTE + "\nSELECT * FROM measured"


def _score(other: bool) -> str:
    d = "round(dd_stock + dd_bond" + (" + dd_other" if other else "") + ", 9)"
    return f"""
scored AS (
  SELECT *, total_return_pct + CASE WHEN {d} > 40 THEN -1000000.0 WHEN {d} > 25 THEN -2 * {d} ELSE -{d} END AS score
  FROM measured
)"""


SCORED_CTE = ALLOCATION_TOTALS_CTE + "," + _score(True)

SCORE_ALLOCATIONS = "WITH " + SCORED_CTE + "\nSELECT * FROM scored"
SCORE_ALLOCATIONS_WITHOUT_OTHER = "WITH " + ALLOCATION_TOTALS_CTE + "," + _score(False) + "\nSELECT * FROM scored"

BEST_ALLOCATION = (
    "WITH "
    + SCORED_CTE
    + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY chain ORDER BY round(score, 9) DESC, candidate) AS rn
  FROM scored WHERE score IS NOT NULL
) WHERE rn = 1"""
)

TOP_ALLOCATIONS = (
    "WITH "
    + SCORED_CTE
    + """
SELECT CAST(row_number() OVER (ORDER BY round(score, 9) DESC, chain, candidate) AS INTEGER) AS rank, *
FROM scored WHERE score IS NOT NULL
ORDER BY round(score, 9) DESC, chain, candidate
LIMIT 10"""
)

LONG_ONLY_CANDIDATES = """
SELECT DISTINCT chain, candidate, w_stock, w_bond, w_other FROM candidates
WHERE w_stock >= 0 AND w_bond >= 0 AND w_other >= 0 AND w_stock + w_bond + w_other > 0
"""

SHIFT_ALLOCATIONS = """
WITH cands AS (SELECT DISTINCT chain, candidate, w_stock, w_bond, w_other FROM candidates),
draws(draw_set, n1, n2, n3, n4) AS (VALUES (1, 2000, 2000, 2000, 2000), (2, 1000, 3000, 500, 400),
                                           (3, 1999, 0, 1999, 0), (4, 0, 1999, 0, 0), (5, 0, 0, 0, 0)),
moved AS (
  SELECT chain, candidate, draw_set, w_stock + w_bond + w_other AS total,
         CASE WHEN w_stock IS NOT NULL THEN greatest(0.0, w_stock + n1 - n2) END AS s,
         CASE WHEN w_bond IS NOT NULL THEN greatest(0.0, w_bond + n3 - n4) END AS b
  FROM cands, draws
)
SELECT chain, candidate, CAST(draw_set AS INTEGER) AS draw_set, s AS w_stock, b AS w_bond, total - s - b AS w_other
FROM moved
"""

GRID_CTE = """
grid AS (
  SELECT CAST(s * 100 AS DOUBLE) AS w_stock, CAST(b * 100 AS DOUBLE) AS w_bond,
         CAST((100 - s - b) * 100 AS DOUBLE) AS w_other
  FROM range(0, 101) t1(s), range(0, 101) t2(b) WHERE s + b <= 100
)"""

_GRID_SCORED = (
    YEARLY_SERIES_CTE
    + ","
    + GRID_CTE
    + """,
per_class AS (
  SELECT g.w_stock, g.w_bond, g.w_other, y.asset_class,
         sum(y.return_pct * (CASE y.asset_class WHEN 'stock' THEN g.w_stock WHEN 'bond' THEN g.w_bond
                                  ELSE g.w_other END / 10000.0)) AS ret,
         max(y.worst_drawdown_pct * (CASE y.asset_class WHEN 'stock' THEN g.w_stock WHEN 'bond' THEN g.w_bond
                                  ELSE g.w_other END / 10000.0)) AS dd
  FROM grid g, yearly y GROUP BY 1, 2, 3, 4
), measured AS (
  SELECT g.w_stock, g.w_bond, g.w_other,
         coalesce(sum(p.ret), 0.0) AS total_return_pct,
         coalesce(max(p.dd) FILTER (WHERE p.asset_class = 'stock'), 0.0) AS dd_stock,
         coalesce(max(p.dd) FILTER (WHERE p.asset_class = 'bond'), 0.0) AS dd_bond,
         coalesce(max(p.dd) FILTER (WHERE p.asset_class = 'other'), 0.0) AS dd_other
  FROM grid g LEFT JOIN per_class p USING (w_stock, w_bond, w_other)
  GROUP BY 1, 2, 3
),"""
    + _score(True)
)

GRID_SEARCH_ALLOCATIONS = (
    "WITH "
    + _GRID_SCORED
    + """
SELECT *, (SELECT count(*) FROM grid) AS n_splits FROM scored
ORDER BY round(score, 9) DESC, w_stock, w_bond LIMIT 1"""
)

ALLOCATION_BAND_COUNTS = (
    "WITH "
    + _GRID_SCORED
    + """,
banded AS (
  SELECT score, CASE WHEN round(dd_stock + dd_bond + dd_other, 9) > 40 THEN 'excluded'
                     WHEN round(dd_stock + dd_bond + dd_other, 9) > 25 THEN 'double' ELSE 'linear' END AS band
  FROM scored
)
SELECT b.band, count(s.band) AS n_splits, max(s.score) AS best_score
FROM (VALUES ('linear'), ('double'), ('excluded')) b(band) LEFT JOIN banded s USING (band)
GROUP BY b.band"""
)

# The yearly series of 2000 to year - 1 equals the rows of that time in the series of 2000 to 2019.
WALK_FORWARD_ALLOCATION = (
    "WITH "
    + YEARLY_SERIES_CTE
    + ","
    + GRID_CTE
    + """,
years AS (SELECT CAST(y AS INTEGER) AS year FROM range(2002, 2020) t(y)),
cells AS (
  SELECT t.year, g.w_stock, g.w_bond, g.w_other, c.asset_class,
         CASE c.asset_class WHEN 'stock' THEN w_stock WHEN 'bond' THEN w_bond ELSE w_other END / 10000.0 AS share
  FROM years t, grid g, (VALUES ('stock'), ('bond'), ('other')) c(asset_class)
), past AS (
  SELECT t.year, y.asset_class, sum(y.return_pct) AS ret, max(y.worst_drawdown_pct) AS dd
  FROM years t JOIN yearly y ON year(y.date) < t.year GROUP BY 1, 2
), own AS (
  SELECT CAST(year(date) AS INTEGER) AS year, asset_class, sum(return_pct) AS ret FROM yearly GROUP BY 1, 2
), measured AS (
  SELECT c.year, w_stock, w_bond, w_other,
         sum(share * coalesce(p.ret, 0)) AS total_return_pct, sum(share * coalesce(p.dd, 0)) AS dd_stock,
         0.0 AS dd_bond, 0.0 AS dd_other, sum(share * coalesce(o.ret, 0)) AS next_return_pct
  FROM cells c LEFT JOIN past p USING (year, asset_class) LEFT JOIN own o USING (year, asset_class)
  GROUP BY 1, 2, 3, 4
),"""
    + _score(True)
    + """
SELECT s.year, w_stock, w_bond, w_other, score, next_return_pct,
       (SELECT coalesce(sum(o.ret) * 0.5, 0.0) FROM own o WHERE o.year = s.year AND asset_class <> 'other') AS start_return_pct
FROM scored s
QUALIFY row_number() OVER (PARTITION BY s.year ORDER BY round(score, 9) DESC, w_stock, w_bond) = 1"""
)
