"""DuckDB SQL for each job whose result SQL can state, keyed by job name.

The SQL lives beside each operator module (``*_sql.py``); this module only
collects it. Jobs without an entry are those SQL cannot state exactly:
repeatable random draws (neighbours, searches) and file-writing exports.
"""

from __future__ import annotations

from peakline.operators import allocation_sql as al
from peakline.operators import holdings_sql as ho
from peakline.operators import portfolio_sql as pf
from peakline.operators import quotes_sql as qt
from peakline.operators import series_sql as se
from peakline.sources import price_files_sql as pl


def all_sql() -> dict[str, str]:
    return {
        "daily_prices": qt.DAILY_PRICES,
        "current_quotes": qt.CURRENT_QUOTES,
        "current_quotes_stream": qt.CURRENT_QUOTES,
        "percent_change": qt.PERCENT_CHANGE,
        "quote_quality_report": qt.QUOTE_QUALITY_REPORT,
        "classify_assets": qt.CLASSIFY_ASSETS,
        "filter_years": qt.FILTER_YEARS,
        "sample_monthly": se.SAMPLE_MONTHLY,
        "sample_monthly_calendar": se.SAMPLE_MONTHLY_CALENDAR,
        "sample_yearly": se.SAMPLE_YEARLY,
        "running_peak": se.RUNNING_PEAK,
        "period_return": se.PERIOD_RETURN,
        "ytd_return": se.YTD_RETURN,
        "drawdown": se.DRAWDOWN,
        "running_worst_drawdown": se.RUNNING_WORST_DRAWDOWN,
        "running_worst_drawdown_pct": se.RUNNING_WORST_DRAWDOWN_PCT,
        "monthly_series": se.MONTHLY_SERIES,
        "monthly_series_stream": se.MONTHLY_SERIES,
        "monthly_series_calendar": se.MONTHLY_SERIES_CALENDAR,
        "monthly_series_drop_bad": se.MONTHLY_SERIES_DROP_BAD,
        "worst_drawdown_report": se.WORST_DRAWDOWN_REPORT,
        "max_drawdown_report": se.MAX_DRAWDOWN_REPORT,
        "asset_risk_report": se.ASSET_RISK_REPORT,
        "loss_recoveries": se.LOSS_RECOVERIES,
        "yearly_series": se.YEARLY_SERIES,
        "asset_yearly_returns": se.ASSET_YEARLY_RETURNS,
        "total_capital": pf.TOTAL_CAPITAL,
        "filter_backtest_years": pf.FILTER_BACKTEST_YEARS,
        "weight_by_capital": pf.WEIGHT_BY_CAPITAL,
        "union_in_range": pf.UNION_IN_RANGE,
        "portfolio_months": pf.PORTFOLIO_MONTHS,
        "year_end_rows": pf.YEAR_END_ROWS,
        "portfolio_years": pf.PORTFOLIO_YEARS,
        "portfolio_monthly_view": pf.PORTFOLIO_MONTHLY_VIEW,
        "portfolio_summary": pf.PORTFOLIO_SUMMARY,
        "portfolio_contributions": pf.PORTFOLIO_CONTRIBUTIONS,
        "average_yield": pf.AVERAGE_YIELD,
        "backtest": pf.BACKTEST,
        "backtest_by_class": pf.BACKTEST_BY_CLASS,
        "backtest_date_bounds": pf.BACKTEST_DATE_BOUNDS,
        "backtest_full_history": pf.BACKTEST_FULL_HISTORY,
        "backtest_restatements": ho.BACKTEST_RESTATEMENTS,
        "held_pair_correlations": ho.HELD_PAIR_CORRELATIONS,
        "portfolio_value_drawdown": ho.PORTFOLIO_VALUE_DRAWDOWN,
        "compound_capital": pf.COMPOUND_CAPITAL,
        "holdings_issues": pl.HOLDINGS_ISSUES,
        "scan_lines": pl.SCAN_LINES,
        "drop_blank_lines": pl.DROP_BLANK_LINES,
        "extract_quote_fields": pl.EXTRACT_QUOTE_FIELDS,
        "clean_prices": pl.CLEAN_PRICES,
        "normalize_dates": pl.NORMALIZE_DATES,
        "parse_price_lines": pl.PARSE_PRICE_LINES,
        "rejected_lines": pl.REJECTED_LINES,
        "file_load_report": pl.FILE_LOAD_REPORT,
        "ingest_price_files": pl.INGEST_PRICE_FILES,
        "ingest_price_files_stream": pl.INGEST_PRICE_FILES,
        "file_monthly_series": pl.FILE_MONTHLY_SERIES,
        "file_yearly_series": pl.FILE_YEARLY_SERIES,
        "union_series": pl.UNION_SERIES,
        "class_totals": al.CLASS_TOTALS,
        "apply_allocations": al.APPLY_ALLOCATIONS,
        "allocation_totals": al.ALLOCATION_TOTALS,
        "score_allocations": al.SCORE_ALLOCATIONS,
        "score_allocations_without_other": al.SCORE_ALLOCATIONS_WITHOUT_OTHER,
        "best_allocation": al.BEST_ALLOCATION,
        "top_allocations": al.TOP_ALLOCATIONS,
        "long_only_candidates": al.LONG_ONLY_CANDIDATES,
        "shift_allocations": al.SHIFT_ALLOCATIONS,
        "grid_search_allocations": al.GRID_SEARCH_ALLOCATIONS,
        "walk_forward_allocation": al.WALK_FORWARD_ALLOCATION,
        "allocation_band_counts": al.ALLOCATION_BAND_COUNTS,
    }
