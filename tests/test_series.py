"""Series operators on small hand-built price histories with known answers."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from helpers import close, d, rows_by
from peakline import catalog
from peakline.operators import portfolio as pf
from peakline.operators import quotes as qt
from peakline.operators import series as se

DAILY_SCHEMA = "asset string, date date, price double, price_valid boolean, asset_class string"


def daily(spark, rows, asset="a", label="stock"):
    return spark.createDataFrame(
        [(asset, d(day), float(p), True, label) for day, p in rows], DAILY_SCHEMA
    )


# A history with a repeated month, both backtest range ends and a far-future row.
BASIC = [
    ("2007-02-02", 101), ("2007-02-03", 102), ("2008-01-01", 150), ("2008-07-01", 175),
    ("2009-01-01", 120), ("2009-03-01", 120), ("2009-05-01", 240), ("2199-01-01", 190),
]


def test_monthly_series_basic(spark):
    out = rows_by(se.monthly_series(daily(spark, BASIC), begin=d("2007-01-01")), "date")
    assert sorted(out) == [d(x) for x in
                           ["2007-02-02", "2008-01-01", "2008-07-01", "2009-01-01", "2009-03-01", "2009-05-01", "2199-01-01"]]
    expect = {
        "2007-02-02": (101, 101, 0, 0),
        "2008-01-01": (150, 150, 48.51485148514851, 0),
        "2008-07-01": (175, 175, 16.666666666666664, 16.666666666666664),
        "2009-01-01": (120, 175, -31.428571428571427, 0),
        "2009-03-01": (120, 175, 0, 0),
        "2009-05-01": (240, 240, 100, 100),
        "2199-01-01": (190, 240, -20.833333333333336, 0),
    }
    for day, (price, peak, ret, ytd) in expect.items():
        r = out[d(day)]
        assert (r["price"], r["peak"], r["return_pct"], r["ytd_pct"]) == (price, peak, ret, ytd), day
    worst = out[d("2009-05-01")]
    assert worst["worst_drawdown_pct"] == 31.428571428571427
    assert (worst["worst_peak_date"], worst["worst_trough_date"]) == (d("2008-07-01"), d("2009-01-01"))


def test_weight_by_capital_basic(spark):
    series = se.monthly_series(daily(spark, BASIC), begin=d("2007-01-01"))
    holdings = spark.createDataFrame([(1, "a", 10_000.0)], "portfolio long, asset string, capital double")
    weighted = pf.union_in_range(pf.weight_by_capital(series, holdings), d("2007-01-01"), d("2009-01-01"))
    out = rows_by(weighted, "date")
    assert d("2007-02-02") not in out and d("2199-01-01") not in out
    assert out[d("2008-07-01")]["weighted_ytd"] == 166666.66666666666
    assert out[d("2009-01-01")]["weighted_drawdown"] == 314285.71428571426
    assert out[d("2009-03-01")]["weighted_drawdown"] == 314285.71428571426
    assert out[d("2009-05-01")]["weighted_ytd"] == 1_000_000.0
    assert pf.portfolio_months(weighted).count() == 5


def test_worst_drawdown_report_basic(spark):
    report = se.worst_drawdown_report(se.monthly_series(daily(spark, BASIC))).collect()[0]
    assert report["worst_drawdown_pct"] == 31.428571428571427
    assert (report["worst_peak_date"], report["worst_trough_date"]) == (d("2008-07-01"), d("2009-01-01"))


def test_zero_prices_carry_the_last_return(spark):
    rows = [("2008-01-01", 100), ("2008-02-01", 0), ("2008-03-01", 50), ("2009-01-01", 0), ("2009-02-01", 80)]
    out = se.with_ytd_return(se.with_period_return(daily(spark, rows))).orderBy("date").collect()
    assert [r["return_pct"] for r in out] == [0, -100, -100, -100, -100]
    assert [r["ytd_pct"] for r in out] == [0, -100, -50, -50, -50]


def test_month_number_rule_drops_next_years_january(spark):
    rows = [("2009-01-01", 1), ("2010-01-01", 2), ("2010-02-01", 3)]
    kept = [r["date"] for r in se.sample_monthly(daily(spark, rows)).orderBy("date").collect()]
    assert kept == [d("2009-01-01"), d("2010-02-01")]
    calendar = [r["date"] for r in se.sample_monthly_calendar(daily(spark, rows)).orderBy("date").collect()]
    assert calendar == [d("2009-01-01"), d("2010-01-01"), d("2010-02-01")]


def test_begin_month_rows_raise_the_peak(spark):
    rows = [("2007-01-02", 100), ("2007-01-03", 200), ("2008-12-01", 150)]
    series = se.monthly_series(daily(spark, rows), begin=d("2007-01-01"))
    assert series.count() == 3
    kept = pf.filter_backtest_years(series, d("2007-01-01"), d("2009-01-01")).collect()
    assert len(kept) == 1 and kept[0]["drawdown_pct"] == 25.0


# 1899 history before the range, an unsampled peak in July 2008, and the
# money-drop rule replacing 33% by 25%.
SIMPLE = [
    ("1899-01-01", 100), ("2007-02-02", 100), ("2007-02-03", 120), ("2008-01-01", 150), ("2008-07-01", 175),
    ("2009-01-01", 100), ("2010-01-01", 400), ("2011-01-01", 300), ("2012-01-01", 300),
]


def test_yearly_series_simple(spark):
    out = se.yearly_series(daily(spark, SIMPLE), 2007, 2100).orderBy("date").collect()
    assert [r["date"] for r in out] == [d(x) for x in
                                         ["2007-02-02", "2008-01-01", "2009-01-01", "2010-01-01", "2011-01-01", "2012-01-01"]]
    assert [r["return_pct"] for r in out] == [0, 50, -33.33333333333333, 300, -25, 0]
    assert [r["worst_drawdown_pct"] for r in out] == [0, 0, 33.33333333333333, 33.33333333333333, 25, 25]
    assert (out[2]["worst_peak_date"], out[2]["worst_trough_date"]) == (d("2008-01-01"), d("2009-01-01"))
    assert (out[4]["worst_peak_date"], out[4]["worst_trough_date"]) == (d("2010-01-01"), d("2011-01-01"))
    assert out[0]["worst_peak_date"] is None and out[0]["asset_class"] == "stock"


def test_rank_by_percentage_keeps_the_deeper_episode(spark):
    out = se.measure(daily(spark, SIMPLE[3:]), rank_by="pct").orderBy("date").collect()
    assert out[-1]["worst_drawdown_pct"] == pytest.approx(100 * 75 / 175)


def test_running_peak_ties_keep_the_first_date_and_zero_has_no_date(spark):
    rows = [("2020-01-01", -5), ("2020-01-02", 0), ("2020-01-03", 7), ("2020-01-04", 7), ("2020-01-05", 3)]
    out = se.with_drawdown(se.with_running_peak(daily(spark, rows))).orderBy("date").collect()
    assert [r["peak"] for r in out] == [0, 0, 7, 7, 7]
    assert [r["peak_date"] for r in out] == [None, None, d("2020-01-03"), d("2020-01-03"), d("2020-01-03")]
    assert out[0]["drop"] == 5 and out[0]["drawdown_pct"] is None


def test_year_backtest_two_assets(spark):
    # For 2008 and 2009: January 2 and 3, then the 1st of each later month;
    # 2010 likewise up to March. 102 in February, else 101.
    days = []
    for y in (2008, 2009, 2010):
        days += [dt.date(y, 1, 2), dt.date(y, 1, 3)]
        days += [dt.date(y, m, 1) for m in range(2, 13 if y < 2010 else 4)]
    rows = [(day.isoformat(), 102 if day.month == 2 else 101) for day in days]
    both = daily(spark, rows, "x").unionByName(daily(spark, rows, "y"))
    holdings = spark.createDataFrame([(1, "x", 10_000.0), (1, "y", 10_000.0)], "portfolio long, asset string, capital double")
    series = se.monthly_series(both, begin=d("2007-01-01"))
    months = pf.portfolio_months(pf.union_in_range(pf.weight_by_capital(series, holdings), d("2007-01-01"), d("2016-01-01")))
    assert months.count() == 27
    assert pf.year_end_rows(months).count() == 2
    result = pf.backtest(both, holdings, d("2007-01-01"), d("2016-01-01")).collect()[0]
    assert result["total_return_pct"] == 0
    assert close(result["worst_drawdown_pct"], 100 / 102)
    assert (result["first_year"], result["last_year"], result["avg_yield_pct"]) == (2008, 2009, 0)


def test_single_year_has_no_average_yield(spark):
    rows = [("2008-01-02", 100), ("2008-12-01", 110)]
    holdings = spark.createDataFrame([(1, "a", 100.0)], "portfolio long, asset string, capital double")
    r = pf.backtest(daily(spark, rows), holdings, d("2007-01-01"), d("2009-01-01")).collect()[0]
    assert r["avg_yield_pct"] is None and close(r["mean_yield_pct"], 10.0) and r["n_years"] == 1


def test_missing_asset_counts_as_idle_cash(spark):
    rows = [("2008-01-02", 100), ("2008-12-01", 110)]
    holdings = spark.createDataFrame(
        [(1, "a", 100.0), (1, "unpriced", 300.0), (1, "a", None)], "portfolio long, asset string, capital double"
    )
    years = pf.backtest_years(daily(spark, rows), holdings, d("2007-01-01"), d("2009-01-01")).collect()
    assert close(years[0]["return_pct"], 10.0 * 100 / 400)


def test_scaling_capital_changes_no_percentage(spark):
    rows = BASIC[:-1] + [("2008-12-01", 130), ("2009-12-01", 200)]
    h1 = spark.createDataFrame([(1, "a", 300.0), (1, "b", 700.0)], "portfolio long, asset string, capital double")
    h2 = h1.withColumn("capital", F.col("capital") * 7)
    both = daily(spark, rows, "a").unionByName(daily(spark, [(x, p * 2 + 1) for x, p in rows], "b"))
    one = pf.backtest(both, h1, d("2007-01-01"), d("2009-01-01")).collect()[0]
    two = pf.backtest(both, h2, d("2007-01-01"), d("2009-01-01")).collect()[0]
    assert close(one["total_return_pct"], two["total_return_pct"])
    assert close(one["worst_drawdown_pct"], two["worst_drawdown_pct"])


def test_compound_capital_ratio(spark):
    years = spark.createDataFrame(
        [(1, 2008, 10.0, 0.0), (1, 2009, None, 0.0), (1, 2010, -50.0, 0.0)],
        "portfolio long, year int, return_pct double, drawdown_pct double",
    )
    totals = spark.createDataFrame([(1, 1000.0, 1)], "portfolio long, total_capital double, n_assets long")
    out = pf.compound_capital(years, totals).orderBy("year").collect()
    assert [round(r["capital"], 9) for r in out] == [1100.0, 1100.0, 550.0]


def test_contributions_add_up_to_the_portfolio_year(spark, data_root):
    import peakline.catalog as catalog

    data = f"{data_root}/sf0.01"
    parts = catalog.portfolio_contributions(spark, data).groupBy("portfolio", "year").agg(
        F.sum("return_pct").alias("r"), F.sum("drawdown_pct").alias("dd")
    )
    years = rows_by(catalog.portfolio_years(spark, data), "portfolio", "year")
    summed = rows_by(parts, "portfolio", "year")
    assert set(summed) == set(years)
    for key, row in summed.items():
        assert close(row["r"], years[key]["return_pct"]) and close(row["dd"], years[key]["drawdown_pct"])


def test_yearly_returns_run_from_first_to_last_price(spark):
    rows = [("2008-01-02", 100), ("2008-06-01", 50), ("2008-12-30", 120), ("2009-01-05", 0), ("2009-03-01", 10)]
    out = rows_by(se.asset_yearly_returns(daily(spark, rows)), "year")
    assert close(out[2008]["return_pct"], 20.0) and out[2008]["n_days"] == 3
    assert out[2009]["return_pct"] is None and out[2009]["last_price"] == 10.0


def test_bad_price_policies(spark):
    rows = [("a", d("2008-01-02"), 100.0, True, "x"), ("a", d("2008-02-01"), 0.0, False, "x"),
            ("a", d("2008-03-03"), 110.0, True, "x")]
    df = spark.createDataFrame(rows, DAILY_SCHEMA)
    zero = se.monthly_series(df).orderBy("date").collect()
    assert [r["drawdown_pct"] for r in zero] == [0.0, 100.0, 0.0]
    dropped = se.monthly_series(df, on_bad="drop").orderBy("date").collect()
    assert [r["date"] for r in dropped] == [d("2008-01-02"), d("2008-03-03")]
    assert se.monthly_series(df, drop_bad=True).count() == 2
    with pytest.raises(Exception, match="bad price"):
        se.monthly_series(df, on_bad="error").collect()
    with pytest.raises(ValueError):
        se.monthly_series(df, on_bad="skip")


def test_union_of_two_files_with_unequal_capital(spark):
    # One asset starting in February 2009, another in 2010, no overlap.
    first = daily(spark, [("2009-02-02", 101), ("2009-02-03", 102), ("2009-03-02", 202)], "m1")
    second = daily(spark, [("2010-01-01", 190), ("2010-02-01", 200)], "m2")
    holdings = spark.createDataFrame([(1, "m1", 10.0), (1, "m2", 10_000.0)], "portfolio long, asset string, capital double")
    series = se.monthly_series(first.unionByName(second), begin=d("2007-01-01"))
    rows = pf.union_in_range(pf.weight_by_capital(series, holdings), d("2007-01-01"), d("2016-01-01"))
    out = rows_by(rows, "date")
    assert len(out) == 4
    assert out[d("2009-03-02")]["weighted_ytd"] == 1000.0
    assert out[d("2010-02-01")]["weighted_ytd"] == 52631.57894736841
    months = rows_by(pf.portfolio_months(rows), "year", "month")
    assert sorted(months) == [(2009, 2), (2009, 3), (2010, 1), (2010, 2)]
    assert all(m["total_capital"] == 10_010.0 for m in months.values())


def test_yearly_series_can_drop_bad_prices(spark):
    rows = [("a", d("2008-01-02"), 0.0, False, "stock"), ("a", d("2008-02-01"), 100.0, True, "stock"),
            ("a", d("2009-01-05"), 80.0, True, "stock")]
    df = spark.createDataFrame(rows, DAILY_SCHEMA)
    kept = se.yearly_series(df, 2008, 2009).orderBy("date").collect()
    assert [r["price"] for r in kept] == [0.0, 80.0]
    dropped = se.yearly_series(df, 2008, 2009, on_bad="drop").orderBy("date").collect()
    assert [r["price"] for r in dropped] == [100.0, 80.0]
    assert dropped[1]["worst_drawdown_pct"] == 20.0


def test_class_split_adds_up_to_the_backtest(spark, data_root):
    import peakline.catalog as catalog

    data = f"{data_root}/odd"
    parts = catalog.backtest_by_class(spark, data).groupBy("portfolio").agg(F.sum("total_return_pct").alias("r"))
    whole = rows_by(catalog.backtest(spark, data), "portfolio")
    summed = rows_by(parts, "portfolio")
    assert set(summed) == set(whole)
    for key, row in summed.items():
        assert close(row["r"], whole[key]["total_return_pct"], 1e-9)


@pytest.mark.parametrize("begin", [None, d("2007-01-01")])
def test_series_from_first_days_equal_series_from_all_days(spark, data_root, begin):
    quotes = catalog.read_quotes(spark, os.path.join(data_root, "odd"))
    first, every = qt.first_prices(quotes, every_day_of=begin), qt.daily_prices(quotes)

    def rows(df):
        return sorted(map(repr, df.collect()))

    assert rows(se.monthly_series(first, begin=begin)) == rows(se.monthly_series(every, begin=begin))
    assert rows(se.yearly_points(qt.first_prices(quotes, "year"))) == rows(se.yearly_points(every))


def test_no_query_on_sampled_series_moves_daily_rows(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    for query in (catalog.monthly_series, catalog.yearly_series, catalog.backtest):
        plan = query(spark, data)._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"hashpartitioning\(asset#\d+, date#\d+", plan)


def test_losses_end_where_the_old_peak_is_reached(spark):
    prices = [5, 10, 8, 6, 6, 0, 10, 12, 11, 9, 13, 12, 12.5]
    rows = [(a, dt.date(2001, 1, i + 1), p * k, True) for a, k in (("a", 1.0), ("b", 7.0)) for i, p in enumerate(prices)]
    found = se.loss_recoveries(spark.createDataFrame(rows, "asset string, date date, price double, price_valid boolean")).collect()
    day = {i: dt.date(2001, 1, i) for i in range(1, 14)}
    for asset, k in (("a", 1.0), ("b", 7.0)):
        got = sorted((r["start_date"], r["peak"] / k, r["peak_date"], r["trough_date"], r["trough_price"] / k, round(r["drawdown_pct"], 9), r["recovery_date"], r["days_under"])
                     for r in found if r["asset"] == asset)
        assert got == [
            (day[3], 10, day[2], day[4], 6, 40, day[7], 4),
            (day[9], 12, day[8], day[10], 9, 25, day[11], 2),
            (day[12], 13, day[11], day[12], 12, round(100 / 13, 9), None, 1),
        ]
