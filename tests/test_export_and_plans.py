"""Text export, the table-writing jobs and the shape of the physical plans."""

from __future__ import annotations

import math
import os
import random
import re
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import peakline.catalog as catalog
from helpers import d
from peakline.operators import series as se
from peakline.plans.jobs import (
    run_backtest,
    run_current_quotes,
    run_daily_prices,
    run_export_series,
    run_file_monthly_series,
    run_file_yearly_series,
    run_monthly_series,
)
from peakline.sources import export

DAILY_SCHEMA = "asset string, date date, price double, price_valid boolean, asset_class string"
BASIC = [
    ("2007-02-02", 101), ("2008-01-01", 150), ("2008-07-01", 175), ("2009-01-01", 120),
    ("2009-03-01", 120), ("2009-05-01", 240), ("2199-01-01", 190),
]


@pytest.mark.parametrize(
    "value, text",
    [(120.0, "120.0"), (-31.428571428571427, "-31.428571428571427"), (0.0, "0.0"), (1e-4, "1.0E-4"),
     (12345000.0, "1.2345E7"), (9999999.0, "9999999.0"), (0.001, "0.001"), (166666.66666666666, "166666.66666666666"),
     (-2.5e-7, "-2.5E-7"), (None, "null")],
)
def test_number_text(spark, value, text):
    row = spark.createDataFrame([(value,)], "x double").select(export.number_text(F.col("x")).alias("text")).first()
    assert row["text"] == text


def java_text(x: float) -> str:
    """Python's shortest digits of a double, in Java's layout."""
    sign, digits, exponent = Decimal(repr(x)).as_tuple()
    ds = "".join(map(str, digits)).strip("0") or "0"
    point = Decimal(repr(x)).adjusted() + 1
    if x == 0:
        body = "0.0"
    elif 1e-3 <= abs(x) < 1e7:
        body = f"{abs(Decimal(repr(x))):f}"
        body = body.rstrip("0").rstrip(".") if "." in body else body
        body += "" if "." in body else ".0"
    else:
        body = f"{ds[0]}.{ds[1:] or '0'}E{point - 1}"
    return "-" * sign + body


def test_number_text_is_shortest_and_reads_back(spark):
    rng = random.Random(6)
    values = [struct.unpack("<d", rng.randbytes(8))[0] for _ in range(3000)]
    values += [round(rng.uniform(-200, 1e5), rng.randint(0, 9)) for _ in range(3000)] + [rng.uniform(-1, 1) * 10 ** rng.randint(-5, 9) for _ in range(9000)]
    values += [0.0, -0.0, 1e23, 1e-307, 1.7976931348623157e308, 2.0**-44, 1e7, 1e-3, 9007199254740993.0]
    values = [v for v in values if math.isfinite(v) and (v == 0 or abs(v) >= 1e-307)]
    rows = spark.createDataFrame([(v,) for v in values], "x double").select("x", export.number_text(F.col("x")).alias("text")).collect()
    assert [r["text"] for r in rows if float(r["text"]) != r["x"]] == []
    assert [(r["text"], java_text(r["x"])) for r in rows if r["text"] != java_text(r["x"])] == []


def test_monthly_and_yearly_lines(spark):
    daily = spark.createDataFrame([("a", d(x), float(p), True, "x") for x, p in BASIC], DAILY_SCHEMA)
    lines = {r["date"]: r["line"] for r in export.monthly_lines(se.monthly_series(daily)).collect()}
    assert lines[d("2009-01-01")] == "1/1/2009,120.0,175.0,-31.428571428571427,0.0"
    simple = [("2007-02-02", 100), ("2008-01-01", 150), ("2009-01-01", 100)]
    yearly = spark.createDataFrame([("test", d(x), float(p), True, "x") for x, p in simple], DAILY_SCHEMA)
    ylines = {r["date"]: r["line"] for r in export.yearly_lines(se.yearly_series(yearly, 2007, 2100)).collect()}
    assert ylines[d("2007-02-02")] == "test-2/2007,100.0,0.0,0.0,none"
    assert ylines[d("2009-01-01")].endswith(",1-1-2008 --> 1-1-2009")


def test_export_writes_one_folder_per_asset_in_date_order(spark, scratch_dir):
    rows = [("a-1", d(x), float(p), True, "x") for x, p in BASIC] + [("b", d("2010-01-04"), 5.0, True, "x")]
    out = f"{scratch_dir}/lines"
    run_export_series(spark.createDataFrame(rows, DAILY_SCHEMA), out)
    assert sorted(n for n in os.listdir(out) if n.startswith("asset=")) == ["asset=a-1", "asset=b"]
    text = spark.read.text(f"{out}/asset=a-1").collect()
    assert [r["value"].split(",")[0] for r in text] == ["2/2/2007", "1/1/2008", "1/7/2008", "1/1/2009", "1/3/2009",
                                                       "1/5/2009", "1/1/2199"]


def test_backtest_job_writes_summary_and_years(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    summary = run_backtest(catalog.read_quotes(spark, data), catalog.read_holdings(spark, data),
                           catalog.BACKTEST_BEGIN, catalog.BACKTEST_END, f"{scratch_dir}/summary", f"{scratch_dir}/years")
    assert sorted(summary.collect()) == sorted(catalog.backtest(spark, data).collect())
    assert spark.read.parquet(f"{scratch_dir}/years").count() == catalog.portfolio_years(spark, data).count()


def test_monthly_series_job_partitions_by_asset(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    written = run_monthly_series(catalog.daily_prices(spark, data), f"{scratch_dir}/series", f"{scratch_dir}/report")
    assert written.count() == catalog.monthly_series(spark, data).count()
    assert any(n.startswith("asset=") for n in os.listdir(f"{scratch_dir}/series"))
    assert spark.read.parquet(f"{scratch_dir}/report").count() == catalog.worst_drawdown_report(spark, data).count()


def test_current_quotes_upsert_is_idempotent(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    quotes = catalog.read_quotes(spark, data)
    half = quotes.where("received_at < '2010-01-01'")
    table = f"{scratch_dir}/current"
    run_current_quotes(half, table)
    run_current_quotes(quotes, table)
    final = run_current_quotes(half, table)
    assert final.count() == catalog.current_quotes(spark, data).count()
    assert final.select("asset", "quoted_at", "received_at").exceptAll(
        catalog.current_quotes(spark, data).select("asset", "quoted_at", "received_at")
    ).count() == 0


def test_file_monthly_series_job(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    written = run_file_monthly_series(spark, f"{data}/price_files.parquet", f"{data}/price_lines.parquet",
                                      f"{scratch_dir}/series", f"{scratch_dir}/quarantine")
    assert written.count() == catalog.file_monthly_series(spark, data).count()
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == catalog.rejected_lines(spark, data).count()


def test_file_yearly_series_job(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    written = run_file_yearly_series(spark, f"{data}/price_files.parquet", f"{data}/price_lines.parquet",
                                     f"{scratch_dir}/yearly", f"{scratch_dir}/quarantine", 2000, 2019)
    assert sorted(written.collect()) == sorted(catalog.file_yearly_series(spark, data).select(*written.columns).collect())


def test_bucketed_daily_prices_need_no_shuffle_for_series(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    daily = run_daily_prices(catalog.read_quotes(spark, data), "daily_prices_bucketed", 4)
    series = se.monthly_series(daily)
    assert "Exchange" not in _plan(series)
    assert sorted(series.collect()) == sorted(catalog.monthly_series(spark, data).collect())


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(df) -> list[str]:
    """Window specs whose first argument is already an ordering: no partition key."""
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    specs = re.findall(r"windowspecdefinition\(([^,]*),", plan)
    return [s for s in specs if s.endswith((" ASC NULLS FIRST", " DESC NULLS LAST", " ASC NULLS LAST", " DESC NULLS FIRST"))]


@pytest.mark.parametrize("name", ["backtest", "monthly_series", "yearly_series", "score_allocations",
                                  "optimize_allocation", "ingest_price_files", "file_load_report"])
def test_plans_stay_in_the_jvm(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert not _unpartitioned_windows(getattr(catalog, name)(spark, os.path.join(data_root, "sf0.001")))


def test_year_filter_reaches_the_scan(spark, data_root):
    plan = _plan(catalog.filter_years(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date,2000-01-01)" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(catalog.daily_prices(spark, os.path.join(data_root, "sf0.001")))
    assert "volume" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exported_lines_read_back_to_the_same_series(spark, data_root, folder):
    import datetime as dt

    data = os.path.join(data_root, folder)
    series = {(r["asset"], r["date"]): r for r in catalog.monthly_series(spark, data).collect()}
    lines = export.export_series_job(spark, data).collect()
    assert len(lines) == len(series)

    def number(text):
        return None if text == "null" else float(text)

    for row in lines:
        day, price, peak, ret, ytd = row["line"].split(",")
        d_, m_, y_ = (int(x) for x in day.split("/"))
        assert dt.date(y_, m_, d_) == row["date"]
        want = series[(row["asset"], row["date"])]
        assert (number(price), number(peak), number(ret), number(ytd)) == (
            want["price"], want["peak"], want["return_pct"], want["ytd_pct"])
        assert all(len(x) <= 24 for x in (price, peak, ret, ytd))


def test_exported_yearly_lines_read_back(spark, data_root):
    import datetime as dt

    data = os.path.join(data_root, "sf0.01")
    series = {(r["asset"], r["date"]): r for r in catalog.yearly_series(spark, data).collect()}
    for row in export.export_yearly_series_job(spark, data).collect():
        head, price, ret, worst, episode = row["line"].rsplit(",", 4)
        want = series[(row["asset"], row["date"])]
        assert head == f"{row['asset']}-{row['date'].month}/{row['date'].year}"
        assert (float(price), float(ret), float(worst)) == (want["price"], want["return_pct"], want["worst_drawdown_pct"])
        if want["worst_trough_date"] is None:
            assert episode == "none"
        else:
            start, end = (dt.date(*reversed([int(x) for x in t.split("-")])) for t in episode.split(" --> "))
            assert (start, end) == (want["worst_peak_date"], want["worst_trough_date"])


def test_written_tables_keep_tickers_as_text(spark, scratch_dir):
    rows = [(asset, "stock", d(f"2020-0{m}-03"), 10.0 * m, True) for asset in ("0005", "5", "0700") for m in (1, 2, 3)]
    daily = spark.createDataFrame(rows, "asset string, asset_class string, date date, price double, price_valid boolean")
    written = run_monthly_series(daily, f"{scratch_dir}/series", f"{scratch_dir}/report")
    assert {r.asset for r in written.collect()} == {"0005", "5", "0700"}
    assert {r.asset for r in spark.read.parquet(f"{scratch_dir}/report").collect()} <= {"0005", "5", "0700"}
