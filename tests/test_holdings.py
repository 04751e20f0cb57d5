"""Laws of the whole-portfolio questions on small made-up prices and holdings."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from helpers import close, rows_by
from peakline.operators import holdings as ho
from peakline.operators import portfolio as pf
from peakline.operators import quotes as qt

BEGIN, END = dt.date(2007, 1, 1), dt.date(2009, 1, 1)
KNOWN = dt.datetime(2010, 1, 1, tzinfo=dt.timezone.utc)
QUOTES = "asset string, date date, quoted_at timestamp, received_at timestamp, adj_close double, asset_class string"
HELD = "portfolio long, asset string, capital double"


def at(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, 17, 30, tzinfo=dt.timezone.utc)


def quotes(assets: str, seed: int = 1) -> list[tuple]:
    """A quote for each asset and month from 2006 to 2009, received on its day."""
    rng = random.Random(seed)
    days = [dt.date(y, m, 3) for y in range(2006, 2010) for m in range(1, 13)]
    return [(a, day, at(day), at(day), rng.uniform(50, 150), "stock") for a in assets for day in days]


HOLDINGS = [(1, "a", 100.0), (1, "b", 300.0), (2, "b", 50.0), (2, "none", 50.0), (3, "c", 10.0), (4, "none", 5.0)]


def restated(spark, rows):
    table = spark.createDataFrame(rows, QUOTES).repartition(3)
    states = qt.first_prices_then_and_now(table, KNOWN, every_day_of=BEGIN)
    return rows_by(ho.backtest_restatements(states, spark.createDataFrame(HOLDINGS, HELD), BEGIN, END), "portfolio")


def test_only_late_quotes_restate_a_backtest(spark):
    rows = quotes("ab")
    before = restated(spark, rows + rows[:20])
    plain = rows_by(pf.backtest(qt.first_prices(spark.createDataFrame(rows, QUOTES), every_day_of=BEGIN),
                                spark.createDataFrame(HOLDINGS, HELD), BEGIN, END), "portfolio")
    assert set(before) == set(plain) == {1, 2}
    for p, r in before.items():
        assert r["n_changed_prices"] == 0
        for c in ("avg_yield_pct", "worst_drawdown_pct", "n_years"):
            assert close(r[f"first_{c}"], plain[p][c]) and close(r[f"now_{c}"], plain[p][c])

    late = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
    december = dt.date(2008, 12, 3)
    # A correction of a's December price, and all of c's history, arrive after the results were first reported.
    after = restated(spark, [*rows, ("a", december, at(december), late, 1.0, "stock")] + [(*r[:3], late, *r[4:]) for r in quotes("c")])
    for p in (1, 2):
        assert all(close(after[p][c], before[p][c]) for c in before[p] if c.startswith("first_"))
    assert after[1]["n_changed_prices"] == 1 and after[1]["now_avg_yield_pct"] < before[1]["now_avg_yield_pct"]
    assert after[2]["n_changed_prices"] == 0
    assert after[3]["first_n_years"] is None and after[3]["now_n_years"] == 2 and after[3]["n_changed_prices"] == 24


def priced(spark, prices: dict[str, list]):
    """Daily prices from monthly lists that start in January 2000; None is a month without a price."""
    rows = [(a, dt.date(2000 + i // 12, i % 12 + 1, 5), float(p), True) for a, ps in prices.items() for i, p in enumerate(ps) if p is not None]
    return spark.createDataFrame(rows, "asset string, date date, price double, price_valid boolean")


def test_correlations_use_months_that_both_assets_have(spark):
    up = [100, 110, 99, 120, 90, 95]
    prices = {"a": up, "b": [7 * p for p in up], "c": [None, None, *up[2:]], "flat": [5] * 6, "gap": [1, None, 2, None, 3, 4], "zero": [1, 0, 2, 0, 3, 0]}
    held = [(1, a, 1.0) for a in [*prices, "none"]] + [(2, "a", 1.0), (2, "b", 2.0), (2, "b", 2.0), (3, "a", 1.0), (3, "c", None)]
    found = rows_by(ho.held_pair_correlations(priced(spark, prices), spark.createDataFrame(held, HELD)), "asset_a", "asset_b")
    assert len(found) == 21 and found["a", "b"]["n_portfolios"] == 2 and found["a", "c"]["n_portfolios"] == 1
    assert found["a", "b"]["n_months"] == 5 and found["a", "b"]["correlation"] == pytest.approx(1)
    assert found["a", "c"]["n_months"] == 3 and found["a", "c"]["correlation"] == pytest.approx(1)
    assert (found["a", "flat"]["n_months"], found["a", "flat"]["correlation"]) == (5, None)
    assert (found["a", "gap"]["n_months"], found["a", "gap"]["correlation"]) == (1, None)
    assert found["a", "zero"]["n_months"] == found["a", "none"]["n_months"] == 0


def test_pairs_of_a_large_portfolio_are_made_by_several_tasks(spark):
    n = 1500
    held = spark.range(n).select(F.lit(1).cast("long").alias("portfolio"), F.format_string("A%05d", "id").alias("asset"), F.lit(1.0).alias("capital"))
    held = held.unionByName(spark.createDataFrame([(2, "A00001", 1.0), (2, "A00002", 1.0)], HELD))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        left, right = held.select("portfolio", F.col("asset").alias("asset_a")), held.select("portfolio", F.col("asset").alias("asset_b"))
        made = ho.spread_hot_keys(left, right, "portfolio", ["asset_a"], threshold=ho.LARGE_PORTFOLIO)
        by_task = [r["count"] for r in made.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sum(by_task) == n * n + 4 and max(by_task) < n * n / 2
    pairs = ho.held_pairs(held).groupBy("n_portfolios").count().collect()
    assert {r["n_portfolios"]: r["count"] for r in pairs} == {1: n * (n - 1) // 2 - 1, 2: 1}


def test_portfolio_value_carries_prices_over_empty_months(spark):
    prices = {"a": [10, 20, None, 5, 40], "b": [None, 8, None, None, 4], "late": [0, 0, 2, 3, 0]}
    held = [(1, "a", 100.0), (2, "a", 100.0), (2, "b", 50.0), (2, "none", 7.0), (3, "late", 10.0), (4, "none", 1.0), (5, "a", 0.0)]
    found = rows_by(ho.portfolio_value_drawdown(priced(spark, prices), spark.createDataFrame(held, HELD)), "portfolio", "month")
    assert {p for p, _ in found} == {1, 2, 3, 5}
    assert [found[1, m]["value"] for m in (1, 2, 4, 5)] == pytest.approx([100, 200, 50, 400])
    assert [found[2, m]["value"] for m in (1, 2, 4, 5)] == pytest.approx([157, 257, 107, 432])
    assert [found[3, m]["value"] for m in range(1, 6)] == pytest.approx([10, 10, 10, 15, 0])
    for m in (1, 2, 4, 5):  # a portfolio of one asset has that asset's drawdown
        assert found[1, m]["value_drawdown_pct"] == pytest.approx(found[1, m]["mean_drawdown_pct"])
    assert found[2, 4]["value_drawdown_pct"] == pytest.approx((257 - 107) / 257 * 100)
    assert found[2, 4]["mean_drawdown_pct"] == pytest.approx(75 * 100 / 157)
    assert found[5, 2]["value_drawdown_pct"] is None and found[5, 2]["mean_drawdown_pct"] is None
