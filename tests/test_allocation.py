"""Allocation scoring, shifts, neighbours and hill-climbing searches."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import close, d, rows_by
from peakline.operators import allocation as al
from peakline.operators import series as se
from peakline.plans.search import run_optimize_allocation

DAILY_SCHEMA = "asset string, date date, price double, price_valid boolean, asset_class string"
CAND_SCHEMA = "chain long, candidate long, w_stock double, w_bond double, w_other double"
SEARCH_SCHEMA = ("search_id long, w_stock double, w_bond double, w_other double, begin_year int, end_year int, "
                 "goal double, max_rounds int, draw_key long")

# A volatile stock and a calm bond, each with history before the scored years.
STOCK = [("1990-01-01", 100), ("2007-01-01", 100), ("2008-01-01", 200), ("2009-01-01", 140)]
BOND = [("1990-01-01", 100), ("2007-01-01", 100), ("2008-01-01", 99), ("2009-01-01", 110)]


@pytest.fixture()
def two_assets(spark):
    rows = [("s", d(x), float(p), True, "Stock") for x, p in STOCK] + [("b", d(x), float(p), True, "BOND") for x, p in BOND]
    return spark.createDataFrame(rows, DAILY_SCHEMA)


def test_class_totals_and_scores(spark, two_assets):
    yearly = se.yearly_series(two_assets, 2000, 2100)
    totals = rows_by(al.class_totals(yearly), "asset_class")
    assert set(totals) == {"stock", "bond"}
    assert close(totals["stock"]["sum_return_pct"], 70.0) and close(totals["stock"]["max_drawdown_pct"], 30.0)
    cands = spark.createDataFrame(
        [(1, 0, 5000.0, 5000.0, 0.0), (1, 1, 1000.0, 9000.0, 0.0), (1, 2, 9000.0, 1000.0, 0.0), (1, 2, 9000.0, 1000.0, 0.0)],
        CAND_SCHEMA,
    )
    scored = rows_by(al.score_allocations(al.allocation_totals(yearly, cands)), "candidate")
    assert len(scored) == 3
    expect = {0: (40.055556, 15, 0.5, 24.555556), 1: (16.1, 3, 0.9, 12.2), 2: (64.011111, 27, 0.1, 9.811111)}
    for c, (ret, dds, ddb, score) in expect.items():
        r = scored[c]
        assert round(r["total_return_pct"], 6) == ret
        assert (round(r["dd_stock"], 6), round(r["dd_bond"], 6), r["dd_other"]) == (dds, ddb, 0.0)
        assert round(r["score"], 6) == score
    best = al.best_allocation(al.score_allocations(al.allocation_totals(yearly, cands))).collect()
    assert [r["candidate"] for r in best] == [0]


def test_grid_search_finds_the_known_best_split(spark, two_assets):
    yearly = se.yearly_series(two_assets, 2000, 2100)
    best = al.grid_search_allocations(yearly, al.weight_grid(spark)).collect()[0]
    assert (best["w_stock"], best["w_bond"], best["w_other"]) == (8200.0, 1800.0, 0.0)
    assert round(best["score"], 6) == 34.44 and best["n_splits"] == 5151
    bands = rows_by(al.allocation_band_counts(yearly, al.weight_grid(spark)), "band")
    assert set(bands) == {"linear", "double", "excluded"}
    assert sum(b["n_splits"] for b in bands.values()) == 5151


def test_penalty_edges(spark):
    rows = [(1, i, 1.0, 0.0, 0.0, 0.0, dd, 0.0, 0.0) for i, dd in enumerate([25.0, 25.5, 40.0, 40.5])]
    totals = spark.createDataFrame(
        rows, CAND_SCHEMA + ", total_return_pct double, dd_stock double, dd_bond double, dd_other double"
    )
    out = [r["score"] for r in al.score_allocations(totals).orderBy("candidate").collect()]
    assert out == [-25.0, -51.0, -80.0, -1_000_000.0]
    without = spark.createDataFrame([(1, 0, 1.0, 0.0, 0.0, 0.0, 20.0, 0.0, 30.0)], totals.schema)
    assert al.score_allocations(without, other_in_penalty=False).collect()[0]["score"] == -20.0
    assert al.score_allocations(without).collect()[0]["score"] == -1_000_000.0


def test_shift_examples(spark):
    cands = spark.createDataFrame(
        [(1, 0, 3333.0, 3333.0, 3334.0), (1, 1, 5000.0, 5000.0, 0.0), (1, 2, 100.0, 5000.0, 4900.0),
         (1, 3, None, 100.0, 200.0)],
        CAND_SCHEMA,
    )
    out = rows_by(al.shift_allocations(cands), "candidate", "draw_set")

    def w(r):
        return r["w_stock"], r["w_bond"], r["w_other"]

    assert w(out[(0, 1)]) == (3333.0, 3333.0, 3334.0)
    assert w(out[(0, 2)]) == (1333.0, 3433.0, 5234.0)
    assert w(out[(1, 3)]) == (6999.0, 6999.0, -3998.0)
    assert w(out[(2, 4)]) == (0.0, 5000.0, 5000.0)
    assert out[(3, 1)]["w_stock"] is None and out[(3, 1)]["w_other"] is None
    for r in out.values():
        if r["w_other"] is not None:
            assert r["w_stock"] + r["w_bond"] + r["w_other"] == pytest.approx(
                {0: 10000, 1: 10000, 2: 10000}[r["candidate"]]
            )


def test_neighbours_are_repeatable_and_keep_totals(spark):
    cands = spark.createDataFrame([(7, 0, 3333.0, 3333.0, 3334.0), (7, 1, 0.0, 0.0, 10000.0)], CAND_SCHEMA)
    one = al.neighbour_allocations(cands).orderBy("candidate", "neighbour").collect()
    two = al.neighbour_allocations(cands.repartition(3)).orderBy("candidate", "neighbour").collect()
    assert one == two and len(one) == 6
    start = {0: (3333.0, 3333.0), 1: (0.0, 0.0)}
    for r in one:
        assert r["w_stock"] + r["w_bond"] + r["w_other"] == pytest.approx(10000)
        s0, b0 = start[r["candidate"]]
        assert 0 <= r["w_stock"] and abs(r["w_stock"] - s0) <= 1999
        assert 0 <= r["w_bond"] and abs(r["w_bond"] - b0) <= 1999


def test_apply_allocations_example(spark):
    rows = [("v", d("2007-02-02"), 100.0, True, "stock"), ("v", d("2008-01-01"), 150.0, True, "stock")]
    yearly = se.yearly_series(spark.createDataFrame(rows, DAILY_SCHEMA), 2000, 2100)
    cands = spark.createDataFrame([(1, 0, 3333.0, 3333.0, 3334.0), (1, 1, None, 1.0, 1.0)], CAND_SCHEMA)
    out = al.apply_allocations(yearly, cands).orderBy("date").collect()
    assert len(out) == 2
    assert out[1]["weighted_drawdown"] == 0.0 and close(out[1]["weighted_return"], 16.665)


def test_apply_allocations_copies_no_candidate_before_the_join(spark, two_assets):
    yearly = se.yearly_series(two_assets, 2000, 2100)
    cands = spark.range(3000).selectExpr("id AS chain", "id % 7 AS candidate", "1000.0D + id AS w_stock", "2000.0D AS w_bond", "1.0D AS w_other")
    out = al.apply_allocations(yearly, cands, salts=50)
    assert "Generate" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert out.count() == out.select("chain", "asset", "date").distinct().count() == 3000 * yearly.count()


def test_allocation_totals_equal_row_level_sums(spark, two_assets):
    yearly = se.yearly_series(two_assets, 2000, 2100)
    cands = spark.createDataFrame([(1, 0, 2500.0, 8000.0, -500.0), (1, 1, 0.0, 0.0, 0.0)], CAND_SCHEMA)
    totals = rows_by(al.allocation_totals(yearly, cands), "candidate")
    rows = al.apply_allocations(yearly, cands)
    direct = rows.groupBy("candidate").agg(
        F.sum("weighted_return").alias("r"),
        F.max(F.when(F.col("asset_class") == "stock", F.col("weighted_drawdown"))).alias("s"),
    ).collect()
    assert len(direct) == 1
    assert close(totals[0]["total_return_pct"], direct[0]["r"]) and close(totals[0]["dd_stock"], direct[0]["s"])
    assert totals[0]["dd_other"] == 0.0
    assert totals[1]["total_return_pct"] is None and totals[1]["dd_stock"] is None


def _searches(spark):
    return spark.createDataFrame(
        [(1, 5000.0, 5000.0, 0.0, 2000, 2100, 34.0, 40, 11), (2, 5000.0, 5000.0, 0.0, 2000, 2100, None, 5, 12),
         (3, 9000.0, 1000.0, 0.0, 2000, 2100, -100.0, 10, 13), (4, 3000.0, 3000.0, 4000.0, 2008, 2009, 50.0, 3, 14)],
        SEARCH_SCHEMA,
    )


def test_search_laws(spark, two_assets):
    searches = _searches(spark)
    out = rows_by(al.optimize_allocation(two_assets, searches), "search_id")
    for r in out.values():
        assert r["score"] >= r["start_score"] - 1e-9
        assert r["w_stock"] >= 0 and r["w_bond"] >= 0
        assert r["w_stock"] + r["w_bond"] + r["w_other"] == pytest.approx(10000)
    assert out[3]["rounds_run"] == 0 and out[3]["reached_goal"]
    assert out[2]["rounds_run"] == 5 and not out[2]["reached_goal"]
    assert out[1]["reached_goal"] == (out[1]["score"] > 34.0)
    if not out[1]["reached_goal"]:
        assert out[1]["rounds_run"] == 40
    long_only = al.optimize_allocation(two_assets, searches, long_only=True).collect()
    assert all(r["w_other"] >= 0 for r in long_only)


def test_search_round_is_the_first_round(spark, two_assets):
    searches = _searches(spark).withColumn("max_rounds", F.lit(1)).withColumn("goal", F.lit(None).cast("double"))
    one = rows_by(al.search_round(two_assets, searches), "search_id")
    full = rows_by(al.optimize_allocation(two_assets, searches), "search_id")
    for k, r in one.items():
        assert (r["w_stock"], r["w_bond"], r["score"]) == (full[k]["w_stock"], full[k]["w_bond"], full[k]["score"])
        assert r["improved"] == (round(r["score"], 9) > round(r["start_score"], 9))


def test_persisted_search_equals_fold_and_resumes(spark, two_assets, scratch_dir):
    # A few rounds per search are enough to stop in the middle and resume.
    searches = _searches(spark).withColumn("max_rounds", F.least(F.col("max_rounds"), F.lit(6)))
    fold = sorted(al.optimize_allocation(two_assets, searches).collect())
    quotes = two_assets.select(
        "asset", "asset_class", "date", *[F.col("price").alias(c) for c in ("open", "high", "low", "close", "adj_close")],
        F.lit(None).cast("long").alias("volume"),
        F.to_timestamp(F.concat(F.col("date").cast("string"), F.lit(" 17:30:00"))).alias("quoted_at"),
        F.to_timestamp(F.concat(F.col("date").cast("string"), F.lit(" 19:00:00"))).alias("received_at"),
    )
    state = f"{scratch_dir}/search"
    partial = rows_by(run_optimize_allocation(spark, quotes, searches, state_dir=state, stop_after=2), "search_id")
    assert max(r["rounds_run"] for r in partial.values()) <= 2
    resumed = sorted(run_optimize_allocation(spark, quotes, searches, state_dir=state).collect())
    assert resumed == fold
    again = sorted(run_optimize_allocation(spark, quotes, searches, state_dir=state).collect())
    assert again == fold
    # Another search in the same folder does not pick up this one's state.
    other = searches.withColumn("search_id", F.col("search_id") + 100)
    found = run_optimize_allocation(spark, quotes, other, state_dir=state, stop_after=1)
    assert {r.search_id for r in found.collect()} == {r.search_id for r in other.collect()}


def test_later_prices_change_no_earlier_split(spark):
    import random

    rng = random.Random(4)
    # Made-up yearly prices of three classes from 1998 to 2010; the second table differs from 2006 on.
    rows = [(f"{k}{i}", dt.date(y, 1, 3), k, rng.uniform(90, 110), True) for k in ("stock", "bond", "gold") for i in range(3) for y in range(1998, 2011)]
    changed = [(a, day, k, price * (1 if day.year < 2006 else rng.uniform(0.5, 2)), ok) for a, day, k, price, ok in rows]
    schema = "asset string, date date, asset_class string, price double, price_valid boolean"
    first, second = (
        {r["year"]: r for r in al.walk_forward_allocation(spark.createDataFrame(table, schema), 2000, 2002, 2012).collect()}
        for table in (rows, changed)
    )
    assert sorted(first) == list(range(2002, 2013))
    for year, row in first.items():
        assert row["w_stock"] + row["w_bond"] + row["w_other"] == 10_000 and min(row["w_stock"], row["w_bond"], row["w_other"]) >= 0
        same = (row["w_stock"], row["w_bond"], row["score"]) == (second[year]["w_stock"], second[year]["w_bond"], second[year]["score"])
        assert same or year > 2006
    assert first[2006]["next_return_pct"] != second[2006]["next_return_pct"]
    assert (first[2012]["next_return_pct"], first[2012]["start_return_pct"]) == (0, 0)
    daily = spark.createDataFrame(rows, schema)
    best = al.grid_search_allocations(se.yearly_series(daily, 2000, 2004), al.weight_grid(spark)).collect()[0]
    assert (best["w_stock"], best["w_bond"]) == (first[2005]["w_stock"], first[2005]["w_bond"]) and abs(best["score"] - first[2005]["score"]) < 1e-9
