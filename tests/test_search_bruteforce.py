"""Searches against a plain Python hill climb over the same tables.

The Python version recomputes the repeatable draws with the xxhash package
(the same 64-bit hash Spark's ``xxhash64`` uses, seed 42), shifts, scores
and climbs sequentially, one search at a time. Class totals come from
``yearly_series`` run separately for each search's years, not from the
range expansion the Spark job uses.
"""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
import xxhash
from pyspark.sql import functions as F

from peakline.operators import allocation as al
from peakline.operators import quotes as qt
from peakline.operators import series as se
from peakline.sources.tables import read_quotes, read_searches

CLASSES = ("stock", "bond", "other")


def spark_hash(*parts: tuple[int, int]) -> int:
    seed = 42
    for value, width in parts:
        seed = xxhash.xxh64(value.to_bytes(width, "little", signed=True), seed=seed).intdigest()
    return seed - (1 << 64) if seed >= (1 << 63) else seed


def draw(key: int, rnd: int, neighbour: int, i: int) -> float:
    return float(spark_hash((key, 8), (rnd, 4), (neighbour, 4), (i, 4)) % 2000)


def round9(x: float) -> float:
    return float(Decimal(repr(x)).quantize(Decimal("1e-9"), rounding=ROUND_HALF_UP))


def score(w: tuple[float, float, float], totals: dict) -> float | None:
    total = w[0] + w[1] + w[2]
    if total == 0:
        return None
    shares = [x / total for x in w]
    parts = [share * (totals.get(k, (None, None, None))[0] or 0.0) for k, share in zip(CLASSES, shares)]
    ret = (parts[0] + parts[1]) + parts[2]
    dds = []
    for k, share in zip(CLASSES, shares):
        _, hi, lo = totals.get(k, (None, None, None))
        extreme = hi if share >= 0 else lo
        dds.append(0.0 if extreme is None else share * extreme + 0.0)
    d = round9(dds[0] + dds[1] + dds[2])
    return ret + (-1_000_000.0 if d > 40 else -2.0 * d if d > 25 else -d)


def shift(w, n):
    s = max(0.0, w[0] + n[0] - n[1])
    b = max(0.0, w[1] + n[2] - n[3])
    return s, b, (w[0] + w[1] + w[2]) - s - b


def climb(search: dict, totals: dict, long_only: bool, max_rounds: int | None = None) -> dict:
    w = (search["w_stock"], search["w_bond"], search["w_other"])
    best = score(w, totals)
    start, goal, rounds = best, search["goal"], 0
    done = goal is not None and best > goal
    limit = search["max_rounds"] if max_rounds is None else max_rounds
    for r in range(1, limit + 1):
        if done:
            break
        pick_w, pick_s, pick_key = w, best, (round9(best), 0)
        for j in range(1, 4):
            cand = shift(w, [draw(search["draw_key"], r, j, i) for i in range(1, 5)])
            sc = score(cand, totals)
            if long_only and cand[2] < 0:
                sc = None
            if sc is not None and (round9(sc), -j) > pick_key:
                pick_w, pick_s, pick_key = cand, sc, (round9(sc), -j)
        w, best, rounds = pick_w, pick_s, r
        done = goal is not None and best > goal
    return {"w": w, "score": best, "start": start, "rounds": rounds, "reached": goal is not None and best > goal}


def class_totals_by_range(daily, searches) -> dict:
    out = {}
    for s in searches:
        key = (s["begin_year"], s["end_year"])
        if key not in out:
            rows = al.class_totals(se.yearly_series(daily, *key)).collect()
            out[key] = {r["asset_class"]: (r["sum_return_pct"], r["max_drawdown_pct"], r["min_drawdown_pct"])
                        for r in rows}
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_searches_match_a_sequential_climb(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    daily = qt.daily_prices(read_quotes(spark, data))
    searches = [r.asDict() for r in read_searches(spark, data).collect()]
    totals = class_totals_by_range(daily, searches)
    for long_only in (False, True):
        got = {r["search_id"]: r for r in al.optimize_allocation(daily, read_searches(spark, data), long_only).collect()}
        assert set(got) == {s["search_id"] for s in searches}
        for s in searches:
            want = climb(s, totals[(s["begin_year"], s["end_year"])], long_only)
            r = got[s["search_id"]]
            assert (r["w_stock"], r["w_bond"], r["w_other"]) == want["w"]
            assert r["score"] == pytest.approx(want["score"], rel=1e-12, abs=1e-9)
            assert r["start_score"] == pytest.approx(want["start"], rel=1e-12, abs=1e-9)
            assert (r["rounds_run"], r["reached_goal"]) == (want["rounds"], want["reached"])


def test_search_round_matches_one_sequential_round(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    daily = qt.daily_prices(read_quotes(spark, data))
    searches = [r.asDict() for r in read_searches(spark, data).collect()]
    totals = class_totals_by_range(daily, searches)
    got = {r["search_id"]: r for r in al.search_round(daily, read_searches(spark, data)).collect()}
    for s in searches:
        want = climb({**s, "goal": None}, totals[(s["begin_year"], s["end_year"])], False, max_rounds=1)
        r = got[s["search_id"]]
        assert (r["w_stock"], r["w_bond"], r["w_other"]) == want["w"]
        assert r["improved"] == (want["w"] != (s["w_stock"], s["w_bond"], s["w_other"]))


def test_neighbour_draws_match_the_hash(spark, data_root):
    cands = read_searches(spark, os.path.join(data_root, "sf0.01")).select(
        F.col("search_id").alias("chain"), F.lit(0).cast("long").alias("candidate"), "w_stock", "w_bond", "w_other"
    )
    for r in al.neighbour_allocations(cands).collect():
        src = cands.where(F.col("chain") == r["chain"]).collect()[0]
        n = [float(spark_hash((r["chain"], 8), (0, 8), (r["neighbour"], 4), (i, 4)) % 2000) for i in range(1, 5)]
        assert (r["w_stock"], r["w_bond"], r["w_other"]) == shift((src["w_stock"], src["w_bond"], src["w_other"]), n)
