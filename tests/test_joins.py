"""Joins that spread hot keys give the same rows as a plain join."""

from __future__ import annotations

from peakline.operators.joins import hot_keys, spread_hot_keys


def test_spread_join_equals_plain_join(spark):
    # One hot asset held by 40 portfolios, one cold asset, one asset without series rows.
    held = spark.createDataFrame(
        [(p, "hot", float(p)) for p in range(40)] + [(1, "cold", 5.0), (2, "none", 1.0)],
        "portfolio long, asset string, capital double",
    )
    rows = spark.createDataFrame(
        [("hot", m, float(m)) for m in range(1, 13)] + [("cold", 1, 2.0)], "asset string, month int, value double"
    )
    assert [r["asset"] for r in hot_keys(held, "asset", 10, most=3).collect()] == ["hot"]
    assert [r["asset"] for r in hot_keys(held, "asset", 0, most=2).collect()] == ["hot", "cold"]
    spread = spread_hot_keys(held, rows, "asset", ["portfolio"], threshold=10, salts=4)
    plain = held.join(rows, "asset")
    assert sorted(spread.select(*plain.columns).collect()) == sorted(plain.collect())
    assert spread.count() == 40 * 12 + 1
