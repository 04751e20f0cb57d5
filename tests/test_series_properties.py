"""Series windows against a plain sequential implementation, on generated histories.

The sequential version walks each history row by row, the way a single
machine would; the Spark version must agree on every row, whatever the row
order or partitioning of the input.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from helpers import close
from peakline.operators import series as se

DAILY_SCHEMA = "asset string, date date, price double, price_valid boolean, asset_class string"


def sequential(prices: list[float], days: list[dt.date]) -> list[dict]:
    out, peak, peak_date, prev, last_r, last_y, base = [], 0.0, None, None, 0.0, 0.0, None
    worst = None
    for i, (p, day) in enumerate(zip(prices, days)):
        if p > peak:
            peak, peak_date = p, day
        if i == 0 or days[i - 1].year != day.year:
            base = p
        if prev is not None and prev != 0:
            last_r = (p - prev) / prev * 100
        if base != 0:
            last_y = (p - base) / base * 100
        drop = peak - p
        pct = drop / peak * 100 if peak != 0 else None
        if drop > 0 and (worst is None or drop > worst[0]):
            worst = (drop, pct, peak_date, day)
        out.append({
            "peak": peak, "peak_date": peak_date, "return_pct": last_r, "ytd_pct": last_y, "drop": drop,
            "drawdown_pct": pct, "worst_drop": worst[0] if worst else 0.0,
            "worst_drawdown_pct": worst[1] if worst else 0.0,
            "worst_peak_date": worst[2] if worst else None, "worst_trough_date": worst[3] if worst else None,
        })
        prev = p
    return out


histories = st.lists(
    st.tuples(st.integers(1, 120), st.sampled_from([0.0, -5.0, 10.0, 10.0, 25.5, 100.0, 101.0, 250.0])),
    min_size=1, max_size=25,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(a=histories, b=histories)
def test_measures_match_the_sequential_walk(spark, a, b):
    rows, expected = [], {}
    for asset, hist in (("a", a), ("b", b)):
        day, days, prices = dt.date(2000, 1, 3), [], []
        for gap, price in hist:
            day = day + dt.timedelta(days=gap)
            days.append(day)
            prices.append(price)
        for got_day, want in zip(days, sequential(prices, days)):
            expected[(asset, got_day)] = want
        rows += [(asset, dd, p, True, "stock") for dd, p in zip(days, prices)]
    df = spark.createDataFrame(list(reversed(rows)), DAILY_SCHEMA).repartition(3)
    got = {(r["asset"], r["date"]): r.asDict() for r in se.measure(df).collect()}
    assert set(got) == set(expected)
    for key, want in expected.items():
        for col, value in want.items():
            assert close(got[key][col], value), (key, col, got[key][col], value)
