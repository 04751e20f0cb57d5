"""Questions about portfolios as a whole: restated results, assets held together, own value.

Holdings meet the series of their assets by joins that spread popular assets and large
portfolios over tasks. What is summed is combined before it is shuffled; only one row
for each portfolio and month, or for each pair of assets, is moved after the join.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakline.operators.joins import spread_hot_keys
from peakline.operators.portfolio import capital_of_lots, in_backtest_range, stored_lots, with_capital
from peakline.operators.series import monthly_series, sample_monthly

STATES = ("first", "now")
#: Assets from which on a portfolio's pairs are made by several tasks.
LARGE_PORTFOLIO = 500


def backtest_restatements(
    states: DataFrame, holdings: DataFrame, begin: date, end: date, bounds: str = "years"
) -> DataFrame:
    """Each portfolio's backtest as first known and as known now, and how many prices differ.

    ``states`` comes from ``first_prices_then_and_now``. The columns ``first_...`` and
    ``now_...`` are those of ``backtest``, null where that state has no year-end row for the
    portfolio. ``n_changed_prices`` counts the pairs of asset and date in the range that only
    one state has or that have another price in each. Portfolios without a year-end
    row in either state are left out.
    """
    measures = ["price", "ytd_pct", "drawdown_pct"]
    series = monthly_series(states, begin=begin, keys=("asset", "state")).where(in_backtest_range(begin, end, bounds))
    # Both states side by side, so that holdings are joined once.
    rows = series.groupBy("asset", "date").agg(
        *[F.max(F.when(F.col("state") == s, F.col(c))).alias(f"{s}_{c}") for s in STATES for c in measures]
    )
    changed = F.when(~F.col("first_price").eqNullSafe(F.col("now_price")), 1)
    lots = stored_lots(holdings)
    held = spread_hot_keys(with_capital(lots), rows, "asset", ["portfolio"])
    months = held.groupBy("portfolio", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        *[F.sum(F.col(f"{s}_{c}") * F.col("capital")).alias(f"{s}_{c}") for s in STATES for c in measures[1:]],
        *[F.count(f"{s}_price").alias(f"{s}_rows") for s in STATES],
        F.count(changed).alias("n_changed"),
    )

    def over_years(state: str) -> list[Column]:
        """The backtest's sums over the year-end rows that a state has."""
        counts = (F.col("month") == 12) & (F.col(f"{state}_rows") > 0)
        year = F.when(counts, F.col("year"))
        return_pct, drawdown_pct = (F.when(counts, F.try_divide(F.col(f"{state}_{c}"), F.col("total_capital"))) for c in measures[1:])
        span = (F.max(year) - F.min(year)).cast("double")
        return [
            F.try_divide(F.sum(return_pct), span).alias(f"{state}_avg_yield_pct"),
            F.max(drawdown_pct).alias(f"{state}_worst_drawdown_pct"),
            F.nullif(F.count(year), F.lit(0)).alias(f"{state}_n_years"),
        ]

    totals = capital_of_lots(lots).select("portfolio", "total_capital")
    out = months.join(totals, "portfolio").groupBy("portfolio").agg(
        *over_years("first"), *over_years("now"), F.sum("n_changed").alias("n_changed_prices")
    )
    names = ["avg_yield_pct", "worst_drawdown_pct", "n_years"]
    return out.where("first_n_years IS NOT NULL OR now_n_years IS NOT NULL").select(
        "portfolio", *[f"{s}_{c}" for c in names for s in STATES], "n_changed_prices"
    )


def monthly_returns(daily: DataFrame) -> DataFrame:
    """Per asset: ``first_month`` (months since year 0) and ``returns``, one entry for each calendar month from then on.

    A month's return is that of its monthly price against the one of the calendar month
    before, in percent, and null unless both are there and above 0. The arrays are
    as long as the calendar at most.
    """
    points = sample_monthly(daily.select("asset", "date", "price")).withColumn("month", F.year("date") * 12 + F.month("date"))
    in_order = Window.partitionBy("asset").orderBy("month")
    before, after = F.lag(F.struct("month", "price")).over(in_order), F.lead("month").over(in_order)
    points = points.withColumns({"before": before, "after": after})
    known = (F.col("before.month") == F.col("month") - 1) & (F.col("before.price") > 0) & (F.col("price") > 0)
    change = F.when(known, (F.col("price") - F.col("before.price")) / F.col("before.price") * 100)
    # A month is followed by the empty ones up to the next price.
    gap = F.array_repeat(F.lit(None).cast("double"), F.coalesce(F.col("after") - F.col("month") - 1, F.lit(0)))
    runs = F.sort_array(F.collect_list(F.struct("month", F.concat(F.array(change), gap).alias("returns"))))
    return points.groupBy("asset").agg(F.min("month").alias("first_month"), F.flatten(runs["returns"]).alias("returns"))


def held_pairs(holdings: DataFrame) -> DataFrame:
    """Pairs of assets that some portfolio holds together, asset_a before asset_b, with the number of such portfolios."""
    held = with_capital(stored_lots(holdings)).select("portfolio", "asset")
    left, right = held.withColumnRenamed("asset", "asset_a"), held.withColumnRenamed("asset", "asset_b")
    pairs = spread_hot_keys(left, right, "portfolio", ["asset_a"], threshold=LARGE_PORTFOLIO)
    return pairs.where("asset_a < asset_b").groupBy("asset_a", "asset_b").agg(F.count(F.lit(1)).alias("n_portfolios"))


def held_pair_correlations(daily: DataFrame, holdings: DataFrame) -> DataFrame:
    """How closely the monthly returns of assets that are held together follow each other.

    ``n_months`` counts the months in which both assets have a return (see
    ``monthly_returns``), ``correlation`` is Pearson's over these months. It is null for
    fewer than two, and when an asset's returns are all equal to 9 decimals.
    """
    returns = monthly_returns(daily)

    def of(side: str) -> DataFrame:
        return returns.select(F.col("asset").alias(f"asset_{side}"), F.col("first_month").alias(f"from_{side}"), F.col("returns").alias(f"returns_{side}"))

    pairs = held_pairs(holdings).join(of("a"), "asset_a", "left").join(of("b"), "asset_b", "left")
    start = F.greatest("from_a", "from_b")
    a, b = (F.slice(f"returns_{s}", start - F.col(f"from_{s}") + 1, F.size(f"returns_{s}")) for s in "ab")
    # The pair's months stand in one row and are added up where they are unfolded.
    months = pairs.select("asset_a", "asset_b", "n_portfolios", F.explode_outer(F.arrays_zip(a.alias("a"), b.alias("b"))).alias("r"))
    both = F.col("r.a").isNotNull() & F.col("r.b").isNotNull()
    x, y = F.when(both, F.col("r.a")), F.when(both, F.col("r.b"))
    sums = months.select("asset_a", "asset_b", "n_portfolios", x.alias("x"), y.alias("y")).groupBy("asset_a", "asset_b").agg(
        F.max("n_portfolios").alias("n_portfolios"),
        F.count("x").alias("n_months"),
        F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")).alias("r"),
        *[(F.max(F.round(c, 9)) > F.min(F.round(c, 9))).alias(f"varies_{c}") for c in "xy"],
    )
    return sums.select("asset_a", "asset_b", "n_portfolios", "n_months", F.when(F.col("varies_x") & F.col("varies_y"), F.col("r")).alias("correlation"))


def portfolio_value_drawdown(daily: DataFrame, holdings: DataFrame) -> DataFrame:
    """Each portfolio's value and drawdown by month, next to the weighted mean of its assets' drawdowns.

    An asset is bought with its capital at its first price above 0 and kept; before that, and
    without prices, it is worth its capital. There is a row for each month in which a held
    asset has a monthly price. An asset's value only changes with its price, so a month's
    changes are added over the portfolio, and then over time: months without a price
    need no rows of their own.
    """
    series = monthly_series(daily).select("asset", "date", "price", "drawdown_pct")
    in_order = Window.partitionBy("asset").orderBy("date")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bought_at = F.first(F.when(F.col("price") > 0, F.col("price")), ignorenulls=True).over(so_far)
    worth = F.coalesce(F.col("price") / F.col("bought_at"), F.lit(1.0))
    series = series.withColumn("bought_at", bought_at).withColumn("worth", worth)
    series = series.withColumn("change", F.col("worth") - F.lag("worth", 1, 1.0).over(in_order))

    lots = stored_lots(holdings)
    held = spread_hot_keys(with_capital(lots), series.select("asset", "date", "change", "drawdown_pct"), "asset", ["portfolio"])
    months = held.groupBy("portfolio", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum(F.col("change") * F.col("capital")).alias("change"),
        F.sum(F.col("drawdown_pct") * F.col("capital")).alias("weighted_drawdown"),
    )
    run = Window.partitionBy("portfolio").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    months = months.join(capital_of_lots(lots).select("portfolio", "total_capital"), "portfolio")
    months = months.withColumn("value", F.col("total_capital") + F.sum("change").over(run))
    months = months.withColumn("peak", F.greatest(F.lit(0.0), F.max("value").over(run)))
    return months.select(
        "portfolio", "year", "month", "value", "peak",
        (F.try_divide(F.col("peak") - F.col("value"), F.col("peak")) * 100).alias("value_drawdown_pct"),
        F.try_divide(F.col("weighted_drawdown"), F.col("total_capital")).alias("mean_drawdown_pct"),
    )
