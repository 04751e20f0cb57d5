"""Per-asset time-series operators: sampling, peaks, returns and drawdowns.

Every measure is a window over ``partitionBy(asset).orderBy(date)`` with a
running frame, so one shuffle on the asset key and one sort serve all of
them; stacked windows with the same spec reuse that ordering. The input is
``daily_prices``, which holds at most one row per asset and calendar day, so
a window partition never grows beyond the length of the calendar however many
raw quotes a hot asset has.

Sampling comes first and the measures run over the sampled rows only, so a
peak or trough between samples is not seen. Extra partition keys (``keys``)
let the same measures run over several independent copies of a series, for
instance one per backtest year range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peakline.functions.prices import classify_label, pct_change

ASSET = ("asset",)

SERIES_COLUMNS = [
    "asset",
    "date",
    "price",
    "peak",
    "peak_date",
    "return_pct",
    "ytd_pct",
    "drop",
    "drawdown_pct",
    "worst_drop",
    "worst_drawdown_pct",
    "worst_peak_date",
    "worst_trough_date",
]


def _ordered(keys: Sequence[str]):
    return Window.partitionBy(*keys).orderBy("date")


def _so_far(keys: Sequence[str]):
    return _ordered(keys).rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _days(c: Column) -> Column:
    return F.unix_date(c)


def _carry_forward(value: Column, keys: Sequence[str]) -> Column:
    """The last non-null ``value`` so far, 0.0 before there is one."""
    return F.coalesce(F.last(value, ignorenulls=True).over(_so_far(keys)), F.lit(0.0))


# --------------------------------------------------------------------------- sampling


def _keep_where(df: DataFrame, keep: Column) -> DataFrame:
    """Filter on a condition that holds a window function."""
    return df.withColumn("_keep", keep).where(F.col("_keep")).drop("_keep")


def sample_monthly(daily: DataFrame, begin: date | None = None, keys: Sequence[str] = ASSET) -> DataFrame:
    """Keep roughly one row per month by the month-number rule.

    A row is kept when it is the asset's first row, when its month number
    differs from the previous row's (kept or not), or when it falls in the
    year and month of ``begin``, where every row is kept. Months compare by
    number only, so a January directly after an earlier year's January is
    dropped.
    """
    prev_month = F.lag(F.month("date")).over(_ordered(keys))
    keep = prev_month.isNull() | (F.month("date") != prev_month)
    if begin is not None:
        keep = keep | ((F.year("date") == begin.year) & (F.month("date") == begin.month))
    return _keep_where(daily, keep)


def sample_monthly_calendar(daily: DataFrame, keys: Sequence[str] = ASSET) -> DataFrame:
    """Exactly one row per asset and calendar month: the month's first row."""
    prev = F.lag("date").over(_ordered(keys))
    keep = prev.isNull() | (F.trunc(prev, "month") != F.trunc(F.col("date"), "month"))
    return _keep_where(daily, keep)


def sample_yearly(daily: DataFrame, keys: Sequence[str] = ASSET) -> DataFrame:
    """One row per asset and calendar year: its first row, whatever the month."""
    prev = F.lag("date").over(_ordered(keys))
    return _keep_where(daily, prev.isNull() | (F.year(prev) != F.year("date")))


# --------------------------------------------------------------------------- measures


def with_running_peak(df: DataFrame, keys: Sequence[str] = ASSET) -> DataFrame:
    """Add ``peak`` (greatest of 0 and every price so far) and ``peak_date``.

    ``peak_date`` is the earliest date whose price equals the peak, null
    while the peak is 0. One running max over ``(price, -day)`` gives both:
    the highest price wins, and the earliest date wins among equal prices.
    """
    best = F.max(F.struct(F.col("price").alias("p"), (-_days(F.col("date"))).alias("d"))).over(_so_far(keys))
    return (
        df.withColumn("_best", best)
        .withColumn("peak", F.greatest(F.lit(0.0), F.col("_best.p")))
        .withColumn(
            "peak_date",
            F.when(F.col("_best.p") > 0, F.date_from_unix_date(-F.col("_best.d"))),
        )
        .drop("_best")
    )


def with_period_return(df: DataFrame, keys: Sequence[str] = ASSET) -> DataFrame:
    """Add ``return_pct`` against the previous row; 0.0 on the first row.

    Over a zero previous price the last return is carried forward.
    """
    prev = F.lag("price").over(_ordered(keys))
    return df.withColumn("_r", pct_change(F.col("price"), prev)).withColumn(
        "return_pct", _carry_forward(F.col("_r"), keys)
    ).drop("_r")


def with_ytd_return(df: DataFrame, keys: Sequence[str] = ASSET) -> DataFrame:
    """Add ``ytd_pct`` against the first price of the same calendar year.

    Over a zero base the previous row's value is carried, even across a year
    boundary, and 0.0 before the first defined value. The base is found on
    the asset's own ordering (a year starts where the previous row's year
    differs), so no second sort by year is needed.
    """
    prev = F.lag("date").over(_ordered(keys))
    year_start = prev.isNull() | (F.year(prev) != F.year("date"))
    base = F.last(F.when(F.col("_ys"), F.col("price")), ignorenulls=True).over(_so_far(keys))
    return (
        df.withColumn("_ys", year_start)
        .withColumn("_base", base)
        .withColumn("_y", pct_change(F.col("price"), F.col("_base")))
        .withColumn("ytd_pct", _carry_forward(F.col("_y"), keys))
        .drop("_ys", "_base", "_y")
    )


def with_drawdown(df: DataFrame) -> DataFrame:
    """Add ``drop = peak - price`` and ``drawdown_pct = drop / peak * 100``.

    Losses are positive; ``drawdown_pct`` is null while the peak is 0.
    """
    return df.withColumn("drop", F.col("peak") - F.col("price")).withColumn(
        "drawdown_pct", F.try_divide(F.col("drop"), F.col("peak")) * F.lit(100.0)
    )


def _worst_entry(rank_by: str):
    """What a row offers as the worst episode: a struct ordered by the ranking
    measure, then by the earlier date; null for rows that cannot compete."""
    lost = F.col("drop") > 0
    fields = [(-_days(F.col("date"))).alias("d"), F.col("drop").alias("x"), F.col("drawdown_pct").alias("pct"),
              F.col("peak_date").alias("pd"), F.col("date").alias("td")]
    if rank_by == "drop":
        return F.when(lost, F.struct(F.col("drop").alias("k"), *fields))
    if rank_by == "pct":
        return F.when(lost & F.col("drawdown_pct").isNotNull(), F.struct(F.col("drawdown_pct").alias("k"), *fields))
    raise ValueError(f"rank_by must be 'drop' or 'pct', not {rank_by!r}")


def with_running_worst(df: DataFrame, keys: Sequence[str] = ASSET, rank_by: str = "drop") -> DataFrame:
    """Add the worst drawdown episode so far.

    ``rank_by="drop"`` picks the largest money drop (the reported percentage
    may then fall over time); ``rank_by="pct"`` picks the largest percentage,
    the usual maximum drawdown. Only rows with ``drop > 0`` compete, and the
    earliest wins ties. Before any loss the episode is 0.0, 0.0, null, null.
    """
    entry = _worst_entry(rank_by)
    return (
        df.withColumn("_w", F.max(entry).over(_so_far(keys)))
        .withColumn("worst_drop", F.coalesce(F.col("_w.x"), F.lit(0.0)))
        .withColumn("worst_drawdown_pct", F.when(F.col("_w").isNull(), F.lit(0.0)).otherwise(F.col("_w.pct")))
        .withColumn("worst_peak_date", F.col("_w.pd"))
        .withColumn("worst_trough_date", F.col("_w.td"))
        .drop("_w")
    )


def measure(sampled: DataFrame, keys: Sequence[str] = ASSET, rank_by: str = "drop", ytd: bool = True) -> DataFrame:
    """All series measures over already-sampled rows, in one ordered pass.

    The same quantities as ``with_running_peak``, ``with_period_return``,
    ``with_ytd_return``, ``with_drawdown`` and ``with_running_worst`` applied
    in turn, grouped into a few projections (window functions of one stage
    share one window operator) so the plan stays small.
    """
    run, ordered = _so_far(keys), _ordered(keys)
    out = sampled.withColumns({
        "_best": F.max(F.struct(F.col("price").alias("p"), (-_days(F.col("date"))).alias("d"))).over(run),
        "_prev": F.lag("price").over(ordered),
        "_prev_date": F.lag("date").over(ordered),
    })
    out = out.withColumns({
        "peak": F.greatest(F.lit(0.0), F.col("_best.p")),
        "peak_date": F.when(F.col("_best.p") > 0, F.date_from_unix_date(-F.col("_best.d"))),
        "_r": pct_change(F.col("price"), F.col("_prev")),
        "_ys": F.col("_prev_date").isNull() | (F.year("_prev_date") != F.year("date")),
    })
    stage = {"return_pct": _carry_forward(F.col("_r"), keys)}
    if ytd:
        stage["_base"] = F.last(F.when(F.col("_ys"), F.col("price")), ignorenulls=True).over(run)
    out = out.withColumns(stage)
    stage = {"drop": F.col("peak") - F.col("price"),
             "drawdown_pct": F.try_divide(F.col("peak") - F.col("price"), F.col("peak")) * F.lit(100.0)}
    if ytd:
        stage["_y"] = pct_change(F.col("price"), F.col("_base"))
    out = out.withColumns(stage)
    stage = {"_w": F.max(_worst_entry(rank_by)).over(run)}
    if ytd:
        stage["ytd_pct"] = _carry_forward(F.col("_y"), keys)
    out = out.withColumns(stage)
    out = out.withColumns({
        "worst_drop": F.coalesce(F.col("_w.x"), F.lit(0.0)),
        "worst_drawdown_pct": F.when(F.col("_w").isNull(), F.lit(0.0)).otherwise(F.col("_w.pct")),
        "worst_peak_date": F.col("_w.pd"),
        "worst_trough_date": F.col("_w.td"),
    })
    return out.drop("_best", "_prev", "_prev_date", "_r", "_ys", "_base", "_y", "_w")


# --------------------------------------------------------------------------- whole series


def on_bad_prices(daily: DataFrame, on_bad: str = "zero") -> DataFrame:
    """Apply a policy to rows whose price was invalid (``price_valid`` false).

    ``"zero"`` keeps them at 0.0 (a total loss), ``"drop"`` removes them, and
    ``"error"`` fails the job at the first such row.
    """
    if on_bad == "zero":
        return daily
    if on_bad == "drop":
        return daily.where(F.col("price_valid"))
    if on_bad == "error":
        check = F.when(
            ~F.col("price_valid"),
            F.raise_error(F.concat(F.lit("bad price for "), F.col("asset"), F.lit(" on "), F.col("date").cast("string"))),
        )
        return daily.where(check.isNull())
    raise ValueError(f"on_bad must be 'zero', 'drop' or 'error', not {on_bad!r}")


def monthly_series(
    daily: DataFrame,
    begin: date | None = None,
    calendar: bool = False,
    drop_bad: bool = False,
    rank_by: str = "drop",
    on_bad: str = "zero",
    with_class: bool = False,
    keys: Sequence[str] = ASSET,
) -> DataFrame:
    """Daily prices to monthly points with peak, returns, drawdown and worst episode.

    ``begin`` keeps every row of its year and month (the backtest's start);
    ``calendar=True`` samples exactly one row per calendar month instead of
    the month-number rule; ``drop_bad=True`` (or ``on_bad="drop"``) removes
    invalid prices before sampling instead of reading them as a total loss,
    and ``on_bad="error"`` fails on the first invalid price. ``with_class``
    adds ``asset_class``, the stock / bond / other class of the row's label. With more
    ``keys`` than the asset, each of their values has a series of its own.
    """
    more = [k for k in keys if k != "asset"]
    extra = [classify_label(F.col("asset_class")).alias("asset_class")] if with_class else []
    rows = on_bad_prices(daily.select(*keys, "date", "price", "price_valid", *extra), "drop" if drop_bad else on_bad)
    sampled = sample_monthly_calendar(rows, keys) if calendar else sample_monthly(rows, begin, keys)
    measured = measure(sampled.drop("price_valid"), keys, rank_by)
    return measured.select(*more, *SERIES_COLUMNS, *(["asset_class"] if with_class else []))


YEARLY_COLUMNS = [
    "asset",
    "asset_class",
    "date",
    "price",
    "peak",
    "return_pct",
    "drawdown_pct",
    "worst_drop",
    "worst_drawdown_pct",
    "worst_peak_date",
    "worst_trough_date",
]


def yearly_points(daily: DataFrame, keys: Sequence[str] = ASSET) -> DataFrame:
    """First row of each asset and calendar year, with its class."""
    rows = daily.select(*keys, "date", "price", classify_label(F.col("asset_class")).alias("asset_class"))
    return sample_yearly(rows, keys)


def yearly_series(daily: DataFrame, begin_year: int, end_year: int, on_bad: str = "zero") -> DataFrame:
    """Daily prices within ``[begin_year, end_year]`` to yearly points.

    The year range applies before any measure, so earlier history sets no
    peak. Measures: peak, return against the previous yearly row, drawdown
    and the worst episode by money drop. ``on_bad`` is the bad-price policy
    of ``on_bad_prices``, applied before sampling.
    """
    from peakline.operators.quotes import filter_years

    rows = filter_years(daily, begin_year, end_year)
    if on_bad != "zero":
        rows = on_bad_prices(rows, on_bad)
    points = yearly_points(rows)
    return measure(points, ytd=False).select(*YEARLY_COLUMNS)


# --------------------------------------------------------------------------- reports


def worst_drawdown_report(series: DataFrame, rank_by: str = "drop") -> DataFrame:
    """One row per asset with its worst episode over the whole series.

    Recomputed as a grouped max over the rows (the same ordering struct the
    running window uses), which aggregates partially before the shuffle.
    """
    entry = _worst_entry(rank_by)
    return series.groupBy("asset").agg(F.max(entry).alias("w")).select(
        "asset",
        F.coalesce(F.col("w.x"), F.lit(0.0)).alias("worst_drop"),
        F.when(F.col("w").isNull(), F.lit(0.0)).otherwise(F.col("w.pct")).alias("worst_drawdown_pct"),
        F.col("w.pd").alias("worst_peak_date"),
        F.col("w.td").alias("worst_trough_date"),
    )


def asset_risk_report(series: DataFrame) -> DataFrame:
    """Per asset: return over the history, final peak and worst episode by money drop."""
    first = F.min(F.struct("date", "price")).alias("first")
    last = F.max(F.struct("date", "price", "peak", "peak_date", "worst_drop", "worst_drawdown_pct",
                          "worst_peak_date", "worst_trough_date")).alias("last")
    agg = series.groupBy("asset").agg(first, last, F.count(F.lit(1)).alias("n_points"))
    return agg.select(
        "asset",
        F.col("first.date").alias("first_date"),
        F.col("last.date").alias("last_date"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        pct_change(F.col("last.price"), F.col("first.price")).alias("total_return_pct"),
        F.col("last.peak").alias("peak"),
        F.col("last.peak_date").alias("peak_date"),
        F.col("last.worst_drop").alias("worst_drop"),
        F.col("last.worst_drawdown_pct").alias("worst_drawdown_pct"),
        F.col("last.worst_peak_date").alias("worst_peak_date"),
        F.col("last.worst_trough_date").alias("worst_trough_date"),
        "n_points",
    )


def asset_yearly_returns(daily: DataFrame) -> DataFrame:
    """Per asset and calendar year: first and last price, the year's return and trading days.

    ``return_pct`` runs from the year's first to its last daily price (null
    when the first price is 0). One grouped aggregate; the first and last
    rows come from min and max over (date, price) structs.
    """
    agg = daily.groupBy("asset", F.year("date").alias("year")).agg(
        F.min(F.struct("date", "price")).alias("first"),
        F.max(F.struct("date", "price")).alias("last"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return agg.select(
        "asset",
        "year",
        F.col("first.date").alias("first_date"),
        F.col("last.date").alias("last_date"),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("last_price"),
        pct_change(F.col("last.price"), F.col("first.price")).alias("return_pct"),
        "n_days",
    )


def loss_recoveries(daily: DataFrame) -> DataFrame:
    """Every loss of every asset: its depth, and how long it took to reach the old peak again.

    Only prices above 0 count. A loss is a run of rows priced below their peak. Its
    ``recovery_date`` is that of the row that ends it, null if there is none yet;
    ``days_under`` then runs to the asset's last row.
    """
    rows = with_running_peak(daily.where(F.col("price") > 0).select("asset", "date", "price"))
    rows = rows.withColumn("under", F.col("price") < F.col("peak"))
    # Rows at the peak before this one: equal for all rows of a loss and for the row that ends it.
    earlier = _ordered(ASSET).rowsBetween(Window.unboundedPreceding, -1)
    run = F.count(F.when(~F.col("under"), 1)).over(earlier)
    loss = rows.withColumn("run", run).groupBy("asset", "run").agg(
        F.min(F.when(F.col("under"), F.col("date"))).alias("start_date"),
        F.min(F.when(F.col("under"), F.struct("price", "date", "peak", "peak_date"))).alias("trough"),
        F.max(F.when(~F.col("under"), F.col("date"))).alias("recovery_date"),
        F.max("date").alias("last_date"),
    )
    return loss.where(F.col("start_date").isNotNull()).select(
        "asset",
        "start_date",
        F.col("trough.peak").alias("peak"),
        F.col("trough.peak_date").alias("peak_date"),
        F.col("trough.date").alias("trough_date"),
        F.col("trough.price").alias("trough_price"),
        ((F.col("trough.peak") - F.col("trough.price")) / F.col("trough.peak") * 100).alias("drawdown_pct"),
        "recovery_date",
        F.date_diff("last_date", "start_date").alias("days_under"),
    )
