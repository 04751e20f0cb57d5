"""Allocation scoring and search over stock / bond / other splits.

The yearly series is reduced once to per-class totals (at most three rows,
or three per year range for searches). Scoring a candidate is then a row
expression over its weights and those totals: the cost is rows + candidates
instead of rows x candidates, and many candidates, chains and searches are
scored in the same plan.

Searches are hill climbs. Each round draws three neighbours of the incumbent
from a hash of the search's draw key, the round and the neighbour number,
scores them and keeps a strictly better one. The whole climb of one search
is a fold over its rounds (``aggregate`` over ``sequence(1, max_rounds)``),
evaluated JVM-side per search row; the persisted round-by-round runner in
``peakline.plans.search`` applies the very same step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakline.functions.prices import CLASSES
from peakline.functions.scoring import (
    FIXED_DRAW_SETS,
    NEIGHBOURS,
    allocation_measures,
    draw,
    has_measures,
    penalised_score,
    penalty_band,
    rank_key,
    shift,
)

WEIGHTS = ["w_stock", "w_bond", "w_other"]
SCORE_COLUMNS = [
    "chain",
    "candidate",
    "w_stock",
    "w_bond",
    "w_other",
    "total_return_pct",
    "dd_stock",
    "dd_bond",
    "dd_other",
    "score",
]


# --------------------------------------------------------------------------- class totals


def class_totals(yearly: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One row per class (and per ``keys``): summed returns, drawdown extremes, counts.

    ``max_drawdown_pct`` is the greatest running worst drawdown, which equals
    the greatest drawdown of the class.
    """
    return yearly.groupBy(*keys, "asset_class").agg(
        F.sum("return_pct").alias("sum_return_pct"),
        F.max("worst_drawdown_pct").alias("max_drawdown_pct"),
        F.min("worst_drawdown_pct").alias("min_drawdown_pct"),
        F.count_distinct("asset").alias("n_assets"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def totals_row(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Pivot class totals into one row per ``keys`` holding a ``totals`` struct.

    Fields ``sum_k`` and ``max_k`` for each class ``k``; null for an absent
    class.
    """
    grouped = totals.groupBy(*keys) if keys else totals.groupBy()
    return grouped.agg(_totals_struct())


def _totals_struct(among: Column | None = None) -> Column:
    """The ``totals`` aggregate over class totals, or over those rows where ``among`` holds."""
    fields = []
    for k in CLASSES:
        is_k = F.col("asset_class") == F.lit(k)
        if among is not None:
            is_k = is_k & among
        fields += [
            F.sum(F.when(is_k, F.col("sum_return_pct"))).alias(f"sum_{k}"),
            F.max(F.when(is_k, F.col("max_drawdown_pct"))).alias(f"max_{k}"),
        ]
    return F.struct(*fields).alias("totals")


# --------------------------------------------------------------------------- candidates


def clean_candidates(candidates: DataFrame) -> DataFrame:
    """Exact copies once."""
    return candidates.distinct()


def long_only_candidates(candidates: DataFrame) -> DataFrame:
    """Allocations that borrow nothing: all weights present, non-negative, positive total."""
    ws, wb, wo = (F.col(c) for c in WEIGHTS)
    return clean_candidates(candidates).where(
        ws.isNotNull() & wb.isNotNull() & wo.isNotNull() & (ws >= 0) & (wb >= 0) & (wo >= 0) & ((ws + wb + wo) > 0)
    )


def _with_measures(df: DataFrame, totals: Column) -> DataFrame:
    m = allocation_measures(F.col("w_stock"), F.col("w_bond"), F.col("w_other"), totals)
    return df.select(*df.columns, *[v.alias(k) for k, v in m.items()])


def allocation_totals(yearly: DataFrame, candidates: DataFrame) -> DataFrame:
    """Per distinct candidate: total weighted return and greatest weighted drawdown per class.

    The class totals are a single row, attached to every candidate as a
    scalar subquery: Spark computes it once and inlines it, so candidates are
    neither joined nor shuffled against the series.
    """
    totals = totals_row(class_totals(yearly)).scalar()
    cands = clean_candidates(candidates).select("chain", "candidate", *WEIGHTS)
    out = _with_measures(cands, totals)
    return out.select("chain", "candidate", *WEIGHTS, "total_return_pct", "dd_stock", "dd_bond", "dd_other")


def score_allocations(totals: DataFrame, other_in_penalty: bool = True) -> DataFrame:
    """Add ``score``: return less the drawdown penalty (null without measures)."""
    other = F.col("dd_other") if other_in_penalty else None
    return totals.withColumn(
        "score", penalised_score(F.col("total_return_pct"), F.col("dd_stock"), F.col("dd_bond"), other)
    )


def apply_allocations(yearly: DataFrame, candidates: DataFrame, salts: int | None = None) -> DataFrame:
    """Every yearly row scaled by every scored candidate's share of its class.

    The result has one row per candidate and yearly row: it is the full
    product by nature, however few rows go in. Each side is spread over
    ``salts`` partitions (by default the session's shuffle partitions), so
    the tasks make equal parts of the product. No row is copied beforehand:
    Spark broadcasts a side only if its own rows are few enough, whatever
    the size of the product.
    """
    if salts is None:
        salts = max(1, int(yearly.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ws, wb, wo = (F.col(c) for c in WEIGHTS)
    shares = [(F.col(f"w_{k}") / (ws + wb + wo)).alias(f"_{k}") for k in CLASSES]
    cands = clean_candidates(candidates).where(has_measures(ws, wb, wo)).select("chain", "candidate", *shares)
    rows = yearly.where(F.col("asset_class").isin(*CLASSES)).select("asset", "asset_class", "date", "return_pct", "worst_drawdown_pct")
    share = F.coalesce(*[F.when(F.col("asset_class") == k, F.col(f"_{k}")) for k in CLASSES])
    return rows.repartition(salts, "asset", "date").crossJoin(cands.repartition(salts, "chain", "candidate")).select(
        "chain",
        "candidate",
        "asset",
        "asset_class",
        "date",
        (F.col("return_pct") * share).alias("weighted_return"),
        (F.col("worst_drawdown_pct") * share).alias("weighted_drawdown"),
    )


def best_allocation(scored: DataFrame) -> DataFrame:
    """Per chain, the top score (rounded to 9 decimals); the smaller candidate wins ties."""
    pick = F.max(F.struct(rank_key(F.col("score")).alias("k"), (-F.col("candidate")).alias("c"),
                          *[F.col(c) for c in SCORE_COLUMNS if c != "chain"])).alias("b")
    return scored.where(F.col("score").isNotNull()).groupBy("chain").agg(pick).select(
        "chain", *[F.col(f"b.{c}").alias(c) for c in SCORE_COLUMNS if c != "chain"]
    )


def top_allocations(scored: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best scores over all chains, ranked 1..k.

    Ties break by smaller chain, then smaller candidate. ``orderBy + limit``
    plans as a per-partition top-k followed by a merge of k rows per
    partition; the ranks are assigned over those k rows only.
    """
    ordered = scored.where(F.col("score").isNotNull()).orderBy(
        rank_key(F.col("score")).desc(), F.col("chain").asc(), F.col("candidate").asc()
    ).limit(k)
    ranked = ordered.select(
        F.struct((-rank_key(F.col("score"))).alias("k"), *[F.col(c) for c in SCORE_COLUMNS]).alias("r")
    ).groupBy().agg(F.array_sort(F.collect_list("r")).alias("rs"))
    return ranked.select(F.posexplode("rs").alias("pos", "r")).select(
        (F.col("pos") + 1).cast("int").alias("rank"), *[F.col(f"r.{c}").alias(c) for c in SCORE_COLUMNS]
    )


def shift_allocations(candidates: DataFrame) -> DataFrame:
    """Each distinct candidate shifted by the five fixed draw sets."""
    sets = F.array(*[
        F.struct(F.lit(i + 1).alias("draw_set"), *[F.lit(float(n)).alias(f"n{j + 1}") for j, n in enumerate(s)])
        for i, s in enumerate(FIXED_DRAW_SETS)
    ])
    rows = clean_candidates(candidates).select("chain", "candidate", *WEIGHTS, F.explode(sets).alias("d"))
    moved = shift(F.col("w_stock"), F.col("w_bond"), F.col("w_other"),
                  F.col("d.n1"), F.col("d.n2"), F.col("d.n3"), F.col("d.n4"))
    return rows.select("chain", "candidate", F.col("d.draw_set").alias("draw_set"),
                       *[moved[c].alias(c) for c in WEIGHTS])


def neighbour_allocations(candidates: DataFrame) -> DataFrame:
    """Three random neighbours of each distinct, fully weighted candidate.

    Draws hash (chain, candidate, neighbour, draw number), so the same input
    always gives the same neighbours.
    """
    ws, wb, wo = (F.col(c) for c in WEIGHTS)
    rows = clean_candidates(candidates).where(ws.isNotNull() & wb.isNotNull() & wo.isNotNull()).select(
        "chain", "candidate", *WEIGHTS,
        F.explode(F.sequence(F.lit(1), F.lit(NEIGHBOURS))).alias("neighbour"),
    )
    n = [draw(F.col("chain"), F.col("candidate"), F.col("neighbour"), F.lit(i)) for i in range(1, 5)]
    moved = shift(ws, wb, wo, *n)
    return rows.select("chain", "candidate", "neighbour", *[moved[c].alias(c) for c in WEIGHTS])


# --------------------------------------------------------------------------- grid


def with_splits(rows: DataFrame, total: int = 10_000, step: int = 100) -> DataFrame:
    """Each row with every split of ``total`` into non-negative multiples of ``step`` (5,151 for the defaults)."""
    n = total // step
    return (
        rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(n))).alias("s"))
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(n) - F.col("s"))).alias("b"))
        .select(
            *rows.columns,
            (F.col("s") * step).cast("double").alias("w_stock"),
            (F.col("b") * step).cast("double").alias("w_bond"),
            ((F.lit(n) - F.col("s") - F.col("b")) * step).cast("double").alias("w_other"),
        )
    )


def weight_grid(spark, total: int = 10_000, step: int = 100) -> DataFrame:
    """Every split of ``total`` into non-negative multiples of ``step``."""
    return with_splits(spark.range(1), total, step).drop("id")


def score_grid(yearly: DataFrame, grid: DataFrame) -> DataFrame:
    totals = totals_row(class_totals(yearly)).scalar()
    return score_allocations(_with_measures(grid, totals))


def grid_search_allocations(yearly: DataFrame, grid: DataFrame) -> DataFrame:
    """The best split of the grid; ties go to smaller stock, then smaller bond weight."""
    cols = [*WEIGHTS, "total_return_pct", "dd_stock", "dd_bond", "dd_other", "score"]
    scored = score_grid(yearly, grid).where(F.col("score").isNotNull())
    return scored.groupBy().agg(_best_split(cols), F.count(F.lit(1)).alias("n_splits")).select(
        *[F.col(f"best.{c}").alias(c) for c in cols], "n_splits"
    )


def _best_split(cols: Sequence[str]) -> Column:
    """The columns of the best-scoring split, as ``best``; ties go to smaller stock, then smaller bond weight."""
    return F.max(F.struct(rank_key(F.col("score")).alias("k"), (-F.col("w_stock")).alias("a"),
                          (-F.col("w_bond")).alias("b"), *[F.col(c) for c in cols])).alias("best")


def walk_forward_allocation(daily: DataFrame, begin_year: int, first_year: int, last_year: int) -> DataFrame:
    """For each year, the best split of the grid by the years before, and what it returns in that year.

    The split of a year is the one ``grid_search_allocations`` chooses when the yearly
    series runs from ``begin_year`` to the year before, so later prices cannot
    change it. ``next_return_pct`` is its weighted return in the year itself, and
    ``start_return_pct`` that of the usual start, half stocks and half bonds.
    One pass over the series gives the class totals of all years.
    """
    spark = daily.sparkSession
    begin = spark.range(1).select(F.lit(begin_year).alias("begin_year"))
    later = F.sequence(F.greatest("of_year", F.lit(first_year)), F.lit(last_year))
    by_year = class_totals_by_year(daily, begin).withColumnRenamed("year", "of_year").where(F.col("of_year") <= last_year)
    seen = by_year.select("*", F.explode(later).alias("year"))
    own = [F.sum(F.when((F.col("asset_class") == k) & (F.col("of_year") == F.col("year")), F.col("sum_return_pct"))).alias(k) for k in CLASSES]
    known = seen.groupBy("year").agg(_totals_struct(F.col("of_year") < F.col("year")), F.struct(*own).alias("own"))
    # A row for each year, also without prices, with the splits put beside it.
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    grid = with_splits(years.join(known, "year", "left"))
    scored = score_allocations(_with_measures(grid, F.col("totals"))).where(F.col("score").isNotNull())

    def in_own_year(weights: dict[str, Column]) -> Column:
        stock, bond, other = (weights[k] / 10_000.0 * F.coalesce(F.col(f"own.{k}"), F.lit(0.0)) for k in CLASSES)
        return stock + bond + other

    start = {"stock": F.lit(5000.0), "bond": F.lit(5000.0), "other": F.lit(0.0)}
    scored = scored.withColumns({"next_return_pct": in_own_year({k: F.col(f"w_{k}") for k in CLASSES}), "start_return_pct": in_own_year(start)})
    cols = [*WEIGHTS, "score", "next_return_pct", "start_return_pct"]
    return scored.groupBy("year").agg(_best_split(cols)).select("year", *[F.col(f"best.{c}").alias(c) for c in cols])


def allocation_band_counts(yearly: DataFrame, grid: DataFrame) -> DataFrame:
    """Splits per penalty band with the best score in each; all three bands appear."""
    scored = score_grid(yearly, grid).withColumn(
        "band", penalty_band(F.col("dd_stock"), F.col("dd_bond"), F.col("dd_other"))
    )
    bands = ["linear", "double", "excluded"]
    aggs = []
    for b in bands:
        aggs += [
            F.count(F.when(F.col("band") == b, 1)).alias(f"n_{b}"),
            F.max(F.when(F.col("band") == b, F.col("score"))).alias(f"best_{b}"),
        ]
    one = scored.groupBy().agg(*aggs)
    stacked = ", ".join(f"'{b}', n_{b}, best_{b}" for b in bands)
    return one.selectExpr(f"stack({len(bands)}, {stacked}) as (band, n_splits, best_score)")


# --------------------------------------------------------------------------- searches


def class_totals_by_year(daily: DataFrame, begin_years: DataFrame) -> DataFrame:
    """Class totals of each single year of the yearly series that start in each begin year.

    ``begin_years`` has one column, ``begin_year``. A series restarts peaks and returns
    with its first year, but later years never change earlier ones. So each begin year
    needs one copy of the yearly points, and the totals up to any end year are
    running ones over this result: at most three rows for each pair of years.
    """
    from peakline.operators.series import measure, yearly_points

    # Calendar years bound the list of begin years, however many searches there are.
    starts = begin_years.select(F.greatest("begin_year", F.lit(1)).alias("b")).where("b <= 9999")
    starts = starts.agg(F.collect_set("b").alias("starts")).scalar()
    copies = yearly_points(daily).select("*", F.explode(starts).alias("begin_year")).where(F.col("begin_year") <= F.year("date"))
    yearly = measure(copies, keys=("asset", "begin_year"), ytd=False).withColumn("year", F.year("date"))
    return class_totals(yearly, keys=("begin_year", "year"))


def range_class_totals(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """Per-class totals of the yearly series for each (begin_year, end_year) range."""
    keys = ("begin_year", "end_year")
    wanted = ranges.select(*keys, F.greatest("begin_year", F.lit(1)).alias("start")).distinct()
    by_year = class_totals_by_year(daily, ranges.select("begin_year")).withColumnRenamed("begin_year", "start")
    return totals_row(wanted.join(by_year, "start").where(F.col("year") <= F.col("end_year")), keys=keys)


def _scored_state(ws: Column, wb: Column, wo: Column, totals: Column, other_in_penalty: bool) -> Column:
    m = allocation_measures(ws, wb, wo, totals)
    return penalised_score(m["total_return_pct"], m["dd_stock"], m["dd_bond"],
                           m["dd_other"] if other_in_penalty else None)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Inside higher-order functions Spark does not share repeated
    subexpressions, so every intermediate that is used more than once is
    bound this way to keep the per-round expression small.
    """
    return F.transform(F.array(value), body)[0]


def search_step(
    state: Column,
    rnd: Column,
    draw_key: Column,
    totals: Column,
    long_only: bool = False,
    other_in_penalty: bool = True,
) -> Column:
    """One hill-climbing round on a state struct (w_stock, w_bond, w_other, score).

    Three neighbours of the incumbent are drawn from (draw_key, round,
    neighbour, draw number) and scored. The incumbent keeps its place unless
    a neighbour is strictly better after rounding; among neighbours the
    earlier wins ties. With ``long_only`` a neighbour with negative ``w_other``
    is discarded. Returns a struct (w_stock, w_bond, w_other, score, pick),
    ``pick`` being 0 for the incumbent or the chosen neighbour's number.
    """

    def moved(j: Column) -> Column:
        n = [draw(draw_key, rnd, j, F.lit(i)) for i in range(1, 5)]
        w = shift(state["w_stock"], state["w_bond"], state["w_other"], *n)
        return F.struct(j.alias("j"), w["w_stock"].alias("s"), w["w_bond"].alias("b"))

    def contender(m: Column) -> Column:
        ws, wb = m["s"], m["b"]
        wo = state["w_stock"] + state["w_bond"] + state["w_other"] - ws - wb
        score = _scored_state(ws, wb, wo, totals, other_in_penalty)
        if long_only:
            score = F.when(wo >= 0, score)
        return _let(score, lambda sc: F.struct(
            rank_key(sc).alias("k"), (-m["j"]).cast("int").alias("o"),
            ws.cast("double").alias("w_stock"), wb.cast("double").alias("w_bond"),
            wo.cast("double").alias("w_other"), sc.cast("double").alias("score"),
        ))

    incumbent = F.struct(
        rank_key(state["score"]).alias("k"), F.lit(0).alias("o"),
        state["w_stock"].cast("double").alias("w_stock"), state["w_bond"].cast("double").alias("w_bond"),
        state["w_other"].cast("double").alias("w_other"), state["score"].cast("double").alias("score"),
    )
    neighbours = F.transform(F.transform(F.sequence(F.lit(1), F.lit(NEIGHBOURS)), moved), contender)
    best = F.array_max(F.concat(F.array(incumbent), neighbours))
    return _let(best, lambda b: F.struct(
        b["w_stock"].alias("w_stock"), b["w_bond"].alias("w_bond"), b["w_other"].alias("w_other"),
        b["score"].alias("score"), (-b["o"]).cast("int").alias("pick"),
    ))


def searches_with_totals(daily: DataFrame, searches: DataFrame) -> DataFrame:
    """Each search with the class totals of its own year range and its start score."""
    totals = range_class_totals(daily, searches)
    joined = searches.join(totals, ["begin_year", "end_year"], "left")
    start = _scored_state(F.col("w_stock"), F.col("w_bond"), F.col("w_other"), F.col("totals"), True)
    return joined.withColumn("_start_all", start)


def search_round(daily: DataFrame, searches: DataFrame, long_only: bool = False) -> DataFrame:
    """One round for every search: the best of the start allocation and three neighbours."""
    s = searches_with_totals(daily, searches).withColumn("start_score", F.col("_start_all"))
    state = F.struct(*[F.col(c) for c in WEIGHTS], F.col("start_score").alias("score"))
    step = search_step(state, F.lit(1), F.col("draw_key"), F.col("totals"), long_only)
    return s.withColumn("r", step).select(
        "search_id",
        F.col("r.w_stock").alias("w_stock"),
        F.col("r.w_bond").alias("w_bond"),
        F.col("r.w_other").alias("w_other"),
        F.col("r.score").alias("score"),
        "start_score",
        (F.col("r.pick") > 0).alias("improved"),
    )


def reached(score: Column, goal: Column) -> Column:
    """A search has reached its goal once its score exceeds it; a null goal is never reached."""
    return F.coalesce(score > goal, F.lit(False))


def climb(state: Column, rnd: Column, draw_key: Column, totals: Column, goal: Column,
          long_only: bool = False) -> Column:
    """Advance a running search state (adds ``rounds`` and ``done``) by one round.

    A finished state passes through unchanged.
    """
    advanced = _let(search_step(state, rnd, draw_key, totals, long_only), lambda step: F.struct(
        step["w_stock"].alias("w_stock"), step["w_bond"].alias("w_bond"),
        step["w_other"].alias("w_other"), step["score"].alias("score"),
        rnd.cast("int").alias("rounds"), reached(step["score"], goal).alias("done"),
    ))
    return F.when(state["done"], state).otherwise(advanced)


def initial_state(start_score: Column, goal: Column) -> Column:
    return F.struct(
        F.col("w_stock").cast("double").alias("w_stock"), F.col("w_bond").cast("double").alias("w_bond"),
        F.col("w_other").cast("double").alias("w_other"), start_score.cast("double").alias("score"),
        F.lit(0).cast("int").alias("rounds"), reached(start_score, goal).alias("done"),
    )


OPTIMIZE_COLUMNS = ["search_id", "w_stock", "w_bond", "w_other", "score", "start_score", "rounds_run", "reached_goal"]


def finish(state_col: str = "state") -> list[Column]:
    s = F.col(state_col)
    return [
        "search_id",
        s["w_stock"].alias("w_stock"), s["w_bond"].alias("w_bond"), s["w_other"].alias("w_other"),
        s["score"].alias("score"), "start_score", s["rounds"].alias("rounds_run"),
        reached(s["score"], F.col("goal")).alias("reached_goal"),
    ]


def optimize_allocation(daily: DataFrame, searches: DataFrame, long_only: bool = False) -> DataFrame:
    """Hill-climb every search to its best split, all searches together.

    Stops after the first round ending above the goal, or after
    ``max_rounds``; no round runs when the start already beats the goal.
    The rounds are a fold over ``sequence(1, max_rounds)`` inside each search
    row, so the whole climb is one projection after the totals join.
    """
    s = searches_with_totals(daily, searches).withColumn("start_score", F.col("_start_all"))
    rounds = F.when(F.col("max_rounds") >= 1, F.sequence(F.lit(1), F.col("max_rounds"))).otherwise(
        F.array().cast("array<int>")
    )
    init = initial_state(F.col("start_score"), F.col("goal"))
    final = F.aggregate(
        rounds, init,
        lambda acc, r: climb(acc, r, F.col("draw_key"), F.col("totals"), F.col("goal"), long_only),
    )
    return s.withColumn("state", final).select(*finish())
