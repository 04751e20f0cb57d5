"""Allocation search as a restartable job: state is written after every round.

The expensive part, per-range class totals of the yearly series, is
computed once and written. Each round then advances every unfinished search
by one hill-climbing step (the same step the single-pass fold uses) and
writes the new state. A restart finds the last finished round and continues
from it; the draws are a hash of (draw key, round, neighbour, draw), so the
resumed run makes exactly the choices the interrupted one would have made.
Only a count of unfinished searches reaches the driver between rounds.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakline.operators.quotes import daily_prices
from peakline.operators.allocation import OPTIMIZE_COLUMNS, climb, finish, initial_state, searches_with_totals
from peakline.plans.storage import checkpoint_root, finished, fresh_path, list_children

_ROUND = re.compile(r"^round-(\d{5})-[0-9a-f]+$")
_TOTALS = re.compile(r"^totals-[0-9a-f]+$")


def _last_round(spark: SparkSession, state_dir: str) -> tuple[int, str] | None:
    best = None
    for name in list_children(spark, state_dir):
        m = _ROUND.match(name)
        if m and finished(spark, f"{state_dir}/{name}"):
            r = int(m.group(1))
            if best is None or r > best[0]:
                best = (r, f"{state_dir}/{name}")
    return best


def _fingerprint(quotes: DataFrame, searches: DataFrame, long_only: bool) -> str:
    """A name for what a search depends on: the same for equal rows in any order, another for any change."""
    parts = []
    for df in (quotes, searches):
        row = F.xxhash64(*df.columns)
        parts += df.agg(F.count("*"), F.coalesce(F.bit_xor(row), F.lit(0)), F.coalesce(F.sum(F.pmod(row, F.lit(1 << 30))), F.lit(0))).first()
    return hashlib.sha256(repr((parts, long_only)).encode()).hexdigest()[:16]


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _initial(spark: SparkSession, daily: DataFrame, searches: DataFrame, state_dir: str) -> DataFrame:
    for name in list_children(spark, state_dir):
        if _TOTALS.match(name) and finished(spark, f"{state_dir}/{name}"):
            totals = spark.read.parquet(f"{state_dir}/{name}")
            break
    else:
        s = searches_with_totals(daily, searches).withColumn("start_score", F.col("_start_all"))
        totals = _write(
            s.select("search_id", "w_stock", "w_bond", "w_other", "draw_key", "goal", "max_rounds", "totals",
                     "start_score"),
            fresh_path(state_dir, "totals"),
        )
    start = totals.select(
        "search_id", "draw_key", "goal", "max_rounds", "totals", "start_score",
        initial_state(F.col("start_score"), F.col("goal")).alias("state"),
    )
    return _write(start, fresh_path(state_dir, "round-00000"))


def run_optimize_allocation(
    spark: SparkSession,
    quotes: DataFrame,
    searches: DataFrame,
    state_dir: str | None = None,
    long_only: bool = False,
    output: str | None = None,
    stop_after: int | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Hill-climb every search from raw quotes, writing state after each round; resume if state exists.

    State lies in a subfolder of ``state_dir`` (``<spark.checkpoint.dir>/allocation_search``
    by default) that is named after the quotes, the searches and ``long_only``:
    the same call resumes, any other search starts afresh. With ``output`` the result rows are also
    written there as Parquet (one row per search), with save ``mode``. ``stop_after`` runs at
    most that many rounds in this call (a time-boxed run); the result then
    reflects the last finished round, and a later call carries on.
    """
    state_dir = (state_dir or f"{checkpoint_root(spark)}/allocation_search").rstrip("/")
    state_dir = f"{state_dir}/{_fingerprint(quotes, searches, long_only)}"
    last = _last_round(spark, state_dir)
    if last is None:
        state, r = _initial(spark, daily_prices(quotes), searches, state_dir), 0
    else:
        r, path = last
        state = spark.read.parquet(path)
    ran = 0
    while stop_after is None or ran < stop_after:
        active = state.where(~F.col("state.done") & (F.col("max_rounds") > F.col("state.rounds"))).count()
        if active == 0:
            break
        r += 1
        rnd = F.lit(r)
        step = climb(F.col("state"), rnd, F.col("draw_key"), F.col("totals"), F.col("goal"), long_only)
        advanced = state.withColumn("state", F.when(rnd <= F.col("max_rounds"), step).otherwise(F.col("state")))
        state = _write(advanced, fresh_path(state_dir, f"round-{r:05d}"))
        ran += 1
    result = state.select(*finish()).select(*OPTIMIZE_COLUMNS)
    if output:
        result.write.mode(mode).parquet(output)
        return spark.read.parquet(output)
    return result
