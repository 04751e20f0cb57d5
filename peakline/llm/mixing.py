"""Mix a corpus to target weights by iterative proportional fitting.

Token counts are summed per source, language and topic. The counts are then
raked: factors for each source, each language and each topic are adjusted in
turn until the weighted counts meet all three target marginals. A document's
weight is the product of its three factors, and documents are sampled with
probabilities in proportion to it, so the sample has the target mix. The size
of the sample is a stated share of all tokens. Groups too small for their part
of it are taken whole, and the others supply the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.llm.batches import chunks, words
from peakline.llm.steps import stored

#: Groups of words that stand for topics.
N_TOPICS = 8
#: Words of at least so many bytes count towards a topic.
TOPIC_WORD_BYTES = 5
#: A target share is in proportion to the present share to this power: large groups give way to small ones.
TEMPER = 0.7
#: Share of all tokens that a sample has.
SAMPLE = 0.65
#: Raking stops at this relative error of the marginals, or after so many rounds.
ERROR, ROUNDS = 1e-4, 25


@F.arrow_udf(T.ArrayType(T.LongType()))
def word_groups(texts: pa.Array) -> pa.Array:
    """A text's number of words, then of its longer words in each group. All zero for a null or empty text."""
    rows = [np.zeros((0, N_TOPICS + 1), np.int64)]
    for c in chunks(iter([pa.RecordBatch.from_arrays([texts], ["text"])])):
        w = words(c.column(0))
        owner = np.repeat(np.arange(c.num_rows), np.diff(w.at))
        long = w.end - w.start >= TOPIC_WORD_BYTES
        groups = (w.hashes[long] % np.uint64(N_TOPICS)).astype(np.int64)
        counts = np.bincount(owner[long] * N_TOPICS + groups, minlength=c.num_rows * N_TOPICS).reshape(-1, N_TOPICS)
        rows.append(np.column_stack([np.diff(w.at), counts]))
    flat = np.concatenate(rows)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * (N_TOPICS + 1), pa.int32()), pa.array(flat.ravel()))


def profiles(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", lang: str = "lang") -> DataFrame:
    """Per document: key, source, lang, topic, tokens. A null source or language is a group of its own, ''.

    The topic is the word group that the document uses most beyond what is
    usual in its language, so that every language has all topics.
    """
    rows = stored(
        docs.select(
            F.col(key).alias("key"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"),
            F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"), word_groups(F.col(text)).alias("groups"),
        ),
        "word-groups",
    )
    counts = [F.sum(F.col("groups")[i + 1]) for i in range(N_TOPICS)]
    usual = rows.groupBy("lang").agg(F.array(*counts).alias("usual"))
    share = F.expr("transform(slice(groups, 2, size(groups)), (n, i) -> n / greatest(usual[i], 1))")
    topic = F.array_position(share, F.array_max(share)) - 1
    return rows.join(F.broadcast(usual), "lang").select("key", "source", "lang", topic.cast("int").alias("topic"), F.col("groups")[0].alias("tokens"))


def common_factor(groups: DataFrame, budget: float) -> float:
    """The factor at which groups (tokens, wanted) supply ``budget`` tokens, if each gives factor * wanted but at most all it has.

    Groups whose wanted part of their tokens agrees to about 1% are summed
    first, so few rows are collected however many groups there are.
    """
    part = F.round(F.log(F.col("wanted") / F.col("tokens")) * 100).alias("part")
    sums = groups.groupBy(part).agg(F.sum("wanted").alias("wanted"), F.sum("tokens").alias("tokens")).collect()
    if budget >= sum(r["tokens"] for r in sums):
        return math.inf
    factor, rest = 0.0, sum(r["wanted"] for r in sums)
    for r in sorted(sums, key=lambda r: r["tokens"] / r["wanted"]):
        factor = budget / rest
        if factor * r["wanted"] <= r["tokens"]:
            break
        budget, rest = budget - r["tokens"], rest - r["wanted"]
    return factor


def tempered(cells: DataFrame, column: str, budget: float) -> DataFrame:
    """Target shares of a marginal in a sample of ``budget`` tokens: the present shares, evened out as far as each group's tokens go."""
    totals = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("tokens")).withColumn("wanted", F.col("tokens") ** TEMPER)
    totals = totals.select(column, F.least("tokens", F.col("wanted") * common_factor(totals, budget)).alias("wanted"))
    total = totals.agg(F.sum("wanted")).first()[0] or 1.0
    return totals.withColumn("wanted", F.col("wanted") / total)


def rake(cells: DataFrame, sources: DataFrame, langs: dict[str, float], topics: dict[int, float]) -> DataFrame:
    """Factors that bring ``cells`` (source, lang, topic, tokens) to the targets: source, lang, topic, weight.

    ``sources`` (source, wanted) may have any number of rows and is never
    collected. Each round fits the source factors in Spark and sums the
    weighted tokens per language and topic; those few sums are fitted on the
    driver. Cells without tokens take no part.
    """
    spark = cells.sparkSession
    cells = stored(cells.where("tokens > 0").join(sources, "source"), "mixing-cells")
    names, kinds = sorted(langs), sorted(topics)
    want_lang, want_topic = np.array([langs[x] for x in names]), np.array([topics[x] for x in kinds])
    by_lang, by_topic = np.ones(len(names)), np.ones(len(kinds))
    for _ in range(ROUNDS):
        pairs = spark.createDataFrame(
            [(x, y, float(by_lang[i] * by_topic[j])) for i, x in enumerate(names) for j, y in enumerate(kinds)], "lang string, topic int, factor double"
        )
        weighted = cells.join(F.broadcast(pairs), ["lang", "topic"])
        factors = weighted.groupBy("source").agg((F.first("wanted") / F.sum(F.col("tokens") * F.col("factor"))).alias("by_source"))
        fitted = weighted.join(factors, "source").withColumn("weight", F.col("factor") * F.col("by_source"))
        sums = np.zeros((len(names), len(kinds)))
        for r in fitted.groupBy("lang", "topic").agg(F.sum(F.col("weight") * F.col("tokens")).alias("share")).collect():
            sums[names.index(r["lang"]), kinds.index(r["topic"])] = r["share"]
        error = max(np.abs(sums.sum(1) - want_lang).max(initial=0), np.abs(sums.sum(0) - want_topic).max(initial=0))
        if error < ERROR:
            break
        for _ in range(100):
            f = want_lang / np.maximum(sums.sum(1), 1e-300)
            sums, by_lang = sums * f[:, None], by_lang * f
            g = want_topic / np.maximum(sums.sum(0), 1e-300)
            sums, by_topic = sums * g, by_topic * g
            if max(np.abs(f - 1).max(initial=0), np.abs(g - 1).max(initial=0)) < ERROR / 10:
                break
    return fitted.select("source", "lang", "topic", "weight")


def mix(docs: DataFrame, key: str = "doc_id", seed: int = 0, sample: float = SAMPLE) -> DataFrame:
    """Every document with its weight and whether it is in the sample: key, source, lang, topic, tokens, weight, probability, sampled.

    The sample has about a share ``sample`` of all tokens. Probabilities are in
    proportion to the weights and at most 1, so no document is needed twice;
    what cells at 1 can't supply comes from the others. The draw depends on the
    key and ``seed`` alone. Documents without words carry no tokens and are
    never sampled.
    """
    rows = stored(profiles(docs, key), "mixing-profiles")
    cells = rows.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens"))
    cells = stored(cells.where("tokens > 0"), "mixing-tokens")
    budget = sample * (cells.agg(F.sum("tokens")).first()[0] or 0)
    langs = {r["lang"]: r["wanted"] for r in tempered(cells, "lang", budget).collect()}
    topics = {r["topic"]: r["wanted"] for r in tempered(cells, "topic", budget).collect()}
    weights = stored(rake(cells, tempered(cells, "source", budget), langs, topics), "mixing-weights")
    parts = cells.join(weights, ["source", "lang", "topic"]).select("tokens", (F.col("weight") * F.col("tokens")).alias("wanted"))
    factor = common_factor(parts, budget)
    draw = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)
    part = F.col("weight") * factor
    # Raking leaves small errors in the weights; groups that are taken whole come out just under 1.
    chance = F.when(F.col("tokens") > 0, F.when(part > 1 - 10 * ERROR, 1.0).otherwise(part)).otherwise(0.0)
    return (
        rows.join(weights, ["source", "lang", "topic"], "left")
        .withColumn("probability", chance)
        .select(F.col("key").alias(key), "source", "lang", "topic", "tokens", "weight", "probability", (draw < F.col("probability")).alias("sampled"))
    )


def sample_mix(docs: DataFrame, key: str = "doc_id", seed: int = 0) -> DataFrame:
    """The sampled documents, with their own columns. Rows that share a key are kept if one of them is drawn."""
    drawn = mix(docs, key, seed).where("sampled").select(F.col(key).alias("_drawn"))
    return docs.join(drawn, docs[key].eqNullSafe(drawn["_drawn"]), "left_semi")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, probability and draw of every document for an evened-out mix of sources, languages and topics."""
    return mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
