"""Quality classifier: regularised quadratic discriminant over text statistics.

Each text becomes a dozen transformed statistics. For each class (good, bad)
the labelled rows give a mean and a covariance, shrunk towards the pooled one
and its diagonal. A score is the posterior probability of the good class, from
the difference of the two Mahalanobis log-densities; the covariances'
Cholesky factors are computed once and travel with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from peakline.llm.batches import chunks, shingles, text_bytes, words

FEATURES = (
    "log_words", "log_word_bytes", "log_line_words", "short_words", "capitals", "digits", "symbols", "stops",
    "spare_marks", "distinct_words", "repeated_words", "repeated_shingles",
)
#: Share of the pooled covariance, and within it of the plain diagonal.
SHRINKAGE, DIAGONAL = 0.2, 0.1
#: Rows scored at or above this are kept.
THRESHOLD = 0.3

_LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _class_of(characters: bytes) -> np.ndarray:
    table = np.zeros(256, np.int32)
    table[np.frombuffer(characters, np.uint8)] = 1
    return table


_BYTES = {
    "capitals": _class_of(_LETTERS), "digits": _class_of(b"0123456789"), "symbols": _class_of(b"#$%&*+/<=>@\\^_`{|}~[]"),
    "stops": _class_of(b".,;:"), "spare_marks": _class_of(b"!?|"), "lines": _class_of(b"\n"),
}


def _repeats(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` owners, how many of its values it had before."""
    order = np.lexsort((values, owner)) if len(values) < 2 else np.argsort((owner.astype(np.uint64) << np.uint64(44)) | (values >> np.uint64(20)))
    v, o = values[order], owner[order]
    again = (v[1:] == v[:-1]) & (o[1:] == o[:-1])
    return np.bincount(o[1:][again], minlength=n)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text. A null or empty text has zero counts throughout."""
    data, at = text_bytes(texts)
    w = words(texts)
    s = shingles(w)
    n, n_bytes, n_words = len(texts), np.diff(at), np.diff(w.at)

    def count(table: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(table[data])])
        return total[at[1:]] - total[at[:-1]]

    def per_text(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[w.at[1:]] - total[w.at[:-1]]

    owner = np.repeat(np.arange(n), n_words)
    lengths = w.end - w.start
    marks = {name: count(table) for name, table in _BYTES.items()}
    some, most = np.maximum(n_words, 1), np.maximum(n_bytes, 1)
    follows = np.zeros(len(w.hashes), bool)
    follows[1:] = (w.hashes[1:] == w.hashes[:-1]) & (owner[1:] == owner[:-1])
    return np.column_stack([
        np.log1p(n_words),
        np.log1p(per_text(lengths) / some),
        np.log1p(n_words / (marks["lines"] + 1)),
        np.sqrt(per_text(lengths <= 3) / some),
        *(np.sqrt(marks[name] / most) for name in ("capitals", "digits", "symbols", "stops", "spare_marks")),
        np.log1p(n_words - _repeats(w.hashes, owner, n)) / np.log1p(some),
        np.sqrt(per_text(follows) / some),
        np.sqrt(_repeats(s.hashes, np.repeat(np.arange(n), np.diff(s.at)), n) / np.maximum(np.diff(s.at), 1)),
    ])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(texts: pa.Array) -> pa.Array:
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    rows = np.concatenate([np.zeros((0, len(FEATURES))), *(statistics(c.column(0)) for c in chunks(iter([batch])))])
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * len(FEATURES), pa.int32()), pa.array(rows.ravel()))


@dataclass
class Model:
    """Per class (0 and 1): mean, inverse Cholesky factor of the covariance, and log prior less half its log determinant."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        log_density = [o - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets, strict=True)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit(rows: DataFrame, features: str = "features", label: str = "label") -> Model:
    """Class means and shrunken covariances from sums over all rows; rows without a label do not count.

    With fewer than two rows of a class, that class takes the other's mean and
    covariance, so scores equal the prior.
    """
    d = len(FEATURES)
    x = [F.col(features)[i] for i in range(d)]
    sums = rows.where(F.col(label).isin(0, 1)).groupBy(F.col(label).cast("int").alias("label")).agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(v) for v in x)).alias("sum"),
        F.array(*(F.sum(x[i] * x[j]) for i in range(d) for j in range(i + 1))).alias("products"),
    )
    found = {r["label"]: r for r in sums.collect()}  # two rows at most
    count, mean, cov = np.ones(2), np.zeros((2, d)), np.zeros((2, d, d))
    for k, r in found.items():
        count[k] += r["n"]
        mean[k] = np.array(r["sum"]) / r["n"]
        cov[k][np.tril_indices(d)] = np.array(r["products"]) / r["n"]
        cov[k] = cov[k] + np.tril(cov[k], -1).T - np.outer(mean[k], mean[k])
    for k in (0, 1):
        if k not in found or found[k]["n"] < 2:
            mean[k], cov[k] = mean[1 - k], cov[1 - k]
    pooled = np.average(cov, axis=0, weights=count)
    target = (1 - DIAGONAL) * pooled + DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(d)
    factors = [np.linalg.cholesky((1 - SHRINKAGE) * c + SHRINKAGE * target) for c in cov]
    offsets = np.log(count / count.sum()) - [np.log(np.diag(f)).sum() for f in factors]
    return Model(mean, np.array([np.linalg.inv(f) for f in factors]), offsets)


def score(text: Column, model: Model) -> Column:
    """Probability that a text is of the good class; null and empty texts get one too."""

    @F.arrow_udf(T.DoubleType())
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.array(np.concatenate([np.zeros(0), *(model.scores(statistics(c.column(0))) for c in chunks(iter([batch])))]))

    return scored(text)


def held_out(key: Column) -> Column:
    """One fifth of the keys, never learned from."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality") -> Model:
    """Fit on the labelled documents outside the held-out fifth. Labels join on the key alone."""
    marks = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where(~held_out(F.col("key")) & F.col("label").isNotNull())
    rows = docs.select(F.col(key).alias("key"), text_statistics(F.col(text)).alias("features"))
    return fit(rows.join(marks, "key"))


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents scored at or above the threshold, with their own columns."""
    model = fit_documents(docs, labels, key, text)
    return docs.where(score(F.col(text), model) >= THRESHOLD)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_documents(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
