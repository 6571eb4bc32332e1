"""Document quality learned from labels: a regularised quadratic discriminant.

Each class is a normal density over transformed statistics of the text. Its covariance is
shrunk towards the pooled variances, which keeps it invertible when a class is small or
hardly varies. A document's score is the probability that follows from the two log
densities: Mahalanobis distances taken with Cholesky factors that are worked out once.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType

from adoptscope.llm.quality_rules import TextFigures
from adoptscope.llm.texts import saved

FEATURES = ("length", "word_length", "symbols", "repeated_phrases", "repeated_lines", "capitals",
            "distinct_words", "stops", "digits")


def statistics(text: str) -> list[float]:
    """The values of ``FEATURES`` for one text: shares on a log scale, so that rare signs count."""
    t = TextFigures(text)
    n, chars = t.n_words + 1, t.word_chars + 1
    return [log(n), log(chars / n), log(0.01 + t.n_symbols / n), log(0.01 + t.n_repeat_words / n),
            log(0.01 + t.dup_line_chars / chars), log(0.01 + t.upper_share),
            log((len(set(t.words)) + 1) / n) / log(n + 1), log(0.01 + (text.count(".") + text.count(",")) / n),
            log(0.01 + sum(map(text.count, "0123456789")) / chars)]


@F.arrow_udf(ArrayType(DoubleType()))
def features(column: pa.Array) -> pa.Array:
    return pa.array((statistics(text.as_py() or "") for text in column), pa.list_(pa.float64()))


@dataclass
class ClassDensity:
    mean: np.ndarray
    covariance: np.ndarray
    prior: float
    inverse_factor: np.ndarray = field(init=False)
    constant: float = field(init=False)

    def __post_init__(self):
        factor = np.linalg.cholesky(self.covariance)
        self.inverse_factor = np.linalg.inv(factor)
        self.constant = log(self.prior) - np.log(np.diag(factor)).sum()

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        distances = (rows - self.mean) @ self.inverse_factor.T
        return self.constant - 0.5 * (distances ** 2).sum(axis=1)


@dataclass
class QualityModel:
    good: ClassDensity | None
    bad: ClassDensity | None
    base_rate: float  # the score of every text when a class has no example
    temper: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        if self.good is None or self.bad is None:
            return np.full(len(rows), self.base_rate)
        odds = self.temper * (self.good.log_density(rows) - self.bad.log_density(rows))
        return 0.5 * (1 + np.tanh(odds / 2))

    def score(self, values: Column) -> Column:
        """Probability of label 1, from the column that ``features`` gives."""
        @F.arrow_udf("double")
        def scored(column: pa.Array) -> pa.Array:
            rows = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            return pa.array(self.scores(rows))
        return scored(values)


def fit(described: DataFrame, labels: DataFrame, shrinkage: float = 0.1, temper: float = 0.25) -> QualityModel:
    """Fit on all rows of ``described`` (doc_id, features) that have a ``quality`` of 0 or 1.

    Class sums and products are aggregated by Spark, so the driver gets two rows only.
    ``temper`` scales the log odds, as the statistics are not independent of each other
    in the way that a normal density takes them to be. Null labels are passed over;
    repeated labels of a document count once each.
    """
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    x = F.col("features")
    sums = {row.quality: row for row in described.join(known, "doc_id").groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*(F.sum(x[i]) for i in range(d))).alias("total"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")).collect()}
    n = sum(row.n for row in sums.values())
    base_rate = ((sums[1].n if 1 in sums else 0) + 1) / (n + 2)
    if len(sums) < 2 or min(row.n for row in sums.values()) < 2:
        return QualityModel(None, None, base_rate, temper)
    means, own = {}, {}
    for quality, row in sums.items():
        means[quality] = np.array(row.total) / row.n
        products = np.zeros((d, d))
        for (i, j), value in zip(pairs, row.products):
            products[i, j] = products[j, i] = value / row.n
        own[quality] = products - np.outer(means[quality], means[quality])
    pooled = np.diag(sum(own[q].diagonal() * sums[q].n for q in sums) / n) + 1e-4 * np.eye(d)
    good, bad = (ClassDensity(means[q], (1 - shrinkage) * own[q] + shrinkage * pooled, sums[q].n / n)
                 for q in (1, 0))
    return QualityModel(good, bad, base_rate, temper)


def held_out(doc_id: Column) -> Column:
    """Every fifth document or so, told by a checksum of its id; never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of the whole text, which is all that a score sees."""
    return docs.select("doc_id", features("text").alias("features"))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """One row per document: ``held_out``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Texts are read once; their statistics are written to the shared folder for the
    fit and the scores. Null texts count as empty ones, and every text gets a score. A null doc_id is
    scored but not learned from.
    """
    described = saved(describe(docs), "text-statistics")
    model = fit(described.where(~held_out(F.col("doc_id"))), labels)
    return (described.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                             model.score(F.col("features")).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
