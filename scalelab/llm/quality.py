"""Document quality from preference pairs.

Labels say which documents are good and which are not; a good one should score
above a bad one.  The model is the Bradley-Terry model: the chance that
document A is preferred to B is the logistic function of the difference of
their scores, and a score is a weighted sum of text features.  Fitting it is a
logistic regression without intercept on feature differences of (good, bad)
pairs.

Pairs only order documents.  Where "good enough" starts is read from the score
distribution: the cut is the quantile that leaves the labelled share of bad
documents below it.

The features are surface statistics of the whole text.  Id, language, source
and labels are never among them.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from scalelab.llm.tables import byte_texts, fold, load
from scalelab.operators.ordering import row_index
from scalelab.operators.profile import exact_quantiles
from scalelab.session import fresh_path

#: Opponents drawn for each labelled document.
PAIRS_PER_DOCUMENT = 4
#: A document is kept if its score reaches this value.
ACCEPT = 0.3

_CLASS = np.zeros(256, dtype=np.intp)  # 0 lower-case letters
_CLASS[ord("A") : ord("Z") + 1] = 1
_CLASS[ord("0") : ord("9") + 1] = 2
_CLASS[[9, 10, 11, 12, 13, 32]] = 3
_CLASS[[ord(c) for c in ".,;:'\"()-?"]] = 4
_CLASS[[c for c in range(128) if _CLASS[c] == 0 and not ord("a") <= c <= ord("z")]] = 5
_CLASS[128:] = 6

FEATURES = (
    "upper", "digits", "spaces", "punctuation", "symbols", "words_with_symbols", "upper_words",
    "distinct_words", "repeated_words", "repeated_lines", "word_length", "log_words", "has_words",
)


def text_features(text: bytes) -> list[float]:
    """Surface statistics of one text, each about 0 to 1; all 0 for an empty text."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(_CLASS[np.frombuffer(text, dtype=np.uint8)], minlength=7) / len(text)
    lines = [line for line in text.split(b"\n") if line]
    n = len(words)
    last = np.frombuffer(b"".join([w[-1:] for w in words]), dtype=np.uint8)
    return [
        *(float(x) for x in counts[1:6]),
        float((_CLASS[last] == 5).mean()),
        sum(map(bytes.isupper, words)) / n,
        len(set(words)) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines),
        min(len(text) / n / 20, 2.0),
        math.log1p(n) / 10,
        1.0,
    ]


@F.arrow_udf(ArrayType(DoubleType()))
def features(text: pa.Array) -> pa.Array:
    return pa.array([text_features(t) for t in byte_texts(text)], pa.list_(pa.float64()))


@dataclass(frozen=True)
class QualityModel:
    """Feature weights, and the weighted sum from which documents are accepted."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: str = "text") -> Column:
        """0 to 1, rising with quality; ``ACCEPT`` at the cut."""
        terms = F.zip_with(features(F.col(text)), F.array(*map(F.lit, self.weights)), lambda x, w: x * w)
        total = F.aggregate(terms, F.lit(0.0), lambda a, x: a + x)
        return 1 / (1 + F.exp(-(total - self.cut + math.log(ACCEPT / (1 - ACCEPT)))))


def preference_pairs(examples: DataFrame, per_document: int = PAIRS_PER_DOCUMENT) -> DataFrame:
    """Feature differences of good and bad documents, half of them turned round.

    Each document of the larger class meets ``per_document`` of the other one:
    the classes are numbered by id hash, and pairs meet on equal numbers, so
    no product of the classes is formed.
    """
    by_hash = [F.xxhash64("doc_id"), "doc_id"]
    good, bad = (
        row_index(examples.where(F.col("label") == x).select("doc_id", F.col("features").alias(name)), by_hash, out="n").drop("doc_id")
        for x, name in ((1.0, "good"), (0.0, "bad"))
    )
    n_good, n_bad = good.count(), bad.count()
    rounds = F.explode(F.sequence(F.lit(0), F.lit(per_document - 1))).alias("round")
    many, few, size = (good, bad, n_bad) if n_good >= n_bad else (bad, good, n_good)
    pairs = (
        many.select("*", rounds).withColumn("n", (F.col("n") + F.col("round") * 7919) % max(size, 1)).join(few, "n")
        .withColumn("turned", F.xxhash64("n", "round", "good") % 2 == 0)
    )
    difference = F.zip_with("good", "bad", lambda g, b: F.when(F.col("turned"), b - g).otherwise(g - b))
    return pairs.select(difference.alias("difference"), F.when(F.col("turned"), 0.0).otherwise(1.0).alias("preferred"))


def fit_quality(docs: DataFrame, labels: DataFrame, training: Column) -> QualityModel:
    """Learn weights and cut from every labelled document that ``training`` admits.

    Without both good and bad examples there is nothing to prefer: every
    weight is 0 and every document is accepted.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("quality").isNotNull() & training).select("doc_id", F.col("quality").cast("double").alias("label"))
    path = fresh_path(spark, "quality-examples")
    # Features are taken before the join, so that no text is moved.
    docs.select("doc_id", features(F.col("text")).alias("features")).join(known, "doc_id").write.parquet(path)
    examples = spark.read.parquet(path)
    bad_share, classes = examples.agg(F.avg(1 - F.col("label")), F.count_distinct("label")).first()
    if classes != 2:
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    pairs = preference_pairs(examples).select(array_to_vector("difference").alias("features"), "preferred")
    fitted = LogisticRegression(labelCol="preferred", fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs)
    weights = tuple(float(w) for w in fitted.coefficients)
    totals = F.aggregate(
        F.zip_with("features", F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x
    )
    cut = exact_quantiles(examples.select(totals.alias("total")), ["total"], [bad_share]).first()["value"]
    return QualityModel(weights, float(cut))


def keep_good(docs: DataFrame, labelled: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that a model learned from all labels accepts; columns keep their names and order."""
    model = fit_quality(labelled, labels, F.lit(True))
    return docs.where(model.score() >= ACCEPT)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document, the model learned from four fifths of the ids.

    ``held_out`` marks the fifth whose labels were not used.  Null and empty
    texts are scored like any other from all-zero features.
    """
    model = fit_quality(docs, labels, fold("doc_id", 5) != 0)
    return (
        docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), model.score().alias("score"))
        .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, to leave out junk text."""
    return score_quality(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
