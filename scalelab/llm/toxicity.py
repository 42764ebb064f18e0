"""Toxic passages as maximum-scoring word segments.

Every word gets a weight: how much likelier it is in toxic than in clean
labelled text, as a log-odds ratio.  Inflected insults share their beginning,
so word beginnings are weighed like words and a word counts by its most telling
form.  A Dirichlet prior in proportion to the
word's overall frequency keeps rare words near zero, and only words whose
ratio is clearly above its standard error keep their weight.  All other words
cost a little.

A linear scan then finds all maximal-scoring segments: runs of words whose
total cannot be raised by moving either end.  How remarkable a segment's score
is follows from extreme-value statistics: in clean text of ``n`` words, the
expected number of segments scoring ``s`` or more is ``n * exp(-decay * s)``.
A document's score is the chance that clean text of its length has fewer
segments as high as the document has, for the number of segments at which that
is most telling: one very toxic passage counts, and so do many weaker ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import byte_texts, fold, labelled_sample, load

#: Most labelled documents the word weights are learned from.
SAMPLE_ROWS = 40_000
#: Standard errors by which a word's log-odds must exceed zero.
CLEARLY = 4.0
#: Weight of the Dirichlet prior, as a share of the sample's words.
PRIOR = 0.2
#: The least log-odds that count: a word must be about this many times e likelier in toxic text.
LEAST = 1.0
#: Lengths in bytes at which the beginning of a longer word counts as a form of it.
BEGINNINGS = (4, 5, 6, 7)
#: What a word without a weight costs a segment.
COST = 0.25
#: Documents scoring this or more are called toxic; passages must be as rare.
TOXIC = 0.3

_WORD = re.compile(rb"[a-z0-9\x80-\xff']+")


def words_of(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


def forms_of(word: bytes) -> list[bytes]:
    """The word and, marked by ``*``, its beginnings."""
    return [word, *(word[:k] + b"*" for k in BEGINNINGS if len(word) > k)]


def maximal_segments(scored: list[tuple[int, float]], cost: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (start, end, score) of a word sequence.

    ``scored`` holds the positions and weights of the words above zero, in
    order; every other word costs ``cost``.  One pass keeps the candidates as a
    stack of (start, end, total before, total after); a new one merges with
    those it can extend at a gain.
    """
    stack: list[tuple[int, int, float, float]] = []
    total, last = 0.0, -1
    for at, weight in scored:
        total -= cost * (at - last - 1)
        left, start, total = total, at, total + weight
        end, right, last = at + 1, total, at
        while True:
            k = len(stack) - 1
            while k >= 0 and stack[k][2] >= left:
                k -= 1
            if k < 0 or stack[k][3] >= right:
                break
            start, left = stack[k][0], stack[k][2]
            del stack[k:]
        stack.append((start, end, left, right))
    return [(start, end, right - left) for start, end, left, right in stack]


def chance_of_at_most(count: int, log_mean: float) -> float:
    """Chance that a Poisson variable is ``count`` or less.

    The sum starts at ``count`` and runs away from the mean, so its terms fall
    and few are needed; the first one is worked out in logarithms.
    """
    mean = math.exp(log_mean)
    term, total = math.exp(count * log_mean - mean - math.lgamma(count + 1)), 0.0
    if count < mean:
        while term > total * 1e-17:
            total += term
            term *= count / mean
            count -= 1
        return min(total, 1.0)
    while (term := term * mean / (count + 1)) > total * 1e-17:
        total += term
        count += 1
    return max(1.0 - total, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of telling words, and how fast segment scores fade in clean text."""

    weights: dict[bytes, float]
    decay: float

    def passages(self, text: bytes) -> tuple[int, list[tuple[int, int, float]]]:
        words = words_of(text)
        weights = self.weights
        telling = {w: max(known) for w in set(words) if (known := [weights[f] for f in forms_of(w) if f in weights])}
        scored = [(i, telling[w]) for i, w in enumerate(words) if w in telling] if telling else []
        return len(words), maximal_segments(scored, COST)

    def rarity(self, n_words: int, scores: list[float]) -> float:
        """Chance that clean text of this length has fewer segments this high."""
        return max(
            (chance_of_at_most(fewer, math.log(n_words) - self.decay * score)
             for fewer, score in enumerate(sorted(scores, reverse=True))),
            default=0.0,
        )


def _telling(counts: DataFrame, n_toxic: float, n_clean: float) -> DataFrame:
    """(word, odds, share) of the words whose log-odds are clearly above zero.

    The prior adds the same words to both sides, each in proportion to its
    overall frequency.
    """
    prior, added = PRIOR * (F.col("toxic") + F.col("clean")), PRIOR * (n_toxic + n_clean)
    in_toxic, in_clean = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(in_toxic / (n_toxic + added - in_toxic)) - F.log(in_clean / (n_clean + added - in_clean))
    return counts.where((odds > LEAST) & (odds > CLEARLY * F.sqrt(1 / in_toxic + 1 / in_clean))).select(
        "word", odds.alias("odds"), (in_clean / (n_clean + added)).alias("share")
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame, training: Column, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn word weights from at most ``rows`` labelled documents.

    Copies of one toxic document would make all of its words look toxic.  Words
    that pass the test are therefore counted again, once for each pair of
    neighbours they stand between, and must pass again.  What is left is a
    short list.  Without toxic or without clean examples no word has a weight
    and every document scores 0.
    """
    sample = labelled_sample(docs, labels, "toxic", training, rows).select("text", "label")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(byte_texts(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                (toxic if label == 1 else clean).update(words_of(text))
            for counter in (toxic, clean):
                for word, n in list(counter.items()):
                    for form in forms_of(word)[1:]:
                        counter[form] += n
            words = list(toxic.keys() | clean.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.binary()), pa.array([toxic[w] for w in words], pa.int64()),
                 pa.array([clean[w] for w in words], pa.int64())],
                ["word", "toxic", "clean"],
            )

    counts = (
        sample.mapInArrow(count, "word binary, toxic long, clean long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).persist()
    )
    n_toxic, n_clean = (x or 0 for x in counts.where(~F.endswith("word", F.lit(b"*"))).agg(F.sum("toxic"), F.sum("clean")).first())
    if not n_toxic or not n_clean:
        counts.unpersist()
        return ToxicityModel({}, 1.0)
    suspects = frozenset(bytes(r["word"]) for r in _telling(counts, n_toxic, n_clean).collect())
    counts.unpersist()

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = set()
            for text, label in zip(byte_texts(batch.column("text")), batch.column("label").to_pylist(), strict=True):
                words = [b"", *words_of(text), b""]
                forms = {w: known for w in set(words) if (known := suspects.intersection(forms_of(w)))}
                found.update(
                    (form, b" ".join(words[i - 1 : i + 2]), label == 1)
                    for i, w in enumerate(words) if w in forms for form in forms[w]
                )
            columns = list(zip(*found, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.binary(), pa.bool_()), strict=True)],
                ["word", "place", "toxic"],
            )

    once = (
        sample.mapInArrow(places, "word binary, place binary, toxic boolean").distinct()
        .groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean"))
    )
    telling = _telling(once, n_toxic, n_clean).collect()
    weights = {bytes(r["word"]): r["odds"] for r in telling}
    return ToxicityModel(weights, _decay([(r["odds"], r["share"]) for r in telling]))


def _decay(weighted: list[tuple[float, float]]) -> float:
    """The rate at which high segment scores fade: the positive root of E[exp(rate * weight)] = 1."""
    rest = 1 - sum(share for _, share in weighted)
    low, high = 0.0, 8.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = rest * math.exp(-COST * rate) + sum(share * math.exp(rate * w) for w, share in weighted)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def find_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) of every document; passages are word ranges from 0."""
    passage = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    result = pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))])

    @F.arrow_udf("score double, passages array<struct<start: long, end: long, score: double>>")
    def judge(text: pa.Array) -> pa.Array:
        rows = []
        for t in byte_texts(text):
            n, found = model.passages(t)
            kept = [
                {"start": a, "end": b, "score": s} for a, b, s in found if model.rarity(n, [s]) >= TOXIC
            ]
            rows.append({"score": model.rarity(n, [s for _, _, s in found]), "passages": kept})
        return pa.array(rows, result)

    return docs.select("*", judge(F.col("text")).alias("_found")).select("doc_id", "_found.score", "_found.passages")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document, the model learned from three quarters of the ids.

    ``held_out`` marks the quarter whose labels were not used and
    ``n_passages`` counts the significant toxic passages.  Null and empty
    texts score 0.
    """
    model = fit_toxicity(docs, labels, fold("doc_id", 4) != 2)
    return find_toxic(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= TOXIC).cast("int").alias("predicted"),
        F.size("passages").cast("long").alias("n_passages"),
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document and how many toxic passages it has."""
    return score_toxicity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))
