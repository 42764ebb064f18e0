"""Topics of texts: latent Dirichlet allocation by expectation maximisation.

A text is an array of word numbers, and a topic a distribution over them.  Each
round sends the topics to every task, which works out the topic of every word
occurrence there and counts words by topic; the counts, added up in a shuffle,
are the next topics.  A task holds a few texts and one table of counts, however
many texts there are.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.sources.files import read_parquet, write_parquet

# Executors need NumPy and PyArrow, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Occurrences added to each topic of a text, over the number of topics, and to each word of a topic.
TEXT_PRIOR, WORD_PRIOR = 50.0, 0.1
#: Times a text's topics are worked out from its words' topics and the other way round.
STEPS = 5
#: Word occurrences worked on together.
CHUNK = 1 << 17


def _some_texts(column: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word numbers of some texts at a time, and where each text starts; no text is empty."""
    offsets, words = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    first = 0
    while first < len(column):
        last = max(int(np.searchsorted(offsets, offsets[first] + CHUNK, side="right")) - 1, first + 1)
        yield words[offsets[first] : offsets[last]], offsets[first:last] - offsets[first]
        first = last


def _word_topics(words: np.ndarray, starts: np.ndarray, topics: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The topic shares of each word occurrence and of each text."""
    likely, lengths = topics[words], np.diff(np.append(starts, len(words)))
    shares = np.ones((len(starts), topics.shape[1]), topics.dtype)
    for _ in range(STEPS):
        parts = likely * np.repeat(shares, lengths, axis=0)
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, starts, axis=0) + TEXT_PRIOR / topics.shape[1]
    return parts, shares / shares.sum(axis=1, keepdims=True)


def fit_topics(texts: DataFrame, words: str, n_words: int, topics: int, rounds: int = 20, seed: int = 1) -> np.ndarray:
    """Probability of each word (row) in each topic (column), learned from all texts.

    ``words`` is a column of non-empty arrays of word numbers below ``n_words``.
    """
    spark = texts.sparkSession
    names = [f"t{k}" for k in range(topics)]
    counts = np.random.default_rng(seed).gamma(1.0, size=(n_words, topics))
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast((counts / counts.sum(axis=0)).astype(np.float32))  # half the time of double precision

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            total = np.zeros((topics, n_words))
            for batch in batches:
                for numbers, starts in _some_texts(batch.column(0)):
                    parts, _ = _word_topics(numbers, starts, shared.value)
                    for k in range(topics):
                        total[k] += np.bincount(numbers, parts[:, k], minlength=n_words)
            used = np.flatnonzero(total.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[:, used])], ["word", *names])

        counted = texts.select(words).mapInArrow(count, ", ".join(["word long", *(f"{c} double" for c in names)]))
        sums = counted.groupBy("word").agg(*[F.sum(c).alias(c) for c in names]).toArrow()  # a row per word number
        counts = np.full((n_words, topics), WORD_PRIOR)
        counts[sums.column("word").to_numpy()] += np.stack([sums.column(c).to_numpy() for c in names], axis=1)
        shared.unpersist()
    return counts / counts.sum(axis=0)


def mix_topics(texts: DataFrame, key: str, words: str, topics: np.ndarray, out: str = "topics") -> DataFrame:
    """(key, out): the shares of the topics in each text."""
    shared = texts.sparkSession.sparkContext.broadcast(topics)

    def mix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shares = [row for some in _some_texts(batch.column(1)) for row in _word_topics(*some, shared.value)[1]]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shares, pa.list_(pa.float64()))], [key, out])

    return texts.select(key, words).mapInArrow(mix, f"{key} {texts.schema[key].dataType.simpleString()}, {out} array<double>")


def save_topics(spark: SparkSession, topics: np.ndarray, path: str) -> None:
    """Write the topics as a table (word, shares), one row per word number."""
    table = pa.table({"word": np.arange(len(topics)), "shares": pa.array(list(topics), pa.list_(pa.float64()))})
    write_parquet(spark.createDataFrame(table), path)


def load_topics(spark: SparkSession, path: str) -> np.ndarray:
    """Topics written by :func:`save_topics`, for :func:`mix_topics` over new texts."""
    table = read_parquet(spark, path).orderBy("word").toArrow()
    return np.array(table.column("shares").to_pylist())
