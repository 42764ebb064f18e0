"""Skip-gram word vectors: words, steps and what the vectors tell apart."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from scalelab.functions.text import split_whitespace
from scalelab.operators import word_vectors
from scalelab.operators.word_vectors import even_shares, fit_word_vectors, word_buckets


def test_words_are_split_at_white_space_and_numbered_alike(spark):
    # Made up for the test.
    texts = ["one two  one", "", None, " \t\n", "Two\x0btwo\xa0x\r\ntwo", "漢字 one"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    number = {}
    for row in rows.select(split_whitespace("text").alias("words"), word_buckets("text").alias("buckets")).collect():
        assert len(row["buckets"]) == len(row["words"] or [])
        for word, bucket in zip(row["words"] or [], row["buckets"]):
            assert number.setdefault(word, bucket) == bucket
    assert len(set(number.values())) == len(number) == 5


def test_a_step_sums_the_slopes_of_repeated_words():
    rng = np.random.default_rng(0)
    words, slopes = rng.integers(0, 20, 1000) ** 2, rng.normal(size=(1000, 4)).astype(np.float32)
    table, total = np.zeros((400, 5), np.float32), np.zeros((400, 4))
    word_vectors._move(table, words, slopes)
    np.add.at(total, words, slopes)
    squares = (total**2).mean(axis=1, keepdims=True)
    assert np.allclose(table, np.hstack([word_vectors.RATE * total / np.sqrt(squares + 1e-12), squares]), atol=1e-3)


def test_texts_of_uneven_files_are_dealt_evenly(spark):
    uneven = spark.range(0, 900, 1, 1).union(spark.range(0, 100, 1, 7))
    sizes = [row["count"] for row in even_shares(uneven, 4).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 300


@pytest.mark.parametrize("tasks", [1, 4])
def test_words_used_together_get_similar_vectors(spark, monkeypatch, tasks):
    monkeypatch.setattr(word_vectors, "TASK_WORDS", 10_000)
    rng = np.random.default_rng(1)
    # Made up for the test: each text keeps to one of two sets of words.
    texts = [(int(t), " ".join(f"w{t}_{w}" for w in rng.integers(0, 30, 40))) for t in rng.integers(0, 2, 1500)]
    rows = spark.createDataFrame(texts, "topic int, text string").repartition(4).withColumn("words", word_buckets("text"))
    mean = fit_word_vectors(rows, "words", size=20, partitions=tasks, max_iter=2)
    words = spark.createDataFrame([(t, f"w{t}_{w}") for t in (0, 1) for w in range(30)], "topic int, text string")
    found = words.select("topic", mean(word_buckets("text")).alias("v")).collect()
    v = np.array([row["v"] for row in found])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    same = np.equal.outer(*[[row["topic"] for row in found]] * 2)
    near = v @ v.T
    assert near[same].mean() > near[~same].mean() + 0.5
    assert spark.range(1).select(mean(F.array().cast("array<int>")).alias("v")).first()["v"] == [0.0] * 20
