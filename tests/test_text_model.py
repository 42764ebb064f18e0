"""The text model against MLlib's feature hashing and logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression

from scalelab.operators.models import probabilities_array, text_features
from scalelab.operators.text_model import (
    BUCKETS, INTERCEPT, fit_text_model, load_text_model, save_text_model, single_spaced, text_terms,
)
from scalelab.plans import post_models
from scalelab.plans.posts import load_posts
from scalelab.sources import files

from .conftest import data_dir

# Made up for the test.
TEXTS = ["", " ...", "a", "Ünïcode straße 漢字, don't", "one two  two\tthree one two", "x" * 300 + " y"]


def test_terms_are_the_hashed_words_and_pairs_in_two_bytes_each(spark):
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    hashed = PipelineModel(text_features("text", "f")).transform(texts)
    for row in hashed.select("f", text_terms("text").alias("terms")).collect():
        counts = np.bincount(np.frombuffer(row["terms"], np.uint16), minlength=BUCKETS + 1)
        assert counts[INTERCEPT] == 1
        assert (counts[:BUCKETS] == row["f"].toArray()).all()
        assert len(row["terms"]) == 2 * (1 + row["f"].toArray().sum())


def test_ascii_separators_need_no_pattern():
    # Made up for the test.
    texts = ["  it's (one), two\t\n3! ", "", "--", "é:x"]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    offsets = np.cumsum([0] + [len(t.encode()) for t in texts])
    data, offsets = single_spaced(data, offsets)
    found = [data[a:b].tobytes().decode().strip() for a, b in zip(offsets, offsets[1:])]
    assert found == ["it's one two 3", "", "", "é x"]


def test_fit_equals_logistic_regression(spark, tmp_path):
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 3, 300).tolist()
    rows = [(" ".join(f"w{w}" for w in rng.integers(4 * label, 4 * label + 12, 8)), label) for label in labels]
    texts = spark.createDataFrame(rows, "text string, label int")
    data = PipelineModel(text_features("text", "f")).transform(texts).withColumn("terms", text_terms("text"))
    save_text_model(spark, fit_text_model(data, "terms", "label", 3, max_iter=100), f"{tmp_path}/model")
    score = load_text_model(spark, f"{tmp_path}/model")
    exact = LogisticRegression(featuresCol="f", family="multinomial", regParam=0.01, standardization=False, maxIter=300, tol=1e-9)
    both = exact.fit(data).transform(data).select(score("terms").alias("p"), probabilities_array("probability").alias("q"))
    p, q = (np.array([row[c] for row in both.collect()]) for c in ("p", "q"))
    assert np.allclose(p.sum(axis=1), 1)
    assert np.abs(p - q).max() < 0.02


def test_large_tables_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "TASK_ROWS", 10)
    seen, write = [], post_models.write_parquet

    def record(rows, path):
        seen.append(rows.rdd.getNumPartitions())
        write(rows, path)

    monkeypatch.setattr(post_models, "write_parquet", record)
    post_models.text_model_predictions(load_posts(spark, data_dir("sf0.001")).limit(120), f"{tmp_path}/model")
    assert seen == [12]
