"""Laws the model, split and approximate jobs must satisfy, checked against
brute-force computations on the collected rows."""

from __future__ import annotations

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from scalelab.operators.features import fit_word_vectors
from scalelab.operators.models import kmeans, kmeans_cost
from scalelab.operators.ordering import exact_split, random_split
from scalelab.plans import cars, corpus, post_features, post_models, posts, weather
from scalelab.sources.files import write_parquet
from tests.conftest import data_dir

D = data_dir("sf0.01")


def _majority_share(labels):
    counts = Counter(labels)
    return max(counts.values()) / len(labels)


def test_car_fit_all_is_least_squares(spark):
    got = {r["term"]: r["value"] for r in cars.car_mpg_fit_all(spark, D).collect()}
    cols = [*cars.BASE_FEATURES, "origin"]
    rows = cars.load_cars(spark, D).dropna(subset=["mpg", *cols]).select("mpg", *cols).collect()
    x = np.array([[1.0] + [float(r[c]) for c in cols] for r in rows])
    y = np.array([r["mpg"] for r in rows])
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6, abs=1e-6)
    for c, b in zip(cols, beta[1:]):
        assert got[c] == pytest.approx(b, rel=1e-6, abs=1e-8)
    resid = y - x @ beta
    assert got["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel=1e-9)


def test_car_regression_laws(spark):
    r = cars.car_mpg_regression(spark, D).first()
    complete = cars.complete_coded_cars(cars.load_cars(spark, D)).count()
    assert r["rows_train"] + r["rows_test"] == complete
    assert r["r2_test"] <= 1 and 0 < r["r2_train"] <= 1


def test_car_predictions_follow_saved_coefficients(spark):
    preds = cars.car_mpg_predictions(spark, D).collect()
    ids = [p["car_id"] for p in preds]
    assert len(ids) == len(set(ids)) > 0
    assert all(p["prediction"] is not None for p in preds)


def test_kmeans_assign_laws(spark):
    rows = weather.weather_kmeans_assign(spark, D).collect()
    centres = {tuple(r["centre"]) for r in rows}
    assert len(centres) <= 4
    by_cluster = {}
    for r in rows:
        by_cluster.setdefault(r["cluster"], set()).add(tuple(r["centre"]))
    assert all(len(v) == 1 for v in by_cluster.values())
    points = {r["row_id"]: r for r in weather.weather_zero_fill(spark, D).collect()}
    cs = np.array(sorted(centres))
    for r in rows:
        p = np.array([points[r["row_id"]][c] for c in weather.MEASURES])
        d = ((cs - p) ** 2).sum(axis=1)
        assert ((np.array(r["centre"]) - p) ** 2).sum() <= d.min() + 1e-6


def test_kmeans_cost_sweep_laws(spark):
    rows = weather.weather_kmeans_cost_sweep(spark, D).collect()
    assert [r["k"] for r in rows] == list(range(2, 10))
    pts = np.array([[r[c] for c in weather.MEASURES] for r in weather.weather_zero_fill(spark, D).collect()])
    total = ((pts - pts.mean(axis=0)) ** 2).sum()
    assert all(0 <= r["cost"] <= total * (1 + 1e-9) for r in rows)


def test_kmeans_cost_belongs_to_the_final_centres(spark):
    points = weather.feature_points(weather.load_readings(spark, f"{D}/weather_readings.parquet"))
    model = kmeans(5, max_iter=2).fit(points)  # stopped long before it settles
    pts = np.array([r["features"].toArray() for r in points.collect()])
    centres = np.array(model.clusterCenters())
    exact = ((pts[:, None, :] - centres[None]) ** 2).sum(axis=2).min(axis=1).sum()
    assert kmeans_cost(model, points, "features") == pytest.approx(exact, rel=1e-9)


def test_cost_sweep_runs_as_an_application(spark, capsys):
    weather.main([f"{data_dir('sf0.001')}/weather_readings.parquet"])
    assert len([line for line in capsys.readouterr().out.splitlines() if line.startswith('{"k"')]) == 8


def test_silhouette_sweep_laws(spark):
    rows = weather.weather_silhouette_sweep(spark, data_dir("sf0.001")).collect()
    assert [r["k"] for r in rows] == list(range(2, 15))
    assert all(-1.0 <= r["silhouette"] <= 1.0 for r in rows)


def test_text_model_report_and_matrix_agree(spark):
    report = {r["label"]: r for r in post_models.post_text_classifier_report(spark, D).collect()}
    matrix = post_models.post_confusion_matrix(spark, D).collect()
    assert len(matrix) == 25
    total = sum(r["n"] for r in matrix)
    n = post_models.labelled_text(posts.load_posts(spark, D)).count()
    assert total == math.ceil(0.2 * n) == report["accuracy"]["support"]
    for code in range(5):
        assert sum(r["n"] for r in matrix if r["label"] == code) == report[str(code)]["support"]
    diagonal = sum(r["n"] for r in matrix if r["label"] == r["prediction"])
    assert report["accuracy"]["precision"] == pytest.approx(diagonal / total)
    supports = [report[str(c)]["support"] for c in range(5)]
    assert report["accuracy"]["precision"] > max(supports) / total


def test_class_probabilities_sum_to_one(spark):
    rows = post_models.post_class_probabilities(spark, D).collect()
    n = post_models.labelled_text(posts.load_posts(spark, D)).count()
    assert len(rows) == math.ceil(0.2 * n)
    for r in rows:
        ps = [r[f"p{i}"] for i in range(5)]
        assert all(0 <= p <= 1 for p in ps)
        assert r["prob_sum"] == pytest.approx(1.0, abs=1e-6)


def test_word_vectors_laws(spark):
    rows = post_models.post_word_vectors(spark, data_dir("sf0.001")).collect()
    assert all(len(r["embedding"]) == 100 and all(math.isfinite(v) for v in r["embedding"]) for r in rows)
    by_id = {}
    for r in rows:
        by_id.setdefault(r["post_id"], []).append(tuple(r["embedding"]))
    assert all(len(set(v)) == 1 for v in by_id.values())


def test_word_order_does_not_change_the_embedding(spark):
    rows = posts.load_posts(spark, data_dir("sf0.001")).where("title IS NOT NULL").select(post_models.word_buckets("title").alias("words"))
    model = fit_word_vectors(rows, "words", size=10)
    forward = post_models.embed(model, rows).select("_w2v").collect()
    assert forward == post_models.embed(model, rows.select(F.reverse("words").alias("words"))).select("_w2v").collect()


def test_embedding_tree_beats_majority(spark):
    r = post_models.classify_posts_embedding_tree(spark, D).first()
    prepared = posts.prepare_posts(posts.load_posts(spark, D)).where("text IS NOT NULL").count()
    assert r["rows_train"] + r["rows_test"] == prepared
    assert r["test_error"] == pytest.approx(1 - r["accuracy"])
    counts = posts.prepare_posts(posts.load_posts(spark, D)).where("text IS NOT NULL").groupBy("open_status_cat").count()
    assert r["accuracy"] > counts.agg(F.max("count")).first()[0] / prepared


def test_random_split_depends_only_on_key(spark):
    df = posts.load_posts(spark, D).select("post_id")
    a = random_split(df.repartition(3), [0.7, 0.3], ["post_id"], 42).collect()
    b = random_split(df.repartition(11), [0.7, 0.3], ["post_id"], 42).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    parts = {}
    for r in a:
        parts.setdefault(r["post_id"], set()).add(r["part"])
    assert all(len(v) == 1 for v in parts.values())
    share = sum(r["part"] == "train" for r in a) / len(a)
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / len(a)) + 0.01


def test_exact_split_is_exact_at_any_partitioning(spark):
    df = posts.load_posts(spark, D).select("post_id")
    n = df.count()
    results = []
    for parts in (1, 4, 13):
        rows = exact_split(df.repartition(parts), 0.2, ["post_id"], 42).collect()
        assert sum(r["part"] == "test" for r in rows) == math.ceil(0.2 * n)
        results.append(sorted(map(tuple, rows)))
    assert results[0] == results[1] == results[2]


def test_post_exact_split_job(spark):
    rows = posts.post_exact_split(spark, D).collect()
    assert sum(r["part"] == "test" for r in rows) == math.ceil(0.2 * len(rows))


def test_approximate_counts_within_five_percent(spark):
    owners = posts.post_owner_distinct_approx(spark, D).first()["owners"]
    exact = posts.load_posts(spark, D).select(F.count_distinct("owner_user_id")).first()[0]
    assert abs(owners - exact) <= 0.05 * exact
    words = corpus.corpus_distinct_words_approx(spark, D).first()["distinct_words"]
    exact_words = corpus.corpus_word_counts(spark, D).count()
    assert abs(words - exact_words) <= 0.05 * exact_words


def test_reputation_quartiles_rank_error(spark):
    q = posts.reputation_quartiles_approx(spark, D).first()
    values = sorted(r[0] for r in posts.load_posts(spark, D).select("reputation_at_post_creation").collect())
    n = len(values)
    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
        ranks = [i + 1 for i, v in enumerate(values) if v == q[name]]
        assert ranks, name
        assert min(abs(rk - p * n) for rk in ranks) <= 0.01 * n


def test_digit_model_laws(spark):
    from scalelab.plans import digits

    trained = digits.digit_classifier_train(spark, D).first()
    assert trained["test_accuracy"] > 0.5
    labels = [
        r["label"]
        for r in digits.tensor_sets(digits.load_images(spark, D))[0]
        .where("split = 'test' AND label IS NOT NULL")
        .select("label")
        .collect()
    ]
    assert trained["rows_test"] == len(labels)
    assert trained["test_accuracy"] > _majority_share(labels)

    scored = {r["image_id"]: r for r in digits.digit_batch_predict(spark, D).collect()}
    for r in scored.values():
        assert len(r["probabilities"]) == 10
        assert sum(r["probabilities"]) == pytest.approx(1.0, abs=1e-5)
        assert r["predicted"] == int(np.argmax(r["probabilities"]))
    test_rows = digits.load_images(spark, D).where("split = 'test' AND label IS NOT NULL").collect()
    hits = [scored[r["image_id"]]["predicted"] == r["label"] for r in test_rows if r["image_id"] in scored]
    assert sum(hits) / len(hits) == pytest.approx(trained["test_accuracy"])

    matrix = digits.digit_confusion_matrix(spark, D).collect()
    assert len(matrix) == 100 and sum(r["n"] for r in matrix) == len(hits)
    assert sum(r["n"] for r in matrix if r["label"] == r["prediction"]) == sum(hits)

    draws = digits.digit_resampled_predict(spark, D).collect()
    assert len(draws) == 500_000
    train_ids = {i for i, r in scored.items()} & {
        r["image_id"] for r in digits.load_images(spark, D).where("split = 'train'").select("image_id").collect()
    }
    assert all(r["image_id"] in train_ids and r["predicted"] == scored[r["image_id"]]["predicted"] for r in draws[:5000])
    per_round = Counter(r["round_no"] for r in draws)
    assert set(per_round.values()) == {50_000}


def test_mileage_model_survives_save_and_load(spark, tmp_path):
    from pyspark.ml import PipelineModel

    complete, _ = cars.split_complete(cars.load_cars(spark, D), ("mpg", *cars.BASE_FEATURES, "origin"))
    data = random_split(complete, [0.7, 0.3], ["car_id"], cars.SPLIT_SEED)
    model = cars.mpg_estimator().fit(data.where("part = 'train'"))
    path = str(tmp_path / "mpg")
    model.save(path)
    test = data.where("part = 'test'")
    before = {r["car_id"]: r["prediction"] for r in model.transform(test).collect()}
    loaded = PipelineModel.load(path)
    after = loaded.transform(test).collect()
    assert {r["car_id"]: r["prediction"] for r in after} == before
    lr = loaded.stages[-1]
    for r in after:
        manual = lr.intercept + float(np.dot(lr.coefficients.toArray(), r["features"].toArray()))
        assert r["prediction"] == pytest.approx(manual, rel=1e-12, abs=1e-9)
    job = {r["car_id"]: r["prediction"] for r in cars.car_mpg_predictions(spark, D).collect()}
    assert job.keys() == before.keys()
    assert all(job[k] == pytest.approx(v, rel=1e-9) for k, v in before.items())


def test_sequence_preparation_uses_training_vocabulary(spark):
    rows = post_models.prepare_post_sequences(spark, D).collect()
    assert max(len(r["sequence"]) for r in rows) > 256  # long questions keep all their words
    assert sum(r["part"] == "test" for r in rows) == math.ceil(0.2 * len(rows))
    assert all(r["status_code"] in range(5) for r in rows)
    base = posts.sequence_rows(posts.load_posts(spark, D))
    tokens = {r["post_id"]: r["tokens"] for r in base.collect()}
    # Brute-force vocabulary of the training rows: count, then first (post id, position).
    counts, first = Counter(), {}
    for r in rows:
        if r["part"] == "train":
            for pos, t in enumerate(tokens[r["post_id"]]):
                counts[t] += 1
                first[t] = min(first.get(t, (r["post_id"], pos)), (r["post_id"], pos))
    ranked = sorted(counts, key=lambda t: (-counts[t], first[t]))
    vocab = {t: i + 1 for i, t in enumerate(ranked)}
    for r in rows:
        expected = [vocab[t] for t in tokens[r["post_id"]] if vocab.get(t, 10000) < 10000]
        width = 1 << max(len(expected) - 1, 0).bit_length()
        assert r["sequence"] == [0] * (width - len(expected)) + expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_cluster_profile_summarises_the_assignment(spark, scale):
    d = data_dir(scale)
    profile = {r["cluster"]: r for r in weather.weather_cluster_profile(spark, d).collect()}
    cluster_of = {r["row_id"]: r["cluster"] for r in weather.weather_kmeans_assign(spark, d).collect()}
    members: dict[int, list] = {}
    for r in weather.weather_zero_fill(spark, d).collect():  # copies of a reading count each time
        members.setdefault(cluster_of[r["row_id"]], []).append(r)
    assert set(profile) == set(members)
    assert sum(p["n_readings"] for p in profile.values()) == sum(len(m) for m in members.values())
    assert sum(p["share"] for p in profile.values()) == pytest.approx(1.0)
    for c, rows in members.items():
        assert profile[c]["n_readings"] == len(rows)
        for m in weather.MEASURES:
            assert profile[c][f"mean_{m}"] == pytest.approx(np.mean([r[m] for r in rows]), rel=1e-9, abs=1e-9)


def test_rejected_questions_keep_their_status(spark, tmp_path):
    path = str(tmp_path / "rejected")
    clean = {r[0] for r in post_features.clean_posts(spark, D, path).select("post_id").collect()}
    rejected = dict(spark.read.parquet(path).select("post_id", "open_status").collect())
    posts_table = posts.load_posts(spark, D)
    assert not clean & set(rejected)
    assert clean | set(rejected) == {r[0] for r in posts_table.select("post_id").distinct().collect()}
    stored = {tuple(r) for r in posts_table.select("post_id", "open_status").collect()}
    assert rejected and set(rejected.items()) <= stored
