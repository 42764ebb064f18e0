"""Nearest vectors against all distances; laws of question topics and tag suggestions."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from scalelab.operators import neighbours, topics
from scalelab.plans import post_topics
from scalelab.plans.posts import load_posts

from .conftest import data_dir

D = data_dir()
VECTORS = "id long, vector array<int>"


def vectors(spark, first: int, points: np.ndarray):
    return spark.createDataFrame([(first + i, p.tolist()) for i, p in enumerate(points)], VECTORS).repartition(3)


def test_memory_of_a_comparison_does_not_grow_with_both_blocks():
    points = np.random.default_rng(1).integers(0, 256, (3000, 4))
    block = pd.DataFrame({"id": range(3000), "vector": list(points), "cell": 0})
    tracemalloc.start()
    try:
        found = neighbours.nearest_in_block(block, block, 1)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (found["squared"] == 0).all()
    assert peak < 3000 * 3000 * 8  # one matrix of all distances


def test_nearest_neighbours_equal_those_among_all(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 30)  # so that cells are split
    rng = np.random.default_rng(1)
    items = rng.integers(0, 50, (300, 6))
    items[100:200] = items[100]  # a third are copies of one
    queries = np.concatenate([rng.integers(0, 50, (40, 6)), items[100:101]])
    got = neighbours.nearest_neighbours(vectors(spark, 1000, queries), vectors(spark, 0, items), k=5, recall=1.0).toPandas()
    squared = ((queries[:, None] - items) ** 2).sum(axis=2)
    assert len(got) == 5 * len(queries)
    for query_id, own in got.sort_values("rank").groupby("query_id"):
        expected = np.argsort(squared[query_id - 1000], kind="stable")[:5]
        assert own.neighbour_id.tolist() == expected.tolist() and own["rank"].tolist() == [1, 2, 3, 4, 5]
        assert np.allclose(own.distance**2, squared[query_id - 1000][expected])


@pytest.mark.parametrize("n_items", [0, 1, 3])
def test_few_items_are_all_neighbours(spark, n_items):
    items = vectors(spark, 0, np.arange(2 * n_items).reshape(-1, 2))
    queries = vectors(spark, 10, np.zeros((4, 2), dtype=int))
    assert neighbours.nearest_neighbours(queries, items, k=5).count() == 4 * n_items
    assert neighbours.nearest_neighbours(queries.where("false"), items, k=5).count() == 0


def test_topic_mixtures_fit_their_questions(spark, tmp_path):
    got = post_topics.post_topics(spark, D, f"{tmp_path}/topics").toPandas()
    questions = post_topics.question_words(load_posts(spark, D)).toPandas()
    assert sorted(got.post_id) == sorted(questions.post_id)
    mixtures = np.stack(got.set_index("post_id").topics.loc[questions.post_id])
    assert mixtures.min() >= 0 and np.abs(mixtures.sum(axis=1) - 1).max() < 1e-6

    question = np.repeat(np.arange(len(questions)), questions.tokens.map(len))
    _, word = np.unique(np.concatenate(questions.tokens.to_list()), return_inverse=True)

    def likelihood(mixtures: np.ndarray) -> float:
        shares = np.zeros((word.max() + 1, mixtures.shape[1]))
        np.add.at(shares, word, mixtures[question])
        return np.log((mixtures[question] * (shares / shares.sum(axis=0))[word]).sum(axis=1)).sum()

    rng = np.random.default_rng(1)
    assert likelihood(mixtures) > max(likelihood(rng.permutation(mixtures)) for _ in range(3)) + 1000
    words = spark.read.parquet(f"{tmp_path}/topics/words").toPandas()
    assert (words.groupby("topic").word.nunique() >= 15).all() and words.topic.nunique() == 10


def test_topics_separate_texts_of_different_words_and_can_be_saved(spark, tmp_path):
    rng = np.random.default_rng(3)
    texts = [(i, (rng.integers(0, 20, 400) + 20 * (i % 2)).tolist()) for i in range(60)]
    df = spark.createDataFrame(texts, "id long, words array<int>").repartition(3)
    found = topics.fit_topics(df, "words", 50, topics=2)
    assert found.shape == (50, 2) and np.allclose(found.sum(axis=0), 1)
    topics.save_topics(spark, found, f"{tmp_path}/topics")
    mixed = topics.mix_topics(df, "id", "words", topics.load_topics(spark, f"{tmp_path}/topics")).toPandas().sort_values("id")
    main = np.stack(mixed.topics).argmax(axis=1)
    assert len(set(main[::2])) == len(set(main[1::2])) == 1 and main[0] != main[1]


def test_suggested_tags_suit_their_askers(spark, tmp_path):
    got = post_topics.owner_tag_suggestions(spark, D, f"{tmp_path}/tags").toPandas().sort_values(["owner_user_id", "rank"])
    used = post_topics.tag_uses(load_posts(spark, D)).toPandas().groupby("owner_user_id").tag.agg(set)
    lists = got.groupby("owner_user_id").tag.agg(list)
    assert set(lists.index) == set(used.index)
    assert (lists.map(len) == 10).all() and (lists.map(lambda tags: len(set(tags))) == 10).all()
    assert (got.groupby("owner_user_id").score.diff().dropna() <= 0).all()
    own = [len(used[owner].intersection(tags)) for owner, tags in lists.items()]
    dealt = [len(used[owner].intersection(tags)) for owner, tags in zip(lists.index, np.random.default_rng(1).permutation(lists))]
    assert sum(own) > 1.2 * sum(dealt)
    report = spark.read.parquet(f"{tmp_path}/tags/report").first()
    assert report["tags"] >= report["suggested"] > 0
