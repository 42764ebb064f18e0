"""Quality, toxicity and byte-model scores, on texts the tests make up."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from scalelab.llm import quality
from scalelab.llm.context_tree import DEPTH, ByteModel, byte_sequences, fit_tree, score_texts, word_hashes
from scalelab.llm.quality import ACCEPT, keep_good, preference_pairs, score_quality
from scalelab.llm.toxicity import TOXIC, ToxicityModel, chance_of_at_most, maximal_segments, score_toxicity

WORDS = "river stone light garden window morning letter table summer winter paper music".split()


def sentence(rng, n=40, more=()):
    return " ".join(rng.choices([*WORDS, *more], k=n)).capitalize() + "."


@pytest.fixture(scope="module")
def corpus(spark):
    """Good, junk and rude texts with labels, and a few odd rows."""
    rng = random.Random(4)
    docs, labels = [], []
    for i in range(240):
        junk, rude = i % 4 == 0, i % 5 == 0
        text = sentence(rng, more=["blockhead", "nitwit"] if rude else ())
        docs.append((i, text.upper().replace(" ", "!! ") if junk else text, "a"))
        if i < 200:
            labels.append((i, int(not junk), int(rude)))
    docs += [(900, None, None), (901, "", None), (902, "word " * 30_000, "b"), (902, "word " * 30_000, "b")]
    return (
        spark.createDataFrame(docs, "doc_id long, text string, label string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )


def test_quality_tells_junk_from_prose(corpus):
    docs, labels = corpus
    rows = score_quality(docs, labels).collect()
    assert len(rows) == docs.count()
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= ACCEPT) for r in rows)
    right = [r["predicted"] == (r["doc_id"] % 4 != 0) for r in rows if r["doc_id"] < 240]
    assert sum(right) / len(right) > 0.95
    assert keep_good(docs, docs, labels).columns == docs.columns


def test_quality_learns_from_every_labelled_document(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality, "preference_pairs", lambda examples: seen.append(examples.count()) or preference_pairs(examples))
    n = 50_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "Fair words.").otherwise("B!D #").alias("text"))
    labels = docs.select("doc_id", (1 - F.col("doc_id") % 2).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels, F.lit(True))
    assert seen == [n]
    assert [r[0] >= ACCEPT for r in docs.where("doc_id < 2").orderBy("doc_id").select(model.score()).collect()] == [True, False]


def test_quality_without_labels_accepts_everything(corpus):
    docs, labels = corpus
    assert {r["predicted"] for r in score_quality(docs, labels.where("false")).collect()} == {1}


def test_toxicity_finds_rude_texts(corpus):
    docs, labels = corpus
    rows = {r["doc_id"]: r for r in score_toxicity(docs, labels).collect()}
    right = [(rows[i]["score"] >= TOXIC) == (i % 5 == 0) for i in range(240)]
    assert sum(right) / len(right) > 0.95
    assert rows[900]["score"] == rows[901]["score"] == 0.0
    assert {r["score"] for r in score_toxicity(docs, labels.where("false")).collect()} == {0.0}


def test_many_weak_passages_make_a_long_text_toxic():
    model = ToxicityModel({b"nitwit": 3.0}, 1.0)
    n = 2_000  # clean text of this length is expected to have 100 such segments
    assert model.rarity(n, [3.0] * 200) > 0.99 and model.rarity(n, [3.0] * 60) < 0.01
    assert model.rarity(100_000, [3.0] * 6_000) > 0.99
    for mean in (0.01, 3.0, 40.0):
        terms = [math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(90)]
        for k in (0, 2, 39, 80):
            assert chance_of_at_most(k, math.log(mean)) == pytest.approx(sum(terms[: k + 1]))


def segments_by_definition(values):
    """Take the highest-scoring stretch (first, then shortest), and go on to its left and right."""
    spans = [(sum(values[a:b]), a, b) for a, b in itertools.combinations(range(len(values) + 1), 2)]
    best = max(spans, key=lambda s: (s[0], -(s[2] - s[1]), -s[1]), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    _, a, b = best
    return segments_by_definition(values[:a]) + [(a, b)] + [(x + b, y + b) for x, y in segments_by_definition(values[b:])]


def test_segments_match_their_definition():
    rng = random.Random(5)
    for _ in range(200):
        values = [rng.choice([-0.25, -0.25, rng.random() + 0.01]) for _ in range(rng.randint(0, 14))]
        scored = [(i, v) for i, v in enumerate(values) if v > 0]
        assert [(a, b) for a, b, _ in maximal_segments(scored, 0.25)] == segments_by_definition(values)


def model_of(texts):
    """The whole tree of the texts, built in one piece."""
    codes, counts = np.unique(byte_sequences([t.lower().encode() + b"\0" for t in texts])[0], return_counts=True)
    return ByteModel(fit_tree(codes, counts)[0])


def test_byte_model_is_a_distribution_and_learns(corpus):
    docs, _ = corpus
    model = model_of([r["text"] for r in docs.where("doc_id < 240").collect()])
    codes = byte_sequences([b"the river stone"])[0]
    for code in codes[[0, 3, 9]]:
        every = (code >> np.uint64(8) << np.uint64(8)) | np.arange(256, dtype=np.uint64)
        assert sum(10 ** model.log10(every)) == pytest.approx(1, abs=1e-4)
    known, noise = (-model.log10(byte_sequences([t])[0]).mean() / math.log10(2) for t in (b"river stone light", b"zqxj kvwp qqzz xx"))
    assert known < 3 < noise


def test_bytes_new_to_a_very_frequent_context_keep_a_finite_score():
    known, new = byte_sequences([b"aaaaao"])[0][-1:], byte_sequences([b"aaaaa "])[0][-1:]
    for times in (10**6, 10**8, 10**11):
        model = ByteModel(fit_tree(known, np.array([times]))[0])
        assert model.log10(new)[0] == pytest.approx(-math.log10(times), abs=3)
        assert -1e-5 < model.log10(known)[0] <= 0


def test_rare_contexts_count_however_long_the_corpus(spark):
    texts = ["river stone " * 150_000] * 5 + ["Quick zephyrs vex bold jump rope fans", "Jinxed wizards pluck ivy from my quilt"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    model = model_of(texts[:-1])
    rows = {r["doc_id"]: r["score"] for r in score_texts(docs, docs.where("doc_id < 6")).collect()}
    for i in (0, 5, 6):
        expected = model.log10(byte_sequences([texts[i].lower().encode() + b"\0"])[0]).sum()
        assert rows[i] == pytest.approx(expected, rel=1e-5)


def test_byte_sequences_keep_texts_apart():
    codes, starts = byte_sequences([b"ab", b"", b"abc"])
    assert list(starts) == [0, 2, 2] and len(codes) == 5
    assert codes[0] == codes[2] == ord("a") and int(codes[3]) == ord("a") << 8 * DEPTH | ord("b")


def test_word_probability_matches_counting(spark, corpus):
    docs, _ = corpus
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    counts = {}
    for i, text in texts:
        if i < 100:
            for word in [*text.lower().split(), None]:
                counts[word] = counts.get(word, 0) + 1
    total = sum(counts.values())
    rows = score_texts(docs, docs.where("doc_id < 100")).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(i for i, _ in texts)
    by_id = {r["doc_id"]: r for r in rows}
    for i, text in texts:
        words = [*text.lower().split(), None]
        expected = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words)
        row = by_id[i]
        assert row["n_tokens"] == len(words) and row["n_known"] == sum(w in counts for w in words)
        assert row["base_score"] == pytest.approx(expected) and row["score"] < 0


def test_word_hashes_depend_on_the_word_alone():
    hashes, owner = word_hashes([b"a bb\ta", b"", b" bb  ccc"])
    assert list(owner) == [0, 0, 0, 2, 2]
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes)) == 3
