"""Edge cases on small tables built here; all values are made up for the tests."""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from scalelab.functions.arrays import argmax, one_hot, pad_left, scale_tensor
from scalelab.functions.text import concat_text, merge_tags, sequence_tokens, split_words, trim_spaces
from scalelab.operators.clean import drop_header_rows, fill_numeric, map_labels
from scalelab.operators.features import (
    apply_index,
    encode_sequences,
    fit_vocabulary,
    frequency_index,
    minmax_scale,
    standard_scale,
    vocabulary_lookup,
)
from scalelab.operators.models import perceptron_forward, read_perceptron, perceptron_scorer, tensor_classifier
from scalelab.operators.ordering import exact_split, resample, row_index
from scalelab.operators.profile import exact_quantiles, null_counts, pivot_counts, word_count
from scalelab.plans import cars, digits
from scalelab.plans.corpus import count_words_in_folder
from scalelab.plans.posts import POSTS_SCHEMA, stage_posts
from scalelab.sources.files import read_json, write_csv, write_json_lines
from tests.conftest import data_dir


def _one(spark, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl)


def test_word_separators(spark):
    text = "a  b\tc\nd\re\ff\x0bg\xa0h Word word word, "
    got = _one(spark, text).select(split_words("v").alias("w")).first()["w"]
    assert got == ["a", "b", "c", "d", "e", "f\x0bg\xa0h", "Word", "word", "word,"]
    assert _one(spark, " \t \f").select(split_words("v").alias("w")).first()["w"] == []


def test_word_count_counts_every_token(spark):
    lines = ["The cat, the cat", "", "  \t", "CAT\tcat\r", "emoji 😀 😀"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    got = {r["word"]: r["count"] for r in word_count(df).collect()}
    expected = Counter(t for x in lines for t in x.replace("\t", " ").replace("\r", " ").split(" ") if t)
    assert got == dict(expected)


def test_text_assembly_null_and_trim(spark):
    df = spark.createDataFrame([(" t ", "b\t", None), (None, "b", "x")], "a string, b string, c string")
    rows = df.select(trim_spaces(concat_text(["a", "b", F.coalesce("c", F.lit(" "))])).alias("t")).collect()
    assert rows[0]["t"] == "t  b\t"
    assert rows[1]["t"] is None


def test_merge_tags(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None), (" Spark", None, "SQL", None, "x\xa0"), ("\tA", "B", None, None, None)],
        "t1 string, t2 string, t3 string, t4 string, t5 string",
    )
    got = [r["m"] for r in df.select(merge_tags(["t1", "t2", "t3", "t4", "t5"]).alias("m")).collect()]
    assert got == ["", "spark   sql   x", "a b"]


def test_sequence_tokens_keep_apostrophe_and_cr(spark):
    got = _one(spark, "Don't-stop\tNOW!\r ok").select(sequence_tokens("v").alias("t")).first()["t"]
    assert got == ["don't", "stop", "now", "\r", "ok"]


def test_header_rows_and_null_status_dropped(spark):
    df = spark.createDataFrame([("open",), ("OpenStatus",), ("OpenStatus\r",), (None,), ("OpenStatus ",)], "s string")
    assert [r["s"] for r in drop_header_rows(df, "s", "OpenStatus").collect()] == ["open", "OpenStatus "]


def test_fixed_label_codes(spark):
    df = spark.createDataFrame([("open",), ("Open",), ("open ",), (None,), ("too localized",)], "s string")
    assert [r["c"] for r in df.select(map_labels("s").alias("c")).collect()] == [3, None, None, None, 4]


def test_frequency_index_ties_sort_as_text(spark):
    df = spark.createDataFrame([(v,) for v in [2, 10, 2, 10, 7, 3, 3, 3]], "v int")
    got = {r["v"]: r["index"] for r in frequency_index(df, "v").collect()}
    assert got == {3: 0.0, 10: 1.0, 2: 2.0, 7: 3.0}


def test_fill_numeric_replaces_null_and_nan(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.5, 2.0)], "a double, b double")
    assert [tuple(r) for r in fill_numeric(df, ["a", "b"]).collect()] == [(0.0, 0.0), (1.5, 2.0)]


def test_scaling_edge_cases(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, c double")
    rows = standard_scale(df, ["a", "c"]).collect()
    assert [r["scaled"][1] for r in rows] == [0.0, 0.0]
    assert rows[1]["scaled"][0] == pytest.approx(3.0 / math.sqrt(2.0))
    assert df.select(minmax_scale("c", 5.0, 5.0).alias("s")).first()["s"] is None
    assert df.select(minmax_scale("a", 1.0, 3.0).alias("s")).collect()[1]["s"] == 1.0


def test_padding_and_truncation(spark):
    df = spark.createDataFrame([([1, 2, 3],), ([],), ([1, 2, 3, 4, 5, 6],)], "a array<int>")
    got = [r["p"] for r in df.select(pad_left("a", 4).alias("p")).collect()]
    assert got == [[0, 1, 2, 3], [0, 0, 0, 0], [3, 4, 5, 6]]


def test_vocabulary_ranks_and_num_words_cut(spark):
    df = spark.createDataFrame([(1, ["b", "a", "c"]), (2, ["a", "c", "d"]), (3, ["z"])], "k long, t array<string>")
    vocab = {r["word"]: (r["n"], r["rank"]) for r in fit_vocabulary(df, "k", "t").collect()}
    assert vocab == {"a": (2, 1), "c": (2, 2), "b": (1, 3), "d": (1, 4), "z": (1, 5)}
    lookup = vocabulary_lookup(fit_vocabulary(df, "k", "t"), num_words=3)
    seqs = [r["s"] for r in df.select(encode_sequences("t", lookup, 3).alias("s")).orderBy(F.lit(1)).collect()]
    assert sorted(seqs) == sorted([[0, 1, 2], [0, 1, 2], [0, 0, 0]])


def test_row_index_with_hot_key_is_gap_free(spark):
    rows = [(7,)] * 300 + [(i,) for i in range(600)]
    df = spark.createDataFrame(rows, "k long").repartition(5)
    for parts in (1, 3, 16):
        got = row_index(df, ["k"], num_partitions=parts).collect()
        idx = sorted(r["row_index"] for r in got)
        assert idx == list(range(len(rows)))
        ordered = [r["k"] for r in sorted(got, key=lambda r: r["row_index"])]
        assert ordered == sorted(k for (k,) in rows)


def test_exact_split_sizes(spark):
    df = spark.createDataFrame([(i % 17,) for i in range(101)], "k long")
    for size in (0.2, 0.3):
        rows = exact_split(df, size, ["k"], 42).collect()
        assert sum(r["part"] == "test" for r in rows) == math.ceil(size * 101)


def test_exact_split_moves_no_text(spark):
    df = spark.range(500).select("id", F.lit("text").alias("text"))
    plan = exact_split(df, 0.2, ["id"], 42)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "ExistingRDD" not in plan


def test_header_rows_lose_one_carriage_return_only(spark):
    df = spark.createDataFrame([("OpenStatus",), ("OpenStatus\r",), ("OpenStatus\r\r",), ("open",)], "s string")
    assert [r["s"] for r in drop_header_rows(df, "s", "OpenStatus").collect()] == ["OpenStatus\r\r", "open"]


def test_small_label_table_is_broadcast_and_text_stays_in_place(spark):
    posts = spark.range(2000).select((F.col("id") % 5).cast("string").alias("status"), F.repeat(F.lit("x"), 900).alias("body"))
    labels = frequency_index(posts, "status")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = apply_index(posts, labels, "status", "index")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_rejected_rows_are_kept(spark, tmp_path):
    d = data_dir("odd")
    kept = cars.car_feature_vectors(spark, d, f"{tmp_path}/cars").count()
    assert kept + spark.read.parquet(f"{tmp_path}/cars").count() == cars.load_cars(spark, d).count()
    kept = digits.digit_tensor_scale(spark, d, f"{tmp_path}/images").count()
    rejected = spark.read.parquet(f"{tmp_path}/images")
    assert rejected.columns == ["image_id", "n_values"] and rejected.where("n_values = 784").count() == 0
    assert kept + rejected.count() == digits.load_images(spark, d).count()


def test_resample_exact_size_and_valid_ids(spark):
    df = spark.createDataFrame([(i * 10,) for i in range(37)], "image_id long")
    draws = resample(df, 1000, 3, 7, ["image_id"]).collect()
    assert len(draws) == 3000
    assert {(r["round_no"], r["draw_no"]) for r in draws} == {(a, b) for a in range(3) for b in range(1000)}
    assert {r["image_id"] for r in draws} <= {i * 10 for i in range(37)}


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(v, None) for v in [1.0, 2.0, 3.0, 4.0]] + [(None, None)], "a double, b double")
    got = {(r["column_name"], r["prob"]): r["value"] for r in exact_quantiles(df, ["a", "b"], [0.25, 0.5]).collect()}
    assert got[("a", 0.25)] == pytest.approx(1.75) and got[("a", 0.5)] == pytest.approx(2.5)
    assert got[("b", 0.25)] is None


def test_null_counts_and_pivot(spark):
    df = spark.createDataFrame(
        [(1, "open"), (1, "open"), (1, "off topic"), (None, "open"), (2, "Open"), (3, None)], "o long, s string"
    )
    assert {r["column_name"]: r["nulls"] for r in null_counts(df).collect()} == {"o": 1, "s": 1}
    piv = {r["o"]: tuple(r)[1:] for r in pivot_counts(df, "o", "s", ["open", "off topic"], ["open", "off_topic"]).collect()}
    assert piv == {1: (2, 1)}


def test_array_helpers(spark):
    df = spark.createDataFrame([([0.1, 0.7, 0.7], 2, [0, 255, 128])], "p array<double>, y int, x array<int>")
    r = df.select(argmax("p").alias("a"), one_hot("y", 4).alias("h"), scale_tensor("x").alias("s")).first()
    assert r["a"] == 1 and r["h"] == [0.0, 0.0, 1.0, 0.0]
    assert r["s"] == pytest.approx([0.0, 1.0, 128 / 255], abs=1e-7)


def test_csv_export_round_trip_and_header_lines(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up export rows with awkward text, plus a header line repeated as data.
    base = dict(post_creation_date=None, owner_user_id=None, owner_creation_date=None,
                reputation_at_post_creation=1, owner_undeleted_answer_count=0,
                tag1=None, tag2="", tag3=" x ", tag4="a\r\nb", tag5='say "hi"', post_closed_date=None)
    rows = [
        {**base, "post_id": 1, "title": " padded ", "body_markdown": "line\nbreak\r\n\tcode", "open_status": "open"},
        {**base, "post_id": 2, "title": "", "body_markdown": None, "open_status": "OpenStatus\r"},
        {**base, "post_id": 3, "title": "ü", "body_markdown": "x,y", "open_status": "off topic\r"},
        {**base, "post_id": 4, "title": "t", "body_markdown": "b", "open_status": None},
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in POSTS_SCHEMA.fields) for r in rows], POSTS_SCHEMA)
    export = os.path.join(folder, "export")
    write_csv(df.repartition(3), export)  # several files, each with its own header
    staged = stage_posts(spark, export, os.path.join(folder, "staged"))
    got = sorted((tuple(r) for r in staged.collect()), key=lambda t: t[0])
    expected = sorted((tuple(r) for r in df.where("post_id IN (1, 3)").collect()), key=lambda t: t[0])
    assert got == expected
    with pytest.raises(Exception):
        stage_posts(spark, export, os.path.join(folder, "staged"))


def test_json_missing_key_is_null(spark):
    folder = tempfile.mkdtemp(prefix="json-test-")
    df = spark.createDataFrame([(1, "Ana ", None), (2, None, 30)], "person_id long, name string, age long")
    write_json_lines(df, os.path.join(folder, "p"))
    with open([os.path.join(folder, "p", f) for f in os.listdir(os.path.join(folder, "p")) if f.endswith(".json")][0]) as fh:
        text = fh.read()
    assert "null" not in text
    back = read_json(spark, os.path.join(folder, "p")).select("person_id", "name", "age")
    assert sorted(tuple(r) for r in back.collect()) == [(1, "Ana ", None), (2, None, 30)]


def test_word_count_files_job(spark):
    folder = tempfile.mkdtemp(prefix="wc-test-")
    src = os.path.join(folder, "in", "sub")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as fh:
        fh.write("b a a\n\nA\ta\f!\n")
    with open(os.path.join(folder, "in", "b.txt"), "w") as fh:
        fh.write("a b\n")
    out = os.path.join(folder, "out")
    got = {r["word"]: r["count"] for r in count_words_in_folder(spark, os.path.join(folder, "in"), out).collect()}
    assert got == {"a": 4, "b": 2, "A": 1, "!": 1}
    for name in os.listdir(out):
        if name.startswith("part-"):
            words = [line.split("\t")[0] for line in open(os.path.join(out, name)).read().splitlines()]
            assert words == sorted(words)
    with pytest.raises(Exception):
        count_words_in_folder(spark, os.path.join(folder, "in"), out)


def test_worker_scorer_matches_mllib(spark):
    rng = np.random.default_rng(0)
    x = rng.random((60, 6))
    y = (x[:, 0] + x[:, 1] > 1).astype(float) + (x[:, 2] > 0.5)
    df = spark.createDataFrame([(row.tolist(), float(lab)) for row, lab in zip(x, y)], "f array<float>, label double")
    train = df.select(array_to_vector("f").alias("features"), "label")
    model = tensor_classifier(6, 3, hidden=(5,), max_iter=50, seed=3).fit(train)
    path = os.path.join(tempfile.mkdtemp(prefix="mlp-test-"), "model")
    model.save(path)
    layers, weights = read_perceptron(path)
    assert layers == [6, 5, 3]
    ours = perceptron_forward(np.array([r["f"] for r in df.collect()], dtype=np.float32), layers, weights)
    theirs = np.array([r["probability"].toArray() for r in model.transform(train).collect()])
    assert np.allclose(ours, theirs, atol=1e-6)
    scored = df.select(perceptron_scorer(path, 6)("f").alias("p")).collect()
    assert np.allclose(np.array([r["p"] for r in scored]), theirs, atol=1e-5)


def test_explode_elements_keeps_only_present_elements(spark):
    from scalelab.functions.arrays import explode_elements

    df = spark.createDataFrame(
        [(1, ["a", None, "b"]), (2, []), (3, None), (4, ["a"])], "k int, xs array<string>"
    )
    got = sorted((r["k"], r["x"]) for r in explode_elements(df, "xs", "x", keep=("k",)).collect())
    assert got == [(1, "a"), (1, "b"), (4, "a")]
    with_pos = explode_elements(df, "xs", "x", keep=("k",), position="p").collect()
    assert sorted((r["k"], r["p"], r["x"]) for r in with_pos) == [(1, 0, "a"), (1, 2, "b"), (4, 0, "a")]


def _vocabulary_by_brute_force(rows):
    counts, first = Counter(), {}
    for key, tokens in rows:
        for pos, t in enumerate(tokens or []):
            counts[t] += 1
            first[t] = min(first.get(t, (key, pos)), (key, pos))
    order = sorted(counts, key=lambda t: (-counts[t], first[t], t))
    return {t: (counts[t], i + 1) for i, t in enumerate(order)}


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_vocabulary_ties_go_to_first_occurrence(spark, key_type):
    # Negative and extreme keys check the packed (key, position) order; a
    # string key takes the struct path.
    raw = [
        (-(2**63), ["z", "y", "x"]),
        (-5, ["y", "z"]),
        (0, ["x", "w", "w"]),
        (7, None),
        (2**63 - 1, ["v", "x", "y", "z"]),
        (3, []),
        (9, ["q"]),
        (9, ["p"]),  # a repeated key with different words: they tie on count and first position
    ]
    rows = [(str(k) if key_type == "string" else k, t) for k, t in raw]
    df = spark.createDataFrame(rows, f"k {key_type}, tokens array<string>")
    got = {r["word"]: (r["n"], r["rank"]) for r in fit_vocabulary(df, "k", "tokens").collect()}
    assert got == _vocabulary_by_brute_force(rows)
