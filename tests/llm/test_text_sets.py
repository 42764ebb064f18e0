"""Near-duplicates, digests, page text, mixing and the pipeline, on rows the tests make up."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scalelab.llm.components import connected_components
from scalelab.llm.digests import digest, edited_text, fingerprint_documents, likeness
from scalelab.llm.main_text import extract_pages, main_text
from scalelab.llm.mixing import mix_sources, pivotal_round, take_mix
from scalelab.llm.near_duplicates import covering_masks, fingerprint_links, keep_one_of_each


def test_masks_cover_every_pair_within_the_radius():
    masks, rng = covering_masks(4), random.Random(6)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        assert any(difference & m == 0 for m in masks)


def groups_by_pairs(values, radius):
    root = {v: v for v in values}
    for _ in values:
        for a in values:
            for b in values:
                if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius:
                    root[a] = root[b] = min(root[a], root[b])
    return root


@pytest.mark.parametrize(("block", "radius"), [(2, 4), (1000, 4), (2, 1), (2, 3), (1000, 3)])
def test_links_connect_what_comparing_all_pairs_connects(spark, block, radius):
    rng = random.Random(7)
    values = {0}
    for _ in range(6):
        value = rng.getrandbits(62)
        for _ in range(6):
            values.add(value)
            for bit in rng.sample(range(62), rng.randint(1, 4)):
                value ^= 1 << bit
    table = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r["node"]: r["component"] for r in connected_components(fingerprint_links(table, radius, block)).collect()}
    assert {v: found.get(v, v) for v in values} == groups_by_pairs(values, radius)


def test_a_chain_is_one_component(spark):
    edges = spark.range(50).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(edges).collect()} == {0}
    assert connected_components(edges.where("false")).count() == 0


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(8)
    long = " ".join(str(rng.random()) for _ in range(2000))
    rows = [(5, long), (3, long + " end"), (9, "something else entirely"), (9, "something else entirely"), (None, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 9]


def test_digests_of_parts_are_alike():
    information = np.arange(65536, dtype=np.int64) % 977
    rng = random.Random(9)
    a, b = (bytes(rng.choices(range(97, 123), k=20_000)) for _ in range(2))
    assert likeness(digest(a, information), digest(a, information)) == 1
    assert likeness(digest(a, information), digest(b, information)) < 0.2
    assert 0.3 < likeness(digest(a, information), digest(a[:10_000] + b[:10_000], information)) < 0.9
    assert digest(b"", information) == b"" and likeness(b"", b"") == 1 and likeness(b"", digest(b"x", information)) == 0


def test_documents_are_compared_with_the_next_lower_id(spark):
    texts = {i: f"text number {i} " * (i % 7) for i in range(60)}
    docs = spark.createDataFrame([(i, t or None) for i, t in texts.items()], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in fingerprint_documents(docs, tasks=3).collect()}
    assert sorted(rows) == sorted(texts)
    edited = spark.createDataFrame([(i, edited_text(texts[i], texts[(i - 1) % 60])) for i in texts], "doc_id long, edited string")
    for r in edited.select("doc_id", F.sha2("edited", 256).alias("hash")).collect():
        assert rows[r["doc_id"]]["edited_sha256"] == r["hash"]
    assert fingerprint_documents(docs.where("doc_id = 8"), tasks=2).first()["near_next"] == 1
    assert fingerprint_documents(docs.where("false"), tasks=2).count() == 0


def test_digests_depend_on_the_texts_alone(spark):
    rng = random.Random(10)
    docs = spark.createDataFrame([(i, "".join(rng.choices("abc é", k=rng.randint(0, 90)))) for i in range(100)], "doc_id long, text string")
    one, many = ({r["doc_id"]: r["fingerprint"] for r in fingerprint_documents(docs.repartition(n), tasks=2).collect()} for n in (1, 16))
    assert one == many


def test_short_texts_that_share_half_are_alike():
    information = np.full(65536, 100)
    a, b = b"the quick brown fox jumps", b"the quick brown cat sleeps"
    assert likeness(digest(a, information), digest(b, information)) > 0.1
    assert likeness(digest(a, information), digest(b"nothing else is like it", information)) < 0.1


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><main><h1>Head &amp; more</h1><p>First   para
graph with words.<p>Second <b>bold</b>.</main><div id="comments"><p>I disagree with all of this</p></div>
<form><p>Sign up</p></form><footer><p>Imprint</p></footer><script>var a = "<p>no</p>";</script></body></html>"""


def test_page_text_is_the_article(spark):
    assert main_text(PAGE, {}) == "Head & more\nFirst para graph with words.\nSecond bold."
    pages = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (4, "u", "no markup at all"), (5, "u", "<p>cut off <b"), (6, "u", "<nav>x")]
    rows = {r["page_id"]: r for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert rows[1]["text"].startswith("Head & more\n") and rows[1]["n_chars"] == len(rows[1]["text"])
    assert [rows[i]["text"] for i in (2, 3, 4, 6)] == ["", "", "no markup at all", ""]


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">%s</div>', '<div id="page" class="site-header-fixed">%s</div>', "<a title=it's>%s",
    '<div class="search-page">%s</div>', '<form id=all><div class="header">%s</div></form>', "<div class='a' \">%s</div>",
])
def test_wrappers_do_not_take_the_article_with_them(wrapper):
    article = f"<h1>A title</h1><p>{'Some words of text. ' * 9}</p><p class='side-effects'>It's done.</p><div class=share-price>Up 3.</div>"
    page = f'<body><nav><a>Home</a></nav>{wrapper % article}<div class="site-footer">Imprint</div><div id=comments>{"No! " * 900}</div></body>'
    lines = main_text(page, {}).split("\n")
    assert lines[0].endswith("A title") and lines[2:] == ["It's done.", "Up 3."]


@pytest.mark.parametrize("scrap", ["<a ", "<", '<a b="', "<!--", "<form>", "<script>", "<div class='ad'>", "</", "<a =\"'"])
def test_broken_markup_takes_linear_time(scrap):
    start = time.process_time()
    main_text(scrap * (1_000_000 // len(scrap)), {})
    assert time.process_time() - start < 5


def test_lists_and_links_of_an_article_stay(spark):
    menu = "<nav><ul>" + "<li><a href=/>Menu</a></li>" * 20 + "</ul></nav>"
    prose = "<p>" + "some words of an article " * 3 + "</p>"
    items = "<ul>" + "<li>salt</li><li>warm water</li>" * 4 + "</ul>"
    links = "<ul>" + "".join(f'<li><a href="#{i}">Part {i}</a></li>' for i in range(12)) + "</ul>"
    bodies = [prose] * 60 + [b for extra in (items, links) for b in (extra + prose, prose + extra + prose, prose + extra)]
    pages = [(i, "u", f"<html><body>{menu}<article>{body}</article></body></html>") for i, body in enumerate(bodies)]
    rows = {r["page_id"]: r["text"] for r in extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i, body in enumerate(bodies):
        assert len(rows[i].split("\n")) == body.count("<p>") + body.count("<li>")


def test_rounding_keeps_the_words():
    rng = np.random.default_rng(1)
    sizes, parts = rng.integers(0, 50, 500), np.full(500, 0.3)
    rounded = pivotal_round(sizes, parts, rng)
    assert (rounded * sizes).sum() == pytest.approx((parts * sizes).sum())
    assert ((rounded > 0) & (rounded < 1)).sum() <= 1
    chances = np.mean([pivotal_round(np.arange(1, 21), np.full(20, 0.4), np.random.default_rng(i)) for i in range(3000)], axis=0)
    assert np.abs(chances - 0.4).max() < 0.05


def test_sources_meet_their_targets(spark):
    rng = random.Random(10)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(600)] + [(900, None, "d")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs, block_rows=50)
    sums = mixed.groupBy("source").agg(
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"), F.max("source_size").alias("size")
    ).collect()
    for r in sums:
        assert abs(r["taken"] - r["target"]) <= 40 and r["target"] <= 2 * r["size"] + 1e-6
    assert sum(r["target"] for r in sums) == pytest.approx(1.5 * sum(r["size"] for r in sums))
    again = mix_sources(docs.repartition(7), block_rows=50)
    order = ["doc_id", "copies"]
    assert sorted(map(tuple, mixed.select(order).collect())) == sorted(map(tuple, again.select(order).collect()))
    assert take_mix(docs).columns == docs.columns and mix_sources(docs.where("false")).count() == 0


def test_stages_keep_the_document_columns(spark, tmp_path):
    rng = random.Random(11)
    words = [str(n) for n in range(500)]
    docs = [(i, " ".join(rng.choices(words, k=60)), "en", "a", 1) for i in range(80)] + [(99, None, None, None, None)]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, 0) for i in range(20)], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([(1, docs[5][1])], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns == tables["documents"].columns
    kept = {r["doc_id"] for r in mixed.collect()}
    assert 5 not in kept and len(kept) > 40
