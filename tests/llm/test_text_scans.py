"""License notices, secrets and benchmark passages, on rows the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
import textwrap

from pyspark.sql import functions as F

from scalelab.llm.credentials import redact_secrets, scan_secrets
from scalelab.llm.decontaminate import best_match, find_benchmark_items, without_benchmark
from scalelab.llm.licenses import TEMPLATES, notice_matches, scan_licenses

DOCS = "doc_id long, text string, source string, live string, copies int"


def docs_of(spark, texts, sources=None):
    """Documents with two further columns whose names the operators use themselves."""
    rows = [(i, t, (sources or {}).get(i, "a"), "x", 7) for i, t in texts]
    return spark.createDataFrame(rows, DOCS)


def test_licenses_give_places_and_labels(spark):
    texts = [
        (1, "The MIT License. mit-license MIT license"), (2, None), (3, ""), (4, "general public  LICENSE"),
        (5, "a\nLicensed under CC BY-NC 4.0.\nb"), (5, "a\nLicensed under CC BY-NC 4.0.\nb"), (None, "apache license"),
        (7, "submit licenses mit é license"),
    ]
    rows = [tuple(r) for r in scan_licenses(docs_of(spark, texts)).collect()]
    by_id = {r[0]: r for r in rows}
    assert by_id[1] == (1, 7, 3, 1, 5, "mit", "mit", 1.0)
    assert by_id[2] == (2, 0, 0, None, None, "", "", 0.0) and by_id[3][1:] == by_id[2][1:]
    assert by_id[4][2:6] == (1, 0, 0, "gpl") and by_id[None][5] == "apache"
    assert [r[6] for r in rows if r[0] == 5] == ["cc-by-nc"] * 2
    assert by_id[7][2] == 0
    assert scan_licenses(docs_of(spark, [])).count() == 0


def test_notice_join_finds_what_comparing_all_pairs_finds(spark):
    rng = random.Random(1)
    words = "free to use copy and share this work under the terms of a license".split()
    templates = (("x", "free to use and copy"), ("y", "share this work under the terms of a license"), ("z", "copy license"))
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 14))) for _ in range(300)]
    found = notice_matches(docs_of(spark, list(enumerate(lines))), templates=templates, containment=0.7)
    got = {(r["id"], r["label"]) for r in found.select("key.id", "label").collect()}
    expected = {
        (i, label) for i, line in enumerate(lines) for label, t in templates
        if len(set(t.split()) & set(line.split())) >= 0.7 * len(set(t.split()))
    }
    assert got == expected and expected


def test_notices_are_found_however_they_are_wrapped(spark):
    cases = [
        (label, "\n".join(f" * {line}" for line in textwrap.wrap(f"{'Some file. ' * lead}{notice}, as is.", width)))
        for label, notice in TEMPLATES for width in (30, 70, 75, 80) for lead in (0, 3, 5)
    ]
    docs = docs_of(spark, [(i, text) for i, (_, text) in enumerate(cases)])
    rows = {r["doc_id"]: r["labels"].split(",") for r in scan_licenses(docs).collect()}
    assert [i for i, (label, _) in enumerate(cases) if label not in rows[i]] == []
    # The words of a short notice, but far apart.
    apart = docs_of(spark, [(1, f"licensed {'word ' * 30}\n{'word ' * 9}under cc by nc")])
    assert scan_licenses(apart).first()["labels"] == ""
    line = docs_of(spark, [(1, f"licensed {'word ' * 200} under {'word ' * 200} cc {'word ' * 200} by nc"),
                           (2, f"{'word ' * 300} licensed under cc by-nc {'word ' * 300}")])
    assert {r["doc_id"]: r["labels"] for r in scan_licenses(line).collect()} == {1: "", 2: "cc-by-nc"}


# Made up for the test, like all credentials here.
KEY = "0123456789abcdef0123456789abcdef"


def test_secrets_are_judged_by_their_owners(spark):
    shared, owned = "Xy12" * 8, "Zw98" * 8
    texts = [(i, f"é see {shared}") for i in range(5)] + [
        (10, f"é token = '{KEY}' pass"), (11, f"mine {owned}"), (12, None), (13, ""), (14, "secret: abc token: abcdefg"),
    ]
    sources = {i: f"owner{i}" for i in range(5)}
    rows = {r["doc_id"]: r for r in scan_secrets(docs_of(spark, texts, sources)).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["spans"] == "" and rows[0]["n_live"] == 0
    assert rows[11]["spans"] == "opaque:5:37" and rows[11]["n_live"] == 1
    assert rows[10]["spans"] == "assign:2:43,hex:11:43" and (rows[10]["n_assign"], rows[10]["n_hex"]) == (1, 1)
    assert rows[14]["n_assign"] == 1 and rows[12]["spans"] == rows[13]["spans"] == ""
    clean = docs_of(spark, texts, sources)
    redacted = redact_secrets(clean)
    assert redacted.columns == clean.columns
    kept = {r["doc_id"]: r["text"] for r in redacted.collect()}
    assert len(kept) == len(texts) and kept[0] == texts[0][1] and kept[12] is None
    assert kept[11] == "mine [SECRET]" and KEY not in kept[10]


def test_a_value_in_very_many_documents_is_an_example(spark):
    # Both values are made up for the test.
    copied, owned = "Xy12" * 8, "Zw98" * 8
    docs = docs_of(spark, [(i, f"see {copied}") for i in range(150)] + [(i, f"mine {owned}") for i in range(200, 220)])
    live = {r["doc_id"]: r["n_live"] for r in scan_secrets(docs).collect()}
    assert live[0] == 0 and live[200] == 1
    kept = {r["doc_id"]: r["text"] for r in redact_secrets(docs).collect()}
    assert kept[0] == f"see {copied}" and kept[200] == "mine [SECRET]"


def test_only_the_secret_itself_is_replaced(spark):
    # Made up: an ordinary word in the place of a token, and two patterns that find the same value.
    rows = [
        (1, "The winter was long. token: winter comes; midwinters are cold.", "a", 0),
        (2, f"é key {KEY}, api_key={KEY}; end", "a", 1), (None, None, None, 2), (3, "", "b", 3),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _key int")
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert {r["_key"]: r["text"] for r in redacted.collect()} == {
        0: "The winter was long. token: [SECRET] comes; midwinters are cold.",
        1: "é key [SECRET], api_key=[SECRET]; end", 2: None, 3: "",
    }
    assert scan_secrets(docs.where("false")).count() == redact_secrets(docs.where("false")).count() == 0


def test_fixed_patterns_find_what_plain_expressions_find(spark):
    rng = random.Random(9)
    # Made-up scraps that are, contain or nearly are secrets.
    scraps = ["password", "Secret", "api-key", "APIKEY", " : ", "=", "'", '"', "abc123", "hunter2hunter2", "é", "\n", " ",
              "AKIA" + "Z9" * 9, "AKIA" + "Z9" * 3, KEY, KEY[:20], "word", "=="]
    texts = [(i, "".join(rng.choices(scraps, k=rng.randint(0, 14)))) for i in range(400)]
    patterns = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]+", 0, 24),
    ]
    got = {r["doc_id"]: r for r in scan_secrets(docs_of(spark, texts)).collect()}
    for doc_id, text in texts:
        found = [
            (m.start(), rank, m.end(), kind) for rank, (kind, pattern, group, least) in enumerate(patterns)
            for m in re.finditer(pattern, text) if len(m[group]) >= least
        ]
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        assert got[doc_id]["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()


def edits_by_table(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        above, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (a != b)))
    return min(row)


def test_bit_parallel_distance_matches_the_table():
    rng = random.Random(2)
    for _ in range(300):
        item = "".join(rng.choices("abc", k=rng.randint(1, 80)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 90)))
        assert best_match(item, text)[0] == edits_by_table(item, text)


def test_benchmark_items_are_found_despite_edits(spark):
    item = "the quick brown fox jumps over the lazy dog while the band plays on until the morning comes"
    changed = item.replace("quick", "quack").replace("band", "bands")
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "?!"), (4, "")], "item_id long, text string")
    texts = [
        (1, f"so: {item.upper()}!"), (2, f"x {changed} y"), (3, item[:40]), (4, None), (5, ""),
        (6, re.sub(" ", "  ", item)), (7, "unrelated " * 2000 + item),
    ]
    docs = docs_of(spark, texts)
    assert {tuple(r) for r in find_benchmark_items(docs, benchmark).collect()} == {(1, 1, 0), (2, 1, 2), (6, 1, 0), (7, 1, 0)}
    assert sorted(r["doc_id"] for r in without_benchmark(docs, benchmark).collect()) == [3, 4, 5]
    assert find_benchmark_items(docs, benchmark.where(F.lit(False))).count() == 0


def test_items_without_an_id_are_found_and_words_are_whole(spark):
    benchmark = spark.createDataFrame([(None, "cat"), (None, "green door"), (4, "dog")], "item_id long, text string")
    docs = docs_of(spark, [(1, "concatenate dogma"), (2, "A cat, a dog."), (3, "green door, cat")])
    found = sorted((tuple(r) for r in find_benchmark_items(docs, benchmark).collect()), key=str)
    assert found == [(2, 4, 0), (2, None, 0), (3, None, 0), (3, None, 0)]
    assert [r["doc_id"] for r in without_benchmark(docs, benchmark).collect()] == [1]
