"""Packing: exact round trips from sequences back to the documents' ids."""

from __future__ import annotations

import os
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scalelab.llm.packing import load_tokenizer, pack_block, pack_documents, sequences, share_out

FOLDER = os.environ["TOKENIZER_DIR"]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 70), min_size=1, max_size=50), st.integers(2, 33))
def test_every_token_stands_once_and_nothing_is_padded(sizes, capacity):
    (item, start, length, sequence, offset), used = pack_block(np.array(sizes), capacity)
    document, place = {}, {}
    for i, s, n, q, o in zip(item, start, length, sequence, offset):
        assert n > 0
        for k in range(n):
            assert document.setdefault((i, s + k), (q, o + k)) == (q, o + k) and (q, o + k) not in place
            place[q, o + k] = (i, s + k)
    assert document.keys() == {(i, k) for i, n in enumerate(sizes) for k in range(n)}
    filled = [sum(q == s for q, _ in place) for s in range(used)]
    assert place.keys() == {(q, k) for q, n in enumerate(filled) for k in range(n)}
    assert all(n == capacity or (0 < n < capacity and n & (n - 1) == 0) for n in filled)


def test_differencing_evens_out_windows():
    rng = np.random.default_rng(3)
    sizes = rng.integers(1, 2000, 800)
    window, sums = share_out(sizes, 300)
    assert np.array_equal(np.bincount(window, sizes, minlength=300), sums)
    one_by_one = np.zeros(300)
    for n in sizes:
        one_by_one[rng.integers(300)] += n
    assert np.ptp(sums) < np.ptp(one_by_one) / 5


def test_ids_equal_those_of_the_vocabulary_file():
    encode, reference = load_tokenizer(FOLDER), Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    rng = random.Random(5)
    texts = ["", "a" * 5000, "It's  <|endoftext|> here\n\n ", "١٢٣ Ⅷ​\x85 x"]
    texts += ["".join(chr(rng.choice([32, 10, rng.randrange(33, 0x3100)])) for _ in range(30)) for _ in range(500)]
    for text in texts:
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_documents_come_back_from_their_pieces(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choice(["red", "green", "Blau", "é"]) for _ in range(rng.choice([3, 50, 900]))) for _ in range(60)]
    rows = list(enumerate(texts)) + [(100, None), (101, ""), (None, "no id"), (3, texts[3])]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").coalesce(2)
    packed = pack_documents(docs, FOLDER, capacity=64, block_tokens=3000)
    pieces = packed.collect()
    joined = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4") for r in sequences(packed).collect()}
    assert max(map(len, joined.values())) == 64
    for p in pieces:
        own = joined[p["sequence_id"]][p["offset"] : p["offset"] + p["length"]]
        assert own.tobytes() == bytes(p["ids"])
    encode = load_tokenizer(FOLDER)
    for doc_id, text in rows:
        if doc_id == 3:  # stands twice
            continue
        own = sorted((p["start"], bytes(p["ids"])) for p in pieces if p["doc_id"] == doc_id)
        assert np.frombuffer(b"".join(ids for _, ids in own), "<u4").tolist() == [*encode(text or ""), 1]
    assert pack_documents(docs.where("false"), FOLDER).count() == 0
