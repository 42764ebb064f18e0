"""Benchmark passages in documents, found despite small edits.

A test item counts as found where the document matches it with at most
``error_rate`` of its characters changed, added or left out.  If an item is cut
into one piece more than the edits allowed, at least one piece must stand in
the document unchanged (pigeonhole principle).  One automaton finds all pieces
of all items in a single pass over the text, and only around such hits is the
edit distance computed, with Myers' bit-parallel algorithm.

Case, punctuation and spacing are ignored on both sides, and an item begins and
ends with whole words: where it starts or ends inside one, that is an edit.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import byte_texts, load

#: Edits allowed per character of an item.
ERROR_RATE = 0.05
#: Items searched for at once; a larger benchmark is worked through in blocks of this size.
ITEMS_PER_BLOCK = 5_000

_PLAIN = bytes(
    c + 32 if ord("A") <= c <= ord("Z") else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)
)


def plain(text: bytes) -> str:
    """Lower-case words of letters and digits, one space between them."""
    return " ".join(text.translate(_PLAIN).decode(errors="replace").split())


def best_match(item: str, text: str) -> tuple[int, int]:
    """Fewest edits that turn ``item`` into some stretch of ``text``, and where it ends.

    Myers' algorithm: one bit per character of the item says whether the edit
    distance rises or falls there, so a column of the table is a few integer
    operations.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    rises, falls, distance = full, 0, len(item)
    best, end = distance, 0
    for at, c in enumerate(text, 1):
        same = masks.get(c, 0)
        across = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(across | rises), rises & across
        distance += bool(up & top) - bool(down & top)
        up, down = up << 1, down << 1
        rises, falls = (down | ~(same | falls | up)) & full, up & (same | falls) & full
        if distance < best:
            best, end = distance, at
    return best, end


@dataclass(frozen=True)
class Benchmark:
    """A block of test items as (item id, plain text between spaces); several may have no id."""

    items: tuple[tuple[int | None, str], ...]
    error_rate: float = ERROR_RATE

    def budget(self, item: str) -> int:
        """Edits allowed in an item; the spaces around it don't count."""
        return int((len(item) - 2) * self.error_rate)

    def pieces(self) -> ahocorasick.Automaton:
        """All pieces of all items, each with its places (item number, offset)."""
        places: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text) in enumerate(self.items):
            n = self.budget(text) + 1
            cuts = [len(text) * i // n for i in range(n + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                places.setdefault(text[start:end], []).append((number, start))
        automaton = ahocorasick.Automaton()
        for piece, at in places.items():
            automaton.add_word(piece, (len(piece), at))
        automaton.make_automaton()
        return automaton


def benchmark_hits(text: Column, benchmark: Benchmark) -> Column:
    """The items found in a text as an array of (item_id, edits), each item once."""
    found_type = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int64())]))

    @F.arrow_udf("array<struct<item_id: long, edits: long>>")
    def search(texts: pa.Array) -> pa.Array:
        automaton = benchmark.pieces()
        match = lru_cache(maxsize=20_000)(best_match)  # common passages recur
        rows = []
        for raw in byte_texts(texts):
            document, best, seen = f" {plain(raw)} ", {}, set()
            for end, (length, places) in automaton.iter(document) if len(automaton) else ():
                for number, offset in places:
                    item_id, item = benchmark.items[number]
                    budget = benchmark.budget(item)
                    start = end + 1 - length - offset
                    key = (item_id is not None, number if item_id is None else item_id)
                    if best.get(key) == 0 or (number, start) in seen:
                        continue
                    seen.add((number, start))
                    edits, _ = match(item, document[max(start - budget, 0) : start + len(item) + budget])
                    if edits <= budget and edits < best.get(key, budget + 1):
                        best[key] = edits
            rows.append([{"item_id": i if known else None, "edits": e} for (known, i), e in sorted(best.items())])
        return pa.array(rows, found_type)

    return search(text)


def benchmark_blocks(benchmark: DataFrame, error_rate: float = ERROR_RATE, size: int = ITEMS_PER_BLOCK) -> list[Benchmark]:
    """The benchmark's items in blocks small enough to send to every task.

    Items without any letter or digit cannot be found and are left out.  Items
    without an id are searched for like the others.
    """
    rows = benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator()
    plain_items = {(r["item_id"], plain(r["text"].encode())) for r in rows}
    items = sorted(((i, f" {text} ") for i, text in plain_items if text), key=lambda i: (i[0] is not None, i[0] or 0, i[1]))
    return [Benchmark(tuple(items[at : at + size]), error_rate) for at in range(0, len(items), size)]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """(doc_id, item_id, edits) for every document and test item found in it; a found item without an id has a null one.

    Null and empty texts contain nothing; a repeated document is listed again.
    """
    found = None
    for block in benchmark_blocks(benchmark, error_rate):
        hits = docs.select("doc_id", F.inline(benchmark_hits(F.col("text"), block)))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0).cast("long").alias("edits")).limit(0)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE) -> DataFrame:
    """The documents in which no test item is found; columns keep their names and order."""
    for block in benchmark_blocks(benchmark, error_rate):
        docs = docs.where(F.size(benchmark_hits(F.col("text"), block)) == 0)
    return docs


def document_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test items found in documents, to keep benchmarks out of training text."""
    return find_benchmark_items(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))
