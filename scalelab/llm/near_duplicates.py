"""SimHash groups of near-duplicate documents.

A document's 64-bit fingerprint is the bitwise majority of the hashes of its
word shingles, so texts that share most shingles differ in few bits.  Documents
whose fingerprints differ in at most ``radius`` bits are linked, and linked
documents form a group.

Links are found with covering bit masks.  Each of the 64 bit positions gets a
random vector of ``radius + 1`` bits, and each non-zero vector of that length
defines a mask: the positions with an odd overlap.  The positions in which two
fingerprints differ are at most ``radius``, so some non-zero vector has an even
overlap with all of them and its mask keeps none: under that mask the two are
equal.  Every pair within the radius therefore meets in at least one of the
``2 ** (radius + 1) - 1`` tables.  There is no chance of a miss.

Equal fingerprints are reduced to one before the search, so copies cost
nothing.  A table entry that more than ``BLOCK`` different fingerprints share
is not compared pair by pair: two fingerprints within the radius have a common
neighbour halfway, so each lists its neighbours up to half the radius away
(rounded down and up) and meets the others there.  That work grows with the number of fingerprints, not
with their square.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.components import connected_components
from scalelab.llm.tables import byte_texts, load, row_key
from scalelab.session import fresh_path

SHINGLE_WORDS = 4
RADIUS = 4
BITS = 64
#: Most fingerprints of one table entry that are compared with each other directly.
BLOCK = 1000


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    laid = b" ".join(words)
    starts = [0]
    for word in words:
        starts.append(starts[-1] + len(word) + 1)
    n = max(len(words) - shingle_words + 1, 1)
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(laid[starts[i] : starts[i + width] - 1], 42) for i in range(n)])
    ones = np.zeros(BITS, dtype=np.int64)
    rows = np.frombuffer(hashes, dtype=np.uint8).reshape(n, 8)
    for at in range(0, n, 255):  # counts of 255 rows fit in a byte, which sums fastest
        ones += np.unpackbits(rows[at : at + 255], axis=1).sum(axis=0, dtype=np.uint8)
    return int.from_bytes(np.packbits(ones * 2 > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in byte_texts(texts)], pa.int64())

    return fingerprints(text)


def covering_masks(radius: int = RADIUS, seed: int = 7) -> list[int]:
    """Signed 64-bit masks of which one hides any ``radius`` differing bits."""
    vectors = np.random.default_rng(seed).integers(0, 2 ** (radius + 1), BITS)
    masks = []
    for chosen in range(1, 2 ** (radius + 1)):
        mask = sum(1 << i for i, v in enumerate(vectors) if (int(v) & chosen).bit_count() % 2)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def _block_links(radius: int):
    @F.arrow_udf("array<struct<a: long, b: long>>")
    def links(members: pa.Array) -> pa.Array:
        """Ties each fingerprint to the smallest it is connected to inside the block."""
        result = []
        for block in members.to_pylist():
            values = np.array(sorted(block), dtype=np.int64)
            near = np.bitwise_count((values[:, None] ^ values[None, :]).view(np.uint64)) <= radius
            root = np.arange(len(values))
            while True:
                lower = np.where(near, root[None, :], len(values)).min(axis=1)
                lower = lower[lower]
                if (lower == root).all():
                    break
                root = lower
            result.append([{"a": int(v), "b": int(values[r])} for v, r in zip(values, root, strict=True) if values[r] != v])
        return pa.array(result, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    return links


def fingerprint_links(fingerprints: DataFrame, radius: int = RADIUS, block: int = BLOCK) -> DataFrame:
    """(a, b) edges that connect all of the distinct ``fingerprint`` values within the radius.

    The edges connect the same groups as all links together would, without
    listing every pair.
    """
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(covering_masks(radius))])
    entries = fingerprints.select("fingerprint", F.explode(keys).alias("entry"))
    met = entries.join(entries.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "entry")
    direct = (
        met.where(F.col("n") <= block).groupBy("entry").agg(F.collect_list("fingerprint").alias("members"))
        .select(F.inline(_block_links(radius)(F.col("members"))))
    )
    half = [sum(1 << b for b in bits) for k in range((radius + 1) // 2 + 1) for bits in combinations(range(BITS), k)]
    steps = F.array(*[F.lit(s - (1 << BITS) if s >> (BITS - 1) else s) for s in half])
    places = (
        met.where(F.col("n") > block).select("fingerprint").distinct()
        .select("fingerprint", F.explode(steps).alias("step"))
        .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("step")).alias("between"), F.bit_count("step").alias("away"))
    )
    # With an odd radius, one of two linked fingerprints is a step nearer to the point between them.
    nearest = places.where(F.col("away") <= radius // 2).groupBy("between").agg(F.min("fingerprint").alias("b"))
    halfway = places.join(nearest, "between").where("b <> fingerprint").select(F.col("fingerprint").alias("a"), "b")
    return direct.unionByName(halfway).distinct()


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, block: int = BLOCK
) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) of every document.

    ``component`` names the group by one of its fingerprints.
    ``component_id`` is the smallest id in it, the document's own if it is
    linked to no other.  Documents without words have fingerprint 0 and are
    linked by it like any others.  Null ids are never the smallest unless a
    group has no other.
    """
    spark = docs.sparkSession
    # Written once: the text is hashed a single time, and a lost executor repeats none of it.
    path = fresh_path(spark, "fingerprints")
    docs.select(
        "doc_id", row_key()["text_hash"].alias("text_hash"), fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    ).write.parquet(path)
    marked = spark.read.parquet(path)
    classes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(fingerprint_links(classes.select("fingerprint"), radius, block))
    grouped = classes.join(linked, classes["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without their near-duplicates: of each group, the one with the smallest id.

    Repeated rows are near-duplicates too, and one is kept.  Columns keep their
    names and order.
    """
    chosen = (
        group_near_duplicates(docs).groupBy("component")
        .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first"))
        .select(F.col("first.doc_id").alias("first_id"), F.col("first.text_hash").alias("first_hash"))
    )
    # The document's own columns stay together under one name, so none can clash.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key().alias("key"))
    kept = keyed.select("row", "key.*").join(
        chosen, (F.col("text_hash") == F.col("first_hash")) & F.col("id").eqNullSafe(F.col("first_id")), "left_semi"
    )
    return kept.dropDuplicates(["id", "text_hash"]).select("row.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(load(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
