"""Document fingerprints from improbable byte windows.

Two documents that share a passage share its byte windows, but most windows are
too common to tell anything.  Each window is therefore ranked by its
self-information: how many bits its bytes take under the byte-pair statistics of
the whole corpus, the entropy being the average of that.  The rarest window of
every neighbourhood is a feature, so equal passages give equal features wherever
they stand.

Features go into a chain of small Bloom filters, a new one when the last is
full; the chain is the fingerprint.  Two fingerprints are compared filter by
filter: shared bits, less those expected by chance, as a share of the most
possible.  The score is 1 for equal texts and about 0 for unrelated ones.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import load

#: Bytes of a window, and how many windows to either side a feature must outrank.
WINDOW = 24
REACH = 32
#: Texts of up to so many bytes also get features from shorter windows and neighbourhoods.
SHORT_TEXT = 256
SHORT_WINDOW = 6
SHORT_REACH = 4
#: Bits and most features of one filter, and bits set for each feature.
FILTER_BITS = 1024
FILTER_FEATURES = 64
HASHES = 4


def byte_information(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Bits that each byte takes after each other byte, from all texts: 65,536 values.

    Every task counts into a table of fixed size, so the driver gets at most
    one row per byte pair.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(65536, dtype=np.int64)
        for batch in batches:
            column = batch.column(0).cast(pa.binary())
            data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
            ends = np.frombuffer(column.buffers()[1], dtype=np.int32)[column.offset : column.offset + len(column) + 1]
            data = data[ends[0] : ends[-1]].astype(np.uint16)
            within = np.ones(max(len(data) - 1, 0), dtype=bool)
            border = ends - ends[0]
            within[border[(border > 0) & (border < len(data))] - 1] = False  # a pair across two texts
            pairs += np.bincount((data[:-1] << 8 | data[1:])[within], minlength=65536)
        seen = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(pairs[seen])], ["pair", "n"])

    counted = docs.select(text).where(F.col(text).isNotNull()).mapInArrow(count, "pair long, n long")
    pairs = np.full(65536, 0.5)
    for row in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        pairs[row["pair"]] += row["n"]
    table = pairs.reshape(256, 256)
    # In 256ths of a bit: whole numbers, so that a window ranks the same wherever it stands.
    return np.round(-256 * np.log2(table / table.sum(axis=1, keepdims=True))).astype(np.int64).reshape(-1)


def _highest_around(values: np.ndarray, reach: int) -> np.ndarray:
    """Maximum over each value and ``reach`` neighbours on either side (a power of two)."""
    padded = np.concatenate([np.full(reach, -1, values.dtype), values, np.full(reach, -1, values.dtype)])
    width = 1
    while width < reach * 2:
        padded = np.maximum(padded[:-width], padded[width:])
        width *= 2
    return np.maximum(padded[: len(values)], padded[1 : len(values) + 1])


def _rarest_windows(text: bytes, cost: np.ndarray, window: int, reach: int) -> list[int]:
    """64-bit hashes of the windows that outrank ``reach`` others on either side; ``cost`` adds up the bytes' bits."""
    rank = cost[window - 1 :] - cost[: len(cost) - window + 1]
    chosen = np.flatnonzero(rank == _highest_around(rank, reach))
    return [zlib.crc32(text[i : i + window]) | int(rank[i]) << 32 for i in chosen]


def features(text: bytes, information: np.ndarray) -> np.ndarray:
    """64-bit hashes of the text's rare windows, in text order; of the whole text if it is shorter than a window."""
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) <= SHORT_WINDOW:
        return np.array([zlib.crc32(text) | len(text) << 32], dtype=np.uint64) if text else np.empty(0, dtype=np.uint64)
    cost = np.concatenate([[0], np.cumsum(information[data[:-1].astype(np.uint16) << 8 | data[1:]])])
    found = _rarest_windows(text, cost, WINDOW, REACH) if len(data) > WINDOW else []
    if len(data) <= SHORT_TEXT:
        found += _rarest_windows(text, cost, SHORT_WINDOW, SHORT_REACH)
    return np.array(found, dtype=np.uint64)


def digest(text: bytes, information: np.ndarray) -> bytes:
    """The chained Bloom filters of a text, ``FILTER_BITS / 8`` bytes each; empty without text."""
    values, first = np.unique(features(text, information), return_index=True)
    found = values[np.argsort(first)]  # each feature once, in text order
    if not len(found):
        return b""
    bits = np.zeros((-(-len(found) // FILTER_FEATURES), FILTER_BITS), dtype=np.uint8)
    row = np.arange(len(found)) // FILTER_FEATURES
    mixed = found * np.uint64(0x9E3779B97F4A7C15)
    for k in range(HASHES):
        bits[row, (mixed >> np.uint64(12 * k + 8)) % np.uint64(FILTER_BITS)] = 1
    return np.packbits(bits, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """How much two fingerprints share, 0 to 1; two empty ones are equal.

    Each filter of the shorter chain is compared with its best match in the other.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    short, long = sorted((a, b), key=len)
    short, long = (np.frombuffer(x, dtype=np.uint64).reshape(-1, FILTER_BITS // 64) for x in (short, long))
    ones_long = np.bitwise_count(long).sum(axis=1).astype(float)
    scores = []
    for row in short:
        ones = float(np.bitwise_count(row).sum())
        shared = np.bitwise_count(row & long).sum(axis=1)
        chance = ones * ones_long / FILTER_BITS
        most = np.minimum(ones, ones_long)
        scores.append(float(((shared - chance) / np.maximum(most - chance, 1e-9)).max()))
    return min(max(sum(scores) / len(scores), 0.0), 1.0)


def with_followers(docs: DataFrame, blocks: int) -> DataFrame:
    """Documents dealt to blocks of falling ids, each block with the document that follows it.

    Block ends are id quantiles, so every block has about as many documents.
    Only the first document of each block is sent twice, to stand after the
    last of the block before; the first of all also stands after the last.
    ``turn`` is 0 for a block's own documents and 1 for the follower.  Null ids
    come last.
    """
    known = docs.where("doc_id IS NOT NULL")
    ends = sorted(set(known.approxQuantile("doc_id", [i / blocks for i in range(1, blocks)], 0.2 / blocks)))
    above = F.size(F.filter(F.array(*map(F.lit, ends)).cast("array<double>"), lambda end: end >= F.col("doc_id")))
    placed = docs.withColumn("block", F.when(F.col("doc_id").isNull(), F.lit(len(ends) + 1)).otherwise(above))
    firsts = placed.groupBy("block").agg(F.max("doc_id").alias("id")).orderBy("block").collect()
    # One row per block: after it comes the first document of the next block, after the last that of the first.
    follows = docs.sparkSession.createDataFrame(
        [(firsts[(i + 1) % len(firsts)]["block"], firsts[(i + 1) % len(firsts)]["id"], row["block"]) for i, row in enumerate(firsts)],
        "block int, first_id long, before int",
    )
    extra = placed.alias("d").join(
        F.broadcast(follows.alias("f")),
        (F.col("d.block") == F.col("f.block")) & F.col("d.doc_id").eqNullSafe(F.col("f.first_id")), "left",
    )
    places = F.array_compact(F.array(
        F.struct(F.col("d.block").alias("block"), F.lit(0).alias("turn")),
        F.when(F.col("before").isNotNull(), F.struct(F.col("before").alias("block"), F.lit(1).alias("turn"))),
    ))
    return extra.select(*[F.col(f"d.{c}") for c in docs.columns], F.inline(places))


def edited_text(text: str, other: str) -> str:
    """The text with its last half replaced by as much of the beginning of another."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def fingerprint_documents(docs: DataFrame, tasks: int | None = None) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text ends in the beginning of the next document, by falling id.
    ``near_edited`` compares a document's fingerprint with that of its edited
    text, ``near_next`` with that of the next document.  Null texts count as
    empty; their fingerprint is empty too.  Documents that repeat an id follow
    each other in the order of their texts.

    The texts are shuffled once, into many blocks, and read in order, so a
    task holds two documents at a time.
    """
    tasks = tasks or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    information = byte_information(docs)
    schema = (
        "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the document whose follower is next
        for batch in batches:
            rows = []
            for block, turn, doc_id, text in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if turn and (waiting is None or waiting[0] != block):
                    continue  # a further copy of the follower
                own = digest(text.encode(), information)
                if waiting is not None and waiting[0] == block:
                    _, last_id, last_text, last = waiting
                    edited = edited_text(last_text, text).encode()
                    changed = digest(edited, information)
                    rows.append((
                        last_id, len(last_text), hashlib.sha256(edited).hexdigest(), last.hex(), changed.hex(),
                        likeness(last, changed), likeness(last, own),
                    ))
                waiting = None if turn else (block, doc_id, text, own)
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())
            names = [field.split()[0] for field in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return (
        with_followers(texts, 4 * tasks)
        .select("block", "turn", "doc_id", "text")
        .repartition(tasks, "block")
        .sortWithinPartitions("block", "turn", F.col("doc_id").desc_nulls_last(), "text")
        .mapInArrow(compare, schema)
    )


def document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, tested against an edited copy and a neighbour."""
    return fingerprint_documents(load(spark, data_dir, "documents"))
