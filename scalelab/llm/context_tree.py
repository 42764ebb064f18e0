"""Text probability under a context-tree weighted byte model.

Every byte is predicted as eight binary decisions, and every decision from the
bytes before it: with none of them, with the last one, and so on up to
``DEPTH``.  Each context keeps a Krichevsky-Trofimov estimate, (ones + 1/2) /
(total + 1).  Context-tree weighting mixes the estimates of all depths: a
context's weight against its longer contexts is the share of the evidence that
its own estimate explains,

    P(context) = 1/2 * KT(context) + 1/2 * product of P(longer contexts),

worked out from the deepest contexts upwards.

Training counts byte sequences of ``DEPTH + 1`` in every task, adds them up in a
shuffle, and builds the tree in parts: contexts with the same last two bytes
form a subtree that one task can finish alone.  Only the contexts shorter than
two bytes are brought together; with them, each task works out the probability
of every sequence in its subtrees, however rare.  The result is a table of
sequences.  Its frequent ones, at most 2 ** 22, go to every task that scores
texts; the others are looked up by a join.

Texts are lower-cased (A-Z) and end in a zero byte, which is predicted too.
The job also gives a plain baseline, the smoothed word-unigram probability,
with exact counts of every word.  Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import byte_texts, fold, load
from scalelab.session import fresh_path

#: Longest context in bytes.
DEPTH = 5
#: Byte sequences with at least this share of all training bytes are known to every task: at most 4,194,304.
FREQUENT = 2.0**-22
#: Sequences after which a task starts on the subtrees it has read.
SUBTREE_ROWS = 100_000
#: Words with at least this share of all tokens are known to every task: at most 262,144.
COMMON = 2.0**-18
#: Bytes of text whose contexts are worked on together.
CHUNK = 1_500_000


def byte_sequences(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the DEPTH before it as one number, and where each text starts.

    The nearest byte is highest and the predicted one lowest, so the contexts of
    a subtree are neighbours in number order.  Zeros stand before each text.
    """
    data = np.frombuffer(b"".join([b"\0" * DEPTH + t for t in texts]), dtype=np.uint8).astype(np.uint64)
    size = len(data) - DEPTH
    codes = data[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        codes |= data[DEPTH - back : DEPTH - back + size] << np.uint64(8 * (DEPTH + 1 - back))
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    within = np.ones(size, dtype=bool)  # not the zeros before the second and later texts
    for k in range(DEPTH):
        within[starts[1:] + np.arange(len(texts) - 1) * DEPTH + k] = False
    return codes[within], starts


class SequenceTable:
    """Remembers a value for each byte sequence, one in each of 2 ** 21 slots.

    The few sequences of a text that matter recur all the time, so nearly all
    are found at the first look; the others are left to the caller.
    """

    def __init__(self) -> None:
        self.codes = np.full(1 << 21, np.iinfo(np.uint64).max, dtype=np.uint64)
        self.values = np.zeros(1 << 21)

    def slots(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slot of each sequence, and whether the slot is its own."""
        slots = (codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(43)).astype(np.intp)
        return slots, self.codes[slots] == codes

    def keep(self, codes: np.ndarray, values: np.ndarray) -> None:
        slots = self.slots(codes)[0]
        self.codes[slots], self.values[slots] = codes, values


def _closed(column: pa.Array) -> list[bytes]:
    """The texts as the model reads them: lower-cased, with an end mark."""
    return [t.lower() + b"\0" for t in byte_texts(column)]


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    """The texts in groups of about CHUNK bytes; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHUNK:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def count_sequences(training: DataFrame, others: DataFrame) -> DataFrame:
    """(code, n) of every byte sequence in the texts, ``n`` counting the training texts only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = SequenceTable()
        for batch in batches:
            for texts in _chunks(_closed(batch.column(0))):
                codes = byte_sequences(texts)[0]
                slots, own = table.slots(codes)
                table.values += np.bincount(slots[own], minlength=len(table.values))
                new, n = np.unique(codes[~own], return_counts=True)
                # A slot in use keeps its sequence; what finds no slot is passed on at once.
                free = table.codes[table.slots(new)[0]] == np.iinfo(np.uint64).max
                free[free] = _first_of_each(table.slots(new[free])[0])
                table.keep(new[free], n[free])
                yield _batch(code=new[~free].view(np.int64), n=n[~free])
        used = table.values > 0
        yield _batch(code=table.codes[used].view(np.int64), n=table.values[used].astype(np.int64))

    known, asked = (d.select("text").mapInArrow(count, "code long, n long") for d in (training, others))
    return known.unionByName(asked.withColumn("n", F.lit(0).cast("long"))).groupBy("code").agg(F.sum("n").alias("n"))


def _first_of_each(values: np.ndarray) -> np.ndarray:
    first = np.zeros(len(values), dtype=bool)
    first[np.unique(values, return_index=True)[1]] = True
    return first


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _added(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys with the sums of their values."""
    if not len(keys):
        return keys, *values
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], *(np.add.reduceat(v[order], first) for v in values)


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after raising small arguments to 7 or more."""
    lowered = np.zeros_like(x)
    for _ in range(7):
        small = x < 7
        lowered -= np.where(small, np.log(x), 0)
        x = np.where(small, x + 1, x)
    return lowered + (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)


def weigh_level(
    keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray, deepest: bool
) -> tuple[np.ndarray, np.ndarray]:
    """log P of each context, and the weight of its own estimate against longer contexts.

    ``longer`` is the sum of log P over the context's longer contexts.
    """
    own = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1) - math.log(math.pi)
    if deepest:
        return own, np.ones(len(keys))
    mixed = np.logaddexp(own, longer) - math.log(2)
    return mixed, np.exp(own - math.log(2) - mixed)


def binary_nodes(codes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The eight decisions of each sequence as (context and bits so far, zeros, ones)."""
    byte, context = (codes & np.uint64(255)).astype(np.int64), codes >> np.uint64(8)
    keys, zeros, ones = [], [], []
    for bit in range(8):
        so_far = (1 << bit | byte >> (8 - bit)).astype(np.uint64)
        is_one = (byte >> (7 - bit) & 1).astype(bool)
        keys.append(context << np.uint64(8) | so_far)
        zeros.append(np.where(is_one, 0, counts))
        ones.append(np.where(is_one, counts, 0))
    return tuple(np.concatenate(x) for x in (keys, zeros, ones))


Level = tuple[np.ndarray, np.ndarray, np.ndarray]


def build_levels(
    keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray, depth: int, stop: int
) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """Levels (keys, estimates, weights) from just below ``stop`` down to ``depth``, and the unweighted nodes at ``stop``."""
    levels: list[Level] = []
    while True:
        keys, zeros, ones, longer = _added(keys, zeros.astype(float), ones.astype(float), longer)
        if depth == stop:
            return levels, (keys, zeros, ones, longer)
        total, weight = weigh_level(keys, zeros, ones, longer, depth == DEPTH)
        levels.insert(0, (keys, (ones + 0.5) / (zeros + ones + 1), weight))
        # Dropping the farthest byte of the context leads to the parent.
        keys = keys >> np.uint64(16) << np.uint64(8) | keys & np.uint64(255)
        longer, depth = total, depth - 1


def fit_tree(codes: np.ndarray, counts: np.ndarray, stop: int = -1) -> tuple[list[Level], tuple[np.ndarray, ...]]:
    """Levels of the tree over counted sequences, as ``build_levels`` gives them; all levels by default."""
    seen = counts > 0
    nodes = binary_nodes(codes[seen], counts[seen])
    return build_levels(*nodes, np.zeros(len(nodes[0])), DEPTH, stop)


class ByteModel:
    """The weighted tree as one table: node keys by depth, with estimate and weight."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of each sequence's last byte after the bytes before it."""
        byte, context = (codes & np.uint64(255)).astype(np.int64), codes >> np.uint64(8)
        total = np.zeros(len(codes))
        for bit in range(8):
            so_far = (1 << bit | byte >> (8 - bit)).astype(np.uint64)
            is_one = (byte >> (7 - bit) & 1).astype(bool)
            chance, left = np.zeros(len(codes)), np.ones(len(codes))
            estimate, open_ = np.full(len(codes), 0.5), np.ones(len(codes), dtype=bool)
            for depth, (keys, estimates, weights) in enumerate(self.levels):
                if not len(keys):
                    break
                wanted = context >> np.uint64(8 * (DEPTH - depth)) << np.uint64(8) | so_far
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                open_ &= keys[at] == wanted
                weight = np.where(open_, weights[at], 0.0)
                # Added up for the bit itself: what a frequent context never had keeps its small chance.
                estimate = np.where(open_, np.where(is_one, estimates[at], 1 - estimates[at]), estimate)
                chance += left * weight * estimate
                left *= 1 - weight
            chance += left * estimate  # longer contexts were never seen: the last estimate stands
            total += np.log10(chance)
        return total


def _whole_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Codes and counts of some subtrees at a time, from sequences in number order."""
    last_two = np.uint64(8 * (DEPTH - 1))
    held: list[tuple[np.ndarray, np.ndarray]] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        codes, counts = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy()
        if rows >= SUBTREE_ROWS:
            end = np.searchsorted(codes >> last_two, held[-1][0][-1] >> last_two, side="right")
            if end < len(codes):
                held.append((codes[:end], counts[:end]))
                yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
                held, rows, codes, counts = [], 0, codes[end:], counts[end:]
        held.append((codes, counts))
        rows += len(codes)
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def sequence_log10(sequences: DataFrame) -> DataFrame:
    """(code, n, log10) of all counted sequences, those with a count of 0 included."""

    def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, counts in _whole_subtrees(batches):
            keys, zeros, ones, longer = fit_tree(codes, counts, stop=1)[1]
            yield _batch(key=keys.view(np.int64), zeros=zeros, ones=ones, longer=longer)

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes, counts in _whole_subtrees(batches):
            model = ByteModel(short + fit_tree(codes, counts, stop=1)[0])
            yield _batch(code=codes.view(np.int64), n=counts, log10=model.log10(codes))

    # The two bytes nearest to the predicted one decide the task, so subtrees stay whole.
    dealt = sequences.select("code", "n").repartition(F.shiftrightunsigned("code", 8 * (DEPTH - 1))).sortWithinPartitions("code")
    top = (
        dealt.mapInArrow(tops, "key long, zeros double, ones double, longer double")
        .groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "longer")]).toArrow()
    )
    keys, *values = (top.column(i).to_numpy() for i in range(4))
    short = build_levels(keys.view(np.uint64), *values, 1, -1)[0]
    return dealt.mapInArrow(answers, "code long, n long, log10 double")


class FrequentSequences:
    """log10 probabilities of the frequent byte sequences, given in number order."""

    def __init__(self, codes: np.ndarray, values: np.ndarray):
        # Never empty: the last entry is no sequence.
        self.codes, self.values = np.append(codes, np.iinfo(np.uint64).max), np.append(values, np.nan)
        self.recent = SequenceTable()

    def log10(self, codes: np.ndarray) -> np.ndarray:
        """The value of each sequence, NaN for those that are not frequent."""
        slots, own = self.recent.slots(codes)
        result = self.recent.values[slots]
        new, place = np.unique(codes[~own], return_inverse=True)
        at = np.searchsorted(self.codes, new)
        values = np.where(self.codes[at] == new, self.values[at], np.nan)
        self.recent.keep(new, values)
        result[~own] = values[place]
        return result


def text_log10(frequent: FrequentSequences, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """log10 probability of each text's frequent sequences, and the others as (text number, code, times)."""
    codes, starts = byte_sequences(texts)
    values = frequent.log10(codes)
    rare = np.flatnonzero(np.isnan(values))
    values[rare] = 0
    distinct, place = np.unique(codes[rare], return_inverse=True)
    owner = np.searchsorted(starts, rare, side="right") - 1
    pairs, times = np.unique(owner * max(len(distinct), 1) + place, return_counts=True)
    owner, place = np.divmod(pairs, max(len(distinct), 1))
    return np.add.reduceat(values, starts), owner, distinct[place], times  # no text is empty: each has its end mark


_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_VALUES = np.random.default_rng(3).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x5851F42D4C957F2D


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and the number of the text it is in.

    A word is a number whose digits are random values of its bytes, in an odd
    base modulo 2 ** 64.  Differences of running sums give all words at once.
    """
    data = np.frombuffer(b" " + b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    starts = np.flatnonzero(space[:-1] & ~space[1:]) + 1
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    digit = np.full(len(data), _BASE, dtype=np.uint64)
    back = np.full(len(data), pow(_BASE, -1, 1 << 64), dtype=np.uint64)
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * np.cumprod(digit), dtype=np.uint64)])
    hashes = (running[ends] - running[starts]) * np.cumprod(back)[starts]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    text_starts = np.cumsum([1, *(len(t) + 1 for t in texts)])[:-1]
    return (hashes ^ hashes >> np.uint64(29)).view(np.int64), np.searchsorted(text_starts, starts, side="right") - 1


#: Stands for the end of a text among the word hashes.
END = np.int64(0)


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts, words given by their hash and each text's end counted as one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.empty(0, np.int64), np.empty(0, np.int64)
            for texts in _chunks(_closed(batch.column(0))):
                found = word_hashes([t[:-1] for t in texts])[0]
                new, times = np.unique(np.concatenate([found, np.full(len(texts), END)]), return_counts=True)
                words, n = _added(np.concatenate([words, new]), np.concatenate([n, times]))
            yield _batch(word=words, n=n)

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


#: What a row of a scored document is about: the document itself, a rarer word or a rarer byte sequence.
DOCUMENT, WORD, SEQUENCE = range(3)
_SCORED = (
    "doc_id long, text_hash long, kind int, item long, times long, n_tokens long, n_known long, logs double, score double"
)


def _score_documents(docs: DataFrame, shared: Broadcast) -> DataFrame:
    """One row for each document, with its common words and frequent sequences added up, and one for each rarer one in it.

    A document's own row carries the hash of its text as its item, which
    spreads those rows evenly.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, logs = shared.value["common"], shared.value["logs"]
        # Kept with the broadcast data, so later tasks of this worker find its table filled.
        frequent = shared.value.setdefault("frequent", FrequentSequences(*shared.value["sequences"]))
        for batch in batches:
            at = 0
            for texts in _chunks(_closed(batch.column(2))):
                n = len(texts)
                ids, hashes = batch.column(0).slice(at, n), batch.column(1).slice(at, n)
                at += n
                words, owner = word_hashes([t[:-1] for t in texts])
                words, owner = np.concatenate([words, np.full(n, END)]), np.concatenate([owner, np.arange(n)])
                place = np.minimum(np.searchsorted(common, words), len(common) - 1)
                known = common[place] == words
                scores, sequence_owner, codes, times = text_log10(frequent, texts)
                yield pa.RecordBatch.from_arrays(
                    [
                        ids, hashes, pa.array(np.full(n, DOCUMENT, np.int32)), hashes, pa.array(np.ones(n, np.int64)),
                        pa.array(np.bincount(owner, minlength=n)),
                        pa.array(np.bincount(owner[known], minlength=n)),
                        pa.array(np.bincount(owner[known], logs[place[known]], minlength=n)),
                        pa.array(scores),
                    ],
                    names,
                )
                for kind, items, owners, counts in (
                    (WORD, words[~known], owner[~known], np.ones((~known).sum(), np.int64)),
                    (SEQUENCE, codes.view(np.int64), sequence_owner, times),
                ):
                    nothing = [pa.nulls(len(items), t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(owners)), hashes.take(pa.array(owners)),
                         pa.array(np.full(len(items), kind, np.int32)), pa.array(items), pa.array(counts), *nothing],
                        names,
                    )

    names = [field.split()[0] for field in _SCORED.split(", ")]
    keyed = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), "text")
    return keyed.mapInArrow(score, _SCORED)


def score_texts(docs: DataFrame, training: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    ``score`` is the byte model's log10 probability of the text; divided by
    the text's bytes and log10(2) it is the code length in bits per byte.
    ``base_score`` is that of the word-unigram model with one added to every
    count, over ``n_tokens`` words of which training has seen ``n_known``.
    Null and empty texts consist of their end alone.  Repeated rows each get
    their result.  ``others`` are the documents that are not in ``training``;
    without it, all are read once more to find their byte sequences.
    """
    spark = docs.sparkSession
    word_path, sequence_path, answer_path = (fresh_path(spark, n) for n in ("word-counts", "byte-sequences", "byte-model"))
    count_words(training).write.parquet(word_path)
    counts = spark.read.parquet(word_path)
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    is_common = F.col("n") >= max(tokens * COMMON, 1)
    common = counts.where(is_common).orderBy("word").toArrow()
    count_sequences(training, docs if others is None else others).write.parquet(sequence_path)
    sequence_log10(spark.read.parquet(sequence_path)).write.parquet(answer_path)
    sequences = spark.read.parquet(answer_path)
    is_frequent = F.col("n") >= max((sequences.agg(F.sum("n")).first()[0] or 0) * FREQUENT, 1)
    frequent = sequences.where(is_frequent).select("code", "log10").toArrow()
    codes, values = (frequent.column(i).to_numpy() for i in range(2))
    order = np.argsort(codes)
    shared = spark.sparkContext.broadcast({
        # Never empty: the last entry is no word's hash in practice and counts nothing.
        "common": np.append(common.column("word").to_numpy(), np.iinfo(np.int64).max),
        "logs": np.append(np.log10(common.column("n").to_numpy() + 1.0), 0.0),
        "sequences": (codes[order].view(np.uint64), values[order]),
    })
    answers = counts.where(~is_common).select(
        F.lit(WORD).alias("kind"), F.col("word").alias("item"), F.log10(F.col("n") + 1).alias("answer")
    ).unionByName(sequences.where(~is_frequent).select(
        F.lit(SEQUENCE).alias("kind"), F.col("code").alias("item"), F.col("log10").alias("answer")
    ))
    # What is common is in no row, so each item left has too few rows to burden one task.
    joined = _score_documents(docs, shared).join(answers, ["kind", "item"], "left")
    seen = (F.col("kind") == WORD) & F.col("answer").isNotNull()
    copies = F.count("score")
    sums = joined.groupBy("doc_id", "text_hash").agg(
        copies.alias("copies"),
        F.max("n_tokens").alias("n_tokens"),
        ((F.sum("n_known") + F.count_if(seen)) / copies).cast("long").alias("n_known"),
        ((F.sum("logs") + F.sum(F.when(seen, F.col("answer")).otherwise(0.0))) / copies).alias("logs"),
        ((F.sum("score") + F.sum(F.when(F.col("kind") == SEQUENCE, F.col("answer") * F.col("times")).otherwise(0.0))) / copies)
        .alias("score"),
    )
    return sums.select(
        "doc_id", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") - F.col("n_tokens") * math.log10(tokens + distinct + 1)).alias("base_score"),
        "score", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy"),
    ).drop("copy")


def document_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under models learned from six sevenths of them."""
    docs = load(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    scored = score_texts(docs.select("doc_id", "text"), docs.where(~held_out), docs.where(held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
