"""Skip-gram word vectors with negative sampling, learned by averaging.

Words are numbered by hashing them into a fixed number of buckets, which bounds the
model.  In each pass over the texts, every task improves its own copy of the model on its
share of them; the copies are then averaged, word by word, in proportion to what
each task saw of the word.  A task works on some thousand neighbouring words at a
time, whose pairs are scored by matrix products.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalelab.operators import text_model
from scalelab.operators.text_model import murmur3, sum_over_rows, text_ranges, word_ranges

#: Words are hashed into this many buckets, each with its own vector.  No word is dropped.
WORD_BUCKETS = 1 << 18
#: Largest distance between two words of a pair; each word draws its own from 1 on.
WINDOW = 5
#: Other words that each pair is told apart from.
NEGATIVES = 2
#: Words whose pairs are scored by one matrix product, and words between two updates of the model.
BLOCK, STEP = 16, 2048
#: Other words drawn for an update; they stand for NEGATIVES a pair.
DRAWN = 64
RATE = 0.1
#: Words that a task should see before its copy of the model is averaged with others.
TASK_WORDS = 300_000
#: Vectors sent in one row when models are averaged.
PART = 4096


def _by_value() -> None:
    for module in (sys.modules[__name__], text_model):
        cloudpickle.register_pickle_by_value(module)


def word_buckets(text: str | Column = "text") -> Column:
    """Each word of the text, split at runs of ASCII white space, as the number of its bucket, in order."""
    _by_value()

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        found, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for data, offsets in text_ranges(texts):
            starts, ends, owner = word_ranges((data != 32) & ((data < 9) | (data > 13)), offsets)
            found.append((murmur3(data, starts, ends - starts) % np.uint32(WORD_BUCKETS)).astype(np.int32))
            sizes.append(np.bincount(owner, minlength=len(offsets) - 1))
        return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(found))

    return buckets(text)


def _words(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All words of a column of word lists, and how many each row has."""
    return lists.flatten().to_numpy(), lists.value_lengths().fill_null(0).to_numpy()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


def _move(table: np.ndarray, words: np.ndarray, slopes: np.ndarray) -> None:
    """Move each word's vector up its summed slope, in shorter steps the more it has moved before."""
    order = np.argsort(words, kind="stable")
    ordered, sums = words[order], slopes.take(order, axis=0)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    sizes = np.diff(first, append=len(words))
    # Slopes of one word lie next to each other and are summed in pairs, then pairs of pairs, up to its first.
    repeated = np.flatnonzero(np.repeat(sizes > 1, sizes))
    nth = repeated - np.repeat(first, sizes)[repeated]
    left = np.repeat(sizes, sizes)[repeated] - nth
    reach = 1
    while len(repeated):
        kept = (nth & reach) == 0
        repeated, nth, left = repeated[kept], nth[kept], left[kept]
        pairs = repeated[left > reach]
        sums[pairs] += sums.take(pairs + reach, axis=0)
        reach *= 2
        kept = nth + left > reach
        repeated, nth, left = repeated[kept], nth[kept], left[kept]
    total, rows = sums.take(first, axis=0), ordered[first]
    moved = table.take(rows, axis=0)
    moved[:, -1] += np.einsum("ij,ij->i", total, total) / np.float32(total.shape[1])
    total *= np.float32(RATE) / np.sqrt(moved[:, -1:] + np.float32(1e-12))
    moved[:, :-1] += total
    table[rows] = moved


def improve(vectors: np.ndarray, contexts: np.ndarray, noise: np.ndarray, words: np.ndarray, sizes: np.ndarray, rng) -> None:
    """One pass over some texts: every word against its neighbours and against words drawn by ``noise``.

    Each row of both tables is a word's vector and, last, the squares of its slopes so far.
    """
    n, wide = len(words), BLOCK + 2 * WINDOW
    room = -n % BLOCK
    ends = np.repeat(np.cumsum(sizes), sizes)
    here = np.arange(n)
    reach = rng.integers(1, WINDOW + 1, n)
    # Neighbours before and after each word, within its text; none for the padding.
    before = np.pad(np.minimum(reach, here - ends + np.repeat(sizes, sizes)), (0, room)).astype(np.int8)
    after = np.pad(np.minimum(reach, ends - 1 - here), (0, room)).astype(np.int8)
    words = np.pad(words, (WINDOW, WINDOW + room))
    gap = (np.arange(wide) - WINDOW - np.arange(BLOCK)[:, None]).astype(np.int8)
    for at in range(0, n, STEP):
        end = min(at + STEP, n + room)
        centre, context = words[at + WINDOW : end + WINDOW], words[at : end + 2 * WINDOW]
        drawn = np.searchsorted(noise, rng.random(DRAWN) * noise[-1], side="right")
        u, v, other = (
            np.ascontiguousarray(table.take(of, axis=0)[:, :-1])
            for table, of in ((vectors, centre), (contexts, context), (contexts, drawn))
        )
        u_blocks = u.reshape(-1, BLOCK, u.shape[1])
        v_blocks = np.lib.stride_tricks.sliding_window_view(v, wide, axis=0)[::BLOCK]
        low, high = (-before[at:end]).reshape(-1, BLOCK, 1), after[at:end].reshape(-1, BLOCK, 1)
        near = _sigmoid(-(u_blocks @ v_blocks))
        near *= (gap >= low) & (gap <= high) & (gap != 0)
        pairs = (before[at:end] + after[at:end])[:, None] * np.float32(NEGATIVES / DRAWN)
        far = _sigmoid(u @ other.T) * pairs
        u_slope = (near @ v_blocks.transpose(0, 2, 1)).reshape(u.shape)
        u_slope -= far @ other
        shares = near.transpose(0, 2, 1) @ u_blocks
        v_slope = np.zeros((len(u) + BLOCK, u.shape[1]), np.float32)
        v_slope[: len(u)] = shares[:, :BLOCK].reshape(u.shape)
        v_slope[BLOCK:].reshape(u_blocks.shape)[:, : 2 * WINDOW] += shares[:, BLOCK:]
        _move(vectors, centre, u_slope)
        _move(contexts, np.concatenate([context, drawn]), np.concatenate([v_slope[: len(context)], -(far.T @ u)]))


def even_shares(texts: DataFrame, tasks: int) -> DataFrame:
    """The texts dealt evenly to ``tasks`` tasks: a pass takes as long as the largest share."""
    return texts.repartition(tasks) if tasks > 1 else texts.coalesce(1)


def fit_word_vectors(
    df: DataFrame, words: str, size: int = 100, seed: int = 1, partitions: int = 1, max_iter: int = 1
) -> Callable[[str | Column], Column]:
    """Learn a vector for every word; gives a column function from a row's words to their mean vector.

    ``words`` holds bucket numbers, see :func:`word_buckets`.  At most ``partitions``
    tasks learn at a time, fewer if there is little text.
    """
    _by_value()
    spark = df.sparkSession
    texts = df.select(F.col(words).alias("words"))
    counts = sum_over_rows(texts, lambda batch: np.bincount(_words(batch.column(0))[0], minlength=WORD_BUCKETS).astype(float))
    counts = np.zeros(WORD_BUCKETS) + counts
    known = np.flatnonzero(counts)
    n = len(known)
    place = np.zeros(WORD_BUCKETS, np.int32)
    place[known] = np.arange(n)
    noise = np.cumsum(counts[known] ** 0.75)
    model = np.zeros((2 * n, size + 1), np.float32)
    model[:n, :size] = (np.random.default_rng(seed).random((n, size)) - 0.5) / size
    tasks = int(max(1, min(partitions, counts.sum() // TASK_WORDS)))
    for epoch in range(max_iter if n else 0):
        shared = spark.sparkContext.broadcast((model, place, noise))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            before, place, noise = shared.value
            after, rng = before.copy(), np.random.default_rng([seed, epoch])
            for batch in batches:
                found, sizes = _words(batch.column(0))
                improve(after[:n], after[n:], noise, place[found], sizes, rng)
            for at in range(0, 2 * n, PART):
                change = after[at : at + PART] - before[at : at + PART]
                weight = change[:, -1:].copy()
                yield pa.RecordBatch.from_pydict({"at": [at], "change": [np.hstack([change * weight, weight]).tobytes()]})

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict = defaultdict(float)
            for batch in batches:
                for at, change in zip(batch.column(0).to_pylist(), batch.column(1)):
                    sums[at] = sums[at] + np.frombuffer(change.as_buffer(), np.float32).reshape(-1, size + 2)
            for at, total in sums.items():
                mean = total[:, :-1] / np.maximum(total[:, -1:], np.float32(1e-30))
                yield pa.RecordBatch.from_pydict({"at": [at], "change": [mean.tobytes()]})

        parts = "at long, change binary"
        changes = even_shares(texts, tasks).mapInArrow(learn, parts).repartition(tasks, "at").mapInArrow(average, parts)
        for at, change in changes.collect():
            model[at : at + PART] += np.frombuffer(change, np.float32).reshape(-1, size + 1)
        shared.unpersist()
    return mean_vector(spark.sparkContext.broadcast((model[:n, :size].copy(), place)), size)


def mean_vector(shared, size: int) -> Callable[[str | Column], Column]:
    """A column function from words to the mean of their vectors; zeros if there are none.

    The words are sorted first, so rows with the same words get equal vectors to the last digit.
    """

    @F.arrow_udf("array<double>")
    def mean(lists: pa.Array) -> pa.Array:
        vectors, place = shared.value
        found, sizes = _words(lists)
        means = np.zeros((len(sizes), size))
        ends = np.cumsum(sizes)
        for row in np.flatnonzero(sizes):
            means[row] = vectors[np.sort(place[found[ends[row] - sizes[row] : ends[row]]])].mean(axis=0, dtype=np.float64)
        return pa.ListArray.from_arrays(np.arange(0, means.size + 1, size, dtype=np.int32), means.ravel())

    return mean
