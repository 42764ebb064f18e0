"""Multinomial logistic regression over hashed words and word pairs.

A text is reduced once to the bucket numbers of its terms, two bytes each, so that
the passes of a fit read little and fit into memory.  Each pass sums loss and
gradient in every task and adds the sums up in a second step; the driver
only holds the coefficients, whose number is fixed.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Bucket number that every text holds once: its coefficients are the intercepts.
INTERCEPT = BUCKETS
#: Texts worked on at once, few enough for a processor's cache.
SLICE = 250
#: Bytes within a word of a lower-case text: letters, digits, apostrophes and all beyond ASCII.
IN_WORD = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz0123456789'")) | (np.arange(256) > 127)


def murmur3(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """32-bit MurmurHash3 of many byte ranges of ``data``."""
    rotate = lambda x, r: (x << np.uint32(r)) | (x >> np.uint32(32 - r))
    mixed = lambda k: rotate(k * np.uint32(0xCC9E2D51), 15) * np.uint32(0x1B873593)
    padded = np.concatenate([data, np.zeros(4, np.uint8)])
    # The four bytes from each place on, as one number.
    words = np.ndarray(len(data) + 1, "<u4", padded, strides=(1,)).astype(np.uint32)
    h = np.full(len(starts), seed, dtype=np.uint32)
    whole = lengths // 4
    left = np.arange(len(starts))
    for i in range(int(whole.max(initial=0))):
        left = left[whole[left] > i]
        h[left] = rotate(h[left] ^ mixed(words[starts[left] + 4 * i]), 13) * np.uint32(5) + np.uint32(0xE6546B64)
    rest = words[starts + 4 * whole] & ((1 << 8 * (lengths % 4)) - 1).astype(np.uint32)
    h ^= mixed(rest) ^ lengths.astype(np.uint32)
    h = (h ^ h >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    h = (h ^ h >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return h ^ h >> np.uint32(16)


def word_ranges(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each word: a run of bytes that are ``inside`` a word, within one text."""
    edge = np.zeros(len(inside) + 1, dtype=bool)
    edge[offsets] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def buckets_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all terms, text by text, and how many each text has.

    Text i is ``data[offsets[i]:offsets[i + 1]]``, its words separated by spaces.
    """
    n = len(offsets) - 1
    starts, ends, text = word_ranges(data != 32, offsets)
    pair = np.flatnonzero(text[1:] == text[:-1])
    starts, ends = np.concatenate([starts, starts[pair]]), np.concatenate([ends, ends[pair + 1]])
    terms = (murmur3(data, starts, ends - starts) & np.uint32(BUCKETS - 1)).astype(np.uint16)
    owner = np.concatenate([text, text[pair], np.arange(n)]).astype(np.uint16)
    terms = np.concatenate([terms, np.full(n, INTERCEPT, np.uint16)])
    return terms[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=n)


def single_spaced(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with one space for each run of ASCII characters between words."""
    inside = IN_WORD[data]
    kept = inside | np.append(inside[1:], False)
    return np.where(inside, data, np.uint8(32))[kept], np.concatenate([[0], np.cumsum(kept)])[offsets]


def text_ranges(array: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of a text or binary column, some rows at a time; null is empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    for at in range(0, len(array), SLICE):
        part = array.slice(at, SLICE)
        _, offsets, data = part.buffers()
        offsets = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        yield data, offsets - offsets[0]


def text_terms(text: str | Column) -> Column:
    """The terms of a text as bucket numbers, two bytes each."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    @F.arrow_udf("binary")
    def terms(texts: pa.Array) -> pa.Array:
        parts = [buckets_of(*single_spaced(*part)) for part in text_ranges(texts)]
        values = [t[s : s + n].tobytes() for t, size in parts for s, n in zip(np.cumsum(size) - size, size)]
        return pa.array(values, pa.binary())

    # Only separators beyond ASCII, which are rare, need a regular expression.
    return terms(F.regexp_replace(F.lower(text), r"[^\x00-\x7F\p{L}\p{N}]+", " "))


def _terms(array: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket numbers and each text's first place among them, some texts at a time."""
    for data, offsets in text_ranges(array):
        yield np.frombuffer(data.tobytes(), np.uint16).astype(np.intp), offsets // 2


def probabilities(weights: np.ndarray, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Class probabilities (classes x texts)."""
    z = np.stack([np.add.reduceat(w[terms], offsets[:-1]) for w in weights])
    e = np.exp(z - z.max(axis=0))
    return e / e.sum(axis=0)


def sum_over_rows(rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """Sum of the vectors that ``measure`` gives for the batches of all rows."""

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(batch) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(np.frombuffer(v.as_py()) for batch in batches for v in batch.column(0))
        if isinstance(total, np.ndarray):
            yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    sums = rows.mapInArrow(in_task, "total binary").repartition(8).mapInArrow(add, "total binary")
    return sum(np.frombuffer(row[0]) for row in sums.collect())


def minimise(measure: Callable, x: np.ndarray, max_iter: int, tolerance: float = 1e-6) -> np.ndarray:
    """Minimum of a smooth convex function by limited-memory BFGS; ``measure`` gives value and gradient."""
    value, slope = measure(x)
    known: deque = deque(maxlen=10)
    for _ in range(max_iter):
        way, used = -slope, []
        for s, y in reversed(known):
            used.append((s @ way) / (s @ y))
            way = way - used[-1] * y
        if known:
            s, y = known[-1]
            way = way * ((s @ y) / (y @ y))
        for (s, y), a in zip(known, reversed(used)):
            way = way + (a - (y @ way) / (s @ y)) * s
        step = 1.0
        new, new_slope = measure(x + way)
        while new > value + 1e-4 * step * (slope @ way) and step > 1e-6:
            step /= 2
            new, new_slope = measure(x + step * way)
        if new >= value:
            break
        if way @ (new_slope - slope) > 0:
            known.append((step * way, new_slope - slope))
        done = value - new <= tolerance * abs(value)
        x, value, slope = x + step * way, new, new_slope
        if done:
            break
    return x


def fit_text_model(rows: DataFrame, terms: str, label: str, classes: int, reg: float = 0.01, max_iter: int = 30) -> np.ndarray:
    """Coefficients (classes x buckets and intercept) with an L2 penalty on all but the intercepts."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    shape = (classes, BUCKETS + 1)
    data = rows.select(F.col(terms).alias("terms"), F.col(label).cast("int").alias("label")).persist(StorageLevel.MEMORY_AND_DISK)

    def labelled(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        labels = batch.column(1).to_numpy()
        for i, (found, offsets) in enumerate(_terms(batch.column(0))):
            yield found, offsets, labels[i * SLICE : (i + 1) * SLICE]

    def count(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(shape)
        for found, offsets, labels in labelled(batch):
            at = np.repeat(labels, np.diff(offsets)) * shape[1] + found
            total += np.bincount(at, minlength=total.size).reshape(shape)
        return total.ravel()

    def loss_and_gradient(weights: np.ndarray) -> Callable[[pa.RecordBatch], np.ndarray]:
        def measure(batch: pa.RecordBatch) -> np.ndarray:
            loss, gradient = 0.0, np.zeros(shape)
            for found, offsets, labels in labelled(batch):
                p = probabilities(weights, found, offsets)
                own = labels, np.arange(len(labels))
                loss -= np.log(np.maximum(p[own], 1e-300)).sum()
                p[own] -= 1.0
                for c in range(classes):
                    gradient[c] += np.bincount(found, np.repeat(p[c], np.diff(offsets)), shape[1])
            return np.append(gradient.ravel(), loss)

        return measure

    try:
        counts = np.reshape(sum_over_rows(data, count), shape)
        n = counts[:, INTERCEPT].sum()
        penalty = np.full(shape[1], reg)
        penalty[INTERCEPT] = 0.0
        # Steps in units of each bucket's expected curvature: frequent words need shorter ones.
        unit = 1.0 / np.sqrt(0.2 * counts.sum(axis=0) / n + penalty)

        def measure(x: np.ndarray) -> tuple[float, np.ndarray]:
            weights = x.reshape(shape) * unit
            total = sum_over_rows(data, loss_and_gradient(weights))
            gradient = total[:-1].reshape(shape) / n + penalty * weights
            return total[-1] / n + 0.5 * (penalty * weights**2).sum(), (gradient * unit).ravel()

        start = np.zeros(shape)
        start[:, INTERCEPT] = np.log((counts[:, INTERCEPT] + 0.5) / n) / unit[INTERCEPT]
        return minimise(measure, start.ravel(), max_iter).reshape(shape) * unit
    finally:
        data.unpersist()


def save_text_model(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Save the coefficients as Parquet; fails if ``path`` exists."""
    row = (len(weights), bytearray(np.ascontiguousarray(weights, dtype=np.float64).tobytes()))
    spark.createDataFrame([row], "classes int, weights binary").write.mode("error").parquet(path)


def load_text_model(spark: SparkSession, path: str) -> Callable[[str | Column], Column]:
    """A column function from the terms of a text to its class probabilities, by the model saved at ``path``."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    classes, saved = spark.read.parquet(path).first()
    weights = np.frombuffer(saved).reshape(classes, -1)

    @F.arrow_udf("array<double>")
    def score(terms: pa.Array) -> pa.Array:
        p = [probabilities(weights, *part).T.ravel() for part in _terms(terms)]
        flat = np.concatenate([np.empty(0), *p])
        return pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, classes, dtype=np.int32), pa.array(flat))

    return score
