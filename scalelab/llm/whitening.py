"""Whitening embeddings: their leading components, uncorrelated and of unit variance.

Spark adds up the covariance of all different vectors; its leading eigenpairs are
found by contour integration (module ``spectrum``) on that one small matrix; and
every vector is projected onto them in a last pass.  Only sums leave the tasks:
their size depends on the dimension, not on the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.spectrum import leading_eigenpairs
from scalelab.llm.tables import load
from scalelab.session import fresh_path

#: Steps per unit to which vector entries are rounded down.
STEPS = 256
COMPONENTS = 4
WHITENED = (
    "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
)


def in_steps(vector: str, steps: int = STEPS) -> Column:
    """The vector's entries as whole numbers of steps."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps).cast("long"))


def finite(vector: str) -> Column:
    """Whether the vector is present and all its entries are finite numbers."""
    infinity = F.lit(float("inf")).cast("double")
    number = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c.cast("double")) < infinity)
    return F.coalesce(F.forall(vector, number), F.lit(False))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def vector_sums(vectors: DataFrame, size: int) -> list[int]:
    """Exact sum of ``x`` per dimension."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The halves of 64-bit numbers are summed apart, which cannot overflow.
        high, low = np.zeros(size, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            high += (x >> 32).sum(axis=0)
            low += (x & 0xFFFFFFFF).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(high), pa.array(low)], ["i", "high", "low"])

    parts = vectors.select("x").mapInArrow(add_up, "i int, high bigint, low bigint")
    exact = parts.groupBy("i").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
    return [(int(r["high"]) << 32) + int(r["low"]) for r in exact.orderBy("i").collect()]  # one row per dimension


def covariance(vectors: DataFrame, sums: list[int], n: int, axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance (divisor n) of ``x``, or of its projections onto the rows of ``axes``."""
    size = len(sums)
    centred = _centred(sums, n)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            y = centred(_matrix(batch.column(0), size))
            y = y if axes is None else y @ axes.T
            total = total + y.T @ y
        flat = np.ravel(total) if np.ndim(total) else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat)], ["i", "part"])

    entries = vectors.select("x").mapInArrow(multiply, "i int, part double").groupBy("i").agg(F.sum("part").alias("part"))
    rows = size if axes is None else len(axes)
    return np.array([r["part"] for r in entries.orderBy("i").collect()]).reshape(rows, rows) / n


def _centred(sums: list[int], n: int):
    """Subtracts the mean: first its whole part, which is exact, then the fraction."""
    whole = np.array([float((2 * s + n) // (2 * n)) for s in sums])
    fraction = np.array([(s - (2 * s + n) // (2 * n) * n) / n for s in sums])
    return lambda x: (x.astype(np.float64) - whole) - fraction


def squared_deviation(x: np.ndarray, sums: list[int], n: int) -> list[int | None]:
    """Exact sum over dimensions of (n x - sum)^2 per row; null where it exceeds 64 bits."""
    exact = np.array(sums, dtype=object)
    estimate = ((x.astype(np.float64) * n - exact.astype(np.float64)) ** 2).sum(axis=1)
    fits = estimate < 2.0**62
    result = np.full(len(x), None, dtype=object)
    if fits.any():  # differences below 2^31, so wrapped products and sums come out right
        small = np.array([(s + 2**63) % 2**64 - 2**63 for s in sums], dtype=np.int64)
        result[fits] = ((x[fits] * np.int64(n) - small) ** 2).sum(axis=1)
    for i in np.flatnonzero(~fits & (estimate < 2.0**64)):
        value = int(((x[i].astype(object) * n - exact) ** 2).sum())
        result[i] = value if value < 2**63 else None
    return result.tolist()


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every row of (vec_id, x) on each of the leading components of all different ``x``.

    ``x`` holds whole numbers.  Repeated vectors count once in the means and the
    covariance, but each row gets its result.  ``whitened`` is the projection
    over the component's standard deviation, ``explained`` the component's share
    of the total variance, and ``identity_error`` how far the covariance of the
    projections, measured over all vectors, is from the identity.

    Vectors of another length than most are left out.  Components without
    variance are too, so equal vectors, a single one or an empty table give no
    rows.  ``deviation`` is null where it exceeds 64 bits.
    """
    spark = vectors.sparkSession
    path = fresh_path(spark, "different_vectors")
    vectors.select("x").distinct().write.parquet(path)
    different = spark.read.parquet(path)
    lengths = different.where(F.size("x") > 0).groupBy(F.size("x").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return spark.createDataFrame([], WHITENED)
    size, n = most
    different = different.where(F.size("x") == size)
    sums = vector_sums(different, size)
    spread = covariance(different, sums, n)
    values, axes = leading_eigenpairs(spread, components)
    if not len(values):
        return spark.createDataFrame([], WHITENED)
    axes = axes / np.sqrt(values)[:, None]
    error = float(np.abs(covariance(different, sums, n, axes) - np.eye(len(values))).max())
    explained = values / np.trace(spread)
    centred = _centred(sums, n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column(1), size)
            deviation = pa.array(squared_deviation(x, sums, n), pa.int64())
            row = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [
                batch.column(0).take(row), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), np.full(len(row), n),
                deviation.take(row), (centred(x) @ axes.T).ravel(), np.tile(explained, len(x)), np.full(len(row), error),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    names = [column.split()[0] for column in WHITENED.split(", ")]
    return vectors.where(F.size("x") == size).select("vec_id", "x").mapInArrow(project, WHITENED)


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every usable embedding."""
    usable = load(spark, data_dir, "embeddings").where(finite("embedding"))
    return whiten(usable.select("vec_id", in_steps("embedding").alias("x")))
