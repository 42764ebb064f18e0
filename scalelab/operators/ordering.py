"""Ordering, numbering and sampling without a single-task window.

A Spark table has no row order, so every positional operation here takes an
explicit ordering key.  The central piece is :func:`row_index`, a gap-free
0-based numbering that never funnels the table through one task:

1. rows are range-partitioned on the ordering key (plus a per-row tie-breaker,
   so that a key holding a third of all rows is still spread over many
   partitions) and sorted within each partition;
2. the sorted table is checkpointed to the shared checkpoint folder, which
   fixes partition contents for both passes below and cuts the lineage so a
   lost executor recomputes nothing upstream;
3. a cheap aggregation counts rows per partition (one row per partition, a
   bounded result) and the driver turns the counts into starting offsets;
4. each row's index is its partition's offset plus its position inside the
   partition, read from ``monotonically_increasing_id``.

Splits and resampling are built on seeded 64-bit hashes, so they depend only
on the seed and the row key, never on partitioning or task scheduling.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalelab.session import checkpoint_root, default_parallelism

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33
_TIE = "_row_tie"
_BUCKET = "_row_bucket"
_POS = "_row_pos"


def _sort_cols(order_by: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def row_index(
    df: DataFrame,
    order_by: Sequence[str | Column],
    out: str = "row_index",
    unique: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Number rows 0..n-1 in ``order_by`` order, gap-free, at any partitioning.

    ``order_by`` may hold column names or sort expressions such as
    ``F.col("n").desc()``.  Unless ``unique`` is true, ties are broken by a
    per-row id taken from the input's own partitions; rows that tie on the key
    are then numbered consecutively in an arbitrary order, which is the
    intended meaning for identical copies.  With ties, pass a scan or a
    checkpointed table: the tie-breaker is the row's position in its input
    partition, which only those reproduce when a lost task is recomputed (the
    row order inside a shuffle's output depends on fetch order).
    """
    checkpoint_root(df.sparkSession)
    n_parts = num_partitions or default_parallelism(df.sparkSession)
    keys = _sort_cols(order_by)
    work = df
    if not unique:
        work = work.withColumn(_TIE, F.monotonically_increasing_id())
        keys = keys + [F.col(_TIE)]
    ranged = (
        work.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_BUCKET, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), _POSITION_BITS),
        )
        .checkpoint(eager=True)
    )
    sizes = dict(ranged.groupBy(_BUCKET).count().collect())  # at most n_parts rows
    offsets, running = [], 0
    for b in range(n_parts):
        offsets.append(running)
        running += sizes.get(b, 0)
    start = F.element_at(F.lit(offsets).cast("array<bigint>"), F.col(_BUCKET) + 1)
    result = ranged.withColumn(out, start + F.col(_POS)).drop(_BUCKET, _POS)
    if not unique:
        result = result.drop(_TIE)
    return result


def first_rows(df: DataFrame, n: int, order_by: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in key order (a distributed top-k, no full sort)."""
    return df.orderBy(*_sort_cols(order_by)).limit(n)


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A value in [0, 1) fixed by the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def random_split(
    df: DataFrame,
    weights: Sequence[float],
    key: Sequence[str],
    seed: int,
    out: str = "part",
    names: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Label each row with a part, chosen by a seeded hash of ``key``.

    Rows with equal keys land in the same part, reruns agree at any partition
    count, and no other column has influence.  The parts hold about
    ``weights`` shares of the rows.
    """
    total = float(sum(weights))
    u = uniform_hash(seed, *key)
    expr = None
    bound = 0.0
    for name, w in zip(names[:-1], weights[:-1]):
        bound += w / total
        expr = F.when(u < F.lit(bound), F.lit(name)) if expr is None else expr.when(u < F.lit(bound), F.lit(name))
    expr = F.lit(names[-1]) if expr is None else expr.otherwise(F.lit(names[-1]))
    return df.withColumn(out, expr)


_DIGITS = ((47, 0xFFFF), (31, 0xFFFF), (15, 0xFFFF), (0, 0x7FFF))  # 63 bits, highest first
_FEW = 1 << 16  # hashes read to the driver at once; a pass of counts returns as many at most


def _hash_at_rank(hashes: DataFrame, c: str, rank: int) -> tuple[int, int, int]:
    """The value at a 0-based rank among non-negative 63-bit hashes, how many are smaller and how many equal.

    Works like looking up a number digit by digit: each pass counts the rows
    per 16-bit digit and keeps the digit that holds the rank.  Once that holds
    few rows, their hashes are read instead.
    """
    value, smaller, held = 0, 0, None
    for shift, mask in _DIGITS:
        known = shift + mask.bit_length()
        same = hashes.where(F.shiftright(F.col(c), known) == (value >> known))
        if held is not None and held <= _FEW:
            found = sorted(row[0] for row in same.select(c).collect())
            value = found[rank - smaller]
            return value, smaller + bisect_left(found, value), found.count(value)
        digit = F.shiftright(F.col(c), shift).bitwiseAND(F.lit(mask))
        for row in sorted(same.groupBy(digit.alias("digit")).count().collect()):
            held = row["count"]
            if smaller + held > rank:
                value |= row["digit"] << shift
                break
            smaller += held
    return value, smaller, held


def exact_split(
    df: DataFrame,
    test_size: float,
    key: Sequence[str],
    seed: int,
    out: str = "part",
    n_rows: int | None = None,
) -> DataFrame:
    """Hold out exactly ``ceil(test_size * n)`` rows, chosen by a seeded hash.

    The rows whose key hashes lowest become ``test``.  The hash that separates
    the parts is found from the key columns alone, and rows are then marked in
    place, so nothing else is moved.  Only rows that share the separating hash,
    which are copies of one key, are numbered to split them.  Which keys are
    chosen depends only on the seed.
    """
    n = df.count() if n_rows is None else n_rows
    n_test = math.ceil(test_size * n - 1e-9)
    if n_test <= 0 or n_test >= n:
        return df.withColumn(out, F.lit("train" if n_test <= 0 else "test"))
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(c) for c in key]), 1)
    edge, smaller, equal = _hash_at_rank(df.select(order.alias("_order")), "_order", n_test - 1)
    marked = F.when(order <= edge, F.lit("test")).otherwise(F.lit("train"))
    if smaller + equal == n_test:
        return df.withColumn(out, marked)
    numbered = row_index(df.where(order == edge), list(key), out="_split_rank")
    part = F.when(F.col("_split_rank") < n_test - smaller, F.lit("test")).otherwise(F.lit("train"))
    return df.where(order != edge).withColumn(out, marked).unionByName(numbered.withColumn(out, part).drop("_split_rank"))


def resample(
    df: DataFrame,
    size: int,
    rounds: int,
    seed: int,
    order_by: Sequence[str],
    round_col: str = "round_no",
    draw_col: str = "draw_no",
) -> DataFrame:
    """Draw ``rounds`` batches of exactly ``size`` rows, uniformly with replacement.

    Rows of ``df`` are numbered once (:func:`row_index`); each draw is a
    seeded hash of (round, draw) reduced modulo the row count, joined back on
    the row number.  The draws table is generated by ``spark.range`` in
    parallel and the join is an ordinary shuffle join on the row number, so
    neither side passes through the driver.
    """
    spark = df.sparkSession
    indexed = row_index(df, order_by, out="_draw_idx", unique=True)
    n = indexed.count()
    if n == 0:
        raise ValueError("cannot resample from an empty table")
    draws = (
        spark.range(0, size * rounds, numPartitions=max(1, min(default_parallelism(spark), rounds * 8)))
        .select(
            (F.col("id") / size).cast("int").alias(round_col),
            (F.col("id") % size).cast("int").alias(draw_col),
        )
        .withColumn(
            "_draw_idx",
            F.pmod(F.xxhash64(F.lit(seed), F.col(round_col), F.col(draw_col)), F.lit(n)),
        )
    )
    return draws.join(indexed, "_draw_idx").drop("_draw_idx")
