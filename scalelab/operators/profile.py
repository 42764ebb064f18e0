"""Profiling and aggregation: shapes, counts, distincts, summaries and pivots.

Summaries that cover many columns are computed in a single aggregation pass
and then turned into one row per column with ``inline`` over an array of
structs, so the table is scanned once no matter how many columns are
described.  Exact quartiles never hold a column's values in one buffer: a
quantile sketch brackets each wanted rank, exact counts confirm the bracket,
and only the values inside it are numbered with the distributed sort of
:func:`scalelab.operators.ordering.row_index` (the full sort is the fallback).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scalelab.functions.arrays import explode_elements
from scalelab.functions.text import split_words
from scalelab.operators.ordering import row_index


def count_distinct(c: str) -> Column:
    """Aggregate: distinct non-null values of ``c``."""
    return F.count_distinct(F.col(c))


def count_distinct_values(c: str) -> Column:
    """Aggregate: distinct values of ``c`` with null counted as one value when present."""
    return F.count_distinct(F.col(c)) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def distinct_values(df: DataFrame, c: str) -> DataFrame:
    """Distinct values of one column, null included; no order implied."""
    return df.select(c).distinct()


def ranked_counts(
    df: DataFrame,
    key: str,
    count_col: str = "n_rows",
    rank_col: str = "rank",
    tie_order: Column | None = None,
) -> DataFrame:
    """Count rows per non-null ``key`` and rank keys 1.. by count desc, then key.

    The distinct keys may be many (accounts, words), so ranking uses the
    distributed :func:`row_index`, not a global window.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_col))
    tie = tie_order if tie_order is not None else F.col(key).asc()
    ranked = row_index(counts, [F.col(count_col).desc(), tie], out="_rank0", unique=True)
    return ranked.select(key, count_col, (F.col("_rank0") + 1).cast("int").alias(rank_col))


def _rows_from_struct_array(agg_row: DataFrame, structs: list[Column]) -> DataFrame:
    return agg_row.select(F.inline(F.array(*structs)))


def null_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """One row per column: how many rows hold null there (NaN is a value)."""
    cols = list(cols or df.columns)
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    return _rows_from_struct_array(
        agg,
        [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)],
    )


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as doubles.

    Nulls are skipped.  The standard deviation is null below two values.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"_c{i}"),
            F.avg(x).alias(f"_m{i}"),
            F.stddev_samp(x).alias(f"_s{i}"),
            F.min(x).alias(f"_lo{i}"),
            F.max(x).alias(f"_hi{i}"),
        ]
    agg = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").alias("count"),
            F.col(f"_m{i}").alias("mean"),
            F.when(F.col(f"_c{i}") >= 2, F.col(f"_s{i}")).alias("stddev"),
            F.col(f"_lo{i}").alias("min"),
            F.col(f"_hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ]
    return _rows_from_struct_array(agg, structs)


def _stacked_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column number, value as double) pairs of every non-null value of ``cols``."""
    return df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_col"), F.col(c).cast("double").alias("_v"))
                    for i, c in enumerate(cols)
                ]
            )
        )
    ).where(F.col("_v").isNotNull())


def _wanted_ranks(n: int, p: float) -> tuple[int, int, float]:
    """0-based ranks around position p*(n-1) and the interpolation weight of the upper one."""
    pos = p * (n - 1)
    lo = math.floor(pos)
    return lo, min(lo + 1, n - 1), pos - lo


def _values_at_ranks(
    stacked: DataFrame, ranks: dict[int, set[int]], counts: dict[int, int] | None = None
) -> dict[tuple[int, int], float]:
    """Exact value at each wanted 0-based rank of each column, by one distributed sort."""
    if counts is None:
        counts = dict(stacked.groupBy("_col").count().collect())  # one row per column
    starts, running = {}, 0
    for i in sorted(set(counts) | set(ranks)):
        starts[i] = running
        running += counts.get(i, 0)
    positions = sorted({starts[i] + r for i, rs in ranks.items() for r in rs})
    numbered = row_index(stacked, ["_col", "_v"], out="_pos")
    picked = {
        r["_pos"]: r["_v"] for r in numbered.where(F.col("_pos").isin(positions)).select("_pos", "_v").collect()
    }  # one or two rows per column and probability
    return {(i, r): picked[starts[i] + r] for i, rs in ranks.items() for r in rs}


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Linearly interpolated quantiles per column, computed exactly and distributed.

    The p-quantile sits at 0-based position p*(count-1) of the ascending
    non-null values, between its two nearest values.  Rather than sorting
    every value, a quantile sketch (one pass) brackets each wanted position
    in a narrow value range; a second pass counts exactly how many values
    fall below and inside each bracket; only the values inside the brackets
    (about 2*count/``accuracy`` per quantile) are then numbered with the
    distributed sort of :func:`row_index`.  If a bracket misses its
    position (the sketch's rank error is bounded, so this is rare), the
    exact full sort is used instead.
    Returns one row per column and probability: ``column_name, prob, value``.
    """
    spark = df.sparkSession
    stacked = _stacked_values(df, cols)
    counts = dict(stacked.groupBy("_col").count().collect())  # one row per column
    wanted = {  # (column, prob) -> (lo rank, hi rank, weight)
        (i, p): _wanted_ranks(counts[i], p) for i in range(len(cols)) if counts.get(i) for p in probs
    }
    windows = {}  # (column, prob) -> (low bound, high bound)
    if wanted:
        margin = 3.0 / accuracy
        edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-margin, margin)})
        sketch = {
            r["_col"]: r["q"]
            for r in stacked.groupBy("_col").agg(F.percentile_approx("_v", edges, accuracy).alias("q")).collect()
        }  # one row per column
        for (i, p) in wanted:
            edge_value = dict(zip(edges, sketch[i]))
            windows[(i, p)] = (
                edge_value[min(1.0, max(0.0, p - margin))],
                edge_value[min(1.0, max(0.0, p + margin))],
            )
    keys = list(windows)
    inside = [(F.col("_col") == F.lit(i)) & F.col("_v").between(lo, hi) for (i, _), (lo, hi) in windows.items()]
    below = [(F.col("_col") == F.lit(i)) & (F.col("_v") < F.lit(lo)) for (i, _), (lo, _) in windows.items()]
    values: dict[tuple[int, int], float] = {}
    if keys:
        row = stacked.agg(
            *[F.count_if(c).alias(f"_b{k}") for k, c in enumerate(below)],
            *[F.count_if(c).alias(f"_i{k}") for k, c in enumerate(inside)],
        ).first()
        covered = all(
            row[f"_b{k}"] <= wanted[w][0] and wanted[w][1] < row[f"_b{k}"] + row[f"_i{k}"]
            for k, w in enumerate(keys)
        )
        if covered:
            # A bracket whose ends are one value (a heavily repeated value spans
            # the wanted ranks) needs no numbering.  The others number only
            # their own values: bracket k's values are tagged k, so rank r of
            # its column is position r - below_k among them.
            open_ = [k for k, w in enumerate(keys) if windows[w][0] != windows[w][1]]
            for k, w in enumerate(keys):
                if k not in open_:
                    for r in (wanted[w][0], wanted[w][1]):
                        values[(w[0], r)] = windows[w][0]
            if open_:
                tagged = explode_elements(
                    stacked, F.filter(F.array(*[F.when(inside[k], F.lit(k)) for k in open_]),
                                      lambda x: x.isNotNull()), "_w", keep=("_v",)
                ).select(F.col("_w").alias("_col"), "_v")
                local = {k: {wanted[keys[k]][0] - row[f"_b{k}"], wanted[keys[k]][1] - row[f"_b{k}"]} for k in open_}
                at = _values_at_ranks(tagged, local, {k: row[f"_i{k}"] for k in open_})
                for k in open_:
                    w = keys[k]
                    for r in (wanted[w][0], wanted[w][1]):
                        values[(w[0], r)] = at[(k, r - row[f"_b{k}"])]
    if wanted and not values:
        ranks: dict[int, set[int]] = {}
        for (i, _), (lo, hi, _) in wanted.items():
            ranks.setdefault(i, set()).update((lo, hi))
        values = _values_at_ranks(stacked, ranks, counts)
    rows = []
    for i, c in enumerate(cols):
        for p in probs:
            if (i, p) not in wanted:
                rows.append((c, float(p), None))
                continue
            lo, hi, frac = wanted[(i, p)]
            rows.append((c, float(p), values[(i, lo)] + frac * (values[(i, hi)] - values[(i, lo)])))
    return spark.createDataFrame(rows, "column_name string, prob double, value double")


def describe_quartiles(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """:func:`describe` plus exact interpolated 25th, 50th and 75th percentiles."""
    base = describe(df, cols).withColumnRenamed("stddev", "std")
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    wide = q.groupBy("column_name").agg(
        *[F.max(F.when(F.col("prob") == p, F.col("value"))).alias(name) for p, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"))]
    )
    return base.join(wide, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def column_info(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, type name and non-null count."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
    structs = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).cast("int").alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return _rows_from_struct_array(agg, structs)


def pivot_counts(
    df: DataFrame, index: str, column: str, levels: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Rows per ``index`` value and level of ``column``; absent cells are null.

    Rows with a null index, or a ``column`` value outside ``levels``, count
    nowhere.  One conditional aggregate per level in a single pass; partial
    aggregation before the shuffle keeps a heavy index value cheap.
    """
    names = list(names or levels)
    kept = df.where(F.col(index).isNotNull() & F.col(column).isin(list(levels)))
    return kept.groupBy(index).agg(
        *[
            F.sum(F.when(F.col(column) == F.lit(level), F.lit(1).cast("bigint"))).alias(name)
            for level, name in zip(levels, names)
        ]
    )


def word_count(df: DataFrame, c: str = "value", word: str = "word", count: str = "count") -> DataFrame:
    """Total occurrences of every token (see :func:`split_words`) across all rows.

    Partial counts are summed inside each task before the shuffle, the
    DataFrame counterpart of a map-side combiner.
    """
    tokens = explode_elements(df, split_words(F.col(c)), word)
    return tokens.groupBy(word).agg(F.count(F.lit(1)).alias(count))


def approx_distinct(c: str | Column, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of distinct non-null values (relative error ``rsd``)."""
    return F.approx_count_distinct(F.col(c) if isinstance(c, str) else c, rsd=rsd)


def approx_quantiles(c: str, probs: Sequence[float], accuracy: int = 10000) -> Column:
    """One-pass quantile sketch; rank error at most n / ``accuracy``."""
    return F.percentile_approx(F.col(c), list(probs), accuracy)
