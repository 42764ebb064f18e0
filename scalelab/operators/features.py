"""Feature building: label coding, vectors, scaling, vocabularies and sequences."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from scalelab.functions.arrays import explode_elements, pad_left
from scalelab.functions.text import sequence_tokens
from scalelab.operators.ordering import row_index
from scalelab.operators.word_vectors import fit_word_vectors as fit_word_vectors
from scalelab.session import fresh_path


def frequency_index(
    df: DataFrame,
    c: str,
    out: str = "index",
    count_col: str = "n_rows",
    tie_as_text: bool = True,
) -> DataFrame:
    """Code the non-null values of ``c`` from 0.0 by falling row count.

    Equal counts order by the value's text ascending (so "10" precedes "2").
    Returns the label table ``(c, count_col, out)``; join it back to the rows
    with :func:`apply_index`.  The distinct values are ranked with the
    distributed :func:`row_index`, so many labels never meet in one task.  The
    table is staged as Parquet: its size is then known when a join with it is
    planned, and a small one is broadcast instead of shuffling the rows.
    """
    counts = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias(count_col))
    tie = F.col(c).cast("string") if tie_as_text else F.col(c)
    ranked = row_index(counts, [F.col(count_col).desc(), tie.asc()], out="_idx", unique=True)
    path = fresh_path(df.sparkSession, "labels")
    ranked.select(c, count_col, F.col("_idx").cast("double").alias(out)).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def apply_index(df: DataFrame, labels: DataFrame, c: str, out: str) -> DataFrame:
    """Attach the code of ``c`` from a :func:`frequency_index` table.

    A plain equi-join: the planner broadcasts a label table below
    ``spark.sql.autoBroadcastJoinThreshold`` and shuffles only for larger ones.
    """
    return df.join(labels.select(c, out), c, "left")


def assemble_array(cols: Sequence[str]) -> Column:
    """Pack numeric columns into one array of doubles, in the given order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def split_complete(df: DataFrame, cols: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (complete, rejected): rejected rows have a null in ``cols``."""
    complete = F.lit(True)
    for c in cols:
        complete = complete & F.col(c).isNotNull()
    return df.where(complete), df.where(~complete)


def column_stddevs(df: DataFrame, cols: Sequence[str]) -> list[float | None]:
    """Sample standard deviation of each column, in one pass (one row returned)."""
    row = df.agg(*[F.stddev_samp(F.col(c)).alias(f"_s{i}") for i, c in enumerate(cols)]).first()
    return [row[f"_s{i}"] for i in range(len(cols))]


def standard_scale(df: DataFrame, cols: Sequence[str], out: str = "scaled") -> DataFrame:
    """Divide each column by its sample standard deviation, without centring.

    A column with zero (or undefined) deviation scales to 0.0.  The
    deviations are one aggregated row and enter the projection as literals.
    """
    stds = column_stddevs(df, cols)
    scaled = [
        (F.col(c).cast("double") / F.lit(s)) if s not in (None, 0.0) else F.lit(0.0)
        for c, s in zip(cols, stds)
    ]
    return df.withColumn(out, F.array(*scaled))


def minmax_bounds(df: DataFrame, c: str) -> tuple:
    row = df.agg(F.min(c).alias("lo"), F.max(c).alias("hi")).first()
    return row["lo"], row["hi"]


def minmax_scale(c: str, lo, hi) -> Column:
    """(x - lo) / (hi - lo) as a double; null everywhere when hi equals lo."""
    if lo is None or hi is None or hi == lo:
        return F.lit(None).cast("double")
    return (F.col(c).cast("double") - F.lit(float(lo))) / F.lit(float(hi) - float(lo))


def _first_seen(df: DataFrame, key: str) -> Column:
    """Orderable stand-in for (key, position) whose minimum is the first occurrence.

    For an integral key the pair is packed into one exact decimal,
    ``key * 10**19 + position`` (positions are below 2**31 and 64-bit keys stay
    below 10**38 after scaling), which a hash aggregate can hold; any other
    key falls back to a struct, whose minimum needs a sort-based aggregate.
    """
    if isinstance(df.schema[key].dataType, IntegralType):
        wide = "decimal(38,0)"
        return F.col(key).cast(wide) * F.lit(Decimal(10**19)).cast(wide) + F.col("_p").cast(wide)
    return F.struct(F.col(key), F.col("_p"))


def fit_vocabulary(
    df: DataFrame, key: str, tokens: str, word: str = "word", count: str = "n", rank: str = "rank"
) -> DataFrame:
    """Rank every distinct token from 1 by falling count.

    Ties go to the token seen first: the smallest (``key``, 0-based position),
    then the token itself.
    Counting is a partially aggregated group-by; ranking is the distributed
    :func:`row_index` over the distinct tokens.
    """
    exploded = explode_elements(df, tokens, word, keep=(key,), position="_p")
    counts = exploded.groupBy(word).agg(F.count(F.lit(1)).alias(count), F.min(_first_seen(df, key)).alias("_first"))
    # The word itself ends the order, so ranks stay total even when differing
    # rows share a key and two words share a first position.
    ranked = row_index(counts, [F.col(count).desc(), F.col("_first").asc(), F.col(word).asc()], out="_r", unique=True)
    return ranked.select(word, count, (F.col("_r") + 1).alias(rank))


def vocabulary_lookup(vocab: DataFrame, num_words: int, word: str = "word", rank: str = "rank"):
    """A column function mapping a token array to the ranks of its known tokens, in order.

    Only ranks below ``num_words`` are kept, so the lookup table holds at most
    ``num_words - 1`` entries - a bound fixed by the parameter, not by the
    data - and is broadcast once to every executor.  Spark's map lookup scans
    keys one by one, so all tokens of a batch are looked up at once in an Arrow
    hash index: a narrow step, with no shuffle of the tokens.
    """
    spark = vocab.sparkSession
    rows = vocab.where(F.col(rank) < F.lit(num_words)).select(word, rank).collect()
    rows.sort(key=lambda r: r[rank])
    words = pa.array([r[word] for r in rows], pa.string())
    ranks = np.array([r[rank] for r in rows], dtype=np.int32)
    table = spark.sparkContext.broadcast((words, ranks))

    @F.arrow_udf("array<int>")
    def known_ranks(tokens: pa.Array) -> pa.Array:
        words, ranks = table.value
        places = pc.index_in(tokens.flatten(), value_set=words)
        known = np.concatenate([[0], np.cumsum(pc.is_valid(places).to_numpy(zero_copy_only=False))])
        ends = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy())])
        return pa.ListArray.from_arrays(
            pa.array(known[ends].astype(np.int32)), pa.array(ranks[places.drop_null().to_numpy()]), mask=tokens.is_null()
        )

    return known_ranks


def encode_sequences(tokens: str | Column, lookup, maxlen: int) -> Column:
    """Replace tokens by their ranks, drop unknown ones, keep the last ``maxlen``, pad left with 0."""
    t = F.col(tokens) if isinstance(tokens, str) else tokens
    return pad_left(lookup(t), maxlen, 0)


def pad_to_power_of_two(ranks: Column) -> Column:
    """Pad left with 0 to the next power of two of the row's own length; nothing is cut."""
    length = F.greatest(F.size(ranks), F.lit(1))
    missing = F.pow(F.lit(2.0), F.ceil(F.log2(length) - 1e-12)).cast("int") - F.size(ranks)
    return F.concat(F.array_repeat(F.lit(0), missing), ranks)


def tokens_for_sequences(text: str | Column) -> Column:
    """Token array used by :func:`fit_vocabulary` and :func:`encode_sequences`."""
    return sequence_tokens(text)


def to_array(c: str) -> Column:
    """A vector column as an array of doubles."""
    return vector_to_array(F.col(c), "float64")


def to_vector(c: str | Column) -> Column:
    """An array column as a dense vector."""
    return array_to_vector(F.col(c) if isinstance(c, str) else c)
