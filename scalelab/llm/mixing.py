"""Copies per document so that each source meets its target share of words.

A source that should supply 1.3 times its own words takes each document once
and a further copy of some.  Which ones is decided by pivotal rounding: each
document starts with the fraction it should get on average; two documents at a
time, as many words as possible are moved from one to the other, the direction
drawn at random, until one of them has a whole copy or none.  The words taken
stay the same throughout, and each document keeps its chance.

Documents are rounded in blocks of bounded size.  Each block leaves at most one
document undecided; these form the next level's blocks until one document per
source is left, which goes the nearer way.  A source is thus off its target by
at most half a document, whatever its size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.tables import load, row_key
from scalelab.operators.ordering import row_index
from scalelab.session import fresh_path

WORD = r"[^\x20\x09-\x0D]+"
#: Weights given to the sources in code-point order, starting over when used up.
WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take in all, as a share of the words there are.
SHARE = 1.5
#: Most copies of one document, which also limits a source's target.
MOST_COPIES = 2.0
#: Documents rounded together in one task.
BLOCK_ROWS = 10_000


def source_targets(
    sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES
) -> DataFrame:
    """(source, source_size, n_docs, target) for every source of (source, size) rows.

    The wanted words are shared by weight.  A source whose part exceeds
    ``most`` times its size is held there and what it leaves is shared among
    the others, until no part is above.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = row_index(sources, [F.col("source").asc_nulls_last()], out="place", unique=True).withColumn("weight", weight)
    ranked = ranked.withColumn("ceiling", most * F.col("source_size")).persist()
    wanted = share * (ranked.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, before = 0.0, -1
    while True:
        held = F.col("ceiling") <= per_weight * F.col("weight")
        taken, free, n_held = ranked.agg(
            F.coalesce(F.sum(F.when(held, F.col("ceiling"))), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~held, F.col("weight"))), F.lit(0.0)),
            F.count_if(held),
        ).first()
        if n_held == before or not free:
            break
        before, per_weight = n_held, (wanted - taken) / free
    return ranked.select(
        "source", "source_size", "n_docs", F.least("ceiling", per_weight * F.col("weight")).alias("target")
    )


def pivotal_round(sizes: np.ndarray, parts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Round fractions to 0 or 1, keeping the sum of size times fraction, but for one left over."""
    parts = parts.astype(float)
    draws = rng.random(len(parts))
    held = -1
    for i in np.flatnonzero((parts > 0) & (parts < 1)):
        if sizes[i] == 0:  # no words to move: decide it alone
            parts[i] = float(draws[i] < parts[i])
            continue
        if held < 0:
            held = i
            continue
        a, b = sizes[held], sizes[i]
        # Words the held document can gain from, or lose to, the new one.
        gain = min((1 - parts[held]) * a, parts[i] * b)
        lose = min(parts[held] * a, (1 - parts[i]) * b)
        moved = gain if draws[i] * (gain + lose) < lose else -lose
        parts[held], parts[i] = _settled(parts[held] + moved / a), _settled(parts[i] - moved / b)
        if 0 < parts[held] < 1:
            continue
        held = i if 0 < parts[i] < 1 else -1
    return parts


def _settled(part: float) -> float:
    return round(part) * 1.0 if abs(part - round(part)) < 1e-9 else part


def _round_blocks(level: int, last: bool, seed: int):
    def round_block(table: pa.Table) -> pa.Table:
        # Large documents first: the smaller ones that follow can settle them.
        table = table.sort_by([("size", "descending"), ("order", "ascending"), ("doc_id", "ascending")])
        first = table.column("order")[0].as_py()
        rng = np.random.default_rng([seed, level, first & 0xFFFFFFFF, table.num_rows])
        parts = pivotal_round(table.column("size").to_numpy(), table.column("part").to_numpy(), rng)
        if last:
            parts = np.round(parts)
        return table.set_column(table.schema.get_field_index("part"), "part", pa.array(parts))

    return round_block


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    seed: int = 11,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(doc_id, text_hash, source, size, source_size, target, copies) of every document.

    ``size`` is the number of words, 0 for null texts.  A null source is a
    source of its own.  Every row of a repeated document is decided by itself.
    The same documents give the same copies whatever their partitioning.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "sizes")
    key = row_key()
    docs.select(
        "doc_id", key["text_hash"].alias("text_hash"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ).write.parquet(path)
    sized = spark.read.parquet(path)
    targets = source_targets(sized, weights, share).checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (
        sized.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "text_hash", "d.source", "size", "source_size", "target", "n_docs", ratio.alias("ratio"))
        .withColumn("whole", F.floor(F.col("ratio") + 1e-12))
        .withColumn("part", F.greatest(F.col("ratio") - F.col("whole"), F.lit(0.0)))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
    )
    levels = max(1, math.ceil(math.log(max(targets.agg(F.max("n_docs")).first()[0] or 1, 2), block_rows)))
    decided, left = None, F.col("n_docs")
    for level in range(levels):
        left = F.ceil(left / block_rows)  # blocks at this level; one is left at the last
        blocked = rows.withColumn("block", F.pmod(F.xxhash64("order", F.lit(level)), left))
        rounded = blocked.groupBy("source", "block").applyInArrow(
            _round_blocks(level, level == levels - 1, seed), blocked.schema
        ).drop("block").checkpoint()
        done = rounded.where("part IN (0, 1)")
        decided = done if decided is None else decided.unionByName(done)
        rows = rounded.where("part NOT IN (0, 1)")
    return decided.select(
        "doc_id", "text_hash", "source", "size", "source_size", "target",
        (F.col("whole") + F.col("part")).cast("int").alias("copies"),
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The mixed documents: each repeated as often as it is taken, the others left out."""
    copies = (
        mix_sources(docs, weights, share).groupBy("doc_id", "text_hash")
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    )
    # The document's own columns stay together under one name, so none can clash.
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), row_key().alias("key")).alias("d")
    joined = keyed.join(
        copies.alias("c"), F.col("d.key.id").eqNullSafe(F.col("c.doc_id")) & (F.col("d.key.text_hash") == F.col("c.text_hash"))
    )
    times = F.array_repeat(F.lit(0), F.col("c.copies").cast("int"))
    return joined.where("c.copies > 0").select("d.row", F.explode(times)).select("row.*")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document so that sources are mixed 3 to 1 to 2."""
    mixed = mix_sources(load(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
