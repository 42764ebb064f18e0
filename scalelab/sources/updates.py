"""Staged tables that newer exports are merged into.

A table is a folder of Parquet files divided into blocks of neighbouring keys.
An update writes the blocks that it changes once more, as a new version, and
leaves all others alone; readers take each block's latest version.  So the cost
of an update follows what changed, a reader never sees half an update, and
earlier versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.session import fresh_path
from scalelab.sources.files import read_parquet, shuffles_sized_for, write_parquet

#: Neighbouring values of a whole-number key that share a block.
BLOCK_KEYS = 1_000_000

_BLOCK, _VERSION = "_block", "_version"


def _block(key: str) -> Column:
    return F.floor(F.col(key) / BLOCK_KEYS).cast("long")


def _write_version(rows: DataFrame, path: str, key: str, version: int) -> None:
    """Write whole blocks; a range of keys goes to one task, so each task writes few files."""
    blocks = rows.repartitionByRange(key).withColumn(_BLOCK, _block(key))
    blocks.write.mode("error").partitionBy(_BLOCK).parquet(f"{path}/{_VERSION}={version}")


def _latest_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Rows of each block's latest version, with the block and version they are from."""
    stored = read_parquet(spark, path)
    latest = stored.groupBy(_BLOCK).agg(F.max(_VERSION).alias(_VERSION))  # reads folder names only
    return stored.join(F.broadcast(latest), [_BLOCK, _VERSION])


def stage_table(rows: DataFrame, path: str, key: str) -> None:
    """Start a table at ``path``, which must not exist, with one row per value of the whole-number ``key``.

    Of rows that share a key one is kept.  Rows without a key can't be updated
    later, so they are refused.
    """
    write_parquet(rows.limit(0), f"{path}/{_VERSION}=-1/{_BLOCK}=0")  # names the columns even if there are no rows
    with shuffles_sized_for(rows):
        _write_version(_one_per_key(rows, key), path, key, 0)


def read_staged(spark: SparkSession, path: str) -> DataFrame:
    """The table as of its latest update."""
    return _latest_blocks(spark, path).drop(_BLOCK, _VERSION)


def _one_per_key(rows: DataFrame, key: str) -> DataFrame:
    present = F.when(F.col(key).isNull(), F.raise_error(F.lit(f"a row has no {key}"))).otherwise(F.col(key))
    return rows.withColumn(key, present.cast("long")).dropDuplicates([key])


def update_table(spark: SparkSession, path: str, export: DataFrame, key: str) -> DataFrame:
    """Put the rows of a newer export into the table at ``path``.

    A row whose key the table lacks is added, one whose key it has replaces the
    stored row, and all other rows stay.  The export has the table's columns, in
    any order.  Returns every key of the export with ``change``: 'added',
    'changed' if any value differs from the stored row, else 'unchanged'.  If
    nothing changed, nothing is written, so repeating an update is harmless.
    """
    table = _latest_blocks(spark, path)
    columns = [c for c in table.columns if c not in (_BLOCK, _VERSION)]
    new = _one_per_key(export.select(*columns), key).select(key, F.struct(*columns).alias("new"))
    old = table.select(key, F.struct(*columns).alias("old"))
    same = F.col("new").eqNullSafe(F.col("old"))
    change = F.when(F.col("old").isNull(), "added").when(same, "unchanged").otherwise("changed")
    changes_path = fresh_path(spark, "table_changes")
    with shuffles_sized_for(table, export):
        write_parquet(new.join(old, key, "left").select(key, change.alias("change"), "new"), changes_path)
    changes = read_parquet(spark, changes_path)

    changed = changes.where("change <> 'unchanged'")
    if not changed.isEmpty():
        touched = changed.select(_block(key).alias(_BLOCK)).distinct()
        # Few blocks: were they shuffled, one task would take all rows of a block.
        kept = table.join(F.broadcast(touched), _BLOCK, "left_semi").join(changed, key, "left_anti").select(*columns)
        version = table.agg(F.max(_VERSION)).first()[0] or 0
        with shuffles_sized_for(table, export):
            _write_version(kept.unionByName(changed.select("new.*")), path, key, version + 1)
    return changes.select(key, "change")
