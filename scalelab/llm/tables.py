"""Helpers the text operators share: table access, folds, ASCII case and byte batches."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def lower_ascii(text: str) -> Column:
    """Text with A-Z lower-cased and every other character kept; null becomes empty."""
    return F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold 0..folds-1 from the CRC-32 of its id as text; a null id counts as ''."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % folds


def row_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """Identifies a document row also where ids repeat: equal only for equal id and text."""
    return F.struct(F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("text_hash"))


def byte_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text in an Arrow column; null becomes empty."""
    return pc.fill_null(column.cast(pa.binary()), b"").to_pylist()


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, training: Column, rows: int
) -> DataFrame:
    """Text and label of at most ``rows`` labelled training documents.

    The sample takes the rows whose id hashes lowest, so it is repeatable and
    spread evenly over sources.  Its ids are few enough to send to every task,
    which keeps the documents themselves from being shuffled.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & training)
        .select("doc_id", F.col(label).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
