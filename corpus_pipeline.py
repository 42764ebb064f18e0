"""From raw documents to a training mix, in five stages.

Junk goes, near-duplicates are reduced to one, documents with benchmark
passages go, live-looking secrets are blanked out, and the sources are mixed by
weight.  Each stage works on what the one before it kept; ``run`` writes that to
the shared folder and reads it back, so a lost executor never repeats an
earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.llm.credentials import redact_secrets
from scalelab.llm.decontaminate import without_benchmark
from scalelab.llm.mixing import take_mix
from scalelab.llm.near_duplicates import keep_one_of_each
from scalelab.llm.quality import keep_good
from scalelab.llm.tables import load
from scalelab.session import fresh_path


def quality_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model, learned from all labels, accepts."""
    return keep_good(docs, load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def near_duplicate_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return keep_one_of_each(docs)


def benchmark_filter(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return without_benchmark(docs, load(spark, data_dir, "benchmark"))


def secret_redaction(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, live-looking secrets replaced."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources meet their target weights."""
    return take_mix(docs)


STAGES = [
    ("quality classifier", quality_filter),
    ("SimHash near-dedup", near_duplicate_filter),
    ("benchmark decontamination", benchmark_filter),
    ("secret scans", secret_redaction),
    ("mixing sources to target weights", source_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix made from ``documents`` in ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.lower().replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
