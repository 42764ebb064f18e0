"""Jobs over training documents (tables ``documents`` and ``labels``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.operators.clean import attach_by_key
from scalelab.sources.files import read_table


def document_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents, labelled documents and toxic share per language and source.

    Labels are attached by document id, so every document is counted once,
    labelled or not.  The toxic share is over documents with a known verdict.
    """
    docs = read_table(spark, f"{data_dir}/documents.parquet").select("doc_id", "lang", "source")
    labels = read_table(spark, f"{data_dir}/labels.parquet").select("doc_id", "toxic", F.lit(1).alias("labelled"))
    n_docs, n_labelled = F.count(F.lit(1)), F.count("labelled")
    return attach_by_key(docs, labels, "doc_id").groupBy("lang", "source").agg(
        n_docs.alias("n_docs"),
        n_labelled.alias("n_labelled"),
        (n_labelled / n_docs).alias("labelled_share"),
        F.avg(F.when(F.col("toxic").isNotNull(), (F.col("toxic") == 1).cast("int"))).alias("toxic_share"),
    )


DOCUMENT_LABEL_COVERAGE_SQL = """
SELECT lang, source, count(*) AS n_docs, count(l.doc_id) AS n_labelled,
       count(l.doc_id) / count(*) AS labelled_share,
       avg(CASE WHEN toxic IS NOT NULL THEN CASE WHEN toxic = 1 THEN 1.0 ELSE 0.0 END END) AS toxic_share
FROM documents d LEFT JOIN labels l ON d.doc_id = l.doc_id
GROUP BY lang, source
"""
