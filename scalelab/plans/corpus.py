"""Jobs over lines of plain-text files (table ``corpus_lines``): word counts and a search index.

Tokens are maximal runs of characters other than space, tab, line feed,
carriage return and form feed; case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.functions.arrays import explode_elements
from scalelab.functions.text import lowercase, split_words
from scalelab.operators.clean import drop_empty_text
from scalelab.operators.profile import approx_distinct, word_count
from scalelab.session import checkpoint_root, fresh_path
from scalelab.sources.files import read_counts, read_parquet, read_table, read_text, write_counts, write_parquet


def load_lines(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, f"{data_dir}/corpus_lines.parquet", spread)


def count_words_in_folder(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Count tokens over every line of every text file in ``input_dir``.

    Writes ``word<TAB>count`` lines to ``output_dir`` (failing if it exists),
    sorted by word within each file, and returns the written counts.
    """
    counts = word_count(read_text(spark, input_dir), "value")
    write_counts(counts, output_dir)
    return read_counts(spark, output_dir)


def corpus_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts straight from the line table."""
    return word_count(load_lines(spark, data_dir, spread=True), "value")


def corpus_distinct_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, about 1% relative error)."""
    tokens = explode_elements(load_lines(spark, data_dir, spread=True), split_words("value"), "word")
    return tokens.agg(approx_distinct("word", rsd=0.01).cast("bigint").alias("distinct_words"))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS count FROM (
  SELECT unnest(regexp_split_to_array(value, '[ \t\n\r\f]+')) AS word FROM corpus_lines
) WHERE word <> '' GROUP BY word
"""


def corpus_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and tokens of each file, empty lines left out."""
    lines = drop_empty_text(load_lines(spark, data_dir), "value")
    tokens = F.size(split_words("value")).cast("bigint")
    return lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_lines"), F.sum(tokens).alias("n_tokens"))


CORPUS_FILE_SIZES_SQL = r"""
SELECT file_name, count(*) AS n_lines,
       CAST(sum(len(list_filter(regexp_split_to_array(value, '[ \t\n\r\f]+'), lambda t: t <> ''))) AS BIGINT) AS n_tokens
FROM corpus_lines WHERE value <> '' GROUP BY file_name
"""


#: Words of the search index: runs of letters, marks and numbers.
INDEXED_WORD = r"[\p{L}\p{M}\p{N}]+"


def search_index(lines: DataFrame) -> DataFrame:
    """(word, file_name, n, weight): occurrences per file, weighted by how few files hold the word."""
    checkpoint_root(lines.sparkSession)
    words = F.regexp_extract_all(lowercase("value"), F.lit(INDEXED_WORD), F.lit(0))
    counts = (
        explode_elements(lines, words, "word", keep=("file_name",))
        .groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    )
    n_files = counts.select("file_name").distinct().count()
    files = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    weight = F.col("n") * F.log(F.lit(float(n_files)) / F.col("files"))
    return counts.join(files, "word").select("word", "file_name", "n", weight.alias("weight"))


def corpus_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search index over the text files, staged as Parquet in word order.

    Files hold separate ranges of words and are sorted inside, so looking up a
    word skips all others by the minimum and maximum that Parquet keeps.
    """
    index = search_index(load_lines(spark, data_dir, spread=True))
    out = fresh_path(spark, "search_index")
    write_parquet(index.repartitionByRange("word", "file_name").sortWithinPartitions("word", "file_name"), out)
    return read_parquet(spark, out)


CORPUS_SEARCH_INDEX_SQL = r"""
WITH w AS (
  SELECT file_name, unnest(regexp_extract_all(lower(value), '[\p{L}\p{M}\p{N}]+')) AS word FROM corpus_lines
), c AS (SELECT word, file_name, count(*) AS n FROM w GROUP BY word, file_name)
SELECT word, file_name, n,
       n * ln((SELECT count(DISTINCT file_name) FROM c) / count(*) OVER (PARTITION BY word)) AS weight
FROM c
"""
