"""Readers and writers for the file formats the jobs exchange.

CSV and JSON are row formats that arrive from exports; Parquet is the columnar
format jobs stage for each other.  The readers accept an explicit schema so a
production job can skip the inference scan, and the CSV options are chosen so
that awkward values (quoted line breaks, doubled quotes, surrounding spaces,
empty strings against nulls) survive a write and a read unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from scalelab.session import default_parallelism

# Options that make a CSV export round-trip exactly: quote with double quotes,
# escape a quote by doubling it, keep surrounding spaces, and tell an empty
# string ("" in the file) from a null (nothing between the commas).
CSV_EXACT_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# The CSV reader returns an unquoted empty field and a quoted empty string ("")
# alike as null.  Reading quoted empties as this marker and mapping it back to
# "" keeps the two apart.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    header: bool = True,
    long_columns: Iterable[str] = (),
) -> DataFrame:
    """Read comma-separated files with a header.

    Without ``schema`` the column types are inferred from the text (one extra
    scan).  Columns named in ``long_columns`` are widened to BIGINT after
    inference, because an id that happens to fit 32 bits in one export may not
    in the next.
    """
    reader = spark.read.option("header", header).option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    for name in long_columns:
        df = df.withColumn(name, F.col(name).cast("bigint"))
    return df


def read_csv_multiline(
    spark: SparkSession, path: str, schema: StructType | None = None, header: bool = True
) -> DataFrame:
    """Read CSV whose quoted fields hold line breaks and doubled quotes.

    A multiline file cannot be split, so one task reads each file; callers
    should stage the result as Parquet (see :func:`write_parquet`) before heavy
    work.
    """
    reader = spark.read.option("header", header).option("multiLine", True).option("emptyValue", EMPTY_MARKER)
    for key, value in CSV_EXACT_OPTIONS.items():
        reader = reader.option(key, value)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns(
        {c: F.when(F.col(c) == F.lit(EMPTY_MARKER), F.lit("")).otherwise(F.col(c)) for c in strings}
    )


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write ``df`` as headered CSV that :func:`read_csv_multiline` reads back exactly.

    Each task writes its own file with its own header line, so the export
    stays parallel; the readers skip the header of every file.
    """
    writer = df.write.mode("error").option("header", header)
    for key, value in CSV_EXACT_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON Lines, one object per line; a key missing from an object is null."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row, leaving out keys whose value is null."""
    df.write.mode("error").option("ignoreNullFields", True).json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table; filters and projections reach the scan."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    """Read a Parquet table, as many tasks as it has splits.

    A table stored as a few large row groups is read by a few tasks.  Jobs with
    heavy work per row pass ``spread``; where the session sets
    ``spark.scalelab.spreadTasks``, their rows are then dealt to that many
    tasks.  Tables in many files need no such setting.
    """
    df = spark.read.parquet(path)
    tasks = spark.conf.get("spark.scalelab.spreadTasks", None) if spread else None
    return df.repartition(int(tasks)) if tasks else df


def table_version(spark: SparkSession, path: str) -> int:
    """A number that changes when the files of a Parquet table are replaced."""
    files = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_modification_time").distinct()
    return files.agg(F.sum(F.hash("file_path", "file_modification_time").cast("long"))).first()[0] or 0


def write_parquet(df: DataFrame, path: str, mode: str = "error") -> None:
    """Stage a table as Parquet; by default fail if ``path`` already exists."""
    df.write.mode(mode).parquet(path)


#: Questions or other rows with text that one task takes: some 30 MB.
TASK_ROWS = 20_000


def tasks_for(table: DataFrame) -> int:
    """Number of tasks to deal a table's rows to.

    As many as the session is sized for, and more for a large table, so that a
    task's share stays the same however many rows there are.
    """
    return max(default_parallelism(table.sparkSession), -(-table.count() // TASK_ROWS))


@contextmanager
def shuffles_sized_for(*tables: DataFrame) -> Iterator[None]:
    """Jobs run within the block shuffle into as many partitions as the largest of the tables needs."""
    spark = tables[0].sparkSession
    before = default_parallelism(spark)
    spark.conf.set("spark.sql.shuffle.partitions", max(tasks_for(table) for table in tables))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def stage_for_fitting(df: DataFrame, path: str) -> DataFrame:
    """Write prepared rows to ``path`` and read them back, so that the passes of a fit don't prepare them again.

    Rows read by fewer tasks than the session is sized for, as from a table in
    one file, are dealt to that many; others stay where they are.
    """
    spark = df.sparkSession
    tasks = default_parallelism(spark)
    write_parquet(df.repartition(tasks) if df.rdd.getNumPartitions() < tasks else df, path)
    return read_parquet(spark, path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read every line of every file below ``path`` as a ``value`` column."""
    return spark.read.option("recursiveFileLookup", True).text(path)


def write_counts(df: DataFrame, path: str, key: str = "word", count: str = "count") -> None:
    """Write ``key<TAB>count`` lines, sorted by key within each output file.

    Fails if ``path`` exists.  Sorting is per file (no global sort shuffle);
    each file is one reducer's output, as in a classic word-count job.
    """
    (
        df.select(F.concat_ws("\t", F.col(key), F.col(count).cast("string")).alias("value"), F.col(key))
        .sortWithinPartitions(key)
        .select("value")
        .write.mode("error")
        .text(path)
    )


def read_counts(spark: SparkSession, path: str, key: str = "word", count: str = "count") -> DataFrame:
    """Read back the output of :func:`write_counts` (keys never contain a tab)."""
    parts = F.split(F.col("value"), "\t", 2)
    return spark.read.text(path).select(
        parts.getItem(0).alias(key), parts.getItem(1).cast("bigint").alias(count)
    )


def sql_query(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Name ``df`` as a temporary view and run ``query`` against it."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)
