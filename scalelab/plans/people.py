"""Jobs over the people records (table ``people``): select, filter, count, derive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.sources.files import read_json, read_table

COLUMNS = ("person_id", "name", "age")


def load_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/people.parquet")


def read_people_json(spark: SparkSession, path: str) -> DataFrame:
    """People from JSON Lines with inferred types; a key missing from an object is null."""
    return read_json(spark, path).select(*COLUMNS)


def people_age_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per age; unknown age is its own group."""
    return load_people(spark, data_dir).groupBy("age").agg(F.count(F.lit(1)).alias("n"))


PEOPLE_AGE_COUNTS_SQL = "SELECT age, count(*) AS n FROM people GROUP BY age"


def people_older_than_21(spark: SparkSession, data_dir: str) -> DataFrame:
    """People whose age is strictly over 21 (unknown age is not)."""
    return load_people(spark, data_dir).where(F.col("age") > 21).select(*COLUMNS)


PEOPLE_OLDER_THAN_21_SQL = "SELECT person_id, name, age FROM people WHERE age > 21"


def people_age_next_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each person's name with their age plus one (null stays null)."""
    people = load_people(spark, data_dir)
    return people.select("person_id", "name", (F.col("age") + 1).alias("age_plus_one"))


PEOPLE_AGE_NEXT_YEAR_SQL = "SELECT person_id, name, age + 1 AS age_plus_one FROM people"
