"""Forum questions over time (table ``forum_posts``): how many are open, who asks, and counts for reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.functions.text import lowercase, strip_whitespace
from scalelab.operators.timelines import running_total
from scalelab.plans.post_features import CLEAN_POSTS_SQL
from scalelab.plans.posts import STATUS_LEVELS, TAG_COLS, load_posts, tidy_tags
from scalelab.session import fresh_path
from scalelab.sources.files import read_parquet, write_parquet

# ---------------------------------------------------------------------------
# Open questions
# ---------------------------------------------------------------------------


def open_over_time(posts: DataFrame) -> DataFrame:
    """(moment, n_open): questions asked by then and not yet closed, at every time one was asked or closed."""
    asked = posts.select("post_id", "post_creation_date", "post_closed_date").dropDuplicates(["post_id"])
    # A question closed no later than it was asked is never open: its changes cancel out.
    change = lambda at, by: F.struct(F.greatest("post_creation_date", at).alias("effective"), F.col(at).alias("moment"), F.lit(by).alias("change"))
    changes = asked.select(F.inline(F.array(change("post_creation_date", 1), change("post_closed_date", -1)))).where("moment IS NOT NULL")
    moments = changes.groupBy("moment").agg(F.lit(0).alias("change")).unionByName(
        changes.groupBy(F.col("effective").alias("moment")).agg(F.sum("change").alias("change"))
    ).groupBy("moment").agg(F.sum("change").alias("change"))
    return running_total(moments, "moment", "change", "n_open").select("moment", "n_open")


def open_questions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many questions were open at each moment, to see whether closing keeps pace with asking."""
    return open_over_time(load_posts(spark, data_dir))


OPEN_QUESTIONS_OVER_TIME_SQL = """
WITH q AS (SELECT DISTINCT ON (post_id) post_creation_date AS asked, post_closed_date AS closed FROM forum_posts),
m AS (SELECT asked AS moment FROM q UNION SELECT closed FROM q WHERE closed IS NOT NULL)
SELECT moment, count(q.asked) AS n_open
FROM m LEFT JOIN q ON q.asked <= moment AND (q.closed IS NULL OR q.closed > moment)
GROUP BY moment
"""

# ---------------------------------------------------------------------------
# Counts by tag, month and status
# ---------------------------------------------------------------------------


def status_cube(posts: DataFrame) -> DataFrame:
    """Questions by tag, month and close status with every subtotal.

    Questions are counted twice: once per tag and once whatever their tags, so
    that several tags don't multiply a question in the rows over all tags.
    Subtotals add up those counts instead of the questions.
    """
    repaired = lowercase(strip_whitespace("open_status"))
    questions = posts.select("post_id", "post_creation_date", "open_status", *TAG_COLS).dropDuplicates(["post_id"]).select(
        tidy_tags().alias("tags"),
        F.trunc("post_creation_date", "month").alias("month"),
        F.when(repaired.isin(list(STATUS_LEVELS)), repaired).alias("open_status"),
    )

    def subtotals(rows: DataFrame, all_tags: bool) -> DataFrame:
        """Counts of (tag, month, open_status) rows by tag and every combination of the other two."""
        counts = rows.groupBy("tag", "month", "open_status").agg(F.count(F.lit(1)).alias("n"))
        sets = [["tag", "month", "open_status"], ["tag", "month"], ["tag", "open_status"], ["tag"]]
        return counts.groupingSets([[F.col(c) for c in s] for s in sets], "tag", "month", "open_status").agg(
            F.lit(all_tags).alias("all_tags"),
            (F.grouping("month") == 1).alias("all_months"),
            (F.grouping("open_status") == 1).alias("all_statuses"),
            F.sum("n").alias("n_questions"),
        )

    by_tag = questions.select(F.explode_outer("tags").alias("tag"), "month", "open_status")
    whole = questions.select(F.lit(None).cast("string").alias("tag"), "month", "open_status")
    return subtotals(by_tag, False).unionByName(subtotals(whole, True))


def post_status_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """One report table of question counts by tag, month and close status, subtotals included."""
    return status_cube(load_posts(spark, data_dir))


_ALL_QUESTIONS_SQL = CLEAN_POSTS_SQL.rsplit("WHERE", 1)[0]

POST_STATUS_CUBE_SQL = f"""
WITH questions AS ({_ALL_QUESTIONS_SQL}),
q AS (
  SELECT post_id, CASE WHEN len(tags) = 0 THEN [NULL] ELSE tags END AS tags,
         CAST(date_trunc('month', post_creation_date) AS DATE) AS month,
         CASE WHEN open_status IN ({", ".join(f"'{s}'" for s in STATUS_LEVELS)}) THEN open_status END AS open_status
  FROM questions
), t AS (SELECT post_id, unnest(tags) AS tag, month, open_status FROM q)
SELECT tag, month, open_status, grouping(tag) = 1 AS all_tags, grouping(month) = 1 AS all_months,
       grouping(open_status) = 1 AS all_statuses, count(DISTINCT post_id) AS n_questions
FROM t GROUP BY CUBE (tag, month, open_status)
"""

# ---------------------------------------------------------------------------
# Askers per month from stored summaries
# ---------------------------------------------------------------------------

#: Size of a month's summary as a power of two: counts up to it are exact, larger ones within about 1%.
SUMMARY_BITS = 14


def month_summaries(posts: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """(month, askers): one mergeable sketch of the asking accounts per month.

    With ``earlier`` summaries, new questions are added to them without reading
    the old questions again.  Adding the same questions twice changes nothing.
    """
    new = posts.where("owner_user_id IS NOT NULL").groupBy(F.trunc("post_creation_date", "month").alias("month")).agg(
        F.theta_sketch_agg("owner_user_id", SUMMARY_BITS).alias("askers")
    )
    if earlier is None:
        return new
    return earlier.unionByName(new).groupBy("month").agg(F.theta_union_agg("askers", SUMMARY_BITS).alias("askers"))


def asker_estimates(summaries: DataFrame) -> DataFrame:
    """Askers of each month, of the year ending with it, and those who also asked the month before."""
    months = summaries.alias("m")
    in_year = summaries.select(
        F.explode(F.array(*[F.add_months("month", later) for later in range(12)])).alias("month"), F.col("askers").alias("part")
    )
    years = in_year.join(summaries.select("month"), "month").groupBy("month").agg(
        F.theta_sketch_estimate(F.theta_union_agg("part", SUMMARY_BITS)).alias("askers_year")
    )
    before = summaries.select(F.add_months("month", 1).alias("month"), F.col("askers").alias("before"))
    both = F.theta_sketch_estimate(F.theta_intersection("askers", "before"))
    return (
        months.join(years, "month").join(before, "month", "left")
        .select(
            "month", F.theta_sketch_estimate("askers").alias("askers"), "askers_year",
            F.when(F.col("before").isNotNull(), both).otherwise(F.lit(0)).cast("long").alias("returning"),
        )
    )


def monthly_asker_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts asking per month and year and those returning, estimated from the stored monthly summaries alone."""
    path = fresh_path(spark, "month_summaries")
    write_parquet(month_summaries(load_posts(spark, data_dir)), path)
    return asker_estimates(read_parquet(spark, path))
