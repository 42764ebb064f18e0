"""Shared tables for modelling close statuses (table ``forum_posts``).

The clean question table, each asker's record at the time of asking, and the
words that tell the close statuses apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scalelab.functions.arrays import explode_elements
from scalelab.functions.text import lowercase, strip_whitespace
from scalelab.operators.clean import STATUS_CODES
from scalelab.plans.posts import (
    POSTS_SCHEMA,
    SEQUENCE_ROWS_SQL,
    STATUS_CODE_SQL_EXPR,
    STATUS_LEVELS,
    TAG_COLS,
    UNICODE_SPACE_SQL,
    load_posts,
    sequence_rows,
    status_code_column,
    tidy_tags,
)
from scalelab.session import fresh_path
from scalelab.sources.files import read_parquet, write_parquet

# ---------------------------------------------------------------------------
# Clean questions
# ---------------------------------------------------------------------------

#: The export's columns with the five tag columns folded into one array.
CLEAN_COLUMNS = tuple(dict.fromkeys("tags" if c in TAG_COLS else c for c in POSTS_SCHEMA.names))


def clean_question_sets(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) questions, each question in exactly one of them, once.

    A status is stripped of white space and lowercased; a question is clean if
    that gives one of the five statuses.  Rejected questions keep their id and
    the status as stored.  Repeated lines are equal, so they are filtered
    before they are reduced to one, and the text of rejected ones is never read.
    """
    repaired = lowercase(strip_whitespace("open_status"))
    usable = F.coalesce(repaired.isin(list(STATUS_LEVELS)), F.lit(False))
    clean = posts.where(usable).dropDuplicates(["post_id"])
    clean = clean.withColumns({"tags": tidy_tags(), "open_status": repaired}).select(*CLEAN_COLUMNS)
    rejected = posts.where(~usable).select("post_id", "open_status").dropDuplicates(["post_id"])
    return clean, rejected


def clean_posts(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """One row per question with a usable status, staged as Parquet.

    The questions set aside are written to ``rejected_path``, by default a
    fresh ``rejected_posts`` folder below the checkpoint folder.
    """
    clean, rejected = clean_question_sets(load_posts(spark, data_dir))
    write_parquet(rejected, rejected_path or fresh_path(spark, "rejected_posts"))
    out = fresh_path(spark, "clean_posts")
    write_parquet(clean, out)
    return read_parquet(spark, out)


def _stripped_sql(c: str) -> str:
    return f"lower(regexp_replace({c}, '^{UNICODE_SPACE_SQL}+|{UNICODE_SPACE_SQL}+$', '', 'g'))"


CLEAN_POSTS_SQL = f"""
WITH questions AS (
  SELECT DISTINCT ON (post_id) * REPLACE ({_stripped_sql("open_status")} AS open_status),
         list_filter([{", ".join(map(_stripped_sql, TAG_COLS))}], lambda t: t IS NOT NULL AND t <> '') AS all_tags
  FROM forum_posts
)
SELECT {", ".join("list_filter(all_tags, lambda t, i: list_position(all_tags, t) = i) AS tags" if c == "tags" else c
                  for c in CLEAN_COLUMNS)}
FROM questions WHERE open_status IN ({", ".join(f"'{s}'" for s in STATUS_LEVELS)})
"""


# ---------------------------------------------------------------------------
# Asker's record
# ---------------------------------------------------------------------------


def owner_history(posts: DataFrame) -> DataFrame:
    """What was known of each question's asker when it was asked.

    An account's questions and closings are counted per instant, then summed up
    within each day and over the days before.  So an account that asks much of
    the export is spread over its days instead of being sorted in one task, and
    the sums over days see one row per account and day.
    """
    asked = posts.select("post_id", "owner_user_id", "post_creation_date", "post_closed_date").dropDuplicates(["post_id"])
    owned = asked.where("owner_user_id IS NOT NULL")
    questions = owned.select("owner_user_id", F.col("post_creation_date").alias("at"), F.lit(1).alias("posts"), F.lit(0).alias("closed"))
    # A closing counts once both the question and its closing lie in the past.
    closings = owned.where("post_closed_date IS NOT NULL").select(
        "owner_user_id", F.greatest("post_creation_date", "post_closed_date").alias("at"), F.lit(0).alias("posts"), F.lit(1).alias("closed")
    )
    instants = (
        questions.unionByName(closings).groupBy("owner_user_id", "at")
        .agg(F.sum("posts").alias("posts"), F.sum("closed").alias("closed"))
        .withColumns({"day": F.to_date("at"), "asked_at": F.when(F.col("posts") > 0, F.col("at"))})
    )
    days = instants.groupBy("owner_user_id", "day").agg(
        F.sum("posts").alias("posts"), F.sum("closed").alias("closed"), F.max("asked_at").alias("asked_at")
    )

    def before(table: DataFrame, within: list[str], order: str, prefix: str) -> DataFrame:
        """Running totals over the rows before each one."""
        earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return table.select(
            "owner_user_id", "day", *([order] if order != "day" else []),
            F.coalesce(F.sum("posts").over(earlier), F.lit(0)).alias(f"{prefix}_posts"),
            F.coalesce(F.sum("closed").over(earlier), F.lit(0)).alias(f"{prefix}_closed"),
            F.max("asked_at").over(earlier).alias(f"{prefix}_asked_at"),
        )

    known = before(instants, ["owner_user_id", "day"], "at", "day").join(
        before(days, ["owner_user_id"], "day", "past"), ["owner_user_id", "day"]
    ).select(
        "owner_user_id", F.col("at").alias("post_creation_date"),
        (F.col("past_posts") + F.col("day_posts")).alias("earlier_posts"),
        (F.col("past_closed") + F.col("day_closed")).alias("earlier_closed"),
        F.coalesce("day_asked_at", "past_asked_at").alias("last_asked_at"),
    )
    since = F.expr("CAST(CAST(post_creation_date - last_asked_at AS INTERVAL SECOND) AS DECIMAL(20, 6))")
    return asked.join(known, ["owner_user_id", "post_creation_date"], "left").select(
        "post_id", "owner_user_id", "earlier_posts", "earlier_closed", since.cast("double").alias("seconds_since_last")
    )


def post_owner_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question with its asker's earlier questions, earlier closings and time since the last one."""
    return owner_history(load_posts(spark, data_dir))


POST_OWNER_HISTORY_SQL = """
WITH q AS (
  SELECT DISTINCT ON (post_id) post_id, owner_user_id, post_creation_date AS asked, post_closed_date AS closed
  FROM forum_posts
)
SELECT q.post_id, q.owner_user_id,
       CASE WHEN q.owner_user_id IS NOT NULL THEN count(e.post_id) END AS earlier_posts,
       CASE WHEN q.owner_user_id IS NOT NULL THEN count(CASE WHEN e.closed < q.asked THEN 1 END) END AS earlier_closed,
       date_diff('microsecond', max(e.asked), q.asked) / 1e6 AS seconds_since_last
FROM q LEFT JOIN q e ON e.owner_user_id = q.owner_user_id AND e.asked < q.asked
GROUP BY q.post_id, q.owner_user_id, q.asked
"""


# ---------------------------------------------------------------------------
# Telling words
# ---------------------------------------------------------------------------


def status_words(posts: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` words per close status whose share of texts exceeds the other statuses' most.

    Shares are compared as exact fractions: with n texts of the status and m
    others, a/n - b/m orders like a*m - b*n.
    """
    codes = list(STATUS_CODES.values())
    rows = sequence_rows(posts.where(F.col("open_status").isin(list(STATUS_LEVELS))), ("open_status",))
    coded = rows.select(status_code_column().alias("status_code"), F.array_distinct("tokens").alias("words"))
    sizes = dict(
        posts.where(F.col("title").isNotNull() & F.col("body_markdown").isNotNull())
        .groupBy(status_code_column().alias("status_code")).count().where("status_code IS NOT NULL").collect()
    )
    total = sum(sizes.values())
    holding = explode_elements(coded, "words", "word", keep=("status_code",)).groupBy("word").agg(
        F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("status_code") == c).alias(f"in_{c}") for c in codes]
    )
    per_code = F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("status_code"), F.col(f"in_{c}").alias("n_in"), (F.col("all") - F.col(f"in_{c}")).alias("n_out"),
            F.lit(sizes.get(c, 0)).cast("long").alias("size_in"), F.lit(total - sizes.get(c, 0)).cast("long").alias("size_out"),
        )
        for c in codes
    ]))
    exact = lambda n: F.col(n).cast("decimal(18,0)")
    size_out = F.greatest(exact("size_out"), F.lit(1).cast("decimal(18,0)"))
    lead = exact("n_in") * size_out - exact("n_out") * exact("size_in")
    best_first = Window.partitionBy("status_code").orderBy(F.col("lead").desc(), "word")
    return (
        holding.select("word", per_code).where("n_in > 0").withColumn("lead", lead)
        .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
        .select(
            "status_code", "rank", "word", (F.col("n_in") / F.col("size_in")).alias("share_in"),
            F.when(F.col("size_out") > 0, F.col("n_out") / F.col("size_out")).otherwise(0.0).alias("share_out"),
        )
    )


def post_status_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words that most set each close status apart."""
    return status_words(load_posts(spark, data_dir, spread=True))


POST_STATUS_WORDS_SQL = f"""
WITH toks AS ({SEQUENCE_ROWS_SQL.replace("SELECT post_id,", f"SELECT CAST({STATUS_CODE_SQL_EXPR} AS INT) AS status_code,", 1)}),
coded AS (SELECT status_code, list_distinct(tokens) AS words FROM toks WHERE status_code IS NOT NULL),
sizes AS (SELECT status_code, count(*) AS size_in, (SELECT count(*) FROM coded) - count(*) AS size_out FROM coded GROUP BY status_code),
held AS (SELECT status_code, word, count(*) AS n_in FROM (SELECT status_code, unnest(words) AS word FROM coded) GROUP BY status_code, word),
leads AS (
  SELECT status_code, word, n_in, sum(n_in) OVER (PARTITION BY word) - n_in AS n_out, size_in, size_out
  FROM held JOIN sizes USING (status_code)
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY status_code
              ORDER BY n_in * greatest(size_out, 1) - n_out * size_in DESC, word) AS INT) AS rank FROM leads
)
SELECT status_code, rank, word, n_in / size_in AS share_in,
       CASE WHEN size_out > 0 THEN n_out / size_out ELSE 0.0 END AS share_out
FROM ranked WHERE rank <= 20
"""
