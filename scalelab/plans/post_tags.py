"""How the tags of forum questions belong together (table ``forum_posts``)."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.plans.post_features import CLEAN_POSTS_SQL
from scalelab.plans.posts import TAG_COLS, load_posts, tidy_tags
from scalelab.session import checkpoint_root, default_parallelism, fresh_path
from scalelab.sources.files import read_parquet, write_parquet


def tagged_questions(posts: DataFrame) -> DataFrame:
    """(post_id, tags) of every question with tags, staged as Parquet since the jobs here read it repeatedly."""
    tagged = (
        posts.select("post_id", *TAG_COLS).where(F.coalesce(*TAG_COLS).isNotNull()).dropDuplicates(["post_id"])
        .select("post_id", tidy_tags().alias("tags")).where(F.size("tags") > 0)
    )
    path = fresh_path(posts.sparkSession, "question_tags")
    write_parquet(tagged, path)
    return read_parquet(posts.sparkSession, path)


QUESTION_TAGS_SQL = f"SELECT post_id, tags FROM ({CLEAN_POSTS_SQL.rsplit('WHERE', 1)[0]}) WHERE len(tags) > 0"

# ---------------------------------------------------------------------------
# Rules
# ---------------------------------------------------------------------------


def tag_rules(questions: DataFrame, support: int = 1000, confidence: int = 5) -> DataFrame:
    """Sets of tags that imply a further tag.

    A rule holds for at least one in ``support`` questions and one in
    ``confidence`` of those with the set.  Frequent sets come from a
    frequent-pattern tree; rules are made from their exact counts.  A question
    has 31 sets of its five tags at most, so no more than 31 x ``support`` sets
    are frequent, however many questions there are.
    """
    total = questions.count()
    if not total:
        return questions.sparkSession.createDataFrame(
            [], "if_tags array<string>, then_tag string, n_both bigint, confidence double, lift double"
        )
    least = math.ceil(total / support)
    # Half a question less, so that rounding in the share cannot lift the bound above ``least``.
    growth = FPGrowth(itemsCol="tags", minSupport=(least - 0.5) / total, numPartitions=default_parallelism(questions.sparkSession))
    frequent = growth.fit(questions).freqItemsets.select(F.sort_array("items").alias("items"), F.col("freq").alias("n"))
    path = fresh_path(questions.sparkSession, "frequent_tags")
    write_parquet(frequent, path)
    frequent = read_parquet(questions.sparkSession, path)

    sets = frequent.where(F.size("items") > 1).select(F.explode("items").alias("then_tag"), "items", F.col("n").alias("n_both"))
    sets = sets.withColumn("if_tags", F.array_remove("items", F.col("then_tag")))
    ifs = frequent.select(F.col("items").alias("if_tags"), F.col("n").alias("n_if"))
    thens = frequent.where(F.size("items") == 1).select(F.col("items")[0].alias("then_tag"), F.col("n").alias("n_then"))
    rules = sets.join(ifs, "if_tags").join(thens, "then_tag").where(F.col("n_both") * confidence >= F.col("n_if"))
    return rules.select(
        "if_tags", "then_tag", "n_both", (F.col("n_both") / F.col("n_if")).alias("confidence"),
        (F.col("n_both") / F.col("n_if") * total / F.col("n_then")).alias("lift"),
    )


def post_tag_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags that imply other tags, to suggest missing tags and spot redundant ones."""
    return tag_rules(tagged_questions(load_posts(spark, data_dir)))


POST_TAG_RULES_SQL = f"""
WITH q AS ({QUESTION_TAGS_SQL}),
subsets AS (
  SELECT post_id, list_sort(list_filter(tags, lambda t, i: (mask >> (i - 1)) & 1 = 1)) AS items
  FROM q, range(1, 32) AS m(mask) WHERE mask < (1 << len(tags))
), counts AS (SELECT items, count(*) AS n FROM subsets GROUP BY items),
sets AS (SELECT items, unnest(items) AS then_tag, n AS n_both FROM counts WHERE len(items) > 1)
SELECT i.items AS if_tags, then_tag, n_both, n_both / i.n AS confidence,
       n_both / i.n * (SELECT count(*) FROM q) / t.n AS lift
FROM sets JOIN counts i ON i.items = list_filter(sets.items, lambda x: x <> then_tag) JOIN counts t ON t.items = [then_tag]
WHERE n_both * 1000 >= (SELECT count(*) FROM q) AND n_both * 5 >= i.n
"""

# ---------------------------------------------------------------------------
# Rank
# ---------------------------------------------------------------------------


def tag_links(questions: DataFrame) -> DataFrame:
    """(tag, other, weight): questions that hold both tags, each pair in both directions."""
    pairs = questions.select(F.explode("tags").alias("tag"), "tags").select("tag", F.explode("tags").alias("other"))
    return pairs.where("tag <> other").groupBy("tag", "other").agg(F.count(F.lit(1)).alias("weight"))


def tag_rank(questions: DataFrame, damping: float = 0.85, tolerance: float = 2e-7, rounds_per_job: int = 9) -> DataFrame:
    """PageRank of the tags over the questions they share.

    A tag's score is spread over the tags it is used with, by the number of
    shared questions; tags used alone spread theirs over all.  Links are summed
    per pair first, so a tag in most questions has one link per other tag, and
    what flows to it is added up in part before it is shuffled.

    Scores start in proportion to the links' weights, which is near the result.
    As links go both ways, Chebyshev's weights for successive rounds apply, which
    need about a third of the plain rounds.  They stop once no score can be
    off by more than ``tolerance`` of itself.
    """
    spark = questions.sparkSession
    checkpoint_root(spark)
    links = tag_links(questions).checkpoint()
    totals = links.groupBy("tag").agg(F.sum("weight").alias("total"))
    counts = questions.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n_questions"))
    tags = counts.join(totals, "tag", "left").checkpoint()
    n_tags, n_linked, weight = tags.agg(F.count(F.lit(1)), F.count("total"), F.sum("total")).first()
    if not n_tags:
        return tags.select("tag", "n_questions", F.lit(0.0).alias("score"))
    # Tags without links all have one score, which follows from the sum of all being 1.
    alone = 1 / n_tags if not n_linked else (1 - damping) / n_tags / (1 - damping * (n_tags - n_linked) / n_tags)
    base = (1 - damping) / n_tags + damping * alone * (n_tags - n_linked) / n_tags
    shares = links.join(totals, "tag").select("tag", "other", (F.col("weight") / F.col("total")).alias("share"))
    # A link of no weight to the tag itself carries its own score from round to round.
    shares = shares.unionByName(totals.select("tag", F.col("tag").alias("other"), F.lit(0.0).alias("share"))).checkpoint()
    linked_score = 1 - alone * (n_tags - n_linked)
    scores = tags.where("total IS NOT NULL").select(
        "tag", (F.col("total") / (weight or 1) * linked_score).alias("score"), F.lit(0.0).alias("before")
    )
    pace, distance = 1.0, math.inf
    while n_linked and distance > tolerance:
        for _ in range(rounds_per_job):
            flows = shares.join(scores, "tag").select(
                F.col("other").alias("tag"), (F.col("share") * F.col("score")).alias("received"),
                *[F.when(F.col("tag") == F.col("other"), F.col(c)).alias(c) for c in ("score", "before")],
            )
            plain = base + damping * F.col("received")
            scores = flows.groupBy("tag").agg(*[F.sum(c).alias(c) for c in ("received", "score", "before")]).select(
                "tag", (pace * (plain - F.col("before")) + F.col("before")).alias("score"), F.col("score").alias("before"),
                F.abs(plain - F.col("score")).alias("off"),
            )
            last, scores = scores, scores.drop("off")
            pace = 2 / (2 - damping**2) if pace == 1 else 1 / (1 - damping**2 * pace / 4)
        last = last.checkpoint()
        # Relative to the links' weights, no error exceeds the largest change by more than 1 / (1 - damping).
        change, room = last.join(totals, "tag").agg(F.max(F.col("off") / F.col("total")), F.max(F.col("total") / F.col("before"))).first()
        distance = change * room / (1 - damping)
        scores = last.drop("off")
    return tags.join(scores, "tag", "left").select("tag", "n_questions", F.coalesce("score", F.lit(alone)).alias("score"))


def post_tag_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tags by how central they are among tags used together, to find the forum's main subjects."""
    return tag_rank(tagged_questions(load_posts(spark, data_dir)))
