"""What forum questions are about: topics of their text, and tags to suggest to askers (table ``forum_posts``)."""

from __future__ import annotations

import numpy as np
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.functions.arrays import explode_elements
from scalelab.operators.models import save_model
from scalelab.operators.ordering import row_index
from scalelab.operators.topics import fit_topics, mix_topics, save_topics
from scalelab.plans.posts import TAG_COLS, TEXT_COLS, load_posts, sequence_rows, tidy_tags
from scalelab.session import fresh_path
from scalelab.sources.files import read_parquet, stage_for_fitting, write_parquet

# ---------------------------------------------------------------------------
# Topics
# ---------------------------------------------------------------------------

N_TOPICS = 10
#: Words are hashed into this many buckets, which bounds the model; no word is dropped.
TOPIC_BUCKETS = 1 << 16
TOP_WORDS = 20


def question_words(posts: DataFrame) -> DataFrame:
    """(post_id, tokens) of every question with a word; a missing title or body is empty text."""
    once = posts.select("post_id", *TEXT_COLS, *TAG_COLS).dropDuplicates(["post_id"]).na.fill("", list(TEXT_COLS))
    return sequence_rows(once).select("post_id", "tokens").where(F.size("tokens") > 0)


def word_bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(TOPIC_BUCKETS)).cast("int")


def topic_words(topics: np.ndarray, questions: DataFrame, top: int = TOP_WORDS) -> DataFrame:
    """(topic, rank, word, weight): each topic's most probable words; of a shared bucket, the most frequent word."""
    best = np.argsort(-topics, axis=0, kind="stable")[:top]
    terms = questions.sparkSession.createDataFrame(
        [(k, i + 1, int(b), float(topics[b, k])) for k in range(topics.shape[1]) for i, b in enumerate(best[:, k])],
        "topic int, rank int, bucket int, weight double",
    )
    counts = explode_elements(questions, "tokens", "word").groupBy("word").count().withColumn("bucket", word_bucket(F.col("word")))
    named = counts.join(F.broadcast(terms.select("bucket").distinct()), "bucket").groupBy("bucket")
    return terms.join(named.agg(F.max_by("word", F.struct("count", "word")).alias("word")), "bucket").select("topic", "rank", "word", "weight")


def post_topics(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Each question's mixture of ten topics.

    The topics and their words are written below ``model_path``, by default a
    fresh folder, so that new questions can be placed among the same topics.
    """
    path = model_path or fresh_path(spark, "post_topics")
    words = question_words(load_posts(spark, data_dir)).withColumn("buckets", F.transform("tokens", word_bucket))
    questions = stage_for_fitting(words, fresh_path(spark, "question_words"))
    topics = fit_topics(questions, "buckets", TOPIC_BUCKETS, N_TOPICS)
    save_topics(spark, topics, f"{path}/model")
    write_parquet(topic_words(topics, questions), f"{path}/words")
    return mix_topics(questions, "post_id", "buckets", topics)


# ---------------------------------------------------------------------------
# Tag suggestions
# ---------------------------------------------------------------------------

SUGGESTIONS = 10


def suggest_tags(uses: DataFrame, owners: DataFrame, tags: DataFrame, top: int = SUGGESTIONS, seed: int = 1):
    """(model, suggestions): factors learned from (owner_user_id, tag) uses, and each owner's ``top`` tags.

    ``owners`` and ``tags`` number the accounts and tags; how often an account
    used a tag says how sure its interest is.
    """
    ratings = uses.groupBy("owner_user_id", "tag").agg(F.count(F.lit(1)).cast("float").alias("uses"))
    numbered = ratings.join(owners, "owner_user_id").join(tags, "tag").select("owner", "item", "uses")
    model = ALS(
        userCol="owner", itemCol="item", ratingCol="uses", implicitPrefs=True, rank=10, alpha=5.0, regParam=0.5, maxIter=10, seed=seed,
    ).fit(numbered)
    ranked = model.recommendForAllUsers(top).select("owner", F.posexplode("recommendations").alias("place", "r"))
    named = ranked.select("owner", (F.col("place") + 1).alias("rank"), F.col("r.item").alias("item"), F.col("r.rating").alias("score"))
    return model, named.join(tags, "item").join(owners, "owner").select("owner_user_id", "rank", "tag", F.col("score").cast("double"))


def tag_uses(posts: DataFrame) -> DataFrame:
    """(owner_user_id, tag, is_latest) for every tag of an asker's questions; the last tells those of the latest one."""
    asked = posts.where("owner_user_id IS NOT NULL").select("post_id", "owner_user_id", "post_creation_date", *TAG_COLS)
    tagged = asked.dropDuplicates(["post_id"]).withColumn("tags", tidy_tags()).where(F.size("tags") > 0)
    latest = tagged.groupBy("owner_user_id").agg(F.max(F.struct("post_creation_date", "post_id")).alias("latest"))
    marked = tagged.join(latest, "owner_user_id").withColumn("is_latest", F.col("post_id") == F.col("latest.post_id"))
    return marked.select("owner_user_id", F.explode("tags").alias("tag"), "is_latest")


def owner_tag_suggestions(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The ten tags each asker is most likely to use next.

    The model is first learned without each asker's latest question.  How many of
    that question's tags are then among the suggestions, and among the ten most
    used tags, is written to ``model_path``/report.  The final model is saved
    there too, with the numbers it knows accounts and tags by.
    """
    path = model_path or fresh_path(spark, "tag_suggestions")
    uses = stage_for_fitting(tag_uses(load_posts(spark, data_dir)), f"{path}/uses")
    if uses.isEmpty():
        return spark.createDataFrame([], "owner_user_id bigint, rank int, tag string, score double")
    for key, number in (("owner_user_id", "owner"), ("tag", "item")):
        numbered = row_index(uses.select(key).distinct(), [key], out=number, unique=True)
        write_parquet(numbered.withColumn(number, F.col(number).cast("int")), f"{path}/{number}s")
    owners, tags = read_parquet(spark, f"{path}/owners"), read_parquet(spark, f"{path}/items")

    earlier, latest = uses.where("NOT is_latest"), uses.where("is_latest")
    if not earlier.isEmpty():
        _, trial = suggest_tags(earlier, owners, tags)
        popular = earlier.groupBy("tag").count().orderBy(F.desc("count"), "tag").limit(SUGGESTIONS).select("tag", F.lit(1).alias("popular"))
        known = latest.join(earlier.select("owner_user_id").distinct(), "owner_user_id")  # askers with an earlier question
        hits = known.join(trial, ["owner_user_id", "tag"], "left").join(F.broadcast(popular), "tag", "left")
        counts = {"tags": F.lit(1), "suggested": F.col("rank"), "popular": F.col("popular")}
        write_parquet(hits.agg(*[F.count(c).alias(name) for name, c in counts.items()]), f"{path}/report")
    model, suggestions = suggest_tags(uses, owners, tags)
    save_model(model, f"{path}/model")
    write_parquet(suggestions, f"{path}/suggestions")
    return read_parquet(spark, f"{path}/suggestions")
