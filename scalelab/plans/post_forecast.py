"""Forecast whether a new question will be closed (table ``forum_posts``).

The model learns from the older questions and is judged on the newest fifth,
as it will be used: nothing that became known later takes part.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.operators.metrics import binary_summary
from scalelab.operators.models import load_pipeline, probabilities_array, save_model, text_features
from scalelab.operators.ordering import row_index
from scalelab.plans.post_features import clean_question_sets, owner_history
from scalelab.plans.posts import load_posts
from scalelab.session import fresh_path
from scalelab.sources.files import read_parquet, shuffles_sized_for, tasks_for, write_parquet

ASKED = ("post_creation_date", "post_id")
RECORD = ("earlier_posts", "earlier_closed", "seconds_since_last")


def questions_with_record(posts: DataFrame) -> DataFrame:
    """Clean questions with what was known when they were asked, and ``closed``, 1 unless the status is 'open'.

    Missing text is empty text.  Missing numbers stay null; the model sees
    that they are missing.
    """
    clean, _ = clean_question_sets(posts)
    record = owner_history(posts).select("post_id", *RECORD)
    text = F.concat_ws(" ", "title", "body_markdown", F.array_join("tags", " "))
    return clean.join(record, "post_id", "left").select(
        *ASKED, text.alias("text"), F.coalesce(F.length("title"), F.lit(0)).alias("title_length"),
        F.coalesce(F.length("body_markdown"), F.lit(0)).alias("body_length"), F.size("tags").alias("n_tags"),
        F.col("reputation_at_post_creation").alias("reputation"), F.col("owner_undeleted_answer_count").alias("answers"),
        F.timestamp_diff("SECOND", "owner_creation_date", "post_creation_date").alias("account_seconds"), *RECORD,
        (F.col("open_status") != "open").cast("int").alias("closed"),
    )


def newest_as_test(questions: DataFrame, share: float = 0.2) -> DataFrame:
    """Add ``part``: 'test' for exactly the last ceil(``share`` n) questions asked, 'train' for the others.

    Only the keys are put in order, to find the first test question.
    """
    n = questions.count()
    n_test = math.ceil(share * n - 1e-9)
    if n_test == 0:
        return questions.withColumn("part", F.lit("train"))
    ordered = row_index(questions.select(*ASKED), list(ASKED), out="place", unique=True)
    first = ordered.where(F.col("place") == n - n_test).select(*ASKED).first()
    is_test = F.struct(*ASKED) >= F.struct(*[F.lit(first[c]).cast(questions.schema[c].dataType) for c in ASKED])
    return questions.withColumn("part", F.when(is_test, "test").otherwise("train"))


#: Amounts that range over orders of magnitude; the model sees their logarithm.
AMOUNTS = ("title_length", "body_length", "n_tags", "reputation", "answers", "account_seconds", *RECORD)


def closing_model(reg: float = 0.1, max_iter: int = 50) -> Pipeline:
    """Logistic regression over hashed words and word pairs, the asker's record and what of it is missing."""
    amounts = [f"coalesce(signum({c}) * ln(1 + abs({c})), 0D) AS _ln_{c}" for c in AMOUNTS]
    missing = [f"CAST({c} IS NULL AS DOUBLE) AS _no_{c}" for c in AMOUNTS]
    closed_share = "coalesce(earlier_closed / (earlier_posts + 2D), 0D) AS _closed_share"
    inputs = [f"_ln_{c}" for c in AMOUNTS] + [f"_no_{c}" for c in AMOUNTS] + ["_closed_share", "_terms_hashed"]
    return Pipeline(stages=[
        *text_features("text", "_terms_hashed"),
        SQLTransformer(statement=f"SELECT *, {', '.join([*amounts, *missing, closed_share])} FROM __THIS__"),
        VectorAssembler(inputCols=inputs, outputCol="_features"),
        LogisticRegression(
            featuresCol="_features", labelCol="closed", family="binomial", maxIter=max_iter, regParam=reg,
            elasticNetParam=0.0,
        ),
    ])


def post_status_forecast(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """The newest fifth of the questions with ``p_closed``, the probability that they are closed.

    Everything is fitted on the older questions.  The model, which takes rows of
    :func:`questions_with_record`, and a report with the area under the ROC
    curve are written below ``model_path``, by default a fresh folder.  A single
    question leaves nothing to learn from and gets 0.5.
    """
    path = model_path or fresh_path(spark, "closing_forecast")
    posts = load_posts(spark, data_dir)
    with shuffles_sized_for(posts):
        write_parquet(questions_with_record(posts), f"{path}/questions")
    questions = newest_as_test(read_parquet(spark, f"{path}/questions"))
    train, test = questions.where("part = 'train'"), questions.where("part = 'test'")
    if train.isEmpty():
        return test.select("post_id", "closed", F.lit(0.5).alias("p_closed"))
    save_model(closing_model().fit(train.repartition(tasks_for(train))), f"{path}/model")
    scored = load_pipeline(f"{path}/model").transform(test)
    forecast = scored.select("post_id", "closed", probabilities_array("probability")[1].alias("p_closed"))
    write_parquet(forecast, f"{path}/forecast")
    forecast = spark.read.parquet(f"{path}/forecast")
    area, _ = binary_summary(forecast, "closed", "p_closed")
    write_parquet(spark.createDataFrame([(area,)], "area_under_roc double"), f"{path}/report")
    return forecast
