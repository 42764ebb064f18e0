"""Model jobs over the forum-question export: predicting the close status.

* A five-class text model (hashed word unigrams and bigrams into multinomial
  logistic regression) is trained on an exact 80% of the questions and
  evaluated on the rest: per-class report, probabilities and confusion matrix.
* Word vectors (skip-gram) averaged per question feed a decision tree that
  predicts the frequency-coded label of the prepared text.
* The sequence preparation splits the questions, codes labels by the fixed
  table and emits padded word-rank sequences from a vocabulary fitted on the
  training part only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.functions.arrays import argmax, probability_columns
from scalelab.operators.clean import STATUS_CODES
from scalelab.operators.features import (
    fit_vocabulary,
    pad_to_power_of_two,
    to_vector,
    vocabulary_lookup,
)
from scalelab.operators.metrics import accuracy, classification_report, confusion_matrix
from scalelab.operators.models import decision_tree
from scalelab.operators.ordering import exact_split, random_split
from scalelab.operators.text_model import fit_text_model, load_text_model, save_text_model, text_terms
from scalelab.operators.word_vectors import fit_word_vectors, word_buckets
from scalelab.plans.posts import (
    load_posts,
    post_text_with_tags,
    prepare_posts,
    sequence_rows,
    status_code_column,
)
from scalelab.session import default_parallelism, fresh_path
from scalelab.sources.files import read_parquet, table_version, tasks_for, write_parquet

N_STATUS = len(STATUS_CODES)
SPLIT_SEED = 42


# ---------------------------------------------------------------------------
# Five-class text model
# ---------------------------------------------------------------------------


def labelled_text(posts: DataFrame) -> DataFrame:
    """Questions with title, body and a fixed status code: key, text and code.

    The row filter is stated on the raw columns (text is null exactly when
    title or body is; a code exists exactly for the five fixed statuses), so
    it reaches the Parquet scan as pushed filters instead of assembling the
    text once more just to test it.
    """
    kept = posts.where(
        F.col("title").isNotNull()
        & F.col("body_markdown").isNotNull()
        & F.col("open_status").isin(list(STATUS_CODES))
    )
    return kept.select("post_id", post_text_with_tags().alias("text"), status_code_column().alias("status_code"))


def text_model_predictions(posts: DataFrame, model_path: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Held-out questions (exactly ceil(0.2 n)) with true code, predicted code and probabilities.

    The text model is fitted on the training part only, saved to
    ``model_path`` and loaded from there to score.  The post id rides along
    through scoring, so predictions stay attached to their question by key.
    """
    spark = posts.sparkSession
    labelled = labelled_text(posts)
    tasks = tasks_for(posts)
    # Few tasks may read the table; the terms are found in all of them.
    spread = labelled.repartition(tasks) if labelled.rdd.getNumPartitions() < tasks else labelled
    path = fresh_path(spark, "labelled_terms")
    write_parquet(spread.select("post_id", F.col("status_code").alias("label"), text_terms("text").alias("terms")), path)
    split = exact_split(read_parquet(spark, path), 0.2, ["post_id"], seed)
    save_text_model(spark, fit_text_model(split.where("part = 'train'"), "terms", "label", N_STATUS), model_path)
    score = load_text_model(spark, model_path)
    scored = split.where("part = 'test'").select("post_id", "label", score("terms").alias("p"))
    return scored.select("post_id", "label", argmax("p").alias("prediction"), "p")


_TRAINED: dict[tuple[str, str, int], tuple[str, DataFrame]] = {}


def _trained(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Folder and held-out predictions of the text model for ``data_dir``, fitted once per application.

    The predictions are checkpointed to the shared folder, so the report,
    the probabilities and the confusion matrix read one fitted model's output.
    """
    # The version tells a table that was rewritten meanwhile from the one predicted before.
    version = table_version(spark, f"{data_dir}/forum_posts.parquet")
    key = (spark.sparkContext.applicationId, data_dir, version)
    if key not in _TRAINED:
        path = fresh_path(spark, "post_text_model")
        _TRAINED[key] = path, text_model_predictions(load_posts(spark, data_dir), path).checkpoint(eager=True)
    return _TRAINED[key]


def text_model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the saved text model trained on ``data_dir``."""
    return _trained(spark, data_dir)[0]


def held_out_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text model's predictions for the questions it was not trained on."""
    return _trained(spark, data_dir)[1]


def post_text_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support of the text model on held-out questions."""
    return classification_report(held_out_predictions(spark, data_dir), "label", "prediction", N_STATUS)


def post_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each held-out question's five class probabilities beside its id, with their sum."""
    preds = held_out_predictions(spark, data_dir)
    return preds.select("post_id", *probability_columns("p", N_STATUS))


def post_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted code for held-out questions; all 25 pairs, zeros included."""
    return confusion_matrix(held_out_predictions(spark, data_dir), "label", "prediction", N_STATUS)


# ---------------------------------------------------------------------------
# Word vectors and the embedding tree
# ---------------------------------------------------------------------------


WORD_EPOCHS = 2


def question_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each prepared question's words as bucket numbers, written once for the passes that read them."""
    prepared = prepare_posts(load_posts(spark, data_dir), text_only=True)
    tasks = default_parallelism(spark)
    # Few tasks may read the table; the words are found in all of them.
    spread = prepared.repartition(tasks) if prepared.rdd.getNumPartitions() < tasks else prepared
    path = fresh_path(spark, "question_words")
    write_parquet(spread.select("post_id", "open_status_cat", word_buckets("text").alias("words")), path)
    return read_parquet(spark, path)


def embed(model: Callable[[str], Column], rows: DataFrame) -> DataFrame:
    """Add the mean vector of each row's words; rows with the same words get equal vectors."""
    return rows.withColumn("_w2v", model("words"))


def post_word_vectors(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """100-dimensional skip-gram vectors over all prepared text, averaged per question."""
    words = question_words(spark, data_dir)
    cores = spark.sparkContext.defaultParallelism
    model = fit_word_vectors(words, "words", size=100, seed=seed, partitions=cores, max_iter=WORD_EPOCHS)
    return embed(model, words).select("post_id", F.col("_w2v").alias("embedding"))


def classify_posts_embedding_tree(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Word vectors and a depth-5 tree fitted on ~70% of prepared questions; held-out error."""
    rows = random_split(question_words(spark, data_dir), [0.7, 0.3], ["post_id"], seed)
    cores = spark.sparkContext.defaultParallelism
    vectors = fit_word_vectors(
        rows.where("part = 'train'"), "words", size=100, seed=1, partitions=cores, max_iter=WORD_EPOCHS
    )
    # The tree reads its input several times; each text is embedded once.
    embedded = embed(vectors, rows).select("part", "open_status_cat", to_vector("_w2v").alias("_w2v")).persist()
    try:
        tree = decision_tree("_w2v", "open_status_cat", depth=5, seed=1).fit(embedded.where("part = 'train'"))
        acc = accuracy(tree.transform(embedded.where("part = 'test'")), "open_status_cat", "prediction")
        counts = dict(embedded.groupBy("part").count().collect())
    finally:
        embedded.unpersist()
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("test", 0), acc, None if acc is None else 1.0 - acc)],
        "rows_train bigint, rows_test bigint, accuracy double, test_error double",
    )


# ---------------------------------------------------------------------------
# Sequence preparation
# ---------------------------------------------------------------------------


def prepare_post_sequences(
    spark: SparkSession, data_dir: str, num_words: int = 10000, seed: int = SPLIT_SEED
) -> DataFrame:
    """Split 80/20, code labels by the fixed table, emit padded word-rank sequences.

    The vocabulary is fitted on the training part only and applied to both
    parts; rows whose status is not one of the five fixed statuses are left
    out.  Each sequence holds every known word of its question and is padded
    left to the next power of two of its own length, so batches of similar
    lengths form without one long question widening all rows.
    """
    posts = load_posts(spark, data_dir).where(F.col("open_status").isin(list(STATUS_CODES)))
    rows = sequence_rows(posts.withColumn("status_code", status_code_column()), keep=("status_code",))
    split = exact_split(rows, 0.2, ["post_id"], seed)
    vocab = fit_vocabulary(split.where("part = 'train'"), "post_id", "tokens")
    lookup = vocabulary_lookup(vocab, num_words)
    ranks = split.select("post_id", "part", "status_code", lookup(F.col("tokens")).alias("ranks"))
    return ranks.select("post_id", "part", "status_code", pad_to_power_of_two(F.col("ranks")).alias("sequence"))
