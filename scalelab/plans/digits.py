"""Jobs over the handwritten-digit images (table ``digit_images``).

Images are flat arrays of 784 grey values (28 x 28, one channel).  Valid
images are scaled to [0, 1]; a perceptron is trained with MLlib on the
training split and saved; scoring loads the saved weights on the executors
and applies them in Arrow batches.  Resampled scoring draws fixed-size
batches with replacement by seeded hashing and joins them to per-image
predictions, so every draw is scored without re-running the model.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scalelab.functions.arrays import argmax, has_shape, one_hot, scale_tensor
from scalelab.operators.metrics import accuracy, confusion_matrix, log_loss
from scalelab.operators.models import perceptron_scorer, save_model, tensor_classifier
from scalelab.operators.neighbours import nearest_neighbours
from scalelab.operators.ordering import resample
from scalelab.session import fresh_path
from scalelab.sources.files import read_table, table_version, write_parquet

SIDE = 28
N_PIXELS = SIDE * SIDE
N_CLASSES = 10


def load_images(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    return read_table(spark, f"{data_dir}/digit_images.parquet", spread)


def tensor_sets(images: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid, rejected): scaled 784-value float arrays, and ids with the number of values found."""
    ok = has_shape("pixels", SIDE, SIDE)
    valid = images.where(ok).select("image_id", "split", scale_tensor("pixels", 255.0).alias("features"), "label")
    rejected = images.where(~ok).select("image_id", F.size("pixels").alias("_n"), "pixels").select(
        "image_id", F.when(F.col("pixels").isNull(), F.lit(None)).otherwise(F.col("_n")).cast("int").alias("n_values")
    )
    return valid, rejected


def digit_tensor_scale(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Valid images with pixels scaled to [0, 1].

    The malformed images' ids and numbers of values are written to
    ``rejected_path``, by default a fresh ``rejected_images`` folder below the
    checkpoint folder.
    """
    valid, rejected = tensor_sets(load_images(spark, data_dir))
    write_parquet(rejected, rejected_path or fresh_path(spark, "rejected_images"))
    return valid.select("image_id", "split", "features")


DIGIT_TENSOR_SCALE_SQL = """
SELECT image_id, split, list_transform(pixels, lambda x: CAST(x / 255 AS FLOAT)) AS features
FROM digit_images WHERE pixels IS NOT NULL AND len(pixels) = 784
"""


def digit_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-value indicator array of each labelled image's class."""
    images = load_images(spark, data_dir).where(F.col("label").isNotNull())
    return images.select("image_id", one_hot("label", N_CLASSES, "float").alias("target"))


DIGIT_ONE_HOT_SQL = """
SELECT image_id, list_transform(range(10), lambda i: CAST(CASE WHEN i = label THEN 1.0 ELSE 0.0 END AS FLOAT)) AS target
FROM digit_images WHERE label IS NOT NULL
"""


def train_digit_model(spark: SparkSession, images: DataFrame, model_path: str, seed: int = 1) -> DataFrame:
    """Train the perceptron on labelled valid 'train' images, save it, evaluate on 'test'.

    Test images are scored by the saved model loaded on the executors, the
    same path every later scoring job takes.
    """
    valid, _ = tensor_sets(images)
    labelled = valid.where(F.col("label").isNotNull())
    train = labelled.where(F.col("split") == "train").select(
        array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label")
    )
    model = tensor_classifier(N_PIXELS, N_CLASSES, hidden=(64,), max_iter=100, seed=seed).fit(train)
    save_model(model, model_path)
    test = labelled.where(F.col("split") == "test")
    scored = score_images(test, model_path).select("label", "probabilities", "predicted")
    scored = scored.cache()
    try:
        n_train = labelled.where(F.col("split") == "train").count()
        n_test = scored.count()
        loss = log_loss(scored, "label", "probabilities")
        acc = accuracy(scored, "label", "predicted")
    finally:
        scored.unpersist()
    return spark.createDataFrame(
        [(n_train, n_test, loss, acc)], "rows_train bigint, rows_test bigint, test_loss double, test_accuracy double"
    )


def score_images(valid: DataFrame, model_path: str) -> DataFrame:
    """Add class probabilities (ten floats) and the first most probable class."""
    scorer = perceptron_scorer(model_path, N_PIXELS)
    return valid.withColumn("probabilities", scorer("features")).withColumn("predicted", argmax("probabilities"))


_TRAINED: dict[tuple[str, str, int], str] = {}


def _training_key(spark: SparkSession, data_dir: str) -> tuple[str, str, int]:
    """Tells apart applications, tables, and versions of a table rewritten meanwhile."""
    return spark.sparkContext.applicationId, data_dir, table_version(spark, f"{data_dir}/digit_images.parquet")


def trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the digit model trained on ``data_dir`` in this application, training it once."""
    key = _training_key(spark, data_dir)
    if key not in _TRAINED:
        path = fresh_path(spark, "digit_model")
        train_digit_model(spark, load_images(spark, data_dir, spread=True), path)
        _TRAINED[key] = path
    return _TRAINED[key]


def digit_classifier_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and evaluate the digit classifier; one row of counts, loss and accuracy."""
    path = fresh_path(spark, "digit_model")
    result = train_digit_model(spark, load_images(spark, data_dir, spread=True), path)
    _TRAINED[_training_key(spark, data_dir)] = path
    return result


def digit_batch_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid image with the saved classifier."""
    path = trained_model_path(spark, data_dir)
    valid, _ = tensor_sets(load_images(spark, data_dir, spread=True))
    return score_images(valid, path).select("image_id", "probabilities", "predicted")


def digit_resampled_predict(
    spark: SparkSession, data_dir: str, rounds: int = 10, size: int = 50_000, seed: int = 7
) -> DataFrame:
    """Ten rounds of 50,000 draws with replacement from the valid training images, scored.

    Ids are drawn first; only the images drawn are then scored, each once.
    """
    path = trained_model_path(spark, data_dir)
    valid, _ = tensor_sets(load_images(spark, data_dir, spread=True))
    train = valid.where(F.col("split") == "train")
    draws = resample(train.select("image_id"), size, rounds, seed, ["image_id"])
    drawn = train.join(draws.select("image_id").distinct(), "image_id", "left_semi")
    scored = score_images(drawn, path).select("image_id", "predicted")
    return draws.join(scored, "image_id").select("round_no", "draw_no", "image_id", "predicted")


def digit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True against predicted digit for labelled valid test images; all 100 pairs.

    Uses the saved classifier, so the diagonal over the total equals the
    test accuracy reported at training time and shows which digits it mixes up.
    """
    path = trained_model_path(spark, data_dir)
    valid, _ = tensor_sets(load_images(spark, data_dir, spread=True))
    test = valid.where((F.col("split") == "test") & F.col("label").isNotNull())
    return confusion_matrix(score_images(test, path), "label", "predicted", N_CLASSES)


def digit_nearest_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten training images most similar to each test image, by distance between their grey values.

    They help to explain a prediction, and to find wrong labels.
    """
    images = load_images(spark, data_dir, spread=True).where(has_shape("pixels", SIDE, SIDE)).select(
        F.col("image_id").alias("id"), "split", F.transform("pixels", lambda p: F.coalesce(p, F.lit(0))).alias("vector")
    )
    test, train = (images.where(F.col("split") == split).drop("split") for split in ("test", "train"))
    return nearest_neighbours(test, train).withColumnRenamed("query_id", "image_id")
