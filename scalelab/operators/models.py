"""Model fitting and scoring with Spark MLlib.

Fitting uses MLlib estimators, whose training is distributed (tree and
gradient aggregation over partitions).  Scoring uses ``model.transform``,
except for the digit perceptron, whose saved weights are loaded on the
executors themselves and applied batch by batch through an Arrow-backed
``predict_batch_udf`` - each Python worker reads the saved model folder once
and scores whole batches with NumPy.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterable, Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import predict_batch_udf, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from scalelab.operators.metrics import silhouette


def linear_regression(features: str = "features", label: str = "label") -> LinearRegression:
    """Ordinary least squares with an intercept and no penalty (exact normal equations)."""
    return LinearRegression(
        featuresCol=features, labelCol=label, solver="normal", regParam=0.0, elasticNetParam=0.0,
        fitIntercept=True, standardization=False,
    )


def logistic_regression(features: str = "features", label: str = "label", max_iter: int = 100) -> LogisticRegression:
    """Binary logistic regression with an intercept, no penalty, threshold 0.5."""
    return LogisticRegression(
        featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0, elasticNetParam=0.0,
        family="binomial", threshold=0.5,
    )


def decision_tree(features: str = "features", label: str = "label", depth: int = 5, seed: int = 1):
    """Multiclass tree: Gini impurity, depth at most ``depth``, 32 bins."""
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, impurity="gini", maxDepth=depth, maxBins=32, seed=seed
    )


def random_forest(
    features: str = "features", label: str = "label", trees: int = 40, depth: int = 16, seed: int = 10
) -> RandomForestClassifier:
    """Forest whose every split considers every feature."""
    return RandomForestClassifier(
        featuresCol=features, labelCol=label, numTrees=trees, maxDepth=depth, seed=seed,
        featureSubsetStrategy="all",
    )


def kmeans(k: int, features: str = "features", seed: int = 1, max_iter: int = 20) -> KMeans:
    """Euclidean k-means with k-means|| initialisation."""
    return KMeans(k=k, featuresCol=features, seed=seed, maxIter=max_iter, distanceMeasure="euclidean")


def kmeans_cost(model: KMeansModel, df: DataFrame, features: str) -> float:
    """Sum of squared distances from each row to the nearest of the model's final centres."""
    centres = F.lit([[float(v) for v in c] for c in model.clusterCenters()]).cast("array<array<double>>")
    nearest = F.element_at(centres, F.col("prediction") + 1)
    squares = F.zip_with(vector_to_array(features), nearest, lambda x, c: (x - c) * (x - c))
    distance = F.aggregate(squares, F.lit(0.0), lambda total, x: total + x)
    return float(model.transform(df).agg(F.sum(distance)).first()[0])


def _kmeans_sweep(
    df: DataFrame, features: str, ks: Iterable[int], seed: int, parallelism: int, measure: Callable
) -> list[tuple[int, float]]:
    """``measure(model, data)`` for each k; the features are persisted once for all fits.

    ``parallelism`` fits run at a time, so that small fits fill the cluster.
    """
    data = df.select(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        data.count()
        with ThreadPool(parallelism) as pool:
            return pool.map(lambda k: (k, measure(kmeans(k, features, seed).fit(data), data)), ks)
    finally:
        data.unpersist()


def kmeans_cost_sweep(
    df: DataFrame, features: str, ks: Iterable[int], seed: int = 1, parallelism: int = 4
) -> list[tuple[int, float]]:
    """Within-cluster squared error for each k."""
    return _kmeans_sweep(df, features, ks, seed, parallelism, lambda model, data: kmeans_cost(model, data, features))


def kmeans_silhouette_sweep(
    df: DataFrame, features: str, ks: Iterable[int], seed: int = 1, parallelism: int = 4
) -> list[tuple[int, float]]:
    """Silhouette of each k's clustering."""
    return _kmeans_sweep(
        df, features, ks, seed, parallelism,
        lambda model, data: float(silhouette(model.transform(data), features, "prediction")),
    )


def text_features(text: str, out: str, num_features: int = 1 << 14) -> list[Transformer]:
    """Stages that hash the counts of a text's words and word pairs into one sparse vector."""
    return [
        RegexTokenizer(inputCol=text, outputCol="_words", pattern=r"[^\p{L}\p{N}']+", toLowercase=True),
        NGram(n=2, inputCol="_words", outputCol="_bigrams"),
        SQLTransformer(statement="SELECT *, concat(_words, _bigrams) AS _terms FROM __THIS__"),
        HashingTF(inputCol="_terms", outputCol=out, numFeatures=num_features),
    ]


def tensor_classifier(
    n_inputs: int, n_classes: int, features: str = "features", label: str = "label",
    hidden: Sequence[int] = (64,), max_iter: int = 100, seed: int = 1,
) -> MultilayerPerceptronClassifier:
    """Feed-forward perceptron (sigmoid hidden layers, softmax output)."""
    return MultilayerPerceptronClassifier(
        featuresCol=features, labelCol=label, layers=[n_inputs, *hidden, n_classes],
        maxIter=max_iter, seed=seed, blockSize=128, solver="l-bfgs",
    )


def save_model(model, path: str) -> str:
    """Save a fitted model or pipeline to ``path`` (fails if it exists)."""
    model.save(path)
    return path


def load_pipeline(path: str) -> PipelineModel:
    return PipelineModel.load(path)


# ---------------------------------------------------------------------------
# Worker-side scoring of a saved perceptron
# ---------------------------------------------------------------------------


def _filesystem(path: str):
    import pyarrow.fs as pafs

    uri = path
    if uri.startswith("file:") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    if "://" not in uri:
        uri = "file://" + uri
    return pafs.FileSystem.from_uri(uri)


def read_perceptron(path: str) -> tuple[list[int], np.ndarray]:
    """Read the layer sizes and weight vector of a saved perceptron model folder."""
    import pyarrow.parquet as pq

    fs, root = _filesystem(path)
    meta_files = sorted(
        f.path for f in fs.get_file_info(_selector(root + "/metadata")) if f.base_name.startswith("part-")
    )
    with fs.open_input_stream(meta_files[0]) as fh:
        meta = json.loads(fh.read().decode("utf-8").splitlines()[0])
    params = {**meta.get("defaultParamMap", {}), **meta.get("paramMap", {})}
    layers = [int(x) for x in params["layers"]]
    table = pq.read_table(root + "/data", filesystem=fs)
    weights = np.asarray(table.column("weights")[0].as_py()["values"], dtype=np.float64)
    return layers, weights


def _selector(path: str):
    import pyarrow.fs as pafs

    return pafs.FileSelector(path, recursive=False)


def perceptron_forward(x: np.ndarray, layers: Sequence[int], weights: np.ndarray) -> np.ndarray:
    """Class probabilities of a batch: sigmoid hidden layers, softmax output.

    Each layer's weights are stored as an (out x in) column-major matrix
    followed by the out-sized bias.
    """
    a = x.astype(np.float64)
    offset = 0
    for i in range(len(layers) - 1):
        n_in, n_out = layers[i], layers[i + 1]
        w = weights[offset:offset + n_in * n_out].reshape(n_in, n_out)
        offset += n_in * n_out
        b = weights[offset:offset + n_out]
        offset += n_out
        z = a @ w + b
        if i < len(layers) - 2:
            a = 1.0 / (1.0 + np.exp(-z))
        else:
            z = z - z.max(axis=1, keepdims=True)
            e = np.exp(z)
            a = e / e.sum(axis=1, keepdims=True)
    return a


def perceptron_scorer(model_path: str, n_inputs: int, batch_size: int = 1024):
    """A column function scoring flat float arrays with the perceptron saved at ``model_path``.

    The model is loaded inside each Python worker on first use, never shipped
    from the driver.  The reading and forward-pass helpers of this module are
    pickled by value with the function, so executors need NumPy and PyArrow
    but not this package.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def make_predict_fn():
        layers, weights = read_perceptron(model_path)

        def predict(inputs: np.ndarray) -> np.ndarray:
            return perceptron_forward(inputs, layers, weights).astype(np.float32)

        return predict

    return predict_batch_udf(
        make_predict_fn,
        return_type=ArrayType(FloatType()),
        batch_size=batch_size,
        input_tensor_shapes=[[n_inputs]],
    )


def probabilities_array(c: str = "probability") -> F.Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col(c), "float64")
