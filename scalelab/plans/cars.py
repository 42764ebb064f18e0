"""Jobs over the car specifications (table ``car_specs``): fuel-economy models.

Origin is a region code; it is coded by falling frequency (``origin_index``)
before it enters a model.  The regressions are ordinary least squares solved
through the normal equations, which MLlib assembles with one distributed
aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession

from scalelab.operators.features import apply_index, assemble_array, frequency_index, split_complete
from scalelab.operators.metrics import r_squared
from scalelab.operators.models import linear_regression, load_pipeline, save_model
from scalelab.operators.ordering import random_split
from scalelab.operators.profile import describe
from scalelab.session import fresh_path
from scalelab.sources.files import read_table, write_parquet

NUMERIC = ("mpg", "cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year", "origin")
BASE_FEATURES = ("cylinders", "displacement", "horsepower", "weight", "acceleration", "model_year")
FEATURES = (*BASE_FEATURES, "origin_index")
SPLIT_SEED = 42


def load_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/car_specs.parquet")


def origin_codes(cars: DataFrame) -> DataFrame:
    """(origin, n_rows, origin_index): regions coded by falling count, ties by decimal text."""
    return frequency_index(cars, "origin", out="origin_index", count_col="n_rows", tie_as_text=True)


def car_origin_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin region codes for use as a feature."""
    return origin_codes(load_cars(spark, data_dir))


CAR_ORIGIN_INDEX_SQL = """
SELECT origin, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, CAST(origin AS VARCHAR)) - 1 AS DOUBLE) AS origin_index
FROM car_specs GROUP BY origin
"""


def car_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of every numeric attribute."""
    return describe(load_cars(spark, data_dir), NUMERIC)


CAR_DESCRIBE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"CASE WHEN count({c}) >= 2 THEN stddev_samp({c}) END AS stddev, "
    f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM car_specs"
    for c in NUMERIC
)


def car_feature_sets(cars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(vectors, rejected): seven-double feature arrays of complete cars, and the car ids set aside."""
    coded = apply_index(cars, origin_codes(cars), "origin", "origin_index")
    complete, rejected = split_complete(coded, FEATURES)
    vectors = complete.select("car_id", assemble_array(FEATURES).alias("features"))
    return vectors, rejected.select("car_id")


def car_feature_vectors(spark: SparkSession, data_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Feature vector per complete car.

    The ids of the cars set aside are written to ``rejected_path``, by default a
    fresh ``rejected_cars`` folder below the checkpoint folder.
    """
    vectors, rejected = car_feature_sets(load_cars(spark, data_dir))
    write_parquet(rejected, rejected_path or fresh_path(spark, "rejected_cars"))
    return vectors


CAR_FEATURE_VECTORS_SQL = f"""
WITH idx AS ({CAR_ORIGIN_INDEX_SQL})
SELECT car_id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in FEATURES)}] AS features
FROM car_specs JOIN idx USING (origin)
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}
"""


def car_mpg_fit_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares mpg on seven attributes (origin as its raw code) over all complete rows."""
    cols = (*BASE_FEATURES, "origin")
    cars, _ = split_complete(load_cars(spark, data_dir), ("mpg", *cols))
    data = VectorAssembler(inputCols=list(cols), outputCol="features").transform(cars)
    model = linear_regression("features", "mpg").fit(data)
    r2 = r_squared(model.transform(data), "mpg", "prediction")
    rows = [(c, float(v)) for c, v in zip(cols, model.coefficients.toArray())]
    rows += [("intercept", float(model.intercept)), ("r2", r2)]
    return spark.createDataFrame(rows, "term string, value double")


def complete_coded_cars(cars: DataFrame) -> DataFrame:
    coded = apply_index(cars, origin_codes(cars), "origin", "origin_index")
    complete, _ = split_complete(coded, ("mpg", *FEATURES))
    return complete


def car_mpg_regression(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Train on about 70% of complete cars, report R^2 on training and held-out rows."""
    data = random_split(complete_coded_cars(load_cars(spark, data_dir)), [0.7, 0.3], ["car_id"], seed)
    data = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(data)
    train, test = data.where("part = 'train'"), data.where("part = 'test'")
    model = linear_regression("features", "mpg").fit(train)
    counts = dict(data.groupBy("part").count().collect())
    r2_train = r_squared(model.transform(train), "mpg", "prediction")
    r2_test = r_squared(model.transform(test), "mpg", "prediction")
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("test", 0), r2_train, r2_test)],
        "rows_train bigint, rows_test bigint, r2_train double, r2_test double",
    )


def mpg_estimator() -> Pipeline:
    """Origin coding, feature assembly and least squares as one model."""
    return Pipeline(
        stages=[
            StringIndexer(
                inputCol="origin", outputCol="origin_index", stringOrderType="frequencyDesc", handleInvalid="keep"
            ),
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            linear_regression("features", "mpg"),
        ]
    )


def car_mpg_predictions(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Fit coding and regression together, save, load back and predict held-out cars."""
    cars, _ = split_complete(load_cars(spark, data_dir), ("mpg", *BASE_FEATURES, "origin"))
    data = random_split(cars, [0.7, 0.3], ["car_id"], seed)
    model = mpg_estimator().fit(data.where("part = 'train'"))
    path = save_model(model, fresh_path(spark, "mpg_model"))
    loaded = load_pipeline(path)
    return loaded.transform(data.where("part = 'test'")).select("car_id", "mpg", "prediction")
