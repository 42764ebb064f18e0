"""Jobs over the weather-station readings (table ``weather_readings``): k-means.

The id and time of a reading are not features; the eleven measurements are,
with a missing value read as zero.  The sweeps fit k-means for a range of k
over features that are persisted once, so each fit iterates over cached data.

Run the cost sweep as an application with
``spark-submit --py-files scalelab.zip scalelab/plans/weather.py <readings.parquet>``
(or ``python -m scalelab.plans.weather``); it prints one JSON line per k.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scalelab.operators.clean import fill_numeric
from scalelab.operators.features import standard_scale, to_vector
from scalelab.operators.models import kmeans, kmeans_cost_sweep, kmeans_silhouette_sweep
from scalelab.operators.timelines import fill_from_earlier, with_day
from scalelab.sources.files import read_table

MEASURES = (
    "air_pressure", "air_temp", "avg_wind_direction", "avg_wind_speed", "max_wind_direction", "max_wind_speed",
    "min_wind_direction", "min_wind_speed", "rain_accumulation", "rain_duration", "relative_humidity",
)


def load_readings(spark: SparkSession, path: str, spread: bool = False) -> DataFrame:
    return read_table(spark, path, spread)


def zero_filled(readings: DataFrame) -> DataFrame:
    """row_id plus the eleven measurements with null and NaN replaced by 0.0."""
    return fill_numeric(readings.select("row_id", *MEASURES), MEASURES, 0.0)


def weather_zero_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_filled(load_readings(spark, f"{data_dir}/weather_readings.parquet"))


WEATHER_ZERO_FILL_SQL = "SELECT row_id, " + ", ".join(
    f"coalesce(CASE WHEN isnan({c}) THEN 0.0 ELSE {c} END, 0.0) AS {c}" for c in MEASURES
) + " FROM weather_readings"


def scaled_points(readings: DataFrame) -> DataFrame:
    """row_id and the zero-filled measurements divided by their sample deviations."""
    return standard_scale(zero_filled(readings), MEASURES, out="scaled").select("row_id", "scaled")


def weather_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaled_points(load_readings(spark, f"{data_dir}/weather_readings.parquet"))


WEATHER_STANDARD_SCALE_SQL = f"""
WITH z AS ({WEATHER_ZERO_FILL_SQL}),
s AS (SELECT {", ".join(f"stddev_samp({c}) AS s_{c}" for c in MEASURES)} FROM z)
SELECT row_id, [{", ".join(f"CASE WHEN s_{c} IS NULL OR s_{c} = 0 THEN 0.0 ELSE {c} / s_{c} END" for c in MEASURES)}]
  AS scaled
FROM z, s
"""


def feature_points(readings: DataFrame) -> DataFrame:
    z = zero_filled(readings)
    return z.select("row_id", to_vector(F.array(*[F.col(c) for c in MEASURES])).alias("features"))


def weather_kmeans_assign(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Each reading's cluster (0..k-1) and that cluster's centre."""
    points = feature_points(load_readings(spark, f"{data_dir}/weather_readings.parquet", spread=True))
    model = kmeans(k, "features", seed).fit(points)
    centres = [[float(v) for v in c] for c in model.clusterCenters()]  # k rows of eleven values
    centre_table = F.lit(centres).cast("array<array<double>>")
    return model.transform(points).select(
        "row_id",
        F.col("prediction").cast("int").alias("cluster"),
        F.element_at(centre_table, F.col("prediction") + 1).alias("centre"),
    )


def weather_cluster_profile(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 1) -> DataFrame:
    """Readings per cluster, their share of all readings, and the mean of each measurement.

    Fits the same k-means as :func:`weather_kmeans_assign` on the zero-filled
    readings and summarises each cluster in one grouped pass (partially
    aggregated per task, so a cluster holding most readings costs one row
    per task), which is what names the weather regimes the clusters stand
    for.
    """
    z = zero_filled(load_readings(spark, f"{data_dir}/weather_readings.parquet", spread=True))
    points = z.withColumn("features", to_vector(F.array(*[F.col(c) for c in MEASURES])))
    model = kmeans(k, "features", seed).fit(points)
    per_cluster = model.transform(points).groupBy(F.col("prediction").cast("int").alias("cluster")).agg(
        F.count(F.lit(1)).alias("n_readings"), *[F.avg(c).alias(f"mean_{c}") for c in MEASURES]
    )
    total = F.sum("n_readings").over(Window.partitionBy())  # k rows only
    return per_cluster.select(
        "cluster", "n_readings", (F.col("n_readings") / total).alias("share"), *[f"mean_{c}" for c in MEASURES]
    )


def weather_station_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings, temperature, pressure, humidity, wind and rain per station and day.

    A reading sent twice counts once; missing measurements are skipped.
    """
    readings = load_readings(spark, f"{data_dir}/weather_readings.parquet")
    measured = {c: F.when(~F.isnan(c), F.col(c)) for c in MEASURES}
    return (
        readings.dropDuplicates(["row_id"]).withColumns(measured)
        .groupBy("station_id", F.to_date("reading_ts").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("air_temp").alias("temp_min"), F.avg("air_temp").alias("temp_mean"), F.max("air_temp").alias("temp_max"),
            F.avg("air_pressure").alias("pressure_mean"), F.avg("relative_humidity").alias("humidity_mean"),
            F.max("max_wind_speed").alias("wind_max"), F.sum("rain_accumulation").alias("rain_total"),
        )
    )


WEATHER_STATION_DAYS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (row_id) station_id, CAST(reading_ts AS DATE) AS day,
         {", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in MEASURES)}
  FROM weather_readings
)
SELECT station_id, day, count(*) AS n_readings, min(air_temp) AS temp_min, avg(air_temp) AS temp_mean,
       max(air_temp) AS temp_max, avg(air_pressure) AS pressure_mean, avg(relative_humidity) AS humidity_mean,
       max(max_wind_speed) AS wind_max, sum(rain_accumulation) AS rain_total
FROM r GROUP BY station_id, day
"""


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose missing measurements take the station's latest earlier value, however old.

    Zero would make a gap in the pressure look like a storm to the clustering.
    A reading sent twice counts once.
    """
    readings = load_readings(spark, f"{data_dir}/weather_readings.parquet").select(
        "row_id", "station_id", "reading_ts", *MEASURES
    )
    return fill_from_earlier(with_day(readings, "station_id", "reading_ts", "row_id"), "station_id", "reading_ts", "row_id", MEASURES)


def _gap_fill_sql() -> str:
    latest = "ORDER BY e.reading_ts DESC, e.row_id DESC) FILTER (WHERE e.{c} IS NOT NULL)"
    value = lambda c: f"first(e.{c} {latest.format(c=c)}"
    age = lambda c: f"CASE WHEN r.{c} IS NULL THEN first(e.reading_ts {latest.format(c=c)} END"
    return f"""
WITH r AS (
  SELECT DISTINCT ON (row_id) row_id, station_id, reading_ts,
         {", ".join(f"CASE WHEN NOT isnan({c}) THEN {c} END AS {c}" for c in MEASURES)}
  FROM weather_readings
), filled AS (
  SELECT r.row_id, r.station_id, r.reading_ts, {", ".join(f"coalesce(r.{c}, {value(c)}) AS {c}" for c in MEASURES)},
         [{", ".join(age(c) for c in MEASURES)}] AS taken
  FROM r LEFT JOIN r e ON e.station_id = r.station_id AND e.reading_ts < r.reading_ts
  GROUP BY r.row_id, r.station_id, r.reading_ts, {", ".join(f"r.{c}" for c in MEASURES)}
)
SELECT * EXCLUDE (taken), CAST(list_count(taken) AS INT) AS n_filled,
       date_diff('microsecond', list_min(taken), reading_ts) / 1e6 AS oldest_fill_seconds
FROM filled
"""


WEATHER_GAP_FILL_SQL = _gap_fill_sql()


def cost_sweep(spark: SparkSession, readings_path: str, ks=range(2, 10), seed: int = 1) -> DataFrame:
    """(k, cost) for each k on unscaled zero-filled readings."""
    points = feature_points(load_readings(spark, readings_path, spread=True))
    rows = kmeans_cost_sweep(points, "features", ks, seed)
    return spark.createDataFrame(rows, "k int, cost double")


def weather_kmeans_cost_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_sweep(spark, f"{data_dir}/weather_readings.parquet")


def weather_silhouette_sweep(spark: SparkSession, data_dir: str, ks=range(2, 15), seed: int = 1) -> DataFrame:
    """(k, silhouette) for each k on scaled readings."""
    scaled = scaled_points(load_readings(spark, f"{data_dir}/weather_readings.parquet", spread=True))
    points = scaled.select(to_vector("scaled").alias("features"))
    rows = kmeans_silhouette_sweep(points, "features", ks, seed)
    return spark.createDataFrame(rows, "k int, silhouette double")


def main(argv: list[str] | None = None) -> None:
    """Entry point of the submitted cost-sweep application: reads the readings file itself."""
    args = sys.argv[1:] if argv is None else argv
    if not args:
        raise SystemExit("usage: weather <readings.parquet>")
    spark = SparkSession.builder.appName("weather-kmeans-cost-sweep").getOrCreate()
    for row in cost_sweep(spark, args[0]).collect():
        print(json.dumps({"k": row["k"], "cost": row["cost"]}))


if __name__ == "__main__":
    main()
