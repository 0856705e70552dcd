"""Scaling, horizon expansion, training and forecast jobs."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.forecast import backtest, model, network, scaling
from airlake.functions import hour_start, parse_utc
from airlake.operators import series
from airlake.plans import series as series_plans
from airlake.plans.serving import archive
from airlake.session import run_dir, stored
from airlake.sinks import append_predictions
from airlake.sources import read_table

DEFAULT_AS_OF = "2026-05-01 00:00:00"


def fit_minmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaler statistics: min and max of each feature over all cities' filled hours."""
    return scaling.stats_frame(series_plans.filled_series(spark, data_dir))


def scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filled hourly features min-max scaled; a constant feature becomes 0."""
    filled = stored(series_plans.filled_series(spark, data_dir), "series")
    stats = scaling.MinMaxStats.fit(filled)
    return scaling.scale(filled, stats).select("city_name", "hour", *schemas.FEATURES)


def unscale_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled AQI and its inverse, which gives back the filled hourly AQI."""
    filled = stored(series_plans.filled_series(spark, data_dir), "series")
    stats = scaling.MinMaxStats.fit(filled)
    scaled = filled.select("city_name", "hour",
                           stats.scale_col(schemas.TARGET).alias("scaled_aqi"))
    return scaling.unscale(scaled, stats, "scaled_aqi", out="aqi")


def last_hourly_means(spark: SparkSession, data_dir: str, n: int = schemas.HORIZON_HOURS) -> DataFrame:
    """Per city, the mean AQI of its last ``n`` hours that have one, oldest first."""
    rows = archive(spark, data_dir).select(
        "city_name", "aqi", parse_utc("fetch_timestamp").alias("timestamp"))
    hourly = (rows.where(F.col("city_name").isNotNull() & F.col("timestamp").isNotNull()
                         & F.col("aqi").isNotNull())
              .groupBy("city_name", hour_start("timestamp").alias("hour"))
              .agg(F.avg("aqi").alias("mean")))
    newest = Window.partitionBy("city_name").orderBy(F.col("hour").desc())
    last = hourly.withColumn("_rn", F.row_number().over(newest)).where(F.col("_rn") <= n)
    packed = last.groupBy("city_name").agg(
        F.sort_array(F.collect_list(F.struct("hour", "mean"))).alias("_s"))
    return (packed.where(F.size("_s") == n)
            .select(F.col("city_name").alias("city"),
                    F.transform("_s", lambda s: s.getField("mean")).alias("values")))


def expand_horizon(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Six hourly prediction rows per city after ``as_of``, with whole-number AQI.

    The six values per city stand in for model output: the mean AQI of the
    city's last six hours that have one.
    """
    return scaling.expand_horizon(last_hourly_means(spark, data_dir), as_of)


_STATS_CTE = series_plans._FILLED_CTE + ",\nst AS (\n  SELECT " + ",\n         ".join(
    f"min({f}) AS {f}_lo, CASE WHEN max({f}) - min({f}) = 0 THEN 1.0 "
    f"ELSE max({f}) - min({f}) END AS {f}_r" for f in schemas.FEATURES) + "\n  FROM f)"

FIT_MINMAX_SQL = "WITH" + series_plans._FILLED_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, min({f}) AS min_value, max({f}) AS max_value FROM f"
    for f in schemas.FEATURES)

SCALE_FEATURES_SQL = "WITH" + _STATS_CTE + "\nSELECT city_name, hour, " + ", ".join(
    f"({f} - {f}_lo) / {f}_r AS {f}" for f in schemas.FEATURES) + "\nFROM f, st"

UNSCALE_FORECAST_SQL = "WITH" + _STATS_CTE + """
SELECT city_name, hour, (aqi - aqi_lo) / aqi_r AS scaled_aqi,
       ((aqi - aqi_lo) / aqi_r) * aqi_r + aqi_lo AS aqi
FROM f, st"""

EXPAND_HORIZON_SQL = """
WITH h AS (
  SELECT city_name, date_trunc('hour', TRY_CAST(fetch_timestamp AS TIMESTAMP)) AS hour,
         avg(aqi) AS mean
  FROM reading_archive
  WHERE city_name IS NOT NULL AND TRY_CAST(fetch_timestamp AS TIMESTAMP) IS NOT NULL
    AND aqi IS NOT NULL
  GROUP BY 1, 2),
k AS (
  SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY hour DESC) AS rn,
         count(*) OVER (PARTITION BY city_name) AS n
  FROM h)
SELECT city_name AS city, CAST(7 - rn AS INTEGER) AS step,
       TIMESTAMP '2026-05-01 00:00:00' + (7 - rn) * INTERVAL 1 HOUR AS timestamp,
       CAST(round(mean) AS INTEGER) AS aqi
FROM k WHERE n >= 6 AND rn <= 6"""


def _model_dir(spark: SparkSession, model_dir: str | None) -> str:
    return model_dir or os.path.join(run_dir(spark, "forecaster"), "model")


def forecaster_training(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                        learners=None) -> DataFrame:
    """Train the six-hour forecaster for all cities and store it with its scaler.

    Several learner settings are fitted and the one with the lowest
    validation error is kept and saved under ``model_dir``. Returns one row
    per step: training and validation sample counts and validation MSE.
    """
    chosen = model.select(series_plans.filled_series(spark, data_dir),
                          learners or model.DEFAULT_LEARNERS)
    chosen.forecaster.save(_model_dir(spark, model_dir))
    rows = [(s, chosen.n_train, chosen.n_val, mse) for s, mse in chosen.per_step]
    return spark.createDataFrame(rows, "step int, n_train bigint, n_val bigint, val_mse double")


def select_by_validation(spark: SparkSession, data_dir: str, learners=None,
                         model_dir: str | None = None) -> DataFrame:
    """Fit the forecaster under several learner settings; report each and keep the best.

    Only the chosen model is stored. ``val_mse`` is the mean squared error
    over all validation samples and the six steps, in scaled units.
    """
    learners = learners or model.DEFAULT_LEARNERS
    if len(learners) < 2:
        raise ValueError("compare at least two learner settings")
    chosen = model.select(series_plans.filled_series(spark, data_dir), learners)
    chosen.forecaster.save(_model_dir(spark, model_dir))
    rows = [(label, mse, i == chosen.chosen) for i, (label, mse) in enumerate(chosen.per_learner)]
    return spark.createDataFrame(rows, "candidate string, val_mse double, chosen boolean")


def forecast_run(spark: SparkSession, data_dir: str, as_of=None, model_dir: str | None = None,
                 predictions_path: str | None = None) -> DataFrame:
    """Forecast the next six hourly AQI values of every eligible city and append them.

    Uses the model stored at ``model_dir`` (any path or URI that Spark reads)
    and fails if there is none; if no path is given, a model is trained from
    the archive first and stored. A city needs 24 hours of series to
    be scored. The rows are appended to the predictions table at
    ``predictions_path`` (by default a copy of the stored table in a new
    folder) with new ids and ``created_at``; nothing is written when no
    city qualifies. ``as_of`` defaults to the run's clock.
    """
    if model_dir is None:
        model_dir = _model_dir(spark, None)
        forecaster_training(spark, data_dir, model_dir)
    fitted = model.Forecaster.load(model_dir)
    as_of = as_of or datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None, microsecond=0)
    values = model.score_windows(series_plans.hourly_series(spark, data_dir), fitted)
    rows = scaling.expand_horizon(values, as_of).select("city", "step", "timestamp", "aqi")
    out = run_dir(spark, "forecast")
    rows.write.mode("overwrite").parquet(os.path.join(out, "forecast"))
    rows = spark.read.schema(rows.schema).parquet(os.path.join(out, "forecast"))
    existing = None
    if predictions_path is None:
        predictions_path = os.path.join(out, "aqi_predictions")
        existing = read_table(spark, data_dir, "aqi_predictions")
    append_predictions(rows, predictions_path, existing)
    return rows


def network_forecast(spark: SparkSession, data_dir: str, weights_path: str) -> DataFrame:
    """Score a recurrent network trained elsewhere for every city with 24 hours of readings, from its stored weights.

    Returns the six hourly AQI values of each city, unrounded.
    """
    weights = network.load_weights(spark, weights_path)
    hourly = stored(series_plans.hourly_series(spark, data_dir), "hourly")
    stats = scaling.MinMaxStats.fit(series.fill_gaps(hourly.drop("readings")))
    scored = model.scaled_windows(hourly, stats).select("city_name", F.posexplode(network.forecast(weights)("x")).alias("i", "scaled"))
    return scored.select("city_name", (F.col("i") + 1).alias("step"), stats.unscale_col(F.col("scaled")).alias("aqi"))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the forecaster over the archive week by week, and compare it with repeating the current AQI."""
    return backtest.backtest(series_plans.hourly_series(spark, data_dir))
