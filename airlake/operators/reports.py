"""Dashboard and status reports: grouped aggregates, latest values, top-k.

All groupings here aggregate partially before the shuffle (map-side
combine), so a city holding a large share of the rows costs one small
partial row per task, not one hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions import (
    aqi_band,
    hour_start,
    mean_half_away,
    mean_half_up,
    utc_date,
    utc_hour_of_day,
)


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """One row: the table's name and its total row count, NULL rows included."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"), "row_count")


def count_by_city(df: DataFrame, out: str = "records") -> DataFrame:
    """Rows per city; the NULL city is its own group."""
    return df.groupBy("city_name").agg(F.count(F.lit(1)).alias(out))


def city_status(df: DataFrame) -> DataFrame:
    """Count, whole-number mean AQI and the printed status line per city.

    The mean rounds halves away from zero and prints without a fraction;
    the line is NULL when the city or the mean is NULL.
    """
    agg = df.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("records"),
        mean_half_away(F.sum("aqi"), F.count("aqi")).alias("avg_aqi"))
    line = F.concat(F.lit("  "), F.col("city_name"), F.lit(": "), F.col("records").cast("string"),
                    F.lit(" records (avg AQI: "), F.col("avg_aqi").cast("string"), F.lit(")"))
    return agg.withColumn("line", line)


def city_summary(serving: DataFrame) -> DataFrame:
    """Per city: records, mean AQI to one decimal, max AQI, oldest and newest time.

    Reports show it by mean descending; the rows carry the result.
    """
    return serving.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("records"),
        mean_half_away(F.sum("aqi"), F.count("aqi"), 1).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.min("timestamp").alias("oldest"),
        F.max("timestamp").alias("latest"))


def document_summary(docs: DataFrame) -> DataFrame:
    """Per city over documents: count, mean AQI rounded half upward, max AQI."""
    return docs.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("count"),
        mean_half_up(F.sum("aqi"), F.count("aqi")).alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"))


def aqi_trend(serving: DataFrame) -> DataFrame:
    """Mean AQI per exact poll time and city: one point per cycle, no bucketing."""
    return serving.groupBy("timestamp", "city_name").agg(F.avg("aqi").alias("aqi"))


def hourly_aggregate(readings: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """Per city and epoch-aligned UTC hour ``[h, h+1)``: the hourly metrics row.

    Means, max and min skip NULLs; ``record_count`` counts every row,
    repeats and NULL AQIs included. Works on batch and streaming frames
    (with a watermark on ``time_col`` for the latter).
    """
    agg = readings.groupBy(F.col("city_name"), F.window(time_col, "1 hour").alias("w")).agg(
        F.avg("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.min("aqi").alias("min_aqi"),
        F.avg("pm25").alias("avg_pm25"),
        F.avg("pm10").alias("avg_pm10"),
        F.avg("temperature").alias("avg_temperature"),
        F.avg("humidity").alias("avg_humidity"),
        F.count(F.lit(1)).alias("record_count"))
    return agg.select(
        "city_name",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "avg_aqi", "max_aqi", "min_aqi", "avg_pm25", "avg_pm10",
        "avg_temperature", "avg_humidity", "record_count")


def city_comparison(hourly: DataFrame) -> DataFrame:
    """Compare cities over hourly rows: unweighted mean of hourly means, peak, totals.

    ``record_count`` is summed, never used as a weight (it counts NULL AQIs).
    """
    return hourly.groupBy("city_name").agg(
        F.avg("avg_aqi").alias("mean_hourly_aqi"),
        F.max("max_aqi").alias("peak_aqi"),
        F.sum("record_count").cast("long").alias("total_records"),
        F.count(F.lit(1)).alias("hours"))


def pm25_by_hour(serving: DataFrame) -> DataFrame:
    """Heat-map cells: mean PM2.5 and row count per city and UTC hour of day."""
    return (serving.where(F.col("city_name").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("city_name", utc_hour_of_day("timestamp").alias("hour"))
            .agg(F.avg("pm25").alias("avg_pm25"), F.count(F.lit(1)).alias("readings")))


def distinct_cities(df: DataFrame) -> DataFrame:
    """The distinct non-NULL cities, compared exactly."""
    return df.where(F.col("city_name").isNotNull()).select("city_name").distinct()


def latest_per_city(serving: DataFrame) -> DataFrame:
    """Each city's newest row: greatest time, ties to the greatest ``idx`` (NULL lowest).

    ``max`` over a struct ordered (timestamp, idx, ...) is an ordinary
    aggregate, so it combines map-side before the shuffle: no window, no
    sort of a whole city in one task.
    """
    best = (serving.where(F.col("city_name").isNotNull() & F.col("timestamp").isNotNull())
            .groupBy("city_name")
            .agg(F.max(F.struct("timestamp", "idx", "station_name", "aqi", "pm25")).alias("b")))
    return best.select("city_name", "b.timestamp", "b.idx", "b.station_name", "b.aqi", "b.pm25")


def latest_per_station(rows: DataFrame) -> DataFrame:
    """Every station (city, idx) with its newest metrics, by the same struct-max aggregate."""
    cols = ["timestamp", "station_name", "aqi", "pm25", "pm10", "temperature", "humidity"]
    best = (rows.where(F.col("city_name").isNotNull() & F.col("idx").isNotNull()
                       & F.col("timestamp").isNotNull())
            .groupBy("city_name", "idx")
            .agg(F.max(F.struct(*cols)).alias("b")))
    return best.select("city_name", "idx", *[F.col("b").getField(c).alias(c) for c in cols])


def aqi_gauge(store: DataFrame) -> DataFrame:
    """Current AQI and colour band per city from keyed readings.

    The newest row wins (greatest time, ties to the smallest station name);
    a NULL AQI there is reported as NULL, not replaced by an older value.
    Minimising ``(-epoch micros, station_name)`` expresses "newest, then
    smallest name" as one struct aggregate that combines map-side.
    """
    best = (store.where(F.col("timestamp").isNotNull())
            .groupBy("city_name")
            .agg(F.min(F.struct((-F.unix_micros("timestamp")).alias("k"), "station_name",
                                "timestamp", "aqi", "pm25")).alias("b")))
    return best.select("city_name", "b.timestamp", "b.station_name", "b.aqi", "b.pm25",
                       aqi_band("b.aqi").alias("band"))


def top_k(df: DataFrame, order, k: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge
    of ``k`` rows per task (TakeOrderedAndProject); only those rows are
    numbered, in one small partition.
    """
    limited = df.orderBy(*order).limit(k) if k is not None else df
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def recent_readings(serving: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest rows overall: time descending, station ascending, idx ascending."""
    order = [F.col("timestamp").desc(), F.col("station_name").asc_nulls_last(),
             F.col("idx").asc_nulls_last(), F.col("city_name").asc_nulls_last(),
             F.col("aqi").asc_nulls_last(), F.col("pm25").asc_nulls_last()]
    ranked = top_k(serving.where(F.col("timestamp").isNotNull()), order, k)
    return ranked.select("rank", "timestamp", "city_name", "station_name", "aqi", "pm25")


def city_readings(store: DataFrame, city: str, k: int = 20) -> DataFrame:
    """One city's newest ``k`` keyed readings: time descending, then station name."""
    order = [F.col("timestamp").desc(), F.col("station_name").asc()]
    ranked = top_k(store.where(F.col("city_name") == city), order, k)
    return ranked.select("rank", "timestamp", "station_name", "aqi", "pm25")


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Per city: stored predictions, earliest and latest target time."""
    return predictions.groupBy("city").agg(
        F.count(F.lit(1)).alias("count"),
        F.min("timestamp").alias("earliest"),
        F.max("timestamp").alias("latest"))


def latest_predictions(predictions: DataFrame, k: int = 6) -> DataFrame:
    """The ``k`` predictions with the latest target time over all cities and runs."""
    order = [F.col("timestamp").desc(), F.col("city").asc(), F.col("id").asc()]
    ranked = top_k(predictions, order, k)
    return ranked.select("rank", "id", "city", "aqi", "timestamp")


def station_count_approx(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per city and UTC day (HyperLogLog++).

    A sketch per group merges map-side, so the cost does not depend on
    how many readings one city-day holds; ``rsd`` 1% keeps the estimate
    well inside 5% of the exact count.
    """
    valid = rows.where(F.col("city_name").isNotNull() & F.col("idx").isNotNull()
                       & F.col("timestamp").isNotNull())
    return (valid.groupBy("city_name", utc_date("timestamp").alias("day"))
            .agg(F.approx_count_distinct("idx", rsd).cast("double").alias("stations")))


def aqi_quantiles_approx(rows: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of AQI per city, with the exact count.

    ``percentile_approx`` keeps a mergeable quantile summary per group;
    its rank error is at most ``1/accuracy`` of the count (0.01% here).
    """
    valid = rows.where(F.col("city_name").isNotNull() & F.col("aqi").isNotNull())
    return valid.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("aqi", 0.5, accuracy).cast("int").alias("p50"),
        F.percentile_approx("aqi", 0.95, accuracy).cast("int").alias("p95"))


def dominant_pollutant_share(docs: DataFrame) -> DataFrame:
    """Per city and dominant pollutant: readings and their share of the city's readings.

    The per-city total comes from a second grouping of the (small) per-pair
    counts, not from a window over the readings.
    """
    pairs = docs.groupBy("city_name", "dominentpol").agg(F.count(F.lit(1)).alias("readings"))
    totals = pairs.groupBy(F.col("city_name").alias("_city")).agg(F.sum("readings").alias("_total"))
    return (pairs.join(totals, F.col("city_name").eqNullSafe(F.col("_city")))
            .select("city_name", F.col("dominentpol").alias("dominant_pollutant"), "readings",
                    (F.col("readings") / F.col("_total")).alias("share")))


def forecast_accuracy(predictions: DataFrame, observed_hourly: DataFrame) -> DataFrame:
    """Per city: stored predictions matched to the observed mean AQI of their target hour.

    ``observed_hourly`` has one row per (city_name, hour) with ``aqi``.
    Reports matched predictions, mean absolute error, mean error (bias,
    predicted minus observed) and root mean squared error; predictions
    whose hour has no observation are counted as unmatched.
    """
    keyed = predictions.select("city", "aqi", hour_start("timestamp").alias("hour"))
    obs = observed_hourly.select(F.col("city_name").alias("city"), "hour", F.col("aqi").alias("_obs"))
    joined = keyed.join(obs, ["city", "hour"], "left")
    err = F.col("aqi") - F.col("_obs")
    return joined.groupBy("city").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.count("_obs").alias("matched"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("bias"),
        F.sqrt(F.avg(err * err)).alias("rmse"))


def station_reporting_rate(rows: DataFrame) -> DataFrame:
    """Per city, UTC day and station: the share of the city's poll cycles the station reported in.

    A poll cycle is a distinct reading time of the city that day. Both
    counts are distinct counts computed as two grouping levels (the
    distinct keys first, then their counts), so a busy city-day never sits
    in one task; the per-day cycle counts (one row per city and day) are
    joined back.
    """
    valid = (rows.where(F.col("city_name").isNotNull() & F.col("idx").isNotNull()
                        & F.col("timestamp").isNotNull())
             .select("city_name", utc_date("timestamp").alias("day"), "idx", "timestamp"))
    cycles = (valid.select("city_name", "day", "timestamp").distinct()
              .groupBy("city_name", "day").agg(F.count(F.lit(1)).alias("city_cycles")))
    reported = (valid.distinct().groupBy("city_name", "day", "idx")
                .agg(F.count(F.lit(1)).alias("cycles_reported")))
    return (reported.join(cycles, ["city_name", "day"])
            .withColumn("rate", F.col("cycles_reported") / F.col("city_cycles")))


def unhealthy_hours(hourly: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Per city and UTC day: hours whose mean AQI is at or above ``threshold`` (the red band).

    Reports the number of such hours, the hours with a mean at all, and the
    day's worst hourly mean.
    """
    return (hourly.where(F.col("avg_aqi").isNotNull())
            .groupBy("city_name", utc_date("window_start").alias("day"))
            .agg(F.sum((F.col("avg_aqi") >= threshold).cast("int")).cast("long").alias("unhealthy_hours"),
                 F.count(F.lit(1)).alias("hours"),
                 F.max("avg_aqi").alias("worst_avg_aqi")))


def preview(df: DataFrame, k: int = 5) -> DataFrame:
    """Any ``k`` rows of ``df``, in no defined order, for a quick look; the scan stops early."""
    return df.limit(k)
