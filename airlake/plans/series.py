"""Forecast input preparation jobs: hourly series, gap filling, samples, splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import parse_utc
from airlake.operators import flatten, ordering, series
from airlake.plans.serving import archive


def feature_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows as (city_name, timestamp, eleven features)."""
    return flatten.feature_rows(archive(spark, data_dir))


def hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city one row per UTC hour, first to last hour, with feature means."""
    return series.resample_hourly(feature_readings(spark, data_dir))


def filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series with gaps filled forward, backward, then with 0."""
    return series.fill_gaps(hourly_series(spark, data_dir).drop("readings"))


def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per city and UTC hour with feature means; empty hours present as NULL."""
    return hourly_series(spark, data_dir)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly series with missing features filled per city: forward, backward, zero."""
    return filled_series(spark, data_dir)


def make_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stride-one samples per city: 24 hours of 11 features and the next 6 AQI values."""
    return series.make_sequences(filled_series(spark, data_dir))


def recent_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last 24 hours of each city's (unfilled) series, position 1 = oldest."""
    window = series.recent_window(hourly_series(spark, data_dir))
    return window.select("city_name", "position", "hour", *schemas.FEATURES)


def split_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unshuffled train/validation split of all samples in (city, start hour) order."""
    samples = make_sequences(spark, data_dir).select("city_name", "start_hour")
    return series.split_ordered(samples).select("city_name", "start_hour", "position", "split")


def keep_eligible(spark: SparkSession, data_dir: str, min_rows: int = 24) -> DataFrame:
    """Readings of cities having at least ``min_rows`` valid rows; fails if none."""
    rows = archive(spark, data_dir).select(
        "city_name", parse_utc("fetch_timestamp").alias("timestamp"), "idx", "aqi")
    return series.keep_eligible(series.valid_readings(rows), min_rows)


def sample_city(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """One eligible city chosen by ``seed``, with its last 24 hours of AQI and PM2.5."""
    hourly = hourly_series(spark, data_dir)
    eligible = series.eligible_keys(hourly, schemas.WINDOW_HOURS)
    if not eligible.take(1):
        raise series.NoEligibleCityError("no city has 24 hours of readings")
    chosen = series.pick_by_seed(eligible, seed)
    window = series.recent_window(hourly.join(chosen, "city_name", "left_semi"))
    return window.select("city_name", "position", "hour", "aqi", "pm25")


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings numbered per city in (time, idx) order, NULLs last."""
    rows = archive(spark, data_dir).where(F.col("city_name").isNotNull()).select(
        "city_name", parse_utc("fetch_timestamp").alias("timestamp"), "idx", "aqi")
    numbered = ordering.number_rows(rows, ["timestamp", "idx"], group="city_name")
    return numbered.select("city_name", "position", "timestamp", "idx", "aqi")


_READINGS_CTE = """
r AS (
  SELECT city_name, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS ts, CAST(aqi AS DOUBLE) AS aqi,
         iaqi['pm25'].v AS pm25, iaqi['pm10'].v AS pm10, iaqi['o3'].v AS ozone,
         iaqi['no2'].v AS no2, iaqi['so2'].v AS so2, iaqi['co'].v AS co,
         iaqi['t'].v AS temperature, iaqi['h'].v AS humidity, iaqi['p'].v AS pressure,
         iaqi['w'].v AS wind_speed
  FROM reading_archive WHERE city_name IS NOT NULL),
h AS (
  SELECT city_name, date_trunc('hour', ts) AS hour, avg(aqi) AS aqi, avg(pm25) AS pm25,
         avg(pm10) AS pm10, avg(ozone) AS ozone, avg(no2) AS no2, avg(so2) AS so2, avg(co) AS co,
         avg(temperature) AS temperature, avg(humidity) AS humidity, avg(pressure) AS pressure,
         avg(wind_speed) AS wind_speed, count(*) AS readings
  FROM r WHERE ts IS NOT NULL GROUP BY city_name, date_trunc('hour', ts)),
g AS (
  SELECT city_name, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour
  FROM h GROUP BY city_name),
s AS (
  SELECT g.city_name, g.hour, h.aqi, h.pm25, h.pm10, h.ozone, h.no2, h.so2, h.co,
         h.temperature, h.humidity, h.pressure, h.wind_speed,
         coalesce(h.readings, 0) AS readings
  FROM g LEFT JOIN h ON g.city_name = h.city_name AND g.hour = h.hour)"""

_FILL = ",\n".join(
    f"  coalesce(last_value({f} IGNORE NULLS) OVER (PARTITION BY city_name ORDER BY hour "
    f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), first_value({f} IGNORE NULLS) OVER "
    f"(PARTITION BY city_name ORDER BY hour ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), "
    f"0.0) AS {f}" for f in schemas.FEATURES)

_FILLED_CTE = _READINGS_CTE + f""",
f AS (
  SELECT city_name, hour,
{_FILL}
  FROM s)"""

RESAMPLE_HOURLY_SQL = "WITH" + _READINGS_CTE + "\nSELECT * FROM s"

FILL_GAPS_SQL = "WITH" + _FILLED_CTE + "\nSELECT * FROM f"

_FEATURE_LIST = ", ".join(schemas.FEATURES)

MAKE_SEQUENCES_SQL = "WITH" + _FILLED_CTE + f"""
SELECT city_name, start_hour, x, y FROM (
  SELECT city_name, hour AS start_hour,
         list([{_FEATURE_LIST}]) OVER (PARTITION BY city_name ORDER BY hour
              ROWS BETWEEN CURRENT ROW AND 23 FOLLOWING) AS x,
         list(aqi) OVER (PARTITION BY city_name ORDER BY hour
              ROWS BETWEEN 24 FOLLOWING AND 29 FOLLOWING) AS y,
         lead(hour, 30) OVER (PARTITION BY city_name ORDER BY hour) AS last_needed
  FROM f)
WHERE last_needed IS NOT NULL"""

RECENT_WINDOW_SQL = "WITH" + _READINGS_CTE + f""",
k AS (
  SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY hour DESC) AS rn,
         count(*) OVER (PARTITION BY city_name) AS n
  FROM s)
SELECT city_name, CAST(25 - rn AS INTEGER) AS position, hour, {_FEATURE_LIST}
FROM k WHERE n >= 24 AND rn <= 24"""

SPLIT_ORDERED_SQL = "WITH" + _READINGS_CTE + """,
c AS (SELECT city_name, count(*) AS n FROM s GROUP BY city_name),
smp AS (
  SELECT s.city_name, s.hour AS start_hour,
         row_number() OVER (PARTITION BY s.city_name ORDER BY s.hour) AS i, c.n
  FROM s JOIN c ON s.city_name = c.city_name),
kept AS (SELECT city_name, start_hour FROM smp WHERE i <= n - 30),
num AS (
  SELECT city_name, start_hour,
         row_number() OVER (ORDER BY city_name, start_hour) AS position,
         count(*) OVER () AS total
  FROM kept)
SELECT city_name, start_hour, position,
       CASE WHEN position > total - ((total + 4) // 5) THEN 'validation' ELSE 'train' END AS split
FROM num"""

KEEP_ELIGIBLE_SQL = """
WITH r AS (
  SELECT city_name, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp, idx, aqi
  FROM reading_archive),
v AS (SELECT * FROM r WHERE city_name IS NOT NULL AND timestamp IS NOT NULL),
e AS (SELECT city_name FROM v GROUP BY city_name HAVING count(*) >= 24)
SELECT city_name, timestamp, idx, aqi FROM v WHERE city_name IN (SELECT city_name FROM e)"""

SAMPLE_CITY_SQL = "WITH" + _READINGS_CTE + """,
e AS (
  SELECT city_name, row_number() OVER (ORDER BY city_name) - 1 AS pos, count(*) OVER () AS n
  FROM (SELECT city_name FROM s GROUP BY city_name HAVING count(*) >= 24)),
pick AS (SELECT city_name FROM e WHERE pos = 0 % n),
k AS (
  SELECT s.*, row_number() OVER (PARTITION BY s.city_name ORDER BY hour DESC) AS rn
  FROM s WHERE city_name IN (SELECT city_name FROM pick))
SELECT city_name, CAST(25 - rn AS INTEGER) AS position, hour, aqi, pm25 FROM k WHERE rn <= 24"""

SORT_SERIES_SQL = """
WITH r AS (
  SELECT city_name, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp, idx, aqi
  FROM reading_archive WHERE city_name IS NOT NULL)
SELECT city_name,
       row_number() OVER (PARTITION BY city_name ORDER BY timestamp ASC NULLS LAST,
                          idx ASC NULLS LAST, aqi ASC NULLS LAST) AS position,
       timestamp, idx, aqi
FROM r"""
