"""Serving-table and dashboard jobs over the reading archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.functions import parse_utc
from airlake.operators import flatten
from airlake.operators import reports
from airlake.sources import read_archive, read_table, table_path

DEFAULT_CITIES = ("Norrhaven", "Sølvik")
DEFAULT_RANGE = ("2026-04-01 00:00:00", "2026-04-07 23:59:59.999999")
TREND_RANGE = ("2026-03-01 00:00:00", "2026-05-01 00:00:00")


def archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored reading archive of a data folder."""
    return read_archive(spark, table_path(data_dir, "reading_archive"))


def serving_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive as the narrow serving view the dashboard queries use."""
    return flatten.serving_view(archive(spark, data_dir))


def _in_range(spark: SparkSession, data_dir: str, start, end) -> DataFrame:
    """The serving view within ``[start, end]``, read only where the archive's times can lie in it."""
    rows = flatten.serving_view(archive(spark, data_dir), keep=("fetch_timestamp",))
    return flatten.filter_time(rows, start, end, text_column="fetch_timestamp")


def filter_cities(spark: SparkSession, data_dir: str, cities=DEFAULT_CITIES) -> DataFrame:
    """Serving rows of a chosen set of cities (exact names), repeats kept."""
    rows = flatten.filter_cities(serving_view(spark, data_dir), cities)
    return rows.select("city_name", "idx", "station_name", "aqi", "timestamp")


FILTER_CITIES_SQL = """
SELECT city_name, idx, city.name AS station_name, aqi,
       TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp
FROM reading_archive WHERE city_name IN ('Norrhaven', 'Sølvik')
"""


def filter_time(spark: SparkSession, data_dir: str, start=DEFAULT_RANGE[0],
                end=DEFAULT_RANGE[1]) -> DataFrame:
    """Serving rows whose reading time lies in the closed range ``[start, end]`` (UTC)."""
    return _in_range(spark, data_dir, start, end).select("city_name", "idx", "station_name", "aqi", "timestamp")


FILTER_TIME_SQL = """
SELECT * FROM (
  SELECT city_name, idx, city.name AS station_name, aqi,
         TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp
  FROM reading_archive)
WHERE timestamp BETWEEN TIMESTAMP '2026-04-01 00:00:00' AND TIMESTAMP '2026-04-07 23:59:59.999999'
"""


def aqi_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gauge colour band of every serving row's AQI."""
    rows = flatten.with_aqi_band(serving_view(spark, data_dir))
    return rows.select("city_name", "idx", "timestamp", "aqi", "band")


AQI_BAND_SQL = """
SELECT city_name, idx, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp, aqi,
       CASE WHEN aqi IS NULL THEN NULL WHEN aqi < 50 THEN 'green'
            WHEN aqi < 100 THEN 'yellow' ELSE 'red' END AS band
FROM reading_archive
"""


def latest_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's newest serving reading: AQI, PM2.5 and station."""
    return reports.latest_per_city(serving_view(spark, data_dir))


LATEST_PER_CITY_SQL = """
WITH s AS (
  SELECT city_name, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp, idx,
         city.name AS station_name, aqi, iaqi['pm25'].v AS pm25
  FROM reading_archive)
SELECT city_name, timestamp, idx, station_name, aqi, pm25 FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name ORDER BY timestamp DESC,
           idx DESC NULLS LAST, station_name DESC NULLS LAST, aqi DESC NULLS LAST,
           pm25 DESC NULLS LAST) AS rn
  FROM s WHERE city_name IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1
"""


def station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every station (city, idx) with its newest metrics."""
    a = archive(spark, data_dir)
    rows = flatten.flatten_serving(a).select(
        "city_name", "idx", "timestamp", "station_name", "aqi", "pm25", "pm10",
        "temperature", "humidity")
    return reports.latest_per_station(rows)


STATION_TABLE_SQL = """
WITH s AS (
  SELECT city_name, idx, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp,
         city.name AS station_name, aqi, iaqi['pm25'].v AS pm25, iaqi['pm10'].v AS pm10,
         iaqi['t'].v AS temperature, iaqi['h'].v AS humidity
  FROM reading_archive)
SELECT city_name, idx, timestamp, station_name, aqi, pm25, pm10, temperature, humidity FROM (
  SELECT *, row_number() OVER (PARTITION BY city_name, idx ORDER BY timestamp DESC,
           station_name DESC NULLS LAST, aqi DESC NULLS LAST, pm25 DESC NULLS LAST,
           pm10 DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST) AS rn
  FROM s WHERE city_name IS NOT NULL AND idx IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1
"""


def recent_readings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` newest serving readings overall, ranked."""
    return reports.recent_readings(serving_view(spark, data_dir), k)


RECENT_READINGS_SQL = """
WITH s AS (
  SELECT TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp, city_name,
         city.name AS station_name, idx, aqi, iaqi['pm25'].v AS pm25
  FROM reading_archive)
SELECT CAST(rank AS INTEGER) AS rank, timestamp, city_name, station_name, aqi, pm25 FROM (
  SELECT *, row_number() OVER (ORDER BY timestamp DESC, station_name ASC NULLS LAST,
           idx ASC NULLS LAST, city_name ASC NULLS LAST, aqi ASC NULLS LAST,
           pm25 ASC NULLS LAST) AS rank
  FROM s WHERE timestamp IS NOT NULL)
WHERE rank <= 10
"""


def count_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of serving rows per city (the NULL city is its own group)."""
    return reports.count_by_city(archive(spark, data_dir).select("city_name"))


COUNT_BY_CITY_SQL = """
SELECT city_name, count(*) AS records FROM reading_archive GROUP BY city_name
"""


def city_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: record count, whole-number mean AQI and the printed status line."""
    return reports.city_status(archive(spark, data_dir).select("city_name", "aqi"))


CITY_STATUS_SQL = """
WITH g AS (
  SELECT city_name, count(*) AS records,
         CASE WHEN count(aqi) > 0 THEN
           sign(sum(aqi)) * floor((2 * abs(sum(aqi)) + count(aqi)) / (2 * count(aqi))) END AS m
  FROM reading_archive GROUP BY city_name)
SELECT city_name, records, CAST(m AS BIGINT) AS avg_aqi,
       '  ' || city_name || ': ' || CAST(records AS VARCHAR) || ' records (avg AQI: '
         || CAST(CAST(m AS BIGINT) AS VARCHAR) || ')' AS line
FROM g
"""


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: records, mean AQI to one decimal, max AQI, oldest and newest time."""
    return reports.city_summary(serving_view(spark, data_dir))


CITY_SUMMARY_SQL = """
SELECT city_name, count(*) AS records,
       CASE WHEN count(aqi) > 0 THEN
         sign(sum(aqi)) * floor((20 * abs(sum(aqi)) + count(aqi)) / (2 * count(aqi))) / 10.0 END
         AS avg_aqi,
       max(aqi) AS max_aqi,
       min(TRY_CAST(fetch_timestamp AS TIMESTAMP)) AS oldest,
       max(TRY_CAST(fetch_timestamp AS TIMESTAMP)) AS latest
FROM reading_archive GROUP BY city_name
"""


def document_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city over the document collection: count, rounded mean and max AQI."""
    docs = flatten.flatten_documents(archive(spark, data_dir))
    return reports.document_summary(docs)


DOCUMENT_SUMMARY_SQL = """
SELECT city_name, count(*) AS count,
       CASE WHEN count(aqi) > 0 THEN
         CAST(floor((2 * sum(aqi) + count(aqi)) / (2 * count(aqi))) AS BIGINT) END AS avg_aqi,
       max(aqi) AS max_aqi
FROM reading_archive GROUP BY city_name
"""


def aqi_trend(spark: SparkSession, data_dir: str, start=TREND_RANGE[0],
              end=TREND_RANGE[1]) -> DataFrame:
    """Mean AQI per exact poll time and city within ``[start, end]``."""
    return reports.aqi_trend(_in_range(spark, data_dir, start, end))


AQI_TREND_SQL = """
SELECT timestamp, city_name, avg(aqi) AS aqi FROM (
  SELECT TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp, city_name, aqi
  FROM reading_archive)
WHERE timestamp BETWEEN TIMESTAMP '2026-03-01 00:00:00' AND TIMESTAMP '2026-05-01 00:00:00'
GROUP BY timestamp, city_name
"""


def hourly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly per-city AQI and pollutant aggregates over the whole archive."""
    speed = flatten.flatten_speed(archive(spark, data_dir))
    valid = speed.where(F.col("city_name").isNotNull() & F.col("timestamp").isNotNull())
    return reports.hourly_aggregate(valid)


HOURLY_METRICS_SQL = """
WITH s AS (
  SELECT city_name, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS ts, aqi,
         iaqi['pm25'].v AS pm25, iaqi['pm10'].v AS pm10,
         iaqi['t'].v AS temperature, iaqi['h'].v AS humidity
  FROM reading_archive)
SELECT city_name, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end,
       avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, min(aqi) AS min_aqi,
       avg(pm25) AS avg_pm25, avg(pm10) AS avg_pm10,
       avg(temperature) AS avg_temperature, avg(humidity) AS avg_humidity,
       count(*) AS record_count
FROM s WHERE city_name IS NOT NULL AND ts IS NOT NULL
GROUP BY city_name, date_trunc('hour', ts)
"""


def distinct_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cities present in the archive."""
    return reports.distinct_cities(archive(spark, data_dir).select("city_name"))


DISTINCT_CITIES_SQL = """
SELECT DISTINCT city_name FROM reading_archive WHERE city_name IS NOT NULL
"""


def pm25_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heat-map data: mean PM2.5 per city and UTC hour of day."""
    return reports.pm25_by_hour(serving_view(spark, data_dir))


PM25_BY_HOUR_SQL = """
SELECT city_name, CAST(hour(ts) AS INTEGER) AS hour, avg(pm25) AS avg_pm25, count(*) AS readings
FROM (SELECT city_name, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS ts, iaqi['pm25'].v AS pm25
      FROM reading_archive)
WHERE city_name IS NOT NULL AND ts IS NOT NULL
GROUP BY city_name, hour(ts)
"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """City, time and the eleven forecast features of every archive row, as DOUBLE.

    Fails if the stored archive lacks a column that the features come from.
    """
    missing = {"aqi", "iaqi"} - set(read_table(spark, data_dir, "reading_archive").columns)
    if missing:
        raise ValueError(f"the archive has no column {', '.join(sorted(missing))}")
    rows = flatten.feature_rows(archive(spark, data_dir))
    return flatten.select_features(rows, keep=("city_name", "timestamp"))


SELECT_FEATURES_SQL = """
SELECT city_name, TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp,
       CAST(aqi AS DOUBLE) AS aqi, iaqi['pm25'].v AS pm25, iaqi['pm10'].v AS pm10,
       iaqi['o3'].v AS ozone, iaqi['no2'].v AS no2, iaqi['so2'].v AS so2, iaqi['co'].v AS co,
       iaqi['t'].v AS temperature, iaqi['h'].v AS humidity, iaqi['p'].v AS pressure,
       iaqi['w'].v AS wind_speed
FROM reading_archive
"""


def station_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct reporting stations per city and UTC day."""
    rows = archive(spark, data_dir).select(
        "city_name", "idx", parse_utc("fetch_timestamp").alias("timestamp"))
    return reports.station_count_approx(rows)


def aqi_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of AQI per city, with the exact count."""
    return reports.aqi_quantiles_approx(archive(spark, data_dir).select("city_name", "aqi"))


def dominant_pollutant_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city: how often each pollutant is the dominant one, as counts and shares."""
    return reports.dominant_pollutant_share(archive(spark, data_dir).select("city_name", "dominentpol"))


DOMINANT_POLLUTANT_SHARE_SQL = """
SELECT city_name, dominentpol AS dominant_pollutant, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY city_name) AS share
FROM reading_archive GROUP BY city_name, dominentpol"""


def station_reporting_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per city, UTC day and station: share of the city's poll cycles with a reading from it."""
    rows = archive(spark, data_dir).select(
        "city_name", "idx", parse_utc("fetch_timestamp").alias("timestamp"))
    return reports.station_reporting_rate(rows)


STATION_REPORTING_RATE_SQL = """
WITH v AS (
  SELECT DISTINCT city_name, CAST(TRY_CAST(fetch_timestamp AS TIMESTAMP) AS DATE) AS day, idx,
         TRY_CAST(fetch_timestamp AS TIMESTAMP) AS ts
  FROM reading_archive
  WHERE city_name IS NOT NULL AND idx IS NOT NULL AND TRY_CAST(fetch_timestamp AS TIMESTAMP) IS NOT NULL),
c AS (SELECT city_name, day, count(DISTINCT ts) AS city_cycles FROM v GROUP BY city_name, day),
r AS (SELECT city_name, day, idx, count(*) AS cycles_reported FROM v GROUP BY city_name, day, idx)
SELECT r.city_name, r.day, r.idx, r.cycles_reported, c.city_cycles,
       r.cycles_reported / c.city_cycles AS rate
FROM r JOIN c ON r.city_name = c.city_name AND r.day = c.day"""
