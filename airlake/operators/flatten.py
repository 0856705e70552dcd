"""Flat projections of the nested message: serving rows, documents, speed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import aqi_band as band_of
from airlake.functions import geo_at, measurement, parse_utc, utc_date, utc_literal


def _measurements():
    return [measurement(code).alias(name) for code, name in schemas.MEASUREMENT_COLUMNS.items()]


def _descriptive(pollutant_name: str):
    return [
        F.col("fetch_timestamp"),
        F.col("city_name"),
        F.col("idx"),
        F.col("aqi"),
        F.col("dominentpol").alias(pollutant_name),
        F.col("city.name").alias("station_name"),
        geo_at(0).alias("latitude"),
        geo_at(1).alias("longitude"),
        F.col("city.url").alias("station_url"),
        F.col("time.s").alias("measurement_time"),
        F.col("time.iso").alias("measurement_time_iso"),
    ]


def flatten_serving(messages: DataFrame) -> DataFrame:
    """The 22-column serving table: one row per message, nothing filtered.

    ``dominentpol`` becomes ``dominant_pollutant``, the coordinates are split
    (NULL when the array is short), the ten measurements are lifted out of
    ``iaqi`` and the parsed event time is appended as ``timestamp``.
    """
    return messages.select(*_descriptive("dominant_pollutant"), *_measurements(),
                           parse_utc("fetch_timestamp").alias("timestamp"))


def flatten_documents(messages: DataFrame) -> DataFrame:
    """21 document fields: the serving columns without ``timestamp``, keeping ``dominentpol``."""
    return messages.select(*_descriptive("dominentpol"), *_measurements())


def flatten_speed(messages: DataFrame, keep=()) -> DataFrame:
    """Eight speed-layer columns: time, city, station, AQI and four measurements."""
    return messages.select(
        *keep,
        parse_utc("fetch_timestamp").alias("timestamp"),
        F.col("city_name"),
        F.col("city.name").alias("station_name"),
        F.col("aqi"),
        measurement("pm25").alias("pm25"),
        measurement("pm10").alias("pm10"),
        measurement("t").alias("temperature"),
        measurement("h").alias("humidity"),
    )


def serving_view(messages: DataFrame, keep=()) -> DataFrame:
    """Light serving view for dashboard queries: only the columns they use.

    Keeping the projection small lets the Parquet scan read only
    ``fetch_timestamp``, ``city_name``, ``idx``, ``aqi``, ``city.name`` and
    the ``iaqi`` map.
    """
    return messages.select(
        "city_name", "idx", "aqi",
        F.col("city.name").alias("station_name"),
        measurement("pm25").alias("pm25"),
        parse_utc("fetch_timestamp").alias("timestamp"), *keep)


def filter_cities(df: DataFrame, cities, column: str = "city_name") -> DataFrame:
    """Rows whose city equals one of ``cities`` exactly; a NULL city never matches."""
    return df.where(F.col(column).isin(list(cities)))


def filter_time(df: DataFrame, start, end, column: str = "timestamp",
                day_column: str | None = None, text_column: str | None = None) -> DataFrame:
    """Rows with ``start <= time <= end`` (both ends included); NULL time is excluded.

    With ``day_column`` (a date partition column such as ``fetch_day``) the
    same range is also stated on the day, which prunes whole partitions
    before any file is opened. With ``text_column`` (the ISO text that the time was
    read from) it is also stated on the text's date, which the Parquet scan can check
    against each row group's statistics; a filter on the parsed time never gets there.
    """
    lo, hi = utc_literal(start), utc_literal(end)
    out = df.where(F.col(column).between(lo, hi))
    if day_column:
        out = out.where(F.col(day_column).between(utc_date(lo), utc_date(hi)))
    if text_column:
        after = F.date_add(utc_date(hi), 1).cast("string")
        out = out.where((F.col(text_column) >= utc_date(lo).cast("string")) & (F.col(text_column) < after))
    return out


class MissingFeaturesError(ValueError):
    """Raised when a frame lacks forecast feature columns."""


def select_features(df: DataFrame, features=schemas.FEATURES, keep=()) -> DataFrame:
    """Project the features in their fixed order, cast to DOUBLE.

    Fails, naming every missing feature in the given order, before any data
    is read.
    """
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise MissingFeaturesError("missing feature columns: " + ", ".join(missing))
    return df.select(*keep, *[F.col(f).cast("double").alias(f) for f in features])


def with_aqi_band(df: DataFrame, aqi: str = "aqi", out: str = "band") -> DataFrame:
    """Add the gauge colour band of the AQI."""
    return df.withColumn(out, band_of(aqi))


def feature_rows(messages: DataFrame) -> DataFrame:
    """Per message: city, event time and the eleven features as DOUBLE."""
    return messages.select(
        "city_name",
        parse_utc("fetch_timestamp").alias("timestamp"),
        F.col("aqi").cast("double").alias("aqi"),
        *[measurement(code).alias(name) for code, name in schemas.MEASUREMENT_COLUMNS.items()])
