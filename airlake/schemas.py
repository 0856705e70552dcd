"""Schemas of the message, the stored tables and the forecast features."""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names the poller publishes to.
REALTIME_TOPIC = "air-quality-realtime"
HISTORICAL_TOPIC = "air-quality-historical"
TOPICS = (REALTIME_TOPIC, HISTORICAL_TOPIC)

# Measurement codes of the message's ``iaqi`` map and the column each becomes.
MEASUREMENT_COLUMNS = {
    "pm25": "pm25",
    "pm10": "pm10",
    "o3": "ozone",
    "no2": "no2",
    "so2": "so2",
    "co": "co",
    "t": "temperature",
    "h": "humidity",
    "p": "pressure",
    "w": "wind_speed",
}

# The forecaster's eleven input features, in their fixed order; aqi is the target.
FEATURES = ("aqi", "pm25", "pm10", "ozone", "no2", "so2", "co",
            "temperature", "humidity", "pressure", "wind_speed")
TARGET = "aqi"
WINDOW_HOURS = 24
HORIZON_HOURS = 6

# Keys a station-detail payload must hold to become a message (a NULL value passes).
REQUIRED_DETAIL_KEYS = ("aqi", "city.name", "city.geo", "time.s", "time.tz", "time.v", "time.iso")

CITY_TYPE = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("geo", T.ArrayType(T.DoubleType())),
    T.StructField("url", T.StringType()),
    T.StructField("location", T.StringType()),
])
TIME_TYPE = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("tz", T.StringType()),
    T.StructField("v", T.LongType()),
    T.StructField("iso", T.StringType()),
])
IAQI_TYPE = T.MapType(T.StringType(), T.StructType([T.StructField("v", T.DoubleType())]))
ATTRIBUTIONS_TYPE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
]))

# Full message: the topic value and the archive row.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("fetch_timestamp", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("dominentpol", T.StringType()),
    T.StructField("city", CITY_TYPE),
    T.StructField("time", TIME_TYPE),
    T.StructField("iaqi", IAQI_TYPE),
    T.StructField("attributions", ATTRIBUTIONS_TYPE),
    T.StructField("forecast", T.MapType(T.StringType(), T.StringType())),
])
ARCHIVE_SCHEMA = MESSAGE_SCHEMA
# The city name inside the files of a city-partitioned archive.
EXACT_CITY = "exact_city_name"
MESSAGE_FIELDS = tuple(f.name for f in MESSAGE_SCHEMA.fields)

# Narrow message: only what the speed layer reads. Parsing fewer fields keeps
# the JSON decode cheap on the hot streaming path.
NARROW_MESSAGE_SCHEMA = T.StructType([
    MESSAGE_SCHEMA["fetch_timestamp"],
    MESSAGE_SCHEMA["city_name"],
    MESSAGE_SCHEMA["idx"],
    MESSAGE_SCHEMA["aqi"],
    MESSAGE_SCHEMA["dominentpol"],
    T.StructField("city", T.StructType([CITY_TYPE["name"], CITY_TYPE["geo"]])),
    MESSAGE_SCHEMA["iaqi"],
])

# Kafka record as a stream reader sees it.
FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Keyed speed-layer readings; key (city_name, timestamp, station_name).
READING_STORE_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("pm25", T.DoubleType()),
    T.StructField("pm10", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
])
READING_KEY = ("city_name", "timestamp", "station_name")

# Hourly speed-layer rows; key (city_name, window_start).
HOURLY_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_aqi", T.DoubleType()),
    T.StructField("max_aqi", T.IntegerType()),
    T.StructField("min_aqi", T.IntegerType()),
    T.StructField("avg_pm25", T.DoubleType()),
    T.StructField("avg_pm10", T.DoubleType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("record_count", T.LongType()),
])
HOURLY_KEY = ("city_name", "window_start")

PREDICTION_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("city", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
])

REGION_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("bounds", T.StringType()),
])

# Timestamps in CSV exports: microseconds and the UTC offset, so a file read
# back in any session zone gives the same instants.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

# Serving table: the archive flattened to 22 columns.
SERVING_SCHEMA = T.StructType([
    T.StructField("fetch_timestamp", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("dominant_pollutant", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("station_url", T.StringType()),
    T.StructField("measurement_time", T.StringType()),
    T.StructField("measurement_time_iso", T.StringType()),
    *[T.StructField(c, T.DoubleType()) for c in MEASUREMENT_COLUMNS.values()],
    T.StructField("timestamp", T.TimestampType()),
])
