"""Small daily summaries of the archive that can be merged for any range of days.

A summary holds the number of AQI values and two sketches: one of the values' distribution and one of the
stations that reported. Both have a fixed size, however many readings a day has, and merge without loss of accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake.functions import parse_utc, utc_date

#: Accuracy: ranks within about 0.3% of the number of values, station counts within about 1%.
_RANKS, _STATIONS = 1024, 14


def daily_summaries(messages: DataFrame) -> DataFrame:
    """One summary per city and UTC day: ``n``, ``aqi_sketch`` (NULL without a value) and ``station_sketch``."""
    rows = messages.select("city_name", utc_date(parse_utc("fetch_timestamp")).alias("day"), F.col("aqi").cast("long").alias("aqi"), "idx")
    return rows.dropna(subset=["city_name", "day"]).groupBy("city_name", "day").agg(
        F.count("aqi").alias("n"), F.kll_sketch_agg_bigint("aqi", _RANKS).alias("aqi_sketch"),
        F.hll_sketch_agg("idx", _STATIONS).alias("station_sketch"))


def rolling(summaries: DataFrame, days: int = 7) -> DataFrame:
    """For each summary's city and day, the last ``days`` days up to it: values, stations, median and 95th percentile of the AQI."""
    ends = summaries.select("city_name", "day")
    spread = summaries.withColumn("day", F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1)))).join(ends, ["city_name", "day"])
    merged = spread.groupBy("city_name", "day").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint(F.when(F.col("n") > 0, F.col("aqi_sketch"))).alias("aqi"),
        F.hll_sketch_estimate(F.hll_union_agg("station_sketch")).cast("double").alias("stations"))

    def rank(share: float):
        return F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("aqi", F.lit(share))).cast("int")

    return merged.select("city_name", "day", "n", "stations", rank(0.5).alias("p50"), rank(0.95).alias("p95"))
