"""Message parsing and column expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import (
    aqi_band,
    hour_start,
    mean_half_away,
    mean_half_up,
    parse_utc,
    utc_date,
    utc_hour_of_day,
    utc_iso_text,
    utc_literal,
)
from airlake.operators import flatten


def _message(**over):
    # A made-up station message for the tests, not a captured one.
    base = {
        "fetch_timestamp": "2026-04-20T13:05:02.413077", "city_name": "Norrhaven", "idx": 7,
        "aqi": 85, "dominentpol": "pm25",
        "city": {"name": "Ring Road 1  ", "geo": [58.1, 14.7], "url": "u", "location": ""},
        "time": {"s": "2026-04-20 14:00:00", "tz": "+01:00", "v": 1776690000, "iso": "x"},
        "iaqi": {"pm25": {"v": 61.6}, "t": {"v": -1.5}},
        "attributions": [{"name": "a", "url": "b"}],
        "forecast": {"daily": {"pm25": [{"avg": 1}]}},
    }
    base.update(over)
    return json.dumps(base)


def _raw(spark, values):
    rows = [("t", 0, i, dt.datetime(2026, 4, 20), None,
             v.encode("utf-8") if isinstance(v, str) else v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.FEED_SCHEMA)


def test_timestamps_are_read_as_utc_in_any_session_zone(spark):
    df = spark.createDataFrame([("2026-04-20T13:05:02.413077",), ("2026-04-20T13:05:02",),
                                ("2026-03-02 late",), (None,)], "s string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = df.select(F.unix_micros(parse_utc("s")).alias("u"),
                        utc_hour_of_day(parse_utc("s")).alias("h"),
                        utc_date(parse_utc("s")).alias("d"),
                        F.unix_micros(hour_start(parse_utc("s"))).alias("hs"),
                        utc_iso_text(parse_utc("s")).alias("iso"),
                        F.unix_micros(utc_literal("2026-04-20 13:00:00")).alias("lit")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expect = int(dt.datetime(2026, 4, 20, 13, 5, 2, 413077, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert abs(got[0].u - expect) <= 1
    assert got[0].h == 13 and got[0].d == dt.date(2026, 4, 20)
    assert got[0].hs == int(dt.datetime(2026, 4, 20, 13, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[0].hs == got[0].lit
    assert got[0].iso == "2026-04-20T13:05:02.413077" and got[1].iso == "2026-04-20T13:05:02"
    assert got[2].u is None and got[3].u is None


def test_band_and_rounding(spark):
    df = spark.createDataFrame([(None,), (0,), (49,), (50,), (99,), (100,), (500,)], "aqi int")
    assert [r.b for r in df.select(aqi_band("aqi").alias("b")).collect()] == [
        None, "green", "green", "yellow", "yellow", "red", "red"]
    sums = spark.createDataFrame([(1703, 20), (1565, 10), (-5, 2), (7, 0), (3, 2)], "s long, c long")
    got = sums.select(mean_half_away("s", "c", 1).alias("one"), mean_half_away("s", "c").alias("zero"),
                      mean_half_up("s", "c").alias("up")).collect()
    assert [r.one for r in got] == [85.2, 156.5, -2.5, None, 1.5]
    assert [r.zero for r in got] == [85, 157, -3, None, 2]
    assert [r.up for r in got] == [85, 157, -2, None, 2]


def test_select_features_names_every_missing_column(spark):
    df = spark.createDataFrame([(1.0, 2.0, 3.0, 4.0, 5.0)], "aqi double, pm25 double, pm10 double, "
                                                            "temperature double, humidity double")
    with pytest.raises(flatten.MissingFeaturesError) as err:
        flatten.select_features(df)
    assert "ozone, no2, so2, co, pressure, wind_speed" in str(err.value)
