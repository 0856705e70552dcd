"""Hourly series preparation against small examples and independent pandas code."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.forecast.scaling import MinMaxStats, scale, unscale
from airlake.operators import ordering, series

H0 = dt.datetime(2026, 4, 1, 0, 0)


def _hours(spark, city_lengths, features=("aqi",)):
    rows = []
    for city, n in city_lengths.items():
        for i in range(n):
            rows.append((city, H0 + dt.timedelta(hours=i), *[float(i) for _ in features]))
    cols = ", ".join(f"{f} double" for f in features)
    return spark.createDataFrame(rows, f"city_name string, hour timestamp, {cols}")


def test_fill_gaps_example(spark):
    df = spark.createDataFrame(
        [("a", H0 + dt.timedelta(hours=i), v, None) for i, v in enumerate([None, 2.0, None, 5.0, None])],
        "city_name string, hour timestamp, x double, y double")
    got = series.fill_gaps(df, ("x", "y")).orderBy("hour").collect()
    assert [r.x for r in got] == [2.0, 2.0, 2.0, 5.0, 5.0]
    assert [r.y for r in got] == [0.0] * 5


def test_fill_gaps_matches_pandas(spark):
    rnd = random.Random(3)
    rows = []
    for city in ["a", "b", "c"]:
        for i in range(60):
            rows.append((city, H0 + dt.timedelta(hours=i),
                         None if rnd.random() < 0.5 else float(rnd.randint(0, 9)),
                         float("nan") if rnd.random() < 0.2 else float(i)))
    df = spark.createDataFrame(rows, "city_name string, hour timestamp, x double, y double")
    got = series.fill_gaps(df, ("x", "y")).toPandas().sort_values(["city_name", "hour"])
    pdf = pd.DataFrame(rows, columns=["city_name", "hour", "x", "y"]).sort_values(["city_name", "hour"])
    filled = pdf.groupby("city_name")[["x", "y"]].transform(lambda s: s.ffill().bfill()).fillna(0.0)
    assert got["x"].tolist() == filled["x"].tolist()
    assert got["y"].tolist() == filled["y"].tolist()


def test_make_sequences_counts_and_content(spark):
    df = _hours(spark, {"p": 29, "q": 30, "r": 31, "s": 40}, schemas.FEATURES)
    samples = series.make_sequences(df)
    counts = {r.city_name: r["count"] for r in samples.groupBy("city_name").count().collect()}
    assert counts == {"r": 1, "s": 10}
    kept = series.make_sequences(df, drop_last=False)
    assert {r.city_name: r["count"] for r in kept.groupBy("city_name").count().collect()} == {
        "q": 1, "r": 2, "s": 11}
    first = samples.where("city_name = 's'").orderBy("start_hour").first()
    assert len(first.x) == 24 and all(len(row) == 11 for row in first.x)
    assert first.x[0][0] == 0.0 and first.x[23][0] == 23.0
    assert first.y == [24.0, 25.0, 26.0, 27.0, 28.0, 29.0]


def test_split_ordered_eleven_samples(spark):
    rows = [("a", H0 + dt.timedelta(hours=i)) for i in range(6)] + \
           [("b", H0 + dt.timedelta(hours=i)) for i in range(5)]
    df = spark.createDataFrame(rows, "city_name string, start_hour timestamp")
    got = series.split_ordered(df).orderBy("position").collect()
    assert [r.split for r in got].count("train") == 8
    assert [r.city_name for r in got if r.split == "validation"] == ["b", "b", "b"]
    assert [r.position for r in got] == list(range(1, 12))
    assert series.validation_count(15) == 3 and series.validation_count(11) == 3


def test_recent_window_needs_full_length(spark):
    df = _hours(spark, {"short": 23, "long": 30})
    got = series.recent_window(df).orderBy("position").collect()
    assert {r.city_name for r in got} == {"long"}
    assert [r.position for r in got] == list(range(1, 25))
    assert got[0].aqi == 6.0 and got[-1].aqi == 29.0


def test_keep_eligible_fails_when_none_qualifies(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "city_name string, v int")
    assert sorted(r.v for r in series.keep_eligible(df, 2).collect()) == [1, 2]
    with pytest.raises(series.NoEligibleCityError):
        series.keep_eligible(df, 3)


def test_pick_by_seed_reaches_every_key(spark):
    keys = spark.createDataFrame([("c",), ("a",), ("b",)], "city_name string")
    picks = [series.pick_by_seed(keys, s).first().city_name for s in range(6)]
    assert picks == ["a", "b", "c", "a", "b", "c"]


def test_resample_hourly_fills_the_grid(spark):
    rows = [("a", dt.datetime(2026, 4, 1, 0, 5), 10.0), ("a", dt.datetime(2026, 4, 1, 0, 50), 20.0),
            ("a", dt.datetime(2026, 4, 1, 3, 0), None), ("b", dt.datetime(2026, 4, 1, 1, 0), 5.0),
            (None, dt.datetime(2026, 4, 1, 1, 0), 1.0), ("a", None, 99.0)]
    df = spark.createDataFrame(rows, "city_name string, timestamp timestamp, aqi double")
    got = series.resample_hourly(df, ("aqi",)).orderBy("city_name", "hour").collect()
    assert [(r.city_name, r.hour.hour, r.aqi, r.readings) for r in got] == [
        ("a", 0, 15.0, 2), ("a", 1, None, 0), ("a", 2, None, 0), ("a", 3, None, 1), ("b", 1, 5.0, 1)]


def test_scaling_and_inverse(spark):
    fit = spark.createDataFrame([(10.0, 1.0), (30.0, 1.0)], "aqi double, p double")
    stats = MinMaxStats.fit(fit, ("aqi", "p"))
    data = spark.createDataFrame([(10.0, 1.0), (20.0, 1.0), (40.0, 1.0)], "aqi double, p double")
    scaled = scale(data, stats).collect()
    assert [r.aqi for r in scaled] == [0.0, 0.5, 1.5] and [r.p for r in scaled] == [0.0] * 3
    back = unscale(scale(data, stats), stats, "aqi").collect()
    assert [r.aqi for r in back] == [10.0, 20.0, 40.0]


def test_number_rows_matches_sorting_under_skew(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        city = "hot" if i % 3 else rnd.choice(["a", "b", "c", None])
        ts = None if rnd.random() < 0.05 else H0 + dt.timedelta(minutes=5 * rnd.randint(0, 50))
        idx = None if rnd.random() < 0.05 else rnd.randint(0, 20)
        rows.append((city, ts, idx, rnd.randint(0, 3)))
    rows += rows[:50]  # exact repeats
    df = spark.createDataFrame(rows, "city_name string, timestamp timestamp, idx int, aqi int")
    got = ordering.number_rows(df, ["timestamp", "idx"], group="city_name", num_partitions=7)
    out = got.collect()
    assert len(out) == len(rows)
    pdf = pd.DataFrame([r.asDict() for r in out])
    for city, g in pdf.groupby("city_name", dropna=False):
        assert sorted(g["position"]) == list(range(1, len(g) + 1))
        ordered = g.sort_values("position")
        key = list(zip(ordered["timestamp"].fillna(pd.Timestamp.max),
                       ordered["idx"].fillna(10 ** 9), ordered["aqi"]))
        assert key == sorted(key)
    flat = ordering.number_rows(df.select("aqi"), ["aqi"], num_partitions=5)
    assert sorted(r.position for r in flat.collect()) == list(range(1, len(rows) + 1))
    assert got.where(F.col("position").isNull()).count() == 0
