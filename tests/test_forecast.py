"""Forecaster: known-signal recovery, storage round trip, and the forecast run."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from airlake import schemas
from airlake.forecast import model, scaling
from airlake.plans import forecast as forecast_jobs
from airlake.sources import read_table
from tests.conftest import SMALL

H0 = dt.datetime(2026, 3, 1)


def _sine_series(spark, cities=("a", "b", "c"), hours=300):
    rnd = random.Random(5)
    rows = []
    for k, city in enumerate(cities):
        for i in range(hours):
            aqi = 80.0 + 30.0 * math.sin(0.3 * i + k)
            rows.append((city, H0 + dt.timedelta(hours=i), aqi,
                         *[rnd.uniform(0, 10) for _ in schemas.FEATURES[1:]]))
    cols = ", ".join(f"{f} double" for f in schemas.FEATURES)
    return spark.createDataFrame(rows, f"city_name string, hour timestamp, {cols}")


def test_recovers_a_linear_signal(spark):
    # A noiseless sinusoid is a linear recurrence, so every step is linear in the window.
    filled = _sine_series(spark)
    chosen = model.select(filled, [model.Learner("ridge(1e-6)", "ridge", {"regParam": 1e-6}),
                                   model.Learner("ridge(10)", "ridge", {"regParam": 10.0})])
    assert chosen.forecaster.learner.label == "ridge(1e-6)"
    assert chosen.n_train + chosen.n_val == 3 * (300 - 30)
    assert chosen.n_val == math.ceil(0.2 * 810)
    assert all(mse < 1e-5 for _, mse in chosen.per_step)
    assert chosen.per_learner[0][1] < chosen.per_learner[1][1]


def test_saved_model_scores_identically(spark, tmp_path):
    filled = _sine_series(spark)
    chosen = model.select(filled, [model.Learner("ridge(1e-3)", "ridge", {"regParam": 1e-3})])
    path = str(tmp_path / "model")
    chosen.forecaster.save(path)
    loaded = model.Forecaster.load(path)
    assert loaded.stats == chosen.forecaster.stats and loaded.features == schemas.FEATURES
    a = model.score_windows(filled, chosen.forecaster).orderBy("city").collect()
    b = model.score_windows(filled, loaded).orderBy("city").collect()
    assert [r.values for r in a] == [r.values for r in b]
    assert len(a) == 3 and all(len(r.values) == 6 for r in a)


def test_expand_horizon_rounds_half_away(spark):
    pred = spark.createDataFrame([("x", [156.5, 156.49, -0.5, 0.4, 99.5, 100.0])],
                                 "city string, values array<double>")
    got = scaling.expand_horizon(pred, "2026-05-01 00:00:00").orderBy("step").collect()
    assert [r.aqi for r in got] == [157, 156, -1, 0, 100, 100]
    assert [r.step for r in got] == [1, 2, 3, 4, 5, 6]
    assert got[0].timestamp.replace(tzinfo=None) == dt.datetime(2026, 5, 1, 1)


def test_forecast_run_appends_six_rows_per_city(spark, tmp_path):
    as_of = dt.datetime(2026, 5, 1, 0, 0)
    predictions = str(tmp_path / "predictions")
    existing = read_table(spark, SMALL, "aqi_predictions")
    before = existing.count()
    existing.write.parquet(predictions)
    stored = (tmp_path / "m").as_uri()
    with pytest.raises(AnalysisException):
        forecast_jobs.forecast_run(spark, SMALL, as_of=as_of, model_dir=stored, predictions_path=predictions)
    forecast_jobs.forecaster_training(spark, SMALL, stored)
    rows = forecast_jobs.forecast_run(spark, SMALL, as_of=as_of, model_dir=stored,
                                      predictions_path=predictions).collect()
    cities = {r.city for r in rows}
    assert len(rows) == 6 * len(cities) and cities
    assert all(r.aqi is not None for r in rows)
    assert {(r.timestamp.replace(tzinfo=None) - as_of) for r in rows} == {
        dt.timedelta(hours=h) for h in range(1, 7)}
    table = spark.read.parquet(predictions)
    assert table.count() == before + len(rows)
    new = table.where(F.col("created_at").isNotNull() & (F.col("id") > existing.agg(F.max("id")).first()[0]))
    assert new.count() == len(rows)


def test_select_by_validation_needs_two_settings(spark):
    with pytest.raises(ValueError):
        forecast_jobs.select_by_validation(spark, SMALL, learners=[model.DEFAULT_LEARNERS[0]])
