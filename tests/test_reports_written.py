"""Totals that the exports and the status report write, and checks of what they are given."""

import os

import pytest
from pyspark.sql import functions as F

from airlake.functions import parse_utc
from airlake.plans import forecast, serving
from tests.conftest import SMALL


def test_features_need_their_columns(spark, tmp_path):
    spark.read.parquet(os.path.join(SMALL, "reading_archive.parquet")).drop("aqi").write.parquet(str(tmp_path / "reading_archive.parquet"))
    with pytest.raises(ValueError, match="aqi"):
        serving.select_features(spark, str(tmp_path))


def test_a_forecast_needs_the_model_it_is_given(spark, tmp_path):
    with pytest.raises(Exception):
        forecast.forecast_run(spark, SMALL, model_dir=f"file://{tmp_path}/none")


def test_a_time_or_a_date_alone_is_no_instant(spark):
    df = spark.createDataFrame([("10:00:00",), ("2026-04-20",), ("2026-04-20T10:00:00",)], "s string")
    assert [r[0] for r in df.select(F.isnotnull(parse_utc("s"))).collect()] == [False, False, True]
