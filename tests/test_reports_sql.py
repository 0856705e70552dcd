"""Every job with an SQL statement of its result equals it (odd tables, else sf0.01)."""

from __future__ import annotations

import pytest

from airlake.plans import forecast, stations
from tests.conftest import data_params, duck
from tests.helpers import duck_rows, spark_rows


@pytest.mark.parametrize("data_dir", data_params())
def test_forecast_accuracy_equals_reference_sql(spark, data_dir):
    got = spark_rows(stations.provider_forecast_accuracy(spark, data_dir), 9)
    assert got and got == duck_rows(duck(data_dir), stations.PROVIDER_FORECAST_ACCURACY_SQL, 9)
