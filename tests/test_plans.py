"""Physical plans: pruning, pushdown, partition pruning, JVM-only evaluation."""

from __future__ import annotations

import pytest

from airlake.operators import flatten
from airlake.plans import serving, series
from airlake.sources import read_archive, table_path
from tests.conftest import SMALL


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_scan_reads_only_needed_columns(spark):
    text = _formatted(serving.hourly_metrics(spark, SMALL))
    schema = [line for line in text.splitlines() if line.strip().startswith("ReadSchema")]
    assert schema and all("attributions" not in s and "forecast" not in s and "dominentpol" not in s
                          for s in schema)


def test_city_filter_is_pushed_to_the_scan(spark):
    text = _formatted(serving.filter_cities(spark, SMALL))
    assert "PushedFilters: [In(city_name" in text


def test_city_partitions_are_pruned(spark, tmp_path):
    path = str(tmp_path / "archive")
    read_archive(spark, table_path(SMALL, "reading_archive")).write.partitionBy("city_name").parquet(path)
    rows = flatten.filter_cities(read_archive(spark, path), ["Norrhaven"])
    text = _formatted(rows)
    assert "PartitionFilters: [isnotnull(city_name" in text and "Norrhaven" in text
    assert rows.count() == flatten.filter_cities(
        read_archive(spark, table_path(SMALL, "reading_archive")), ["Norrhaven"]).count()


@pytest.mark.parametrize("job", [serving.hourly_metrics, serving.city_summary, serving.latest_per_city,
                                 serving.station_table, series.make_sequences, series.sort_series,
                                 
                                 ])
def test_no_python_evaluation(spark, job):
    plan = _plan(job(spark, SMALL))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_latest_values_aggregate_before_the_shuffle(spark):
    plan = _plan(serving.latest_per_city(spark, SMALL))
    assert "Window" not in plan and "partial_max" in plan


def test_row_numbering_windows_only_the_block_table(spark):
    lines = _plan(series.sort_series(spark, SMALL)).splitlines()
    broadcast = next(i for i, line in enumerate(lines) if "BroadcastExchange" in line)
    windows = [i for i, line in enumerate(lines) if "Window [" in line]
    assert windows and all(i > broadcast for i in windows)
    assert any("BroadcastHashJoin" in line for line in lines[:broadcast])


@pytest.mark.parametrize("job", [series.resample_hourly, series.make_sequences])
def test_the_hourly_series_scans_the_archive_once(spark, job):
    assert _plan(job(spark, SMALL)).count("FileScan") == 1
