"""Approximate reports against exact counts, and the shape of the model jobs' outputs."""

from __future__ import annotations

import collections
import datetime as dt
import os

from airlake.plans import forecast, serving, sync
from tests import brute
from tests.conftest import MEDIUM, ODD, SMALL


def _archive(data_dir):
    return brute.table(data_dir, "reading_archive")


def test_station_count_within_five_percent(spark):
    for data_dir in [d for d in (MEDIUM, ODD) if os.path.isdir(d)]:
        exact = collections.defaultdict(set)
        for r in _archive(data_dir):
            t = brute.utc(r["fetch_timestamp"])
            if r["city_name"] is not None and r["idx"] is not None and t is not None:
                exact[(r["city_name"], t.date())].add(r["idx"])
        got = {(r.city_name, r.day): r.stations for r in serving.station_count_approx(spark, data_dir).collect()}
        assert got.keys() == exact.keys()
        assert all(abs(got[k] - len(v)) <= 0.05 * len(v) for k, v in exact.items())


def test_quantiles_within_one_percent_of_rank(spark):
    for data_dir in [d for d in (MEDIUM, ODD) if os.path.isdir(d)]:
        values = collections.defaultdict(list)
        for r in _archive(data_dir):
            if r["city_name"] is not None and r["aqi"] is not None:
                values[r["city_name"]].append(r["aqi"])
        got = {r.city_name: r for r in serving.aqi_quantiles_approx(spark, data_dir).collect()}
        assert got.keys() == values.keys()
        for city, vs in values.items():
            vs.sort()
            n = len(vs)
            assert got[city].n == n
            for q, v in ((0.5, got[city].p50), (0.95, got[city].p95)):
                ranks = [i + 1 for i, x in enumerate(vs) if x == v]
                assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_archive_inventory_counts_files(spark, tmp_path):
    from airlake.sources import read_archive, table_path

    path = str(tmp_path / "archive")
    read_archive(spark, table_path(SMALL, "reading_archive")).repartition(2).write.partitionBy(
        "city_name").parquet(path)
    got = {r.city_name: (r.files, r.bytes) for r in sync.archive_inventory(spark, SMALL, path).collect()}
    import glob
    import os
    for city, (files, size) in got.items():
        folder = os.path.join(path, f"city_name={city if city is not None else '__HIVE_DEFAULT_PARTITION__'}")
        parts = glob.glob(os.path.join(folder, "*.parquet"))
        if parts:
            assert files == len(parts) and size == sum(os.path.getsize(p) for p in parts)
    assert sum(f for f, _ in got.values()) >= len(got) > 1


def test_model_jobs_report_and_store(spark, tmp_path):
    steps = forecast.forecaster_training(spark, SMALL, str(tmp_path / "m")).orderBy("step").collect()
    assert [r.step for r in steps] == [1, 2, 3, 4, 5, 6]
    assert len({(r.n_train, r.n_val) for r in steps}) == 1 and steps[0].n_val > 0
    assert all(r.val_mse is not None and r.val_mse >= 0 for r in steps)
    picked = forecast.select_by_validation(spark, SMALL, model_dir=str(tmp_path / "s")).collect()
    assert len(picked) == 3 and sum(r.chosen for r in picked) == 1
    best = min(picked, key=lambda r: r.val_mse)
    assert next(r for r in picked if r.chosen).val_mse == best.val_mse
    import os
    assert sorted(os.listdir(tmp_path / "s")) == ["meta", "scaler"] + [f"step_{i}" for i in range(1, 7)]


def test_expand_horizon_default_base(spark):
    rows = forecast.expand_horizon(spark, SMALL).collect()
    assert rows and all(r.timestamp.replace(tzinfo=None) - dt.datetime(2026, 5, 1)
                        == dt.timedelta(hours=r.step) for r in rows)
