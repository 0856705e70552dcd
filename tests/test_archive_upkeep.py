"""Compaction keeps every row, and repair adds each missing reading once."""

from __future__ import annotations

import glob
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from airlake import schemas
from airlake.plans import maintenance
from airlake.plans.serving import archive
from airlake.sinks import archive as upkeep
from airlake.sources import read_archive
from tests import brute
from tests.conftest import MEDIUM, ODD
from tests.helpers import norm

DATA = ODD if os.path.isdir(ODD) else MEDIUM


def _counted(df):
    return Counter(repr(norm(tuple(r))) for r in df.collect())


def test_compaction_keeps_every_row(spark, tmp_path):
    small, large = str(tmp_path / "small"), str(tmp_path / "large")
    expected = _counted(archive(spark, DATA))
    assert _counted(maintenance.archive_compaction(spark, DATA, small, file_bytes=20_000)) == expected
    assert max(map(os.path.getsize, glob.glob(f"{small}/*/*.parquet"))) < 100_000
    upkeep.compact_archive(spark, small, large)
    assert _counted(read_archive(spark, large)) == expected
    cities = archive(spark, DATA).select(F.coalesce(F.nullif("city_name", F.lit("")), F.lit("none"))).distinct().count()
    assert len(glob.glob(f"{large}/*/*.parquet")) <= cities < len(glob.glob(f"{small}/*/*.parquet"))


def test_repeated_readings_are_spread_over_tasks(spark, tmp_path, monkeypatch):
    # Made-up readings that all agree: stored they take hardly any room, unpacked 400 times that of one.
    row = ("2026-04-08T00:00:00", "A", 1, 50, "pm25", None, None, None, None, {"daily": "x" * 1000})
    spark.createDataFrame([row] * 400, schemas.ARCHIVE_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "old"))
    monkeypatch.setattr(upkeep, "TASK_BYTES", 50_000)
    upkeep.compact_archive(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    files = spark.read.parquet(str(tmp_path / "new")).groupBy(F.input_file_name()).count().collect()
    assert sum(f["count"] for f in files) == 400 and max(f["count"] for f in files) <= 100


def test_names_and_empty_values_survive(spark, tmp_path):
    # Made-up rows with names that differ little, and empty lists and maps beside missing ones.
    names = ["", None, "Ås", "As", "ås", "Ås  ", "5", "a/b=c%", "Ås"]
    rows = [(None, name, i, None, "", None, None, ({}, None, {"pm25": (None,)})[i % 3], ([], None)[i % 2], {} if i % 2 else None) for i, name in enumerate(names)]
    source = spark.createDataFrame(rows + [(None,) * 10] * 3, schemas.ARCHIVE_SCHEMA)
    source.repartition(4).write.parquet(str(tmp_path / "reading_archive.parquet"))
    assert _counted(maintenance.archive_compaction(spark, str(tmp_path), str(tmp_path / "new"))) == _counted(source)


def test_a_changed_archive_is_not_replaced(spark, tmp_path, monkeypatch):
    rows = archive(spark, DATA).limit(50)
    rows.write.parquet(str(tmp_path / "old"))
    measured = upkeep._measured

    def grown(spark, path):
        found = measured(spark, path)
        late.write.mode("append").parquet(path)
        return found

    late, read = rows.limit(1).persist(), upkeep.read_archive(spark, str(tmp_path / "old"))
    monkeypatch.setattr(upkeep, "_measured", grown)
    monkeypatch.setattr(upkeep, "read_archive", lambda spark, path: read)
    with pytest.raises(RuntimeError, match="not accepted"):
        upkeep.compact_archive(spark, str(tmp_path / "old"), str(tmp_path / "new"))
    assert os.listdir(tmp_path) == ["old"]


def _missing():
    """Time, city and station of each message to add, from the definition."""
    feed = brute.table(DATA, "feed_messages")
    values = {topic: {r["value"] for r in feed if r["topic"] == topic and r["value"] is not None} for topic in schemas.TOPICS}
    held = {(r["fetch_timestamp"], r["city_name"], r["idx"]) for r in brute.table(DATA, "reading_archive")}
    found = [brute.parse(v) for v in values[schemas.REALTIME_TOPIC] - values[schemas.HISTORICAL_TOPIC]]
    keys = [(m["fetch_timestamp"], m["city_name"], m["idx"]) for m in found if m]
    return Counter(k for k in keys if k not in held)


def test_repair_adds_missing_readings_once(spark, tmp_path, monkeypatch):
    folder, write = str(tmp_path / "added"), upkeep.write_complete

    def failing(rows, path, by):
        write(rows, path, by, accept=lambda staged: False)

    monkeypatch.setattr(upkeep, "write_complete", failing)
    with pytest.raises(RuntimeError):
        maintenance.archive_repair(spark, DATA, folder)
    monkeypatch.setattr(upkeep, "write_complete", write)
    added = maintenance.archive_repair(spark, DATA, folder)
    assert Counter((r.fetch_timestamp, r.city_name, r.idx) for r in added.collect()) == _missing()
    assert added.schema.fieldNames() == list(schemas.MESSAGE_FIELDS) and all("pm25" not in r.forecast or json.loads(r.forecast["daily"]) for r in added.where("forecast is not null").collect())
    assert maintenance.archive_repair(spark, DATA, folder).count() == 0
    assert _counted(read_archive(spark, folder)) == _counted(added)


def test_repair_compares_null_keys(spark, tmp_path):
    # Made-up messages that lack a time or a city; one of them is archived already.
    values = ['{"aqi": 1}', '{"aqi": 2, "idx": 7}', '{"city_name": "A", "idx": 7}', "{}", "{broken", '{"city_name": "A", "idx": 8}']
    rows = [(topic, 0, i, None, None, v.encode()) for i, v in enumerate(values) for topic in (schemas.TOPICS if i == 5 else schemas.TOPICS[:1])]
    spark.createDataFrame([*rows, (schemas.REALTIME_TOPIC, 1, 0, None, None, values[0].encode()), (schemas.REALTIME_TOPIC, 1, 1, None, None, None)],
                          schemas.FEED_SCHEMA).write.parquet(str(tmp_path / "feed_messages.parquet"))
    spark.createDataFrame([(None, None, 7, *[None] * 7)], schemas.ARCHIVE_SCHEMA).write.parquet(str(tmp_path / "reading_archive.parquet"))
    added = maintenance.archive_repair(spark, str(tmp_path)).collect()
    assert sorted((r.city_name or "", r.idx or 0, r.aqi or 0) for r in added) == [("", 0, 1), ("A", 7, 0)]
