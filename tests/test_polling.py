"""The live polling path, driven by a transport that replays captured responses."""

from __future__ import annotations

import glob
import json
import os
import time

from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import ingest
from airlake.plans import ingest as plans
from airlake.sources import read_table
from airlake.streaming import polling
from airlake.streaming.polling import (
    STATION_DETAIL_PATH,
    STATION_LIST_PATH,
    ReplayTransport,
    poll_cycle,
)
from tests import brute
from tests.conftest import MEDIUM, ODD, SMALL

API = "https://api.invalid"
TOKEN = "test-token"  # made up for the test


def test_polled_cycle_equals_replayed_capture(spark, tmp_path):
    lists = read_table(spark, SMALL, "station_lists")
    details = read_table(spark, SMALL, "station_details")
    regions = read_table(spark, SMALL, "regions")
    cycle = lists.agg(F.min("cycle_started")).first()[0]
    one_lists = lists.where(F.col("cycle_started") == cycle)
    one_details = details.where(F.col("cycle_started") == cycle)
    bounds = {r.city_name: r.bounds for r in regions.collect()}
    responses = {API + STATION_LIST_PATH.format(bounds=bounds[r.city_name], token=TOKEN):
                 (r.http_status, r.body) for r in one_lists.collect()}
    responses.update({API + STATION_DETAIL_PATH.format(uid=r.uid, token=TOKEN): (r.http_status, r.body)
                      for r in one_details.collect()})
    polled_regions = regions.join(one_lists.select("city_name"), "city_name", "left_semi")
    topics = str(tmp_path / "topics")
    got = poll_cycle(spark, polled_regions, ReplayTransport(responses), API, TOKEN,
                     cycle_started=cycle.replace(tzinfo=None), topics_path=topics,
                     rejects_path=str(tmp_path / "rejects"), pause_seconds=0.0)
    polled = {(r.city_name, r.uid): json.loads(r.message) for r in got.collect()}
    expected, rejected, abandoned = ingest.replay_cycles(one_lists, one_details)
    replayed = {(r.city_name, r.uid): json.loads(r.message) for r in expected.collect()}
    assert polled == replayed and polled
    assert spark.read.parquet(topics).count() == 2 * len(polled)
    kept = spark.read.parquet(str(tmp_path / "rejects" / "stations"))
    assert {(r.city_name, r.uid) for r in kept.collect()} == {(r.city_name, r.uid) for r in rejected.collect()}
    assert spark.read.parquet(str(tmp_path / "rejects" / "lists")).count() == abandoned.count()


def _capture(spark):
    """Regions and API responses of the first captured cycle, for two cities."""
    lists, details, regions = (read_table(spark, SMALL, t) for t in ("station_lists", "station_details", "regions"))
    cycle = lists.agg(F.min("cycle_started")).first()[0]
    one_lists = lists.where(F.col("cycle_started") == cycle).orderBy("requested_at").limit(2).persist()
    bounds = {r.city_name: r.bounds for r in regions.collect()}
    responses = {API + STATION_LIST_PATH.format(bounds=bounds[r.city_name], token=TOKEN): (r.http_status, r.body) for r in one_lists.collect()}
    responses |= {API + STATION_DETAIL_PATH.format(uid=r.uid, token=TOKEN): (r.http_status, r.body)
                  for r in details.where(F.col("cycle_started") == cycle).collect()}
    return regions.join(one_lists.select("city_name"), "city_name", "left_semi"), responses


def _until(query, done, seconds=90):
    deadline = time.time() + seconds
    try:
        while time.time() < deadline and not done():
            assert query.isActive, query.exception()
            time.sleep(0.5)
    finally:
        query.stop()
    assert done()


def test_the_stream_goes_on_after_failed_cycles_and_restarts(spark, tmp_path, monkeypatch):
    regions, responses = _capture(spark)
    monkeypatch.setattr(polling, "RETRY_SECONDS", 1)
    monkeypatch.setattr(polling, "WAIT_SECONDS", 2)
    fetch, calls = polling.fetch_cycle, []

    def flaky(*args, **options):
        # Made-up failures: the first cycle ends with an error outside the responses, the second gets none.
        calls.append(args[5])
        if len(calls) == 1:
            raise OSError("made-up failure")
        transport = ReplayTransport({} if len(calls) == 2 else responses)
        return fetch(args[0], regions, transport, *args[3:], **options)

    monkeypatch.setattr(polling, "fetch_cycle", flaky)
    work = str(tmp_path)

    def outcomes():
        return len(glob.glob(work + "/cycles/*/_SUCCESS"))

    def start():
        return polling.poll_stream(spark, regions, None, API, TOKEN, work, every="500 milliseconds", pause_seconds=0.0)

    _until(start(), lambda: outcomes() >= 3)
    before = {r.cycle_started for r in spark.read.parquet(work + "/cycles").collect()}
    _until(start(), lambda: outcomes() > len(before))
    rows = spark.read.parquet(work + "/cycles").orderBy("cycle_started").collect()
    assert [(r.failed, r.wait_seconds) for r in rows[:3]] == [(True, 1), (True, 1), (False, 2)] and rows[2].messages > 0
    assert "made-up failure" in rows[0].error and "404" in rows[1].error
    assert len({r.cycle_started for r in rows}) == len(rows)
    gaps = [(b.cycle_started - a.cycle_started).total_seconds() for a, b in zip(rows, rows[1:])]
    assert all(gap >= a.wait_seconds for gap, a in zip(gaps, rows))
    published = spark.read.parquet(work + "/topics")
    assert published.where(~F.col("topic").isin(list(schemas.TOPICS))).count() == 0
    assert published.where(F.col("batch_id") == rows[2].batch_id).count() == 2 * rows[2].messages


def _outcomes(data_dir):
    """How each captured cycle ends, from the definition."""
    details = {}
    for r in brute.table(data_dir, "station_details"):
        details.setdefault((r["cycle_started"], r["uid"]), []).append(r)
    cycles = {}
    for r in brute.table(data_dir, "station_lists"):
        cycles.setdefault(r["cycle_started"], []).append(r)
    for started, lists in cycles.items():
        stations, failed = set(), False
        for r in sorted(lists, key=lambda r: (r["requested_at"], r["request_id"])):
            body = brute._json(r["body"])
            if not brute.list_ok(r) or not isinstance(body.get("data"), list):
                failed = True
                break
            stations |= {(r["city_name"], e["uid"]) for e in body["data"] if isinstance(e, dict) and brute._is_int(e.get("uid"))}
        latest = [max(details.get((started, uid), []), key=lambda r: (r["requested_at"], r["request_id"]), default=None) for _, uid in stations]
        yield started.replace(tzinfo=None), failed, sum(r is not None and brute.detail_reason(r) is None for r in latest), 60 if failed else 300


def test_captured_cycles_are_finished_once(spark, tmp_path, caplog):
    data_dir = ODD if os.path.isdir(ODD) else MEDIUM
    expected = sorted(_outcomes(data_dir))
    for _ in range(2):
        got = plans.polling_recovery(spark, data_dir, str(tmp_path))
        assert sorted((r[0].replace(tzinfo=None), *r[1:]) for r in got.collect()) == expected
        assert spark.read.parquet(str(tmp_path / "topics")).count() == 2 * sum(e[2] for e in expected)
    assert len([r for r in caplog.records if "failed" in r.message]) == sum(e[1] for e in expected)
