"""API-capture jobs against plain-Python statements of the same results."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from airlake.operators import ingest as ingest_ops
from airlake.plans import ingest
from tests import brute
from tests.conftest import data_params
from tests.helpers import rows


@pytest.fixture(scope="module", params=data_params())
def data(request):
    d = request.param
    return d, brute.table(d, "station_lists"), brute.table(d, "station_details"), brute.table(d, "regions")


def test_discover_stations(spark, data):
    d, lists, _, _ = data
    got = rows((r.request_id, r.uid, r.lat, r.lon, r.station_name, r.list_aqi)
               for r in ingest.discover_stations(spark, d).collect())
    assert got == rows(brute.discovered(lists))


def test_list_rejects(spark, data):
    d, lists, _, _ = data
    got = rows((r.request_id, r.http_status, r.error) for r in ingest.list_rejects(spark, d).collect())
    assert got == rows(brute.list_rejects(lists))


def test_detail_rejects(spark, data):
    d, _, details, _ = data
    got = rows((r.request_id, r.reason, r.detail) for r in ingest.detail_rejects(spark, d).collect())
    assert got == rows(brute.detail_rejects(details))


def test_stations_in_bounds(spark, data):
    d, lists, _, regions = data
    got = sorted(tuple(r) for r in ingest.stations_in_bounds(spark, d).collect())
    assert got == brute.in_bounds(lists, regions)


def test_poll_cycle_replay(spark, data, tmp_path):
    d, lists, details, _ = data
    expected = brute.replay(lists, details)
    got = {}
    for r in ingest.poll_cycle_replay(spark, d, str(tmp_path)).collect():
        stamp = r.cycle_started
        if stamp.tzinfo is not None:
            stamp = stamp.astimezone(dt.timezone.utc).replace(tzinfo=None)
        got[(stamp.isoformat(), r.city_name, r.uid)] = json.loads(r.message)
    assert got == expected
    published = spark.read.parquet(str(tmp_path / "topics"))
    counts = {r.topic: r["count"] for r in published.groupBy("topic").count().collect()}
    assert counts == {"air-quality-realtime": len(expected), "air-quality-historical": len(expected)}


def test_overlapping_boxes_and_edges(spark):
    regions = spark.createDataFrame(
        [("A", 0.0, 0.0, "1.0,0.0,0.0,1.0"), ("B", 0.0, 0.0, "0.5,0.5,2.0,2.0")],
        "city_name string, lat double, lon double, bounds string")
    stations = spark.createDataFrame([(1, 0.75, 0.75), (2, 1.0, 0.0), (3, 3.0, 3.0), (4, -0.0001, 0.5)],
                                     "uid long, lat double, lon double")
    got = sorted(tuple(r) for r in ingest_ops.stations_in_bounds(stations, regions, 0.3).collect())
    assert got == [(1, 0.75, 0.75, "A"), (1, 0.75, 0.75, "B"), (2, 1.0, 0.0, "A")]


def test_list_elements_are_typed_strictly(spark):
    # Made-up list responses: the second element's uid is quoted, the third fractional.
    body = json.dumps({"status": "ok", "data": [
        {"uid": 7, "lat": 1.5, "lon": 2, "aqi": 40, "station": {"name": "A"}},
        {"uid": "8", "lat": 1.0, "lon": 1.0}, {"uid": 9.5}, {"uid": True}, "junk", {"uid": 5.0}]})
    exact = '{"status": "ok", "data": [{"uid": 3, "aqi": "1", "aqi": 85.0}, {"uid": 4, "aqi": "-"}]}'
    rows = [(1, dt.datetime(2026, 4, 20), "X", dt.datetime(2026, 4, 20), 200, body),
            (2, dt.datetime(2026, 4, 20), "Y", dt.datetime(2026, 4, 20), 200,
             json.dumps({"status": "ok", "data": {"uid": 5}})),
            (3, dt.datetime(2026, 4, 20), "Z", dt.datetime(2026, 4, 20), 200,
             json.dumps({"status": "error", "data": {"zeta": 1, "alpha": "ä"}})),
            (4, dt.datetime(2026, 4, 20), "V", dt.datetime(2026, 4, 20), 200, exact),
            (5, dt.datetime(2026, 4, 20), "W", dt.datetime(2026, 4, 20), 200, exact[:-3])]
    lists = spark.createDataFrame(rows, "request_id long, cycle_started timestamp, city_name string, "
                                        "requested_at timestamp, http_status int, body string")
    ok, rejected = ingest_ops.unwrap_lists(lists)
    got = [(r.uid, r.lat, r.lon, r.station_name, r.list_aqi) for r in ingest_ops.list_stations(ok).collect()]
    assert got == [(7, 1.5, 2.0, "A", "40"), (3, None, None, None, "85.0"), (4, None, None, None, "-")]
    assert [(r.request_id, r.error) for r in rejected.collect()] == [(3, '{"zeta":1,"alpha":"ä"}'), (5, None)]
