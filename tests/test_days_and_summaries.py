"""Tables by day: late hours and backfills touch only their days, and weekly answers come from daily summaries."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import glob
import os

import numpy as np

from airlake.operators.asof import last_known
from airlake.plans import maintenance
from tests import brute
from tests.conftest import MEDIUM, ODD
from tests.helpers import norm

DATA = ODD if os.path.isdir(ODD) else MEDIUM


def _keyed(df):
    return {(r.city_name, r.window_start.replace(tzinfo=None)): tuple(norm(v, 6) for v in tuple(r)[2:]) for r in df.collect()}


def _files(folder):
    return {path: os.path.getmtime(path) for path in glob.glob(f"{folder}/*/*.parquet")}


def test_late_hours_are_recomputed_from_all_readings(spark, tmp_path):
    records = brute.table(DATA, "feed_messages")
    late, kept = brute.late_and_kept(records)
    hours = {(r[2], r[4]) for r in late}
    everything = kept + [(m, t, h) for _, m, t, h in _parsed(late, records)]
    expected = {(r["city_name"], r["window_start"].replace(tzinfo=None)): tuple(norm(v, 6) for v in list(r.values())[2:]) for r in brute.table(DATA, "hourly_store")}
    expected |= {(c, h.replace(tzinfo=None)): tuple(norm(x, 6) for x in v)
                 for (c, h), v in brute.hourly_rows([k for k in everything if (k[0]["city_name"], k[2]) in hours]).items()}
    table = str(tmp_path / "hourly")
    assert hours and _keyed(maintenance.late_correction(spark, DATA, table)) == expected
    before = _files(table)
    assert _keyed(maintenance.late_correction(spark, DATA, table)) == expected and _files(table) == before


def _parsed(late, records):
    """The late records with their messages."""
    at = {(r["kafka_partition"], r["kafka_offset"]): r["value"] for r in records if r["topic"] == "air-quality-realtime"}
    return [(r, brute.parse(at[r[0], r[1]]), r[3], r[4]) for r in late]


def test_weekly_answers_come_from_stored_summaries(spark, tmp_path):
    summaries, days = str(tmp_path / "summaries"), collections.defaultdict(list)
    for r in brute.table(DATA, "reading_archive"):
        time = brute.utc(r["fetch_timestamp"])
        if r["city_name"] is not None and time is not None:
            days[r["city_name"], time.date()].append((r["aqi"], r["idx"]))
    first = maintenance.rolling_summary(spark, DATA, 7, summaries).collect()
    stored_only = maintenance.rolling_summary(spark, "no such folder", 3, summaries).collect()
    for span, got in ((7, first), (3, stored_only)):
        assert len(got) == len(days)
        for r in got:
            rows = [x for i in range(span) for x in days.get((r.city_name, r.day - dt.timedelta(days=i)), [])]
            values, stations = sorted(a for a, _ in rows if a is not None), len({i for _, i in rows if i is not None})
            assert r.n == len(values) and abs(r.stations - stations) <= 0.05 * stations
            for share, value in ((0.5, r.p50), (0.95, r.p95)):
                if not values:
                    assert value is None
                    continue
                low, high = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value)
                assert low <= high and low - 0.01 * r.n - 1 <= share * r.n <= high + 0.01 * r.n + 1


def test_a_new_day_leaves_other_summaries(spark, tmp_path):
    summaries = str(tmp_path / "summaries")
    maintenance.summarise_days(spark, DATA, summaries, "2026-03-01", "2026-03-03")
    before = _files(summaries)
    maintenance.summarise_days(spark, DATA, summaries, "2026-03-04", "2026-03-04")
    after = _files(summaries)
    assert before.items() <= after.items() and {p.split("/")[-2] for p in after} == {f"day=2026-03-0{i}" for i in range(1, 5)}


def test_last_known_equals_a_search(spark):
    draw, start = np.random.default_rng(1), dt.datetime(2026, 1, 1)
    points = {(f"c{draw.integers(3)}", start + dt.timedelta(hours=int(draw.integers(0, 900)) * 3)): float(i) for i in range(200)}
    asked = [(f"c{draw.integers(4)}", start + dt.timedelta(hours=int(draw.integers(-20, 3000)))) for _ in range(300)]
    table = spark.createDataFrame([(c, t, v) for (c, t), v in points.items()] + [("c0", start, None)], "city string, timestamp timestamp, value double")
    got = last_known(spark.createDataFrame(asked + asked[:9], "city string, timestamp timestamp"), table, "city", "value").collect()

    def known(city, time):
        earlier = [(t, v) for (c, t), v in points.items() if c == city and t <= time]
        return max(earlier)[1] if earlier else None

    key = lambda x: (x[0], x[1], x[2] is None, x[2])
    assert sorted(((r[0], r[1].replace(tzinfo=None), r[2]) for r in got), key=key) == sorted(((c, t, known(c, t)) for c, t in asked + asked[:9]), key=key)
