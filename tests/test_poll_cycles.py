"""The poll-cycle report against a plain statement of its definition."""

from __future__ import annotations

import json

import pytest

from airlake.plans import stations
from airlake.schemas import REQUIRED_DETAIL_KEYS
from tests.brute import table
from tests.conftest import data_params


def _body(row):
    try:
        body = json.loads(row["body"])
    except ValueError:
        return None
    return body if row["http_status"] == 200 and isinstance(body, dict) and body.get("status") == "ok" else None


def _has(value, path):
    for key in path.split("."):
        if not isinstance(value, dict) or key not in value:
            return False
        value = value[key]
    return True


@pytest.mark.parametrize("data_dir", data_params())
def test_polling_report_counts_each_cycle(spark, data_dir, tmp_path):
    details, cycles = {}, {}
    for d in sorted(table(data_dir, "station_details"), key=lambda d: (d["requested_at"], d["request_id"])):
        body = _body(d)
        details[d["cycle_started"], d["uid"]] = body is not None and all(_has(body.get("data"), k) for k in REQUIRED_DETAIL_KEYS)
    for row in sorted(table(data_dir, "station_lists"), key=lambda r: (r["requested_at"], r["request_id"])):
        cycle = cycles.setdefault(row["cycle_started"], {"cities": 0, "listed": set(), "failed": None})
        body = _body(row)
        if cycle["failed"] is None and body and isinstance(body.get("data"), list):
            cycle["cities"] += 1
            cycle["listed"] |= {(row["city_name"], e["uid"]) for e in body["data"] if isinstance(e, dict) and type(e.get("uid")) is int}
        elif cycle["failed"] is None:
            cycle["failed"] = row["city_name"]
    expected = set()
    for started, c in cycles.items():
        published = sum(details.get((started, uid), False) for _, uid in c["listed"])
        expected.add((started.timestamp(), c["cities"], len(c["listed"]), published, len(c["listed"]) - published, c["failed"]))
    out = str(tmp_path / "report")
    got = stations.polling_report(spark, data_dir, out).selectExpr(
        "unix_micros(cycle_started) / 1e6", "cities", "listed", "published", "rejected", "failed_city").collect()
    as_utc = {(row[0], *row[1:]) for row in map(tuple, got)}
    assert as_utc == expected and len(got) == len(expected)
    assert spark.read.parquet(out + "/rejected").count() == sum(e[4] for e in expected)
    assert spark.read.parquet(out + "/abandoned").count() == sum(e[5] is not None for e in expected)
