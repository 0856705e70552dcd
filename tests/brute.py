"""Plain-Python statements of the feed and API-capture jobs, for comparison.

Written directly from the jobs' definitions with the standard library, one
record at a time, so that they share no code with the Spark jobs.
"""

from __future__ import annotations

import collections
import datetime as dt
import json

import pyarrow.parquet as pq

INT32 = (-2 ** 31, 2 ** 31 - 1)


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def _int32(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and INT32[0] <= v <= INT32[1] else None


def _str(v):
    return v if isinstance(v, str) else None


def parse(raw):
    """The message fields of one record, or None when every field is NULL."""
    if raw is None:
        return None
    try:
        o = json.loads(raw.decode("utf-8", errors="replace"))
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    m = {"fetch_timestamp": _str(o.get("fetch_timestamp")), "city_name": _str(o.get("city_name")),
         "idx": _int32(o.get("idx")), "aqi": _int32(o.get("aqi")),
         "dominentpol": _str(o.get("dominentpol")),
         "city": o.get("city") if isinstance(o.get("city"), dict) else None,
         "time": o.get("time") if isinstance(o.get("time"), dict) else None,
         "iaqi": o.get("iaqi") if isinstance(o.get("iaqi"), dict) else None,
         "attributions": o.get("attributions") if isinstance(o.get("attributions"), list) else None,
         "forecast": o.get("forecast") if isinstance(o.get("forecast"), dict) else None}
    return None if all(v is None for v in m.values()) else m


def utc(text):
    if text is None:
        return None
    try:
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def measurement(m, code):
    x = (m.get("iaqi") or {}).get(code)
    if isinstance(x, dict):
        v = x.get("v")
        if isinstance(v, (int, float)) and not isinstance(v, bool):
            return float(v)
    return None


def station(m):
    c = m.get("city") or {}
    return c.get("name") if isinstance(c.get("name"), str) else None


def quarantine(feed):
    out = []
    for r in feed:
        m = parse(r["value"])
        if m is None:
            reason = "unparsable"
        elif m["city_name"] is None:
            reason = "no_city"
        elif utc(m["fetch_timestamp"]) is None:
            reason = "no_time"
        elif station(m) is None:
            reason = "no_station"
        else:
            continue
        out.append((r["topic"], r["kafka_partition"], r["kafka_offset"], reason))
    return sorted(out)


def validation(feed):
    groups = collections.defaultdict(lambda: [0, 0, 0, 0, set()])
    for r in feed:
        day = r["kafka_timestamp"].astimezone(dt.timezone.utc).date()
        g = groups[(r["topic"], day)]
        m = parse(r["value"])
        g[0] += 1
        if m is None:
            g[1] += 1
        else:
            g[2] += m["aqi"] is None
            g[3] += m["fetch_timestamp"] is not None and utc(m["fetch_timestamp"]) is None
        g[4].add(r["value"])
    return sorted((k[0], k[1], g[0], g[1], g[2], g[3], g[0] - len(g[4])) for k, g in groups.items())


def realtime_in_arrival_order(feed):
    rt = [r for r in feed if r["topic"] == "air-quality-realtime"]
    return sorted(rt, key=lambda r: (r["kafka_timestamp"], r["kafka_offset"], r["kafka_partition"]))


def late_and_kept(feed, delay=dt.timedelta(minutes=10)):
    """Walk the realtime records in arrival order, holding the running maximum event time."""
    high, late, kept = None, [], []
    for r in realtime_in_arrival_order(feed):
        m = parse(r["value"])
        if m is None or m["city_name"] is None or utc(m["fetch_timestamp"]) is None:
            continue
        t = utc(m["fetch_timestamp"])
        hour = t.replace(minute=0, second=0, microsecond=0)
        if high is not None and hour + dt.timedelta(hours=1) <= high - delay:
            late.append((r["kafka_partition"], r["kafka_offset"], m["city_name"], t, hour, high - delay))
        else:
            kept.append((m, t, hour))
        high = t if high is None else max(high, t)
    return late, kept


def _mean(xs):
    xs = [x for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def hourly_rows(kept):
    groups = collections.defaultdict(list)
    for m, _, hour in kept:
        groups[(m["city_name"], hour)].append(m)
    out = {}
    for (city, hour), ms in groups.items():
        aqis = [m["aqi"] for m in ms if m["aqi"] is not None]
        out[(city, hour)] = (hour + dt.timedelta(hours=1), _mean(aqis), max(aqis) if aqis else None,
                             min(aqis) if aqis else None,
                             _mean([measurement(m, "pm25") for m in ms]),
                             _mean([measurement(m, "pm10") for m in ms]),
                             _mean([measurement(m, "t") for m in ms]),
                             _mean([measurement(m, "h") for m in ms]), len(ms))
    return out


def keyed_readings(feed, store):
    table_ = {(r["city_name"], r["timestamp"], r["station_name"]):
              (r["aqi"], r["pm25"], r["pm10"], r["temperature"], r["humidity"]) for r in store}
    best = {}
    for r in feed:
        if r["topic"] != "air-quality-realtime":
            continue
        m = parse(r["value"])
        if m is None:
            continue
        t = utc(m["fetch_timestamp"])
        if m["city_name"] is None or t is None or station(m) is None:
            continue
        key = (m["city_name"], t, station(m))
        version = (r["kafka_timestamp"], r["kafka_offset"])
        if key not in best or best[key][0] < version:
            best[key] = (version, (m["aqi"], measurement(m, "pm25"), measurement(m, "pm10"),
                                   measurement(m, "t"), measurement(m, "h")))
    for key, (_, values) in best.items():
        table_[key] = values
    return table_


def _json(text):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return None


def list_ok(r):
    o = _json(r["body"])
    return r["http_status"] == 200 and isinstance(o, dict) and o.get("status") == "ok"


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool)


def _number(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def list_elements(r):
    data = _json(r["body"]).get("data")
    return [e for e in data if isinstance(e, dict) and _is_int(e.get("uid"))] if isinstance(data, list) else []


def discovered(lists):
    out = []
    for r in lists:
        if not list_ok(r):
            continue
        for e in list_elements(r):
            st = e.get("station") if isinstance(e.get("station"), dict) else {}
            a = e.get("aqi")
            out.append((r["request_id"], e["uid"], _number(e.get("lat")), _number(e.get("lon")),
                        st.get("name"), a if isinstance(a, str) or a is None else json.dumps(a)))
    return out


def list_rejects(lists):
    out = []
    for r in lists:
        if list_ok(r):
            continue
        o = _json(r["body"])
        error = None
        if isinstance(o, dict) and o.get("status") != "ok":
            d = o.get("data")
            error = d if isinstance(d, str) or d is None else json.dumps(
                d, separators=(",", ":"), ensure_ascii=False)
        out.append((r["request_id"], r["http_status"], error))
    return out


REQUIRED = [("aqi",), ("city", "name"), ("city", "geo"), ("time", "s"), ("time", "tz"),
            ("time", "v"), ("time", "iso")]


def _has(d, path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return False
        d = d[p]
    return True


def detail_reason(r):
    if r["http_status"] != 200:
        return "http"
    o = _json(r["body"])
    if not isinstance(o, dict):
        return "json"
    if o.get("status") != "ok":
        return "status"
    if not all(_has(o.get("data"), p) for p in REQUIRED):
        return "missing_key"
    return None


def detail_rejects(details):
    out = []
    for r in details:
        reason = detail_reason(r)
        if reason:
            detail = (_json(r["body"]) or {}).get("reason") if reason == "status" else None
            out.append((r["request_id"], reason, detail))
    return out


def in_bounds(lists, regions):
    stations = {(u, la, lo) for (_, u, la, lo, _, _) in discovered(lists)
                if la is not None and lo is not None}
    boxes = []
    for r in regions:
        a = [float(x) for x in r["bounds"].split(",")]
        boxes.append((r["city_name"], min(a[0], a[2]), max(a[0], a[2]), min(a[1], a[3]), max(a[1], a[3])))
    return sorted((u, la, lo, c) for (u, la, lo) in stations for (c, a, b, x, y) in boxes
                  if a <= la <= b and x <= lo <= y)


def replay(lists, details):
    """The messages each cycle publishes, keyed by (cycle, city, uid)."""
    cycles = collections.defaultdict(list)
    for r in lists:
        cycles[r["cycle_started"]].append(r)
    latest = {}
    for r in details:
        k = (r["cycle_started"], r["uid"])
        if k not in latest or (r["requested_at"], r["request_id"]) > (
                latest[k]["requested_at"], latest[k]["request_id"]):
            latest[k] = r
    out = {}
    for cycle, rs in cycles.items():
        for r in sorted(rs, key=lambda r: r["requested_at"]):
            if not list_ok(r):
                break
            for e in list_elements(r):
                d = latest.get((cycle, e["uid"]))
                if d is None or detail_reason(d):
                    continue
                p = _json(d["body"])["data"]
                city = p["city"]
                stamp = cycle.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat()
                out[(stamp, r["city_name"], e["uid"])] = {
                    "fetch_timestamp": stamp, "city_name": r["city_name"], "idx": p.get("idx"),
                    "aqi": p.get("aqi"), "dominentpol": p.get("dominentpol"),
                    "city": {"name": city.get("name"), "geo": city.get("geo"), "url": city.get("url"),
                             "location": city.get("location", "")},
                    "time": {k: p["time"][k] for k in ("s", "tz", "v", "iso")},
                    "iaqi": p.get("iaqi", {}), "attributions": p.get("attributions", []),
                    "forecast": p.get("forecast", {})}
    return out
