"""Turning captured API responses into station rows, messages and rejects.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``),
which keeps every JSON value as it was and tells an absent key (SQL NULL)
from a JSON ``null`` (a non-NULL variant null). Values therefore pass into
messages unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas
from airlake.functions import utc_iso_text

# A station list with its elements as JSON text, each typed on its own afterwards.
LIST_BODY = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("data", T.ArrayType(T.StringType())),
])
LIST_ELEMENT = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("aqi", T.StringType()),
    T.StructField("station", T.StructType([
        T.StructField("name", T.StringType()),
        T.StructField("time", T.StringType()),
    ])),
])


def body_variant(body="body") -> Column:
    """The response body as VARIANT; NULL when it is not JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def vpath(v: Column, path: str, type_name: str = "variant") -> Column:
    """A value at a JSON path; NULL when absent or not of the type."""
    return F.try_variant_get(v, path, type_name)


def has_key(v: Column, path: str) -> Column:
    """True when the key exists, even with a JSON ``null`` value."""
    return vpath(v, path).isNotNull()


def is_object(v: Column) -> Column:
    """True when the parsed body is a JSON object (not an array, scalar or invalid text)."""
    return vpath(v, "$", "map<string,variant>").isNotNull()


def with_list(lists: DataFrame) -> DataFrame:
    """Add ``_list``, the parsed station list, and ``_ok``: HTTP 200 and a JSON ``status`` of ``"ok"``."""
    parsed = lists.withColumn("_list", F.from_json("body", LIST_BODY))
    return parsed.withColumn("_ok", F.coalesce((F.col("http_status") == 200) & (F.col("_list.status") == "ok"),
                                               F.lit(False)))


def unwrap_lists(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split station-list responses into ``(ok, rejected)``.

    Ok rows gain ``_list`` (the parsed body); rejected rows carry ``error``:
    the body's ``data`` as text when the body is JSON with a status other
    than ``"ok"``, else NULL.
    """
    parsed = with_list(lists)
    # get_json_object gives a string value as is and anything else as its
    # JSON text in the original key order.
    error_text = F.get_json_object(F.col("body"), "$.data")
    json_not_ok = F.get_json_object("body", "$").isNotNull() & F.coalesce(F.col("_list.status") != "ok", F.lit(True))
    rejected = parsed.where(~F.col("_ok")).withColumn("error", F.when(json_not_ok, error_text))
    return parsed.where("_ok").drop("_ok"), rejected.drop("_list", "_ok")


def list_stations(ok_lists: DataFrame) -> DataFrame:
    """One row per element of each ok list's ``data`` array with an integer ``uid``.

    The array is exploded as the elements' JSON text and each element is
    typed on its own with ``from_json``, which leaves a field NULL when its
    JSON type does not fit: a quoted or fractional ``uid`` (also ``5.0``) is
    not an integer, so that element is left out, and an odd element never
    hides its neighbours. Of a key repeated within an element the last
    value counts. ``data`` must be a JSON array.
    """
    exploded = ok_lists.select("request_id", "cycle_started", "city_name", "requested_at",
                               F.explode("_list.data").alias("_e"))
    typed = exploded.withColumn("e", F.from_json("_e", LIST_ELEMENT))
    return typed.where(F.col("e.uid").isNotNull()).select(
        "request_id", "cycle_started", "city_name", "requested_at",
        F.col("e.uid").alias("uid"), F.col("e.lat").alias("lat"), F.col("e.lon").alias("lon"),
        F.col("e.station.name").alias("station_name"), F.col("e.aqi").alias("list_aqi"))


def cut_at_failure(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The lists that each cycle uses, and one row per cycle.

    A cycle takes its lists in request order up to the first that is not ok or holds no array of stations.
    The second output has ``cycle_started`` and ``failed``, a struct with that list's ``order``, ``city_name`` and ``error``
    (the error that the API gave, else the HTTP status), or NULL.
    """
    lists = with_list(lists).withColumn("order", F.struct("requested_at", "request_id"))
    usable = F.col("_ok") & F.col("_list.data").isNotNull()
    error = F.coalesce(F.get_json_object("body", "$.data"), F.concat(F.lit("HTTP status "), F.col("http_status").cast("string")))
    cycles = lists.groupBy("cycle_started").agg(
        F.min(F.when(~usable, F.struct("order", "city_name", error.alias("error")))).alias("failed"))
    used = lists.join(cycles, "cycle_started").where(F.col("failed").isNull() | (F.col("order") < F.col("failed.order")))
    return used, cycles


def detail_rejection(v: Column, http_status="http_status") -> Column:
    """Why a detail response cannot become a message, or NULL when it can.

    The first that applies: ``http`` (status not 200), ``json`` (body not a
    JSON object), ``status`` (status not ``"ok"``), ``missing_key`` (data
    lacks a required key; a JSON null value does not count as missing).
    """
    missing = None
    for key in schemas.REQUIRED_DETAIL_KEYS:
        absent = ~has_key(v, "$.data." + key)
        missing = absent if missing is None else missing | absent
    return (F.when(F.coalesce(F.col(http_status) != 200, F.lit(True)), "http")
            .when(~F.coalesce(is_object(v), F.lit(False)), "json")
            .when(F.coalesce(vpath(v, "$.status", "string") != "ok", F.lit(True)), "status")
            .when(missing, "missing_key"))


def detail_rejects(details: DataFrame) -> DataFrame:
    """Detail responses that cannot become messages, with reason and the API's reason text."""
    parsed = details.withColumn("_v", body_variant()).withColumn("reason", detail_rejection(F.col("_v")))
    return parsed.where(F.col("reason").isNotNull()).select(
        "request_id", "uid", "cycle_started", "reason",
        F.when(F.col("reason") == "status", vpath(F.col("_v"), "$.reason", "string")).alias("detail"))


def _or_default(value: Column, default_json: str) -> Column:
    return F.coalesce(value, F.parse_json(F.lit(default_json)))


def build_message(v: Column, fetch_timestamp: Column, city_name: Column) -> Column:
    """The published JSON message from a detail payload, stamped with the cycle and city.

    Payload values pass through unchanged. Absent ``location`` becomes
    ``""``, ``iaqi`` and ``forecast`` ``{}``, ``attributions`` ``[]``;
    absent ``idx``, ``dominentpol`` and ``url`` are written as null.
    """
    def d(path: str) -> Column:
        return vpath(v, "$.data." + path)

    city = F.struct(d("city.name").alias("name"), d("city.geo").alias("geo"),
                    d("city.url").alias("url"),
                    _or_default(d("city.location"), '""').alias("location"))
    time = F.struct(d("time.s").alias("s"), d("time.tz").alias("tz"),
                    d("time.v").alias("v"), d("time.iso").alias("iso"))
    msg = F.struct(fetch_timestamp.alias("fetch_timestamp"), city_name.alias("city_name"),
                   d("idx").alias("idx"), d("aqi").alias("aqi"),
                   d("dominentpol").alias("dominentpol"), city.alias("city"), time.alias("time"),
                   _or_default(d("iaqi"), "{}").alias("iaqi"),
                   _or_default(d("attributions"), "[]").alias("attributions"),
                   _or_default(d("forecast"), "{}").alias("forecast"))
    return F.to_json(msg, {"ignoreNullFields": "false"})


def replay_cycles(lists: DataFrame, details: DataFrame,
                  keep: list | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Rebuild the messages each captured poll cycle would have published.

    Returns ``(messages, rejected_stations, abandoned_lists)``. Within a
    cycle, lists are taken in request order and the first list that is not
    ok abandons the rest of the cycle. Each (cycle, city, uid) of a kept
    list yields at most one message, from the latest detail response of
    that cycle and uid, if it is usable. Every step is a grouped aggregate
    or an equi-join on (cycle, uid); nothing is ordered across a cycle.

    When the three outputs are all written, pass a list as ``keep``: the
    parsed lists and the latest details are then persisted (and appended to
    it, for the caller to unpersist), so the bodies are parsed once.
    """
    parsed = with_list(lists)
    if keep is not None:
        parsed = parsed.persist()
        keep.append(parsed)
    first_fail = (parsed.where(~F.col("_ok")).groupBy("cycle_started")
                  .agg(F.min("requested_at").alias("_fail_at")))
    marked = parsed.join(first_fail, "cycle_started", "left")
    kept = marked.where(F.col("_fail_at").isNull() | (F.col("requested_at") < F.col("_fail_at")))
    abandoned = marked.where(F.col("_fail_at").isNotNull() & (F.col("requested_at") >= F.col("_fail_at"))) \
        .select("request_id", "cycle_started", "city_name", "requested_at", "http_status")
    stations = list_stations(kept).select("cycle_started", "city_name", "uid").distinct()

    latest = (details.groupBy("cycle_started", "uid")
              .agg(F.max(F.struct("requested_at", "request_id", "http_status", "body")).alias("_d"))
              .select("cycle_started", "uid", F.col("_d.request_id").alias("detail_request_id"),
                      F.col("_d.http_status").alias("http_status"), F.col("_d.body").alias("body")))
    latest = latest.withColumn("_dv", body_variant()).withColumn(
        "reason", detail_rejection(F.col("_dv")))
    if keep is not None:
        latest = latest.persist()
        keep.append(latest)
    joined = stations.join(latest, ["cycle_started", "uid"], "left")
    usable = joined.where(F.col("detail_request_id").isNotNull() & F.col("reason").isNull())
    messages = usable.select(
        "cycle_started", "city_name", "uid",
        build_message(F.col("_dv"), utc_iso_text("cycle_started"), F.col("city_name")).alias("message"))
    rejected = joined.where(F.col("detail_request_id").isNull() | F.col("reason").isNotNull()).select(
        "cycle_started", "city_name", "uid", "detail_request_id",
        F.coalesce("reason", F.lit("no_detail")).alias("reason"))
    return messages, rejected, abandoned


def region_boxes(regions: DataFrame) -> DataFrame:
    """Regions with their box: the corners of ``"lat1,lon1,lat2,lon2"`` in either order."""
    parts = F.split(F.col("bounds"), ",")
    c = [F.trim(parts.getItem(i)).cast("double") for i in range(4)]
    return regions.select(
        "city_name",
        F.least(c[0], c[2]).alias("lat_lo"), F.greatest(c[0], c[2]).alias("lat_hi"),
        F.least(c[1], c[3]).alias("lon_lo"), F.greatest(c[1], c[3]).alias("lon_hi"))


def stations_in_bounds(stations: DataFrame, regions: DataFrame, cell_degrees: float = 1.0) -> DataFrame:
    """Label stations with every region whose box contains them (edges inside).

    A range join without a cross product: each box is expanded into the
    grid cells it touches, stations are keyed by their cell, the two are
    equi-joined on the cell and the exact bounds are checked afterwards. A
    station in overlapping boxes gets one row per box.
    """
    boxes = region_boxes(regions)

    def cell(x: Column) -> Column:
        return F.floor(x / F.lit(cell_degrees)).cast("long")

    box_cells = boxes.select(
        "*",
        F.explode(F.sequence(cell(F.col("lat_lo")), cell(F.col("lat_hi")))).alias("_clat")
    ).select("*", F.explode(F.sequence(cell(F.col("lon_lo")), cell(F.col("lon_hi")))).alias("_clon"))
    keyed = stations.select("*", cell(F.col("lat")).alias("_clat"), cell(F.col("lon")).alias("_clon"))
    joined = keyed.join(box_cells, ["_clat", "_clon"])
    inside = (F.col("lat").between(F.col("lat_lo"), F.col("lat_hi"))
              & F.col("lon").between(F.col("lon_lo"), F.col("lon_hi")))
    return joined.where(inside).select(*stations.columns, "city_name")
