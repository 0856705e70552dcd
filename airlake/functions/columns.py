"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and never crosses into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_value(value="value") -> Column:
    """Message bytes as UTF-8 text, invalid byte sequences replaced by U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def parse_utc(text="fetch_timestamp") -> Column:
    """Zone-less ISO text read as a UTC instant, with or without a fraction.

    Appending ``Z`` pins the zone to UTC whatever the session zone is, and
    the ``try_`` form gives NULL for text that is not a timestamp (plain
    ``to_timestamp`` raises under ANSI mode). A time without its date, or a
    date without a time, is no instant and gives NULL too.
    """
    full = _col(text).rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$")
    return F.when(full, F.try_to_timestamp(F.concat(_col(text), F.lit("Z"))))


def measurement(code: str, iaqi="iaqi") -> Column:
    """``iaqi[code].v``; NULL when the code is absent."""
    return _col(iaqi).getItem(code).getField("v")


def geo_at(index: int, geo="city.geo") -> Column:
    """Zero-based element of the coordinate array; NULL when the array is short.

    ``get`` is used because plain indexing raises on a short array under ANSI.
    """
    return F.get(_col(geo), index)


def aqi_band(aqi="aqi") -> Column:
    """Gauge colour band: green below 50, yellow below 100, red from 100; NULL stays NULL."""
    a = _col(aqi)
    return (F.when(a.isNull(), F.lit(None).cast("string"))
            .when(a < 50, "green")
            .when(a < 100, "yellow")
            .otherwise("red"))


def round_half_away(x, digits: int = 0) -> Column:
    """SQL rounding: halves go away from zero (``round`` on a DOUBLE does that)."""
    return F.round(_col(x), digits)


def round_half_up(x) -> Column:
    """Script-style rounding: halves go upward, ``floor(x + 0.5)``; NULL stays NULL."""
    return F.floor(_col(x) + F.lit(0.5))


_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def hour_start(ts="timestamp") -> Column:
    """Start of the UTC hour holding ``ts``.

    Computed on epoch microseconds, so the result does not depend on the
    session time zone (``date_trunc`` truncates in the session zone).
    """
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_hour_of_day(ts="timestamp") -> Column:
    """Hour of the UTC day, 0-23, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.pmod(F.floor(micros / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_date(ts="timestamp") -> Column:
    """UTC calendar date of an instant, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def plus_hours(ts, hours) -> Column:
    """``ts`` plus a whole number of hours (a column or an int)."""
    h = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_micros(F.unix_micros(_col(ts)) + h.cast("long") * F.lit(_MICROS_PER_HOUR))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of longs (``b`` > 0)."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def mean_half_away(total, count, digits: int = 0) -> Column:
    """Exact mean ``total / count`` of integers, rounded half away from zero.

    Done in integer arithmetic so that a mean that is exactly a half in the
    last kept digit rounds correctly (a DOUBLE mean may sit just below it).
    NULL when ``count`` is 0 or NULL. Returns LONG for 0 digits, else DOUBLE.
    """
    t, c = _col(total).cast("long"), _col(count).cast("long")
    scaled = t * F.lit(10 ** digits)
    q = _floor_div(F.abs(scaled) * 2 + c, c * 2)
    signed = F.when(scaled < 0, -q).otherwise(q)
    value = signed if digits == 0 else signed / F.lit(float(10 ** digits))
    return F.when(c > 0, value)


def mean_half_up(total, count) -> Column:
    """Exact mean of integers rounded half upward, ``floor(mean + 0.5)``; NULL when empty."""
    t, c = _col(total).cast("long"), _col(count).cast("long")
    return F.when(c > 0, _floor_div(t * 2 + c, c * 2))


def utc_literal(value) -> Column:
    """A timestamp constant read as UTC: ISO text, a ``datetime`` or a Column.

    A naive ``datetime`` or zone-less text is taken as UTC; an aware
    ``datetime`` is converted to UTC first. Casting text to a timestamp
    directly would read it in the session zone instead.
    """
    import datetime as _dt

    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        value = value.isoformat()
    return parse_utc(F.lit(str(value)))


def utc_iso_text(ts) -> Column:
    """An instant as zone-less ISO text in UTC, with microseconds only when non-zero."""
    wall = F.convert_timezone(None, F.lit("UTC"), _col(ts))
    whole = F.pmod(F.unix_micros(_col(ts)), F.lit(1_000_000)) == 0
    return F.when(whole, F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss")).otherwise(
        F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"))
