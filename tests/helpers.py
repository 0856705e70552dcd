"""Comparison helpers: rows as sorted, normalised tuples."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def norm(v, digits: int = 9):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v), digits)
    return v


def rows(records, digits: int = 9):
    return sorted((tuple(norm(x, digits) for x in r) for r in records), key=repr)


def spark_rows(df, digits: int = 9):
    return rows(df.collect(), digits)


def duck_rows(con, sql: str, digits: int = 9):
    return rows(con.execute(sql).fetchall(), digits)
