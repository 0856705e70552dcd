"""Readings that the archive lacks because their second send failed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators.feed import topic_mismatch
from airlake.operators.parse import all_fields_null, parse_messages
from airlake.session import stored

#: What identifies a reading in the archive.
READING = ("fetch_timestamp", "city_name", "idx")


def unarchived(feed: DataFrame) -> DataFrame:
    """Messages that reached only the realtime topic, as archive rows: one for each distinct value that has any field."""
    one_sided = topic_mismatch(feed.where(F.col("value").isNotNull()))
    rows = parse_messages(one_sided.where(F.col("present_in") == schemas.REALTIME_TOPIC), keep=())
    return rows.where(~all_fields_null(schemas.MESSAGE_FIELDS))


def without_archived(rows: DataFrame, archive: DataFrame) -> DataFrame:
    """The rows whose reading (time, city and station; NULL equals NULL) the archive does not hold.

    ``rows`` are few and the archive is large. The archive is therefore read only between the first and last time
    of the rows, and reduced to the readings that they name before it takes part in the anti-join.
    """
    rows = stored(rows, "unarchived")
    first, last, timeless = rows.agg(F.min("fetch_timestamp"), F.max("fetch_timestamp"), F.count_if(F.col("fetch_timestamp").isNull())).first()
    near = F.col("fetch_timestamp").between(first, last)
    wanted = rows.select(*[F.col(c).alias(f"_{c}") for c in READING]).distinct()

    def same(left: DataFrame, right: DataFrame):
        return [left[c].eqNullSafe(right[f"_{c}"]) for c in READING]

    keys = archive.where(near | F.col("fetch_timestamp").isNull() if timeless else near).select(*READING)
    held = keys.join(wanted, same(keys, wanted), "left_semi").distinct().select(*[F.col(c).alias(f"_{c}") for c in READING])
    held = stored(held, "archived")
    return rows.join(held, same(rows, held), "left_anti")
