"""Tables with a folder per UTC day, of which a run replaces only the days that it changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import utc_date
from airlake.operators.keyed import upsert
from airlake.session import stored

HOUR_DAY = "window_day"


def write_days(rows: DataFrame, path: str, day: str | Column) -> None:
    """Replace the days that ``rows`` hold in the table at ``path``, or start the table; other days' files stay."""
    (rows.repartition(day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day).parquet(path))


def start_hourly(rows: DataFrame, path: str) -> None:
    """Store hourly rows as a table with a folder per day."""
    write_days(rows.withColumn(HOUR_DAY, utc_date("window_start")), path, HOUR_DAY)


def read_hourly(spark, path: str) -> DataFrame:
    """The hourly table's rows; filters on ``window_day`` prune folders."""
    return spark.read.schema(f"{schemas.HOURLY_SCHEMA.toDDL()}, {HOUR_DAY} date").parquet(path)


def replace_hours(rows: DataFrame, path: str) -> None:
    """Put hourly rows into the table at ``path``: each replaces the row of its city and hour, or is added.

    Only days with a row that is new or differs are read in full and written again.
    """
    table = read_hourly(rows.sparkSession, path)
    rows = stored(rows.withColumn(HOUR_DAY, utc_date("window_start")).select(table.columns), "hours")
    changed = stored(rows.exceptAll(table.join(rows.select(HOUR_DAY).distinct(), HOUR_DAY, "left_semi").select(table.columns)), "changed-hours")
    if not changed.take(1):
        return
    days = changed.select(HOUR_DAY).distinct()
    # The new days are complete before the table's folders are touched, since they are made from these.
    merged = stored(upsert(table.join(days, HOUR_DAY, "left_semi").select(table.columns), changed, schemas.HOURLY_KEY), "merged-hours")
    write_days(merged, path, HOUR_DAY)
