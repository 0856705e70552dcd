"""Upkeep of the stored tables: compaction and repair of the archive, corrected hours, daily summaries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import hour_start, parse_utc
from airlake.operators import feed as audits
from airlake.operators import flatten, repair, reports, summaries
from airlake.plans.feed import feed, realtime_readings
from airlake.plans.serving import archive
from airlake.session import run_dir, stored
from airlake.sinks.archive import FILE_BYTES, append_archive, compact_archive
from airlake.sinks.by_day import HOUR_DAY, read_hourly, replace_hours, start_hourly, write_days
from airlake.sinks.folders import folder_exists
from airlake.sources import read_archive, read_table, table_path


def archive_compaction(spark: SparkSession, data_dir: str, out_dir: str | None = None, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the archive's many small files into few large ones, partitioned by city, without changing its rows.

    The new archive appears at ``out_dir`` (by default in a new folder) when it is complete; the old one stays as it is.
    """
    out_dir = out_dir or os.path.join(run_dir(spark, "compacted"), "archive")
    compact_archive(spark, table_path(data_dir, "reading_archive"), out_dir, file_bytes)
    return read_archive(spark, out_dir)


def archive_repair(spark: SparkSession, data_dir: str, additions_dir: str | None = None) -> DataFrame:
    """Add the readings that reached only the realtime topic to the archive; return the added rows.

    They are written to ``additions_dir`` (by default a new folder), which belongs to the archive as the stored table does:
    readings in either are not added again, so a second run adds nothing. Each run's rows appear all at
    once, so a run after a failed one adds them once.
    """
    additions_dir = additions_dir or os.path.join(run_dir(spark, "repaired"), "archive")
    held = archive(spark, data_dir)
    if folder_exists(spark, additions_dir):
        held = held.unionByName(read_archive(spark, additions_dir))
    rows = stored(repair.without_archived(repair.unarchived(feed(spark, data_dir)), held), "repair")
    if not rows.take(1):
        return rows
    return read_archive(spark, append_archive(rows, additions_dir))


def _hourly_table(spark: SparkSession, data_dir: str, table_dir: str | None) -> str:
    """The folder of the day-partitioned hourly table; a new one starts with the stored rows."""
    table_dir = table_dir or os.path.join(run_dir(spark, "hourly"), "hourly_metrics")
    if not folder_exists(spark, table_dir):
        start_hourly(read_table(spark, data_dir, "hourly_store"), table_dir)
    return table_dir


def late_correction(spark: SparkSession, data_dir: str, table_dir: str | None = None, delay_minutes: int = 10) -> DataFrame:
    """Recompute the hours that the stream closed before all their readings had come; return the hourly table.

    Each city and hour with a late reading is computed from all its readings and replaced in the table at
    ``table_dir``. Days without such an hour are not written again, nor is any day if nothing changes.
    """
    table_dir = _hourly_table(spark, data_dir, table_dir)
    readings = realtime_readings(spark, data_dir).withColumn("window_start", hour_start("timestamp"))
    late = audits.late_rows(readings.drop("window_start"), delay_minutes).select("city_name", "window_start").distinct()
    incomplete = readings.join(stored(late, "late-hours"), ["city_name", "window_start"], "left_semi")
    replace_hours(reports.hourly_aggregate(incomplete), table_dir)
    return read_hourly(spark, table_dir).drop(HOUR_DAY)


def hourly_backfill_days(spark: SparkSession, data_dir: str, first: str = "2026-04-08", last: str = "2026-04-10",
                         table_dir: str | None = None) -> DataFrame:
    """Rebuild the hourly rows of some days (both ends included) from the archive; return the hourly table.

    Only these days are read from the archive, and only those that change are written.
    """
    table_dir = _hourly_table(spark, data_dir, table_dir)
    messages = archive(spark, data_dir)
    rows = flatten.filter_time(flatten.flatten_speed(messages, keep=("fetch_timestamp",)), f"{first} 00:00:00", f"{last} 23:59:59.999999",
                               text_column="fetch_timestamp").where(F.col("city_name").isNotNull())
    replace_hours(reports.hourly_aggregate(rows), table_dir)
    return read_hourly(spark, table_dir).drop(HOUR_DAY)


def summarise_days(spark: SparkSession, data_dir: str, summaries_dir: str, first: str, last: str) -> None:
    """Store the daily summaries of some days of the archive (both ends included); other days' summaries stay."""
    timed = flatten.filter_time(archive(spark, data_dir).withColumn("timestamp", parse_utc("fetch_timestamp")), f"{first} 00:00:00",
                                f"{last} 23:59:59.999999", text_column="fetch_timestamp")
    write_days(summaries.daily_summaries(timed), summaries_dir, "day")


def rolling_summary(spark: SparkSession, data_dir: str, days: int = 7, summaries_dir: str | None = None) -> DataFrame:
    """Per city and day, stations and typical and high AQI over the last ``days`` days.

    The answer comes from the summaries stored at ``summaries_dir``, whatever the range; the archive is read
    only to start them.
    """
    summaries_dir = summaries_dir or os.path.join(run_dir(spark, "summaries"), "daily")
    if not folder_exists(spark, summaries_dir):
        write_days(summaries.daily_summaries(archive(spark, data_dir)), summaries_dir, "day")
    return summaries.rolling(spark.read.parquet(summaries_dir), days)
