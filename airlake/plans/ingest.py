"""Jobs over captured API responses: station discovery, rejects, cycle replay."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import ingest
from airlake.session import run_dir
from airlake.sinks import publish
from airlake.sources import read_table
from airlake.streaming import polling


def discover_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station per successful station-list response."""
    ok, _ = ingest.unwrap_lists(read_table(spark, data_dir, "station_lists"))
    return ingest.list_stations(ok).drop("requested_at")


def list_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-list responses that cannot be used, with the API's error text."""
    _, rejected = ingest.unwrap_lists(read_table(spark, data_dir, "station_lists"))
    return rejected.select("request_id", "cycle_started", "city_name", "http_status", "error")


def detail_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-detail responses that cannot become messages, with the reason."""
    return ingest.detail_rejects(read_table(spark, data_dir, "station_details"))


def stations_in_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed stations labelled with every configured city whose box contains them."""
    ok, _ = ingest.unwrap_lists(read_table(spark, data_dir, "station_lists"))
    stations = (ingest.list_stations(ok).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
                .select("uid", "lat", "lon").distinct())
    return ingest.stations_in_bounds(stations, read_table(spark, data_dir, "regions"))


def poll_cycle_replay(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild each captured cycle's messages and publish them to both topics.

    The messages go to ``<out_dir>/topics`` (one folder per topic), rejected
    stations and abandoned lists to ``<out_dir>/rejected_stations`` and
    ``<out_dir>/abandoned_lists``. Returns the messages.
    """
    out_dir = out_dir or run_dir(spark, "poll-replay")
    cached: list = []
    try:
        messages, rejected, abandoned = ingest.replay_cycles(
            read_table(spark, data_dir, "station_lists"), read_table(spark, data_dir, "station_details"),
            keep=cached)
        messages.write.mode("overwrite").parquet(os.path.join(out_dir, "messages"))
        rejected.write.mode("overwrite").parquet(os.path.join(out_dir, "rejected_stations"))
        abandoned.write.mode("overwrite").parquet(os.path.join(out_dir, "abandoned_lists"))
    finally:
        for frame in cached:
            frame.unpersist()
    messages = spark.read.schema(messages.schema).parquet(os.path.join(out_dir, "messages"))
    publish(messages.select("message"), schemas.TOPICS, path=os.path.join(out_dir, "topics"))
    return messages


def polling_recovery(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run captured poll cycles as the unattended stream would; return how each ended and the wait before the next.

    A failed cycle keeps what it published, is logged and does not end the stream. With the ``work_dir`` of an earlier run
    only cycles that it did not finish are taken.
    """
    work_dir = work_dir or run_dir(spark, "polling")
    polling.replay_stream(read_table(spark, data_dir, "station_lists"), read_table(spark, data_dir, "station_details"), work_dir).awaitTermination()
    return spark.read.schema(polling.OUTCOME_SCHEMA).parquet(os.path.join(work_dir, "cycles")).select(
        "cycle_started", "failed", "messages", "wait_seconds")
