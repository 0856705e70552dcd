"""Live polling of the air-quality API as Spark jobs.

A cycle asks, per configured region, for the stations inside its
bounding box, then for each station's detail, stamps every message with
the cycle's start time and publishes it to both topics. The HTTP calls
run inside tasks (``mapInPandas``) through an injected ``transport``, a
picklable callable ``url -> (http_status, body)``; the rest of the cycle
reuses the replay operators, so a live cycle and a replayed capture give
the same messages.

As a stream, each cycle is an offset of a source of its own: the time at which it
starts. A cycle that fails is logged, and the next one follows after a shorter wait. Each cycle's outcome is
written last, so a restart neither polls nor publishes a finished cycle again. Only a
cycle that was interrupted midway is polled anew; to Kafka its messages may then go twice.
"""

from __future__ import annotations

import datetime as _dt
import json
import logging
import os
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from airlake import schemas
from airlake.operators import ingest
from airlake.session import ensure_checkpoint_dir
from airlake.sinks import publish
from airlake.sinks.folders import folder_exists
from airlake.streaming.changelog import read_log, write_batch
from airlake.streaming.jobs import _trigger

log = logging.getLogger(__name__)

Transport = Callable[[str], "tuple[int | None, str]"]

# Request paths of the public API: station search inside a box, and one
# station's detail feed.
STATION_LIST_PATH = "/map/bounds/?latlng={bounds}&token={token}"
STATION_DETAIL_PATH = "/feed/@{uid}/?token={token}"

#: Seconds before the next cycle, after one that went through and after one that failed.
WAIT_SECONDS, RETRY_SECONDS = 300, 60
OUTCOME_SCHEMA = "cycle_started timestamp, failed boolean, messages long, wait_seconds int, error string"

_RESPONSE_SCHEMA = ("request_key string, requested_at timestamp, http_status int, body string")


class ReplayTransport:
    """A transport answering from captured responses: ``{url: (http_status, body)}``.

    Unknown URLs answer 404 with an empty body. Used to replay captures
    offline and to test the polling path without a network.
    """

    def __init__(self, responses: dict):
        self.responses = dict(responses)

    def __call__(self, url: str):
        return self.responses.get(url, (404, ""))


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _call(transport: Transport, url: str):
    try:
        status, body = transport(url)
        return status, body
    except Exception as err:
        return None, f"request failed: {err}"


def fetch_lists(regions: DataFrame, transport: Transport, api_base: str, token: str) -> DataFrame:
    """One station-list response per region: ``city_name, requested_at, http_status, body``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for city, bounds in zip(pdf["city_name"], pdf["bounds"]):
                stamp = _now()
                status, body = _call(transport, api_base + STATION_LIST_PATH.format(bounds=bounds, token=token))
                out.append((city, stamp, status, body))
            yield pd.DataFrame(out, columns=["request_key", "requested_at", "http_status", "body"])

    return (regions.select("city_name", "bounds").mapInPandas(run, _RESPONSE_SCHEMA)
            .withColumnRenamed("request_key", "city_name"))


def fetch_details(stations: DataFrame, transport: Transport, api_base: str, token: str,
                  parallel_requests: int = 4, pause_seconds: float = 1.0) -> DataFrame:
    """One detail response per station ``uid``: ``uid, requested_at, http_status, body``.

    ``parallel_requests`` tasks issue the calls, each pausing
    ``pause_seconds`` after every request, which bounds the request rate
    against the API's quota. A failed request only affects its station.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for uid in pdf["uid"]:
                stamp = _now()
                status, body = _call(transport, api_base + STATION_DETAIL_PATH.format(uid=int(uid), token=token))
                out.append((str(int(uid)), stamp, status, body))
                if pause_seconds:
                    time.sleep(pause_seconds)
            yield pd.DataFrame(out, columns=["request_key", "requested_at", "http_status", "body"])

    ids = stations.select("uid").distinct().repartition(parallel_requests)
    return (ids.mapInPandas(run, _RESPONSE_SCHEMA)
            .select(F.col("request_key").cast("long").alias("uid"), "requested_at", "http_status", "body"))


def fetch_cycle(spark: SparkSession, regions: DataFrame, transport: Transport, api_base: str, token: str,
                cycle_started: _dt.datetime, **detail_options) -> tuple[DataFrame, DataFrame]:
    """All responses of one cycle: the regions' station lists and the listed stations' details.

    They are checkpointed to the shared folder as soon as they arrive, so each URL is requested once even though
    several steps read them, and a lost executor cannot make the cycle ask again.
    """
    ensure_checkpoint_dir(spark)
    stamp = F.try_to_timestamp(F.lit(cycle_started.isoformat() + "Z"))

    def kept(responses: DataFrame) -> DataFrame:
        return (responses.withColumn("cycle_started", stamp)
                .withColumn("request_id", F.monotonically_increasing_id()).checkpoint(eager=True))

    lists = kept(fetch_lists(regions, transport, api_base, token))
    ok, _ = ingest.unwrap_lists(lists)
    return lists, kept(fetch_details(ingest.list_stations(ok), transport, api_base, token, **detail_options))


def poll_cycle(spark: SparkSession, regions: DataFrame, transport: Transport, api_base: str, token: str,
               cycle_started: _dt.datetime | None = None, topics_path: str | None = None,
               bootstrap_servers: str | None = None, rejects_path: str | None = None,
               **detail_options) -> DataFrame:
    """Run one polling cycle and publish its messages to both topics; return the messages.

    All messages of the cycle share one ``fetch_timestamp``, the cycle's
    start. Below ``rejects_path`` the cycle adds the stations without a message, with the
    reason, to ``stations`` and the lists it abandoned to ``lists``.
    """
    lists, details = fetch_cycle(spark, regions, transport, api_base, token, cycle_started or _now(), **detail_options)
    messages, rejected, abandoned = ingest.replay_cycles(lists, details)
    if rejects_path:
        rejected.write.mode("append").parquet(f"{rejects_path}/stations")
        abandoned.write.mode("append").parquet(f"{rejects_path}/lists")
    if topics_path or bootstrap_servers:
        publish(messages.select("message"), schemas.TOPICS, path=topics_path,
                bootstrap_servers=bootstrap_servers)
    return messages


class PollCycles(DataSource):
    """Poll cycles as a stream of their start times, in microseconds since 1970.

    The option ``captured`` lists the starts of captured cycles. Without it each micro-batch is one cycle that
    starts now. An offset is the start of its last cycle, so a batch that is run again keeps its cycles.
    """

    @classmethod
    def name(cls) -> str:
        return "poll_cycles"

    def schema(self) -> str:
        return "started long"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _CycleReader(json.loads(self.options.get("captured", "null")))


class _CycleReader(DataSourceStreamReader):
    def __init__(self, captured: list[int] | None):
        self.captured = captured

    def initialOffset(self) -> dict:
        return {"started": 0}

    def latestOffset(self) -> dict:
        return {"started": time.time_ns() // 1000 if self.captured is None else max(self.captured, default=0)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        cycles = [end["started"]] if self.captured is None else self.captured
        return [InputPartition([c for c in sorted(cycles) if start["started"] < c <= end["started"]])]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        return ((started,) for started in partition.value)


def _cycles(spark: SparkSession, captured: list[int] | None = None) -> DataFrame:
    spark.dataSource.register(PollCycles)
    stream = spark.readStream.format("poll_cycles")
    return (stream if captured is None else stream.option("captured", json.dumps(captured))).load()


def finish_cycles(lists: DataFrame, details: DataFrame, work_dir: str, batch_id: int, bootstrap_servers: str | None = None) -> DataFrame:
    """Publish the messages of fetched cycles to both topics and record how each cycle ended.

    What a cycle lists before its first failed list is published. Offline, the records go to ``topics`` below ``work_dir``, in
    a folder per batch; the outcomes go to ``cycles``. Failed cycles are logged with the city and its error.
    """
    used, cycles = ingest.cut_at_failure(lists)
    messages = ingest.replay_cycles(used.select(*lists.columns), details)[0].persist()
    try:
        publish(messages.select("message"), schemas.TOPICS, bootstrap_servers=bootstrap_servers,
                path=os.path.join(work_dir, "topics", f"batch_id={batch_id}"), mode="overwrite")
        counts = messages.groupBy("cycle_started").agg(F.count("message").alias("messages"))
        failed = F.col("failed").isNotNull()
        outcomes = cycles.join(counts, "cycle_started", "left").select(
            "cycle_started", failed.alias("failed"), F.coalesce("messages", F.lit(0)).alias("messages"),
            F.when(failed, RETRY_SECONDS).otherwise(WAIT_SECONDS).alias("wait_seconds"),
            F.when(failed, F.concat_ws(": ", "failed.city_name", F.coalesce("failed.error", F.lit("no usable list")))).alias("error"))
        write_batch(outcomes, os.path.join(work_dir, "cycles"), batch_id)
    finally:
        messages.unpersist()
    written = lists.sparkSession.read.schema(OUTCOME_SCHEMA).parquet(os.path.join(work_dir, "cycles", f"batch_id={batch_id}"))
    for cycle in written.where("failed").toLocalIterator():
        log.error("cycle of %s failed: %s", cycle.cycle_started, cycle.error)
    return written


def _finished(spark: SparkSession, work_dir: str, batch_id: int) -> bool:
    return folder_exists(spark, os.path.join(work_dir, "cycles", f"batch_id={batch_id}", "_SUCCESS"))


def replay_stream(lists: DataFrame, details: DataFrame, work_dir: str) -> StreamingQuery:
    """Run captured cycles through the poller's stream, until all are finished.

    ``lists`` and ``details`` are tables of captured responses. Cycles that an earlier run with the same
    ``work_dir`` finished are not taken again.
    """
    spark = lists.sparkSession
    starts = [r[0] for r in lists.select(F.unix_micros("cycle_started")).distinct().collect()]

    def run(batch: DataFrame, batch_id: int) -> None:
        if not _finished(spark, work_dir, batch_id):
            cycles = batch.select(F.timestamp_micros("started").alias("cycle_started")).persist()
            finish_cycles(*(t.join(cycles, "cycle_started", "left_semi") for t in (lists, details)), work_dir, batch_id)
            cycles.unpersist()

    writer = _cycles(spark, starts).writeStream.foreachBatch(run).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    return _trigger(writer, "available-now").start()


def poll_stream(spark: SparkSession, regions: DataFrame, transport: Transport, api_base: str, token: str, work_dir: str,
                every: str = f"{RETRY_SECONDS} seconds", bootstrap_servers: str | None = None, **detail_options) -> StreamingQuery:
    """Poll without an end: a cycle starts five minutes after the last one ended, or one minute if that failed.

    The stream looks ``every`` minute whether a cycle is due. Nothing that a cycle meets ends the stream: an error outside
    the responses makes a failed cycle too. Topics (without ``bootstrap_servers``), outcomes and
    checkpoint lie below ``work_dir``; a restart goes on with the next cycle.
    """
    outcomes = os.path.join(work_dir, "cycles")
    last = read_log(spark, outcomes, spark.createDataFrame([], OUTCOME_SCHEMA).schema).agg(
        F.max(F.unix_seconds("cycle_started") + F.col("wait_seconds"))).first()[0]
    due = [last or 0]

    def run(batch: DataFrame, batch_id: int) -> None:
        started = batch.first()[0]
        if _finished(spark, work_dir, batch_id) or started < due[0] * 1_000_000:
            return
        stamp = _dt.datetime.fromtimestamp(started / 1e6, _dt.timezone.utc).replace(tzinfo=None)
        try:
            found = fetch_cycle(spark, regions, transport, api_base, token, stamp, **detail_options)
            wait = finish_cycles(*found, work_dir, batch_id, bootstrap_servers).first().wait_seconds
        except Exception as error:
            if "InterruptedException" in str(error):
                # The stream is being stopped: this is no outcome of the cycle, and one already written stays.
                raise
            log.exception("cycle of %s failed", stamp)
            wait = RETRY_SECONDS
            failed = spark.range(1).select(F.timestamp_micros(F.lit(started)).alias("cycle_started"), F.lit(True).alias("failed"),
                                           F.lit(0).cast("long").alias("messages"), F.lit(wait).alias("wait_seconds"), F.lit(str(error)).alias("error"))
            write_batch(failed, outcomes, batch_id)
        due[0] = time.time() + wait

    writer = _cycles(spark).writeStream.foreachBatch(run).option("checkpointLocation", os.path.join(work_dir, "checkpoint"))
    return _trigger(writer, every).start()
