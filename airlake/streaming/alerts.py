"""Alerts when a station enters or leaves the red AQI band, from keyed state that the engine keeps.

The state of a station is the time and band of its last used reading. It lives in the query's checkpoint together with
the read offsets and the list of written files, so a restart neither loses an alert nor repeats one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from airlake import schemas
from airlake.functions import parse_utc
from airlake.operators.parse import parse_messages
from airlake.streaming.jobs import _trigger

RED = 100
ALERT_SCHEMA = "city_name string, idx int, timestamp timestamp, event string, aqi int"
_ARRIVAL = ("kafka_timestamp", "kafka_partition", "kafka_offset")
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def band_changes(time: np.ndarray, aqi: np.ndarray, last: int | None, red: bool, limit: int = RED) -> tuple[np.ndarray, np.ndarray]:
    """Which of a station's readings are used, and which of them change its band.

    ``time`` and ``aqi`` are in order of arrival. A reading no later than the last used one is ignored; ``last`` and
    ``red`` are the time and band of the one before these.
    """
    before = np.append(np.iinfo(np.int64).min if last is None else last, time)
    used = time > np.maximum.accumulate(before)[:-1]
    now = aqi[used] >= limit
    changed = used.copy()
    changed[used] = now != np.append(red, now)[:-1]
    return used, changed


class _RedBand(StatefulProcessor):
    def init(self, handle) -> None:
        self.last = handle.getValueState("last", "micros long, red boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        # A station reports once in each poll cycle, so a batch holds few of its readings.
        batch = pd.concat(list(rows)).sort_values(["arrived", "kafka_partition", "kafka_offset"], ignore_index=True)
        last, red = self.last.get() if self.last.exists() else (None, False)
        time, aqi = batch["micros"].to_numpy(), batch["aqi"].to_numpy()
        used, changed = band_changes(time, aqi, last, red)
        if used.any():
            self.last.update((int(time[used][-1]), bool(aqi[used][-1] >= RED)))
        yield pd.DataFrame({"city_name": key[0], "idx": key[1], "micros": time[changed], "aqi": aqi[changed]})

    def close(self) -> None:
        pass


def station_alerts(raw: DataFrame) -> DataFrame:
    """Alerts from a stream of topic records: a row for each reading that changes its station's band.

    A station is red while its last used AQI is at least 100, and not red before its first. Records lacking a city, a
    station, an AQI or a valid time are ignored, and so are repeats and readings older than the last used one.
    """
    schema = T.StructType([schemas.MESSAGE_SCHEMA[name] for name in ("city_name", "idx", "aqi", "fetch_timestamp")])
    readings = parse_messages(raw, schema, keep=_ARRIVAL).select(
        "city_name", "idx", "aqi", F.unix_micros(parse_utc("fetch_timestamp")).alias("micros"),
        F.unix_micros("kafka_timestamp").alias("arrived"), "kafka_partition", "kafka_offset").dropna(subset=["city_name", "idx", "aqi", "micros"])
    changes = readings.groupBy("city_name", "idx").transformWithStateInPandas(
        _RedBand(), "city_name string, idx int, micros long, aqi int", "Append", "None")
    event = F.when(F.col("aqi") >= RED, "raised").otherwise("cleared")
    return changes.select("city_name", "idx", F.timestamp_micros("micros").alias("timestamp"), event.alias("event"), "aqi")


def alert_stream(raw: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append the alerts of a topic to Parquet files at ``path``.

    Keyed state of this kind needs the RocksDB store. A query keeps the store that it starts with, so the session's
    setting is changed only for the start.
    """
    spark = raw.sparkSession
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        writer = station_alerts(raw).writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
        return _trigger(writer, trigger).start(path)
    finally:
        spark.conf.set(_STATE_STORE, before)
