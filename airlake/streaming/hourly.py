"""Hourly aggregates whose lateness is judged record by record.

The engine's watermark advances between micro-batches, so whether a late
record still counts depends on how the stream was cut into batches. This
job applies one rule whatever the batching: a record is ignored when its
hour ended at or before the watermark held when it arrived (the largest
event time of every earlier record minus the delay).

Each micro-batch (``foreachBatch``):

1. reads the previous batch's state: the high-water mark and the partial
   sums of the hours still open;
2. computes every record's watermark in arrival order, seeded with the
   carried high-water mark, and writes the late records to a side output;
3. adds the kept records' partial sums to the open hours and emits the
   full current value of every hour the batch changed, open ones included;
4. writes the new state, keeping only hours that can still change.

Every output of batch ``N`` goes to its own ``batch_id=N`` folder and is
computed only from batch ``N - 1``'s state, so a replayed batch rewrites
the same rows. Restarting from the checkpoint resumes the open hours.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake.functions import hour_start
from airlake.operators.feed import arrival_watermarks
from airlake.streaming.changelog import write_batch
from airlake.streaming.jobs import _trigger, speed_rows

MEAN_COLUMNS = {"aqi": "avg_aqi", "pm25": "avg_pm25", "pm10": "avg_pm10",
                "temperature": "avg_temperature", "humidity": "avg_humidity"}

PARTIAL_SCHEMA = T.StructType([
    T.StructField("city_name", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("rows", T.LongType()),
    T.StructField("max_aqi", T.IntegerType()),
    T.StructField("min_aqi", T.IntegerType()),
    *[f for c in MEAN_COLUMNS for f in (T.StructField(f"sum_{c}", T.DoubleType()),
                                        T.StructField(f"n_{c}", T.LongType()))],
])
# The high-water mark as epoch microseconds.
MARK_SCHEMA = T.StructType([T.StructField("high_micros", T.LongType())])


def _partials(kept: DataFrame) -> DataFrame:
    """Per city and hour: row count, AQI extremes, and sum and count of each mean's input."""
    return kept.groupBy("city_name", hour_start("timestamp").alias("window_start")).agg(
        F.count(F.lit(1)).alias("rows"), F.max("aqi").alias("max_aqi"), F.min("aqi").alias("min_aqi"),
        *[e for c in MEAN_COLUMNS for e in (F.sum(F.col(c).cast("double")).alias(f"sum_{c}"),
                                            F.count(c).alias(f"n_{c}"))])


def _merge(parts: DataFrame) -> DataFrame:
    """Combine partial sums of the same hour."""
    return parts.groupBy("city_name", "window_start").agg(
        F.sum("rows").cast("long").alias("rows"), F.max("max_aqi").alias("max_aqi"),
        F.min("min_aqi").alias("min_aqi"),
        *[e for c in MEAN_COLUMNS for e in (F.sum(f"sum_{c}").alias(f"sum_{c}"),
                                            F.sum(f"n_{c}").cast("long").alias(f"n_{c}"))])


def _finish(partials: DataFrame) -> DataFrame:
    """Hourly rows from partial sums (a mean is NULL when it had no input)."""
    means = {out: F.when(F.col(f"n_{c}") > 0, F.col(f"sum_{c}") / F.col(f"n_{c}"))
             for c, out in MEAN_COLUMNS.items()}
    return partials.select(
        "city_name", "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        means["avg_aqi"].alias("avg_aqi"), "max_aqi", "min_aqi",
        means["avg_pm25"].alias("avg_pm25"), means["avg_pm10"].alias("avg_pm10"),
        means["avg_temperature"].alias("avg_temperature"),
        means["avg_humidity"].alias("avg_humidity"),
        F.col("rows").alias("record_count"))


def process_batch(batch: DataFrame, batch_id: int, work_dir: str, delay_minutes: int = 10) -> None:
    """One micro-batch of the exact-lateness hourly aggregate (see the module notes).

    Every batch but the first needs the state that the one before it stored, and fails without it.
    """
    spark = batch.sparkSession

    def folder(name: str, n: int) -> str:
        return os.path.join(work_dir, name, f"batch_id={int(n)}")

    prev_mark = spark.read.schema(MARK_SCHEMA).parquet(folder("marks", batch_id - 1)).first() \
        if batch_id > 0 else None
    high = prev_mark["high_micros"] if prev_mark else None
    open_hours = spark.read.schema(PARTIAL_SCHEMA).parquet(folder("state", batch_id - 1)) \
        if batch_id > 0 else spark.createDataFrame([], PARTIAL_SCHEMA)

    rows = batch.where(F.col("city_name").isNotNull() & F.col("timestamp").isNotNull())
    seed = F.timestamp_micros(F.lit(high)) if high is not None else None
    marked = arrival_watermarks(rows, delay_minutes, seed=seed).persist()
    try:
        end = hour_start("timestamp") + F.expr("INTERVAL 1 HOUR")
        is_late = F.col("watermark").isNotNull() & (end <= F.col("watermark"))
        late = marked.where(is_late).select(
            "kafka_partition", "kafka_offset", "city_name", "timestamp",
            hour_start("timestamp").alias("window_start"), "watermark")
        write_batch(late, os.path.join(work_dir, "late"), batch_id)
        fresh = _partials(marked.where(~is_late))
        changed = fresh.select("city_name", "window_start")
        merged = _merge(open_hours.unionByName(fresh)).persist()
        write_batch(_finish(merged.join(changed, ["city_name", "window_start"], "left_semi")),
                    os.path.join(work_dir, "windows"), batch_id)
        batch_high = marked.agg(F.max(F.unix_micros("timestamp"))).first()[0]
        new_high = max([t for t in (high, batch_high) if t is not None], default=None)
        spark.createDataFrame([(new_high,)], MARK_SCHEMA).write.mode("overwrite").parquet(
            folder("marks", batch_id))
        still_open = merged
        if new_high is not None:
            closed_by = F.timestamp_micros(F.lit(new_high)) - F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
            still_open = merged.where(F.col("window_start") + F.expr("INTERVAL 1 HOUR") > closed_by)
        still_open.write.mode("overwrite").parquet(folder("state", batch_id))
        merged.unpersist()
    finally:
        marked.unpersist()


def hourly_metrics_exact(raw: DataFrame, work_dir: str, checkpoint: str, trigger: str | None = None,
                         delay_minutes: int = 10):
    """Start the exact-lateness hourly stream over topic records.

    Outputs below ``work_dir``: ``windows`` (changed hours per batch, read
    with :func:`airlake.streaming.changelog.merged_table` keyed on city and
    hour), ``late`` (the late-record side output), and the carried
    ``state`` and ``marks``.
    """
    def run(raw_batch: DataFrame, batch_id: int) -> None:
        process_batch(speed_rows(raw_batch), batch_id, work_dir, delay_minutes)

    writer = (raw.writeStream.foreachBatch(run).outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()

