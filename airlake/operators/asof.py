"""As-of join: what was last known at a given time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake.functions import utc_date


def last_known(requests: DataFrame, points: DataFrame, key: str, value: str, out: str = "known") -> DataFrame:
    """Add to each request the ``value`` of its key's latest point at or before its ``timestamp``, however old.

    ``points`` hold at most one row per key and timestamp. A window over a whole key would put a
    city with a third of all points into one task. Here each UTC day of a key is a window of its own, and only the last
    value of each day is carried on to later days. Requests without an earlier point get NULL.
    """
    asked = requests.select(key, "timestamp").distinct().withColumn("_asked", F.lit(1)).withColumn(value, F.lit(None).cast(points.schema[value].dataType))
    line = asked.unionByName(points.where(F.col(value).isNotNull()).select(key, "timestamp", value, F.lit(0).alias("_asked"))) \
        .withColumn("_day", utc_date("timestamp"))
    in_day = Window.partitionBy(key, "_day").orderBy("timestamp", "_asked").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    line = line.withColumn("_same_day", F.last(value, True).over(in_day))
    days = line.groupBy(key, "_day").agg(F.max_by(value, F.when(F.col("_asked") == 0, F.col("timestamp"))).alias("_last"))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", F.last("_last", True).over(earlier).alias("_carried"))
    found = line.where("_asked = 1").join(carried, [key, "_day"]).select(key, "timestamp", F.coalesce("_same_day", "_carried").alias(out))
    return requests.join(found, [key, "timestamp"], "left")
