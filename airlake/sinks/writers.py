"""Batch writers.

None of them brings rows to the driver: every write runs on the executors,
partition by partition.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import utc_literal


def publish(messages: DataFrame, topics=schemas.TOPICS, *, bootstrap_servers: str | None = None,
            path: str | None = None, message_col: str = "message", mode: str = "append") -> None:
    """Send every message to each topic.

    With ``bootstrap_servers`` this is the Kafka sink (the producer's
    ``acks=all`` and retries are set as ``kafka.`` options); the sends to
    the two topics are separate writes and so are not atomic. With ``path``
    the records are written as Parquet partitioned by ``topic``, the
    offline form used for replays and tests; ``mode="overwrite"`` replaces
    what an interrupted attempt left there.
    """
    records = messages.select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
                              F.col(message_col).cast("string").alias("value"))
    if bootstrap_servers:
        (records.write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "all")
         .option("kafka.retries", "3")
         .save())
        return
    if not path:
        raise ValueError("give bootstrap_servers or path")
    records.write.mode(mode).partitionBy("topic").parquet(path)


def replace_serving(df: DataFrame, url: str, table: str, properties: dict | None = None,
                    num_partitions: int | None = None) -> None:
    """Replace a JDBC serving table in full.

    ``truncate=true`` empties the existing table instead of dropping it, so
    its indexes and grants survive. ``num_partitions`` bounds the number of
    concurrent connections. Credentials come from ``properties``.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    (out.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=dict(properties or {})))


def replace_documents(df: DataFrame, target: str, *, mongo_uri: str | None = None,
                      database: str | None = None, collection: str | None = None) -> None:
    """Replace a document collection: delete every document, then insert the new set.

    With ``mongo_uri`` this uses the MongoDB Spark connector in overwrite
    mode. Otherwise ``target`` is a folder of JSON-lines files written in
    overwrite mode; NULL fields are written explicitly, and empty input
    leaves an empty collection.
    """
    if mongo_uri:
        (df.write.format("mongodb").mode("overwrite")
         .option("connection.uri", mongo_uri)
         .option("database", database).option("collection", collection)
         .save())
        return
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(target)


def export_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header; timestamps to the microsecond with their UTC offset.

    Text with commas, quotes, line breaks and Unicode is quoted and escaped
    so that :func:`airlake.sources.read_csv` reads it back unchanged. An
    empty string is written quoted, to stay distinct from NULL.
    """
    (df.write.mode("overwrite")
     .option("header", "true")
     .option("timestampFormat", schemas.CSV_TIMESTAMP_FORMAT)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("quoteAll", "false")
     .option("emptyValue", '""')
     .option("encoding", "UTF-8")
     .csv(path))


def _complete(predictions: DataFrame) -> DataFrame:
    """The columns of a forecast; refuses rows with a NULL value."""
    rows = predictions.select("aqi", "city", "timestamp")
    if rows.where(F.col("aqi").isNull() | F.col("city").isNull() | F.col("timestamp").isNull()).take(1):
        raise ValueError("a prediction has a NULL aqi, city or timestamp")
    return rows


def append_predictions_jdbc(predictions: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append forecast rows ``(city, timestamp, aqi)`` to a database's predictions table.

    The table gives each row its ``id`` and ``created_at`` by default values.
    """
    _complete(predictions).write.mode("append").jdbc(url, table, properties=dict(properties or {}))


def append_predictions(predictions: DataFrame, path: str, existing: DataFrame | None = None) -> DataFrame | None:
    """Append forecast rows ``(city, timestamp, aqi)`` to the predictions table at ``path``.

    New rows get ids after the largest existing id and ``created_at`` set
    to the run's clock; existing rows stay. Rows with a NULL value are
    refused, and an empty forecast writes nothing. ``existing`` is the
    current table when it does not live at ``path`` yet (it is copied
    there first). Returns the appended rows, or None when nothing was
    written.
    """
    spark = predictions.sparkSession
    if existing is not None:
        existing.select(*schemas.PREDICTION_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    rows = _complete(predictions)
    if not rows.take(1):
        return None
    # Two scalars, read once, so the new rows are fixed before the append.
    top = spark.read.parquet(path).agg(F.max("id")).first()[0] or 0
    now = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None).isoformat()
    order = Window.orderBy("city", "timestamp")
    new = (rows.withColumn("id", (F.lit(int(top)) + F.row_number().over(order)).cast("long"))
           .withColumn("created_at", utc_literal(now))
           .select(*schemas.PREDICTION_SCHEMA.fieldNames()))
    new.write.mode("append").parquet(path)
    return new
