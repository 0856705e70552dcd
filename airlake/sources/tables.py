"""Batch readers.

Every reader returns a lazy DataFrame; column pruning and filters written
later by the caller reach the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlake import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``, or a folder of that name."""
    candidate = os.path.join(data_dir, f"{name}.parquet")
    if os.path.exists(candidate) or "://" in data_dir:
        return candidate
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def by_city(spark: SparkSession, path: str) -> bool:
    """Whether an archive has a folder per city: a partition column is there even if the schema omits it."""
    return "city_name" in spark.read.schema("aqi int").parquet(path).columns


def read_archive(spark: SparkSession, path: str, with_day: bool = False) -> DataFrame:
    """Scan the nested reading archive.

    Works on a single Parquet file and on the city-partitioned folder the
    archive stream writes; there ``city_name`` comes back from the folder
    names. The default partition holds the NULL city and the empty name,
    which are told apart by the name stored in its files. The declared schema
    keeps column types stable and stops partition-value type inference from
    turning a numeric-looking city name into a number. ``with_day`` also
    returns the ``fetch_day`` partition column of an archive written by day.
    """
    schema = T.StructType([T.StructField(schemas.EXACT_CITY, T.StringType()), *schemas.ARCHIVE_SCHEMA.fields])
    if with_day:
        schema = T.StructType(schema.fields + [T.StructField("fetch_day", T.DateType())])
    df = spark.read.schema(schema).parquet(path)
    if by_city(spark, path):
        # Two filtered reads, so that a filter on the city still prunes folders.
        unnamed = df.where(df.city_name.isNull()).withColumn("city_name", F.col(schemas.EXACT_CITY))
        df = df.where(df.city_name.isNotNull()).unionByName(unnamed)
    return df.select(*schemas.MESSAGE_FIELDS, *(["fetch_day"] if with_day else []))


def read_feed(spark: SparkSession, path: str, topics=None, partitions: int | None = None) -> DataFrame:
    """Captured topic records (topic, partition, offset, broker time, key, value).

    The topic filter is pushed to the scan. Splits are read as they are;
    ``partitions`` shuffles the records into that many first, for a capture
    that is one small file whose records are costly to decode.
    """
    df = spark.read.parquet(path)
    if topics:
        df = df.where(df.topic.isin(list(topics)))
    return df.repartition(partitions) if partitions else df


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export with a declared schema.

    Timestamps are read to the microsecond in UTC and an empty field is NULL.
    """
    return (spark.read
            .option("header", "true")
            .option("timestampFormat", schemas.CSV_TIMESTAMP_FORMAT)
            .option("multiLine", "true")
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .option("mode", "FAILFAST")
            .schema(schema)
            .csv(path))


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              column: str | None = None, lower_bound=None, upper_bound=None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a serving table over JDBC, split on a numeric or time column when given.

    Credentials come from ``properties``; nothing is read from the
    environment. Splitting on ``column`` gives ``num_partitions`` parallel
    range queries instead of one single-connection scan.
    """
    props = dict(properties or {})
    if column is not None:
        return spark.read.jdbc(url, table, column=column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_keyed(spark: SparkSession, table: str, *, keyspace: str | None = None,
               base_path: str | None = None, log_path: str | None = None, keys=None) -> DataFrame:
    """Batch scan of a speed-layer keyed table.

    With ``keyspace`` this reads the Cassandra table through its Spark
    connector (filters on the partition key are pushed to the store).
    Offline, the table is a Parquet base at ``base_path`` with the stream's
    change log at ``log_path`` applied (last write per key wins).
    """
    if keyspace:
        return (spark.read.format("org.apache.spark.sql.cassandra")
                .option("keyspace", keyspace).option("table", table).load())
    from airlake.streaming.changelog import merged_table

    base = spark.read.parquet(base_path)
    if not log_path:
        return base
    return merged_table(spark, base, log_path, keys)
