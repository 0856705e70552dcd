"""Maintenance of the reading archive: few large files, and additions that can be repeated."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.sinks.folders import write_complete
from airlake.sources.tables import read_archive

#: Size of an archive file: large enough for long scans, small enough for a task.
FILE_BYTES = 256 << 20
#: Most bytes of readings, as JSON text, that one task sorts and writes.
TASK_BYTES = 512 << 20


def _measured(spark: SparkSession, path: str) -> tuple[int, int]:
    """Bytes and rows of an archive's files, from their footers."""
    files = spark.read.schema("aqi int").parquet(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    each = files.groupBy("file").agg(F.max("size").alias("size"), F.count(F.lit(1)).alias("n"))
    return tuple(each.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first())


def compact_archive(spark: SparkSession, path: str, out_path: str, file_bytes: int = FILE_BYTES) -> None:
    """Rewrite an archive's rows to a new folder ``out_path`` with as few files as ``file_bytes`` allows.

    The stream adds a file for every city and batch, and scans then spend their time opening files. The
    rows are cut by city and time into equal ranges, one for each task, so a large city's share is
    spread. Stored and unpacked bytes are both measured: readings that repeat take little room in a
    file, but a task still has to sort them whole. The old files are only read. The new folder
    appears when it is complete and holds as many rows as the old one then has; if readings were added
    meanwhile, the run fails and nothing changes. Readers switch to the new folder when it suits them.
    """
    size, n = _measured(spark, path)
    rows = read_archive(spark, path)
    unpacked = rows.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    tasks = max(1, -(-size // file_bytes), -(-unpacked // TASK_BYTES))
    per_file = max(1, -(-n // tasks))
    # The row number cuts readings of one city and time, too.
    exact = (rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(tasks, "city_name", "fetch_timestamp", "_row")
             .sortWithinPartitions("city_name", "fetch_timestamp")
             .withColumn(schemas.EXACT_CITY, F.col("city_name")).select(*schemas.MESSAGE_FIELDS, schemas.EXACT_CITY))

    def complete(staged: str) -> bool:
        return spark.read.schema("aqi int").parquet(staged).count() == spark.read.schema("aqi int").parquet(path).count()

    # Ranges are cut by a sample of the rows, so some are longer than others.
    write_complete(exact, out_path, ["city_name"], complete, maxRecordsPerFile=per_file + per_file // 2)


def append_archive(rows: DataFrame, archive_dir: str) -> str:
    """Add rows to an archive folder as a part of their own, which appears all at once; return the part's folder."""
    part = os.path.join(archive_dir, f"part={uuid.uuid4().hex}")
    write_complete(rows.select("*", F.col("city_name").alias(schemas.EXACT_CITY)), part, ["city_name"])
    return part
