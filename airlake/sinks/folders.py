"""Folders that readers see only when they are complete.

Spark skips folders whose names start with an underscore. A result is written to such a staging folder and then
renamed: one step on HDFS and local disks, so a run that fails halfway leaves nothing that a reader or a
later run would take for data.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _located(spark: SparkSession, path: str):
    """The path and its file system, by the session's Hadoop settings."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def qualified(spark: SparkSession, path: str) -> str:
    """The path as a URI; without a scheme it lies on the session's default file system, as for Spark's own readers."""
    where, system = _located(spark, path)
    return system.makeQualified(where).toString()


def folder_exists(spark: SparkSession, path: str) -> bool:
    where, system = _located(spark, path)
    return system.exists(where)


def write_complete(rows: DataFrame, path: str, by=(), accept: Callable[[str], bool] = lambda staged: True, **options) -> None:
    """Write rows as Parquet to a new folder, which appears once all of it is written and ``accept`` agrees.

    ``accept`` is called with the staging folder. If it refuses, or the write fails, the staging folder is
    removed and nothing appears at ``path``.
    """
    spark = rows.sparkSession
    target, system = _located(spark, path)
    if system.exists(target):
        raise FileExistsError(f"{path} exists already")
    staged = f"{target.getParent().toString()}/_staged-{uuid.uuid4().hex}"
    done = False
    try:
        rows.write.options(**options).partitionBy(*by).parquet(staged)
        if not accept(staged):
            raise RuntimeError(f"the rows written for {path} were not accepted")
        done = system.rename(_located(spark, staged)[0], target)
        if not done:
            raise RuntimeError(f"could not publish {path}")
    finally:
        if not done:
            system.delete(_located(spark, staged)[0], True)
