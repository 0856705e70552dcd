"""Serving exports: the flat serving table, the document collection, CSV, inventory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake import schemas
from airlake.operators import flatten, reports
from airlake.plans.serving import archive
from airlake.session import run_dir
from airlake.sinks import export_csv as write_csv
from airlake.sinks import replace_documents, replace_serving
from airlake.sources import by_city, read_csv, table_path


def _write_report(by_city: DataFrame, folder: str, count: str = "records") -> None:
    """Write the rows per city, and from them the total, below a folder."""
    by_city.write.mode("overwrite").parquet(os.path.join(folder, "report_by_city"))
    written = by_city.sparkSession.read.schema(by_city.schema).parquet(os.path.join(folder, "report_by_city"))
    written.agg(F.sum(count).alias("total")).write.mode("overwrite").parquet(os.path.join(folder, "report_total"))


def serving_sync(spark: SparkSession, data_dir: str, url: str | None = None, table: str = "air_quality_data",
                 properties: dict | None = None, out_dir: str | None = None,
                 csv_path: str | None = None) -> DataFrame:
    """Flatten the whole archive into the 22-column serving table and replace it in full.

    With ``url`` the table is replaced over JDBC; otherwise it is written as
    Parquet under ``out_dir``. The flattened rows are written once and the
    report (total rows and rows per city) is read from what was written, so
    the archive is scanned once. Returns the serving table.
    """
    rows = flatten.flatten_serving(archive(spark, data_dir))
    out_dir = out_dir or run_dir(spark, "serving")
    path = os.path.join(out_dir, table)
    rows.write.mode("overwrite").parquet(path)
    served = spark.read.schema(schemas.SERVING_SCHEMA).parquet(path)
    if url:
        replace_serving(served, url, table, properties)
    if csv_path:
        write_csv(served, csv_path)
    _write_report(reports.count_by_city(served), out_dir)
    return served


SERVING_SYNC_SQL = """
SELECT fetch_timestamp, city_name, idx, aqi, dominentpol AS dominant_pollutant,
       city.name AS station_name, city.geo[1] AS latitude, city.geo[2] AS longitude,
       city.url AS station_url, time.s AS measurement_time, time.iso AS measurement_time_iso,
       iaqi['pm25'].v AS pm25, iaqi['pm10'].v AS pm10, iaqi['o3'].v AS ozone, iaqi['no2'].v AS no2,
       iaqi['so2'].v AS so2, iaqi['co'].v AS co, iaqi['t'].v AS temperature,
       iaqi['h'].v AS humidity, iaqi['p'].v AS pressure, iaqi['w'].v AS wind_speed,
       TRY_CAST(fetch_timestamp AS TIMESTAMP) AS timestamp
FROM reading_archive"""


def document_sync(spark: SparkSession, data_dir: str, target: str | None = None,
                  mongo_uri: str | None = None, database: str | None = None,
                  collection: str | None = None) -> DataFrame:
    """Flatten the whole archive into 21-field documents and replace the collection.

    Documents go to MongoDB when ``mongo_uri`` is given, else to JSON-lines
    files at ``target``; NULL fields are written explicitly. The report
    (total and per-city counts, by count descending) goes to ``target`` with
    ``_report`` added; it is computed from the files written, or from the
    documents sent to MongoDB. Returns the collection as read back.
    """
    docs = flatten.flatten_documents(archive(spark, data_dir))
    target = target or os.path.join(run_dir(spark, "documents"), "measurements")
    replace_documents(docs, target, mongo_uri=mongo_uri, database=database, collection=collection)
    written = docs if mongo_uri else spark.read.schema(docs.schema).json(target)
    _write_report(reports.count_by_city(written, "count").orderBy(F.col("count").desc()), target + "_report", "count")
    return written


DOCUMENT_SYNC_SQL = """
SELECT fetch_timestamp, city_name, idx, aqi, dominentpol,
       city.name AS station_name, city.geo[1] AS latitude, city.geo[2] AS longitude,
       city.url AS station_url, time.s AS measurement_time, time.iso AS measurement_time_iso,
       iaqi['pm25'].v AS pm25, iaqi['pm10'].v AS pm10, iaqi['o3'].v AS ozone, iaqi['no2'].v AS no2,
       iaqi['so2'].v AS so2, iaqi['co'].v AS co, iaqi['t'].v AS temperature,
       iaqi['h'].v AS humidity, iaqi['p'].v AS pressure, iaqi['w'].v AS wind_speed
FROM reading_archive"""


def export_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the serving rows as headed CSV and read them back with the declared schema."""
    rows = flatten.flatten_serving(archive(spark, data_dir))
    path = path or os.path.join(run_dir(spark, "export"), "serving.csv")
    write_csv(rows, path)
    return read_csv(spark, path, schemas.SERVING_SCHEMA)


def archive_inventory(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Number of archive files and bytes per city partition.

    An archive with a folder per city is only listed, never read. Without
    such folders a city's files are those that hold its readings, so cities
    may share files.
    """
    path = path or table_path(data_dir, "reading_archive")
    if by_city(spark, path):
        listing = "path string, modificationTime timestamp, length long, content binary, city_name string"
        listed = spark.read.format("binaryFile").schema(listing).option("pathGlobFilter", "*.parquet").load(path)
        return listed.groupBy("city_name").agg(F.count("path").alias("files"), F.sum("length").alias("bytes"))
    files = spark.read.schema(schemas.ARCHIVE_SCHEMA).parquet(path).select(
        "city_name", F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_size").alias("file_size"))
    per_file = files.groupBy("city_name", "file_path").agg(F.max("file_size").alias("file_size"))
    return per_file.groupBy("city_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("file_size").cast("long").alias("bytes"))
