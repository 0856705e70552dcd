"""Air-quality sensor analytics on Spark.

Ingest nested JSON station readings, archive them as partitioned Parquet, keep
keyed speed-layer tables up to date, answer trend / latest-value / summary
reports, export serving tables, and prepare, train and score multi-step AQI
forecasts -- all as Spark DataFrame jobs.
"""

__all__ = ["session", "schemas"]
