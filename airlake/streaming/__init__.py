"""Structured Streaming jobs: archive, keyed readings, hourly aggregates, polling."""
