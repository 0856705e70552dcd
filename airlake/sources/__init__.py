"""Readers for the stored tables, the topic feed and export formats."""

from airlake.sources.tables import (
    by_city,
    read_archive,
    read_csv,
    read_feed,
    read_jdbc,
    read_keyed,
    read_table,
    table_path,
)

__all__ = ["by_city", "read_archive", "read_csv", "read_feed", "read_jdbc", "read_keyed", "read_table",
           "table_path"]
