"""Sinks: CSV folders, catalog tables, partitioned exports and the report text."""

from orderlake.sinks.files import (
    CSV_WRITE_OPTIONS,
    read_csv_export,
    replace_jdbc_table,
    replace_table,
    write_csv,
    write_partitioned,
    write_report,
)

__all__ = ["CSV_WRITE_OPTIONS", "read_csv_export", "replace_jdbc_table", "replace_table", "write_csv", "write_partitioned", "write_report"]
