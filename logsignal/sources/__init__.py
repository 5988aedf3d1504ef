"""Readers and writers: Parquet and text tables, the message log, sinks."""

from logsignal.sources.tables import parquet_scan, read_table, table_path, text_scan

__all__ = ["parquet_scan", "read_table", "table_path", "text_scan"]
