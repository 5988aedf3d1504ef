"""Named queries that run the streaming jobs over a replay of the message tables.

Each call replays the table as a file stream into a new run folder under the
session's checkpoint root (``spark.checkpoint.dir``), drains it, and returns
the job's durable output read back as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsignal.session import run_folder
from logsignal.sources.streams import table_stream
from logsignal.streaming import floods


def flood_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch request and booking flood alerts of the log job, as written to its alert files."""
    folder = run_folder(spark, "flood-monitor")
    floods.run_flood_monitor(spark, table_stream(spark, root, "access_records"), f"{folder}/out", f"{folder}/checkpoint")
    return floods.read_alerts(spark, f"{folder}/out")


def high_risk_clients(spark: SparkSession, root: str) -> DataFrame:
    """Clients named in the log job's alert text files: alerts, minutes, largest count and last day."""
    folder = run_folder(spark, "high-risk-clients")
    floods.run_flood_monitor(spark, table_stream(spark, root, "access_records"), f"{folder}/out", f"{folder}/checkpoint")
    return floods.load_high_risk_clients(spark, f"{folder}/out", f"{folder}/clients")


def processing_time_floods(spark: SparkSession, root: str) -> DataFrame:
    """Alerts per micro-batch of whatever each trigger fetched, with the micro-batch id."""
    folder = run_folder(spark, "processing-time-floods")
    floods.run_processing_time_floods(spark, table_stream(spark, root, "access_records"), f"{folder}/out",
                                      f"{folder}/checkpoint")
    return floods.read_processing_time_floods(spark, f"{folder}/out")


def event_time_floods(spark: SparkSession, root: str) -> DataFrame:
    """Request floods per client and UTC minute of log time, counted across batches."""
    folder = run_folder(spark, "event-time-floods")
    floods.run_event_time_floods(table_stream(spark, root, "access_records"), f"{folder}/windows",
                                 f"{folder}/checkpoint")
    return floods.read_event_time_floods(spark, f"{folder}/windows")


def _archive(spark: SparkSession, root: str) -> str:
    folder = run_folder(spark, "access-archive")
    floods.run_archive(table_stream(spark, root, "access_records"), f"{folder}/archive", f"{folder}/checkpoint")
    return folder


def access_event_archive(spark: SparkSession, root: str) -> DataFrame:
    """The append-only Parquet archive of parsed access events after the whole table."""
    folder = _archive(spark, root)
    return floods.read_archive(spark, f"{folder}/archive")


def compact_access_archive(spark: SparkSession, root: str) -> DataFrame:
    """The archive rewritten as one Parquet file in a new folder."""
    folder = _archive(spark, root)
    return floods.compact(spark, f"{folder}/archive", f"{folder}/compact", files=1)
