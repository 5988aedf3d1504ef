"""Named queries over worker registration and heartbeat events (``worker_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsignal.operators import liveness
from logsignal.session import run_folder
from logsignal.sources.streams import table_stream
from logsignal.sources.tables import read_table
from logsignal.streaming.registry import heartbeat_table, registry_table, run_registry


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "worker_events")


def worker_registrations(spark: SparkSession, root: str) -> DataFrame:
    """First registration of each worker with its capacities."""
    return liveness.registrations(_events(spark, root))


def worker_last_heartbeat(spark: SparkSession, root: str) -> DataFrame:
    """Latest heartbeat and heartbeat count of each registered worker."""
    return liveness.last_heartbeats(_events(spark, root))


def worker_evictions(spark: SparkSession, root: str) -> DataFrame:
    """Sweep at which each registered worker is dropped for missing heartbeats."""
    return liveness.evictions(_events(spark, root))


def live_worker_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of live workers after each sweep."""
    return liveness.live_per_sweep(spark, _events(spark, root)).select("sweep", "live")


def live_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Live workers and their summed memory and cores after each sweep."""
    return liveness.live_per_sweep(spark, _events(spark, root))


def heartbeat_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Time between successive heartbeats of each worker."""
    return liveness.heartbeat_gaps(_events(spark, root))


def worker_registry_merge(spark: SparkSession, root: str) -> DataFrame:
    """The worker registry after all events were merged into it as a stream."""
    folder = run_folder(spark, "worker-registry")
    registry = registry_table(spark, f"{folder}/registry")
    run_registry(table_stream(spark, root, "worker_events"), registry, heartbeat_table(spark, f"{folder}/heartbeats"), f"{folder}/checkpoint")
    return registry.read()


def worker_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Per registered worker: seconds from registration to eviction, and heartbeats per minute alive."""
    return liveness.uptime(_events(spark, root))
