"""The worker registry, a table kept current from a stream of worker events.

Events may come in any grouping and order.  The earliest registration of a worker
wins, and heartbeats count from then on, also those that came before their
registration did.  So a second table keeps every heartbeat once, in buckets of
days.  A micro-batch adds its new heartbeats to the workers that it names; only a
worker whose registration it moves is counted again from all heartbeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators.liveness import registrations
from logsignal.sources.keyed import KeyedTable

_REGISTRY = "entity_id string, registered_at timestamp, memory int, cores int, heartbeats long, last_heartbeat timestamp"


def registry_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of registered workers by ``entity_id``."""
    return KeyedTable(spark, path, ["entity_id"], _REGISTRY)


def heartbeat_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of heartbeats by worker and time, with the micro-batch that brought each first."""
    return KeyedTable(spark, path, ["entity_id", "ts"], "entity_id string, ts timestamp, batch long",
                      F.floor(F.unix_micros("ts") / 86_400_000_000))


def heartbeats_of(beats: DataFrame, workers: DataFrame) -> DataFrame:
    """Heartbeats of the given workers, with the columns of both.

    Files of heartbeats are far smaller than their rows, so Spark would take
    millions of them for few enough to broadcast.
    """
    return beats.hint("merge").join(workers, "entity_id")


def unseen_heartbeats(new: DataFrame, known: DataFrame) -> DataFrame:
    """Heartbeats of ``new`` that ``known`` lacks; these are not broadcast either."""
    return new.join(known.hint("merge"), ["entity_id", "ts"], "left_anti")


def merge_events(registry: KeyedTable, heartbeats: KeyedTable, events: DataFrame, batch_id: int) -> None:
    """Bring both tables up to date with one micro-batch of worker events; one that was merged before changes nothing."""
    beats = events.where("kind = 'heartbeat'").select("entity_id", "ts").distinct().withColumn("batch", F.lit(batch_id).cast("long"))
    heartbeats.merge(beats, lambda rows, new: rows.unionByName(unseen_heartbeats(new, rows)), batch_id)
    known = heartbeats.read()
    new = known.where(F.col("batch") == batch_id)
    registered = registrations(events)

    def combine(rows: DataFrame, touched: DataFrame) -> DataFrame:
        both = rows.select("entity_id", F.col("registered_at").alias("ts"), "memory", "cores").unionByName(
            registered.withColumnRenamed("registered_at", "ts")).withColumn("kind", F.lit("register"))
        old = rows.select("entity_id", F.col("registered_at").alias("before"), "heartbeats", "last_heartbeat")
        current = registrations(both).join(old, "entity_id", "left")
        moved = ~F.col("registered_at").eqNullSafe(F.col("before"))
        added = heartbeats_of(new, current.where(~moved).select("entity_id", "registered_at"))
        if not current.where(moved).isEmpty():
            added = added.unionByName(heartbeats_of(known, current.where(moved).select("entity_id", "registered_at")))
        counts = (added.where("ts >= registered_at").groupBy("entity_id")
                  .agg(F.count(F.lit(1)).alias("added"), F.max("ts").alias("latest")))
        kept = lambda c: F.when(~moved, F.col(c))
        return (current.join(counts, "entity_id", "left")
                .select("entity_id", "registered_at", "memory", "cores",
                        (F.coalesce(kept("heartbeats"), F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long").alias("heartbeats"),
                        F.greatest(kept("last_heartbeat"), "latest").alias("last_heartbeat")))

    registry.merge(registered.select("entity_id").union(new.select("entity_id")).distinct(), combine, batch_id)


def run_registry(events: DataFrame, registry: KeyedTable, heartbeats: KeyedTable, checkpoint: str, available_now: bool = True):
    """Start the stream that keeps ``registry`` current."""
    writer = (events.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: merge_events(registry, heartbeats, batch, batch_id)))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
