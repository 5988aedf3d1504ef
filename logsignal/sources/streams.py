"""Streaming sources and sinks for message-log records.

In production the records come from the message log (``format("kafka")``);
Parquet copies with the same columns can be replayed as a file stream.  Both
readers return the same schema, so every streaming job works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.sources.tables import is_folder, table_path

def kafka_stream(spark: SparkSession, brokers: str, topics: str, starting_offsets: str = "earliest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to comma-separated ``topics``; ``starting_offsets`` is earliest, latest or a JSON map.

    Offsets are tracked by the query's checkpoint, never committed to the
    brokers; ``max_offsets_per_trigger`` caps the records of one micro-batch.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def rate_cap_per_trigger(records_per_partition_per_second: int, partitions: int, trigger_seconds: int) -> int:
    """Total records per micro-batch for a per-partition rate cap: rate x partitions x seconds."""
    return records_per_partition_per_second * partitions * trigger_seconds


def table_stream(spark: SparkSession, root: str, name: str, max_bytes_per_trigger: int = 1 << 30,
                 partitions: int | None = None) -> DataFrame:
    """Replay table ``name`` under ``root`` as a file stream with the table's own schema.

    A micro-batch takes whole files up to ``max_bytes_per_trigger``, one at least.
    Its jobs, checkpoints and commits cost the same however little it reads, so
    their number must follow the size of the table and not its number of files.

    A file is read by as many tasks as it has row groups; the replay is spread
    over ``partitions`` (default: the cluster's parallelism) so the parse runs on
    every core, as it does on a topic with many partitions.  Messages are spread
    by their key, so that copies of one meet and need no further shuffle.
    """
    path = table_path(root, name)
    reader = (spark.readStream.schema(spark.read.parquet(path).schema)
              .option("maxBytesPerTrigger", str(max_bytes_per_trigger)))
    if is_folder(spark, path):
        stream = reader.parquet(path)
    else:  # a file stream watches a folder, so a single file is picked out by its name
        stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))
    key = [c for c in ("topic", "partition", "offset") if c in stream.columns]
    return stream.repartition(partitions or spark.sparkContext.defaultParallelism, *(key if len(key) == 3 else []))


def overwrite_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet",
                    partition_by: tuple[str, ...] = ()) -> None:
    """Write one micro-batch as partition ``batch_id=<id>`` of ``path``, replacing it on replay.

    A micro-batch re-run after a failure rewrites the same partitions instead
    of adding a second copy, so the folder stays exactly-once.  Columns in
    ``partition_by`` come first in the layout, so readers can prune by them.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").format(fmt).save(path))


def resumed_kafka_stream(spark: SparkSession, brokers: str, topics: str, positions: DataFrame,
                         partitions: DataFrame, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe starting from a stored position table (inclusive), earliest where none is stored.

    The positions only seed the first start: once the query has a checkpoint,
    Spark resumes from the checkpoint and ignores ``startingOffsets``.
    """
    from logsignal.operators.messages import starting_offsets_json
    return kafka_stream(spark, brokers, topics, starting_offsets_json(positions, partitions), max_offsets_per_trigger)
