"""Batch and streaming sinks: publishing of messages, previews, position tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from logsignal.sources.tables import read_output


def publish_messages(messages: DataFrame, to: str, brokers: str | None = None) -> None:
    """Publish ``topic, key, value`` rows: to their topics at ``brokers``, or else to the message folder ``to``.

    Delivery is at least once: a failed task sends its rows again, so consumers
    should tolerate repeats (the keys are hashes and identify nothing).  A message
    folder holds one Parquet folder for each topic, to which messages are appended.
    """
    rows = messages.select("topic", "key", "value")
    if brokers:
        rows.write.format("kafka").option("kafka.bootstrap.servers", brokers).save()
    else:
        rows.write.mode("append").partitionBy("topic").parquet(to)


def read_messages(spark: SparkSession, folder: str) -> DataFrame:
    """All messages published to a message folder: ``topic, key, value``."""
    return read_output(spark, folder, "key string, value string, topic string").select("topic", "key", "value")


def console_preview(stream: DataFrame, rows: int = 10, output_mode: str = "append") -> DataStreamWriter:
    """Print the first ``rows`` rows of every micro-batch, as a console preview."""
    return (stream.writeStream.format("console").outputMode(output_mode)
            .option("numRows", str(rows)).option("truncate", "false"))


def save_positions(positions: DataFrame, path: str) -> None:
    """Write a position table (``topic, partition, next_offset``) as one small Parquet file."""
    positions.select("topic", "partition", "next_offset").coalesce(1).write.mode("overwrite").parquet(path)
