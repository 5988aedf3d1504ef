"""Streams that keep the access-log messages: from stored positions on, and as a table with each record once."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators.messages import MESSAGE_COLUMNS, RECORD_KEY, distinct_records, from_positions, unseen_records
from logsignal.sources.keyed import KeyedTable
from logsignal.sources.sinks import save_positions
from logsignal.sources.streams import overwrite_batch
from logsignal.sources.tables import read_output
from logsignal.streaming.seen import run_on_new_records

_READ = "topic string, partition int, offset long, timestamp timestamp, value binary"
_MESSAGES = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
OFFSETS_IN_BUCKET = 200_000


def frozen_positions(spark: SparkSession, positions: DataFrame, checkpoint: str) -> DataFrame:
    """Start positions of the job with this checkpoint: those of its first start, whatever ``positions`` says later."""
    path = f"{checkpoint}/positions"
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    save_positions(positions.dropDuplicates(["topic", "partition"]), path)
    return spark.read.parquet(path)


def run_from_positions(spark: SparkSession, records: DataFrame, positions: DataFrame, out_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Copy the records at or after the stored position of their partition, all of one without a position.

    The stored positions only matter at the first start.  Later starts go on where
    the job's own checkpoint ends.
    """
    start = frozen_positions(spark, positions, checkpoint)
    return run_on_new_records(records, lambda batch: from_positions(batch, start),
                              lambda new, batch_id: overwrite_batch(new, out_dir, batch_id), checkpoint, available_now)


def read_copied(spark: SparkSession, out_dir: str) -> DataFrame:
    """All records copied so far."""
    return read_output(spark, out_dir, _READ).select("topic", "partition", "offset", "timestamp", "value")


def record_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of records by (topic, partition, offset), in buckets of offsets, so that a merge leaves old ones alone.

    One task writes a bucket, so each topic partition has its own and they stay small.
    """
    source = F.pmod(F.xxhash64("topic", "partition"), F.lit(1024))
    return KeyedTable(spark, path, RECORD_KEY, _MESSAGES, F.floor(F.col("offset") / OFFSETS_IN_BUCKET) * 1024 + source)


def run_record_merge(records: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Insert the records that ``table`` doesn't have yet, micro-batch by micro-batch."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(distinct_records(batch), lambda rows, new: rows.unionByName(unseen_records(rows, new)), batch_id)

    writer = records.select(*MESSAGE_COLUMNS).writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
