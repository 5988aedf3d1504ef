"""Named queries over the message-log tables and stored consumer positions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsignal.operators import messages
from logsignal.session import materialize, run_folder
from logsignal.sources.sinks import save_positions
from logsignal.sources.streams import table_stream
from logsignal.sources.tables import read_table
from logsignal.streaming import copies


def dedup_access_records(spark: SparkSession, root: str) -> DataFrame:
    """Exactly-once copy of the access-log messages: one row per (topic, partition, offset), as merged into a table."""
    folder = run_folder(spark, "access-copy")
    table = copies.record_table(spark, f"{folder}/table")
    copies.run_record_merge(table_stream(spark, root, "access_records"), table, f"{folder}/checkpoint")
    return table.read()


def all_topic_records(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every row of both message tables, repeats kept."""
    return messages.record_coordinates(read_table(spark, root, "access_records"),
                                       read_table(spark, root, "score_records"))


def kafka_offset_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Offset range consumed per access-log topic partition.

    The ranges are also saved as a position table (``topic, partition,
    next_offset``) in a new run folder, the table a resumed reader starts from.
    """
    ranges = materialize(messages.offset_ranges(read_table(spark, root, "access_records")))
    save_positions(messages.position_table(ranges), f"{run_folder(spark, 'offset-positions')}/positions")
    return ranges


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far the stored consumer positions lag behind the end of each partition."""
    return messages.consumer_lag(read_table(spark, root, "access_records"),
                                 read_table(spark, root, "offset_marks"))


def resume_from_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Access-log records that a stream started from the stored positions reads."""
    folder = run_folder(spark, "resumed-read")
    copies.run_from_positions(spark, table_stream(spark, root, "access_records"), read_table(spark, root, "offset_marks"),
                              f"{folder}/read", f"{folder}/checkpoint")
    return copies.read_copied(spark, f"{folder}/read")
