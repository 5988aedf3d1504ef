"""Message-log records: publishing format, exactly-once copies and consumer positions.

Records have the message-log source schema (``key, value, topic, partition,
offset, timestamp, timestampType``); ``(topic, partition, offset)`` names a
record and a redelivered copy is identical to the first delivery.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.functions.json import rows_to_json
from logsignal.functions.text import java_string_hash

RECORD_KEY = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def keyed_json_messages(df: DataFrame, topic: str) -> DataFrame:
    """Rows as messages: ``value`` is the row as compact JSON, ``key`` its Java string hash.

    Keys collide, so they spread messages over partitions but identify nothing.
    """
    value = rows_to_json(df)
    return (df.select(value.alias("value"))
            .select(F.lit(topic).alias("topic"), java_string_hash("value").cast("string").alias("key"), "value"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); redelivered copies collapse."""
    return records.select(*MESSAGE_COLUMNS).dropDuplicates(RECORD_KEY)


def unseen_records(table: DataFrame, batch: DataFrame) -> DataFrame:
    """Records of ``batch`` whose key is not yet in ``table``: the rows to append.

    Appending these keeps the table exactly-once however often a batch is
    replayed or overlaps earlier ones.
    """
    return distinct_records(batch).join(table.select(*RECORD_KEY), RECORD_KEY, "left_anti")


def record_coordinates(*tables: DataFrame) -> DataFrame:
    """Coordinates (topic, partition, offset, timestamp) of every row of every table, repeats kept."""
    cols = ["topic", "partition", "offset", "timestamp"]
    out = tables[0].select(*cols)
    for t in tables[1:]:
        out = out.unionByName(t.select(*cols))
    return out


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: first offset, end offset (exclusive), distinct records and gaps."""
    return (records.select(*RECORD_KEY).distinct()
            .groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
                 F.count(F.lit(1)).alias("records"))
            .withColumn("gaps", F.col("until_offset") - F.col("from_offset") - F.col("records")))


def position_table(ranges: DataFrame) -> DataFrame:
    """The consumer-position table a resumed reader starts from: ``topic, partition, next_offset``."""
    return ranges.select("topic", "partition", F.col("until_offset").alias("next_offset"))


def _with_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Records with their partition's stored position; the table of positions is small, and Spark broadcasts it by its size."""
    return records.join(positions.select("topic", "partition", "next_offset").dropDuplicates(["topic", "partition"]),
                        ["topic", "partition"], "left")


def from_positions(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Deliveries at or after the stored position of their partition (all of them without one), copies kept."""
    joined = _with_positions(records.select("topic", "partition", "offset", "timestamp", "value"), positions)
    return (joined.where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .select("topic", "partition", "offset", "timestamp", "value"))


def resume_from_offsets(records: DataFrame, positions: DataFrame) -> DataFrame:
    """The records that ``from_positions`` reads, each once."""
    return from_positions(records, positions).dropDuplicates(RECORD_KEY)


def consumer_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Per partition present in ``records``: end offset, committed position, lag and oldest unread time."""
    distinct = records.select("topic", "partition", "offset", "timestamp").dropDuplicates(RECORD_KEY)
    joined = _with_positions(distinct, positions)
    unread = F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))
    return (joined.groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset"),
                 F.coalesce(F.first("next_offset", ignorenulls=True), F.min("offset")).alias("committed"),
                 F.count(F.when(unread, F.lit(1))).alias("lag"),
                 F.min(F.when(unread, F.col("timestamp"))).alias("oldest_unread")))


def starting_offsets_json(positions: DataFrame, partitions: DataFrame) -> str:
    """``startingOffsets`` for the message-log source from a position table.

    ``partitions`` lists every (topic, partition) to read; those without a
    stored position start at the earliest offset (-2).  Both inputs have one
    row per partition, so the result is small by construction.
    """
    rows = (partitions.select("topic", "partition").distinct()
            .join(positions.select("topic", "partition", "next_offset"), ["topic", "partition"], "left")
            .select("topic", "partition", F.coalesce("next_offset", F.lit(-2)).alias("start"))
            .collect())
    spec: dict[str, dict[str, int]] = {}
    for r in rows:
        spec.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start"])
    return json.dumps(spec, sort_keys=True)
