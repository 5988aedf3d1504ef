"""Rate-capped ingest: which offsets each micro-batch of a capped stream consumed.

In production the cap is a source option (``maxOffsetsPerTrigger`` on the
message-log source, set from ``rate x partitions x trigger seconds``); a
Parquet replay caps by ``maxFilesPerTrigger``.  Each micro-batch writes one
row per (topic, partition) it read, as its own partition of a report folder,
rewritten if the micro-batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logsignal.sources.streams import overwrite_batch


def batch_offsets(batch: DataFrame) -> DataFrame:
    """Per (topic, partition) of one micro-batch: first offset, end offset and distinct records."""
    return (batch.select("topic", "partition", "offset").distinct()
            .groupBy("topic", "partition")
            .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("last_end"),
                 F.count(F.lit(1)).alias("records")))


def run_offset_report(records: DataFrame, report: str, checkpoint: str, available_now: bool = True,
                      processing_time: str = "10 seconds"):
    """Start the stream; each micro-batch records the offset ranges it consumed."""
    w = (records.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(lambda df, batch_id: overwrite_batch(batch_offsets(df), report, batch_id)))
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time)
    q = w.start()
    if available_now:
        q.awaitTermination()
    return q


def read_offset_report(spark: SparkSession, report: str) -> DataFrame:
    """Per (batch_id, topic, partition): from_offset, until_offset (exclusive) and records.

    A batch's range ends where the partition's next batch starts (or after
    its last record), so ranges of a partition are contiguous.  The window
    runs over one row per (batch, partition).
    """
    rows = spark.read.parquet(report)
    nxt = Window.partitionBy("topic", "partition").orderBy("batch_id")
    return rows.select("batch_id", "topic", "partition", "from_offset",
                       F.coalesce(F.lead("from_offset").over(nxt), F.col("last_end")).alias("until_offset"),
                       "records")
