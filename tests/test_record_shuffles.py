"""Message records are spread and counted in ways that stay right and cheap for large logs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logsignal.sources.streams import table_stream
from logsignal.streaming.copies import record_table, run_record_merge


def _log(spark, first_offset: int, rows: int, day: str):
    """Requests of one client within a minute; the log lines are made up for the test."""
    line = (f'{{"payload": "10.0.1.1--[{day}:09:50:17 +0800] \\"GET /a HTTP/1.1\\" 200 5 fly.example.net '
            '\\"test/1\\" 198.51.100.23, 10.250.1.30"}')
    return spark.range(first_offset, first_offset + rows).select(
        F.lit(None).cast("binary").alias("key"), F.lit(line).cast("binary").alias("value"), F.lit("log").alias("topic"),
        (F.col("id") % 3).cast("int").alias("partition"), F.col("id").alias("offset"),
        F.lit("2025-03-13 02:00:00").cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"))


def test_copies_of_a_record_meet_in_a_replay(spark, tmp_path):
    _log(spark, 0, 40, "13/Mar/2025").crossJoin(spark.range(5).select()).write.parquet(f"{tmp_path}/access_records.parquet")
    parts = []

    def look(batch, _):
        tasks = batch.select("partition", "offset", F.spark_partition_id().alias("task")).distinct()
        parts.extend(r["count"] for r in tasks.groupBy("partition", "offset").count().collect())

    (table_stream(spark, str(tmp_path), "access_records").writeStream.option("checkpointLocation", f"{tmp_path}/cp")
     .trigger(availableNow=True).foreachBatch(look).start().awaitTermination())
    assert parts == [1] * 40


@pytest.mark.parametrize("runs", [1, 2])
def test_each_partition_of_a_topic_has_its_own_buckets(spark, tmp_path, runs):
    _log(spark, 0, 60, "13/Mar/2025").write.parquet(f"{tmp_path}/access_records.parquet")
    table = record_table(spark, f"{tmp_path}/table")
    for run in range(runs):
        run_record_merge(table_stream(spark, str(tmp_path), "access_records"), table, f"{tmp_path}/cp{run}")
    assert table.read().count() == 60
    assert len(list((tmp_path / "table/rows/written=1").glob("bucket=*"))) == 3
