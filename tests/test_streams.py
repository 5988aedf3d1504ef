"""Streaming jobs over access-log messages: results, files on disk, restarts and replays."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

import pytest
from compare import assert_same_rows, duckdb_rows
from pyspark.sql import functions as F

from logsignal.plans import access_sql, streams
from logsignal.sources.streams import table_stream


@pytest.mark.parametrize("name,sql", [
    ("flood_monitor", access_sql.FLOOD_MONITOR_SQL),
    ("event_time_floods", access_sql.EVENT_TIME_FLOODS_SQL),
    ("access_event_archive", access_sql.ACCESS_EVENT_ARCHIVE_SQL),
    ("compact_access_archive", access_sql.ACCESS_EVENT_ARCHIVE_SQL),
])
def test_matches_expected_sql(spark, root, name, sql):
    assert_same_rows(getattr(streams, name)(spark, root), root, sql)


def _split_source(spark, root):
    """Copy access_records into two files cut at the median record time."""
    records = spark.read.parquet(os.path.join(root, "access_records.parquet"))
    cut = records.agg(F.percentile_approx(F.unix_micros("timestamp"), 0.5)).first()[0]
    src = tempfile.mkdtemp(prefix="access-src-")
    held = tempfile.mkdtemp(prefix="access-held-")
    records.where(F.unix_micros("timestamp") < cut).coalesce(1).write.parquet(f"{src}/part1")
    records.where(F.unix_micros("timestamp") >= cut).coalesce(1).write.parquet(f"{held}/part2")
    return records.schema, src, held


def _event_time_bounds(root):
    """Per (client, UTC minute): all events and the on-time ones, by brute force.

    An event is on time when its log time is at most ten minutes older than
    the latest log time among records with an earlier record timestamp.
    """
    sql = access_sql._over_events('SELECT src_ip, "timestamp", event_ts FROM ev WHERE event_ts IS NOT NULL')
    rows = sorted(duckdb_rows(root, sql)[1], key=lambda r: r[1])
    total, on_time = {}, {}
    latest_before, latest_here, current = None, None, None
    for src_ip, record_ts, event_ts in rows:
        if record_ts != current:
            if latest_here is not None:
                latest_before = latest_here if latest_before is None else max(latest_before, latest_here)
            current, latest_here = record_ts, None
        minute = event_ts.replace(second=0, microsecond=0).astimezone(dt.timezone.utc).replace(tzinfo=None)
        total[(src_ip, minute)] = total.get((src_ip, minute), 0) + 1
        if latest_before is None or event_ts >= latest_before - dt.timedelta(minutes=10):
            on_time[(src_ip, minute)] = on_time.get((src_ip, minute), 0) + 1
        latest_here = event_ts if latest_here is None else max(latest_here, event_ts)
    return total, on_time


@pytest.mark.parametrize("max_bytes,batches", [(1 << 30, 1), (1, 6)])
def test_micro_batches_follow_the_size_of_a_table(spark, max_bytes, batches):
    root = tempfile.mkdtemp(prefix="many-files-")
    spark.range(60).repartition(6).write.parquet(f"{root}/access_records.parquet")
    seen = []
    query = (table_stream(spark, root, "access_records", max_bytes_per_trigger=max_bytes).writeStream
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True)
             .foreachBatch(lambda batch, _: seen.append(batch.count())).start())
    query.awaitTermination()
    assert (len(seen), sum(seen)) == (batches, 60)
