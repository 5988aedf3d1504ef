"""Order-independent and replay-safe merges give the same table as the whole log at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from logsignal.operators import bookings, messages


def _batches(df, n, seed_col):
    bucketed = df.withColumn("_b", F.pmod(F.xxhash64(*seed_col), F.lit(n)))
    return [bucketed.where(F.col("_b") == i).drop("_b") for i in range(n)]


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_booking_merge_in_any_order_with_replay(spark, root):
    log = spark.read.parquet(os.path.join(root, "flight_bookings.parquet"))
    want = bookings.latest_versions(log)
    parts = _batches(log, 4, ["booking_id", "updated_at", "note"])
    state = bookings.empty_state(log)
    for part in [parts[2], parts[0], parts[3], parts[0], parts[1]]:  # parts[0] is replayed
        state = bookings.merge_latest(state, part).cache()
        state.count()
    cols = [c for c in want.columns if c not in ("passenger", "extras")] + ["passenger.tier", "extras"]
    assert _rows(state, cols) == _rows(want, cols)


def test_unseen_records_append_exactly_once(spark, root):
    records = spark.read.parquet(os.path.join(root, "access_records.parquet"))
    parts = _batches(records, 3, ["topic", "partition", "offset"])
    table = messages.distinct_records(records.limit(0))
    for part in [parts[1], parts[0], parts[1], parts[2], parts[2]]:
        table = table.unionByName(messages.unseen_records(table, part)).cache()
        table.count()
    want = messages.distinct_records(records)
    key = ["topic", "partition", "offset"]
    assert table.count() == want.count() == table.select(*key).distinct().count()
    assert _rows(table, key + ["timestamp"]) == _rows(want, key + ["timestamp"])
