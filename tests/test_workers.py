"""Worker liveness: the hand-worked example and agreement with the expected-result SQL."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from compare import assert_same_rows

from logsignal.operators import liveness
from logsignal.plans import workers, workers_sql

CASES = [
    (workers.worker_registrations, workers_sql.WORKER_REGISTRATIONS_SQL),
    (workers.worker_last_heartbeat, workers_sql.WORKER_LAST_HEARTBEAT_SQL),
    (workers.worker_evictions, workers_sql.WORKER_EVICTIONS_SQL),
    (workers.live_worker_counts, workers_sql.LIVE_WORKER_COUNTS_SQL),
    (workers.live_capacity, workers_sql.LIVE_CAPACITY_SQL),
    (workers.heartbeat_gaps, workers_sql.HEARTBEAT_GAPS_SQL),
    (workers.worker_registry_merge, workers_sql.WORKER_REGISTRY_MERGE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)


def _t(seconds):
    return datetime.fromtimestamp(seconds, tz=timezone.utc).replace(tzinfo=None)


def test_worked_example(spark):
    # Made-up workers; times are seconds since the epoch.
    rows = [("w1", "register", 1, 1024, 4)] + [("w1", "heartbeat", t, None, None) for t in (2, 12, 22, 32, 42, 52)]
    rows += [("w2", "register", 3, 512, 2), ("w2", "register", 4, 999, 2)]
    rows += [("w2", "heartbeat", t, None, None) for t in (5, 15, 50)]
    rows += [("w3", "register", 14, 256, 1), ("w4", "heartbeat", 6, None, None)]
    events = spark.createDataFrame(
        [(e, k, datetime.fromtimestamp(t, tz=timezone.utc), m, c) for e, k, t, m, c in rows],
        "entity_id string, kind string, ts timestamp, memory int, cores int")
    ev = {r["entity_id"]: r for r in liveness.evictions(events).collect()}
    assert {k: v["evicted_at"] for k, v in ev.items()} == {"w1": _t(75), "w2": _t(45), "w3": _t(15)}
    assert ev["w2"]["last_seen"] == _t(15) and ev["w3"]["last_seen"] is None
    regs = {r["entity_id"]: r["memory"] for r in liveness.registrations(events).collect()}
    assert regs == {"w1": 1024, "w2": 512, "w3": 256}
    live = [(r["sweep"], r["live"]) for r in liveness.live_per_sweep(spark, events).orderBy("sweep").collect()]
    assert live[:5] == [(_t(0), 0), (_t(15), 2), (_t(30), 2), (_t(45), 1), (_t(60), 1)]


def test_registry_log_is_order_independent_and_replay_safe(spark, root):
    import os
    import tempfile

    from pyspark.sql import functions as F

    from logsignal.streaming.registry import heartbeat_table, merge_events, registry_table
    events = spark.read.parquet(os.path.join(root, "worker_events.parquet"))
    parts = events.withColumn("_b", F.pmod(F.xxhash64("entity_id", "ts", "kind"), F.lit(3)))
    folder = tempfile.mkdtemp(prefix="registry-")
    registry, heartbeats = registry_table(spark, f"{folder}/registry"), heartbeat_table(spark, f"{folder}/heartbeats")
    # Batches arrive out of time order, and batch 1 comes twice.
    for batch_id, part in [(0, 2), (1, 0), (1, 0), (2, 1)]:
        merge_events(registry, heartbeats, parts.where(F.col("_b") == part).drop("_b"), batch_id)
    assert sorted(registry.read().collect()) == sorted(liveness.registry(events).collect())


def test_heartbeats_count_from_a_registration_that_comes_later(spark):
    import tempfile

    from logsignal.streaming.registry import heartbeat_table, merge_events, registry_table
    folder = tempfile.mkdtemp(prefix="registry-")
    registry, heartbeats = registry_table(spark, f"{folder}/registry"), heartbeat_table(spark, f"{folder}/heartbeats")
    batches = [[("w", "heartbeat", _t(10), None, None), ("w", "heartbeat", _t(20), None, None)],
               [("w", "register", _t(15), 5, 1), ("w", "heartbeat", _t(20), None, None)],
               [("w", "register", _t(5), 7, 2), ("w", "heartbeat", _t(12), None, None)]]
    seen = []
    for batch_id, rows in enumerate(batches):
        merge_events(registry, heartbeats, spark.createDataFrame(rows, "entity_id string, kind string, ts timestamp, memory int, cores int"), batch_id)
        seen.append([tuple(r) for r in registry.read().collect()])
    assert seen == [[], [("w", _t(15), 5, 1, 1, _t(20))], [("w", _t(5), 7, 2, 3, _t(20))]]


def test_heartbeats_are_not_broadcast_however_small_their_files(spark):
    import tempfile

    from logsignal.streaming.registry import heartbeats_of, unseen_heartbeats
    folder = tempfile.mkdtemp(prefix="beats-")
    spark.range(100).selectExpr("string(id % 5) entity_id", "timestamp_seconds(id) ts").write.parquet(f"{folder}/beats")
    beats, workers = spark.read.parquet(f"{folder}/beats"), spark.createDataFrame([("1",), ("2",)], "entity_id string")
    joined, unseen = heartbeats_of(beats, workers), unseen_heartbeats(beats, beats.where("entity_id = '1'"))
    assert joined.count() == 40 and unseen.count() == 80
    for df in (joined, unseen):
        assert "Broadcast" not in df._jdf.queryExecution().executedPlan().toString()
