"""Streams over records that span 60 days, in files out of time order, with copies across files and a restart."""

from __future__ import annotations

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F
from logsignal.sources.keyed import KeyedTable

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
START = dt.datetime(2025, 3, 3)


def _log_line(client: str, at: dt.datetime) -> str:
    """A made-up log line of the booking site."""
    return (f'web1--[{at:%d/%b/%Y:%H:%M:%S} +0000] "GET /shopping HTTP/1.1" 200 10 fly.example.net "agent" {client}, 10.0.0.1')


def _files(spark, values):
    """Two folders of two files each: 60 days of records, shuffled, with a copy of every third one in another file."""
    rng = random.Random(9)
    rows = [(None, value.encode(), "t", i % 2, i, at, 0) for i, (at, value) in enumerate(values)]
    dealt = [(rng.randrange(4), r) for r in rows]
    dealt += [((n + 1 + rng.randrange(3)) % 4, r) for n, r in dealt[::3]]
    folders = [tempfile.mkdtemp(prefix="late-") for _ in range(2)]
    for n in range(4):
        spark.createDataFrame([r for k, r in dealt if k == n], SCHEMA).coalesce(1).write.parquet(f"{folders[n // 2]}/{n}")
    return folders, spark.createDataFrame(rows, SCHEMA)


def _with_a_restart(spark, folders, run):
    """Run once on the first two files, then again when the others have arrived."""
    source = tempfile.mkdtemp(prefix="late-source-")
    for folder in folders:
        for n in ("0", "1") if folder == folders[0] else ("2", "3"):
            spark.read.schema(SCHEMA).parquet(f"{folder}/{n}").coalesce(1).write.parquet(f"{source}/{n}")
        run(spark.readStream.schema(SCHEMA).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(source))


@pytest.fixture(scope="module")
def score_files(spark):
    rng = random.Random(1)
    return _files(spark, [(START + dt.timedelta(seconds=rng.randrange(60 * 86400)), json.dumps({"sex": str(i % 3), "score": str(i)})) for i in range(400)])


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_keyed_table_rewrites_only_touched_buckets_and_ignores_replays(spark):
    table = KeyedTable(spark, tempfile.mkdtemp(prefix="keyed-") + "/t", ["k"], "k long, n long", F.col("k") % 10)
    add = lambda rows, new: rows.unionByName(new).groupBy("k").agg(F.sum("n").alias("n"))
    frame = lambda rows: spark.createDataFrame(rows, "k long, n long")
    assert table.read().count() == 0
    table.merge(frame([(k, 1) for k in range(100)]), add, 0)
    before = table._version()[2]
    table.merge(frame([(3, 5), (13, 5), (1003, 7)]), add, 1)
    table.merge(frame([(3, 5), (13, 5), (1003, 7)]), add, 1)
    table.merge(frame([]), add, 2)
    after = table._version()[2]
    assert {b for b in after if after[b] != before[b]} == {3}
    assert dict(map(tuple, table.read().collect())) == {k: 1 for k in range(100)} | {3: 6, 13: 6, 1003: 7}
