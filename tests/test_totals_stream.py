"""Processing-time running totals: three micro-batches and a restart on the same checkpoint."""

from __future__ import annotations

import tempfile

from logsignal.streaming import totals

# Batch sums 0:5 1:30, then 1:1, then 0:2 1:4 (one file per micro-batch).
BATCHES = [[(1, 10), (1, 20), (0, 5)], [(1, 1)], [(0, 2), (1, 4)]]


def _run(spark, frame_fn, mode, batches, src, cp, start=0):
    schema = "sex int, score int"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{src}/b{start + i}")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(src)
    seen = []

    def collect(df, batch_id):
        seen.append({r[0]: r[1] for r in df.collect()})

    q = (frame_fn(stream).writeStream.outputMode(mode).option("checkpointLocation", cp)
         .foreachBatch(collect).trigger(availableNow=True).start())
    q.awaitTermination()
    return seen


def test_running_snapshot_and_compounded(spark):
    def snap(s):
        return totals.snapshot_totals_stream(s).select("sex", "running")

    def comp(s):
        return totals.compounded_totals_stream(s).select("sex", "compounded")

    runs = {}
    for name, fn, mode in (("running", snap, "update"), ("snapshot", snap, "complete"), ("compounded", comp, "update")):
        src, cp = tempfile.mkdtemp(), tempfile.mkdtemp()
        runs[name] = [b for b in _run(spark, fn, mode, BATCHES, src, cp) if b]
    assert runs["running"] == [{0: 5, 1: 30}, {1: 31}, {0: 7, 1: 35}]
    assert runs["snapshot"] == [{0: 5, 1: 30}, {0: 5, 1: 31}, {0: 7, 1: 35}]
    assert runs["compounded"] == [{0: 5, 1: 30}, {1: 61}, {0: 12, 1: 96}]


def test_restart_continues_from_checkpoint(spark):
    src, cp = tempfile.mkdtemp(), tempfile.mkdtemp()

    def run(s):
        return totals.running_totals_stream(s).select("sex", "running")

    _run(spark, run, "update", BATCHES, src, cp)
    seen = _run(spark, run, "update", [[(0, 100)]], src, cp, start=len(BATCHES))
    assert [b for b in seen if b] == [{0: 107}]
