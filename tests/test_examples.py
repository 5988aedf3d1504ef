"""Small hand-worked examples for positions, character ranks, per-trigger floods and export messages."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from logsignal.operators import messages, sqljob, textfreq


def _records(spark, rows):
    schema = "value binary, topic string, partition int, offset long, timestamp timestamp"
    ts = datetime(2025, 3, 3, tzinfo=timezone.utc)
    return spark.createDataFrame([(bytearray(v.encode()), t, p, o, ts) for v, t, p, o in rows], schema)


def test_resume_from_stored_positions(spark):
    # Made-up records: offsets 0-4 in partitions 0 and 1 of one topic.
    recs = _records(spark, [("x", "t", p, o) for p in (0, 1) for o in range(5)])
    marks = spark.createDataFrame([("t", 0, 3), ("t", 1, 5), ("other", 0, 1)],
                                  "topic string, partition int, next_offset long")
    got = sorted((r["partition"], r["offset"]) for r in messages.resume_from_offsets(recs, marks).collect())
    assert got == [(0, 3), (0, 4)]
    empty = marks.limit(0)
    assert messages.resume_from_offsets(recs, empty).count() == 10
    spec = json.loads(messages.starting_offsets_json(marks.where("topic = 't'"),
                                                     recs.select("topic", "partition")))
    assert spec == {"t": {"0": 3, "1": 5}}
    spec = json.loads(messages.starting_offsets_json(marks.where("partition = 0 AND topic = 't'"),
                                                     recs.select("topic", "partition")))
    assert spec == {"t": {"0": 3, "1": -2}}


def test_frequent_chars_example(spark):
    lines = spark.createDataFrame([("aab a",), ("",), ("b c a",)], "value string")
    ranked = textfreq.frequent_chars(textfreq.char_frequency(lines), min_count=1, exclude=" ")
    assert [(r["position"], r["ch"], r["n"]) for r in ranked.collect()] == [(1, "a", 4), (2, "b", 2)]


def test_export_message_example(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    got = sorted((r["value"], r["key"], r["topic"]) for r in sqljob.export_messages(rows).collect())
    assert got == [('{"id":1,"name":"a"}', "1992102058", "sparksql"), ('{"id":2}', "-1467823547", "sparksql")]


# Made-up log lines: a burst of one client split over two triggers.
LINE = ('10.0.0.1--[12/Apr/2018:10:15:{s:02d} +0800] "GET /shopping/a HTTP/1.1" 200 5 fly.example.net '
        '"UA" 192.0.2.7, 10.1.1.1')


def test_resumed_stream_matches_batch_and_ignores_later_positions(spark, root):
    import os

    from logsignal.sources.sinks import console_preview
    from logsignal.sources.streams import table_stream
    from logsignal.streaming.copies import read_copied, run_from_positions
    records = spark.read.parquet(os.path.join(root, "access_records.parquet"))
    marks = spark.read.parquet(os.path.join(root, "offset_marks.parquet"))
    src, out = tempfile.mkdtemp(prefix="resume-src-"), tempfile.mkdtemp(prefix="resume-")
    stream = lambda: spark.readStream.schema(records.schema).option("recursiveFileLookup", "true").parquet(src)
    records.where("offset % 2 = 0").write.parquet(f"{src}/first")
    run_from_positions(spark, stream(), marks, f"{out}/read", f"{out}/cp")
    records.where("offset % 2 = 1 or offset % 10 = 0").write.parquet(f"{src}/second")
    run_from_positions(spark, stream(), marks.withColumn("next_offset", F.lit(10**9)), f"{out}/read", f"{out}/cp")
    got = read_copied(spark, f"{out}/read")
    want = messages.resume_from_offsets(records, marks)
    key = ["topic", "partition", "offset"]
    assert got.count() == want.count() == got.select(*key).distinct().count()
    assert got.select(*key).subtract(want.select(*key)).count() == 0
    preview = console_preview(table_stream(spark, root, "score_records").select("offset"), rows=3)
    q = preview.trigger(availableNow=True).start()
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] > 0
