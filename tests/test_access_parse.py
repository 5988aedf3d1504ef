"""Access-log parsing: hand-worked cases and agreement with the expected-result SQL."""

from __future__ import annotations

import json

import pytest
from compare import assert_same_rows
from pyspark.sql import functions as F

from logsignal.operators import floods, weblog
from logsignal.plans import access, access_sql

# Made-up log lines for the test; the host marker is the booking site's.
LINES = [
    ("10.0.0.1--[12/Apr/2018:10:15:01 +0800] \"GET /shopping/a HTTP/1.1\" 200 5 fly.example.net \"UA\" 192.0.2.7, 10.1.1.1",
     ("192.0.2.7", "GET", "200", "booking")),
    ("10.0.0.1--[12/Apr/2018:10:15:20 +0800] \"POST /doPsdpSearchFlightStatus HTTP/1.1\" 302 5 fly.example.net \"UA\" 10.9.9.9, 192.0.2.7, 10.1.1.1",
     ("192.0.2.7", "POST", "302", "flight_status")),
    ("10.0.0.2--[12/Apr/2018:10:15:59 +0800] \"GET /doPsdpSearchFlightStatus HTTP/1.1\" 200 5 fly.example.net \"shopping-bot\" 192.0.2.7, 10.1.1.1",
     ("192.0.2.7", "GET", "200", "booking")),
    ("10.0.0.1--[12/Apr/2018:10:16:00 +0800] \"GET /Shopping HTTP/1.1\" 404 5 fly.example.net \"UA\" 192.0.2.7, 10.1.1.1",
     ("192.0.2.7", "GET", "404", "other")),
    ("10.0.0.1--[12/Apr/2018:10:15:02 +0800] \"GET / HTTP/1.1\" 200 5 fly.example.net \"UA\" 192.0.2.8", None),
    ("10.0.0.1--[12/Apr/2018:10:15:03 +0800] \"GET / HTTP/1.1\" 200 5 fly.example.net \"UA\" 192.0.2.8, 10.1.1.1, 10.1.1.2, 10.1.1.3", None),
    ("10.0.0.1--[12/Apr/2018:10:15:04 +0800] \"GET / HTTP/1.1\" 200 5 example.org \"UA\" 192.0.2.8, 10.1.1.1", None),
    ("10.0.0.1--[12/Apr/2018:10:15:05 +0800] \"GET / HTTP/1.1\" 200 5 fly.example.net \"UA\" 192.0.2.9, 10.1.1.1, \" x",
     ("192.0.2.9", "GET", "200", "other")),
    ("10.0.0.1--[12/Apr/2018:10:15:06 +0800] \"GET /GETaway HTTP/1.1\" 200 5 fly.example.net \"UA\" 192.0.2.8, 10.1.1.1", "bad_line"),
    ("not a log line", "bad_line"),
]


def _records(spark, values):
    rows = [(bytearray(v.encode("utf-8")) if v is not None else None, "t", 0, i) for i, v in enumerate(values)]
    return (spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
            .withColumn("timestamp", F.current_timestamp()))


def test_hand_worked_lines(spark):
    values = [json.dumps({"payload": line}) for line, _ in LINES]
    recs = _records(spark, values)
    events = {r["offset"]: r for r in weblog.access_events(recs).collect()}
    rejects = {r["offset"]: r["reason"] for r in weblog.access_parse_rejects(recs).collect()}
    for i, (_, expected) in enumerate(LINES):
        if isinstance(expected, tuple):
            got = events[i]
            assert (got["src_ip"], got["request_type"], got["request_return_code"], got["event_type"]) == expected
            assert got["minute_key"].startswith("12/Apr/2018:10:1")
        elif expected == "bad_line":
            assert rejects.get(i) == "bad_line" and i not in events
        else:
            assert i not in events and i not in rejects


def test_envelope_cases(spark):
    # Made-up envelopes: empty, absent, null, numeric payloads and broken JSON.
    values = ['{}', '{"payload":""}', '{x', '{"payload":5}', '{"payload":null}', None, '[1]',
              '{"payload":"a[b \\"GET x\\" 1"} junk', '{"host":"h","payload":"\\u8ba2 a"}']
    recs = _records(spark, values)
    rejects = {r["offset"]: r["reason"] for r in weblog.access_parse_rejects(recs).collect()}
    payloads = {r["offset"]: r["payload"] for r in weblog.access_payloads(recs).collect()}
    assert 0 not in rejects and 1 not in rejects
    for i in (2, 3, 4, 5, 6, 7):
        assert rejects[i] == "bad_envelope"
    assert payloads == {8: "订 a"}


def test_redelivered_copies_collapse(spark):
    line = LINES[0][0]
    value = bytearray(json.dumps({"payload": line}).encode())
    rows = [(value, "t", 0, 7), (value, "t", 0, 7), (value, "t", 0, 8)]
    recs = (spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
            .withColumn("timestamp", F.current_timestamp()))
    assert weblog.access_events(recs).count() == 2
    counts = floods.request_floods(recs, threshold=0).collect()
    assert [(r["src_ip"], r["n"]) for r in counts] == [("192.0.2.7", 2)]


@pytest.mark.parametrize("name,sql", [
    ("parsed_access_events", access_sql.PARSED_ACCESS_EVENTS_OUTPUT_SQL),
    ("request_floods", access_sql.REQUEST_FLOODS_SQL),
    ("booking_floods", access_sql.BOOKING_FLOODS_SQL),
    ("client_minute_histogram", access_sql.CLIENT_MINUTE_HISTOGRAM_SQL),
])
def test_matches_expected_sql(spark, root, name, sql):
    assert_same_rows(getattr(access, name)(spark, root), root, sql)


def test_forwarded_chain_is_cut_once_for_each_line(spark):
    parsed = weblog.parse_access_records(spark.createDataFrame([], "topic string, partition int, offset long, value binary"))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert plan.count("regexp_replace(") == 1
