"""Queries without expected-result SQL: approximations, message formats and samples, checked by brute force."""

from __future__ import annotations

import json
import os
from collections import Counter
from datetime import timezone
from decimal import Decimal

import pyarrow.parquet as pq
from compare import duckdb_rows

from logsignal.plans import access, access_sql, bookings, streams


def java_hash(text):
    h = 0
    data = text.encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) % (1 << 32)
    return h - (1 << 32) if h >= (1 << 31) else h


def test_approx_daily_clients_within_tolerance(spark, root):
    exact = {r[0]: (r[1], r[2]) for r in duckdb_rows(root, access_sql.SQL_DISTINCT_SQL)[1]}
    got = access.approx_daily_clients(spark, root).collect()
    assert {r["day"] for r in got} == set(exact)
    for r in got:
        events, distinct = exact[r["day"]]
        assert r["events"] == events
        assert abs(r["approx_clients"] - distinct) <= 0.15 * distinct


def test_approx_request_quantiles_rank_error(spark, root):
    sql = access_sql._over_events("SELECT event_type, src_ip, minute_key, count(*) AS n FROM ev GROUP BY 1, 2, 3")
    counts = {}
    for event_type, _, _, n in duckdb_rows(root, sql)[1]:
        counts.setdefault(event_type, []).append(n)
    got = access.approx_request_quantiles(spark, root).collect()
    assert {(r["event_type"], r["p"]) for r in got} == {(t, p) for t in counts for p in (0.5, 0.9, 0.99)}
    for r in got:
        ns = counts[r["event_type"]]
        below = sum(n < r["q"] for n in ns) / len(ns)
        at_most = sum(n <= r["q"] for n in ns) / len(ns)
        assert below <= r["p"] + 0.01 and at_most >= r["p"] - 0.01


def test_alert_messages_round_trip(spark, root):
    floods = {(r[0], r[1], r[2]) for r in duckdb_rows(root, access_sql.REQUEST_FLOODS_SQL)[1]}
    got = access.alert_messages(spark, root).collect()
    assert len(got) == len(floods)
    for r in got:
        assert r["topic"] == "floods"
        obj = json.loads(r["value"])
        assert list(obj) == ["src_ip", "minute_key", "n"]
        assert r["value"] == json.dumps(obj, ensure_ascii=False, separators=(",", ":"))
        assert r["key"] == str(java_hash(r["value"]))
    assert {(json.loads(r["value"])["src_ip"], json.loads(r["value"])["minute_key"], json.loads(r["value"])["n"])
            for r in got} == floods


def test_booking_message_keys(spark, root):
    table = pq.read_table(os.path.join(root, "flight_bookings.parquet"), columns=["booking_id", "note"])
    want = Counter((b, java_hash(n)) for b, n in zip(*(table.column(c).to_pylist() for c in ("booking_id", "note")))
                   if n is not None)
    got = Counter((r["booking_id"], r["note_key"]) for r in bookings.booking_message_keys(spark, root).collect())
    assert got == want


def _render(value):
    if isinstance(value, dict):
        return {k: _render(v) for k, v in value.items() if v is not None}
    if isinstance(value, list):
        return [_render(v) for v in value]
    if isinstance(value, Decimal):
        return f"{value:.2f}"
    if hasattr(value, "hour"):
        return value.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.") + \
            f"{value.microsecond // 1000:03d}Z"
    if hasattr(value, "isoformat"):
        return value.isoformat()
    return value


def test_sql_export_messages_match_rows(spark, root):
    rows = pq.read_table(os.path.join(root, "flight_bookings.parquet")).to_pylist()
    want = Counter()
    for row in rows:
        obj = {k: _render(v) for k, v in row.items() if v is not None}
        want[json.dumps(obj, ensure_ascii=False, separators=(",", ":"))] += 1
    got = bookings.sql_export(spark, root).collect()
    for r in got:
        assert r["topic"] == "sparksql" and r["key"] == str(java_hash(r["value"]))
    decoded = Counter()
    for r in got:
        obj = json.loads(r["value"], parse_float=lambda s: f"{Decimal(s):.2f}")
        decoded[json.dumps(obj, ensure_ascii=False, separators=(",", ":"))] += 1
    assert decoded == want


def test_configured_export_round_trip(spark, root):
    got = bookings.configured_sql_export(spark, root).collect()
    table = pq.read_table(os.path.join(root, "flight_bookings.parquet"), columns=["flight_no", "status"]).to_pylist()
    groups = Counter((r["flight_no"], r["status"]) for r in table)
    seen = Counter()
    for r in got:
        obj = json.loads(r["value"])
        seen[(obj["flight_no"], obj["status"])] += obj["versions"]
        assert r["key"] == str(java_hash(r["value"]))
    assert seen == groups


def test_sql_preview_is_a_sample_of_the_result(spark, root):
    table = pq.read_table(os.path.join(root, "flight_bookings.parquet"),
                          columns=["booking_id", "flight_no", "fare", "status"]).to_pylist()
    full = Counter((r["booking_id"], r["flight_no"], r["fare"]) for r in table if r["status"] == "cancelled")
    got = Counter(tuple(r) for r in bookings.sql_preview(spark, root).collect())
    assert sum(got.values()) == min(10, sum(full.values()))
    assert all(full[k] >= n for k, n in got.items())


def test_processing_time_floods_single_trigger_equals_whole_table(spark, root):
    got = {(r["rule"], r["src_ip"], r["minute_key"], r["n"]) for r in streams.processing_time_floods(spark, root).collect()}
    request = {("request", *r) for r in duckdb_rows(root, access_sql.REQUEST_FLOODS_SQL)[1]}
    booking = {("booking", r[0], r[1], r[3]) for r in duckdb_rows(root, access_sql.BOOKING_FLOODS_SQL)[1]}
    assert got == request | booking
