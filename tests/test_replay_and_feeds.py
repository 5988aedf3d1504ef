"""The block list's replay, the route revenue feed and column profiles against plain loops."""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from logsignal.operators import blocking, profile, revenue_feed
from logsignal.plans import bookings

DAY = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
SECOND = dt.timedelta(seconds=1)


def _plain(at):
    return at.replace(tzinfo=None)


def plain_blocks(events, made):
    out = []
    for client in {ip for ip, _, _ in events}:
        mine = sorted((at, kind) for ip, at, kind in events if ip == client)
        start = until = None
        admitted = {}
        for at, _ in mine:
            if until and start <= at < until:
                continue
            minute = at.replace(second=0)
            admitted[minute] = admitted.get(minute, 0) + 1
            if admitted[minute] == 21:
                start, until = at + SECOND, at + SECOND + dt.timedelta(hours=1)
                refused = [k for t, k in mine if start <= t < until]
                lost = {b for ip, b, t in made if ip == client and start <= t < until}
                out.append((client, _plain(start), _plain(until), len(refused), refused.count("booking"), len(lost)))
    return sorted(out)


def _replayed(spark, events, made):
    rows = [(ip, f"{at:%d/%b/%Y:%H:%M:%S} +0000", kind) for ip, at, kind in events]
    log = spark.createDataFrame(rows, "src_ip string, event_time string, event_type string")
    booked = spark.createDataFrame(made, "client_ip string, booking_id long, booked_at timestamp")
    seconds = blocking.client_seconds(log)
    return sorted(map(tuple, blocking.block_effects(blocking.blocks(seconds), seconds, booked).collect()))


def test_blocks_of_random_traffic(spark):
    rng = random.Random(5)
    events = []
    for client in "abc":
        for _ in range(40):
            burst = DAY + rng.randrange(6 * 3600) * SECOND
            events += [(client, burst + rng.randrange(50) * SECOND, rng.choice(["booking", "other"])) for _ in range(rng.randrange(10, 40))]
    made = [(rng.choice(["a", "b", None]), rng.randrange(60), DAY + rng.randrange(6 * 3600) * SECOND) for _ in range(200)]
    wanted = plain_blocks(events, made)
    assert len(wanted) > 9
    assert _replayed(spark, events, made) == wanted


def test_blocks_at_their_edges(spark):
    last = DAY + 59 * SECOND
    hour = dt.timedelta(hours=1)
    events = [("a", last, "other")] * 25 + [("a", last + SECOND + hour, "booking")] * 21 + [("b", DAY, "other")] * 20
    made = [("a", 1, last + SECOND), ("a", 1, last + 2 * SECOND), ("a", 2, last + SECOND + hour)]
    found = _replayed(spark, events, made)
    assert found == plain_blocks(events, made)
    assert [row[3:] for row in found] == [(0, 0, 1), (0, 0, 0)]
    assert _replayed(spark, [], made) == []


def plain_feed(log, routes):
    shown, out = {}, []
    for day in sorted({at.date() for _, at, *_ in log}):
        latest = {}
        for row in sorted({r for r in log if r[1].date() <= day}, key=lambda r: r[1]):
            latest[row[0]] = row
        now = {}
        for _, _, flight, status, currency, seats, fare in latest.values():
            route = routes.get(flight.strip(" ").upper())
            if route and status == "confirmed" and currency == "CNY":
                n, s, fares = now.get(route, (0, 0, []))
                now[route] = n + 1, s + seats, fares + [fare] * (fare is not None)
        now = {r: (n, s, sum(fares) if fares else None) for r, (n, s, fares) in now.items()}
        out += [(day, route, now.get(route)) for route in shown.keys() | now.keys() if shown.get(route) != now.get(route)]
        shown = now
    return sorted(out, key=str)


def _feed(rows):
    found = []
    for day, key, value in rows:
        value = value and json.loads(value, parse_float=Decimal)
        found.append((day, tuple(json.loads(key).values()), value and (value["bookings"], value["seats"], value.get("revenue"))))
    return sorted(found, key=str)


def test_revenue_feed_shows_each_change_once(spark):
    rng = random.Random(8)
    routes = {"AA1": ("X", "Y"), "AA2": ("X", "Y"), "AA3": ("Y", "X")}
    log = [(rng.randrange(12), DAY + i * 9000 * SECOND, rng.choice(["AA1", " aa2 ", "AA3", "ZZ9"]), rng.choice(["confirmed", "confirmed", "cancelled"]),
            rng.choice(["CNY", "CNY", "USD"]), rng.randrange(1, 4), rng.choice([None, Decimal("10.25"), Decimal("7.50")])) for i in range(90)]
    schema = "booking_id long, updated_at timestamp, flight_no string, status string, currency string, seats int, fare decimal(10,2)"
    flights = spark.createDataFrame([(f, *r) for f, r in routes.items()], "flight_no string, origin string, dest string")
    feed = revenue_feed.route_revenue_feed(spark.createDataFrame(log + log[::7], schema), flights)
    wanted = plain_feed(log, routes)
    assert any(value is None for _, _, value in wanted)
    assert _feed(feed.collect()) == wanted
    assert revenue_feed.route_revenue_feed(spark.createDataFrame([], schema), flights).count() == 0


def test_last_messages_of_the_feed_are_the_revenue_report(spark, tiny_root):
    last = bookings.route_revenue_feed(spark, tiny_root).groupBy("key").agg(F.max_by("value", "day").alias("value")).where("value is not null")
    found = last.select(F.from_json("value", "origin string, dest string, bookings long, seats long, revenue decimal(20,2)").alias("v")).select("v.*")
    assert sorted(map(tuple, found.collect())) == sorted((r[0], r[1], r[2], r[3], r[4]) for r in bookings.sql_equi_join(spark, tiny_root).collect())


def test_feed_is_published_in_order_of_day(spark, tiny_root, monkeypatch):
    folders = []
    publish = bookings.publish_messages
    monkeypatch.setattr(bookings, "publish_messages", lambda rows, to: (folders.append(to), publish(rows, to)))
    feed = {}
    for day, key, value in sorted(bookings.route_revenue_feed(spark, tiny_root).collect(), key=lambda r: r[0]):
        feed.setdefault(key, []).append(value)
    parts = spark.read.parquet(folders[0]).select("key", "value", F.col("_metadata.file_path").alias("file"),
                                                  F.col("_metadata.row_index").alias("place")).collect()
    published = {}
    for row in sorted(parts, key=lambda r: (r["file"], r["place"])):
        published.setdefault(row["key"], []).append(row["value"])
    assert published == feed
    assert len({(r["key"], r["file"]) for r in parts}) == len(feed)


def test_profile_of_every_kind_of_column(spark):
    schema = "`a.b` int, s struct<x: string, `in`: struct<y: decimal(12,8)>>, l array<int>, m map<string,int>, t timestamp, d date"
    rows = [(2, ("é", (Decimal("0.00000001"),)), [1, 2], {"a": 1, "b": 2}, DAY, DAY.date()), (10, ("z", None), [2, 1], {"b": 2, "a": 1}, DAY, None),
            (None, None, None, None, None, None), (10, ("z", None), [2, 1], None, DAY + dt.timedelta(microseconds=5), None)]
    found = {r["column_name"]: tuple(r)[2:] for r in profile.column_profile(spark.createDataFrame(rows, schema), "made").collect()}
    assert found == {
        "a.b": ("int", 4, 1, 2, "2", "10"),
        "s.x": ("string", 4, 1, 2, "z", "é"),
        "s.in.y": ("decimal(12,8)", 4, 3, 1, "0.00000001", "0.00000001"),
        "l": ("array<int>", 4, 1, 2, None, None),
        "m": ("map<string,int>", 4, 2, 1, None, None),
        "t": ("timestamp", 4, 1, 2, "2025-03-05 00:00:00.000000", "2025-03-05 00:00:00.000005"),
        "d": ("date", 4, 3, 1, "2025-03-05", "2025-03-05"),
    }
    empty = profile.column_profile(spark.createDataFrame([], schema), "made").collect()
    assert [tuple(r)[3:] for r in empty] == [(0, 0, 0, None, None)] * 7
