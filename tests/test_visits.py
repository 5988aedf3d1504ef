"""Sessions, incidents, seat peaks, high-risk clients and behaviour groups against plain loops."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter, defaultdict

import numpy as np

from logsignal.operators import behaviour, departures, visits
from logsignal.plans import access, bookings

MINUTE = dt.timedelta(minutes=1)
DAY = dt.datetime(2025, 3, 5)


def _events(spark, rows):
    text = [(ip, f"{at:%d/%b/%Y:%H:%M:%S} +0000", kind) for ip, at, kind in rows]
    return spark.createDataFrame(text, "src_ip string, event_time string, event_type string")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def plain_sessions(events, made):
    by_client = defaultdict(list)
    for ip, at, kind in events:
        by_client[ip].append((at, kind))
    out = []
    for ip, seen in by_client.items():
        runs = []
        for at, kind in sorted(seen):
            if not runs or at > runs[-1][-1][0] + 30 * MINUTE:
                runs.append([])
            runs[-1].append((at, kind))
        for run in runs:
            start, end, kinds = run[0][0], run[-1][0], Counter(k for _, k in run)
            n = len({b for client, b, at in made if client == ip and start <= at <= end + 30 * MINUTE})
            out.append((ip, start, end, len(run), kinds["flight_status"], kinds["booking"], n))
    return sorted(out, key=str)


def _sessions(spark, events, made):
    table = spark.createDataFrame(made or [("x", 1, DAY)], "client_ip string, booking_id long, booked_at timestamp")
    return visits.with_bookings_made(visits.client_sessions(_events(spark, events)), table).select(
        "src_ip", "started_at", "ended_at", "events", "status_queries", "booking_requests", "bookings_made")


def test_sessions_at_their_edges(spark):
    night = DAY + dt.timedelta(hours=23, minutes=50)
    events = [("a", DAY, "other"), ("a", DAY + 30 * MINUTE, "booking"), ("a", DAY + 60 * MINUTE + dt.timedelta(seconds=1), "booking"),
              ("b", night, "flight_status"), ("b", night + 20 * MINUTE, "other"), ("b", night + dt.timedelta(days=2), "other"), ("c", DAY, "other")]
    made = [("a", 1, DAY + 60 * MINUTE), ("a", 1, DAY), ("a", 2, DAY - MINUTE), ("b", 3, night + 50 * MINUTE), ("b", 4, night + 51 * MINUTE), (None, 5, DAY)]
    found = _rows(_sessions(spark, events, made))
    assert found == plain_sessions(events, made)
    assert [r[3] for r in found] == [2, 1, 2, 1, 1] and [r[6] for r in found] == [1, 0, 1, 0, 0]


def test_sessions_as_a_plain_loop_finds_them(spark):
    rng = random.Random(5)
    events = [(f"10.0.0.{rng.randrange(4)}", DAY + dt.timedelta(minutes=10 * rng.randrange(600)), rng.choice(["booking", "flight_status", "other"]))
              for _ in range(500)]
    made = [(f"10.0.0.{rng.randrange(5)}", rng.randrange(60), DAY + dt.timedelta(minutes=5 * rng.randrange(1200))) for _ in range(150)]
    assert _rows(_sessions(spark, events, made)) == plain_sessions(events, made)


def test_every_event_of_the_table_is_in_one_session_and_flood_minute(spark, root):
    from logsignal.operators.traffic import with_event_ts
    events = with_event_ts(access._events(spark, root)).select("src_ip", "event_ts", "event_type").collect()
    sessions = access.client_sessions(spark, root).collect()
    assert sum(s["events"] for s in sessions) == len(events)
    minutes = Counter((e["src_ip"], e["event_ts"].replace(second=0, microsecond=0)) for e in events)
    flooded = {k: n for k, n in minutes.items() if n > 20}
    incidents = access.flood_incidents(spark, root).collect()
    covered = [(i["src_ip"], i["started_at"] + k * MINUTE) for i in incidents for k in range(i["minutes"])]
    assert sorted(covered) == sorted(flooded)
    for i in incidents:
        inside = [flooded[i["src_ip"], i["started_at"] + k * MINUTE] for k in range(i["minutes"])]
        assert (i["requests"], i["peak_requests"], i["ended_at"]) == (sum(inside), max(inside), i["started_at"] + i["minutes"] * MINUTE)
        assert (i["src_ip"], i["started_at"] - MINUTE) not in flooded and (i["src_ip"], i["ended_at"]) not in flooded


def plain_peaks(log):
    versions = {(r["booking_id"], r["updated_at"]): r for r in log}
    named, changes = set(), defaultdict(Counter)
    before = {}
    for (booking, at), r in sorted(versions.items()):
        departure = (r["flight_no"].strip(" ").upper(), r["travel_date"])
        named.add(departure)
        if booking in before:
            changes[before[booking][0]][at] -= before[booking][1]
        held = r["seats"] if r["status"] in ("pending", "confirmed") else 0
        changes[departure][at] += held
        before[booking] = (departure, held)
    out = []
    for d in named:
        held = peak = 0
        peak_at = None
        for at in sorted(changes[d]):
            held += changes[d][at]
            if held > peak:
                peak, peak_at = held, at
        out.append((*d, peak, peak_at, held))
    return sorted(out, key=str)


def test_seat_peaks_as_a_plain_loop_finds_them(spark, root, odd_root):
    for folder in (root, odd_root):
        log = spark.read.parquet(os.path.join(folder, "flight_bookings.parquet"))
        assert _rows(bookings.departure_seat_peaks(spark, folder)) == plain_peaks(log.collect())


def test_seat_changes_at_one_instant_apply_together(spark):
    t = [DAY + i * MINUTE for i in range(4)]
    day = DAY.date()
    rows = [(1, t[0], " ab1", day, 4, "confirmed"), (1, t[1], "ab2", day, 4, "confirmed"), (2, t[1], "AB1 ", day, 5, "pending"),
            (2, t[2], "AB1", day, 5, "cancelled"), (3, t[2], "AB1", day, 5, "pending"), (3, t[2], "AB1", day, 5, "pending"), (4, t[3], "X", day, 9, "cancelled")]
    log = spark.createDataFrame(rows, "booking_id long, updated_at timestamp, flight_no string, travel_date date, seats int, status string")
    found = _rows(departures.departure_seat_peaks(log))
    assert found == [("AB1", day, 5, t[1], 5), ("AB2", day, 4, t[1], 4), ("X", day, 0, None, 0)] == plain_peaks(log.collect())


def _cost(points, labels):
    return sum(((points[labels == k] - points[labels == k].mean(0)) ** 2).sum() for k in set(labels.tolist()))


def plain_kmeans_cost(points, seed):
    rng = np.random.default_rng(seed)
    centres = points[rng.choice(len(points), 3, replace=False)]
    for _ in range(100):
        labels = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
        centres = np.array([points[labels == k].mean(0) if (labels == k).any() else centres[k] for k in range(3)])
    return _cost(points, labels)


def test_behaviour_groups_cost_little_more_than_the_best_of_ten(spark, root):
    found = access.client_behaviour_clusters(spark, root).toPandas()
    points = np.c_[np.log(found["events"]), np.log(found["peak_minute"]), found["booking_share"]]
    points = (points - points.mean(0)) / points.std(0)
    labels = found["cluster"].to_numpy()
    assert _cost(points, labels) <= 1.05 * min(plain_kmeans_cost(points, s) for s in range(10))
    assert found.groupby("cluster")["peak_minute"].mean().is_monotonic_increasing and set(labels) == {0, 1, 2}


def test_behaviour_model_is_loaded_for_new_clients(spark):
    rows = [(f"a{i}", 5, 1, 0.0) for i in range(6)] + [("b", 900, 90, 0.5), ("c", 900, 90, 0.5)]
    clients = spark.createDataFrame(rows, "src_ip string, events long, peak_minute long, booking_share double")
    path = tempfile.mkdtemp(prefix="behaviour-") + "/m"
    behaviour.fit_behaviour(clients, path)
    new = spark.createDataFrame([("new", 800, 80, 0.5), ("calm", 6, 1, 0.0)], clients.schema)
    assert {r["src_ip"]: r["cluster"] for r in behaviour.assign_behaviour(new, path).collect()} == {"new": 1, "calm": 0}
