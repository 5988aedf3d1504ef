"""Flight lookups and hourly baselines against plain loops, on made-up log lines."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from statistics import median

from logsignal.operators import patterns, weblog
from logsignal.plans import access

DAY = dt.datetime(2025, 3, 5)
HOUR = dt.timedelta(hours=1)


def _events(spark, rows):
    text = [(client, server, f"{at:%d/%b/%Y:%H:%M:%S} +0000", f'x "GET {target} HTTP/1.1" 200') for client, server, at, target in rows]
    return spark.createDataFrame(text, "src_ip string, dst_ip string, event_time string, payload string")


def plain_lookups(rows):
    by_client = defaultdict(list)
    for client, _, at, target in rows:
        pieces = [p for p in target.partition("?")[2].split("&") if p.startswith("fltNo=")]
        if pieces and pieces[0] != "fltNo=":
            by_client[client].append((at, pieces[0][6:]))
    out = []
    for client, seen in by_client.items():
        spans = {start: len({f for at, f in seen if start <= at < start + HOUR}) for start, _ in seen}
        most = max(spans.values())
        out.append((client, len(seen), len({f for _, f in seen}), most, min(s for s, n in spans.items() if n == most)))
    return sorted(out)


def test_flight_lookups_as_a_plain_loop_counts_them(spark):
    rng = random.Random(3)
    targets = [*(f"/s?fltNo=CZ{i}" for i in range(12)), "/s?a=1&fltNo=CZ3&fltNo=CZ4", "/s?fltNo=", "/s?fltNo=&fltNo=CZ1", "/s", "/s?xfltNo=9", "/s?b?fltNo=1",
               "/s?fltNo=cz1", "/s?fltNo=CZ1?x"]
    rows = [(f"10.0.0.{rng.randrange(4)}", "s", DAY + dt.timedelta(hours=20, minutes=10 * rng.randrange(50)), rng.choice(targets)) for _ in range(400)]
    # A span leaves out its end: the second flight comes exactly an hour later, the third a second before that.
    rows += [("edge", "s", DAY, "/s?fltNo=A"), ("edge", "s", DAY + HOUR, "/s?fltNo=B"), ("late", "s", DAY, "/s?fltNo=A"),
             ("late", "s", DAY + HOUR - dt.timedelta(seconds=1), "/s?fltNo=B"), ("none", "s", DAY, "/s")]
    found = sorted(map(tuple, patterns.flight_lookups(_events(spark, rows)).collect()))
    assert found == plain_lookups(rows)
    assert {r[0]: r[3] for r in found if not r[0].startswith("10.")} == {"edge": 1, "late": 2}


def test_flights_are_the_same_when_taken_before_copies_are_dropped(spark):
    def value(client, target, second=1):  # log lines made up for the test
        return (f'{{"payload": "10.0.1.1--[05/Mar/2025:09:50:{second:02} +0800] \\"GET {target} HTTP/1.1\\" 200 5 fly.example.net '
                f'\\"test/1\\" {client}, 10.250.1.30"}}').encode()

    rows = [(0, value("198.51.100.1", "/s?fltNo=CZ1")), (0, value("198.51.100.1", "/s?fltNo=CZ1")), (1, value("198.51.100.1", "/s?fltNo=CZ2", 2)),
            (2, value("198.51.100.1", "/s?fltNo=CZ2", 2)), (3, value("198.51.100.1", "/s")), (4, None), (5, b"no json"), (6, value(" ", "/s?fltNo=CZ3")),
            (7, value("198.51.100.2", "/s?fltNo=")), (None, value("198.51.100.3", "/s?fltNo=CZ4")), (None, value("198.51.100.3", "/s?fltNo=CZ4"))]
    records = spark.createDataFrame([("log", 0, *r) for r in rows], "topic string, partition int, offset long, value binary")
    early = weblog.access_events(records, ("src_ip", "event_time"), derived={"flight": patterns.requested_flight()})
    late = weblog.access_events(records, ("src_ip", "event_time", "payload"))
    found = [sorted(tuple(r)[:4] for r in patterns.flight_lookups(e).collect()) for e in (early, late)]
    assert found == [[("198.51.100.1", 3, 2, 2), ("198.51.100.3", 1, 1, 1)]] * 2


def test_log_lines_stay_out_of_the_shuffles_of_flight_lookups(spark, root):
    plan = access.flight_scrapers(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "partial_first(flight" in plan and "partial_first(payload" not in plan


def plain_baseline(rows):
    counts = Counter((server, at.replace(minute=0, second=0)) for _, server, at, _ in rows)
    days = sorted({at.replace(hour=0, minute=0, second=0) for _, _, at, _ in rows})
    out = []
    for server in sorted({s for _, s, _, _ in rows}):
        for day in days:
            for h in range(24):
                others = [counts[server, d + h * HOUR] for d in days if d != day]
                usual = float(median(others)) if others else None
                spread = float(median(abs(n - usual) for n in others)) if others else None
                out.append((server, day + h * HOUR, counts[server, day + h * HOUR], usual, spread))
    return sorted(out)


def test_server_baseline_as_a_plain_loop_finds_it(spark):
    rng = random.Random(4)
    for days in (1, 2, 5, 8):
        rows = [("c", f"s{rng.randrange(3)}", DAY + dt.timedelta(days=2 * rng.randrange(days), hours=rng.choice([0, 7, 7, 23]), minutes=rng.randrange(60)), "/s")
                for _ in range(60 * days)]
        assert sorted(map(tuple, patterns.server_baseline(_events(spark, rows)).collect())) == plain_baseline(rows)


def test_patterns_of_an_empty_log_are_empty(spark):
    nothing = _events(spark, [("c", "s", DAY, "/s")]).limit(0)
    assert patterns.flight_lookups(nothing).count() == patterns.server_baseline(nothing).count() == 0


def test_patterns_over_the_whole_log(spark, root):
    events = access.client_sessions(spark, root).agg({"events": "sum"}).first()[0]
    hours = access.server_baseline(spark, root).collect()
    assert sum(r["events"] for r in hours) == events
    assert set(Counter(r["dst_ip"] for r in hours).values()) == {24 * len({r["hour"].date() for r in hours})}
    clients = access.flight_scrapers(spark, root).collect()
    assert clients and all(1 <= r["peak_flights"] <= r["flights"] <= r["lookups"] for r in clients)
