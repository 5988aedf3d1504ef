"""Traffic that stands out only over hours or days: clients that go through many flights, servers with unusual hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.time import utc_date, utc_hour
from logsignal.operators.common import evaluate_once, running_sum
from logsignal.operators.traffic import with_event_ts
from logsignal.session import materialize

FLIGHT_PARAMETER = "fltNo="
DAY_SECONDS = 86_400


def requested_flight(payload_col: str = "payload") -> Column:
    """The flight that a request asks for, exactly as sent; null if it names none."""
    target = F.split_part(F.split_part(F.col(payload_col), F.lit('"'), F.lit(2)), F.lit(" "), F.lit(2))
    query = F.when(F.contains(target, F.lit("?")), F.substr(target, F.instr(target, "?") + F.lit(1)))
    first = F.get(F.filter(F.split(query, "&"), lambda piece: F.startswith(piece, F.lit(FLIGHT_PARAMETER))), F.lit(0))
    return F.nullif(F.substr(first, F.lit(len(FLIGHT_PARAMETER) + 1)), F.lit(""))


def flight_lookups(events: DataFrame, span_minutes: int = 60) -> DataFrame:
    """How many flights each client looks up: ``src_ip, lookups, flights, peak_flights, peak_at``.

    ``peak_flights`` is the largest number of different flights within any span
    of ``span_minutes`` (its end excluded), ``peak_at`` the earliest lookup that
    starts such a span.  ``events`` must carry ``flight``, the flight requested, or
    the ``payload`` that names it.

    A flight counts for all spans that start at one of its lookups or less than
    ``span_minutes`` before.  So each lookup adds one from the later of its own
    span's start and the flight's lookup before, and takes it back right after.
    The running sum of these changes is the number of different flights; no
    set of flights is kept, and a busy client is summed up day by day.
    """
    span = span_minutes * 60
    flight = F.col("flight") if "flight" in events.columns else requested_flight().alias("flight")
    lookups = (with_event_ts(events).select("src_ip", flight, F.unix_seconds("event_ts").alias("at"))
               .where("flight is not null").groupBy("src_ip", "flight", "at").agg(F.count(F.lit(1)).alias("n")))
    before = F.lag("at").over(Window.partitionBy("src_ip", "flight").orderBy("at"))
    lookups = lookups.withColumn("before", before)

    def change(at: Column, by: int, n: Column, flights: Column, starts: int) -> Column:
        return F.struct(at.alias("at"), F.lit(by).alias("change"), n.alias("lookups"), flights.alias("flights"), F.lit(starts).alias("starts"))

    at, none = F.col("at"), F.lit(0).cast("long")
    changes = lookups.select("src_ip", F.inline(F.array(
        change(F.greatest(at - span, F.coalesce("before", at - span)) + 1, 1, none, none, 0),
        change(at, 0, F.col("n"), F.col("before").isNull().cast("long"), 1),
        change(at + 1, -1, none, none, 0))))
    moments = changes.groupBy("src_ip", "at").agg(*[F.sum(c).alias(c) for c in ("change", "lookups", "flights")], F.max("starts").alias("starts"))
    counted = running_sum(moments, "src_ip", "at", "change", "seen", F.floor(F.col("at") / DAY_SECONDS))
    peak = F.max(F.when(F.col("starts") == 1, F.struct("seen", (-F.col("at")).alias("earliest"))))
    return (counted.groupBy("src_ip").agg(F.sum("lookups").alias("lookups"), F.sum("flights").alias("flights"), peak.alias("peak"))
            .select("src_ip", "lookups", "flights", F.col("peak.seen").alias("peak_flights"),
                    F.timestamp_seconds(-F.col("peak.earliest")).alias("peak_at")))


def _median_of_others(ordered: Column, own: Column) -> Column:
    """Median of a sorted array without one element that equals ``own``; null for an array of one."""
    others = F.size(ordered) - 1

    def nth(k: Column) -> Column:
        return F.when(F.get(ordered, k) < own, F.get(ordered, k)).otherwise(F.get(ordered, k + 1))

    middle = (nth(F.floor((others - 1) / 2).cast("int")) + nth(F.floor(others / 2).cast("int"))) / 2
    return F.when(others > 0, middle)


def server_baseline(events: DataFrame) -> DataFrame:
    """Hourly events of each server beside what is usual: ``dst_ip, hour, events, usual, spread``.

    ``usual`` is the median of the same hour on all other days of the log,
    ``spread`` the median distance of those days from it; both are null when
    the log has one day.  Silent hours count as zero and have rows too.

    Events are counted per server and hour first.  What is then gathered in one
    row is one number for each day of the log, whatever the traffic.  Leaving
    out one day moves a median by one place at most, so an hour of day has few
    different medians, and distances are sorted once for each of them.
    """
    hourly = materialize(with_event_ts(events).groupBy("dst_ip", utc_hour("event_ts").alias("hour")).agg(F.count(F.lit(1)).alias("events")))
    days = hourly.select(F.collect_set(utc_date("hour")).alias("days")).scalar()
    start = F.timestamp_seconds(F.unix_date("day").cast("long") * DAY_SECONDS + F.col("of_day") * 3600)
    silent = (hourly.select("dst_ip").distinct().select("dst_ip", F.explode(days).alias("day"))
              .select("dst_ip", "day", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("of_day"))
              .select("dst_ip", start.alias("hour"), F.lit(0).cast("long").alias("events")))
    of_day = F.pmod(F.floor(F.unix_seconds("hour") / 3600), F.lit(24)).alias("of_day")
    full = hourly.union(silent).groupBy("dst_ip", "hour").agg(F.sum("events").alias("events")).withColumn("of_day", of_day)
    same_hour = full.groupBy("dst_ip", "of_day").agg(F.array_sort(F.collect_list("events")).alias("ordered"))
    # Days with equal counts have equal medians: one row for each count, then one for each median.
    counts = (full.select("dst_ip", "of_day", "events").distinct().join(same_hour, ["dst_ip", "of_day"])
              .select("dst_ip", "of_day", "events", _median_of_others(F.col("ordered"), F.col("events")).alias("usual")))
    distances = (counts.select("dst_ip", "of_day", "usual").distinct().join(same_hour, ["dst_ip", "of_day"])
                 .withColumn("distances", F.array_sort(F.transform("ordered", lambda n: F.abs(n - F.col("usual")))))
                 .select("dst_ip", "of_day", "usual", "distances"))
    distances = evaluate_once(distances, ["distances"])
    same = (F.col("c.dst_ip").eqNullSafe(F.col("d.dst_ip")) & (F.col("c.of_day") == F.col("d.of_day")) & F.col("c.usual").eqNullSafe(F.col("d.usual")))
    spreads = counts.alias("c").join(distances.alias("d"), same).select(
        "c.dst_ip", "c.of_day", "c.events", "c.usual",
        _median_of_others(F.col("distances"), F.abs(F.col("c.events") - F.col("c.usual"))).alias("spread"))
    return full.join(spreads, ["dst_ip", "of_day", "events"]).select("dst_ip", "hour", "events", "usual", "spread")
