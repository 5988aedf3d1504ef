"""Visits and flood incidents: what a client's events say once they are put in order of time.

Events are counted per client and second (or minute) first.  A client can then
have only as many rows a day as a day has seconds, however many events it sends,
and windows over a client's day stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.time import utc_date, utc_minute
from logsignal.operators.traffic import with_event_ts

PAUSE_MINUTES = 30


def _of_type(kind: str) -> Column:
    return F.count(F.when(F.col("event_type") == kind, F.lit(1)))


def client_sessions(events: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Sessions of each client: ``src_ip, started_at, ended_at, events, status_queries, booking_requests``.

    A session goes on until more than ``pause_minutes`` pass without an event.
    Sessions are cut within each UTC day.  The first one of a day belongs to the
    last one before when the pause between them is short enough; there are at
    most as many as pauses fit into a day, so joining them takes one small
    window per client.
    """
    pause = F.expr(f"INTERVAL {pause_minutes} MINUTES")
    seconds = (with_event_ts(events).groupBy("src_ip", "event_ts")
               .agg(F.count(F.lit(1)).alias("events"), _of_type("flight_status").alias("status_queries"), _of_type("booking").alias("booking_requests"))
               .withColumn("day", utc_date("event_ts")))
    in_day = Window.partitionBy("src_ip", "day").orderBy("event_ts")
    starts = F.coalesce(F.col("event_ts") > F.lag("event_ts").over(in_day) + pause, F.lit(True))
    sums = [F.sum(c).alias(c) for c in ("events", "status_queries", "booking_requests")]
    span = lambda first, last: [F.min(first).alias("started_at"), F.max(last).alias("ended_at"), *sums]
    in_order = Window.partitionBy("src_ip").orderBy("started_at")
    parts = (seconds.withColumn("starts", starts.cast("int")).withColumn("part", F.sum("starts").over(in_day))
             .groupBy("src_ip", "day", "part").agg(*span("event_ts", "event_ts")))
    joined = (parts.withColumn("starts", F.coalesce(F.col("started_at") > F.lag("ended_at").over(in_order) + pause, F.lit(True)).cast("int"))
              .withColumn("session", F.sum("starts").over(in_order)))
    return joined.groupBy("src_ip", "session").agg(*span("started_at", "ended_at")).drop("session")


def with_bookings_made(sessions: DataFrame, bookings: DataFrame, after_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """``sessions`` with ``bookings_made``: bookings from the same address between start and ``after_minutes`` after the end.

    Sessions and bookings meet on the address and the UTC days that the session
    and the time after it touch, an equi-join in which few sessions share a key.
    """
    until = F.col("ended_at") + F.expr(f"INTERVAL {after_minutes} MINUTES")
    days = sessions.select("src_ip", "started_at", until.alias("until"),
                           F.explode(F.sequence(utc_date("started_at"), utc_date(until))).alias("day"))
    made = (bookings.where("client_ip is not null").select(F.col("client_ip").alias("src_ip"), "booking_id", "booked_at").distinct()
            .withColumn("day", utc_date("booked_at")))
    counts = (days.join(made, ["src_ip", "day"]).where(F.col("booked_at").between(F.col("started_at"), F.col("until")))
              .select("src_ip", "started_at", "booking_id").distinct()
              .groupBy("src_ip", "started_at").agg(F.count(F.lit(1)).alias("bookings_made")))
    return (sessions.join(counts, ["src_ip", "started_at"], "left")
            .withColumn("bookings_made", F.coalesce("bookings_made", F.lit(0).cast("long"))))


def flood_incidents(events: DataFrame, threshold: int = 20) -> DataFrame:
    """Unbroken runs of flood minutes of each client, as long as possible.

    A flood minute is a UTC minute with more than ``threshold`` events of a
    client.  Minutes of one run keep the same distance to their rank.
    """
    minutes = (with_event_ts(events).groupBy("src_ip", utc_minute("event_ts").alias("minute"))
               .agg(F.count(F.lit(1)).alias("requests"), _of_type("booking").alias("booking_requests"))
               .where(F.col("requests") > threshold))
    rank = F.row_number().over(Window.partitionBy("src_ip").orderBy("minute"))
    runs = minutes.withColumn("run", F.floor(F.unix_micros("minute") / 60_000_000) - rank)
    return (runs.groupBy("src_ip", "run")
            .agg(F.min("minute").alias("started_at"), (F.max("minute") + F.expr("INTERVAL 1 MINUTE")).alias("ended_at"),
                 F.count(F.lit(1)).alias("minutes"), F.sum("requests").alias("requests"),
                 F.sum("booking_requests").alias("booking_requests"), F.max("requests").alias("peak_requests"))
            .drop("run"))
