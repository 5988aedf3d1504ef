"""What an automatic block list would have done to the traffic of the log."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.functions.time import utc_hour, utc_minute
from logsignal.operators.traffic import with_event_ts

BLOCK_MINUTES = 60


def client_seconds(events: DataFrame) -> DataFrame:
    """Requests of each client by second: ``src_ip, event_ts, requests, booking_requests``."""
    return with_event_ts(events).groupBy("src_ip", "event_ts").agg(
        F.count(F.lit(1)).alias("requests"), F.count(F.when(F.col("event_type") == "booking", 1)).alias("booking_requests"))


def blocks(seconds: DataFrame, threshold: int = 20, minutes: int = BLOCK_MINUTES) -> DataFrame:
    """``src_ip, blocked_from, blocked_until`` of every block that the rule would have set.

    A client is blocked from the second after the one in which its admitted
    requests of a UTC minute exceed ``threshold``.  Whether a request is admitted
    depends on the block before, so each client is replayed in order of time.
    Only minutes with enough requests can start a block, so a client has at most
    1,440 rows a day here; they pass through its task one by one.
    """
    second = F.struct(F.unix_seconds("event_ts").alias("at"), "requests")
    busy = (seconds.groupBy("src_ip", utc_minute("event_ts").alias("minute"))
            .agg(F.sum("requests").alias("total"), F.array_sort(F.collect_list(second)).alias("seconds"))
            .where(F.col("total") > threshold).select("src_ip", "minute", "seconds.at", "seconds.requests"))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client, until = None, 0
        for batch in batches:
            found = []
            for ip, times, requests in zip(batch["src_ip"], batch["at"], batch["requests"], strict=True):
                if ip != client:
                    client, until = ip, 0
                admitted = 0
                for at, n in zip(times, requests, strict=True):
                    admitted += n if at >= until else 0
                    if admitted > threshold:
                        until = int(at) + 1 + minutes * 60
                        found.append((ip, int(at) + 1, until))
                        break
            yield pd.DataFrame(found, columns=["src_ip", "first", "until"])

    ordered = busy.repartition("src_ip").sortWithinPartitions("src_ip", "minute").select("src_ip", "at", "requests")
    return ordered.mapInPandas(replay, "src_ip string, first long, until long").select(
        "src_ip", F.timestamp_seconds("first").alias("blocked_from"), F.timestamp_seconds("until").alias("blocked_until"))


def block_effects(blocked: DataFrame, seconds: DataFrame, bookings: DataFrame) -> DataFrame:
    """``blocked`` with the requests that each block refuses and the bookings that were made during it.

    Blocks meet requests and bookings on the address and the hours that they
    touch, of which there are few.
    """
    key = ["src_ip", "blocked_from", "blocked_until"]
    last = F.col("blocked_until") - F.expr("INTERVAL 1 MICROSECOND")
    hours = blocked.select(*key, F.explode(F.sequence(utc_hour("blocked_from"), utc_hour(last), F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    during = lambda at: (F.col(at) >= F.col("blocked_from")) & (F.col(at) < F.col("blocked_until"))
    refused = (hours.join(seconds.withColumn("hour", utc_hour("event_ts")), ["src_ip", "hour"]).where(during("event_ts"))
               .groupBy(*key).agg(F.sum("requests").alias("refused_requests"), F.sum("booking_requests").alias("refused_booking_requests")))
    made = (bookings.where("client_ip is not null").select(F.col("client_ip").alias("src_ip"), "booking_id", "booked_at").distinct()
            .withColumn("hour", utc_hour("booked_at")))
    lost = (hours.join(made, ["src_ip", "hour"]).where(during("booked_at")).select(*key, "booking_id").distinct()
            .groupBy(*key).agg(F.count(F.lit(1)).alias("lost_bookings")))
    return blocked.join(refused, key, "left").join(lost, key, "left").fillna(0, ["refused_requests", "refused_booking_requests", "lost_bookings"])
