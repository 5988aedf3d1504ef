"""Flood rules over parsed access events.

A request flood is a client that sent more than ``threshold`` requests within
one local-time minute (``minute_key``); a booking flood counts only booking
events.  Counts are strict: ``n > threshold``.

The groups are fine-grained (client and minute), so even a client that sends
a third of all lines spreads over many groups.  The whole-table rules
therefore hash-partition the raw parsed rows once on the group key and drop
redelivered copies inside each partition (copies share the group key), which
replaces a separate dedup shuffle by record key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logsignal.operators.weblog import RECORD_KEY, parse_access_records, usable_event

REQUEST_KEY = ("src_ip", "minute_key")
BOOKING_TYPE = "booking"


def counted_groups(records: DataFrame, keys: tuple[str, ...], where=None, **parse_options) -> DataFrame:
    """Events per group of ``keys``, each record counted once, in one shuffle."""
    parsed = parse_access_records(records.select(*RECORD_KEY, "value"), **parse_options)
    events = parsed.where(usable_event(parsed))
    if where is not None:
        events = events.where(where)
    events = events.select(*keys, *RECORD_KEY)
    return (events.repartition(*keys)
            .dropDuplicates([*keys, *RECORD_KEY])
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))


def request_floods(records: DataFrame, threshold: int = 20, **parse_options) -> DataFrame:
    """Clients with more than ``threshold`` requests in one local-time minute."""
    counts = counted_groups(records, REQUEST_KEY, **parse_options)
    return counts.where(F.col("n") > threshold).select("src_ip", "minute_key", "n")


def booking_floods(records: DataFrame, threshold: int = 5, **parse_options) -> DataFrame:
    """Clients with more than ``threshold`` booking requests in one local-time minute."""
    counts = counted_groups(records, (*REQUEST_KEY, "event_type"),
                            where=F.col("event_type") == BOOKING_TYPE, **parse_options)
    return counts.where(F.col("n") > threshold).select("src_ip", "minute_key", "event_type", "n")


def client_minute_histogram(records: DataFrame, **parse_options) -> DataFrame:
    """How many (client, minute) groups hold exactly ``n`` events, for choosing thresholds."""
    counts = counted_groups(records, REQUEST_KEY, **parse_options)
    return (counts.groupBy("n").agg(F.count(F.lit(1)).alias("groups"))
            .select("n", "groups", (F.col("n") * F.col("groups")).alias("events")))


def request_alert_line(src_ip: str = "src_ip", minute: str = "minute_key", n: str = "n"):
    """The alert text ``((src_ip,minute_key),n)``."""
    return F.format_string("((%s,%s),%d)", F.col(src_ip), F.col(minute), F.col(n))


def booking_alert_line(src_ip: str = "src_ip", minute: str = "minute_key", kind: str = "event_type", n: str = "n"):
    """The alert text ``((src_ip,minute_key,event_type),n)``."""
    return F.format_string("((%s,%s,%s),%d)", F.col(src_ip), F.col(minute), F.col(kind), F.col(n))
