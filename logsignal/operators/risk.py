"""High-risk clients: what the log monitor's plain-text alert files say about each client address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# ((client,minute),count), with the event type after the minute in booking alerts.
ALERT_LINES = {"request": r"\A\(\(([^,()]*),([^,()]*)\),([0-9]+)\)\z",
               "booking": r"\A\(\(([^,()]*),([^,()]*),booking\),([0-9]+)\)\z"}


def parse_alert_lines(lines: DataFrame, rule: str) -> DataFrame:
    """``rule, value, src_ip, minute_key, n, ok`` of every line of one kind of alert file.

    A line is good when it is an alert of that kind and its count fits 64 bits.
    """
    pattern = ALERT_LINES[rule]
    part = lambda i: F.regexp_extract("value", pattern, i)
    n = part(3).try_cast("long")
    ok = F.col("value").rlike(pattern) & n.isNotNull()
    return lines.select(F.lit(rule).alias("rule"), "value", part(1).alias("src_ip"), part(2).alias("minute_key"), n.alias("n"), ok.alias("ok"))


def high_risk_clients(alerts: DataFrame) -> DataFrame:
    """Per client of good alert lines: alerts of each kind, distinct minutes, largest count and last day.

    The day is read from the start of the minute's text; one that is no date
    names no day.
    """
    of = lambda rule: F.count(F.when(F.col("rule") == rule, F.lit(1)))
    day = F.try_to_timestamp(F.substring("minute_key", 1, 11), F.lit("dd/MMM/yyyy")).cast("date")
    minutes = (alerts.where("ok").groupBy("src_ip", "minute_key")
               .agg(of("request").alias("request_alerts"), of("booking").alias("booking_alerts"), F.max("n").alias("peak")))
    return (minutes.groupBy("src_ip").agg(F.sum("request_alerts").alias("request_alerts"), F.sum("booking_alerts").alias("booking_alerts"),
                                          F.count(F.lit(1)).alias("minutes"), F.max("peak").alias("peak"), F.max(day).alias("last_day")))
