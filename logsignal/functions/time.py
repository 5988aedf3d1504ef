"""Time expressions for access-log times and batch buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logsignal.functions.text import col_of

# Layout of the local time inside an access-log line, e.g. 05/Mar/2025:19:58:22 +0800.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def log_time_to_utc(event_time: Column | str) -> Column:
    """Parse a log time with its zone offset into a UTC timestamp; null if it does not parse."""
    return F.try_to_timestamp(col_of(event_time), F.lit(LOG_TIME_FORMAT))


def minute_key(event_time: Column | str) -> Column:
    """Local-time minute text: the log time before its third ``:``."""
    return F.substring_index(col_of(event_time), ":", 3)


def bucket_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long interval, aligned to the epoch, holding ``ts``."""
    micros = F.unix_micros(col_of(ts))
    width = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour holding ``ts``."""
    return bucket_start(ts, 3600)


def utc_minute(ts: Column | str) -> Column:
    """Start of the UTC minute holding ``ts``."""
    return bucket_start(ts, 60)


def utc_text(ts: Column | str, pattern: str) -> Column:
    """Format a timestamp's UTC wall time with ``pattern``, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(ts).cast("timestamp_ntz"))
    return F.date_format(wall, pattern)
