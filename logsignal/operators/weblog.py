"""Access-log messages: envelope decoding, line parsing and the reject quarantine.

A message value is UTF-8 JSON, normally ``{"payload": "<log line>"}``.  The log
line layout is::

    <server>--[dd/MMM/yyyy:HH:mm:ss Z] "<METHOD> <path> <proto>" <status> <bytes> <host> "<agent>" <chain>

Fields are cut with literal separators, never regexes fitted to one layout:

* ``dst_ip``: text before the first ``--`` (the whole line without one);
* ``event_time``: after the first ``[`` up to the next ``[`` or ``]``;
* ``request_type``: after the first double quote, up to a space or quote;
* ``info``: after the first occurrence of the method up to its next occurrence,
  trimmed of characters up to U+0020 (a path that repeats the method text
  therefore cuts ``info`` short);
* ``request_return_code``: in ``info``, after the first ``" `` up to the next
  ``" `` or space;
* ``src_ip``: when ``info`` contains the booking-site marker, the forwarded
  chain is the text after the first ``" `` that follows the marker, up to the
  next ``" ``.  Split on ``", "`` (trailing empty hops ignored), two hops give
  the first and three the second; any other count gives ``''``;
* ``event_type``: the first rule whose substring occurs in ``info``.

Records that cannot be read are kept in a quarantine with a reason instead of
failing the batch: ``bad_envelope`` for the message and ``bad_line`` for the
log line.  Every transform here is a column expression, so one parse pass is
a single code-generated stage that works unchanged on batch and streaming
DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logsignal.functions.json import is_valid_utf8, json_object_variant, utf8_text, variant_field_type, variant_string
from logsignal.functions.text import after_first, java_trim
from logsignal.functions.time import minute_key
from logsignal.operators.common import evaluate_once

# Host text that marks the booking site's forwarded chain in a log line.
DEFAULT_HOST_MARKER = "fly.example.net "

# Event-type rules: the first substring found in ``info`` names the type.
DEFAULT_EVENT_RULES: tuple[tuple[str, str], ...] = (
    ("shopping", "booking"),
    ("doPsdpSearchFlightStatus", "flight_status"),
)
DEFAULT_EVENT_TYPE = "other"

RECORD_KEY = ("topic", "partition", "offset")

EVENT_COLUMNS = (
    "topic", "partition", "offset", "dst_ip", "src_ip", "event_time",
    "request_type", "request_return_code", "event_type", "minute_key",
)

PARSED_FIELDS = (
    "dst_ip", "event_time", "request_type", "request_return_code", "src_ip",
    "event_type", "minute_key", "line_ok",
)

# Envelope states.
ENVELOPE_OK = "ok"
ENVELOPE_SKIP = "skip"          # payload absent or the empty string: not an event, not a reject
BAD_ENVELOPE = "bad_envelope"
BAD_LINE = "bad_line"


def decode_envelopes(records: DataFrame, field: str = "payload") -> DataFrame:
    """Add ``envelope`` (ok, skip or bad_envelope) and ``payload`` to message records.

    ``payload`` is the JSON string field with escapes resolved and whitespace
    kept; it is set only when ``envelope`` is ok.
    """
    text = F.col("value").cast("string")
    read = (records
            .withColumn("_obj", F.when(is_valid_utf8("value"), json_object_variant(text)))
            .withColumn("_kind", variant_field_type(F.col("_obj"), field))
            .withColumn("_text", F.when(F.col("_kind") == "STRING", variant_string(F.col("_obj"), field))))
    envelope = (
        F.when(F.col("_obj").isNull(), F.lit(BAD_ENVELOPE))
        .when(F.col("_kind").isNull(), F.lit(ENVELOPE_SKIP))
        .when(F.col("_kind") != "STRING", F.lit(BAD_ENVELOPE))
        .when(F.col("_text") == "", F.lit(ENVELOPE_SKIP))
        .otherwise(F.lit(ENVELOPE_OK))
    )
    decoded = (read.withColumn("envelope", envelope)
               .withColumn("payload", F.when(F.col("envelope") == ENVELOPE_OK, F.col("_text")))
               .drop("_obj", "_kind", "_text"))
    return evaluate_once(decoded, ("envelope", "payload"))


def _substring_index(c: Column, delim: Column, count: int) -> Column:
    return F.call_function("substring_index", c, delim, F.lit(count))


def parse_log_line(df: DataFrame, line_col: str = "payload",
                   host_marker: str = DEFAULT_HOST_MARKER,
                   rules: Sequence[tuple[str, str]] = DEFAULT_EVENT_RULES,
                   default_type: str = DEFAULT_EVENT_TYPE) -> DataFrame:
    """Add the parsed log fields and ``line_ok`` (false when the line cannot be read)."""
    line, method, info = F.col(line_col), F.col("request_type"), F.col("_info")
    event_type = F.lit(default_type)
    for needle, label in reversed(list(rules)):
        event_type = F.when(info.contains(needle), F.lit(label)).otherwise(event_type)
    hops = F.split(F.regexp_replace(F.substring_index("_chain", '" ', 1), "(, )+$", ""), ", ", -1)
    line_ok = (
        (F.col("_after_bracket") != "")
        & (method != "")
        & (F.col("_after_method") != "")
        & F.col("_after_path").isNotNull()
        & (F.col("_marked").isNull() | F.col("_chain").isNotNull())
    )
    # What several fields are cut from is a column of its own, so that it is cut once for each line.
    parsed = (df
            .withColumn("dst_ip", F.substring_index(line, "--", 1))
            .withColumn("_after_bracket", after_first(line, "["))
            .withColumn("event_time", F.substring_index(F.substring_index("_after_bracket", "[", 1), "]", 1))
            .withColumn("request_type", F.substring_index(F.substring_index(after_first(line, '"'), '"', 1), " ", 1))
            .withColumn("_after_method", after_first(line, method))
            .withColumn("_info", F.when(method != "", java_trim(_substring_index(F.col("_after_method"), method, 1))))
            .withColumn("_after_path", after_first(info, '" '))
            .withColumn("request_return_code", F.substring_index(F.substring_index("_after_path", '" ', 1), " ", 1))
            .withColumn("_marked", after_first(info, host_marker))
            .withColumn("_chain", after_first("_marked", '" '))
            .withColumn("_hops", F.when(F.col("_chain").isNotNull(), hops))
            .withColumn("src_ip", F.when(F.size("_hops").isin(2, 3), F.element_at("_hops", -2)).otherwise(F.lit("")))
            .withColumn("event_type", event_type)
            .withColumn("minute_key", minute_key("event_time"))
            .withColumn("line_ok", F.coalesce(line_ok, F.lit(False)))
            .drop("_after_bracket", "_after_method", "_info", "_after_path", "_marked", "_chain", "_hops"))
    return evaluate_once(parsed, PARSED_FIELDS)


def parse_access_records(records: DataFrame, host_marker: str = DEFAULT_HOST_MARKER,
                         rules: Sequence[tuple[str, str]] = DEFAULT_EVENT_RULES,
                         default_type: str = DEFAULT_EVENT_TYPE) -> DataFrame:
    """Decode and parse every record, keeping all rows with their parse state.

    Adds ``envelope``, ``payload``, the parsed fields and ``line_ok``.  No row
    is removed, so callers pick events or rejects from the same pass.
    """
    return parse_log_line(decode_envelopes(records), "payload", host_marker, rules, default_type)


def usable_event(parsed: DataFrame) -> Column:
    """Predicate for rows that are events: readable, with a non-blank client."""
    return ((F.col("envelope") == ENVELOPE_OK) & F.col("line_ok")
            & (java_trim(F.col("src_ip")) != ""))


def access_payloads(records: DataFrame) -> DataFrame:
    """Log lines carried in the envelopes, one row per record (redeliveries collapse)."""
    decoded = decode_envelopes(records.select(*RECORD_KEY, "timestamp", "value"))
    return (decoded.where(F.col("envelope") == ENVELOPE_OK)
            .select(*RECORD_KEY, "timestamp", "payload")
            .dropDuplicates(list(RECORD_KEY)))


class UnreadableRecords(ValueError):
    """Raised by ``on_error="fail"`` when some records cannot be read."""


def access_events(records: DataFrame, columns: Sequence[str] = EVENT_COLUMNS, dedup: bool = True,
                  on_error: str = "drop", derived: Mapping[str, Column] | None = None, **parse_options) -> DataFrame:
    """Parsed access events with usable clients, projected to ``columns``.

    ``derived`` names further columns, computed from the parsed record.  What they
    are cut from, such as the whole log line, then need not cross the shuffle.

    Unreadable records are left out (``on_error="drop"``; read them with
    ``access_parse_rejects``) or stop the job (``on_error="fail"``).
    Redelivered copies share (topic, partition, offset) and are identical, so
    they collapse after the projection; only the narrow parsed columns cross
    the shuffle.  The record key is spread evenly, so this shuffle has no hot
    partition even when one client sends a large share of all lines.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error is 'drop' (quarantine through access_parse_rejects) or 'fail'")
    if on_error == "fail" and not records.isStreaming:
        bad = access_parse_rejects(records, **parse_options).limit(1).collect()
        if bad:
            raise UnreadableRecords(f"unreadable record {bad[0]['topic']}/{bad[0]['partition']}/"
                                    f"{bad[0]['offset']}: {bad[0]['reason']}")
    derived = derived or {}
    cols = list(dict.fromkeys([*RECORD_KEY, *columns]))
    parsed = parse_access_records(records, **parse_options)
    events = parsed.where(usable_event(parsed)).select(*cols, *[c.alias(name) for name, c in derived.items()])
    if dedup:
        events = events.dropDuplicates(list(RECORD_KEY))
    return events.select(*columns, *derived)


def access_parse_rejects(records: DataFrame, **parse_options) -> DataFrame:
    """Records that cannot be read, each once, with a reason and the raw text."""
    parsed = parse_access_records(records.select(*RECORD_KEY, "value"), **parse_options)
    reason = (F.when(F.col("envelope") == BAD_ENVELOPE, F.lit(BAD_ENVELOPE))
              .when((F.col("envelope") == ENVELOPE_OK) & ~F.col("line_ok"), F.lit(BAD_LINE)))
    return (parsed.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select(*RECORD_KEY, "reason", utf8_text("value").alias("raw"))
            .dropDuplicates(list(RECORD_KEY)))
