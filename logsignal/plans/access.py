"""Named queries over the access-log messages (``access_records``).

Every query takes ``(spark, root)`` where ``root`` is a folder holding one
Parquet dataset per table, and returns a DataFrame over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import behaviour, blocking, floods, messages, patterns, traffic, visits, weblog
from logsignal.operators.common import spread_input
from logsignal.session import materialize, run_folder
from logsignal.sources.sinks import publish_messages, read_messages
from logsignal.sources.tables import read_table

# Thresholds of the flood rules: more than 20 requests, or more than 5
# booking requests, by one client within one local-time minute.
REQUEST_THRESHOLD = 20
BOOKING_THRESHOLD = 5


def access_records(spark: SparkSession, root: str) -> DataFrame:
    """The access-log messages, spread over the cluster when the files are few and large."""
    return spread_input(read_table(spark, root, "access_records"))


def access_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Log lines carried in the JSON envelopes; empty payloads skipped."""
    return weblog.access_payloads(access_records(spark, root))


def parsed_access_events(spark: SparkSession, root: str) -> DataFrame:
    """Parsed events with a usable forwarded client, one per record."""
    return weblog.access_events(access_records(spark, root))


def access_parse_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of unreadable records with their reason."""
    return weblog.access_parse_rejects(access_records(spark, root))


def request_floods(spark: SparkSession, root: str) -> DataFrame:
    """Clients above the request threshold in one local-time minute, over the whole table."""
    return floods.request_floods(access_records(spark, root), REQUEST_THRESHOLD)


def booking_floods(spark: SparkSession, root: str) -> DataFrame:
    """Clients above the booking threshold in one local-time minute, over the whole table."""
    return floods.booking_floods(access_records(spark, root), BOOKING_THRESHOLD)


def client_minute_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of per-client per-minute request counts."""
    return floods.client_minute_histogram(access_records(spark, root))


def _events(spark: SparkSession, root: str, *extra: str, **derived: Column) -> DataFrame:
    return weblog.access_events(access_records(spark, root), columns=(*weblog.EVENT_COLUMNS, *extra), derived=derived)


def client_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per client: requests by status class and the share of errors."""
    return traffic.client_status_mix(_events(spark, root))


def hot_client_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each UTC day's events taken by its busiest client."""
    return traffic.hot_client_share(_events(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Hourly share of events that reached the message log more than ten minutes late."""
    return traffic.late_arrivals(_events(spark, root, "timestamp"))


def request_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per request path (query string removed) and event type."""
    return traffic.request_path_counts(_events(spark, root, "payload"))


def sliding_request_windows(spark: SparkSession, root: str) -> DataFrame:
    """Events per type in one-hour windows sliding every fifteen minutes."""
    return traffic.sliding_request_windows(_events(spark, root))


def sql_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct clients and events per UTC day."""
    return traffic.daily_distinct_clients(_events(spark, root))


def approx_daily_clients(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct clients per UTC day."""
    return traffic.approx_daily_clients(_events(spark, root))


def approx_request_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50/90/99th percentiles of per-client per-minute counts, per event type."""
    return traffic.approx_request_quantiles(_events(spark, root))


def sql_group_having(spark: SparkSession, root: str) -> DataFrame:
    """Busy (server, status code) groups with event and distinct-client counts."""
    return traffic.busy_server_codes(_events(spark, root))


def sql_grouping_sets(spark: SparkSession, root: str) -> DataFrame:
    """Event counts rolled up by event type and status code."""
    return traffic.type_code_rollup(_events(spark, root))


def sql_window_rank(spark: SparkSession, root: str) -> DataFrame:
    """The three busiest clients of each UTC day, ties sharing a rank."""
    return traffic.daily_top_clients(_events(spark, root)).select("day", "src_ip", "events", "rnk")


def sql_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The hundred clients with the most events."""
    return traffic.top_clients(_events(spark, root), 100)


def _log_and_booking_addresses(spark: SparkSession, root: str):
    log = traffic.distinct_addresses(_events(spark, root), "src_ip")
    booked = traffic.distinct_addresses(read_table(spark, root, "flight_bookings"), "client_ip")
    return log, booked


def sql_union(spark: SparkSession, root: str) -> DataFrame:
    """Every client address of the log or the bookings, with where it was seen."""
    return traffic.address_union(*_log_and_booking_addresses(spark, root))


def sql_intersect(spark: SparkSession, root: str) -> DataFrame:
    """Client addresses seen both in the log and in bookings."""
    return traffic.address_intersect(*_log_and_booking_addresses(spark, root))


def sql_except(spark: SparkSession, root: str) -> DataFrame:
    """Booking client addresses never seen in the parsed log."""
    log, booked = _log_and_booking_addresses(spark, root)
    return traffic.address_except(booked, log)


def booking_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per client and UTC day: status queries, booking requests and bookings made."""
    return traffic.booking_funnel(_events(spark, root), read_table(spark, root, "flight_bookings"))


def flood_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Bookings within minutes of a request flood from the same address."""
    floods_by_minute = traffic.utc_minute_floods(_events(spark, root), REQUEST_THRESHOLD)
    return traffic.flood_bookings(floods_by_minute, read_table(spark, root, "flight_bookings"))


def missed_batch_floods(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table request floods that no 60-second batch of record time reports."""
    return traffic.missed_batch_floods(_events(spark, root, "timestamp"), 60, REQUEST_THRESHOLD)


def alert_messages(spark: SparkSession, root: str) -> DataFrame:
    """Whole-table request flood alerts as keyed JSON messages for topic ``floods``."""
    folder = run_folder(spark, "alert-messages")
    publish_messages(messages.keyed_json_messages(request_floods(spark, root), "floods"), folder)
    return read_messages(spark, folder)


def access_reject_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined access-log records per UTC day of arrival and reason, with their share of the day."""
    records = access_records(spark, root)
    rejects = weblog.access_parse_rejects(records)
    return traffic.daily_reject_share(rejects, records)


def client_methods(spark: SparkSession, root: str) -> DataFrame:
    """Per client: requests and a map of method to count."""
    return traffic.client_methods(_events(spark, root))


def client_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Visits of each client, cut at pauses of more than half an hour, with what it did and the bookings that came of it."""
    sessions = visits.client_sessions(_events(spark, root))
    return (visits.with_bookings_made(sessions, read_table(spark, root, "flight_bookings"))
            .select("src_ip", "started_at", "ended_at", "events", "status_queries", "booking_requests", "bookings_made"))


def flood_incidents(spark: SparkSession, root: str) -> DataFrame:
    """Request floods of each client, with consecutive minutes joined into one incident."""
    return visits.flood_incidents(_events(spark, root), REQUEST_THRESHOLD)


def client_behaviour_clusters(spark: SparkSession, root: str) -> DataFrame:
    """All clients in three groups by how they behave, as a saved model assigns them; group 2 has the highest peaks."""
    clients = materialize(behaviour.client_behaviour(_events(spark, root)))
    if clients.isEmpty():
        return clients.withColumn("cluster", F.lit(0))
    model = run_folder(spark, "client-behaviour")
    behaviour.fit_behaviour(clients, model)
    return behaviour.assign_behaviour(clients, model)


def flight_scrapers(spark: SparkSession, root: str) -> DataFrame:
    """Per client: flights it looked up, and the most different ones within any hour, which limits per minute don't see."""
    return patterns.flight_lookups(_events(spark, root, flight=patterns.requested_flight()))


def server_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Hourly traffic of each web server beside what is usual for that hour of day, silent hours included."""
    return patterns.server_baseline(_events(spark, root))


def block_replay(spark: SparkSession, root: str) -> DataFrame:
    """Blocks that an automatic block list would have set, with the requests refused and the bookings lost."""
    seconds = materialize(blocking.client_seconds(_events(spark, root)))
    blocked = materialize(blocking.blocks(seconds, REQUEST_THRESHOLD))
    return blocking.block_effects(blocked, seconds, read_table(spark, root, "flight_bookings"))
