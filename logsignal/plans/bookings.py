"""Named queries over booking facts and the flight dimension, and the SQL export job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import bookings, departures, profile, revenue_feed
from logsignal.operators.sqljob import run_export, run_sql
from logsignal.session import materialize, run_folder
from logsignal.sources.sinks import publish_messages, read_messages
from logsignal.sources.streams import table_stream
from logsignal.sources.tables import read_table, table_path
from logsignal.streaming.bookings import booking_table, run_booking_merge

# The SQL job's view name for its configured Parquet source.
EXPORT_VIEW = "ausview1"
EXPORT_QUERY = "SELECT * FROM ausview1"
PREVIEW_QUERY = "SELECT booking_id, flight_no, fare FROM ausview1 WHERE status = 'cancelled'"
# A user-configured query for the generic export: seats and bookings per flight and status.
CONFIGURED_QUERY = ("SELECT flight_no, status, count(*) AS versions, sum(seats) AS seats, "
                    "max(updated_at) AS last_update FROM ausview1 GROUP BY flight_no, status")


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "flight_bookings")


def _latest(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """``columns`` of each booking's latest version; no others are read."""
    return bookings.latest_versions(_log(spark, root).select("booking_id", "updated_at", *columns))


def _routed(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    latest = _latest(spark, root, "flight_no", "status", "currency", "fare", *columns)
    return bookings.confirmed_on_routes(latest, read_table(spark, root, "flights"))


def booking_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current state of each booking, as merged into a table: its latest version and how many versions it had."""
    folder = run_folder(spark, "bookings")
    table = booking_table(spark, f"{folder}/table")
    run_booking_merge(table_stream(spark, root, "flight_bookings"), table, f"{folder}/checkpoint")
    return table.read().drop("version_times")


def booking_extras(spark: SparkSession, root: str) -> DataFrame:
    """How often each extra service is booked."""
    return bookings.extras_popularity(_latest(spark, root, "extras"))


def tier_mix(spark: SparkSession, root: str) -> DataFrame:
    """Bookings per sales channel and passenger tier."""
    return bookings.tier_mix(_latest(spark, root, "channel", "passenger"))


def sql_filter_project(spark: SparkSession, root: str) -> DataFrame:
    """Filtered and cleaned booking rows."""
    return bookings.filtered_bookings(_log(spark, root))


def sql_equi_join(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per route from current confirmed CNY bookings."""
    return bookings.route_revenue(_routed(spark, root, "seats"))


def sql_semi_anti_join(spark: SparkSession, root: str) -> DataFrame:
    """Flights without confirmed bookings, and booked flight numbers without a flight."""
    return bookings.unbooked_and_unknown_flights(_latest(spark, root, "flight_no", "status"), read_table(spark, root, "flights"))


def sql_subquery(spark: SparkSession, root: str) -> DataFrame:
    """Bookings priced above their route's average fare."""
    return bookings.above_route_average(_routed(spark, root))


def route_fare_stats(spark: SparkSession, root: str) -> DataFrame:
    """Fare statistics per route."""
    return bookings.route_fare_stats(_routed(spark, root))


def route_moving_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Daily revenue per route with a trailing seven-day sum."""
    return bookings.route_moving_revenue(_routed(spark, root, "booked_at"))


def booking_message_keys(spark: SparkSession, root: str) -> DataFrame:
    """Java-compatible hash of each booking note."""
    return bookings.note_keys(_log(spark, root))


def _exported(spark: SparkSession, root: str, query: str) -> DataFrame:
    """What the SQL job published for a query over the booking log, read back from its message folder."""
    folder = run_folder(spark, "sql-export")
    run_export(spark, query, {EXPORT_VIEW: table_path(root, "flight_bookings")}, folder)
    return read_messages(spark, folder)


def sql_export(spark: SparkSession, root: str) -> DataFrame:
    """The SQL job's messages: every row of the configured query as keyed JSON for topic ``sparksql``."""
    return _exported(spark, root, EXPORT_QUERY)


def sql_preview(spark: SparkSession, root: str) -> DataFrame:
    """First ten rows of a configured query, unordered, as shown before publishing."""
    return run_sql(spark, PREVIEW_QUERY, {EXPORT_VIEW: table_path(root, "flight_bookings")}).limit(10)


def configured_sql_export(spark: SparkSession, root: str) -> DataFrame:
    """Messages for a user-configured aggregate query over the booking log."""
    return _exported(spark, root, CONFIGURED_QUERY)


def cancellation_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per route: cancelled bookings and hours from booking to cancellation (mean and maximum)."""
    return bookings.cancellation_lag(_latest(spark, root, "flight_no", "status", "booked_at"), read_table(spark, root, "flights"))


def departure_seat_peaks(spark: SparkSession, root: str) -> DataFrame:
    """How full each departure ever was, compared with how it ended."""
    return departures.departure_seat_peaks(_log(spark, root))


def source_profile(spark: SparkSession, root: str) -> DataFrame:
    """What a query over the SQL job's sources will meet: type, nulls, different values and range of every column."""
    tables = [profile.column_profile(read_table(spark, root, name), name) for name in ("flight_bookings", "flights")]
    return tables[0].union(tables[1])


def route_revenue_feed(spark: SparkSession, root: str) -> DataFrame:
    """Daily changes of the revenue per route, published to topic ``route-revenue`` in order of day for each route."""
    feed = materialize(revenue_feed.route_revenue_feed(_log(spark, root), read_table(spark, root, "flights")))
    messages = feed.withColumn("topic", F.lit("route-revenue")).repartition("topic", "key").sortWithinPartitions("topic", "key", "day")
    publish_messages(messages, run_folder(spark, "route-revenue"))
    return feed
