"""Booking facts: the current-state table and the route reports.

``flight_bookings`` is a log of booking versions keyed by (booking_id,
updated_at); a cancelled booking gets a second, later version.  Reports work
on the latest version of each booking.  Popular flights take most bookings,
so per-route work aggregates first (map-side) and only then joins the small
per-route results back; no window is partitioned by route over raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.text import java_string_hash
from logsignal.functions.time import utc_date

BOOKING_COLUMNS = (
    "booking_id", "booked_at", "updated_at", "flight_no", "travel_date", "fare", "currency", "seats",
    "channel", "passenger", "extras", "note", "client_ip", "status",
)


def latest_versions(log: DataFrame) -> DataFrame:
    """One row per booking: its latest version, in the columns that ``log`` has, plus ``versions`` (distinct update times).

    The log is hash-partitioned once by booking_id; exact repeats collapse and
    the latest version is picked inside those partitions, so the merge costs
    one shuffle.  A booking has only a handful of versions, so no key is hot.
    """
    cols = [c for c in BOOKING_COLUMNS if c in log.columns]
    versions = (log.select(*cols).repartition("booking_id")
                .dropDuplicates(["booking_id", "updated_at"]))
    return (versions.groupBy("booking_id")
            .agg(F.max_by(F.struct(*cols), F.col("updated_at")).alias("row"),
                 F.count(F.lit(1)).alias("versions"))
            .select("row.*", "versions"))


def merge_latest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch of versions into a current-state table.

    ``current`` has the columns of ``latest_versions`` plus ``version_times``
    (the distinct update times seen so far); pass ``None``-free empty frames
    for the first batch via ``empty_state``.  A row is replaced only by a
    later ``updated_at``, and replayed versions are not counted twice, so
    batches may arrive in any grouping and order.
    """
    incoming = (updates.select(*BOOKING_COLUMNS)
                .withColumn("version_times", F.array(F.col("updated_at"))))
    state = current.select(*BOOKING_COLUMNS, "version_times")
    merged = (state.unionByName(incoming)
              .groupBy("booking_id")
              .agg(F.max_by(F.struct(*BOOKING_COLUMNS), F.col("updated_at")).alias("row"),
                   F.array_distinct(F.flatten(F.collect_list("version_times"))).alias("version_times")))
    return merged.select("row.*", "version_times", F.size("version_times").cast("long").alias("versions"))


def empty_state(log: DataFrame) -> DataFrame:
    """An empty current-state table with the schema ``merge_latest`` expects."""
    return (log.select(*BOOKING_COLUMNS).limit(0)
            .withColumn("version_times", F.array(F.col("updated_at")))
            .withColumn("versions", F.lit(0).cast("long")))


def normalized_flight(c: str = "flight_no") -> Column:
    """Flight number with surrounding spaces removed, upper-cased."""
    return F.upper(F.trim(F.col(c)))


def confirmed_on_routes(latest: DataFrame, flights: DataFrame, currency: str | None = "CNY") -> DataFrame:
    """Confirmed bookings (optionally in one currency) joined to their flight's route.

    ``flights`` is the flight dimension; Spark broadcasts it when its measured
    size is under the broadcast threshold and falls back to a shuffle join,
    with adaptive skew splitting, otherwise.
    """
    rows = latest.where(F.col("status") == "confirmed")
    if currency is not None:
        rows = rows.where(F.col("currency") == currency)
    rows = rows.withColumn("flight", normalized_flight())
    return rows.join(flights.select(F.col("flight_no").alias("flight"), "origin", "dest"), "flight")


def route_revenue(routed: DataFrame) -> DataFrame:
    """Per route: bookings, seats and the exact decimal revenue."""
    return routed.groupBy("origin", "dest").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.sum("seats").cast("long").alias("seats"),
        F.sum("fare").alias("revenue"))


def unbooked_and_unknown_flights(latest: DataFrame, flights: DataFrame) -> DataFrame:
    """Flights without a confirmed booking, and booked flight numbers that match no flight."""
    booked = (latest.where(F.col("status") == "confirmed")
              .select(normalized_flight().alias("flight_no")).distinct())
    known = flights.select("flight_no").distinct()
    unbooked = known.join(booked, "flight_no", "left_anti").select(F.lit("unbooked_flight").alias("kind"), "flight_no")
    unknown = booked.join(known, "flight_no", "left_anti").select(F.lit("unknown_flight").alias("kind"), "flight_no")
    return unbooked.unionByName(unknown)


def above_route_average(routed: DataFrame) -> DataFrame:
    """Bookings whose fare is strictly above their route's average fare.

    The comparison is exact: ``fare * n > sum(fare)`` in decimals.  The route
    averages are one row per route and are joined back by route.
    """
    priced = routed.where(F.col("fare").isNotNull())
    stats = priced.groupBy("origin", "dest").agg(F.sum("fare").alias("total"), F.count(F.lit(1)).alias("n"))
    return (priced.join(stats, ["origin", "dest"])
            .where(F.col("fare") * F.col("n") > F.col("total"))
            .select("booking_id", "origin", "dest", "fare",
                    (F.col("total").cast("double") / F.col("n")).alias("route_avg")))


def route_fare_stats(routed: DataFrame, min_bookings: int = 2) -> DataFrame:
    """Per route with enough priced bookings: count, mean, sample deviation, extremes, log mean."""
    priced = routed.where(F.col("fare").isNotNull())
    fare = F.col("fare").cast("double")
    return (priced.groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(fare).alias("mean_fare"), F.stddev_samp(fare).alias("stddev_fare"),
                 F.min("fare").alias("min_fare"), F.max("fare").alias("max_fare"))
            .where(F.col("n") >= min_bookings)
            .withColumn("log_mean", F.log(F.col("mean_fare"))))


def route_moving_revenue(routed: DataFrame, days: int = 7) -> DataFrame:
    """Daily revenue per route and its trailing ``days``-day sum.

    The window runs over one row per (route, day), so a popular route's
    partition holds its number of days, not its bookings.
    """
    daily = (routed.groupBy("origin", "dest", utc_date("booked_at").alias("day"))
             .agg(F.sum("fare").alias("day_revenue")))
    w = (Window.partitionBy("origin", "dest").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.withColumn("rev_7d", F.sum("day_revenue").over(w).cast("decimal(30,2)"))


def extras_popularity(latest: DataFrame) -> DataFrame:
    """Per extra service: bookings that include it and their average number of extras."""
    exploded = latest.select(
        F.size("extras").alias("n_extras"),
        F.explode(F.array_distinct(F.filter("extras", lambda x: x.isNotNull()))).alias("extra"))
    return exploded.groupBy("extra").agg(F.count(F.lit(1)).alias("bookings"),
                                         F.avg(F.col("n_extras").cast("double")).alias("avg_size"))


def tier_mix(latest: DataFrame) -> DataFrame:
    """Bookings per (channel, passenger tier), with those that name the passenger."""
    return (latest.groupBy("channel", F.col("passenger.tier").alias("tier"))
            .agg(F.count(F.lit(1)).alias("bookings"),
                 F.count(F.when(F.col("passenger.surname").isNotNull(), F.lit(1))).alias("named")))


def filtered_bookings(log: DataFrame) -> DataFrame:
    """Booking rows filtered with IN, BETWEEN and null-aware channel tests, with cleaned fields."""
    kept = log.where(F.col("status").isin("confirmed", "pending")
                     & F.col("fare").between(500, 3000)
                     & (F.col("channel").isNull() | (F.col("channel") != "agent")))
    band = F.when(F.col("fare") < 1000, "low").when(F.col("fare") < 2000, "mid").otherwise("high")
    return kept.select(
        "booking_id", "updated_at", normalized_flight().alias("flight"), band.alias("fare_band"),
        F.coalesce(F.col("passenger.tier"), F.lit("none")).alias("tier"),
        F.coalesce(F.col("note").contains("seat"), F.lit(False)).alias("seat_note"))


def note_keys(log: DataFrame) -> DataFrame:
    """Java-compatible 32-bit hash of each non-null note, every row kept."""
    return (log.where(F.col("note").isNotNull())
            .select("booking_id", "updated_at", java_string_hash("note").alias("note_key")))


def cancellation_lag(latest: DataFrame, flights: DataFrame) -> DataFrame:
    """Per route of cancelled bookings: count and hours between booking and cancellation."""
    cancelled = (latest.where(F.col("status") == "cancelled")
                 .withColumn("flight", normalized_flight())
                 .join(flights.select(F.col("flight_no").alias("flight"), "origin", "dest"), "flight"))
    hours = (F.unix_micros("updated_at") - F.unix_micros("booked_at")) / 3.6e9
    return (cancelled.groupBy("origin", "dest")
            .agg(F.count(F.lit(1)).alias("cancelled"), F.avg(hours).alias("mean_hours"),
                 F.max(hours).alias("max_hours")))
