"""Traffic reports over parsed access events.

Inputs are event DataFrames from ``weblog.access_events`` (each record once).
One client may send a large share of all lines, so per-client aggregates rely
on partial (map-side) aggregation, and set operations deduplicate both sides
before they join: a raw join on the client address would send every line of
the hot client to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.time import bucket_start, log_time_to_utc, utc_date, utc_hour, utc_minute



def with_event_ts(events: DataFrame) -> DataFrame:
    """Add ``event_ts`` (the log time in UTC) and drop events whose time does not parse."""
    return (events.withColumn("event_ts", log_time_to_utc("event_time"))
            .where(F.col("event_ts").isNotNull()))


def client_status_mix(events: DataFrame) -> DataFrame:
    """Per client: requests by status class and the share of errors."""
    code = F.col("request_return_code")

    def starts(prefix: str):
        return F.count(F.when(code.startswith(prefix), F.lit(1)))

    agg = events.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("events"),
        starts("2").alias("ok"),
        starts("3").alias("redirects"),
        starts("4").alias("client_errors"),
        starts("5").alias("server_errors"),
    )
    return agg.select(
        "src_ip", "events", "ok", "redirects", "client_errors", "server_errors",
        (F.col("events") - F.col("ok") - F.col("redirects") - F.col("client_errors")
         - F.col("server_errors")).alias("other"),
        ((F.col("client_errors") + F.col("server_errors")) / F.col("events")).alias("error_share"),
    )


def hot_client_share(events: DataFrame) -> DataFrame:
    """Per UTC day: the busiest client's share of that day's events.

    Ties go to the smallest address in byte order (Spark compares strings by
    their UTF-8 bytes).  Both aggregations combine map-side, so the hot client
    never concentrates raw rows in one task.
    """
    per_client = (with_event_ts(events)
                  .groupBy(utc_date("event_ts").alias("day"), "src_ip")
                  .agg(F.count(F.lit(1)).alias("n")))
    top = F.min_by(F.struct("src_ip", "n"), F.struct((-F.col("n")).alias("neg"), F.col("src_ip")))
    return (per_client.groupBy("day")
            .agg(F.sum("n").alias("events"), top.alias("top"))
            .select("day", "events", F.col("top.src_ip").alias("top_src_ip"),
                    F.col("top.n").alias("top_events"),
                    (F.col("top.n") / F.col("events")).alias("share")))


def late_arrivals(events: DataFrame, late_after_s: int = 600) -> DataFrame:
    """Per UTC hour of event time: events, late events and the largest delay.

    ``events`` must carry the record ``timestamp``; the delay is the record
    timestamp minus the event time.
    """
    delay = (F.unix_micros("timestamp") - F.unix_micros("event_ts")) / 1e6
    return (with_event_ts(events)
            .withColumn("delay_s", delay)
            .groupBy(utc_hour("event_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count(F.when(F.col("delay_s") > late_after_s, F.lit(1))).alias("late_events"),
                 F.max("delay_s").alias("max_delay_s"))
            .withColumn("p_late", F.col("late_events") / F.col("events")))


def request_path(payload_col: str = "payload"):
    """Path of the request line (between the first two double quotes), query string removed."""
    request = F.split_part(F.col(payload_col), F.lit('"'), F.lit(2))
    path = F.split_part(request, F.lit(" "), F.lit(2))
    return F.substring_index(path, "?", 1)


def request_path_counts(events: DataFrame) -> DataFrame:
    """Events per (path, event_type); ``events`` must carry ``payload``."""
    return (events.groupBy(request_path().alias("path"), "event_type")
            .agg(F.count(F.lit(1)).alias("events")))


def sliding_request_windows(events: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Events per type in sliding windows of event time."""
    return (with_event_ts(events)
            .groupBy(F.window("event_ts", length, slide).alias("w"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "events"))


def daily_distinct_clients(events: DataFrame) -> DataFrame:
    """Per UTC day: events and the exact number of distinct clients."""
    return (with_event_ts(events)
            .groupBy(utc_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("src_ip").alias("distinct_clients")))


def approx_daily_clients(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC day: events and a HyperLogLog++ estimate of distinct clients.

    The sketch is merged map-side, so the cost does not grow with the number
    of distinct clients per day.
    """
    return (with_event_ts(events)
            .groupBy(utc_date("event_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct("src_ip", rsd).alias("approx_clients")))


def approx_request_quantiles(events: DataFrame, probabilities=(0.5, 0.9, 0.99),
                             accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-client per-minute counts, per event type."""
    counts = (events.groupBy("event_type", "src_ip", "minute_key")
              .agg(F.count(F.lit(1)).alias("n")))
    qs = F.percentile_approx("n", list(probabilities), accuracy)
    ps = F.array(*[F.lit(float(p)) for p in probabilities])
    return (counts.groupBy("event_type").agg(qs.alias("qs"))
            .select("event_type", F.inline(F.arrays_zip(ps.alias("p"), F.col("qs").alias("q"))))
            .select("event_type", F.col("p").cast("double").alias("p"), F.col("q").cast("long").alias("q")))


def busy_server_codes(events: DataFrame, min_events: int = 100) -> DataFrame:
    """Per (server, status code): events and distinct clients, for groups with enough events."""
    return (events.groupBy("dst_ip", "request_return_code")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("src_ip").alias("clients"))
            .where(F.col("events") >= min_events))


def type_code_rollup(events: DataFrame) -> DataFrame:
    """Counts over the grouping sets (event_type, code), (event_type) and ()."""
    rolled = events.rollup("event_type", "request_return_code").agg(
        F.count(F.lit(1)).alias("events"),
        F.grouping_id("event_type", "request_return_code").alias("gid"))
    level = (F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)).cast("int")
    return rolled.select(level.alias("level"), "event_type", "request_return_code", "events")


def daily_top_clients(events: DataFrame, top: int = 3) -> DataFrame:
    """The busiest clients of each UTC day with competition ranks (ties share a rank).

    The window runs over one row per (day, client), already aggregated, so a
    day's partition holds its client count, not its raw events.
    """
    per_client = (with_event_ts(events)
                  .groupBy(utc_date("event_ts").alias("day"), "src_ip")
                  .agg(F.count(F.lit(1)).alias("events")))
    w = Window.partitionBy("day").orderBy(F.col("events").desc())
    return (per_client.withColumn("rnk", F.rank().over(w).cast("int"))
            .where(F.col("rnk") <= top))


def top_clients(events: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` clients with the most events, in a total order, with positions.

    ``orderBy(...).limit(k)`` runs as a per-partition top-k and a merge of at
    most ``k`` rows per partition; positions are numbered over those rows only.
    """
    counts = events.groupBy("src_ip").agg(F.count(F.lit(1)).alias("events"))
    ordered = [F.col("events").desc(), F.col("src_ip").asc()]
    top = counts.orderBy(*ordered).limit(k)
    w = Window.orderBy(*ordered)
    return top.select(F.row_number().over(w).cast("int").alias("position"), "src_ip", "events")


def distinct_addresses(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null values of ``column`` as ``address`` (deduplicated map-side first)."""
    return df.where(F.col(column).isNotNull()).select(F.col(column).alias("address")).distinct()


def address_union(log_addresses: DataFrame, booking_addresses: DataFrame) -> DataFrame:
    """Every address of either side, labelled 'log', 'booking' or 'both'."""
    tagged = (log_addresses.select("address", F.lit(1).alias("in_log"), F.lit(0).alias("in_booking"))
              .unionByName(booking_addresses.select("address", F.lit(0).alias("in_log"),
                                                    F.lit(1).alias("in_booking"))))
    flags = tagged.groupBy("address").agg(F.max("in_log").alias("l"), F.max("in_booking").alias("b"))
    source = F.when((F.col("l") == 1) & (F.col("b") == 1), "both").when(F.col("l") == 1, "log").otherwise("booking")
    return flags.select("address", source.alias("source"))


def address_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Addresses present on both sides (each side already distinct)."""
    return a.join(b, "address", "left_semi")


def address_except(a: DataFrame, b: DataFrame) -> DataFrame:
    """Addresses of ``a`` absent from ``b`` (each side already distinct)."""
    return a.join(b, "address", "left_anti")


def booking_funnel(events: DataFrame, bookings: DataFrame) -> DataFrame:
    """Per client and UTC day: flight-status queries, booking requests and bookings made.

    Both sides are aggregated to one row per (client, day) before the join.
    """
    log = (with_event_ts(events)
           .groupBy("src_ip", utc_date("event_ts").alias("day"))
           .agg(F.count(F.when(F.col("event_type") == "flight_status", F.lit(1))).alias("status_queries"),
                F.count(F.when(F.col("event_type") == "booking", F.lit(1))).alias("booking_requests")))
    made = (bookings.where(F.col("client_ip").isNotNull())
            .groupBy(F.col("client_ip").alias("src_ip"), utc_date("booked_at").alias("day"))
            .agg(F.count_distinct("booking_id").alias("bookings_made")))
    return (log.join(made, ["src_ip", "day"], "left")
            .select("src_ip", "day", "status_queries", "booking_requests",
                    F.coalesce("bookings_made", F.lit(0)).cast("long").alias("bookings_made")))


def utc_minute_floods(events: DataFrame, threshold: int = 20) -> DataFrame:
    """Request floods per client and UTC minute of event time: ``flood_minute``, ``n``."""
    return (with_event_ts(events)
            .groupBy("src_ip", utc_minute("event_ts").alias("flood_minute"))
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > threshold))


def flood_bookings(floods: DataFrame, bookings: DataFrame, before_min: int = 5, after_min: int = 6) -> DataFrame:
    """Bookings made near a request flood of the same address.

    A booking matches a flood when ``flood_minute - before <= booked_at <
    flood_minute + after``.  Flood minutes are whole minutes, so each booking
    can only match the minutes in ``(booked_at - after, booked_at + before]``;
    the booking is expanded to those few candidate minutes and joined on
    (address, minute) - an exact equi-join instead of a range or cross join.
    """
    first_versions = (bookings.where((F.col("updated_at") == F.col("booked_at")) & F.col("client_ip").isNotNull())
                      .select("booking_id", "client_ip", "booked_at").distinct())
    base = utc_minute("booked_at")
    offsets = F.sequence(F.lit(-after_min), F.lit(before_min))
    candidates = first_versions.select(
        "booking_id", "client_ip", "booked_at",
        F.explode(F.transform(offsets, lambda k: base + F.make_dt_interval(F.lit(0), F.lit(0), k))).alias("flood_minute"))
    window_ok = ((F.col("flood_minute") - F.expr(f"INTERVAL {before_min} MINUTES") <= F.col("booked_at"))
                 & (F.col("booked_at") < F.col("flood_minute") + F.expr(f"INTERVAL {after_min} MINUTES")))
    # Spark judges the candidates by the size of the bookings and would broadcast a dozen rows for each.
    return (candidates.where(window_ok).hint("merge")
            .join(floods.withColumnRenamed("src_ip", "client_ip"), ["client_ip", "flood_minute"])
            .select("booking_id", F.col("client_ip").alias("src_ip"), "flood_minute", "n", "booked_at"))


def missed_batch_floods(events: DataFrame, batch_seconds: int = 60, threshold: int = 20) -> DataFrame:
    """Whole-table request floods that no single batch of record time reports.

    ``events`` must carry the record ``timestamp``.  Counts per (client,
    minute, batch) are rolled up per (client, minute) in the same pass.
    """
    per_batch = (events.groupBy("src_ip", "minute_key", bucket_start("timestamp", batch_seconds).alias("batch"))
                 .agg(F.count(F.lit(1)).alias("n")))
    return (per_batch.groupBy("src_ip", "minute_key")
            .agg(F.sum("n").alias("total_n"), F.max("n").alias("max_batch_n"))
            .where((F.col("total_n") > threshold) & (F.col("max_batch_n") <= threshold)))


def daily_reject_share(rejects: DataFrame, records: DataFrame) -> DataFrame:
    """Rejects per (UTC day of record time, reason) and their share of that day's distinct records.

    Both sides are aggregated per day before they meet, so the join is on a
    handful of rows.
    """
    keys = ["topic", "partition", "offset"]
    per_day = (records.select(*keys, utc_date("timestamp").alias("day")).dropDuplicates(keys)
               .groupBy("day").agg(F.count(F.lit(1)).alias("records")))
    stamped = rejects.join(records.select(*keys, "timestamp").dropDuplicates(keys), keys)
    counts = (stamped.groupBy(utc_date("timestamp").alias("day"), "reason")
              .agg(F.count(F.lit(1)).alias("rejects")))
    return (counts.join(per_day, "day")
            .select("day", "reason", "rejects", (F.col("rejects") / F.col("records")).alias("share")))


def client_methods(events: DataFrame) -> DataFrame:
    """Per client: total requests and a map of request method to count.

    Counts are aggregated per (client, method) first, so each client's map is
    built from one row per method, however many requests the client sent.
    """
    per = events.groupBy("src_ip", "request_type").agg(F.count(F.lit(1)).alias("n"))
    return (per.groupBy("src_ip")
            .agg(F.sum("n").alias("events"),
                 F.map_from_entries(F.array_sort(F.collect_list(F.struct("request_type", "n")))).alias("methods")))
