"""Revenue per route as a feed of daily changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.json import ROW_JSON_OPTIONS
from logsignal.functions.time import utc_date
from logsignal.operators.bookings import normalized_flight

FIGURES = ("bookings", "seats", "revenue")


def route_revenue_feed(log: DataFrame, flights: DataFrame, currency: str = "CNY") -> DataFrame:
    """``day, key, value``: a JSON message for each route and day on which the route's figures changed.

    A day ends with the latest version of every booking up to then; confirmed
    ones in ``currency`` count.  ``value`` is null once a route has no bookings
    left.  Each booking's last version of a day adds its figures to its route
    and takes back those of the version before, so no day's full state is built:
    changes are summed per route and day, and running sums over days give the
    figures.
    """
    counts = (F.col("status") == "confirmed") & (F.col("currency") == currency)
    version = F.struct(F.when(counts, normalized_flight()).alias("flight"), "seats", "fare")
    versions = log.groupBy("booking_id", utc_date("updated_at").alias("day")).agg(F.max_by(version, "updated_at").alias("now"))
    before = F.lag("now").over(Window.partitionBy("booking_id").orderBy("day"))
    signed = lambda v, sign: F.struct(F.col(f"{v}.flight").alias("flight"), F.lit(sign).alias("bookings"),
                                      (F.col(f"{v}.seats") * sign).alias("seats"), (F.col(f"{v}.fare") * sign).alias("fare"))
    changes = (versions.withColumn("before", before).select("day", F.inline(F.array(signed("now", 1), signed("before", -1))))
               .where("flight is not null").groupBy("flight", "day")
               .agg(F.sum("bookings").alias("bookings"), F.sum("seats").alias("seats"), F.sum("fare").alias("revenue"),
                    F.sum(F.when(F.col("fare").isNotNull(), F.col("bookings"))).alias("fares")))
    routes = flights.select(F.col("flight_no").alias("flight"), "origin", "dest")
    sums = (*FIGURES, "fares")
    daily = changes.join(routes, "flight").groupBy("origin", "dest", "day").agg(*[F.sum(c).alias(c) for c in sums])
    by_day = Window.partitionBy("origin", "dest").orderBy("day")
    state = daily.select("origin", "dest", "day", *[F.sum(c).over(by_day).alias(c) for c in sums])
    state = state.withColumn("revenue", F.when(F.col("fares") > 0, F.col("revenue").cast("decimal(20,2)")))
    value = F.when(F.col("bookings") > 0, F.to_json(F.struct("origin", "dest", *FIGURES), ROW_JSON_OPTIONS))
    feed = state.select("day", F.to_json(F.struct("origin", "dest"), ROW_JSON_OPTIONS).alias("key"), value.alias("value"))
    last = F.lag("value").over(Window.partitionBy("key").orderBy("day"))
    return feed.withColumn("last", last).where(~F.col("value").eqNullSafe(F.col("last"))).drop("last")
