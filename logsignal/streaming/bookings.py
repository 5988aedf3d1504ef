"""The current state of every booking, kept up to date from the log of its versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsignal.operators.bookings import merge_latest
from logsignal.sources.keyed import KeyedTable

_BOOKINGS = ("booking_id long, booked_at timestamp, updated_at timestamp, flight_no string, travel_date date, fare decimal(10,2), "
             "currency string, seats int, channel string, passenger struct<surname: string, tier: string>, extras array<string>, "
             "note string, client_ip string, status string, version_times array<timestamp>, versions long")


def booking_table(spark: SparkSession, path: str) -> KeyedTable:
    """The table of bookings by ``booking_id``."""
    return KeyedTable(spark, path, ["booking_id"], _BOOKINGS)


def run_booking_merge(versions: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Merge a stream of booking versions; a row is replaced only by a later version."""
    writer = (versions.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: table.merge(batch, merge_latest, batch_id)))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query
