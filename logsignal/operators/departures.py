"""How many seats each departure held over time, from the log of booking versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logsignal.functions.time import utc_date
from logsignal.operators.bookings import normalized_flight
from logsignal.operators.common import running_sum

HOLDING = ("pending", "confirmed")


def departure_seat_peaks(log: DataFrame) -> DataFrame:
    """Per departure: most seats ever held at once, when that was first reached, and seats held in the end.

    A booking's version is in force until its next one and holds its seats on
    its departure while pending or confirmed.  Each version is a change: its
    seats are taken, and those of the version before are given back, also on
    another departure.  The largest running sum of changes is the peak.  Changes
    are added up per instant first, and summed within days before across
    them, so a departure with very many bookings is shared out.
    """
    versions = (log.select("booking_id", "updated_at", normalized_flight().alias("flight_no"), "travel_date", "seats", "status")
                .dropDuplicates(["booking_id", "updated_at"])
                .select("booking_id", "updated_at", F.struct("flight_no", "travel_date").alias("departure"),
                        F.when(F.col("status").isin(*HOLDING), F.col("seats")).otherwise(0).cast("long").alias("held")))
    by_booking = Window.partitionBy("booking_id").orderBy("updated_at")
    before = versions.withColumn("before", F.lag(F.struct("departure", "held")).over(by_booking))
    taken = F.struct("departure", F.col("held").alias("change"))
    returned = F.struct(F.col("before.departure").alias("departure"), (-F.col("before.held")).alias("change"))
    changes = (before.select("updated_at", F.explode(F.when(F.col("before").isNull(), F.array(taken)).otherwise(F.array(taken, returned))).alias("c"))
               .groupBy("c.departure", F.col("updated_at").alias("at")).agg(F.sum("c.change").alias("change")))
    held = running_sum(changes, "departure", "at", "change", "held", utc_date("at"))
    top = F.max(F.struct("held", (-F.unix_micros("at")).alias("earliest")))
    return (held.groupBy("departure").agg(top.alias("top"), F.sum("change").alias("final_seats"))
            .select("departure.*", F.greatest("top.held", F.lit(0).cast("long")).alias("peak_seats"),
                    F.when(F.col("top.held") > 0, F.timestamp_micros(-F.col("top.earliest"))).alias("peak_at"), "final_seats"))
