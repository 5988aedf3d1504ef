"""Clients of the access log grouped by how they behave, with a model that later runs can load."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUPS = 3
SEEDS = range(1, 9)
_COLUMNS = ["src_ip", "events", "peak_minute", "booking_share"]


def client_behaviour(events: DataFrame) -> DataFrame:
    """Per client: ``events``, the most of them in one minute of local time, and the share of booking requests."""
    minutes = (events.groupBy("src_ip", "minute_key")
               .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("event_type") == "booking", F.lit(1))).alias("bookings")))
    return (minutes.groupBy("src_ip").agg(F.sum("n").alias("events"), F.max("n").alias("peak_minute"), F.sum("bookings").alias("bookings"))
            .select("src_ip", "events", "peak_minute", (F.col("bookings") / F.col("events")).alias("booking_share")))


def _points(clients: DataFrame) -> DataFrame:
    return clients.select(*_COLUMNS, F.log("events").alias("log_events"), F.log("peak_minute").alias("log_peak"))


def fit_behaviour(clients: DataFrame, path: str) -> None:
    """Fit scaling and k-means on all ``clients`` and save them at ``path``, with the groups in order of their peaks.

    The fit with the lowest cost of several seeds is kept.  There must be a client.
    """
    points = _points(clients).persist()
    try:
        scaling = Pipeline(stages=[VectorAssembler(inputCols=["log_events", "log_peak", "booking_share"], outputCol="raw"),
                                   StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True)]).fit(points)
        scaled = scaling.transform(points).select("peak_minute", "scaled").persist()
        fits = [KMeans(k=GROUPS, seed=seed, maxIter=100, tol=1e-6, featuresCol="scaled", predictionCol="found").fit(scaled) for seed in SEEDS]
        best = min(fits, key=lambda m: m.summary.trainingCost)
        groups = best.transform(scaled).groupBy("found").agg(F.avg("peak_minute").alias("peak"))   # at most GROUPS rows
        order = groups.select("found", (F.row_number().over(Window.orderBy("peak", "found")) - 1).cast("int").alias("cluster"))
        order.coalesce(1).write.parquet(f"{path}/order")
        scaled.unpersist()
        PipelineModel(stages=[*scaling.stages, best]).save(f"{path}/model")
    finally:
        points.unpersist()


def assign_behaviour(clients: DataFrame, path: str) -> DataFrame:
    """``clients`` with their ``cluster`` by the model saved at ``path``: 0 has the lowest peaks on average."""
    spark = clients.sparkSession
    order = F.broadcast(spark.read.parquet(f"{path}/order"))      # at most GROUPS rows
    found = PipelineModel.load(f"{path}/model").transform(_points(clients))
    return found.join(order, "found").select(*_COLUMNS, "cluster")
