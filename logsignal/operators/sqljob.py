"""The SQL export job: configured SQL over Parquet views, published as keyed JSON messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from logsignal.operators.messages import keyed_json_messages
from logsignal.sources.sinks import publish_messages

EXPORT_TOPIC = "sparksql"


def run_sql(spark: SparkSession, sql: str, sources: Mapping[str, str]) -> DataFrame:
    """Register each Parquet source as a temporary view under its name and run ``sql``.

    The schema comes from the Parquet files; Catalyst pushes the query's
    filters and column selection into the scans.
    """
    for view, path in sources.items():
        spark.read.parquet(path).createOrReplaceTempView(view)
    return spark.sql(sql)


def export_messages(result: DataFrame, topic: str = EXPORT_TOPIC) -> DataFrame:
    """Every result row (repeats kept) as a message: compact JSON value keyed by its Java hash."""
    return keyed_json_messages(result, topic)


def preview(result: DataFrame, rows: int = 10) -> None:
    """Print the first ``rows`` result rows, unordered, as the job shows before publishing."""
    result.show(rows, truncate=False)


def run_export(spark: SparkSession, sql: str, sources: Mapping[str, str], to: str, brokers: str | None = None,
               topic: str = EXPORT_TOPIC) -> None:
    """The SQL job: run the query, show ten rows, publish every row as a keyed JSON message.

    Messages go to ``brokers`` or, without any, to the message folder ``to``.
    """
    result = run_sql(spark, sql, sources)
    preview(result)
    publish_messages(export_messages(result, topic), to, brokers)
