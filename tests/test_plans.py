"""Physical plans: no Python in batch queries, pushdown into scans, and shuffle counts where they matter."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from logsignal.operators import traffic
from logsignal.plans import access, bookings, cities, messages, workers

BATCH_QUERIES = [
    access.parsed_access_events, access.request_floods, access.booking_floods, access.client_status_mix,
    access.hot_client_share, access.sql_top_k, access.sql_except, access.flood_bookings,
    access.approx_request_quantiles, access.alert_messages, messages.consumer_lag, messages.resume_from_offsets,
    bookings.booking_latest, bookings.sql_subquery, bookings.route_moving_revenue, bookings.sql_export,
     workers.worker_evictions,
    workers.heartbeat_gaps, cities.indexed_city_lines, cities.city_split, cities.char_frequency,
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_in_plan(spark, root, query):
    plan = plan_of(query(spark, root))
    assert not [n for n in PYTHON_NODES if n in plan]


def test_filters_and_columns_reach_the_scan(spark, root):
    plan = plan_of(bookings.sql_filter_project(spark, root))
    scan = plan[plan.index("Scan parquet"):]
    assert re.search(r"PushedFilters: \[.*In\(status", scan)
    read_schema = re.search(r"ReadSchema: struct<(.*)>", scan).group(1)
    assert "extras" not in read_schema and "client_ip" not in read_schema


def test_flagship_shuffles_once_by_client_and_minute(spark, root):
    plan = plan_of(access.request_floods(spark, root))
    exchanges = re.findall(r"Arguments: (\w+partitioning)\(([^)]*)\)", plan, flags=re.IGNORECASE)
    hashed = [args for kind, args in exchanges if kind.lower() == "hashpartitioning"]
    assert len(hashed) == 1
    assert re.match(r"src_ip#\d+, minute_key#\d+, \d+$", hashed[0])
    assert {kind.lower() for kind, _ in exchanges} <= {"hashpartitioning", "roundrobinpartitioning"}
    assert re.search(r"ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>", plan)


def test_booking_reports_read_only_their_columns(spark, root):
    plan = bookings.tier_mix(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "channel" in plan and "note" not in plan and "extras" not in plan


def test_bookings_are_not_broadcast_with_all_their_minutes(spark):
    at = "timestamp_seconds(id)"
    floods = spark.range(9).selectExpr("'192.0.2.' || id AS src_ip", f"{at} AS flood_minute", "id AS n")
    log = spark.range(9).selectExpr("id AS booking_id", "'192.0.2.' || id AS client_ip", f"{at} AS booked_at", f"{at} AS updated_at")
    plan = traffic.flood_bookings(floods, log)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
