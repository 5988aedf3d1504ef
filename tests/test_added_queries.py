"""Queries added beyond the core reports, checked against their expected-result SQL."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from logsignal.plans import access, access_sql, bookings, bookings_sql, cities, cities_sql, workers, workers_sql

CASES = [
    (access.access_reject_reasons, access_sql.ACCESS_REJECT_REASONS_SQL),
    (cities.city_line_rejects, cities_sql.CITY_LINE_REJECTS_SQL),
    (workers.worker_uptime, workers_sql.WORKER_UPTIME_SQL),
    (bookings.cancellation_lag, bookings_sql.CANCELLATION_LAG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)


def test_client_methods(spark, root):
    assert_same_rows(access.client_methods(spark, root), root, access_sql.CLIENT_METHODS_SQL)


def test_fail_mode_stops_on_unreadable_records(spark, root):
    import os

    from logsignal.operators import weblog
    records = spark.read.parquet(os.path.join(root, "access_records.parquet"))
    with pytest.raises(weblog.UnreadableRecords):
        weblog.access_events(records, on_error="fail")
