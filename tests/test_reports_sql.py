"""Every report that SQL can state agrees with its DuckDB statement over the sample tables."""

from __future__ import annotations

import pytest
from compare import assert_same_rows

from logsignal.plans import access, access_sql, bookings, bookings_sql, messages, messages_sql

CASES = [
    (access.access_payloads, access_sql.ACCESS_PAYLOADS_SQL),
    (access.access_parse_rejects, access_sql.ACCESS_PARSE_REJECTS_SQL),
    (access.client_status_mix, access_sql.CLIENT_STATUS_MIX_SQL),
    (access.hot_client_share, access_sql.HOT_CLIENT_SHARE_SQL),
    (access.late_arrivals, access_sql.LATE_ARRIVALS_SQL),
    (access.request_path_counts, access_sql.REQUEST_PATH_COUNTS_SQL),
    (access.sliding_request_windows, access_sql.SLIDING_REQUEST_WINDOWS_SQL),
    (access.sql_distinct, access_sql.SQL_DISTINCT_SQL),
    (access.sql_group_having, access_sql.SQL_GROUP_HAVING_SQL),
    (access.sql_grouping_sets, access_sql.SQL_GROUPING_SETS_SQL),
    (access.sql_window_rank, access_sql.SQL_WINDOW_RANK_SQL),
    (access.sql_top_k, access_sql.SQL_TOP_K_SQL),
    (access.sql_union, access_sql.SQL_UNION_SQL),
    (access.sql_intersect, access_sql.SQL_INTERSECT_SQL),
    (access.sql_except, access_sql.SQL_EXCEPT_SQL),
    (access.booking_funnel, access_sql.BOOKING_FUNNEL_SQL),
    (access.flood_bookings, access_sql.FLOOD_BOOKINGS_SQL),
    (access.missed_batch_floods, access_sql.MISSED_BATCH_FLOODS_SQL),
    (messages.dedup_access_records, messages_sql.DEDUP_ACCESS_RECORDS_SQL),
    (messages.all_topic_records, messages_sql.ALL_TOPIC_RECORDS_SQL),
    (messages.kafka_offset_ranges, messages_sql.KAFKA_OFFSET_RANGES_SQL),
    (messages.consumer_lag, messages_sql.CONSUMER_LAG_SQL),
    (messages.resume_from_offsets, messages_sql.RESUME_FROM_OFFSETS_SQL),
    (bookings.booking_latest, bookings_sql.BOOKING_LATEST_SQL),
    (bookings.booking_extras, bookings_sql.BOOKING_EXTRAS_SQL),
    (bookings.tier_mix, bookings_sql.TIER_MIX_SQL),
    (bookings.sql_filter_project, bookings_sql.SQL_FILTER_PROJECT_SQL),
    (bookings.sql_equi_join, bookings_sql.SQL_EQUI_JOIN_SQL),
    (bookings.sql_semi_anti_join, bookings_sql.SQL_SEMI_ANTI_JOIN_SQL),
    (bookings.sql_subquery, bookings_sql.SQL_SUBQUERY_SQL),
    (bookings.route_fare_stats, bookings_sql.ROUTE_FARE_STATS_SQL),
    (bookings.route_moving_revenue, bookings_sql.ROUTE_MOVING_REVENUE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql(spark, root, query, sql):
    assert_same_rows(query(spark, root), root, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_expected_sql_on_odd_rows(spark, odd_root, query, sql):
    assert_same_rows(query(spark, odd_root), odd_root, sql)
