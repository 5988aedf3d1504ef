"""Reports keyed by UTC days, hours and minutes do not depend on the session time zone."""

from __future__ import annotations

from logsignal.plans import access, bookings, workers


def test_results_do_not_follow_the_session_time_zone(spark, tiny_root):
    queries = [access.sql_distinct, access.late_arrivals, access.flood_bookings, access.booking_funnel,
               bookings.route_moving_revenue, workers.heartbeat_gaps, access.access_reject_reasons]
    before = {q.__name__: sorted(map(tuple, q(spark, tiny_root).collect())) for q in queries}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        after = {q.__name__: sorted(map(tuple, q(spark, tiny_root).collect())) for q in queries}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for name in before:
        assert before[name] == after[name], name
