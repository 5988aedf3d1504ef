"""Expected-result SQL (DuckDB dialect) for the booking queries, over the raw tables."""

# Latest version of each booking, with its number of distinct versions.
_LATEST = """
latest AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT d.*, count(*) OVER (PARTITION BY booking_id) AS versions,
           row_number() OVER (PARTITION BY booking_id ORDER BY updated_at DESC) AS r
    FROM (SELECT DISTINCT * FROM flight_bookings) d)
  WHERE r = 1
), routed AS (
  SELECT l.*, f.origin, f.dest FROM latest l
  JOIN flights f ON f.flight_no = upper(trim(l.flight_no))
  WHERE l.status = 'confirmed' AND l.currency = 'CNY'
)"""

BOOKING_LATEST_SQL = f"WITH {_LATEST} SELECT * FROM latest"

BOOKING_EXTRAS_SQL = f"""WITH {_LATEST}, x AS (
  SELECT booking_id, len(extras) AS n, unnest(list_distinct(list_filter(extras, lambda e: e IS NOT NULL))) AS extra
  FROM latest)
SELECT extra, count(*) AS bookings, avg(n)::DOUBLE AS avg_size FROM x GROUP BY extra"""

TIER_MIX_SQL = f"""WITH {_LATEST}
SELECT channel, passenger.tier AS tier, count(*) AS bookings,
       count(*) FILTER (WHERE passenger.surname IS NOT NULL) AS named
FROM latest GROUP BY 1, 2"""

SQL_FILTER_PROJECT_SQL = """
SELECT booking_id, updated_at, upper(trim(flight_no)) AS flight,
       CASE WHEN fare < 1000 THEN 'low' WHEN fare < 2000 THEN 'mid' ELSE 'high' END AS fare_band,
       coalesce(passenger.tier, 'none') AS tier, coalesce(contains(note, 'seat'), false) AS seat_note
FROM flight_bookings
WHERE status IN ('confirmed', 'pending') AND fare BETWEEN 500 AND 3000 AND (channel IS NULL OR channel <> 'agent')
"""

SQL_EQUI_JOIN_SQL = f"""WITH {_LATEST}
SELECT origin, dest, count(*) AS bookings, sum(seats)::BIGINT AS seats, sum(fare)::DECIMAL(20,2) AS revenue
FROM routed GROUP BY 1, 2"""

SQL_SEMI_ANTI_JOIN_SQL = f"""WITH {_LATEST}, booked AS (
  SELECT DISTINCT upper(trim(flight_no)) AS flight_no FROM latest WHERE status = 'confirmed')
SELECT 'unbooked_flight' AS kind, flight_no FROM flights WHERE flight_no NOT IN (SELECT flight_no FROM booked)
UNION ALL
SELECT 'unknown_flight', flight_no FROM booked WHERE flight_no NOT IN (SELECT flight_no FROM flights)"""

SQL_SUBQUERY_SQL = f"""WITH {_LATEST}
SELECT booking_id, origin, dest, fare,
       (SELECT avg(r2.fare::DOUBLE) FROM routed r2 WHERE r2.origin = r.origin AND r2.dest = r.dest
          AND r2.fare IS NOT NULL) AS route_avg
FROM routed r
WHERE fare IS NOT NULL AND fare > (SELECT avg(r2.fare) FROM routed r2
                                   WHERE r2.origin = r.origin AND r2.dest = r.dest AND r2.fare IS NOT NULL)"""

ROUTE_FARE_STATS_SQL = f"""WITH {_LATEST}
SELECT origin, dest, count(*) AS n, avg(fare::DOUBLE) AS mean_fare, stddev_samp(fare::DOUBLE) AS stddev_fare,
       min(fare) AS min_fare, max(fare) AS max_fare, ln(avg(fare::DOUBLE)) AS log_mean
FROM routed WHERE fare IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

ROUTE_MOVING_REVENUE_SQL = f"""WITH {_LATEST}, daily AS (
  SELECT origin, dest, CAST(booked_at AT TIME ZONE 'UTC' AS DATE) AS day, sum(fare)::DECIMAL(20,2) AS day_revenue
  FROM routed GROUP BY 1, 2, 3)
SELECT origin, dest, day, day_revenue,
       (SELECT sum(d2.day_revenue) FROM daily d2 WHERE d2.origin = d.origin AND d2.dest = d.dest
          AND d2.day BETWEEN d.day - 6 AND d.day)::DECIMAL(30,2) AS rev_7d
FROM daily d"""

CANCELLATION_LAG_SQL = f"""WITH {_LATEST}
SELECT f.origin, f.dest, count(*) AS cancelled,
       avg((epoch_us(l.updated_at) - epoch_us(l.booked_at)) / 3.6e9) AS mean_hours,
       max((epoch_us(l.updated_at) - epoch_us(l.booked_at)) / 3.6e9) AS max_hours
FROM latest l JOIN flights f ON f.flight_no = upper(trim(l.flight_no))
WHERE l.status = 'cancelled' GROUP BY 1, 2"""
