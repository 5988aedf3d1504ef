"""Expected-result SQL (DuckDB dialect) for the access-log queries.

Each constant states what one query returns over the raw tables, registered
as views under their table names.  Tests run them with DuckDB and compare
with the Spark jobs; they restate the parsing rules independently rather than
sharing code with them.
"""

# Parsed access events: envelope decoding, literal-split parsing and the
# usable-client filter, each (topic, partition, offset) once.
# Shared CTEs: each record once, its envelope state and payload, and the
# literal-split parse with an ``ok`` flag for readable lines.
_PARSE_CTES = r"""
rec AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM access_records
), txt AS (
  SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM rec
), env AS (
  SELECT *,
    CASE WHEN t IS NULL OR NOT json_valid(t) OR json_type(t) <> 'OBJECT' THEN 'bad_envelope'
         WHEN json_type(t, '$.payload') IS NULL THEN 'skip'
         WHEN json_type(t, '$.payload') <> 'VARCHAR' THEN 'bad_envelope'
         WHEN json_extract_string(t, '$.payload') = '' THEN 'skip'
         ELSE 'ok' END AS envelope,
    CASE WHEN t IS NOT NULL AND json_valid(t) AND json_type(t) = 'OBJECT'
              AND json_type(t, '$.payload') = 'VARCHAR'
         THEN json_extract_string(t, '$.payload') END AS payload
  FROM txt
), l1 AS (
  SELECT *,
    CASE WHEN strpos(payload, '[') > 0 THEN substr(payload, strpos(payload, '[') + 1) END AS after_br,
    CASE WHEN strpos(payload, '"') > 0 THEN substr(payload, strpos(payload, '"') + 1) END AS after_q
  FROM env WHERE envelope = 'ok'
), l2 AS (
  SELECT *,
    split_part(split_part(after_br, '[', 1), ']', 1) AS event_time,
    split_part(split_part(after_q, '"', 1), ' ', 1) AS request_type
  FROM l1
), l3 AS (
  SELECT *,
    CASE WHEN request_type <> '' AND strpos(payload, request_type) > 0
         THEN substr(payload, strpos(payload, request_type) + length(request_type)) END AS after_m
  FROM l2
), l4 AS (
  SELECT *,
    regexp_replace(split_part(after_m, request_type, 1), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS info
  FROM l3
), l5 AS (
  SELECT *,
    strpos(info, 'fly.example.net ') AS mpos,
    CASE WHEN strpos(info, '" ') > 0 THEN substr(info, strpos(info, '" ') + 2) END AS after_code
  FROM l4
), l6 AS (
  SELECT *,
    CASE WHEN mpos > 0 THEN substr(info, mpos) END AS from_marker
  FROM l5
), l7 AS (
  SELECT *,
    CASE WHEN strpos(from_marker, '" ') > 0
         THEN split_part(substr(from_marker, strpos(from_marker, '" ') + 2), '" ', 1) END AS chain
  FROM l6
), l8 AS (
  SELECT *,
    string_split(regexp_replace(coalesce(chain, ''), '(, )+$', ''), ', ') AS hops
  FROM l7
), parsed AS (
  SELECT topic, "partition", "offset", "timestamp", payload,
    split_part(payload, '--', 1) AS dst_ip,
    CASE WHEN mpos > 0 AND len(hops) IN (2, 3) THEN hops[len(hops) - 1] ELSE '' END AS src_ip,
    event_time, request_type,
    split_part(split_part(after_code, '" ', 1), ' ', 1) AS request_return_code,
    CASE WHEN strpos(info, 'shopping') > 0 THEN 'booking'
         WHEN strpos(info, 'doPsdpSearchFlightStatus') > 0 THEN 'flight_status'
         ELSE 'other' END AS event_type,
    CASE WHEN length(event_time) - length(replace(event_time, ':', '')) >= 3
         THEN array_to_string(string_split(event_time, ':')[1:3], ':') ELSE event_time END AS minute_key,
    (coalesce(length(after_br), 0) > 0 AND request_type <> '' AND coalesce(length(after_m), 0) > 0
      AND after_code IS NOT NULL AND (mpos = 0 OR chain IS NOT NULL)) AS ok
  FROM l8
)"""

# Parsed access events: envelope decoding, literal-split parsing and the
# usable-client filter, each (topic, partition, offset) once.
PARSED_ACCESS_EVENTS_SQL = "WITH " + _PARSE_CTES + r"""
SELECT topic, "partition", "offset", "timestamp", payload, dst_ip, src_ip, event_time, request_type,
       request_return_code, event_type, minute_key,
       try_strptime(event_time, '%d/%b/%Y:%H:%M:%S %z') AS event_ts
FROM parsed
WHERE ok AND regexp_replace(src_ip, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') <> ''
"""

ACCESS_PAYLOADS_SQL = "WITH " + _PARSE_CTES + """
SELECT topic, "partition", "offset", "timestamp", payload FROM env WHERE envelope = 'ok'
"""

ACCESS_PARSE_REJECTS_SQL = "WITH " + _PARSE_CTES + """
SELECT topic, "partition", "offset", 'bad_envelope' AS reason, t AS raw FROM env WHERE envelope = 'bad_envelope'
UNION ALL
SELECT p.topic, p."partition", p."offset", 'bad_line' AS reason, e.t AS raw
FROM parsed p JOIN env e USING (topic, "partition", "offset") WHERE NOT p.ok
"""


def _over_events(body: str) -> str:
    return f"WITH ev AS ({PARSED_ACCESS_EVENTS_SQL})\n{body}"


PARSED_ACCESS_EVENTS_OUTPUT_SQL = _over_events("""
SELECT topic, "partition", "offset", dst_ip, src_ip, event_time, request_type, request_return_code,
       event_type, minute_key FROM ev
""")

REQUEST_FLOODS_SQL = _over_events("""
SELECT src_ip, minute_key, count(*) AS n FROM ev GROUP BY 1, 2 HAVING count(*) > 20
""")

BOOKING_FLOODS_SQL = _over_events("""
SELECT src_ip, minute_key, event_type, count(*) AS n FROM ev
WHERE event_type = 'booking' GROUP BY 1, 2, 3 HAVING count(*) > 5
""")

CLIENT_MINUTE_HISTOGRAM_SQL = _over_events("""
SELECT n, count(*) AS groups, n * count(*) AS events
FROM (SELECT src_ip, minute_key, count(*) AS n FROM ev GROUP BY 1, 2) GROUP BY n
""")

_DAY = "CAST(event_ts AT TIME ZONE 'UTC' AS DATE)"

CLIENT_STATUS_MIX_SQL = _over_events("""
SELECT src_ip, count(*) AS events,
  count(*) FILTER (WHERE starts_with(request_return_code, '2')) AS ok,
  count(*) FILTER (WHERE starts_with(request_return_code, '3')) AS redirects,
  count(*) FILTER (WHERE starts_with(request_return_code, '4')) AS client_errors,
  count(*) FILTER (WHERE starts_with(request_return_code, '5')) AS server_errors,
  count(*) FILTER (WHERE NOT (starts_with(request_return_code, '2') OR starts_with(request_return_code, '3')
                   OR starts_with(request_return_code, '4') OR starts_with(request_return_code, '5'))) AS other,
  (count(*) FILTER (WHERE starts_with(request_return_code, '4') OR starts_with(request_return_code, '5')))::DOUBLE
    / count(*) AS error_share
FROM ev GROUP BY src_ip
""")

HOT_CLIENT_SHARE_SQL = _over_events(f"""
, per AS (SELECT {_DAY} AS day, src_ip, count(*) AS n FROM ev WHERE event_ts IS NOT NULL GROUP BY 1, 2)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, encode(src_ip) ASC) AS r,
                    sum(n) OVER (PARTITION BY day) AS events FROM per)
SELECT day, events::BIGINT AS events, src_ip AS top_src_ip, n AS top_events, n::DOUBLE / events AS share
FROM ranked WHERE r = 1
""")

LATE_ARRIVALS_SQL = _over_events("""
, d AS (SELECT date_trunc('hour', event_ts) AS hour,
               (epoch_us("timestamp") - epoch_us(event_ts)) / 1e6 AS delay FROM ev WHERE event_ts IS NOT NULL)
SELECT hour, count(*) AS events, count(*) FILTER (WHERE delay > 600) AS late_events,
       max(delay) AS max_delay_s, (count(*) FILTER (WHERE delay > 600))::DOUBLE / count(*) AS p_late
FROM d GROUP BY hour
""")

REQUEST_PATH_COUNTS_SQL = _over_events("""
SELECT split_part(split_part(split_part(payload, '"', 2), ' ', 2), '?', 1) AS path, event_type,
       count(*) AS events
FROM ev GROUP BY 1, 2
""")

SLIDING_REQUEST_WINDOWS_SQL = _over_events("""
, w AS (SELECT event_type, time_bucket(INTERVAL 15 MINUTE, event_ts) - INTERVAL 15 MINUTE * k AS window_start
        FROM ev, range(0, 4) AS r(k) WHERE event_ts IS NOT NULL)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, event_type, count(*) AS events
FROM w GROUP BY 1, 3
""")

SQL_DISTINCT_SQL = _over_events(f"""
SELECT {_DAY} AS day, count(*) AS events, count(DISTINCT src_ip) AS distinct_clients
FROM ev WHERE event_ts IS NOT NULL GROUP BY 1
""")

SQL_GROUP_HAVING_SQL = _over_events("""
SELECT dst_ip, request_return_code, count(*) AS events, count(DISTINCT src_ip) AS clients
FROM ev GROUP BY 1, 2 HAVING count(*) >= 100
""")

SQL_GROUPING_SETS_SQL = _over_events("""
SELECT (2 - grouping(event_type) - grouping(request_return_code))::INTEGER AS level,
       event_type, request_return_code, count(*) AS events
FROM ev GROUP BY GROUPING SETS ((event_type, request_return_code), (event_type), ())
""")

SQL_WINDOW_RANK_SQL = _over_events(f"""
, per AS (SELECT {_DAY} AS day, src_ip, count(*) AS events FROM ev WHERE event_ts IS NOT NULL GROUP BY 1, 2)
SELECT * FROM (SELECT day, src_ip, events, (rank() OVER (PARTITION BY day ORDER BY events DESC))::INTEGER AS rnk
               FROM per) WHERE rnk <= 3
""")

SQL_TOP_K_SQL = _over_events("""
, per AS (SELECT src_ip, count(*) AS events FROM ev GROUP BY 1)
SELECT (row_number() OVER (ORDER BY events DESC, encode(src_ip)))::INTEGER AS position, src_ip, events
FROM per ORDER BY position LIMIT 100
""")

SQL_UNION_SQL = _over_events("""
, a AS (SELECT DISTINCT src_ip AS address, 1 AS l, 0 AS b FROM ev
        UNION ALL SELECT DISTINCT client_ip, 0, 1 FROM flight_bookings WHERE client_ip IS NOT NULL)
SELECT address, CASE WHEN max(l) = 1 AND max(b) = 1 THEN 'both' WHEN max(l) = 1 THEN 'log' ELSE 'booking' END
  AS source FROM a GROUP BY address
""")

SQL_INTERSECT_SQL = _over_events("""
SELECT src_ip AS address FROM ev INTERSECT SELECT client_ip FROM flight_bookings WHERE client_ip IS NOT NULL
""")

SQL_EXCEPT_SQL = _over_events("""
SELECT client_ip AS address FROM flight_bookings WHERE client_ip IS NOT NULL EXCEPT SELECT src_ip FROM ev
""")

BOOKING_FUNNEL_SQL = _over_events(f"""
, log AS (SELECT src_ip, {_DAY} AS day,
                 count(*) FILTER (WHERE event_type = 'flight_status') AS status_queries,
                 count(*) FILTER (WHERE event_type = 'booking') AS booking_requests
          FROM ev WHERE event_ts IS NOT NULL GROUP BY 1, 2)
, made AS (SELECT client_ip, CAST(booked_at AT TIME ZONE 'UTC' AS DATE) AS day,
                  count(DISTINCT booking_id) AS n FROM flight_bookings WHERE client_ip IS NOT NULL GROUP BY 1, 2)
SELECT log.src_ip, log.day, status_queries, booking_requests, coalesce(made.n, 0) AS bookings_made
FROM log LEFT JOIN made ON made.client_ip = log.src_ip AND made.day = log.day
""")

FLOOD_BOOKINGS_SQL = _over_events("""
, fl AS (SELECT src_ip, date_trunc('minute', event_ts) AS flood_minute, count(*) AS n
         FROM ev WHERE event_ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 20)
, bk AS (SELECT DISTINCT booking_id, client_ip, booked_at FROM flight_bookings
         WHERE updated_at = booked_at AND client_ip IS NOT NULL)
SELECT bk.booking_id, fl.src_ip, fl.flood_minute, fl.n, bk.booked_at
FROM fl JOIN bk ON bk.client_ip = fl.src_ip
 AND fl.flood_minute - INTERVAL 5 MINUTE <= bk.booked_at AND bk.booked_at < fl.flood_minute + INTERVAL 6 MINUTE
""")

MISSED_BATCH_FLOODS_SQL = _over_events("""
, pb AS (SELECT src_ip, minute_key, time_bucket(INTERVAL 60 SECOND, "timestamp") AS b, count(*) AS n
         FROM ev GROUP BY 1, 2, 3)
SELECT src_ip, minute_key, sum(n)::BIGINT AS total_n, max(n) AS max_batch_n FROM pb GROUP BY 1, 2
HAVING sum(n) > 20 AND max(n) <= 20
""")

FLOOD_MONITOR_SQL = _over_events("""
, c AS (SELECT time_bucket(INTERVAL 60 SECOND, "timestamp") AS batch_start, src_ip, minute_key,
               count(*) AS n, count(*) FILTER (WHERE event_type = 'booking') AS nb
        FROM ev GROUP BY 1, 2, 3)
SELECT 'request' AS rule, batch_start, src_ip, minute_key, NULL::VARCHAR AS event_type, n,
       '((' || src_ip || ',' || minute_key || '),' || n || ')' AS line FROM c WHERE n > 20
UNION ALL
SELECT 'booking', batch_start, src_ip, minute_key, 'booking', nb,
       '((' || src_ip || ',' || minute_key || ',booking),' || nb || ')' FROM c WHERE nb > 5
""")

EVENT_TIME_FLOODS_SQL = _over_events("""
SELECT src_ip, date_trunc('minute', event_ts) AS window_start, count(*) AS n
FROM ev WHERE event_ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 20
""")

ACCESS_EVENT_ARCHIVE_SQL = PARSED_ACCESS_EVENTS_OUTPUT_SQL

ACCESS_REJECT_REASONS_SQL = "WITH " + _PARSE_CTES + """
, rj AS (
  SELECT topic, "partition", "offset", 'bad_envelope' AS reason FROM env WHERE envelope = 'bad_envelope'
  UNION ALL
  SELECT topic, "partition", "offset", 'bad_line' FROM parsed WHERE NOT ok)
, days AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS records FROM rec GROUP BY 1)
, c AS (SELECT CAST(r."timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, rj.reason, count(*) AS rejects
        FROM rj JOIN rec r USING (topic, "partition", "offset") GROUP BY 1, 2)
SELECT c.day, reason, rejects, rejects::DOUBLE / records AS share FROM c JOIN days USING (day)
"""

CLIENT_METHODS_SQL = _over_events("""
, per AS (SELECT src_ip, request_type, count(*) AS n FROM ev GROUP BY 1, 2)
SELECT src_ip, sum(n)::BIGINT AS events, map_from_entries(list({'k': request_type, 'v': n} ORDER BY request_type))
  AS methods FROM per GROUP BY src_ip
""")
