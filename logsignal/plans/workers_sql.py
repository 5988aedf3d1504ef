"""Expected-result SQL (DuckDB dialect) for the worker liveness queries, over the raw table."""

_BASE = """
regs AS (
  SELECT entity_id, ts AS registered_at, memory, cores FROM (
    SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY ts, memory NULLS LAST, cores NULLS LAST) AS r
    FROM worker_events WHERE kind = 'register') WHERE r = 1
), hb AS (
  SELECT DISTINCT w.entity_id, w.ts FROM worker_events w JOIN regs USING (entity_id)
  WHERE w.kind = 'heartbeat' AND w.ts >= regs.registered_at
), nx AS (
  SELECT entity_id, ts, lead(ts) OVER (PARTITION BY entity_id ORDER BY ts) AS nxt FROM hb
), cand AS (
  SELECT entity_id, make_timestamp((floor((epoch_us(ts) + 15000000) / 15000000) + 1)::BIGINT * 15000000) AS due,
         ts AS last_seen, nxt FROM nx
), starts AS (
  SELECT r.entity_id, make_timestamp(ceil(epoch_us(r.registered_at) / 15000000)::BIGINT * 15000000) AS s0,
         (SELECT min(ts) FROM hb WHERE hb.entity_id = r.entity_id) AS first_beat
  FROM regs r
), allc AS (
  SELECT entity_id, due AS evicted_at, last_seen FROM cand WHERE nxt IS NULL OR epoch_us(nxt) > epoch_us(due)
  UNION ALL
  SELECT entity_id, s0, NULL FROM starts WHERE first_beat IS NULL OR epoch_us(first_beat) > epoch_us(s0)
), ev AS (
  SELECT entity_id, arg_min({"ls": last_seen}, evicted_at).ls AS last_seen, min(evicted_at) AS evicted_at FROM allc GROUP BY 1
)"""

WORKER_REGISTRATIONS_SQL = f"WITH {_BASE} SELECT * FROM regs"

WORKER_LAST_HEARTBEAT_SQL = f"""WITH {_BASE}
SELECT r.entity_id, r.registered_at, count(hb.ts) AS heartbeats, max(hb.ts) AS last_heartbeat
FROM regs r LEFT JOIN hb USING (entity_id) GROUP BY 1, 2"""

WORKER_EVICTIONS_SQL = f"""WITH {_BASE}
SELECT r.entity_id, r.registered_at, ev.last_seen, ev.evicted_at FROM regs r JOIN ev USING (entity_id)"""

_SWEEPS = f"""WITH {_BASE}, life AS (
  SELECT r.entity_id, epoch_us(r.registered_at) AS reg_us, epoch_us(ev.evicted_at) AS ev_us,
         coalesce(r.memory, 0) AS mem, coalesce(r.cores, 0) AS cpu
  FROM regs r JOIN ev USING (entity_id)
), grid AS (
  SELECT i FROM range((SELECT floor(min(reg_us) / 15000000)::BIGINT FROM life),
                      (SELECT max(ev_us) / 15000000 + 1 FROM life)::BIGINT) AS t(i)
)
SELECT make_timestamp(g.i * 15000000) AS sweep, count(l.entity_id) AS live,
       coalesce(sum(l.mem), 0)::BIGINT AS memory_mb, coalesce(sum(l.cpu), 0)::BIGINT AS cores
FROM grid g LEFT JOIN life l ON l.reg_us <= g.i * 15000000 AND g.i * 15000000 < l.ev_us
GROUP BY g.i"""

LIVE_CAPACITY_SQL = _SWEEPS

LIVE_WORKER_COUNTS_SQL = f"SELECT sweep, live FROM ({_SWEEPS})"

HEARTBEAT_GAPS_SQL = """
WITH b AS (SELECT DISTINCT entity_id, ts FROM worker_events WHERE kind = 'heartbeat'),
l AS (SELECT entity_id, ts, lag(ts) OVER (PARTITION BY entity_id ORDER BY ts) AS prev_ts FROM b)
SELECT entity_id, ts, prev_ts, (epoch_us(ts) - epoch_us(prev_ts)) / 1e6 AS gap_s FROM l WHERE prev_ts IS NOT NULL
"""

WORKER_REGISTRY_MERGE_SQL = f"""WITH {_BASE}
SELECT r.entity_id, r.registered_at, r.memory, r.cores, count(hb.ts) AS heartbeats, max(hb.ts) AS last_heartbeat
FROM regs r LEFT JOIN hb USING (entity_id) GROUP BY 1, 2, 3, 4"""

WORKER_UPTIME_SQL = f"""WITH {_BASE}, hbc AS (SELECT entity_id, count(*) AS heartbeats FROM hb GROUP BY 1)
SELECT r.entity_id, r.registered_at, ev.evicted_at,
       (epoch_us(ev.evicted_at) - epoch_us(r.registered_at)) / 1e6 AS alive_s,
       coalesce(hbc.heartbeats, 0) AS heartbeats,
       CASE WHEN epoch_us(ev.evicted_at) > epoch_us(r.registered_at)
            THEN coalesce(hbc.heartbeats, 0) / ((epoch_us(ev.evicted_at) - epoch_us(r.registered_at)) / 1e6 / 60.0)
       END AS beats_per_minute
FROM regs r JOIN ev USING (entity_id) LEFT JOIN hbc USING (entity_id)"""
