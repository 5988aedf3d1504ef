"""Expected-result SQL (DuckDB dialect) for the score queries, over the raw tables."""

_PARSED = r"""
rec AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM score_records),
j0 AS (SELECT *, CASE WHEN value IS NOT NULL THEN decode(value) END AS t FROM rec),
j AS (SELECT *, CASE WHEN json_valid(t) AND json_type(CASE WHEN json_valid(t) THEN t END) = 'OBJECT' THEN t END AS tv
      FROM j0),
f AS (
  SELECT * REPLACE (t AS t),
    tv IS NOT NULL AS is_obj,
    json_type(tv, '$.sex') AS sex_type, json_type(tv, '$.score') AS score_type,
    CASE WHEN json_type(tv, '$.sex') = 'VARCHAR' THEN json_extract_string(tv, '$.sex')
         ELSE json_extract(tv, '$.sex')::VARCHAR END AS sex_text,
    CASE WHEN json_type(tv, '$.score') = 'VARCHAR' THEN json_extract_string(tv, '$.score')
         ELSE json_extract(tv, '$.score')::VARCHAR END AS score_text
  FROM j),
p AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT is_obj THEN 'bad_json'
         WHEN sex_type IS NULL OR sex_type = 'NULL' OR score_type IS NULL OR score_type = 'NULL' THEN 'missing_field'
         WHEN NOT regexp_full_match(sex_text, '-?[0-9]+') OR NOT regexp_full_match(score_text, '-?[0-9]+')
              OR TRY_CAST(sex_text AS INTEGER) IS NULL OR TRY_CAST(score_text AS INTEGER) IS NULL THEN 'bad_number'
    END AS reason,
    TRY_CAST(sex_text AS INTEGER) AS sex, TRY_CAST(score_text AS INTEGER) AS score
  FROM f),
ok AS (SELECT topic, "partition", "offset", "timestamp", sex, score FROM p WHERE reason IS NULL),
sums AS (SELECT time_bucket(INTERVAL 10 SECOND, "timestamp") AS batch_start, sex,
                sum(score::BIGINT)::BIGINT AS total, count(*) AS messages FROM ok GROUP BY 1, 2),
run AS (SELECT batch_start, sex,
               sum(total) OVER (PARTITION BY sex ORDER BY batch_start ROWS UNBOUNDED PRECEDING)::BIGINT AS running
        FROM sums),
comp AS (SELECT batch_start, sex, sum(running) OVER (PARTITION BY sex ORDER BY batch_start
                                                     ROWS UNBOUNDED PRECEDING)::BIGINT AS compounded FROM run),
grid AS (SELECT i.batch_start, k.sex FROM (SELECT DISTINCT batch_start FROM sums) i
         JOIN (SELECT sex, min(batch_start) AS first_start FROM sums GROUP BY sex) k ON i.batch_start >= k.first_start)
"""

PARSED_SCORES_SQL = f"WITH {_PARSED} SELECT * FROM ok"

SCORE_PARSE_REJECTS_SQL = f"""WITH {_PARSED}
SELECT topic, "partition", "offset", reason, t AS raw FROM p WHERE reason IS NOT NULL"""

SCORE_BATCH_SUMS_SQL = f"WITH {_PARSED} SELECT * FROM sums"

SCORE_RUNNING_TOTALS_SQL = f"WITH {_PARSED} SELECT * FROM run"

SCORE_SNAPSHOT_TOTALS_SQL = f"""WITH {_PARSED}
SELECT g.batch_start, g.sex,
  (SELECT r.running FROM run r WHERE r.sex = g.sex AND r.batch_start <= g.batch_start
   ORDER BY r.batch_start DESC LIMIT 1) AS running
FROM grid g"""

SCORE_COMPOUNDED_TOTALS_SQL = f"""WITH {_PARSED}
SELECT g.batch_start, g.sex,
  (SELECT c.compounded FROM comp c WHERE c.sex = g.sex AND c.batch_start <= g.batch_start
   ORDER BY c.batch_start DESC LIMIT 1) AS compounded
FROM grid g"""

SCORE_TOTALS_MERGE_SQL = f"""WITH {_PARSED}
SELECT sex, sum(total)::BIGINT AS total, sum(messages)::BIGINT AS messages, max(batch_start) AS last_batch_start
FROM sums GROUP BY sex"""
