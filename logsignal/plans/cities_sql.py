"""Expected-result SQL (DuckDB dialect) for the feature-file queries, over the raw tables."""

_TOKENS = r"""
tok AS (
  SELECT value, string_split(regexp_replace(regexp_replace(value, '\r$', ''), ' +$', ''), ' ') AS t
  FROM {table}
), chk AS (
  SELECT value, t, len(t) AS n,
    list_bool_and(list_transform(t[2:], lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')))
      AS numeric
  FROM tok
), ok AS (
  SELECT value, t[1] AS name, list_transform(t[2:], lambda x: x::DOUBLE) AS nums FROM chk
  WHERE NOT starts_with(value, '#') AND n = 6 AND numeric
    AND list_bool_and(list_transform(t[2:], lambda x: isfinite(x::DOUBLE)))
)"""

PARSED_CITY_FEATURES_SQL = "WITH " + _TOKENS.format(table="city_lines") + """
SELECT value, name, nums AS features FROM ok"""

PARSED_LABELED_CITIES_SQL = "WITH " + _TOKENS.format(table="labeled_city_lines") + """
SELECT value, name, nums[1] AS label, nums[2:] AS features FROM ok WHERE nums[1] IN (0, 1, 2, 3)"""

INDEXED_CITY_LINES_SQL = """
SELECT (row_number() OVER () - 1)::BIGINT AS row_id, value FROM city_lines
"""

CITY_LINE_REJECTS_SQL = r"""
WITH lines AS (SELECT 'city_lines' AS file, value FROM city_lines
               UNION ALL SELECT 'labeled_city_lines', value FROM labeled_city_lines),
tok AS (SELECT file, value, string_split(regexp_replace(regexp_replace(value, '\r$', ''), ' +$', ''), ' ') AS t
        FROM lines),
chk AS (
  SELECT file, value, t,
    len(t) = 6 AND list_bool_and(list_transform(t[2:],
      lambda x: regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) AS shape_ok
  FROM tok),
fin AS (
  SELECT *, shape_ok AND list_bool_and(list_transform(t[2:], lambda x: coalesce(isfinite(TRY_CAST(x AS DOUBLE)), false))) AS nums_ok
  FROM chk)
SELECT file, value,
  CASE WHEN starts_with(value, '#') THEN 'comment'
       WHEN regexp_replace(value, '[\r ]+$', '') = '' THEN 'empty'
       WHEN NOT coalesce(nums_ok, false) THEN 'bad_tokens'
       WHEN file = 'labeled_city_lines' AND TRY_CAST(t[2] AS DOUBLE) NOT IN (0, 1, 2, 3) THEN 'bad_label' END AS reason
FROM fin
WHERE starts_with(value, '#') OR regexp_replace(value, '[\r ]+$', '') = '' OR NOT coalesce(nums_ok, false)
   OR (file = 'labeled_city_lines' AND TRY_CAST(t[2] AS DOUBLE) NOT IN (0, 1, 2, 3))
"""
