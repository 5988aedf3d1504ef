"""Expected-result SQL (DuckDB dialect) for the message-log queries, over the raw tables."""

DEDUP_ACCESS_RECORDS_SQL = """
SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM access_records
"""

ALL_TOPIC_RECORDS_SQL = """
SELECT topic, "partition", "offset", "timestamp" FROM access_records
UNION ALL
SELECT topic, "partition", "offset", "timestamp" FROM score_records
"""

KAFKA_OFFSET_RANGES_SQL = """
SELECT topic, "partition", min("offset") AS from_offset, max("offset") + 1 AS until_offset,
       count(DISTINCT "offset") AS records,
       max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS gaps
FROM access_records GROUP BY 1, 2
"""

CONSUMER_LAG_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM access_records),
p AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS end_offset FROM r GROUP BY 1, 2),
c AS (SELECT p.*, coalesce(m.next_offset, p.lo) AS committed FROM p
      LEFT JOIN (SELECT DISTINCT * FROM offset_marks) m USING (topic, "partition"))
SELECT c.topic, c."partition", c.end_offset, c.committed,
       count(r."offset") AS lag, min(r."timestamp") AS oldest_unread
FROM c LEFT JOIN r ON r.topic = c.topic AND r."partition" = c."partition" AND r."offset" >= c.committed
GROUP BY 1, 2, 3, 4
"""

RESUME_FROM_OFFSETS_SQL = """
SELECT DISTINCT r.topic, r."partition", r."offset", r."timestamp", r.value
FROM access_records r LEFT JOIN (SELECT DISTINCT * FROM offset_marks) m USING (topic, "partition")
WHERE m.next_offset IS NULL OR r."offset" >= m.next_offset
"""
