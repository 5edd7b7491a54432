"""Check SQL (DuckDB dialect) for the offset jobs."""

from logflow.plans.access_sql import PARSED_POSITIONS_CTE

OFFSET_RANGES_SQL = """
SELECT topic, partition_id, min(msg_offset) AS from_offset, max(msg_offset) + 1 AS until_offset,
       count(DISTINCT msg_offset) AS messages
FROM access_messages GROUP BY 1, 2
"""

OFFSET_RANGE_CHECK_SQL = """
WITH b AS (SELECT topic, partition_id, min(msg_offset) AS f, max(msg_offset) + 1 AS e FROM access_messages GROUP BY 1, 2)
SELECT c.topic, c.groupid, c.partitions, c.next_offset, b.f AS first_offset, b.e AS end_offset,
       CASE WHEN b.f IS NULL THEN 'unknown_partition' WHEN c.next_offset < b.f THEN 'before_start'
            WHEN c.next_offset > b.e THEN 'beyond_end' ELSE 'ok' END AS status
FROM consumer_offsets c LEFT JOIN b ON c.topic = b.topic AND c.partitions = b.partition_id
"""

UNCONSUMED_MESSAGES_SQL = """
WITH g AS (SELECT topic, partitions, max(next_offset) AS n FROM consumer_offsets WHERE groupid = 'usage-hourly' GROUP BY 1, 2)
SELECT DISTINCT m.topic, m.partition_id, m.msg_offset, m.log_time, m.msg_value
FROM access_messages m LEFT JOIN g ON m.topic = g.topic AND m.partition_id = g.partitions
WHERE g.n IS NULL OR m.msg_offset >= g.n
"""

STORE_CONSUMED_OFFSETS_SQL = """
WITH upd AS (SELECT topic, 'usage-hourly' AS groupid, partition_id AS partitions, max(msg_offset) + 1 AS next_offset
             FROM access_messages GROUP BY 1, 3)
SELECT * FROM upd
UNION ALL
SELECT DISTINCT c.topic, c.groupid, c.partitions, c.next_offset FROM consumer_offsets c
WHERE NOT EXISTS (SELECT 1 FROM upd u WHERE u.topic = c.topic AND u.groupid = c.groupid AND u.partitions = c.partitions)
"""

CONSUMER_LAG_SQL = """
WITH b AS (SELECT topic, partition_id, min(msg_offset) AS f, max(msg_offset) + 1 AS e FROM access_messages GROUP BY 1, 2),
g AS (SELECT DISTINCT groupid FROM consumer_offsets),
c AS (SELECT topic, groupid, partitions, max(next_offset) AS n FROM consumer_offsets GROUP BY 1, 2, 3)
SELECT g.groupid, b.topic, b.partition_id, b.e AS end_offset, c.n AS committed,
       greatest(0, b.e - greatest(COALESCE(c.n, b.f), b.f)) AS lag
FROM b CROSS JOIN g LEFT JOIN c ON c.topic = b.topic AND c.groupid = g.groupid AND c.partitions = b.partition_id
"""

CONSUMED_MESSAGE_COUNTS_SQL = """
WITH pos AS (SELECT DISTINCT topic, partition_id, msg_offset FROM access_messages),
s AS (SELECT DISTINCT topic, groupid, partitions, next_offset FROM consumer_offsets)
SELECT s.groupid, s.topic, s.partitions AS partition_id, count(p.msg_offset) FILTER (WHERE p.msg_offset < s.next_offset) AS consumed
FROM s JOIN pos p ON p.topic = s.topic AND p.partition_id = s.partitions
GROUP BY 1, 2, 3
"""

# User time per hour over the messages the group has not read.
OFFSET_MANAGED_USAGE_SQL = PARSED_POSITIONS_CTE.replace(
    "FROM access_messages\n)",
    """FROM access_messages m
  WHERE NOT EXISTS (SELECT 1 FROM consumer_offsets c WHERE c.groupid = 'usage-hourly' AND c.topic = m.topic
                    AND c.partitions = m.partition_id AND m.msg_offset < c.next_offset)
)""",
) + """
SELECT strftime(ts, '%Y-%m-%d-%H') AS hour, user_name, CAST(sum(duration_ms) AS BIGINT) AS duration_ms FROM valid GROUP BY 1, 2
"""

RESUME_START_POSITIONS_SQL = """
SELECT m.topic, m.partition_id, COALESCE(max(c.next_offset), -2) AS start_offset
FROM (SELECT DISTINCT topic, partition_id FROM access_messages) m
LEFT JOIN consumer_offsets c ON c.topic = m.topic AND c.partitions = m.partition_id AND c.groupid = 'usage-hourly'
GROUP BY 1, 2
"""
