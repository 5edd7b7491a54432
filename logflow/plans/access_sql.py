"""Check SQL (DuckDB dialect) for the access-log jobs, used by the tests
to check the Spark jobs on the stored tables. Each constant is named for what
it computes; the shared common-table expressions come first."""

# Every log position once, parsed: trimmed fields and typed columns.
PARSED_POSITIONS_CTE = r"""
WITH pos AS (
  SELECT DISTINCT ON (topic, partition_id, msg_offset) topic, partition_id, msg_offset, log_time, msg_key, msg_value
  FROM access_messages
),
raw AS (
  SELECT topic, partition_id, msg_offset, log_time, msg_value,
         CASE WHEN msg_value IS NOT NULL THEN string_split(decode(msg_value), chr(9)) END AS f
  FROM pos
),
fields AS (
  SELECT topic, partition_id, msg_offset, log_time, msg_value, len(f) >= 9 AS enough,
         trim(f[1], ' ' || chr(9) || chr(13) || chr(10)) AS s_start,
         trim(f[2], ' ' || chr(9) || chr(13) || chr(10)) AS s_duration,
         trim(f[3], ' ' || chr(9) || chr(13) || chr(10)) AS s_ip,
         trim(f[4], ' ' || chr(9) || chr(13) || chr(10)) AS s_category,
         trim(f[5], ' ' || chr(9) || chr(13) || chr(10)) AS s_article,
         trim(f[6], ' ' || chr(9) || chr(13) || chr(10)) AS s_user,
         trim(f[7], ' ' || chr(9) || chr(13) || chr(10)) AS s_traffic,
         trim(f[8], ' ' || chr(9) || chr(13) || chr(10)) AS s_version,
         trim(f[9], ' ' || chr(9) || chr(13) || chr(10)) AS s_os
  FROM raw
),
parsed AS (
  SELECT topic, partition_id, msg_offset, log_time,
    CASE WHEN enough AND regexp_full_match(s_start, '[+-]?[0-9]+') THEN TRY_CAST(s_start AS BIGINT) END AS start_ms,
    CASE WHEN enough AND regexp_full_match(s_duration, '[+-]?[0-9]+') THEN TRY_CAST(s_duration AS BIGINT) END AS duration_ms,
    CASE WHEN enough THEN s_ip END AS ip,
    CASE WHEN enough AND regexp_full_match(s_category, '[+-]?[0-9]+') THEN TRY_CAST(s_category AS BIGINT) END AS category,
    CASE WHEN enough THEN s_article END AS article_id,
    CASE WHEN enough THEN s_user END AS user_name,
    CASE WHEN enough AND regexp_full_match(s_traffic, '[+-]?[0-9]+') THEN TRY_CAST(s_traffic AS BIGINT) END AS traffic,
    CASE WHEN enough THEN s_version END AS version,
    CASE WHEN enough THEN s_os END AS os,
    msg_value IS NULL AS is_null, enough
  FROM fields
),
checked AS (
  SELECT *, make_timestamp(start_ms * 1000) AS ts,
    CASE WHEN is_null THEN 'null_value'
         WHEN NOT enough THEN 'too_few_fields'
         WHEN start_ms IS NULL THEN 'bad_start'
         WHEN duration_ms IS NULL THEN 'bad_duration'
         WHEN user_name = '' THEN 'empty_user' END AS error
  FROM parsed
),
valid AS (SELECT * FROM checked WHERE error IS NULL)
"""

# Valid positions with the province of their address block ('' when none).
VALID_WITH_PROVINCE_CTE = PARSED_POSITIONS_CTE + r""",
octets AS (
  SELECT *, string_split(ip, '.') AS o FROM valid
),
numbered AS (
  SELECT *, CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')
                  AND CAST(o[1] AS BIGINT) <= 255 AND CAST(o[2] AS BIGINT) <= 255
                  AND CAST(o[3] AS BIGINT) <= 255 AND CAST(o[4] AS BIGINT) <= 255
             THEN CAST(o[1] AS BIGINT) * 16777216 + CAST(o[2] AS BIGINT) * 65536 + CAST(o[3] AS BIGINT) * 256 + CAST(o[4] AS BIGINT) END AS ipnum
  FROM octets
),
vp AS (
  SELECT n.*, COALESCE(CASE WHEN len(string_split(b.region_info, '|')) = 5 THEN string_split(b.region_info, '|')[3] ELSE '' END, '') AS province
  FROM numbered n LEFT JOIN ip_blocks b ON n.ipnum BETWEEN b.start_ip AND b.end_ip
)
"""

ACCESS_PARSE_QUARANTINE_SQL = PARSED_POSITIONS_CTE + """
SELECT topic, partition_id, msg_offset, start_ms, ts, duration_ms, ip, category, article_id, user_name,
       traffic, version, os, error
FROM checked
"""

USAGE_COUNTERS_SQL = PARSED_POSITIONS_CTE + """
SELECT 'hour' AS grain, strftime(ts, '%Y-%m-%d-%H') AS period, user_name, CAST(sum(duration_ms) AS BIGINT) AS duration_ms
FROM valid GROUP BY 2, 3
UNION ALL
SELECT 'day', strftime(ts, '%Y%m%d'), user_name, CAST(sum(duration_ms) AS BIGINT) FROM valid GROUP BY 2, 3
"""

PROVINCE_COUNTS_SQL = VALID_WITH_PROVINCE_CTE + """
SELECT strftime(ts, '%Y-%m-%d') AS day, province, count(*) AS hits FROM vp GROUP BY 1, 2
"""

PROVINCE_COUNTS_BY_BATCH_SQL = VALID_WITH_PROVINCE_CTE + """
SELECT strftime(log_time AT TIME ZONE 'UTC', '%Y-%m-%d-%H') AS batch_hour, strftime(ts, '%Y-%m-%d') AS day, province,
       sum(count(*)) OVER (PARTITION BY day, province ORDER BY batch_hour)::BIGINT AS hits
FROM vp GROUP BY 1, 2, 3
"""

USAGE_STORE_INCREMENT_SQL = PARSED_POSITIONS_CTE + """,
sums AS (
  SELECT 'access-log-hour' AS table_name, strftime(ts, '%Y-%m-%d-%H') || '-' || user_name AS row_key, sum(duration_ms) AS n, max(log_time) AS latest
  FROM valid GROUP BY 1, 2
  UNION ALL
  SELECT 'access-log-day', strftime(ts, '%Y%m%d') || '-' || user_name, sum(duration_ms), max(log_time) FROM valid GROUP BY 1, 2
),
cells AS (
  SELECT *, family = 'feature' AND qualifier = 'time' AS counter,
         CASE WHEN octet_length(cell_value) = 8 THEN ('0x' || hex(cell_value))::HUGEINT END AS u
  FROM usage_cells
),
totals AS (
  SELECT c.*, s.latest, n + CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS total
  FROM cells c LEFT JOIN sums s ON counter AND s.table_name = c.table_name AND s.row_key = c.row_key
),
absent AS (
  SELECT * FROM sums s WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE counter AND s.table_name = c.table_name AND s.row_key = c.row_key)
)
SELECT table_name, row_key, family, qualifier,
       CASE WHEN total IS NULL THEN cell_value ELSE unhex(printf('%016X', total::BIGINT)) END AS cell_value,
       CASE WHEN total IS NULL THEN cell_ts ELSE latest END AS cell_ts
FROM totals
UNION ALL
SELECT table_name, row_key, 'feature', 'time', unhex(printf('%016X', n::BIGINT)), latest FROM absent
"""

PROVINCE_LAST_SEEN_SQL = VALID_WITH_PROVINCE_CTE + """
SELECT strftime(ts, '%Y-%m-%d') AS day, province, make_timestamp(max(start_ms) * 1000) AS last_seen FROM vp GROUP BY 1, 2
"""

PROVINCE_REPORT_SQL = VALID_WITH_PROVINCE_CTE + """
SELECT '2026-11-15' AS day, province, count(*) AS nums FROM vp
WHERE strftime(ts, '%Y-%m-%d') = '2026-11-15' GROUP BY province
"""

TOP_PROVINCES_SQL = VALID_WITH_PROVINCE_CTE + """,
counts AS (SELECT strftime(ts, '%Y-%m-%d') AS day, province, count(*) AS hits FROM vp GROUP BY 1, 2),
ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, province COLLATE "C" ASC) AS INTEGER) AS rank, province, hits FROM counts)
SELECT * FROM ranked WHERE rank <= 7
"""

TOP_PROVINCES_PAYLOAD_SQL = VALID_WITH_PROVINCE_CTE + """,
counts AS (SELECT province, count(*) AS hits FROM vp WHERE strftime(ts, '%Y-%m-%d') = '2026-11-15' GROUP BY 1),
ranked AS (SELECT province, hits, row_number() OVER (ORDER BY hits DESC, province COLLATE "C" ASC) AS rank FROM counts)
SELECT COALESCE(list('2026-11-15' ORDER BY rank), []) AS days,
       COALESCE(list(province ORDER BY rank), []) AS provinces,
       COALESCE(list(hits ORDER BY rank), []) AS nums
FROM ranked WHERE rank <= 7
"""

TRAFFIC_BY_PROVINCE_DAY_SQL = VALID_WITH_PROVINCE_CTE + """
SELECT strftime(ts, '%Y-%m-%d') AS day, province, count(*) AS hits, CAST(sum(traffic) AS BIGINT) AS traffic FROM vp GROUP BY 1, 2
"""

TOP_USERS_BY_DAY_SQL = PARSED_POSITIONS_CTE + """,
sums AS (SELECT strftime(ts, '%Y-%m-%d') AS day, user_name, CAST(sum(duration_ms) AS BIGINT) AS duration_ms FROM valid GROUP BY 1, 2),
ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY duration_ms DESC, user_name COLLATE "C" ASC) AS INTEGER) AS rank, user_name, duration_ms FROM sums)
SELECT * FROM ranked WHERE rank <= 10
"""

TOP_ARTICLES_BY_DAY_SQL = PARSED_POSITIONS_CTE + """,
hits AS (SELECT strftime(ts, '%Y-%m-%d') AS day, article_id, count(*) AS hits FROM valid WHERE article_id <> '' GROUP BY 1, 2),
ranked AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY hits DESC, article_id COLLATE "C" ASC) AS INTEGER) AS rank, article_id, hits FROM hits)
SELECT * FROM ranked WHERE rank <= 10
"""

CLIENT_MIX_BY_DAY_SQL = PARSED_POSITIONS_CTE + """
SELECT strftime(ts, '%Y-%m-%d') AS day, os, version, count(*) AS hits FROM valid GROUP BY 1, 2, 3
"""

HOURLY_ACTIVE_USERS_SQL = PARSED_POSITIONS_CTE + """
SELECT strftime(ts, '%Y-%m-%d-%H') AS hour, count(DISTINCT user_name) AS users, count(*) AS hits FROM valid GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = PARSED_POSITIONS_CTE + """
SELECT strftime(ts, '%Y-%m-%d-%H') AS hour, count(*) AS messages,
       count(*) FILTER (WHERE epoch_ms(log_time) - start_ms > 600000) AS late,
       max(epoch_ms(log_time) - start_ms) AS max_delay_ms
FROM valid GROUP BY 1
"""

RESENT_LINE_REPORT_SQL = """
WITH pos AS (
  SELECT DISTINCT ON (topic, partition_id, msg_offset) topic, partition_id, msg_offset, log_time, msg_value
  FROM access_messages WHERE msg_value IS NOT NULL AND octet_length(msg_value) > 0
)
SELECT topic, decode(msg_value) AS line, count(*) AS copies, min(log_time) AS first_log_time, max(log_time) AS last_log_time
FROM pos GROUP BY topic, msg_value HAVING count(*) > 1
"""

IP_BLOCK_VALIDATION_SQL = """
SELECT start_ip, end_ip, 'bad_bounds' AS issue FROM ip_blocks
WHERE start_ip > end_ip OR start_ip < 0 OR end_ip < 0 OR start_ip > 4294967295 OR end_ip > 4294967295
UNION
SELECT a.start_ip, a.end_ip, 'overlap' FROM ip_blocks a JOIN ip_blocks b
  ON a.start_ip <= b.end_ip AND b.start_ip <= a.end_ip AND a.start_ip <= a.end_ip AND b.start_ip <= b.end_ip
 AND (a.start_ip <> b.start_ip OR a.end_ip <> b.end_ip OR a.region_info <> b.region_info)
UNION
SELECT start_ip, end_ip, 'bad_region' FROM ip_blocks WHERE len(string_split(region_info, '|')) <> 5
"""

BLOCKED_USER_FILTER_SQL = PARSED_POSITIONS_CTE + """
SELECT topic, partition_id, msg_offset, user_name FROM valid WHERE user_name <> 'u0000007'
"""

TAG_AND_ROUTE_LINES_SQL = """
SELECT DISTINCT topic, partition_id, msg_offset,
       CASE WHEN contains(COALESCE(decode(msg_value), ''), 'iOS') THEN 'tagged' ELSE 'other' END AS route
FROM access_messages
"""

MESSAGE_HEADERS_EXPLODE_SQL = """
WITH pos AS (
  SELECT DISTINCT ON (topic, partition_id, msg_offset) topic, partition_id, msg_offset, msg_key, msg_value FROM access_messages
)
SELECT topic, partition_id, msg_offset, 'topic' AS header, topic AS value FROM pos
UNION ALL
SELECT topic, partition_id, msg_offset, 'collector', decode(msg_key) FROM pos WHERE msg_key IS NOT NULL
UNION ALL
SELECT topic, partition_id, msg_offset, 'type',
       CASE WHEN contains(COALESCE(decode(msg_value), ''), 'iOS') THEN 'tagged' ELSE 'other' END FROM pos
"""

LOG_LANDING_BY_DAY_SQL = """
SELECT DISTINCT strftime(log_time AT TIME ZONE 'UTC', '%Y-%m-%d') AS landing_day, topic, partition_id, msg_offset, decode(msg_value) AS line
FROM access_messages WHERE msg_value IS NOT NULL
"""

BLOCKLIST_STREAM_FILTER_SQL = """
WITH pos AS (
  SELECT DISTINCT ON (topic, partition_id, msg_offset) topic, partition_id, msg_offset, decode(msg_value) AS line FROM access_messages
)
SELECT topic, partition_id, msg_offset, line FROM pos
WHERE line IS NULL OR len(string_split(line, chr(9))) < 6
   OR trim(string_split(line, chr(9))[6], ' ' || chr(9) || chr(13) || chr(10)) <> 'u0000007'
"""

USER_SESSIONS_SQL = PARSED_POSITIONS_CTE + r""",
starts AS (
  SELECT user_name, start_ms, duration_ms,
         CASE WHEN start_ms - lag(start_ms) OVER w < 1800000 THEN 0 ELSE 1 END AS fresh
  FROM valid WINDOW w AS (PARTITION BY user_name ORDER BY start_ms)
),
numbered_visits AS (
  SELECT *, sum(fresh) OVER (PARTITION BY user_name ORDER BY start_ms RANGE UNBOUNDED PRECEDING) AS visit FROM starts
)
SELECT user_name, make_timestamp(min(start_ms) * 1000) AS session_start, make_timestamp(max(start_ms) * 1000) AS session_end,
       count(*) AS requests, sum(duration_ms)::BIGINT AS duration_ms
FROM numbered_visits GROUP BY user_name, visit
"""

USER_RETENTION_SQL = PARSED_POSITIONS_CTE + r""",
days AS (SELECT DISTINCT user_name, make_timestamp(start_ms * 1000)::DATE AS day FROM valid),
firsts AS (SELECT user_name, min(day) AS first_day FROM days GROUP BY 1)
SELECT strftime(first_day, '%Y-%m-%d') AS first_day, date_diff('day', first_day, day)::INT AS days_later, count(*) AS users
FROM days JOIN firsts USING (user_name) GROUP BY 1, 2
"""

USER_STREAKS_SQL = PARSED_POSITIONS_CTE + r""",
days AS (SELECT DISTINCT user_name, make_timestamp(start_ms * 1000)::DATE AS day FROM valid),
numbered AS (SELECT *, day - row_number() OVER (PARTITION BY user_name ORDER BY day)::INT AS run FROM days),
runs AS (SELECT user_name, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS n FROM numbered GROUP BY user_name, run),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_name ORDER BY n DESC, first_day) AS by_length,
         row_number() OVER (PARTITION BY user_name ORDER BY last_day DESC) AS by_time
  FROM runs
)
SELECT a.user_name, a.n AS longest_days, strftime(a.first_day, '%Y-%m-%d') AS longest_start,
       b.n AS latest_days, strftime(b.last_day, '%Y-%m-%d') AS last_day
FROM ranked a JOIN ranked b USING (user_name) WHERE a.by_length = 1 AND b.by_time = 1
"""

USAGE_COUNTER_ROLLUP_SQL = PARSED_POSITIONS_CTE + r"""
SELECT CASE WHEN log_time < TIMESTAMP '2026-11-20' THEN 'merged' ELSE strftime(log_time, '%Y-%m-%d') END AS segment,
       strftime(ts, '%Y-%m-%d-%H') AS hour, user_name, sum(duration_ms)::BIGINT AS duration_ms
FROM valid GROUP BY 1, 2, 3
"""
