"""Check SQL (DuckDB dialect) for the cell-store jobs."""

CELL_UPSERT_SQL = """
WITH puts AS (
  SELECT table_name, row_key, family, qualifier, arg_max(cell_value, edit_id) AS cell_value, arg_max(cell_ts, edit_id) AS cell_ts
  FROM cell_edits WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT * FROM puts
UNION ALL
SELECT c.table_name, c.row_key, c.family, c.qualifier, c.cell_value, c.cell_ts FROM usage_cells c
WHERE NOT EXISTS (SELECT 1 FROM puts p WHERE p.table_name = c.table_name AND p.row_key = c.row_key
                  AND p.family = c.family AND p.qualifier = c.qualifier)
"""

CELL_UPDATE_EXISTING_SQL = """
WITH puts AS (
  SELECT table_name, row_key, family, qualifier, arg_max(cell_value, edit_id) AS v, arg_max(cell_ts, edit_id) AS t
  FROM cell_edits WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL GROUP BY 1, 2, 3, 4
)
SELECT c.table_name, c.row_key, c.family, c.qualifier, COALESCE(p.v, c.cell_value) AS cell_value,
       CASE WHEN p.row_key IS NULL THEN c.cell_ts ELSE p.t END AS cell_ts
FROM usage_cells c LEFT JOIN puts p ON p.table_name = c.table_name AND p.row_key = c.row_key
 AND p.family = c.family AND p.qualifier = c.qualifier
"""

CELL_DELETE_SQL = """
SELECT c.* FROM usage_cells c
WHERE NOT EXISTS (
  SELECT 1 FROM cell_edits d WHERE d.op = 'delete' AND d.table_name = c.table_name AND d.row_key = c.row_key
    AND (d.family IS NULL OR (d.family = c.family AND (d.qualifier IS NULL OR d.qualifier = c.qualifier)))
)
"""

CELL_STORE_APPLY_EDITS_SQL = """
WITH cells AS (
  SELECT table_name, row_key, family, qualifier FROM usage_cells
  UNION
  SELECT table_name, row_key, family, qualifier FROM cell_edits WHERE op = 'put' AND family IS NOT NULL AND qualifier IS NOT NULL
),
last_event AS (
  SELECT c.table_name, c.row_key, c.family, c.qualifier, arg_max(e.op, e.edit_id) AS op,
         arg_max(e.cell_value, e.edit_id) AS v, arg_max(e.cell_ts, e.edit_id) AS t
  FROM cells c JOIN cell_edits e ON e.table_name = c.table_name AND e.row_key = c.row_key
   AND ((e.op = 'put' AND e.family = c.family AND e.qualifier = c.qualifier)
     OR (e.op = 'delete' AND (e.family IS NULL OR (e.family = c.family AND (e.qualifier IS NULL OR e.qualifier = c.qualifier)))))
  GROUP BY 1, 2, 3, 4
)
SELECT l.table_name, l.row_key, l.family, l.qualifier, l.v AS cell_value, l.t AS cell_ts FROM last_event l WHERE l.op = 'put'
UNION ALL
SELECT u.* FROM usage_cells u
WHERE NOT EXISTS (SELECT 1 FROM last_event l WHERE l.table_name = u.table_name AND l.row_key = u.row_key
                  AND l.family = u.family AND l.qualifier = u.qualifier)
"""

CELL_RANGE_SCAN_SQL = """
SELECT row_key, family, qualifier, cell_value, cell_ts FROM usage_cells
WHERE table_name = 'access-log-hour' AND row_key COLLATE "C" >= '2026-10-10' AND row_key COLLATE "C" < '2026-10-11'
"""

HOURLY_USAGE_REPORT_SQL = """
SELECT row_key, replace(substr(row_key, 1, 13), '-', '') AS hour, substr(row_key, 15) AS user_name,
       CASE WHEN octet_length(cell_value) = 8 THEN
         CAST(('0x' || hex(cell_value))::UBIGINT::BIGINT AS BIGINT) END AS num
FROM usage_cells
WHERE table_name = 'access-log-hour' AND family = 'feature' AND qualifier = 'time'
  AND regexp_full_match(row_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}[-_].+', 's')
"""

COUNTER_STORE_RECONCILE_SQL = r"""
WITH t AS (
  SELECT row_key AS k, table_name = 'access-log-hour' AS hourly, ('0x' || hex(cell_value))::HUGEINT AS u
  FROM usage_cells WHERE family = 'feature' AND qualifier = 'time' AND octet_length(cell_value) = 8
    AND CASE table_name WHEN 'access-log-hour' THEN regexp_full_match(row_key, '[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}[-_].+', 's')
                        WHEN 'access-log-day' THEN regexp_full_match(row_key, '[0-9]{8}-.+', 's') ELSE false END
),
v AS (
  SELECT hourly, CASE WHEN hourly THEN replace(k[:10], '-', '') ELSE k[:8] END AS day, CASE WHEN hourly THEN k[15:] ELSE k[10:] END AS user_name,
         CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS ms
  FROM t
)
SELECT day, user_name, (sum(ms) FILTER (hourly))::BIGINT AS hour_total, (sum(ms) FILTER (NOT hourly))::BIGINT AS day_total
FROM v GROUP BY 1, 2 HAVING hour_total IS DISTINCT FROM day_total
"""
