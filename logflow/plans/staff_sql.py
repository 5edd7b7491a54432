"""Check SQL (DuckDB dialect) for the staff CSV jobs."""

STAFF_ROWS_CTE = r"""
WITH lines AS (SELECT path, line, string_split(line, ',') AS f FROM staff_lines WHERE trim(line) <> ''),
rows AS (
  SELECT TRY_CAST(regexp_extract(path, '(^|/)year=([0-9]+)(/|$)', 2) AS INTEGER) AS year,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS id,
         f[2] AS name, f[3] AS city,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS INTEGER) END AS salary
  FROM lines
)
"""

STAFF_CSV_SQL = STAFF_ROWS_CTE + "SELECT year, id, name, city, salary FROM rows"

STAFF_TOP_THREE_SQL = STAFF_ROWS_CTE + """,
d AS (SELECT DISTINCT id, name, city, salary FROM rows WHERE year = 2026 AND id IS NOT NULL AND salary IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY salary DESC, id ASC) AS INTEGER) AS rank, id, name, city, salary
FROM d ORDER BY salary DESC, id ASC LIMIT 3
"""

STAFF_SORTED_COUNTS_SQL = STAFF_ROWS_CTE + """
SELECT name, count(*) AS cnt, max(salary) AS max_salary FROM rows GROUP BY name
"""

STAFF_TOP_BY_CITY_SQL = STAFF_ROWS_CTE + """,
d AS (SELECT DISTINCT year, id, name, city, salary FROM rows WHERE id IS NOT NULL AND salary IS NOT NULL)
SELECT year, city, CAST(row_number() OVER (PARTITION BY year, city ORDER BY salary DESC, id, name NULLS FIRST) AS INTEGER) AS rank, id, name, salary
FROM d QUALIFY rank <= 3
"""
