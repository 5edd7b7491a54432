"""Check SQL (DuckDB dialect) for the model jobs whose output is exact."""

READINGS_CTE = r"""
WITH f AS (
  SELECT path, line_no, list_transform(string_split(regexp_replace(line, '^' || chr(65279), ''), ','), lambda x: trim(x)) AS fs
  FROM train_lines
),
n AS (
  SELECT path, line_no, len(fs) AS nf,
         list_transform(fs, lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                      THEN TRY_CAST(x AS DOUBLE) END) AS v
  FROM f
),
readings AS (
  SELECT path, line_no, v[1:11] AS features, v[12] AS label FROM n
  WHERE nf = 12 AND list_count(v[1:11]) = 11 AND v[12] IN (0.0, 1.0)
)
"""

READING_FEATURE_PARSE_SQL = READINGS_CTE + "SELECT path, line_no, features, label FROM readings"

NEAREST_CENTRE_ASSIGN_SQL = READINGS_CTE + """,
d AS (
  SELECT path, line_no,
    list_sum(list_transform(list_zip(features, [122, 21.5, 97.5, -1.75, 1512.5, 7.5, 4140, 5, -50, 40, 3.5]::DOUBLE[]), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d0,
    list_sum(list_transform(list_zip(features, [158, 48.5, 142.5, 5.75, 1647.5, 28.5, 4260, 155, 130, 100, 12.5]::DOUBLE[]), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d1
  FROM readings
)
SELECT path, line_no, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster, least(d0, d1) AS distance FROM d
"""

LABEL_CLASSES_CTE = r"""
WITH v AS (
  SELECT sample_id, list_transform(string_split(onehot, ','), lambda x: CASE WHEN regexp_full_match(trim(x), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(x) AS DOUBLE) END) AS vals
  FROM score_labels
),
classes AS (
  SELECT sample_id, CAST(list_position(vals, list_max(vals)) - 1 AS INTEGER) AS cls FROM v
  WHERE len(vals) > 0 AND list_count(vals) = len(vals)
)
"""

DECODE_LABEL_CLASSES_SQL = LABEL_CLASSES_CTE + "SELECT sample_id, cls FROM classes"

FAULT_LABEL_REPORT_SQL = LABEL_CLASSES_CTE + """
SELECT cls, CASE WHEN cls = 0 THEN 'normal' ELSE 'fault type ' || cls END AS message, count(*) AS rows
FROM classes GROUP BY cls
"""

STORED_MODEL_CLASSES_CTE = """
WITH parts AS (SELECT list_transform(string_split(line, ','), lambda x: trim(x, ' ')) AS f FROM score_lines),
rows AS (
  SELECT row_number() OVER () AS r, f[1]::BIGINT AS sample_id, list_transform(f[2:], lambda x: TRY_CAST(x AS DOUBLE)) AS v
  FROM parts WHERE len(f) = 12 AND regexp_full_match(f[1], '[+-]?[0-9]+')
),
inputs AS (
  SELECT r, sample_id, unnest(range(11)) AS input, unnest(v) AS x FROM rows
  WHERE len(list_filter(v, lambda x: x IS NOT NULL AND isfinite(x))) = 11
)"""

LINEAR_CLASSES_SQL = STORED_MODEL_CLASSES_CTE + """,
w AS (SELECT * FROM model_weights WHERE model = 'linear-six'),
scores AS (
  SELECT r, sample_id, unit, sum(weight * x) + COALESCE((SELECT b.weight FROM w b WHERE b.unit = w.unit AND b.input = -1), 0) AS s
  FROM inputs JOIN w USING (input) GROUP BY 1, 2, 3
)
SELECT sample_id, arg_max(unit, (s, -unit))::INT AS cls FROM scores GROUP BY r, sample_id
"""

NEURAL_CLASSES_SQL = STORED_MODEL_CLASSES_CTE + """,
w AS (SELECT * FROM model_weights WHERE model = 'fault-net'),
hidden AS (
  SELECT r, sample_id, unit AS input,
         greatest(0, sum(weight * x) + COALESCE((SELECT b.weight FROM w b WHERE b.layer = 1 AND b.unit = w.unit AND b.input = -1), 0)) AS x
  FROM inputs JOIN w USING (input) WHERE layer = 1 GROUP BY 1, 2, 3
),
scores AS (
  SELECT r, sample_id, unit, sum(weight * x) + COALESCE((SELECT b.weight FROM w b WHERE b.layer = 2 AND b.unit = w.unit AND b.input = -1), 0) AS s
  FROM hidden JOIN w USING (input) WHERE layer = 2 GROUP BY 1, 2, 3
)
SELECT sample_id, arg_max(unit, (s, -unit))::INT AS cls FROM scores GROUP BY r, sample_id
"""
