"""Check SQL (DuckDB dialect) for the word jobs."""

# Tokens of each dropped line: one trailing CR removed, split on commas,
# trailing empty tokens dropped (an empty line gives one empty token).
TOKENS_CTE = r"""
WITH l AS (SELECT path, line_no, regexp_replace(line, chr(13) || '$', '') AS s FROM word_drops),
t AS (
  SELECT path, line_no, CASE WHEN s = '' THEN [''] WHEN regexp_replace(s, ',+$', '') = '' THEN []::VARCHAR[]
                            ELSE string_split(regexp_replace(s, ',+$', ''), ',') END AS toks
  FROM l
),
tokens AS (SELECT path, line_no, unnest(toks) AS word, generate_subscripts(toks, 1) AS pos FROM t)
"""

EXPLODE_TOKENS_SQL = TOKENS_CTE + "SELECT path, line_no, CAST(pos AS INTEGER) AS pos, word AS token FROM tokens"

WORD_COUNT_PER_BATCH_SQL = TOKENS_CTE + "SELECT path, word, count(*) AS count FROM tokens GROUP BY 1, 2"

WORD_COUNT_SQL_BY_BATCH_SQL = TOKENS_CTE + """,
files AS (SELECT path, max(modified) AS modified FROM word_drops GROUP BY 1)
SELECT path, word, count(*) AS num,
       (sum(count(*)) OVER (PARTITION BY word ORDER BY modified, path COLLATE "C"))::BIGINT AS cnt
FROM tokens JOIN files USING (path) GROUP BY modified, path, word
"""

WORD_COUNT_BATCH_FILES_SQL = TOKENS_CTE + """
SELECT path, '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS text FROM tokens GROUP BY path, word
"""

WORD_TOTALS_SQL = TOKENS_CTE + "SELECT word, count(*) AS num FROM tokens GROUP BY 1"

WORD_COUNTS_APPEND_SQL = TOKENS_CTE + "SELECT path, word, count(*) AS num FROM tokens GROUP BY 1, 2"

WORD_COUNTS_TO_TOPIC_SQL = TOKENS_CTE + "SELECT word AS key, count(*) AS count FROM tokens GROUP BY 1"

WORD_STREAM_JSON_SQL = TOKENS_CTE + "SELECT word, 'seen' AS value FROM tokens"

WORD_STATE_SQL = TOKENS_CTE + "SELECT word, count(*) AS total FROM tokens GROUP BY 1"

WORD_COUNT_SQL_SQL = TOKENS_CTE + "SELECT word, count(*) AS cnt FROM tokens GROUP BY 1"

SPACE_WORD_TOTALS_SQL = r"""
WITH l AS (SELECT regexp_replace(line, chr(13) || '$', '') AS s FROM word_drops),
t AS (SELECT CASE WHEN s = '' THEN [''] WHEN regexp_replace(s, ' +$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(s, ' +$', ''), ' ') END AS toks FROM l)
SELECT value, count(*) AS count FROM (SELECT unnest(toks) AS value FROM t) GROUP BY 1
"""

CHAR_FREQUENCY_SQL = r"""
SELECT ch, count(*) AS count FROM (
  SELECT unnest(regexp_extract_all(regexp_replace(line, chr(13) || '$', ''), '(?s).')) AS ch FROM word_drops
) GROUP BY 1
"""

BATCH_RECORD_COUNTS_SQL = TOKENS_CTE + """
SELECT r.path, r.records, COALESCE(w.words, 0) AS words
FROM (SELECT path, count(*) AS records FROM word_drops GROUP BY 1) r
LEFT JOIN (SELECT path, count(DISTINCT word) AS words FROM tokens GROUP BY 1) w USING (path)
"""

# Timed words: ``yyyy-MM-dd HH:mm:ss,word`` lines with at least two tokens.
TIMED_FIELDS_CTE = r"""
WITH t AS (
  SELECT path, line_no, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                            ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS toks
  FROM timed_words
),
fields AS (
  SELECT path, line_no, try_strptime(toks[1], '%Y-%m-%d %H:%M:%S') AS time, toks[2] AS word
  FROM t WHERE len(toks) >= 2 AND regexp_full_match(toks[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
"""

TIMED_WORD_FIELDS_SQL = TIMED_FIELDS_CTE + "SELECT path, line_no, time, word FROM fields WHERE time IS NOT NULL"

EVENT_TIME_WINDOW_COUNTS_SQL = TIMED_FIELDS_CTE + """
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, word, count(*) AS count FROM (
  SELECT time_bucket(INTERVAL 5 MINUTE, time) AS ws, word FROM fields WHERE time IS NOT NULL
  UNION ALL
  SELECT time_bucket(INTERVAL 5 MINUTE, time) - INTERVAL 5 MINUTE, word FROM fields WHERE time IS NOT NULL
) GROUP BY 1, 3
"""
