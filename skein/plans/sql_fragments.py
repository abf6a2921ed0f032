"""DuckDB SQL fragments that restate the line parsers, for checking the queries.

Each constant is a ``WITH`` list item over the landing tables registered as
views under their own names.  The query modules build their checking SQL
from these, and the tests compare each query with its SQL on small tables.
"""

# Distinct valid pair lines: (path, offset, k, v).
PAIRS = r"""
pair_fields AS (
  SELECT DISTINCT path, "offset", line,
         string_split(regexp_replace(line, ' +$', ''), ' ') AS fs
  FROM pair_lines),
pairs AS (
  SELECT path, "offset", k, v FROM (
    SELECT path, "offset",
      CASE WHEN len(fs) >= 2 AND regexp_full_match(fs[1], '[+-]?[0-9]+')
           THEN TRY_CAST(fs[1] AS BIGINT) END AS k,
      CASE WHEN len(fs) >= 2 AND regexp_full_match(fs[2], '[+-]?[0-9]+')
           THEN TRY_CAST(fs[2] AS BIGINT) END AS v
    FROM pair_fields)
  WHERE k IS NOT NULL AND v IS NOT NULL)
"""

# Distinct valid rectangle lines: (path, offset, length, width, area, bucket).
RECTS = r"""
rect_fields AS (
  SELECT DISTINCT path, "offset", line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fs
  FROM rect_lines),
rects AS (
  SELECT path, "offset", length, width,
         CAST(length AS BIGINT) * width AS area,
         CASE WHEN length = width THEN 0 ELSE 1 END AS bucket
  FROM (
    SELECT path, "offset",
      CASE WHEN len(fs) >= 2 AND regexp_full_match(fs[1], '[+-]?[0-9]+')
           THEN TRY_CAST(fs[1] AS INTEGER) END AS length,
      CASE WHEN len(fs) >= 2 AND regexp_full_match(fs[2], '[+-]?[0-9]+')
           THEN TRY_CAST(fs[2] AS INTEGER) END AS width
    FROM rect_fields)
  WHERE length IS NOT NULL AND width IS NOT NULL)
"""

# Distinct valid friendship lines: (path, offset, src, dst).
FRIENDS = r"""
friend_fields AS (
  SELECT DISTINCT path, "offset", line,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fs
  FROM friend_lines),
friends AS (
  SELECT path, "offset", fs[1] AS src, fs[2] AS dst FROM friend_fields WHERE len(fs) >= 2),
adj AS (
  SELECT DISTINCT src AS person, dst AS friend FROM friends
  UNION SELECT DISTINCT dst, src FROM friends)
"""

# Distinct valid readings: (path, offset, ts, year, temp_c, line, landed_at).
READINGS = r"""
reading_fields AS (
  SELECT DISTINCT path, "offset", line, landed_at,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS fs
  FROM reading_lines),
reading_parts AS (
  SELECT path, "offset", line, landed_at,
    regexp_extract(fs[1],
      '^ *([0-9]{1,4})-([0-9]{1,4})-([0-9]{1,4}) +([0-9]{1,4}):([0-9]{1,4}):([0-9]{1,4})',
      ['y', 'mo', 'd', 'h', 'mi', 's']) AS p,
    CASE WHEN position('℃' IN fs[2]) > 0 THEN split_part(fs[2], '℃', 1) END AS t
  FROM reading_fields WHERE len(fs) = 2),
reading_all AS (
  SELECT path, "offset", line, landed_at,
    CASE WHEN p.y <> '' THEN
      make_timestamp(CAST(p.y AS BIGINT), 1, 1, 0, 0, 0)
        + to_months(CAST(p.mo AS INTEGER) - 1) + to_days(CAST(p.d AS INTEGER) - 1)
        + to_hours(CAST(p.h AS BIGINT)) + to_minutes(CAST(p.mi AS BIGINT))
        + to_seconds(CAST(p.s AS BIGINT)) END AS ts,
    CASE WHEN regexp_full_match(t, '[+-]?[0-9]+') THEN TRY_CAST(t AS INTEGER) END AS temp_c
  FROM reading_parts),
readings AS (
  SELECT path, "offset", ts, CAST(year(ts) AS INTEGER) AS year, temp_c, line, landed_at
  FROM reading_all WHERE ts IS NOT NULL AND temp_c IS NOT NULL)
"""

# Tokens of the distinct text lines: (path, offset, token_no, word).
TOKENS = r"""
text_distinct AS (SELECT DISTINCT path, "offset", line FROM text_lines),
token_lists AS (
  SELECT path, "offset", regexp_extract_all(line, '[^ \t\n\r\f]+') AS toks FROM text_distinct),
tokens AS (
  SELECT path, "offset", CAST(generate_subscripts(toks, 1) AS INTEGER) AS token_no,
         unnest(toks) AS word
  FROM token_lists),
word_counts AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
"""


def with_(*fragments: str) -> str:
    """Join fragments into one ``WITH`` clause."""
    return "WITH " + ",\n".join(f.strip() for f in fragments) + "\n"
