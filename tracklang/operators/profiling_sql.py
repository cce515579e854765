"""Reference SQL (DuckDB dialect) for the corpus profiles, over views named after the tables."""

from tracklang.operators.corpus_sql import CORPUS

ROW_COUNTS_SQL = f"""
SELECT language, CAST(count(*) AS BIGINT) AS n FROM ({CORPUS}) c GROUP BY ROLLUP (language)
"""

NULL_COUNTS_SQL = f"""
UNPIVOT (
  SELECT CAST(count_if(row_id IS NULL) AS BIGINT) AS row_id,
         CAST(count_if(artist_name IS NULL) AS BIGINT) AS artist_name,
         CAST(count_if(release_name IS NULL) AS BIGINT) AS release_name,
         CAST(count_if(song_name IS NULL) AS BIGINT) AS song_name,
         CAST(count_if(language IS NULL) AS BIGINT) AS language
  FROM ({CORPUS}) c
) ON row_id, artist_name, release_name, song_name, language INTO NAME column_name VALUE n_null
"""

DUPLICATE_COUNT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT artist_name, release_name, song_name, language FROM ({CORPUS}) d) x) AS BIGINT) AS n_distinct,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT artist_name, release_name, song_name, language FROM ({CORPUS}) d) y) AS BIGINT) AS n_duplicates
FROM ({CORPUS}) c
"""

DESCRIBE_TEXT_SQL = f"""
WITH v AS (
  SELECT 'artist_name' AS column_name, artist_name AS value FROM ({CORPUS}) c
  UNION ALL SELECT 'release_name', release_name FROM ({CORPUS}) c
  UNION ALL SELECT 'song_name', song_name FROM ({CORPUS}) c
  UNION ALL SELECT 'language', language FROM ({CORPUS}) c
), counts AS (
  SELECT column_name, value, count(*) AS cnt FROM v WHERE value IS NOT NULL GROUP BY ALL
)
SELECT column_name, CAST(sum(cnt) AS BIGINT) AS count, CAST(count(*) AS BIGINT) AS unique,
       arg_min(value, (-cnt, value)) AS top, CAST(max(cnt) AS BIGINT) AS freq
FROM counts GROUP BY column_name
"""

PROFILE_SOURCES_SQL = """
WITH src AS (
  SELECT 'es_tracks' AS source, artist_name, release_name, song_name FROM es_tracks
  UNION ALL SELECT 'hi_tracks', artist_name, release_name, song_name FROM hi_tracks
), v AS (
  SELECT source, 'artist_name' AS column_name, artist_name AS value FROM src
  UNION ALL SELECT source, 'release_name', release_name FROM src
  UNION ALL SELECT source, 'song_name', song_name FROM src
), stats AS (
  SELECT source, column_name, count(*) AS n_rows, count_if(value IS NULL) AS n_null,
         count(DISTINCT value) AS n_unique FROM v GROUP BY ALL
), tops AS (
  SELECT source, column_name, arg_min(value, (-cnt, value)) AS top, max(cnt) AS freq
  FROM (SELECT source, column_name, value, count(*) AS cnt FROM v WHERE value IS NOT NULL GROUP BY ALL) GROUP BY ALL
), dups AS (
  SELECT source, sum(cnt - 1) AS n_duplicate_rows
  FROM (SELECT source, artist_name, release_name, song_name, count(*) AS cnt FROM src GROUP BY ALL) GROUP BY source
)
SELECT s.source, s.column_name, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_null AS BIGINT) AS n_null,
       CAST(n_unique AS BIGINT) AS n_unique, t.top, CAST(coalesce(t.freq, 0) AS BIGINT) AS freq,
       CAST(d.n_duplicate_rows AS BIGINT) AS n_duplicate_rows
FROM stats s LEFT JOIN tops t USING (source, column_name) JOIN dups d USING (source)
"""

VALUE_COUNTS_SQL = f"""
SELECT song_name AS value, CAST(count(*) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, song_name) AS INTEGER) AS rank
FROM ({CORPUS}) c WHERE song_name IS NOT NULL GROUP BY song_name
"""

DUPLICATE_TRACKS_ACROSS_LANGUAGES_SQL = f"""
WITH d AS (
  SELECT min(row_id) AS row_id, artist_name, release_name, song_name, language
  FROM ({CORPUS}) c GROUP BY artist_name, release_name, song_name, language
)
SELECT artist_name, release_name, song_name,
       min(row_id) FILTER (WHERE language = 'Spanish') AS spanish_row_id,
       min(row_id) FILTER (WHERE language = 'Hindi') AS hindi_row_id
FROM d GROUP BY artist_name, release_name, song_name
HAVING spanish_row_id IS NOT NULL AND hindi_row_id IS NOT NULL
"""
