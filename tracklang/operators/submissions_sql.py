"""Reference SQL (DuckDB dialect) for the submission tables, over views named after the tables."""

CURRENT_SUBMISSIONS_SQL = """
SELECT release_id, track_no, submission_id, user_id, artist_name, release_name, song_name,
       declared_language, submitted_at, received_at
FROM (SELECT DISTINCT * FROM track_submissions)
QUALIFY row_number() OVER (PARTITION BY release_id, track_no ORDER BY submitted_at DESC, submission_id DESC) = 1
"""

NORMALIZE_DECLARED_LANGUAGE_SQL = """
SELECT s.submission_id, s.declared_language AS declared_raw, a.language AS declared
FROM (SELECT DISTINCT submission_id, declared_language FROM track_submissions) s
LEFT JOIN language_aliases a
  ON a.alias = lower(regexp_replace(s.declared_language, '^[\\t\\n\\x{0b}\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x{0b}\\f\\r \\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g'))
"""

LATE_SUBMISSIONS_SQL = """
SELECT DISTINCT submission_id, release_id, track_no, submitted_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(submitted_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM track_submissions
WHERE epoch_us(received_at) - epoch_us(submitted_at) > CAST(3600000000 AS BIGINT)
"""
