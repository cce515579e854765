"""Reference SQL (DuckDB dialect) for the corpus row operators, over views named after the tables.

Each constant states what its operator returns; tests run it in DuckDB and
compare with the Spark result.
"""

# The labelled corpus: both sources tagged with their language.
CORPUS = """
SELECT row_id, artist_name, release_name, song_name, 'Spanish' AS language FROM es_tracks
UNION ALL
SELECT row_id, artist_name, release_name, song_name, 'Hindi' AS language FROM hi_tracks
"""

# Missing-value tokens read as null.
MISSING = "('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '1.#IND', '1.#QNAN')"

TAG_LANGUAGE_SQL = CORPUS
UNION_SOURCES_SQL = CORPUS

DEDUP_ROWS_SQL = f"""
SELECT min(row_id) AS row_id, artist_name, release_name, song_name, language
FROM ({CORPUS}) c GROUP BY artist_name, release_name, song_name, language
"""

DROP_NULLS_SQL = f"""
SELECT * FROM ({CORPUS}) c
WHERE artist_name IS NOT NULL AND artist_name NOT IN {MISSING}
  AND release_name IS NOT NULL AND release_name NOT IN {MISSING}
  AND song_name IS NOT NULL AND song_name NOT IN {MISSING}
"""

DROP_PLACEHOLDER_TITLES_SQL = f"""
SELECT * FROM ({CORPUS}) c WHERE song_name IS NULL OR song_name NOT IN ('Title Error', 'TITLE_ERROR')
"""

DROP_INTRO_TITLES_SQL = f"""
SELECT * FROM ({CORPUS}) c WHERE song_name IS NULL OR NOT starts_with(song_name, 'Intro')
"""

FILTER_BY_LANGUAGE_SQL = f"""
SELECT * FROM ({CORPUS}) c WHERE lower(language) = 'spanish'
"""

ENCODE_LABEL_SQL = f"""
SELECT row_id, language, CAST(CASE WHEN lower(language) = 'spanish' THEN 1 ELSE 0 END AS BIGINT) AS label FROM ({CORPUS}) c
"""
