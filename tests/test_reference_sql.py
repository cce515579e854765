"""Spark queries against their reference SQL, run in DuckDB over the same Parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from tracklang.operators import corpus_sql, profiling_sql, submissions_sql
from tracklang.plans import jobs

TABLES = ("es_tracks", "hi_tracks", "track_submissions", "language_aliases", "metadata_uploads", "language_reviews")

CASES = [
    ("tag_language", jobs.tag_language_job, corpus_sql.TAG_LANGUAGE_SQL),
    ("union_sources", jobs.union_sources_job, corpus_sql.UNION_SOURCES_SQL),
    ("dedup_rows", jobs.dedup_rows, corpus_sql.DEDUP_ROWS_SQL),
    ("drop_nulls", jobs.drop_nulls, corpus_sql.DROP_NULLS_SQL),
    ("drop_placeholder_titles", jobs.drop_placeholder_titles, corpus_sql.DROP_PLACEHOLDER_TITLES_SQL),
    ("drop_intro_titles", jobs.drop_intro_titles, corpus_sql.DROP_INTRO_TITLES_SQL),
    ("filter_by_language", jobs.filter_by_language, corpus_sql.FILTER_BY_LANGUAGE_SQL),
    ("encode_label", jobs.encode_label, corpus_sql.ENCODE_LABEL_SQL),
    ("row_counts", jobs.row_counts, profiling_sql.ROW_COUNTS_SQL),
    ("null_counts", jobs.null_counts, profiling_sql.NULL_COUNTS_SQL),
    ("duplicate_count", jobs.duplicate_count, profiling_sql.DUPLICATE_COUNT_SQL),
    ("describe_text", jobs.describe_text, profiling_sql.DESCRIBE_TEXT_SQL),
    ("profile_sources", jobs.profile_sources, profiling_sql.PROFILE_SOURCES_SQL),
    ("value_counts", jobs.value_counts, profiling_sql.VALUE_COUNTS_SQL),
    ("duplicate_tracks_across_languages", jobs.duplicate_tracks_across_languages, profiling_sql.DUPLICATE_TRACKS_ACROSS_LANGUAGES_SQL),
    ("current_submissions", jobs.current_submissions, submissions_sql.CURRENT_SUBMISSIONS_SQL),
    ("normalize_declared_language", jobs.normalize_declared_language, submissions_sql.NORMALIZE_DECLARED_LANGUAGE_SQL),
    ("late_submissions", jobs.late_submissions, submissions_sql.LATE_SUBMISSIONS_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in row) for row in rel.fetchall()]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    cols, want = _duck(data_dir, sql)
    df = job(spark, data_dir)
    got = [tuple(_norm(v) for v in row) for row in df.select(*cols).collect()]
    assert Counter(got) == Counter(want)
