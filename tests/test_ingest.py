"""Loading uploads once, and updating the current submissions by parts.  All uploads and submissions are made up for the tests."""

import csv
import io
from datetime import datetime

import pytest

from tracklang.plans import jobs
from tracklang.settings import MISSING_TOKENS

HEADER = "artist_name,release_name,song_name\n"
UPLOADS = [
    (1, " ES ", HEADER + "Ana,Luna,Sol\nonly,two\n"),
    (2, "klingon", HEADER + "Ravi,Safar,NA\n"),
    (3, "es", HEADER + "just one\n"),
    (4, None, HEADER),
]
LANDED = [(1, 1, "Ana", "Luna", "Sol", "Spanish"), (2, 1, "Ravi", "Safar", None, None)]


@pytest.fixture
def frames(spark):
    uploads = spark.createDataFrame(UPLOADS, "upload_id bigint, declared_language string, body string")
    return uploads, spark.createDataFrame([("es", "Spanish")], "alias string, language string")


def test_ingested_tables_equal_the_csv_module(spark, sf01):
    aliases = {r["alias"]: r["language"] for r in spark.read.parquet(f"{sf01}/language_aliases.parquet").collect()}
    want = []
    for u in spark.read.parquet(f"{sf01}/metadata_uploads.parquet").collect():
        records = [x for x in csv.reader(io.StringIO(u["body"].removeprefix("﻿"), newline="")) if x]
        language = aliases.get((u["declared_language"] or "").strip().lower())
        for no, fields in enumerate(records[1:], 1):
            if len(fields) == 3:
                want.append((u["upload_id"], no, *(None if f in MISSING_TOKENS else f for f in fields), language))
    assert sorted(map(repr, map(tuple, jobs.ingest_uploads(spark, sf01).collect()))) == sorted(map(repr, want))


def test_current_submissions_are_updated_by_parts(spark, tmp_path):
    def rows(*parts):
        full = [(r, 1, i, 7, "a", "b", title, "es", datetime(2026, 3, day), datetime(2026, 3, day)) for r, i, title, day in parts]
        return spark.createDataFrame(
            full,
            "release_id bigint, track_no int, submission_id bigint, user_id bigint, artist_name string, release_name string, "
            "song_name string, declared_language string, submitted_at timestamp, received_at timestamp",
        )

    path = str(tmp_path / "current")
    titles = lambda df: {r["release_id"]: r["song_name"] for r in df.collect()}
    assert titles(jobs.merge_current(spark, rows().limit(0), path)) == {}
    first = [(r, r, f"old {r}", 2) for r in range(200)]
    assert titles(jobs.merge_current(spark, rows(*first), path)) == {r: f"old {r}" for r in range(200)}
    for _ in range(2):
        got = titles(jobs.merge_current(spark, rows((5, 900, "new", 3), (6, 901, "late", 1), (500, 902, "added", 1)), path))
        assert got == {r: f"old {r}" for r in range(200)} | {5: "new", 500: "added"}
    files = list((tmp_path / "current" / "rows").glob("version=*/bucket=*"))
    assert len(files) <= 64 + 2 * 3
