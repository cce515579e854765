"""Small hand-built cases for the quirks of each step; the rows are made up for these tests."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tracklang.operators import bayes, corpus as C, features
from tracklang.plans import model_store
from tracklang.sources.csv_files import read_track_csv

CORPUS_SCHEMA = "row_id bigint, artist_name string, release_name string, song_name string, language string"

ROW_CASES = [
    (1, "Ana", "Luna", "Mi Amor", "Spanish"),
    (2, "Ana", "Luna", "Mi Amor", "Spanish"),
    (3, "ANA", "Luna", "Mi Amor", "Spanish"),
    (4, "Ana", "Luna", "Mi Amor", "Hindi"),
    (5, None, "Luna", "Sol", "Spanish"),
    (6, "Ravi", "Safar", "Title Error", "Hindi"),
    (7, "Ravi", "Safar", "TITLE_ERROR", "Hindi"),
    (8, "Ana", "Luna", "Introducción", "Spanish"),
    (9, "Ravi", "Safar", "intro", "Hindi"),
    (10, "Ravi", "Safar", "1999", "Hindi"),
    (11, "Ravi", "Safar", "1 2", "Hindi"),
    (12, "Ravi", "Vol. 1", "Dil Se", "Hindi"),
    (13, "NA", "Luna", "Sol", "Spanish"),
]


def test_clean_corpus_row_cases(spark):
    df = spark.createDataFrame(ROW_CASES, CORPUS_SCHEMA)
    got = {r["row_id"]: r for r in C.clean_corpus(df).collect()}
    assert sorted(got) == [1, 3, 4, 9, 11, 12]
    assert got[1]["label"] == 1 and got[4]["label"] == 0
    assert got[11]["song_name"] == " "
    assert got[12]["release_name"] == ""
    emptied = C.find_emptied_rows(C.normalize_fields(df)).collect()
    assert [r["row_id"] for r in emptied] == [10]


def test_cleaning_audit_adds_up(spark):
    df = spark.createDataFrame(ROW_CASES, CORPUS_SCHEMA)
    audit = {(r["step"], r["language"]): (r["rows_left"], r["rows_removed"]) for r in C.cleaning_audit(df).collect()}
    # Rows 5 and 13 become equal once the 'NA' token reads as null, so dedup removes one of them.
    assert audit[("raw", "Spanish")] == (6, 0)
    assert audit[("dedup", "Spanish")] == (4, 2)
    assert audit[("drop_nulls", "Spanish")] == (3, 1)
    assert audit[("drop_intro", "Spanish")] == (2, 1)
    assert audit[("drop_placeholders", "Hindi")] == (5, 2)
    assert audit[("drop_empty", "Hindi")] == (4, 1)
    assert audit[("vol_suffix", "Hindi")] == (4, 1)


NB_ROWS = [(1, "amor amor mio", 1), (2, "mi amor", 1), (3, "mi vida", 1), (4, "dil mera", 0), (5, "dil dil se", 0)]


def _title_rows(spark, train, test):
    rows = [(i, s, l, "train") for i, s, l in train] + [(100 + i, s, 0, "test") for i, s in enumerate(test)]
    df = spark.createDataFrame(rows, "row_id bigint, song_name string, label bigint, split string")
    return features.with_terms(df, ("song_name",))


@pytest.mark.parametrize(
    "query,p1,pred",
    [("mi amor", 0.929699, 1), ("dil", 0.243243, 0), ("amor dil", 0.524272, 1), ("y", 0.6, 1), ("zzz", 0.6, 1)],
)
def test_naive_bayes_case(spark, query, p1, pred):
    rows = _title_rows(spark, NB_ROWS, [])
    counts = features.explode_terms(rows, keep=("row_id", "label", "split"))
    model = bayes.fit(counts, rows.select("row_id", "label", "split"), vocabulary="train")
    q = spark.createDataFrame([(1, query)], "row_id bigint, song_name string")
    qc = features.term_counts(q, ("song_name",))
    r = bayes.score(model, q.select("row_id"), qc).first()
    prob1 = 1 / (1 + math.exp(r["score_0"] - r["score_1"]))
    assert prob1 == pytest.approx(p1, abs=1e-6)
    assert r["prediction"] == pred


def test_csv_reader_case(spark, tmp_path):
    p = tmp_path / "tracks.csv"
    p.write_text('artist_name,release_name,song_name\nNA,"x, ""y""",1999\n"",None,"l1\nl2"\n\nshort,row\n', encoding="utf-8")
    got = Counter(tuple(r) for r in read_track_csv(spark, str(p)).collect())
    assert got == Counter([(None, 'x, "y"', "1999"), (None, None, "l1\nl2"), ("short", "row", None)])


def test_model_save_and_load(spark, tmp_path):
    rows = _title_rows(spark, NB_ROWS, [])
    counts = features.explode_terms(rows, keep=("row_id", "label", "split"))
    model = bayes.fit(counts, rows.select("row_id", "label", "split"), vocabulary="train")
    path = str(tmp_path / "model")
    model_store.save_model(model, path)
    second = model_store.save_model(model, path)
    assert model_store.latest_version(spark, path) == second
    loaded = model_store.load_model(spark.newSession(), path)
    assert sorted(map(tuple, loaded.terms.collect())) == sorted(map(tuple, model.terms.collect()))
    assert loaded.scalars() == model.scalars()
    assert model_store.load_settings(spark, path)["intro_prefix"] == "Intro"
