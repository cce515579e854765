"""Global orderings and approximate statistics against exact Python computations."""

from collections import Counter

import pytest

import brute
from tracklang.operators import corpus as C
from tracklang.plans import jobs
from tracklang.sources.tables import read_corpus


def test_sort_rows_positions(spark, sf01):
    got = [(r["position"], r["row_id"]) for r in jobs.sort_rows(spark, sf01).collect()]
    rows = C.normalize_fields(read_corpus(spark, sf01)).select("row_id", "song_name").collect()
    want = sorted(rows, key=lambda r: (r["song_name"] is None, (r["song_name"] or "").encode("utf-8"), r["row_id"]))
    assert sorted(got) == [(i + 1, r["row_id"]) for i, r in enumerate(want)]


def test_vocabulary_indexes(spark, sf01):
    got = {(r["field"], r["term"]): r["term_index"] for r in jobs.build_vocabulary(spark, sf01).collect()}
    cleaned = brute.clean([r.asDict() for r in read_corpus(spark, sf01).collect()])
    want = {}
    for f in brute.MODEL_FIELDS:
        terms = sorted({t for r in cleaned for t in brute.tokens(r[f])}, key=lambda t: t.encode("utf-8"))
        want.update({(f, t): i for i, t in enumerate(terms)})
    assert got == want


def test_split_class_balance(spark, sf01):
    got = {r["label"]: r["n"] for r in jobs.train_class_balance(spark, sf01).collect()}
    cleaned = brute.clean([r.asDict() for r in read_corpus(spark, sf01).collect()])
    split = brute.split(cleaned)
    assert got == dict(Counter(r["label"] for r in cleaned if split[r["row_id"]] == "train"))


def test_frequent_titles(spark, sf01):
    titles = [r["song_name"] for r in read_corpus(spark, sf01).collect() if r["song_name"] is not None]
    counts = Counter(titles)
    total = len(titles)
    got = {r["song_name"]: r["approx_n"] for r in jobs.approx_top_titles(spark, sf01).collect()}
    for t, n in counts.items():
        if n >= 0.001 * total:
            assert t in got
    for t, n in got.items():
        assert counts[t] >= 0.0009 * total
        assert abs(n - counts[t]) <= 0.0001 * total


def test_distinct_terms_estimate(spark, sf01):
    got = {r["field"]: r["approx_terms"] for r in jobs.approx_distinct_terms(spark, sf01).collect()}
    cleaned = brute.clean([r.asDict() for r in read_corpus(spark, sf01).collect()])
    for f in brute.FIELDS:
        exact = len({t for r in cleaned for t in brute.tokens(r[f])})
        assert got[f] == pytest.approx(exact, rel=0.05)


def test_sample_is_stable(spark, sf01):
    a = [r["row_id"] for r in jobs.sample_rows(spark, sf01).collect()]
    b = [r["row_id"] for r in jobs.sample_rows(spark, sf01).collect()]
    assert len(a) == 5 and len(set(a)) == 5 and sorted(a) == sorted(b)
