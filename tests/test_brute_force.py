"""Spark jobs against plain-Python versions of the same rules on the given tables."""

import math

import pytest
from pyspark.sql import functions as F

import brute
from tracklang.operators import corpus as C
from tracklang.plans import experiments as X
from tracklang.sources.tables import read_corpus


def _raw(spark, d):
    return [r.asDict() for r in read_corpus(spark, d).collect()]


@pytest.fixture(scope="module", params=["sf01", "odd"])
def data(request, spark):
    d = request.getfixturevalue(request.param)
    raw = _raw(spark, d)
    cleaned = brute.clean(raw)
    return d, raw, cleaned


def test_clean_corpus_matches(spark, data):
    d, _, cleaned = data
    got = {r["row_id"]: r.asDict() for r in C.clean_corpus(read_corpus(spark, d)).collect()}
    want = {r["row_id"]: r for r in cleaned}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert got[k] == r, k


def test_split_matches(spark, data):
    d, _, cleaned = data
    split = X.split_corpus(read_corpus(spark, d))
    got = {r["row_id"]: r["split"] for r in split.select("row_id", "split").collect()}
    assert got == brute.split(cleaned)
    assert sum(v == "test" for v in got.values()) == math.ceil(0.33 * len(cleaned))


def test_split_ignores_partitioning(spark, sf01):
    corpus = read_corpus(spark, sf01)
    a = X.split_corpus(corpus.repartition(3)).select("row_id", "split").collect()
    b = X.split_corpus(corpus.repartition(17, "song_name")).select("row_id", "split").collect()
    assert sorted(a) == sorted(b)


@pytest.mark.parametrize("fields,vocab", [(brute.MODEL_FIELDS, "all"), (("song_name",), "all"), (brute.MODEL_FIELDS, "train")])
def test_naive_bayes_matches(spark, data, fields, vocab):
    d, _, cleaned = data
    split = X.split_corpus(read_corpus(spark, d))
    want = brute.nb_predict(cleaned, brute.split(cleaned), fields, vocab)
    got = {r["row_id"]: r for r in X.nb_predictions(split, fields, vocab).collect()}
    assert got.keys() == want.keys()
    for k, (label, pred, scores) in want.items():
        assert got[k]["prediction"] == pred, k
        assert got[k]["score_0"] == pytest.approx(scores[0], rel=1e-9, abs=1e-9)
        assert got[k]["score_1"] == pytest.approx(scores[1], rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("fields", [brute.MODEL_FIELDS, ("song_name",)])
def test_knn_matches_brute_force(spark, sf001, fields):
    cleaned = brute.clean(_raw(spark, sf001))
    split = X.split_corpus(read_corpus(spark, sf001))
    want = brute.knn(cleaned, brute.split(cleaned), fields)
    got = {}
    for r in X.knn_neighbors(split, fields).collect():
        got.setdefault(r["row_id"], []).append((r["rank"], r["dist2"], r["neighbor_id"]))
    assert got.keys() == want.keys()
    for q, (_, _, top) in want.items():
        assert [(d, t) for _, d, t in sorted(got[q])] == top, q
    preds = {r["row_id"]: r["prediction"] for r in X.knn_predictions(split, fields).collect()}
    assert preds == {q: p for q, (_, p, _) in want.items()}
