"""Reports on hand-built rows, with the expected values worked out by hand; all rows are made up for the tests."""

from collections import Counter

import pytest

import brute
from tracklang.operators import bayes, features
from tracklang.plans import jobs, scoring
from tracklang.settings import MISSING_TOKENS
from tracklang.sources.tables import read_corpus

SCORED = [
    # release, track, submission, user, declared, predicted, mismatch
    (1, 1, 11, 7, None, "Spanish", True),
    (1, 2, 12, 7, "Hindi", "Spanish", True),
    (1, 3, 13, 7, "Spanish", "Hindi", True),
    (2, 1, 21, 8, "Hindi", "Hindi", False),
    (2, 2, 22, 7, "Hindi", "Spanish", True),
    (3, 1, 31, 8, "Spanish", "Spanish", False),
]


@pytest.fixture(scope="module")
def scored(spark):
    columns = "release_id bigint, track_no int, submission_id bigint, user_id bigint, declared string, predicted_language string, mismatch boolean"
    return spark.createDataFrame(SCORED, columns)


def test_release_vote(scored):
    got = sorted(map(tuple, scoring.release_language_vote(scored).collect()))
    assert got == [
        (1, 3, 2, 1, "Spanish", "Hindi", True),
        (2, 2, 1, 1, "Tie", "Hindi", True),
        (3, 1, 1, 0, "Spanish", "Spanish", False),
    ]


def test_mismatch_rate(scored):
    assert sorted(map(tuple, scoring.mismatch_rate_by_user(scored).collect())) == [(7, 4, 4, 1, 1.0), (8, 2, 0, 0, 0.0)]


def test_review_agreement(spark, scored):
    verdicts = spark.createDataFrame([(11, "Spanish"), (12, "Spanish"), (13, "Other"), (21, "Spanish")], "submission_id bigint, verdict string")
    got = {(r["verdict"], r["predicted_language"]): (r["n"], r["share"]) for r in scoring.review_agreement(verdicts, scored).collect()}
    want = dict.fromkeys(((v, p) for v in ("Spanish", "Hindi", "Other") for p in ("Spanish", "Hindi")), (0, 0.0))
    assert got == want | {("Spanish", "Spanish"): (2, 0.5), ("Spanish", "Hindi"): (1, 0.25), ("Other", "Hindi"): (1, 0.25)}


def test_approximate_neighbours_are_near(spark, sf001):
    r = jobs.knn_neighbor_quality(spark, sf001).first()
    assert r["exact_dist2"] <= r["approx_dist2"] <= 1.25 * r["exact_dist2"]
    assert r["identical_share"] <= r["recall"] and r["recall"] >= 0.9


def test_corpus_reports(spark, sf001):
    raw = [r.asDict() for r in read_corpus(spark, sf001).collect()]
    clean = brute.clean(raw)
    token = lambda v: None if v in MISSING_TOKENS else v
    distinct = {(*(token(r[f]) for f in brute.FIELDS), r["language"]) for r in raw}
    want = Counter(("deduplicated", r[3]) for r in distinct) + Counter(("cleaned", r["language"]) for r in clean)
    assert {(r["stage"], r["language"]): r["n"] for r in jobs.label_counts(spark, sf001).collect()} == want
    titles = {r["row_id"]: (None, None, r["song_name"], r["label"]) for r in clean}
    assert {r[0]: tuple(r)[1:] for r in jobs.select_features(spark, sf001, "title").collect()} == titles


def test_training_counts_words_once(spark, capsys):
    """The class statistics come from the stored vocabulary, not from the rows' words again."""
    texts = spark.createDataFrame([(1, 1, "train", "la vida"), (2, 0, "train", "dil se dil")], "row_id long, label long, split string, song_name string")
    rows = features.with_terms(texts, ("song_name",))
    model = bayes.fit(features.explode_terms(rows, keep=("row_id", "label", "split")), rows)
    model.stats.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    assert model.stats.first().asDict() == {"vocab_size": 4, "n_rows_0": 1, "n_rows_1": 1, "n_tokens_0": 3, "n_tokens_1": 2}
