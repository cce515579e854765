"""Jobs around reviews and the saved model against plain Python, on small tables."""

from collections import Counter, defaultdict
from datetime import timedelta

import pytest

import brute
from tracklang.operators.release_checks import release_problems
from tracklang.plans import jobs, model_store, tables
from tracklang.settings import MISSING_TOKENS
from tracklang.sources.tables import read_corpus, read_table

LANGUAGE = {1: "Spanish", 0: "Hindi"}


def as_scored(row: dict) -> dict:
    """A submission's text as the model reads it; missing fields have no words."""
    out = {f: None if row[f] is None or row[f] in MISSING_TOKENS else brute.normalize(row[f]) for f in brute.FIELDS}
    return out | {"release_name": out["release_name"] and brute.volume(out["release_name"]), "label": None}


def predict(train: list[dict], rows: dict) -> dict:
    """Id -> (language, score of Hindi, score of Spanish) by a model trained on ``train``."""
    known = [r | {"row_id": ("train", i)} for i, r in enumerate(train)]
    asked = [r | {"row_id": i} for i, r in rows.items()]
    splits = {r["row_id"]: "train" for r in known} | dict.fromkeys(rows, "test")
    return {i: (LANGUAGE[p], *scores) for i, (_, p, scores) in brute.nb_predict(known + asked, splits, brute.MODEL_FIELDS, "train").items()}


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    return brute.clean([r.asDict() for r in read_corpus(spark, sf001).collect()])


@pytest.fixture(scope="module")
def submissions(spark, sf001):
    return {r["submission_id"]: r.asDict() for r in read_table(spark, sf001, "track_submissions").collect()}


@pytest.fixture(scope="module")
def verdicts(spark, sf001, submissions):
    rows = sorted(read_table(spark, sf001, "language_reviews").collect(), key=lambda r: (r["reviewed_at"], r["review_id"]))
    return {r["submission_id"]: r["verdict"] for r in rows if r["submission_id"] in submissions}


@pytest.fixture(scope="module")
def current(submissions):
    latest = {}
    for r in sorted(submissions.values(), key=lambda r: (r["submitted_at"], r["submission_id"])):
        latest[r["release_id"], r["track_no"]] = r
    return {r["submission_id"]: r for r in latest.values()}


@pytest.fixture(scope="module")
def models(cleaned, submissions, verdicts):
    """Training rows of the current and the retrained model, and the reviewed submissions held out."""
    known = [{"row_id": i} for i, v in verdicts.items() if v != "Other"]
    split = brute.split(known)
    learned = [as_scored(submissions[i]) | {"label": int(verdicts[i] == "Spanish")} for i, part in split.items() if part == "train"]
    return cleaned, cleaned + learned, [i for i, part in split.items() if part == "test"]


def test_predictions_and_mismatches(spark, sf001, submissions, current, cleaned):
    predicted = predict(cleaned, {i: as_scored(r) for i, r in submissions.items()})
    got = {r["submission_id"]: (r["predicted_language"], r["score_margin"]) for r in jobs.score_new_rows(spark, sf001).collect()}
    assert got == {i: (language, pytest.approx(one - zero, abs=1e-6)) for i, (language, zero, one) in predicted.items()}
    names = {r["alias"]: r["language"] for r in read_table(spark, sf001, "language_aliases").collect()}
    declared = {i: names.get((r["declared_language"] or "").strip().lower()) for i, r in current.items()}
    disputed = {r["submission_id"]: r["declared"] for r in jobs.language_mismatches(spark, sf001).collect()}
    assert disputed == {i: d for i, d in declared.items() if d != predicted[i][0]}


def test_retraining(spark, sf001, submissions, verdicts, models):
    before = jobs.saved_model(spark, sf001).terms.inputFiles()
    got = {r["model"]: tuple(r)[1:] for r in jobs.retrain_from_reviews(spark, sf001).collect()}
    held_out = {i: as_scored(submissions[i]) for i in models[2]}
    share = []
    for train in models[:2]:
        predicted = predict(train, held_out)
        share.append(sum(predicted[i][0] == verdicts[i] for i in held_out) / len(held_out))
    better = share[1] > share[0]
    assert got == {
        "current": (len(models[0]), len(held_out), pytest.approx(share[0]), not better),
        "retrained": (len(models[1]), len(held_out), pytest.approx(share[1]), better),
    }
    assert jobs.saved_model(spark, sf001).terms.inputFiles() == before
    published = model_store.load_model(spark, tables.table_path(spark, jobs.PUBLISHED_DIR, sf001))
    assert published.scalars()["n_rows_0"] + published.scalars()["n_rows_1"] == len(models[better])


def test_preview_of_the_retrained_model(spark, sf001, current, models):
    texts = {i: as_scored(r) for i, r in current.items()}
    old, new = (predict(train, texts) for train in models[:2])
    votes, changed = defaultdict(lambda: [0, 0]), Counter()
    for i, r in current.items():
        for k, predicted in enumerate((old, new)):
            votes[r["release_id"]][k] += 1 if predicted[i][0] == "Spanish" else -1
        changed[r["release_id"]] += old[i][0] != new[i][0]
    name = lambda lead: "Spanish" if lead > 0 else "Hindi" if lead < 0 else "Tie"
    expected = {i: (changed[i], name(a), name(b)) for i, (a, b) in votes.items() if name(a) != name(b)}
    got = {r["release_id"]: (r["n_changed"], r["current_language"], r["retrained_language"]) for r in jobs.preview_retrained_model(spark, sf001).collect()}
    assert got == expected and expected


def test_model_fit_by_week(spark, sf001, submissions, verdicts, cleaned):
    texts = {i: as_scored(r) for i, r in submissions.items()}
    predicted = predict(cleaned, texts)
    vocabulary = {(f, t) for r in cleaned for f in brute.FIELDS for t in brute.tokens(r[f])}
    weeks = defaultdict(list)
    for i, r in submissions.items():
        day = r["submitted_at"].date()
        weeks[day - timedelta(days=day.weekday())].append(i)
    got = {r["week_start"]: tuple(r)[1:] for r in jobs.model_drift_by_week(spark, sf001).collect()}
    assert got.keys() == weeks.keys()
    for week, ids in weeks.items():
        words = [(f, t) for i in ids for f in brute.FIELDS for t in brute.tokens(texts[i][f])]
        right = [predicted[i][0] == verdicts[i] for i in ids if verdicts.get(i) in LANGUAGE.values()]
        assert got[week] == (
            len(ids),
            pytest.approx(sum(w not in vocabulary for w in words) / len(words)),
            pytest.approx(sum(predicted[i][0] == "Spanish" for i in ids) / len(ids)),
            len(right),
            pytest.approx(sum(right) / len(right)) if right else None,
        )


def test_evidence_adds_up_to_the_lead(spark, sf001, submissions, cleaned):
    sums, words = Counter(), defaultdict(set)
    for r in jobs.explain_mismatches(spark, sf001).collect():
        sums[r["submission_id"]] += r["contribution"]
        words[r["submission_id"]].add((r["field"], r["term"]))
    assert {r["submission_id"] for r in jobs.language_mismatches(spark, sf001).collect()} == set(sums)
    vocabulary = {(f, t) for r in cleaned for f in brute.FIELDS for t in brute.tokens(r[f])}
    for i, (_, zero, one) in predict(cleaned, {i: as_scored(submissions[i]) for i in sums}).items():
        assert sums[i] == pytest.approx(abs(one - zero), abs=1e-6)
        text = as_scored(submissions[i])
        assert words[i] == {(f, t) for f in brute.FIELDS for t in brute.tokens(text[f])} & vocabulary | {("prior", "")}


def test_suspect_labels(spark, sf001, cleaned):
    rows = {r["row_id"]: r for r in cleaned}
    release = lambda r: (r["language"], r["artist_name"], r["release_name"])
    expected = {}
    for artist in {r["artist_name"] for r in cleaned}:
        split = {i: "test" if r["artist_name"] == artist else "train" for i, r in rows.items()}
        for i, (label, prediction, scores) in brute.nb_predict(cleaned, split, brute.MODEL_FIELDS).items():
            if label != prediction:
                expected[i] = pytest.approx(abs(scores[1] - scores[0]))
    sizes, suspects = Counter(map(release, cleaned)), Counter(release(rows[i]) for i in expected)
    got = {r["row_id"]: tuple(r)[1:] for r in jobs.suspect_labels(spark, sf001).collect()}
    assert got == {i: (rows[i]["language"], lead, sizes[release(rows[i])], suspects[release(rows[i])]) for i, lead in expected.items()}


def test_settled_and_held_releases_are_stored_apart(spark, sf001, current):
    got = {r["release_id"]: r["status"] for r in jobs.settle_release_language(spark, sf001).collect()}
    assert got.keys() == {r["release_id"] for r in current.values()}
    path = tables.table_path(spark, "settled_releases", sf001)
    held = spark.read.parquet(f"{path}/{tables.latest_version(spark, path)}/outcome=held").collect()
    assert {r["release_id"] for r in held} == {i for i, status in got.items() if status == "held"}


def test_release_problems(spark):
    # Made-up tracks of three releases.
    rows = [
        (1, 1, 11, 7, "A", "Best  Of", "Uno", "es"), (1, 2, 12, 7, "A", " best of", "\tUNO ", "ES "), (1, 3, 13, 7, "A", None, "Tres", None),
        (2, 1, 21, 8, "NA", "One", "Title Error", "es"), (2, 2, 22, 8, "A", "Two", "  ", "hi"),
        (3, 1, 31, 9, "A", "One", "Uno", "hi"),
    ]
    columns = "release_id long, track_no int, submission_id long, user_id long, artist_name string, release_name string, song_name string, declared_language string"
    aliases = spark.createDataFrame([("es", "Spanish"), ("hi", "Hindi")], "alias string, language string")
    got = {tuple(r)[:3] for r in release_problems(spark.createDataFrame(rows, columns), aliases).collect()}
    assert got == {
        (1, 1, "repeated_title"), (1, 2, "repeated_title"), (1, 3, "missing_text"), (1, 3, "no_language"),
        (2, 1, "missing_text"), (2, 1, "placeholder_title"), (2, 2, "missing_text"),
        *((2, t, p) for t in (1, 2) for p in ("release_name_differs", "language_differs")),
    }
