"""Near-copy groups, cross-validation by artist, declaration histories and streamed release votes against plain Python."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

import brute
from tracklang.operators.submissions import declared_language_history
from tracklang.plans import jobs
from tracklang.sources.tables import read_corpus


def plain_groups(sets: dict) -> dict:
    """Row -> smallest row that links of four fifths lead to, comparing every pair that shares a member."""
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    holders, seen = defaultdict(list), {}
    for i in sorted(sets):
        if not sets[i]:
            continue
        if (same := frozenset(sets[i])) in seen:
            root[i] = seen[same]
            continue
        seen[same] = i
        common = Counter(j for member in sets[i] for j in holders[member])
        for j, n in common.items():
            if 5 * n >= 4 * (len(sets[i]) + len(sets[j]) - n):
                low, high = sorted((find(i), find(j)))
                root[high] = low
        for member in sets[i]:
            holders[member].append(i)
    groups = {i: find(i) for i in sets}
    sizes = Counter(groups.values())
    return {i: (g, sizes[g]) for i, g in groups.items() if sizes[g] > 1}


def test_near_duplicates_of_the_corpus(spark, sf01):
    cleaned = brute.clean([r.asDict() for r in read_corpus(spark, sf01).collect()])
    sets = {r["row_id"]: {(f, t) for f in brute.FIELDS for t in brute.tokens(r[f])} for r in cleaned}
    expected = plain_groups(sets)
    got = {r["row_id"]: (r["group_id"], r["group_size"]) for r in jobs.near_duplicate_rows(spark, sf01).collect()}
    assert got == expected and len(expected) > 50


def test_cross_validation(spark, sf001):
    cleaned = brute.clean([r.asDict() for r in read_corpus(spark, sf001).collect()])
    first = {}
    for r in cleaned:
        first[r["artist_name"]] = min(r["row_id"], first.get(r["artist_name"], r["row_id"]))
    got = {(r["features"], r["grouping"], r["fold"]): (r["n_test"], r["accuracy"]) for r in jobs.validate_by_artist(spark, sf001).collect()}
    expected = {}
    for name, fields in (("all_fields", brute.MODEL_FIELDS), ("title_only", ("song_name",))):
        for grouping in ("artist", "row"):
            fold = {r["row_id"]: (first[r["artist_name"]] if grouping == "artist" else r["row_id"]) % 5 for r in cleaned}
            for f in set(fold.values()):
                predicted = brute.nb_predict(cleaned, {i: "test" if x == f else "train" for i, x in fold.items()}, fields)
                right = sum(label == p for label, p, _ in predicted.values())
                expected[name, grouping, f] = (len(predicted), pytest.approx(right / len(predicted)))
    assert got == expected


T0 = datetime(2026, 3, 1)
ALIASES = [("es", "Spanish"), ("español", "Spanish"), ("hi", "Hindi"), ("other", None)]


def test_declaration_history(spark):
    # Made-up submissions of one track, in the order of arrival: late rows, ties, redeliveries and a return to Spanish.
    declared = [(5, 50, " ES "), (1, 10, "es"), (2, 21, "hi"), (2, 20, "Español"), (1, 10, "es"), (3, 30, None), (4, 40, "klingon"), (6, 60, "other"), (7, 70, "es")]
    rows = [(1, 1, i, 100 + i, text, T0 + timedelta(hours=h)) for h, i, text in declared] + [(1, 2, 99, 7, "hi", T0)]
    subs = spark.createDataFrame(rows, "release_id long, track_no int, submission_id long, user_id long, declared_language string, submitted_at timestamp")
    got = declared_language_history(subs, spark.createDataFrame(ALIASES, "alias string, language string")).orderBy("track_no", "period_no").collect()
    at = lambda h: T0 + timedelta(hours=h)
    assert [tuple(r)[1:] for r in got] == [
        (1, 1, "Spanish", 110, 10, at(1), at(2), 2),
        (1, 2, "Hindi", 121, 21, at(2), at(3), 1),
        (1, 3, None, 130, 30, at(3), at(5), 2),
        (1, 4, "Spanish", 150, 50, at(5), at(6), 1),
        (1, 5, None, 160, 60, at(6), at(7), 1),
        (1, 6, "Spanish", 170, 70, at(7), None, 1),
        (2, 1, "Hindi", 7, 99, at(0), None, 1),
    ]
