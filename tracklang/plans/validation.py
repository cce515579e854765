"""Cross-validation of the Naive Bayes classifier without training it once per fold.

Terms are counted once, per fold and class.  What a fold's model knows is the
total less the fold's own counts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklang.operators import features
from tracklang.plans.experiments import FEATURE_SETS, materialize
from tracklang.settings import SCORE_DECIMALS, TEXT_FIELDS

FOLDS = 5
GROUPINGS = ("artist", "row")
LABELS = (0, 1)


def with_folds(cleaned: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Add ``artist``, a fold that all rows of one artist share, and ``row``, the fold of the row alone."""
    first = cleaned.groupBy("artist_name").agg(F.min("row_id").alias("first"))
    fold = lambda c: F.pmod(F.col(c), F.lit(folds)).cast("int")
    return cleaned.join(first, "artist_name").withColumns({"artist": fold("first"), "row": fold("row_id")}).drop("first")


def _statistics(rows: DataFrame, terms: DataFrame) -> dict:
    """Rows and tokens by (features, grouping, fold, class), and the vocabulary size by features: a few dozen numbers."""
    out = {}
    tokens = {name: F.aggregate("terms", F.lit(0).cast("long"), lambda a, s: a + F.when(s["field"].isin(*fields), s["n"]).otherwise(0)) for name, fields in FEATURE_SETS.items()}
    for grouping in GROUPINGS:
        sums = rows.groupBy(grouping, "label").agg(F.count(F.lit(1)).alias("n"), *(F.sum(t).alias(name) for name, t in tokens.items()))
        for r in sums.collect():
            for name in FEATURE_SETS:
                out[name, grouping, r[grouping], r["label"]] = (r["n"], r[name])
    sizes = terms.agg(*(F.count_if(F.col("field").isin(*fields)).alias(name) for name, fields in FEATURE_SETS.items())).first()
    return out | {name: sizes[name] for name in FEATURE_SETS}


def _base_score(stats: dict, name: str, grouping: str, label: int, folds: int, length: Column) -> Column:
    """Prior and denominators of each fold's model; null for a class that it hasn't seen."""
    value = F.lit(None).cast("double")
    for fold in range(folds):
        rest = lambda c: [sum(x) for x in zip((0, 0), *(stats.get((name, grouping, f, c), (0, 0)) for f in range(folds) if f != fold))]
        (n, tokens), total = rest(label), sum(rest(c)[0] for c in LABELS)
        if n:
            score = F.lit(math.log(n / total)) - length * F.lit(math.log(max(tokens + stats[name], 1)))
            value = F.when(F.col(grouping) == fold, score).otherwise(value)
    return value


def cross_validated_predictions(cleaned: DataFrame, folds: int = FOLDS) -> DataFrame:
    """One row per row, features and grouping: row_id, features, grouping, fold, label and the prediction of the model that hasn't seen the fold."""
    rows = features.with_terms(with_folds(cleaned, folds).select("row_id", "label", *GROUPINGS, *TEXT_FIELDS), TEXT_FIELDS)
    rows = materialize(rows.select("row_id", "label", *GROUPINGS, "terms"))
    counts = features.explode_terms(rows, keep=("label", *GROUPINGS))
    part = lambda g, c, f: F.coalesce(F.sum(F.when((F.col(g) == f) & (F.col("label") == c), F.col("n"))), F.lit(0))
    per_fold = [F.array(*(part(g, c, f) for f in range(folds))).alias(f"{g}_{c}") for g in GROUPINGS for c in LABELS]
    terms = materialize(counts.groupBy("field", "term").agg(*per_fold))

    each = rows.select("row_id", "label", *GROUPINGS, F.explode_outer("terms").alias("t")).select("row_id", "label", *GROUPINGS, "t.*")
    known = each.join(terms, ["field", "term"], "left")
    seen = lambda g, c: F.aggregate(f"{g}_{c}", F.lit(0).cast("long"), lambda a, n: a + n) - F.get(f"{g}_{c}", F.col(g))
    sums = []
    for name, fields in FEATURE_SETS.items():
        used = F.col("field").isin(*fields)
        sums.append(F.coalesce(F.sum(F.when(used, F.col("n"))), F.lit(0)).alias(f"{name}_length"))
        sums += [F.coalesce(F.sum(F.when(used, F.col("n") * F.ln(seen(g, c) + 1))), F.lit(0.0)).alias(f"{name}_{g}_{c}") for g in GROUPINGS for c in LABELS]
    scored = known.groupBy("row_id", "label", *GROUPINGS).agg(*sums)

    stats, results = _statistics(rows, terms), []
    for name in FEATURE_SETS:
        for g in GROUPINGS:
            zero, one = (F.round(F.col(f"{name}_{g}_{c}") + _base_score(stats, name, g, c, folds, F.col(f"{name}_length")), SCORE_DECIMALS) for c in LABELS)
            # With one class unseen the other wins; with both, nothing is predicted.
            prediction = F.when(one.isNull(), F.when(zero.isNotNull(), 0)).when(zero.isNull() | (one > zero), 1).otherwise(0)
            results.append(F.struct(F.lit(name).alias("features"), F.lit(g).alias("grouping"), F.col(g).alias("fold"), prediction.cast("long").alias("prediction")))
    return scored.select("row_id", "label", F.inline(F.array(*results)))


def fold_accuracy(predictions: DataFrame) -> DataFrame:
    """features, grouping, fold, n_test and accuracy."""
    right = F.coalesce((F.col("label") == F.col("prediction")).cast("double"), F.lit(0.0))
    return predictions.groupBy("features", "grouping", "fold").agg(F.count(F.lit(1)).alias("n_test"), F.avg(right).alias("accuracy"))


def suspect_labels(cleaned: DataFrame) -> DataFrame:
    """Rows that look filed under the wrong language to a model that hasn't seen their artist.

    Terms are counted once in total and once per artist; what the model of a
    row knows is the difference.  Returns row_id, language, ``lead`` of the
    predicted language (null if only one language is left to learn from),
    and how many rows its release has and how many of them are suspect.
    """
    rows = materialize(features.with_terms(cleaned, TEXT_FIELDS).select("row_id", "language", "label", "artist_name", "release_name", "terms"))
    of_class = lambda c, value: F.coalesce(F.sum(F.when(F.col("label") == c, value)), F.lit(0))
    length = F.aggregate("terms", F.lit(0).cast("long"), lambda a, s: a + s["n"])
    sizes = [of_class(c, v).alias(f"{name}_{c}") for c in LABELS for name, v in (("rows", F.lit(1)), ("tokens", length))]
    artists = rows.groupBy("artist_name").agg(*sizes)
    total = rows.agg(*sizes).first()

    counts = features.explode_terms(rows, keep=("artist_name", "label"))
    own = materialize(counts.groupBy("artist_name", "field", "term").agg(*(of_class(c, F.col("n")).alias(f"own_{c}") for c in LABELS)))
    terms = materialize(own.groupBy("field", "term").agg(*(F.sum(f"own_{c}").alias(f"all_{c}") for c in LABELS)))
    rest = own.join(terms, ["field", "term"]).select("artist_name", "field", "term", *((F.col(f"all_{c}") - F.col(f"own_{c}")).alias(f"n_{c}") for c in LABELS))
    evidence = features.explode_terms(rows, keep=("row_id", "artist_name")).join(rest, ["artist_name", "field", "term"])
    sums = evidence.groupBy("row_id").agg(F.sum("n").alias("length"), *(F.sum(F.col("n") * F.ln(F.col(f"n_{c}") + 1)).alias(f"sum_{c}") for c in LABELS))

    left = lambda name, c: F.lit(total[f"{name}_{c}"]) - F.col(f"{name}_{c}")
    vocabulary = terms.count()
    size = lambda c: F.coalesce("length", F.lit(0)) * F.ln(F.greatest(left("tokens", c) + vocabulary, F.lit(1)))
    score = lambda c: F.when(left("rows", c) > 0, F.ln(left("rows", c)) + F.coalesce(f"sum_{c}", F.lit(0.0)) - size(c))
    scored = rows.drop("terms").join(artists, "artist_name").join(sums, "row_id", "left").withColumns({f"score_{c}": score(c) for c in LABELS})
    zero, one = (F.round(f"score_{c}", SCORE_DECIMALS) for c in LABELS)
    predicted = F.when(one.isNull(), F.when(zero.isNotNull(), 0)).when(zero.isNull() | (one > zero), 1).otherwise(0)
    lead = F.abs(F.col("score_1") - F.col("score_0"))
    release = ["language", "artist_name", "release_name"]
    judged = materialize(scored.select("row_id", *release, lead.alias("lead"), F.coalesce(predicted != F.col("label"), F.lit(False)).alias("suspect")))
    releases = judged.groupBy(*release).agg(F.count(F.lit(1)).alias("release_rows"), F.count_if("suspect").alias("release_suspects")).filter("release_suspects > 0")
    return judged.filter("suspect").join(releases, release).select("row_id", "language", "lead", "release_rows", "release_suspects")
