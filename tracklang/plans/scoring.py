"""Scoring submitted metadata with the trained language model.

Scoring text goes through the same rules as training text, without
dropping rows: missing tokens become null, the normalisation chain and the
volume rule apply, and null fields simply have no terms.  Predictions are
joined back to the rows they came from, so every input row gets one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklang.functions import text as T
from tracklang.operators import bayes, features
from tracklang.operators.corpus import clean_corpus, missing_to_null
from tracklang.operators.submissions import canonical_language
from tracklang.session import shared_dir
from tracklang.settings import NEGATIVE_LANGUAGE, POSITIVE_LANGUAGE, SOURCE_FIELDS, TEXT_FIELDS


def train_language_model(corpus: DataFrame, reviewed: DataFrame | None = None) -> bayes.NaiveBayesModel:
    """All-fields Naive Bayes trained on every cleaned row (no holdout).

    ``reviewed`` adds submissions (submission_id, raw text fields, label), each
    read as it would be for scoring.
    """
    texts = clean_corpus(corpus).select("row_id", "label", *TEXT_FIELDS)
    if reviewed is not None:
        texts = texts.unionByName(scoring_text(reviewed).select(F.col("submission_id").alias("row_id"), "label", *TEXT_FIELDS))
    # Stored, since the terms, the class sizes and the vocabulary are each counted from it.
    shared_dir(corpus.sparkSession)
    cleaned = texts.withColumn("split", F.lit("train")).checkpoint()
    rows = features.with_terms(cleaned.select("row_id", "label", "split", *TEXT_FIELDS), TEXT_FIELDS)
    counts = features.explode_terms(rows, keep=("row_id", "label", "split"))
    return bayes.fit(counts, rows.select("row_id", "label", "split"), vocabulary="train")


def model_table(model: bayes.NaiveBayesModel) -> DataFrame:
    """label, field, term, n, n_rows, n_tokens, vocab_size for every term seen in a class."""
    return bayes.fit_table(model).drop("log_prior")


def scoring_text(df: DataFrame) -> DataFrame:
    """Apply the training text rules to the text fields without dropping any row."""
    out = missing_to_null(df, SOURCE_FIELDS)
    out = out.withColumns({f: T.normalize_text(F.col(f)) for f in SOURCE_FIELDS})
    return out.withColumn("release_name", T.strip_volume_suffix(F.col("release_name")))


def predict_language(model: bayes.NaiveBayesModel, df: DataFrame, key: str, keep=(), count_terms: bool = False) -> DataFrame:
    """Add predicted_language, score_margin (Spanish minus Hindi score) and the raw scores.

    ``df`` must have one row per ``key`` and the three raw text fields;
    columns named in ``keep`` are carried through.  ``count_terms`` is that of ``bayes.score_rows``.
    """
    clean = scoring_text(df)
    rows = features.with_terms(clean.select(key, *keep, *TEXT_FIELDS), TEXT_FIELDS)
    scored = bayes.score_rows(model, rows, [key, *keep], count_terms)
    lang = F.when(F.col("prediction") == 1, F.lit(POSITIVE_LANGUAGE)).otherwise(F.lit(NEGATIVE_LANGUAGE))
    return scored.withColumn("predicted_language", lang).withColumn("score_margin", F.col("score_1") - F.col("score_0"))


def score_current(model: bayes.NaiveBayesModel, current: DataFrame, aliases: DataFrame, keep=()) -> DataFrame:
    """Scored current tracks: key, submission, user, declared and predicted language, mismatch flag, then ``keep``."""
    pred = predict_language(model, current, "submission_id", keep=("release_id", "track_no", "user_id", "declared_language", *keep))
    declared = canonical_language(F.col("declared_language"), aliases, pred)
    mismatch = ~F.coalesce(F.col("declared") == F.col("predicted_language"), F.lit(False))
    return declared.select(
        "release_id", "track_no", "submission_id", "user_id", "declared", "predicted_language", mismatch.alias("mismatch"), *keep
    )


def release_language_vote(scored: DataFrame) -> DataFrame:
    """Per release: track votes, the majority language ('Tie' when equal) and whether it disputes the declared one."""
    agg = scored.groupBy("release_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tracks"),
        F.count_if(F.col("predicted_language") == POSITIVE_LANGUAGE).cast("bigint").alias("n_spanish"),
        F.count_if(F.col("predicted_language") == NEGATIVE_LANGUAGE).cast("bigint").alias("n_hindi"),
        F.min(F.when(F.col("declared").isNotNull(), F.struct("track_no", "declared"))).alias("_first"),
    )
    lang = (
        F.when(F.col("n_spanish") > F.col("n_hindi"), F.lit(POSITIVE_LANGUAGE))
        .when(F.col("n_spanish") < F.col("n_hindi"), F.lit(NEGATIVE_LANGUAGE))
        .otherwise(F.lit("Tie"))
    )
    out = agg.withColumn("release_language", lang).withColumn("declared", F.col("_first.declared"))
    mismatch = ~F.coalesce(F.col("declared") == F.col("release_language"), F.lit(False))
    return out.select("release_id", "n_tracks", "n_spanish", "n_hindi", "release_language", "declared", mismatch.alias("release_mismatch"))


def mismatch_rate_by_user(scored: DataFrame) -> DataFrame:
    """Per account: current tracks, disputed ones, undeclared ones and the disputed share."""
    agg = scored.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_tracks"),
        F.count_if("mismatch").cast("bigint").alias("n_mismatch"),
        F.count_if(F.col("declared").isNull()).cast("bigint").alias("n_undeclared"),
    )
    return agg.withColumn("mismatch_rate", F.col("n_mismatch") / F.col("n_tracks"))


VERDICTS = ("Spanish", "Hindi", "Other")


def review_agreement(verdicts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Reviewed submissions by (verdict, predicted language), all six cells, with their share."""
    joined = verdicts.join(predictions.select("submission_id", "predicted_language"), "submission_id")
    counts = joined.groupBy("verdict", "predicted_language").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    grid = verdicts.sparkSession.createDataFrame(
        [(v, p) for v in VERDICTS for p in (POSITIVE_LANGUAGE, NEGATIVE_LANGUAGE)], "verdict string, predicted_language string"
    )
    # The grid has six rows and the counts at most as many per verdict value.
    cells = grid.join(counts, ["verdict", "predicted_language"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    # Every reviewed submission lands in one of the six cells, so their sum is the total;
    # the window runs over the six-row grid only.
    total = F.sum("n").over(Window.partitionBy())
    return cells.select(
        "verdict", "predicted_language", "n",
        F.coalesce(F.try_divide(F.col("n").cast("double"), total.cast("double")), F.lit(0.0)).alias("share"),
    )
