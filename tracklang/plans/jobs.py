"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the tables it needs from ``data_dir`` with ``sources`` and
returns a DataFrame; jobs that persist results write them under the
session's shared folder (``spark.checkpoint.dir``) and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import uuid

from tracklang.functions import text as T
from tracklang.operators import approx, bayes, corpus as C, features, metrics, near_rows, profiling, ranking, release_checks
from tracklang.operators.submissions import (
    SUBMISSION_COLUMNS,
    current_submissions as current_rows,
    declared_language_history as declared_history,
    distinct_submissions,
    late_submissions as late,
    latest_reviews,
    normalize_declared_language as normalize_declared,
)
from tracklang.plans import experiments as X
from tracklang.plans import ingest, model_store, reviews, scoring, tables, validation
from tracklang.session import scratch_path
from tracklang.sources.tables import read_corpus, read_source, read_table, tag_language, union_sources
from tracklang.sources.uploads import validation_report
from tracklang.settings import SOURCE_FIELDS, SOURCES, TEXT_FIELDS


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir)


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.split_corpus(_corpus(spark, data_dir))


# --- sources and row filters -------------------------------------------------


def tag_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source tagged with its language (the stacked result of both tag steps)."""
    return union_sources(*[tag_language(read_source(spark, data_dir, t), lang) for t, lang in SOURCES])


def union_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _corpus(spark, data_dir)


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedup_rows(_corpus(spark, data_dir))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_nulls(C.missing_to_null(_corpus(spark, data_dir)))


def drop_placeholder_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_placeholder_titles(_corpus(spark, data_dir))


def drop_intro_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_intro_titles(_corpus(spark, data_dir))


def filter_by_language(spark: SparkSession, data_dir: str, language: str = "Spanish") -> DataFrame:
    return C.filter_by_language(_corpus(spark, data_dir), language)


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.encode_label(_corpus(spark, data_dir)).select("row_id", "language", "label")


# --- text rules ----------------------------------------------------------------


def _text_job(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return C.apply_text(_corpus(spark, data_dir), fn)

    job.__doc__ = f"Apply ``{fn.__name__}`` to the three text fields of the corpus; no row is dropped."
    return job


collapse_whitespace = _text_job(T.collapse_whitespace)
fold_to_ascii = _text_job(T.fold_to_ascii)
lowercase = _text_job(T.lowercase)
squeeze_letters = _text_job(T.squeeze_letters)
squeeze_punctuation = _text_job(T.squeeze_punctuation)
squeeze_spaces = _text_job(T.squeeze_spaces)
strip_symbols = _text_job(T.strip_symbols)
reduce_repeats = _text_job(T.reduce_repeats)


def normalize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.normalize_fields(_corpus(spark, data_dir))


def drop_empty_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_empty_fields(C.normalize_fields(_corpus(spark, data_dir)))


def find_emptied_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.find_emptied_rows(C.normalize_fields(_corpus(spark, data_dir)))


def strip_volume_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.strip_volume_suffix(C.normalize_fields(_corpus(spark, data_dir)))


# --- cleaning --------------------------------------------------------------------


def clean_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both sources and write the corpus table to the shared folder; returns the stored table."""
    path = scratch_path(spark, "clean-corpus")
    C.clean_corpus(_corpus(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cleaning_audit(_corpus(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str, fields: str = "all") -> DataFrame:
    return C.select_features(C.clean_corpus(_corpus(spark, data_dir)), fields)


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    corpus = _corpus(spark, data_dir)
    return profiling.label_counts(C.dedup_rows(corpus), C.clean_corpus(corpus))


def suffix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    before = C.drop_empty_fields(C.normalize_fields(C.pre_normalize(_corpus(spark, data_dir))))
    return profiling.suffix_counts(before, C.strip_volume_suffix(before))


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    normalized = C.normalize_fields(_corpus(spark, data_dir))
    order = [F.col("song_name").asc_nulls_last(), F.col("row_id")]
    return ranking.global_row_number(normalized, order).select(
        "position", "row_id", "song_name", "artist_name", "release_name", "language"
    )


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 19) -> DataFrame:
    return ranking.sample_rows(_corpus(spark, data_dir), n, seed)


# --- features ---------------------------------------------------------------------


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.tokenize(C.clean_corpus(_corpus(spark, data_dir)), SOURCE_FIELDS)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = features.term_counts(C.clean_corpus(_corpus(spark, data_dir)), ("song_name",))
    return counts.select("row_id", "term", "n")


def multi_field_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.term_counts(C.clean_corpus(_corpus(spark, data_dir)), TEXT_FIELDS)


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_vocabulary(multi_field_term_counts(spark, data_dir))


# --- split and models -------------------------------------------------------------


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _split(spark, data_dir).select("row_id", "label", "split")


def train_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    split = _split(spark, data_dir)
    return split.filter(F.col("split") == "train").groupBy("label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def nb_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return bayes.fit_table(X.nb_model(_split(spark, data_dir)))


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.nb_predictions(_split(spark, data_dir))


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.knn_neighbors(_split(spark, data_dir))


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.knn_predictions(_split(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.accuracy(X.nb_predictions(_split(spark, data_dir)))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(X.nb_predictions(_split(spark, data_dir)))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(X.nb_predictions(_split(spark, data_dir)))


def nb_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.report(_split(spark, data_dir), "naive_bayes", "all_fields")


def nb_title_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.report(_split(spark, data_dir), "naive_bayes", "title_only")


def knn_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.report(_split(spark, data_dir), "knn", "all_fields")


def knn_title_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.report(_split(spark, data_dir), "knn", "title_only")


def approx_knn_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate nearest-neighbour classifier on all fields: classification report on the holdout."""
    return metrics.classification_report(X.approx_knn_predictions(_split(spark, data_dir), TEXT_FIELDS))


def knn_neighbor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the approximate search finds the exact neighbours, and how much farther away its own are."""
    return X.approx_knn_quality(_split(spark, data_dir))


def nb_train_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(X.nb_predictions(_split(spark, data_dir), TEXT_FIELDS, vocabulary="train"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.compare_models(_split(spark, data_dir))


def validate_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated accuracy with each artist in one fold, and with rows dealt singly, to see what known artists add."""
    return validation.fold_accuracy(validation.cross_validated_predictions(X.materialize(C.clean_corpus(_corpus(spark, data_dir)))))


def near_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows whose words are almost the same as those of others, with the group they form."""
    cleaned = X.materialize(C.clean_corpus(_corpus(spark, data_dir)))
    groups = near_rows.near_duplicate_groups(features.with_terms(cleaned, TEXT_FIELDS))
    return cleaned.select("row_id", "language").join(groups, "row_id")


# --- profiles ---------------------------------------------------------------------


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.row_counts(_corpus(spark, data_dir))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_text(_corpus(spark, data_dir))


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_rows(_corpus(spark, data_dir), (*SOURCE_FIELDS, "language")).select(
        "n_rows", "n_distinct", "n_duplicates"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_corpus(spark, data_dir), ("row_id", *SOURCE_FIELDS, "language"))


def value_counts(spark: SparkSession, data_dir: str, column: str = "song_name") -> DataFrame:
    return profiling.value_counts(_corpus(spark, data_dir), column)


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = union_sources(*[read_source(spark, data_dir, t).withColumn("source", F.lit(t)) for t, _ in SOURCES])
    return profiling.profile_sources(tagged)


def duplicate_tracks_across_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_tracks_across_languages(C.dedup_rows(_corpus(spark, data_dir)))


# --- approximations -----------------------------------------------------------------


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_terms(features.term_counts(C.clean_corpus(_corpus(spark, data_dir)), SOURCE_FIELDS))


def approx_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    top = approx.frequent_values(_corpus(spark, data_dir), "song_name", share=0.001)
    return top.select(F.col("value").alias("song_name"), F.col("n").alias("approx_n"))


# --- language model and submissions -----------------------------------------------------


# Folder of the saved language model; the suffix names the table layout, so models
# saved in an older layout are never loaded.
MODEL_DIR = "language_model_v2"

# The current-submissions table is updated by parts of its releases; fixed, as stored rows keep their bucket.
CURRENT_BUCKETS = 64


def _submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "track_submissions")


def _aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "language_aliases")


CORPUS_TABLES = tuple(t for t, _ in SOURCES)


def corpus_state(spark: SparkSession, data_dir: str, sources: tuple[str, ...] = CORPUS_TABLES) -> str:
    """Changes whenever a file of the tables is added, removed or written again; reads no column."""
    names = ("file_path", "file_size", "file_modification_time")
    parts = [read_table(spark, data_dir, t).select(*(f"_metadata.{n}" for n in names)) for t in sources]
    files = union_sources(*parts).distinct()
    return str(files.agg(F.sum(F.xxhash64(*names).cast("decimal(38,0)"))).first()[0])


def _train_and_save(spark: SparkSession, data_dir: str, path: str, state: str) -> str:
    model = scoring.train_language_model(_corpus(spark, data_dir))
    return model_store.save_model(model, path, model_store.cleaning_settings() | {"corpus_state": state})


def train_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the whole cleaned corpus, save the model (new version) and return its term table."""
    path = tables.table_path(spark, MODEL_DIR, data_dir)
    version = _train_and_save(spark, data_dir, path, corpus_state(spark, data_dir))
    return scoring.model_table(model_store.load_model(spark, path, version))


def saved_model(spark: SparkSession, data_dir: str) -> bayes.NaiveBayesModel:
    """The newest saved language model for this input folder; trained first if there is none or its corpus has changed."""
    path = tables.table_path(spark, MODEL_DIR, data_dir)
    state, version = corpus_state(spark, data_dir), model_store.latest_version(spark, path)
    if version is None or model_store.load_settings(spark, path, version).get("corpus_state") != state:
        version = _train_and_save(spark, data_dir, path, state)
    return model_store.load_model(spark, path, version)


def score_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    model = saved_model(spark, data_dir)
    subs = distinct_submissions(_submissions(spark, data_dir)).select("submission_id", *SOURCE_FIELDS)
    return scoring.predict_language(model, subs, "submission_id").select("submission_id", "predicted_language", "score_margin")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the trained model, save it, load it in a new session and predict again."""
    model = scoring.train_language_model(_corpus(spark, data_dir))
    path = tables.table_path(spark, "roundtrip_model", data_dir) + "-" + uuid.uuid4().hex[:8]
    model_store.save_model(model, path)
    other = spark.newSession()
    reloaded = model_store.load_model(other, path)
    subs = distinct_submissions(_submissions(spark, data_dir)).select("submission_id", *SOURCE_FIELDS)
    before = scoring.predict_language(model, subs, "submission_id").select("submission_id", F.col("predicted_language").alias("prediction_before"))
    subs_other = other.read.parquet(*subs.inputFiles()).transform(distinct_submissions).select("submission_id", *SOURCE_FIELDS)
    after = scoring.predict_language(reloaded, subs_other, "submission_id").select("submission_id", F.col("predicted_language").alias("prediction_after"))
    stored = tables.table_path(spark, "roundtrip_after", data_dir) + "-" + uuid.uuid4().hex[:8]
    after.write.parquet(stored)
    return before.join(spark.read.parquet(stored), "submission_id", "full")


def normalize_declared_language(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_declared(_submissions(spark, data_dir), _aliases(spark, data_dir))


def current_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all submissions into the persistent current table and return its new version."""
    path = tables.table_path(spark, "current_buckets", data_dir)
    return merge_current(spark, _submissions(spark, data_dir), path)


def merge_current(spark: SparkSession, new_rows: DataFrame, path: str) -> DataFrame:
    """Upsert ``new_rows`` into the current table at ``path``; returns the whole table.

    Only the buckets of releases that ``new_rows`` touches are written again.
    """
    bucket = F.pmod(F.xxhash64("release_id"), F.lit(CURRENT_BUCKETS)).cast("int")
    rows = new_rows.select(*SUBMISSION_COLUMNS).withColumn("bucket", bucket)
    previous = tables.read_buckets(spark, path)
    if previous is not None:
        touched = rows.select("bucket").distinct()
        rows = rows.unionByName(previous.join(touched, "bucket", "left_semi"))
    tables.write_buckets(current_rows(rows).withColumn("bucket", bucket), path)
    current = tables.read_buckets(spark, path)
    return current_rows(new_rows) if current is None else current.select(*SUBMISSION_COLUMNS)


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_rows(_submissions(spark, data_dir))
    return scoring.score_current(saved_model(spark, data_dir), current, _aliases(spark, data_dir))


def score_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current submissions with the saved model and write the scored table (new version)."""
    path = tables.table_path(spark, "scored_submissions", data_dir)
    version = tables.write_version(_scored(spark, data_dir), path)
    return spark.read.parquet(f"{path}/{version}")


def language_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _scored(spark, data_dir)
    return scored.filter("mismatch").select("release_id", "track_no", "submission_id", "user_id", "declared", "predicted_language")


def release_language_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.release_language_vote(_scored(spark, data_dir))


def mismatch_rate_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.mismatch_rate_by_user(_scored(spark, data_dir))


def mismatch_review_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    verdicts = latest_reviews(read_table(spark, data_dir, "language_reviews"))
    subs = distinct_submissions(_submissions(spark, data_dir).join(verdicts.select("submission_id"), "submission_id", "left_semi"))
    model = saved_model(spark, data_dir)
    pred = scoring.predict_language(model, subs.select("submission_id", *SOURCE_FIELDS), "submission_id")
    return scoring.review_agreement(verdicts, pred)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "language_reviews")


# Tables that the retrained model learns from.
REVIEWED_TABLES = (*CORPUS_TABLES, "track_submissions", "language_reviews")

RETRAINED_DIR = "retrained_model"
PUBLISHED_DIR = "published_model"


def _reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.materialize(reviews.reviewed_submissions(_submissions(spark, data_dir), _reviews(spark, data_dir)))


def _retrain_and_save(spark: SparkSession, data_dir: str, reviewed: DataFrame) -> bayes.NaiveBayesModel:
    path = tables.table_path(spark, RETRAINED_DIR, data_dir)
    state = corpus_state(spark, data_dir, REVIEWED_TABLES)
    model = scoring.train_language_model(_corpus(spark, data_dir), reviewed.filter("split = 'train'"))
    version = model_store.save_model(model, path, model_store.cleaning_settings() | {"corpus_state": state})
    return model_store.load_model(spark, path, version)


def retrained_model(spark: SparkSession, data_dir: str) -> bayes.NaiveBayesModel:
    """The newest saved model that learned from reviews; trained first if there is none or its input has changed."""
    path = tables.table_path(spark, RETRAINED_DIR, data_dir)
    version = model_store.latest_version(spark, path)
    if version and model_store.load_settings(spark, path, version)["corpus_state"] == corpus_state(spark, data_dir, REVIEWED_TABLES):
        return model_store.load_model(spark, path, version)
    return _retrain_and_save(spark, data_dir, _reviewed(spark, data_dir))


def retrain_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a second model with reviewers' verdicts added, and publish the one that is better on held-out reviews.

    The better model is saved under a name of its own; the current model stays as it was.
    """
    reviewed = _reviewed(spark, data_dir)
    models = {"current": saved_model(spark, data_dir), "retrained": _retrain_and_save(spark, data_dir, reviewed)}
    scores = {name: reviews.accuracy_on_reviews(model, reviewed.filter("split = 'test'")) for name, model in models.items()}
    better = "retrained" if (scores["retrained"][1] or 0) > (scores["current"][1] or 0) else "current"
    model_store.save_model(models[better], tables.table_path(spark, PUBLISHED_DIR, data_dir))
    learned = {name: model.scalars()["n_rows_0"] + model.scalars()["n_rows_1"] for name, model in models.items()}
    rows = [(name, learned[name], *scores[name], name == better) for name in models]
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, accuracy double, published boolean")


def preview_retrained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases that would change language if the retrained model replaced the current one."""
    current, aliases = current_rows(_submissions(spark, data_dir)), _aliases(spark, data_dir)
    models = saved_model(spark, data_dir), retrained_model(spark, data_dir)
    scored = [X.materialize(scoring.score_current(model, current, aliases)) for model in models]
    return reviews.changed_releases(*scored, scoring.release_language_vote)


def settle_release_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each release's language for delivery; releases in dispute are written apart, for review.

    Both parts appear at once, as folders ``outcome=settled`` and ``outcome=held`` of one version.
    """
    settled = reviews.settle_releases(release_language_vote(spark, data_dir), _submissions(spark, data_dir), _reviews(spark, data_dir))
    rows = settled.withColumn("outcome", F.when(F.col("status") == "held", "held").otherwise("settled"))
    path = tables.table_path(spark, "settled_releases", data_dir)
    version = tables.write_version(rows, path, apart="outcome")
    return spark.read.schema(rows.schema).parquet(f"{path}/{version}").drop("outcome")


def explain_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words that decided each prediction that disputes a declared language, as evidence for user and reviewer."""
    model, current = saved_model(spark, data_dir), current_rows(_submissions(spark, data_dir))
    disputed = scoring.score_current(model, current, _aliases(spark, data_dir)).filter("mismatch").select("submission_id", "predicted_language")
    return reviews.deciding_terms(model, X.materialize(current.join(disputed, "submission_id")))


def check_release_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """What submitters must complete or correct in their current tracks before delivery."""
    return release_checks.release_problems(current_rows(_submissions(spark, data_dir)), _aliases(spark, data_dir))


def suspect_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue tracks that are probably filed under the wrong language."""
    return validation.suspect_labels(C.clean_corpus(_corpus(spark, data_dir)))


def model_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week by week: words that the saved model doesn't know, its predictions, and its accuracy on reviewed tracks."""
    return reviews.fit_by_week(saved_model(spark, data_dir), _submissions(spark, data_dir), _reviews(spark, data_dir))


def declared_language_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who declared which language for each release track, and from when to when."""
    return declared_history(_submissions(spark, data_dir), _aliases(spark, data_dir))


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return late(_submissions(spark, data_dir))


# --- uploads ---------------------------------------------------------------------------


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load uploads that weren't loaded before; returns all valid records that the store holds."""
    store = tables.table_path(spark, "uploads", data_dir)
    ingest.ingest_uploads(read_table(spark, data_dir, "metadata_uploads"), _aliases(spark, data_dir), store)
    return ingest.loaded_records(spark, store)


def screen_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's declared language with its tracks; those to correct are in the folder ``to_correct=true``."""
    uploads = read_table(spark, data_dir, "metadata_uploads")
    screened = reviews.screen_uploads(saved_model(spark, data_dir), uploads, _aliases(spark, data_dir))
    rows = screened.withColumn("to_correct", F.col("status").isin("disputed", "undeclared"))
    path = tables.table_path(spark, "screened_uploads", data_dir)
    version = tables.write_version(rows, path, apart="to_correct")
    return spark.read.schema(rows.schema).parquet(f"{path}/{version}").drop("to_correct")


def upload_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_report(read_table(spark, data_dir, "metadata_uploads"))
