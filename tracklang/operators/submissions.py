"""Submitted track metadata: current rows, declared languages, late arrivals, reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tracklang.functions import text as T

SUBMISSION_COLUMNS = (
    "release_id", "track_no", "submission_id", "user_id", "artist_name", "release_name",
    "song_name", "declared_language", "submitted_at", "received_at",
)


def current_submissions(submissions: DataFrame) -> DataFrame:
    """One row per (release_id, track_no): the latest submitted_at wins, ties to the larger submission_id.

    A single grouped ``max`` over a struct ordered by (submitted_at,
    submission_id): redelivered copies are identical, so they cannot change
    the winner, and re-running on the same input or on input with repeated
    rows gives the same table.  Partial aggregation keeps a hot release or
    account from reaching the shuffle with more than one row per partition.
    """
    rest = [c for c in SUBMISSION_COLUMNS if c not in ("release_id", "track_no", "submitted_at", "submission_id")]
    win = F.max(F.struct("submitted_at", "submission_id", *rest)).alias("w")
    grouped = submissions.groupBy("release_id", "track_no").agg(win)
    return grouped.select("release_id", "track_no", *[F.col(f"w.{c}").alias(c) for c in SUBMISSION_COLUMNS if c not in ("release_id", "track_no")]).select(*SUBMISSION_COLUMNS)


def distinct_submissions(submissions: DataFrame) -> DataFrame:
    """One row per submission_id (redeliveries are identical copies)."""
    return submissions.dropDuplicates(["submission_id"])


def canonical_language(declared: "F.Column", aliases: DataFrame, df: DataFrame, out: str = "declared") -> DataFrame:
    """Join the alias table on the trimmed, lower-cased declared text; unmatched or blank gives null.

    Spark broadcasts the alias table as long as it is small.
    """
    key = F.lower(T.trim_whitespace(declared))
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("language").alias(out))
    keyed = df.withColumn("_alias", key)
    return keyed.join(lookup, "_alias", "left").drop("_alias")


def normalize_declared_language(submissions: DataFrame, aliases: DataFrame) -> DataFrame:
    """submission_id, declared_raw, declared (canonical language or null)."""
    subs = distinct_submissions(submissions.select("submission_id", "declared_language"))
    out = canonical_language(F.col("declared_language"), aliases, subs)
    return out.select("submission_id", F.col("declared_language").alias("declared_raw"), "declared")


def late_submissions(submissions: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Submissions that arrived more than ``threshold_seconds`` after they were submitted."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    late = submissions.filter(delay_us > F.lit(threshold_seconds * 1_000_000))
    late = distinct_submissions(late)
    return late.select(
        "submission_id", "release_id", "track_no", "submitted_at", "received_at",
        F.floor((F.unix_micros("received_at") - F.unix_micros("submitted_at")) / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"),
    )


def latest_reviews(reviews: DataFrame) -> DataFrame:
    """Per submission, the verdict of the latest review (ties to the larger review_id)."""
    latest = reviews.groupBy("submission_id").agg(F.max(F.struct("reviewed_at", "review_id", "verdict")).alias("r"))
    return latest.select("submission_id", F.col("r.verdict").alias("verdict"))


def declared_language_history(submissions: DataFrame, aliases: DataFrame) -> DataFrame:
    """The periods in which each release track was declared one language, in the order of submission.

    Neighbouring submissions with the same canonical language, or none, form
    a period, which lasts until the next one begins.  Redeliveries count once,
    and late rows take their place by ``submitted_at``, ties by submission_id.
    """
    subs = distinct_submissions(submissions.select("release_id", "track_no", "submission_id", "user_id", "declared_language", "submitted_at"))
    known = canonical_language(F.col("declared_language"), aliases, subs)
    track = Window.partitionBy("release_id", "track_no")
    order = track.orderBy("submitted_at", "submission_id")
    changed = (F.row_number().over(order) == 1) | ~F.col("declared").eqNullSafe(F.lag("declared").over(order))
    marked = known.withColumn("changed", changed).withColumn("period_no", F.count_if("changed").over(order).cast("int"))
    first = F.min(F.struct("submitted_at", "submission_id", "user_id", "declared")).alias("first")
    periods = marked.groupBy("release_id", "track_no", "period_no").agg(first, F.count(F.lit(1)).alias("n_submissions"))
    return periods.select(
        "release_id", "track_no", "period_no", "first.declared", "first.user_id", "first.submission_id",
        F.col("first.submitted_at").alias("valid_from"),
        F.lead("first.submitted_at").over(track.orderBy("period_no")).alias("valid_to"),
        "n_submissions",
    )
