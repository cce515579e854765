"""What a submitter must complete or correct before a release can be delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklang.functions import text as T
from tracklang.operators.submissions import canonical_language
from tracklang.settings import MISSING_TOKENS, PLACEHOLDER_TITLES


def comparable(field: str) -> Column:
    """The field without regard to case and white space; null where the text is missing."""
    text = F.lower(T.collapse_whitespace(T.trim_whitespace(F.col(field))))
    return F.when(~F.col(field).isin(*MISSING_TOKENS) & (text != ""), text)


def release_problems(current: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per current track and problem: release_id, track_no, problem, submission_id, user_id.

    Missing values are reported as such and never compared.  Names and
    languages are compared by their smallest and largest value per release,
    so a release with very many tracks is summed up before it is shuffled.
    """
    tracks = canonical_language(F.col("declared_language"), aliases, current)
    tracks = tracks.withColumns({"artist": comparable("artist_name"), "release": comparable("release_name"), "title": comparable("song_name")})
    differs = lambda c: F.coalesce(F.min(c) != F.max(c), F.lit(False))
    releases = tracks.groupBy("release_id").agg(differs("release").alias("names_differ"), differs("declared").alias("languages_differ"))
    titles = tracks.filter("title is not null").groupBy("release_id", "title").agg(F.count(F.lit(1)).alias("same_title")).filter("same_title > 1")
    known = tracks.join(releases, "release_id").join(titles, ["release_id", "title"], "left")
    problems = {
        "missing_text": F.col("artist").isNull() | F.col("release").isNull() | F.col("title").isNull(),
        "placeholder_title": F.col("song_name").isin(*PLACEHOLDER_TITLES),
        "repeated_title": F.col("same_title").isNotNull(),
        "release_name_differs": F.col("names_differ") & F.col("release").isNotNull(),
        "no_language": F.col("declared").isNull(),
        "language_differs": F.col("languages_differ") & F.col("declared").isNotNull(),
    }
    found = F.array_compact(F.array(*(F.when(rule, F.lit(name)) for name, rule in problems.items())))
    return known.select("release_id", "track_no", F.explode(found).alias("problem"), "submission_id", "user_id")
