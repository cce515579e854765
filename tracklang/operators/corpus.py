"""Row-level cleaning of the labelled corpus.

Each step is a ``DataFrame -> DataFrame`` function, so callers can chain
them with ``DataFrame.transform``.  Only deduplication shuffles; every other
step is a filter or a projection that Catalyst fuses into one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklang.functions import text as T
from tracklang.settings import (
    INTRO_PREFIX,
    MISSING_TOKENS,
    PLACEHOLDER_TITLES,
    POSITIVE_LANGUAGE,
    SOURCE_FIELDS,
)

CORPUS_COLUMNS = ("row_id", *SOURCE_FIELDS, "language")


def missing_to_null(df: DataFrame, fields=SOURCE_FIELDS, tokens=MISSING_TOKENS) -> DataFrame:
    """Turn missing-value tokens (exact match) into nulls."""
    return df.withColumns({f: F.when(~F.col(f).isin(*tokens), F.col(f)) for f in fields})


def dedup_rows(df: DataFrame, fields=(*SOURCE_FIELDS, "language"), key: str = "row_id") -> DataFrame:
    """Keep the row with the smallest id of each group of identical rows (nulls compare equal).

    A grouped ``min`` is used rather than ``dropDuplicates`` so the kept row
    is defined; partial aggregation runs before the shuffle, so a value
    repeated across a third of the table still costs one row per partition.
    """
    kept = df.groupBy(*fields).agg(F.min(key).alias(key))
    return kept.select(key, *[c for c in df.columns if c != key])


def drop_nulls(df: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """Drop rows with a null in any text field (written as a filter so it reaches the scan)."""
    cond = None
    for f in fields:
        c = F.col(f).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def _keep_null_or(c: Column, keep: Column) -> Column:
    return c.isNull() | keep


def drop_placeholder_titles(df: DataFrame, titles=PLACEHOLDER_TITLES, field: str = "song_name") -> DataFrame:
    """Drop rows whose title is exactly a placeholder; null titles stay."""
    c = F.col(field)
    return df.filter(_keep_null_or(c, ~c.isin(*titles)))


def drop_intro_titles(df: DataFrame, prefix: str = INTRO_PREFIX, field: str = "song_name") -> DataFrame:
    """Drop rows whose title starts with the prefix (case-sensitive); null titles stay."""
    c = F.col(field)
    return df.filter(_keep_null_or(c, ~c.startswith(prefix)))


def apply_text(df: DataFrame, fn, fields=SOURCE_FIELDS) -> DataFrame:
    """Apply a ``Column -> Column`` function to each text field."""
    return df.withColumns({f: fn(F.col(f)) for f in fields})


def normalize_fields(df: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """Full normalisation chain on each text field; no row is dropped."""
    return apply_text(df, T.normalize_text, fields)


def drop_empty_fields(df: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """Drop rows where a text field is exactly ''; nulls and blank-but-spaced values stay."""
    cond = None
    for f in fields:
        c = F.coalesce(F.col(f) != F.lit(""), F.lit(True))
        cond = c if cond is None else cond & c
    return df.filter(cond)


def strip_volume_suffix(df: DataFrame, field: str = "release_name") -> DataFrame:
    """Apply the volume-word rule to the release field."""
    return df.withColumn(field, T.strip_volume_suffix(F.col(field)))


def encode_label(df: DataFrame, positive: str = POSITIVE_LANGUAGE, language_col: str = "language") -> DataFrame:
    """Add ``label``: 1 where the language equals ``positive`` ignoring case, else 0."""
    label = F.when(F.lower(F.col(language_col)) == F.lit(positive.lower()), 1).otherwise(0)
    return df.withColumn("label", label.cast("bigint"))


def filter_by_language(df: DataFrame, language: str = POSITIVE_LANGUAGE) -> DataFrame:
    """Keep one language's rows, ignoring case."""
    return df.filter(F.lower(F.col("language")) == F.lit(language.lower()))


def find_emptied_rows(normalized: DataFrame, field: str = "song_name") -> DataFrame:
    """Rows of a normalised corpus whose field became exactly ''."""
    return normalized.filter(F.col(field) == F.lit(""))


def select_features(cleaned: DataFrame, fields: str = "all") -> DataFrame:
    """Predictors and target: all three text fields, or the title alone (others null)."""
    if fields not in ("all", "title"):
        raise ValueError("fields must be 'all' or 'title'")
    keep = set(SOURCE_FIELDS) if fields == "all" else {"song_name"}
    cols = [F.col(f) if f in keep else F.lit(None).cast("string").alias(f) for f in SOURCE_FIELDS]
    return cleaned.select("row_id", *cols, "label")


def pre_normalize(corpus: DataFrame) -> DataFrame:
    """Cleaning up to the text rules: missing tokens, dedup, nulls, placeholders, intros."""
    return (
        corpus.transform(missing_to_null)
        .transform(dedup_rows)
        .transform(drop_nulls)
        .transform(drop_placeholder_titles)
        .transform(drop_intro_titles)
    )


def clean_corpus(corpus: DataFrame, positive: str = POSITIVE_LANGUAGE) -> DataFrame:
    """The labelled training corpus.

    Order: missing tokens to null, dedup (label included), drop nulls,
    placeholders and intros, normalise text, drop emptied rows, volume rule,
    binary label.  Columns: row_id, artist_name, release_name, song_name,
    language, label.

    The row filters only read grouping columns of the dedup, so they run
    before its shuffle.  Normalised text is computed once per input row, next
    to the raw text, and carried through the dedup as an aggregate value:
    the empty-field filter then reads an aggregate output and is not pushed
    back below the shuffle, where it would evaluate the chain a second time.
    """
    keys = (*SOURCE_FIELDS, "language")
    prepared = (
        corpus.transform(missing_to_null)
        .transform(drop_nulls)
        .transform(drop_placeholder_titles)
        .transform(drop_intro_titles)
        .withColumns({f"_n_{f}": T.normalize_text(F.col(f)) for f in SOURCE_FIELDS})
    )
    deduped = prepared.groupBy(*keys).agg(
        F.min("row_id").alias("row_id"), *[F.first(f"_n_{f}").alias(f"_n_{f}") for f in SOURCE_FIELDS]
    )
    normalized = deduped.select("row_id", *[F.col(f"_n_{f}").alias(f) for f in SOURCE_FIELDS], "language")
    return (
        normalized.transform(drop_empty_fields)
        .transform(strip_volume_suffix)
        .transform(lambda d: encode_label(d, positive))
        .select(*CORPUS_COLUMNS, "label")
    )


CLEANING_STEPS = ("raw", "dedup", "drop_nulls", "drop_placeholders", "drop_intro", "drop_empty")


def cleaning_audit(corpus: DataFrame) -> DataFrame:
    """Rows left and removed after each cleaning step, per language.

    One shuffle: after dedup every surviving row gets the step that removes
    it (or none); a single aggregation then counts rows per language and
    step, and running sums turn removals into rows left.  The extra
    ``vol_suffix`` row counts releases changed by the volume rule.
    """
    raw = missing_to_null(corpus)
    raw_counts = raw.groupBy("language").agg(F.count(F.lit(1)).alias("n_raw"))
    deduped = dedup_rows(raw)
    nulls = None
    for f in SOURCE_FIELDS:
        c = F.col(f).isNull()
        nulls = c if nulls is None else nulls | c
    song = F.col("song_name")
    normalized = {f: T.normalize_text(F.col(f)) for f in SOURCE_FIELDS}
    empty = None
    for f in SOURCE_FIELDS:
        c = normalized[f] == F.lit("")
        empty = c if empty is None else empty | c
    release = normalized["release_name"]
    removed_at = (
        F.when(nulls, "drop_nulls")
        .when(song.isin(*PLACEHOLDER_TITLES), "drop_placeholders")
        .when(song.startswith(INTRO_PREFIX), "drop_intro")
        .when(empty, "drop_empty")
    )
    flagged = deduped.select(
        "language",
        removed_at.alias("removed_at"),
        (T.strip_volume_suffix(release) != release).alias("vol_changed"),
    )
    per_lang = flagged.groupBy("language").agg(
        F.count(F.lit(1)).alias("n_dedup"),
        *[F.count_if(F.col("removed_at") == s).alias(f"n_{s}") for s in CLEANING_STEPS[2:]],
        F.count_if(F.col("removed_at").isNull() & F.col("vol_changed")).alias("n_vol"),
    )
    counts = raw_counts.join(per_lang, "language", "left").na.fill(0)
    left = {"raw": F.col("n_raw"), "dedup": F.col("n_dedup")}
    running = F.col("n_dedup")
    for s in CLEANING_STEPS[2:]:
        running = running - F.col(f"n_{s}")
        left[s] = running
    prev = None
    rows = []
    for s in CLEANING_STEPS:
        removed = F.lit(0).cast("bigint") if prev is None else prev - left[s]
        rows.append(F.struct(F.lit(s).alias("step"), left[s].cast("bigint").alias("rows_left"), removed.cast("bigint").alias("rows_removed")))
        prev = left[s]
    rows.append(F.struct(F.lit("vol_suffix").alias("step"), prev.cast("bigint").alias("rows_left"), F.col("n_vol").cast("bigint").alias("rows_removed")))
    return counts.select("language", F.explode(F.array(*rows)).alias("r")).select(
        "r.step", "language", "r.rows_left", "r.rows_removed"
    )
