"""Profiles of the raw and cleaned corpus, as grouped aggregations.

Column profiles unpivot the text columns into (column, value) pairs and
count each pair once; every statistic then comes from that one count table,
so a column is scanned once however many statistics are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklang.settings import SOURCE_FIELDS


def _value_counts(df: DataFrame, columns, by=()) -> DataFrame:
    pairs = df.select(*by, F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])))
    return pairs.groupBy(*by, "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def _column_stats(counts: DataFrame, by=()) -> DataFrame:
    non_null = F.col("value").isNotNull()
    top = F.min(F.when(non_null, F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value"))))
    return counts.groupBy(*by, "column_name").agg(
        F.sum("cnt").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(~non_null, F.col("cnt"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count_if(non_null).cast("bigint").alias("n_unique"),
        top.alias("_top"),
    ).select(
        *by, "column_name", "n_rows", "n_null", "n_unique",
        F.col("_top.value").alias("top"),
        F.coalesce(-F.col("_top.neg"), F.lit(0)).cast("bigint").alias("freq"),
    )


def duplicate_rows(df: DataFrame, fields, by=()) -> DataFrame:
    """Rows repeating an earlier row in ``fields`` (nulls equal), per ``by`` group."""
    groups = df.groupBy(*by, *fields).agg(F.count(F.lit(1)).alias("cnt"))
    return groups.groupBy(*by).agg(
        F.sum("cnt").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct"),
        F.sum(F.col("cnt") - 1).cast("bigint").alias("n_duplicates"),
    )


def profile_sources(corpus: DataFrame, fields=SOURCE_FIELDS, source_col: str = "source") -> DataFrame:
    """Per source and text column: rows, nulls, distinct values, top value, its count, duplicate rows."""
    stats = _column_stats(_value_counts(corpus, fields, by=(source_col,)), by=(source_col,))
    dups = duplicate_rows(corpus, fields, by=(source_col,)).select(source_col, F.col("n_duplicates").alias("n_duplicate_rows"))
    # One row per source: bounded by the number of sources.
    return stats.join(F.broadcast(dups), source_col).select(
        source_col, "column_name", "n_rows", "n_null", "n_unique", "top", "freq", "n_duplicate_rows"
    )


def describe_text(corpus: DataFrame, columns=(*SOURCE_FIELDS, "language")) -> DataFrame:
    """Per column: non-null count, distinct values, most frequent value (ties to the smallest) and its count."""
    stats = _column_stats(_value_counts(corpus, columns))
    return stats.select("column_name", (F.col("n_rows") - F.col("n_null")).alias("count"), F.col("n_unique").alias("unique"), "top", "freq")


def null_counts(df: DataFrame, columns) -> DataFrame:
    """Nulls per column, from one aggregation."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in columns])
    return agg.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_null")) for c in columns])))


def row_counts(corpus: DataFrame) -> DataFrame:
    """Rows per language plus a total row with a null language."""
    return corpus.rollup("language").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def label_counts(deduplicated: DataFrame, cleaned: DataFrame) -> DataFrame:
    a = deduplicated.groupBy("language").agg(F.count(F.lit(1)).cast("bigint").alias("n")).withColumn("stage", F.lit("deduplicated"))
    b = cleaned.groupBy("language").agg(F.count(F.lit(1)).cast("bigint").alias("n")).withColumn("stage", F.lit("cleaned"))
    return a.unionByName(b).select("stage", "language", "n")


def suffix_counts(before: DataFrame, after: DataFrame, field: str = "release_name", suffixes=("vol ", "vol")) -> DataFrame:
    """Rows whose field ends with each suffix, before and after the volume rule."""
    def counts(df, stage):
        agg = df.agg(*[F.count_if(F.col(field).endswith(s)).cast("bigint").alias(f"s{i}") for i, s in enumerate(suffixes)])
        return agg.select(
            F.inline(F.array(*[F.struct(F.lit(stage).alias("stage"), F.lit(s).alias("suffix"), F.col(f"s{i}").alias("n")) for i, s in enumerate(suffixes)]))
        )

    return counts(before, "before").unionByName(counts(after, "after"))


def duplicate_tracks_across_languages(deduplicated: DataFrame, fields=SOURCE_FIELDS) -> DataFrame:
    """Tracks (identical text fields, nulls equal) kept under both languages, with each kept id."""
    grouped = deduplicated.groupBy(*fields).agg(
        F.min(F.when(F.col("language") == "Spanish", F.col("row_id"))).alias("spanish_row_id"),
        F.min(F.when(F.col("language") == "Hindi", F.col("row_id"))).alias("hindi_row_id"),
    )
    return grouped.filter(F.col("spanish_row_id").isNotNull() & F.col("hindi_row_id").isNotNull())


def value_counts(df: DataFrame, column: str = "song_name") -> DataFrame:
    """Frequency of each non-null value, with distinct ranks (most frequent first, ties by value)."""
    from tracklang.operators.ranking import global_row_number

    counts = df.filter(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    ranked = global_row_number(counts, [F.col("n").desc(), F.col("value").asc()], name="rank")
    return ranked.select("value", "n", F.col("rank").cast("int"))
