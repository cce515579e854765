"""Word-count features.

Counting happens inside each row (``term_counts`` over the row's token
array), so building the long count table is a narrow transformation with no
shuffle.  Each field is its own feature space: the key of a feature is
``(field, term)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklang.functions import text as T
from tracklang.operators.ranking import global_row_number
from tracklang.settings import TEXT_FIELDS


def tokenize(df: DataFrame, fields=TEXT_FIELDS, key: str = "row_id") -> DataFrame:
    """One row per (row, field) with the field's token list; null fields give an empty list."""
    per_field = F.array(
        *[F.struct(F.lit(f).alias("field"), F.coalesce(T.tokens(F.col(f)), F.array().cast("array<string>")).alias("tokens")) for f in fields]
    )
    return df.select(key, F.inline(per_field))


def _field_terms(field: str):
    counts = T.term_counts(T.tokens(F.col(field)), F.lit(field).alias("field"))
    return F.coalesce(counts, F.array().cast("array<struct<field:string,term:string,n:bigint>>"))


def with_terms(df: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """Add ``terms`` (array of field, term, n) and ``norm2`` (sum of squared counts) to each row."""
    per_field = [_field_terms(f) for f in fields]
    terms = F.flatten(F.array(*per_field)) if len(per_field) > 1 else per_field[0]
    out = df.withColumn("terms", terms)
    norm2 = F.aggregate("terms", F.lit(0).cast("bigint"), lambda acc, s: acc + s["n"] * s["n"])
    return out.withColumn("norm2", norm2)


def explode_terms(df: DataFrame, keep=("row_id",)) -> DataFrame:
    """Long count table ``(*keep, field, term, n)`` from rows carrying ``terms``; token-less rows vanish."""
    return df.select(*keep, F.inline("terms"))


def term_counts(df: DataFrame, fields=TEXT_FIELDS, keep=("row_id",)) -> DataFrame:
    """``(*keep, field, term, n)`` with n > 0 for each term of each field."""
    return explode_terms(with_terms(df, fields), keep)


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Distinct (field, term) with ``term_index``: 0-based position within the field in binary order."""
    distinct = counts.select("field", "term").distinct()
    numbered = global_row_number(distinct, [F.col("field"), F.col("term")], name="_pos")
    starts = numbered.groupBy("field").agg(F.min("_pos").alias("_start"))
    # One row per field: bounded by the number of text fields.
    return numbered.join(F.broadcast(starts), "field").select(
        "field", "term", (F.col("_pos") - F.col("_start")).alias("term_index")
    )
