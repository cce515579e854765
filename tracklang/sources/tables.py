"""Readers for the Parquet tables the jobs consume."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklang.settings import SOURCE_FIELDS, SOURCES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One labelled source table with its id and the three text fields, all text as strings."""
    df = read_table(spark, data_dir, table)
    return df.select(F.col("row_id").cast("bigint"), *[F.col(c).cast("string") for c in SOURCE_FIELDS])


def tag_language(df: DataFrame, language: str) -> DataFrame:
    """Add a constant ``language`` column naming the source's language."""
    return df.withColumn("language", F.lit(language))


def union_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL of the tagged sources, aligned by column name."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def read_corpus(spark: SparkSession, data_dir: str, sources=SOURCES) -> DataFrame:
    """Both labelled sources, tagged with their language and stacked.

    Columns: row_id, artist_name, release_name, song_name, language.
    """
    return union_sources(*[tag_language(read_source(spark, data_dir, t), lang) for t, lang in sources])
