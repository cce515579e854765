"""From raw documents to packed training sequences, in five stages that are each stored before the next begins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklang.llm import line_dedup, mixing, near_dedup, packing, quality
from tracklang.session import scratch_path
from tracklang.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that aren't prose worth training on."""
    return quality.keep_good(docs)


def line_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that an earlier document has."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return near_dedup.keep_one_of_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or cut back sources until each has its share of the words."""
    return mixing.mixed_texts(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay all tokens out in sequences of 4096."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_duplicates),
    ("near dedup", near_duplicates),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before has written to the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        store = scratch_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(store)
        docs = spark.read.parquet(store)
    return docs
