"""The text operators applied to whole tables, one function of (spark, data_dir) each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tracklang.llm import (
    collocations,
    exact_dedup,
    licences,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    token_counts,
    url_filter,
    vector_codes,
    warc,
)
from tracklang.sources.tables import read_table

URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

ARCHIVE_DATE = "2026-01-01T00:00:00Z"


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and lines of documents that are a known licence text or notice."""
    return licences.find_licences(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str, block_list: str | None = None) -> DataFrame:
    """Every page's URL judged by rules for hosts and paths, and by a list of blocked sites.

    ``block_list`` names text files with one host, or host and path, a line;
    without it a short example list is used.
    """
    if block_list is None:
        names = spark.createDataFrame([(f"{n}.{e}",) for n in url_filter.BLOCKED_NAMES for e in url_filter.BLOCKED_ENDINGS], "key string")
    else:
        names = spark.read.text(block_list).selectExpr("trim(value) AS key").filter("key != ''")
    return url_filter.filter_urls(read_table(spark, data_dir, "pages"), list(URL_RULES), names)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text measures and whether it is good enough to train on."""
    return quality.score_documents(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix with fixed source weights takes."""
    return mixing.mix_documents(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a WARC archive of all pages says about each of them after writing and reading it."""
    return warc.archive_pages(read_table(spark, data_dir, "pages"), ARCHIVE_DATE)


def line_dedup_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return line_dedup.clean_documents(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates on pairs of words, at a similarity of 0.8."""
    found = near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), n_words=2)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts and the one that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def token_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each context limit would keep of the documents, in tokens and in whole documents."""
    return token_counts.context_limits(token_counts.length_histogram(read_table(spark, data_dir, "documents")))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding as a code of eight parts, and how far the code is from it."""
    return vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
