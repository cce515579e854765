"""Exact deduplication that takes very frequent texts out before the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklang.llm.shared import SPACES, freeze

# Texts that make up at least this share of the rows are resolved without a shuffle; at most 1 / share exist.
FREQUENT_SHARE = 0.001


def duplicate_groups(docs: DataFrame, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document with the row that stays for its text.

    Texts are equal when they are the same after each run of white space
    became one space; a null text counts as empty.  Of equal texts the
    smallest ``doc_id`` stays.  Null ids come last, and of rows that repeat
    an id exactly one is ``kept``.

    A Misra-Gries pass proposes frequent digests.  Those whose exact count
    confirms them go to every task as a table of at most 1 / frequent_share
    rows; all others are grouped by an ordinary shuffle.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), SPACES, " ")
    rows = freeze(docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.monotonically_increasing_id().alias("row")))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    size = F.count(F.lit(1)).alias("group_size")

    proposed = rows.select(F.hex("digest").alias("d")).stat.freqItems(["d"], frequent_share)
    proposed = proposed.select(F.explode("d_freqItems").alias("d")).select(F.unhex("d").alias("digest"))
    counted = rows.join(F.broadcast(proposed), "digest").groupBy("digest").agg(first, size)
    frequent = freeze(counted.filter(F.col("group_size") >= F.lit(frequent_share * rows.count())))

    hot = rows.join(F.broadcast(frequent), "digest")
    rest = rows.join(F.broadcast(frequent), "digest", "left_anti")
    group = rest.groupBy("digest").agg(first, size)
    return hot.unionByName(rest.join(group, "digest")).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
