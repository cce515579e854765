"""Finding licence texts by the digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklang.llm.licence_texts import known_texts

# Lower-case spellings that mean the same in a licence, and the one that is looked up.
EQUIVALENT = (
    ("licence", "license"),
    ("sub-licens", "sublicens"),
    ("non-infring", "noninfring"),
    ("non-commerc", "noncommerc"),
    ("copyright owner", "copyright holder"),
    ("&", " and "),
    ("version ", "v"),
    ("v. ", "v"),
)

# How licences go on after the notice with the names of the holders, and such a notice, on lines of its own or not.
OPENINGS = ("permission is hereby granted", "permission to use, copy", "redistribution and use in source")
HOLDERS = rf"(?s)(?:copyright|\(c\)|©).{{0,2000}}?(?={'|'.join(OPENINGS)})"

# Lines that only name the holder of the copyright.
COPYRIGHT_LINE = r"(?m)^[^a-z0-9©\n]*(?:copyright *(?:\(c\)|©|[0-9]{4})|\(c\) *[0-9]{4}|©|all rights reserved).*$"


def canonical(text: Column) -> Column:
    """Lower-case words and numbers with single spaces between them, without copyright notices and in one spelling."""
    lower = F.lower(text)
    opens = lower.contains(OPENINGS[0]) | lower.contains(OPENINGS[1]) | lower.contains(OPENINGS[2])
    out = F.regexp_replace(F.when(opens, F.regexp_replace(lower, HOLDERS, "\n")).otherwise(lower), COPYRIGHT_LINE, "")
    for spelling, plain in EQUIVALENT:
        out = F.replace(out, F.lit(spelling), F.lit(plain))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def find_licences(docs: DataFrame, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per licence found: doc_id, line_no, licence.

    The whole text of each document and each of its lines are looked up, each
    as an entire text; ``line_no`` counts from 1 and is null for the whole
    text.  A text of one line is looked up once.  Null and empty texts match
    nothing, and repeated rows are reported as often as they occur.  ``known``
    lists (identifier, text); it goes to every task, so keep it to licences.
    """
    listed = docs.sparkSession.createDataFrame(known or known_texts(), "licence string, known string")
    digests = listed.select("licence", F.sha2(canonical(F.col("known")), 256).alias("digest")).distinct()
    lines = F.split("text", "\n")
    units = F.when(F.size(lines) > 1, F.concat(F.array("text"), lines)).otherwise(F.array("text"))
    texts = docs.select("doc_id", F.posexplode(units).alias("nth", "unit")).withColumn("plain", canonical(F.col("unit")))
    found = texts.filter("plain != ''").select("doc_id", "nth", F.sha2("plain", 256).alias("digest"))
    line = F.when(F.col("nth") > 0, F.col("nth"))
    return found.join(F.broadcast(digests), "digest").select("doc_id", line.alias("line_no"), "licence")
