"""Removing passages that repeat across documents, with a suffix array over their lines.

Each document is a sequence of lines.  Its suffixes, one per line, are ordered
by their first line, then by their first two, four and so on: each round sorts
pairs of ranks of the round before.  Suffixes of equal rank share their first
lines, so the groups of suffixes that share at least a passage's length are
the repeated passages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklang.llm.shared import freeze, word_count

# Shorter repeated runs are ordinary: greetings, headings, single sentences.
MIN_WORDS = 50


def _document() -> Column:
    """A key for a row that is never null; rows equal in id and text share it."""
    return F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("null")), F.xxhash64("text").cast("string"))


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Give suffixes a ``rank`` in the order of ``keys``; those whose keys occur once are left out.

    The distinct keys are sorted over all tasks, and numbered in that order.
    """
    repeated = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(*keys)
    n = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = repeated.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    ranks = freeze(ordered.select(*keys, F.monotonically_increasing_id().alias("new")))
    return freeze(suffixes.join(ranks, keys).drop(*keys).withColumnRenamed("new", "rank"))


def _passages(lines: DataFrame, min_words: int) -> DataFrame:
    """(doc, line, length): the shortest passages of ``min_words`` words that begin or end at each line, where repeated lines last that long.

    Every line of a longer repeated run lies in such a passage of that run, so
    together they cover it from its first line to its last.  Each line asks for
    the first line that ends min_words further on; going through lines and
    questions backwards, that is the last line passed.  The same question on
    negated places finds the passages that end at a line.
    """
    order = Window.partitionBy("doc").orderBy("line")
    section = lines.withColumn("section", F.col("line") - F.row_number().over(order))
    so_far = F.sum("words").over(Window.partitionBy("doc", "section").orderBy("line"))
    ends = section.withColumn("end", so_far).withColumn("start", F.col("end") - F.col("words"))
    # A line is an answer by its end and asks by its start.
    answer = lambda end, line: (end.alias("at"), F.lit(None).cast("int").alias("asks"), line.alias("last"))
    question = lambda start, line: ((start + min_words).alias("at"), line.alias("asks"), F.lit(None).cast("int").alias("last"))
    start, end, line = F.col("start"), F.col("end"), F.col("line")
    ways = [(F.lit(False).alias("back"), start, end, line), (F.lit(True).alias("back"), -end, -start, -line)]
    both = F.array(*(F.struct(back, *e) for back, s, t, x in ways for e in (answer(t, x), question(s, x))))
    events = ends.select("doc", "section", F.explode(both).alias("e")).select("doc", "section", "e.*")
    backwards = Window.partitionBy("doc", "section", "back").orderBy(F.col("at").desc(), F.col("asks").isNotNull())
    found = events.withColumn("last", F.min("last").over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.when(F.col("back"), -F.col("last")).otherwise(F.col("asks"))
    return found.filter("asks is not null and last is not null").select("doc", first.alias("line"), (F.col("last") - F.col("asks") + 1).alias("length")).distinct()


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc, runs): for each document the maximal runs of lines that are later copies, as (first, last) from 0.

    A run counts when it holds at least ``min_words`` words and the same lines
    follow each other earlier: in a document with a smaller id, or further up
    in the same one.  Documents without an id come last.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).filter("text is not null").select("doc_id", "text", _document().alias("doc"))
    parts = F.transform(F.split("text", "\n"), lambda x: F.struct(F.unhex(F.md5(x)).alias("id"), word_count(x).alias("words")))
    whole = texts.select("doc", "doc_id", parts.alias("parts")).groupBy("doc").agg(F.first("doc_id").alias("doc_id"), F.first("parts").alias("parts"))
    lines = freeze(whole.select("doc", "doc_id", F.posexplode("parts").alias("line", "part")).select("doc", "doc_id", "line", "part.*"))

    level = _ranked(lines, ["id"])
    lengths = freeze(_passages(level.select("doc", "line", "words"), min_words))
    longest = lengths.agg(F.max("length")).first()[0] or 0
    passages, size = [], 1
    while size <= longest:
        # Two overlapping halves of ``size`` lines cover a passage of up to twice as many.
        here = lengths.filter((F.col("length") >= size) & (F.col("length") < 2 * size))
        end = level.select("doc", (F.col("line") + size).alias("stop"), F.col("rank").alias("end_rank"))
        asked = level.join(here, ["doc", "line"]).withColumn("stop", F.col("line") + F.col("length"))
        passages.append(asked.join(end, ["doc", "stop"]).select("doc", "doc_id", "line", "length", "rank", "end_rank"))
        if 2 * size > longest:
            break
        ahead = Window.partitionBy("doc").orderBy("line").rangeBetween(size, size)
        pairs = level.withColumn("next", F.first("rank").over(ahead)).filter("next is not null").withColumnRenamed("rank", "head")
        level = _ranked(pairs, ["head", "next"])
        size *= 2
    if not passages:
        return lines.select("doc", F.array(F.struct(F.col("line").alias("first"), F.col("line").alias("last"))).alias("runs")).limit(0)

    everything = passages[0]
    for p in passages[1:]:
        everything = everything.union(p)
    everything = freeze(everything.withColumn("place", F.struct(F.col("doc_id").isNull(), "doc_id", "doc", "line")))
    group = ["length", "rank", "end_rank"]
    first = everything.groupBy(*group).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    copies = everything.join(first, group).filter("place != first").select("doc", "line", (F.col("line") + F.col("length") - 1).alias("last"))
    # Overlapping and adjoining copies form one run.
    order = Window.partitionBy("doc").orderBy("line")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = copies.withColumn("begins", F.when(F.coalesce(F.col("line") > reach + 1, F.lit(True)), F.col("line")))
    runs = begins.withColumn("first", F.max("begins").over(order)).groupBy("doc", "first").agg(F.max("last").alias("last"))
    return runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))


def _cleaned(docs: DataFrame, min_words: int) -> DataFrame:
    runs = freeze(repeated_runs(docs, min_words)).withColumnRenamed("doc", "_doc")
    keyed = docs.withColumn("text", F.col("text").cast("string")).select(F.struct("*").alias("row"), _document().alias("_doc"))
    kept = F.filter(F.split("row.text", "\n"), lambda x, i: ~F.exists("runs", lambda r: (i >= r["first"]) & (i <= r["last"])))
    return keyed.join(runs, "_doc", "left").withColumn("kept", F.when(F.col("runs").isNotNull(), kept))


def clean_documents(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: its text without later copies, the runs removed and how many lines they had.

    Null and empty texts stay as they are.  Rows equal in id and text are one
    document and lose the same lines.
    """
    n = F.aggregate("runs", F.lit(0), lambda a, r: a + r["last"] - r["first"] + 1)
    text = F.coalesce(F.array_join("kept", "\n"), F.col("row.text"))
    return _cleaned(docs, min_words).select("row.doc_id", text.alias("text"), F.coalesce(n, F.lit(0)).alias("n_removed_lines"), F.col("runs").alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without later copies, with their own columns; documents of which nothing is left are gone."""
    text = F.array_join("kept", "\n")
    row = F.col("row").withField("text", text)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType))
    left = F.col("kept").isNull() | F.exists("kept", lambda x: word_count(x) > 0)
    return _cleaned(docs, min_words).filter(left).select(F.when(F.col("kept").isNull(), F.col("row")).otherwise(row).alias("row")).select("row.*")
