"""Mixing sources: how many words of each document go into a training mix with given source weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklang.llm.shared import WORD, freeze, prefix_sums, word_count

# Weights dealt to the sources in code-point order, over and over.
WEIGHTS = (5, 2, 1)

# A source is repeated at most this often.
MAX_EPOCHS = 3


def _group(source: str = "source") -> Column:
    """The source as a key that is never null: null sources form a group of their own."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def _sized(docs: DataFrame) -> DataFrame:
    key = F.xxhash64("doc_id", F.lit("mix"))
    return docs.select("doc_id", "source", _group().alias("group"), word_count(F.col("text")).alias("size"), key.alias("key"))


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: its size, its target and the whole and last partial epoch that reach it.

    The targets share all words by weight.  A target stops at ``max_epochs``
    times its source; what is left over goes to the other sources by weight
    until none is above its limit.  The final share per unit of weight is
    found directly: sources reach their limit in the order of limit / weight.
    The windows here see one row per source.
    """
    sources = sized.groupBy("group").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (nth % len(weights) + 1).cast("int"))
    limited = sources.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    everyone = Window.partitionBy()
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "group")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    # The first source that its share doesn't fill sets the share of all that follow.
    shared = limited.withColumn("share", left / onwards)
    level = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct((F.col("limit") / F.col("weight")).alias("at"), "group", "share"))).over(everyone)["share"]
    target = F.least("limit", F.col("weight") * F.coalesce(level, F.lit(0.0)))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0)
    return (
        shared.withColumn("target", target)
        .withColumn("budget", budget)
        .withColumn("epochs", epochs)
        .select("group", "source_size", "target", "epochs", (F.col("budget") - F.col("epochs") * F.col("source_size")).alias("rest"))
    )


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per document with the words the mix takes from it.

    Documents stand in the order of a hash of their id.  A source is taken
    whole as often as its target holds it, then once more up to the word at
    which the target is met.  Null texts have size 0; rows with equal ids are
    ordered by size, so every run takes the same.
    """
    sized = freeze(_sized(docs))
    targets = freeze(source_targets(sized, weights, max_epochs))
    placed = prefix_sums(sized, ["group"], "key", ["key", "doc_id", "size"], "size", "before", sized.count())
    last = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - F.col("before")))
    return placed.join(targets, "group").select(
        "doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"),
        "source", "epochs", last.alias("last_words"), "key",
    )


def mixed_texts(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: documents repeated as often as they are taken, with their own columns only.

    The document at which a source meets its target is cut after the last
    word taken.  Where that document is, is one row per source, so texts are
    never shuffled.  Rows equal in id and size are treated alike.
    """
    plan = mix_documents(docs, weights, max_epochs)
    whole = F.col("last_words") == F.col("size")
    # Up to this place in the order a source's last epoch takes documents whole; the next one is cut.
    place = F.struct("key", "doc_id", "size")
    cuts = plan.groupBy(_group().alias("_group")).agg(
        F.first("epochs").alias("_epochs"),
        F.max(F.when(whole & (F.col("size") > 0), place)).alias("_upto"),
        F.max(F.when(~whole & (F.col("last_words") > 0), F.struct(place.alias("place"), "last_words"))).alias("_cut"),
    )
    key = F.struct(F.xxhash64("row.doc_id", F.lit("mix")).alias("key"), F.col("row.doc_id").alias("doc_id"), word_count(F.col("row.text")).alias("size"))
    rows = docs.select(F.struct("*").alias("row"), _group().alias("_group")).withColumn("_place", key).join(freeze(cuts), "_group")
    cut_here = F.coalesce(F.col("_place") == F.col("_cut.place"), F.lit(False))
    taken_whole = F.coalesce(F.col("_place") <= F.col("_upto"), F.lit(False))
    pieces = F.split("row.text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")  # each word with the white space after it
    n_pieces = F.col("_cut.last_words") + F.col("row.text").rlike(r"^[\x20\x09-\x0D]").cast("long")
    head = F.rtrim(F.array_join(F.slice(pieces, 1, n_pieces.cast("int")), ""))
    times = F.col("_epochs").cast("int") + taken_whole.cast("int")
    whole_rows = rows.filter(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), times))).select("row.*")
    cut_row = F.col("row").withField("text", head)
    if "n_chars" in docs.columns:
        cut_row = cut_row.withField("n_chars", F.length(head).cast(docs.schema["n_chars"].dataType))
    return whole_rows.unionByName(rows.filter(cut_here).select(cut_row.alias("row")).select("row.*"))
