"""Phrases whose words occur together far more often than apart.

Only the longest windows are counted: the five words from each place on, or
fewer where the piece of text ends.  ROLLUP then sums them over ever shorter
prefixes, which gives the frequency of every phrase of one to five words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklang.llm.shared import freeze
from tracklang.llm.tokens import slices

MAX_WORDS = 5
MIN_COUNT = 100
TOP = 2000
NO_LANGUAGE = "und"

# Buckets of a table that tells rare words and runs, in parts of 2**16: 16 MB of bits whatever the corpus.
# With a larger corpus more rare runs share a bucket with others, so fewer windows are cut short; the result stays.
BUCKET_BITS = 27
PART = 1 << 16

# What each byte of a text becomes: A-Z lower-case, tabs spaces, and marks that end a piece line feeds.
BYTES = np.arange(256, dtype=np.uint8)
BYTES[65:91] += 32
BYTES[9] = 32
BYTES[[10, 11, 12, 13, *b".,;:!?"]] = 10

# Counted windows that a task holds to add up equal ones before it hands them on; about 100 MB.
HELD_WINDOWS = 1_000_000

COLUMNS = [f"w{i + 1}" for i in range(MAX_WORDS)]


def _words(batch: pa.RecordBatch) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """All words of a batch (text, lang) in order: codes, the words they stand for, document numbers, and whether the next word continues the piece."""
    texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]]
    bounds = bounds - bounds[0]
    inside = (data != 32) & (data != 10)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    opening = bounds[:-1][np.diff(bounds) > 0]
    begins[opening] = inside[opening]
    start = np.flatnonzero(begins)
    offsets = np.append(np.cumsum(inside)[start] - 1, inside.sum()).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[inside])).dictionary_encode()
    doc = np.searchsorted(bounds, start, side="right") - 1
    piece = np.cumsum(data == 10)[start]
    goes_on = np.append((doc[1:] == doc[:-1]) & (piece[1:] == piece[:-1]), False)[: len(start)]
    return words.indices.to_numpy(), words.dictionary, doc, goes_on


class _Runs:
    """The words of a batch, and which runs of one to three words from each place on may be frequent."""

    def __init__(self, batch: pa.RecordBatch, tables: list) -> None:
        self.codes, self.words, self.doc, self.goes_on = _words(batch)
        hashed = pd.util.hash_array(self.words.to_numpy(zero_copy_only=False), categorize=False)[self.codes]
        self.lang = batch.column("lang").dictionary_encode()
        names = pd.util.hash_array(self.lang.dictionary.to_numpy(zero_copy_only=False), categorize=False)
        # Equal runs of one language get the same bucket everywhere.
        word = hashed * np.uint64(0x9E3779B97F4A7C15) + names[self.lang.indices.to_numpy()[self.doc]]
        pair = word * np.uint64(0xBF58476D1CE4E5B9) + np.roll(hashed, -1)
        spread = lambda x: ((x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)) >> np.uint64(64 - BUCKET_BITS)
        self.word, self.pair = spread(word), spread(pair)
        self.often, self.pairs = np.ones(len(word), bool), self.goes_on
        if tables:
            self.often, self.pairs = self._met(tables[0], self.word), self.goes_on & self._met(tables[0], self.pair)
            self.triple = spread(pair * np.uint64(0xD6E8FEB86659FD93) + np.roll(hashed, -2))
            self.triples = self.pairs & self.ahead(self.pairs, 1)
        if len(tables) > 1:
            self.triples &= self._met(tables[1], self.triple)

    def _met(self, table, bucket: np.ndarray) -> np.ndarray:
        return (table.value[bucket >> np.uint64(3)] >> (bucket & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def ahead(self, flags: np.ndarray, n: int) -> np.ndarray:
        """What holds ``n`` words further on; nothing does after the end."""
        return np.append(flags[n:], np.zeros(min(n, len(flags)), bool))


def _count_buckets(tables: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(part, places, counts): the buckets of words and pairs, or with their table those of triples; one row for each part."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            runs = _Runs(batch, tables)
            met = runs.triple[runs.triples] if tables else np.concatenate([runs.word, runs.pair[runs.pairs]])
            found, n = np.unique(met.astype(np.uint32), return_counts=True)
            part = found // PART
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(found)] if len(found) else [0]
            places, counts = (found % PART).astype("<u2"), n.astype("<u4")
            rows = [(places[a:b].tobytes(), counts[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]], pa.int32()), *(pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1))], ["part", "places", "counts"])

    return count


def _frequent(min_count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up rows sorted by ``part`` and return a bit for each bucket that is met ``min_count`` times."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("part", "places", "counts"))))
        for part, same in groupby(rows, key=lambda row: row[0]):
            total = np.zeros(PART, np.int64)
            for _, places, counts in same:
                total[np.frombuffer(places, "<u2")] += np.frombuffer(counts, "<u4")
            yield pa.RecordBatch.from_pylist([{"part": part, "bits": np.packbits(total >= min_count, bitorder="little").tobytes()}], pa.schema({"part": pa.int32(), "bits": pa.binary()}))

    return add


def frequent_buckets(texts: DataFrame, min_count: int, tables: list) -> np.ndarray:
    """The next table of bits: a word, pair or triple whose bucket has none occurs less than ``min_count`` times."""
    counts = texts.mapInArrow(_count_buckets(tables), "part int, places binary, counts binary")
    found = counts.repartition("part").sortWithinPartitions("part").mapInArrow(_frequent(min_count), "part int, bits binary")
    bits = np.zeros(((1 << BUCKET_BITS) // PART, PART // 8), np.uint8)
    for row in found.collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _added_up(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """The same windows with equal ones of neighbouring tables added up."""
    held, n = [], 0
    for table in tables:
        held.append(table)
        n += table.num_rows
        if n > HELD_WINDOWS:
            held = [_sum_equal(held)]
            n = held[0].num_rows
            if n > HELD_WINDOWS // 2:
                yield held[0]
                held, n = [], 0
    if held:
        yield _sum_equal(held)


def _sum_equal(tables: list[pa.Table]) -> pa.Table:
    keys = ["lang", *COLUMNS]
    summed = pa.concat_tables(tables).group_by(keys, use_threads=False).aggregate([("n", "sum")])
    return summed.select([*keys, "n_sum"]).rename_columns([*keys, "n"])


def _count_windows(tables: list) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(lang, w1 to w5, n): windows from each word on; one that begins with a rare word is empty."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in slices(batches, "text"):
            runs = _Runs(batch, tables)
            # Lead columns: the next words as far as every run in the window may be frequent, and nothing after it.
            columns, going = [], runs.often
            for i in range(MAX_WORDS):
                if i:
                    going = going & (runs.pairs if i == 1 else runs.ahead(runs.triples, i - 2))
                columns.append(np.where(going, np.roll(runs.codes, -i), -1).astype(np.int32))
            table = pa.table([runs.lang.indices.take(pa.array(runs.doc)), *columns], ["lang", *COLUMNS])
            table = table.group_by(["lang", *COLUMNS], use_threads=False).aggregate([([], "count_all")])
            named = [pc.fill_null(runs.words.take(pc.if_else(pc.equal(table[c], -1), None, table[c])).cast(pa.string()), "") for c in COLUMNS]
            yield pa.table([runs.lang.dictionary.take(table["lang"]), *named, table["count_all"]], ["lang", *COLUMNS, "n"])

    return lambda batches: (b for table in _added_up(windows(batches)) for b in table.to_batches())


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, words, n): how often each run of up to five words occurs, for those that do ``min_count`` times.

    The row without words has the number of all words of the language.  A
    window is cut where two or three words rarely follow each other, as no
    frequent phrase goes on there.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"))
    tables = []
    for _ in ("words and pairs", "triples"):
        tables.append(docs.sparkSession.sparkContext.broadcast(frequent_buckets(texts, min_count, tables)))
    schema = ", ".join(["lang string", *(f"{c} string" for c in COLUMNS), "n long"])
    windows = texts.mapInArrow(_count_windows(tables), schema).groupBy("lang", *COLUMNS).agg(F.sum("n").alias("n"))
    summed = windows.rollup("lang", *COLUMNS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    # A prefix that ends in padding stands for a shorter phrase, which has its own sum.
    whole = ~F.array_contains(F.array_compact(F.array(*COLUMNS)), "")
    counted = summed.filter("lang is not null").filter(whole & ((F.col("n") >= min_count) | F.col("w1").isNull()))
    return freeze(counted.select("lang", F.array_compact(F.array(*COLUMNS)).alias("words"), "n"))


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def score_phrases(counts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) for every phrase of ``phrase_counts`` that no longer one explains.

    With n words in the language, a phrase that occurs a times and whose parts
    occur l and r times scores floor(1000 * a * n / (l * r)) at its weakest
    cut, the first one of equals.  A phrase goes when a longer one around it
    occurs as often; then so does one that is a single word longer.
    """
    total = counts.filter(F.size("words") == 0).select("lang", F.col("n").cast("decimal(19,0)").alias("n"))
    known = counts.filter(F.size("words") > 0).select("lang", _phrase(F.col("words")).alias("phrase"), F.col("n").alias("count"))
    candidates = counts.filter((F.size("words") > 1) & (F.col("n") >= min_count)).select("lang", "words", F.col("n").alias("a"))

    shorter = F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)")))
    inside = candidates.filter(F.size("words") > 2).select("lang", shorter.alias("words"), "a")
    inside = inside.groupBy("lang", "words").agg(F.max("a").alias("longest"))
    left = candidates.join(inside, ["lang", "words"], "left").filter("longest is null or longest < a").drop("longest")

    cut = left.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.withColumns({"first": _phrase(F.expr("slice(words, 1, k)")), "rest": _phrase(F.expr("slice(words, k + 1, size(words))"))})
    part = lambda text, count: known.select("lang", F.col("phrase").alias(text), F.col("count").alias(count))
    cut = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(F.broadcast(total), "lang")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    cut = cut.withColumns({"above": F.lit(1000).cast("decimal(4,0)") * (exact("a") * F.col("n")), "below": exact("l") * exact("r")})
    scored = cut.withColumn("score", F.expr("above div below"))
    weakest = scored.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return weakest.select("lang", _phrase(F.col("words")).alias("phrase"), "cut.a", "cut.l", "cut.r", F.col("cut.n").cast("long").alias("n"), "cut.score")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of two to five words of each language by score: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A-Z) and end their pieces at marks and line ends.
    Null texts are empty and documents without a language count as ``und``.
    Repeated rows count each time.  Equal scores are ranked by frequency, then
    by phrase.  A language without frequent phrases has no row.
    """
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = score_phrases(phrase_counts(docs, min_count), min_count).withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.filter(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
