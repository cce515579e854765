"""Packing documents into fixed-length training sequences without padding.

Documents are encoded once.  What a document has beyond whole sequences is its
tail.  Cutting-stock patterns decide how tails of which lengths share a
sequence; tails that no pattern takes are cut to fill the gaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklang.llm.cutting_stock import cutting_patterns
from tracklang.llm.shared import freeze, prefix_sums
from tracklang.llm.tokens import encoder, slices, tokenizer_path
from tracklang.session import scratch_path

SEQUENCE_TOKENS = 4096
END_ID = 2

# Tails are planned by size class; lengths in one class differ by less than this.
CLASS_TOKENS = 32

# Tokens of the filling stream that one task handles.
STREAM_RANGE = 1 << 18


def encode_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """One stored row per document: checksums of its whole sequences, and the ids of its tail.

    Every document ends with ``end_id``; a null text is empty.  Ids are kept
    as little-endian unsigned 32-bit numbers.
    """
    path = tokenizer or tokenizer_path()
    stop = np.array([end_id], dtype="<u4")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, counts = encoder(path)(batch.column("text"))
            whole, tails = [], []
            for part in np.split(ids, np.cumsum(counts)[:-1]):
                raw = np.concatenate((part, stop)).tobytes()
                cut = len(raw) // (4 * size) * 4 * size
                whole.append([zlib.crc32(raw[i : i + 4 * size]) for i in range(0, cut, 4 * size)])
                tails.append(raw[cut:])
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(counts + 1), pa.array(whole, pa.list_(pa.int64()))]
            columns += [pa.array([len(t) // 4 for t in tails], pa.int64()), pa.array(map(zlib.crc32, tails), pa.int64()), pa.array(tails, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "doc_tokens", "whole", "tail", "tail_crc32", "tail_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
    schema = f"row long, doc_id {kind}, doc_tokens long, whole array<long>, tail long, tail_crc32 long, tail_ids binary"
    store = scratch_path(docs.sparkSession, "encoded")
    rows.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(store)
    return docs.sparkSession.read.parquet(store)


def _class(tail: Column) -> Column:
    return F.ceil(tail / F.lit(CLASS_TOKENS)).cast("int")


def plan_slots(classes: dict[int, int], n_tokens: int, size: int) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Which ranks of each size class go to which sequences, and how many sequences patterns fill.

    Rows are (class, first rank, end rank, first sequence, place in the
    sequence).  There are never more sequences than the tokens fill, so the
    tails left over are enough to close every gap.
    """
    patterns = cutting_patterns(classes, size // CLASS_TOKENS)
    shrink = min(1.0, n_tokens // size / max(1.0, sum(x for _, x in patterns)))
    slots, used, first = [], dict.fromkeys(classes, 0), 0
    for pattern, amount in patterns:
        times = min([int(amount * shrink), *((classes[c] - used[c]) // n for c, n in pattern.items())])
        if times > 0:
            place = 0
            for c, n in pattern.items():
                for _ in range(n):
                    slots.append((c, used[c], used[c] + times, first, place))
                    used[c] += times
                    place += 1
            first += times
    return slots, first


def _cut_at_ranges(rows: DataFrame, start: str, length: str, payload: str) -> DataFrame:
    """(range, at, payload) at the start of each interval and again wherever a new range of the stream begins inside it."""
    end = F.col(start) + F.col(length) - 1
    ranges = F.sequence(F.floor(F.col(start) / STREAM_RANGE), F.floor(end / STREAM_RANGE))
    cut = rows.filter(F.col(length) > 0).select(start, payload, F.explode(ranges).alias("range"))
    return cut.select("range", F.greatest(F.col(start), F.col("range") * STREAM_RANGE).alias("at"), payload)


def _fill(gaps: DataFrame, filling: DataFrame, n_tokens: int) -> DataFrame:
    """Lay two gapless rows of intervals over each other; one result row per overlap.

    Both cover 0 to n_tokens.  Every start in either row begins an overlap,
    which belongs to the latest gap and the latest document begun so far.
    """
    events = _cut_at_ranges(gaps, "gap_start", "gap", "hole").unionByName(
        _cut_at_ranges(filling, "fill_start", "tail", "piece"), allowMissingColumns=True
    )
    starts = events.groupBy("range", "at").agg(F.max("hole").alias("hole"), F.max("piece").alias("piece"))
    order = Window.partitionBy("range").orderBy("at")
    end = F.least(F.lit(n_tokens), (F.col("range") + 1) * STREAM_RANGE)
    return starts.select(
        "at",
        F.last("hole", ignorenulls=True).over(order).alias("hole"),
        F.last("piece", ignorenulls=True).over(order).alias("piece"),
        (F.coalesce(F.lead("at").over(order), end) - F.col("at")).alias("length"),
    )


def _checksums(rows: DataFrame) -> DataFrame:
    """Replace ``tail_ids`` by the checksum of the ids from ``skip`` on, ``length`` of them."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, n, ids = (batch.column(c).to_pylist() for c in ("skip", "length", "tail_ids"))
            crc = pa.array([zlib.crc32(i[4 * a : 4 * (a + b)]) for a, b, i in zip(at, n, ids)], pa.int64())
            yield batch.drop_columns(["tail_ids"]).append_column("ids_crc32", crc)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name != "tail_ids"]
    return rows.mapInArrow(checksum, ", ".join([*fields, "ids_crc32 long"]))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: where its ids lie in the document and in which sequence.

    All sequences are full, except that the last tokens go to sequences whose
    lengths are powers of two.  Every document has at least its end id, so it
    has at least one piece.  Rows with equal or null ids are packed each on
    their own.
    """
    spark = docs.sparkSession
    encoded = encode_documents(docs, tokenizer, size)
    key = F.xxhash64("row")
    tails = encoded.filter("tail > 0").select("row", "doc_id", "doc_tokens", "tail", "tail_crc32", _class(F.col("tail")).alias("class"), key.alias("key"))
    lengths = tails.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.sum("tail").alias("tokens")).collect()  # one row per class
    n_tails, tail_tokens = sum(r["n"] for r in lengths), sum(r["tokens"] for r in lengths)
    slots, n_patterns = plan_slots({r["class"]: r["n"] for r in lengths}, tail_tokens, size)

    # Patterns: the n-th tail of a class goes where the slots of that class say.
    slot_rows = spark.createDataFrame(slots, "class int, first long, end long, sequence long, place int")
    ranked = prefix_sums(tails.withColumn("one", F.lit(1)), ["class"], "key", ["key", "row"], "one", "rank", n_tails)
    in_slot = (F.col("t.class") == F.col("s.class")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    placed = freeze(
        ranked.alias("t").join(F.broadcast(slot_rows.alias("s")), in_slot, "left")
        .select("t.*", (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence"), "place")
    )
    inside = Window.partitionBy("sequence").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    whole_tails = placed.filter("sequence is not null").withColumn("offset", F.coalesce(F.sum("tail").over(inside), F.lit(0)))

    # Gaps at the end of those sequences, then new sequences, then powers of two for the last tokens.
    used = whole_tails.groupBy("sequence").agg(F.sum("tail").alias("offset")).withColumn("gap", size - F.col("offset"))
    gaps = prefix_sums(used.withColumn("key", F.xxhash64("sequence")), [], "key", ["key"], "gap", "gap_start", n_patterns)
    n_new, rest = divmod(tail_tokens - n_patterns * size, size)
    filled = placed.filter("sequence is null")
    n_filling = filled.agg(F.coalesce(F.sum("tail"), F.lit(0))).first()[0]
    start = n_filling - n_new * size - rest
    new = spark.range(n_new).select((F.col("id") + n_patterns).alias("sequence"), F.lit(0).alias("offset"), F.lit(size).alias("gap"), (F.col("id") * size + start).alias("gap_start"))
    powers = [1 << b for b in reversed(range(size.bit_length())) if rest >> b & 1]
    ends = [(n_patterns + n_new + i, 0, p, n_filling - rest + sum(powers[:i])) for i, p in enumerate(powers)]
    last = spark.createDataFrame(ends, "sequence long, offset long, gap long, gap_start long")
    hole = F.struct("gap_start", "sequence", "offset").alias("hole")
    holes = gaps.select(last.columns).unionByName(new).unionByName(last).select("gap_start", "gap", hole)
    filling = prefix_sums(filled, [], "key", ["key", "row"], "tail", "fill_start", n_tails)
    overlaps = _fill(holes, filling.select("fill_start", "tail", F.struct("fill_start", "row").alias("piece")), n_filling).select(
        F.col("piece.row").alias("row"),
        (F.col("at") - F.col("piece.fill_start")).alias("skip"),
        "length",
        F.col("hole.sequence").alias("sequence_id"),
        (F.col("hole.offset") + F.col("at") - F.col("hole.gap_start")).alias("offset"),
    )
    # Only documents behind the last rank that patterns take are cut; one key per class finds their ids.
    cut_from = filled.groupBy("class").agg(F.min("key").alias("from"))
    ids = encoded.filter("tail > 0").withColumns({"class": _class(F.col("tail")), "key": key}).join(F.broadcast(cut_from), "class")
    ids = ids.filter(F.col("key") >= F.col("from")).select("row", "doc_id", "doc_tokens", "tail", "tail_ids")
    cut_tails = _checksums(ids.join(overlaps, "row"))

    # Whole sequences of long documents.
    n_sequences = n_patterns + n_new + len(powers)
    long_docs = encoded.filter(F.size("whole") > 0).select("row", "doc_id", "doc_tokens", "whole", key.alias("key"), F.size("whole").alias("n"))
    numbered = prefix_sums(long_docs.drop("whole", "doc_id", "doc_tokens"), [], "key", ["key", "row"], "n", "before", n_tails)
    whole = long_docs.drop("key", "n").join(numbered.select("row", "before"), "row").select("*", F.posexplode("whole").alias("nth", "ids_crc32"))

    before_tail = F.col("doc_tokens") - F.col("tail")
    parts = [
        whole.select("doc_id", (F.col("nth") * size).alias("start"), F.lit(size).alias("length"), "ids_crc32", "doc_tokens", (n_sequences + F.col("before") + F.col("nth")).alias("sequence_id"), F.lit(0).alias("offset")),
        whole_tails.select("doc_id", before_tail.alias("start"), F.col("tail").alias("length"), F.col("tail_crc32").alias("ids_crc32"), "doc_tokens", F.col("sequence").alias("sequence_id"), "offset"),
        cut_tails.select("doc_id", (before_tail + F.col("skip")).alias("start"), "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"),
    ]
    longs = [F.col(c).cast("long").alias(c) for c in ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")]
    out = parts[0].select("doc_id", *longs)
    for part in parts[1:]:
        out = out.unionByName(part.select("doc_id", *longs))
    return out
