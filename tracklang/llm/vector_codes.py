"""Compressing vectors to short codes: one codebook for each part of the vector, learnt from all vectors.

Components are integers, so each dimension has few distinct values.  They are
stored once per block of vectors, with a small code per vector.  The squared
difference of every distinct value to every codebook entry is tabulated, and
the distance of a part is the sum of what its codes look up there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklang.llm.shared import freeze
from tracklang.session import scratch_path

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096

# Up to this many label sums (a few MB) are sent to every task; more are joined in a shuffle, with each label cut into SALTS.
BROADCAST_LABELS = 100_000
SALTS = 32

BLOCK_SCHEMA = "ids array<long>, labels array<string>, values binary, sizes array<int>, codes binary"


def whole_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, label, x) without vectors that are null or have null or non-finite components; x is floor(4096 * component)."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(vector, lambda x: F.floor(F.least(F.greatest(x.cast("double") * SCALE, F.lit(-(2.0**62))), F.lit(2.0**62))))
    kept = rows.filter(F.coalesce(finite & (F.size(vector) > 0), F.lit(False)))
    return kept.select("vec_id", F.col("label").cast("string").alias("label"), scaled.alias("x"))


def _to_blocks(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each Arrow batch as one row: for each dimension its distinct values, and their codes for all vectors."""
    limit = isqrt(2**62 // width) // 2  # so that the distance of any two vectors fits 64 bits

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 1 << 16) for b in batches for at in range(0, b.num_rows, 1 << 16)):
            x = batch.column("x").flatten().to_numpy().reshape(-1, width).clip(-limit, limit)
            found = [np.unique(column, return_inverse=True) for column in x.T]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([batch.column("vec_id")], pa.list_(pa.int64())),
                    pa.array([batch.column("label")], pa.list_(pa.string())),
                    pa.array([np.concatenate([v for v, _ in found]).astype("<i8").tobytes()]),
                    pa.array([[len(v) for v, _ in found]], pa.list_(pa.int32())),
                    pa.array([np.stack([c for _, c in found]).astype("<u2").tobytes()]),
                ],
                ["ids", "labels", "values", "sizes", "codes"],
            )

    return code


def _nearest(block: dict, codebook: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]]:
    """For each part of a block's vectors: its number, their nearest entries and distances, and (values, codes) of its dimensions."""
    ends = np.cumsum(block["sizes"])
    values = np.split(np.frombuffer(block["values"], "<i8"), ends[:-1])
    codes = np.frombuffer(block["codes"], "<u2").reshape(len(ends), -1)
    first = 0
    for part, entries in enumerate(codebook):
        dimensions = [(values[first + i], codes[first + i]) for i in range(entries.shape[1])]
        first += entries.shape[1]
        distance = np.zeros((codes.shape[1], len(entries)), np.int64)
        for i, (value, code) in enumerate(dimensions):
            distance += ((value[:, None] - entries[:, i]) ** 2)[code]
        nearest = distance.argmin(axis=1)  # the first of equals
        yield part, nearest, distance[np.arange(len(nearest)), nearest], dimensions


def _sum_parts(codebook: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(part, entry, n, sums): the vectors nearest to each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for b in batches for row in b.to_pylist()):
            rows = []
            for part, nearest, _, dimensions in _nearest(block, codebook):
                k = len(codebook[part])
                # How often each value meets each entry, times the value.
                sums = np.stack([np.bincount(nearest * len(v) + c, minlength=k * len(v)).reshape(k, -1) @ v for v, c in dimensions], axis=1)
                rows += [{"part": part, "entry": e, "n": int(n), "sums": s.tolist()} for e, (n, s) in enumerate(zip(np.bincount(nearest, minlength=k), sums)) if n]
            yield pa.RecordBatch.from_pylist(rows, pa.schema({"part": pa.int32(), "entry": pa.int32(), "n": pa.int64(), "sums": pa.list_(pa.int64())}))

    return add


def _encode(codebook: list[np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for b in batches for row in b.to_pylist()):
            found = list(_nearest(block, codebook))
            codes = np.stack([nearest for _, nearest, _, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, _, distance, _ in found)
            arrays = [pa.array(block["ids"], pa.int64()), pa.array(block["labels"], pa.string()), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "label", "code", "error"])

    return encode


def learn_codebook(blocks: DataFrame, first: np.ndarray, parts: int = PARTS, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One array of entries for each part, starting from the vectors in ``first``.

    Each round assigns every part to its nearest entry, the first of equals,
    and moves each entry to the mean of its parts, rounded down.  Entries
    without any stay.  Only sums per entry come back from the tasks.
    """
    codebook = np.array_split(first, parts, axis=1)
    for _ in range(rounds):
        sums = blocks.mapInArrow(_sum_parts(codebook), "part int, entry int, n long, sums array<long>")
        each = sums.select("part", "entry", "n", F.posexplode("sums").alias("place", "total"))
        codebook = [entries.copy() for entries in codebook]
        for row in each.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            codebook[row["part"]][row["entry"], row["place"]] = row["total"] // row["n"]
    return codebook


def _with_label_sums(coded: DataFrame) -> DataFrame:
    """Add ``label_error``; null, and none other, is a label of its own.  A sum beyond 64 bits is null."""
    label: Callable[[str], Column] = lambda name: F.struct(F.col(name).isNull(), F.coalesce(name, F.lit("")))
    sums = freeze(coded.groupBy(label("label").alias("key")).agg(F.try_sum("error").alias("label_error")))
    keyed = coded.withColumn("key", label("label"))
    if sums.count() <= BROADCAST_LABELS:
        return keyed.join(F.broadcast(sums), "key").drop("key")
    salted = sums.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return keyed.withColumn("salt", F.pmod(F.xxhash64("vec_id"), F.lit(SALTS)).cast("int")).join(salted, ["key", "salt"]).drop("key", "salt")


def compress_vectors(rows: DataFrame, vector: str = "embedding", parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """One row per whole vector: vec_id, code, error, label_error and codebooks_sha256.

    ``code`` has two hex digits for each part, ``error`` is the squared
    distance between the vector and what the code stands for.  The codebook
    starts from the vectors with the smallest ids (of equal ids, the smaller
    vector first); with fewer than ``entries`` vectors it has fewer entries.
    Vectors of another length than the first one are left out.  Components are
    cut off where distances would pass 64 bits, beyond 32,768 for 64
    dimensions.  Rows that repeat an id are coded each.  Null ids come last.
    """
    spark = rows.sparkSession
    vectors = whole_vectors(rows, vector)
    order = [F.col("vec_id").asc_nulls_last(), F.col("x")]
    start = vectors.orderBy(*order).limit(1).collect()
    width = len(start[0]["x"]) if start else parts
    vectors = vectors.filter(F.size("x") == width)
    limit = isqrt(2**62 // width) // 2
    first = np.array([r["x"] for r in vectors.orderBy(*order).limit(entries).collect()], np.int64).reshape(-1, width).clip(-limit, limit)
    store = scratch_path(spark, "vector-blocks")
    vectors.mapInArrow(_to_blocks(width), BLOCK_SCHEMA).write.parquet(store)
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(store)
    codebook = learn_codebook(blocks, first, parts, rounds)
    digest = hashlib.sha256(",".join(str(x) for entries in codebook for x in entries.ravel().tolist()).encode()).hexdigest()
    coded = freeze(blocks.mapInArrow(_encode(codebook), "vec_id long, label string, code string, error long"))
    return _with_label_sums(coded).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
