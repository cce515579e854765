"""Distributed ordering primitives: exact holdout split, global row numbers, seeded samples.

None of them pulls rows into one task: the split ranks hash buckets (a
table of at most ``16**prefix_len`` rows) and only sorts the single bucket
that straddles the cut; global row numbers range-partition the data, number
rows inside each partition and add per-partition offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklang.session import shared_dir

from tracklang.settings import SPLIT_SEED, TEST_SHARE


def shuffle_key(key: Column, seed: int = SPLIT_SEED) -> Column:
    """Lower-case hex md5 of ``'<seed>:<key>'``: a repeatable pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def train_test_split(
    df: DataFrame,
    test_share: float = TEST_SHARE,
    seed: int = SPLIT_SEED,
    key: str = "row_id",
    prefix_len: int = 4,
) -> DataFrame:
    """Add ``split``: the ``ceil(test_share * N)`` rows with the smallest shuffle key are 'test'.

    Exact and independent of partitioning.  Rows are bucketed by a hex
    prefix of the key; running totals over the bucket table decide every
    bucket except the one holding the cut, which alone is ranked row by row.
    """
    h = shuffle_key(F.col(key), seed)
    keyed = df.withColumn("_h", h).withColumn("_b", F.substring("_h", 1, prefix_len))
    ordered = Window.orderBy("_b")
    buckets = (
        keyed.groupBy("_b")
        .agg(F.count(F.lit(1)).alias("_bn"))
        .withColumn("_before", F.coalesce(F.sum("_bn").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
        .withColumn("_k", F.ceil(F.sum("_bn").over(Window.partitionBy()).cast("double") * F.lit(float(test_share))))
    )
    # The bucket table has at most 16**prefix_len rows, so broadcasting it is bounded.
    tagged = keyed.join(F.broadcast(buckets), "_b")
    decided = tagged.filter((F.col("_before") + F.col("_bn") <= F.col("_k")) | (F.col("_before") >= F.col("_k")))
    decided = decided.withColumn("split", F.when(F.col("_before") + F.col("_bn") <= F.col("_k"), "test").otherwise("train"))
    cut = tagged.filter((F.col("_before") < F.col("_k")) & (F.col("_before") + F.col("_bn") > F.col("_k")))
    pos = F.row_number().over(Window.partitionBy("_b").orderBy("_h", key))
    cut = cut.withColumn("split", F.when(F.col("_before") + pos <= F.col("_k"), "test").otherwise("train"))
    return decided.unionByName(cut).drop("_h", "_b", "_bn", "_before", "_k")


def global_row_number(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over a total order, without a single-partition window.

    The data is range-partitioned and sorted within partitions; a
    monotonically increasing id then holds (partition, offset) pairs.  The
    frame is checkpointed to the shared folder so both uses of the ids see
    the same rows, and per-partition counts (one row per partition) give the
    offsets.  ``order`` must be a total order for the numbering to be stable.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn("_mid", F.monotonically_increasing_id())
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_pid", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    offsets = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pn"))
    offsets = offsets.withColumn(
        "_offset", F.coalesce(F.sum("_pn").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    # One row per partition: bounded by the partition count.
    out = ranged.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("bigint")).drop("_mid", "_pid", "_local", "_offset")


def sample_rows(df: DataFrame, n: int = 5, seed: int = SPLIT_SEED, key: str = "row_id") -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, the same for the same seed and input.

    Planned as a map-side top-n (``TakeOrderedAndProject``), so no task sees
    more than ``n`` rows per input partition.
    """
    return df.orderBy(shuffle_key(F.col(key), seed), F.col(key)).limit(n)
