"""Approximate statistics with bounded memory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_terms(counts: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct terms per field (relative standard deviation ``rsd``)."""
    return counts.groupBy("field").agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("approx_terms"))


def frequent_values(df: DataFrame, column: str, share: float = 0.001, slack: float = 0.9) -> DataFrame:
    """Values holding at least ``share`` of the non-null values, with their counts.

    Pass one runs Spark's frequent-items sketch (``freqItems``, one counter
    set of at most ``1 / support`` entries per partition, merged) with a
    support of ``slack * share``: no value at or above the support is missed,
    and at most ``1 / support`` candidates come back.  Pass two counts the
    candidates exactly with a broadcast semi-join, bounded by that same
    number, and keeps those at or above ``share``.
    """
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
    support = share * slack
    candidates = values.freqItems(["value"], support).select(F.explode(F.col("value_freqItems")).alias("value"))
    counted = values.join(F.broadcast(candidates), "value", "left_semi").groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    total = values.count()
    return counted.filter(F.col("n") >= F.lit(total * share)).select("value", F.col("n").cast("bigint").alias("n"))
