"""What several text operators need: word patterns, frozen tables and prefix sums over any number of rows."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracklang.session import shared_dir

# Words are what stands between runs of these characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: Column) -> Column:
    """All words in order, repeats included."""
    return F.array_remove(F.split(text, SPACES), "")


def freeze(df: DataFrame) -> DataFrame:
    """Store the rows in the cluster's shared folder, so that a lost executor never changes or recomputes them."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def prefix_sums(rows: DataFrame, groups: list[str], key: str, order: list[str], value: str, name: str, n_rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the earlier rows of the same group.

    ``key`` is a hash spread evenly over the 64-bit range and comes first in
    ``order``.  Each group is cut into about sqrt(n_rows) ranges of that key;
    ranges are summed on their own and shifted by the total of those before,
    so a group of any size is spread over many tasks.
    """
    n = isqrt(n_rows) + 1
    place = F.floor((F.col(key).cast("double") / F.lit(2.0**64) + F.lit(0.5)) * F.lit(n))
    cut = rows.withColumn("_range", F.least(place, F.lit(n - 1)))
    return range_sums(cut, groups, "_range", order, value, name).drop("_range")


def range_sums(rows: DataFrame, groups: list[str], part: str, order: list[str], value: str, name: str) -> DataFrame:
    """``prefix_sums`` for rows that already carry ``part``, a range number that rises with ``order``."""
    keys = [*groups, part]
    before = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
    shifts = totals.select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_shift"))
    summed = rows.withColumn(name, F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return summed.join(shifts, keys).withColumn(name, F.col(name) + F.col("_shift")).drop("_shift")
