"""URL rules looked up in Bloom filter cascades.

A Bloom filter answers "listed" for every listed key and for some others.  As
all keys of the corpus are known beforehand, a second filter can hold those
others, a third the listed keys that the second wrongly catches, and so on
until no key is answered wrongly.  Applying the cascade reads bits from a few
small constants; it joins nothing.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklang.llm.shared import freeze

# Bits that one bitmap of Spark's bitmap functions holds.
BITMAP_BITS = 32768

# A list whose first filter would be larger than this is looked up by a join instead.
MAX_FILTER_BYTES = 64 << 20

# An example block list, for callers that name none: sites that sell by spam or only hold links.
BLOCKED_NAMES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_ENDINGS = ("example.com", "example.net", "example.org")


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host with A-Z lower-cased, and the path; both empty where there is no ``://``."""
    start = F.instr(url, "://")
    rest = F.coalesce(F.when(start > 0, F.substring(url, start + 3, F.length(url))), F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rules that could fit a URL, longest first: each parent domain with each start of the path."""
    labels = F.split(host, r"\.")
    n = F.size(labels)
    domains = F.transform(F.sequence(F.lit(1), n), lambda i: F.array_join(F.slice(labels, i, n), "."))
    starts = F.array_distinct(F.array(*(F.substring(path, 1, k) for k in sorted(path_lengths, reverse=True))))
    pairs = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda p: F.concat(d, p))))
    longest = F.array_sort(pairs, lambda a, b: F.length(b) - F.length(a))
    return F.when(host != "", longest).otherwise(F.array().cast("array<string>"))


def _places(key: Column, level: int, bits: int, hashes: int) -> list[Column]:
    a, b = (F.pmod(F.xxhash64(key, F.lit(2 * level + i)), F.lit(bits)) for i in (0, 1))
    return [(a + F.lit(i) * b) % F.lit(bits) for i in range(hashes)]


def _knows(level: int, bitmap: Column, bits: int, hashes: int, key: Column) -> Column:
    """Whether the Bloom filter of this level has all bits of the key."""
    byte = lambda place: F.conv(F.hex(F.substring(bitmap, (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return reduce(lambda x, y: x & y, (F.getbit(byte(p), (p % 8).cast("int")) == 1 for p in _places(key, level, bits, hashes)))


class Cascade:
    """Exact membership for every key of the universe it was built on."""

    def __init__(self, levels: list[tuple[Column, int, int]]):
        self.levels = levels

    def contains(self, key: Column) -> Column:
        """Whether the key is listed: the first level that doesn't know it decides."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(_knows(level, *self.levels[level], key), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def _filter(keys: DataFrame, level: int, n: int, others: int) -> tuple[Column, int, int]:
    """A Bloom filter of the keys as (bitmap, bits, hashes); the first level lets through about as many others as there are keys, later ones half."""
    rate = min(0.5, n / max(1, others)) if level == 0 else 0.5
    bits = ceil(n * -log(rate) / log(2) ** 2 / BITMAP_BITS) * BITMAP_BITS
    hashes = max(1, round(-log2(rate)))
    place = F.explode(F.array(*_places(F.col("key"), level, bits, hashes))).alias("place")
    # Bitmaps are numbered from 1 and places within one from 0.
    maps = keys.select(place).groupBy((F.col("place") / BITMAP_BITS).cast("int").alias("nth")).agg(
        F.bitmap_construct_agg(F.col("place") % BITMAP_BITS).alias("map")
    )
    out = bytearray(bits // 8)
    for r in maps.collect():  # together as long as the filter, which grows with the list only
        out[r["nth"] * BITMAP_BITS // 8 : (r["nth"] + 1) * BITMAP_BITS // 8] = r["map"]
    return F.lit(out), bits, hashes


def build_cascade(universe: DataFrame, listed: DataFrame) -> Cascade | None:
    """A cascade for the ``key`` column of ``listed`` over that of ``universe``, or None if the list is too long for one."""
    keys = universe.select("key").join(listed.select("key").distinct().withColumn("in", F.lit(True)), "key", "left")
    keys = freeze(keys.select("key", F.coalesce("in", F.lit(False)).alias("in")))
    n, total = keys.agg(F.count_if("in"), F.count(F.lit(1))).first()
    if n * -log(min(0.5, n / max(1, total - n)) if n else 0.5) / log(2) ** 2 / 8 > MAX_FILTER_BYTES:
        return None
    levels: list[tuple[Column, int, int]] = []
    counts = {True: n, False: total - n}
    side = True
    while counts[side]:
        levels.append(_filter(keys.filter(F.col("in") == side), len(levels), counts[side], counts[not side]))
        # What remains of the other side are the keys that this level knows by mistake.
        known = _knows(len(levels) - 1, *levels[-1], F.col("key"))
        keys = freeze(keys.filter((F.col("in") == side) | known))
        side = not side
        counts[side] = keys.filter(F.col("in") == side).count()
    return Cascade(levels)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], blocked: DataFrame) -> DataFrame:
    """One row per page: page_id, host, path, the rule that fits and the verdict.

    ``rules`` are (host, path, allow or block).  A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest wins.
    URLs that no rule fits are blocked if a rule string in the ``key`` column
    of ``blocked`` fits, and allowed otherwise; so are URLs without a host.
    """
    spark = pages.sparkSession
    own = spark.createDataFrame([(h + p, v) for h, p, v in rules], "key string, verdict string")
    blocked = freeze(blocked.select("key").filter("key is not null").distinct())
    host_end = F.instr("key", "/")
    path_length = F.when(host_end > 0, F.length("key") - host_end + 1).otherwise(0)
    lengths = sorted({len(p) for _, p, _ in rules} | {r[0] for r in blocked.select(path_length).distinct().collect()})
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", F.col("url").cast("string").alias("url")).select("page_id", host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths))
    universe = freeze(keyed.select(F.explode("keys").alias("key")).distinct())
    cascades = {v: build_cascade(universe, own.filter(F.col("verdict") == v)) for v in ("allow", "block")}
    first = lambda *names: F.get(F.filter("keys", lambda k: reduce(lambda x, y: x | y, (cascades[n].contains(k) for n in names))), 0)
    cascades["blocked"] = build_cascade(universe, blocked)
    if cascades["blocked"]:
        keyed = keyed.withColumn("blocked", first("blocked").isNotNull())
    else:
        hits = keyed.select("host", "path", F.explode("keys").alias("key")).join(blocked, "key").select("host", "path").distinct()
        keyed = keyed.join(hits.withColumn("blocked", F.lit(True)), ["host", "path"], "left")
    ruled = keyed.withColumn("rule", first("allow", "block"))
    by_rule = F.when(cascades["block"].contains(F.col("rule")), "block").otherwise("allow")
    by_list = F.when(F.col("blocked"), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "rule", F.when(F.col("rule").isNotNull(), by_rule).otherwise(by_list).alias("verdict"))
