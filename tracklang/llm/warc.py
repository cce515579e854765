"""Web archives (WARC 1.1): writing pages with revisit records, and reading archives that may hold anything.

Spark's own text files are the container, so archives of any size are written
and read in parallel wherever Spark can reach.  A reader that starts in the
middle of a file can't tell a record from the same bytes inside a payload.
So each piece that begins like a record says where the next one would start,
and only those on the chain from the start of the file count.
"""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracklang.llm.shared import freeze
from tracklang.session import scratch_path

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


# Characters that some reader takes for the end of a line or of a header; URLs have them percent-encoded.
BREAKS = "\t\n\x0b\x0c\r\x1c\x1d\x1e \x85\u2028\u2029"

# Up to this many digests (about 10 MB) are sent to every task, so that no page has to move to meet them.
BROADCAST_ROWS = 200_000


def _to_texts(small: DataFrame) -> DataFrame:
    """Stored rows to join with texts: broadcast if they are few."""
    stored = freeze(small)
    return F.broadcast(stored) if stored.count() <= BROADCAST_ROWS else stored


def _one_line(url: Column) -> Column:
    for character in BREAKS:
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    return url


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32: each 20 bits become four digits, renamed to the base32 alphabet."""
    digest = F.sha1(payload)
    digits = F.concat(*(F.lpad(F.conv(F.substring(digest, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)))
    return F.translate(digits, "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _page_name(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def write_archive(pages: DataFrame, path: str, date: str, min_revisit_bytes: int = 0) -> None:
    """Write one record per page: the HTML as an HTTP response, or a revisit of an equal payload.

    Of pages with equal payloads of at least ``min_revisit_bytes`` the one
    with the largest page_id is stored; null HTML is an empty payload.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("bytes", F.octet_length("payload")).withColumn("digest", payload_digest(F.col("payload")))
    again = F.col("bytes") >= min_revisit_bytes
    repeated = rows.filter(again).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    known = rows.join(_to_texts(repeated.select("digest", "stored")), "digest", "left")
    revisit = F.col("stored").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("stored"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "bytes", F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    headers = F.concat_ws(
        "\r\n",
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), _page_name(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), _one_line(F.col("url"))),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), _page_name(F.col("stored")))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length("block")),
    )
    record = F.concat(F.lit(MAGIC), headers, F.lit(END), "block")
    known.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END).text(path)


def _header(head: Column, name: str) -> Column:
    value = F.regexp_extract(head, rf"(?imd)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)
    return F.when(value != "", value)


def _record(piece: Column) -> Column:
    """The fields of a complete record; its payload is what follows the HTTP headers."""
    head = F.substring_index(piece, END, 1)
    data = piece.cast("binary")
    start = F.octet_length(head) + len(END)
    size = _header(head, "Content-Length").try_cast("int")
    http = F.substring_index(F.substring(data, start + 1, size).cast("string"), END, 1)
    payload = F.substring(data, start + F.octet_length(http) + len(END) + 1, size - F.octet_length(http) - len(END))
    return F.struct(
        _header(head, "WARC-Type").alias("type"),
        _header(head, "WARC-Record-ID").alias("id"),
        _header(head, "WARC-Refers-To").alias("refers_to"),
        _header(head, "WARC-Target-URI").alias("url"),
        _header(head, "WARC-Payload-Digest").alias("stated_digest"),
        _header(http, "Content-Length").try_cast("long").alias("stated_bytes"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        payload_digest(payload).alias("payload_digest"),
    )


def _same_text(text: Column) -> Column:
    """128 bits and the length, which only equal texts share."""
    return F.struct(F.xxhash64(text).alias("x"), F.xxhash64(F.lit(1), text).alias("y"), F.octet_length(text).alias("n"))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """One stored row for each place where a record might begin, in the order of each part of a file.

    ``bytes`` is the distance to the next such place and ``named`` the length
    the piece states for itself.  Where they agree it may be a whole record,
    and ``record`` has its fields.  Texts stay in the archive; ``same`` finds
    them there.
    """
    raw = spark.read.option("lineSep", MAGIC).text(path)
    block = F.col("_metadata.file_block_start").alias("block")
    rows = raw.select(F.col("_metadata.file_path").alias("file"), block, F.monotonically_increasing_id().alias("nth"), "value")
    head = F.substring_index("value", END, 1)
    named = F.octet_length(head) + 2 * len(END) + _header(head, "Content-Length").try_cast("long")
    rows = rows.withColumns({"bytes": F.octet_length("value").cast("long"), "named": named})
    store = scratch_path(spark, "archive-pieces")
    record = F.when(F.col("named") == F.col("bytes"), _record(F.col("value")))
    rows.withColumns({"record": record, "same": _same_text(F.col("value"))}).drop("value").write.option("compression", "zstd").parquet(store)
    return spark.read.parquet(store)


def _candidates(pieces: DataFrame) -> DataFrame:
    """(file, block, nth, at, next, follows): offsets of each piece, of the record it names as next, and of the next piece."""
    step = F.col("bytes") + len(MAGIC)
    rows = pieces.select("file", "block", "nth", "bytes", "named")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file", "block").agg(F.sum(step).alias("total"))
    shifts = blocks.select("file", "block", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shift"))
    inside = Window.partitionBy("file", "block").orderBy("nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("before", F.coalesce(F.sum(step).over(inside), F.lit(0))).join(shifts, ["file", "block"])
    found = placed.withColumn("at", F.col("before") + F.col("shift") - len(MAGIC)).filter("at >= 0")
    after = lambda n: F.col("at") + len(MAGIC) + F.col(n)
    return freeze(found.select("file", "block", "nth", "at", after("named").alias("next"), after("bytes").alias("follows")))


def _chain(pieces: DataFrame) -> DataFrame:
    """The candidates that are records: those on the chain from the start of their file.

    Neighbours in one block of which each names the next form a link, so an
    archive without look-alikes has one link per block.  A link also starts
    wherever a piece further back jumps to.  Each round of pointer jumping
    doubles the number of links that every pointer passes.
    """
    jumps = pieces.filter("next != follows").select("file", F.col("next").alias("at")).distinct().withColumn("target", F.lit(True))
    order = Window.partitionBy("file", "block").orderBy("at")
    starts = F.col("target").isNotNull() | ~F.coalesce(F.lag("next").over(order) == F.col("at"), F.lit(False))
    marked = pieces.join(jumps, ["file", "at"], "left").withColumn("starts", starts)
    linked = freeze(marked.withColumn("link", F.max(F.when(F.col("starts"), F.col("at"))).over(order)).drop("target", "starts"))
    links = freeze(linked.groupBy("file", "link").agg(F.max_by("next", "at").alias("next")))
    reached = links.filter("link = 0").select("file", "link")
    longest = links.groupBy("file").agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 1
    for _ in range((longest - 1).bit_length()):
        ahead = links.join(reached, ["file", "link"]).filter("next is not null").select("file", F.col("next").alias("link"))
        reached = freeze(reached.union(ahead).distinct())
        onward = links.select("file", F.col("link").alias("next"), F.col("next").alias("after"))
        links = freeze(links.join(onward, ["file", "next"], "left").select("file", "link", F.col("after").alias("next")))
    return linked.join(reached, ["file", "link"])


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of all archives under ``path``: its headers, and size and digest of the payload found in it.

    A payload may hold anything, also complete records: pieces that aren't on
    the chain are put back into the record they belong to.
    """
    pieces = _pieces(spark, path)
    candidates = _candidates(pieces)
    place = ["file", "block", "nth"]
    real = _chain(candidates).select(*place, F.lit(True).alias("real"))
    owner = F.last(F.when(F.col("real"), F.struct("at", "next")), ignorenulls=True).over(Window.partitionBy("file").orderBy("at"))
    owned = candidates.join(real, place, "left").withColumn("owner", owner).filter(F.col("at") < F.col("owner.next"))
    intact = F.col("real") & (F.col("next") == F.col("follows"))
    owned = freeze(owned.select(*place, "at", F.col("owner.at").alias("start"), F.coalesce(intact, F.lit(False)).alias("intact")))
    whole = pieces.join(owned.filter("intact").select(place), place).select("record.*")
    torn = freeze(pieces.select(*place, "same").join(owned.filter("not intact"), place))
    if torn.isEmpty():
        return whole
    texts = spark.read.option("lineSep", MAGIC).text(path).select(_same_text(F.col("value")).alias("same"), "value")
    texts = freeze(texts.join(_to_texts(torn.select("same").distinct()), "same").groupBy("same").agg(F.first("value").alias("value")))
    torn = torn.join(texts, "same")
    parts = F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda p: p["value"])
    joined = torn.groupBy("file", "start").agg(F.array_join(parts, MAGIC).alias("value"))  # no more than one record
    return whole.unionByName(joined.select(_record(F.col("value")).alias("record")).select("record.*"))


def archive_pages(pages: DataFrame, date: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write the pages to a new archive in the shared folder and return what reading it back finds, one row per page.

    Revisits state the size and digest of the payload they refer to.  Rows
    that repeat an id are records of their own; of equal payloads all rows
    with the largest id are responses, and a null id is smaller than others.
    """
    path = scratch_path(pages.sparkSession, "archive")
    write_archive(pages, path, date, min_revisit_bytes)
    revisit = F.col("type") == "revisit"
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(.*)>$", 1).try_cast("long")
    return read_archive(pages.sparkSession, path).select(
        page("id").alias("page_id"),
        F.when(revisit, F.col("stated_bytes")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("stated_digest", "^sha1:", "")).otherwise(F.col("payload_digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
        "url",
    )
