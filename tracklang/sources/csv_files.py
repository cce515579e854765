"""Reading and writing track metadata as CSV files."""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable, Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tracklang.settings import MISSING_TOKENS, SOURCE_FIELDS

TRACK_SCHEMA = StructType([StructField(f, StringType(), True) for f in SOURCE_FIELDS])


# The rest of a quoted field with its closing quote.
_CLOSING = re.compile(r'(?:[^"]|"")*+"')


def _ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a quoted field is still open after the line; other quotes than those around a field don't count."""
    at = 0
    while True:
        if quoted:
            closing = _CLOSING.match(line, at)
            if not closing:
                return True
            at, quoted = closing.end(), False
        elif at == 0 and line.startswith('"'):
            at, quoted = 1, True
        else:
            field = line.find(',"', at)
            if field < 0:
                return False
            at, quoted = field + 2, True


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """The lines of each file block that a task reads, with the block's file and start."""
    lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns)))
    for block, group in itertools.groupby(lines, key=itemgetter(0, 1)):
        yield block, (line for _, _, line in group)


def _block_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For both states in which a block can begin: whether it ends in a quoted field, and whether a record begins in it."""
    for (file, start), lines in _blocks(batches):
        ends, begins = [False, True], [False, False]
        for line in lines:
            begins = [b or not quoted for b, quoted in zip(begins, ends)]
            if '"' in line:
                ends = [_ends_quoted(line, quoted) for quoted in ends]
        yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "ends": [ends], "begins": [begins]})


def _records(entered: dict[tuple[str, int], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put lines together to records, without the header.

    ``entered`` names the blocks that begin in a quoted field, with the start
    of the block where that record begins.  Parts of records that cross
    blocks have that start as ``crossing``.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for (file, start), lines in _blocks(batches):
            crossing = entered.get((file, start))
            quoted, header, record = crossing is not None, start == 0, []
            for line in lines:
                record.append(line)
                if '"' in line:
                    quoted = _ends_quoted(line, quoted)
                if quoted:
                    continue
                text = "\n".join(record).removesuffix("\r")
                if header and text:
                    header = False
                elif text or crossing is not None:
                    out.append((file, start, crossing, text))
                crossing, record = None, []
                if len(out) == 10_000:
                    yield _batch(out)
                    out = []
            if record:
                out.append((file, start, start if crossing is None else crossing, "\n".join(record)))
        if out:
            yield _batch(out)

    return records


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    file, start, crossing, value = zip(*rows)
    kinds = {"file": (file, pa.string()), "start": (start, pa.int64()), "crossing": (crossing, pa.int64()), "value": (value, pa.string())}
    return pa.RecordBatch.from_pydict({name: pa.array(column, kind) for name, (column, kind) in kinds.items()})


def _csv_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per record (value), also where records hold line breaks; large files are read by many tasks.

    A first pass finds out which blocks begin in a quoted field: that is one row per block.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), "value")
    ends = lines.mapInArrow(_block_ends, "file string, start long, ends array<boolean>, begins array<boolean>").collect()
    entered, file, crossing, crossed = {}, None, None, False
    for block in sorted(ends, key=lambda r: (r["file"], r["start"])):
        if block["file"] != file:
            file, crossing = block["file"], None
        quoted = crossing is not None
        if quoted:
            entered[file, block["start"]] = crossing
        if not block["ends"][quoted]:
            crossing = None
        elif block["begins"][quoted]:
            crossing = block["start"]
        crossed |= crossing is not None
    records = lines.mapInArrow(_records(entered), "file string, start long, crossing long, value string")
    whole = records.filter("crossing IS NULL").select("value")
    if not crossed:
        return whole
    parts = F.sort_array(F.collect_list(F.struct("start", "value")))
    joined = records.filter("crossing IS NOT NULL").groupBy("file", "crossing").agg(F.array_join(parts["value"], "\n").alias("value"))
    return whole.unionByName(joined.select("value"))


def read_track_csv(spark: SparkSession, path: str, multi_line: bool = True, tokens=MISSING_TOKENS) -> DataFrame:
    """Read CSV files with a header into the all-string track schema; missing-value tokens become null.

    The schema is declared, never inferred.  Quoted fields may hold commas,
    doubled quotes and line breaks, so ``multi_line`` is on by default; large
    files are split across tasks all the same, after a first pass that looks
    for quoted fields across the cuts.  Turn it off for files known to hold
    one record per line.  Records end with LF or CRLF.  Values are not trimmed.
    """
    options = {
        "quote": '"',
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
    }
    if multi_line:
        parsed = F.from_csv("value", ", ".join(f"{f} string" for f in SOURCE_FIELDS), options | {"multiLine": "true", "lineSep": "\n"})
        df = _csv_records(spark, path).select(parsed.alias("track")).select("track.*")
    else:
        df = spark.read.schema(TRACK_SCHEMA).options(header=True, encoding="UTF-8", **options).csv(path)
    return df.withColumns({f: F.when(~F.col(f).isin(*tokens), F.col(f)) for f in SOURCE_FIELDS})


def write_track_csv(df: DataFrame, path: str) -> None:
    """Write the three text fields as one UTF-8 CSV file with a header; nulls as empty fields.

    Fields holding a comma, quote or line break are quoted with doubled
    quotes; leading and trailing spaces are kept.
    """
    (
        df.select(*SOURCE_FIELDS)
        .coalesce(1)
        .write.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
