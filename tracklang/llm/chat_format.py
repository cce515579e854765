r"""Conversations as training text with a mask of what to learn, checked by reading every one of them back.

A turn is written as ``<|im_start|>role``, a line end, the text, ``<|im_end|>``
and another line end.  A text that holds one of these control strings would be
read as something else.  Such turns are found by parsing the result, and their
control strings get a backslash (``<\|im_end|>``), or one more than they had.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklang.llm.shared import freeze, range_sums

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNT_ROLE = "assistant"

# Longer conversations are written in several parts of about this many bytes, each with whole turns.
PART_BYTES = 1 << 20

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
FORMATTED = pa.schema({"conv_id": pa.int64(), "part": pa.int64(), "text": pa.string(), "learn": _SPANS})
DIGESTS = pa.schema({"conv_id": pa.int64(), "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()})

# A role has no "<"; a text goes on up to the next control string, which must end the turn.
_TURN = re.compile(r"<\|im_start\|>([^\n<]*)\n([^<]*(?:<(?!\|im_(?:start|end)\|>)[^<]*)*)<\|im_end\|>\n")
_CONTROL = re.compile(r"<(\\*\|im_(?:start|end)\|>)")
_ESCAPED = re.compile(r"<\\(\\*\|im_(?:start|end)\|>)")
_ROLE = {"\\": r"\\", "\n": r"\n", "<": r"\l"}
_ROLE_BACK = {v: k for k, v in _ROLE.items()}

Turn = tuple[str, str]


def escape(turn: Turn) -> Turn:
    return re.sub(r"[\\\n<]", lambda m: _ROLE[m[0]], turn[0]), _CONTROL.sub(r"<\\\1", turn[1])


def unescape_text(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def parse(text: str) -> list[Turn] | None:
    """The turns of a formatted conversation, or None if it isn't one."""
    turns, at = [], 0
    while at < len(text):
        found = _TURN.match(text, at)
        if not found:
            return None
        turns.append((re.sub(r"\\[\\nl]", lambda m: _ROLE_BACK[m[0]], found[1]), unescape_text(found[2])))
        at = found.end()
    return turns


def _written(turn: Turn) -> str:
    return f"{START}{turn[0]}\n{turn[1]}{END}"


def render(turns: list[Turn]) -> tuple[str, list[dict[str, int]]]:
    """The formatted turns, and where the texts to learn stand in it, in characters."""
    plain = turns
    while parse("".join(map(_written, plain))) != turns:
        # Escaped turns always come back as they were, so this happens once.
        plain = [p if parse(_written(p)) == [t] else escape(t) for p, t in zip(plain, turns)]
    spans, at = [], 0
    for (role, _), shown in zip(turns, plain):
        start = at + len(START) + len(shown[0]) + 1
        at = start + len(shown[1]) + len(END)
        if role == LEARNT_ROLE:
            spans.append({"start": start, "end": start + len(shown[1])})
    return "".join(map(_written, plain)), spans


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batched(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of some hundred, or fewer where their texts are long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 5000 + len(row.get("text", ""))
        if size > 4_000_000:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist(held, schema)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row (conv_id, part, text, learn) for each run of rows (conv_id, part, role, text) with the same first two."""

    def formatted() -> Iterator[dict]:
        for (conv, part), rows in groupby(_rows(batches), key=lambda r: r[:2]):
            text, spans = render([r[2:] for r in rows])
            yield {"conv_id": conv, "part": part, "text": text, "learn": spans}

    return _batched(formatted(), FORMATTED)


def _in_parts(turns: DataFrame, part_bytes: int) -> DataFrame:
    """Add ``part``: 0, or for conversations above ``part_bytes`` the number of such pieces before the turn."""
    size = F.octet_length("text") + F.octet_length("role")
    key = F.struct(F.col("conv_id").isNull(), F.coalesce("conv_id", F.lit(0)))
    long = freeze(turns.groupBy(key.alias("key")).agg(F.sum(size).alias("bytes")).filter(F.col("bytes") > part_bytes).select("key"))
    if long.isEmpty():
        return turns.withColumn("part", F.lit(0).cast("long"))
    keyed = turns.withColumn("key", key)
    order = ["turn", "role", "text"]
    # Sorted over all tasks, so that one conversation may be longer than any task could hold.
    ranged = keyed.join(long, "key").withColumn("size", size).repartitionByRange("key", *order).withColumn("range", F.spark_partition_id())
    placed = range_sums(freeze(ranged), ["key"], "range", order, "size", "before")
    short = keyed.join(long, "key", "left_anti").withColumn("part", F.lit(0).cast("long"))
    return placed.withColumn("part", F.floor(F.col("before") / part_bytes)).select(short.columns).unionByName(short).drop("key")


def format_conversations(rows: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """(conv_id, part, text, learn): the conversations as text, and the spans (start, end) of the assistant's texts in it.

    ``rows`` has conv_id, turn, role and text.  Turns stand in the order of
    ``turn``, null first; equal ones in the order of role and text.  Null
    roles and texts are empty.  Repeated rows are turns of their own, and rows
    without conv_id one conversation.
    """
    filled = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = _in_parts(rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", filled("role"), filled("text")), part_bytes)
    together = turns.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
    return together.select("conv_id", "part", "role", "text").mapInArrow(_format, "conv_id long, part long, text string, learn array<struct<start: long, end: long>>")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def digested() -> Iterator[dict]:
        for conv, parts in groupby(_rows(batches), key=lambda r: r[0]):
            all_turns, learnt, n_turns, n_learnt, n_chars = hashlib.sha256(), hashlib.sha256(), 0, 0, 0
            for _, text, spans in parts:
                turns = parse(text)
                all_turns.update("".join(f"{role}\n{body}\n" for role, body in turns).encode())
                masked = [unescape_text(text[s["start"] : s["end"]]) for s in spans]
                learnt.update("".join(masked).encode())
                n_turns, n_learnt, n_chars = n_turns + len(turns), n_learnt + sum(map(len, masked)), n_chars + len(text)
            values = [conv, n_turns, all_turns.hexdigest(), n_learnt, learnt.hexdigest(), n_chars]
            yield dict(zip(DIGESTS.names, values))

    return _batched(digested(), DIGESTS)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: number and digest of the turns, and size and digest of the texts to learn.

    A digest runs through its conversation from start to end, so one task
    reads all parts of it, one at a time.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "text", "learn").mapInArrow(_digest, schema)
