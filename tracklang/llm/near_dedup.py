"""Near-duplicate documents by a chosen-path similarity join on word shingles.

Every tree starts with all documents in one node.  A node picks one or two of
the documents' minwise tokens and sends each document to the child named by
its own token there, so similar documents tend to stay together.  Small nodes
are compared in full; several independent trees make up for unlucky splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklang.llm.components import components
from tracklang.llm.shared import freeze, words_of
from tracklang.session import scratch_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80

# Minwise tokens per document; trees; children deeper than this aren't split further; a node this small isn't either.
TOKENS = 128
TREES = 16
DEPTH = 3
SMALL_NODE = 64

# Pairs are compared in full if their tokens agree in this share at least: over four standard deviations below 80 %.
LIKELY = 0.65

# Large nodes are compared in blocks of at most twice this weight; a document weighs 1, and 1 more per 512 shingles.
BLOCK_WEIGHT = 2048

# Blocks with more likely pairs per document than this get each full set once, others get two sets for each pair.
CROWDED = 8

# Up to this many document numbers (8 MB) are sent to every task rather than shuffling all texts to meet them.
BROADCAST_ROWS = 1_000_000


def shingles(text: Column, n_words: int) -> Column:
    """Sorted 64-bit hashes of the distinct runs of ``n_words`` words, A-Z lower-cased.

    A text of fewer words has its whole word sequence as the only one; a text
    without words, or null, has none.
    """
    words = words_of(F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - n_words + 1), lambda i: F.xxhash64(*(F.get(w, i + (k - 1)) for k in range(n_words))))
    few = lambda w: F.when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<long>"))
    pick = lambda w: F.when(F.size(w) >= n_words, runs(w)).otherwise(few(w))
    return F.sort_array(F.array_distinct(F.get(F.transform(F.array(words), pick), 0)))


def _mix(x: np.ndarray) -> np.ndarray:
    """A fixed random-looking permutation of the unsigned 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def minwise_tokens(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set (``sizes`` consecutive values, none empty) the smallest of its values under each of TOKENS orders."""
    starts = np.cumsum(sizes) - sizes
    seeds = _mix(np.arange(1, 2 * TOKENS + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.empty((len(sizes), TOKENS), dtype="<u4")
    mixed = _mix(values.view(np.uint64))
    for i in range(TOKENS):
        out[:, i] = np.minimum.reduceat(((mixed * seeds[2 * i] + seeds[2 * i + 1]) >> np.uint64(32)).astype("<u4"), starts)
    return out


def _signed(sets: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the sets by their minwise tokens, and by one byte of each token as ``marks`` for comparing."""
    for batch in sets:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            lists = part.column("shingles")
            sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            tokens = np.zeros((len(sizes), TOKENS), dtype="<u4")
            if sizes.any():
                tokens[sizes > 0] = minwise_tokens(lists.flatten().to_numpy(), sizes[sizes > 0])
            marks = tokens.astype(np.uint8)
            part = part.drop_columns(["shingles"]).append_column("tokens", pa.array([t.tobytes() for t in tokens], pa.binary()))
            yield part.append_column("marks", pa.array([m.tobytes() for m in marks], pa.binary()))


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind).reshape(-1, TOKENS)


def _children(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, weight, node) for the children of each document's ``nodes``.

    A node picks one token, and every fourth node a second one: 1.25 on
    average, so that a pair of similarity 0.8 meets in one child.
    """
    for batch in rows:
        tokens, row = _matrix(batch.column("tokens"), "<u4"), batch.select(["row", "weight"])
        lists = batch.column("nodes")
        which = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        node = lists.flatten().to_numpy().view(np.uint64)
        for nth in (0, 1):
            used = np.ones(len(node), bool) if nth == 0 else _mix(node + np.uint64(7)) % np.uint64(4) == 0
            pick = _mix(node[used] + np.uint64(nth + 1)) % np.uint64(TOKENS)
            token = tokens[which[used], pick.astype(np.int64)].astype(np.uint64)
            child = _mix(_mix(node[used] + pick) ^ token)
            yield row.take(pa.array(which[used])).append_column("node", pa.array(child.view(np.int64)))


def _nodes(tokens: DataFrame, trees: int) -> DataFrame:
    """(row, weight, node) for all final nodes with at least two documents."""
    level = tokens.withColumn("nodes", F.array(*(F.lit(i) for i in range(1, trees + 1))).cast("array<long>"))
    final = []
    for depth in range(1, DEPTH + 1):
        children = freeze(level.select("row", "weight", "tokens", "nodes").mapInArrow(_children, "row long, weight int, node long"))
        sizes = children.groupBy("node").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        shared = children.join(sizes, "node")
        if depth < DEPTH:
            shared = freeze(shared)
        small = shared if depth == DEPTH else shared.filter(F.col("n") <= SMALL_NODE)
        final.append(small.select("row", "weight", "node"))
        if depth < DEPTH:
            large = shared.filter(F.col("n") > SMALL_NODE).groupBy("row").agg(F.collect_list("node").alias("nodes"))
            level = tokens.join(large, "row")
    out = final[0]
    for part in final[1:]:
        out = out.union(part)
    return freeze(out)


def _sets_of(rows: DataFrame, texts: DataFrame, n_words: int) -> DataFrame:
    """(row, set) for the documents in question only, built again from their texts."""
    asked = freeze(rows.distinct())
    if asked.count() <= BROADCAST_ROWS:
        asked = F.broadcast(asked)
    return freeze(texts.join(asked, "row").select("row", shingles(F.col("text"), n_words).alias("set")))


def _confirm(pairs: DataFrame, texts: DataFrame, n_words: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("row")), texts, n_words)
    both = pairs.join(sets.select(F.col("row").alias("a"), F.col("set").alias("set_a")), "a")
    both = both.join(sets.select(F.col("row").alias("b"), F.col("set").alias("set_b")), "b")
    common = F.size(F.array_intersect("set_a", "set_b"))
    counted = both.select("a", "b", common.alias("common"), (F.size("set_a") + F.size("set_b")).alias("total"))
    return freeze(counted.filter(100 * F.col("common") >= percent * (F.col("total") - F.col("common"))).select("a", "b"))


def _likely(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        same = (_matrix(batch.column("marks"), "u1") == _matrix(batch.column("marks_b"), "u1")).mean(axis=1)
        yield batch.select(["a", "b"]).append_column("same", pa.array(same)).filter(pa.array(same >= LIKELY))


def _whole_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by ``block`` into tables that hold every block whole."""
    kept: list[pa.RecordBatch] = []
    for batch in rows:
        if not batch.num_rows:
            continue
        # The last block of a batch may go on in the next one.
        block = batch.column("block").to_numpy()
        others = np.flatnonzero(block != block[-1])
        cut = int(others[-1]) + 1 if len(others) else 0
        if cut:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        elif kept and kept[-1].column("block")[-1].as_py() != block[0]:
            yield pa.Table.from_batches(kept)
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def _compare_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Likely pairs (a, b) of different components within each block of rows sorted by ``block``.

    Row i is compared with row i + 1, then i + 2 and so on, for all blocks of
    a table at once, as long as both are in the same block.  Of a crowded
    block the documents that have a likely partner are named instead, as
    (document, component, block); ``block`` is null for pairs.
    """
    for table in _whole_blocks(rows):
        block, row, component = (table.column(c).to_numpy() for c in ("block", "row", "component"))
        marks = _matrix(table.column("marks"), "u1")
        nth = np.cumsum(np.r_[0, block[1:] != block[:-1]])
        partnered, pairs, most = np.zeros(len(row), bool), np.zeros(nth[-1] + 1, np.int64), CROWDED * np.bincount(nth)
        left, right, at, step = [], [], np.arange(len(row), dtype=np.int32), 0
        while len(at):
            step += 1
            at = at[at + step < len(row)]
            at = at[block[at] == block[at + step]]
            a = at[component[at] != component[at + step]]
            for part in np.array_split(a, len(a) // 50_000 + 1):
                alike = part[(marks[part] == marks[part + step]).mean(axis=1) >= LIKELY]
                partnered[alike] = partnered[alike + step] = True
                pairs += np.bincount(nth[alike], minlength=len(pairs))
                alike = alike[(pairs <= most)[nth[alike]]]  # the pairs of a block known to be crowded aren't needed
                left.append(alike)
                right.append(alike + np.int32(step))
        a, b = np.concatenate(left), np.concatenate(right)
        crowded = pairs > CROWDED * np.bincount(nth, partnered, nth[-1] + 1)
        named = np.flatnonzero(partnered & crowded[nth])
        a, b = a[~crowded[nth[a]]], b[~crowded[nth[a]]]
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(row[a], row[b])), pa.array(np.minimum(row[a], row[b])), pa.nulls(len(a), pa.int64())], ["a", "b", "block"])
        yield pa.RecordBatch.from_arrays([pa.array(row[named]), pa.array(component[named]), pa.array(block[named])], ["a", "b", "block"])


def _joined(row: np.ndarray, group: np.ndarray, sets: pa.ListArray, percent: int) -> Iterator[tuple[int, int]]:
    """Links that connect all similar sets of one block; sets of one ``group`` are connected already."""
    size = sets.value_lengths().to_numpy().astype(np.int64)
    start = np.cumsum(size) - size
    values, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    code, group, has = code.astype(np.int32), group.copy(), np.zeros(len(values), np.uint8)
    for i in range(len(row) - 1):
        if (group[i + 1 :] == group[i]).all():
            continue
        own = code[start[i] : start[i + 1]]
        has[own] = 1
        common = np.add.reduceat(has[code[start[i + 1] :]], start[i + 1 :] - start[i + 1], dtype=np.int64)
        has[own] = 0
        alike = 100 * common >= percent * (size[i] + size[i + 1 :] - common)
        near = i + 1 + np.flatnonzero(alike & (group[i + 1 :] != group[i]))
        groups, first = np.unique(group[near], return_index=True)
        yield from ((int(row[i]), int(row[j])) for j in near[first])
        group[np.isin(group, groups)] = group[i]


def _compare_crowded(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the full sets of all documents in each block of rows sorted by ``block``."""

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(rows):
            table = table.combine_chunks()
            block, row, component = (table.column(c).to_numpy() for c in ("block", "row", "component"))
            sets = table.column("set").chunk(0)
            cuts = [0, *(np.flatnonzero(block[1:] != block[:-1]) + 1).tolist(), len(block)]
            links = [link for i, j in zip(cuts, cuts[1:]) for link in _joined(row[i:j], component[i:j], sets.slice(i, j - i), percent)]
            yield pa.RecordBatch.from_arrays([pa.array([max(x) for x in links], pa.int64()), pa.array([min(x) for x in links], pa.int64())], ["a", "b"])

    return compare


def _in_blocks(apart: DataFrame) -> DataFrame:
    """Copy the rows (row, weight, node, component) to blocks of bounded weight in which all rows that are apart meet.

    In each node the largest component is cut into ``mains`` parts and all
    other rows into ``others``.  Every part of the one meets every part of the
    other, and the others meet among themselves.
    """
    parts = apart.groupBy("node", "component").agg(F.sum("weight").alias("w"))
    mixed = parts.groupBy("node").agg(F.max_by("component", "w").alias("main"), F.max("w").alias("w"), F.sum("w").alias("all"), F.count(F.lit(1)).alias("parts"))
    cut = lambda w: F.ceil(w / BLOCK_WEIGHT).cast("int")
    mixed = mixed.filter("parts > 1").select("node", "main", cut(F.col("w")).alias("mains"), cut(F.col("all") - F.col("w")).alias("others"))
    upto = lambda n: F.sequence(F.lit(0), n - 1)
    mains, others, spread = F.col("mains"), F.col("others"), F.xxhash64("row")
    main, other = F.pmod(spread, mains).cast("int"), F.pmod(spread, others).cast("int")
    as_main = F.transform(upto(others), lambda o: F.struct(main.alias("x"), o.alias("y")))
    as_other = F.transform(upto(mains), lambda m: F.struct(m.alias("x"), other.alias("y")))
    among = F.transform(F.array_remove(upto(others), other), lambda o: F.struct((-1 - F.least(o, other)).alias("x"), F.greatest(o, other).alias("y")))
    places = F.when(F.col("component") == F.col("main"), as_main).otherwise(F.concat(as_other, among))
    dealt = apart.join(mixed, "node").withColumn("place", F.explode(places))
    return dealt.select(F.xxhash64("node", "place").alias("block"), "row", "component")


def _links(tokens: DataFrame, texts: DataFrame, n_words: int, percent: int, trees: int) -> DataFrame:
    """Links (a, b) between different sets that connect all that are similar.

    Each node's smallest document stands for it.  First every document tries
    the most similar of those it meets, which ties copies to their original by
    one link each.  Then all pairs of a node that are still apart are compared:
    pair by pair where few are likely, block by block where many are.
    """
    nodes = _nodes(tokens.select("row", "weight", "tokens"), trees)
    smallest = nodes.groupBy("node").agg(F.min("row").alias("b"))
    stars = nodes.join(smallest, "node").select(F.col("row").alias("a"), "b").filter("a != b").distinct()
    known = tokens.select("row", "marks")
    near = stars.join(known.withColumnRenamed("row", "a"), "a").join(known.select(F.col("row").alias("b"), F.col("marks").alias("marks_b")), "b")
    likely = near.select("a", "b", "marks", "marks_b").mapInArrow(_likely, "a long, b long, same double")
    likely = freeze(likely.groupBy("a").agg(F.max_by("b", F.struct("same", -F.col("b"))).alias("b")))
    links = _confirm(likely, texts, n_words, percent)

    # Each link leads to a smaller document; following up to four of them finds nearly all that belong together.
    parents = links.select(F.col("a").alias("row"), F.col("b").alias("component"))
    for _ in range(2):
        above = parents.select(F.col("row").alias("component"), F.col("component").alias("above"))
        parents = parents.join(above, "component", "left").select("row", F.coalesce("above", "component").alias("component"))
    apart = freeze(nodes.join(parents, "row", "left").withColumn("component", F.coalesce("component", "row")))
    rows = _in_blocks(apart).join(known, "row")
    found = freeze(rows.repartition("block").sortWithinPartitions("block").mapInArrow(_compare_blocks, "a long, b long, block long"))
    untried = freeze(found.filter("block is null").select("a", "b").distinct().join(likely, ["a", "b"], "left_anti"))
    links = links.union(_confirm(untried, texts, n_words, percent))

    # Crowded blocks of different trees hold much the same documents, so those with the same smallest one are taken together.
    crowded = found.filter("block is not null").select(F.col("a").alias("row"), F.col("b").alias("component"), "block")
    lowest = crowded.groupBy("block").agg(F.min("row").alias("node"))
    crowds = crowded.join(lowest, "block").select("row", "component", "node").distinct()
    sets = _sets_of(crowded.select("row"), texts, n_words)
    weighed = freeze(crowds.join(sets.select("row", _weight(F.size("set")).alias("weight")), "row"))
    together = _in_blocks(weighed).join(sets, "row")
    joined = together.repartition("block").sortWithinPartitions("block").mapInArrow(_compare_crowded(percent), "a long, b long")
    return freeze(links.union(joined))


def _weight(n_shingles: Column) -> Column:
    return (1 + n_shingles / 512).cast("int")


def near_duplicates(docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, trees: int = TREES) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the Jaccard similarity of their shingle sets is
    at least ``percent``; ``component_id`` is the smallest doc_id that links
    lead to.  Documents without words are alone.  Equal sets are taken
    together first, so copies cost nothing further.  Null ids count as larger
    than all others; of rows that share the smallest id one is ``kept``.
    """
    numbered = _numbered(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    return _groups(numbered.select("row", "doc.*"), n_words, percent, trees).drop("row")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents stored as (row, doc), so that their numbers never change."""
    store = scratch_path(docs.sparkSession, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.option("compression", "zstd").parquet(store)
    return docs.sparkSession.read.parquet(store)


def _groups(texts: DataFrame, n_words: int, percent: int, trees: int) -> DataFrame:
    """``near_duplicates`` for stored rows (row, doc_id, text)."""
    spark = texts.sparkSession
    sets = texts.select("row", "doc_id", shingles(F.col("text"), n_words).alias("shingles"))
    digest = F.struct(F.xxhash64("shingles").alias("x"), F.xxhash64(F.lit(1), "shingles").alias("y"), F.size("shingles").alias("n"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    signed = sets.withColumn("digest", digest).mapInArrow(_signed, f"row long, doc_id {kind}, digest struct<x: long, y: long, n: int>, tokens binary, marks binary")
    store = scratch_path(spark, "tokens")
    signed.write.parquet(store)
    stored = spark.read.parquet(store)

    filled = stored.filter("digest.n > 0")
    first = freeze(filled.groupBy("digest").agg(F.min("row").alias("first")))
    alone = first.select(F.col("first").alias("row"))
    links = _links(stored.select("row", _weight(F.col("digest.n")).alias("weight"), "tokens", "marks").join(alone, "row"), texts.select("row", "text"), n_words, percent, trees)

    grouped = first.join(components(links).withColumnRenamed("node", "first"), "first", "left")
    grouped = grouped.select("digest", F.coalesce("component", "first").alias("component"))
    members = stored.select("row", "doc_id", "digest").join(grouped, "digest", "left").withColumn("component", F.coalesce("component", "row"))
    members = freeze(members.select("row", "doc_id", F.col("digest.n").cast("long").alias("n_shingles"), "component"))
    stays = members.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("stays"))
    return members.join(stays, "component").select(
        "row", "doc_id", "n_shingles", F.col("stays.doc_id").alias("component_id"), (F.col("row") == F.col("stays.row")).alias("kept")
    )


def keep_one_of_each(docs: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One document of each group of near duplicates, with its own columns only."""
    numbered = _numbered(docs)
    plain = numbered.select("row", "doc.doc_id", F.col("doc.text").cast("string").alias("text"))
    kept = _groups(plain, n_words, percent, TREES).filter("kept").select("row")
    return numbered.join(kept, "row").select("doc.*")
