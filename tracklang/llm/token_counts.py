"""Exact token statistics for every context limit, from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklang.llm.shared import freeze, range_sums
from tracklang.llm.tokens import encoder, slices, tokenizer_path

# Lengths that share a range when the histogram is summed up.
RANGE = 1024


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """How many documents encode to each number of tokens; a null text has 0."""
    path = tokenizer or tokenizer_path()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(encoder(path)(batch.column("text"))[1])], ["length"])

    return docs.select(F.col("text").cast("string")).mapInArrow(lengths, "length long").groupBy("length").agg(F.count(F.lit(1)).alias("n_docs"))


def context_limits(histogram: DataFrame) -> DataFrame:
    """For each length that occurs, what a context limit of that many tokens keeps of the corpus.

    ``n_longer`` documents are cut, ``kept_tokens`` remain of
    ``total_tokens``, and ``share_not_longer`` is the quantile of the length.
    Between two lengths the kept tokens grow by ``n_longer`` per token, so
    these rows answer every limit.  All come from sums over the longer
    documents.  No documents, no rows.
    """
    rows = freeze(histogram.withColumn("tokens", F.col("length") * F.col("n_docs")))
    all_docs, total_tokens = rows.agg(F.sum("n_docs"), F.sum("tokens")).first()
    falling = rows.withColumn("fall", -F.col("length")).withColumn("part", F.floor(F.col("fall") / F.lit(RANGE)))
    longer = range_sums(falling, [], "part", ["fall"], "n_docs", "n_longer")
    longer = range_sums(longer, [], "part", ["fall"], "tokens", "longer_tokens")
    kept = F.lit(total_tokens) - F.col("longer_tokens") + F.col("length") * F.col("n_longer")
    return longer.select(
        F.col("length").alias("context_limit"),
        "n_docs",
        "n_longer",
        F.lit(total_tokens).alias("total_tokens"),
        kept.alias("kept_tokens"),
        (1 - F.col("n_longer") / F.lit(all_docs)).alias("share_not_longer"),
    )
