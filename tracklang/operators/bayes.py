"""Multinomial Naive Bayes with add-one smoothing and unsmoothed class priors, as aggregations.

The model is two DataFrames: ``terms`` (field, term, n_0, n_1) over the
vocabulary, zero counts included, and ``stats``, one row with the class row
counts, class token totals and the vocabulary size.  With ``T_c`` the tokens
of class ``c`` and ``V`` the vocabulary size, a row's score is

    ln(N_c / N) + sum_t x_t * ln(n_ct + 1) - len(d) * ln(T_c + V)

so only terms seen in a class contribute to the sum and the model stays
sparse.  Terms outside the vocabulary are ignored, in ``len(d)`` too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklang.session import shared_dir
from tracklang.settings import SCORE_DECIMALS

LABELS = (0, 1)


@dataclass
class NaiveBayesModel:
    terms: DataFrame  # field, term, n_0, n_1
    stats: DataFrame  # vocab_size, n_rows_0, n_rows_1, n_tokens_0, n_tokens_1

    def scalars(self) -> dict[str, float]:
        """The one-row statistics as numbers (a single small action, cached on the model)."""
        if not hasattr(self, "_scalars"):
            row = self.stats.first()
            self._scalars = row.asDict() if row else {}
        return self._scalars

    def classes(self) -> DataFrame:
        """One row per class: label, n_rows, n_tokens, vocab_size, log_prior."""
        s = self.stats
        total = F.col("n_rows_0") + F.col("n_rows_1")
        rows = F.array(
            *[
                F.struct(
                    F.lit(c).cast("bigint").alias("label"),
                    F.col(f"n_rows_{c}").alias("n_rows"),
                    F.col(f"n_tokens_{c}").alias("n_tokens"),
                    F.col("vocab_size"),
                    F.ln(F.try_divide(F.col(f"n_rows_{c}"), total)).alias("log_prior"),
                )
                for c in LABELS
            ]
        )
        return s.select(F.inline(rows))


def fit(counts: DataFrame, rows: DataFrame, vocabulary: str = "all") -> NaiveBayesModel:
    """Fit on the rows whose ``split`` is 'train'.

    ``counts``: (row_id, field, term, n, label, split); ``rows``: (row_id, label, split).
    ``vocabulary='all'`` fits the vocabulary on every row (test terms included,
    as the classic script does); ``'train'`` uses train rows only.
    """
    train = F.col("split") == "train"
    source = counts if vocabulary == "all" else counts.filter(train)
    terms = source.groupBy("field", "term").agg(
        *[F.sum(F.when(train & (F.col("label") == c), F.col("n")).otherwise(0)).cast("bigint").alias(f"n_{c}") for c in LABELS]
    )
    # Stored, as the statistics and every use of the model read the vocabulary; else each would count all rows' words again.
    shared_dir(terms.sparkSession)
    terms = terms.checkpoint()
    # One aggregation over the union gives all class statistics without a join.
    term_side = terms.select(
        F.lit(1).cast("bigint").alias("v"),
        *[F.col(f"n_{c}").alias(f"t_{c}") for c in LABELS],
        *[F.lit(0).cast("bigint").alias(f"r_{c}") for c in LABELS],
    )
    row_side = rows.filter(train).select(
        F.lit(0).cast("bigint").alias("v"),
        *[F.lit(0).cast("bigint").alias(f"t_{c}") for c in LABELS],
        *[(F.col("label") == c).cast("bigint").alias(f"r_{c}") for c in LABELS],
    )
    stats = term_side.unionByName(row_side).agg(
        F.coalesce(F.sum("v"), F.lit(0)).cast("bigint").alias("vocab_size"),
        *[F.coalesce(F.sum(f"r_{c}"), F.lit(0)).cast("bigint").alias(f"n_rows_{c}") for c in LABELS],
        *[F.coalesce(F.sum(f"t_{c}"), F.lit(0)).cast("bigint").alias(f"n_tokens_{c}") for c in LABELS],
    )
    return NaiveBayesModel(terms=terms, stats=stats)


def fit_table(model: NaiveBayesModel) -> DataFrame:
    """Long form: one row per (label, field, term) with n > 0, plus the class statistics."""
    long = model.terms.select(
        "field", "term", F.inline(F.array(*[F.struct(F.lit(c).cast("bigint").alias("label"), F.col(f"n_{c}").alias("n")) for c in LABELS]))
    ).filter(F.col("n") > 0)
    # The class table has one row per label (two), so broadcasting it is bounded.
    return long.join(F.broadcast(model.classes()), "label").select(
        "label", "field", "term", "n", "n_rows", "n_tokens", "vocab_size", "log_prior"
    )


def _with_scores(model: NaiveBayesModel, df: DataFrame) -> DataFrame:
    s = model.scalars()
    total = s["n_rows_0"] + s["n_rows_1"]
    out = df
    for c in LABELS:
        prior = math.log(s[f"n_rows_{c}"] / total) if s[f"n_rows_{c}"] else None
        denom = math.log(s[f"n_tokens_{c}"] + s["vocab_size"]) if s[f"n_tokens_{c}"] + s["vocab_size"] > 0 else 0.0
        value = F.lit(prior).cast("double") + F.coalesce(F.col(f"_s{c}"), F.lit(0.0)) - F.coalesce(F.col("_len"), F.lit(0)) * F.lit(denom)
        out = out.withColumn(f"score_{c}", value)
    win = F.round("score_1", SCORE_DECIMALS) > F.round("score_0", SCORE_DECIMALS)
    out = out.withColumn("prediction", F.when(F.coalesce(win, F.lit(False)), 1).otherwise(0).cast("bigint"))
    return out.drop("_len", "_s0", "_s1")


def score_rows(model: NaiveBayesModel, rows: DataFrame, keys, count_terms: bool = False) -> DataFrame:
    """Score rows carrying a ``terms`` array; returns ``keys`` plus score_0, score_1 and prediction.

    Each row's terms are exploded (a token-less row keeps one empty entry),
    left-joined to the vocabulary on (field, term) and summed back per row
    in one grouped aggregation keyed by ``keys`` (which must identify the
    row), so every row is scored without joining the result back to it.
    ``count_terms`` adds ``n_terms``, the row's tokens, and ``n_known``, those
    of them that the vocabulary holds.
    """
    keys = list(keys)
    exploded = rows.select(*keys, F.explode_outer("terms").alias("_t")).select(
        *keys, F.col("_t.field").alias("field"), F.col("_t.term").alias("term"), F.col("_t.n").alias("n")
    )
    matched = exploded.join(model.terms, ["field", "term"], "left")
    known = F.col("n_0").isNotNull()
    sizes = {"n_terms": F.col("n"), "n_known": F.when(known, F.col("n"))} if count_terms else {}
    per_row = matched.groupBy(*keys).agg(
        F.sum(F.when(known, F.col("n"))).alias("_len"),
        *[F.sum(F.when(known, F.col("n") * F.ln(F.col(f"n_{c}") + 1))).alias(f"_s{c}") for c in LABELS],
        *[F.coalesce(F.sum(size), F.lit(0)).alias(name) for name, size in sizes.items()],
    )
    return _with_scores(model, per_row)


def score(model: NaiveBayesModel, rows: DataFrame, counts: DataFrame, key: str = "row_id") -> DataFrame:
    """Add ``score_0``, ``score_1`` and ``prediction`` to every row of ``rows``.

    ``counts`` holds (key, field, term, n).  The join to the vocabulary is a
    shuffle join on (field, term) that adaptive execution turns into a
    broadcast when the materialised vocabulary is small and splits when a
    common term skews it.  Rows without in-vocabulary terms score by the
    prior alone.
    """
    matched = counts.join(model.terms, ["field", "term"])
    per_row = matched.groupBy(key).agg(
        F.sum("n").alias("_len"),
        *[F.sum(F.col("n") * F.ln(F.col(f"n_{c}") + 1)).alias(f"_s{c}") for c in LABELS],
    )
    return _with_scores(model, rows.join(per_row, key, "left"))
