"""Quality rules: a table of thresholds, compiled into one projection of built-in expressions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracklang.llm.shared import words_of


class Rule(NamedTuple):
    """A document passes when ``part`` lies between ``low * whole`` and ``high * whole``."""

    name: str
    part: str
    whole: str | None
    low: float | None
    high: float | None


# Every document must pass these.
BASE_RULES = (
    Rule("length", "n_words", None, 50, None),
    Rule("repeated_words", "n_repeat_words", "n_words", None, 0.5),
)

# Ratios of ordinary prose in the languages below; texts outside them are lists, menus, shouting or debris.
PROSE_RULES = (
    Rule("word_length", "word_chars", "n_words", 3, 10),
    Rule("symbols", "n_symbols", "n_words", None, 0.1),
    Rule("stop_words", "n_stop_words", "n_words", 0.02, None),
    Rule("duplicate_lines", "dup_line_chars", "line_chars", None, 0.3),
    Rule("capitals", "n_capitals", "word_chars", None, 0.3),
)

# Frequent function words of these languages.  Texts that say they are in another one aren't judged by them.
STOP_WORD_LANGUAGES = ("en", "fr", "de", "es")
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "with", "as", "on", "be", "at", "by", "this",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "en", "que", "qui", "pour", "dans", "par", "sur",
    "der", "die", "das", "und", "den", "von", "zu", "mit", "ist", "nicht", "ein", "eine", "auf", "für", "im",
    "el", "los", "las", "y", "del", "se", "por", "con", "una", "para", "al", "es", "no", "lo",
)

SYMBOLS = r"[#*$%&|<>]"


def _passes(rule: Rule) -> Column:
    whole = F.col(rule.whole) if rule.whole else F.lit(1)
    ok = F.lit(True)
    if rule.low is not None:
        ok = ok & (F.col(rule.part) >= F.lit(rule.low) * whole)
    if rule.high is not None:
        ok = ok & (F.col(rule.part) <= F.lit(rule.high) * whole)
    return ok


def _repeated_words(found: str) -> Column:
    """Words covered by the three-word windows at the sorted positions in ``found``."""
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
    grow = lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"))
    return F.aggregate(found, start, grow, lambda a: a["n"])


def measure(docs: DataFrame, text: str = "text", stop_words: tuple[str, ...] = STOP_WORDS) -> DataFrame:
    """One row per document: ``row`` with all given columns, and the measures the rules compare.

    A null text counts as empty.  Three-word windows are told apart by a
    64-bit hash within their own document.  ``n_stop_words`` is null, and so
    breaks no rule, where column ``lang`` names a language without stop words.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(F.struct("*").alias("row"), body.alias("body"), words_of(body).alias("words"), lines.alias("lines"))
    at = lambda i: F.get("words", i)
    window = lambda i: F.struct(F.xxhash64(at(i), at(i + 1), at(i + 2)).alias("h"), i.alias("at"))
    n = F.size("words")
    line_chars = F.length(F.array_join("lines", ""))
    known = F.coalesce(F.col("row.lang").isin(*STOP_WORD_LANGUAGES), F.lit(True)) if "lang" in docs.columns else F.lit(True)
    windows = F.when(n >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), n - 3), window)))
    ordered = split.withColumn("windows", windows)
    near = lambda i: F.get("windows", i)["h"]
    twice = F.filter("windows", lambda x, i: x["h"].eqNullSafe(near(i - 1)) | x["h"].eqNullSafe(near(i + 1)))
    found = ordered.withColumn("found", F.coalesce(F.sort_array(F.transform(twice, lambda x: x["at"])), F.array().cast("array<int>")))
    counts = {
        "n_words": n,
        "word_chars": F.length("body") - F.regexp_count("body", F.lit(r"[\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count("body", F.lit(SYMBOLS)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _repeated_words("found"),
        "line_chars": line_chars,
        "dup_line_chars": line_chars - F.length(F.array_join(F.array_distinct("lines"), "")),
        "n_capitals": F.regexp_count("body", F.lit(r"\p{Lu}")),
        "n_stop_words": F.when(known, F.size(F.filter("words", lambda w: F.lower(w).isin(*stop_words)))),
    }
    return found.select("row", *(c.cast("long").alias(k) for k, c in counts.items()))


def judge(measured: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = PROSE_RULES) -> DataFrame:
    """Add ``base_failed``, ``failed`` (names of the other rules broken) and ``kept``."""
    base_ok = F.lit(True)
    for rule in base:
        base_ok = base_ok & _passes(rule)
    broken = F.array_compact(F.array(*(F.when(~_passes(r), F.lit(r.name)) for r in rules)))
    return measured.withColumns({"base_failed": ~base_ok, "failed": broken}).withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed") == 0)
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Every document's measures and verdict."""
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words", "base_failed", "kept", "failed")
    return judge(measure(docs)).select("row.doc_id", *columns)


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass every rule, with their own columns only.

    Rows are chosen by a generator, as a filter would be moved below the
    measures and work all of them out once more for each rule.
    """
    return judge(measure(docs)).select(F.inline(F.when(F.col("kept"), F.array("row"))))
