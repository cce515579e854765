"""Text normalisation as Spark column expressions.

Every function maps a ``Column`` to a ``Column`` built from JVM-side
built-ins (``regexp_replace``, ``translate``, ``replace``, ``lower``), so a
whole normalisation chain compiles into one whole-stage-codegen projection
with no Python in the hot path.  Nulls pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tracklang.functions.fold import split_table

# White-space characters collapsed to one space: ASCII space, tab, LF, VT, FF,
# CR, the information separators U+001C-U+001F, NEL, no-break space, and the
# Unicode space separators, line and paragraph separators.
WHITESPACE_CLASS = (
    r"[ \t\n\x0B\f\r\x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WHITESPACE_RUN = WHITESPACE_CLASS + "+"

# A run of white space that isn't one space already.  Most characters fail the first test.
LONG_WHITESPACE = r"(?![!-~])(?: {2}| ?(?! )" + WHITESPACE_CLASS + ")" + WHITESPACE_CLASS + "*"

# A run of three or more of one ASCII letter (case-sensitive).
LETTER_RUN = r"([A-Za-z])\1{2,}"

# A run of one repeated mark from this list: . , / # ! $ % ^ & * ? ; : { } = _ ` ~ ( ) + -
PUNCT_RUN = r"([.,/#!$%^&*?;:{}=_`~()+\-])\1+"

# All three kinds of runs at once: what stays of a run is its first or its third group.
ANY_RUN = r"(([A-Za-z])\2)\2+|([ .,/#!$%^&*?;:{}=_`~()+\-])\3+"

# A run of two or more spaces.
SPACE_RUN = " {2,}"

# Characters deleted by strip_symbols: these marks and the ten digits.
SYMBOLS = ".,;/0123456789!?¿%@|~'#+:()-"

# The same as a pattern, which copies only values that hold one of them.
SYMBOL = "[" + "".join(rf"\{c}" if not c.isalnum() else c for c in SYMBOLS) + "]"

# A word token: two or more letters, digits or underscores.
TOKEN = r"[a-z0-9_\p{L}\p{N}]{2,}"

# Any character outside ASCII.
NON_ASCII = r"[^\x00-\x7F]"

# Volume words removed from the end of normalised release names, checked in order.
VOLUME_SUFFIXES = ("vol ", "vol")


def collapse_whitespace(c: Column) -> Column:
    """Replace each run of white space with one space; nothing is trimmed."""
    return F.regexp_replace(c, LONG_WHITESPACE, " ")


def fold_to_ascii(c: Column) -> Column:
    """Transliterate Latin (and Devanagari) text to ASCII; ASCII input is returned as is.

    One ``translate`` maps each character to its letter or deletes it, which
    is all that most values need.  What is left outside ASCII folds to several
    letters ("ß" -> "ss") through a map literal.  Letters without a spelling,
    such as Chinese ones, become "x", so that a title never vanishes, also
    where Java doesn't know the letter yet; other characters are removed.
    """
    sources, targets, expansions = split_table()
    table = F.create_map(*[F.lit(x) for pair in expansions for x in pair])
    single = F.translate(c, sources, targets)
    expanded = F.array_join(F.transform(F.split(single, ""), lambda ch: F.coalesce(F.element_at(table, ch), ch)), "")
    rest = F.regexp_replace(F.regexp_replace(expanded, r"[\p{L}\p{Cn}&&[^\x00-\x7F]]", "x"), NON_ASCII, "")
    is_ascii = lambda x: F.octet_length(x) == F.length(x)
    return F.when(is_ascii(c), c).when(is_ascii(single), single).otherwise(rest)


def lowercase(c: Column) -> Column:
    """Unicode lower case."""
    return F.lower(c)


def squeeze_letters(c: Column) -> Column:
    """Cap each run of one repeated ASCII letter at two."""
    return F.regexp_replace(c, LETTER_RUN, "$1$1")


def squeeze_punctuation(c: Column) -> Column:
    """Cap each run of one repeated listed mark at one."""
    return F.regexp_replace(c, PUNCT_RUN, "$1")


def squeeze_spaces(c: Column) -> Column:
    """Cap each run of spaces at one."""
    return F.regexp_replace(c, SPACE_RUN, " ")


def reduce_repeats(c: Column) -> Column:
    """Letter runs to two, mark runs to one, space runs to one; no run touches another kind."""
    return F.regexp_replace(c, ANY_RUN, "$1$3")


def strip_symbols(c: Column) -> Column:
    """Delete digits and the listed marks."""
    return F.regexp_replace(c, SYMBOL, "")


def normalize_text(c: Column) -> Column:
    """The full chain: white space, ASCII fold, lower case, repeats, symbols."""
    return strip_symbols(reduce_repeats(lowercase(fold_to_ascii(collapse_whitespace(c)))))


def strip_volume_suffix(c: Column, suffixes: tuple[str, ...] = VOLUME_SUFFIXES) -> Column:
    """If the value ends with a suffix (first match wins), delete every occurrence of it."""
    out = None
    for suffix in suffixes:
        cond = c.endswith(suffix)
        repl = F.replace(c, F.lit(suffix), F.lit(""))
        out = F.when(cond, repl) if out is None else out.when(cond, repl)
    return out.otherwise(c)


def tokens(c: Column) -> Column:
    """Lower-cased word tokens in text order; an empty array for text without words, null for null."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN), 0)


def term_counts(token_array: Column, *before: Column) -> Column:
    """Per-row term counts as ``array<struct<*before, term, n>>`` computed inside the row (no shuffle).

    The tokens are extracted once and bound to a name, as a lambda would
    otherwise extract them again for every term.
    """

    def count(words: Column) -> Column:
        times = lambda t: F.size(words) - F.size(F.array_remove(words, t))
        return F.transform(F.array_distinct(words), lambda t: F.struct(*before, t.alias("term"), times(t).cast("bigint").alias("n")))

    return F.get(F.transform(F.array(token_array), count), F.lit(0))


def trim_whitespace(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(c, "^" + WHITESPACE_RUN + "|" + WHITESPACE_RUN + "$", "")
