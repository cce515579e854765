"""ASCII folding table, generated by rule from the Unicode character database.

Spark has no transliteration built in, so the table is turned into plain
column expressions (``translate`` for one-to-one folds and deletions, a
map lookup for expansions such as ``ß`` -> ``ss``).  The table is built
once on the driver from ``unicodedata``; it is a few thousand characters
and does not depend on the data.
"""

from __future__ import annotations

import functools
import unicodedata

# Latin code blocks that are folded: Latin-1 Supplement, Latin Extended-A/B,
# IPA Extensions, Latin Extended Additional.
LATIN_BLOCKS = ((0x00A0, 0x024F), (0x0250, 0x02AF), (0x1E00, 0x1EFF))

# Alphabets and syllabaries whose letters are written as the first letter of their name, and
# Latin letters outside the blocks above (later rules replace what they know better).
OTHER_SCRIPTS = ((0x00A0, 0x1FFF), (0x2C00, 0x2DFF), (0x3040, 0x30FF), (0xA640, 0xABFF), (0xFB00, 0xFFDC))

# Latin letters whose Unicode name is not "<letter> WITH <mark>": the name
# part after "LETTER" and its ASCII spelling.
LETTER_NAMES = {
    "SHARP S": "ss",
    "AE": "ae",
    "OE": "oe",
    "ETH": "d",
    "THORN": "th",
    "ENG": "ng",
    "DOTLESS I": "i",
    "DOTLESS J": "j",
    "KRA": "q",
    "LONG S": "s",
    "IJ": "ij",
    "SCHWA": "e",
    "OPEN E": "e",
    "OPEN O": "o",
    "ALPHA": "a",
    "ESH": "sh",
    "EZH": "zh",
    "GAMMA": "g",
}

# Punctuation and symbols outside the letter rule, with their ASCII form:
# inverted marks, typographic quotes and dashes, guillemets and a few signs.
SYMBOLS = {
    "¿": "?", "¡": "!",
    "‘": "'", "’": "'", "‚": "'", "‛": "'", "′": "'", "´": "'",
    "“": '"', "”": '"', "„": '"', "‟": '"', "″": '"',
    "‐": "-", "‑": "-", "‒": "-", "–": "-", "—": "-", "―": "-", "−": "-",
    "«": "<<", "»": ">>", "‹": "<", "›": ">",
    "…": "...", "•": "*", "·": ".", "×": "x", "÷": "/",
    "©": "(c)", "®": "(r)", "™": "tm", "°": "deg", "€": "EUR", "£": "GBP",
    "¢": "c", "¥": "YEN", "§": "SS", "¶": "P", "¬": "!", "¦": "|",
    "ª": "a", "º": "o", "¹": "1", "²": "2", "³": "3", "¼": " 1/4", "½": " 1/2", "¾": " 3/4",
    "⁄": "/",
}

# Devanagari independent vowels and vowel signs keep their sound; consonant
# letters lose the inherent "a" (they are written "KA", "KHA", ...); these
# signs have a fixed spelling.
DEVANAGARI_SIGNS = {
    "ANUSVARA": "n",
    "CANDRABINDU": "n",
    "INVERTED CANDRABINDU": "n",
    "VISARGA": "h",
    "VIRAMA": "",
    "NUKTA": "",
    "AVAGRAHA": "",
}
DEVANAGARI_VOWELS = {
    "A", "AA", "I", "II", "U", "UU", "E", "AI", "O", "AU", "OE", "OOE", "AW", "UE", "UUE",
}


def _latin_fold(ch: str) -> str | None:
    decomposed = unicodedata.normalize("NFKD", ch)
    base = "".join(c for c in decomposed if not unicodedata.combining(c))
    if base.isascii():
        return base
    name = unicodedata.name(ch, "").replace(" LIGATURE ", " LETTER ")
    if " LETTER " not in name:
        return None
    head, letter = name.split(" LETTER ", 1)
    letter = letter.split(" WITH ")[0]
    for word in ("SMALL CAPITAL ", "TURNED ", "REVERSED ", "SCRIPT ", "CLOSED ", "BARRED "):
        letter = letter.replace(word, "")
    ascii_form = LETTER_NAMES.get(letter)
    if ascii_form is None and len(letter) <= 2 and letter.isalpha() and letter.isascii():
        ascii_form = letter.lower()
    if ascii_form is None:
        return None
    return ascii_form.upper() if "CAPITAL" in head else ascii_form


def _vowel(part: str) -> str:
    words = [w for w in part.split() if w not in ("VOCALIC", "CANDRA", "SHORT", "PRISHTHAMATRA")]
    return "".join(words).lower() if words else ""


def _devanagari_fold(ch: str) -> str:
    name = unicodedata.name(ch, "")
    if "DIGIT" in name:
        return str(unicodedata.digit(ch))
    if "DANDA" in name:
        return "."
    for prefix in ("DEVANAGARI VOWEL SIGN ", "DEVANAGARI LETTER "):
        if name.startswith(prefix):
            part = name[len(prefix):]
            if prefix.endswith("SIGN ") or part in DEVANAGARI_VOWELS or part.startswith(("VOCALIC", "CANDRA", "SHORT")):
                return _vowel(part)
            spelled = part.split()[-1].lower()
            return spelled[:-1] if spelled.endswith("a") and len(spelled) > 1 else spelled
    if name.startswith("DEVANAGARI SIGN "):
        return DEVANAGARI_SIGNS.get(name[len("DEVANAGARI SIGN "):], "")
    return ""


def _first_letter(ch: str) -> str | None:
    """The letter that the Unicode name of a letter of another script begins with: k for TAMIL LETTER KA."""
    name = unicodedata.name(ch, "").split(" WITH ")[0].split()
    if unicodedata.category(ch)[0] != "L" or not name or not name[-1][0].isascii():
        return None
    return name[-1][0].lower() if name[-1][0].isalpha() else "x"


@functools.cache
def fold_table() -> dict[str, str]:
    """Map of every folded character to its ASCII replacement ('' deletes it)."""
    table = {chr(cp): out for lo, hi in OTHER_SCRIPTS for cp in range(lo, hi + 1) if (out := _first_letter(chr(cp)))}
    for lo, hi in LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if unicodedata.category(ch) == "Cn":
                continue
            folded = _latin_fold(ch)
            if folded is not None and folded != ch:
                table[ch] = folded
    for cp in range(0x0900, 0x0980):
        ch = chr(cp)
        if unicodedata.category(ch) != "Cn":
            table[ch] = _devanagari_fold(ch)
    # General punctuation and letterlike symbols that decompose to ASCII.
    for cp in range(0x2000, 0x2200):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)
        if unicodedata.category(ch) != "Cn" and base.isascii() and base != ch:
            table[ch] = base
    table["ॐ"] = "om"
    # No letter is deleted, or a title of such letters alone would be empty.
    for ch, out in table.items():
        if unicodedata.category(ch)[0] == "L" and not any(c.isalpha() for c in out):
            table[ch] = _first_letter(ch) or "x"
    table.update(SYMBOLS)
    # Combining marks left over from decomposed input are dropped.
    for cp in range(0x0300, 0x0370):
        table[chr(cp)] = ""
    return table


@functools.cache
def split_table() -> tuple[str, str, tuple[tuple[str, str], ...]]:
    """The fold table as (translate sources, translate targets, expansions).

    One-to-one folds and deletions go to ``translate``; characters folding
    to several letters ("ß" -> "ss") are listed as expansions.
    """
    singles_from, singles_to, deletions, expansions = [], [], [], []
    for ch, out in sorted(fold_table().items()):
        if out == "":
            deletions.append(ch)
        elif len(out) == 1:
            singles_from.append(ch)
            singles_to.append(out)
        else:
            expansions.append((ch, out))
    # translate() deletes source characters beyond the end of the target string.
    return "".join(singles_from + deletions), "".join(singles_to), tuple(expansions)
