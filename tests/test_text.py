import pytest
from pyspark.sql import functions as F

from tracklang.functions import text as T
from tracklang.functions.fold import fold_table

CASES = [
    (T.reduce_repeats, "Realllllllllyyyyy,        Greeeeaaaatttt   !!!!?....;;;;:)", "Reallyy, Greeaatt !?.;:)"),
    (T.collapse_whitespace, " a\t b\n", " a b "),
    (T.collapse_whitespace, "a  b　\x1c", "a b "),
    (T.fold_to_ascii, "¿Canción Ñandú Straße?", "?Cancion Nandu Strasse?"),
    (T.fold_to_ascii, "Æsir œuvre Øre đ ł “q” – —", 'AEsir oeuvre Ore d l "q" - -'),
    (T.fold_to_ascii, "plain ascii", "plain ascii"),
    (T.lowercase, "ÉÑA", "éña"),
    (T.squeeze_letters, "AAAaaa 1111 Hooome ééé", "AAaa 1111 Hoome ééé"),
    (T.squeeze_punctuation, "a!!!??@@b !?!?", "a!?@@b !?!?"),
    (T.squeeze_spaces, "a   b\t\tc", "a b\t\tc"),
    (T.strip_symbols, "AC/DC R&B 1 2", "ACDC R&B  "),
    (T.normalize_text, "¡Corazóóón!!!", "corazoon"),
    (T.normalize_text, "AC/DC", "acdc"),
    (T.normalize_text, "Tum - Hi", "tum  hi"),
    (T.normalize_text, "aa-aa", "aaaa"),
    (T.normalize_text, "R&B [En_Vivo] $5", "r&b [en_vivo] $"),
    (T.normalize_text, "1999", ""),
    (T.normalize_text, "1 2", " "),
]

VOLUME_CASES = [
    ("Éxitos, Vol. 2", "exitos "),
    ("Volver Vol.2", "ver "),
    ("Volver Vol. 2", "volver "),
    ("Vol. 1", ""),
    ("Hits Vol. 1 - 2", "hits vol   "),
]


def _one(spark, col):
    return spark.createDataFrame([("x",)], "d string").select(col.alias("v")).first()["v"]


@pytest.mark.parametrize("fn,value,expected", CASES)
def test_text_rules(spark, fn, value, expected):
    assert _one(spark, fn(F.lit(value))) == expected


@pytest.mark.parametrize("value,expected", VOLUME_CASES)
def test_volume_rule_after_normalisation(spark, value, expected):
    assert _one(spark, T.strip_volume_suffix(T.normalize_text(F.lit(value)))) == expected


def test_nulls_pass_through(spark):
    assert _one(spark, T.normalize_text(F.lit(None).cast("string"))) is None


def test_tokens(spark):
    assert _one(spark, T.tokens(F.lit("tu y yo a_b r&b [en vivo]"))) == ["tu", "yo", "a_b", "en", "vivo"]
    assert _one(spark, T.tokens(F.lit(" "))) == []


def test_term_counts_inside_the_row(spark):
    got = _one(spark, T.term_counts(T.tokens(F.lit("la la vida la"))))
    assert sorted((r["term"], r["n"]) for r in got) == [("la", 3), ("vida", 1)]


def test_terms_are_extracted_once_for_each_value(spark, capsys):
    """Extracting them again for every term takes time with the square of a title's length."""
    text = spark.createDataFrame([("la la vida",)], "text string")
    text.select(T.term_counts(T.tokens(F.col("text"))).alias("out")).explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1


def test_repeats_are_reduced_in_one_pass(spark, capsys):
    text = spark.createDataFrame([("aaaa  !!",)], "text string")
    text.select(T.reduce_repeats(F.col("text")).alias("out")).explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1


def test_devanagari_comes_out_ascii(spark):
    got = _one(spark, T.fold_to_ascii(F.lit("दिल से हिन्दी")))
    assert got.isascii() and got.split() == ["dil", "se", "hindii"]


def test_fold_table_is_ascii():
    assert all(v.isascii() for v in fold_table().values())


def test_trim_whitespace(spark):
    assert _one(spark, T.trim_whitespace(F.lit("\t Spanish  "))) == "Spanish"


def test_no_letter_is_deleted(spark):
    """Every letter of Unicode comes out as ASCII with at least one letter."""
    import unicodedata

    letters = [ch for ch in map(chr, range(0x110000)) if unicodedata.category(ch)[0] == "L" and not "\ud800" <= ch <= "\udfff"]
    folded = spark.createDataFrame([(c,) for c in letters], "c string").select("c", T.fold_to_ascii(F.col("c")).alias("out"))
    assert [r["c"] for r in folded.filter(~F.col("out").rlike("[A-Za-z]") | F.col("out").rlike(r"[^\x00-\x7F]")).collect()] == []
    known = {r["c"]: r["out"] for r in folded.filter(F.col("c").isin("ॐ", "ə", "ʃ", "é", "ß")).collect()}
    assert known == {"ॐ": "om", "ə": "e", "ʃ": "sh", "é": "e", "ß": "ss"}
