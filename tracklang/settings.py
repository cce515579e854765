"""Defaults shared by the jobs.  Every value is also a parameter of the function that uses it."""

from __future__ import annotations

# Text fields of a track, in the order the all-fields models use them.
TEXT_FIELDS = ("artist_name", "song_name", "release_name")

# Column order of the raw source tables.
SOURCE_FIELDS = ("artist_name", "release_name", "song_name")

# Values read as missing, exactly as written (no trimming, case-sensitive).
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "1.#IND", "1.#QNAN",
)

# Song titles that are placeholders for a failed lookup.
PLACEHOLDER_TITLES = ("Title Error", "TITLE_ERROR")

# Prefix of intro tracks, matched case-sensitively.
INTRO_PREFIX = "Intro"

# The two labelled sources: table name and the language it holds.
SOURCES = (("es_tracks", "Spanish"), ("hi_tracks", "Hindi"))

# Positive class of the binary target.
POSITIVE_LANGUAGE = "Spanish"
NEGATIVE_LANGUAGE = "Hindi"

# Holdout share and seed of the train/test split.
TEST_SHARE = 0.33
SPLIT_SEED = 19

# Neighbours used by the nearest-neighbour classifier.
K_NEIGHBORS = 5

# Decimals a Naive Bayes score is rounded to before the classes are compared.
SCORE_DECIMALS = 9
