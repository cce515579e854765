"""Saving and loading the language model with its cleaning settings.

A model folder holds one sub-folder per saved version and an append-only
``_versions`` table.  A version is written completely before its row is
appended to ``_versions``; loaders read the newest listed version.  So a
save replaces the previous model atomically for readers, and a failed save
leaves the previous model in place.  Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from tracklang.operators.bayes import NaiveBayesModel
from tracklang.plans.tables import latest_version
from tracklang.settings import (
    INTRO_PREFIX, MISSING_TOKENS, NEGATIVE_LANGUAGE, PLACEHOLDER_TITLES, POSITIVE_LANGUAGE, TEXT_FIELDS,
)


def cleaning_settings() -> dict:
    """The text settings a saved model was trained with."""
    return {
        "missing_tokens": list(MISSING_TOKENS),
        "placeholder_titles": list(PLACEHOLDER_TITLES),
        "intro_prefix": INTRO_PREFIX,
        "fields": list(TEXT_FIELDS),
        "labels": {"1": POSITIVE_LANGUAGE, "0": NEGATIVE_LANGUAGE},
        "normalization": [
            "collapse_whitespace", "fold_to_ascii", "lowercase", "squeeze_letters",
            "squeeze_punctuation", "squeeze_spaces", "strip_symbols", "strip_volume_suffix",
        ],
    }


def save_model(model: NaiveBayesModel, path: str, settings: dict | None = None) -> str:
    """Write a new version of the model under ``path`` and publish it; returns the version id."""
    spark = model.terms.sparkSession
    now = datetime.now(timezone.utc)
    version = now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
    base = f"{path.rstrip('/')}/{version}"
    model.terms.write.parquet(f"{base}/terms")
    model.stats.write.parquet(f"{base}/stats")
    spark.createDataFrame([(json.dumps(settings or cleaning_settings()),)], "settings string").write.parquet(f"{base}/settings")
    spark.createDataFrame([(version, now)], "version string, saved_at timestamp").write.mode("append").parquet(f"{path.rstrip('/')}/_versions")
    return version


def load_model(spark: SparkSession, path: str, version: str | None = None) -> NaiveBayesModel:
    """Load the newest published version (or ``version``)."""
    version = version or latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no saved model under {path}")
    base = f"{path.rstrip('/')}/{version}"
    return NaiveBayesModel(terms=spark.read.parquet(f"{base}/terms"), stats=spark.read.parquet(f"{base}/stats"))


def load_settings(spark: SparkSession, path: str, version: str | None = None) -> dict:
    version = version or latest_version(spark, path)
    return json.loads(spark.read.parquet(f"{path.rstrip('/')}/{version}/settings").first()["settings"])
