"""The upload parser against Python's own CSV reader."""

import csv
import io

import pytest

from tracklang.functions.text import fold_to_ascii
from tracklang.plans.tables import latest_version
from pyspark.sql import functions as F


def test_no_script_vanishes(spark):
    titles = ["ਸਤਿ ਸ੍ਰੀ", "தமிழ்", "Привет", "বাংলা", "اردو", "中文", "ﬁn", "ə"]
    rows = spark.createDataFrame([(t,) for t in titles], "t string").select("t", fold_to_ascii(F.col("t")).alias("out")).collect()
    assert all(r["out"].isascii() and any(c.isalpha() for c in r["out"]) for r in rows), rows


def test_unreadable_version_log_is_not_a_missing_table(spark, tmp_path):
    assert latest_version(spark, str(tmp_path / "none")) is None
    (tmp_path / "t" / "_versions").mkdir(parents=True)
    (tmp_path / "t" / "_versions" / "part-0.parquet").write_text("not parquet")
    with pytest.raises(Exception):
        latest_version(spark, str(tmp_path / "t"))
