"""Versioned Parquet tables with an append-only version log.

``write_version`` writes a complete new version in its own folder, then
appends one row naming it to ``<path>/_versions``; ``read_latest`` reads the
newest listed version.  Readers therefore never see a half-written table,
a failed write leaves the previous version current, and nothing is deleted.
This is how the merge jobs update a table in place on plain files.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklang.session import shared_dir


def _version_at(now: datetime) -> str:
    return now.strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, path: str, apart: str | None = None) -> str:
    """Write and publish a version; the values of column ``apart`` get a folder each, published together."""
    spark = df.sparkSession
    now = datetime.now(timezone.utc)
    version = _version_at(now)
    df.write.partitionBy(*([apart] if apart else [])).parquet(f"{path.rstrip('/')}/{version}")
    spark.createDataFrame([(version, now)], "version string, saved_at timestamp").write.mode("append").parquet(f"{path.rstrip('/')}/_versions")
    return version


def read_if_exists(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none; any other fault is raised."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_version(spark: SparkSession, path: str) -> str | None:
    versions = read_if_exists(spark, f"{path.rstrip('/')}/_versions")
    if versions is None:
        return None
    row = versions.agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    version = latest_version(spark, path)
    return None if version is None else spark.read.parquet(f"{path.rstrip('/')}/{version}")


def write_buckets(df: DataFrame, path: str) -> None:
    """Replace those buckets of the table at ``path`` that ``df`` (with an int column ``bucket``) has rows of.

    The rows are written beside the old ones; appending to ``<path>/_buckets``
    which buckets the new version holds then makes all of them current at once.
    """
    version = _version_at(datetime.now(timezone.utc))
    target = f"{path}/rows/version={version}"
    df.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(target)
    held = df.sparkSession.read.schema(df.schema).parquet(target).select("bucket").distinct()
    if not held.isEmpty():
        held.withColumn("version", F.lit(version)).coalesce(1).write.mode("append").parquet(f"{path}/_buckets")


def read_buckets(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a table written by ``write_buckets``, with their ``bucket``; None if there are none."""
    held = read_if_exists(spark, f"{path}/_buckets", "bucket int, version string")
    if held is None:
        return None
    # One row per bucket, so the list of folders to read doesn't grow with the table or its history.
    newest = held.groupBy("bucket").agg(F.max("version").alias("version")).collect()
    folders = [f"{path}/rows/version={r['version']}/bucket={r['bucket']}" for r in newest]
    return spark.read.option("basePath", f"{path}/rows").parquet(*folders).drop("version")


def table_path(spark: SparkSession, name: str, data_dir: str) -> str:
    """Location of a job's persistent table in the shared folder, one per input folder."""
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    digest = hashlib.sha1(place.encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/tracklang-tables/{digest}/{name}"
