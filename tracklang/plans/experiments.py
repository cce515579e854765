"""The four holdout experiments (Naive Bayes / nearest neighbours x all fields / title only).

The cleaned, split corpus is computed once and checkpointed to the shared
folder; every experiment reuses it, so cleaning and the split run once per
job, and the lineage of the downstream joins starts from stored files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklang.operators import bayes, features, metrics, neighbors
from tracklang.operators.corpus import clean_corpus
from tracklang.operators.ranking import train_test_split
from tracklang.session import shared_dir
from tracklang.settings import K_NEIGHBORS, SPLIT_SEED, TEST_SHARE, TEXT_FIELDS

FEATURE_SETS = {"all_fields": TEXT_FIELDS, "title_only": ("song_name",)}
EXPERIMENTS = (
    ("nb_all_fields", "naive_bayes", "all_fields"),
    ("nb_title_only", "naive_bayes", "title_only"),
    ("knn_all_fields", "knn", "all_fields"),
    ("knn_title_only", "knn", "title_only"),
)


def materialize(df: DataFrame) -> DataFrame:
    """Write the frame to the shared checkpoint folder and continue from the stored copy."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def split_corpus(corpus: DataFrame, test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """Cleaned corpus with ``split``, stored in the shared folder."""
    return materialize(train_test_split(clean_corpus(corpus), test_share, seed))


@dataclass
class Featurized:
    rows: DataFrame  # row_id, label, split, terms, norm2
    counts: DataFrame  # row_id, label, split, field, term, n


def featurize(split_rows: DataFrame, fields=TEXT_FIELDS) -> Featurized:
    rows = features.with_terms(split_rows.select("row_id", "label", "split", *fields), fields).select(
        "row_id", "label", "split", "terms", "norm2"
    )
    counts = features.explode_terms(rows, keep=("row_id", "label", "split"))
    return Featurized(rows=rows, counts=counts)


def nb_predictions(split_rows: DataFrame, fields=TEXT_FIELDS, vocabulary: str = "all") -> DataFrame:
    """Test-row predictions of Naive Bayes: row_id, label, score_0, score_1, prediction."""
    feats = featurize(split_rows, fields)
    model = bayes.fit(feats.counts, feats.rows.select("row_id", "label", "split"), vocabulary)
    test_rows = feats.rows.filter(F.col("split") == "test").select("row_id", "label", "terms")
    return bayes.score_rows(model, test_rows, ["row_id", "label"])


def nb_model(split_rows: DataFrame, fields=TEXT_FIELDS, vocabulary: str = "all") -> bayes.NaiveBayesModel:
    feats = featurize(split_rows, fields)
    return bayes.fit(feats.counts, feats.rows.select("row_id", "label", "split"), vocabulary)


def knn_neighbors(split_rows: DataFrame, fields=TEXT_FIELDS, k: int = K_NEIGHBORS) -> DataFrame:
    return neighbors.knn_join(featurize(split_rows, fields).rows, k)


def knn_predictions(split_rows: DataFrame, fields=TEXT_FIELDS, k: int = K_NEIGHBORS) -> DataFrame:
    """Test-row predictions of the k-NN vote: row_id, label, votes_1, prediction."""
    rows = featurize(split_rows, fields).rows
    return neighbors.knn_predict(neighbors.knn_join(rows, k), rows)


def approx_knn_predictions(split_rows: DataFrame, fields=TEXT_FIELDS, k: int = K_NEIGHBORS) -> DataFrame:
    """Test-row predictions of the approximate k-NN vote."""
    rows = featurize(split_rows, fields).rows
    return neighbors.knn_predict(neighbors.approx_knn_join(rows, k), rows)


def approx_knn_quality(split_rows: DataFrame, fields=TEXT_FIELDS, k: int = K_NEIGHBORS) -> DataFrame:
    """The approximate neighbours of all test rows measured against the exact ones."""
    rows = featurize(split_rows, fields).rows
    return metrics.neighbor_quality(neighbors.knn_join(rows, k), neighbors.approx_knn_join(rows, k))


def predictions(split_rows: DataFrame, model: str, feature_set: str) -> DataFrame:
    fields = FEATURE_SETS[feature_set]
    if model == "naive_bayes":
        return nb_predictions(split_rows, fields)
    return knn_predictions(split_rows, fields)


def report(split_rows: DataFrame, model: str, feature_set: str) -> DataFrame:
    return metrics.classification_report(predictions(split_rows, model, feature_set))


def compare_models(split_rows: DataFrame) -> DataFrame:
    """One row per experiment with its accuracy and rank on the shared split."""
    parts = []
    for name, model, feature_set in EXPERIMENTS:
        acc = metrics.accuracy(predictions(split_rows, model, feature_set))
        parts.append(acc.select(F.lit(name).alias("experiment"), F.lit(model).alias("model"), F.lit(feature_set).alias("features"), "n_test", "n_correct", "accuracy"))
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    # Four rows: a window over the whole (tiny) table is fine here.
    from pyspark.sql import Window

    return table.withColumn("rank", F.rank().over(Window.orderBy(F.desc("accuracy"))).cast("int"))
