"""Evaluation jobs on a scored table built from the auctions with a fixed score.

The score ``least(floor(win_price), 20) / 20`` is fixed and has
ties on purpose, so every metric has an exact expected value.  Auctions
logged before 2026-11-22 form the ``train`` split, the rest (and rows
without time) ``test``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.operators import metrics
from bidlens.operators.sampling import sample_errors
from bidlens.plans.etl import auctions

SPLIT_AT = "2026-11-22 00:00:00"


def scored_auctions(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    a = auctions(spark, folder)
    score = metrics.fixed_score()
    split = F.when(F.col("timestamp") < F.lit(SPLIT_AT).cast("timestamp_ntz"), "train").otherwise("test")
    return a.select("auction_id",
                    F.when(F.col("click") >= 1, 1).otherwise(0).alias("label"),
                    score.alias("score"),
                    F.when(score >= threshold, 1).otherwise(0).alias("prediction"),
                    split.alias("split"))


def accuracy_by_split(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.accuracy_by_split(scored_auctions(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.confusion_matrix(scored_auctions(spark, folder))


def positive_f1(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.positive_f1(scored_auctions(spark, folder))


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    s = scored_auctions(spark, folder)
    return metrics.classification_report(s.filter(F.col("split") == "test"))


def roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(scored_auctions(spark, folder))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(scored_auctions(spark, folder))


def sample_misclassified(spark: SparkSession, folder: str, seed: int = 1234) -> DataFrame:
    s = scored_auctions(spark, folder).filter(F.col("split") == "test")
    return sample_errors(s, 0.1, 0.2, seed).select("auction_id", "error_kind")
