"""Sampling and feature-preparation jobs over the auctions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.ml import transforms
from bidlens.operators.sampling import sample_exact, split_train_test
from bidlens.plans.etl import auctions
from bidlens.session import new_output_path
from bidlens.sources.sinks import read_libsvm, write_libsvm


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return auctions(spark, folder).withColumn(
        "label", F.when(F.col("click") >= 1, 1).otherwise(0))


def stratified_exact_sample(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    return sample_exact(_labelled(spark, folder), "label", {0: 0.1, 1: 0.2}, seed).select(
        "auction_id", "label")


def train_test_split(spark: SparkSession, folder: str, seed: int = 7) -> DataFrame:
    return split_train_test(auctions(spark, folder).select("auction_id"), 0.3, seed)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.class_weights(_labelled(spark, folder))


def binarize_flags(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.binarize_flags(auctions(spark, folder)).select(
        "auction_id", "app_or_site", "has_gps", "has_ifa")


def price_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.quantile_buckets(auctions(spark, folder), "win_price", 10).select(
        "auction_id", "win_price", F.col("win_price_bucket").alias("price_decile"),
        F.col("win_price_lower").alias("lower"), F.col("win_price_upper").alias("upper"))


def split_creative_size(spark: SparkSession, folder: str) -> DataFrame:
    return transforms.split_creative_size(auctions(spark, folder)).select(
        "auction_id", "creative_size1", "creative_size2")


def standardize_columns(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["win_price", "win_price_loc", "latitude", "longitude"]
    return transforms.standardize(auctions(spark, folder), cols).select("auction_id", *cols)


def normalize_rows(spark: SparkSession, folder: str) -> DataFrame:
    a = auctions(spark, folder)
    return transforms.normalize_rows(a.select("auction_id", transforms.dense_point().alias("features")))


def index_strings(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["exchange", "app_or_site", "device_type", "connection_type", "creative_size", "os"]
    return transforms.index_strings(auctions(spark, folder), cols).select(
        "auction_id", *[f"{c}Index" for c in cols])


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["app_or_site", "creative_size", "creative_type", "exchange"]
    return transforms.one_hot(auctions(spark, folder), cols).select("auction_id", "encoded")


def libsvm_round_trip(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    a = auctions(spark, folder)
    pts = a.select(F.when(F.col("click") >= 1, 1.0).otherwise(0.0).alias("label"),
                   transforms.dense_point().alias("features"))
    out = output or new_output_path(spark, "libsvm")
    write_libsvm(pts, out)
    return read_libsvm(spark, out, 5)
