"""Jobs that fit a click model on some auctions, store it, and score others with it."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidlens.ml import models as M
from bidlens.ml.design import labelled
from bidlens.ml.pipeline import ClickPipeline, fit_feature_pipeline
from bidlens.operators import clean, enrich
from bidlens.operators.sampling import downsample_negatives
from bidlens.plans.etl import NEGATIVE_FRACTION, load_logs
from bidlens.plans.modelling import prepared
from bidlens.session import checkpoint_table, new_output_path
from bidlens.sources.tables import TableSet
from bidlens.streaming.labels import read_log_stream
from bidlens.streaming.scores import run_click_score_stream

CUTOFF = "2026-11-22 00:00:00"


def fit_past_clicks(spark: SparkSession, log: DataFrame, tables: TableSet, cutoff: str) -> ClickPipeline:
    """A pipeline over the feature table of all that was logged before ``cutoff``, and nothing else."""
    past = checkpoint_table(clean.clean_events(log.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp_ntz"))), spark, "past-auctions")
    vocabulary = enrich.category_vocabulary(past)
    features = labelled(enrich.build_features(past, tables.zones, tables.countries, vocabulary)).drop("click")
    return fit_feature_pipeline(checkpoint_table(features, spark, "past-features"), vocabulary)


def forecast_clicks(spark: SparkSession, folder: str, cutoff: str = CUTOFF, pipeline_path: str | None = None) -> DataFrame:
    """Click probabilities of the auctions won from ``cutoff`` on, by a model of the time before.

    The fitted pipeline is stored and loaded again, as a bidder would use it.
    Rows without a time belong to neither side.
    """
    log, tables = load_logs(spark, folder), TableSet(spark, folder)
    path = pipeline_path or new_output_path(spark, "click-pipeline")
    fit_past_clicks(spark, log, tables, cutoff).save(path)
    pipeline = ClickPipeline.load(spark, path)
    following = clean.clean_events(log).where(F.col("timestamp") >= F.lit(cutoff).cast("timestamp_ntz"))
    features = labelled(enrich.build_features(following, tables.zones, tables.countries, list(pipeline.vocabulary)))
    return pipeline.score(features).select("auction_id", F.col("label").cast("int").alias("label"), "score")


def calibrated_click_rates(spark: SparkSession, folder: str, fraction: float = NEGATIVE_FRACTION, seed: int = 0) -> DataFrame:
    """Click rates of held-out auctions by a model of the class-balanced sample, with the sampling undone.

    The sample keeps a share ``fraction`` of unclicked auctions, which raises the
    odds of a click by its inverse; the click rate has the odds set right again.
    """
    _, rows = prepared(spark, folder)
    sample = downsample_negatives(rows.where(~F.col("held_out")), fraction, seed, click="label")
    model = M.fit_logistic(checkpoint_table(sample.select("label", "x"), spark, "balanced-sample").withColumn("features", array_to_vector("x")))
    scored = M.positive_probability(model, rows.where("held_out"), "sample_score")
    odds = fraction * F.col("sample_score")
    return scored.select("auction_id", F.col("label").cast("int").alias("label"), "sample_score", (odds / (odds + 1 - F.col("sample_score"))).alias("click_rate"))


def stream_click_scores(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """The click probability of each won auction, scored once as its win arrives in the log.

    ``base`` holds the pipeline, the stream's state and the scores; with the same
    ``base`` a stopped job goes on where it was, with the same model.
    """
    base = base or new_output_path(spark, "click-score-stream")
    model_path = f"{base}/pipeline"
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{model_path}/model/metadata/_SUCCESS")
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        design, rows = prepared(spark, folder)
        ClickPipeline(design, M.fit_logistic(rows.where(~F.col("held_out")))).save(model_path)
    scores = run_click_score_stream(read_log_stream(spark, folder), ClickPipeline.load(spark, model_path), base)
    return spark.read.schema("auction_id string, score double, prediction int").parquet(scores)
