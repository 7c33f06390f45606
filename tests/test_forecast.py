"""Stored click pipelines: no knowledge of later rows, one score for each auction, true click rates."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from bidlens.ml.pipeline import ClickPipeline, fit_feature_pipeline
from bidlens.plans import etl, forecast, modelling
from bidlens.session import new_output_path
from bidlens.sources.tables import TableSet
from tests.conftest import data_root


@pytest.fixture(scope="module")
def large_folder():
    return os.path.join(data_root(), "sf0.1")


def test_later_rows_do_not_change_the_model(spark, tiny_folder):
    log, tables = etl.load_logs(spark, tiny_folder), TableSet(spark, tiny_folder)
    late = F.col("timestamp") >= F.lit(forecast.CUTOFF).cast("timestamp_ntz")
    changed = log.withColumns({"event_type": F.when(late, "click").otherwise(F.col("event_type")), "exchange": F.when(late, "unheard of").otherwise(F.col("exchange"))})
    before, after = (forecast.fit_past_clicks(spark, rows, tables, forecast.CUTOFF) for rows in (log, changed))
    assert before.design == after.design and before.vocabulary == after.vocabulary
    assert after.model.coefficients.toArray() == pytest.approx(before.model.coefficients.toArray(), abs=1e-6)


def test_stream_scores_each_auction_once_across_restarts(spark, tiny_folder):
    log, folder, base = etl.load_logs(spark, tiny_folder), new_output_path(spark, "arriving"), new_output_path(spark, "scores")
    part = F.pmod(F.xxhash64("auction_id", "timestamp", "event_type"), F.lit(3))
    log.where(part == 0).write.parquet(f"{folder}/tracking_log_1.parquet")
    first = {r["auction_id"]: r["score"] for r in forecast.stream_click_scores(spark, folder, base).collect()}
    log.where(part != 2).write.parquet(f"{folder}/tracking_log_2.parquet")      # repeats the first part
    log.where(part == 2).write.parquet(f"{folder}/tracking_log_3.parquet")
    rows = forecast.stream_click_scores(spark, folder, base).collect()
    scores = {r["auction_id"]: r["score"] for r in rows}
    wins = log.where("event_type = 'win' AND auction_id IS NOT NULL").select("auction_id").distinct()
    assert len(rows) == len(scores) == wins.count() > len(first) > 0
    assert all(scores[a] == s for a, s in first.items())
    assert forecast.stream_click_scores(spark, folder, base).count() == len(rows)


def test_stream_scores_equal_the_batch_job(spark, tiny_folder):
    batch = {r["auction_id"]: (r["score"], r["prediction"]) for r in modelling.score_auctions(spark, tiny_folder).collect()}
    stream = {r["auction_id"]: (r["score"], r["prediction"]) for r in forecast.stream_click_scores(spark, tiny_folder).collect()}
    assert all(stream[a][0] == pytest.approx(s) and stream[a][1] == p for a, (s, p) in batch.items())


def test_pipeline_survives_storage_and_new_values(spark, tiny_folder):
    rows = etl.auctions(spark, tiny_folder).select("auction_id", "os", "win_price", F.least("click", F.lit(1)).cast("double").alias("label"))
    path = new_output_path(spark, "pipeline")
    pipeline = fit_feature_pipeline(rows, ("IAB1", "é=1"))
    pipeline.save(path)
    loaded = ClickPipeline.load(spark, path)
    assert (loaded.design, loaded.vocabulary) == (pipeline.design, pipeline.vocabulary)
    new = spark.createDataFrame([("a", "unheard of", None), ("b", None, 1.0)], "auction_id string, os string, win_price double")
    assert [0 < r["score"] < 1 for r in loaded.score(new).collect()] == [True, True]
