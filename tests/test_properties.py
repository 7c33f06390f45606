"""Laws of the sampling, linear-algebra, metric and model jobs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from bidlens.operators.sampling import sample_exact, split_train_test, stratified_folds
from bidlens.plans import etl, modelling, prep
from tests.oracle import normalize


def _labelled(spark, folder):
    return etl.auctions(spark, folder).withColumn("label", F.when(F.col("click") >= 1, 1).otherwise(0))


def test_stratified_sample_sizes_are_exact_and_partition_free(spark, small_folder):
    a = _labelled(spark, small_folder)
    counts = {r["label"]: r["count"] for r in a.groupBy("label").count().collect()}
    picked = sample_exact(a, "label", {0: 0.1, 1: 0.2}, seed=3).select("auction_id", "label")
    got = {r["label"]: r["count"] for r in picked.groupBy("label").count().collect()}
    assert got == {0: round(0.1 * counts[0]), 1: round(0.2 * counts[1])}
    again = sample_exact(a.repartition(3), "label", {0: 0.1, 1: 0.2}, seed=3).select("auction_id", "label")
    assert normalize(picked.collect()) == normalize(again.collect())


def test_split_is_exact_complete_and_salted(spark, small_folder):
    a = etl.auctions(spark, small_folder).select("auction_id")
    n = a.count()
    s = split_train_test(a, 0.3, seed=5)
    assert s.filter("split = 'test'").count() == math.ceil(0.3 * n)
    assert s.count() == n and s.select("auction_id").distinct().count() == n
    train = s.filter("split = 'train'").drop("split")
    nested = split_train_test(train, 0.3, seed=5, salt="nested")
    assert nested.filter("split = 'test'").count() == math.ceil(0.3 * train.count())


def test_folds_are_stratified(spark, small_folder):
    a = _labelled(spark, small_folder)
    f = stratified_folds(a, 5, seed=1)
    per = f.groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in per if r["label"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_libsvm_round_trip_keeps_rows(spark, tiny_folder):
    back = prep.libsvm_round_trip(spark, tiny_folder)
    a = etl.auctions(spark, tiny_folder)
    assert back.count() == a.count()
    assert all(len(r["features"]) == 5 for r in back.collect())


def test_saved_model_scores_like_fitted(spark, small_folder):
    scored = modelling.score_auctions(spark, small_folder)
    rows = scored.collect()
    assert len(rows) == etl.auctions(spark, small_folder).count()
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    held = {r["auction_id"]: r["score"] for r in modelling.fit_logistic_click_model(spark, small_folder).collect()}
    by_id = {r["auction_id"]: r["score"] for r in rows}
    assert all(math.isclose(by_id[k], v, rel_tol=1e-9) for k, v in held.items())
