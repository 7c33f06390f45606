"""Jobs that write text files keep every value; missing logs are an error."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bidlens.operators import enrich
from bidlens.plans import etl


def differences(a, b) -> int:
    return a.exceptAll(b.select(a.columns)).count() + b.select(a.columns).exceptAll(a).count()


@pytest.mark.parametrize("folder", ["tiny_folder", "odd_folder"])
def test_export_returns_the_same_rows(spark, folder, request):
    path = request.getfixturevalue(folder)
    assert differences(etl.export_full_logs(spark, path), etl.load_logs(spark, path)) == 0


def test_training_sample_keeps_values_and_all_clicks(spark, small_folder):
    sample = etl.build_training_sample(spark, small_folder, fraction=0.1)
    cleaned = etl.auctions(spark, small_folder).withColumn("click", F.least("click", F.lit(1)).cast("long"))
    assert sample.exceptAll(cleaned.select(sample.columns)).count() == 0
    assert sample.where("click = 1").count() == cleaned.where("click = 1").count()
    unclicked, kept = cleaned.where("click = 0").count(), sample.where("click = 0").count()
    assert abs(kept - 0.1 * unclicked) <= 4 * (0.1 * unclicked) ** 0.5 + 2


def test_missing_logs_fail(spark, tiny_folder):
    with pytest.raises(FileNotFoundError):
        etl.load_logs(spark, tiny_folder, marker="no such log")


def test_category_flags_split_a_text_once(spark):
    df = spark.sql("SELECT 'a' AS auction_id, concat('x,', id) AS site_or_app_categories FROM range(3)")
    flagged = enrich.category_flags(df, [f"t{k}" for k in range(20)])
    assert flagged._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_category_flags_take_any_token(spark):
    # invented tokens that differ in case only, hold a dot or equal a column name
    df = spark.createDataFrame([("a", "Games,games"), ("b", "x.y,click"), ("c", None)], "auction_id string, site_or_app_categories string")
    flagged = enrich.category_flags(df.withColumn("click", F.lit(1)), ["Games", "click", "games", "x.y"])
    rows = {r["auction_id"]: r.asDict() for r in flagged.collect()}
    assert rows["a"]["category_Games"] == rows["a"]["category_games#2"] == 1 and rows["a"]["category_click"] == 0
    assert rows["b"]["category_x.y"] == rows["b"]["category_click"] == 1
    assert rows["c"]["category_x.y"] is None


def test_feature_table_has_a_row_for_each_sampled_auction(spark, tiny_folder):
    features = etl.build_auction_features(spark, tiny_folder, fraction=0.1)
    assert features.count() == features.select("auction_id").distinct().count() > 0
    assert {"Country_name", "fullOsInfo", "Campaign_Duration"} <= {*features.columns}
