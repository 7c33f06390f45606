"""Country views of the dashboard reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from bidlens.operators import reports as R
from bidlens.plans.etl import report_rows
from bidlens.session import checkpoint_table
from tests.oracle import normalize


def test_country_views(spark, small_folder):
    rep = checkpoint_table(report_rows(spark, small_folder), spark, "report-test")
    code = rep.groupBy("country_code").count().filter(F.col("country_code").isNotNull()) \
              .orderBy(F.desc("count")).first()["country_code"]
    all_rows = R.click_share_by_country_hour(rep).filter(F.col("country_code") == code)
    one = R.click_share_by_country_hour(rep, code)
    assert normalize(one.collect()) == normalize(all_rows.collect())
    small = rep.groupBy("country_code").count().filter(F.col("count") <= 50).first()
    if small is not None and small["country_code"] is not None:
        assert R.wins_by_country(rep, small["country_code"]).count() == 1
        assert R.wins_by_country(rep).filter(F.col("country_code") == small["country_code"]).count() == 0
    assert R.wins_by_country(rep, "ZZZ").count() == 0
    for fn in (R.os_mix_by_click, R.device_mix_by_click):
        sums = fn(rep, code).groupBy("click").agg(F.sum("share").alias("s")).collect()
        assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    shares = R.click_share_by_price_band(rep, code).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
