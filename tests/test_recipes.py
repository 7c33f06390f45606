"""Columns that studies learn from, and the design made of them."""

from bidlens.ml.design import feature_array, fit_design


def test_default_design_takes_the_hour_of_the_timestamp(spark):
    row = spark.sql("SELECT timestamp_ntz'2024-05-01 13:10:00' AS timestamp, 2.5D AS win_price, true AS has_gps, null AS has_ifa, 'ios' AS os")
    design = fit_design(row, ["os"])
    assert row.select(feature_array(design)).first()[0] == [2.5, 13.0, 1.0, 0.0, 1.0]
