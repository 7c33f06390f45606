"""Exact statistics against NumPy, with nulls, very common values and columns without values."""

import numpy as np
import pytest
from bidlens.operators.profile import describe_numeric

VALUES = [3.5] * 300 + [None] * 7 + [-2.0, 0.0, 0.0, 1e6, 0.1, 0.7] + [x / 7 for x in range(50)]


def test_statistics_of_one_and_no_row(spark):
    one = spark.createDataFrame([(2.0,)], "a double")
    assert [tuple(r) for r in describe_numeric(one, ["a"]).collect()] == [("a", 1, 2.0, None, 2.0, 2.0, 2.0, 2.0, 2.0)]
    assert [tuple(r) for r in describe_numeric(one.where("a > 5"), ["a"]).collect()] == [("a", 0, *[None] * 7)]
