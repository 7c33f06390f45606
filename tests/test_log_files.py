"""Logs of several forms are read as one table, without a Spark job for each file."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql import types as T

from bidlens.sources.logs import scan_log_dir

SCHEMA = T.StructType([T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())])


def test_many_small_files(spark, tmp_path):
    for i in range(300):
        text = f"id,name\n{i},a{i}\n" if i % 2 else f"name,id\na{i},{i}\n"
        packed = gzip.compress(text.encode())
        if i % 3 == 0:
            (tmp_path / f"log{i}.csv").write_text(("\ufeff" if i % 9 == 0 else "") + text)
        else:
            (tmp_path / (f"log{i}.csv.gz" if i % 3 == 1 else f"log{i}.csv")).write_bytes(packed)
    spark.createDataFrame([(300, "a300")], SCHEMA).write.parquet(str(tmp_path / "log300"))
    (tmp_path / "other.csv").write_text("unknown\n1\n")
    (tmp_path / "log_empty.csv").write_text("")
    spark.sparkContext.setJobGroup("scan", "scan of many files")
    rows = scan_log_dir(spark, str(tmp_path), "log", SCHEMA)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("scan"))
    spark.sparkContext.setJobGroup("other", "")
    assert sorted(map(tuple, rows.collect())) == [(i, f"a{i}") for i in range(301)]
    assert jobs <= 3


def test_wrong_folders_and_columns(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        scan_log_dir(spark, str(tmp_path), "log", SCHEMA)
    (tmp_path / "log.csv").write_text("id,colour\n1,red\n")
    with pytest.raises(ValueError, match="colour"):
        scan_log_dir(spark, str(tmp_path), "log", SCHEMA)
