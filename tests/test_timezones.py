"""Wall-clock conversion agrees with Python's IANA rules around offset changes."""

from __future__ import annotations

import datetime as dt
import zoneinfo

from pyspark.sql import types as T

from bidlens.functions.tzrules import RULES_TYPE, _zone, with_converted_time, zone_rules

ZONES = ["Europe/Paris", "America/New_York", "Australia/Sydney", "America/Vancouver",
         "Africa/Casablanca", "Asia/Kolkata", "America/Sao_Paulo"]


def _expected(wall: dt.datetime, target: str) -> dt.datetime:
    src = _zone("Europe/Paris") or zoneinfo.ZoneInfo("Europe/Paris")
    dst = _zone(target) or zoneinfo.ZoneInfo(target)
    return wall.replace(tzinfo=src).astimezone(dst).replace(tzinfo=None, microsecond=0)


def test_conversion_matches_iana_rules(spark):
    # Paris wall times on both sides of 2026 offset changes, avoiding Paris's own
    # ambiguous and skipped hours.
    walls = [dt.datetime(2026, m, d, h, 17, 5, 250000)
             for m, d in [(3, 8), (3, 29), (4, 5), (9, 20), (10, 4), (10, 25), (11, 1), (11, 2), (12, 1)]
             for h in (0, 5, 11, 18, 23)
             if not ((m, d) == (3, 29) and h == 2) and not ((m, d) == (10, 25) and h == 2)]
    rows = [(w, z, zone_rules(z)) for w in walls for z in ZONES]
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("zone", T.StringType()),
                           T.StructField("rules", RULES_TYPE)])
    df = spark.createDataFrame(rows, schema)
    got = with_converted_time(df, "ts", "rules", "local").select("ts", "zone", "local").collect()
    for r in got:
        assert r["local"] == _expected(r["ts"], r["zone"]), (r["ts"], r["zone"], r["local"])


def test_unknown_zone_gives_null(spark):
    schema = T.StructType([T.StructField("ts", T.TimestampNTZType()), T.StructField("rules", RULES_TYPE)])
    df = spark.createDataFrame([(dt.datetime(2026, 11, 5, 10, 0), zone_rules("Not/AZone"))], schema)
    assert with_converted_time(df, "ts", "rules", "local").first()["local"] is None
