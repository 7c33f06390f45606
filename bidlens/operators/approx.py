"""Sketch-based estimates for very large logs (bounded memory per group)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog++ relative standard deviation; 1% keeps the estimate within 5%
# (five deviations) for practically every campaign.
REACH_RSD = 0.01
# percentile_approx accuracy: rank error is at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10_000


def approx_campaign_reach(logs: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    return (logs.groupBy("mediaplan_id")
            .agg(F.approx_count_distinct("auction_id", rsd).cast("double").alias("auctions"),
                 F.approx_count_distinct("hash_ifa", rsd).cast("double").alias("devices"))
            .orderBy("mediaplan_id"))


def approx_price_deciles(logs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    wins = logs.filter((F.col("event_type") == "win") & F.col("win_price").isNotNull())
    qs = [i / 10 for i in range(1, 10)]
    per = wins.groupBy("exchange").agg(
        F.percentile_approx("win_price", qs, accuracy).alias("_q"))
    return (per.select("exchange", F.posexplode("_q").alias("_i", "win_price"))
            .select("exchange", (F.col("_i") + 1).cast("int").alias("decile"), "win_price")
            .orderBy("exchange", "decile"))
