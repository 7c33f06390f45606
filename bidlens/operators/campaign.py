"""Campaign delivery analytics over raw tracking calls and auctions.

Distinct counts are computed by de-duplicating narrow keys first (a
high-cardinality shuffle with no hot key) and then aggregating per campaign
with map-side combining, so a campaign holding a third of all rows does not
load one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VIDEO_STEPS = [("start", "starts"), ("firstQuartile", "first_quartiles"),
               ("midPoint", "midpoints"), ("thirdQuartile", "third_quartiles"),
               ("complete", "completes")]

DELAY_BUCKETS = [("before_win", 0), ("0-1m", 60), ("1m-1h", 3600), ("1h-1d", 86400)]


def campaign_daily_delivery(logs: DataFrame) -> DataFrame:
    """Per campaign and day: distinct won, shown and clicked auctions and spend.

    Spend sums ``win_price`` over the day's win rows after removing exact
    repeated rows (compared on all raw columns, before the day is derived).
    """
    keyed = logs.filter(F.col("auction_id").isNotNull() & F.col("timestamp").isNotNull())
    day = F.date_format("timestamp", "yyyy-MM-dd")
    kinds = keyed.filter(F.col("event_type").isin("win", "impression", "click"))
    distinct = kinds.select("mediaplan_id", day.alias("_day"), "event_type", "auction_id").distinct()
    counts = distinct.groupBy("mediaplan_id", "_day").agg(
        F.count_if(F.col("event_type") == "win").alias("wins"),
        F.count_if(F.col("event_type") == "impression").alias("impressions"),
        F.count_if(F.col("event_type") == "click").alias("clicks"))
    spend = (keyed.filter(F.col("event_type") == "win").dropDuplicates()
             .groupBy("mediaplan_id", day.alias("_day")).agg(F.sum("win_price").alias("spend")))
    return (counts.join(spend, ["mediaplan_id", "_day"], "left")
            .select("mediaplan_id", F.col("_day").alias("date"), "wins", "impressions", "clicks",
                    F.coalesce(F.col("spend"), F.lit(0.0)).alias("spend"))
            .orderBy("mediaplan_id", "date"))


def video_completion_funnel(logs: DataFrame) -> DataFrame:
    """Per campaign with video rows: auctions reaching start, each quartile, completion."""
    video = logs.filter((F.col("creative_type") == "video") & F.col("auction_id").isNotNull())
    per_auction = video.groupBy("mediaplan_id", "auction_id").agg(
        *[F.max((F.col("event_type") == t).cast("int")).alias(name) for t, name in VIDEO_STEPS])
    funnel = per_auction.groupBy("mediaplan_id").agg(
        *[F.sum(name).cast("long").alias(name) for _, name in VIDEO_STEPS])
    return (funnel.withColumn("completion_rate",
                              F.when(F.col("starts") > 0, F.col("completes") / F.col("starts")))
            .orderBy("mediaplan_id"))


def campaign_ctr(auctions: DataFrame) -> DataFrame:
    return (auctions.groupBy("mediaplan_id")
            .agg(F.count(F.lit(1)).alias("auctions"),
                 F.count_if(F.col("click") >= 1).alias("clicked"))
            .withColumn("ctr", F.col("clicked") / F.col("auctions"))
            .orderBy("mediaplan_id"))


def click_delay_profile(logs: DataFrame) -> DataFrame:
    """How late clicks arrive after the single win of their auction.

    Click rows are first counted per (auction, timestamp), so repeated clicks
    of a hot auction collapse before the join with the one-row-per-auction
    win side.
    """
    keyed = logs.filter(F.col("auction_id").isNotNull())
    wins = (keyed.filter(F.col("event_type") == "win").groupBy("auction_id")
            .agg(F.count(F.lit(1)).alias("_w"), F.max("timestamp").alias("_win_ts"))
            .filter(F.col("_w") == 1).drop("_w"))
    clicks = (keyed.filter(F.col("event_type") == "click").groupBy("auction_id", "timestamp")
              .agg(F.count(F.lit(1)).alias("_n")))
    pairs = clicks.join(wins, "auction_id").filter(
        F.col("timestamp").isNotNull() & F.col("_win_ts").isNotNull())
    delay = F.timestamp_diff("MICROSECOND", F.col("_win_ts"), F.col("timestamp"))
    bucket = F.when(delay < 0, "before_win")
    for name, limit in DELAY_BUCKETS[1:]:
        bucket = bucket.when(delay < F.lit(limit * 1_000_000), name)
    bucket = bucket.otherwise("1d+")
    order = F.array_position(F.array(*[F.lit(b) for b, _ in DELAY_BUCKETS], F.lit("1d+")), F.col("bucket"))
    return (pairs.groupBy(bucket.alias("bucket")).agg(F.sum("_n").cast("long").alias("clicks"))
            .orderBy(order))
